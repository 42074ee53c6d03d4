"""Company numbers and amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain number: optional sign, digits with at most one dot, optional exponent.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Exact type used to add amounts: sums do not depend on row order.
SUM_TYPE = "decimal(38,12)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def digits(c) -> Column:
    """Company number with every non-digit removed (``BE 0200.000.001`` -> ``0200000001``)."""
    return F.regexp_replace(_col(c), r"[^0-9]", "")


def dotted(c) -> Column:
    """Ten-digit company number written ``0200.000.001``; no padding or checksum."""
    d = digits(c)
    return F.concat_ws(".", F.substring(d, 1, 4), F.substring(d, 5, 3), F.substring(d, 8, 3))


def strip_spaces(c) -> Column:
    """Remove surrounding ASCII spaces only, as the account files pad values with them."""
    return F.btrim(_col(c), F.lit(" "))


NUMBER_CHARS = "0123456789+-.eE"


def _number_chars_only(s: Column) -> Column:
    """Only ASCII digits, signs, dots and exponent marks (a cheap per-row scan)."""
    return F.translate(s, NUMBER_CHARS, "") == ""


def parse_number(s: Column, type_: str) -> Column:
    """``s`` cast to ``type_`` when it is a plain number, else null.

    Spark's text-to-number casts accept exactly the plain-number grammar
    (sign, digits with at most one dot, optional exponent) once the text is
    limited to those ASCII characters; the character check rules out the
    special words (``NaN``, ``Infinity``) and type suffixes the casts also
    accept.  This equals matching ``PLAIN_NUMBER`` without a regex per row.
    """
    return F.when(_number_chars_only(s), s.try_cast(type_))


def is_plain_number(c) -> Column:
    """True when the text, surrounding spaces removed, is a plain number."""
    return parse_number(strip_spaces(c), "double").isNotNull()


def plain_number(c) -> Column:
    """Text read as a double when it is a plain number; null otherwise.

    Decimal commas are not numbers here (filing KPI rules).
    """
    return parse_number(strip_spaces(c), "double")


def is_blank(c) -> Column:
    """Null, empty or only spaces."""
    return F.coalesce(strip_spaces(c) == "", F.lit(True))


def comma_amount_text(c) -> Column:
    """Amount text with surrounding spaces removed and every comma made a dot."""
    return F.translate(strip_spaces(c), ",", ".")


def is_amount(c) -> Column:
    """True when the text reads as an amount, however large or precise."""
    return parse_number(comma_amount_text(c), "double").isNotNull()


def cents(c) -> Column:
    """Amount rounded half up to cents as ``decimal(20,2)``; null when unreadable or too large."""
    return parse_number(comma_amount_text(c), "decimal(20,2)")


def safe_ratio(num, den, scale: float = 1.0) -> Column:
    """``num / den * scale`` as a double, null when the denominator is 0 or null."""
    n, d = _col(num).cast("double"), _col(den).cast("double")
    return F.when(d != 0, n / d * F.lit(scale))
