"""Report labels for money and percentages.

Rounding is half up on the decimal value (Spark's ``round`` on a double rounds
its shortest decimal form), so 2.675 shows as 2.68.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _fixed(x: Column, decimals: int) -> Column:
    return F.format_string(f"%.{decimals}f", F.round(x, decimals))


def money(c) -> Column:
    """``2.00 Md``, ``1.23 M``, ``-2.50 k``; below 1,000 two decimals with a comma; null ``-``."""
    x = _col(c).cast("double")
    a = F.abs(x)
    return (F.when(x.isNull(), F.lit("-"))
            .when(a >= 1e9, F.concat(_fixed(x / 1e9, 2), F.lit(" Md")))
            .when(a >= 1e6, F.concat(_fixed(x / 1e6, 2), F.lit(" M")))
            .when(a >= 1e3, F.concat(_fixed(x / 1e3, 2), F.lit(" k")))
            .otherwise(F.translate(_fixed(x, 2), ".", ",")))


def percent(c) -> Column:
    """One decimal and `` %``; null ``-``."""
    x = _col(c).cast("double")
    return F.when(x.isNull(), F.lit("-")).otherwise(F.concat(_fixed(x, 1), F.lit(" %")))


GROUP_SEPARATOR = " "
"""French (Belgium) digit grouping uses a narrow no-break space."""


def cell(c) -> Column:
    """Table-cell text: French grouping, decimal comma, at most two decimals.

    ``1234567.891`` shows ``1 234 567,89`` and ``1234.5`` shows ``1 234,5``
    (the group separator is a narrow no-break space); null stays null.
    """
    x = F.round(_col(c).cast("double"), 2)
    grouped = F.format_number(x, 2)
    trimmed = F.regexp_replace(F.regexp_replace(grouped, r"0+$", ""), r"\.$", "")
    return F.translate(trimmed, ",.", GROUP_SEPARATOR + ",")
