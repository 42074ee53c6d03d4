"""Exact sums of amounts of any size.

No single decimal type holds all numbers that account files may contain.  An
amount is therefore kept as parts by magnitude: a part in band ``b`` stands for
its value times ``10 ** (12 * b)``.  Almost every amount has one part, in band 0.
Sums are kept per band and joined at the end, into the nearest double.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpdata.functions import numbers as N

DIGITS = 12
"""Digits of a band, and decimals of the sum type."""
WHOLE = "decimal(38,0)"
SHORT = 16
"""Characters of amounts that have a single part; a sum type holds the sum of a hundred billion of them."""


def parts(c) -> Column:
    """An amount as ``array<struct<band, value>>``; text that isn't a finite number has one part without a value.

    Commas become dots first, so ``12,5`` reads 12.5 while ``1.234,56`` is unreadable.
    """
    text = N.comma_amount_text(c)
    short = ((F.translate(text, "0123456789+-.", "") == "") & (F.length(text) <= SHORT)
             & (F.length(F.substring_index(text, ".", -1)) <= DIGITS))
    size = F.abs(N.parse_number(text, "double"))
    return (F.when(short, _single(text.try_cast(N.SUM_TYPE)))
            .when((size > 0) & (size < float("inf")), _split(F.lower(text)))
            .otherwise(_single(F.when(size == 0, F.lit(0)).cast(N.SUM_TYPE))))


def _part(band: Column, value: Column) -> Column:
    return F.struct(band.cast("int").alias("band"), value.cast(N.SUM_TYPE).alias("value"))


def _single(value: Column) -> Column:
    return F.array(_part(F.lit(0), value))


def _split(text: Column) -> Column:
    """The digits of a plain number other than 0, cut where the bands meet."""
    mantissa = F.translate(F.substring_index(text, "e", 1), "+-", "")
    power = F.when(F.contains(text, F.lit("e")), F.substring_index(text, "e", -1).try_cast("int")).otherwise(0)
    decimals = F.when(F.contains(mantissa, F.lit(".")), F.length(F.substring_index(mantissa, ".", -1))).otherwise(0)
    last = power - decimals  # the power of ten of the last digit
    band = F.floor(last / DIGITS)
    digits = F.concat(F.translate(mantissa, ".", ""), F.repeat(F.lit("0"), (last - band * DIGITS).cast("int")))
    count = F.ceil(F.length(digits) / DIGITS).cast("int")
    digits = F.lpad(digits, count * DIGITS, F.lit("0"))
    sign = F.when(F.startswith(text, F.lit("-")), F.lit("-")).otherwise(F.lit(""))

    def part(i: Column) -> Column:
        return _part(band + i, F.concat(sign, F.substring(digits, (count - 1 - i) * DIGITS + 1, F.lit(DIGITS))))

    return F.filter(F.transform(F.sequence(F.lit(0), count - 1), part), lambda p: p["value"] != 0)


def exact_sums(rows: DataFrame, keys: Sequence[str], amounts: dict[str, Column]) -> DataFrame:
    """``keys`` and, for each entry of ``amounts``, the exact sum of its readable texts as a double; null without any."""
    def numbered(i: int, amount: Column) -> Column:
        return F.transform(parts(amount), lambda p: F.struct(F.lit(i).alias("i"), p["band"].alias("band"), p["value"].alias("value")))

    each = [numbered(i, c) for i, c in enumerate(amounts.values())]
    sums = (rows.select(*keys, F.inline(F.concat(*each))).groupBy(*keys, "i", "band").agg(F.sum("value").alias("value"))
            .groupBy(*keys).agg(F.collect_list(F.when(F.col("value").isNotNull(), F.struct("i", "band", "value"))).alias("_sums")))

    def total(i: int) -> Column:
        own = F.filter("_sums", lambda p: p["i"] == i)
        return F.when(F.size(own) > 0, joined(own))

    return sums.select(*keys, *[total(i).alias(name) for i, name in enumerate(amounts)])


def joined(sums: Column) -> Column:
    """The nearest double to the total of ``sums``, parts with at most one for each band."""
    down = _digits(sums, -1)
    up = _digits(sums, 1)
    return F.when(up["carry"] >= 0, up["text"].cast("double")).otherwise(-down["text"].cast("double"))


def _digits(sums: Column, sign: int) -> Column:
    """The total times ``sign`` as text, lowest band first worked out; a ``carry`` below 0 means that it is negative."""
    def value(band: Column) -> Column:
        found = F.get(F.filter(sums, lambda p: p["band"] == band), F.lit(0))["value"]
        return (F.coalesce(found, F.lit(0)) * F.lit(sign)).cast(N.SUM_TYPE)

    def add(done: Column, band: Column) -> Column:
        above = value(band + 1)
        decimals = ((above - F.floor(above)).cast("decimal(13,12)") * F.lit(10 ** DIGITS).cast("decimal(13,0)"))
        total = (F.floor(value(band)).cast(WHOLE) + decimals.cast(WHOLE) + done["carry"]).cast(WHOLE)
        own = F.pmod(total, F.lit(10 ** DIGITS).cast("decimal(13,0)")).cast("decimal(12,0)")
        return F.struct(((total - own) / F.lit(10 ** DIGITS).cast("decimal(13,0)")).cast(WHOLE).alias("carry"),
                        F.concat(F.lpad(own.cast("string"), DIGITS, "0"), done["text"]).alias("text"))

    bands = F.transform(sums, lambda p: p["band"])
    lowest = F.array_min(bands) - 1
    start = F.struct(F.lit(0).cast(WHOLE).alias("carry"), F.concat(F.lit("E"), (lowest * DIGITS).cast("string")).alias("text"))
    return F.aggregate(F.sequence(lowest, F.array_max(bands) + 3), start, add)
