"""Yearly company financials ("gold") from landed account lines.

Every company-year is one conditional aggregation over the latest landing of
its files: each metric is ``sum(amount) filter (code = c)``.  That replaces a
pivot plus three joins by one partial (map-side) aggregation and one shuffle.
Repeated codes and amended filings of the same year add up; sums are exact,
whatever the size of the amounts, and do not depend on row order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpdata.functions import exact as X
from corpdata.functions import numbers as N
from corpdata.operators.landings import file_year, latest_landing

# Statement codes: a company-year exists only if it has a line with one of them.
STATEMENT_CODES = ("70", "60", "71", "9901", "9904", "54", "55", "17", "43", "100")
# Single-code metrics, by account code.
CODE_METRICS = {
    "chiffre_affaires": "70",
    "achats": "60",
    "variation_stocks": "71",
    "ebit": "9901",
    "resultat_net": "9904",
    "capital_souscrit": "100",
}
# Metrics that add several codes.
GROUP_METRICS = {
    "fonds_propres": ("10", "11", "12", "13", "14", "15"),
    "tresorerie": ("54", "55"),
    "dettes_financieres": ("17", "43"),
}
GOLD_METRICS = ("chiffre_affaires", "achats", "variation_stocks", "ebit", "resultat_net",
                "fonds_propres", "capital_souscrit", "tresorerie", "dettes_financieres",
                "marge_brute", "marge_nette", "roe", "ratio_liquidite", "taux_endettement")
"""The 14 gold metrics in stored order."""
RATIO_METRICS = ("marge_nette", "roe", "ratio_liquidite", "taux_endettement")
GOLD_KEY = ("enterprise", "year")
GOLD_COLUMNS = GOLD_KEY + GOLD_METRICS

# Display labels of the gold metrics, in stored order.
METRIC_LABELS = ("Chiffre d'affaires", "Achats", "Variation des stocks", "EBIT",
                 "Résultat net", "Fonds propres", "Capital souscrit", "Trésorerie",
                 "Dettes financières", "Marge brute", "Marge nette", "ROE",
                 "Ratio de liquidité", "Taux d'endettement")


SUM_METRICS = {**{m: (c,) for m, c in CODE_METRICS.items()}, **GROUP_METRICS}
"""Account codes added up in each summed metric."""


def account_sums(lines: DataFrame) -> DataFrame:
    """Per company-year: the summed amount of every metric code, 0 when absent.

    ``lines`` are landed lines with ``enterprise_number``, ``file_name``,
    ``code`` and ``value``.  Only company-years with a statement code line,
    readable or not, are kept.
    """
    base = (lines.filter(F.col("code").isin(*metric_codes()))
            .select(F.col("enterprise_number").alias("enterprise"), "file_name", file_year().alias("year"), "code",
                    F.inline(X.parts("value")))
            .filter(F.col("year").isNotNull()))
    aggs = [F.sum(F.when(F.col("code").isin(*codes), F.col("value"))).alias(m) for m, codes in SUM_METRICS.items()]
    aggs.append(F.bool_or(F.col("code").isin(*STATEMENT_CODES)).alias("has_statement"))
    return join_bands(base.groupBy("file_name", *GOLD_KEY, "band").agg(*aggs))


def join_bands(sums: DataFrame) -> DataFrame:
    """Company-years with a statement line, their metrics joined from the exact sums of each band.

    ``sums`` has ``enterprise, year, band``, the summed metrics and
    ``has_statement``, for each file or larger part.  They move once, by
    company-year.  Band 0 alone holds nearly all amounts, so the other
    bands are gathered on the side and the exact join only runs where there are any.
    """
    sums = (sums.repartition(*GOLD_KEY).groupBy(*GOLD_KEY, "band")
            .agg(*[F.sum(m).cast(N.SUM_TYPE).alias(m) for m in SUM_METRICS], F.bool_or("has_statement").alias("has_statement")))
    metrics = list(SUM_METRICS)
    values = F.array(*[F.coalesce(F.col(m), F.lit(0).cast(N.SUM_TYPE)) for m in metrics])
    rows = (sums.groupBy(*GOLD_KEY)
            .agg(*[F.coalesce(F.sum(F.when(F.col("band") == 0, F.col(m))), F.lit(0)).cast(N.SUM_TYPE).alias(m) for m in metrics],
                 F.collect_list(F.when(F.col("band") != 0, F.struct("band", values.alias("values")))).alias("_rest"),
                 F.bool_or("has_statement").alias("_kept"))
            .filter("_kept"))

    def total(base, i):
        rest = F.transform("_rest", lambda r: F.struct(r["band"].alias("band"), F.get(r["values"], i).alias("value")))
        return X.joined(F.concat(F.array(F.struct(F.lit(0).alias("band"), base.alias("value"))), rest))

    exact = F.when(F.size("_rest") > 0, F.transform(F.array(*metrics), total))
    return (rows.withColumn("_exact", exact)
            .select(*GOLD_KEY, *[F.coalesce(F.get("_exact", F.lit(i)), F.col(m).cast("double")).alias(m)
                                 for i, m in enumerate(metrics)]))


def gold_ratios(sums: DataFrame) -> DataFrame:
    """Add margin and the four ratios; a zero denominator gives null."""
    def d(c):
        return F.col(c).cast("double")

    out = sums.withColumn("marge_brute", d("chiffre_affaires") - d("achats")
                          + d("variation_stocks"))
    out = (out.withColumn("marge_nette", N.safe_ratio("resultat_net", "chiffre_affaires", 100.0))
           .withColumn("roe", N.safe_ratio("resultat_net", "fonds_propres", 100.0))
           .withColumn("ratio_liquidite", N.safe_ratio("tresorerie", "dettes_financieres"))
           .withColumn("taux_endettement",
                       N.safe_ratio("dettes_financieres", "fonds_propres", 100.0)))
    return out.select(*GOLD_KEY, *[d(m).alias(m) for m in GOLD_METRICS])


def zero_fill(df: DataFrame, cols=GOLD_METRICS) -> DataFrame:
    """Null, NaN and infinite metric values become 0, as gold stores them."""
    def clean(c):
        x = F.col(c)
        bad = x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
        return F.when(bad, F.lit(0.0)).otherwise(x).alias(c)
    return df.select(*[clean(c) if c in cols else F.col(c) for c in df.columns])


def metric_codes() -> list[str]:
    """Every account code gold reads."""
    return sorted({c for c in CODE_METRICS.values()}
                  | {c for cs in GROUP_METRICS.values() for c in cs} | set(STATEMENT_CODES))


def gold_raw(lines: DataFrame) -> DataFrame:
    """Gold metrics with undefined ratios left null (latest landings only)."""
    needed = F.col("code").isin(*metric_codes())
    return gold_ratios(account_sums(latest_landing(lines, needed)))


def gold_rows(lines: DataFrame) -> DataFrame:
    """Gold company-years as stored: undefined ratios are 0."""
    return zero_fill(gold_raw(lines))


def upsert_keys(df: DataFrame) -> DataFrame:
    """Rows that may be stored: a non-empty company and a non-null, non-zero year."""
    return df.filter((F.col("enterprise") != "") & F.col("year").isNotNull()
                     & (F.col("year") != 0))


def gold_years(lines: DataFrame) -> DataFrame:
    """``enterprise, year`` of every gold row.

    Reads only statement-code lines of the latest landings (no amounts are
    summed), so it is much cheaper than building gold to list its keys.
    """
    stmt = F.col("code").isin(*STATEMENT_CODES)
    kept = latest_landing(lines.select("enterprise_number", "file_name", "landed_at", "code"),
                          stmt)
    years = kept.select(F.col("enterprise_number").alias("enterprise"), file_year().alias("year"))
    return upsert_keys(years).distinct()


def gold_companies(lines: DataFrame) -> DataFrame:
    """``enterprise`` of every company with at least one gold row."""
    return gold_years(lines).select("enterprise").distinct()
