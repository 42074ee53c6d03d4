"""Report tables derived from gold: latest figures, history, flows and sector views."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpdata.functions.display import money, percent
from corpdata.operators.accounts import GOLD_METRICS, METRIC_LABELS

KPI_COLUMNS = ("chiffre_affaires", "resultat_net", "marge_nette", "roe")


def latest_year_kpis(gold: DataFrame, year: int | None = None) -> DataFrame:
    """Revenue, net result, margin and ROE for each company's latest (or a chosen) year.

    The latest year is a ``max_by`` aggregation, not a window, so partial
    aggregation keeps a company with many years from weighing on one task.
    """
    if year is not None:
        return gold.filter(F.col("year") == year).select("enterprise", "year", *KPI_COLUMNS)
    best = (gold.groupBy("enterprise")
            .agg(F.max_by(F.struct("year", *KPI_COLUMNS), "year").alias("_b")))
    return best.select("enterprise", "_b.*")


def kpi_display(kpis: DataFrame) -> DataFrame:
    return kpis.select("enterprise", "year",
                       money("chiffre_affaires").alias("revenue_label"),
                       money("resultat_net").alias("net_label"),
                       percent("marge_nette").alias("margin_label"),
                       percent("roe").alias("roe_label"))


def financial_history(gold: DataFrame, years) -> DataFrame:
    """One row per company and metric, labelled, with one column per year."""
    metrics = F.struct(*GOLD_METRICS)
    companies = gold.groupBy("enterprise").agg(*[F.max(F.when(F.col("year") == y, metrics)).alias(f"y{y}") for y in years])
    rows = [F.struct(F.lit(m).alias("metric"), F.lit(i + 1).alias("pos"), F.lit(label).alias("label"),
                     *[F.col(f"y{y}")[m].alias(f"y{y}") for y in years])
            for i, (m, label) in enumerate(zip(GOLD_METRICS, METRIC_LABELS))]
    return companies.select("enterprise", F.inline(F.array(*rows)))


REVENUE = "Chiffre d'affaires"
PURCHASES = "Achats"
MARGIN = "Marge brute"
EBIT = "EBIT"
OPERATING_LOSS = "Pertes d'exploitation"
NET_RESULT = "Résultat net"
NET_LOSS = "Perte nette"


def income_flow_edges(gold: DataFrame) -> DataFrame:
    """Weighted edges revenue -> purchases/margin -> operating result -> net result."""
    def z(c):
        return F.coalesce(F.col(c), F.lit(0.0))

    ca = z("chiffre_affaires")
    p = F.greatest(z("achats"), F.lit(0.0))
    s = F.greatest(z("variation_stocks"), F.lit(0.0))
    m = F.when(z("marge_brute") != 0, z("marge_brute")).otherwise(ca - p + s)
    e, r = z("ebit"), z("resultat_net")

    def edge(src, dst, value, when=None):
        v = value if when is None else F.when(when, value)
        return F.struct(F.lit(src).alias("source"), F.lit(dst).alias("target"),
                        v.cast("double").alias("value"))

    edges = F.array(
        edge(REVENUE, PURCHASES, p),
        edge(REVENUE, MARGIN, F.greatest(m, F.lit(0.0))),
        edge(MARGIN, EBIT, e, e >= 0),
        edge(MARGIN, OPERATING_LOSS, -e, e < 0),
        edge(EBIT, NET_RESULT, r, (e > 0) & (r >= 0)),
        edge(OPERATING_LOSS, NET_LOSS, F.greatest(-r, F.lit(0.0)), e < 0),
    )
    return (gold.select("enterprise", "year", F.inline(edges))
            .filter(F.col("value") > 0))


def revenue_growth(gold: DataFrame) -> DataFrame:
    """Revenue change against the company's previous gold year."""
    w = Window.partitionBy("enterprise").orderBy("year")
    prev = F.lag(F.struct("year", "chiffre_affaires")).over(w)
    out = gold.select("enterprise", "year", "chiffre_affaires", prev.alias("_p"))
    pv = F.col("_p.chiffre_affaires")
    return out.select("enterprise", "year", "chiffre_affaires",
                      F.col("_p.year").alias("prev_year"), pv.alias("prev_chiffre_affaires"),
                      F.when(pv != 0, (F.col("chiffre_affaires") - pv) / F.abs(pv) * 100)
                      .alias("growth_pct"))


def by_main_code(gold: DataFrame, main: DataFrame) -> DataFrame:
    """Gold rows repeated for each main NACE code of their company."""
    codes = main.select(F.col("enterprise_number").alias("enterprise"), "NaceCode", "NaceLabel")
    return gold.join(codes, "enterprise")


def top_revenue_by_sector(gold: DataFrame, main: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` companies by revenue per main NACE code and year.

    ``row_number() <= k`` is planned as a window group limit, applied before the
    shuffle as well, so a huge sector sends only its local top-k rows.
    """
    g = by_main_code(gold, main)
    w = Window.partitionBy("NaceCode", "year").orderBy(F.desc("chiffre_affaires"), "enterprise")
    return (g.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("NaceCode", "year", F.col("rank").cast("int"), "enterprise",
                    "chiffre_affaires"))


def sector_year_summary(gold_raw: DataFrame, main: DataFrame) -> DataFrame:
    g = by_main_code(gold_raw, main)
    return (g.groupBy("NaceCode", "year")
            .agg(F.first("NaceLabel", ignorenulls=True).alias("NaceLabel"),
                 F.count_distinct("enterprise").alias("n_companies"),
                 F.sum("chiffre_affaires").alias("revenue_total"),
                 F.sum("resultat_net").alias("net_total"),
                 F.median("marge_nette").alias("margin_median"))
            .select("NaceCode", "NaceLabel", "year", "n_companies", "revenue_total",
                    "net_total", "margin_median"))


def sector_margin_quantiles(gold_raw: DataFrame, main: DataFrame,
                            accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of net margin per main NACE code and year.

    ``percentile_approx`` keeps a bounded sketch per group (rank error at most
    n / accuracy) and returns values of the group.
    """
    g = by_main_code(gold_raw, main).filter(F.col("marge_nette").isNotNull())
    q = F.percentile_approx("marge_nette", [0.25, 0.5, 0.75], accuracy)
    return (g.groupBy("NaceCode", "year")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("NaceCode", "year", "n", F.col("_q")[0].alias("p25"),
                    F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75")))
