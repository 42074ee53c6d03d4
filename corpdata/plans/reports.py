"""Report jobs over gold, joined with the register where a sector or cohort is needed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpdata.functions.numbers import digits
from corpdata.operators import register as R
from corpdata.operators import reports as O
from corpdata.plans import sqlparts as S
from corpdata.plans.accounts import gold_ratios_raw, gold_table
from corpdata.plans.register import cohort, main_activity, silver_table

HISTORY_YEARS = tuple(range(2015, 2025))


def latest_year_kpis(spark: SparkSession, data_dir: str, year: int | None = None) -> DataFrame:
    """Each company's revenue, net result, margin and ROE for its latest gold year."""
    return O.latest_year_kpis(gold_table(spark, data_dir), year)


LATEST_YEAR_KPIS_SQL = f"""WITH {S.GOLD_CTES}
SELECT enterprise, year, chiffre_affaires, resultat_net, marge_nette, roe FROM gold
QUALIFY row_number() OVER (PARTITION BY enterprise ORDER BY year DESC) = 1"""


def kpi_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display labels of the latest-year KPIs."""
    return O.kpi_display(latest_year_kpis(spark, data_dir))


def _money_sql(x: str) -> str:
    def fixed(e, d=2):
        return f"printf('%.{d}f', round(CAST(CAST({e} AS VARCHAR) AS DECIMAL(38,10)), {d}))"
    return (f"CASE WHEN {x} IS NULL THEN '-' "
            f"WHEN abs({x}) >= 1e9 THEN {fixed(f'({x}) / 1e9')} || ' Md' "
            f"WHEN abs({x}) >= 1e6 THEN {fixed(f'({x}) / 1e6')} || ' M' "
            f"WHEN abs({x}) >= 1e3 THEN {fixed(f'({x}) / 1e3')} || ' k' "
            f"ELSE replace({fixed(x)}, '.', ',') END")


def _percent_sql(x: str) -> str:
    return (f"CASE WHEN {x} IS NULL THEN '-' ELSE printf('%.1f', round(CAST(CAST({x} AS VARCHAR) "
            f"AS DECIMAL(38,10)), 1)) || ' %' END")


KPI_DISPLAY_SQL = f"""WITH {S.GOLD_CTES},
k AS (SELECT enterprise, year, chiffre_affaires, resultat_net, marge_nette, roe FROM gold
      QUALIFY row_number() OVER (PARTITION BY enterprise ORDER BY year DESC) = 1)
SELECT enterprise, year, {_money_sql('chiffre_affaires')} AS revenue_label,
  {_money_sql('resultat_net')} AS net_label, {_percent_sql('marge_nette')} AS margin_label,
  {_percent_sql('roe')} AS roe_label
FROM k"""


def financial_history(spark: SparkSession, data_dir: str, years=HISTORY_YEARS) -> DataFrame:
    """Gold transposed: one row per company and metric, one column per year."""
    return O.financial_history(gold_table(spark, data_dir), years)


def _history_sql() -> str:
    from corpdata.operators.accounts import GOLD_METRICS, METRIC_LABELS
    unions = "\n  UNION ALL ".join(
        f"SELECT enterprise, year, '{m}' AS metric, {i + 1} AS pos, "
        f"'{METRIC_LABELS[i].replace(chr(39), chr(39) * 2)}' AS label, {m} AS value FROM gold"
        for i, m in enumerate(GOLD_METRICS))
    cols = ", ".join(f"max(value) FILTER (WHERE year = {y}) AS y{y}" for y in HISTORY_YEARS)
    return (f"WITH {S.GOLD_CTES},\nlong AS ({unions})\n"
            f"SELECT enterprise, metric, CAST(pos AS INTEGER) AS pos, label, {cols}\n"
            "FROM long GROUP BY enterprise, metric, pos, label")


FINANCIAL_HISTORY_SQL = _history_sql()


def income_flow_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income-flow edges of every gold company-year."""
    return O.income_flow_edges(gold_table(spark, data_dir))


INCOME_FLOW_EDGES = """v AS (
  SELECT enterprise, year, coalesce(chiffre_affaires, 0) AS ca,
    greatest(coalesce(achats, 0), 0) AS p, greatest(coalesce(variation_stocks, 0), 0) AS s,
    coalesce(marge_brute, 0) AS mb, coalesce(ebit, 0) AS e, coalesce(resultat_net, 0) AS r
  FROM gold),
w AS (SELECT *, CASE WHEN mb <> 0 THEN mb ELSE ca - p + s END AS m FROM v),
edges AS (
  SELECT enterprise, year, 'Chiffre d''affaires' AS source, 'Achats' AS target, p AS value FROM w
  UNION ALL SELECT enterprise, year, 'Chiffre d''affaires', 'Marge brute', greatest(m, 0) FROM w
  UNION ALL SELECT enterprise, year, 'Marge brute', 'EBIT', e FROM w WHERE e >= 0
  UNION ALL SELECT enterprise, year, 'Marge brute', 'Pertes d''exploitation', -e FROM w WHERE e < 0
  UNION ALL SELECT enterprise, year, 'EBIT', 'Résultat net', r FROM w WHERE e > 0 AND r >= 0
  UNION ALL SELECT enterprise, year, 'Pertes d''exploitation', 'Perte nette', greatest(-r, 0) FROM w WHERE e < 0),
flow AS (SELECT enterprise, year, source, target, CAST(value AS DOUBLE) AS value FROM edges WHERE value > 0)"""

INCOME_FLOW_EDGES_SQL = f"WITH {S.GOLD_CTES}, {INCOME_FLOW_EDGES}\nSELECT * FROM flow"


def revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year revenue change per company."""
    return O.revenue_growth(gold_table(spark, data_dir))


REVENUE_GROWTH_SQL = f"""WITH {S.GOLD_CTES},
g AS (SELECT enterprise, year, chiffre_affaires,
        lag(year) OVER (PARTITION BY enterprise ORDER BY year) AS prev_year,
        lag(chiffre_affaires) OVER (PARTITION BY enterprise ORDER BY year) AS prev_chiffre_affaires
      FROM gold)
SELECT *, (chiffre_affaires - prev_chiffre_affaires) / nullif(abs(prev_chiffre_affaires), 0) * 100 AS growth_pct
FROM g"""


def _main(spark, data_dir):
    return main_activity(spark, data_dir)


def top_revenue_by_sector(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top ten companies by revenue per main NACE code and year."""
    return O.top_revenue_by_sector(gold_table(spark, data_dir), _main(spark, data_dir), k)


TOP_REVENUE_BY_SECTOR_SQL = f"""WITH {S.GOLD_CTES}, {S.SILVER_CTES}, {S.MAIN_ACTIVITY}
SELECT NaceCode, year, CAST(rank AS INTEGER) AS rank, enterprise, chiffre_affaires FROM (
  SELECT m.NaceCode, g.year, g.enterprise, g.chiffre_affaires,
    row_number() OVER (PARTITION BY m.NaceCode, g.year ORDER BY g.chiffre_affaires DESC, g.enterprise) AS rank
  FROM gold g JOIN main_activity m ON m.enterprise_number = g.enterprise) t
WHERE rank <= 10"""


def sector_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per main NACE code and year: companies, totals and median net margin."""
    return O.sector_year_summary(gold_ratios_raw(spark, data_dir), _main(spark, data_dir))


SECTOR_YEAR_SUMMARY_SQL = f"""WITH {S.LATEST_LINES}, {S.GOLD_SUMS}, {S.GOLD_RAW}, {S.SILVER_CTES},
{S.MAIN_ACTIVITY}
SELECT m.NaceCode, any_value(m.NaceLabel) AS NaceLabel, g.year,
  count(DISTINCT g.enterprise) AS n_companies, sum(g.chiffre_affaires) AS revenue_total,
  sum(g.resultat_net) AS net_total, median(g.marge_nette) AS margin_median
FROM gold_raw g JOIN main_activity m ON m.enterprise_number = g.enterprise
WHERE g.enterprise <> '' AND g.year <> 0
GROUP BY m.NaceCode, g.year"""


def sector_margin_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate net-margin quartiles per main NACE code and year."""
    return O.sector_margin_quantiles(gold_ratios_raw(spark, data_dir), _main(spark, data_dir))


def _cohort_details(silver_df: DataFrame) -> DataFrame:
    """Cohort companies with their first legal name and smallest lodging main code."""
    coh = R.cohort_stages(silver_df).filter("lodging_main").select("EnterpriseNumber")
    lodging = F.filter("activities", R.lodging_main())
    details = silver_df.select(
        "EnterpriseNumber",
        F.when(F.size("denominations") > 0, F.col("denominations")[0]["Denomination"])
        .otherwise(F.lit("")).alias("name"),
        F.array_min(F.transform(lodging, lambda a: a["NaceCode"])).alias("NaceCode"))
    return details.join(coh, "EnterpriseNumber", "left_semi")


def sector_cohort_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly gold financials of the lodging cohort, with name and lodging code."""
    coh = _cohort_details(silver_table(spark, data_dir)).withColumn(
        "enterprise", digits("EnterpriseNumber"))
    g = gold_table(spark, data_dir)
    return (coh.join(g, "enterprise")
            .select("EnterpriseNumber", "name", "NaceCode", "year", *O.KPI_COLUMNS))


SECTOR_COHORT_FINANCIALS_SQL = f"""WITH {S.GOLD_CTES}, {S.SILVER_CTES}, {S.COHORT}
SELECT s.EnterpriseNumber,
  CASE WHEN len(s.denominations) > 0 THEN s.denominations[1].Denomination ELSE '' END AS name,
  list_min(list_transform(list_filter(s.activities, lambda a: a.Classification = 'MAIN' AND a.NaceCode IN {S.LODGING_SQL}),
           lambda a: a.NaceCode)) AS NaceCode,
  g.year, g.chiffre_affaires, g.resultat_net, g.marge_nette, g.roe
FROM silver s JOIN cohort c USING (EnterpriseNumber)
JOIN gold g ON g.enterprise = regexp_replace(s.EnterpriseNumber, '[^0-9]', '', 'g')"""


def cohort_income_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income-flow edges of the lodging cohort, summed per year."""
    coh = cohort(spark, data_dir).select(digits("EnterpriseNumber").alias("enterprise"))
    edges = income_flow_edges(spark, data_dir).join(coh, "enterprise", "left_semi")
    return (edges.groupBy("year", "source", "target")
            .agg(F.count_distinct("enterprise").alias("n_companies"),
                 F.sum("value").alias("value_total")))


COHORT_INCOME_FLOWS_SQL = f"""WITH {S.GOLD_CTES}, {INCOME_FLOW_EDGES}, {S.SILVER_CTES}, {S.COHORT}
SELECT year, source, target, count(DISTINCT enterprise) AS n_companies, sum(value) AS value_total
FROM flow WHERE enterprise IN (SELECT regexp_replace(EnterpriseNumber, '[^0-9]', '', 'g') FROM cohort)
GROUP BY 1, 2, 3"""
