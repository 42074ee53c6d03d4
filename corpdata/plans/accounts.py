"""Jobs over landed annual-account lines: gold financials and line-quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpdata.functions.exact import exact_sums
from corpdata.operators import accounts as A
from corpdata.operators import landings as L
from corpdata.operators.merge import upsert_parts
from corpdata.plans import sqlparts as S
from corpdata.sources.store import Warehouse
from corpdata.sources.tables import read_table

LINE_COLUMNS = ["enterprise_number", "file_name", "line_no", "code", "value", "landed_at"]


def filing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "filing_line").select(*LINE_COLUMNS)


# ---------------------------------------------------------------- gold

def gold_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold company-years computed from all landed lines (not stored)."""
    return A.upsert_keys(A.gold_rows(filing_lines(spark, data_dir)))


def gold_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold from the landed lines and upsert it by (enterprise, year).

    Stored company-years absent from this run stay.  Only years in which a row
    changed are written again; a rerun after a stop gives the same rows and
    never reads a half-written version.
    """
    return upsert_parts(Warehouse.for_data(spark, data_dir), "gold", gold_table(spark, data_dir),
                  A.GOLD_KEY, "year")


GOLD_BUILD_SQL = f"WITH {S.GOLD_CTES}\nSELECT * FROM gold"


def gold_ratios_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold metrics with undefined ratios left null, for analysis."""
    return A.upsert_keys(A.gold_raw(filing_lines(spark, data_dir)))


GOLD_RATIOS_RAW_SQL = (f"WITH {S.LATEST_LINES}, {S.GOLD_SUMS}, {S.GOLD_RAW}\n"
                       "SELECT * FROM gold_raw WHERE enterprise <> '' AND year <> 0")


# ---------------------------------------------------------------- line reports

def filing_code_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """One value per (filing, code), the last line winning."""
    return L.code_values(L.latest_landing(filing_lines(spark, data_dir)))


FILING_CODE_VALUES_SQL = f"""WITH {S.LATEST_LINES},
kept AS (SELECT enterprise_number, file_name, {S.strip_sql('code')} AS code, line_no, value
         FROM latest_lines WHERE line_no >= 1),
best AS (SELECT enterprise_number, file_name, code, arg_max_null(value, line_no) AS value,
                max(line_no) AS line_no
         FROM kept GROUP BY 1, 2, 3)
SELECT enterprise_number, file_name, code, line_no, value,
       {S.plain_number_sql('value')} AS amount,
       (coalesce({S.strip_sql('value')} <> '', false) AND {S.plain_number_sql('value')} IS NULL) AS is_text
FROM best"""


def filing_lines_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the latest landing of every file into one long table, by year."""
    compact = L.compact_lines(filing_lines(spark, data_dir)).hint("rebalance", F.col("year"))  # few files for each year
    return Warehouse.for_data(spark, data_dir).write(compact, "filing_lines", ["year"])


FILING_LINES_COMPACT_SQL = f"""WITH {S.LATEST_LINES}
SELECT enterprise_number, {S.FILE_YEAR} AS year,
  CASE WHEN regexp_matches(file_name, '^[0-9]{{4}}_(.*)\\.csv$')
       THEN regexp_extract(file_name, '^[0-9]{{4}}_(.*)\\.csv$', 1) END AS reference,
  line_no, code, value,
  TRY_CAST(round({S.amount_sql('value', 'DECIMAL(38,10)')}, 2) AS DECIMAL(20,2)) AS amount,
  landed_at
FROM latest_lines"""


def amended_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company-years filed under several references, whose amounts gold adds up."""
    lines = filing_lines(spark, data_dir)
    files = L.with_file_parts(lines.select(*L.FILE_KEY).distinct()).filter(F.col("year").isNotNull())
    amended = (files.groupBy("enterprise_number", "year")
               .agg(F.count_distinct("reference").cast("int").alias("n_filings"),
                    F.array_sort(F.collect_set("reference")).alias("references"))
               .filter(F.col("n_filings") >= 2))
    key = ["enterprise_number", "year"]
    last = amended.select(*key, F.element_at("references", -1).alias("_last"))
    revenue = L.with_file_parts(L.latest_landing(lines, F.col("code") == "70")).join(last, key)
    sums = exact_sums(revenue, key, {"revenue_summed": F.col("value"),
                                     "revenue_last": F.when(F.col("reference") == F.col("_last"), F.col("value"))})
    return amended.join(sums, key, "left").fillna(0.0, ["revenue_summed", "revenue_last"])


AMENDED_FILINGS_SQL = f"""WITH {S.LATEST_LINES},
per_file AS (
  SELECT enterprise_number, {S.FILE_YEAR} AS year,
         regexp_extract(file_name, '^[0-9]{{4}}_(.*)\\.csv$', 1) AS reference,
         sum({S.amount_sql('value')}) FILTER (WHERE code = '70') AS rev
  FROM latest_lines WHERE {S.FILE_YEAR} IS NOT NULL GROUP BY 1, 2, 3)
SELECT enterprise_number, year, CAST(count(DISTINCT reference) AS INTEGER) AS n_filings,
       list_sort(list(DISTINCT reference)) AS references,
       CAST(coalesce(sum(rev), 0) AS DOUBLE) AS revenue_summed,
       CAST(coalesce(arg_max_null(rev, reference), 0) AS DOUBLE) AS revenue_last
FROM per_file GROUP BY 1, 2 HAVING count(DISTINCT reference) >= 2"""


def malformed_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account code, lines whose value cannot be read as an amount."""
    return L.malformed_amounts(filing_lines(spark, data_dir))


MALFORMED_AMOUNTS_SQL = f"""WITH {S.LATEST_LINES}
SELECT code, count(*) AS n_lines,
       count(*) FILTER (WHERE {S.amount_sql('value')} IS NULL) AS n_malformed,
       count(*) FILTER (WHERE {S.strip_sql('value')} = '') AS n_blank
FROM latest_lines
WHERE line_no >= 1 AND coalesce(code, '') NOT IN ('Entity name', 'Accounting period end date')
GROUP BY code HAVING count(*) FILTER (WHERE {S.amount_sql('value')} IS NULL) > 0"""


def relanded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files landed more than once and whether the last landing changed a line."""
    return L.relanded_files(filing_lines(spark, data_dir))


RELANDED_FILES_SQL = """WITH files AS (
  SELECT enterprise_number, file_name, CAST(count(DISTINCT landed_at) AS INTEGER) AS n_landings,
         min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
  FROM filing_line GROUP BY 1, 2 HAVING count(DISTINCT landed_at) >= 2),
a AS (SELECT DISTINCT f.enterprise_number, f.file_name, line_no, code, value FROM filing_line f
      JOIN files USING (enterprise_number, file_name) WHERE landed_at = first_landed_at),
b AS (SELECT DISTINCT f.enterprise_number, f.file_name, line_no, code, value FROM filing_line f
      JOIN files USING (enterprise_number, file_name) WHERE landed_at = last_landed_at),
diff AS (SELECT enterprise_number, file_name FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
         UNION SELECT enterprise_number, file_name FROM (SELECT * FROM b EXCEPT SELECT * FROM a))
SELECT files.*, EXISTS (SELECT 1 FROM diff WHERE diff.enterprise_number = files.enterprise_number
                        AND diff.file_name = files.file_name) AS changed
FROM files"""


def late_filings(spark: SparkSession, data_dir: str, threshold_days: int = 365) -> DataFrame:
    """Files whose first landing came more than a year after their period end."""
    return L.late_filings(filing_lines(spark, data_dir), threshold_days)


LATE_FILINGS_SQL = """WITH firsts AS (
  SELECT *, min(landed_at) OVER (PARTITION BY enterprise_number, file_name) AS first_landed_at
  FROM filing_line),
per_file AS (
  SELECT enterprise_number, file_name, any_value(first_landed_at) AS first_landed_at,
         arg_max_null(value, line_no) FILTER (WHERE code = 'Accounting period end date') AS pe
  FROM firsts WHERE landed_at = first_landed_at GROUP BY 1, 2),
dated AS (SELECT *, TRY_CAST(try_strptime(pe, '%Y-%m-%d') AS DATE) AS period_end FROM per_file)
SELECT enterprise_number, file_name, period_end, first_landed_at,
       CAST(date_diff('day', period_end, CAST(timezone('UTC', first_landed_at) AS DATE)) AS INTEGER) AS days_late
FROM dated
WHERE date_diff('day', period_end, CAST(timezone('UTC', first_landed_at) AS DATE)) > 365"""


def distinct_filers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct companies with a landed filing per accounting year."""
    return L.distinct_filers_approx(filing_lines(spark, data_dir))


def gold_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold maintained from the landed lines read as a stream."""
    from corpdata.streaming.gold import gold_stream as run
    return run(spark, data_dir)
