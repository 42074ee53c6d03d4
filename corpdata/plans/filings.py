"""Deposit, filing-KPI, listing-health and work-ledger jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpdata.functions.dates import utc_date
from corpdata.functions.exact import exact_sums
from corpdata.functions.numbers import digits
from corpdata.operators import accounts as A
from corpdata.operators import filings as O
from corpdata.operators import landings as L
from corpdata.operators import ledger as G
from corpdata.operators import register as R
from corpdata.operators.downloads import FileStore, newest_contents
from corpdata.operators.merge import upsert_parts
from corpdata.plans import sqlparts as S
from corpdata.plans.accounts import filing_lines, gold_table
from corpdata.plans.register import cohort, silver_table
from corpdata.sources.files import read_written_csv, write_files
from corpdata.sources.store import Warehouse
from corpdata.sources.tables import read_table


def _responses(spark, data_dir):
    return read_table(spark, data_dir, "api_response")


# ---------------------------------------------------------------- deposits

def deposits_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per deposit, the copy from the latest successful listing."""
    return O.deposits_current(_responses(spark, data_dir))


DEPOSITS_CURRENT = """deposits AS (
  SELECT d.id, d.enterpriseNumber AS enterprise_number, d.reference,
    CAST(try_strptime(d.periodEndDate, '%Y-%m-%d') AS DATE) AS period_end,
    d.periodEndDateYear AS year,
    CAST(try_strptime(d.depositDate, '%Y-%m-%d') AS DATE) AS deposit_date,
    d.migration, d.language, d.modelType AS model_type, fetched_at
  FROM (SELECT fetched_at, unnest(j.content) AS d FROM (
          SELECT fetched_at, from_json(body, '{"content": [{"id": "VARCHAR", "enterpriseNumber": "VARCHAR",
            "reference": "VARCHAR", "periodEndDate": "VARCHAR", "periodEndDateYear": "INTEGER",
            "depositDate": "VARCHAR", "migration": "BOOLEAN", "language": "VARCHAR",
            "modelType": "VARCHAR"}]}') AS j
          FROM api_response
          WHERE source = 'deposits' AND http_status = 200 AND json_valid(body)
            AND json_type(body) = 'OBJECT' AND json_type(body, '$.content') = 'ARRAY') x) y
  QUALIFY row_number() OVER (PARTITION BY d.id ORDER BY fetched_at DESC) = 1
)"""

DEPOSITS_CURRENT_SQL = f"WITH {DEPOSITS_CURRENT}\nSELECT * FROM deposits"


def deposit_download_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """PDF and CSV download items for each company's ten latest deposits from 2021."""
    return O.download_plan(deposits_current(spark, data_dir))


DOWNLOAD_PLAN = """plan AS (
  SELECT enterprise_number, id, reference, year, CAST(rank AS INTEGER) AS rank, k.kind,
    CASE WHEN k.kind = 'csv' THEN 'csv/' || enterprise_number || '/' || year || '_' || reference || '.csv'
         ELSE 'pdfs/' || enterprise_number || '/' || year || '_' || reference || '.pdf' END AS path
  FROM (SELECT *, row_number() OVER (PARTITION BY enterprise_number ORDER BY period_end DESC NULLS LAST,
               deposit_date DESC NULLS LAST, id ASC NULLS LAST) AS rank FROM deposits) r,
       (SELECT 'pdf' AS kind UNION ALL SELECT 'csv') k
  WHERE rank <= 10 AND year >= 2021 AND (k.kind = 'pdf' OR NOT coalesce(migration, false))
)"""

DEPOSIT_DOWNLOAD_PLAN_SQL = f"WITH {DEPOSITS_CURRENT}, {DOWNLOAD_PLAN}\nSELECT * FROM plan"


def filing_kpis_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-filing KPIs of every planned CSV filing that has landed lines."""
    plan = deposit_download_plan(spark, data_dir)
    csv_files = (plan.filter(F.col("kind") == "csv")
                 .select("enterprise_number",
                         F.concat(F.col("year").cast("string"), F.lit("_"), F.col("reference"),
                                  F.lit(".csv")).alias("file_name")))
    values = L.code_values(L.latest_landing(filing_lines(spark, data_dir), files=csv_files))
    return O.filing_kpis(plan, values)


def land_filing_downloads(spark: SparkSession, data_dir: str, plan: DataFrame) -> DataFrame:
    """Land the valid downloads whose path is in ``plan``; returns the store as written."""
    downloads = O.valid_downloads(read_table(spark, data_dir, "filing_payload"))
    planned = downloads.select("path", "fetched_at").join(plan.select("path", "kind").distinct(), "path")
    store = FileStore(Warehouse.for_data(spark, data_dir), "filing_downloads")
    return store.land(planned, newest_contents(downloads)).select("path", "kind", "fetched_at", "n_bytes", "content")


def filing_payload_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land planned CSV and PDF downloads in a store keyed by path, newer ones replacing older ones."""
    return land_filing_downloads(spark, data_dir, deposit_download_plan(spark, data_dir))


LANDED_DOWNLOADS = """landed AS (
  SELECT path, kind, fetched_at, CAST(octet_length(content) AS BIGINT) AS n_bytes, content
  FROM filing_payload JOIN (SELECT DISTINCT path, kind FROM plan) p USING (path)
  WHERE http_status NOT BETWEEN 400 AND 599 AND content IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY path ORDER BY fetched_at DESC, content DESC) = 1)"""

FILING_PAYLOAD_LANDING_SQL = f"WITH {DEPOSITS_CURRENT}, {DOWNLOAD_PLAN}, {LANDED_DOWNLOADS}\nSELECT * FROM landed"


def gold_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly company financials from the landed CSV files alone.

    Each landed CSV is written as a file under its path; company and year are
    read from the paths.  Every line counts, since a path holds one download.
    The result is merged by company and year into its own table, apart from the
    gold that is built from ``filing_line``.
    """
    wh = Warehouse.for_data(spark, data_dir)
    files = filing_payload_landing(spark, data_dir).filter(F.col("kind") == "csv")
    folder = wh.table_dir("filing_files")
    lines = read_written_csv(wh.write(write_files(files, folder), "filing_file_names"), folder)
    gold = A.upsert_keys(A.zero_fill(A.gold_ratios(A.account_sums(lines))))
    return upsert_parts(wh, "gold_from_files", gold, A.GOLD_KEY, "year")


def _field_sql(group: int) -> str:
    field = '("(?:[^"]|"")*"|[^,]*)'
    text = f"nullif(regexp_extract(line, '^{field}(?:,{field})?', {group}), '')"
    return (f"CASE WHEN starts_with({text}, '\"') THEN replace({text}[2:-2], '\"\"', '\"') ELSE {text} END")


GOLD_FROM_FILES_SQL = f"""WITH {DEPOSITS_CURRENT}, {DOWNLOAD_PLAN}, {LANDED_DOWNLOADS},
file_lines AS (SELECT path, rtrim(unnest(string_split(decode(content, 'replace'), chr(10))), chr(13)) AS line
               FROM landed WHERE kind = 'csv'),
latest_lines AS (
  SELECT regexp_extract(path, 'csv/([0-9]{{10}})/', 1) AS enterprise_number,
    regexp_extract(path, '[^/]+$') AS file_name, {_field_sql(1)} AS code, {_field_sql(2)} AS value
  FROM file_lines WHERE line <> '' AND regexp_matches(path, 'csv/[0-9]{{10}}/[0-9]{{4}}_')),
{S.GOLD_SUMS}, {S.GOLD_RAW}, {S.GOLD}
SELECT * FROM gold"""


def filing_kpis_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the planned downloads and the planned CSV filings' lines, then compute their KPIs.

    The line store keeps one landing per path; a later landing of the same path
    replaces the earlier one, never the other way round.  KPIs are read back
    from the stored version, so the landed lines are computed once.
    """
    # The plan (at most ten deposits per company) is used several times below;
    # checkpointing it parses the listings once and cuts the lineage.
    plan = deposit_download_plan(spark, data_dir).checkpoint()
    land_filing_downloads(spark, data_dir, plan)
    files = (plan.filter(F.col("kind") == "csv")
             .select("enterprise_number", "path",
                     F.concat(F.col("year").cast("string"), F.lit("_"), F.col("reference"),
                              F.lit(".csv")).alias("file_name"))
             .dropDuplicates(["path"]))
    lines = filing_lines(spark, data_dir)

    def landed(due: DataFrame) -> DataFrame:
        names = due.join(files, "path").select("path", *L.FILE_KEY, "landed_at")
        return (lines.join(names, [*L.FILE_KEY, "landed_at"])
                .dropDuplicates()  # where the join has brought a landing's lines together
                .select("path", "landed_at", "line_no", "code", "value"))

    landings = lines.select(*L.FILE_KEY, "landed_at").distinct().join(files, L.FILE_KEY).select("path", "landed_at")
    store = FileStore(Warehouse.for_data(spark, data_dir), "filing_store", stamp="landed_at").land(landings, landed)
    planned = store.join(files, "path", "left_semi")
    return O.filing_kpis(plan, L.code_values(planned, ["path"]), ["path"])


def _kpi_sql(lines: str) -> str:
    codes = O.KPI_NUMERIC_CODES

    def v(c):
        return (f"(CASE WHEN bool_or(code = '{c}') THEN max(amount) FILTER (WHERE code = '{c}') "
                "ELSE 0 END)")

    cols = ",\n    ".join(f"{v(c)} AS \"c{c}\"" for c in codes)
    return f"""{DEPOSITS_CURRENT}, {DOWNLOAD_PLAN}, {lines},
items AS (SELECT DISTINCT enterprise_number, year, reference, year || '_' || reference || '.csv' AS file_name
          FROM plan WHERE kind = 'csv'),
kept AS (SELECT enterprise_number, file_name, {S.strip_sql('code')} AS code, line_no, value
         FROM latest_lines WHERE line_no >= 1),
vals AS (SELECT enterprise_number, file_name, code, arg_max_null(value, line_no) AS value
         FROM kept GROUP BY 1, 2, 3),
typed AS (SELECT *, {S.plain_number_sql('value')} AS amount,
            coalesce({S.strip_sql('value')} <> '', false) AND {S.plain_number_sql('value')} IS NULL AS is_text
          FROM vals),
per_file AS (
  SELECT enterprise_number, file_name,
    max(value) FILTER (WHERE code = 'Entity name') AS entity,
    max(value) FILTER (WHERE code = 'Accounting period end date') AS period_end,
    {cols}
  FROM typed GROUP BY 1, 2
  HAVING NOT coalesce(bool_or(code IN ({", ".join(f"'{c}'" for c in codes)}) AND is_text), false)),
k AS (SELECT i.enterprise_number, i.year, i.reference, p.entity, p.period_end,
    "c70" AS ca, "c70" - "c60" AS mb, "c9901" + "c630" AS ebitda, "c9901" AS ebit, "c9904" AS rn,
    "c54/58" AS tres, "c17" + "c43" AS dettes, "c10/15" AS fp, "c20/58" AS ta
  FROM items i JOIN per_file p USING (enterprise_number, file_name))"""


KPI_CTES = _kpi_sql(S.LATEST_LINES)
"""CTEs ending in ``k``: per-filing code values of the planned CSV filings."""

KPI_ROWS = """SELECT enterprise_number, year, reference, entity, period_end,
  ca AS chiffre_affaires, mb AS marge_brute, ebitda, ebit, rn AS resultat_net,
  round_even(mb / nullif(ca, 0) * 100, 2) AS taux_marge_brute,
  round_even(ebitda / nullif(ca, 0) * 100, 2) AS taux_ebitda,
  round_even(rn / nullif(ca, 0) * 100, 2) AS marge_nette,
  tres AS tresorerie, dettes AS dettes_fin, dettes - tres AS dette_nette,
  fp AS fonds_propres, ta AS total_actif, round_even(fp / nullif(ta, 0) * 100, 2) AS autonomie_fin
FROM k"""

FILING_KPIS_BUILD_SQL = f"WITH {KPI_CTES}\n{KPI_ROWS}"


FILING_PATH = r"(?s)^csv/([0-9]{10})/([0-9]{4})_(.*)\.csv$"
"""Where a filing's CSV body lands: company, year and reference."""


def filing_kpis_from_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPIs of each planned CSV filing from the newest valid download of its body, without landing anything."""
    plan = deposit_download_plan(spark, data_dir)
    downloads = O.valid_downloads(read_table(spark, data_dir, "filing_payload").filter(F.col("path").rlike(FILING_PATH)))
    newest = downloads.groupBy("path").agg(F.max("fetched_at").alias("fetched_at"))
    planned = newest.join(plan.filter(F.col("kind") == "csv").select("path"), "path", "left_semi")

    def part(i: int) -> Column:
        return F.regexp_extract("path", FILING_PATH, i)

    files = newest_contents(downloads)(planned).select(part(1).alias("enterprise_number"), part(2).cast("int").alias("year"),
                                                       part(3).alias("reference"), "content")
    lines = O.body_lines(files).withColumn("file_name", F.concat_ws("_", "year", F.concat("reference", F.lit(".csv"))))
    items = lines.select("enterprise_number", "year", "reference", F.lit("csv").alias("kind")).distinct()
    return O.filing_kpis(items, L.code_values(lines))


BODY_LINES = f"""{LANDED_DOWNLOADS},
file_lines AS (SELECT path, rtrim(unnest(lines), chr(13)) AS line, generate_subscripts(lines, 1) - 1 AS line_no
               FROM (SELECT path, string_split(decode(content, 'replace'), chr(10)) AS lines FROM landed WHERE kind = 'csv')),
latest_lines AS (
  SELECT regexp_extract(path, '^csv/([0-9]{{10}})/', 1) AS enterprise_number, regexp_extract(path, '[^/]+$') AS file_name,
    line_no, {_field_sql(1)} AS code, {_field_sql(2)} AS value
  FROM file_lines WHERE trim(line) <> '')"""

FILING_KPIS_FROM_BODIES_SQL = f"WITH {_kpi_sql(BODY_LINES)}\n{KPI_ROWS}"


def filing_kpi_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company, the filing KPI history by year descending."""
    return O.kpi_history(filing_kpis_table(spark, data_dir))


FILING_KPI_HISTORY_SQL = f"""WITH {KPI_CTES},
kpis AS (SELECT enterprise_number, year, reference, entity, period_end,
  ca AS chiffre_affaires, ebitda, rn AS resultat_net,
  round_even(rn / nullif(ca, 0) * 100, 2) AS marge_nette,
  round_even(fp / nullif(ta, 0) * 100, 2) AS autonomie_fin FROM k)
SELECT *, CAST(row_number() OVER (PARTITION BY enterprise_number ORDER BY year DESC, reference) AS INTEGER) AS pos
FROM kpis"""


def gold_kpi_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold against filing KPIs per company-year, flagging where the models disagree."""
    g = gold_table(spark, data_dir).select(
        "enterprise", "year", F.col("chiffre_affaires").alias("gold_revenue"),
        F.col("resultat_net").alias("gold_net"), F.col("fonds_propres").alias("gold_equity"),
        F.lit(True).alias("in_gold"))
    kpis = filing_kpis_table(spark, data_dir).withColumnRenamed("enterprise_number", "enterprise")
    k = exact_sums(kpis, ["enterprise", "year"], {
        "kpi_revenue": F.col("chiffre_affaires").cast("string"), "kpi_net": F.col("resultat_net").cast("string"),
        "kpi_equity": F.col("fonds_propres").cast("string")}).withColumn("in_kpis", F.lit(True))
    j = g.join(k, ["enterprise", "year"], "full")
    diff = F.col("gold_revenue") - F.col("kpi_revenue")
    both = F.coalesce(F.col("in_gold"), F.lit(False)) & F.coalesce(F.col("in_kpis"), F.lit(False))
    agree = both & F.coalesce((F.abs(diff) <= 0.01)
                              & (F.abs(F.col("gold_net") - F.col("kpi_net")) <= 0.01), F.lit(False))
    return j.select("enterprise", "year",
                    F.coalesce("in_gold", F.lit(False)).alias("in_gold"),
                    F.coalesce("in_kpis", F.lit(False)).alias("in_kpis"),
                    "gold_revenue", "kpi_revenue", "gold_net", "kpi_net", "gold_equity",
                    "kpi_equity", diff.alias("revenue_diff"), agree.alias("agree"))


GOLD_KPI_RECONCILIATION_SQL = f"""WITH {S.GOLD_CTES},
{KPI_CTES.replace(S.LATEST_LINES + ',', '')},
kpis AS (SELECT enterprise_number AS enterprise, year,
       CAST(sum(CAST(ca AS DECIMAL(38,12))) AS DOUBLE) AS kpi_revenue,
       CAST(sum(CAST(rn AS DECIMAL(38,12))) AS DOUBLE) AS kpi_net,
       CAST(sum(CAST(fp AS DECIMAL(38,12))) AS DOUBLE) AS kpi_equity FROM k GROUP BY 1, 2)
SELECT coalesce(g.enterprise, k.enterprise) AS enterprise, coalesce(g.year, k.year) AS year,
  g.enterprise IS NOT NULL AS in_gold, k.enterprise IS NOT NULL AS in_kpis,
  g.chiffre_affaires AS gold_revenue, k.kpi_revenue, g.resultat_net AS gold_net, k.kpi_net,
  g.fonds_propres AS gold_equity, k.kpi_equity,
  g.chiffre_affaires - k.kpi_revenue AS revenue_diff,
  coalesce(g.enterprise IS NOT NULL AND k.enterprise IS NOT NULL
    AND abs(g.chiffre_affaires - k.kpi_revenue) <= 0.01 AND abs(g.resultat_net - k.kpi_net) <= 0.01, false) AS agree
FROM gold g FULL JOIN kpis k ON g.enterprise = k.enterprise AND g.year = k.year"""


def response_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved listing responses per source, UTC fetch day and outcome."""
    r = _responses(spark, data_dir)
    outcome = O.listing_outcome(F.col("source"), F.col("http_status"), F.col("content_type"),
                                F.col("body"))
    return (r.select("source", utc_date("fetched_at").alias("day"), outcome.alias("outcome"),
                     "enterprise_number")
            .groupBy("source", "day", "outcome")
            .agg(F.count(F.lit(1)).alias("n_responses"),
                 F.count_distinct("enterprise_number").alias("n_companies")))


RESPONSE_HEALTH_SQL = """WITH o AS (
  SELECT source, CAST(timezone('UTC', fetched_at) AS DATE) AS day, enterprise_number,
    CASE WHEN http_status <> 200 THEN 'http_error'
         WHEN NOT contains(coalesce(content_type, ''), 'application/json')
              OR NOT coalesce(json_valid(body), false) OR json_type(body) <> 'OBJECT' THEN 'not_json'
         WHEN coalesce(json_array_length(body, CASE WHEN source = 'deposits' THEN '$.content' ELSE '$.statutes' END), 0) = 0 THEN 'empty'
         ELSE 'ok' END AS outcome
  FROM api_response)
SELECT source, day, outcome, count(*) AS n_responses, count(DISTINCT enterprise_number) AS n_companies
FROM o GROUP BY 1, 2, 3"""


# ---------------------------------------------------------------- ledger

def _attempts(spark, data_dir):
    return read_table(spark, data_dir, "fetch_attempt")


def attempt_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each worker attempt classified done, no_data, pending, running or error."""
    return G.attempt_outcomes(_attempts(spark, data_dir))


ATTEMPT_OUTCOMES = """outcomes AS (
  SELECT EnterpriseNumber, seq, worker, started_at, outcome,
         CASE WHEN outcome = 'error' THEN message END AS error_message
  FROM (SELECT *, CASE WHEN NOT finished THEN 'running'
                       WHEN http_status = 429 THEN 'pending'
                       WHEN http_status = 400 THEN 'no_data'
                       WHEN http_status IS NOT NULL OR message IS NOT NULL THEN
                            CASE WHEN worker = 'statutes' THEN 'error' END
                       WHEN coalesce(n_results, 0) > 0 THEN 'done'
                       ELSE 'no_data' END AS outcome
        FROM (SELECT DISTINCT * FROM fetch_attempt) a) b
)"""

ATTEMPT_OUTCOMES_SQL = f"WITH {ATTEMPT_OUTCOMES}\nSELECT * FROM outcomes"


def ledger_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current ledger computed from the seeded cohort and the attempt log (not stored)."""
    seed = cohort(spark, data_dir)
    outcomes = attempt_outcomes(spark, data_dir).join(seed, "EnterpriseNumber", "left_semi")
    return G.apply_outcomes(seed, G.fold_outcomes(outcomes))


def ledger_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold the attempt log into each ledger company's status; store the ledger."""
    return Warehouse.for_data(spark, data_dir).write(ledger_table(spark, data_dir), "ledger")


LEDGER = """ledger AS (
  SELECT c.EnterpriseNumber,
    CASE WHEN f.first_seq IS NOT NULL THEN f.first_outcome ELSE coalesce(f.last_outcome, 'pending') END AS Status,
    CASE WHEN f.first_seq IS NOT NULL THEN f.first_error END AS Error,
    CAST(coalesce(f.n, 0) AS INTEGER) AS n_attempts
  FROM cohort c LEFT JOIN (
    SELECT EnterpriseNumber,
      min(seq) FILTER (WHERE outcome IN ('done', 'no_data', 'error')) AS first_seq,
      arg_min_null(outcome, seq) FILTER (WHERE outcome IN ('done', 'no_data', 'error')) AS first_outcome,
      arg_min_null(error_message, seq) FILTER (WHERE outcome IN ('done', 'no_data', 'error')) AS first_error,
      arg_max_null(outcome, seq) FILTER (WHERE outcome IS NOT NULL) AS last_outcome,
      count(DISTINCT seq) AS n
    FROM outcomes GROUP BY 1) f USING (EnterpriseNumber)
)"""

LEDGER_CTES = f"{S.SILVER_CTES}, {S.COHORT}, {ATTEMPT_OUTCOMES}, {LEDGER}"

LEDGER_REFRESH_SQL = f"WITH {LEDGER_CTES}\nSELECT * FROM ledger"


def ledger_claim(spark: SparkSession, data_dir: str, n: int = 100, stored: bool = False) -> DataFrame:
    """Claim the next ``n`` pending companies (smallest numbers) and store the ledger.

    With ``stored`` the claim works on the ledger as last stored, so it skips
    the companies of earlier claims; else the ledger is folded anew from the
    attempt log first.
    """
    wh = Warehouse.for_data(spark, data_dir)
    ledger = wh.read("ledger") if stored else None
    if ledger is None:
        ledger = ledger_table(spark, data_dir)
    claimed = wh.write(G.claim(ledger.select(*G.LEDGER_COLUMNS), n), "ledger")
    return claimed.select("EnterpriseNumber", "Status", "Error", "claimed")


LEDGER_CLAIM_SQL = f"""WITH {LEDGER_CTES},
picked AS (SELECT EnterpriseNumber FROM ledger WHERE Status = 'pending' ORDER BY EnterpriseNumber LIMIT 100)
SELECT EnterpriseNumber, CASE WHEN p IS NOT NULL THEN 'running' ELSE Status END AS Status, Error,
       p IS NOT NULL AS claimed
FROM ledger LEFT JOIN (SELECT EnterpriseNumber, true AS p FROM picked) USING (EnterpriseNumber)"""


def ledger_handout(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Hand out the whole pending backlog in claims of ``n`` companies and store the ledger."""
    wh = Warehouse.for_data(spark, data_dir)
    handed = wh.write(G.hand_out(ledger_refresh(spark, data_dir), n), "ledger")
    return handed.select("EnterpriseNumber", "Status", "Error", "claim_no")


LEDGER_HANDOUT_SQL = f"""WITH {LEDGER_CTES}
SELECT EnterpriseNumber, CASE WHEN Status = 'pending' THEN 'running' ELSE Status END AS Status, Error,
  CASE WHEN Status = 'pending' THEN CAST((row_number() OVER (PARTITION BY Status ORDER BY EnterpriseNumber) + 99) // 100
       AS INTEGER) END AS claim_no
FROM ledger"""


def ledger_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger companies per status, with shares."""
    return G.progress(ledger_table(spark, data_dir))


LEDGER_PROGRESS_SQL = f"""WITH {LEDGER_CTES},
c AS (SELECT Status, count(*) AS n_companies FROM ledger GROUP BY 1
      UNION ALL SELECT 'total', count(*) FROM ledger)
SELECT Status, n_companies, n_companies * 100.0 / nullif((SELECT count(*) FROM ledger), 0) AS share FROM c"""


def cohort_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies left at each cohort-selection stage, by ledger status and with gold."""
    stages = R.cohort_stages(silver_table(spark, data_dir))
    counts = stages.agg(F.count_distinct("EnterpriseNumber").alias("all"),
                        *[F.count_distinct(F.when(F.col(s), F.col("EnterpriseNumber"))).alias(s)
                          for s in ("active", "legal_person", "form_ok", "lodging_main")])
    names = ["all", "active", "legal_person", "form_ok", "lodging_main"]
    pairs = ", ".join(f"'{n}', {i + 1}, `{n}`" for i, n in enumerate(names))
    selection = counts.selectExpr(f"stack({len(names)}, {pairs}) AS (stage, step, n_companies)")
    ledger = ledger_table(spark, data_dir)
    by_status = (ledger.groupBy("Status")
                 .agg(F.count_distinct("EnterpriseNumber").alias("n_companies"))
                 .select(F.concat(F.lit("ledger_"), F.col("Status")).alias("stage"),
                         F.lit(6).alias("step"), "n_companies"))
    gold_ids = gold_table(spark, data_dir).select(F.col("enterprise").alias("_d")).distinct()
    coh = stages.filter("lodging_main").select("EnterpriseNumber",
                                               digits("EnterpriseNumber").alias("_d"))
    with_gold = (coh.join(gold_ids, "_d", "left_semi")
                 .agg(F.count_distinct("EnterpriseNumber").alias("n_companies"))
                 .select(F.lit("with_gold").alias("stage"), F.lit(7).alias("step"), "n_companies"))
    out = selection.unionByName(by_status).unionByName(with_gold)
    return out.select("stage", F.col("step").cast("int"), F.col("n_companies").cast("bigint"))


COHORT_FUNNEL_SQL = f"""WITH {LEDGER_CTES}, {S.LATEST_LINES}, {S.GOLD_SUMS}, {S.GOLD_RAW}, {S.GOLD}
SELECT 'all' AS stage, 1 AS step, count(DISTINCT EnterpriseNumber) AS n_companies FROM silver
UNION ALL SELECT 'active', 2, count(DISTINCT EnterpriseNumber) FROM silver WHERE Status = 'AC'
UNION ALL SELECT 'legal_person', 3, count(DISTINCT EnterpriseNumber) FROM silver WHERE Status = 'AC' AND TypeOfEnterprise = '2'
UNION ALL SELECT 'form_ok', 4, count(DISTINCT EnterpriseNumber) FROM silver WHERE Status = 'AC' AND TypeOfEnterprise = '2'
  AND (JuridicalForm IS NULL OR JuridicalForm NOT IN {S.EXCLUDED_FORMS_SQL})
UNION ALL SELECT 'lodging_main', 5, count(DISTINCT EnterpriseNumber) FROM cohort
UNION ALL SELECT 'ledger_' || Status, 6, count(DISTINCT EnterpriseNumber) FROM ledger GROUP BY Status
UNION ALL SELECT 'with_gold', 7, count(DISTINCT EnterpriseNumber) FROM cohort
  WHERE regexp_replace(EnterpriseNumber, '[^0-9]', '', 'g') IN (SELECT enterprise FROM gold)"""


def cohort_filing_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort company: ledger status, deposits, planned CSVs, landed files and gold years."""
    coh = cohort(spark, data_dir).withColumn("_d", digits("EnterpriseNumber"))
    ledger = ledger_table(spark, data_dir).select("EnterpriseNumber",
                                                  F.col("Status").alias("ledger_status"))
    dep = (deposits_current(spark, data_dir).groupBy(F.col("enterprise_number").alias("_d"))
           .agg(F.count(F.lit(1)).alias("n_deposits")))
    plan = (deposit_download_plan(spark, data_dir).filter(F.col("kind") == "csv")
            .groupBy(F.col("enterprise_number").alias("_d"))
            .agg(F.count(F.lit(1)).alias("n_planned_csv")))
    landed = (filing_lines(spark, data_dir).groupBy(F.col("enterprise_number").alias("_d"))
              .agg(F.count_distinct("file_name").alias("n_landed_files")))
    gold = (gold_table(spark, data_dir).groupBy(F.col("enterprise").alias("_d"))
            .agg(F.count_distinct("year").alias("n_gold_years"),
                 F.min("year").alias("first_gold_year"), F.max("year").alias("last_gold_year")))
    j = (coh.join(ledger, "EnterpriseNumber", "left").join(dep, "_d", "left")
         .join(plan, "_d", "left").join(landed, "_d", "left").join(gold, "_d", "left"))
    def z(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)

    return j.select("EnterpriseNumber", "ledger_status", z("n_deposits"), z("n_planned_csv"),
                    z("n_landed_files"), z("n_gold_years"), "first_gold_year", "last_gold_year")


COHORT_FILING_COVERAGE_SQL = f"""WITH {LEDGER_CTES}, {DEPOSITS_CURRENT}, {DOWNLOAD_PLAN}, {S.LATEST_LINES},
{S.GOLD_SUMS}, {S.GOLD_RAW}, {S.GOLD},
c AS (SELECT EnterpriseNumber, regexp_replace(EnterpriseNumber, '[^0-9]', '', 'g') AS d FROM cohort)
SELECT c.EnterpriseNumber, l.Status AS ledger_status,
  CAST(coalesce((SELECT count(*) FROM deposits WHERE enterprise_number = c.d), 0) AS BIGINT) AS n_deposits,
  CAST(coalesce((SELECT count(*) FROM plan WHERE enterprise_number = c.d AND kind = 'csv'), 0) AS BIGINT) AS n_planned_csv,
  CAST(coalesce((SELECT count(DISTINCT file_name) FROM filing_line WHERE enterprise_number = c.d), 0) AS BIGINT) AS n_landed_files,
  CAST(coalesce((SELECT count(DISTINCT year) FROM gold WHERE enterprise = c.d), 0) AS BIGINT) AS n_gold_years,
  (SELECT min(year) FROM gold WHERE enterprise = c.d) AS first_gold_year,
  (SELECT max(year) FROM gold WHERE enterprise = c.d) AS last_gold_year
FROM c LEFT JOIN ledger l USING (EnterpriseNumber)"""


def ledger_status_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger statuses maintained from the attempt log read as a stream."""
    from corpdata.streaming.ledger import ledger_stream
    return ledger_stream(spark, data_dir, cohort(spark, data_dir))
