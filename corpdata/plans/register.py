"""Register jobs: load, dictionaries, nesting, silver, cohort and register reports."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpdata.functions.dates import register_date
from corpdata.operators import register as R
from corpdata.operators.ledger import PENDING
from corpdata.operators.merge import assert_unique, upsert
from corpdata.plans import sqlparts as S
from corpdata.sources.store import Warehouse
from corpdata.sources.tables import RAW_TABLES, REGISTER_TABLES, read_table


def load_register(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The seven register extracts with missing tokens made null (not stored)."""
    return {t: R.null_tokens(read_table(spark, data_dir, t)) for t in REGISTER_TABLES}


def _counts(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table"), "n_rows")
             for name, df in tables.items()]
    per_table = reduce(DataFrame.unionByName, parts)
    total = per_table.agg(F.lit("total").alias("table"),
                          F.coalesce(F.sum("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"))
    return per_table.unionByName(total)


def register_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every register extract as text, null the missing tokens, store each table.

    Each table replaces the previous load (a new version); the returned counts
    are taken from the stored tables.
    """
    wh = Warehouse.for_data(spark, data_dir)
    written = {t: wh.write(df, f"register/{t}") for t, df in load_register(spark, data_dir).items()}
    return _counts(written)


REGISTER_LOAD_SQL = f"""WITH {S.REGISTER_NULLED},
c AS (SELECT 'enterprise' AS "table", count(*) AS n_rows FROM enterprise_n
  UNION ALL SELECT 'denomination', count(*) FROM denomination_n
  UNION ALL SELECT 'address', count(*) FROM address_n
  UNION ALL SELECT 'activity', count(*) FROM activity_n
  UNION ALL SELECT 'contact', count(*) FROM contact_n
  UNION ALL SELECT 'establishment', count(*) FROM establishment_n
  UNION ALL SELECT 'code', count(*) FROM code_n)
SELECT * FROM c UNION ALL SELECT 'total', sum(n_rows) FROM c"""


def register_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the register from CSV extracts, every column as text, and profile each column.

    The raw tables are exported as one extract each; only those are read.
    Missing tokens become null and each table replaces its previous load.
    """
    wh = Warehouse.for_data(spark, data_dir)
    exports = f"{wh.table_dir('register_extracts')}/{uuid.uuid4().hex}"
    profiles = []
    for table in REGISTER_TABLES:
        raw = read_table(spark, data_dir, table)
        R.write_extract_csv(raw, f"{exports}/{table}")
        rows = R.null_tokens(R.read_extract_csv(spark, f"{exports}/{table}", True, raw.columns))
        stored = wh.write(rows, f"register_text/{table}")
        profiles.append(R.column_profile(stored).select(F.lit(table).alias("table"), "*"))
    return reduce(DataFrame.unionByName, profiles)


REGISTER_CSV_LOAD_SQL = f"WITH {S.REGISTER_NULLED}\n" + "\nUNION ALL ".join(
    f"""SELECT '{t}' AS "table", '{c}' AS "column", count(*) AS n_rows, count(*) - count("{c}") AS n_null,
  count(DISTINCT "{c}") AS n_distinct, min(CAST("{c}" AS VARCHAR)) AS min_value, max(CAST("{c}" AS VARCHAR)) AS max_value
FROM {t}_n""" for t, columns in S.REGISTER_TEXT_COLUMNS.items() for c in [*columns, "line_no"])


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct rows of every raw table, plus a total.

    One aggregation per table gives both numbers: grouping on all columns
    merges exact repeats (nulls equal), then the groups and their sizes are
    summed.
    """
    parts = []
    for name in RAW_TABLES:
        df = read_table(spark, data_dir, name)
        # whole pages, bodies and files are told apart by their digests
        df = df.select(*[F.sha2(F.col(c).cast("binary"), 256).alias(c) if c in ("content", "body", "html")
                         else F.col(c) for c in df.columns])
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(groups.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_rows"),
                                F.count(F.lit(1)).alias("n_distinct_rows"))
                     .select(F.lit(name).alias("table"), "n_rows", "n_distinct_rows"))
    per_table = reduce(DataFrame.unionByName, parts)
    total = per_table.agg(F.lit("total").alias("table"),
                          F.sum("n_rows").cast("bigint").alias("n_rows"),
                          F.sum("n_distinct_rows").cast("bigint").alias("n_distinct_rows"))
    return per_table.unionByName(total)


LOAD_COUNTS_SQL = "WITH c AS (" + "\n  UNION ALL ".join(
    f"SELECT '{t}' AS \"table\", (SELECT count(*) FROM {t}) AS n_rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS n_distinct_rows"
    for t in RAW_TABLES) + ")\nSELECT * FROM c UNION ALL SELECT 'total', sum(n_rows), sum(n_distinct_rows) FROM c"


def code_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code-to-label dictionaries for status, legal form and NACE activity."""
    return R.code_dictionaries(load_register(spark, data_dir)["code"])


CODE_DICTIONARIES_SQL = f"WITH {S.nulled('code')}, {S.DICTIONARIES}\nSELECT * FROM dicts"


def enterprise_nest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nest each enterprise with its children and merge into the nested table.

    A stored record with the same company number is replaced whole, new ones
    are inserted, others stay.  Returns the records written by this run.
    """
    reg = load_register(spark, data_dir)
    stored = upsert(Warehouse.for_data(spark, data_dir), "enterprise_nested", R.enterprise_nest(reg),
                    ["EnterpriseNumber"])
    return stored.join(reg["enterprise"].select("EnterpriseNumber"), "EnterpriseNumber", "left_semi")


ENTERPRISE_NEST_SQL = f"""WITH {S.REGISTER_NULLED}
SELECT e.*, coalesce(d.v, []) AS denominations, coalesce(ad.v, []) AS addresses,
  coalesce(ac.v, []) AS activities, coalesce(c.v, []) AS contacts, coalesce(es.v, []) AS establishments
FROM enterprise_n e
LEFT JOIN (SELECT EntityNumber AS k, list(struct_pack(EntityNumber, Language, TypeOfDenomination,
             Denomination, line_no) ORDER BY line_no) AS v FROM denomination_n GROUP BY 1) d ON d.k = e.EnterpriseNumber
LEFT JOIN (SELECT EntityNumber AS k, list(struct_pack(EntityNumber, TypeOfAddress, CountryFR, Zipcode,
             MunicipalityFR, StreetFR, HouseNumber, Box, DateStrikingOff, line_no) ORDER BY line_no) AS v
           FROM address_n GROUP BY 1) ad ON ad.k = e.EnterpriseNumber
LEFT JOIN (SELECT EntityNumber AS k, list(struct_pack(EntityNumber, ActivityGroup, NaceVersion, NaceCode,
             Classification, line_no) ORDER BY line_no) AS v FROM activity_n GROUP BY 1) ac ON ac.k = e.EnterpriseNumber
LEFT JOIN (SELECT EntityNumber AS k, list(struct_pack(EntityNumber, EntityContact, ContactType, Value,
             line_no) ORDER BY line_no) AS v FROM contact_n GROUP BY 1) c ON c.k = e.EnterpriseNumber
LEFT JOIN (SELECT EnterpriseNumber AS k, list(struct_pack(EstablishmentNumber, StartDate, EnterpriseNumber,
             line_no) ORDER BY line_no) AS v FROM establishment_n GROUP BY 1) es ON es.k = e.EnterpriseNumber"""


def silver_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver enterprises computed from the extracts (not stored)."""
    reg = load_register(spark, data_dir)
    return R.silver(reg, R.code_dictionaries(reg["code"]))


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean nested enterprises into silver and store it, replacing the previous one."""
    return Warehouse.for_data(spark, data_dir).write(silver_table(spark, data_dir), "silver")


SILVER_BUILD_SQL = f"WITH {S.SILVER_CTES}\nSELECT * FROM silver"


def main_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each enterprise's main NACE codes with labels and a lodging flag."""
    reg = load_register(spark, data_dir)
    return R.main_activities_flat(reg, R.code_dictionaries(reg["code"]))


MAIN_ACTIVITY_SQL = f"WITH {S.SILVER_CTES}, {S.MAIN_ACTIVITY}\nSELECT * FROM main_activity"


def cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lodging cohort: ``EnterpriseNumber`` of selected companies (not stored)."""
    return R.sector_cohort_flat(load_register(spark, data_dir))


def cohort_ledger_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the lodging cohort and rebuild the work ledger with pending rows."""
    seed = cohort(spark, data_dir).select("EnterpriseNumber", F.lit(PENDING).alias("Status"),
                                          F.lit(None).cast("string").alias("Error"), F.lit(0).alias("n_attempts"))
    assert_unique(seed, ["EnterpriseNumber"], "cohort")
    return Warehouse.for_data(spark, data_dir).write(seed, "ledger").select("EnterpriseNumber", "Status")


COHORT_LEDGER_SEED_SQL = (f"WITH {S.SILVER_CTES}, {S.COHORT}\n"
                          "SELECT EnterpriseNumber, 'pending' AS Status FROM cohort")


def notary_check_candidates(spark: SparkSession, data_dir: str,
                            active: str = R.ACTIVE_STATUS) -> DataFrame:
    """Companies whose status is the active value and whose form is not deed-exempt."""
    ent = load_register(spark, data_dir)["enterprise"]
    return ent.select("EnterpriseNumber", "Status", "JuridicalForm",
                      R.notary_eligibility(F.col("JuridicalForm"), F.col("Status"), active)
                      .alias("needs_check"))


NOTARY_CHECK_CANDIDATES_SQL = f"""WITH {S.nulled('enterprise')}
SELECT EnterpriseNumber, Status, JuridicalForm,
  coalesce(Status = 'AC', false) AND (JuridicalForm IS NULL OR JuridicalForm NOT IN
    ('009','017','018','025','026','027','051','052')) AS needs_check
FROM enterprise_n"""


def enterprise_batch(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The first ``n`` non-empty enterprise numbers in extract order, digits only.

    A top-n report: the global ``orderBy().limit(n)`` runs as a per-partition
    top-n plus one merge of at most ``n`` rows per partition.
    """
    ent = load_register(spark, data_dir)["enterprise"]
    first = (ent.filter(F.col("EnterpriseNumber").isNotNull())
             .select("line_no", "EnterpriseNumber")
             .orderBy("line_no", "EnterpriseNumber").limit(n))
    w = Window.orderBy("line_no", "EnterpriseNumber")
    return first.select(F.row_number().over(w).cast("int").alias("pos"), "line_no",
                        F.regexp_replace("EnterpriseNumber", r"\.", "").alias("enterprise_number"))


ENTERPRISE_BATCH_SQL = f"""WITH {S.nulled('enterprise')}
SELECT CAST(row_number() OVER (ORDER BY line_no, EnterpriseNumber) AS INTEGER) AS pos, line_no,
       replace(EnterpriseNumber, '.', '') AS enterprise_number
FROM enterprise_n WHERE EnterpriseNumber IS NOT NULL
ORDER BY line_no, EnterpriseNumber LIMIT 100"""


def orphan_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child rows whose company or establishment number matches no parent; quarantined."""
    reg = load_register(spark, data_dir)
    parents = (reg["enterprise"].select(F.col("EnterpriseNumber").alias("k"))
               .unionByName(reg["establishment"].select(F.col("EstablishmentNumber").alias("k")))
               .distinct())
    parts = []
    for table in ("denomination", "address", "activity", "contact"):
        rows = reg[table].select(F.col("EntityNumber").alias("k"), "line_no")
        parts.append(rows.join(parents, "k", "left_anti")
                     .select(F.lit(table).alias("source"), "line_no", F.col("k").alias("entity_number")))
    est = reg["establishment"].select(F.col("EnterpriseNumber").alias("k"), "line_no")
    ent = reg["enterprise"].select(F.col("EnterpriseNumber").alias("k"))
    parts.append(est.join(ent, "k", "left_anti")
                 .select(F.lit("establishment").alias("source"), "line_no",
                         F.col("k").alias("entity_number")))
    orphans = reduce(DataFrame.unionByName, parts)
    return Warehouse.for_data(spark, data_dir).write(orphans, "quarantine/orphan_children")


ORPHAN_CHILDREN_SQL = f"""WITH {S.REGISTER_NULLED},
parents AS (SELECT EnterpriseNumber AS k FROM enterprise_n UNION SELECT EstablishmentNumber FROM establishment_n)
SELECT 'denomination' AS source, line_no, EntityNumber AS entity_number FROM denomination_n
  WHERE EntityNumber IS NULL OR EntityNumber NOT IN (SELECT k FROM parents WHERE k IS NOT NULL)
UNION ALL SELECT 'address', line_no, EntityNumber FROM address_n
  WHERE EntityNumber IS NULL OR EntityNumber NOT IN (SELECT k FROM parents WHERE k IS NOT NULL)
UNION ALL SELECT 'activity', line_no, EntityNumber FROM activity_n
  WHERE EntityNumber IS NULL OR EntityNumber NOT IN (SELECT k FROM parents WHERE k IS NOT NULL)
UNION ALL SELECT 'contact', line_no, EntityNumber FROM contact_n
  WHERE EntityNumber IS NULL OR EntityNumber NOT IN (SELECT k FROM parents WHERE k IS NOT NULL)
UNION ALL SELECT 'establishment', line_no, EnterpriseNumber FROM establishment_n
  WHERE EnterpriseNumber IS NULL OR EnterpriseNumber NOT IN (SELECT EnterpriseNumber FROM enterprise_n)"""


def register_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company: unreadable start date, missing legal name, seat or main activity, unknown codes."""
    reg = load_register(spark, data_dir)
    dicts = R.code_dictionaries(reg["code"])
    has = (reg["denomination"].filter(F.col("TypeOfDenomination") == R.LEGAL_NAME)
           .select(F.col("EntityNumber").alias("EnterpriseNumber"), F.lit("name").alias("kind"))
           .unionByName(reg["address"].filter(F.col("TypeOfAddress") == R.REGISTERED_SEAT)
                        .select(F.col("EntityNumber").alias("EnterpriseNumber"), F.lit("seat").alias("kind")))
           .unionByName(reg["activity"].filter((F.col("Classification") == R.MAIN)
                                               & F.col("NaceCode").isNotNull())
                        .select(F.col("EntityNumber").alias("EnterpriseNumber"), F.lit("main").alias("kind")))
           .groupBy("EnterpriseNumber")
           .agg(F.bool_or(F.col("kind") == "name").alias("has_name"),
                F.bool_or(F.col("kind") == "seat").alias("has_seat"),
                F.bool_or(F.col("kind") == "main").alias("has_main")))
    status = R.dictionary(dicts, "Status", "Status", "_status_label")
    form = R.dictionary(dicts, "JuridicalForm", "JuridicalForm", "_form_label")
    e = (reg["enterprise"].join(has, "EnterpriseNumber", "left")
         .join(status, "Status", "left").join(form, "JuridicalForm", "left"))
    flags = {
        "bad_start_date": register_date("StartDate").isNull(),
        "no_legal_name": ~F.coalesce(F.col("has_name"), F.lit(False)),
        "no_seat": ~F.coalesce(F.col("has_seat"), F.lit(False)),
        "no_main_activity": ~F.coalesce(F.col("has_main"), F.lit(False)),
        "unknown_form": F.col("JuridicalForm").isNotNull() & F.col("_form_label").isNull(),
        "unknown_status": F.col("_status_label").isNull(),
    }
    out = e.select("EnterpriseNumber", *[c.alias(n) for n, c in flags.items()])
    n_issues = reduce(lambda a, b: a + b, [F.col(n).cast("int") for n in flags])
    return out.withColumn("n_issues", n_issues.cast("int"))


REGISTER_QUALITY_SQL = f"""WITH {S.REGISTER_NULLED}, {S.DICTIONARIES},
f AS (
  SELECT e.EnterpriseNumber,
    try_strptime(e.StartDate, '%d-%m-%Y') IS NULL AS bad_start_date,
    NOT EXISTS (SELECT 1 FROM denomination_n d WHERE d.EntityNumber = e.EnterpriseNumber AND d.TypeOfDenomination = '001') AS no_legal_name,
    NOT EXISTS (SELECT 1 FROM address_n a WHERE a.EntityNumber = e.EnterpriseNumber AND a.TypeOfAddress = 'REGO') AS no_seat,
    NOT EXISTS (SELECT 1 FROM activity_n a WHERE a.EntityNumber = e.EnterpriseNumber AND a.Classification = 'MAIN' AND a.NaceCode IS NOT NULL) AS no_main_activity,
    e.JuridicalForm IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dicts WHERE dictionary = 'JuridicalForm' AND Code = e.JuridicalForm) AS unknown_form,
    e.Status IS NULL OR NOT EXISTS (SELECT 1 FROM dicts WHERE dictionary = 'Status' AND Code = e.Status) AS unknown_status
  FROM enterprise_n e)
SELECT *, CAST(bad_start_date::INT + no_legal_name::INT + no_seat::INT + no_main_activity::INT
  + unknown_form::INT + unknown_status::INT AS INTEGER) AS n_issues FROM f"""


def establishment_summary(spark: SparkSession, data_dir: str,
                          codes=R.LODGING_CODES) -> DataFrame:
    """Per company: establishment units, earliest unit start and lodging units."""
    reg = load_register(spark, data_dir)
    lodging_units = (reg["activity"]
                     .filter((F.col("Classification") == R.MAIN) & F.col("NaceCode").isin(*codes))
                     .select(F.col("EntityNumber").alias("EstablishmentNumber"))
                     .distinct().withColumn("_lodging", F.lit(1)))
    per = (reg["establishment"].filter(F.col("EnterpriseNumber").isNotNull())
           .join(lodging_units, "EstablishmentNumber", "left")
           .groupBy("EnterpriseNumber")
           .agg(F.count(F.lit(1)).alias("n"), F.min(register_date("StartDate")).alias("first_start"),
                F.count("_lodging").alias("n_lodging")))
    return (reg["enterprise"].select("EnterpriseNumber").join(per, "EnterpriseNumber", "left")
            .select("EnterpriseNumber",
                    F.coalesce("n", F.lit(0)).cast("int").alias("n_establishments"),
                    "first_start",
                    F.coalesce("n_lodging", F.lit(0)).cast("int").alias("n_lodging_establishments")))


ESTABLISHMENT_SUMMARY_SQL = f"""WITH {S.REGISTER_NULLED},
lodging AS (SELECT DISTINCT EntityNumber FROM activity_n
            WHERE Classification = 'MAIN' AND NaceCode IN {S.LODGING_SQL}),
per AS (SELECT EnterpriseNumber, count(*) AS n,
          min(CAST(try_strptime(StartDate, '%d-%m-%Y') AS DATE)) AS first_start,
          count(*) FILTER (WHERE EstablishmentNumber IN (SELECT EntityNumber FROM lodging)) AS n_lodging
        FROM establishment_n GROUP BY 1)
SELECT e.EnterpriseNumber, CAST(coalesce(n, 0) AS INTEGER) AS n_establishments, first_start,
       CAST(coalesce(n_lodging, 0) AS INTEGER) AS n_lodging_establishments
FROM enterprise_n e LEFT JOIN per USING (EnterpriseNumber)"""
