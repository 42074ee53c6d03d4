"""Jobs that bring register, deeds and filings of a company together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpdata.functions.dates import iso_date, register_date
from corpdata.functions.text import fold
from corpdata.operators import accounts as A
from corpdata.operators import register as R
from corpdata.operators import statutes as T
from corpdata.operators.landings import FILE_KEY
from corpdata.plans import sqlparts as S
from corpdata.plans.accounts import filing_lines
from corpdata.plans.filings import DEPOSITS_CURRENT, deposits_current
from corpdata.plans.register import load_register
from corpdata.plans.statutes import DONE_SQL, LISTING_WALK, statute_listing_merge


def accounts_missing_from_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company-years with published deposits but no gold, and where each was lost.

    ``migrated``: no CSV exists for any deposit; ``not_landed``: no CSV file of
    a deposit has landed; ``no_accounts``: files landed without usable lines.
    """
    lines = filing_lines(spark, data_dir)
    key = ["enterprise_number", "year"]
    gold = A.gold_years(lines).withColumnRenamed("enterprise", "enterprise_number")
    name = F.concat(F.col("year").cast("string"), F.lit("_"), F.col("reference"), F.lit(".csv"))
    deposits = (deposits_current(spark, data_dir).join(gold, key, "left_anti")
                .filter(F.col("enterprise_number").isNotNull() & F.col("year").isNotNull())
                .select(*key, "deposit_date", F.coalesce("migration", F.lit(False)).alias("migrated"),
                        F.when(~F.coalesce("migration", F.lit(False)), name).alias("file_name")))
    landed = lines.select(*FILE_KEY).distinct().withColumn("landed", F.lit(True))
    reason = (F.when(F.bool_and("migrated"), F.lit("migrated"))
              .when(F.bool_or("landed"), F.lit("no_accounts")).otherwise(F.lit("not_landed")))
    return (deposits.join(landed, FILE_KEY, "left").groupBy(*key)
            .agg(F.count(F.lit(1)).alias("n_deposits"), F.max("deposit_date").alias("last_deposit_date"),
                 reason.alias("reason")))


ACCOUNTS_MISSING_FROM_GOLD_SQL = f"""WITH {DEPOSITS_CURRENT}, {S.GOLD_CTES},
files AS (SELECT DISTINCT enterprise_number, file_name FROM filing_line),
d AS (SELECT *, coalesce(migration, false) AS migrated FROM deposits
      WHERE enterprise_number IS NOT NULL AND year IS NOT NULL)
SELECT d.enterprise_number, d.year, count(*) AS n_deposits, max(deposit_date) AS last_deposit_date,
  CASE WHEN bool_and(migrated) THEN 'migrated'
       WHEN count(f.file_name) FILTER (WHERE NOT migrated) = 0 THEN 'not_landed'
       ELSE 'no_accounts' END AS reason
FROM d LEFT JOIN files f ON f.enterprise_number = d.enterprise_number
                        AND f.file_name = d.year || '_' || d.reference || '.csv'
WHERE NOT EXISTS (SELECT 1 FROM gold g WHERE g.enterprise = d.enterprise_number AND g.year = d.year)
GROUP BY 1, 2"""


EVENT_KINDS = ("start", "establishment", "deed", "accounts")
"""Kinds of company events, in the order that events of one day take."""


def company_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each company's start, establishment openings, deeds and deposited accounts in date order."""
    reg = load_register(spark, data_dir)
    number = F.replace("EnterpriseNumber", F.lit("."), F.lit("")).alias("enterprise_number")
    companies = reg["enterprise"].select(number)
    starts = reg["enterprise"].select(number, register_date("StartDate").alias("event_date"),
                                      F.col("EnterpriseNumber").alias("ref"))
    units = (reg["establishment"].join(reg["enterprise"], "EnterpriseNumber", "left_semi")
             .select(number, register_date("StartDate").alias("event_date"),
                     F.col("EstablishmentNumber").alias("ref")))
    deeds = (T.done_statutes(statute_listing_merge(spark, data_dir)).filter(F.col("documentId").isNotNull())
             .select("enterprise_number", iso_date("deedDate").alias("event_date"),
                     F.col("documentId").alias("ref")))
    deposits = (deposits_current(spark, data_dir).filter(F.col("id").isNotNull())
                .select("enterprise_number", F.col("deposit_date").alias("event_date"), F.col("id").alias("ref")))
    kinds = [starts, units, deeds.join(companies, "enterprise_number", "left_semi"),
             deposits.join(companies, "enterprise_number", "left_semi")]
    events = reduce(DataFrame.unionByName, [df.withColumn("_kind", F.lit(i)) for i, df in enumerate(kinds)])
    order = Window.partitionBy("enterprise_number").orderBy("event_date", "_kind", "ref")
    return (events.filter(F.col("event_date").isNotNull())
            .select("enterprise_number", F.row_number().over(order).cast("int").alias("pos"), "event_date",
                    F.array(*[F.lit(k) for k in EVENT_KINDS])[F.col("_kind")].alias("kind"), "ref"))


COMPANY_TIMELINE_SQL = f"""WITH {S.SILVER_CTES}, {LISTING_WALK}, {DONE_SQL}, {DEPOSITS_CURRENT},
c AS (SELECT *, replace(EnterpriseNumber, '.', '') AS n FROM silver),
events AS (
  SELECT n, 0 AS k, 'start' AS kind, StartDate AS event_date, EnterpriseNumber AS ref FROM c
  UNION ALL SELECT n, 1, 'establishment', {S.DMY_DATE.format(x='e.StartDate')}, e.EstablishmentNumber
    FROM c JOIN establishment_n e USING (EnterpriseNumber)
  UNION ALL SELECT enterprise_number, 2, 'deed', CAST(try_strptime(deedDate, '%Y-%m-%d') AS DATE), documentId
    FROM done WHERE documentId IS NOT NULL AND enterprise_number IN (SELECT n FROM c)
  UNION ALL SELECT enterprise_number, 3, 'accounts', deposit_date, id
    FROM deposits WHERE id IS NOT NULL AND enterprise_number IN (SELECT n FROM c))
SELECT n AS enterprise_number, CAST(row_number() OVER (PARTITION BY n ORDER BY event_date, k, ref) AS INTEGER) AS pos,
  event_date, kind, ref
FROM events WHERE event_date IS NOT NULL"""


SEAT_COLUMNS = {"country": "CountryFR", "zipcode": "Zipcode", "street": "StreetFR", "house_number": "HouseNumber"}


def shared_seats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered seats of two or more companies; case and white space don't part seats, boxes neither."""
    reg = load_register(spark, data_dir)
    seats = (reg["address"].filter(F.col("TypeOfAddress") == R.REGISTERED_SEAT)
             .select(F.col("EntityNumber").alias("EnterpriseNumber"),
                     *[F.nullif(fold(c), F.lit("")).alias(name) for name, c in SEAT_COLUMNS.items()])
             .dropna(subset=["zipcode", "street", "house_number"])
             .join(reg["enterprise"], "EnterpriseNumber", "left_semi"))
    return (seats.groupBy(*SEAT_COLUMNS)
            .agg(F.array_sort(F.collect_set("EnterpriseNumber")).alias("companies"))
            .select(*SEAT_COLUMNS, F.size("companies").cast("bigint").alias("n_companies"), "companies")
            .filter(F.col("n_companies") >= 2))


def _seat_sql(column: str) -> str:
    space = r"[\s\x{0B}\x{85}\p{Z}]+"
    squished = f"regexp_replace(regexp_replace({column}, '^{space}|{space}$', '', 'g'), '{space}', ' ', 'g')"
    return f"nullif(replace(replace(lower({squished}), 'ß', 'ss'), 'ς', 'σ'), '')"


SHARED_SEATS_SQL = f"""WITH {S.REGISTER_NULLED},
seats AS (SELECT {", ".join(f"{_seat_sql(c)} AS {name}" for name, c in SEAT_COLUMNS.items())}, EntityNumber
          FROM address_n WHERE TypeOfAddress = 'REGO' AND EntityNumber IN (SELECT EnterpriseNumber FROM enterprise_n))
SELECT country, zipcode, street, house_number, count(DISTINCT EntityNumber) AS n_companies,
  list_sort(list(DISTINCT EntityNumber)) AS companies
FROM seats WHERE zipcode IS NOT NULL AND street IS NOT NULL AND house_number IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT EntityNumber) >= 2"""


def lodging_by_municipality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active lodging establishments and their companies per postcode and municipality.

    Establishments without an address count under nulls.
    """
    reg = load_register(spark, data_dir)
    lodging = (reg["activity"].filter((F.col("Classification") == R.MAIN) & F.col("NaceCode").isin(*R.LODGING_CODES))
               .select(F.col("EntityNumber").alias("EstablishmentNumber")))
    active = reg["enterprise"].filter(F.col("Status") == R.ACTIVE_STATUS)
    units = (reg["establishment"].join(active, "EnterpriseNumber", "left_semi")
             .join(lodging, "EstablishmentNumber", "left_semi"))
    places = (reg["address"].filter(F.col("TypeOfAddress") == "BAET")
              .groupBy(F.col("EntityNumber").alias("EstablishmentNumber"))
              .agg(F.min_by(F.struct("Zipcode", "MunicipalityFR"), "line_no").alias("_place")))
    return (units.join(places, "EstablishmentNumber", "left")
            .groupBy(F.col("_place.Zipcode").alias("Zipcode"), F.col("_place.MunicipalityFR").alias("MunicipalityFR"))
            .agg(F.count_distinct("EstablishmentNumber").alias("n_units"),
                 F.count_distinct("EnterpriseNumber").alias("n_companies")))


LODGING_BY_MUNICIPALITY_SQL = f"""WITH {S.REGISTER_NULLED},
units AS (SELECT EstablishmentNumber, EnterpriseNumber FROM establishment_n
  WHERE EnterpriseNumber IN (SELECT EnterpriseNumber FROM enterprise_n WHERE Status = 'AC')
    AND EstablishmentNumber IN (SELECT EntityNumber FROM activity_n
                                WHERE Classification = 'MAIN' AND NaceCode IN {S.LODGING_SQL})),
places AS (SELECT * FROM address_n WHERE TypeOfAddress = 'BAET'
           QUALIFY row_number() OVER (PARTITION BY EntityNumber ORDER BY line_no) = 1)
SELECT Zipcode, MunicipalityFR, count(DISTINCT EstablishmentNumber) AS n_units,
       count(DISTINCT EnterpriseNumber) AS n_companies
FROM units LEFT JOIN places ON EntityNumber = EstablishmentNumber GROUP BY 1, 2"""
