"""Statute jobs: listing walk, download verdicts, document store and manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpdata.functions.dates import iso_date
from corpdata.operators import statutes as O
from corpdata.operators.downloads import FileStore, newest_contents
from corpdata.sources.store import Warehouse
from corpdata.sources.tables import read_table

STORE = "statute_store"


def statute_listing_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each company's saved statute pages concatenated in offset order, as the pager stops."""
    return O.listing_walk(read_table(spark, data_dir, "api_response"))


LISTING_WALK = """pages AS (
  SELECT enterprise_number, page_offset, http_status, content_type, body,
    CASE WHEN json_valid(body) THEN body END AS vb
  FROM api_response WHERE source = 'statutes'
  QUALIFY row_number() OVER (PARTITION BY enterprise_number, page_offset ORDER BY fetched_at DESC, body DESC) = 1),
parsed AS (
  SELECT *, http_status = 200 AND contains(coalesce(content_type, ''), 'application/json')
            AND coalesce(json_type(vb) = 'OBJECT', false) AS valid,
    from_json(CASE WHEN json_type(vb) = 'OBJECT' THEN vb END,
      '{"statutes": [{"documentId": "VARCHAR", "deedDate": "VARCHAR", "documentStatus": "VARCHAR",
      "documentTitle": "VARCHAR"}], "totalItems": "BIGINT"}') AS j
  FROM pages WHERE page_offset >= 0 AND page_offset % 20 = 0),
steps AS (
  SELECT *, coalesce(len(j.statutes), 0) AS n_items, coalesce(j.totalItems, 0) AS total,
    page_offset <> (row_number() OVER w - 1) * 20 AS gap,
    sum(coalesce(len(j.statutes), 0)) OVER w AS cum
  FROM parsed WINDOW w AS (PARTITION BY enterprise_number ORDER BY page_offset)),
flags AS (
  SELECT *, coalesce(max(CASE WHEN NOT valid OR gap OR n_items = 0 OR cum >= total THEN 1 ELSE 0 END)
    OVER (PARTITION BY enterprise_number ORDER BY page_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS blocked
  FROM steps),
listing AS (
  SELECT enterprise_number, CAST(cum - n_items + i AS INTEGER) AS pos, s.documentId, s.deedDate,
         s.documentStatus, s.documentTitle
  FROM (SELECT enterprise_number, cum, n_items, unnest(j.statutes) AS s,
               generate_subscripts(j.statutes, 1) AS i
        FROM flags WHERE valid AND NOT gap AND blocked = 0) x)"""

STATUTE_LISTING_MERGE_SQL = f"WITH {LISTING_WALK}\nSELECT * FROM listing"


def payload_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each statute download response classified ok, missing, error or rejected."""
    return O.payload_verdicts(read_table(spark, data_dir, "statute_payload")).drop("content")


PAYLOAD_VERDICTS_SQL = """SELECT path, fetched_at, http_status, CAST(coalesce(octet_length(content), 0) AS BIGINT) AS n_bytes,
  CASE WHEN http_status = 404 THEN 'missing'
       WHEN http_status BETWEEN 400 AND 599 THEN 'error'
       WHEN NOT contains(coalesce(content_type, ''), 'pdf') AND coalesce(octet_length(content), 0) < 1000 THEN 'rejected'
       ELSE 'ok' END AS verdict
FROM statute_payload"""


def landed_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ``path`` that the store holds after landing the valid payloads (not written)."""
    paths = O.ok_payloads(read_table(spark, data_dir, "statute_payload")).select("path")
    stored = FileStore(Warehouse.for_data(spark, data_dir), STORE).index()
    return (paths if stored is None else paths.unionByName(stored.select("path"))).distinct()


def payload_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land valid statute payloads into the store.

    Files that are stored already are skipped unless a newer download exists.
    """
    payloads = O.ok_payloads(read_table(spark, data_dir, "statute_payload"))
    store = FileStore(Warehouse.for_data(spark, data_dir), STORE)
    return store.land(payloads.select("path", "fetched_at"), newest_contents(payloads)).select(*O.STORE_COLUMNS)


STORE_SQL = """store AS (
  SELECT path, fetched_at, CAST(coalesce(octet_length(content), 0) AS BIGINT) AS n_bytes, content
  FROM statute_payload
  WHERE NOT (http_status = 404 OR http_status BETWEEN 400 AND 599
             OR (NOT contains(coalesce(content_type, ''), 'pdf') AND coalesce(octet_length(content), 0) < 1000))
  QUALIFY row_number() OVER (PARTITION BY path ORDER BY fetched_at DESC, content DESC) = 1)"""

PAYLOAD_LANDING_SQL = f"WITH {STORE_SQL}\nSELECT * FROM store"


def statutes_to_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """DONE statutes whose file the store does not hold yet: the work list after a restart."""
    done = O.done_statutes(statute_listing_merge(spark, data_dir))
    stored = landed_paths(spark, data_dir)
    return (done.join(stored, "path", "left_anti")
            .select("enterprise_number", "documentId", "deedDate", "path"))


DONE_SQL = """done AS (
  SELECT enterprise_number, documentId, deedDate, documentStatus, documentTitle,
    enterprise_number || '_' || coalesce(replace(deedDate, '-', ''), 'unknown') || '_' || documentId || '.pdf' AS path
  FROM listing WHERE documentStatus = 'DONE'
  QUALIFY row_number() OVER (PARTITION BY enterprise_number, documentId ORDER BY pos) = 1)"""

STATUTES_TO_FETCH_SQL = f"""WITH {LISTING_WALK}, {STORE_SQL}, {DONE_SQL}
SELECT enterprise_number, documentId, deedDate, path FROM done
WHERE path IS NULL OR path NOT IN (SELECT path FROM store)"""


def manifest_table(spark: SparkSession, data_dir: str) -> DataFrame:
    done = O.done_statutes(statute_listing_merge(spark, data_dir))
    return O.manifest(done, landed_paths(spark, data_dir))


def statute_manifest_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land valid payloads, then write every DONE statute with its stored PDF path or null.

    Statutes whose file is already stored need no download; the manifest is
    written after the store so that its paths always point at stored files.
    """
    wh = Warehouse.for_data(spark, data_dir)
    store = payload_landing(spark, data_dir)
    done = O.done_statutes(statute_listing_merge(spark, data_dir))
    return wh.write(O.manifest(done, store), "statute_manifest")


MANIFEST_SQL = """manifest AS (
  SELECT enterprise_number, documentId, deedDate, documentStatus, documentTitle,
    CASE WHEN path IN (SELECT path FROM store) THEN path END AS local_pdf
  FROM done)"""

STATUTE_MANIFEST_BUILD_SQL = f"WITH {LISTING_WALK}, {STORE_SQL}, {DONE_SQL}, {MANIFEST_SQL}\nSELECT * FROM manifest"


def statute_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """DONE statutes per company and deed year, and how many are stored."""
    m = manifest_table(spark, data_dir)
    return (m.groupBy("enterprise_number", F.year(iso_date("deedDate")).alias("deed_year"))
            .agg(F.count(F.lit(1)).alias("n_statutes"), F.count("local_pdf").alias("n_stored")))


STATUTE_COUNTS_SQL = f"""WITH {LISTING_WALK}, {STORE_SQL}, {DONE_SQL}, {MANIFEST_SQL}
SELECT enterprise_number, CAST(year(CAST(try_strptime(deedDate, '%Y-%m-%d') AS DATE)) AS INTEGER) AS deed_year,
  count(*) AS n_statutes, count(local_pdf) AS n_stored
FROM manifest GROUP BY 1, 2"""
