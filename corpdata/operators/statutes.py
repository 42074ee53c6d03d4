"""Statute (notarial deed) listings, downloads and the document store.

Saved listing pages are walked per company in offset order the way the pager
walks them: a missing or broken page stops the walk, and so does an empty page
or reaching the announced total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STATUTE_FIELDS = "documentId string, deedDate string, documentStatus string, documentTitle string"
STATUTE_LISTING_SCHEMA = f"struct<statutes: array<struct<{STATUTE_FIELDS}>>, totalItems long>"
PAGE_SIZE = 20
DONE = "DONE"
MIN_VALID_BYTES = 1000


def listing_walk(responses: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Statutes collected per company, in walk order, with a 1-based ``pos``.

    The walk visits page indices 0, 1, 2, ... (offset / page size) and stops
    before the first missing or broken page, or after the first page that is
    empty or reaches the announced total.  Of a page saved several times the
    latest fetch counts (ties: greatest body).

    The pages are shuffled and sorted once; all windows below run over that one
    order, a page at a time, and spill where a company has very many.
    """
    json = F.from_json("body", STATUTE_LISTING_SCHEMA)
    valid = ((F.col("http_status") == 200)
             & F.coalesce(F.col("content_type"), F.lit("")).contains("application/json")
             & F.json_object_keys("body").isNotNull())
    company = Window.partitionBy("enterprise_number")
    saved = company.orderBy("k", F.desc("fetched_at"), F.desc("body"))
    walk = company.orderBy("k")
    before = walk.rowsBetween(Window.unboundedPreceding, -1)
    pages = (responses.filter((F.col("source") == "statutes") & (F.col("page_offset") >= 0)
                              & (F.col("page_offset") % page_size == 0))
             .withColumn("k", (F.col("page_offset") / page_size).cast("long"))
             .withColumn("_previous", F.lag("k").over(saved))
             .filter(F.col("_previous").isNull() | (F.col("_previous") != F.col("k")))
             .select("enterprise_number", "k", valid.alias("_valid"), json.alias("_j")))
    items = F.coalesce(F.size("_j.statutes"), F.lit(0))
    pages = (pages.withColumn("_items", F.when(items > 0, items).otherwise(0))
             .withColumn("_base", F.coalesce(F.sum("_items").over(before), F.lit(0)))
             .withColumn("_reached", F.col("_valid") & (F.row_number().over(walk) - 1 == F.col("k"))))
    ends = (~F.col("_reached") | (F.col("_items") == 0)
            | (F.col("_base") + F.col("_items") >= F.coalesce("_j.totalItems", F.lit(0))))
    walked = (pages.withColumn("_ended", F.coalesce(F.bool_or(ends).over(before), F.lit(False)))
              .filter(F.col("_reached") & ~F.col("_ended")))
    return (walked.select("enterprise_number", "_base", F.posexplode("_j.statutes").alias("_i", "s"))
            .select("enterprise_number", (F.col("_base") + F.col("_i") + 1).cast("int").alias("pos"),
                    "s.documentId", "s.deedDate", "s.documentStatus", "s.documentTitle"))


def statute_path(enterprise, deed_date, document_id):
    """``{company}_{deed date without dashes, or unknown}_{documentId}.pdf``."""
    date = F.coalesce(F.translate(deed_date, "-", ""), F.lit("unknown"))
    return F.concat(enterprise, F.lit("_"), date, F.lit("_"), document_id, F.lit(".pdf"))


def done_statutes(listing: DataFrame) -> DataFrame:
    """DONE statutes, one per (company, documentId): the first in walk order, with its path."""
    done = listing.filter(F.col("documentStatus") == DONE)
    cols = ["pos", "deedDate", "documentStatus", "documentTitle"]
    first = (done.groupBy("enterprise_number", "documentId")
             .agg(F.min_by(F.struct(*cols), "pos").alias("_s"))
             .select("enterprise_number", "documentId", "_s.*"))
    return first.withColumn("path", statute_path(F.col("enterprise_number"), F.col("deedDate"),
                                                 F.col("documentId")))


def payload_verdicts(payloads: DataFrame) -> DataFrame:
    """ok, missing (404), error (other 4xx/5xx) or rejected (small non-PDF body)."""
    n = F.coalesce(F.octet_length("content"), F.lit(0)).cast("bigint")
    status = F.col("http_status")
    is_pdf = F.coalesce(F.col("content_type"), F.lit("")).contains("pdf")
    verdict = (F.when(status == 404, F.lit("missing"))
               .when((status >= 400) & (status <= 599), F.lit("error"))
               .when(~is_pdf & (n < MIN_VALID_BYTES), F.lit("rejected"))
               .otherwise(F.lit("ok")))
    return payloads.select("path", "fetched_at", "http_status", n.alias("n_bytes"),
                           verdict.alias("verdict"), "content")


STORE_COLUMNS = ("path", "fetched_at", "n_bytes", "content")


def ok_payloads(payloads: DataFrame) -> DataFrame:
    """Downloads that may enter the document store."""
    return (payload_verdicts(payloads).filter(F.col("verdict") == "ok")
            .select("path", "fetched_at", "content"))


def manifest(done: DataFrame, store_paths: DataFrame) -> DataFrame:
    """Every DONE statute with ``local_pdf``: its path when stored, else null."""
    stored = store_paths.select("path").distinct().withColumn("_stored", F.lit(True))
    return (done.join(stored, "path", "left")
            .select("enterprise_number", "documentId", "deedDate", "documentStatus",
                    "documentTitle", F.when(F.col("_stored"), F.col("path")).alias("local_pdf")))
