"""Gold kept current while account lines land, as a Structured Streaming job.

Each micro-batch is reduced to per-landing partial sums (one row per file
landing: the summed amount of every metric code, the line numbers counted, and
whether a statement code was seen) and appended as that batch's delta,
partitioned by year.  Lines already counted for a landing in earlier deltas
are skipped, so repeated rows never add twice.  Only the company-years whose
files the batch touched are then recomputed, from the deltas of their years,
taking the latest landing of each file, and upserted into gold.  An earlier
landing arriving late is stored but never chosen, so it changes nothing.

Writes are O(batch): deltas are append-only and read back only for the years a
batch touches.  Gold versions are numbered after the micro-batch; a delta
counts once the gold version of its batch exists, so a batch replayed after a
stop rewrites only its own delta and is never counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpdata.functions import exact as X
from corpdata.functions import numbers as N
from corpdata.operators import accounts as A
from corpdata.operators.landings import FILE_KEY, by_file, file_year
from corpdata.sources.parts import PartedTable
from corpdata.sources.store import Warehouse, path_exists
from corpdata.sources.tables import stream_table

LANDING_KEY = FILE_KEY + ["landed_at"]
LANDINGS = "gold_stream/landing_deltas"
GOLD = "gold_stream/gold"


def landing_sums(lines: DataFrame) -> DataFrame:
    """Per landing and band of amounts: summed metrics, counted line numbers, statement flag."""
    aggs = [F.sum(F.when(F.col("code").isin(*codes), F.col("value"))).alias(m) for m, codes in A.SUM_METRICS.items()]
    return (lines.select(*LANDING_KEY, "line_no", "code", F.inline(X.parts("value")))
            .groupBy(*LANDING_KEY, "band")
            .agg(*aggs, F.bool_or(F.col("code").isin(*A.STATEMENT_CODES)).alias("has_statement"),
                 F.collect_set("line_no").alias("line_nos")))


def with_landings(sums: DataFrame, lines: DataFrame) -> DataFrame:
    """``sums`` and an empty sum for each landing of ``lines``: a landing counts even without any code of gold."""
    return sums.unionByName(lines.select(*LANDING_KEY, F.lit(0).alias("band")).distinct(), allowMissingColumns=True)


def new_lines(batch: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """Lines with an account code of gold that aren't yet counted for their landing in earlier deltas."""
    lines = by_file(batch.filter(F.col("code").isin(*A.metric_codes()))).dropDuplicates(LANDING_KEY + ["line_no"])
    if earlier is None:
        return lines
    touched = earlier.join(lines.select(*LANDING_KEY).distinct(), LANDING_KEY, "left_semi")
    seen = touched.select(*LANDING_KEY, F.explode("line_nos").alias("line_no"))
    return lines.join(seen, LANDING_KEY + ["line_no"], "left_anti")


def gold_from_deltas(deltas: DataFrame) -> DataFrame:
    """Gold rows from the per-batch sums, taking the latest landing of each file."""
    latest = deltas.groupBy(*FILE_KEY).agg(F.max("landed_at").alias("landed_at"))
    sums = deltas.join(latest, LANDING_KEY, "left_semi").withColumnRenamed("enterprise_number", "enterprise")
    return A.upsert_keys(A.zero_fill(A.gold_ratios(A.join_bands(sums))))


def delta_schema() -> str:
    """Schema of the stored deltas, partition columns included."""
    sums = ", ".join(f"{m} {N.SUM_TYPE}" for m in A.SUM_METRICS)
    return (f"enterprise_number string, file_name string, landed_at timestamp, band int, {sums}, "
            "has_statement boolean, line_nos array<int>, batch bigint, year int")


def _deltas(wh: Warehouse, below: int, years: list[int]) -> DataFrame | None:
    """Committed deltas of batches ``< below`` for ``years`` (partition-pruned)."""
    root = wh.table_dir(LANDINGS)
    if not years or not path_exists(wh.spark, root):
        return None
    return (wh.spark.read.schema(delta_schema()).parquet(root)
            .filter((F.col("batch") < below) & F.col("year").isin(*years)))


def process_batch(wh: Warehouse, batch: DataFrame, batch_id: int) -> None:
    """Fold one micro-batch into the landing deltas and gold (replay-safe)."""
    version = batch_id + 1
    if wh.current_version(GOLD) >= version:
        return
    lines = batch.withColumn("year", file_year()).filter(F.col("year").isNotNull())
    # The distinct years of one batch: a short list that drives partition pruning.
    years = [r.year for r in lines.select("year").distinct().collect()]
    earlier = _deltas(wh, batch_id, years)
    fresh_lines = new_lines(lines.drop("year"), earlier)
    delta = with_landings(landing_sums(fresh_lines), lines).withColumn("year", file_year())
    (delta.hint("rebalance", F.col("year")).write  # few files for each year
     .mode("overwrite").partitionBy("year")
     .parquet(f"{wh.table_dir(LANDINGS)}/batch={batch_id}"))
    touched = (lines.select(F.col("enterprise_number").alias("enterprise"), "year").distinct())
    deltas = _deltas(wh, batch_id + 1, years)
    fresh = None
    if deltas is not None:
        company_year = [F.col("enterprise_number") == F.col("enterprise"), deltas["year"] == touched["year"]]
        fresh = gold_from_deltas(deltas.join(touched, company_year, "left_semi")).select(*A.GOLD_COLUMNS)
    gold = PartedTable(wh, GOLD)
    stored = gold.read(map(str, years))
    if stored is not None:
        kept = stored.join(touched, list(A.GOLD_KEY), "left_anti").select(*A.GOLD_COLUMNS)
        fresh = kept if fresh is None else kept.unionByName(fresh)
    if fresh is None:
        fresh = wh.spark.createDataFrame([], gold_schema())
    gold.replace(fresh, "year", years, version)


def run_gold_stream(spark: SparkSession, source: DataFrame, wh: Warehouse,
                    checkpoint: str, available_now: bool = True):
    """Start the gold stream over ``source`` (a streaming DataFrame of landed lines)."""
    writer = (source.writeStream
              .foreachBatch(lambda df, bid: process_batch(wh, df, bid))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_gold(spark: SparkSession, wh: Warehouse) -> DataFrame:
    stored = PartedTable(wh, GOLD).read()
    return spark.createDataFrame([], gold_schema()) if stored is None else stored.select(*A.GOLD_COLUMNS)


def gold_schema() -> str:
    return ", ".join(["enterprise string", "year int"] + [f"{m} double" for m in A.GOLD_METRICS])


def gold_stream(spark: SparkSession, data_dir: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every landed-line file not yet seen, then return the gold rows."""
    wh = Warehouse.for_data(spark, data_dir)
    source = stream_table(spark, data_dir, "filing_line", max_files_per_trigger)
    q = run_gold_stream(spark, source, wh, f"{wh.root}/_streams/gold_stream")
    q.awaitTermination()
    return current_gold(spark, wh)
