"""Ledger statuses kept current while worker attempts arrive, as a Structured Streaming job.

Each company has a state that merges with new attempts: its first terminal
outcome by ``seq``, its last outcome, and which attempts it has seen, as ranges
of ``seq``.  A repeated attempt lies in a range and counts once; arrival order
does not matter, because every pick is by ``seq``.

States are stored in parts by company.  A batch reads and writes the parts of
its own companies and no earlier attempts.  Versions are numbered after the
micro-batch, so a batch replayed after a stop is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpdata.operators import ledger as G
from corpdata.sources.parts import PartedTable
from corpdata.sources.store import Warehouse
from corpdata.sources.tables import stream_table

STATE = "ledger_stream/states"
PARTS = 256
"""Parts that the companies' states are spread over."""

RANGES = "array<struct<from: bigint, to: bigint>>"


def unseen(outcomes: DataFrame, states: DataFrame) -> DataFrame:
    """The attempts that their company's state has not counted yet."""
    seen = F.exists("_seen", lambda r: F.col("seq").between(r["from"], r["to"]))
    return (outcomes.join(states.select("EnterpriseNumber", "_seen"), "EnterpriseNumber", "left")
            .filter(~F.coalesce(seen, F.lit(False))).drop("_seen"))


def seen_ranges(ranges: DataFrame) -> DataFrame:
    """``_seen``: each company's ranges ``from, to`` with those joined that follow each other."""
    order = Window.partitionBy("EnterpriseNumber").orderBy("from")
    starts = F.coalesce(F.col("from") > F.lag("to").over(order) + 1, F.lit(True))
    runs = (ranges.withColumn("_starts", starts.cast("int")).withColumn("_run", F.sum("_starts").over(order))
            .groupBy("EnterpriseNumber", "_run").agg(F.min("from").alias("from"), F.max("to").alias("to")))
    return runs.groupBy("EnterpriseNumber").agg(F.array_sort(F.collect_list(F.struct("from", "to"))).alias("_seen"))


def merge_states(states: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The states of the companies in ``outcomes`` after these attempts; ``states`` may hold others."""
    new = unseen(outcomes, states).checkpoint()
    touched = new.select("EnterpriseNumber").distinct()
    old = states.join(touched, "EnterpriseNumber", "left_semi")
    folded = old.drop("_seen").unionByName(G.fold_outcomes(new))
    ranges = (old.select("EnterpriseNumber", F.inline("_seen"))
              .unionByName(new.select("EnterpriseNumber", F.col("seq").alias("from"), F.col("seq").alias("to"))))
    merged = folded.groupBy("EnterpriseNumber").agg(
        F.min_by("_first", "_first_seq").alias("_first"), F.min("_first_seq").alias("_first_seq"),
        F.max_by("_last", "_last_seq").alias("_last"), F.max("_last_seq").alias("_last_seq"), F.sum("_n").alias("_n"))
    return merged.join(seen_ranges(ranges), "EnterpriseNumber")


def no_states(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "EnterpriseNumber string, _first struct<outcome: string, error_message: string>, "
                                     f"_first_seq bigint, _last string, _last_seq bigint, _n bigint, _seen {RANGES}")


def process_batch(wh: Warehouse, batch: DataFrame, batch_id: int) -> None:
    """Merge the batch's attempts into the states of its companies."""
    version = batch_id + 1
    if wh.current_version(STATE) >= version:
        return
    part = F.pmod(F.xxhash64("EnterpriseNumber"), F.lit(PARTS)).cast("int")
    outcomes = G.attempt_outcomes(batch).withColumn("_part", part)
    parts = [r["_part"] for r in outcomes.select("_part").distinct().collect()]  # at most PARTS
    table, empty = PartedTable(wh, STATE), no_states(wh.spark)
    stored = table.read(map(str, parts))
    stored = empty if stored is None else stored.select(*empty.columns)
    merged = merge_states(stored, outcomes.drop("_part")).checkpoint()  # also read for the states that stay
    states = stored.join(merged, "EnterpriseNumber", "left_anti").unionByName(merged)
    table.replace(states.withColumn("_part", part), "_part", parts, version)


def ledger_stream(spark: SparkSession, data_dir: str, seed: DataFrame,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every attempt file not yet seen; return the ledger for the ``seed`` companies."""
    wh = Warehouse.for_data(spark, data_dir)
    source = stream_table(spark, data_dir, "fetch_attempt", max_files_per_trigger)
    q = (source.writeStream
         .foreachBatch(lambda df, bid: process_batch(wh, df, bid))
         .option("checkpointLocation", f"{wh.root}/_streams/ledger_stream")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    states = PartedTable(wh, STATE).read()
    return G.apply_outcomes(seed, no_states(spark) if states is None else states)
