"""Shards built from fixed virtual slots.

A record's key decides its slot for good; a small stored map says which shard
each slot is in.  Rebalancing writes a new version of the map that moves as few
slots as it can, so most records stay where they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpdata.sources.store import Warehouse
from corpdata.sources.tables import read_table

N_SLOTS = 4096
"""Virtual slots.  Enough for hundreds of shards; the map has one row for each."""


def slot_loads(records: DataFrame, slot: str = "v_slot", size: str = "size") -> DataFrame:
    """Rows and bytes in each slot that holds records."""
    return records.groupBy(slot).agg(F.count(F.lit(1)).alias("rows"), F.sum(size).alias("bytes"))


def edit_map(loads: DataFrame, previous: DataFrame | None, n_shards: int,
             n_slots: int = N_SLOTS, slack: float = 0.02) -> DataFrame:
    """A slot-to-shard map with near-equal bytes: ``v_slot, rows, bytes, shard``.

    Slots stay in their previous shard as long as it holds no more than its
    equal share and ``slack``; the others, and all slots of a first map, go by
    falling size to the shard that is emptiest so far.  Empty slots are mapped
    too, for records still to come.  The work is bounded by ``n_slots``.
    """
    spark = loads.sparkSession
    if previous is None:
        previous = spark.createDataFrame([], "v_slot long, shard int")
    slots = (spark.range(n_slots).select(F.col("id").alias("v_slot"))
             .join(loads, "v_slot", "left").join(previous.select("v_slot", F.col("shard").alias("old")), "v_slot", "left")
             .select("v_slot", F.coalesce("rows", F.lit(0)).alias("rows"), F.coalesce("bytes", F.lit(0)).alias("bytes"),
                     F.when(F.col("old") < n_shards, F.col("old")).alias("old")))
    weight = F.col("bytes") + 1  # so that empty slots are spread as well
    so_far = (Window.partitionBy("old").orderBy(F.desc("bytes"), "v_slot")
              .rowsBetween(Window.unboundedPreceding, 0))
    share = F.sum(weight).over(Window.partitionBy()) / n_shards
    slots = slots.select("*", weight.alias("weight"), share.alias("share")).select(
        "v_slot", "rows", "bytes", "weight",
        F.when(F.sum("weight").over(so_far) <= F.col("share") * (1 + slack), F.col("old")).alias("stays"))
    moving = F.reverse(F.array_sort(F.collect_list(F.when(
        F.col("stays").isNull(), F.struct("weight", "v_slot", "rows", "bytes")))))
    all_slots = slots.agg(
        moving.alias("moving"),
        F.array(*[F.coalesce(F.sum(F.when(F.col("stays") == s, F.col("weight"))), F.lit(0))
                  for s in range(n_shards)]).alias("held"))

    def place(state, slot):
        at = F.array_position(state["held"], F.array_min(state["held"])) - 1
        return F.struct(
            F.transform(state["held"], lambda x, i: F.when(i == at, x + slot["weight"]).otherwise(x)).alias("held"),
            F.array_append(state["shards"], at.cast("int")).alias("shards"))

    moved = (all_slots.select("moving", F.aggregate(
        "moving", F.struct(F.col("held"), F.array().cast("array<int>").alias("shards")),
        place, lambda state: state["shards"]).alias("shards"))
        .select(F.explode(F.arrays_zip("moving", "shards")).alias("m"))
        .select("m.moving.v_slot", "m.moving.rows", "m.moving.bytes", F.col("m.shards").alias("shard")))
    kept = slots.where("stays is not null").select("v_slot", "rows", "bytes", F.col("stays").alias("shard"))
    return kept.unionByName(moved)


def assign_shards(records: DataFrame, slot_map: DataFrame, key: str) -> DataFrame:
    """Add ``shard`` and ``slot``, the record's place in its shard (0, 1, 2... without gaps).

    Records are numbered inside their virtual slot; a slot starts where the
    shard's earlier slots end.
    """
    earlier = (Window.partitionBy("shard").orderBy("v_slot").rowsBetween(Window.unboundedPreceding, -1))
    starts = slot_map.select("v_slot", "shard", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("start"))
    inside = Window.partitionBy("v_slot").orderBy(key)
    return (records.withColumn("place", F.row_number().over(inside) - 1)
            .join(F.broadcast(starts), "v_slot")  # one row per slot
            .withColumn("slot", (F.col("start") + F.col("place")).cast("long"))
            .drop("start", "place"))


def shard_records(docs: DataFrame, warehouse: Warehouse, n_shards: int, id_col: str = "doc_id",
                  text_col: str = "text", n_slots: int = N_SLOTS) -> DataFrame:
    """Every record's size, checksum, shard and place, under a new version of the stored map.

    Size is the text's UTF-8 bytes plus one; a null text has none.  The slot
    hashes id, size and checksum, so records without an id still spread by their
    text; rows equal in all of them share a slot.
    """
    records = docs.select(
        F.col(id_col).alias("id"),
        (F.coalesce(F.octet_length(text_col), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col(text_col), F.lit("")).cast("binary")).alias("text_crc32"))
    records = records.withColumn("v_slot", F.pmod(F.xxhash64("id", "size", "text_crc32"), F.lit(n_slots)))
    slot_map = warehouse.write(
        edit_map(slot_loads(records), warehouse.read("slot_map"), n_shards, n_slots), "slot_map")
    return assign_shards(records, slot_map, "id").withColumnRenamed("id", id_col)


def document_shards(spark: SparkSession, data_dir: str, n_shards: int = 16) -> DataFrame:
    """Spread all documents over shards of near-equal bytes."""
    placed = shard_records(read_table(spark, data_dir, "documents"), Warehouse.for_data(spark, data_dir), n_shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), F.col("v_slot").alias("virtual_slot"))
