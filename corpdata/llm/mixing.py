"""Interleaving sources to target weights.

Documents of a source are dealt into blocks.  Time is counted in blocks: a
source of weight w may release its k-th block at k/w and must have it out by
(k+1)/w.  Taking the released block with the earliest deadline each time keeps
every source within one block of its target at every moment.

Times follow from the exact weights over the whole run, so no error adds up.
When a source runs out, the others share its time by their weights; nothing is
dropped.  The schedule is worked out on the driver and takes one number for each
block.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpdata.llm.common import place_in_group
from corpdata.sources.tables import read_table

BLOCK_ROWS = 16
ROW_BLOCKS = 1024
"""Blocks of a source in one row of the schedule."""


def due_times(blocks: dict[str, int], weights: dict[str, float]) -> dict[str, np.ndarray]:
    """When each source's target reaches 0, 1, 2... blocks, up to all it has; ``weights`` are positive."""
    # at level v a source has w * v blocks out, or all; the time is the sum over the sources
    count, weight = (np.array([x[s] for s in blocks], float) for x in (blocks, weights))
    order = np.argsort(count / weight, kind="stable")
    ends = (count / weight)[order]
    out = np.cumsum(count[order])
    active = np.cumsum(weight[order][::-1])[::-1]
    times = out + ends * np.append(active[1:], 0)
    ends, times = np.append(0, ends), np.append(0, times)
    # rounded, so that a whole number stays one
    return {s: np.round(np.interp(np.arange(n + 1) / weights[s], ends, times), 6) for s, n in blocks.items()}


def earliest_deadline_first(blocks: dict[str, int], weights: dict[str, float] | None = None) -> dict[str, np.ndarray]:
    """The time slots of each source's blocks; without weights all sources end together."""
    blocks = {s: n for s, n in blocks.items() if n}
    if not blocks:
        return {}
    due = due_times(blocks, weights or blocks)
    source = np.repeat(np.arange(len(blocks)), list(blocks.values()))
    release = np.concatenate([np.floor(t[:-1]) for t in due.values()]).astype(np.int64)
    # deadline and source in one number
    job = np.concatenate([np.ceil(t[1:]) for t in due.values()]).astype(np.int64) * len(blocks) + source
    order = np.lexsort((job, release))
    release, job = release[order].tolist(), job[order].tolist()
    taken, ready, k = np.empty(len(job), np.int64), [], 0
    for slot in range(len(job)):
        while k < len(job) and (release[k] <= slot or not ready):
            heapq.heappush(ready, job[k])
            k += 1
        taken[slot] = heapq.heappop(ready) % len(blocks)
    slots = np.split(np.argsort(taken, kind="stable"), np.cumsum(list(blocks.values()))[:-1])
    return dict(zip(blocks, slots))


def schedule(blocks: dict[str, int], weights: dict[str, float]) -> dict[str, np.ndarray]:
    """The slots of all blocks.  Sources without a positive weight follow when all others have run out."""
    first = {s: n for s, n in blocks.items() if weights.get(s, 0) > 0}
    last = {s: n for s, n in blocks.items() if s not in first}
    start = sum(first.values())
    return earliest_deadline_first(first, weights) | {
        s: slots + start for s, slots in earliest_deadline_first(last, dict.fromkeys(last, 1.0)).items()}


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, id_col: str = "doc_id",
                source_col: str = "source", block_rows: int = BLOCK_ROWS, temper: float = 0.7) -> DataFrame:
    """Every document's place in the mix: ``id, source, block, slot, position``.

    ``weights`` gives target weights by source; without it they are the sources'
    row counts to the power ``temper``, which lifts small sources.  Documents
    sort by ``position``, which is unique but for gaps where a source's last
    block isn't full.  A null source is a source of its own.  One row per source
    reaches the driver, as many as there are weights.
    """
    null = "\0"
    rows = place_in_group(docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(source_col), F.lit(null)).alias("source")),
                          "source", "id", "_nth")
    counts = {r["source"]: r["n"] for r in docs.groupBy(F.coalesce(F.col(source_col), F.lit(null)).alias("source"))
              .agg(F.count(F.lit(1)).alias("n")).collect()}
    targets = weights if weights is not None else {s: n ** temper for s, n in counts.items()}
    slots = schedule({s: -(-n // block_rows) for s, n in counts.items()}, targets)
    plan = docs.sparkSession.createDataFrame(
        [(s, i // ROW_BLOCKS, x[i:i + ROW_BLOCKS].tolist()) for s, x in slots.items() for i in range(0, len(x), ROW_BLOCKS)],
        "source string, part long, slots array<long>")
    slot = F.get("slots", (F.col("block") % ROW_BLOCKS).cast("int"))
    return (rows.withColumn("block", F.floor(F.col("_nth") / block_rows))
            .withColumn("part", F.floor(F.col("block") / ROW_BLOCKS))
            .join(F.broadcast(plan), ["source", "part"])  # one number for each block
            .select(F.col("id").alias(id_col), F.when(F.col("source") != null, F.col("source")).alias(source_col),
                    "block", slot.alias("slot"),
                    (slot * block_rows + F.col("_nth") % block_rows).alias("position")))


def lay_out(docs: DataFrame, weights: dict[str, float] | None = None, id_col: str = "doc_id") -> DataFrame:
    """The documents themselves, sorted so that a write stores them in mix order.

    Rows without an id come first, in no particular order.  Rows that repeat an
    id share the place of the first.
    """
    places = mix_sources(docs, weights, id_col).groupBy(F.col(id_col).alias("_id")).agg(F.min("position").alias("_at"))
    return (docs.join(places, F.col(id_col) == F.col("_id"), "left")
            .repartitionByRange("_at").sortWithinPartitions("_at").select(*[F.col(f"`{c}`") for c in docs.columns]))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interleave all documents so that small sources come up more often than their size."""
    return mix_sources(read_table(spark, data_dir, "documents"))
