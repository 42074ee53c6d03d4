"""Merkle manifest of a dataset: one digest for all rows, and short proofs for each.

Every row is a leaf.  The leaves of a tree stand in order of their id; two
neighbours at a time become one node until one is left, the tree's root.  The
trees' roots, in order of the trees' names, are the leaves of a last tree, whose
root stands for the whole dataset.

Only every tenth level is stored.  To extract proofs, each aligned subtree of up
to 1,024 nodes makes the levels between again from its stored nodes, gives every
node its siblings and forgets the rest, so neither a large tree nor its inner
nodes ever have to be in one place.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpdata.llm.common import scratch_path, stored
from corpdata.sources.store import path_exists

LEVELS = 10
"""Levels from one stored level to the next."""

SIBLINGS = "array<struct<before: string, after: string>>"
"""For each level, what stands before and after a node in its parent; empty where nothing does."""


def row_digest(*columns: Column) -> Column:
    """Digest of a row's values: each as its length in bytes, a colon and its text; null as ``-``."""
    def written(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*map(written, columns)), 256)


def tree_name(group: Column) -> Column:
    """A name for the tree of a group: never null, in the order of the groups, null first."""
    return F.coalesce(F.concat(F.lit("="), group.cast("string")), F.lit(""))


def folded(leaf: Column, siblings: Column) -> Column:
    """The root that ``leaf`` leads to with the given siblings."""
    return F.aggregate(siblings, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def siblings_digest(siblings: Column) -> Column:
    """One digest for a whole proof: its siblings level by level, from left to right."""
    return F.sha2(F.array_join(F.transform(siblings, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def _numbered(leaves: DataFrame) -> DataFrame:
    """Add each leaf's place in its tree and the tree's size, without bringing a tree to one task."""
    order = ["tree", "id", "leaf"]
    rows = stored(leaves.repartitionByRange(*order).sortWithinPartitions(*order)
                  .withColumn("_at", F.monotonically_increasing_id()), "sorted-leaves")
    rows = rows.withColumn("_range", F.shiftright("_at", 33))  # the id's upper bits number the range
    tree = Window.partitionBy("tree")
    before = F.sum("_n").over(tree.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    ranges = rows.groupBy("tree", "_range").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    ranges = ranges.select("tree", "_range", F.sum("_n").over(tree).alias("_size"),
                           (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"))
    return (rows.join(ranges, ["tree", "_range"])
            .withColumn("_place", F.col("_at") + F.col("_shift")).drop("_at", "_range", "_shift"))


def _subtree(nodes: list[str], size: int) -> list[list[str]]:
    """The levels of an aligned subtree from its lowest ``nodes``; ``size`` nodes of the tree are on their level."""
    levels = [nodes]
    for _ in range(min(LEVELS, (size - 1).bit_length())):
        below = levels[-1]
        levels.append([sha256("".join(below[i:i + 2]).encode()).hexdigest() for i in range(0, len(below), 2)])
    return levels


def _in_order(block: pa.Table) -> tuple[pa.Table, list[list[str]]]:
    block = block.take(pa.array(np.argsort(block["_place"].to_numpy())))
    return block, _subtree(block["leaf"].to_pylist(), block["_size"][0].as_py())


def _block() -> Column:
    return F.shiftright("_place", LEVELS).alias("_block")


def _store_tree(leaves: DataFrame, path: str) -> DataFrame:
    """Write the leaves and every tenth level above them; return the roots as ``tree, leaf``."""
    spark = leaves.sparkSession

    def parent(block: pa.Table) -> pa.Table:
        block, levels = _in_order(block)
        size, place = block["_size"][0].as_py(), block["_place"][0].as_py()
        return pa.table({"tree": block["tree"][:1], "leaf": levels[-1], "_place": [place >> LEVELS],
                         "_size": [-(-size >> LEVELS)]})

    _numbered(leaves).write.parquet(f"{path}/level-0")
    nodes, level = spark.read.parquet(f"{path}/level-0"), 0
    while (nodes.agg(F.max("_size")).first()[0] or 0) > 1:
        level += 1
        (nodes.select("tree", "leaf", "_place", "_size").groupBy("tree", _block())
         .applyInArrow(parent, "tree string, leaf string, _place long, _size long").write.parquet(f"{path}/level-{level}"))
        nodes = spark.read.parquet(f"{path}/level-{level}")
    return nodes.select("tree", "leaf")


def write_manifest(leaves: DataFrame, path: str) -> None:
    """Store the manifest of ``leaves`` (``tree, id, leaf`` and any columns to keep beside them) in a new folder.

    ``tree`` comes from :func:`tree_name`, ``leaf`` from :func:`row_digest`.  A
    null id comes first; leaves that share an id stand in order of their digest.
    Kept columns must not begin with an underscore.  No rows give an empty
    manifest without a root.
    """
    roots = _store_tree(leaves, f"{path}/rows")
    _store_tree(roots.select(F.lit("").alias("tree"), F.col("tree").alias("id"), "leaf"), f"{path}/trees")


def _proofs(spark: SparkSession, path: str, above: DataFrame | None) -> DataFrame:
    """The leaves stored in ``path`` with ``siblings, subroot, root``.

    ``above`` has the same for each tree's root, with a ``_place`` of 0; without
    it the tree's own root is the last.
    """
    levels = [spark.read.parquet(f"{path}/level-0")]
    while path_exists(spark, f"{path}/level-{len(levels)}"):
        levels.append(spark.read.parquet(f"{path}/level-{len(levels)}"))
    if above is None:
        above = levels[-1].select("tree", "_place", F.array().cast(SIBLINGS).alias("siblings"),
                                  F.col("leaf").alias("subroot"), F.col("leaf").alias("root"))

    def extract(block: pa.Table, upper: pa.Table) -> pa.Table:
        block, subtree = _in_order(block)
        rest = upper["siblings"][0].as_py()
        rest = [s["before"] for s in rest], [s["after"] for s in rest]
        before, after = [], []
        for i in range(block.num_rows):
            for k, level in enumerate(subtree[:-1]):
                at = i >> k
                before.append(level[at - 1] if at % 2 else "")
                after.append("" if at % 2 else "".join(level[at + 1:at + 2]))
            before += rest[0]
            after += rest[1]
        steps = len(subtree) - 1 + len(rest[0])
        pairs = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], ["before", "after"])
        ends = pa.array(np.arange(block.num_rows + 1, dtype=np.int32) * steps)
        first = pa.array(np.zeros(block.num_rows, np.int64))
        return (block.drop_columns(["_size", "_block"]).append_column("siblings", pa.ListArray.from_arrays(ends, pairs))
                .append_column("subroot", upper["subroot"].take(first)).append_column("root", upper["root"].take(first)))

    for nodes in reversed(levels if len(levels) == 1 else levels[:-1]):
        nodes = nodes.withColumn("_block", _block())
        names = [f for f in nodes.schema.fields if f.name not in ("_size", "_block")]
        schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in names]
                           + [f"siblings {SIBLINGS}", "subroot string", "root string"])
        upper = above.select("tree", F.col("_place").alias("_block"), "siblings", "subroot", "root")
        above = nodes.groupBy("tree", "_block").cogroup(upper.groupBy("tree", "_block")).applyInArrow(extract, schema)
    return above


def proofs(spark: SparkSession, path: str) -> DataFrame:
    """The leaves of a stored manifest with their ``siblings``, their tree's ``subroot`` and the dataset's ``root``."""
    trees = _proofs(spark, f"{path}/trees", None)
    above = trees.select(F.col("id").alias("tree"), F.lit(0).cast("long").alias("_place"), "siblings",
                         F.col("leaf").alias("subroot"), "root")
    return _proofs(spark, f"{path}/rows", above).drop("_place")


DOCUMENT_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def check_documents(docs: DataFrame, found: dict[str, str] | None = None) -> DataFrame:
    """Make the manifest of documents, one tree per language, and check a copy of them against it.

    ``found`` maps columns of the documents to those columns of ``docs`` that
    hold what the copy has instead.  Returns each document's ``doc_id, leaf,
    subroot, root, proof_sha256`` (one digest for its proof), the ``folded_root``
    that its copy leads to, and whether that is the dataset's root (``verified``).
    Nulls have a digest of their own, and rows that repeat an id a leaf each.
    """
    original = [F.col(c) for c in DOCUMENT_COLUMNS]
    copy = [F.col((found or {}).get(c, c)) for c in DOCUMENT_COLUMNS]
    path = scratch_path(docs.sparkSession, "manifest")
    write_manifest(docs.select(tree_name(F.col("lang")).alias("tree"), F.col("doc_id").alias("id"),
                               row_digest(*original).alias("leaf"), row_digest(*copy).alias("copy")), path)
    checked = proofs(docs.sparkSession, path).withColumn("folded_root", folded(F.col("copy"), F.col("siblings")))
    return checked.select(F.col("id").alias("doc_id"), "leaf", "subroot", "root",
                          siblings_digest(F.col("siblings")).alias("proof_sha256"), "folded_root",
                          (F.col("folded_root") == F.col("root")).alias("verified"))
