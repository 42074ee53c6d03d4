"""Helpers shared by the corpus operators."""

from __future__ import annotations

import ctypes
import uuid
from collections.abc import Callable
from contextlib import suppress

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpdata.session import shared_dir

WHITE_SPACE = r"[\x20\x09-\x0D]+"
"""What separates words: space and the ASCII control characters tab to carriage return."""

MAP_BITS = 32
"""Bits of a bit map for each key in it."""
MOST_MAP_BITS = 1 << 27
"""Bits of the largest bit map, 16 MB.  With more keys it lets more other rows through."""


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it.

    The optimizer may copy a column's expression into every place that uses it,
    lambda functions included; a one-element array binds the value instead.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """The words of ``text`` in order; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE, -1), "")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new folder below the cluster's shared folder."""
    return f"{shared_dir(spark)}/corpdata-llm/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back: later steps survive lost executors."""
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def release_memory() -> None:
    """Give memory that is free in this Python process back to the machine.

    A Python worker lives on after its task, and so would all the memory that
    the task has ever used, beside what the executor's next steps need.
    """
    pa.default_memory_pool().release_unused()
    with suppress(AttributeError, OSError):  # only the GNU C library keeps freed memory for long
        ctypes.CDLL(None).malloc_trim(0)


def likely_among(rows: DataFrame, key: str, wanted: DataFrame, count: int) -> DataFrame:
    """The ``rows`` whose ``key`` is among the ``count`` ones of ``wanted``, and a few hundredths of the others.

    Keys are looked up in a bit map that every task gets, so wide rows that an
    exact join would drop need not be shuffled for it.
    """
    def place(c: str) -> Column:
        return F.pmod(F.xxhash64(F.col(c)), F.lit(min(MOST_MAP_BITS, MAP_BITS * max(1, count))))

    maps = (wanted.select(place(key).alias("_place")).groupBy(F.bitmap_bucket_number("_place").alias("_bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("_place")).alias("_bits")))
    bit = F.bitmap_bit_position(place(key))
    byte = F.conv(F.hex(F.substring("_bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = (F.bitmap_bucket_number(place(key)) == F.col("_bucket")) & (F.getbit(byte, (bit % 8).cast("int")) == 1)
    return rows.join(F.broadcast(maps), found, "left_semi")


def numbered(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """``df`` stored with a number for each row, and the number's column, whose name no other column has.

    Ids may repeat or be missing; a stored row keeps its number.
    """
    column = "_row"
    while column in df.columns:
        column += "_"
    return stored(df.withColumn(column, F.monotonically_increasing_id()), name), column


def place_in_group(rows: DataFrame, group: str, key: str, out: str, buckets: int = 1024) -> DataFrame:
    """Number the rows of each group 0, 1, 2... without sending a group to one task.

    Rows are numbered inside hash buckets of ``key``; each bucket starts where
    the group's earlier buckets end.  ``group`` must not be null.
    """
    rows = rows.withColumn("_bucket", F.pmod(F.xxhash64(key), F.lit(buckets)))
    earlier = (Window.partitionBy(group).orderBy("_bucket")
               .rowsBetween(Window.unboundedPreceding, -1))
    starts = (rows.groupBy(group, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
              .select(group, "_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start")))
    inside = Window.partitionBy(group, "_bucket").orderBy(key)
    return (rows.withColumn("_place", F.row_number().over(inside) - 1)
            .join(starts, [group, "_bucket"])
            .withColumn(out, F.col("_start") + F.col("_place"))
            .drop("_bucket", "_start", "_place"))
