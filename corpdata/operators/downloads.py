"""Stores of landed files, keyed by path, that only newer landings change.

A store grows by batches.  Each batch has an index of its paths, which also
names the earlier batch whose row of a path it replaces, and the rows
themselves, such as a file's contents or its lines.  Landing reads the narrow
indexes and writes new files alone; what is stored already is never copied,
except when many batches are compacted into one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpdata.sources.parts import PartedTable
from corpdata.sources.store import Warehouse

COMPACT_AT = 64
"""Batches from which on a landing compacts the store first."""


class FileStore:
    """Landed files by ``path``; ``stamp`` names the column that tells which landing is newer."""

    def __init__(self, warehouse: Warehouse, name: str, stamp: str = "fetched_at"):
        self.table, self.stamp = PartedTable(warehouse, name), stamp

    def _batches(self) -> int:
        return max([int(p.removeprefix("index-")) for p in self.table.parts() if p.startswith("index-")], default=0)

    def _read(self, kind: str) -> DataFrame | None:
        return self.table.read([p for p in self.table.parts() if p.startswith(kind)])

    def _current(self, rows: DataFrame) -> DataFrame:
        """The ``rows`` that no later batch replaces."""
        replaced = (self._read("index").filter(F.col("_replaces").isNotNull())
                    .select("path", F.col("_replaces").alias("_batch")))
        return rows.join(replaced, ["path", "_batch"], "left_anti")

    def index(self) -> DataFrame | None:
        """``path``, its stamp and ``_batch`` of every stored file; None before the first landing."""
        index = self._read("index")
        return None if index is None else self._current(index).drop("_replaces")

    def read(self) -> DataFrame | None:
        """The rows of every stored file; None before the first landing."""
        rows = self._read("rows")
        return None if rows is None else self._current(rows).drop("_batch")

    def land(self, offered: DataFrame, rows_of: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Take over the newest landing of each path that is new or newer than the stored one; returns :meth:`read`.

        ``offered`` has ``path``, the stamp and columns that are equal for a
        path; ``rows_of`` gives the rows to store for a selection of it.
        """
        if len(self.table.parts()) >= 2 * COMPACT_AT:
            self.compact()
        others = [c for c in offered.columns if c not in ("path", self.stamp)]
        due = (offered.groupBy("path").agg(F.max(self.stamp).alias(self.stamp), *[F.first(c).alias(c) for c in others])
               .withColumn("_replaces", F.lit(None).cast("int")))
        held = self.index()
        if held is not None:
            held = held.select("path", F.col(self.stamp).alias("_held"), F.col("_batch").alias("_replaces"))
            due = (due.drop("_replaces").join(held, "path", "left")
                   .filter(F.col("_held").isNull() | (F.col(self.stamp) > F.col("_held"))).drop("_held"))
        return self._add(due, rows_of, self.table.parts(), self._batches() + 1)

    def _add(self, due: DataFrame, rows_of: Callable[[DataFrame], DataFrame], parts: dict[str, str], batch: int) -> DataFrame:
        number = F.lit(batch).alias("_batch")
        folder = self.table.write_folder(due.select("*", number))
        due = due.sparkSession.read.parquet(f"{self.table.warehouse.table_dir(self.table.name)}/{folder}")
        if not parts or not due.isEmpty():
            rows = rows_of(due.drop("_replaces", "_batch")).select("*", number)
            self.table.commit(parts | {f"index-{batch}": folder, f"rows-{batch}": self.table.write_folder(rows)})
        return self.read()

    def compact(self) -> None:
        """Copy the stored files into a single batch without the replaced ones."""
        index, rows = self.index(), self.read()
        if index is not None:
            self._add(index.drop("_batch").withColumn("_replaces", F.lit(None).cast("int")), lambda _: rows, {},
                      self._batches() + 1)


def newest_contents(downloads: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """For :meth:`FileStore.land`: the ``content`` of downloads and its ``n_bytes``.

    Of downloads made at the same moment the greatest content in byte order wins.
    """
    def rows(due: DataFrame) -> DataFrame:
        return (downloads.select("path", "fetched_at", "content").join(due, ["path", "fetched_at"])
                .groupBy(*due.columns).agg(F.max("content").alias("content"))
                .withColumn("n_bytes", F.coalesce(F.octet_length("content"), F.lit(0)).cast("bigint")))
    return rows
