"""Tables whose versions share the parts that did not change.

A version is a short list of parts, each a folder of Parquet files.  A new
version lists the folders written for it beside those it takes over, so its cost
is that of the changed parts.  Like other tables, a version counts once its list
is complete; folders are never changed or removed.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpdata.sources.store import Warehouse, subfolders


class PartedTable:
    """A table of the warehouse in named parts."""

    def __init__(self, warehouse: Warehouse, name: str):
        self.warehouse, self.name = warehouse, name

    def parts(self) -> dict[str, str]:
        """The folder of each part of the current version, relative to the table; none before the first."""
        listing = self.warehouse.read(self.name)
        return {} if listing is None else {r["part"]: r["folder"] for r in listing.collect()}

    def exists(self) -> bool:
        return self.warehouse.current_version(self.name) > 0

    def read(self, parts: Iterable[str] | None = None) -> DataFrame | None:
        """The rows of the given parts, or of all; None if there are none."""
        known = self.parts()
        folders = [known[p] for p in (known if parts is None else parts) if p in known]
        if not folders:
            return None
        return self.warehouse.spark.read.parquet(*[f"{self.warehouse.table_dir(self.name)}/{f}" for f in folders])

    def write_folder(self, rows: DataFrame) -> str:
        """Store ``rows`` in a folder of their own, which no version lists yet."""
        folder = f"parts/{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.warehouse.table_dir(self.name)}/{folder}")
        return folder

    def commit(self, parts: dict[str, str], version: int | None = None) -> None:
        """Make a version of the given parts and their folders the current one."""
        listing = self.warehouse.spark.createDataFrame(sorted(parts.items()), "part string, folder string").coalesce(1)
        if version is None:
            self.warehouse.write(listing, self.name)
        else:
            self.warehouse.write_version(listing, self.name, version)

    def replace(self, rows: DataFrame, by: str, replaced: Iterable, version: int | None = None) -> None:
        """A version in which ``rows`` are all rows whose column ``by`` has one of the values ``replaced``.

        Each value of ``by`` is a part; parts of other values stay as they are.
        """
        values = {str(v) for v in replaced}
        kept = {p: f for p, f in self.parts().items() if p not in values}
        if values:
            folder = f"parts/{uuid.uuid4().hex}"
            path = f"{self.warehouse.table_dir(self.name)}/{folder}"
            (rows.withColumn("part", F.col(by)).hint("rebalance", F.col("part"))  # few files for each part
             .write.partitionBy("part").parquet(path))
            kept |= {f.removeprefix("part="): f"{folder}/{f}" for f in subfolders(self.warehouse.spark, path)}
        self.commit(kept, version)
