"""Versioned Parquet tables.

A table is a folder holding numbered versions ``v00000001``, ``v00000002``...
A write always goes to a new version, so a job can read the current version of
a table while writing the next one, and a stopped write never damages the
version readers see: only versions whose ``_SUCCESS`` marker exists count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from corpdata.session import warehouse_root

_VERSION_PREFIX = "v"


def hadoop_path(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path on it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``."""
    fs, hpath = hadoop_path(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]


def committed_versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Version numbers under ``table_dir`` whose write finished."""
    fs, hpath = hadoop_path(spark, table_dir)
    if not fs.exists(hpath):
        return []
    jvm = spark.sparkContext._jvm
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if not (status.isDirectory() and name.startswith(_VERSION_PREFIX)
                and name[1:].isdigit()):
            continue
        if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(name[1:]))
    return sorted(out)


class Warehouse:
    """Derived tables of one source folder, each stored as versions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_data(cls, spark: SparkSession, data_dir: str) -> "Warehouse":
        return cls(spark, warehouse_root(spark, data_dir))

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def current_path(self, name: str) -> str | None:
        versions = committed_versions(self.spark, self.table_dir(name))
        if not versions:
            return None
        return f"{self.table_dir(name)}/{_VERSION_PREFIX}{versions[-1]:08d}"

    def read(self, name: str) -> DataFrame | None:
        """Current version of ``name``, or None when it was never written."""
        path = self.current_path(name)
        return None if path is None else self.spark.read.parquet(path)

    def read_or_empty(self, name: str, schema) -> DataFrame:
        df = self.read(name)
        if df is None:
            return self.spark.createDataFrame([], schema)
        return df

    def current_version(self, name: str) -> int:
        """Number of the current version of ``name``; 0 when never written."""
        versions = committed_versions(self.spark, self.table_dir(name))
        return versions[-1] if versions else 0

    def write_version(self, df: DataFrame, name: str, version: int,
                      partition_by: Sequence[str] | None = None) -> DataFrame:
        """Write ``df`` as version ``version`` of ``name`` (used for replay-safe batches)."""
        path = f"{self.table_dir(name)}/{_VERSION_PREFIX}{version:08d}"
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return self.spark.read.parquet(path).select(*df.columns)

    def read_version(self, name: str, version: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.table_dir(name)}/{_VERSION_PREFIX}{version:08d}")

    def write(self, df: DataFrame, name: str,
              partition_by: Sequence[str] | None = None) -> DataFrame:
        """Write ``df`` as the next version of ``name`` and return it read back.

        Reading back cuts the lineage: later steps start from the stored files.
        """
        versions = committed_versions(self.spark, self.table_dir(name))
        nxt = (versions[-1] + 1) if versions else 1
        path = f"{self.table_dir(name)}/{_VERSION_PREFIX}{nxt:08d}"
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return self.spark.read.parquet(path).select(*df.columns)
