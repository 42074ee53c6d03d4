"""Raw table access.

Raw tables are Parquet files named ``<table>.parquet`` inside one data folder.
Readers only name the columns they need; Catalyst prunes the rest at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corpdata.sources.store import hadoop_path

REGISTER_TABLES = ("enterprise", "denomination", "address", "activity",
                   "contact", "establishment", "code")
"""The seven register extracts, in load order."""

RAW_TABLES = REGISTER_TABLES + ("filing_line", "api_response", "statute_payload",
                                "register_page", "fetch_attempt")
"""Every raw table the jobs read."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read raw table ``name`` as a file stream.

    A file stream watches a folder.  A table stored as a folder of part files is
    watched itself; else files named like the table (``name.parquet`` or
    ``name*.parquet`` parts landing later) are picked up as they arrive.
    """
    fs, path = hadoop_path(spark, table_path(data_dir, name))
    if fs.exists(path) and fs.getFileStatus(path).isDirectory():
        reader = spark.readStream.schema(read_table(spark, data_dir, name).schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        return reader.parquet(table_path(data_dir, name))
    glob = f"{name}*.parquet"
    schema = spark.read.option("pathGlobFilter", glob).parquet(data_dir.rstrip("/")).schema
    reader = (spark.readStream.schema(schema)
              .option("pathGlobFilter", glob))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(data_dir.rstrip("/"))
