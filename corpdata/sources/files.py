"""Landed files: two-column account CSV files and appends to plain tables."""

from __future__ import annotations

import re
import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Landing layout: csv/{ten-digit company}/{year}_{reference}.csv
COMPANY_IN_PATH = r"/csv/([0-9]{10})/"
FILE_NAME_IN_PATH = r"/([^/]+\.csv)$"
READ_AT_ONCE = 8_000_000
"""Bytes of files that a task gathers before it passes them on."""


def read_filing_csv(spark: SparkSession, root: str) -> DataFrame:
    """Every landed account file under ``root/csv/*/*.csv`` as filing lines.

    The files have two columns and no header.  ``enterprise_number`` and
    ``file_name`` come from the path, ``landed_at`` is the file's modification
    time, and ``line_no`` (0 for the first line) is the line's place in its
    file, recovered from the scan order inside each file.
    """
    raw = (spark.read.schema("code string, value string").option("header", False)
           .option("escape", '"').csv(f"{root.rstrip('/')}/csv/*/*.csv")
           .select("code", "value",
                   F.col("_metadata.file_path").alias("_path"),
                   F.col("_metadata.file_modification_time").alias("landed_at"),
                   F.monotonically_increasing_id().alias("_seq")))
    w = Window.partitionBy("_path").orderBy("_seq")
    return raw.select(
        F.regexp_extract("_path", COMPANY_IN_PATH, 1).alias("enterprise_number"),
        F.regexp_extract("_path", FILE_NAME_IN_PATH, 1).alias("file_name"),
        (F.row_number().over(w) - 1).cast("int").alias("line_no"),
        "code", "value", "landed_at")


def _file_system(root: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", root))


def write_files(files: DataFrame, root: str) -> DataFrame:
    """Write each row's ``content`` as the file ``root/path``; the result has the ``path`` of each file written.

    Files are written as the result is computed, so store it and go on from
    there.  A file is written under a hidden name and then moved to its place,
    so a task that is lost or runs twice never leaves a part of a file.
    ``root`` is on a file system that every executor reaches.
    """
    def write(batches):
        base, folder = _file_system(root)
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"].to_pylist()):
                parent, name = f"{folder}/{path}".rsplit("/", 1)
                hidden = f"{parent}/.{name}.{uuid.uuid4().hex}"
                base.create_dir(parent, recursive=True)
                with base.open_output_stream(hidden) as out:
                    out.write(content)
                base.move(hidden, f"{parent}/{name}")
            yield pa.RecordBatch.from_pydict({"path": batch["path"]})

    return files.select("path", "content").mapInArrow(write, "path string")


def read_written_csv(paths: DataFrame, root: str) -> DataFrame:
    """The account files ``root/path``, for each ``path`` like ``csv/*/*.csv``, as ``enterprise_number, file_name, code, value``.

    Gives the rows of :func:`read_filing_csv`, but the tasks open the files that
    ``paths`` names: nobody has to list millions of files first.
    """
    def read(batches):
        base, folder = _file_system(root)
        for batch in batches:
            names, contents, held = [], [], 0
            for path in batch["path"].to_pylist():
                with base.open_input_stream(f"{folder}/{path}") as file:
                    contents.append(file.read())
                names.append(path)
                held += len(contents[-1])
                if held >= READ_AT_ONCE:
                    yield pa.RecordBatch.from_pydict({"path": names, "content": pa.array(contents, pa.binary())})
                    names, contents, held = [], [], 0
            if names:
                yield pa.RecordBatch.from_pydict({"path": names, "content": pa.array(contents, pa.binary())})

    files = paths.filter(F.col("path").rlike(r"^csv/[^/]+/[^/]+\.csv$")).mapInArrow(read, "path string, content binary")
    text = F.regexp_replace(F.make_valid_utf8(F.col("content").cast("string")), "^\ufeff", "")
    lines = files.select(F.concat(F.lit("/"), "path").alias("_path"), F.explode(F.split(text, r"\r\n|\r|\n")).alias("_line"))
    fields = F.from_csv("_line", "code string, value string", {"escape": '"'})
    return (lines.filter(F.col("_line").rlike(r"[^\x00-\x20]"))  # the others are blank
            .select(F.regexp_extract("_path", COMPANY_IN_PATH, 1).alias("enterprise_number"),
                    F.regexp_extract("_path", FILE_NAME_IN_PATH, 1).alias("file_name"), fields.alias("_fields"))
            .select("enterprise_number", "file_name", "_fields.code", "_fields.value"))


def append_table(df: DataFrame, path: str, mode: str = "append") -> bool:
    """Append (or write with ``mode``) ``df`` to a Parquet table; empty input writes nothing.

    Returns whether anything was written.
    """
    if df.isEmpty():
        return False
    df.write.mode(mode).parquet(path)
    return True
