"""Session helpers: the shared folder jobs write to and a local session for tests."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Tables that jobs write (gold, silver, ledger, stores) and lineage cuts live
    below it, so every executor can read them.  A session without the setting
    is refused rather than silently falling back to a machine-local folder.
    """
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    if not conf:
        conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            # getCheckpointDir() returns <dir>/<uuid>; keep the configured parent.
            conf = current.rsplit("/", 1)[0]
    if not conf:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for job outputs")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(conf)
    return conf.rstrip("/")


NAMESPACE_CONF = "corpdata.namespace"
"""Session setting naming the warehouse namespace (e.g. ``prod``, ``test-1234``)."""


def warehouse_root(spark: SparkSession, data_dir: str) -> str:
    """Folder for the tables derived from one source folder.

    Derived tables are kept apart per namespace (``corpdata.namespace``,
    default ``default``) and per source folder, so gold built from one dataset
    or environment never merges into gold built from another.
    """
    norm = data_dir.rstrip("/")
    tag = os.path.basename(norm) or "data"
    digest = hashlib.sha1(norm.encode("utf-8")).hexdigest()[:10]
    safe = "".join(ch if ch.isalnum() or ch in "._-" else "_" for ch in tag)
    namespace = spark.conf.get(NAMESPACE_CONF, "default") or "default"
    return f"{shared_dir(spark)}/corpdata/{namespace}/{safe}-{digest}"


def local_session(app: str = "corpdata", cores: int = 8,
                  checkpoint_dir: str | None = None, memory: str = "12g") -> SparkSession:
    """A single-machine session with the settings the jobs expect.

    In local mode every task runs inside the driver JVM, so ``memory`` sizes
    the heap all tasks share.  ``checkpoint_dir`` is applied only when the
    session has none yet.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", memory)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.sparkContext.getConf().get("spark.checkpoint.dir") \
            and spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark
