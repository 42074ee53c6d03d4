"""From raw documents to token files, in stages.

Each stage takes what the one before it kept, as stored, and returns the
documents that go on; the last writes token ids and returns what its files hold.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpdata.llm import benchmark_leaks, mixing, near_copies, quality, tokens
from corpdata.llm.common import numbered, scratch_path
from corpdata.sources.tables import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents that fail the standard quality policy, null and empty texts among them."""
    return quality.keep_good(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: the smallest id, a single row where ids repeat or are missing."""
    rows, number = numbered(docs, "numbered-documents")
    groups = near_copies.near_copy_groups(rows, id_col=number)
    first = F.min_by(number, F.struct(F.col("doc_id").isNull(), "doc_id", number)).alias(number)
    kept = rows.select(number, "doc_id").join(groups, number).groupBy("component_id").agg(first)
    return rows.join(kept, number, "left_semi").select(*[F.col(f"`{c}`") for c in docs.columns])


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents that hold an item of the benchmark."""
    return benchmark_leaks.without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Store the documents interleaved by source, small sources coming up more often than their size."""
    return mixing.lay_out(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token ids in the order in which the documents are stored, by ``doc_id`` if they aren't."""
    order = [F.length("_metadata.file_name"), F.col("_metadata.file_name"), F.col("_metadata.row_index")]
    try:
        docs.select(*order)
    except AnalysisException:  # not read from files
        order = [F.col("doc_id")]
    files = tokens.write_token_files(docs, scratch_path(spark, "tokens"), tokens.default_tokenizer(), order)
    return tokens.decode_documents(files)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near copies", keep_one_of_near_copies),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("source mixing", mix_by_source),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is stored and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, "stage-" + name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
