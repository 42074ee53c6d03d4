"""URL rules by host and path prefix, applied with a sort-merge sweep.

Written with its labels reversed, a host is a prefix of all its subdomains, so a
rule covers one interval of sorted hosts, and intervals nest or are apart.  URLs
and rules are cut into the same key ranges and sorted; a single pass over a range
keeps a stack of the rule hosts whose intervals are open.  A rule that covers
several ranges starts anew in each.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpdata.sources.tables import read_table

RULES = (("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
         ("net", "/es/", "block"), ("net", "/fr/", "block"))
"""The standing rules: host, path prefix, verdict."""

LABEL_END = "\x01"
DEFAULT = "allow"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """The host's labels from last to first, each closed, so that keys of subdomains start with it."""
    return F.when(host == "", "").otherwise(
        F.concat(F.array_join(F.reverse(F.split(host, r"\.", -1)), LABEL_END), F.lit(LABEL_END)))


def _range_of(key: Column, bounds: list[str]) -> Column:
    """How many of the sorted ``bounds`` are at or below ``key``, by binary search."""
    if not bounds:
        return F.lit(0)
    held = F.array(*[F.lit(b) for b in bounds])

    def halve(state: Column, _: Column) -> Column:
        middle = F.floor((state["lo"] + state["hi"]) / 2).cast("int")
        right = F.get(held, middle) <= key
        open_ = state["lo"] < state["hi"]
        return F.struct(F.when(open_ & right, middle + 1).otherwise(state["lo"]).alias("lo"),
                        F.when(open_ & ~right, middle).otherwise(state["hi"]).alias("hi"))

    return F.aggregate(F.sequence(F.lit(0), F.lit(len(bounds).bit_length())),
                       F.struct(F.lit(0).alias("lo"), F.lit(len(bounds)).alias("hi")), halve, lambda s: s["lo"])


def _bounds(keys: DataFrame, ranges: int) -> list[str]:
    """Keys that cut ``keys`` into about equal ranges, from a sample of some 50 keys a range."""
    n = keys.count()
    if n < 1000 or ranges < 2:
        return []
    sample = [r[0] for r in keys.sample(min(1.0, 50 * ranges / n), seed=7).sort("key").collect()]
    return sorted({sample[i * len(sample) // ranges] for i in range(1, ranges)}) if sample else []


def apply_rules(urls: DataFrame, rules: DataFrame, id_col: str, url_col: str = "url", default: str = DEFAULT,
                ranges: int | None = None) -> DataFrame:
    """Judge each URL: ``id, host, path, rule, verdict``.

    ``rules`` has ``host, path, verdict``.  A rule fits its host and all
    subdomains if the URL's path starts with the rule's; the longest rule wins,
    between equals the longer host, between repeats of one rule ``block``.  A URL
    that no rule fits gets a null rule and ``default``.  Null URLs and those
    without ``://`` have an empty host and path.  A range holds the rules of its
    open hosts in memory.
    """
    spark = urls.sparkSession
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # the id ends the key, so that even one URL in many rows is cut into ranges
    left = urls.select(F.col(id_col).alias("id"), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    left = left.withColumn("key", F.concat(host_key(F.col("host")), F.lit("\0"), "path", F.lit("\0"),
                                           F.hex(F.xxhash64("id"))))
    bounds = _bounds(left.select("key"), ranges)
    right = (rules.where("host != ''").groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
             .withColumn("key", host_key(F.col("host"))))
    # the largest code point stands behind all keys that start with the rule's
    right = right.withColumn("range", F.explode(F.sequence(
        _range_of(F.col("key"), bounds), _range_of(F.concat("key", F.lit("\U0010FFFF")), bounds))))
    both = (left.select(_range_of(F.col("key"), bounds).alias("range"), "key", F.lit(1).alias("kind"), "id", "host", "path",
                        F.lit(None).cast("string").alias("verdict"))
            .unionByName(right.select("range", "key", F.lit(0).alias("kind"), "host", "path", "verdict"),
                         allowMissingColumns=True))
    id_type = left.schema["id"].dataType.simpleString()
    swept = (both.repartition(ranges, "range").sortWithinPartitions("range", "key", "kind")
             .mapInArrow(_sweep(default), f"id {id_type}, host string, path string, rule string, verdict string"))
    return swept.withColumnRenamed("id", id_col)


def _sweep(default: str):
    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stack: list[tuple[str, str, dict[str, str], list[int]]] = []  # key, host, verdicts by path, path lengths
        at = None
        for batch in batches:
            cols = {n: batch.column(n).to_pylist() for n in batch.schema.names}
            urls, found = [], []
            for i, (where, key, kind) in enumerate(zip(cols["range"], cols["key"], cols["kind"])):
                if where != at:
                    stack, at = [], where
                while stack and not key.startswith(stack[-1][0]):
                    stack.pop()
                host, path = cols["host"][i], cols["path"][i]
                if kind == 0:
                    if not stack or stack[-1][0] != key:
                        stack.append((key, host, {}, []))
                    _, _, verdicts, lengths = stack[-1]
                    verdicts[path] = cols["verdict"][i]
                    if len(path) not in lengths:
                        lengths.append(len(path))
                        lengths.sort(reverse=True)
                    continue
                best = (-1, None, default)
                for _, rule_host, verdicts, lengths in reversed(stack):
                    for n in lengths:
                        if n <= len(path) and (verdict := verdicts.get(path[:n])):
                            if len(rule_host) + n > best[0]:
                                best = (len(rule_host) + n, rule_host + path[:n], verdict)
                            break
                urls.append(i)
                found.append(best)
            if urls:
                ids = batch.column("id").take(pa.array(urls))
                yield pa.record_batch([ids, pa.array([cols["host"][i] for i in urls]), pa.array([cols["path"][i] for i in urls]),
                                       pa.array([f[1] for f in found], pa.string()), pa.array([f[2] for f in found])],
                                      ["id", "host", "path", "rule", "verdict"])
    return sweep


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every page's URL by the standing rules."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return apply_rules(read_table(spark, data_dir, "pages"), rules, "page_id")
