"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger keeps the measurements
and one bit per failed rule, so that a policy (a named set of rules) is a
bitwise test, and asking what a policy would keep without one of its rules needs
a count per distinct bit pattern, never a second look at the texts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpdata.llm.common import let, stored, words
from corpdata.sources.tables import read_table

WINDOW = 5
SYMBOLS = "#*$%&|<>"

RULES = {
    "few_words": lambda m: m["n_words"] < 10,
    "repeated_windows": lambda m: 100 * m["n_repeat_words"] > 20 * m["n_words"],
    "repeated_lines": lambda m: 100 * m["n_dup_lines"] > 50 * m["n_lines"],
    "symbols": lambda m: 100 * m["n_symbols"] > 50 * m["n_words"],
    "short_words": lambda m: m["word_chars"] < 2 * m["n_words"],
    "long_words": lambda m: m["word_chars"] > 15 * m["n_words"],
}
"""Rule name -> failure test on the measurements.  A rule's bit is its place here: add new ones last."""


@dataclass(frozen=True)
class Policy:
    """A version of what is rejected: a document that fails any of ``rules`` goes."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(r) for r in self.rules)

    def keeps(self, failed: Column) -> Column:
        return failed.bitwiseAND(F.lit(self.mask).cast("long")) == 0


BASE = Policy("base-1", ("few_words", "repeated_windows"))
STANDARD = Policy("standard-1", tuple(RULES))


def _repeat_words(w: Column) -> Column:
    """Words inside windows of five that occur twice or more in ``w``."""
    grams = F.when(F.size(w) >= WINDOW, F.transform(
        F.sequence(F.lit(0), F.size(w) - WINDOW),
        lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(WINDOW)])))

    def covered(g: Column) -> Column:
        ordered = F.sort_array(F.transform(g, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def places(s: Column) -> Column:
            twins = F.filter(s, lambda x, k: (x["h"] == F.get(s, k - 1)["h"])
                             | (x["h"] == F.get(s, k + 1)["h"]))
            return F.sort_array(F.transform(twins, lambda x: x["i"]))

        # each window adds the words up to the next one's start, five at most
        return let(let(ordered, places), lambda p: F.aggregate(
            F.transform(p, lambda at, k: F.least(F.coalesce(F.get(p, k + 1) - at, F.lit(WINDOW)),
                                                 F.lit(WINDOW))),
            F.lit(0), lambda total, x: total + x))

    return let(grams, lambda g: F.when(F.size(F.array_distinct(g)) < F.size(g), covered(g))
               .otherwise(F.lit(0)))


def ledger_entry(text: Column) -> Column:
    """Measurements and failure bits of one text, as a struct.

    Null and empty texts have no words and fail ``few_words``.
    """
    t = F.coalesce(text, F.lit(""))
    plain = F.regexp_replace(t, f"[{SYMBOLS}]", "")

    def measured(w: Column) -> Column:
        # a line counts if it holds a word
        lines = F.filter(F.split(t, "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
        return let(lines, lambda ln: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            (F.length(t) - F.length(plain)).cast("long").alias("n_symbols"),
            F.size(ln).cast("long").alias("n_lines"),
            (F.size(ln) - F.size(F.array_distinct(ln))).cast("long").alias("n_dup_lines"),
            _repeat_words(w).cast("long").alias("n_repeat_words")))

    def judged(m: Column) -> Column:
        bits = [F.when(test(m), F.lit(1 << bit)).otherwise(0) for bit, test in enumerate(RULES.values())]
        failed = bits[0]
        for b in bits[1:]:
            failed = failed + b
        return F.struct(m.alias("measured"), failed.cast("long").alias("failed"))

    return let(let(words(text), measured), judged)


def rule_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, the measurements, and ``failed``, a bit per failed rule.

    Repeated rows and null ids give one row each.  Other columns are left out.
    """
    return (docs.select(F.col(id_col), ledger_entry(F.col(text_col)).alias("_e"))
            .select(id_col, "_e.measured.*", "_e.failed"))


def ablation(ledger: DataFrame, policy: Policy) -> DataFrame:
    """Per rule of ``policy``: documents that fail it, and those that fail no other rule.

    The second figure is how many documents the policy would keep more without
    the rule.
    """
    patterns = (ledger.groupBy(F.col("failed").bitwiseAND(F.lit(policy.mask).cast("long")).alias("f"))
                .agg(F.count(F.lit(1)).alias("n")))
    bits = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(Policy("", (r,)).mask).cast("long").alias("bit"))
                     for r in policy.rules])
    return (patterns.select("f", "n", F.explode(bits).alias("r"))
            .groupBy(F.col("r.rule").alias("rule"))
            .agg(F.sum(F.when(F.col("f").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
                 F.sum(F.when(F.col("f") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("n_failed_alone")))


def keep_good(docs: DataFrame, policy: Policy = STANDARD, text_col: str = "text") -> DataFrame:
    """The documents that ``policy`` keeps, with all their columns."""
    return docs.where(policy.keeps(ledger_entry(F.col(text_col))["failed"]))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document: measurements, the base verdict and the standard policy's verdict."""
    ledger = stored(rule_ledger(read_table(spark, data_dir, "documents")), "quality-ledger")
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~BASE.keeps(F.col("failed"))).alias("base_failed"),
        (BASE.keeps(F.col("failed")) & STANDARD.keeps(F.col("failed"))).alias("kept"),
        "failed")
