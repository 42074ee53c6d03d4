"""Work ledger: attempt outcomes folded into each company's current status.

Workers claim ``pending`` companies; an attempt ends ``done``, ``no_data`` or
``error`` (terminal), or leaves the company ``pending`` (throttled) or
``running`` (unfinished).  The first terminal outcome by ``seq`` sticks,
because only pending companies are claimed again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TERMINAL = ("done", "no_data", "error")
PENDING, RUNNING = "pending", "running"
LEDGER_COLUMNS = ("EnterpriseNumber", "Status", "Error", "n_attempts")


def attempt_outcome(finished, http_status, message, n_results, worker,
                    failing_workers=("statutes",)):
    """Outcome of one attempt.

    An unfinished attempt is ``running``; 429 is ``pending``; 400 is
    ``no_data``; any other HTTP error or message is a failure, ``error`` for
    workers that record failures and null for those that leave the status
    alone; otherwise results give ``done`` and none ``no_data``.
    """
    failed = http_status.isNotNull() | message.isNotNull()
    return (F.when(~finished, F.lit(RUNNING))
            .when(http_status == 429, F.lit(PENDING))
            .when(http_status == 400, F.lit("no_data"))
            .when(failed, F.when(worker.isin(*failing_workers), F.lit("error")))
            .when(F.coalesce(n_results, F.lit(0)) > 0, F.lit("done"))
            .otherwise(F.lit("no_data")))


def attempt_outcomes(attempts: DataFrame) -> DataFrame:
    """One classified row per attempt (exact repeats merged)."""
    a = attempts.dropDuplicates(["seq"])
    outcome = attempt_outcome(F.col("finished"), F.col("http_status"), F.col("message"),
                              F.col("n_results"), F.col("worker"))
    return (a.withColumn("outcome", outcome)
            .select("EnterpriseNumber", "seq", "worker", "started_at", "outcome",
                    F.when(F.col("outcome") == "error", F.col("message")).alias("error_message")))


def fold_outcomes(outcomes: DataFrame) -> DataFrame:
    """Per company: first terminal outcome, last outcome and attempt count.

    ``min_by``/``max_by`` ignore rows whose ordering value is null, which is
    how non-terminal and null outcomes are left out of each pick.  Partial
    aggregation keeps a company with very many attempts cheap.
    """
    terminal = F.col("outcome").isin(*TERMINAL)
    return (outcomes.groupBy("EnterpriseNumber")
            .agg(F.min_by(F.struct("outcome", "error_message"),
                          F.when(terminal, F.col("seq"))).alias("_first"),
                 F.min(F.when(terminal, F.col("seq"))).alias("_first_seq"),
                 F.max_by("outcome", F.when(F.col("outcome").isNotNull(), F.col("seq")))
                 .alias("_last"),
                 F.max(F.when(F.col("outcome").isNotNull(), F.col("seq"))).alias("_last_seq"),
                 F.count_distinct("seq").alias("_n")))


def apply_outcomes(ledger: DataFrame, folded: DataFrame) -> DataFrame:
    """Current status of each ledger company; no attempts leave ``pending``."""
    j = ledger.select("EnterpriseNumber").join(folded, "EnterpriseNumber", "left")
    has_terminal = F.col("_first_seq").isNotNull()
    return j.select(
        "EnterpriseNumber",
        F.when(has_terminal, F.col("_first.outcome"))
        .otherwise(F.coalesce(F.col("_last"), F.lit(PENDING))).alias("Status"),
        F.when(has_terminal, F.col("_first.error_message")).alias("Error"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("int").alias("n_attempts"))


def claim(ledger: DataFrame, n: int) -> DataFrame:
    """Mark the ``n`` pending companies with the smallest numbers ``running``.

    The claimed set has at most ``n`` rows, so broadcasting it is bounded by
    the parameter, not by the data.
    """
    picked = (ledger.filter(F.col("Status") == PENDING).select("EnterpriseNumber")
              .orderBy("EnterpriseNumber").limit(n).withColumn("claimed", F.lit(True)))
    j = ledger.join(F.broadcast(picked), "EnterpriseNumber", "left")
    claimed = F.coalesce(F.col("claimed"), F.lit(False))
    return j.select(*[F.when(claimed, F.lit(RUNNING)).otherwise(F.col("Status")).alias("Status")
                      if c == "Status" else c for c in ledger.columns], claimed.alias("claimed"))


def hand_out(ledger: DataFrame, n: int) -> DataFrame:
    """The ledger after claims of ``n`` companies each until none is pending.

    ``claim_no`` tells which claim took a company: its rank among the pending
    numbers, ``n`` to a claim, which is what claiming again and again gives.
    Ranks are counted within key ranges and shifted by the sizes of the ranges
    before, so no task sees the whole backlog.
    """
    ranges = (ledger.filter(F.col("Status") == PENDING).select("EnterpriseNumber")
              .repartitionByRange("EnterpriseNumber")
              .withColumn("_range", F.spark_partition_id()).checkpoint())
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
              .select("_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_shift")))
    within = F.row_number().over(Window.partitionBy("_range").orderBy("EnterpriseNumber"))
    claims = (ranges.withColumn("_rank", within).join(shifts, "_range")
              .select("EnterpriseNumber",
                      F.ceil((F.col("_shift") + F.col("_rank")) / n).cast("int").alias("claim_no")))
    status = F.when(F.col("claim_no").isNotNull(), F.lit(RUNNING)).otherwise(F.col("Status"))
    return ledger.join(claims, "EnterpriseNumber", "left").withColumn("Status", status)


def progress(ledger: DataFrame) -> DataFrame:
    """Companies per status with shares, plus a ``total`` row.

    A rollup gives the per-status counts and the total in one aggregation; the
    share is then taken over that handful of rows.
    """
    rolled = (ledger.rollup("Status")
              .agg(F.count(F.lit(1)).alias("n_companies"), F.grouping("Status").alias("_g")))
    all_n = F.max(F.when(F.col("_g") == 1, F.col("n_companies"))).over(Window.partitionBy())
    return rolled.select(
        F.when(F.col("_g") == 1, F.lit("total")).otherwise(F.col("Status")).alias("Status"),
        "n_companies",
        F.when(all_n > 0, F.col("n_companies") / all_n * 100.0).alias("share"))
