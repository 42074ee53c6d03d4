"""Landed annual-account lines.

``filing_line`` holds one row per line of each landed two-column account file.
A file ``(enterprise_number, file_name)`` may land several times; only its
latest landing counts, and exact repeated rows inside a landing count once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpdata.functions import numbers as N
from corpdata.functions.dates import utc_date

FILE_KEY = ["enterprise_number", "file_name"]
LINE_KEY = FILE_KEY + ["landed_at", "line_no"]

# file_name is '{year}_{reference}.csv'
YEAR_PATTERN = r"^([0-9]{4})_"
REFERENCE_PATTERN = r"^[0-9]{4}_(.*)\.csv$"

LINES_AT_ONCE = 500_000
"""Landed lines that a task should hold at most."""

ENTITY_NAME = "Entity name"
PERIOD_END = "Accounting period end date"


def file_year(c="file_name"):
    """Accounting year from the file name, null when it does not start with ``yyyy_``."""
    y = F.substring(F.col(c), 1, 4)
    return F.when((F.substring(F.col(c), 5, 1) == "_") & y.rlike("^[0-9]{4}$"), y.cast("int"))


def file_reference(c="file_name"):
    """Deposit reference: the text between the year's ``_`` and the final ``.csv``."""
    r = F.regexp_extract(F.col(c), REFERENCE_PATTERN, 1)
    return F.when(F.col(c).rlike(REFERENCE_PATTERN), r)


def by_file(rows: DataFrame, count: int = 0, key: Sequence[str] = ("file_name", "enterprise_number")) -> DataFrame:
    """``rows`` dealt by file over ``spark.sql.shuffle.partitions`` tasks, or more if ``count`` rows are too many for them.

    Adaptive execution would merge them into as few tasks as there are cores,
    and each would have to hold its share of all lines in memory.
    """
    tasks = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-count // LINES_AT_ONCE))
    return rows.repartition(tasks, *key)


def latest_landing(lines: DataFrame, keep=None, files: DataFrame | None = None) -> DataFrame:
    """Lines of each file's latest landing, exact repeats merged.

    The latest ``landed_at`` per file is a small aggregate over three columns;
    the lines are then joined to it.  ``keep`` (a predicate on the lines,
    e.g. the account codes a job needs) is applied before the join, so it
    reaches the Parquet scan and only matching lines are shuffled.  ``files``
    names the only files wanted.  Lines move once, by file, and are never
    sorted: the latest landings are looked up in a hash table, and repeats are
    merged with a hash aggregate.  A file is small, so no task holds a hot group
    even when one company files a large share of all lines.
    """
    latest = lines.groupBy("file_name", "enterprise_number").agg(F.max("landed_at").alias("_latest"))
    if files is not None:
        latest = latest.join(files, FILE_KEY, "left_semi")
    latest = latest.select(F.col("file_name").alias("_file"), F.col("enterprise_number").alias("_company"), "_latest")
    count = lines.count()
    rows = by_file(lines if keep is None else lines.filter(keep), count)
    if count > LINES_AT_ONCE * int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        latest = by_file(latest, count, ("_file", "_company"))  # else the lines would be dealt again, over fewer tasks
    # none is later than the latest; an equality would be one more key to shuffle by
    same = ((F.col("file_name") == F.col("_file")) & (F.col("enterprise_number") == F.col("_company"))
            & (F.col("landed_at") >= F.col("_latest")))
    return rows.join(latest.hint("shuffle_hash"), same).select(*rows.columns).dropDuplicates()


def with_file_parts(lines: DataFrame) -> DataFrame:
    """Add ``year`` and ``reference`` parsed from ``file_name``."""
    return lines.withColumn("year", file_year()).withColumn("reference", file_reference())


def code_values(lines: DataFrame, file_key: Sequence[str] = FILE_KEY) -> DataFrame:
    """One value per (file, code): the line with the greatest ``line_no`` wins.

    ``file_key`` names the columns that tell files apart.

    Line 0 (the header-like line) is skipped and codes are trimmed of spaces.
    ``amount`` reads the value as a plain number (no decimal commas) and
    ``is_text`` marks values that are neither blank nor such a number.
    """
    kept = (lines.filter(F.col("line_no") >= 1)
            .withColumn("code", N.strip_spaces("code")))
    best = (kept.groupBy(*file_key, "code")
            .agg(F.max_by(F.struct("line_no", "value"), "line_no").alias("_w")))
    return (best.select(*file_key, "code",
                        F.col("_w.line_no").alias("line_no"),
                        F.col("_w.value").alias("value"))
            .withColumn("amount", N.plain_number("value"))
            .withColumn("is_text", ~N.is_blank("value") & F.col("amount").isNull()))


def compact_lines(lines: DataFrame) -> DataFrame:
    """Clean long table of the latest landing of every file.

    ``amount`` is the value with commas read as dots, rounded half up to cents.
    """
    return (with_file_parts(latest_landing(lines))
            .select("enterprise_number", "year", "reference", "line_no", "code", "value",
                    N.cents("value").alias("amount"), "landed_at"))


def malformed_amounts(lines: DataFrame) -> DataFrame:
    """Per account code: considered lines, unreadable amounts and blank values."""
    kept = (latest_landing(lines)
            .filter((F.col("line_no") >= 1) & ~F.coalesce(F.col("code").isin(ENTITY_NAME, PERIOD_END), F.lit(False))))
    bad = ~N.is_amount("value")
    blank = F.coalesce(N.strip_spaces("value") == "", F.lit(False))
    return (kept.groupBy("code")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.count(F.when(bad, 1)).alias("n_malformed"),
                 F.count(F.when(blank, 1)).alias("n_blank"))
            .filter(F.col("n_malformed") > 0))


def relanded_files(lines: DataFrame) -> DataFrame:
    """Files landed more than once, and whether the last landing changed any line.

    The distinct ``(line_no, code, value)`` sets of the first and last landing
    are compared exactly by grouping on the line itself, so no file's lines are
    ever collected into one value.
    """
    files = (lines.groupBy(*FILE_KEY)
             .agg(F.countDistinct("landed_at").cast("int").alias("n_landings"),
                  F.min("landed_at").alias("first_landed_at"),
                  F.max("landed_at").alias("last_landed_at"))
             .filter(F.col("n_landings") >= 2))
    ends = (lines.join(files, FILE_KEY)
            .filter((F.col("landed_at") == F.col("first_landed_at"))
                    | (F.col("landed_at") == F.col("last_landed_at")))
            .groupBy(*FILE_KEY, "line_no", "code", "value")
            .agg(F.bool_or(F.col("landed_at") == F.col("first_landed_at")).alias("in_first"),
                 F.bool_or(F.col("landed_at") == F.col("last_landed_at")).alias("in_last"))
            .groupBy(*FILE_KEY)
            .agg(F.bool_or(~(F.col("in_first") & F.col("in_last"))).alias("changed")))
    return (files.join(ends, FILE_KEY, "left")
            .select(*FILE_KEY, "n_landings", "first_landed_at", "last_landed_at",
                    F.coalesce("changed", F.lit(False)).alias("changed")))


def late_filings(lines: DataFrame, threshold_days: int = 365) -> DataFrame:
    """Files whose first landing came more than ``threshold_days`` after period end."""
    # the period-end line of the earliest landing that has one, the last such line winning
    ends = (lines.filter(F.col("code") == PERIOD_END).groupBy(*FILE_KEY)
            .agg(F.min_by(F.struct("landed_at", "value"), F.struct("landed_at", -F.col("line_no"))).alias("_pe")))
    # only these few lines are sorted; the first landing of all lines is a hash aggregate
    per_file = lines.groupBy(*FILE_KEY).agg(F.min("landed_at").alias("first_landed_at")).join(ends, FILE_KEY)
    in_first = F.col("_pe.landed_at") == F.col("first_landed_at")
    period_end = F.when(in_first, F.try_to_date(F.col("_pe.value"), "yyyy-MM-dd"))
    days = F.datediff(utc_date("first_landed_at"), F.col("period_end"))
    return (per_file.withColumn("period_end", period_end)
            .withColumn("days_late", days.cast("int"))
            .filter(F.col("days_late") > threshold_days)
            .select(*FILE_KEY, "period_end", "first_landed_at", "days_late"))


def distinct_filers_approx(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct companies per accounting year (HyperLogLog++).

    ``rsd=0.01`` keeps two standard errors near 2 %, inside a 5 % bound.
    """
    return (lines.select(file_year().alias("year"), "enterprise_number")
            .filter(F.col("year").isNotNull())
            .groupBy("year")
            .agg(F.approx_count_distinct("enterprise_number", rsd).cast("double")
                 .alias("n_companies_approx")))
