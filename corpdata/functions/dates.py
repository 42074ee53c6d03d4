"""Register date handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

REGISTER_DATE_FORMAT = "d-M-yyyy"
"""Register extracts write dates day-month-year with dashes."""


def register_date(c) -> Column:
    """Day-month-year text as a date; anything else, impossible dates included, is null."""
    col = F.col(c) if isinstance(c, str) else c
    return F.try_to_date(col, REGISTER_DATE_FORMAT)


def iso_date(c) -> Column:
    """``yyyy-MM-dd`` text as a date, null when unreadable."""
    col = F.col(c) if isinstance(c, str) else c
    return F.try_to_date(col, "yyyy-MM-dd")


def utc_date(c) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    col = F.col(c) if isinstance(c, str) else c
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(86_400_000_000)).cast("int"))
