"""Links to external records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def register_link(number, base_url: str) -> Column:
    """Link to a company's public register sheet: ``base_url`` followed by its number.

    ``base_url`` ends with the query parameter that takes the ten-digit number.
    """
    col = F.col(number) if isinstance(number, str) else number
    return F.concat(F.lit(base_url), col)
