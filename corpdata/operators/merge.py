"""Set-based upserts for tables stored as Parquet versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpdata.sources.parts import PartedTable
from corpdata.sources.store import Warehouse


def assert_unique(df: DataFrame, keys: Sequence[str], what: str = "rows") -> None:
    """Raise when two rows of ``df`` share ``keys`` (one aggregation job)."""
    dup = df.groupBy(*keys).count().filter(F.col("count") > 1).limit(1).collect()
    if dup:
        shown = {k: dup[0][k] for k in keys}
        raise ValueError(f"repeated key in {what}: {shown}")


def merge_replace(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert: a matched row is replaced whole, a new row is inserted, others stay.

    Expressed as an anti join plus a union so Catalyst plans it as one shuffle
    of each side on the key; nothing is collected.
    """
    kept = target.join(updates.select(*keys), list(keys), "left_anti")
    return kept.unionByName(updates.select(*target.columns))


def upsert(wh: Warehouse, name: str, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge ``updates`` into table ``name``, write it as a new version and return it.

    A merge reads the updates several times, so they are computed once into a
    checkpoint; two updates of the same key are refused.
    """
    updates = updates.checkpoint()
    assert_unique(updates, keys, f"updates of {name}")
    current = wh.read(name)
    if current is not None:
        updates = merge_replace(current.select(*updates.columns), updates, keys)
    return wh.write(updates, name)


def upsert_parts(wh: Warehouse, name: str, updates: DataFrame, keys: Sequence[str], part: str) -> DataFrame:
    """Merge ``updates`` into a table stored in one part for each value of ``part``, one of the ``keys``.

    Only parts in which a row is new or differs are written again; ``part`` must
    have few values, which reach the driver.  Two updates of the same key are refused.
    """
    updates = updates.checkpoint()
    assert_unique(updates, keys, f"updates of {name}")
    table = PartedTable(wh, name)

    def parts_of(rows: DataFrame) -> list:
        return [r[part] for r in rows.select(part).distinct().collect()]

    touched = parts_of(updates)
    current = table.read(map(str, touched))
    rows = updates
    if current is not None:
        current = current.select(*updates.columns)
        touched = parts_of(updates.subtract(current))
        changed = F.col(part).isin(touched)
        rows = merge_replace(current.filter(changed), updates.filter(changed), keys)
    if touched or not table.exists():
        table.replace(rows, part, touched)
    stored = table.read()
    return updates if stored is None else stored.select(*updates.columns)
