"""Whitening of embeddings: uncorrelated components of equal variance.

Entries become whole numbers, so sums over any number of vectors are exact and
do not depend on how the vectors are spread over tasks.  The centred scatter, one
small matrix whatever the number of vectors, is factored by a pivoted Cholesky
decomposition; one-sided Jacobi rotations then make the columns of the triangular
factor orthogonal.  The columns' squared lengths are the eigenvalues, and the
columns at length 1 the components.  Working on the factor keeps small
eigenvalues as precise as large ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpdata.llm.common import stored
from corpdata.sources.tables import read_table

SCALE = 64
OFFSET = 1_000_000
COMPONENTS = 16
LARGEST = 2.0 ** 44
"""Scaled entries from here on, whose products outgrow exact sums, count as not finite."""


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id, x``: the vectors as whole numbers, without those that are null or hold a null or non-finite entry."""
    def whole(c):
        return F.floor(c.cast("double") * SCALE) + OFFSET
    good = F.forall(vector_col, lambda c: F.coalesce(F.abs(c.cast("double") * SCALE) < LARGEST, F.lit(False)))
    return (vectors.where(good)  # not a number is greater than all numbers
            .select(F.col(id_col).alias("id"), F.transform(vector_col, whole).alias("x")))


def _matrix(x: pa.Array) -> np.ndarray:
    return x.flatten().to_numpy(zero_copy_only=False).reshape(len(x), -1)


def _exact_products(y: np.ndarray) -> np.ndarray:
    """The sum of the outer products of the rows of ``y``, as Python's whole numbers."""
    if len(y) * int(np.abs(y).max()) ** 2 < 2 ** 53:
        y = y.astype(float)  # holds whole numbers up to 2**53 exactly
        return (y.T @ y).astype(np.int64).astype(object)
    y = y.astype(object)
    return y.T @ y


def _total(vectors: DataFrame, products: Callable[[np.ndarray], np.ndarray], exact: bool) -> np.ndarray:
    """``products`` of all vectors added up: one matrix for each task, then entry by entry."""
    kind = "decimal(38,0)" if exact else "double"

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(products(_matrix(batch.column(0))) for batch in batches if batch.num_rows)
        if isinstance(total, np.ndarray):
            i, j = np.triu_indices(len(total))
            values = pa.array([Decimal(v) for v in total[i, j]], pa.decimal128(38, 0)) if exact else pa.array(total[i, j])
            yield pa.record_batch([pa.array(i, pa.int32()), pa.array(j, pa.int32()), values], ["i", "j", "value"])

    cells = (vectors.select("x").mapInArrow(add, f"i int, j int, value {kind}")
             .groupBy("i", "j").agg(F.sum("value").alias("value")).collect())
    size = 1 + max(c["i"] for c in cells)
    out = np.zeros((size, size), object if exact else float)
    for c in cells:
        out[c["i"], c["j"]] = out[c["j"], c["i"]] = int(c["value"]) if exact else c["value"]
    return out


def pivoted_cholesky(a: np.ndarray) -> np.ndarray:
    """``l`` with ``l @ l.T == a`` for a positive semidefinite ``a``, largest remainders first, a column for each rank."""
    a = a.astype(np.longdouble)
    left = a.diagonal().copy()
    tiny = left.max(initial=0) * len(a) * np.finfo(np.longdouble).eps
    columns = np.zeros((len(a), 0), np.longdouble)
    while columns.shape[1] < len(a) and left.max() > tiny:
        p = int(left.argmax())
        column = (a[:, p] - columns @ columns[p]) / np.sqrt(left[p])
        column[left == 0] = 0  # pivots taken before
        columns = np.column_stack([columns, column])
        left = np.maximum(left - column ** 2, 0)
        left[p] = 0
    return columns


def orthogonal_columns(l: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """Rotate pairs of columns of ``l`` until all are orthogonal; ``l @ l.T`` stays as it is."""
    l = l.copy()
    n = l.shape[1] + l.shape[1] % 2
    ring = np.arange(n)
    for _ in range(sweeps):
        largest = 0.0
        for _ in range(n - 1):  # a round of a tournament: every column meets another
            a, b = ring[:n // 2], ring[:n // 2 - 1:-1]
            real = (a < l.shape[1]) & (b < l.shape[1])
            a, b = a[real], b[real]
            x, y = l[:, a], l[:, b]
            xx, yy, xy = (x * x).sum(0), (y * y).sum(0), (x * y).sum(0)
            size = np.sqrt(xx * yy)
            turn = np.abs(xy) > np.finfo(l.dtype).eps * size
            largest = max(largest, float((np.abs(xy[turn]) / size[turn]).max(initial=0)))
            half = (yy - xx)[turn] / (2 * xy[turn])
            t = np.where(half >= 0, 1, -1) / (np.abs(half) + np.sqrt(1 + half ** 2))
            cos = 1 / np.sqrt(1 + t ** 2)
            sin = t * cos
            x, y = x[:, turn], y[:, turn]
            l[:, a[turn]], l[:, b[turn]] = cos * x - sin * y, sin * x + cos * y
            ring = np.concatenate([ring[:1], ring[-1:], ring[1:-1]])
        if largest < 1e-17:
            break
    return l


def principal_components(scatter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a scatter matrix, falling, and its unit eigenvectors as columns.  Directions without spread are left out."""
    columns = orthogonal_columns(pivoted_cholesky(scatter))
    values = (columns ** 2).sum(0)
    order = np.argsort(-values, kind="stable")
    return values[order], columns[:, order] / np.sqrt(values[order])


def whiten(vectors: DataFrame, components: int = COMPONENTS, id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """Each vector's first whitened components, one row for each: ``id, component, n, deviation, whitened, explained, identity_error``.

    The components are fitted to the distinct vectors, ``n`` in number.  Vectors
    that are null or hold a null or non-finite entry have no rows; those of the
    less common lengths neither.  ``deviation`` is the sum of ``(n * x - sum)``
    squared over the dimensions, null if it doesn't fit a long.  ``explained`` is
    the component's share of the variance, ``identity_error`` how far the
    whitened vectors' covariance is from the identity.  Without spread in the
    vectors there are no components.
    """
    spark = vectors.sparkSession
    whole = stored(whole_vectors(vectors, id_col, vector_col), "whole-vectors")
    out = (f"`{id_col}` {whole.schema['id'].dataType.simpleString()}, component int, n long, deviation long, "
           "whitened double, explained double, identity_error double")
    sizes = whole.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if not sizes or not sizes["size"]:
        return spark.createDataFrame([], out)
    whole = whole.where(F.size("x") == sizes["size"])
    distinct = stored(whole.select("x").distinct(), "distinct-vectors")
    # a leading 1 gives their number and sums as well; whole numbers are exact wherever they start from
    total = _total(distinct, lambda x: _exact_products(np.insert(x - OFFSET, 0, 1, axis=1)), exact=True)
    n, sums = total[0, 0], total[0, 1:]
    scatter = n * total[1:, 1:] - np.outer(sums, sums)  # of n times the centred vectors, divided by n
    values, directions = principal_components(scatter)
    mean = (sums / n).astype(float)
    values, directions = values[:components], directions[:, :components]
    if not len(values):
        return spark.createDataFrame([], out)
    explained = (values / np.longdouble(sum(scatter.diagonal()))).astype(float)
    turn = (directions * (n / np.sqrt(values))).astype(float)

    def whitened(x: np.ndarray) -> np.ndarray:
        return (x - OFFSET - mean) @ turn

    spread = _total(distinct, lambda x: whitened(x).T @ whitened(x), exact=False) / n
    error = float(np.abs(spread - np.eye(len(values))).max())

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1))
            each = np.repeat(np.arange(len(x)), len(values))
            yield pa.record_batch([
                batch.column(0).take(pa.array(each)),
                pa.array(np.tile(np.arange(1, len(values) + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(each), n, np.int64)),
                pa.array(_deviations(x - OFFSET, n, sums), pa.int64()).take(pa.array(each)),
                pa.array(whitened(x).ravel()), pa.array(np.tile(explained, len(x))), pa.array(np.full(len(each), error)),
            ], [id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return whole.select("id", "x").mapInArrow(rows, out)


def _deviations(y: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """For each row of ``y`` the exact sum of ``(n * y - sums)`` squared; none if it doesn't fit a long."""
    largest = n * int(np.abs(y).max(initial=0)) + max(abs(s) for s in sums)
    if largest ** 2 * len(sums) >= 2 ** 63:
        y = y.astype(object)
    else:
        sums = sums.astype(np.int64)
    found = ((n * y - sums) ** 2).sum(axis=1).tolist()
    return [d if d < 2 ** 63 else None for d in found]


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten all embeddings."""
    return whiten(read_table(spark, data_dir, "embeddings"))
