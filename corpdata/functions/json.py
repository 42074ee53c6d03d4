"""JSON serialisation with NaN and infinity made null at any depth."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DataType, DoubleType, FloatType, MapType,
                               StructType)


def sanitize(c: Column, dtype: DataType) -> Column:
    """``c`` with every NaN or infinite float inside it replaced by null."""
    if isinstance(dtype, (DoubleType, FloatType)):
        return F.when(~(F.isnan(c) | (F.abs(c) == float("inf"))), c)
    if isinstance(dtype, StructType):
        fields = [sanitize(c[f.name], f.dataType).alias(f.name) for f in dtype.fields]
        return F.when(c.isNotNull(), F.struct(*fields))
    if isinstance(dtype, ArrayType):
        return F.transform(c, lambda x: sanitize(x, dtype.elementType))
    if isinstance(dtype, MapType):
        return F.transform_values(c, lambda _, v: sanitize(v, dtype.valueType))
    return c


def to_json_text(df: DataFrame, cols) -> Column:
    """One JSON object of ``cols``; nulls are written, never left out."""
    fields = [sanitize(F.col(c), df.schema[c].dataType).alias(c) for c in cols]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
