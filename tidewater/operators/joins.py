"""Joins against lookup tables with a checked broadcast.

A lookup side is broadcast only after its size in bytes is checked against a
bound; beyond the bound the join is left to the planner (sort-merge with
adaptive skew handling).  The check is meant for stored lookup tables, which are
cheap to measure.  A side produced by an aggregation needs no check: adaptive
execution measures it when its shuffle stage ends and turns the join into a
broadcast when it is small.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAX_BROADCAST_BYTES = 64 << 20


def value_bytes(value: Column, kind: T.DataType) -> Column:
    """About how many bytes a value takes in memory, whatever is nested in it."""
    if isinstance(kind, (T.StringType, T.BinaryType)):
        return F.coalesce(F.octet_length(value), F.lit(0)).cast("long") + 16
    if isinstance(kind, T.StructType):
        return reduce(Column.__add__, [value_bytes(value[f.name], f.dataType) for f in kind.fields], F.lit(8).cast("long"))
    if isinstance(kind, T.MapType):
        keys, values = T.ArrayType(kind.keyType), T.ArrayType(kind.valueType)
        return value_bytes(F.map_keys(value), keys) + value_bytes(F.map_values(value), values)
    if isinstance(kind, T.ArrayType):
        if isinstance(kind.elementType, (T.StringType, T.BinaryType, T.StructType, T.ArrayType, T.MapType)):
            total = F.aggregate(value, F.lit(16).cast("long"), lambda held, x: held + value_bytes(x, kind.elementType))
            return F.coalesce(total, F.lit(16))
        return F.greatest(F.coalesce(F.size(value), F.lit(0)), F.lit(0)).cast("long") * 8 + 16
    return F.lit(8).cast("long")


def table_bytes(df: DataFrame) -> int:
    """About how many bytes the rows of ``df`` take in memory, by a parallel sum."""
    row = reduce(Column.__add__, [value_bytes(df[f"`{f.name}`"], f.dataType) for f in df.schema.fields], F.lit(16).cast("long"))
    return df.agg(F.sum(row)).first()[0] or 0


def broadcast_if_small(df: DataFrame, max_bytes: int | None = None) -> DataFrame:
    """``broadcast(df)`` when its rows take at most ``max_bytes`` (``MAX_BROADCAST_BYTES``), else ``df`` unchanged.

    Pass stored or cached tables, which are cheap to measure and not computed twice.
    """
    return F.broadcast(df) if table_bytes(df) <= (MAX_BROADCAST_BYTES if max_bytes is None else max_bytes) else df
