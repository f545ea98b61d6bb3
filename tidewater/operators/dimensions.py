"""Insert-only dimensions: add members whose natural key is not yet present."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators.keys import max_key, with_dense_keys
from tidewater.sources import fs


def null_safe_match(left: DataFrame, right: DataFrame, cols: list[str]):
    """Join condition equal on every column, with NULL equal to NULL."""
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond


def new_members(candidates: DataFrame, existing: DataFrame | None, natural_key: list[str]) -> DataFrame:
    """Distinct natural keys of ``candidates`` that ``existing`` does not hold (NULLs equal)."""
    distinct = candidates.select(*natural_key).distinct()
    if existing is None:
        return distinct
    current = existing.select(*natural_key)
    return distinct.join(current, null_safe_match(distinct, current, natural_key), "left_anti")


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there yet."""
    return spark.read.parquet(path) if fs.has_data(spark, path) else None


def insert_new_members(
    spark: SparkSession,
    path: str,
    candidates: DataFrame,
    natural_key: list[str],
    key_col: str,
    derived: dict | None = None,
    columns: list[str] | None = None,
) -> DataFrame:
    """Append new members to the dimension table at ``path`` and return the whole table.

    New members get keys after the table's current maximum.  ``derived``
    maps extra column names to expressions over the natural key (such as a
    product's brand) or literals (the active flag).  Rerunning with the same
    candidates adds nothing.
    """
    existing = read_if_exists(spark, path)
    fresh = new_members(candidates, existing, natural_key)
    for name, expr in (derived or {}).items():
        fresh = fresh.withColumn(name, expr)
    keyed = with_dense_keys(fresh, key_col, max_key(existing, key_col))
    order = columns or [key_col, *natural_key, *(derived or {}).keys()]
    keyed.select(*order).write.mode("append").parquet(path)
    return spark.read.parquet(path)
