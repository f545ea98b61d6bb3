"""Surrogate keys that continue across loads, assigned without a global sort.

A global ``row_number()`` would pull every row into one task.  Instead each
row gets ``monotonically_increasing_id()`` (partition id in the upper bits,
position in the lower 33), the rows per partition are counted, and a prefix
sum over those counts - one small row per partition, so safely broadcast -
turns the ids into dense keys ``start + 1 .. start + n``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOW_BITS = (1 << 33) - 1


def max_key(existing: DataFrame | None, key_col: str) -> int:
    """Largest key already issued (0 for an empty or missing table)."""
    if existing is None:
        return 0
    value = existing.agg(F.max(F.col(key_col)).alias("m")).first()["m"]
    return int(value or 0)


def with_unique_keys(df: DataFrame, key_col: str, start_after: int = 0) -> DataFrame:
    """Add ``key_col`` = unique positive longs greater than ``start_after``, in one pass.

    Keys are ``start_after + 1 + monotonically_increasing_id()``: unique by
    construction whatever the partitioning, computed inside the writing job
    with no extra pass, but not consecutive.  Used for large tables (orders,
    facts) where a counting pass or a checkpoint would cost a full extra
    read or write; dimensions use :func:`with_dense_keys`.
    """
    return df.withColumn(key_col, (F.lit(int(start_after)) + F.lit(1) + F.monotonically_increasing_id()).cast("long"))


def with_dense_keys(df: DataFrame, key_col: str, start_after: int = 0, stable_input: bool = False) -> DataFrame:
    """Add ``key_col`` = unique consecutive longs after ``start_after``.

    The ids must be the same in the counting pass and the assigning pass.
    That holds for a deterministic scan with narrow transformations
    (``stable_input=True``).  Otherwise the input is first checkpointed to the
    session's shared checkpoint folder, which also cuts its lineage.
    """
    tagged = df.withColumn("_mid", F.monotonically_increasing_id())
    if not stable_input:
        tagged = tagged.checkpoint(eager=True)
    tagged = tagged.withColumn("_pid", F.shiftright(F.col("_mid"), 33)).withColumn(
        "_pos", F.col("_mid").bitwiseAND(F.lit(_LOW_BITS))
    )
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_c"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_off"))
    keyed = tagged.join(F.broadcast(offsets), "_pid")
    key: Column = F.lit(int(start_after)) + F.col("_off") + F.col("_pos") + F.lit(1)
    return keyed.withColumn(key_col, key.cast("long")).drop("_mid", "_pid", "_pos", "_off")
