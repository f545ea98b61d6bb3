"""Writes to tables partitioned by slice columns (such as day), replacing only the slices written."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def spread_by_slices(df: DataFrame, slice_cols: list[str], files_per_slice: int = 1, salt: Column | None = None) -> DataFrame:
    """Shuffle rows so each task writes whole slices, split ``files_per_slice`` ways.

    The partition count is explicit (the session's shuffle partitions), so
    adaptive execution does not fold a small write into one task that would
    then create every slice folder in sequence.  At scale, ``files_per_slice``
    bounds the size of a slice's files: its rows are spread over that many
    tasks by a hash of ``salt`` (default: a hash of the whole row).
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) for c in slice_cols]
    if files_per_slice > 1:
        basis = salt if salt is not None else F.xxhash64(*[F.col(c) for c in df.columns])
        keys.append(F.pmod(basis, F.lit(files_per_slice)))
    return df.repartition(n, *keys)


def replace_slices(df: DataFrame, path: str, slice_cols: list[str], files_per_slice: int = 1, fmt: str = "parquet") -> None:
    """Overwrite only the slices present in ``df`` (dynamic partition overwrite)."""
    (
        spread_by_slices(df, slice_cols, files_per_slice)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*slice_cols)
        .format(fmt)
        .save(path)
    )
