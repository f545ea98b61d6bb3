"""Intermediate tables on the session's shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidewater.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once and read again, for results that are used more than once."""
    folder = work_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)
