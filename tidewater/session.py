"""Session-level helpers: shared work folders and table loading.

Jobs never create their own SparkSession; they work in the caller's session.
Intermediate tables, stream checkpoints and versioned state go under the
cluster's shared checkpoint folder (``spark.checkpoint.dir``) so that any
executor can read them after a failure.  Only when the session names no such
folder (a local test session) is a private one created.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession


T = TypeVar("T")
R = TypeVar("R")


def side_by_side(job: Callable[[T], R], inputs: Iterable[T]) -> list[R]:
    """``job`` for each input at once, in order of the inputs: small jobs on separate tables share the cluster."""
    inputs = list(inputs)
    with ThreadPoolExecutor(max(1, len(inputs))) as pool:
        return list(pool.map(job, inputs))


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, creating a local one only if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local[") and sc.master != "local":
            raise ValueError("spark.checkpoint.dir must name a folder that the whole cluster shares")
        configured = tempfile.mkdtemp(prefix="tidewater-checkpoints-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


#: Spark's file streams skip files this much older than the newest one and forget names after that time.
#: Landed files may come late by any amount, and none may be read twice, so no stream uses the default of a week.
KEEP_ALL_FILES = {"maxFileAge": "36500d"}


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read again, for results that are used more than once."""
    folder = work_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a folder holding ``<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
