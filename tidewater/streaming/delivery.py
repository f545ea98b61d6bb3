"""Buffered delivery of a record stream to storage as files.

A delivery buffer flushes when it holds 1 MiB or when 60 seconds have passed,
whichever is first.  On Spark a flush is a micro-batch of a file source capped at
1 MiB (``maxBytesPerTrigger``).  Flushes start as soon as that much has landed or
the time is up, and go on without a pause until nothing is waiting, so a fast
stream never falls behind.  They land as files through the exactly-once file
sink, whose log makes a restart continue without duplicating a flush.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidewater.session import KEEP_ALL_FILES
from tidewater.sources import fs

ONE_MIB = 1 << 20


def read_record_files(spark: SparkSession, landing: str, max_bytes: int = ONE_MIB, fmt: str = "text") -> DataFrame:
    """Stream of records from files landing in a folder, at most ``max_bytes`` per micro-batch."""
    return spark.readStream.options(**KEEP_ALL_FILES).format(fmt).option("maxBytesPerTrigger", max_bytes).load(landing)


def deliver(
    records: DataFrame,
    path: str,
    checkpoint: str,
    interval: str = "60 seconds",
    fmt: str = "json",
    available_now: bool = False,
) -> StreamingQuery:
    """Write each micro-batch of ``records`` as files under ``path`` (one flush per batch)."""
    writer = records.writeStream.format(fmt).option("path", path).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def deliver_buffered(
    spark: SparkSession,
    records: DataFrame,
    landing: str,
    path: str,
    checkpoint: str,
    stopped: Callable[[], bool],
    max_bytes: int = ONE_MIB,
    max_seconds: float = 60.0,
    poll_seconds: float = 1.0,
) -> None:
    """Deliver what lands in ``landing`` until ``stopped()``; what still waits then is delivered last.

    ``records`` is the stream that reads the folder.  Records are delivered when
    ``max_bytes`` of files wait, or after ``max_seconds`` if any do.
    """
    delivered, since = 0, time.monotonic()
    while True:
        last = stopped()
        landed = fs.size(spark, landing)
        waiting = landed - delivered
        if waiting >= max_bytes or (waiting > 0 and (last or time.monotonic() - since >= max_seconds)):
            deliver(records, path, checkpoint, available_now=True).awaitTermination()
            delivered, since = landed, time.monotonic()
        elif waiting <= 0:
            since = time.monotonic()
        if last:
            return
        time.sleep(poll_seconds)
