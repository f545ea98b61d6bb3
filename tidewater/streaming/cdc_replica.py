"""Keep the Persons replica current from change-log files landing in a folder.

Each landed file holds one envelope per line.  The file source records which
files it has read in its checkpoint, so a restart resumes after the last
committed batch and a file landed again under the same name is not read
twice.  Every micro-batch is decoded, its rejects are appended (each
(file, line) once) to a reject table, and the changes are applied to the
hash buckets of the replica that its keys touch; the new state is published
only when complete, by a manifest written last.
The state also keeps, per key, the last applied (file, line) and tombstones,
so replayed lines cannot move a key backwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.operators.changes import apply_changes, live_rows
from tidewater.plans.cdc import change_events, decode_envelopes
from tidewater.sinks.versioned import BucketedStateTable
from tidewater.sources import fs
from tidewater.session import KEEP_ALL_FILES

ONE_MIB = 1 << 20


def read_change_files(spark: SparkSession, landing: str, max_bytes_per_batch: int = 64 * ONE_MIB) -> DataFrame:
    """Stream of (file_name, line_no, line) from whole landed files.

    Files are read whole (``wholetext``) so line numbers are exact; delivery
    files are buffer-sized, so one file always fits in a task.
    """
    files = (
        spark.readStream.format("text")
        .options(**KEEP_ALL_FILES)
        .option("wholetext", True)
        .option("maxBytesPerTrigger", max_bytes_per_batch)
        .load(landing)
    )
    lines = files.select(
        F.col("_metadata.file_name").alias("file_name"), F.posexplode(F.split(F.col("value"), "\n")).alias("pos", "line")
    )
    return lines.where(F.col("line") != "").select(
        "file_name", (F.col("pos") + 1).cast("long").alias("line_no"), "line"
    )


def apply_batch(spark: SparkSession, batch: DataFrame, batch_id: int, state_path: str, reject_path: str) -> None:
    state = BucketedStateTable(spark, state_path, "PersonID")
    latest, mapping = state.latest()
    if latest is not None and latest >= batch_id:
        return
    decoded = decode_envelopes(batch).persist()
    rejects = decoded.where(F.col("status") == "reject").select("file_name", "line_no", "raw")
    if fs.has_data(spark, reject_path):
        known = spark.read.parquet(reject_path).select("file_name", "line_no")
        rejects = rejects.join(known, ["file_name", "line_no"], "left_anti")
    rejects.write.mode("append").parquet(reject_path)
    events = change_events(decoded)
    touched = sorted(
        r["_b"] for r in events.select(state.bucket_of(F.col("PersonID")).alias("_b")).distinct().collect()
    )
    previous = state.read(mapping, touched)
    new_rows = apply_changes(events, "PersonID", ["FullName", "City"], "_seq", "op", previous)
    state.publish(batch_id, new_rows, mapping, touched)
    decoded.unpersist()


def start_replica_stream(
    spark: SparkSession,
    landing: str,
    state_path: str,
    reject_path: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str = "60 seconds",
) -> StreamingQuery:
    """Start the replica stream; with ``available_now`` it stops after the files present."""
    writer = read_change_files(spark, landing).writeStream.foreachBatch(
        lambda df, bid: apply_batch(spark, df, bid, state_path, reject_path)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def replica_rows(spark: SparkSession, state_path: str) -> DataFrame:
    """Current Persons rows from the latest published state."""
    table = BucketedStateTable(spark, state_path, "PersonID")
    state = table.read(table.latest()[1])
    if state is None:
        return spark.createDataFrame([], "PersonID long, FullName string, City string")
    return live_rows(state)
