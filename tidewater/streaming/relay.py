"""Streaming relay (queue to topic) and archive (topic to newline-delimited text).

Each stage is a ``foreachBatch`` query whose outputs are written under the
micro-batch id with overwrite, so a batch re-run after a restart replaces
its own earlier, possibly partial, output instead of adding to it: every
message is published and archived exactly once.  The progress of each stage
is its own checkpoint.

The topic is a folder of keyless records (``value`` is base64 of the JSON
text).  When Kafka options are given, accepted values are also published to
that topic with the Kafka writer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.plans.relay import (
    BATCH_SCHEMA,
    archive_topic_messages,
    as_topic_records,
    decode_topic_value,
    relay_queue_messages,
)
from tidewater.sources import fs
from tidewater.session import KEEP_ALL_FILES

TOPIC_SCHEMA = "key string, value string, batch_id long, message_id string"


def _batch_dir(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/batch={batch_id:020d}"


def read_batches(spark: SparkSession, landing: str, max_files: int = 100) -> DataFrame:
    """Stream of message batches (rows of the batch table) landing as Parquet files."""
    return spark.readStream.options(**KEEP_ALL_FILES).schema(BATCH_SCHEMA).option("maxFilesPerTrigger", max_files).parquet(landing)


def start_queue_relay(
    spark: SparkSession,
    batches: DataFrame,
    topic_path: str,
    log_path: str,
    checkpoint: str,
    kafka_options: dict | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Relay queued messages: accepted values to the topic, every message's status to the log."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        if fs.exists(spark, f"{_batch_dir(topic_path, batch_id)}/_SUCCESS"):
            return
        relayed = relay_queue_messages(batch).persist()
        relayed.write.mode("overwrite").parquet(_batch_dir(log_path, batch_id))
        records = as_topic_records(relayed)
        if kafka_options:
            records.select("key", F.unbase64("value").alias("value")).write.format("kafka").options(**kafka_options).save()
        # The folder marks the batch as done, so it comes last.
        records.write.mode("overwrite").parquet(_batch_dir(topic_path, batch_id))
        relayed.unpersist()

    writer = batches.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def start_topic_archive(
    spark: SparkSession,
    batches: DataFrame,
    archive_path: str,
    log_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Archive topic batches: accepted documents as text lines, every record's status to the log."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        archived = archive_topic_messages(batch).persist()
        archived.write.mode("overwrite").parquet(_batch_dir(log_path, batch_id))
        archived.where(F.col("status") == "ok").select("document").write.mode("overwrite").text(
            _batch_dir(archive_path, batch_id)
        )
        archived.unpersist()

    writer = batches.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def start_topic_to_archive(
    spark: SparkSession, topic_path: str, archive_path: str, log_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Second stage of the relay job: read the topic folder as a stream and archive its documents.

    A first-stage batch re-written after a crash reappears as new files; the
    stage skips messages its log already holds for the same queue batches.
    """
    records = spark.readStream.options(**KEEP_ALL_FILES).schema(TOPIC_SCHEMA).option("recursiveFileLookup", True).parquet(topic_path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        status, document = decode_topic_value("value")
        archived = batch.select("batch_id", "message_id", status.alias("status"), document.alias("document"))
        archived = archived.dropDuplicates(["batch_id", "message_id"]).persist()
        if fs.has_data(spark, log_path):
            first, last = archived.agg(F.min("batch_id"), F.max("batch_id")).first()
            seen = (
                read_job_log(spark, log_path)
                .where((F.col("batch") != F.lit(batch_id)) & F.col("batch_id").between(F.lit(first), F.lit(last)))
                .select("batch_id", "message_id")
            )
            fresh = archived.join(seen, ["batch_id", "message_id"], "left_anti")
        else:
            fresh = archived
        fresh = fresh.persist()
        fresh.write.mode("overwrite").parquet(_batch_dir(log_path, batch_id))
        fresh.where(F.col("status") == "ok").select("document").write.mode("overwrite").text(
            _batch_dir(archive_path, batch_id)
        )
        fresh.unpersist()
        archived.unpersist()

    writer = records.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def read_log(spark: SparkSession, log_path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(log_path)


JOB_LOG_SCHEMA = "batch_id long, message_id string, status string, document string, batch int"


def read_job_log(spark: SparkSession, log_path: str) -> DataFrame:
    """The archive log of the two-stage job, partitioned by micro-batch.

    Queue batches arrive about in order of their ids, so a filter on
    ``batch_id`` lets Parquet statistics skip the files of the others: the
    de-duplication read grows with the batches a micro-batch carries, not
    with the whole log.  Queue batches have no folders of their own, as a
    folder for each would take longer to write than its messages.
    """
    return spark.read.schema(JOB_LOG_SCHEMA).parquet(log_path)
