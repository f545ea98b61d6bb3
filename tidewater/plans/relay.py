"""Message relay and archive: queue messages to a topic, topic messages to text archives.

Batches arrive as rows holding either queue records (``message_id``, JSON
``body``) or topic records (``topic_partition``, ``offset``, base64
``value``).  The transforms here are stateless column expressions over
flattened records, so they run unchanged on a batch table or a stream:

* a queue message is accepted when its body is one complete JSON value; the
  relayed value is the same JSON as one line of text, published without key;
* a topic message is accepted when its value is standard padded base64 of
  UTF-8 text holding one complete JSON value; the archived document is that
  JSON on one line.

Rejected messages are kept beside the output with status 'reject' instead of
failing the batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.codecs import (
    base64_one_line,
    is_complete_json,
    single_line_json,
    strict_base64_decode,
    utf8_text,
)
from tidewater.session import read_table

BATCH_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("source", T.StringType()),
        T.StructField(
            "queue_records",
            T.ArrayType(
                T.StructType([T.StructField("message_id", T.StringType()), T.StructField("body", T.StringType())])
            ),
        ),
        T.StructField(
            "topic_records",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("topic_partition", T.StringType()),
                        T.StructField("offset", T.LongType()),
                        T.StructField("value", T.StringType()),
                    ]
                )
            ),
        ),
    ]
)


def queue_messages(batches: DataFrame) -> DataFrame:
    """One row per queued message: batch_id, message_id, body."""
    return batches.where(F.col("source") == "queue").select("batch_id", F.inline("queue_records"))


def relay_queue_messages(batches: DataFrame) -> DataFrame:
    """batch_id, message_id, status and the relayed JSON value (NULL for rejects)."""
    msgs = queue_messages(batches)
    ok = F.col("body").isNotNull() & is_complete_json("body")
    return msgs.select(
        "batch_id",
        "message_id",
        F.when(ok, "ok").otherwise("reject").alias("status"),
        F.when(ok, single_line_json("body")).alias("value"),
    )


def topic_messages(batches: DataFrame) -> DataFrame:
    """One row per topic record: batch_id, topic_partition, offset, value."""
    return batches.where(F.col("source") == "topic").select("batch_id", F.inline("topic_records"))


def decode_topic_value(value_col: str = "value"):
    """(status, document) expressions for a base64 topic value."""
    text = utf8_text(strict_base64_decode(value_col))
    ok = text.isNotNull() & is_complete_json(text)
    return F.when(ok, "ok").otherwise("reject"), F.when(ok, single_line_json(text))


def archive_topic_messages(batches: DataFrame) -> DataFrame:
    """batch_id, topic_partition, offset, status and the one-line JSON document (NULL for rejects)."""
    msgs = topic_messages(batches)
    status, document = decode_topic_value("value")
    return msgs.select("batch_id", "topic_partition", "offset", status.alias("status"), document.alias("document"))


def as_topic_records(relayed: DataFrame) -> DataFrame:
    """Accepted relayed messages as keyless topic records with base64 values."""
    ok = relayed.where(F.col("status") == "ok")
    return ok.select(
        F.lit(None).cast("string").alias("key"),
        base64_one_line(F.encode(F.col("value"), "UTF-8")).alias("value"),
        "batch_id",
        "message_id",
    )


def run_queue_to_topic_relay_batch(spark: SparkSession, root: str) -> DataFrame:
    """The relay over the whole batch table at once (the stream gives the same rows)."""
    return relay_queue_messages(read_table(spark, root, "relay_batches"))


def run_topic_json_archive_batch(spark: SparkSession, root: str) -> DataFrame:
    return archive_topic_messages(read_table(spark, root, "relay_batches"))
