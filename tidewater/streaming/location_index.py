"""Keep the searchable ATM index current from the location change stream.

Each micro-batch is geocoded (inserts only) and applied, with the set-based
change operator, to the hash buckets of the index that its records touch;
the new state is published only when complete, by a manifest written last
under the batch id, so a restart re-running a published batch skips it and
redelivered events (at or below a record's last applied sequence number)
change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.operators.changes import live_rows
from tidewater.plans.locations import INDEX_COLUMNS, apply_index_events, location_events
from tidewater.sinks.versioned import BucketedStateTable


def apply_batch(spark: SparkSession, batch: DataFrame, batch_id: int, gazetteer: DataFrame, index_path: str) -> None:
    state = BucketedStateTable(spark, index_path, "objectID")
    latest, mapping = state.latest()
    if latest is not None and latest >= batch_id:
        return
    events = location_events(batch, gazetteer).where(F.col("objectID").isNotNull()).persist()
    touched = sorted(
        r["_b"] for r in events.select(state.bucket_of(F.col("objectID")).alias("_b")).distinct().collect()
    )
    state.publish(batch_id, apply_index_events(events, state.read(mapping, touched)), mapping, touched)
    events.unpersist()


def start_index_stream(
    spark: SparkSession,
    changes: DataFrame,
    gazetteer: DataFrame,
    index_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    writer = changes.writeStream.foreachBatch(
        lambda df, bid: apply_batch(spark, df, bid, gazetteer, index_path)
    ).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()


def index_rows(spark: SparkSession, index_path: str) -> DataFrame:
    table = BucketedStateTable(spark, index_path, "objectID")
    state = table.read(table.latest()[1])
    if state is None:
        return spark.createDataFrame(
            [], "objectID string, name string, line1 string, line2 string, city string, state string, "
            "country string, zipCode string, lat double, lng double"
        )
    return live_rows(state).select(*INDEX_COLUMNS)
