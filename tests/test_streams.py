import base64
import os
import shutil
import time

from tidewater.plans.housing import MARKET_TABLE, start_market_ingest
from tidewater.streaming import cdc_replica, relay


def b64(text):
    return base64.b64encode(text.encode()).decode()


def test_archive_skips_rewritten_topic_batch(spark, tmp_path):
    # made-up topic records: two accepted documents and one that is not JSON
    topic, archive, log, ckpt = (str(tmp_path / n) for n in ("topic", "archive", "log", "ckpt"))
    rows = [(None, b64('{"a": 1}'), 7, "m1"), (None, b64('{"b": [1, 2]}'), 7, "m2"), (None, b64("{bad"), 7, "m3")]
    df = spark.createDataFrame(rows, relay.TOPIC_SCHEMA)
    df.write.parquet(f"{topic}/batch=1")
    relay.start_topic_to_archive(spark, topic, archive, log, ckpt).awaitTermination()
    # the first stage re-writes the same batch after a crash: same records, new file names
    df.write.parquet(f"{topic}/batch=1-again")
    relay.start_topic_to_archive(spark, topic, archive, log, ckpt).awaitTermination()
    logged = relay.read_job_log(spark, log)
    assert logged.count() == 3
    assert sorted(r["status"] for r in logged.collect()) == ["ok", "ok", "reject"]
    lines = spark.read.option("recursiveFileLookup", True).text(archive).collect()
    assert sorted(r["value"] for r in lines) == ['{"a": 1}', '{"b": [1, 2]}']


def test_archive_log_has_no_file_for_each_queue_batch(spark, tmp_path):
    # made-up topic records of 60 queue batches
    topic, archive, log, ckpt = (str(tmp_path / n) for n in ("topic", "archive", "log", "ckpt"))
    rows = [(None, b64(f'{{"n": {i}}}'), i, "m") for i in range(60)]
    spark.createDataFrame(rows, relay.TOPIC_SCHEMA).coalesce(1).write.parquet(f"{topic}/batch=1")
    relay.start_topic_to_archive(spark, topic, archive, log, ckpt).awaitTermination()
    assert sorted(r["batch_id"] for r in relay.read_job_log(spark, log).collect()) == list(range(60))
    assert sum(name.endswith(".parquet") for _, _, names in os.walk(log) for name in names) < 60


def test_replica_stream_survives_restart_and_relanding(spark, tmp_path):
    # made-up change files
    landing = tmp_path / "landing"
    landing.mkdir()
    state, rejects, ckpt = (str(tmp_path / n) for n in ("state", "rejects", "ckpt"))
    f1 = "\\n".join(
        [
            "{'type': 'WriteRowsEvent', 'row': {'values': {'PersonID': 1, 'FullName': 'A', 'City': 'X'}}}",
            "{'type': 'WriteRowsEvent', 'row': {'values': {'PersonID': 2, 'FullName': 'B', 'City': 'Y'}}}",
            "{'type': 'WriteRowsEvent', 'row': {'values': {'PersonID': None}}}",
        ]
    ).replace("\\\\n", "\\n")
    (landing / "f1").write_text(f1.replace("\\n", "\n") + "\n")
    os.utime(landing / "f1", (1_600_000_000, 1_600_000_000))
    cdc_replica.start_replica_stream(spark, str(landing), state, rejects, ckpt).awaitTermination()
    f2 = "\n".join(
        [
            "{'type': 'DeleteRowsEvent', 'row': {'values': {'PersonID': 1, 'FullName': 'A', 'City': 'X'}}}",
            "{'type': 'UpdateRowsEvent', 'row': {'before_values': {'PersonID': 2}, 'after_values': {'PersonID': 2, 'FullName': 'B2', 'City': 'Y2'}}}",
        ]
    )
    (landing / "f2").write_text(f2 + "\n")
    os.utime(landing / "f2", (1_600_000_100, 1_600_000_100))
    shutil.copy(landing / "f1", landing / "f1.tmp")
    os.replace(landing / "f1.tmp", landing / "f1")  # the same file landed again
    cdc_replica.start_replica_stream(spark, str(landing), state, rejects, ckpt).awaitTermination()
    got = {r["PersonID"]: (r["FullName"], r["City"]) for r in cdc_replica.replica_rows(spark, state).collect()}
    assert got == {2: ("B2", "Y2")}
    rej = spark.read.parquet(rejects).collect()
    assert [(r["file_name"], r["line_no"]) for r in rej] == [("f1", 3)]


def test_market_ingest_loads_late_files_once(spark, tmp_path):
    landing, table, ckpt = (str(tmp_path / n) for n in ("landing", "table", "ckpt"))
    os.makedirs(landing)
    days = 86400

    def land(name, city, age_days):
        spark.createDataFrame([(city,)], "city string").coalesce(1).write.parquet(f"{tmp_path}/made-{city}")
        part = next(f for f in os.listdir(f"{tmp_path}/made-{city}") if f.endswith(".parquet"))
        shutil.copy(f"{tmp_path}/made-{city}/{part}", f"{landing}/{name}")
        os.utime(f"{landing}/{name}", (time.time() - age_days * days,) * 2)

    land("new.parquet", "Oslo", 0)
    start_market_ingest(spark, landing, table, ckpt).awaitTermination()
    land("late.parquet", "Bergen", 30)
    start_market_ingest(spark, landing, table, ckpt).awaitTermination()
    # The late file is landed again, stamped a month later.
    os.utime(f"{landing}/late.parquet")
    start_market_ingest(spark, landing, table, ckpt).awaitTermination()
    assert sorted(r["city"] for r in spark.read.schema(MARKET_TABLE).parquet(table).collect()) == ["Bergen", "Oslo"]
