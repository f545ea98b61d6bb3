"""Text files appended to a declared table; all values are made up."""

import datetime as dt
import uuid

from pyspark.sql import types as T

from tidewater.sources.declared import append_files, declare_table
from tidewater.streaming.delivery import deliver_buffered, read_record_files

COLUMNS = T.StructType(
    [T.StructField("a", T.StringType()), T.StructField("n", T.LongType()), T.StructField("x", T.DoubleType()), T.StructField("t", T.TimestampNTZType())]
)


def test_a_file_is_appended_whole_or_not_at_all(spark, tmp_path):
    table, files = f"declared_{uuid.uuid4().hex[:8]}", tmp_path / "files"
    files.mkdir()
    good = ['" é, ""x"" ",1,2.5,2024-03-01T00:30:00', '"two\nlines\r\n",,,', ",,,", "\\,3,NaN,2024-03-10 02:30:00"]
    (files / "good.csv").write_bytes(("\n".join(good) + "\n").encode())
    (files / "bad-value.csv").write_text("ok,1,1,\nnot ok,one,1,\n")
    (files / "short.csv").write_text("ok,1,1,\nshort,1\n")
    (files / "long.csv").write_text("ok,1,1,,extra\n")
    declare_table(spark, table, COLUMNS, str(tmp_path / "table"))
    load = append_files(spark, str(files), table)
    rows = sorted(map(tuple, load.table.collect()), key=str)
    assert [r[0] for r in rows] == sorted([" é, \"x\" ", "two\nlines\r\n", None, "\\"], key=lambda v: str((v,)))
    assert (' é, "x" ', 1, 2.5, dt.datetime(2024, 3, 1, 0, 30)) in rows and (None, None, None, None) in rows
    assert {r["file"].rsplit("/", 1)[1]: r["bad_records"] for r in load.failed.collect()} == {"bad-value.csv": 1, "short.csv": 1, "long.csv": 1}
    declare_table(spark, table, COLUMNS, str(tmp_path / "table"))
    assert append_files(spark, str(files / "good.csv"), table).table.count() == 8


def test_a_full_buffer_does_not_wait_for_the_clock(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    for i in range(10):
        (landing / f"{i}.txt").write_text(f"{i:01023d}\n" * 1024)
    polls = iter([False, True])
    records = read_record_files(spark, str(landing))
    before = dt.datetime.now()
    deliver_buffered(spark, records, str(landing), str(tmp_path / "out"), str(tmp_path / "checkpoint"), stopped=lambda: next(polls), poll_seconds=0.1)
    assert dt.datetime.now() - before < dt.timedelta(seconds=120)
    assert spark.read.json(str(tmp_path / "out")).count() == 10 * 1024
    assert len(list((tmp_path / "checkpoint" / "commits").glob("[0-9]*"))) == 10
