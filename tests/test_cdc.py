import ast
import base64
import json

import pytest
from pyspark.sql import functions as F

from helpers import data_root
from tidewater.plans import cdc

OPS = {"WriteRowsEvent": "insert", "UpdateRowsEvent": "update", "DeleteRowsEvent": "delete"}


def reference_decode(line):
    """Independent decoder: strict JSON, or Python-literal text without Python words."""
    if line is None:
        return None
    try:
        obj = json.loads(line)
    except ValueError:
        try:
            tree = ast.parse(line, mode="eval")
        except SyntaxError:
            return None
        for node in ast.walk(tree):
            if isinstance(node, ast.Constant) and (node.value is None or isinstance(node.value, bool)):
                return None
            if isinstance(node, ast.Name):
                return None
        try:
            obj = ast.literal_eval(line)
        except (ValueError, SyntaxError):
            return None
    if not isinstance(obj, dict):
        return None
    op = OPS.get(obj.get("type"))
    row = obj.get("row")
    if op is None or not isinstance(row, dict):
        return None

    def pid(img):
        if not isinstance(img, dict):
            return None
        v = img.get("PersonID")
        return v if isinstance(v, int) and not isinstance(v, bool) else None

    if op == "update":
        b, a = row.get("before_values"), row.get("after_values")
        if pid(b) is None or pid(a) is None:
            return None
        return (op, pid(a), pid(b), a.get("FullName"), a.get("City"))
    v = row.get("values")
    if pid(v) is None:
        return None
    return (op, pid(v), None, v.get("FullName"), v.get("City"))


def replay(changes):
    table = {}
    for op, key, before, name, city in changes:
        if op == "insert":
            table[key] = (name, city)
        elif op == "delete":
            table.pop(key, None)
        elif before == key:
            if key in table:
                table[key] = (name, city)
        else:
            table.pop(before, None)
            table[key] = (name, city)
    return table


@pytest.fixture(scope="module")
def lines(spark):
    return spark.read.parquet(f"{data_root('sf0.001')}/person_changes.parquet")


def test_decode_matches_reference_decoder(spark, lines):
    got = {(r["file_name"], r["line_no"]): r for r in cdc.decode_envelopes(lines).collect()}
    raw = {(r["file_name"], r["line_no"]): r["line"] for r in lines.collect()}
    assert set(got) == set(raw)
    for k, line in raw.items():
        want = reference_decode(line)
        r = got[k]
        if want is None:
            assert (r["status"], r["raw"]) == ("reject", line), k
        else:
            assert r["status"] == "ok", (k, line)
            assert (r["op"], r["person_id"], r["before_person_id"], r["full_name"], r["city"]) == want, k


def test_replica_matches_sequential_replay(spark, lines):
    raw = sorted({(r["file_name"], r["line_no"]): r["line"] for r in lines.collect()}.items())
    decoded = [reference_decode(line) for _, line in raw]
    want = replay([d for d in decoded if d is not None])
    got = {r["PersonID"]: (r["FullName"], r["City"]) for r in cdc.replica(cdc.decode_envelopes(lines)).collect()}
    assert got == want


def test_replica_edge_cases(spark):
    # made-up change log: update after delete, re-insert, key change, apostrophes, malformed lines
    rows = [
        ("f1", 1, "{'type': 'WriteRowsEvent', 'row': {'values': {'PersonID': 1, 'FullName': \"O'Neil\", 'City': 'A'}}}"),
        ("f1", 2, "{'type': 'WriteRowsEvent', 'row': {'values': {'PersonID': 2, 'FullName': 'B', 'City': 'B'}}}"),
        ("f1", 3, "{'type': 'DeleteRowsEvent', 'row': {'values': {'PersonID': 2, 'FullName': 'B', 'City': 'B'}}}"),
        ("f2", 1, "{'type': 'UpdateRowsEvent', 'row': {'before_values': {'PersonID': 2}, 'after_values': {'PersonID': 2, 'FullName': 'X', 'City': 'X'}}}"),
        ("f2", 2, "{'type': 'UpdateRowsEvent', 'row': {'before_values': {'PersonID': 1}, 'after_values': {'PersonID': 7, 'FullName': 'Moved', 'City': 'M'}}}"),
        ("f2", 3, "{'type': 'WriteRowsEvent', 'row': {'values': {'PersonID': 3, 'FullName': None, 'City': 'C'}}}"),
        ("f2", 4, "{'type': 'WriteRowsEvent', 'row': {'values': {'PersonID': 4, 'Full"),
        ("f3", 1, '{"type": "WriteRowsEvent", "row": {"values": {"PersonID": 2, "FullName": "Back", "City": "Z"}}}'),
        ("f3", 1, '{"type": "WriteRowsEvent", "row": {"values": {"PersonID": 2, "FullName": "Back", "City": "Z"}}}'),
    ]
    df = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    decoded = cdc.decode_envelopes(df)
    statuses = {(r["file_name"], r["line_no"]): r["status"] for r in decoded.collect()}
    assert statuses[("f2", 3)] == "reject" and statuses[("f2", 4)] == "reject" and len(statuses) == 8
    got = {r["PersonID"]: (r["FullName"], r["City"]) for r in cdc.replica(decoded).collect()}
    assert got == {7: ("Moved", "M"), 2: ("Back", "Z")}


def test_decode_takes_one_object_per_line(spark):
    # Change-log lines made up for the test.
    one = '{"type": "WriteRowsEvent", "row": {"values": {"PersonID": 1, "FullName": "%s", "City": "Rome"}}}'
    plain = one % "Ann"
    lines = [
        (plain, "Ann"),
        (f"  {plain} ", "Ann"),
        (plain.replace('"', "'").replace("Ann", r"O\'Hara"), "O'Hara"),
        (one % r"A\u00e9\\x", "A\u00e9\\x"),
        (plain + plain, None),
        (f"{plain}, {plain}", None),
        (f"{plain}] [{plain}", None),
        (f'{plain}, "x": {plain}', None),
        (one % r"\x41nn", None),
        (None, None),
    ]
    table = spark.createDataFrame([("log", i, line) for i, (line, _) in enumerate(lines)], "file_name string, line_no long, line string")
    got = {r["line_no"]: (r["status"], r["full_name"], r["raw"]) for r in cdc.decode_envelopes(table).collect()}
    assert got == {i: ("ok", name, None) if name else ("reject", None, line) for i, (line, name) in enumerate(lines)}


def test_encode_keeps_the_before_image(spark):
    # A change-log line made up for the test.
    images = {"before_values": {"PersonID": 1, "FullName": "Ann", "City": "Rome"}, "after_values": {"PersonID": 1, "FullName": "Ann", "City": "Oslo"}}
    line = json.dumps({"type": "UpdateRowsEvent", "row": images})
    table = spark.createDataFrame([("log", 0, line)], "file_name string, line_no long, line string")
    assert json.loads(cdc.encode_envelopes(cdc.decode_envelopes(table)).first()["line"])["row"] == images


def test_encode_round_trips(spark, lines):
    decoded = cdc.decode_envelopes(lines).where(F.col("status") == "ok")
    encoded = cdc.encode_envelopes(decoded)
    for r in encoded.limit(50).collect():
        json.loads(r["line"])
    again = cdc.decode_envelopes(encoded)
    cols = ["file_name", "line_no", "status", "op", "person_id", "before_person_id", "full_name", "city", "before_full_name", "before_city"]
    assert decoded.select(*cols).exceptAll(again.select(*cols)).count() == 0
    assert again.select(*cols).exceptAll(decoded.select(*cols)).count() == 0


def test_delivery_framing(spark):
    # made-up records: one valid payload, one unpadded, one not base64
    recs = [("a:1", base64.b64encode(b"hello").decode()), ("a:2", "aGVsbG8"), ("a:3", "###"), ("a:4", "")]
    df = spark.createDataFrame(recs, "recordId string, data string")
    got = {r["recordId"]: (r["result"], r["data"]) for r in cdc.frame_delivery_records(df).collect()}
    assert got["a:1"] == ("Ok", base64.b64encode(b"hello\n").decode())
    assert got["a:2"] == ("ProcessingFailed", "aGVsbG8")
    assert got["a:3"] == ("ProcessingFailed", "###")
    assert got["a:4"] == ("Ok", "Cg==")
    long_line = "x" * 500
    big = spark.createDataFrame([("b:1", base64.b64encode(long_line.encode()).decode())], "recordId string, data string")
    out = cdc.frame_delivery_records(big).first()["data"]
    assert out == base64.b64encode((long_line + "\n").encode()).decode()


def test_encode_row_events_round_trip(spark):
    # made-up captured events: a two-row insert, an update, a delete and a non-row event
    from pyspark.sql import types as T

    img = cdc.IMAGE
    row = T.StructType([T.StructField("values", img), T.StructField("before_values", img), T.StructField("after_values", img)])
    schema = T.StructType([T.StructField("seq", T.LongType()), T.StructField("type", T.StringType()), T.StructField("rows", T.ArrayType(row))])
    events = [
        (1, "WriteRowsEvent", [((1, "Ann O'Hara", "X"), None, None), ((2, "Bo", "Y"), None, None)]),
        (2, "UpdateRowsEvent", [(None, (2, "Bo", "Y"), (2, "Bo", "Z"))]),
        (3, "DeleteRowsEvent", [((1, "Ann O'Hara", "X"), None, None)]),
        (4, "QueryEvent", []),
    ]
    df = spark.createDataFrame(events, schema)
    lines = cdc.encode_row_events(df).select(
        F.lit("f").alias("file_name"), (F.col("seq") * 10 + F.col("event_row")).alias("line_no"), "line"
    )
    for r in lines.collect():
        json.loads(r["line"])
    got = {r["PersonID"]: (r["FullName"], r["City"]) for r in cdc.replica(cdc.decode_envelopes(lines)).collect()}
    assert got == {2: ("Bo", "Z")}
    assert lines.count() == 4
