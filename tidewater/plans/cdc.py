"""Change-data capture for a ``Persons`` table: decode, encode, frame and apply change envelopes.

Envelopes are one object per line: ``{schema, table, type, row}`` where
``type`` is WriteRowsEvent (``row.values``), UpdateRowsEvent
(``row.before_values`` and ``row.after_values``) or DeleteRowsEvent
(``row.values``); images hold PersonID, FullName and City.  Captured lines
often use single-quoted strings; lines that are not well-formed (Python
words such as ``None``, truncation) are returned as rejects rather than
stopping a load.

Applying changes is set-based (see ``operators.changes``): per key, a few
aggregates decide the final row, so a replica of any size is rebuilt with
partial aggregation and one join instead of a row-by-row replay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.codecs import base64_one_line, strict_base64_decode
from tidewater.operators.changes import apply_changes, change_versions, live_rows
from tidewater.session import read_table

IMAGE = T.StructType(
    [
        T.StructField("PersonID", T.LongType()),
        T.StructField("FullName", T.StringType()),
        T.StructField("City", T.StringType()),
    ]
)

ENVELOPE = T.StructType(
    [
        T.StructField("schema", T.StringType()),
        T.StructField("table", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField(
            "row",
            T.StructType(
                [
                    T.StructField("values", IMAGE),
                    T.StructField("before_values", IMAGE),
                    T.StructField("after_values", IMAGE),
                ]
            ),
        ),
        T.StructField("_corrupt", T.StringType()),
    ]
)

# Event type names of the change log and the operations they stand for.
EVENT_OPS = {"WriteRowsEvent": "insert", "UpdateRowsEvent": "update", "DeleteRowsEvent": "delete"}

DECODED_COLUMNS = [
    "file_name", "line_no", "status", "op", "person_id", "before_person_id", "full_name", "city", "raw",
]


def _op_of(type_col: Column) -> Column:
    expr = None
    for name, op in EVENT_OPS.items():
        expr = F.when(type_col == name, op) if expr is None else expr.when(type_col == name, op)
    return expr


# JSON as the change log writes it: strings may have single quotes, in which an apostrophe is escaped.
LOG_JSON = {"allowSingleQuotes": "true", "allowBackslashEscapingAnyCharacter": "true"}
LOG_ESCAPES = r"""\\["'\\/bfnrtu]"""


def _is_one_value(line: Column) -> Column:
    """True when nothing follows the first value of a line and all its escapes are known.

    The parser stops after one value, so the line must also parse as the only
    member of an array and of an object.
    """
    in_array = F.from_json(F.concat(F.lit("["), line, F.lit("]")), "array<string>", LOG_JSON)
    in_object = F.from_json(F.concat(F.lit('{"v":'), line, F.lit("}")), "v string", LOG_JSON)
    other_escapes = F.contains(F.regexp_replace(line, LOG_ESCAPES, ""), F.lit("\\"))
    return F.coalesce((F.size(in_array) == 1) & in_object["v"].isNotNull() & ~other_escapes, F.lit(False))


def decode_envelopes(lines: DataFrame) -> DataFrame:
    """One typed change (or reject) per distinct (file_name, line_no) of a change-log table.

    A line that holds anything besides one object is a reject.  Besides
    ``DECODED_COLUMNS`` there are ``before_full_name`` and ``before_city``, the
    rest of an update's before image.
    """
    distinct = lines.dropDuplicates(["file_name", "line_no"])
    parsed = distinct.withColumn(
        "_e",
        F.from_json(F.col("line"), ENVELOPE, {"columnNameOfCorruptRecord": "_corrupt", **LOG_JSON}),
    )
    e = F.col("_e")
    op = _op_of(e["type"])
    values, before, after = e["row"]["values"], e["row"]["before_values"], e["row"]["after_values"]
    shaped = F.trim(F.col("line"))
    well_formed = (
        F.col("line").isNotNull()
        & e["_corrupt"].isNull()
        & F.startswith(shaped, F.lit("{"))
        & F.endswith(shaped, F.lit("}"))
        & _is_one_value(F.col("line"))
    )
    complete = (
        F.when(op.isin("insert", "delete"), values["PersonID"].isNotNull())
        .when(op == "update", before["PersonID"].isNotNull() & after["PersonID"].isNotNull())
        .otherwise(F.lit(False))
    )
    valid = well_formed & complete
    image = F.when(op == "update", after).otherwise(values)
    return parsed.select(
        "file_name",
        F.col("line_no").cast("long"),
        F.when(valid, "ok").otherwise("reject").alias("status"),
        F.when(valid, op).alias("op"),
        F.when(valid, image["PersonID"]).alias("person_id"),
        F.when(valid & (op == "update"), before["PersonID"]).alias("before_person_id"),
        F.when(valid, image["FullName"]).alias("full_name"),
        F.when(valid, image["City"]).alias("city"),
        F.when(~valid, F.col("line")).alias("raw"),
        F.when(valid & (op == "update"), before["FullName"]).alias("before_full_name"),
        F.when(valid & (op == "update"), before["City"]).alias("before_city"),
    )


def encode_envelopes(changes: DataFrame, schema: str = "crm_schema", table: str = "Persons") -> DataFrame:
    """One standard-JSON envelope line per change (inverse of ``decode_envelopes``)."""
    image = F.struct(
        F.col("person_id").alias("PersonID"), F.col("full_name").alias("FullName"), F.col("city").alias("City")
    )
    before = F.struct(
        F.col("before_person_id").alias("PersonID"),
        F.col("before_full_name").alias("FullName"),
        F.col("before_city").alias("City"),
    )
    type_name = F.when(F.col("op") == "insert", "WriteRowsEvent").when(F.col("op") == "update", "UpdateRowsEvent").otherwise(
        "DeleteRowsEvent"
    )
    head = [F.lit(schema).alias("schema"), F.lit(table).alias("table"), type_name.alias("type")]
    opts = {"ignoreNullFields": "false"}
    update = F.to_json(F.struct(*head, F.struct(before.alias("before_values"), image.alias("after_values")).alias("row")), opts)
    single = F.to_json(F.struct(*head, F.struct(image.alias("values")).alias("row")), opts)
    return changes.select(
        "file_name", "line_no", F.when(F.col("op") == "update", update).otherwise(single).alias("line")
    )


def encode_row_events(
    events: DataFrame, schema: str = "crm_schema", table: str = "Persons", type_col: str = "type", rows_col: str = "rows"
) -> DataFrame:
    """Envelope lines from captured row events, one per changed row.

    Each captured event names its class (WriteRowsEvent, UpdateRowsEvent or
    DeleteRowsEvent; other events are dropped) and carries an array of row
    images.  Every row becomes one standard-JSON envelope; ``event_row`` is
    its position inside the event.
    """
    kept = events.where(F.col(type_col).isin(*EVENT_OPS))
    exploded = kept.select("*", F.posexplode(F.col(rows_col)).alias("event_row", "_row"))
    head = [F.lit(schema).alias("schema"), F.lit(table).alias("table"), F.col(type_col).alias("type")]
    opts = {"ignoreNullFields": "false"}
    update = F.to_json(
        F.struct(*head, F.struct(F.col("_row.before_values").alias("before_values"), F.col("_row.after_values").alias("after_values")).alias("row")),
        opts,
    )
    single = F.to_json(F.struct(*head, F.struct(F.col("_row.values").alias("values")).alias("row")), opts)
    line = F.when(F.col(type_col) == "UpdateRowsEvent", update).otherwise(single)
    return exploded.withColumn("line", line).drop("_row", rows_col)


def change_events(decoded: DataFrame) -> DataFrame:
    """Valid changes as per-key events ordered by (file_name, line_no).

    An update that changes the key becomes a delete of the old key and an
    insert of the new one; an update that keeps it stays an update.
    """
    ok = decoded.where(F.col("status") == "ok")
    seq = F.struct(F.col("file_name"), F.col("line_no")).alias("_seq")
    moved = (F.col("op") == "update") & ~F.col("before_person_id").eqNullSafe(F.col("person_id"))
    events = ok.select(
        seq,
        F.explode(
            F.when(
                moved,
                F.array(
                    F.struct(F.col("before_person_id").alias("PersonID"), F.lit("delete").alias("op")),
                    F.struct(F.col("person_id").alias("PersonID"), F.lit("insert").alias("op")),
                ),
            ).otherwise(F.array(F.struct(F.col("person_id").alias("PersonID"), F.col("op").alias("op"))))
        ).alias("_ev"),
        F.col("full_name").alias("FullName"),
        F.col("city").alias("City"),
    )
    return events.select("_seq", F.col("_ev.PersonID").alias("PersonID"), F.col("_ev.op").alias("op"), "FullName", "City")


def apply_to_state(decoded: DataFrame, state: DataFrame | None = None) -> DataFrame:
    """Replica state (with tombstones) after applying decoded changes to ``state``."""
    return apply_changes(change_events(decoded), "PersonID", ["FullName", "City"], "_seq", "op", state)


def replica(decoded: DataFrame) -> DataFrame:
    """Final Persons rows after applying every valid change, in log order, to an empty replica."""
    return live_rows(apply_to_state(decoded))


def frame_delivery_records(records: DataFrame) -> DataFrame:
    """Decode each base64 payload, append a newline, re-encode; mark it 'Ok'.

    Records whose data is not standard padded base64 are marked
    'ProcessingFailed' and keep their data unchanged.  Stateless, so it runs
    the same on a batch or a stream.
    """
    raw = strict_base64_decode("data")
    ok = raw.isNotNull()
    framed = base64_one_line(F.concat(raw, F.unhex(F.lit("0A"))))
    return records.select(
        "recordId",
        F.when(ok, "Ok").otherwise("ProcessingFailed").alias("result"),
        F.when(ok, framed).otherwise(F.col("data")).alias("data"),
    )


# --------------------------------------------------------------------------------------
# Entry points over a folder of tables.
# --------------------------------------------------------------------------------------


def run_cdc_envelope_decode(spark: SparkSession, root: str) -> DataFrame:
    return decode_envelopes(read_table(spark, root, "person_changes")).select(DECODED_COLUMNS)


def run_cdc_replica_apply(spark: SparkSession, root: str) -> DataFrame:
    return replica(run_cdc_envelope_decode(spark, root))


def run_cdc_envelope_encode(spark: SparkSession, root: str) -> DataFrame:
    decoded = decode_envelopes(read_table(spark, root, "person_changes")).where(F.col("status") == "ok")
    return encode_envelopes(decoded)


def person_history(decoded: DataFrame) -> DataFrame:
    """Every version of each person, with file and line of the change that began it and of the one that ended it."""
    versions = change_versions(change_events(decoded), "PersonID", ["FullName", "City"], "_seq")
    began = [F.col("began.file_name").alias("from_file"), F.col("began.line_no").alias("from_line")]
    ended = [F.col("ended.file_name").alias("to_file"), F.col("ended.line_no").alias("to_line")]
    return versions.select("PersonID", "FullName", "City", *began, *ended)


def run_cdc_person_history(spark: SparkSession, root: str) -> DataFrame:
    return person_history(decode_envelopes(read_table(spark, root, "person_changes")))
