"""Text files appended to a declared table, each file as a whole or not at all.

The table is declared with its columns before anything is loaded; fields go to
columns by position, and nothing is inferred from the data.  One value that
doesn't fit its column, or a record with too few or too many fields, keeps its
whole file out.  The files of a load are appended by one write, which adds all of
their rows or none.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.session import stored

CSV = {"escape": '"', "nullValue": "", "emptyValue": "", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
_FILE, _BAD = "_file", "_malformed"


@dataclass
class TableLoad:
    """The outcome of a load: ``failed`` has a row for each file kept out, with the number of its ``bad_records``."""

    table: DataFrame
    failed: DataFrame


def declare_table(spark: SparkSession, table: str, columns: T.StructType, location: str) -> None:
    """Create the catalog table, empty, if it isn't there yet."""
    if not spark.catalog.tableExists(table):
        spark.catalog.createTable(table, path=location, source="parquet", schema=columns)


def append_files(spark: SparkSession, files: str | list[str], table: str, line_end: str = "\n") -> TableLoad:
    """Append comma-separated files without header to a declared table, keeping the rows already there.

    Quotes in a field are doubled, and a quoted field may hold line breaks.  An
    empty field is null; other text stays as it is, outer spaces included.
    ``line_end`` ends a record; it isn't guessed, as fields may hold other ones.
    """
    columns = spark.table(table).schema.fields
    texts = T.StructType([*[T.StructField(f"_{i}", T.StringType()) for i in range(len(columns))], T.StructField(_BAD, T.StringType())])
    options = {**CSV, "multiLine": True, "lineSep": line_end, "columnNameOfCorruptRecord": _BAD, "enforceSchema": True}
    raw = spark.read.schema(texts).options(**options).csv(files).withColumn(_FILE, F.col("_metadata.file_path"))
    fits = F.col(_BAD).isNull()
    values = []
    for i, column in enumerate(columns):
        value = F.col(f"_{i}").try_cast(column.dataType)
        fits = fits & (F.col(f"_{i}").isNull() | value.isNotNull())
        values.append(value.alias(column.name))
    rows = stored(raw.select(*values, _FILE, fits.alias("_fits")), "declared-load")
    failed = stored(rows.where(~F.col("_fits")).groupBy(F.col(_FILE).alias("file")).agg(F.count(F.lit(1)).alias("bad_records")), "failed-files")
    good = rows.join(failed, F.col(_FILE) == F.col("file"), "left_anti").select(*[c.name for c in columns])
    good.write.insertInto(table)
    return TableLoad(spark.table(table), failed)
