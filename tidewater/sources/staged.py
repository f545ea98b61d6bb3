"""Readers for staged order drops laid out as ``<root>/source=XX/format=fmt/<file>``.

Each reader returns the sixteen order fields as raw text, in field order and
under their plain names, plus lineage: the file path relative to the staging
root, the 1-based row number within the file and the file's modification
time.  Typing and validation happen afterwards (see ``plans.sales``), so every
format shares one set of cast rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators.lineage import FILE_MTIME, FILE_PATH, ROW_NUMBER, with_parquet_lineage, with_text_lineage
from tidewater.sources import fs
from tidewater.sources.json_arrays import read_json_arrays, scan_pieces

# The sixteen order fields, in file order, by their plain (source-table) names.
ORDER_FIELDS = [
    "order_id", "customer_name", "mobile_key", "quantity", "unit_price", "total_price", "promotion_code",
    "order_amount", "tax", "order_date", "payment_status", "shipping_status", "payment_method",
    "payment_provider", "phone", "shipping_address",
]

# Display names of the same fields in the Parquet and JSON drops, in the same order.
DISPLAY_NAMES = [
    "Order ID", "Customer Name", "Mobile Model", "Quantity", "Price per Unit", "Total Price", "Promotion Code",
    "Order Amount", "Tax", "Order Date", "Payment Status", "Shipping Status", "Payment Method",
    "Payment Provider", "Phone", "Delivery Address",
]

LINEAGE = ["stg_file_name", "stg_row_number", "stg_last_modified"]

# Path of a staged file relative to the staging root: from the source=XX folder on.
_RELATIVE = r"(source=[^/]+/format=[^/]+/.*)$"


def _text_schema(names: list[str]) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


def subtree(root: str, country: str, fmt: str) -> str:
    return f"{root.rstrip('/')}/source={country}/format={fmt}"


def split_bytes(spark: SparkSession) -> int:
    """Most bytes of a file that Spark gives to one task."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def _finish(df: DataFrame, country: str, names: list[str]) -> DataFrame:
    fields = [F.col(f"`{src}`").alias(dst) for src, dst in zip(names, ORDER_FIELDS)]
    return df.select(
        F.lit(country).alias("source_country"),
        *fields,
        F.regexp_extract(F.col(FILE_PATH), _RELATIVE, 1).alias("stg_file_name"),
        F.col(ROW_NUMBER).cast("long").alias("stg_row_number"),
        F.col(FILE_MTIME).alias("stg_last_modified"),
    )


def read_staged_csv(spark: SparkSession, root: str, country: str = "IN") -> DataFrame:
    """Headered CSV drops read by position; doubled quotes escape quotes inside fields."""
    scan = (
        spark.read.schema(_text_schema(ORDER_FIELDS))
        .option("header", True)
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("pathGlobFilter", "*.csv")
        .csv(subtree(root, country, "csv"))
    )
    return _finish(with_text_lineage(scan), country, ORDER_FIELDS)


def read_staged_parquet(spark: SparkSession, root: str, country: str = "US") -> DataFrame:
    """Parquet drops whose columns carry display names; fields picked by name."""
    scan = spark.read.option("pathGlobFilter", "*.parquet").parquet(subtree(root, country, "parquet"))
    scan = scan.select(*[F.col(f"`{n}`").cast("string").alias(n) for n in DISPLAY_NAMES], "_metadata")
    return _finish(with_parquet_lineage(scan).drop("_metadata"), country, DISPLAY_NAMES)


def read_staged_json(spark: SparkSession, root: str, country: str = "FR") -> DataFrame:
    """Files holding one top-level JSON array of order objects keyed by display name.

    A file that fits in one task's share of input is parsed whole; larger ones
    are split at their objects, so that many tasks read them.
    """
    folder, schema = subtree(root, country, "json"), _text_schema(DISPLAY_NAMES)
    scan = spark.read.schema(schema).option("multiLine", True).option("mode", "PERMISSIVE").option("pathGlobFilter", "*.json").json(folder)
    share = split_bytes(spark)
    if fs.size(spark, folder) <= share:
        return _finish(with_text_lineage(scan), country, DISPLAY_NAMES)
    small = with_text_lineage(scan.where(F.col("_metadata.file_size") <= share))
    large = read_json_arrays(scan_pieces(spark, folder).where(F.col("_metadata.file_size") > share), schema)
    return _finish(small.unionByName(large), country, DISPLAY_NAMES)


READERS = {"csv": read_staged_csv, "parquet": read_staged_parquet, "json": read_staged_json}
