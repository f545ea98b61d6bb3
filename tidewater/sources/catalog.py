"""One catalog table over raw files whose columns change from delivery to delivery.

Each delivery lands in a partition folder of its own (``root/day=1``).  The table
is declared over the files where they lie: a new column extends the declaration
and is null for older rows, and a column that arrives with two types takes the
wider one.  Only the footers of the new delivery are read; no row is rewritten.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidewater.sources import fs


def _column(field: T.StructField) -> str:
    return f"`{field.name.replace('`', '``')}` {field.dataType.simpleString()}"


def wider_schema(spark: SparkSession, schemas: list[T.StructType]) -> T.StructType:
    """The columns of all schemas, matched by name, each of a type that holds all of its types."""
    empty = [spark.createDataFrame([], schema) for schema in schemas]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), empty).schema


def catalog_delivery(spark: SparkSession, table: str, root: str, delivery: str) -> DataFrame:
    """Add the Parquet files in ``root/delivery`` to a catalog table; ``delivery`` is a folder like ``day=1``.

    The first delivery declares the table.  Adding one again changes nothing.  A
    declaration lost halfway is made anew from all that has landed.
    """
    root = root.rstrip("/")
    known = spark.catalog.tableExists(table)
    folders = [delivery] if known else [name for name in fs.list_dirs(spark, root) if "=" in name]
    landed = [spark.read.option("basePath", root).option("mergeSchema", True).parquet(f"{root}/{name}").schema for name in folders]
    declared = [spark.table(table).schema] if known else []
    key, value = delivery.split("=", 1)
    before = {f.name.lower(): f for s in declared for f in s}
    fields = [f for f in wider_schema(spark, declared + landed) if f.name != key]
    added = [f for f in fields if f.name.lower() not in before]
    widened = [f for f in fields if f.name.lower() in before and before[f.name.lower()].dataType != f.dataType]
    if widened or not known:
        partition = next(f for f in wider_schema(spark, declared + landed) if f.name == key)
        spark.sql(f"DROP TABLE IF EXISTS {table}")  # the declaration only: files of an external table stay
        columns = ", ".join(_column(f) for f in [*fields, partition])
        spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet PARTITIONED BY (`{key}`) LOCATION '{root}'")
        spark.catalog.recoverPartitions(table)
    else:
        if added:
            spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({', '.join(map(_column, added))})")
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION (`{key}` = '{value}')")
    spark.catalog.refreshTable(table)
    return spark.table(table)
