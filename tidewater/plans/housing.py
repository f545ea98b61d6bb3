"""Housing-market tracker: clean the raw tracker file, report on it, load it continuously.

The raw tracker arrives as gzip-compressed, tab-separated text with a header.
Cleaning keeps thirteen market measures, drops rows missing any of them
(NULL or NaN), adds the period's year and English month name, and writes
Parquet.  Reports compute month-over-month change of homes sold and the top
cities by median sale price per state and month.  Landed Parquet files are
loaded into the warehouse market table by a file stream that matches columns
by name, ignoring case and order.

Scale notes: gzip files cannot be split, so each file is read by one task;
``partitions`` spreads the rows before the rest of the job when few large
files arrive.  Cleaning is a projection and filter with no shuffle; the
reports aggregate first and rank with partial window limits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidewater.functions.dates import full_month_name, month_number_from_name, year_month
from tidewater.operators.cleaning import drop_incomplete
from tidewater.operators.ranking import top_k_per_group
from tidewater.plans.analytics import period_change_pct
from tidewater.plans.reference_sql import ratio_half_up_sql
from tidewater.session import KEEP_ALL_FILES, read_table
from tidewater.sources.files import read_tsv_gzip

# Kept tracker columns and their types.
KEPT = [
    ("period_end", "date"),
    ("period_duration", "int"),
    ("city", "string"),
    ("state", "string"),
    ("property_type", "string"),
    ("median_sale_price", "double"),
    ("median_ppsf", "double"),
    ("homes_sold", "int"),
    ("inventory", "int"),
    ("months_of_supply", "double"),
    ("median_dom", "int"),
    ("sold_above_list", "double"),
    ("last_updated", "timestamp"),
]

CLEAN_COLUMNS = [
    "period_duration", "city", "state", "property_type", "median_sale_price", "median_ppsf", "homes_sold",
    "inventory", "months_of_supply", "median_dom", "sold_above_list", "period_end_yr", "period_end_month",
]

# Columns of the warehouse market table (matched by name, ignoring case).
MARKET_TABLE = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("homes_sold", T.IntegerType()),
        T.StructField("inventory", T.IntegerType()),
        T.StructField("median_dom", T.IntegerType()),
        T.StructField("median_ppsf", T.DoubleType()),
        T.StructField("median_sale_price", T.DoubleType()),
        T.StructField("months_of_supply", T.DoubleType()),
        T.StructField("period_duration", T.IntegerType()),
        T.StructField("period_end_month", T.StringType()),
        T.StructField("period_end_yr", T.IntegerType()),
        T.StructField("property_type", T.StringType()),
        T.StructField("sold_above_list", T.DoubleType()),
        T.StructField("state", T.StringType()),
    ]
)


def read_tracker_tsv(spark: SparkSession, path: str, partitions: int | None = None) -> DataFrame:
    """Gzip tab-separated tracker files with a header, types inferred."""
    return read_tsv_gzip(spark, path, partitions)


def clean_housing(tracker: DataFrame) -> DataFrame:
    """Thirteen measures, complete rows only, with period year and month name; time columns dropped."""
    typed = tracker.select(*[F.col(name).cast(kind).alias(name) for name, kind in KEPT])
    complete = drop_incomplete(typed, [name for name, _ in KEPT])
    return complete.select(
        *[c for c in CLEAN_COLUMNS if c not in ("period_end_yr", "period_end_month")],
        F.year("period_end").alias("period_end_yr"),
        full_month_name("period_end").alias("period_end_month"),
    ).select(*CLEAN_COLUMNS)


def housing_market_etl(spark: SparkSession, tsv_path: str, out_path: str, partitions: int | None = None) -> DataFrame:
    """Clean the raw tracker files and replace the Parquet output with the result."""
    clean_housing(read_tracker_tsv(spark, tsv_path, partitions)).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path).select(*CLEAN_COLUMNS)


def monthly_homes_sold_change(clean: DataFrame) -> DataFrame:
    """Month-over-month percentage change of total homes sold."""
    month = month_number_from_name("period_end_yr", "period_end_month")
    totals = clean.groupBy(year_month(month).alias("ym")).agg(F.sum("homes_sold").alias("_total"))
    return period_change_pct(totals.where(F.col("ym").isNotNull()), "ym", "_total", "homes_sold_diff_pct")


def top_cities_per_state(clean: DataFrame, k: int = 5) -> DataFrame:
    """Per state and month, cities with the k highest median sale prices for all residential, 30-day periods."""
    rows = clean.where((F.col("property_type") == "All Residential") & (F.col("period_duration") == 30))
    distinct = rows.select("state", "city", "period_end_yr", "period_end_month", "median_sale_price").distinct()
    ranked = top_k_per_group(
        distinct, ["state", "period_end_yr", "period_end_month"], [F.col("median_sale_price").desc()], k, "rank",
        "price_rank",
    )
    return ranked.select(
        "state", "period_end_yr", "period_end_month", "city", "median_sale_price", F.col("price_rank").cast("int")
    )


def start_market_ingest(
    spark: SparkSession, landing: str, table_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Load each newly landed Parquet file into the market table exactly once.

    The stream reads with the table's schema; Parquet columns resolve by name
    without regard to case (the session default), missing columns read as
    NULL and extra ones are ignored.  The file source remembers the files it
    has loaded, and the file sink commits each batch once.
    """
    files = spark.readStream.options(**KEEP_ALL_FILES).schema(MARKET_TABLE).parquet(landing)
    writer = (
        files.writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="60 seconds")).start()


def catalog_raw_files(spark: SparkSession, path: str, table: str, fmt: str = "csv", **options) -> DataFrame:
    """Infer a schema for landed files and register them as an external catalog table."""
    spark.catalog.createTable(table, path=path, source=fmt, **options)
    if any(c.isPartition for c in spark.catalog.listColumns(table)):
        spark.catalog.recoverPartitions(table)
    return spark.table(table)


def catalog_etl(spark: SparkSession, table: str, target: str) -> DataFrame:
    """Copy a catalog table to a target path as Parquet, replacing earlier output."""
    spark.table(table).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


# --------------------------------------------------------------------------------------
# Entry points over a folder of tables.
# --------------------------------------------------------------------------------------


def clean_from_table(spark: SparkSession, root: str) -> DataFrame:
    return clean_housing(read_table(spark, root, "housing_tracker"))


def run_housing_monthly_sales_change(spark: SparkSession, root: str) -> DataFrame:
    return monthly_homes_sold_change(clean_from_table(spark, root))


def run_housing_top_cities_per_state(spark: SparkSession, root: str) -> DataFrame:
    return top_cities_per_state(clean_from_table(spark, root))


# --------------------------------------------------------------------------------------
# Reference SQL (DuckDB).
# --------------------------------------------------------------------------------------

HOUSING_CLEAN_SQL = """
SELECT period_duration, city, state, property_type, median_sale_price, median_ppsf, homes_sold, inventory,
       months_of_supply, median_dom, sold_above_list, year(period_end)::INTEGER AS period_end_yr,
       monthname(period_end) AS period_end_month
FROM housing_tracker
WHERE period_end IS NOT NULL AND period_duration IS NOT NULL AND city IS NOT NULL AND state IS NOT NULL
  AND property_type IS NOT NULL AND median_sale_price IS NOT NULL AND NOT isnan(median_sale_price)
  AND median_ppsf IS NOT NULL AND NOT isnan(median_ppsf) AND homes_sold IS NOT NULL AND inventory IS NOT NULL
  AND months_of_supply IS NOT NULL AND NOT isnan(months_of_supply) AND median_dom IS NOT NULL
  AND sold_above_list IS NOT NULL AND NOT isnan(sold_above_list) AND last_updated IS NOT NULL
"""

HOUSING_MONTHLY_SALES_CHANGE_SQL = f"""
WITH c AS ({HOUSING_CLEAN_SQL}),
m AS (SELECT strftime(strptime(period_end_yr::VARCHAR || ' ' || period_end_month, '%Y %B'), '%Y-%m') AS ym,
             sum(homes_sold) AS total FROM c GROUP BY 1),
l AS (SELECT ym, total, lag(total) OVER (ORDER BY ym) AS prev FROM m)
SELECT ym, {ratio_half_up_sql("(total - prev) * 100", "prev", 0, 0, 2)} AS homes_sold_diff_pct FROM l
"""

HOUSING_TOP_CITIES_PER_STATE_SQL = f"""
WITH c AS ({HOUSING_CLEAN_SQL}),
d AS (SELECT DISTINCT state, city, period_end_yr, period_end_month, median_sale_price FROM c
      WHERE property_type = 'All Residential' AND period_duration = 30),
r AS (SELECT *, rank() OVER (PARTITION BY state, period_end_yr, period_end_month
                             ORDER BY median_sale_price DESC) AS price_rank FROM d)
SELECT state, period_end_yr, period_end_month, city, median_sale_price, price_rank::INTEGER AS price_rank
FROM r WHERE price_rank <= 5
"""
