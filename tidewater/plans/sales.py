"""Sales staging and curation: staged order drops to typed, converted, curated orders.

Three regions drop the same sixteen order fields in three formats (CSV by
position, Parquet and JSON by display name).  The jobs here

* type the raw text with one set of cast rules, setting aside fields that
  fail (``bad_fields``) instead of failing the load;
* append typed rows with file lineage and continuing keys to one source
  table per region;
* load the daily exchange-rate file, refusing two different rates for a day;
* keep, per region and order day, only rows from the newest staged file;
* convert local amounts to US dollars with that day's rate;
* write one curated table per region, partitioned by order day so a rerun
  replaces exactly the days it carries (dynamic partition overwrite).

Scale notes: every step is a scan plus narrow expressions except the
per-day "newest file" maximum, an aggregation to one row per region-day that
is joined back, and the rate lookup, one row per calendar day; both small
sides are broadcast after a row-count check.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.numbers import decimal_ratio_half_up
from tidewater.operators.dimensions import read_if_exists
from tidewater.operators.joins import broadcast_if_small
from tidewater.operators.keys import max_key, with_unique_keys
from tidewater.sinks.partitioned import replace_slices
from tidewater.session import read_table, side_by_side, stored, work_dir
from tidewater.sources import fs
from tidewater.sources.staged import LINEAGE, ORDER_FIELDS, READERS

# Region settings per source country: (country, region, local currency, rate column).
REGIONS = {
    "IN": ("IN", "APAC", "INR", "usd2inr"),
    "US": ("US", "NA", "USD", "usd2usd"),
    "FR": ("FR", "EU", "EUR", "usd2eu"),
}

# Staged format of each source country.
SOURCE_FORMATS = {"IN": "csv", "US": "parquet", "FR": "json"}

# Declared types of the order fields that are not plain text.
FIELD_TYPES = {
    "quantity": "bigint",
    "unit_price": "decimal(38,0)",
    "total_price": "decimal(38,0)",
    "order_amount": "decimal(10,2)",
    "tax": "decimal(10,2)",
    "order_date": "date",
}

# Countries whose drops write a missing value as an empty field or the text 'null'.
BLANK_IS_NULL = {"IN"}

SOURCE_COLUMNS = [
    "source_country", "sales_order_key", "order_id", "customer_name", "mobile_key", "order_quantity",
    "unit_price", "order_value", "promotion_code", "final_order_amount", "tax_amount", "order_dt",
    "payment_status", "shipping_status", "payment_method", "payment_provider", "phone", "shipping_address",
    *LINEAGE,
]

CURATED_COLUMNS = [
    "sales_order_key", "order_id", "order_dt", "customer_name", "mobile_key", "country", "region",
    "order_quantity", "local_currency", "local_unit_price", "promotion_code", "local_total_order_amt",
    "local_tax_amt", "exchange_rate", "us_total_order_amt", "usd_tax_amt", "payment_status",
    "shipping_status", "payment_method", "payment_provider", "contact_no", "shipping_address",
]


def _normalised(field: str) -> Column:
    """Raw text of a field, with '' and 'null' read as NULL for countries that write them so."""
    c = F.col(field)
    blank = F.col("source_country").isin(*sorted(BLANK_IS_NULL)) & c.isin("", "null")
    return F.when(blank, F.lit(None).cast("string")).otherwise(c)


def _cast(field: str) -> Column:
    text = _normalised(field)
    if FIELD_TYPES[field] == "date":
        return F.try_to_date(text, "yyyy-MM-dd")
    value = text.try_cast(FIELD_TYPES[field])
    if FIELD_TYPES[field] == "string":
        return value
    # A cast rounds what does not fit the type; such a number has not converted.  Plain numbers are told by
    # their text, as no decimal holds 38 digits and a fraction; others, as 1e3, by a wider cast.
    places = FIELD_TYPES[field].rstrip(")").split(",")[1] if "," in FIELD_TYPES[field] else 0
    plain = text.rlike(rf"^\s*[+-]?\d*(\.\d{{0,{places}}}0*)?\s*$")
    exact = text.try_cast("decimal(38,18)") == value.try_cast("decimal(38,18)")
    return F.when(plain | exact, value)


def _failed(field: str) -> Column:
    return _normalised(field).isNotNull() & _cast(field).isNull()


def rejected_rows(raw: DataFrame) -> DataFrame:
    """Staged rows with fields that fail to cast, each with those fields and its order day, if that can be read."""
    failures = F.array(
        *[
            F.when(_failed(f), F.struct(F.lit(f).alias("failed_field"), F.col(f).alias("raw_value")))
            for f in FIELD_TYPES
        ]
    )
    flagged = raw.select(
        "source_country", _cast("order_date").alias("order_dt"), "stg_file_name", "stg_row_number",
        F.filter(failures, lambda x: x.isNotNull()).alias("failed_fields"),
    )
    return flagged.where(F.size("failed_fields") > 0)


def bad_fields(raw: DataFrame) -> DataFrame:
    """One row per staged field that fails to cast to its declared type."""
    return rejected_rows(raw).select("source_country", "stg_file_name", "stg_row_number", F.inline("failed_fields"))


def typed_orders(raw: DataFrame) -> DataFrame:
    """Typed orders for the staged rows whose fields all cast; other rows are skipped."""
    ok = F.lit(True)
    for f in FIELD_TYPES:
        ok = ok & ~_failed(f)
    text = {f: _normalised(f) for f in ORDER_FIELDS}
    return raw.where(ok).select(
        F.col("source_country"),
        text["order_id"].alias("order_id"),
        text["customer_name"].alias("customer_name"),
        text["mobile_key"].alias("mobile_key"),
        _cast("quantity").alias("order_quantity"),
        _cast("unit_price").alias("unit_price"),
        _cast("total_price").alias("order_value"),
        text["promotion_code"].alias("promotion_code"),
        _cast("order_amount").alias("final_order_amount"),
        _cast("tax").alias("tax_amount"),
        _cast("order_date").alias("order_dt"),
        text["payment_status"].alias("payment_status"),
        text["shipping_status"].alias("shipping_status"),
        text["payment_method"].alias("payment_method"),
        text["payment_provider"].alias("payment_provider"),
        text["phone"].alias("phone"),
        text["shipping_address"].alias("shipping_address"),
        F.col("stg_file_name"),
        F.col("stg_row_number").cast("long"),
        F.col("stg_last_modified").cast("timestamp_ntz"),
    )


def source_table_path(warehouse: str, country: str) -> str:
    return f"{warehouse.rstrip('/')}/source/{country.lower()}_sales_order"


def load_history_path(table_path: str) -> str:
    return f"{table_path.rstrip('/')}_load_history"


def rejected_path(table_path: str) -> str:
    return f"{table_path.rstrip('/')}_rejected"


def _of_new_files(spark: SparkSession, rows: DataFrame, table_path: str) -> DataFrame:
    """``rows`` of staged files that the table at ``table_path`` doesn't name yet."""
    known = read_if_exists(spark, table_path)
    return rows if known is None else rows.join(known.select("stg_file_name").distinct(), "stg_file_name", "left_anti")


def stage_load(spark: SparkSession, staging_root: str, warehouse: str) -> DataFrame:
    """Load every region's staged subtree into its source table; returns the rows loaded now.

    Each source table keeps a load history of the staged files it has taken
    in, with their number of rows.  Files already in the history are skipped, so
    rerunning a load over the same staging area adds nothing, while newly landed
    files (a re-sent day arrives under a new name) are loaded.  A file counts as
    loaded even if all its rows are rejected; rejected rows are kept beside the
    table with the fields that failed.  The history is written last, and a file
    that the table or the rejected rows name already is not appended there
    again, so an interrupted load is completed by the next run without duplicates.
    """
    def load(country: str) -> DataFrame:
        path = source_table_path(warehouse, country)
        raw = READERS[SOURCE_FORMATS[country]](spark, staging_root, country)
        raw = stored(_of_new_files(spark, raw, load_history_path(path)), "new-order-rows")
        files = raw.groupBy("stg_file_name").agg(F.max("stg_last_modified").alias("stg_last_modified"), F.count(F.lit(1)).alias("staged_rows"))
        typed = _of_new_files(spark, typed_orders(raw), path)
        keyed = with_unique_keys(typed, "sales_order_key", max_key(read_if_exists(spark, path), "sales_order_key"))
        keyed = stored(keyed.select(*SOURCE_COLUMNS), "new-orders")
        rejected = _of_new_files(spark, rejected_rows(raw), rejected_path(path))
        if not raw.isEmpty():
            for rows, table in ((keyed, path), (rejected, rejected_path(path)), (files, load_history_path(path))):
                rows.write.mode("append").parquet(table)
        return keyed

    staged = [c for c, fmt in SOURCE_FORMATS.items() if fs.exists(spark, f"{staging_root.rstrip('/')}/source={c}/format={fmt}")]
    return reduce(DataFrame.unionByName, side_by_side(load, staged))


def load_exchange_rates(raw: DataFrame) -> DataFrame:
    """Typed daily rates, one row per day; two different rows for one day fail the job.

    Identical repeated rows collapse.  The check runs inside the job as a
    filter that raises, so no separate validation pass is needed.
    """
    rates = ["usd2usd", "usd2inr", "usd2eu"]
    typed = raw.select(
        F.try_to_date(F.col("rate_date"), "dd/MM/yyyy").alias("rate_date"),
        *[F.when(F.col(r) == "", None).otherwise(F.col(r)).try_cast("decimal(10,7)").alias(r) for r in rates],
    ).where(F.col("rate_date").isNotNull())
    per_day = typed.distinct().groupBy("rate_date").agg(
        F.count(F.lit(1)).alias("_n"), *[F.any_value(r).alias(r) for r in rates]
    )
    checked = per_day.where(
        F.when(
            F.col("_n") > 1,
            F.raise_error(F.concat(F.lit("conflicting exchange rates for "), F.col("rate_date").cast("string"))),
        ).otherwise(F.lit(True))
    )
    return checked.select("rate_date", *rates)


def unreadable_rates(raw: DataFrame) -> DataFrame:
    """Rate rows whose day can't be read."""
    return raw.where(F.try_to_date(F.col("rate_date"), "dd/MM/yyyy").isNull())


def read_exchange_rate_csv(spark: SparkSession, path: str) -> DataFrame:
    """The rate file as text columns (rate_date dd/MM/yyyy and one column per currency)."""
    schema = "rate_date string, usd2usd string, usd2inr string, usd2eu string"
    return spark.read.schema(schema).option("header", True).csv(path)


def latest_file_per_day(orders: DataFrame, group: tuple[str, str] = ("source_country", "order_dt")) -> DataFrame:
    """Rows whose file is the most recently modified one for their (region, order day)."""
    # One row per (region, day): adaptive execution sees its size when the
    # aggregation finishes and broadcasts it, so it is not counted beforehand.
    newest = orders.groupBy(*[F.col(c).alias(f"_g_{c}") for c in group]).agg(
        F.max("stg_last_modified").alias("_newest")
    )
    cond = None
    for c in group:
        term = F.col(c).eqNullSafe(F.col(f"_g_{c}"))
        cond = term if cond is None else cond & term
    joined = orders.join(newest, cond, "inner").where(F.col("stg_last_modified") == F.col("_newest"))
    return joined.select(*orders.columns)


def rate_for_country(country: Column, mapping: dict[str, str] | None = None) -> Column:
    """The rate column that applies to each source country."""
    mapping = mapping or {k: v[3] for k, v in REGIONS.items()}
    expr = None
    for code, rate_col in mapping.items():
        expr = F.when(country == code, F.col(rate_col)) if expr is None else expr.when(country == code, F.col(rate_col))
    return expr


def convert_to_usd(orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Add exchange_rate, us_total_order_amt and usd_tax_amt (local amount / that day's rate)."""
    day_rates = broadcast_if_small(rates.withColumnRenamed("rate_date", "_rate_date"))
    joined = orders.join(day_rates, orders["order_dt"] == day_rates["_rate_date"], "left")
    rate = rate_for_country(F.col("source_country")).cast("decimal(10,7)")
    joined = joined.withColumn("exchange_rate", rate)

    def usd(c: str) -> Column:
        return decimal_ratio_half_up(c, 2, "exchange_rate", 7, 8).cast("decimal(23,8)")

    return joined.withColumn("us_total_order_amt", usd("final_order_amount")).withColumn(
        "usd_tax_amt", usd("tax_amount")
    ).drop("_rate_date", "usd2usd", "usd2inr", "usd2eu")


def curate_region(orders: DataFrame, rates: DataFrame, country: str) -> DataFrame:
    """Curated orders of one region: paid and delivered, newest send per day, in US dollars."""
    code, region, currency, _ = REGIONS[country]
    kept = orders.where(
        (F.col("source_country") == country)
        & (F.col("payment_status") == "Paid")
        & (F.col("shipping_status") == "Delivered")
    )
    newest = latest_file_per_day(kept)
    converted = convert_to_usd(newest, rates)
    return converted.select(
        "sales_order_key",
        "order_id",
        "order_dt",
        "customer_name",
        "mobile_key",
        F.lit(code).alias("country"),
        F.lit(region).alias("region"),
        "order_quantity",
        F.lit(currency).alias("local_currency"),
        F.col("unit_price").alias("local_unit_price"),
        "promotion_code",
        F.col("final_order_amount").alias("local_total_order_amt"),
        F.col("tax_amount").alias("local_tax_amt"),
        "exchange_rate",
        "us_total_order_amt",
        "usd_tax_amt",
        "payment_status",
        "shipping_status",
        "payment_method",
        "payment_provider",
        F.col("phone").alias("contact_no"),
        "shipping_address",
    )


def curated_table_path(warehouse: str, country: str) -> str:
    return f"{warehouse.rstrip('/')}/curated/{country.lower()}_sales_order"


def replace_curated(curated: DataFrame, warehouse: str, country: str) -> None:
    """Replace the order-day slices that ``curated`` carries in the region's curated table."""
    replace_slices(curated, curated_table_path(warehouse, country), ["order_dt"])


def write_curated(spark: SparkSession, curated: DataFrame, warehouse: str, country: str) -> DataFrame:
    """As :func:`replace_curated`; returns the region's whole curated table."""
    replace_curated(curated, warehouse, country)
    return spark.read.parquet(curated_table_path(warehouse, country)).select(*CURATED_COLUMNS)


def curate_all(spark: SparkSession, orders: DataFrame, rates: DataFrame, warehouse: str) -> DataFrame:
    """Write the curated table of every region present and return their union."""
    out = None
    for country in REGIONS:
        table = write_curated(spark, curate_region(orders, rates, country), warehouse, country)
        out = table if out is None else out.unionByName(table)
    return out


# --------------------------------------------------------------------------------------
# Entry points over a folder of tables (the staged rows as a table, rates as text).
# --------------------------------------------------------------------------------------


def staged_orders_from_table(spark: SparkSession, root: str) -> DataFrame:
    """Typed orders straight from the staged-rows table, lineage taken from its columns."""
    raw = read_table(spark, root, "sales_staged")
    return with_unique_keys(typed_orders(raw), "sales_order_key", 0)


def run_sales_bad_rows(spark: SparkSession, root: str) -> DataFrame:
    return bad_fields(read_table(spark, root, "sales_staged"))


def run_exchange_rate_load(spark: SparkSession, root: str) -> DataFrame:
    return load_exchange_rates(read_table(spark, root, "rates_daily"))


def run_latest_file_per_day(spark: SparkSession, root: str) -> DataFrame:
    orders = typed_orders(read_table(spark, root, "sales_staged"))
    return latest_file_per_day(orders).select(
        "source_country", "order_id", "order_dt", "payment_status", "shipping_status", *LINEAGE
    )


def run_convert_to_usd(spark: SparkSession, root: str) -> DataFrame:
    orders = typed_orders(read_table(spark, root, "sales_staged"))
    converted = convert_to_usd(orders, run_exchange_rate_load(spark, root))
    return converted.select(
        "stg_file_name", "stg_row_number", "source_country", "order_id", "exchange_rate",
        "us_total_order_amt", "usd_tax_amt",
    )


def run_sales_curate_region(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    warehouse = warehouse or work_dir(spark, "sales-warehouse")
    return curate_all(spark, staged_orders_from_table(spark, root), run_exchange_rate_load(spark, root), warehouse)


def run_surrogate_key_continuation(spark: SparkSession, root: str, table_path: str | None = None) -> DataFrame:
    """Load staged rows month by month (by file time) into one table, keys continuing each time."""
    table_path = table_path or work_dir(spark, "keyed-loads")
    staged = read_table(spark, root, "sales_staged").select(
        "stg_file_name", "stg_row_number", F.date_format("stg_last_modified", "yyyy-MM").alias("_month")
    )
    months = [r["_month"] for r in staged.select("_month").distinct().orderBy("_month").collect()]
    for load_no, month in enumerate(months, start=1):
        batch = staged.where(F.col("_month") == month).select(
            "stg_file_name", "stg_row_number", F.lit(load_no).alias("load_no")
        )
        existing = spark.read.parquet(table_path) if fs.exists(spark, f"{table_path}/_SUCCESS") else None
        keyed = with_unique_keys(batch, "sales_order_key", max_key(existing, "sales_order_key"))
        keyed.write.mode("append").parquet(table_path)
    return spark.read.parquet(table_path).select("stg_file_name", "stg_row_number", "load_no", "sales_order_key")


# --------------------------------------------------------------------------------------
# Reference SQL (DuckDB).
# --------------------------------------------------------------------------------------

_NORMALISED = {
    f: f"CASE WHEN source_country = 'IN' AND {f} IN ('', 'null') THEN NULL ELSE {f} END"
    for f in ORDER_FIELDS
}
_CASTS = {
    "quantity": f"TRY_CAST({_NORMALISED['quantity']} AS BIGINT)",
    "unit_price": f"TRY_CAST({_NORMALISED['unit_price']} AS DECIMAL(38,0))",
    "total_price": f"TRY_CAST({_NORMALISED['total_price']} AS DECIMAL(38,0))",
    "order_amount": f"TRY_CAST({_NORMALISED['order_amount']} AS DECIMAL(10,2))",
    "tax": f"TRY_CAST({_NORMALISED['tax']} AS DECIMAL(10,2))",
    "order_date": f"try_strptime({_NORMALISED['order_date']}, '%Y-%m-%d')::DATE",
}
_FAILS = {f: f"({_NORMALISED[f]} IS NOT NULL AND {_CASTS[f]} IS NULL)" for f in FIELD_TYPES}

SALES_BAD_ROWS_SQL = " UNION ALL ".join(
    f"SELECT source_country, stg_file_name, stg_row_number, '{f}' AS failed_field, {f} AS raw_value "
    f"FROM sales_staged WHERE {_FAILS[f]}"
    for f in FIELD_TYPES
)

TYPED_ORDERS_SQL = f"""
SELECT source_country, {_NORMALISED['order_id']} AS order_id, {_NORMALISED['customer_name']} AS customer_name,
       {_NORMALISED['mobile_key']} AS mobile_key, {_CASTS['quantity']} AS order_quantity,
       {_CASTS['unit_price']} AS unit_price, {_CASTS['total_price']} AS order_value,
       {_NORMALISED['promotion_code']} AS promotion_code, {_CASTS['order_amount']} AS final_order_amount,
       {_CASTS['tax']} AS tax_amount, {_CASTS['order_date']} AS order_dt,
       {_NORMALISED['payment_status']} AS payment_status, {_NORMALISED['shipping_status']} AS shipping_status,
       {_NORMALISED['payment_method']} AS payment_method, {_NORMALISED['payment_provider']} AS payment_provider,
       {_NORMALISED['phone']} AS phone, {_NORMALISED['shipping_address']} AS shipping_address,
       stg_file_name, stg_row_number, stg_last_modified
FROM sales_staged WHERE NOT ({' OR '.join(_FAILS.values())})
"""

EXCHANGE_RATE_LOAD_SQL = """
SELECT DISTINCT strptime(rate_date, '%d/%m/%Y')::DATE AS rate_date,
       TRY_CAST(nullif(usd2usd, '') AS DECIMAL(10,7)) AS usd2usd,
       TRY_CAST(nullif(usd2inr, '') AS DECIMAL(10,7)) AS usd2inr,
       TRY_CAST(nullif(usd2eu, '') AS DECIMAL(10,7)) AS usd2eu
FROM rates_daily
"""

LATEST_FILE_PER_DAY_SQL = f"""
WITH t AS ({TYPED_ORDERS_SQL}),
m AS (SELECT *, max(stg_last_modified) OVER (PARTITION BY source_country, order_dt) AS newest FROM t)
SELECT source_country, order_id, order_dt, payment_status, shipping_status,
       stg_file_name, stg_row_number, stg_last_modified
FROM m WHERE stg_last_modified = newest
"""

def _usd_sql(amount: str, rate: str) -> str:
    """Exact half-away-from-zero rounding of amount / rate to 8 places on scaled integers."""
    a = f"({amount} * 100)::HUGEINT"
    r = f"({rate} * 10000000)::HUGEINT"
    q = f"(sign({a}) * sign({r}) * ((2 * abs({a}) * 10000000000000 + abs({r})) // (2 * abs({r}))))"
    return f"CASE WHEN {r} = 0 THEN NULL ELSE ({q}::DECIMAL(28,0) * 0.00000001::DECIMAL(9,8))::DECIMAL(23,8) END"


CONVERT_TO_USD_SQL = f"""
WITH t AS ({TYPED_ORDERS_SQL}), r AS ({EXCHANGE_RATE_LOAD_SQL}),
j AS (SELECT t.*, CASE t.source_country WHEN 'IN' THEN r.usd2inr WHEN 'US' THEN r.usd2usd
                                        WHEN 'FR' THEN r.usd2eu END AS rate
      FROM t LEFT JOIN r ON t.order_dt = r.rate_date)
SELECT stg_file_name, stg_row_number, source_country, order_id, rate AS exchange_rate,
       {_usd_sql('final_order_amount', 'rate')} AS us_total_order_amt,
       {_usd_sql('tax_amount', 'rate')} AS usd_tax_amt
FROM j
"""

CURATED_ORDERS_SQL = f"""
WITH t AS ({TYPED_ORDERS_SQL}), r AS ({EXCHANGE_RATE_LOAD_SQL}),
k AS (SELECT * FROM t WHERE payment_status = 'Paid' AND shipping_status = 'Delivered'),
n AS (SELECT *, max(stg_last_modified) OVER (PARTITION BY source_country, order_dt) AS newest FROM k),
j AS (SELECT n.*, CASE n.source_country WHEN 'IN' THEN r.usd2inr WHEN 'US' THEN r.usd2usd
                                        WHEN 'FR' THEN r.usd2eu END AS rate
      FROM n LEFT JOIN r ON n.order_dt = r.rate_date WHERE n.stg_last_modified = n.newest)
SELECT order_id, order_dt, customer_name, mobile_key, source_country AS country,
       CASE source_country WHEN 'IN' THEN 'APAC' WHEN 'US' THEN 'NA' WHEN 'FR' THEN 'EU' END AS region,
       order_quantity,
       CASE source_country WHEN 'IN' THEN 'INR' WHEN 'US' THEN 'USD' WHEN 'FR' THEN 'EUR' END AS local_currency,
       unit_price AS local_unit_price, promotion_code, final_order_amount AS local_total_order_amt,
       tax_amount AS local_tax_amt, rate AS exchange_rate,
       {_usd_sql('final_order_amount', 'rate')} AS us_total_order_amt,
       {_usd_sql('tax_amount', 'rate')} AS usd_tax_amt,
       payment_status, shipping_status, payment_method, payment_provider, phone AS contact_no, shipping_address
FROM j
"""
