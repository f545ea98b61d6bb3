"""Sales star schema: six insert-only dimensions, the sales fact, and dashboard queries.

Loading order is dimensions first, then the fact, so every foreign key
resolves.  Dimensions only ever gain members (anti-join on the whole natural
key, NULLs equal), and the fact replaces the (region, day) slices a load
carries, reusing the keys of rows that are already there, so rerunning a
load changes no table.

Scale notes: the fact is the large table and is partitioned by region and
day, so a load rewrites only its own slices.  The date, region, payment and
promotion dimensions are bounded by the calendar and by small code lists and
are broadcast after a row-count check; customer and product grow with the
data and are joined by shuffle (null-safe equi-joins still plan as hash or
sort-merge joins, never as nested loops).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.dates import monday_based_weekday, year_month
from tidewater.functions.numbers import ratio_half_up
from tidewater.functions.text import split_part_or_null
from tidewater.operators.dimensions import insert_new_members, read_if_exists
from tidewater.operators.joins import broadcast_if_small
from tidewater.operators.keys import max_key, with_unique_keys
from tidewater.operators.ranking import top_k_per_group
from tidewater.plans import sales
from tidewater.plans.analytics import new_product_buyers, period_change_pct
from tidewater.plans.reference_sql import ratio_half_up_sql
from tidewater.session import side_by_side, work_dir
from tidewater.sinks.partitioned import replace_slices

ACTIVE_FLAG = "Y"

# Natural keys of the dimensions, as carried by curated orders.
DIM_KEYS = {
    "region": ["country", "region"],
    "product": ["mobile_key"],
    "promo_code": ["promotion_code", "country", "region"],
    "customer": ["customer_name", "contact_no", "shipping_address", "country", "region"],
    "payment": ["payment_method", "payment_provider", "country", "region"],
    "date": ["order_dt"],
}

DIM_PK = {
    "region": "region_id_pk",
    "product": "product_id_pk",
    "promo_code": "promo_code_id_pk",
    "customer": "customer_id_pk",
    "payment": "payment_id_pk",
    "date": "date_id_pk",
}

FACT_FK = {
    "date": "date_id_fk",
    "region": "region_id_fk",
    "customer": "customer_id_fk",
    "payment": "payment_id_fk",
    "product": "product_id_fk",
    "promo_code": "promo_code_id_fk",
}

MEASURES = [
    "order_quantity", "local_total_order_amt", "local_tax_amt", "exchange_rate", "us_total_order_amt", "usd_tax_amt",
]

FACT_COLUMNS = ["order_id_pk", "order_code", *FACT_FK.values(), *MEASURES]

# The curated order key each fact row came from, stored beside the fact columns.
SOURCE_KEY = "source_order_key"
STORED_FACT_COLUMNS = [*FACT_COLUMNS, SOURCE_KEY]

DATE_COLUMNS = [
    "date_id_pk", "order_dt", "order_year", "day_counter", "order_month", "order_quarter", "order_day",
    "order_dayofweek", "order_dayname", "order_dayofmonth", "order_weekday",
]


def dim_path(warehouse: str, name: str) -> str:
    return f"{warehouse.rstrip('/')}/consumption/{name}_dim"


def fact_path(warehouse: str) -> str:
    return f"{warehouse.rstrip('/')}/consumption/sales_fact"


def _with_promo_default(orders: DataFrame) -> DataFrame:
    return orders.withColumn("promotion_code", F.coalesce(F.col("promotion_code"), F.lit("NA")))


def load_region_dim(spark: SparkSession, orders: DataFrame, warehouse: str) -> DataFrame:
    return insert_new_members(
        spark, dim_path(warehouse, "region"), orders, DIM_KEYS["region"], "region_id_pk", {"isActive": F.lit(ACTIVE_FLAG)}
    )


def load_product_dim(spark: SparkSession, orders: DataFrame, warehouse: str) -> DataFrame:
    parts = {name: split_part_or_null("mobile_key", "/", i) for i, name in enumerate(["brand", "model", "color", "memory"])}
    return insert_new_members(
        spark, dim_path(warehouse, "product"), orders, DIM_KEYS["product"], "product_id_pk",
        {**parts, "isActive": F.lit(ACTIVE_FLAG)},
    )


def load_promo_code_dim(spark: SparkSession, orders: DataFrame, warehouse: str) -> DataFrame:
    return insert_new_members(
        spark, dim_path(warehouse, "promo_code"), _with_promo_default(orders), DIM_KEYS["promo_code"],
        "promo_code_id_pk", {"isActive": F.lit(ACTIVE_FLAG)},
    )


def load_customer_dim(spark: SparkSession, orders: DataFrame, warehouse: str) -> DataFrame:
    return insert_new_members(
        spark, dim_path(warehouse, "customer"), orders, DIM_KEYS["customer"], "customer_id_pk", {"isActive": F.lit(ACTIVE_FLAG)}
    )


def load_payment_dim(spark: SparkSession, orders: DataFrame, warehouse: str) -> DataFrame:
    return insert_new_members(
        spark, dim_path(warehouse, "payment"), orders, DIM_KEYS["payment"], "payment_id_pk", {"isActive": F.lit(ACTIVE_FLAG)}
    )


def load_date_dim(spark: SparkSession, orders: DataFrame, warehouse: str) -> DataFrame:
    """Every day from the first to the last order day, with calendar parts and a running day counter.

    The counter counts days since the earliest day of the first load, plus
    one, so it keeps increasing across New Year and across loads.  The day
    range comes from one aggregate; the calendar rows are generated on the
    executors with ``sequence``.
    """
    path = dim_path(warehouse, "date")
    existing = read_if_exists(spark, path)
    bounds = orders.agg(F.min("order_dt").alias("lo"), F.max("order_dt").alias("hi")).first()
    if bounds["lo"] is None:
        return existing if existing is not None else spark.createDataFrame([], _date_schema())
    low, high = bounds["lo"], bounds["hi"]
    anchor = low
    if existing is not None:
        prior = existing.agg(F.min("order_dt").alias("lo"), F.max("order_dt").alias("hi")).first()
        if prior["lo"] is not None:
            anchor = prior["lo"]
            # Reach up to the stored days, so that no gap stays between two loads.
            low, high = min(low, prior["hi"]), max(high, prior["lo"])
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(low), F.lit(high), F.expr("INTERVAL 1 DAY"))).alias("order_dt")
    )
    d = F.col("order_dt")
    derived = {
        "order_year": F.year(d),
        "day_counter": (F.datediff(d, F.lit(anchor)) + 1).cast("int"),
        "order_month": F.month(d),
        "order_quarter": F.quarter(d),
        "order_day": F.dayofmonth(d),
        "order_dayofweek": monday_based_weekday(d),
        "order_dayname": F.date_format(d, "EEEE"),
        "order_dayofmonth": F.dayofmonth(d),
        "order_weekday": F.when(monday_based_weekday(d) >= 5, "Weekend").otherwise("Weekday"),
    }
    return insert_new_members(spark, path, days, ["order_dt"], "date_id_pk", derived, DATE_COLUMNS)


def _date_schema() -> str:
    return (
        "date_id_pk long, order_dt date, order_year int, day_counter int, order_month int, order_quarter int, "
        "order_day int, order_dayofweek int, order_dayname string, order_dayofmonth int, order_weekday string"
    )


def _resolve_keys(orders: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Attach the six foreign keys by null-safe equality on each dimension's whole natural key."""
    out = _with_promo_default(orders)
    for name in ["date", "region", "payment", "promo_code", "product", "customer"]:
        keys = DIM_KEYS[name]
        dim = dims[name].select(*[F.col(k).alias(f"_d_{k}") for k in keys], F.col(DIM_PK[name]).alias(FACT_FK[name]))
        if name in ("date", "region", "payment", "promo_code"):
            dim = broadcast_if_small(dim)
        cond = None
        for k in keys:
            term = out[k].eqNullSafe(dim[f"_d_{k}"])
            cond = term if cond is None else cond & term
        out = out.join(dim, cond, "left").drop(*[f"_d_{k}" for k in keys])
    return out


def load_fact(spark: SparkSession, orders: DataFrame, dims: dict[str, DataFrame], warehouse: str) -> DataFrame:
    """Write the fact rows of this load, replacing the (region, day) slices it carries.

    The table is partitioned by day.  A load rewrites the days it touches:
    their new content is this load's rows plus the rows of regions the load
    does not carry for that day.  Each fact row also stores the curated
    order key it came from (unique within its region); rows of the replaced
    slices keep their fact key when the same order arrives again, so
    rerunning a load leaves the table unchanged.  Pairing is an equi-join on
    (region, order key) - no grouping of identical rows, so copies of one
    order cannot pile up in a single task.
    """
    path = fact_path(warehouse)
    rows = _resolve_keys(orders, dims).select(
        F.col("order_id").alias("order_code"), *FACT_FK.values(), *MEASURES, F.col("sales_order_key").alias(SOURCE_KEY)
    )
    existing = read_if_exists(spark, path)
    start = max_key(existing, "order_id_pk")
    carried = None
    if existing is not None:
        slices = rows.select("region_id_fk", "date_id_fk").distinct()
        # Orders without a day form a slice of their own, which equality would never match.
        days = slices.select("date_id_fk").distinct()
        touched_days = existing.join(days, existing["date_id_fk"].eqNullSafe(days["date_id_fk"]), "left_semi")
        replaced = touched_days["region_id_fk"].eqNullSafe(slices["region_id_fk"]) & touched_days["date_id_fk"].eqNullSafe(slices["date_id_fk"])
        carried = touched_days.join(slices, replaced, "left_anti").select(*STORED_FACT_COLUMNS)
        old = touched_days.join(slices, replaced, "left_semi").select(
            "region_id_fk", SOURCE_KEY, F.col("order_id_pk").alias("_old_pk")
        )
        rows = rows.join(old, ["region_id_fk", SOURCE_KEY], "left")
    else:
        rows = rows.withColumn("_old_pk", F.lit(None).cast("long"))
    keyed = with_unique_keys(rows, "_new_pk", start).withColumn(
        "order_id_pk", F.coalesce(F.col("_old_pk"), F.col("_new_pk"))
    )
    staged = keyed.select(*STORED_FACT_COLUMNS)
    if carried is not None:
        # The write replaces days of the table this plan reads, so materialise it first.
        staged = staged.unionByName(carried).checkpoint(eager=True)
    replace_slices(staged, path, ["date_id_fk"])
    return spark.read.parquet(path).select(*FACT_COLUMNS)


def load_star(spark: SparkSession, curated: DataFrame, warehouse: str) -> dict[str, DataFrame]:
    """Load dimensions, then the fact, from curated orders of all regions (exact duplicates removed)."""
    orders = curated.select(*sales.CURATED_COLUMNS).distinct().checkpoint(eager=True)
    loaders = {
        "date": load_date_dim,
        "region": load_region_dim,
        "product": load_product_dim,
        "promo_code": load_promo_code_dim,
        "customer": load_customer_dim,
        "payment": load_payment_dim,
    }
    dims = dict(zip(loaders, side_by_side(lambda load: load(spark, orders, warehouse), loaders.values()), strict=True))
    fact = load_fact(spark, orders, dims, warehouse)
    return {**dims, "fact": fact}


def star_tables(spark: SparkSession, warehouse: str) -> dict[str, DataFrame]:
    tables = {name: spark.read.parquet(dim_path(warehouse, name)) for name in DIM_KEYS}
    tables["fact"] = spark.read.parquet(fact_path(warehouse)).select(*FACT_COLUMNS)
    return tables


def star_rows(star: dict[str, DataFrame]) -> DataFrame:
    """Fact rows with the natural attributes their keys point to, for checking without keys."""
    f = star["fact"]
    out = f
    picks = {
        "date": ["order_dt"],
        "region": ["country", "region"],
        "customer": ["customer_name", "contact_no", "shipping_address"],
        "product": ["mobile_key"],
        "promo_code": ["promotion_code"],
        "payment": ["payment_method", "payment_provider"],
    }
    for name, cols in picks.items():
        dim = star[name].select(F.col(DIM_PK[name]).alias(f"_k_{name}"), *[F.col(c).alias(c) for c in cols])
        out = out.join(dim, out[FACT_FK[name]] == dim[f"_k_{name}"], "left").drop(f"_k_{name}")
    return out.select(
        "order_code", "order_dt", "country", "region", "customer_name", "contact_no", "shipping_address",
        "mobile_key", "promotion_code", "payment_method", "payment_provider", *MEASURES,
    )


# --------------------------------------------------------------------------------------
# Dashboard queries over the star.
# --------------------------------------------------------------------------------------


def _fact_in_range(star: dict[str, DataFrame], from_date=None, to_date=None) -> DataFrame:
    dates = broadcast_if_small(star["date"].select("date_id_pk", "order_dt", "order_day"))
    f = star["fact"].join(dates, star["fact"]["date_id_fk"] == dates["date_id_pk"], "inner")
    if from_date is not None:
        f = f.where(F.col("order_dt") >= F.lit(from_date))
    if to_date is not None:
        f = f.where(F.col("order_dt") <= F.lit(to_date))
    return f


def _whole(c: Column) -> Column:
    return F.round(c, 0).cast("decimal(38,0)")


def sales_total_usd(star: dict[str, DataFrame], from_date=None, to_date=None) -> DataFrame:
    return _fact_in_range(star, from_date, to_date).agg(_whole(F.sum("us_total_order_amt")).alias("total_usd"))


def sales_by_country(star: dict[str, DataFrame], from_date=None, to_date=None) -> DataFrame:
    ranged = from_date is not None or to_date is not None
    f = _fact_in_range(star, from_date, to_date) if ranged else star["fact"]
    regions = broadcast_if_small(star["region"].select("region_id_pk", "country"))
    j = f.join(regions, f["region_id_fk"] == regions["region_id_pk"], "inner")
    return j.groupBy("country").agg(_whole(F.sum("us_total_order_amt")).alias("sales_amt"))


def sales_by_day(star: dict[str, DataFrame], from_date=None, to_date=None) -> DataFrame:
    f = _fact_in_range(star, from_date, to_date)
    return (
        f.groupBy(F.col("order_day").cast("int").alias("order_day"))
        .agg(_whole(F.sum("us_total_order_amt")).alias("sales_per_day_in_usd"))
        .orderBy("order_day")
    )


def quantity_by_day(star: dict[str, DataFrame], from_date=None, to_date=None) -> DataFrame:
    f = _fact_in_range(star, from_date, to_date)
    return (
        f.groupBy(F.col("order_day").cast("int").alias("order_day"))
        .agg(F.sum("order_quantity").cast("long").alias("daily_sale_quantity"))
        .orderBy("order_day")
    )


def sales_monthly_pct_change(star: dict[str, DataFrame]) -> DataFrame:
    f = _fact_in_range(star)
    totals = f.groupBy(year_month("order_dt").alias("ym")).agg(F.sum("us_total_order_amt").alias("_total"))
    return period_change_pct(totals, "ym", "_total", "revenue_diff_pct")


def sales_top_products_per_country(star: dict[str, DataFrame], k: int = 5) -> DataFrame:
    f = star["fact"]
    regions = broadcast_if_small(star["region"].select("region_id_pk", "country"))
    products = star["product"].select("product_id_pk", "mobile_key", "brand", "model")
    units = (
        f.groupBy("region_id_fk", "product_id_fk")
        .agg(F.sum("order_quantity").alias("_units"))
        .join(regions, F.col("region_id_fk") == F.col("region_id_pk"))
        .join(products, F.col("product_id_fk") == F.col("product_id_pk"))
        .groupBy("country", "mobile_key", "brand", "model")
        .agg(F.sum("_units").cast("long").alias("units"))
    )
    ranked = top_k_per_group(units, ["country"], [F.col("units").desc()], k, "rank", "units_rank")
    return ranked.select("country", "mobile_key", "brand", "model", "units", F.col("units_rank").cast("int"))


def sales_payment_mix(star: dict[str, DataFrame]) -> DataFrame:
    """Per country and payment method: orders, US-dollar total and share of the country's total.

    Aggregates the fact by (region, payment) keys first; the share uses a
    window over the small per-country aggregate.
    """
    f = star["fact"]
    regions = broadcast_if_small(star["region"].select("region_id_pk", "country"))
    payments = broadcast_if_small(star["payment"].select("payment_id_pk", "payment_method"))
    per_key = f.groupBy("region_id_fk", "payment_id_fk").agg(
        F.count(F.lit(1)).alias("_orders"), F.sum("us_total_order_amt").alias("_usd")
    )
    named = per_key.join(regions, F.col("region_id_fk") == F.col("region_id_pk")).join(
        payments, F.col("payment_id_fk") == F.col("payment_id_pk")
    )
    mix = named.groupBy("country", "payment_method").agg(
        F.sum("_orders").cast("long").alias("orders"), F.sum("_usd").alias("_usd")
    )
    mix = mix.withColumn("_country_usd", F.sum("_usd").over(Window.partitionBy("country")))
    mix = mix.withColumn("_pct_num", F.col("_usd") * F.lit(100))
    return mix.select(
        "country",
        "payment_method",
        "orders",
        F.round(F.col("_usd"), 2).cast("decimal(38,2)").alias("usd_total"),
        ratio_half_up("_pct_num", 8, "_country_usd", 8, 2).alias("usd_share_pct"),
    )


def sales_new_product_customers(curated: DataFrame) -> DataFrame:
    customer = DIM_KEYS["customer"]
    out = new_product_buyers(curated, customer, "mobile_key", "order_dt")
    return out.select(F.col("users").alias("customers"))


def sales_distinct_customers_approx(curated: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct customers per (country, month) with a mergeable HLL sketch."""
    who = ["customer_name", "contact_no", "shipping_address"]
    complete = F.col(who[0]).isNotNull() & F.col(who[1]).isNotNull() & F.col(who[2]).isNotNull()
    ident = F.when(complete, F.to_json(F.array(*[F.col(c) for c in who])))
    grouped = curated.groupBy("country", year_month("order_dt").alias("ym"))
    return grouped.agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(ident, lg_config_k)), F.lit(0)).cast("long").alias(
            "customers"
        )
    )


# --------------------------------------------------------------------------------------
# Entry points over a folder of tables.  The star is built once per session and input.
# --------------------------------------------------------------------------------------

_BUILT: dict[tuple[str, str], str] = {}


def curated_from_tables(spark: SparkSession, root: str, warehouse: str) -> DataFrame:
    orders = sales.staged_orders_from_table(spark, root)
    rates = sales.run_exchange_rate_load(spark, root)
    return sales.curate_all(spark, orders, rates, warehouse)


def star_from_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Build (once per session and input folder) and return the star schema tables."""
    key = (spark.sparkContext.applicationId, root)
    if key not in _BUILT:
        warehouse = work_dir(spark, "sales-star")
        load_star(spark, curated_from_tables(spark, root, warehouse), warehouse)
        _BUILT[key] = warehouse
    return star_tables(spark, _BUILT[key])


def curated_tables(spark: SparkSession, root: str) -> DataFrame:
    star_from_tables(spark, root)
    warehouse = _BUILT[(spark.sparkContext.applicationId, root)]
    out = None
    for country in sales.REGIONS:
        t = spark.read.parquet(sales.curated_table_path(warehouse, country)).select(*sales.CURATED_COLUMNS)
        out = t if out is None else out.unionByName(t)
    return out


def run_sales_star_schema_load(spark: SparkSession, root: str) -> DataFrame:
    warehouse = work_dir(spark, "sales-star-load")
    star = load_star(spark, curated_from_tables(spark, root, warehouse), warehouse)
    return star_rows(star)


def _dim_runner(name: str, columns: list[str]):
    def run(spark: SparkSession, root: str) -> DataFrame:
        return star_from_tables(spark, root)[name].select(*columns)

    run.__name__ = f"run_dim_{name}"
    run.__doc__ = f"The {name} dimension after loading the star from the input tables."
    return run


run_dim_region = _dim_runner("region", ["region_id_pk", "country", "region", "isActive"])
run_dim_product = _dim_runner(
    "product", ["product_id_pk", "mobile_key", "brand", "model", "color", "memory", "isActive"]
)
run_dim_promo_code = _dim_runner("promo_code", ["promo_code_id_pk", "promotion_code", "country", "region", "isActive"])
run_dim_customer = _dim_runner(
    "customer",
    ["customer_id_pk", "customer_name", "contact_no", "shipping_address", "country", "region", "isActive"],
)
run_dim_payment = _dim_runner(
    "payment", ["payment_id_pk", "payment_method", "payment_provider", "country", "region", "isActive"]
)
run_dim_date = _dim_runner("date", DATE_COLUMNS)


def run_fact_sales(spark: SparkSession, root: str) -> DataFrame:
    return star_from_tables(spark, root)["fact"]


def run_sales_total_usd(spark: SparkSession, root: str) -> DataFrame:
    return sales_total_usd(star_from_tables(spark, root))


def run_sales_by_country(spark: SparkSession, root: str) -> DataFrame:
    return sales_by_country(star_from_tables(spark, root))


def run_sales_by_day(spark: SparkSession, root: str) -> DataFrame:
    return sales_by_day(star_from_tables(spark, root))


def run_quantity_by_day(spark: SparkSession, root: str) -> DataFrame:
    return quantity_by_day(star_from_tables(spark, root))


def run_sales_monthly_pct_change(spark: SparkSession, root: str) -> DataFrame:
    return sales_monthly_pct_change(star_from_tables(spark, root))


def run_sales_top_products_per_country(spark: SparkSession, root: str) -> DataFrame:
    return sales_top_products_per_country(star_from_tables(spark, root))


def run_sales_payment_mix(spark: SparkSession, root: str) -> DataFrame:
    return sales_payment_mix(star_from_tables(spark, root))


def run_sales_new_product_customers(spark: SparkSession, root: str) -> DataFrame:
    return sales_new_product_customers(curated_tables(spark, root))


def run_sales_distinct_customers_approx(spark: SparkSession, root: str) -> DataFrame:
    return sales_distinct_customers_approx(curated_tables(spark, root))


def run_curated_orders(spark: SparkSession, root: str) -> DataFrame:
    return curated_tables(spark, root)


# --------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the dashboards, from staged rows and rates.
# --------------------------------------------------------------------------------------

_CUR = f"WITH cur AS (SELECT * FROM ({sales.CURATED_ORDERS_SQL}) WHERE order_dt IS NOT NULL)"
_CUR_ALL_DAYS = f"WITH cur AS ({sales.CURATED_ORDERS_SQL})"

SALES_TOTAL_USD_SQL = f"{_CUR} SELECT round(sum(us_total_order_amt), 0)::DECIMAL(38,0) AS total_usd FROM cur"

SALES_BY_COUNTRY_SQL = f"""{_CUR_ALL_DAYS}
SELECT country, round(sum(us_total_order_amt), 0)::DECIMAL(38,0) AS sales_amt FROM cur GROUP BY country
"""

SALES_BY_DAY_SQL = f"""{_CUR}
SELECT day(order_dt)::INTEGER AS order_day, round(sum(us_total_order_amt), 0)::DECIMAL(38,0) AS sales_per_day_in_usd
FROM cur GROUP BY 1 ORDER BY 1
"""

QUANTITY_BY_DAY_SQL = f"""{_CUR}
SELECT day(order_dt)::INTEGER AS order_day, sum(order_quantity)::BIGINT AS daily_sale_quantity
FROM cur GROUP BY 1 ORDER BY 1
"""

SALES_MONTHLY_PCT_CHANGE_SQL = f"""{_CUR},
m AS (SELECT strftime(order_dt, '%Y-%m') AS ym, sum(us_total_order_amt) AS total FROM cur GROUP BY 1),
l AS (SELECT ym, total, lag(total) OVER (ORDER BY ym) AS prev FROM m)
SELECT ym, {ratio_half_up_sql("(total - prev) * 100", "prev", 8, 8, 2)} AS revenue_diff_pct FROM l
"""

SALES_TOP_PRODUCTS_PER_COUNTRY_SQL = f"""{_CUR},
u AS (SELECT country, mobile_key, sum(order_quantity)::BIGINT AS units FROM cur GROUP BY ALL),
r AS (SELECT *, rank() OVER (PARTITION BY country ORDER BY units DESC) AS units_rank FROM u)
SELECT country, mobile_key, split_part(mobile_key, '/', 1) AS brand,
       nullif(split_part(mobile_key, '/', 2), '') AS model, units, units_rank::INTEGER AS units_rank
FROM r WHERE units_rank <= 5
"""

SALES_NEW_PRODUCT_CUSTOMERS_SQL = f"""{_CUR},
f AS (SELECT customer_name, contact_no, shipping_address, country, region, mobile_key, min(order_dt) AS fd
      FROM cur GROUP BY ALL),
g AS (SELECT min(fd) AS a, max(fd) AS b FROM f GROUP BY customer_name, contact_no, shipping_address, country, region)
SELECT count(*) FILTER (WHERE b > a)::BIGINT AS customers FROM g
"""

SALES_PAYMENT_MIX_SQL = f"""{_CUR_ALL_DAYS},
m AS (SELECT country, payment_method, count(*)::BIGINT AS orders, sum(us_total_order_amt) AS usd
      FROM cur GROUP BY ALL),
t AS (SELECT *, sum(usd) OVER (PARTITION BY country) AS country_usd FROM m)
SELECT country, payment_method, orders, round(usd, 2)::DECIMAL(38,2) AS usd_total,
       {ratio_half_up_sql("usd * 100", "country_usd", 8, 8, 2)} AS usd_share_pct
FROM t
"""
