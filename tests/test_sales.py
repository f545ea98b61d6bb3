import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, duck_for, rows_of_duck, rows_of_spark
from tidewater.plans import sales as S
from tidewater.plans import warehouse as W

TABLES = ["sales_staged", "rates_daily"]


@pytest.fixture(scope="module")
def con(sf001):
    return duck_for(sf001, TABLES)


@pytest.mark.parametrize(
    "runner,sql",
    [
        (S.run_sales_bad_rows, S.SALES_BAD_ROWS_SQL),
        (S.run_exchange_rate_load, S.EXCHANGE_RATE_LOAD_SQL),
        (S.run_latest_file_per_day, S.LATEST_FILE_PER_DAY_SQL),
        (S.run_convert_to_usd, S.CONVERT_TO_USD_SQL),
        (W.run_sales_total_usd, W.SALES_TOTAL_USD_SQL),
        (W.run_sales_by_country, W.SALES_BY_COUNTRY_SQL),
        (W.run_sales_monthly_pct_change, W.SALES_MONTHLY_PCT_CHANGE_SQL),
        (W.run_sales_top_products_per_country, W.SALES_TOP_PRODUCTS_PER_COUNTRY_SQL),
        (W.run_sales_new_product_customers, W.SALES_NEW_PRODUCT_CUSTOMERS_SQL),
        (W.run_sales_payment_mix, W.SALES_PAYMENT_MIX_SQL),
    ],
)
def test_matches_reference_sql(spark, sf001, con, runner, sql):
    assert_same_rows(runner(spark, sf001), con, sql)


@pytest.mark.parametrize(
    "runner,sql", [(W.run_sales_by_day, W.SALES_BY_DAY_SQL), (W.run_quantity_by_day, W.QUANTITY_BY_DAY_SQL)]
)
def test_ordered_dashboards(spark, sf001, con, runner, sql):
    df = runner(spark, sf001)
    assert rows_of_spark(df) == rows_of_duck(con, sql, df.columns)


def test_curated_matches_reference(spark, sf001, con):
    cols = [c for c in S.CURATED_COLUMNS if c != "sales_order_key"]
    assert_same_rows(W.run_curated_orders(spark, sf001), con, S.CURATED_ORDERS_SQL, cols)


def test_star_rows_equal_curated_rows(spark, sf001, con):
    star = W.run_sales_star_schema_load(spark, sf001)
    sql = f"""WITH c AS ({S.CURATED_ORDERS_SQL})
      SELECT order_id AS order_code, order_dt, country, region, customer_name, contact_no, shipping_address,
             mobile_key, coalesce(promotion_code, 'NA') AS promotion_code, payment_method, payment_provider,
             order_quantity, local_total_order_amt, local_tax_amt, exchange_rate, us_total_order_amt, usd_tax_amt
      FROM c"""
    assert_same_rows(star, con, sql)


def test_star_rerun_changes_nothing(spark, sf001, tmp_path):
    wh = str(tmp_path / "wh")
    curated = W.curated_from_tables(spark, sf001, wh)
    first = W.load_star(spark, curated, wh)
    snap = {k: sorted(map(tuple, v.collect())) for k, v in first.items()}
    second = W.load_star(spark, curated, wh)
    again = {k: sorted(map(tuple, v.collect())) for k, v in second.items()}
    assert snap == again
    fact = second["fact"]
    assert fact.select("order_id_pk").distinct().count() == fact.count()


def test_dimension_members_unique_and_keys_positive(spark, sf001):
    star = W.star_from_tables(spark, sf001)
    for name, keys in W.DIM_KEYS.items():
        dim = star[name]
        assert dim.count() == dim.select(*keys).distinct().count()
        pk = W.DIM_PK[name]
        assert dim.where(F.col(pk) <= 0).count() == 0
        assert dim.select(pk).distinct().count() == dim.count()
    dates = star["date"].orderBy("order_dt").collect()
    assert [r["day_counter"] for r in dates] == list(range(1, len(dates) + 1))


def test_exchange_rates_reject_conflicting_days(spark):
    raw = spark.createDataFrame(
        [("01/01/2024", "1.0", "80.1", "0.9"), ("01/01/2024", "1.0", "80.2", "0.9")],
        "rate_date string, usd2usd string, usd2inr string, usd2eu string",
    )
    with pytest.raises(Exception, match="conflicting exchange rates"):
        S.load_exchange_rates(raw).collect()


def test_partial_region_load_keeps_other_regions(spark, sf001, tmp_path):
    wh = str(tmp_path / "wh")
    curated = W.curated_from_tables(spark, sf001, wh)
    W.load_star(spark, curated.where(F.col("country") != "FR"), wh)
    second = W.load_star(spark, curated.where(F.col("country") == "FR"), wh)
    assert second["fact"].count() == curated.distinct().count()
    snap = sorted(map(tuple, second["fact"].collect()))
    third = W.load_star(spark, curated, wh)
    assert sorted(map(tuple, third["fact"].collect())) == snap
