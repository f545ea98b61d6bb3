import pytest

from helpers import assert_same_rows, duck_for
from tidewater.plans import housing as H

TABLES = ["housing_tracker"]


@pytest.fixture(scope="module")
def con(sf001):
    return duck_for(sf001, TABLES)


def test_clean_matches_reference(spark, sf001, con):
    assert_same_rows(H.clean_from_table(spark, sf001), con, H.HOUSING_CLEAN_SQL)


@pytest.mark.parametrize(
    "runner,sql",
    [
        (H.run_housing_monthly_sales_change, H.HOUSING_MONTHLY_SALES_CHANGE_SQL),
        (H.run_housing_top_cities_per_state, H.HOUSING_TOP_CITIES_PER_STATE_SQL),
    ],
)
def test_matches_reference_sql(spark, sf001, con, runner, sql):
    assert_same_rows(runner(spark, sf001), con, sql)


def test_tsv_round_trip(spark, sf001, tmp_path):
    tracker = spark.read.parquet(f"{sf001}/housing_tracker.parquet")
    tsv = str(tmp_path / "tsv")
    tracker.write.option("sep", "\t").option("header", True).option("compression", "gzip").csv(tsv)
    out = H.housing_market_etl(spark, tsv, str(tmp_path / "clean"))
    want = H.clean_housing(tracker)
    assert out.exceptAll(want).count() == 0 and want.exceptAll(out).count() == 0


def test_null_only_in_last_updated_drops_row(spark):
    import datetime as dt

    # made-up tracker rows: one missing only last_updated, one missing only an unselected column
    row = dict(
        period_end=dt.date(2020, 1, 31), period_duration=30, city="C", state="S", property_type="All Residential",
        median_sale_price=1.0, median_ppsf=1.0, homes_sold=1, inventory=1, months_of_supply=1.0, median_dom=1,
        sold_above_list=0.5,
    )
    rows = [
        {**row, "last_updated": None, "median_list_price": 1.0},
        {**row, "last_updated": dt.datetime(2020, 2, 1), "median_list_price": None},
    ]
    df = spark.createDataFrame(rows)
    out = H.clean_housing(df).collect()
    assert len(out) == 1 and out[0]["period_end_month"] == "January" and out[0]["period_end_yr"] == 2020
