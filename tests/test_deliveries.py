"""Deliveries to the sales warehouse, with a few made-up orders."""

import os

import pytest
from pyspark.sql import functions as F

from tidewater.plans import sales, warehouse
from tidewater.sources.staged import DISPLAY_NAMES, ORDER_FIELDS

ORDER = {"customer_name": "Ann", "mobile_key": "A/B/C/D", "quantity": "1", "unit_price": "10", "total_price": "10", "order_amount": "10.00", "tax": "1.00",
         "order_date": "2023-01-02", "payment_status": "Paid", "shipping_status": "Delivered"}


@pytest.fixture
def land(spark, tmp_path):
    def write(name, at, *orders):
        folder = tmp_path / "staging" / "source=US" / "format=parquet"
        folder.mkdir(parents=True, exist_ok=True)
        rows = [tuple((ORDER | o).get(f) for f in ORDER_FIELDS) for o in orders]
        frame = spark.createDataFrame(rows, ", ".join(f"`{n}` string" for n in DISPLAY_NAMES)).toPandas()
        frame.to_parquet(folder / name)
        os.utime(folder / name, (at, at))

    return write


def rates(tmp_path, name, *lines):
    (tmp_path / "rates").mkdir(exist_ok=True)
    (tmp_path / "rates" / name).write_text("\n".join(["Date,USD,INR,EUR", *lines]) + "\n")


def test_files_whose_rows_all_fail_count_as_loaded(spark, tmp_path, land):
    land("bad.parquet", 1_000, {"quantity": "two"})
    for _ in range(2):
        assert sales.stage_load(spark, str(tmp_path / "staging"), str(tmp_path / "w")).count() == 0
    table = sales.source_table_path(str(tmp_path / "w"), "US")
    assert spark.read.parquet(sales.rejected_path(table)).select(F.inline("failed_fields")).collect() == [("quantity", "two")]
    assert [r["staged_rows"] for r in spark.read.parquet(sales.load_history_path(table)).collect()] == [1]
