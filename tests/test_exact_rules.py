"""Rules whose answers are written by hand; all rows are made up for the tests."""

from pyspark.sql import functions as F

from tidewater.functions.codecs import is_complete_json
from tidewater.functions.numbers import avg_half_up, decimal_ratio_half_up
from tidewater.functions.text import parse_leading_equals_int
from tidewater.plans.sales import FIELD_TYPES, bad_fields, typed_orders, load_exchange_rates, read_exchange_rate_csv
from tidewater.sources.staged import ORDER_FIELDS


def test_only_one_whole_json_value_is_complete(spark):
    good = ['{"a":1}', '{"a":1,"a":{"b":2,"b":3}}', " [1, 2] ", "3", '"x"', "null"]
    bad = ['{"a":1} xyz', '{"a":1}{"b":2}', "1 2", "1,2", "1],[2", '{"a":', "", "1}", "]", "{'a':1}", "NaN", '1,"w":2', None]
    rows = spark.createDataFrame([(t, t in good) for t in good + bad], "t string, want boolean")
    assert [r["t"] for r in rows.where(is_complete_json("t") != F.col("want")).collect()] == []


def test_trailing_letters_are_not_a_number(spark):
    rows = spark.createDataFrame([("= 45.0", 45), ("45d", None), ("45f", None), ("", None), ("=7", 7)], "t string, want int")
    assert rows.where(~parse_leading_equals_int("t").eqNullSafe(F.col("want"))).count() == 0


def test_means_are_rounded_once(spark):
    # 9,999.6 cents over 20,001 rows: 0.49995 of a cent, which a first rounding would lift to a half.
    rows = spark.range(20_001).select(F.when(F.col("id") < 9_999, 0.01).otherwise(0.0).alias("price"))
    assert rows.agg(avg_half_up(F.col("price"), 2, 2)).first()[0] == 0.0
    halves = spark.createDataFrame([(-0.01,), (0.0,)], "price double")
    assert halves.agg(avg_half_up(F.col("price"), 2, 2)).first()[0] == -0.01
    assert halves.limit(0).agg(avg_half_up(F.col("price"), 2, 2)).first()[0] is None


def test_numbers_that_do_not_fit_their_type_are_reported(spark):
    fields = {name: None for name in FIELD_TYPES}
    fields |= {"quantity": "199.99", "unit_price": "12.345", "order_amount": "12.50"}
    schema = "source_country string, stg_file_name string, stg_row_number long, " + ", ".join(f"{f} string" for f in FIELD_TYPES)
    raw = spark.createDataFrame([("US", "f", 1, *fields.values())], schema)
    assert {r["failed_field"] for r in bad_fields(raw).collect()} == {"quantity", "unit_price"}


def test_prices_may_have_38_digits(spark):
    wide = {"9" * 38: True, "-" + "9" * 21: True, "9" * 30 + ".0": True, "9" * 39: False, "9" * 30 + ".5": False, "1e3": True, "12e-1": False}
    fields = [None] * len(ORDER_FIELDS)
    price = ORDER_FIELDS.index("unit_price")
    rows = [("US", *fields[:price], text, *fields[price + 1 :], text, 1, None) for text in wide]
    schema = "source_country string, " + ", ".join(f"{f} string" for f in ORDER_FIELDS) + ", stg_file_name string, stg_row_number long, stg_last_modified timestamp"
    found = {r["stg_file_name"]: int(r["unit_price"]) for r in typed_orders(spark.createDataFrame(rows, schema)).collect()}
    assert found == {text: int(float(text)) if "e" in text else int(text.split(".")[0]) for text, fits in wide.items() if fits}


def test_large_amounts_convert_exactly(spark):
    rows = [("99999999.99", "0.0050000", "19999999998.00000000"), ("92233720.37", "0.0005000", "184467440740.00000000"),
            ("-99999999.99", "0.0000001", "-999999999900000.00000000"), ("0.01", "3.0000000", "0.00333333"), ("0.02", "3.0000000", "0.00666667"), ("1.00", "0.0000000", None)]
    typed = spark.createDataFrame(rows, "a string, r string, want string").select(F.col("a").cast("decimal(10,2)").alias("a"), F.col("r").cast("decimal(10,7)").alias("r"), "want")
    for row in typed.select("want", decimal_ratio_half_up("a", 2, "r", 7, 8).cast("decimal(23,8)").cast("string").alias("got")).collect():
        assert row["got"] == row["want"]


def test_exchange_rates_load_from_their_file(spark, tmp_path):
    (tmp_path / "rates.csv").write_text("Date,USD,INR,EUR\n31/12/2022,1,82.5,\n01/01/2023,1,82.7,0.93\n01/01/2023,1,82.7,0.93\n")
    rates = load_exchange_rates(read_exchange_rate_csv(spark, str(tmp_path / "rates.csv"))).orderBy("rate_date").collect()
    assert [(str(r[0]), *[None if v is None else float(v) for v in r[1:]]) for r in rates] == [("2022-12-31", 1, 82.5, None), ("2023-01-01", 1, 82.7, 0.93)]
