import uuid

from tidewater.sources.catalog import catalog_delivery


def test_table_grows_with_the_columns_of_each_delivery(spark, tmp_path):
    """Made-up deliveries: a new column, a wider type with another order of columns, and one that lacks columns."""
    table, root = f"arrivals_{uuid.uuid4().hex[:8]}", str(tmp_path / "raw")

    def land(day, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/day={day}")
        return catalog_delivery(spark, table, root, f"day={day}")

    first = land(1, [(1, "a")], "n int, name string")
    assert [tuple(r) for r in first.collect()] == [(1, "a", 1)]
    second = land(2, [("b", 2, 0.5)], "name string, n int, price double")
    assert sorted(map(tuple, second.select("day", "n", "name", "price").collect())) == [(1, 1, "a", None), (2, 2, "b", 0.5)]
    third = land(3, [(2**40, float("nan"))], "n long, price double")
    assert dict(third.dtypes) == {"n": "bigint", "name": "string", "price": "double", "day": "int"}
    rows = sorted(map(tuple, third.select("day", "n", "name").collect()))
    assert rows == [(1, 1, "a"), (2, 2, "b"), (3, 2**40, None)]
    assert sorted(map(tuple, catalog_delivery(spark, table, root, "day=2").select("day", "n", "name").collect())) == rows

    spark.sql(f"DROP TABLE {table}")
    assert sorted(map(tuple, catalog_delivery(spark, table, root, "day=3").select("day", "n", "name").collect())) == rows
