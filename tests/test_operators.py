import math
import random
from decimal import Decimal

from pyspark.sql import functions as F
from tidewater.operators.joins import broadcast_if_small, table_bytes
from tidewater.operators.keys import with_dense_keys, with_unique_keys


def replay(events, start=None):
    table = dict(start or {})
    for _, key, op, val in sorted(events):
        if op == "insert":
            table[key] = val
        elif op == "delete":
            table.pop(key, None)
        elif key in table:
            table[key] = val
    return table


def test_dense_keys_continue_after_start(spark):
    df = spark.range(0, 1000, numPartitions=7).withColumn("x", F.col("id") % 3).distinct()
    keyed = with_dense_keys(df, "k", 41)
    keys = sorted(r["k"] for r in keyed.collect())
    assert keys == list(range(42, 42 + 1000))
    sparse = with_unique_keys(df, "k", 10).select("k").collect()
    assert len({r["k"] for r in sparse}) == 1000 and min(r["k"] for r in sparse) > 10


def brute_top_fraction(rows, frac):
    groups = {}
    for g, s in rows:
        groups.setdefault(g, []).append(s)
    out = []
    for g, s in rows:
        scores = groups[g]
        n = len(scores)
        cut = math.ceil(Decimal(n) * frac)
        if s is None:
            rank = 1 + sum(1 for x in scores if x is not None)
        else:
            rank = 1 + sum(1 for x in scores if x is not None and x > s)
        if rank <= cut:
            out.append((g, s, rank))
    return sorted(out, key=repr)


def test_tables_are_broadcast_by_their_bytes(spark):
    """A few rows with long values are too large; the join gives the same rows either way."""
    wide = spark.createDataFrame([(i, "x" * 1000, [("y" * 500, 1)], {"k": "z" * 500}) for i in range(5)], "id long, a string, b array<struct<c:string,d:int>>, e map<string,string>")
    assert 10_000 <= table_bytes(wide) <= 12_000
    rows = spark.range(20).withColumnRenamed("id", "n")
    plans = [rows.join(broadcast_if_small(wide, size), F.col("n") == F.col("id")) for size in (20_000, 5_000)]
    assert [p.count() for p in plans] == [5, 5]
    assert [p._jdf.queryExecution().analyzed().toString().count("broadcast") for p in plans] == [1, 0]
    assert table_bytes(wide.limit(0)) == 0
