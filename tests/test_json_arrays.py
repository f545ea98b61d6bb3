"""Arrays cut into many splits give the rows that parsing the file as a whole gives."""

import json
import random

import pytest
from tidewater.sources.staged import DISPLAY_NAMES, read_staged_json


@pytest.fixture
def small_splits(spark):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "400")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def made_up_objects(n):
    """Invented values with braces, quotes and backslashes where a careless cut would go wrong."""
    pick = random.Random(4)
    pieces = ["}", "{", '"', "\\", "},{", '},{"a":"', "]", "[", "\n", "é", "word ", "\\\"}"]
    for i in range(n):
        text = "".join(pick.choices(pieces, k=pick.randrange(12)))
        yield {"a": text, "b": i, "c": {"x": [{"y": text}, {}]} if i % 3 else None}


def test_staged_orders_are_the_same_from_large_and_small_files(spark, tmp_path, request):
    folder = tmp_path / "source=FR" / "format=json"
    folder.mkdir(parents=True)
    orders = [{name: f"{name} {i}" for name in DISPLAY_NAMES} for i in range(40)]
    (folder / "large.json").write_text(json.dumps(orders))
    (folder / "small.json").write_text(json.dumps([{"Order ID": "S-1"}]))
    whole = sorted(map(tuple, read_staged_json(spark, str(tmp_path)).collect()))
    request.getfixturevalue("small_splits")
    assert sorted(map(tuple, read_staged_json(spark, str(tmp_path)).collect())) == whole
    assert len(whole) == 41
