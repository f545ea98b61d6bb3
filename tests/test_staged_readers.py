import json
import os

from tidewater.sources.staged import DISPLAY_NAMES, ORDER_FIELDS, read_staged_csv, read_staged_json


def order(i, address):
    # made-up order values
    return [f"O-{i}", f"Name {i}", "Brand/Model/Blue/64GB", "2", "100", "200", "NA", "236.00", "36.00",
            "2024-01-0" + str(i % 9 + 1), "Paid", "Delivered", "Card", "Pay", "+1 555", address]


def test_json_array_drops_keep_order_and_lineage(spark, tmp_path):
    folder = tmp_path / "source=FR" / "format=json"
    folder.mkdir(parents=True)
    docs = [dict(zip(DISPLAY_NAMES, order(i, f"{i} Rue, Paris"))) for i in range(1, 6)]
    (folder / "fr_a.json").write_text("[\n" + ",\n".join(json.dumps(d) for d in docs[:3]) + "\n]\n")
    (folder / "fr_b.json").write_text(json.dumps(docs[3:]))
    os.utime(folder / "fr_a.json", (1_700_000_000, 1_700_000_000))
    rows = read_staged_json(spark, str(tmp_path), "FR").collect()
    got = sorted((r["stg_file_name"], r["stg_row_number"], r["order_id"]) for r in rows)
    assert got == [
        ("source=FR/format=json/fr_a.json", 1, "O-1"),
        ("source=FR/format=json/fr_a.json", 2, "O-2"),
        ("source=FR/format=json/fr_a.json", 3, "O-3"),
        ("source=FR/format=json/fr_b.json", 1, "O-4"),
        ("source=FR/format=json/fr_b.json", 2, "O-5"),
    ]
    stamp = [r["stg_last_modified"] for r in rows if r["stg_file_name"].endswith("fr_a.json")][0]
    assert str(stamp) == "2023-11-14 22:13:20"


def test_csv_drops_read_by_position_with_quoted_fields(spark, tmp_path):
    folder = tmp_path / "source=IN" / "format=csv"
    folder.mkdir(parents=True)
    header = ",".join(f"col{i}" for i in range(16))
    lines = [header]
    for i in range(1, 4):
        values = order(i, f'{i}, "Main" Road, Pune')
        lines.append(",".join('"' + v.replace('"', '""') + '"' for v in values))
    (folder / "in_1.csv").write_text("\n".join(lines) + "\n")
    rows = sorted(read_staged_csv(spark, str(tmp_path), "IN").collect(), key=lambda r: r["stg_row_number"])
    assert [r["stg_row_number"] for r in rows] == [1, 2, 3]
    assert rows[1]["shipping_address"] == '2, "Main" Road, Pune'
    assert [r[f] for f in ORDER_FIELDS[:2] for r in rows[:1]] == ["O-1", "Name 1"]
