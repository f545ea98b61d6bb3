"""The manifest of small tables against a plain recursive build of the same tree."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tidewater.llm import manifests

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, tree string, size long"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    fields = [row["doc_id"], row["source"], row["lang"], row["n_chars"], text]
    return sha(*["-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields])


def climb(nodes):
    """The last digest of a tree, and for each node the digests before and after its way up."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            run = nodes[place // 16 * 16 : place // 16 * 16 + 16]
            ways[i].append((run[: place % 16], run[place % 16 + 1 :]))
        nodes = [sha(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)]
        at = [place // 16 for place in at]
    return nodes[0], ways


def expected(rows):
    by_source = {}
    for row in rows:
        by_source.setdefault(row["source"], []).append(row)
    sources = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for source in sources:
        ordered = sorted(by_source[source], key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, leaf(r, r["text"])))
        trees[source] = (ordered, *climb([leaf(r, r["text"]) for r in ordered]))
    root, upper = climb([trees[s][1] for s in sources])
    found = []
    for source, above in zip(sources, upper, strict=True):
        ordered, subroot, ways = trees[source]
        for row, way in zip(ordered, ways, strict=True):
            way = way + above
            folded = leaf(row, row["received"])
            for before, after in way:
                folded = sha(*before, folded, *after)
            proof = sha(*[d for before, after in way for d in before + after])
            found.append((row["doc_id"], leaf(row, row["text"]), subroot, root, proof, folded, folded == root))
    return found


def entries(df):
    table = manifests.manifest(df, received={"text": "received"}).withColumn("p", manifests.proof_digest(F.col("proof")))
    return [tuple(r) for r in table.select("doc_id", "leaf", "subroot", "root", "p", "folded_root", "verified").collect()]


def key(row):
    return tuple("" if v is None else str(v) for v in row)


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 300, "é": 17, None: 16, "": 1}, {f"s{i}": 1 + i % 3 for i in range(40)}])
def test_manifest_matches_a_plain_tree(spark, sizes):
    rows, n = [], 0
    for source, size in sizes.items():
        for i in range(size):
            n += 1
            text = None if n % 11 == 0 else "" if n % 7 == 0 else f"Größe {n % 5}" * (n % 4)
            rows.append((None if n % 50 == 49 else n, text, "xx" if i % 2 else None, source, n, "clash", n))
    if len(rows) > 1:
        rows.append(rows[0])
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    df = df.withColumn("received", F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text")))
    want = expected([r.asDict() for r in df.collect()])
    found = entries(df)
    assert sorted(found, key=key) == sorted(want, key=key)
    assert all(row[-1] for row in found if row[0] is None or row[0] % 3)


def test_an_empty_table_has_an_empty_manifest(spark):
    assert entries(spark.createDataFrame([], SCHEMA).withColumn("received", F.col("text"))) == []
