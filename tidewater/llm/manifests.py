"""A Merkle manifest of a dataset, with a proof for every row.

Each row is hashed to a leaf.  The leaves of a source, in order of id, are
hashed in runs of ``RUN`` until one digest is left, the source's subroot; the
subroots are hashed likewise to the root of the dataset.  Whoever trusts the
root can check any row with the digests beside its way up.

Proofs are found by pointer jumping: every inner node starts with the digests
beside it and a pointer to its parent.  Joining the nodes with themselves
doubles the distance of each pointer and appends what lies beside the way, so a
tree of any size takes a few joins.  Only inner nodes take part, a sixteenth of
the leaves; a run of leaves joins the way of its parent at the end.

Rules for odd rows: a null field is hashed as ``-``; rows without a source form
a source of their own, the first; rows without an id come first in their
source; rows that share an id are ordered by their digests; an empty table gives
an empty manifest.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.storage import stored

RUN = 16
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# The tree above the sources; names of sources carry a first letter and are never empty.
_TOP = ""
_LOW_BITS = (1 << 33) - 1
_WAY = "array<struct<before: string, after: string>>"


def digest(*parts: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of the parts in a row."""
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(*fields: Column) -> Column:
    """The digest of a row: each field as its length in bytes, a colon and its text."""
    texts = [field.cast("string") for field in fields]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and the digests beside its way up."""
    return F.aggregate(proof, leaf, lambda below, beside: digest(beside["before"], below, beside["after"]))


def proof_digest(proof: Column) -> Column:
    """One digest for all digests of a proof, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda beside: F.concat(beside["before"], beside["after"])), ""), 256)


def _placed(rows: DataFrame, tree: str, order: Sequence[str]) -> DataFrame:
    """``rows`` with their ``place`` in their tree, from 0, and the tree's ``size``.

    Rows are sorted over all tasks by tree and order, so a large tree spans many
    of them; places follow from the number of its rows in the tasks before.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(parts, tree, *order).sortWithinPartitions(tree, *order)
    ordered = stored(ordered.withColumn("_at", F.monotonically_increasing_id()), "manifest-order")
    ordered = ordered.withColumn("_task", F.shiftright("_at", 33)).withColumn("_at", F.col("_at").bitwiseAND(F.lit(_LOW_BITS)))
    whole = Window.partitionBy(tree)
    before = whole.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    spans = ordered.groupBy(tree, "_task").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    spans = spans.select(
        tree, "_task", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"), F.sum("_n").over(whole).alias("size")
    )
    return ordered.join(spans, [tree, "_task"]).withColumn("place", F.col("_at") + F.col("_shift")).drop("_at", "_task", "_shift")


def _runs(nodes: DataFrame, *extra: str) -> DataFrame:
    """Neighbouring nodes of each tree in runs of ``RUN``, and the digest of each run."""
    members = F.array_sort(F.collect_list(F.struct("place", "digest", *extra)))
    runs = nodes.groupBy("tree", F.floor(F.col("place") / RUN).alias("run")).agg(members.alias("members"), F.max("size").alias("size"))
    return runs.withColumn("digest", F.sha2(F.array_join("members.digest", ""), 256))


def _parents(runs: DataFrame) -> DataFrame:
    return runs.select("tree", F.col("run").alias("place"), F.ceil(F.col("size") / RUN).alias("size"), "digest")


def _beside(members: Column, place: Column) -> Column:
    """The digests before and after the member at ``place`` (from 0) of its run, each in a row."""
    digests = members["digest"]
    return F.struct(
        F.array_join(F.slice(digests, F.lit(1), place), "").alias("before"),
        F.array_join(F.slice(digests, place + 2, F.lit(RUN)), "").alias("after"),
    )


def _node(tree: Column, level: Column, place: Column) -> Column:
    return F.struct(tree.alias("tree"), level.cast("int").alias("level"), place.cast("long").alias("place"))


def _climb(nodes: DataFrame, level: int, largest: int) -> tuple[list[DataFrame], DataFrame]:
    """Pointers from every node at ``level`` and above to its parent, and the last node of each tree.

    ``nodes`` has ``tree``, ``place``, ``size`` and ``digest``; no tree has more than ``largest`` nodes.
    """
    pointers, tops = [], []
    while True:
        tops.append(nodes.where("size = 1").select("tree", "digest", F.lit(level).alias("level")))
        if largest <= 1:
            break
        runs = stored(_runs(nodes.where("size > 1")), "manifest-runs")
        members = runs.select("tree", "run", "members", F.posexplode("members").alias("i", "member"))
        pointers.append(
            members.select(
                _node(F.col("tree"), F.lit(level), F.col("member.place")).alias("node"),
                _node(F.col("tree"), F.lit(level + 1), F.col("run")).alias("up"),
                F.array(_beside(F.col("members"), F.col("i"))).alias("way"),
                F.lit(None).cast("string").alias("subroot"),
            )
        )
        nodes, level, largest = _parents(runs), level + 1, math.ceil(largest / RUN)
    last = tops[0]
    for top in tops[1:]:
        last = last.union(top)
    return pointers, last


def _ways_up(pointers: DataFrame, longest: int) -> DataFrame:
    """The way from every node to the root, by doubling the distance of all pointers."""
    ways = stored(pointers, "manifest-ways")
    for _ in range(math.ceil(math.log2(max(longest, 1)))):
        further = ways.select(F.col("node").alias("up"), F.col("up").alias("_up"), F.col("way").alias("_way"), F.col("subroot").alias("_subroot"))
        ways = stored(
            ways.join(further, "up", "left").select(
                "node",
                F.coalesce("_up", "up").alias("up"),
                F.concat("way", F.coalesce("_way", F.array().cast(_WAY))).alias("way"),
                F.coalesce("subroot", "_subroot").alias("subroot"),
            ),
            "manifest-ways",
        )
    return ways


def manifest(
    docs: DataFrame,
    fields: Sequence[str] = FIELDS,
    id_col: str = "doc_id",
    source_col: str = "source",
    received: dict[str, str] | None = None,
) -> DataFrame:
    """The manifest's entry for every row of ``docs``.

    Columns: ``id_col``, ``leaf``, ``subroot``, ``root`` and ``proof`` (from the
    leaf up, the digests before and after the way at each level).  ``received``
    names, for some fields, the columns that hold them as they were received; then
    ``folded_root`` is the root that follows from the received row and the
    recorded proof, and ``verified`` says whether it is the recorded root.
    """
    received = received or {}
    copies = [F.col(received.get(f, f)) for f in fields]
    changed = F.lit(False)
    for name, copy in received.items():
        changed = changed | ~F.col(name).eqNullSafe(F.col(copy))
    leaves = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.concat(F.lit("s"), F.col(source_col)), F.lit("n")).alias("tree"),
        leaf_digest(*[F.col(f) for f in fields]).alias("digest"),
        F.when(changed, leaf_digest(*copies)).alias("received"),
    )
    leaves = _placed(stored(leaves, "manifest-leaves"), "tree", ["id", "digest"])
    runs = stored(_runs(leaves, "id", "received"), "manifest-runs")
    largest = runs.agg(F.max("size")).first()[0] or 0

    inner, subroots = _climb(_parents(runs.where("size > 1")), 1, math.ceil(largest / RUN))
    subroots = subroots.union(runs.where("size = 1").select("tree", F.col("members")[0]["digest"].alias("digest"), F.lit(0).alias("level")))
    subroots = _placed(subroots.withColumnRenamed("tree", "source").withColumn("tree", F.lit(_TOP)), "tree", ["source"])
    sources = subroots.agg(F.max("size")).first()[0] or 0
    upper, top = _climb(subroots, 0, sources)
    root = top.first()["digest"] if sources else ""

    pointers = subroots.select(
        _node(F.col("source"), F.col("level"), F.lit(0)).alias("node"),
        _node(F.lit(_TOP), F.lit(0), F.col("place")).alias("up"),
        F.array().cast(_WAY).alias("way"),
        F.col("digest").alias("subroot"),
    )
    for more in [*inner, *upper]:
        pointers = pointers.union(more)
    ways = _ways_up(pointers, len(inner) + 1 + len(upper))

    parent = _node(F.col("tree"), F.when(F.col("size") > 1, 1).otherwise(0), F.col("run"))
    rows = runs.withColumn("node", parent).join(ways.select("node", "way", "subroot"), "node")
    rows = rows.select("size", "members", "way", "subroot", F.posexplode("members").alias("i", "member"))
    first = F.when(F.col("size") > 1, F.array(_beside(F.col("members"), F.col("i")))).otherwise(F.array().cast(_WAY))
    rows = rows.select(
        F.col("member.id").alias(id_col),
        F.col("member.digest").alias("leaf"),
        "subroot",
        F.lit(root).alias("root"),
        F.concat(first, F.col("way")).alias("proof"),
        F.col("member.received").alias("_received"),
    )
    if received:
        rows = rows.withColumn("folded_root", folded_root(F.coalesce("_received", "leaf"), F.col("proof")))
        rows = rows.withColumn("verified", F.col("folded_root") == F.col("root"))
    return rows.drop("_received")
