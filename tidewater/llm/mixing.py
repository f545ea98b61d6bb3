"""Mixing sources to target weights by capped water-filling.

A mix of a wanted size is shared among sources by weight.  A source can be
repeated only so often; what it cannot supply is shared again among the others
by weight, until no source is above its cap.  The mix then takes every document
a whole number of times, and a seeded choice of documents once more, so that a
source's words meet its target.

Only sums per source reach the driver (one row per source); documents are
marked in place, without a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
BLANK = r"[\x20\x09-\x0D]+"
BIN_BITS = 12


def word_count(text: Column) -> Column:
    """Words between ASCII spaces; 0 for a null text."""
    return F.size(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))).cast("long")


def water_fill(sizes: list[float], weights: list[float], total: float, max_epochs: float) -> list[float]:
    """Share ``total`` by weight, no share above ``max_epochs`` times its size.

    The excess of capped shares is redistributed by weight.  If the caps
    together are below ``total``, every share is its cap.
    """
    caps = [max_epochs * size for size in sizes]
    shares = [0.0] * len(sizes)
    open_sources = [i for i, w in enumerate(weights) if w > 0 and caps[i] > 0]
    left = float(total)
    while open_sources:
        weight = math.fsum(weights[i] for i in open_sources)
        full = [i for i in open_sources if left * weights[i] / weight >= caps[i]]
        if not full:
            for i in open_sources:
                shares[i] = left * weights[i] / weight
            break
        for i in full:
            shares[i] = caps[i]
        left -= math.fsum(caps[i] for i in full)
        open_sources = [i for i in open_sources if i not in set(full)]
    return shares


def first_words(text: Column, n: Column) -> Column:
    """A text up to its ``n``-th word, with its own white space; it must have more words than that."""
    opening = text.rlike(f"^{BLANK}").cast("int")
    rest = F.element_at(F.split(text, BLANK, (n + 1 + opening).cast("int")), -1)
    return F.regexp_replace(F.substring(text, F.lit(1), F.length(text) - F.length(rest)), f"{BLANK}$", "")


def _place(id_col: str, text_col: str, seed: int) -> Column:
    """A document's place in the seeded order in which a source's documents are taken once more."""
    return F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col))


def _edges(sizes: DataFrame, wanted: DataFrame, order: str) -> DataFrame:
    """Where the running sum of ``size`` in ``order`` passes what is ``wanted`` (columns ``s`` and ``extra``) of each source.

    Columns: ``s``, ``edge``, ``extra`` (what is still wanted there) and ``held`` (the size there).
    """
    before = Window.partitionBy("source").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        sizes.withColumn("before", F.coalesce(F.sum("size").over(before), F.lit(0)))
        .join(F.broadcast(wanted.select("s", "extra")), F.col("source").eqNullSafe(F.col("s")))
        .where("before <= extra AND extra < before + size")
        .select("s", F.col(order).alias("edge"), (F.col("extra") - F.col("before")).alias("extra"), F.col("size").alias("held"))
    )


def mixing_plan(
    docs: DataFrame,
    weigh: Callable[[list[str | None]], list[float]],
    share: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """What the mix takes of each source; one row per source.

    ``weigh`` gets the sources in code-point order, null last, and returns their
    weights.  The mix holds ``share`` times all words.  Columns: ``source``,
    ``source_size``, ``target`` (both in words), ``epochs`` (whole repetitions),
    ``edge_place`` and ``edge_share``: documents have a seeded order; those before
    the edge are taken once more, and the one at the edge in part.

    The edge is first looked for among bins of that order, then among the
    documents of one bin.
    """
    spark = docs.sparkSession
    place = _place(id_col, text_col, seed)
    in_bin = F.shiftright("place", 64 - BIN_BITS)
    placed = docs.select(F.col(source_col).alias("source"), place.alias("place"), F.col(text_col).alias("text"))
    binned = (
        placed.select("source", in_bin.alias("bin"), word_count(F.col("text")).alias("size"))
        .groupBy("source", "bin")
        .agg(F.sum("size").alias("size"))
        .cache()
    )
    sizes = {r["source"]: r["size"] for r in binned.groupBy("source").agg(F.sum("size").alias("size")).toLocalIterator()}
    sources = sorted(sizes, key=lambda s: (s is None, s or ""))
    held = [sizes[s] for s in sources]
    targets = water_fill(held, weigh(sources), share * sum(held), max_epochs)
    rows = []
    for source, size, target in zip(sources, held, targets, strict=True):
        epochs = int(target / size + 1e-12) if size else 0
        rows.append((source, size, float(target), epochs, max(0.0, target - epochs * size)))
    wanted = spark.createDataFrame(rows, "source string, source_size long, target double, epochs int, extra double")
    bins = _edges(binned, wanted.withColumnRenamed("source", "s"), "bin")
    near = (
        placed.join(F.broadcast(bins.select("s", "edge")), F.col("source").eqNullSafe(F.col("s")) & (in_bin == F.col("edge")))
        .groupBy("source", "place")
        .agg(F.sum(word_count(F.col("text"))).alias("size"))
    )
    edges = _edges(near, bins, "place")
    return wanted.join(edges, F.col("source").eqNullSafe(F.col("s")), "left").select(
        "source",
        "source_size",
        "target",
        "epochs",
        F.coalesce("edge", F.lit(-(2**63))).alias("edge_place"),
        F.coalesce(edges["extra"] / F.col("held"), F.lit(0.0)).alias("edge_share"),
    )


def _extra_words(size: Column, place: Column) -> Column:
    """Words taken beyond whole repetitions."""
    return (
        F.when(place < F.col("edge_place"), size)
        .when(place == F.col("edge_place"), F.floor(size * F.col("edge_share")))
        .otherwise(F.lit(0))
    )


def mixed_sizes(
    docs: DataFrame, plan: DataFrame, seed: int = 0, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source"
) -> DataFrame:
    """How many words the mix takes of each document, repetitions counted.

    ``plan`` comes from ``mixing_plan`` with the same seed.  Columns: ``id_col``,
    ``size``, ``source_size``, ``target`` and ``taken``.  Rows without an id are
    mixed alike, and so are repeated rows.
    """
    sized = docs.select(
        F.col(id_col), F.col(source_col).alias("s"), word_count(F.col(text_col)).alias("size"), _place(id_col, text_col, seed).alias("place")
    )
    return sized.join(F.broadcast(plan), F.col("s").eqNullSafe(F.col("source"))).select(
        id_col, "size", "source_size", "target", (F.col("size") * F.col("epochs") + _extra_words(F.col("size"), F.col("place"))).alias("taken")
    )


def mix_documents(
    docs: DataFrame, plan: DataFrame, seed: int = 0, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source"
) -> DataFrame:
    """The mixed corpus: one row for each repetition of a document, all columns as they came.

    Documents are whole, but for one of each source where its target falls within
    a document.  That one holds its first words; an ``n_chars`` column, if there
    is one, then gives its new length.
    """
    columns = docs.columns
    own = F.struct(*[docs[c] for c in columns]).alias("row")
    size = word_count(F.col(f"row.{text_col}"))
    rows = (
        docs.select(own, _place(id_col, text_col, seed).alias("place"))
        .withColumn("size", size)
        .join(F.broadcast(plan), F.col(f"row.{source_col}").eqNullSafe(F.col("source")))
        .withColumn("extra", _extra_words(F.col("size"), F.col("place")))
    )
    takes = F.concat(
        F.array_repeat(F.col("size"), F.col("epochs")), F.when(F.col("extra") > 0, F.array(F.col("extra"))).otherwise(F.array().cast("array<bigint>"))
    )
    text = F.when(F.col("take") == F.col("size"), F.col(f"row.{text_col}")).otherwise(first_words(F.col(f"row.{text_col}"), F.col("take")))
    taken = rows.select("row", "size", F.explode(takes).alias("take")).withColumn("new_text", text)
    changed = F.col("take") < F.col("size")

    def column(name: str) -> Column:
        if name == text_col:
            return F.col("new_text").alias(name)
        if name == "n_chars":
            return F.when(changed, F.length("new_text")).otherwise(F.col("row.n_chars")).cast(docs.schema[name].dataType).alias(name)
        return F.col("row").getField(name).alias(name)

    return taken.select(*[column(c) for c in columns])
