"""Documents linked by the Jaccard similarity of their word shingles.

Equal shingle sets are one set from the start.  A set can only be similar to
another if enough of its shingles occur elsewhere; a sample of shingles, taken
by hash, rules out most documents without error.  The rest fall into groups
that share rare shingles.  Inside a group the links are found by a search for
sets with enough common elements: for each set the short inverted lists are
merged, which leaves few candidates, and the long lists are only probed for
those.  Large groups are searched in blocks, see ``_links``.  Links are reported
as components, never as all pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.anchors import is_member, repeated_anchors, text_key, with_repeated_anchors
from tidewater.llm.arrays import RollingHash, chunks, spread, text_bytes, word_hashes, words
from tidewater.llm.graphs import components
from tidewater.llm.storage import stored
from tidewater.operators.joins import broadcast_if_small
from tidewater.session import work_dir

SHINGLE_WORDS = 5
PERCENT = 80
SMALL_SET = 80
SAMPLED = 5 / 16
BLOCK_SETS = 2048


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, one after the other, and where each text's begin.

    A-Z count as a-z.  A text of fewer than ``size`` words has one shingle, one
    without words none.
    """
    data, offsets = text_bytes(texts)
    starts, ends, firsts = words(data, offsets)
    rolling = RollingHash(word_hashes(data, starts, ends, lower_case=True))
    counts = np.diff(firsts)
    texts_of, place = spread(np.where(counts > 0, np.maximum(counts - size + 1, 1), 0))
    begin = firsts[texts_of] + place
    hashes = rolling.ranges(begin, np.minimum(begin + size, firsts[texts_of + 1]))
    order = np.lexsort((hashes, texts_of))
    hashes, texts_of = hashes[order], texts_of[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (texts_of[1:] != texts_of[:-1])
    return hashes[new], np.searchsorted(texts_of[new], np.arange(len(texts) + 1))


def _needed(n, percent: int):
    """Common elements that a set of ``n`` must have with any set similar to it."""
    return -(-n * percent // 100)


def _sampled(hashes: np.ndarray, sizes: np.ndarray, limit: int) -> np.ndarray:
    """Small sets count whole; of larger ones a fixed part of all possible shingles does."""
    return (hashes < np.uint64(int(SAMPLED * 2**64))) | (np.repeat(sizes, sizes) <= limit)


def similar_sets(sets: list[np.ndarray], percent: int = PERCENT, first: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links between sorted sets, as few as connect what is similar.

    With ``first`` (a mark per set) only links between marked and unmarked sets
    are looked for.
    """
    sizes = np.array([len(s) for s in sets])
    elements, ids = np.unique(np.concatenate(sets), return_inverse=True)
    owners = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(ids, kind="stable")
    lists, lengths = owners[order], np.bincount(ids, minlength=len(elements))
    list_starts = np.cumsum(lengths) - lengths
    set_starts = np.cumsum(sizes) - sizes
    parent = np.arange(len(sets))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    links = []
    for i in range(len(sets)) if first is None else np.flatnonzero(first):
        own = ids[set_starts[i] : set_starts[i] + sizes[i]]
        own = own[np.argsort(lengths[own], kind="stable")]
        needed = int(_needed(sizes[i], percent))
        n_long = min(needed - 1, int(needed / (1 + 0.1 * np.log2(1 + lengths[own[-1]]))))
        short, long = own[: len(own) - n_long], own[len(own) - n_long :]
        which, place = spread(lengths[short])
        counts = np.bincount(lists[list_starts[short][which] + place], minlength=len(sets))
        counts[i] = 0
        near = np.flatnonzero(counts >= needed - n_long)
        near = near[near > i] if first is None else near[~first[near]]
        for element in long:
            if not len(near):
                break
            held = lists[list_starts[element] : list_starts[element] + lengths[element]]
            counts[near] += is_member(near, held)
        for j in near[100 * counts[near] >= percent * (sizes[i] + sizes[near] - counts[near])]:
            a, b = root(i), root(j)
            if a != b:
                parent[max(a, b)] = min(a, b)
                links.append((int(i), int(j)))
    return links


def _candidates(docs: DataFrame, percent: int, size: int) -> DataFrame:
    """Distinct shingle sets that may be similar to another: ``row``, ``set_id`` and ``shingles``, written and reread."""
    largest_partner = SMALL_SET * 100 // percent

    def find(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        hashes, firsts = shingle_sets(texts, size)
        sizes = np.diff(firsts)
        chosen = _sampled(hashes, sizes, largest_partner)
        return np.repeat(np.arange(len(sizes)), sizes)[chosen], hashes[chosen]

    def keep(chunk: pa.RecordBatch, shared: np.ndarray) -> Iterator[pa.RecordBatch]:
        hashes, firsts = shingle_sets(chunk.column("text"), size)
        sizes = np.diff(firsts)
        chosen = _sampled(hashes, sizes, SMALL_SET)
        sums = np.concatenate([[0], np.cumsum(chosen & ~is_member(hashes, shared))])
        alone = sums[firsts[1:]] - sums[firsts[:-1]]
        stay = np.flatnonzero((sizes > 0) & (alone <= sizes - _needed(sizes, percent)))
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([_set_id(hashes[firsts[i] : firsts[i + 1]]) for i in stay], pa.binary()),
                pa.array([hashes[firsts[i] : firsts[i + 1]].view(np.int64) for i in stay], pa.list_(pa.int64())),
            ],
            names=["set_id", "shingles"],
        )

    folder = work_dir(docs.sparkSession, "candidates")
    found = with_repeated_anchors(docs, repeated_anchors(docs, find, False), find, keep, "set_id binary, shingles array<long>")
    found.withColumn("row", F.monotonically_increasing_id()).write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def _set_id(hashes: np.ndarray) -> bytes:
    return hashlib.blake2b(hashes.tobytes(), digest_size=16).digest()


def _rare_groups(candidates: DataFrame, percent: int) -> DataFrame:
    """Groups of candidates that share one of their rarest shingles; similar sets always do.  Columns ``row`` and ``group``."""
    held = candidates.select("row", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    common = held.groupBy("shingle").agg(F.count(F.lit(1)).alias("found")).where("found > 1")
    spare = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1
    rare = (
        held.join(common, "shingle")
        .groupBy("row", "n")
        .agg(F.sort_array(F.collect_list(F.struct("found", "shingle"))).alias("lists"))
        # Shingles found nowhere else are the rarest, so they use up the first places.
        .withColumn("places", (spare - (F.col("n") - F.size("lists"))).cast("int"))
        .where("places > 0")
        .select("row", F.explode(F.slice("lists", 1, F.col("places"))).alias("list"))
        .select("row", F.col("list.shingle").alias("shingle"))
    )
    folder = work_dir(candidates.sparkSession, "rare")
    rare.write.parquet(folder)
    rare = candidates.sparkSession.read.parquet(folder)
    heads = rare.groupBy("shingle").agg(F.min("row").alias("head"))
    return components(rare.join(heads, "shingle").where("row > head").select("row", "head")).select(F.col("node").alias("row"), F.col("component").alias("group"))


def _links(candidates: DataFrame, groups: DataFrame, percent: int, block_sets: int) -> DataFrame:
    """Links between candidates of a group, enough to connect all that are similar.

    A group of more than ``block_sets`` is dealt into random blocks, twice, and
    searched block by block.  That joins a large cluster at a cost in proportion
    to its size.  What is left to find are links to sets outside the group's
    largest cluster, so only those sets are compared with all blocks.
    """

    def search(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        low, high, block, row = (table[c].to_numpy() for c in ("low", "high", "block", "row"))
        shingles = table["shingles"].combine_chunks()
        shingles = shingles if isinstance(shingles, pa.Array) else shingles.chunk(0)
        sets = [np.sort(s.values.to_numpy().view(np.uint64)) for s in shingles]
        links = similar_sets(sets, percent, block == low[0] if low[0] != high[0] else None)
        return pa.table({k: pa.array([row[link[i]] for link in links], pa.int64()) for i, k in enumerate(("a", "b"))})

    def linked(rows: DataFrame) -> DataFrame:
        held = candidates.select("row", "shingles").join(rows, "row")
        return held.select("group", "low", "high", "block", "row", "shingles").groupBy("group", "low", "high").applyInArrow(search, "a long, b long")

    def blocks_of(n: str) -> Column:
        return F.ceil(F.col(n) / block_sets).cast("int")

    blocks = stored(groups.groupBy("group").agg(F.count(F.lit(1)).alias("n")).withColumn("blocks", blocks_of("n")), "blocks")
    dealt = (
        groups.join(blocks, "group")
        .withColumn("turn", F.explode(F.when(F.col("blocks") > 1, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))))
        .withColumn("block", (F.col("turn") * F.col("blocks") + F.pmod(F.xxhash64("row", "turn"), F.col("blocks"))).cast("int"))
        .select("group", "row", "block", F.col("block").alias("low"), F.col("block").alias("high"))
    )
    found = stored(linked(dealt), "links")
    large = blocks.where("blocks > 1")
    if large.isEmpty():
        return found

    clusters = components(found)
    rows = (
        groups.join(large.select("group", "n"), "group")
        .join(clusters, F.col("row") == F.col("node"), "left")
        .select("group", "n", "row", F.coalesce("component", "row").alias("cluster"))
    )
    largest = (
        rows.groupBy("group", "n", "cluster")
        .agg(F.count(F.lit(1)).alias("held"))
        .groupBy("group", "n")
        .agg(F.max(F.struct("held", "cluster")).alias("top"))
        .select("group", F.col("top.cluster").alias("main"), F.col("top.held").alias("inside"), (F.col("n") - F.col("top.held")).alias("outside"))
        .where("outside > 0")
        .select("group", "main", blocks_of("inside").alias("first"), blocks_of("outside").alias("others"))
    )
    is_main = F.col("cluster") == F.col("main")
    place = F.xxhash64("row")
    rest = (
        rows.join(largest, "group")
        .withColumn("block", F.when(is_main, F.pmod(place, "first")).otherwise(F.col("first") + F.pmod(place, "others")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.when(is_main, F.col("first")).otherwise(0), F.col("first") + F.col("others") - 1)))
        .select("group", "row", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )
    return found.union(linked(rest))


def near_copies(
    docs: DataFrame, percent: int = PERCENT, size: int = SHINGLE_WORDS, id_col: str = "doc_id", text_col: str = "text", block_sets: int = BLOCK_SETS
) -> DataFrame:
    """The component of every document under links of at least ``percent`` per cent similarity.

    Columns: ``id_col``, ``n_shingles`` and ``component_id``, the smallest id
    reachable by links.  A document without words has no shingles and no links.
    Documents with equal sets are linked.  A row without an id belongs to the
    component of its set, which is null if no other row has one.  ``block_sets``
    bounds the sets that one task searches at a time and changes no result.
    """
    return _described(docs, percent, size, id_col, text_col, block_sets).select(F.col("id").alias(id_col), "n_shingles", "component_id")


def drop_near_copies(docs: DataFrame, percent: int = PERCENT, size: int = SHINGLE_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each component, the one with the smallest id; all columns as they came.

    Where several texts have that id, or none has an id, the smallest
    ``text_key`` decides.  Rows that repeat both id and text are one document and
    stay or go together.
    """
    found = _described(docs, percent, size, id_col, text_col)
    others = stored(found.where("key != keep_key").select(F.col("key").alias("_key")).distinct(), "others")
    return docs.join(broadcast_if_small(others), text_key(id_col, text_col) == others["_key"], "left_anti")


def _described(docs: DataFrame, percent: int, size: int, id_col: str, text_col: str, block_sets: int = BLOCK_SETS) -> DataFrame:
    """``id``, ``key`` (see ``text_key``), ``n_shingles``, ``component_id`` and ``keep_key``, the key that stands for the component, of every row."""
    spark = docs.sparkSession
    id_kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), text_key(id_col, text_col).alias("key"), F.col(text_col).alias("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, "text"):
            hashes, firsts = shingle_sets(chunk.column("text"), size)
            ids = [_set_id(hashes[a:b]) if b > a else None for a, b in zip(firsts[:-1], firsts[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [chunk.column("id"), chunk.column("key"), pa.array(np.diff(firsts)), pa.array(ids, pa.binary())], names=["id", "key", "n_shingles", "set_id"]
            )

    folder = work_dir(spark, "sets")
    rows.mapInArrow(describe, f"id {id_kind}, key long, n_shingles long, set_id binary").write.parquet(folder)
    described = spark.read.parquet(folder)
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "key")).alias("first")
    sets = described.where("set_id IS NOT NULL").groupBy("set_id").agg(first, F.count(F.lit(1)).alias("copies"))
    copies = described.join(sets.where("copies > 1"), "set_id").where(F.col("key") != F.col("first.key")).select("key").distinct()
    copies = stored(copies, "copies")
    distinct = rows.join(broadcast_if_small(copies), "key", "left_anti").select(F.lit(0).cast("long").alias("id"), "key", "text")

    candidates = _candidates(distinct, percent, size)
    joined = components(_links(candidates, _rare_groups(candidates, percent), percent, block_sets))
    members = candidates.select("row", "set_id").join(joined, F.col("row") == F.col("node")).join(sets.select("set_id", "first"), "set_id")
    smallest = members.groupBy("component").agg(F.min("first").alias("keep"))
    linked = members.join(smallest, "component").select("set_id", "keep").distinct()
    found = sets.select("set_id", "first").join(linked, "set_id", "left").select("set_id", F.coalesce("keep", "first").alias("keep"))
    return described.join(found, "set_id", "left").select(
        "id",
        "key",
        "n_shingles",
        F.when(F.col("set_id").isNull(), F.col("id")).otherwise(F.col("keep.id")).alias("component_id"),
        F.coalesce("keep.key", "key").alias("keep_key"),
    )
