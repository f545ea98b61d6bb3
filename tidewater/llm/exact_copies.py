"""Exact copies of texts, settled in the buckets of an extendible-hash index on shared storage.

A text's address is a 64-bit hash of its bytes.  The address space is halved
wherever a bucket would hold more addresses than its capacity, so a directory of
address prefixes says which bucket an address belongs to.  Every row is sent
through the directory to its bucket, where texts of the same address are told
apart by their bytes: different ones are separate entries.  The index keeps the
texts that several rows have, sorted by bucket and address, and rows look
themselves up by bucket, address and digest.

An address that only one row has needs no comparison, so such texts are not
moved as long as the list of shared addresses is small enough to send to every
task.  Copies are counted before they are shuffled, so a text repeated in a
third of all rows costs each task one entry.  A null text counts as an empty one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.storage import stored
from tidewater.operators import joins
from tidewater.operators.joins import broadcast_if_small

BUCKET_CAPACITY = 1_000_000
MAX_DEPTH = 20


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text.cast("binary"), 256))


def _slot(address: Column, depth: int) -> Column:
    """The first ``depth`` bits of an address."""
    return F.shiftrightunsigned(address, 64 - depth)


def bucket_directory(addresses: DataFrame, capacity: int = BUCKET_CAPACITY) -> tuple[DataFrame, int]:
    """The directory of an index over distinct addresses (column ``address``), and its depth in bits.

    Columns: ``slot`` (address prefix of the directory's depth), ``local_depth``
    (prefix length of the slot's bucket: the shortest that keeps the bucket
    within ``capacity``) and ``bucket`` (the first slot that shares it).  The
    directory has at most ``2 ** MAX_DEPTH`` slots; buckets beyond that simply
    grow.
    """
    n = addresses.count()
    depth = min(MAX_DEPTH, max(1, math.ceil(math.log2(max(n, 1) / capacity)) + 2))
    slots = addresses.groupBy(_slot(F.col("address"), depth).alias("slot")).agg(F.count(F.lit(1)).alias("n"))
    levels = slots.select("slot", "n", F.explode(F.sequence(F.lit(0), F.lit(depth))).alias("level")).withColumn(
        "prefix", F.expr(f"shiftright(slot, {depth} - level)")
    )
    sizes = levels.groupBy("level", "prefix").agg(F.sum("n").alias("held"))
    fits = F.min(F.when(F.col("held") <= capacity, F.col("level")))
    directory = (
        levels.join(sizes, ["level", "prefix"])
        .groupBy("slot")
        .agg(F.coalesce(fits, F.lit(depth)).alias("local_depth"))
        .withColumn("bucket", F.expr(f"shiftleft(shiftright(slot, {depth} - local_depth), {depth} - local_depth)"))
    )
    return directory, depth


def _in_buckets(rows: DataFrame, directory: DataFrame, depth: int) -> DataFrame:
    """``rows`` (column ``address``) with the ``bucket`` that the directory names for them."""
    slots = directory.select("slot", "bucket")
    return rows.withColumn("slot", _slot(F.col("address"), depth)).join(F.broadcast(slots), "slot").drop("slot")


def build_index(rows: DataFrame, capacity: int = BUCKET_CAPACITY) -> tuple[DataFrame, DataFrame, int]:
    """Write and reread the index of the texts that several of ``rows`` (``id``, ``text``, ``address``) have.

    Returns the index, its directory and the directory's depth.  Columns of the
    index: ``bucket``, ``address``, ``digest`` (SHA-256 of the text), ``keep_id``
    (largest id with the text; null only if all are) and ``group_size`` (rows
    with the text).
    """
    addresses = stored(rows.groupBy("address").agg(F.count(F.lit(1)).alias("n")), "addresses")
    directory, depth = bucket_directory(addresses, capacity)
    directory = stored(directory, "directory")
    shared = addresses.where("n > 1").select("address")
    if joins.table_bytes(shared) <= joins.MAX_BROADCAST_BYTES:
        rows = rows.join(F.broadcast(shared), "address", "left_semi")
    index = (
        _in_buckets(rows, directory, depth)
        .groupBy("bucket", "address", "text")
        .agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .where("group_size > 1")
        .select("bucket", "address", _digest(F.col("text")).alias("digest"), "keep_id", "group_size")
    )
    ordered = stored(index, "entries").repartitionByRange("bucket", "address").sortWithinPartitions("bucket", "address", "digest")
    return stored(ordered, "copies"), directory, depth


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacity: int = BUCKET_CAPACITY) -> DataFrame:
    """One row per input row, saying which row of its group of equal texts stays.

    Columns: ``id_col``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256`` (lower-case hex).  The largest id of a group stays; rows
    that repeat it are all marked as kept (``drop_copies`` leaves one of them).
    Rows without an id are kept only where the whole group has none.  An empty
    table gives an empty result; other columns play no part.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.xxhash64(text).alias("address"))
    index, directory, depth = build_index(rows, capacity)
    looked_up = _in_buckets(rows.select("id", "address", _digest(F.col("text")).alias("digest")), directory, depth)
    alone = F.col("group_size").isNull()
    return looked_up.join(broadcast_if_small(index), ["bucket", "address", "digest"], "left").select(
        F.col("id").alias(id_col),
        F.when(alone, F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        (alone | F.col("id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacity: int = BUCKET_CAPACITY) -> DataFrame:
    """The documents without exact copies: of equal texts the row with the largest id, once.

    All columns are returned as they came.
    """
    report = exact_copies(docs, id_col, text_col, capacity)
    digest = F.lower(F.hex(_digest(F.coalesce(docs[text_col], F.lit("")))))

    def same(other: DataFrame) -> Column:
        return docs[id_col].eqNullSafe(other["_id"]) & (digest == other["_sha"])

    keys = stored(report.where("group_size > 1").select(F.col(id_col).alias("_id"), F.col("text_sha256").alias("_sha"), "kept"), "members")
    losers = stored(keys.where(~F.col("kept")).select("_id", "_sha").distinct(), "losers")
    kept = docs.join(broadcast_if_small(losers), same(losers), "left_anti")
    repeated = keys.where("kept").groupBy("_id", "_sha").count().where("count > 1").select("_id", "_sha")
    if repeated.isEmpty():
        return kept
    once = docs.join(repeated, same(repeated), "left_semi").dropDuplicates([id_col, text_col])
    return kept.join(repeated, same(repeated), "left_anti").unionByName(once)
