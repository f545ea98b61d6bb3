"""Content-defined anchors: the means to find repeated stretches without comparing texts.

Among the short grams inside a window the one with the smallest hash is the
window's anchor (the rightmost on ties).  Equal windows have equal anchors, so
a window can only be repeated if its anchor is.  Few anchors are, which leaves
little text to look at more closely.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.arrays import chunks
from tidewater.llm.storage import stored

MAX_SHIPPED_ANCHORS = 4_000_000


def text_key(id_col: str, text_col: str) -> Column:
    """Identifies a row by id and text; rows that repeat both are the same document."""
    return F.xxhash64(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")))


def window_starts(firsts: np.ndarray, length: int) -> np.ndarray:
    """Starts of all runs of ``length`` symbols that stay within one text; ``firsts`` says where each text begins."""
    counts = np.maximum(np.diff(firsts) - length + 1, 0)
    starts = np.repeat(firsts[:-1] - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts)
    return starts + np.arange(len(starts))


def window_anchors(hashes: np.ndarray, width: int) -> np.ndarray:
    """For each run of ``width`` neighbouring hashes, the place of the smallest, the rightmost on ties."""
    if len(hashes) < width:
        return np.zeros(0, np.int64)
    values, places, size = hashes, np.arange(len(hashes)), 1

    def joined(step: int) -> tuple[np.ndarray, np.ndarray]:
        right = values[step:] <= values[: len(values) - step]
        return np.where(right, values[step:], values[: len(values) - step]), np.where(right, places[step:], places[: len(places) - step])

    while size * 2 <= width:
        values, places = joined(size)
        size *= 2
    if width > size:
        values, places = joined(width - size)
    return places


Anchored = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def repeated_anchors(rows: DataFrame, find: Anchored, across_documents: bool) -> DataFrame:
    """Distinct anchor hashes found twice or more (column ``anchor``).

    ``rows`` has ``id``, ``key`` and ``text``; ``find`` returns the text number
    and hash of each anchor of a batch of texts.  With ``across_documents`` they
    must be in documents with different ids.
    """

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, "text"):
            texts, anchors = find(chunk.column("text"))
            yield pa.RecordBatch.from_arrays([pa.array(anchors.view(np.int64)), chunk.column("id").take(pa.array(texts))], names=["anchor", "id"])

    found = rows.select("id", "text").mapInArrow(emit, "anchor long, id long").groupBy("anchor")
    if across_documents:
        return found.agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").select("anchor")
    return found.agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor")


def with_repeated_anchors(rows: DataFrame, repeated: DataFrame, find: Anchored, use: Callable, schema: str) -> DataFrame:
    """Apply ``use(chunk, anchors)`` to all texts, with the sorted repeated anchors that they may hold.

    A few million anchors are sent to every task.  Beyond that each document
    gets only its own, by a join.
    """
    spark = rows.sparkSession
    repeated = stored(repeated, "anchors")
    n = repeated.count()
    if n <= MAX_SHIPPED_ANCHORS:
        known = np.sort(np.fromiter((r["anchor"] for r in repeated.toLocalIterator()), np.int64, n).view(np.uint64))
        shipped = spark.sparkContext.broadcast(known)

        def direct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in chunks(batches, "text"):
                yield from use(chunk, shipped.value)

        return rows.mapInArrow(direct, schema)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, "text"):
            texts, anchors = find(chunk.column("text"))
            yield pa.RecordBatch.from_arrays([pa.array(anchors.view(np.int64)), chunk.column("key").take(pa.array(texts))], names=["anchor", "key"])

    own = rows.select("key", "text").mapInArrow(emit, "anchor long, key long").join(repeated, "anchor").groupBy("key").agg(F.collect_set("anchor").alias("own"))

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, "text"):
            yield from use(chunk, np.unique(chunk.column("own").flatten().to_numpy(zero_copy_only=False).view(np.uint64)))

    return rows.join(own, "key", "left").mapInArrow(joined, schema)


def is_member(values: np.ndarray, sorted_set: np.ndarray) -> np.ndarray:
    """Whether each value is in a sorted array."""
    if not len(sorted_set):
        return np.zeros(len(values), bool)
    places = np.minimum(np.searchsorted(sorted_set, values), len(sorted_set) - 1)
    return sorted_set[places] == values


def merged_runs(starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Maximal stretches covered by windows of ``length`` at sorted ``starts``: begin and end of each."""
    if not len(starts):
        return starts, starts
    gap = np.flatnonzero(np.diff(starts) > length) + 1
    return starts[np.concatenate([[0], gap])], starts[np.concatenate([gap - 1, [len(starts) - 1]])] + length
