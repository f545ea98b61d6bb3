"""Repeated passages: word runs that an earlier document has already.

Documents are searched around the anchors that documents with different ids
share.  Every run of ``length`` words there is hashed, and it is repeated if it
starts in a document with a smaller id too; neighbouring runs merge into maximal
passages.  Hashes have 96 bits, so different runs do not meet.  They are grouped
by Spark, and a passage found in a third of all documents is counted where it is
read and never listed pair by pair: the few runs that common are sent to every
task, and only rarer ones are joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.anchors import is_member, merged_runs, repeated_anchors, text_key, window_anchors, window_starts, with_repeated_anchors
from tidewater.llm.arrays import RollingHash, chunks, text_bytes, mixed, word_hashes, words
from tidewater.llm.storage import stored
from tidewater.operators.joins import broadcast_if_small

LENGTH = 13
SEED_WORDS = 5

# A run is common if it makes up more than one part in so many of all runs; there can't be more common runs than that.
COMMON_PART = 10_000


def _anchored_windows(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All windows of a batch: first word, text number, anchor hash; the words' hashes; and where each text begins."""
    data, offsets = text_bytes(texts)
    starts, ends, firsts = words(data, offsets)
    hashes = word_hashes(data, starts, ends)
    rolling = RollingHash(hashes)
    gram = min(SEED_WORDS, length)
    places = np.arange(max(len(starts) - gram + 1, 0))
    grams = rolling.ranges(places, places + gram)
    windows = window_starts(firsts, length)
    anchors = grams[window_anchors(grams, length - gram + 1)[windows]] if len(windows) else np.zeros(0, np.uint64)
    return windows, np.searchsorted(firsts, windows, side="right") - 1, anchors, hashes, firsts


def repeated_passages(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Maximal passages covered by runs of ``length`` words that also start in a document with a smaller id.

    Columns: ``id``, ``key`` (see ``text_key``) and ``starts``, ``ends``: word numbers of
    each passage, in order.  Documents without any are absent, and so are those
    without an id, which is neither smaller nor larger than others.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), text_key(id_col, text_col).alias("key"), F.col(text_col).alias("text")).where("id IS NOT NULL")

    def find(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        _, owners, anchors, _, _ = _anchored_windows(texts, length)
        new = np.ones(len(anchors), bool)
        new[1:] = (anchors[1:] != anchors[:-1]) | (owners[1:] != owners[:-1])
        return owners[new], anchors[new]

    def extend(chunk: pa.RecordBatch, seeds: np.ndarray) -> Iterator[pa.RecordBatch]:
        windows, owners, anchors, hashes, firsts = _anchored_windows(chunk.column("text"), length)
        near = is_member(anchors, seeds)
        windows, owners = windows[near], owners[near]
        of = pa.array(owners)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(RollingHash(hashes).ranges(windows, windows + length).view(np.int64)),
                pa.array(RollingHash(mixed(~hashes)).ranges(windows, windows + length).astype(np.uint32).view(np.int32)),
                chunk.column("id").take(of),
                chunk.column("key").take(of),
                pa.array((windows - firsts[owners]).astype(np.int32)),
            ],
            names=["run", "check", "id", "key", "word"],
        )

    seeds = repeated_anchors(rows, find, True)
    runs = stored(with_repeated_anchors(rows, seeds, find, extend, "run long, check int, id long, key long, word int"), "runs")
    run = ["run", "check"]
    ids = runs.groupBy(run).agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"), F.count(F.lit(1)).alias("n"))
    first = stored(ids.where("first_id < last_id").select(*run, "first_id", "n"), "first")
    common = F.broadcast(first.where(F.col("n") > runs.count() / COMMON_PART))
    found = runs.join(common, run).unionByName(runs.join(common, run, "left_anti").join(first, run))
    later = found.where("first_id < id").groupBy("id", "key").agg(F.collect_set("word").alias("words"))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [merged_runs(np.sort(w.values.to_numpy()), length) for w in batch.column("words")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("key"), *[pa.array([s[i] for s in spans], pa.list_(pa.int32())) for i in (0, 1)]],
                names=["id", "key", "starts", "ends"],
            )

    return later.mapInArrow(merge, "id long, key long, starts array<int>, ends array<int>")


def without_passages(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's text without its repeated passages.

    Columns: ``id_col``, ``n_words``, ``n_removed`` and ``kept``, the remaining
    words joined by blanks.  A null or blank text has no words.
    """
    passages = stored(repeated_passages(docs, length, id_col, text_col), "passages")
    id_kind = docs.schema[id_col].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, "text"):
            totals, removed, kept = [], [], []
            for text, starts, ends in zip(*[chunk.column(c).to_pylist() for c in ("text", "starts", "ends")], strict=True):
                found = (text or "").encode().split()
                left, done = [], 0
                for start, end in zip(starts or (), ends or (), strict=True):
                    left += found[done:start]
                    done = end
                left += found[done:]
                totals.append(len(found))
                removed.append(len(found) - len(left))
                kept.append(b" ".join(left).decode())
            yield pa.RecordBatch.from_arrays(
                [chunk.column("id"), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                names=[id_col, "n_words", "n_removed", "kept"],
            )

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), text_key(id_col, text_col).alias("key"))
    return rows.join(broadcast_if_small(passages), ["id", "key"], "left").select("id", "text", "starts", "ends").mapInArrow(
        cut, f"`{id_col}` {id_kind}, n_words long, n_removed long, kept string"
    )
