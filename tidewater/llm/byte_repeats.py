"""Repeated byte strings, found by sorting suffixes one bucket at a time.

Two equal strings of ``length`` bytes have the same anchor at the same offset,
so only text around repeated anchors is sorted, and each anchor's text is in one
bucket.  A bucket is laid out so that anchors fall on a grid of eight bytes.
The grid is the cover sample: its suffixes are ranked first, by doubling the
compared length, and a long tie between any two suffixes is then settled by the
rank at the next grid place and the few bytes before it.  Comparisons are exact
and memory follows the bucket, not the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.anchors import is_member, merged_runs, repeated_anchors, text_key, window_anchors, window_starts, with_repeated_anchors
from tidewater.llm.arrays import RollingHash, byte_codes, chunks, spread, text_bytes
from tidewater.llm.storage import stored
from tidewater.operators.joins import broadcast_if_small

LENGTH = 200
SEED_BYTES = 24
GRID = 8
BUCKET_BYTES = 4 << 20


def _anchored_windows(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, RollingHash]:
    """Neighbouring windows with one anchor, as groups: anchor hash and place, first and last window; the batch's bytes, text starts and hashes."""
    data, offsets = text_bytes(texts)
    gram = min(SEED_BYTES, length)
    places = np.arange(max(len(data) - gram + 1, 0))
    rolling = RollingHash(byte_codes()[data])
    grams = rolling.ranges(places, places + gram)
    windows = window_starts(offsets, length)
    anchors = window_anchors(grams, length - gram + 1)[windows] if len(windows) else windows
    begins = np.ones(len(windows), bool)
    begins[1:] = (anchors[1:] != anchors[:-1]) | (np.diff(windows) != 1)
    first = np.flatnonzero(begins)
    last = np.concatenate([first[1:], [len(windows)]])[: len(first)] - 1
    return grams[anchors[first]], anchors[first], windows[first], windows[last], data, offsets, rolling


def _ranks(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Rank of each pair in sorted order; equal pairs have equal ranks."""
    order = np.lexsort((right, left))
    new = np.zeros(len(left), np.int64)
    new[1:] = (left[order[1:]] != left[order[:-1]]) | (right[order[1:]] != right[order[:-1]])
    ranks = np.empty(len(left), np.int64)
    ranks[order] = np.cumsum(new)
    return ranks


def _shifted(ranks: np.ndarray, step: int) -> np.ndarray:
    return np.concatenate([ranks[step:], np.full(min(step, len(ranks)), -1)])


def repeated_in_bucket(pieces: list[bytes], anchor_at: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """Windows of ``length`` bytes that occur twice or more among ``pieces``: piece number and place in it.

    ``anchor_at`` is the anchor's place in each piece; equal windows must have
    their anchors at equal offsets.  ``length`` is a multiple of the grid.
    """
    sizes = np.array([len(p) for p in pieces])
    pad = -anchor_at % GRID
    slots = (pad + sizes + GRID) // GRID * GRID
    bases = np.cumsum(slots) - slots + pad
    text = np.frombuffer(b"".join(b"\0" * a + p + b"\0" * (s - a - len(p)) for p, a, s in zip(pieces, pad, slots, strict=True)) + b"\0" * GRID, np.uint8)

    blocks = length // GRID - 1
    grid = text[: len(text) // GRID * GRID].view("<u8")
    ranked, size = _ranks(grid, np.zeros(len(grid), np.int8)), 1
    covered, done = None, 0
    while size <= blocks:
        if blocks & size:
            covered = ranked if covered is None else _ranks(covered, _shifted(ranked, done))
            done += size
        ranked, size = _ranks(ranked, _shifted(ranked, size)), size * 2

    piece, place = spread(np.maximum(sizes - length + 1, 0))
    starts = bases[piece] + place
    before_grid = -starts % GRID
    eight = np.lib.stride_tricks.sliding_window_view(text, GRID)
    head = np.ascontiguousarray(eight[starts]).view("<u8")[:, 0]
    tail = np.ascontiguousarray(eight[starts + length - GRID]).view("<u8")[:, 0]
    low = (np.uint64(1) << (before_grid.astype(np.uint64) * np.uint64(8))) - np.uint64(1)
    edges = (head & low) | (tail & ~low)
    middle = covered[(starts + before_grid) // GRID] * GRID + before_grid
    order = np.lexsort((edges, middle))
    same = (edges[order[1:]] == edges[order[:-1]]) & (middle[order[1:]] == middle[order[:-1]])
    repeated = np.zeros(len(starts), bool)
    repeated[order[1:]] |= same
    repeated[order[:-1]] |= same
    return piece[repeated], place[repeated]


def repeated_strings(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Maximal stretches covered by strings of ``length`` bytes that start anywhere else too, in this document or another.

    Columns: ``key`` (see ``text_key``) and ``starts``, ``ends``: byte positions
    in the UTF-8 text, in order.  Documents without any are absent.
    """
    if length % GRID or length <= GRID:
        raise ValueError(f"length must be a multiple of {GRID} above it")
    rows = docs.select(F.lit(0).cast("long").alias("id"), text_key(id_col, text_col).alias("key"), F.col(text_col).alias("text"))

    def find(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        hashes, places, _, _, _, offsets, _ = _anchored_windows(texts, length)
        return np.searchsorted(offsets, places, side="right") - 1, hashes

    def cut_out(chunk: pa.RecordBatch, anchors: np.ndarray) -> Iterator[pa.RecordBatch]:
        hashes, places, first, last, data, offsets, rolling = _anchored_windows(chunk.column("text"), length)
        near = is_member(hashes, anchors)
        hashes, places, first, last = hashes[near], places[near], first[near], last[near]
        owners = np.searchsorted(offsets, places, side="right") - 1
        # Pieces found twice in this batch are repeated for certain: one of them goes on, for others to be compared with.
        _, sent, which, found = np.unique(rolling.ranges(first, last + length), return_index=True, return_inverse=True, return_counts=True)
        again = found[which] > 1
        starts, ends, of = first[again], last[again] + length, owners[again]
        opens = np.ones(len(starts), bool)
        opens[1:] = (starts[1:] > ends[:-1]) | (of[1:] != of[:-1])
        closes = np.append(opens[1:], True)[: len(opens)]
        settled = pa.array(of[opens])
        whole = data.tobytes()
        nothing = pa.nulls(len(settled))
        yield pa.RecordBatch.from_arrays(
            [
                pa.concat_arrays([pa.array(hashes[sent].view(np.int64)), nothing.cast(pa.int64())]),
                pa.concat_arrays([chunk.column("key").take(pa.array(owners[sent])), chunk.column("key").take(settled)]),
                pa.array(np.concatenate([(first - offsets[owners])[sent], starts[opens] - offsets[of[opens]]])),
                pa.concat_arrays([pa.nulls(len(sent)).cast(pa.int64()), pa.array(ends[closes] - offsets[of[opens]])]),
                pa.concat_arrays([pa.array((places - first)[sent].astype(np.int32)), nothing.cast(pa.int32())]),
                pa.array([*(whole[a : b + length] for a, b in zip(first[sent], last[sent], strict=True)), *[None] * len(settled)], pa.binary()),
            ],
            names=["anchor", "key", "start", "end", "anchor_at", "piece"],
        )

    anchors = repeated_anchors(rows, find, False)
    schema = "anchor long, key long, start long, end long, anchor_at int, piece binary"
    pieces = stored(with_repeated_anchors(rows, anchors, find, cut_out, schema), "pieces")

    def settle(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows).combine_chunks()
        piece, place = repeated_in_bucket(table["piece"].to_pylist(), table["anchor_at"].to_numpy().astype(np.int64), length)
        bounds = np.searchsorted(piece, np.arange(len(table) + 1))
        found = np.flatnonzero(np.diff(bounds))
        firsts = table["start"].to_numpy()
        spans = [merged_runs(firsts[i] + place[bounds[i] : bounds[i + 1]], length) for i in found]
        counts = np.array([len(a) for a, _ in spans], np.int64)
        ends = [np.concatenate([s[i] for s in spans]) if spans else np.zeros(0, np.int64) for i in (0, 1)]
        keys = table["key"].combine_chunks().take(pa.array(np.repeat(found, counts)))
        return pa.RecordBatch.from_arrays([keys if isinstance(keys, pa.Array) else keys.combine_chunks(), *map(pa.array, ends)], names=["key", "start", "end"])

    def by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            anchors = batch.column("anchor").to_numpy()
            if held and sum(b.nbytes for b in held) >= BUCKET_BYTES:
                same = int(np.searchsorted(anchors != held[-1].column("anchor")[-1].as_py(), True))
                held.append(batch.slice(0, same))
                if same == batch.num_rows:
                    continue
                yield settle(held)
                held, batch = [], batch.slice(same)
            held.append(batch)
        if held:
            yield settle(held)

    open_pieces = pieces.where("piece IS NOT NULL").select("anchor", "key", "start", "anchor_at", "piece")
    spans = open_pieces.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(by_bucket, "key long, start long, end long")
    spans = spans.union(pieces.where("piece IS NULL").select("key", "start", "end"))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts, ends = [], []
            for spans in batch.column("spans").to_pylist():
                begin, end = [], []
                for span in sorted((s["start"], s["end"]) for s in spans):
                    if end and span[0] <= end[-1]:
                        end[-1] = max(end[-1], span[1])
                    else:
                        begin.append(span[0])
                        end.append(span[1])
                starts.append(begin)
                ends.append(end)
            kind = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(starts, kind), pa.array(ends, kind)], names=["key", "starts", "ends"])

    return (
        spans.groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("spans")).mapInArrow(merge, "key long, starts array<long>, ends array<long>")
    )


def without_repeats(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's bytes without its repeated stretches.

    Columns: ``id_col``, ``n_bytes``, ``n_removed``, ``n_spans`` (stretches
    removed) and ``kept`` (binary: a cut may split a character).  A null text is
    an empty one.
    """
    id_kind = docs.schema[id_col].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, "text"):
            rows = []
            for text, starts, ends in zip(*[chunk.column(c).to_pylist() for c in ("text", "starts", "ends")], strict=True):
                data = (text or "").encode()
                stays = zip([0, *(ends or ())], [*(starts or ()), len(data)], strict=True)
                kept = b"".join(data[a:b] for a, b in stays)
                rows.append((len(data), len(data) - len(kept), len(starts or ()), kept))
            sizes, removed, spans, kept = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [chunk.column("id"), *[pa.array(x, pa.int64()) for x in (sizes, removed, spans)], pa.array(kept, pa.binary())],
                names=[id_col, "n_bytes", "n_removed", "n_spans", "kept"],
            )

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), text_key(id_col, text_col).alias("key"))
    repeated = stored(repeated_strings(docs, length, id_col, text_col), "repeats")
    return rows.join(broadcast_if_small(repeated), "key", "left").select("id", "text", "starts", "ends").mapInArrow(
        cut, f"`{id_col}` {id_kind}, n_bytes long, n_removed long, n_spans long, kept binary"
    )
