"""Text batches as NumPy arrays: words, rolling hashes and size-bounded chunks.

Python tasks receive Arrow batches.  These helpers view the text of a whole
chunk of rows as one byte array, so that words and hashes are found by array
operations instead of a loop over rows.  Chunks are bounded by bytes, because
a batch may hold very long texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C15
_SPACES = [0x20, *range(0x09, 0x0E)]


def chunks(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches whose ``column`` holds about ``max_bytes`` of text, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column(column))
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield batch.slice(start, end - start)
            start = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts; a null text is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offset_buffer, data_buffer = texts.buffers()
    if offset_buffer is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each run of non-space bytes, and the first word of each text.

    Spaces are the ASCII ones (blank, tab, line feed, vertical tab, form feed,
    carriage return); no word crosses two texts.  The third array has one entry
    more than there are texts.
    """
    is_space = np.zeros(256, bool)
    is_space[_SPACES] = True
    inside = ~is_space[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = inside[edges]
    edges = offsets[1:][offsets[1:] > 0] - 1
    ends[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def byte_codes(lower_case: bool = False) -> np.ndarray:
    """A random 64-bit number for each byte value; A-Z count as a-z if ``lower_case``."""
    codes = np.random.default_rng(20_240_607).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    if lower_case:
        codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    return codes


def powers(base: int, n: int) -> np.ndarray:
    """1, base, base**2, ... modulo 2**64."""
    out = np.ones(max(n, 1), np.uint64)
    done = 1
    while done < len(out):
        more = min(done, len(out) - done)
        out[done : done + more] = out[:more] * np.uint64(pow(base, done, 2**64))
        done += more
    return out


def mixed(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers so that every bit depends on all others (a bijection)."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


class RollingHash:
    """Hashes of any sub-range of a number sequence in constant time each."""

    def __init__(self, codes: np.ndarray):
        n = len(codes)
        self._sums = np.zeros(n + 1, np.uint64)
        np.cumsum(codes * powers(_BASE, n)[:n], out=self._sums[1:])
        self._back = powers(pow(_BASE, -1, 2**64), n + 1)

    def ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One scattered 64-bit hash for each range [start, end)."""
        return mixed((self._sums[ends] - self._sums[starts]) * self._back[starts])


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower_case: bool = False) -> np.ndarray:
    """A 64-bit hash of each word."""
    return RollingHash(byte_codes(lower_case)[data]).ranges(starts, ends)


def spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For groups of ``counts`` members: each member's group and its place within it."""
    groups = np.repeat(np.arange(len(counts)), counts)
    return groups, np.arange(len(groups)) - np.repeat(np.cumsum(counts) - counts, counts)
