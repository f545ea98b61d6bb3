"""Spelling variants: each rare word is tied to a frequent word one edit away.

The vocabulary of all texts is sorted and cut into blocks.  A word is compared
with a block by dynamic programming along the sorted list: neighbours in the
list share the rows of the edit matrix that belong to their common prefix, only
the three cells around the diagonal are kept, and a range of words is skipped as
soon as its common prefix is more than one edit away.  The scan runs for many
words at once, one character deeper at a time.

One edit leaves the first or the second half of a word intact.  The scan of the
sorted list therefore starts inside the range that shares a word's first half,
and a second list, of the words spelled backwards, finds the rest.  Few words
have to visit other blocks than their own, and no pairs are ever shuffled: a
block returns the number of near words and the best of them.

Rules for odd rows: a null or empty text has no words; repeated rows count as
often as they occur; an empty table gives an empty result; no row needs an id.
"""

from __future__ import annotations

import string
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.arrays import spread
from tidewater.llm.storage import stored

WORD = "[A-Za-zÀ-ÿ]+"
MIN_LENGTH = 7
MIN_COUNT = 2
MIN_RATIO = 10
BLOCK_WORDS = 50_000

_SCANNED = 8192
_LAST = chr(0x10FFFF)


def words_of(text: Column) -> Column:
    """All words of a text in order, with A-Z in lower case."""
    return F.regexp_extract_all(F.translate(text, string.ascii_uppercase, string.ascii_lowercase), F.lit(WORD), F.lit(0))


def vocabulary(docs: DataFrame, text_col: str = "text", min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """Words of at least ``min_length`` characters and ``min_count`` occurrences, with their number ``n``."""
    words = docs.select(F.explode(words_of(F.col(text_col))).alias("word")).where(F.length("word") >= min_length)
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)


def intact(length: int) -> int:
    """How many first or last characters a word of this length shares with every word one edit away."""
    return (length - 1) // 2


def may_be_near(word: str, prefix: str) -> bool:
    """Whether some word that begins with ``prefix`` can be within one edit of ``word``."""
    i = next((i for i, (a, b) in enumerate(zip(word, prefix)) if a != b), min(len(word), len(prefix)))
    rest = prefix[i + 1 :]
    return i >= len(prefix) or word.startswith(rest, i + 1) or word.startswith(rest, i) or word.startswith(prefix[i:], i + 1)


def _shared(a: str, b: str) -> str:
    return a[: next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))]


class _Texts:
    """Texts as one array of code points."""

    def __init__(self, texts: list[str]):
        self.chars = np.frombuffer("".join([*texts, "\0"]).encode("utf-32-le"), np.uint32)
        self.lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.starts = np.cumsum(self.lengths) - self.lengths

    def at(self, rows: np.ndarray, place: int) -> np.ndarray:
        """The character at ``place`` of each text, 0 beyond its end."""
        inside = (place >= 0) & (place < self.lengths[rows])
        return np.where(inside, self.chars[np.where(inside, self.starts[rows] + place, 0)], 0)


class SortedList:
    """A sorted list of distinct words that can be scanned for words one edit away."""

    def __init__(self, words: list[str]):
        self.words, self._texts = words, _Texts(words)
        self._common = np.full(len(words), -1)
        same, depth = np.arange(1, len(words)), 0
        while len(same):
            chars = self._texts.at(same, depth)
            equal = (chars == self._texts.at(same - 1, depth)) & (chars > 0)
            self._common[same[~equal]] = depth
            same, depth = same[equal], depth + 1

    def near(self, queries: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places of queries and of listed words that share their first half and are one edit apart."""
        for start in range(0, len(queries), _SCANNED):
            for found, words in self._scan(queries[start : start + _SCANNED]):
                yield found + start, words

    def _scan(self, queries: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        asked = _Texts(queries)
        halves = [q[: intact(len(q))] for q in queries]
        first = np.fromiter((bisect_left(self.words, h) for h in halves), np.int64, len(halves))
        last = np.fromiter((bisect_left(self.words, h + _LAST) for h in halves), np.int64, len(halves))
        begins = np.fromiter(map(len, halves), np.int64, len(halves))
        # Each row of `open` is a query, a range of listed words with a common prefix, and three cells of the
        # edit matrix: that prefix against as many characters of the query less one, as many, and one more.
        empty = np.empty((0, 6), np.int64)
        open_, depth, waiting = empty, 0, np.sort(np.unique(begins[first < last]))
        while len(open_) or len(waiting):
            if not len(open_):
                depth = int(waiting[0])
            if len(waiting) and waiting[0] == depth:
                new = np.flatnonzero((begins == depth) & (first < last))
                ones = np.ones(len(new), np.int64)
                open_ = np.concatenate([open_, np.stack([new, first[new], last[new], ones, ones - 1, ones], 1)])
                waiting = waiting[1:]
            query, low, high = open_[:, 0], open_[:, 1], open_[:, 2]
            ends = self._texts.lengths[low] == depth
            cell = asked.lengths[query] - depth + 1
            near = ends & (cell >= 0) & (cell <= 2)
            near[near] = open_[near, 3 + cell[near]] == 1
            if near.any():
                yield query[near], low[near]
            open_ = self._deeper(asked, query, low + ends, high, open_[:, 3:], depth)
            depth += 1

    def _deeper(self, asked: _Texts, query: np.ndarray, low: np.ndarray, high: np.ndarray, row: np.ndarray, depth: int) -> np.ndarray:
        """Each range cut by its words' next character, with the next row of the edit matrix, where one edit can still do."""
        edges = np.flatnonzero(self._common <= depth)
        begin = np.searchsorted(edges, low)
        parent, place = spread(np.maximum(np.searchsorted(edges, high) - begin, 0))
        part = begin[parent] + place
        starts = edges[part]
        stops = np.append(edges, len(self.words))[part + 1]
        query, row, char = query[parent], row[parent], self._texts.at(starts, depth)
        size = asked.lengths[query]
        left = np.minimum(row[:, 1] + 1, row[:, 0] + (char != asked.at(query, depth - 1)))
        middle = np.minimum(np.minimum(row[:, 2], left) + 1, row[:, 1] + (char != asked.at(query, depth)))
        middle[size < depth + 1] = 2
        right = np.minimum(middle + 1, row[:, 2] + (char != asked.at(query, depth + 1)))
        right[size < depth + 2] = 2
        left[size < depth] = 2
        keep = np.minimum(np.minimum(left, middle), right) <= 1
        return np.stack([query, starts, stops, left, middle, right], 1)[keep]


_NEAR = "word string, n long, n_near long, best_n long, best string"


def _block_matches(own: pa.Table, visits: pa.Table) -> pa.Table:
    """For the words of a block and its visitors: how many listed words are near, and which is the most frequent."""
    if not own.num_rows:
        return pa.table({"word": [], "n": [], "n_near": [], "best_n": [], "best": []}).cast(_arrow_schema())
    own = own.sort_by("key")
    keys, counts, backwards = own["key"].to_pylist(), own["n"].to_numpy(), own["backwards"][0].as_py()
    queries = keys + visits["key"].to_pylist()
    words = [k[::-1] for k in keys] if backwards else keys
    order = np.empty(len(words), np.int64)
    order[sorted(range(len(words)), key=words.__getitem__)] = np.arange(len(words))
    totals, best = np.zeros(len(queries), np.int64), np.full(len(queries), -1)
    for query, word in SortedList(keys).near(queries):
        if backwards:
            # Words that share the first half were found in the list of words spelled forwards.
            fresh = [
                keys[w][: -intact(len(queries[q])) - 1 : -1] != queries[q][: -intact(len(queries[q])) - 1 : -1]
                for q, w in zip(query.tolist(), word.tolist(), strict=True)
            ]
            query, word = query[fresh], word[fresh]
        np.add.at(totals, query, 1)
        both = np.concatenate([query, np.flatnonzero(best >= 0)])
        words_of_both = np.concatenate([word, best[best >= 0]])
        rank = np.lexsort([order[words_of_both], -counts[words_of_both], both])
        top, at = np.unique(both[rank], return_index=True)
        best[top] = words_of_both[rank][at]
    found = best >= 0
    n = np.concatenate([counts, np.zeros(visits.num_rows, np.int64)])
    return pa.table(
        {
            "word": pa.array([q[::-1] for q in queries] if backwards else queries, pa.string()),
            "n": pa.array(n),
            "n_near": pa.array(totals),
            "best_n": pa.array(np.where(found, counts[best], 0), mask=~found),
            "best": pa.array([words[b] if b >= 0 else None for b in best.tolist()], pa.string()),
        }
    )


def _arrow_schema() -> pa.Schema:
    return pa.schema([("word", pa.string()), ("n", pa.int64()), ("n_near", pa.int64()), ("best_n", pa.int64()), ("best", pa.string())])


def near_words(words: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """For each row of ``words`` (``word``, ``n``): the number of words exactly one edit away, and the most frequent one.

    Columns: ``word``, ``n``, ``n_near``, ``best`` and ``best_n`` (null without a near
    word; of equally frequent ones the first in code-point order).  Tasks and
    the driver hold the first and last word of every block, one pair for
    ``block_words`` words.
    """
    sides = words.select(F.explode(F.array(F.lit(False), F.lit(True))).alias("backwards"), "word", "n")
    sides = sides.select("backwards", F.when(F.col("backwards"), F.reverse("word")).otherwise(F.col("word")).alias("key"), "n")
    parts = 2 * words.count() // block_words + 1
    blocks = stored(sides.repartitionByRange(parts, "backwards", "key").select("*", F.spark_partition_id().alias("part")), "spelling-blocks")
    spans = blocks.groupBy("backwards", "part").agg(F.min("key").alias("first"), F.max("key").alias("last")).orderBy("backwards", "first").collect()
    directory = {side: [(r["first"], r["last"], r["part"]) for r in spans if r["backwards"] == side] for side in (False, True)}

    def visiting(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        firsts = {side: [first for first, _, _ in rows] for side, rows in directory.items()}
        lasts = {side: [last for _, last, _ in rows] for side, rows in directory.items()}
        for batch in batches:
            out = []
            for side, key, part in zip(batch["backwards"], batch["key"], batch["part"], strict=True):
                half = key[: intact(len(key))]
                for i in range(bisect_left(lasts[side], half), bisect_right(firsts[side], half + _LAST)):
                    first, last, other = directory[side][i]
                    if other != part and may_be_near(key, _shared(first, last)):
                        out.append((side, other, key))
            yield pd.DataFrame(out, columns=["backwards", "part", "key"])

    visits = blocks.select("backwards", "part", "key").mapInPandas(visiting, "backwards boolean, part int, key string")
    found = blocks.groupBy("backwards", "part").cogroup(visits.groupBy("backwards", "part")).applyInArrow(_block_matches, _NEAR)
    best = F.min(F.when(F.col("best").isNotNull(), F.struct((-F.col("best_n")).alias("less"), "best")))
    found = found.groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), best.alias("top"))
    return found.select("word", "n", "n_near", F.col("top.best").alias("best"), (-F.col("top.less")).alias("best_n"))


def _last_forms(links: DataFrame) -> DataFrame:
    """The last word of each chain of ``word`` and ``form``, doubling the steps taken until none is left."""
    links = stored(links.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "spelling-roots")
    while links.where("moved").limit(1).count():
        further = links.select(F.col("word").alias("root"), F.col("root").alias("_root"))
        links = links.join(further, "root", "left").select(
            "word", F.coalesce("_root", "root").alias("root"), F.col("_root").isNotNull().alias("moved")
        )
        links = stored(links, "spelling-roots")
    return links.select("word", "root")


def spelling_variants(
    docs: DataFrame,
    text_col: str = "text",
    min_length: int = MIN_LENGTH,
    min_count: int = MIN_COUNT,
    min_ratio: int = MIN_RATIO,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Every word of the vocabulary with the frequent word that it is probably a variant of.

    Columns: ``word``; ``form``, its most frequent near word if that occurs
    ``min_ratio`` times as often, else null; ``root``, where the chain of forms
    ends (the word itself without a form); ``n``, ``n_near`` and ``form_n``.
    """
    words = stored(vocabulary(docs, text_col, min_length, min_count), "spelling-words")
    frequent = F.col("best_n") >= min_ratio * F.col("n")
    table = near_words(words, block_words).select(
        "word", F.when(frequent, F.col("best")).alias("form"), "n", "n_near", F.when(frequent, F.col("best_n")).alias("form_n")
    )
    table = stored(table, "spelling-forms")
    roots = _last_forms(table.where("form IS NOT NULL"))
    return table.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
