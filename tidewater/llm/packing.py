"""Packing tokenised documents into sequences of equal length, similar ones side by side.

Each document becomes a vector of a few dimensions: the mean of random
directions given to its tokens.  A Hilbert curve through that space orders the
documents so that neighbours on the curve are similar.  Laid end to end in that
order they form one stream, which is cut every ``sequence_length`` tokens.  Only
the last sequence of the whole corpus can be short.

The stream is never in one place: a document's position follows from running
sums inside key ranges and one total per range.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidewater.llm.arrays import chunks
from tidewater.session import work_dir

SEQUENCE_LENGTH = 4096
END_OF_TEXT = 2
DIMENSIONS = 3
BITS = 16
CACHE_BYTES = 384 << 20
ENTRY_BYTES = 170  # what a remembered word takes besides its own bytes
_MARKS = b"!#$%&*,.:;?@"


def tokenizer_file(folder: str | None = None) -> str:
    """The default vocabulary in ``folder`` (or the folder that TOKENIZER_DIR names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordTokens(dict):
    """Token ids (as bytes) of single words, found once each.

    For tokenizers that lower-case and drop white space, so that a text's ids
    are those of its words in turn.  Plain Latin words go straight to the merge
    model; all others take the tokenizer's whole path.  Words are forgotten when
    they fill ``limit`` bytes: in text without blanks a word can be a sentence.
    """

    def __init__(self, tokenizer: Tokenizer, id_type: type, limit: int = CACHE_BYTES):
        super().__init__()
        self.held, self.limit = 0, limit
        self._whole, self._merge, self._type = tokenizer, tokenizer.model.tokenize, id_type
        self._normal = tokenizer.normalizer.normalize_str
        letters = [chr(c) for c in range(0x80, 0x100) if chr(c).isalpha()]
        self._as_bytes = {ord(c): tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in letters}

    def __missing__(self, word: bytes) -> bytes:
        if b"<" in word:  # it may hold the name of a special token
            return self._keep(word, self._whole.encode(word.decode(), add_special_tokens=False).ids)
        # Accents are joined to letters before case is dropped, and some join only small letters.
        plain = (word if max(word.decode()) >= "\u0300" else word.lower()).rstrip(_MARKS)
        text = plain.decode()
        if plain != word and self._normal(text)[-1:].isalpha():
            tail = word[len(plain) :]
            return self._keep(word, self[plain] + (self[tail] if tail else b""))
        if plain == word and text.isalpha() and max(text) <= "\xff":
            text = text.lower().translate(self._as_bytes)
            return self._keep(word, [t.id for t in self._merge(text)])
        return self._keep(word, self._whole.encode(word.decode(), add_special_tokens=False).ids)

    def _keep(self, word: bytes, ids: list[int] | bytes) -> bytes:
        found = ids if isinstance(ids, bytes) else np.array(ids, self._type).tobytes()
        self.held += len(word) + len(found) + ENTRY_BYTES
        if self.held > self.limit:
            self.clear()
            self.held = len(word) + len(found) + ENTRY_BYTES
        self[word] = found
        return found


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place on a Hilbert curve of each row of coordinates in [0, 2**bits)."""
    axes = [points[:, i].astype(np.int64) for i in range(points.shape[1])]
    for level in reversed(range(1, bits)):
        bit, below = 1 << level, (1 << level) - 1
        for i, axis in enumerate(axes):
            turned = (axis & bit) != 0
            swapped = np.where(turned, 0, (axes[0] ^ axis) & below)
            axes[0] = np.where(turned, axes[0] ^ below, axes[0] ^ swapped)
            if i:
                axes[i] = axis ^ swapped
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    flips = np.zeros_like(axes[0])
    for level in range(1, bits):
        flips ^= np.where(axes[-1] & (1 << level), (1 << level) - 1, 0)
    keys = np.zeros_like(axes[0])
    for level in reversed(range(bits)):
        for axis in axes:
            keys = (keys << 1) | (((axis ^ flips) >> level) & 1)
    return keys


def tokenized(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokens of every text with the end-of-text id, and the document's place on the curve.

    Columns: ``id_col``, ``curve_key``, ``n_tokens`` and ``tokens`` (unsigned
    integers, two bytes each if the vocabulary allows).  A null text has only
    the end-of-text id.
    """
    with open(vocabulary, encoding="utf-8") as file:
        model = file.read()
    size = Tokenizer.from_str(model).get_vocab_size()
    id_type = np.uint16 if size <= 2**16 else np.uint32
    id_kind = docs.schema[id_col].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordTokens(Tokenizer.from_str(model), id_type)
        directions = np.random.default_rng(7).standard_normal((size, DIMENSIONS)).astype(np.float32)
        end = np.array([END_OF_TEXT], id_type).tobytes()
        for chunk in chunks(batches, "text"):
            found = [b"".join(map(words.__getitem__, (text or "").encode().split())) + end for text in chunk.column("text").to_pylist()]
            ids = [np.frombuffer(x, id_type) for x in found]
            means = np.array([directions[x].mean(axis=0) for x in ids])
            cells = ((np.arctan(means * 8) / np.pi + 0.5) * (2**BITS - 1)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [chunk.column("id"), pa.array(hilbert_keys(cells)), pa.array([len(x) for x in ids], pa.int64()), pa.array(found, pa.binary())],
                names=[id_col, "curve_key", "n_tokens", "tokens"],
            )

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(encode, f"`{id_col}` {id_kind}, curve_key long, n_tokens long, tokens binary")


def running_starts(rows: DataFrame, order: list[str], size: str) -> DataFrame:
    """``rows`` with ``start``: the sum of ``size`` over all rows that come before in ``order``.

    ``order`` must tell all rows apart.  Rows are sorted in ranges; only one
    total per range reaches the driver.
    """
    spark = rows.sparkSession
    folder = work_dir(spark, "ranges")
    rows.repartitionByRange(*order).withColumn("range", F.spark_partition_id()).write.parquet(folder)
    ranged = spark.read.parquet(folder)
    totals = sorted((r["range"], r["total"]) for r in ranged.groupBy("range").agg(F.sum(size).alias("total")).collect())
    firsts = [0, *accumulate(total for _, total in totals)]
    before = spark.createDataFrame([(r, first) for (r, _), first in zip(totals, firsts, strict=False)], "range int, first long")
    inside = Window.partitionBy("range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranged.withColumn("within", F.coalesce(F.sum(size).over(inside), F.lit(0)))
        .join(F.broadcast(before), "range")
        .withColumn("start", F.col("first") + F.col("within"))
        .drop("range", "first", "within")
    )


def pack_documents(
    docs: DataFrame, vocabulary: str, sequence_length: int = SEQUENCE_LENGTH, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Sequences of ``sequence_length`` tokens, given as the pieces of documents they hold.

    Columns: ``id_col``; ``start``, the piece's first token within its document;
    ``length``; ``ids_crc32``, a checksum of its ids as little-endian unsigned
    32-bit numbers; ``doc_tokens``; ``sequence_id``; ``offset`` within the
    sequence; and ``tokens``, the ids themselves as unsigned integers.  Every
    row is packed, repeated ones and those without an id too.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "tokens")
    tokenized(docs, vocabulary, id_col, text_col).withColumn("row", F.monotonically_increasing_id()).write.parquet(folder)
    tokens = spark.read.parquet(folder)
    starts = running_starts(tokens.select("curve_key", "row", "n_tokens"), ["curve_key", "row"], "n_tokens").select("row", "start")
    id_kind = docs.schema[id_col].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces: list[tuple] = []
            columns = [batch.column(c).to_pylist() for c in (id_col, "start", "n_tokens", "tokens")]
            for doc, first, count, data in zip(*columns, strict=True):
                ids = np.frombuffer(data, np.uint16 if len(data) == 2 * count else np.uint32)
                done = 0
                while done < count:
                    sequence, offset = divmod(first + done, sequence_length)
                    piece = ids[done : done + sequence_length - offset]
                    pieces.append((doc, done, len(piece), zlib.crc32(piece.astype("<u4").tobytes()), count, sequence, offset, piece.tobytes()))
                    done += len(piece)
            if pieces:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*pieces, strict=True), kinds, strict=True)], names=names)

    names = [id_col, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "tokens"]
    arrow_id = pa.string() if id_kind == "string" else pa.int64()
    kinds = [arrow_id, *[pa.int64()] * 6, pa.binary()]
    schema = f"`{id_col}` {'string' if id_kind == 'string' else 'long'}, " + ", ".join(f"`{n}` long" for n in names[1:-1]) + ", tokens binary"
    return tokens.join(starts, "row").select(id_col, "start", "n_tokens", "tokens").mapInArrow(cut, schema)
