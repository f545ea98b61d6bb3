"""A text quality score learned from labelled documents.

Every text is described by a few statistics (lengths, shares of character
classes, repetition).  Random Fourier features turn them into a space in which
a linear fit behaves like one with a Gaussian kernel.  Each partition sums its
part of the ridge normal equations, so fitting reads any number of examples and
only the sums reach the driver.  The raw scores are then made probabilities by
an isotonic fit on examples set aside for that.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.arrays import chunks, spread, text_bytes, word_hashes, words
from tidewater.session import work_dir

FEATURES = 384
WIDTH = 4.0
RIDGE = 1e-3
CALIBRATION_PARTS = 5
CALIBRATION_BINS = 1000
_CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b".,;:?", b"!", b"\n", b"#$%&*@^~", b"|/\\<>{}[]()=_+-", b" \t"]


def _ratio(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return part / np.maximum(whole, 1)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of statistics per text; a null text is an empty one."""
    data, offsets = text_bytes(texts)
    sizes = np.diff(offsets)
    sums = np.zeros(len(data) + 1, np.int64)
    columns = [np.log1p(sizes)]
    for members in [*_CLASSES, bytes(range(128, 256))]:
        chosen = np.zeros(256, bool)
        chosen[np.frombuffer(members, np.uint8)] = True
        np.cumsum(chosen[data], out=sums[1:])
        columns.append(_ratio(np.diff(sums[offsets]), sizes))
    starts, ends, firsts = words(data, offsets)
    counts = np.diff(firsts)
    columns.append(np.log1p(counts))
    if len(starts):
        lengths = (ends - starts).astype(float)
        upper = (data[starts] >= 65) & (data[starts] <= 90)
        last = data[ends - 1]
        letters_end = ((last | 32) >= 97) & ((last | 32) <= 122) | (last >= 128)
        hashes = word_hashes(data, starts, ends, lower_case=True)
        text_of, place = spread(counts)
        same_as_last = np.zeros(len(hashes), bool)
        same_as_last[1:] = (hashes[1:] == hashes[:-1]) & (place[1:] > 0)
        pairs = hashes.copy()
        pairs[:-1] ^= hashes[1:] * np.uint64(3)
        per_word = [lengths, lengths**2, upper, ~letters_end, lengths <= 3, same_as_last, _firsts(text_of, hashes), _firsts(text_of, pairs)]
        for values in per_word:
            total = np.concatenate([[0.0], np.cumsum(values, dtype=float)])
            columns.append(_ratio(total[firsts[1:]] - total[firsts[:-1]], counts))
        columns[-7] = np.sqrt(np.maximum(columns[-7] - columns[-8] ** 2, 0))
    else:
        columns += [np.zeros(len(sizes))] * 8
    return np.column_stack(columns)


def _firsts(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Marks the first of each distinct value within its group."""
    order = np.lexsort((values, groups))
    first = np.ones(len(values), bool)
    first[order[1:]] = (values[order[1:]] != values[order[:-1]]) | (groups[order[1:]] != groups[order[:-1]])
    return first


def statistics_table(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``statistics`` (64-bit floats as bytes) of every whole text, written and reread."""
    id_kind = docs.schema[id_col].dataType.simpleString()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, "text"):
            rows = [row.tobytes() for row in text_statistics(chunk.column("text"))]
            yield pa.RecordBatch.from_arrays([chunk.column("id"), pa.array(rows, pa.binary())], names=[id_col, "statistics"])

    folder = work_dir(docs.sparkSession, "statistics")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows.mapInArrow(describe, f"`{id_col}` {id_kind}, statistics binary").write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def _matrix(rows: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(rows.to_pylist()), np.float64).reshape(len(rows), -1)


def _summed(rows: DataFrame, parts) -> np.ndarray:
    """Sum of ``parts(statistics, labels)``, a matrix, over all batches of labelled rows.

    Each partition sends one copy of the matrix, row by row, and Spark adds them up.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            if batch.num_rows:
                total = total + parts(_matrix(batch.column("statistics")), batch.column("label").to_numpy(zero_copy_only=False).astype(float))
        if not isinstance(total, float):
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int64()), pa.array([r.tobytes() for r in total])], names=["row", "part"])

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"row": group["row"].iloc[:1], "part": [sum(np.frombuffer(p) for p in group["part"]).tobytes()]})

    sums = rows.mapInArrow(add, "row long, part binary").groupBy("row").applyInPandas(merge, "row long, part binary")
    return np.array([np.frombuffer(r["part"]) for r in sums.orderBy("row").collect()])


@dataclass
class QualityModel:
    """A fitted score; arrays of fixed size, whatever the number of examples."""

    center: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw_levels: np.ndarray
    calibrated: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        waves = np.cos((statistics - self.center) / self.scale @ self.directions + self.phases)
        return np.hstack([waves * np.sqrt(2 / len(self.phases)), np.ones((len(waves), 1))])

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return np.clip(self.features(statistics) @ self.weights, 0, 1)

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(statistics), self.raw_levels, self.calibrated)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The rising sequence nearest to ``values`` (weighted least squares), by pooling neighbours that fall."""
    pools: list[list[float]] = []
    for value, weight in zip(values, weights, strict=True):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            value, weight, n = pools.pop()
            last = pools[-1]
            last[0] = (last[0] * last[1] + value * weight) / (last[1] + weight)
            last[1] += weight
            last[2] += n
    return np.concatenate([[p[0]] * int(p[2]) for p in pools])


def fit_quality(statistics: DataFrame, examples: DataFrame, id_col: str = "doc_id", label_col: str = "quality", seed: int = 11) -> QualityModel:
    """Fit the score to ``examples`` (``id_col`` and a label of 0 or 1).

    All examples are used: four fifths for the fit, the rest for calibration.
    Rows without id or label are ignored.  Without examples of both labels the
    score is their mean, or a half without any.
    """
    labelled = statistics.join(
        examples.select(F.col(id_col).alias("example_id"), F.col(label_col).cast("double").alias("label")).where("label IS NOT NULL").dropDuplicates(),
        F.col(id_col) == F.col("example_id"),
    ).select("statistics", "label", (F.pmod(F.xxhash64(F.lit(seed), "example_id"), F.lit(CALIBRATION_PARTS)) == 0).alias("aside"))
    folder = work_dir(statistics.sparkSession, "examples")
    labelled.write.parquet(folder)
    labelled = statistics.sparkSession.read.parquet(folder)

    moments = _summed(labelled, lambda x, y: np.vstack([np.full(x.shape[1], len(x)), np.full(x.shape[1], y.sum()), x.sum(0), (x**2).sum(0)]))
    if not len(moments):
        width = text_statistics(pa.array([""])).shape[1]
        moments = np.vstack([np.ones(width), np.full(width, 0.5), np.zeros((2, width))])
    n, positive, total, squares = moments
    center = total / n
    scale = np.sqrt(np.maximum(squares / n - center**2, 0)) + 1e-3
    random = np.random.default_rng(seed)
    directions = random.standard_normal((len(center), FEATURES)) / WIDTH
    phases = random.uniform(0, 2 * np.pi, FEATURES)
    mean = positive[0] / n[0]
    constant = np.append(np.zeros(FEATURES), mean)
    model = QualityModel(center, scale, directions, phases, constant, np.array([0.0, 1.0]), np.array([mean, mean]))
    if mean in (0, 0.5, 1) and not labelled.where("label > 0 AND NOT aside").limit(1).count():
        return model

    def normal_equations(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        z = model.features(x)
        return np.hstack([z.T @ z, (z.T @ y)[:, None]])

    sums = _summed(labelled.where("NOT aside"), normal_equations)
    if not len(sums):
        return model
    gram = sums[:, :-1]
    model.weights = np.linalg.solve(gram + RIDGE * gram[-1, -1] / FEATURES * np.eye(len(gram)), sums[:, -1])

    def by_level(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        level = (model.raw(x) * CALIBRATION_BINS).astype(int)
        return np.column_stack([np.bincount(level, minlength=CALIBRATION_BINS + 1), np.bincount(level, y, CALIBRATION_BINS + 1)]).astype(float)

    levels = _summed(labelled.where("aside"), by_level)
    if len(levels):
        used = np.flatnonzero(levels[:, 0])
        counts, hits = levels[used].T
        model.raw_levels, model.calibrated = used / CALIBRATION_BINS, isotonic(hits / counts, counts)
    return model


def score_quality(statistics: DataFrame, model: QualityModel, id_col: str = "doc_id") -> DataFrame:
    """``id_col`` and ``score`` (0 to 1, higher: better) of every row of ``statistics_table``."""
    id_kind = statistics.schema[id_col].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([batch.column(id_col), pa.array(model.score(_matrix(batch.column("statistics"))))], names=[id_col, "score"])

    return statistics.select(id_col, "statistics").mapInArrow(score, f"`{id_col}` {id_kind}, score double")


def keep_good(docs: DataFrame, model: QualityModel, threshold: float = 0.5, text_col: str = "text") -> DataFrame:
    """The documents whose score reaches ``threshold``, all columns as they came."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, text_col):
            yield chunk.filter(pa.array(model.score(text_statistics(chunk.column(text_col))) >= threshold))

    return docs.mapInArrow(choose, docs.schema)
