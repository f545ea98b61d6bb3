"""Language identification by compression.

Text compresses best with a dictionary of its own language.  Each language gets
a dictionary of plain sample text; a document is compressed whole with each of
them, and the smallest result names its language.  If the runner-up is nearly
as small, the document can be rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.arrays import chunks

SAMPLE_DOCUMENTS = 128
LEVEL = 3
UNKNOWN = "und"


def plain_words(text: Column) -> Column:
    """The text's letters, with their vowel signs and accents, in lower case and all else as single blanks: case and markup say nothing of a language."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}]+", " ")


def language_samples(
    examples: DataFrame, documents: int = SAMPLE_DOCUMENTS, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
) -> dict[str, bytes]:
    """Dictionary text of each language in ``examples``.

    The sample is bounded by rows: at most ``documents`` seeded choices per
    language, each taken whole.  Rows without a letter or language are left out,
    and repeated texts count once.  Longer texts come first, as the compressor
    knows the end of a large dictionary best.
    """
    order = Window.partitionBy("lang").orderBy("place", "id")
    chosen = (
        examples.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
        .select(F.col(lang_col).alias("lang"), F.xxhash64(F.lit(1), id_col, text_col).alias("place"), F.col(id_col).alias("id"), plain_words(F.col(text_col)).alias("words"))
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= documents)
    )
    samples: dict[str, set[bytes]] = {}
    for row in chosen.select("lang", "words").toLocalIterator():
        samples.setdefault(row["lang"], set()).add(row["words"].encode())
    return {lang: b"\n".join(sorted(texts, key=lambda t: (-len(t), t))) for lang, texts in samples.items()}


def identify_languages(
    docs: DataFrame, samples: dict[str, bytes], min_margin: float = 0.0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The language of every whole text.

    Columns: ``id_col``, ``lang_pred`` and ``score``: how much smaller the best
    result is than the runner-up, relative to the saving over the worst (0 to
    1).  Texts without a letter, and those whose lead over the runner-up is
    below ``min_margin`` of its size, are ``UNKNOWN``; the former score 0.
    """
    languages = sorted(samples)
    id_kind = docs.schema[id_col].dataType.simpleString()

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = []
        for lang in languages:
            words = zstandard.ZstdCompressionDict(samples[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(level=LEVEL)
            compressors.append(zstandard.ZstdCompressor(dict_data=words, write_content_size=False).compress)
        for chunk in chunks(batches, "text"):
            found, scores = [], []
            for text, has_letter in zip(chunk.column("text").to_pylist(), chunk.column("has_letter").to_pylist(), strict=True):
                if not has_letter or not languages:
                    found.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                data = text.encode()
                sizes = sorted((len(compress(data)), lang) for compress, lang in zip(compressors, languages, strict=True))
                (best, lang), (second, _), (worst, _) = sizes[0], sizes[min(1, len(sizes) - 1)], sizes[-1]
                narrow = len(sizes) > 1 and second - best < min_margin * second
                found.append(UNKNOWN if narrow else lang)
                scores.append((second - best) / (worst - best) if worst > best else 1.0 / len(sizes))
            yield pa.RecordBatch.from_arrays([chunk.column("id"), pa.array(found), pa.array(scores)], names=[id_col, "lang_pred", "score"])

    rows = docs.select(
        F.col(id_col).alias("id"), plain_words(F.col(text_col)).alias("text"), F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)).alias("has_letter")
    )
    return rows.mapInArrow(classify, f"`{id_col}` {id_kind}, lang_pred string, score double")
