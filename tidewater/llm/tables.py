"""Jobs over a folder of input tables: each applies one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import byte_repeats, exact_copies, languages, mixing, near_copies, packing, passages, quality, web_archives, web_text
from tidewater.session import read_table

SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
MIX_SHARE = 1.5
MAX_EPOCHS = 2.0


def run_exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_copies.exact_copies(read_table(spark, root, "documents"))


def alternating_weights(sources: list[str | None]) -> list[float]:
    """``SOURCE_WEIGHTS`` over and over, in the order of the sources."""
    return [SOURCE_WEIGHTS[i % len(SOURCE_WEIGHTS)] for i in range(len(sources))]


def run_source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document go into a mix of one and a half times the corpus."""
    docs = read_table(spark, root, "documents")
    return mixing.mixed_sizes(docs, mixing.mixing_plan(docs, alternating_weights, MIX_SHARE, MAX_EPOCHS))


def run_packing(spark: SparkSession, root: str) -> DataFrame:
    """All documents cut into sequences of 4096 tokens, similar ones side by side."""
    return packing.pack_documents(read_table(spark, root, "documents"), packing.tokenizer_file()).drop("tokens")


def run_web_archives(spark: SparkSession, root: str) -> DataFrame:
    """Every page archived with its payload stored once, then read back through the index."""
    pages = read_table(spark, root, "pages")
    index = web_archives.write_archives(pages, web_archives.archive_folder(pages))
    return web_archives.read_archives(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def _id_remainder(column: str, parts: int) -> Column:
    """A fixed split of the rows by id."""
    return F.coalesce(F.crc32(F.col(column).cast("string")) % parts, F.lit(0))


def run_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of the ids."""
    docs = read_table(spark, root, "documents")
    held_out = _id_remainder("doc_id", 4) == 2
    samples = languages.language_samples(docs.where(~held_out))
    return languages.identify_languages(docs, samples).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def run_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document, learned from two thirds of the labelled ids."""
    statistics = quality.statistics_table(read_table(spark, root, "documents"))
    held_out = _id_remainder("doc_id", 3) == 1
    model = quality.fit_quality(statistics, read_table(spark, root, "labels").where(~held_out))
    scores = quality.score_quality(statistics, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def run_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that a document with a smaller id has too."""
    cleaned = passages.without_passages(read_table(spark, root, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def run_repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the 200-byte strings that occur anywhere else too."""
    cleaned = byte_repeats.without_repeats(read_table(spark, root, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def run_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """The component of every document under links of at least 80 per cent similarity."""
    return near_copies.near_copies(read_table(spark, root, "documents"))


def run_main_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page and its length."""
    return web_text.main_texts(read_table(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))
