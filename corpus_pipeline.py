"""From raw documents to packed training sequences.

``STAGES`` names the steps in order.  Each takes the session, the documents that
the step before it kept and the folder of input tables, and returns a
DataFrame; all but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.llm import exact_copies, mixing, near_copies, packing, quality
from tidewater.llm.tables import MAX_EPOCHS, MIX_SHARE, alternating_weights
from tidewater.session import read_table, work_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a classifier trained on the labelled ones rejects."""
    model = quality.fit_quality(quality.statistics_table(docs), read_table(spark, sf_dir, "labels"))
    return quality.keep_good(docs, model)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_copies.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group linked by 80 per cent of shared shingles."""
    return near_copies.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents until each source has its share of the mix."""
    return mixing.mix_documents(docs, mixing.mixing_plan(docs, alternating_weights, MIX_SHARE, MAX_EPOCHS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the mix and cut it into sequences of equal length."""
    return packing.pack_documents(docs, packing.tokenizer_file())


STAGES = [
    ("quality", keep_good_documents),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table of documents, each written to shared storage and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        folder = work_dir(spark, "stage")
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
