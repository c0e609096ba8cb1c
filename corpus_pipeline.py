"""Prepares the documents table for training, stage by stage.

Every stage takes (spark, docs, sf_dir) and returns a table. Its rows are
written as Parquet and read again before the next stage begins, so a stage
never depends on work that a lost executor held. All stages but the last keep
the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.llm import bpe, jaccard_join, mixing, perplexity_rules, personal_data
from roadwatch.llm.store import stored


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return perplexity_rules.passing(docs, "text", "lang")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: 5-word n-grams, similarity of at least 0.8."""
    return jaccard_join.one_of_each(docs, "doc_id", "text", 5, 80)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    masked = personal_data.masked(docs, "text", personal_data.fit(docs, "text"))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and leave out documents so that each source has its share of the words."""
    return mixing.mixed_rows(docs, "doc_id", "text", "source")


def encode_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document, packed as little-endian unsigned 32-bit integers."""
    return bpe.encoded(docs, ["doc_id", "lang", "source"], "text", bpe.word_vocabulary())


STAGES = [
    ("quality rules", keep_good_text),
    ("near copies", keep_one_of_each),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
    ("encoding", encode_text),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, from the documents table to encoded text."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
