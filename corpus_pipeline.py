"""A training corpus from raw documents: clean, deduplicate, redact, mix and encode.

Each stage takes ``(spark, docs, data_dir)`` and returns a table that is written as Parquet
and read back as the next stage's ``docs``.  All stages but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm import bpe, mixing, near_text, personal_data, toxicity
from tradeflow.llm.staging import Staging


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity models, learnt from all labels, do not reject."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    name = max(docs.columns, key=len) + "_score"  # longer than any column, so it is none of them
    scored = toxicity.score(docs, toxicity.learn(docs, labels), name)
    return scored.where(F.col(name) < 0.5).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates."""
    return near_text.without_near_duplicates(docs, stored=True)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and ``n_chars`` brought up to date."""
    return personal_data.redact(docs).withColumn(
        "n_chars", F.when(F.col("text").isNull(), F.col("n_chars")).otherwise(F.char_length("text").cast("long")))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, in an order that holds every source near its target share."""
    return mixing.in_mixed_order(docs, stored=True)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, whether they decode to its text, and its place in the mixture.

    ``docs`` is stored in the order of the mixture but read in any; sorted by ``place`` it is the mixture again.
    """
    placed = Staging(spark, "encoding").keyed(docs.select("doc_id", "source", "lang", "text"), stored=True)
    return bpe.round_trip(placed, bpe.read_definition()).select(
        "doc_id", "source", "lang", F.col("row_key").alias("place"), "token_ids",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("mixing", mix_sources),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    staging = Staging(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staging.keep(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
