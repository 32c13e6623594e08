"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, base_dir)`` and returns a DataFrame, which is stored as
Parquet before the next stage reads it.  All stages but the last return the columns of
``documents``.  ``base_dir`` also holds ``labels.parquet``, from which the classifiers learn.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import line_dedup, ngram_join, packing, quality, queries, toxicity
from tidemark.session import work_dir


def drop_junk(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep documents that the quality classifier accepts."""
    model = queries.quality_model(docs, queries.table(spark, base_dir, "labels"))
    scored = quality.score_quality(docs, model, score="pipeline_score")
    return scored.where(F.col("pipeline_score") >= quality.THRESHOLD).select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep documents that the toxicity classifier doesn't flag."""
    model = queries.toxicity_model(docs, queries.table(spark, base_dir, "labels"))
    scored = toxicity.score_toxicity(docs, model, score="pipeline_score")
    return scored.where(F.col("pipeline_score") < toxicity.THRESHOLD).select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Take out later copies of repeated passages; documents that held nothing else go."""
    found = line_dedup.remove_repeated_passages(docs)
    return (found.where((F.col("parts_removed") == 0) | F.col("text").rlike(r"\S"))
            .withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group whose five-word shingles are at least 80 % alike."""
    return ngram_join.one_of_each(docs, size=5, similarity=80)


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Give every document its place in sequences of 1024 tokens."""
    return packing.pack(docs, queries.vocabulary("byte_bpe_50k.tiktoken"), capacity=1024, end_id=2).drop("row")


STAGES = [
    ("quality", drop_junk),
    ("toxicity", drop_toxic),
    ("repeated_passages", drop_repeated_passages),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is stored in the shared checkpoint folder."""
    docs, folder = queries.table(spark, base_dir, "documents"), work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
