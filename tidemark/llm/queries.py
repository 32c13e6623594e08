"""The operators applied to whole tables of a folder, with production parameters.

Each function takes ``(spark, base_dir)``, where ``base_dir`` holds the tables as
``<table>.parquet``: ``documents``, ``labels``, ``embeddings`` and ``pages``.
Vocabulary files are looked for in the folder that the environment variable
TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import ann, byte_bpe, html_text, licences, line_dedup, ngram_join, packing, quality, token_counts, topk, toxicity
from tidemark.llm.labelled import held_out, labelled_sample

LATIN_WORD = "[A-Za-zÀ-ÿ]+"
TOKEN_LIMIT = 512
TOXICITY_SAMPLE, QUALITY_SAMPLE = 10_000, 20_000  # labelled texts that a classifier is fitted on, at most


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page, for a corpus without menus, adverts and comments."""
    found = html_text.extract_main_text(table(spark, base_dir, "pages").select("page_id", "url", "html"), html_text.train())
    return found.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def token_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count and digests of every document's ids and of its text after a round trip."""
    return byte_bpe.encode_texts(table(spark, base_dir, "documents"), vocabulary("byte_bpe_50k.tiktoken"), with_ids=False)


def near_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, found through the cluster tree."""
    return ann.nearest_neighbours(table(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0, best=20)


def toxicity_model(documents: DataFrame, labels: DataFrame) -> toxicity.Network:
    """Fit on labelled documents outside the held-out third."""
    return toxicity.train(labelled_sample(documents, labels, "toxic", TOXICITY_SAMPLE, ~held_out("doc_id", 3, 1)))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document, with the held-out third marked for evaluation."""
    documents = table(spark, base_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(documents, toxicity_model(documents, table(spark, base_dir, "labels")), score="score")
    return scored.select("doc_id", held_out("doc_id", 3, 1).alias("held_out"), "score",
                         (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def quality_model(documents: DataFrame, labels: DataFrame) -> quality.AdditiveModel:
    """Fit on labelled documents outside the held-out fifth."""
    return quality.train_on_texts(labelled_sample(documents, labels, "quality", QUALITY_SAMPLE, ~held_out("doc_id", 5, 0)))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document, with the held-out fifth marked for evaluation."""
    documents = table(spark, base_dir, "documents").select("doc_id", "text")
    scored = quality.score_quality(documents, quality_model(documents, table(spark, base_dir, "labels")), score="score")
    return scored.select("doc_id", held_out("doc_id", 5, 0).alias("held_out"), "score",
                         (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted"))


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles are at least 90 % alike."""
    return ngram_join.similar_texts(table(spark, base_dir, "documents"), size=3, similarity=90).drop("group", "row_key")


def best_vector_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """The exact 5 largest integer inner products of every fiftieth vector."""
    return topk.top_inner_products(table(spark, base_dir, "embeddings"), F.col("vec_id") % 50 == 0, best=5)


def licence_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence texts and notices in all documents."""
    return licences.scan_licences(table(spark, base_dir, "documents"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place of every document's pieces in training sequences of 1024 tokens."""
    found = packing.pack(table(spark, base_dir, "documents"), vocabulary("byte_bpe_50k.tiktoken"), capacity=1024, end_id=2)
    return found.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def without_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents after later copies of repeated passages have been taken out."""
    return line_dedup.remove_repeated_passages(table(spark, base_dir, "documents"))


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Length of every document in bytes and tokens, and whether it exceeds the limit of a short context."""
    found = token_counts.count_tokens(table(spark, base_dir, "documents"), vocabulary("byte_bpe_50k.json"))
    return found.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
