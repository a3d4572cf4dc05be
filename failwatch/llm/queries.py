"""The text operators applied to the tables of a data folder.

Each function takes the session and the folder that holds the tables as
``<name>.parquet`` and returns the operator's result over the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from failwatch.llm import (clustering, encoding, exact_dedup, html_text, jaccard_join, packing, quality_rules, ranked_search, repeated_text,
                           sharding, token_counts, toxicity, url_filter)

SHARDS = 8


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of all documents packed into sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, data_dir, "documents"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document and whether it exceeds 2048 tokens."""
    return token_counts.count_tokens(_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document among 8 shards, decided by its id."""
    placed = sharding.assign_shards(_table(spark, data_dir, "documents"), SHARDS)
    return placed.withColumn("law", F.lit("key"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return encoding.encoding_digests(_table(spark, data_dir, "documents"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy that stays and the size of its group."""
    return exact_dedup.mark_copies(_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality statistics and verdict of every document."""
    return quality_rules.judge_quality(_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return html_text.extract_text(_table(spark, data_dir, "pages"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its near-duplicate class."""
    return jaccard_join.similarity_classes(_table(spark, data_dir, "documents"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without passages of 400 bytes that stand elsewhere, and its text without shorter ones of over 50 words too."""
    return repeated_text.remove_all_repeats(_table(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document. A quarter of the ids, chosen by checksum, is held out from training."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = toxicity.fit_model(docs, _table(spark, data_dir, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, model).withColumn("held_out", held_out)


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return ranked_search.search_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every embedding after three rounds of k-means with 16 centroids."""
    return clustering.cluster_vectors(_table(spark, data_dir, "embeddings"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the URL of each page is allowed or blocked, by rule or by its words."""
    return url_filter.judge_urls(_table(spark, data_dir, "pages"))
