"""Runnable jobs on a folder of tables: each takes (spark, data_dir) and returns its result.

``data_dir`` holds the Parquet tables ``documents``, ``benchmark``, ``labels`` and ``embeddings``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewatch.llm import (
    centroids, decontamination, importance, jaccard_join, language_id, license_scan, mixing, repeats, sharding, toxicity,
    vector_links,
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    return jaccard_join.similar_documents(_table(spark, data_dir, "documents"), percent=85, width=4)


def linked_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings of equal label with a cosine of 0.98 or more, and their groups."""
    return vector_links.link_vectors(_table(spark, data_dir, "embeddings"), least=0.98)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences whose notices are found in each document, a row for each."""
    return license_scan.find_notices(_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned without the documents held out for measuring."""
    return language_id.held_out_languages(_table(spark, data_dir, "documents"))


def unrepeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document keeps when repeated sequences of 20 words are removed."""
    return repeats.kept_words(_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each document holds a benchmark item."""
    return decontamination.contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def sampling_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's sampling rate for evened-out shares of source, language and topic."""
    return mixing.sampling_rates(_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's place in 24 shards of near-equal size.

    ``law`` names what is balanced.  ``grown_shard`` is null: with one more shard all cuts move.
    """
    index = sharding.shard_index(_table(spark, data_dir, "documents"), shards=24)
    return index.selectExpr(
        "doc_id", "size", "text_crc32", "'bytes' AS law", "shard", "slot", "CAST(NULL AS INT) AS grown_shard"
    )


def clustered_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings of 64 components in 16 clusters after three rounds."""
    return centroids.cluster_vectors(_table(spark, data_dir, "embeddings"), clusters=16, size=64, rounds=3, seed=1)


def benchmark_like_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents of 20 words or more, drawn towards the words of the benchmark texts."""
    return importance.resample(
        _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"),
        percent=10, longest=1, buckets=10_000, least_words=20, seed=2024,
    )


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of each document, learned without the documents held out for measuring."""
    return toxicity.document_toxicity(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))
