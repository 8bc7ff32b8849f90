"""Named queries over the corpus tables under one root folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from stratus.llm import (
    byte_pairs,
    centroids,
    chat,
    decontamination,
    language_model,
    quality,
    sentence_dedup,
    shingle_join,
    source_divergence,
    substring_dedup,
    url_rules,
    web_archives,
)
from stratus.llm import token_counts as counts
from stratus.session import new_workspace

# Which web addresses may be used: host, start of the path, verdict.
ADDRESS_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Words and benchmark items that each document shares with the benchmark."""
    return decontamination.contamination_report(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of each document under the byte-level BPE vocabulary, by way of a new count cache."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return counts.token_count_report(_table(spark, root, "documents"), tokenizer, new_workspace(spark, "token-counts"))


def byte_pair_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode each document to token ids and decode the ids again."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return byte_pairs.round_trip_report(_table(spark, root, "documents"), ranks)


def speaker_views(spark: SparkSession, root: str) -> DataFrame:
    """Each conversation rendered once per speaker, with that speaker as the assistant."""
    return chat.speaker_views(_table(spark, root, "conversations"))


def repeated_sentences(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the passages that an earlier document already has."""
    return sentence_dedup.repeated_sentence_report(_table(spark, root, "documents"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages as WARC archives and read the records back."""
    folder = new_workspace(spark, "archives")
    web_archives.write_archives(_table(spark, root, "pages"), folder, date="2025-01-01T00:00:00Z")
    return web_archives.read_archives(spark, folder).drop("payload", "url")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of each document and whether the quality rules keep it."""
    return quality.quality_report(_table(spark, root, "documents"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """The group of documents with similar text that each document belongs to."""
    return shingle_join.shingle_report(_table(spark, root, "documents"))


def repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without the long strings that occur more than once."""
    return substring_dedup.repeated_bytes_report(_table(spark, root, "documents"))


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of each document under a model trained on the others."""
    return language_model.score_report(_table(spark, root, "documents"))


def diverging_sources(spark: SparkSession, root: str) -> DataFrame:
    """How far each source's words stray from the other sources of its language, and by which terms."""
    return source_divergence.divergence(_table(spark, root, "documents"))


def judged_addresses(spark: SparkSession, root: str) -> DataFrame:
    """The rule that allows or blocks the address of each page."""
    rules = spark.createDataFrame(ADDRESS_RULES, "host string, path string, verdict string")
    return url_rules.judge_addresses(_table(spark, root, "pages").select("page_id", "url"), rules).drop("url")


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of each embedding, with distances and the digest of its centroid."""
    return centroids.cluster_report(_table(spark, root, "embeddings"))
