"""Turn raw documents into clean, tokenised training text, stage by stage.

Each stage takes the documents that the one before kept and writes what it keeps
as Parquet, so a stage that fails is run again from stored input.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm import byte_pairs, decontamination, quality, shingle_join, substring_dedup
from stratus.session import new_workspace


def _apart(docs: DataFrame, *used: str) -> tuple[DataFrame, list]:
    """Give columns that a stage doesn't use names that no operator takes; and what restores them."""
    names = {name: name if name in used else f"_column{i}" for i, name in enumerate(docs.columns)}
    return docs.toDF(*names.values()), [F.col(f"`{held}`").alias(name) for name, held in names.items()]


def keep_good_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that the quality rules reject, empty ones among them."""
    plain, columns = _apart(docs, "text", "lang")
    return quality.judge(plain).where("kept").select(columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of documents linked by similar text keep the one with the smallest id; rows without an id stay."""
    plain, columns = _apart(docs, "doc_id", "text")
    linked = shingle_join.link_documents(plain)
    return linked.where(F.col("component_id").isNull() | (F.col("component_id") == F.col("doc_id"))).select(columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take later copies of long passages out of the texts; a document of which nothing stays is dropped."""
    plain, columns = _apart(docs, "doc_id", "text", "n_chars")
    cut = substring_dedup.cut_repeats(plain, keep_first=True)
    changed = F.col("n_removed") > 0
    shorter = {"text": F.when(changed, F.col("clean")).otherwise(F.col("text")), "n_chars": F.when(changed, F.length("clean")).otherwise(F.col("n_chars"))}
    return cut.where(~changed | (F.trim("clean") != "")).withColumns(shorter).select(columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that hold a passage of a benchmark item."""
    items = spark.read.parquet(f"{root.rstrip('/')}/benchmark.parquet")
    plain, columns = _apart(docs, "text")
    return decontamination.find_contamination(plain, items).where(F.size("hit_words") == 0).select(columns)


def tokenise(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add the token ids of each text, their number, and whether they decode to the text."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    coded = byte_pairs.round_trip(docs, ranks)
    return coded.withColumns(
        {
            "n_tokens": (F.octet_length("token_ids") / 4).cast("long"),
            "decodes": F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary"),
        }
    ).drop("decoded")


STAGES = [
    ("quality rules", keep_good_text),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("suffix-array dedup", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_text),
    ("byte-level BPE encoding and decoding", tokenise),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root`` and return the last one's result."""
    work = new_workspace(spark, "corpus")
    docs = spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, root).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
