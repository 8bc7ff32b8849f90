"""Count tokens once for each distinct text and keep the counts for later runs."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters handed to the tokenizer at once; a longer text goes alone.
_BATCH_CHARS = 1 << 20

CACHE_FIELDS = "digest binary, tokenizer string, n_tokens long"


def tokenizer_version(path: str) -> str:
    """Digest of a tokenizer file: counts made with another file never match it."""
    with open(path, "rb") as file:
        return hashlib.sha256(file.read()).hexdigest()


@lru_cache(maxsize=1)
def _tokenizer(kind: str, content: bytes):
    if kind == ".model":
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_proto=content)
        return lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)]
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    model = Tokenizer.from_buffer(content)
    model.no_truncation()
    model.no_padding()
    return lambda texts: [len(found) for found in model.encode_batch_fast(texts, add_special_tokens=False)]


def count_tokens(texts: DataFrame, path: str) -> DataFrame:
    """(digest, text) rows to (digest, n_tokens), encoded by the library that the file is for."""
    with open(path, "rb") as file:
        shared = texts.sparkSession.sparkContext.broadcast((os.path.splitext(path)[1], file.read()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _tokenizer(*shared.value)
        for batch in batches:
            counts: list[int] = []
            held: list[str] = []
            size = 0
            for text in batch.column(1):
                held.append(text.as_py())
                size += len(held[-1])
                if size >= _BATCH_CHARS:
                    counts += count(held)
                    held, size = [], 0
            counts += count(held) if held else []
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64())], ["digest", "n_tokens"])

    return texts.mapInArrow(run, "digest binary, n_tokens long")


def cached_token_counts(documents: DataFrame, path: str, cache: str, text: str = "text") -> DataFrame:
    """Add ``n_tokens`` to each document, encoding only texts that the cache lacks.

    ``cache`` is a folder that all executors reach.  It holds one row per distinct
    text and tokenizer file: the SHA-256 of the text, the digest of the file and the
    count.  Texts are normalised only where that cannot change a count: null becomes
    empty.  The missing texts are encoded once each, however often they repeat,
    and appended; a run that is repeated after a failure finds what was appended.

    An existing ``n_tokens`` column is replaced.  An empty table adds nothing.
    """
    spark = documents.sparkSession
    version = tokenizer_version(path)
    whole = F.coalesce(F.col(text), F.lit(""))
    digest = F.unhex(F.sha2(whole, 256))

    def known() -> DataFrame:
        stored = spark.read.schema(CACHE_FIELDS).parquet(cache).where(F.col("tokenizer") == version)
        # two runs at once may both have appended a text
        return stored.groupBy(F.col("digest").alias("_digest")).agg(F.first("n_tokens").alias("n_tokens"))

    spark.createDataFrame([], CACHE_FIELDS).write.mode("append").parquet(cache)
    wanted = documents.select(digest.alias("digest"), whole.alias("text"))
    missing = wanted.dropDuplicates(["digest"]).join(known(), F.col("digest") == F.col("_digest"), "left_anti")
    fresh = count_tokens(missing, path).select("digest", F.lit(version).alias("tokenizer"), "n_tokens")
    fresh.write.mode("append").parquet(cache)
    return documents.drop("n_tokens").withColumn("_text", digest).join(
        known(), F.col("_text") == F.col("_digest"), "left"
    ).drop("_text", "_digest")


def token_count_report(documents: DataFrame, path: str, cache: str, limit: int = 512) -> DataFrame:
    """One row per document: its bytes, its tokens, and whether it has more than ``limit`` tokens."""
    sized = documents.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    counted = cached_token_counts(sized, path, cache)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
