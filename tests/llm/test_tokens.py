from __future__ import annotations

import hashlib
import os
import time

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stratus.llm import byte_pairs, token_counts

ODD = [
    None, "", " ", "a" * 4_999, " " * 301 + "x\r\n\n", "Don't we'LL 12 345!?", "日本語 émoji 😀😀", "<|endoftext|> ab<|endoftext|>",
    "".join(chr(97 + (i * i * 7 + i // 3) % 26) for i in range(900)), "\x00\x01 \t x", "same text", "same text", "x " * 20_000,
]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k")


def test_ids_match_the_library_and_decode_to_the_text(spark, corpus, sf001, vocabulary):
    ranks = byte_pairs.read_ranks(f"{vocabulary}.tiktoken")
    library = tiktoken.Encoding("test", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    sample = spark.read.parquet(f"{sf001}/documents.parquet").where("doc_id % 8 = 0")
    coded = byte_pairs.encode(corpus(*ODD, ids=range(-len(ODD), 0)).unionByName(sample), f"{vocabulary}.tiktoken")
    for row in byte_pairs.decode(coded, f"{vocabulary}.tiktoken").collect():
        text = row.text or ""
        assert np.frombuffer(row.token_ids, "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()


def test_very_long_words_of_any_kind_take_seconds(vocabulary):
    ranks = byte_pairs.read_ranks(f"{vocabulary}.tiktoken")
    library = tiktoken.Encoding("test", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    draw, codec = np.random.default_rng(4), byte_pairs.Codec(ranks)
    kinds = ["".join(map(chr, draw.integers(97, 123, 100_000))), "ab" * 50_000, "日本語の文章" * 9_000, "\u0101z" * 30, "=" * 60_001, "the" * 999 + "qzqx" * 20]
    start = time.monotonic()
    texts = list(map(str.encode, kinds))
    offsets = np.cumsum([0, *map(len, texts)])
    coded = codec.round_trip(byte_pairs.Block(np.frombuffer(b"".join(texts), np.uint8), offsets))
    assert time.monotonic() - start < 60
    assert [np.frombuffer(ids.as_py(), "<u4").tolist() for ids in coded["token_ids"]] == [library.encode_ordinary(text) for text in kinds]
    assert [one.as_py() for one in coded["decoded"]] == texts


def test_round_trip_report(spark, corpus, vocabulary):
    documents = corpus("hello world", None).withColumn("TOKEN_IDS", F.lit("old"))
    rows = {r.doc_id: r for r in byte_pairs.round_trip_report(documents, f"{vocabulary}.tiktoken").collect()}
    assert rows[0].n_tokens == 2 and rows[0].decoded_sha256 == hashlib.sha256(b"hello world").hexdigest()
    assert rows[1].n_tokens == 0 and rows[1].ids_sha256 == rows[1].decoded_sha256 == hashlib.sha256(b"").hexdigest()
    assert byte_pairs.round_trip_report(corpus(), f"{vocabulary}.tiktoken").count() == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_counts_match_the_library(spark, corpus, tmp_path, vocabulary, name):
    path = os.path.join(os.path.dirname(vocabulary), name)
    if name.endswith(".json"):
        library = Tokenizer.from_file(path)
        expected = [len(library.encode(text or "", add_special_tokens=False)) for text in ODD]
    else:
        import sentencepiece

        library = sentencepiece.SentencePieceProcessor(model_file=path)
        expected = [len(library.encode(text or "")) for text in ODD]
    rows = token_counts.cached_token_counts(corpus(*ODD), path, str(tmp_path / "cache")).orderBy("doc_id").collect()
    assert [r.n_tokens for r in rows] == expected


def test_cache_encodes_only_what_it_lacks(spark, corpus, tmp_path, vocabulary):
    path, cache = f"{vocabulary}.json", str(tmp_path / "cache")
    assert token_counts.cached_token_counts(corpus("a b", "a b", "c", None), path, cache).count() == 4
    assert spark.read.parquet(cache).count() == 3
    spark.read.parquet(cache).withColumn("n_tokens", F.lit(99).cast("long")).write.parquet(str(tmp_path / "marked"))
    rows = token_counts.cached_token_counts(corpus("c", "new text", ""), path, str(tmp_path / "marked")).orderBy("doc_id").collect()
    assert [r.n_tokens for r in rows] == [99, 2, 99]  # stored counts are used as they are
    assert spark.read.parquet(str(tmp_path / "marked")).count() == 4
    assert token_counts.token_count_report(corpus(), path, cache).count() == 0
