from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from stratus.llm.language_model import Model, score_report, score_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def tokens(text):
    return [*WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


def test_base_scores_match_plain_counts_and_the_model_beats_them(spark, corpus, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet").unionByName(corpus(None, "", "Unseen zzzyx", ids=[-1, -2, -3]))
    texts = {r.doc_id: r.text for r in documents.collect()}
    held = {key: zlib.crc32(str(key).encode()) % 7 == 2 for key in texts}
    counts = Counter(token for key, text in texts.items() if not held[key] for token in tokens(text))
    total, rows = sum(counts.values()), score_report(documents).collect()
    assert len(rows) == len(texts)
    for r in rows:
        own = tokens(texts[r.doc_id])
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[r.doc_id], len(own), sum(t in counts for t in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own))
    unseen = [r for r in rows if r.held_out]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)


def test_probabilities_sum_to_one():
    model = Model(np.array([0.5, 0.3, 0.2]))
    model.train(np.array([0, 1, 5]), np.array([1, 2, 0]), np.array([5.0, 5.0, 5.0]))
    for context in range(16):
        assert np.exp(model.log_shares(np.full(3, context), np.arange(3))).sum() == pytest.approx(1)
    assert model.log_shares(np.array([0]), np.array([1]))[0] > math.log(0.3)


def test_learns_which_of_many_rare_words_follow_each_other(spark, corpus):
    # made-up text of 600 word pairs; each word is a thousandth of the text or less
    draw = np.random.default_rng(4)
    texts = [" ".join(f"a{i} b{i % 20}x{i}" for i in draw.integers(0, 600, 500)) for _ in range(200)]
    one = score_texts(corpus("a7 b7x7 a8 b8x8", "b7x7 b8x8 a7 a8"), corpus(*texts).coalesce(1)).orderBy("doc_id").collect()
    assert one[0].base_score == pytest.approx(one[1].base_score)
    assert one[0].score > one[1].score + 1


def test_odd_tables(spark, corpus):
    assert score_report(corpus()).count() == 0
    alone = score_texts(corpus("a b", "a b", ids=[None, None]), corpus()).collect()
    assert [(r.n_tokens, r.n_known, r.train_tokens) for r in alone] == [(3, 0, 0)] * 2
    assert alone[0].score == alone[1].score == pytest.approx(alone[0].base_score)
    names = ["seen", "log", "copies", "count", "token", "place", "SCORE"]
    extra = corpus("a b", "c unseen").selectExpr("*", *[f"'old' AS {name}" for name in names])
    rows = score_texts(extra, corpus("a b c")).orderBy("doc_id").collect()
    assert [r.n_known for r in rows] == [3, 2] and all(r.seen == r.log == r.copies == r["count"] == "old" for r in rows)
    assert isinstance(rows[0].score, float) and "text" not in score_texts(extra, extra, keep_text=False).columns
