from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from stratus.llm.quality import distance, judge, quality_report

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def statistics(text):
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, word by word."""
    words = WORD.findall(text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times, covered = Counter(windows), set()
    for i, window in enumerate(windows):
        if times[window] > 1:
            covered |= {i, i + 1, i + 2}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


ODD = [None, "", " \n\t", "a b c a b c", "x\nx\n\ny\nx \n \n ", "é日本 #*$%&|<> " * 30, "w " * 40_000, "a b", "\x85  a", "one\rtwo"]


def test_statistics_match_a_plain_count(spark, corpus, sf001):
    sample = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = quality_report(corpus(*ODD, ids=range(-len(ODD), 0)).unionByName(sample)).collect()
    texts = {r.doc_id: r.text for r in sample.collect()} | dict(zip(range(-len(ODD), 0), ODD, strict=True))
    assert len(rows) == len(texts)
    for r in rows:
        found = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert found == statistics(texts[r.doc_id]), r.doc_id
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.kept and r.base_failed)


def test_rejects_symbols_and_foreign_text_but_keeps_prose(spark, corpus):
    draw = np.random.default_rng(5)
    words = ["the", "of", "and", "to", "in", *(f"{a}{b}" for a in ("ta", "re", "mo", "li") for b in ("ner", "vish", "dow", "st"))]
    prose = [" ".join(draw.choice(words, 120)) + "." for _ in range(60)]
    foreign = " ".join(f"zq{'xkv'[i % 3]}{'aou'[i % 2]}{i % 37}" for i in range(120))
    marks = " ".join(f"the #{'%$&'[i % 3] * 4}" for i in range(120))
    rows = judge(corpus(*prose, foreign, marks)).orderBy("doc_id").collect()
    assert [r.kept for r in rows] == [True] * 60 + [False, False]


def language(name, count, words=150):
    """Made-up documents: 15 common words make up a fifth of the text, 4,000 rare ones the rest."""
    draw = np.random.default_rng(sum(map(ord, name)))
    vocabulary = [f"{name}{i}" for i in range(4015)]
    chances = np.array([0.2 / 15] * 15 + [0.8 / 4000] * 4000)
    return [" ".join(draw.choice(vocabulary, words, p=chances)) for _ in range(count)]


def test_rejects_ordinary_documents_under_a_wrong_label(spark, corpus):
    one, other = language("ba", 105), language("ko", 105)
    labelled = corpus(*one[:100], *other[100:], lang="one").unionByName(corpus(*other[:100], *one[100:], lang="other"))
    kept = {r.text for r in judge(labelled).where("kept").collect()}
    assert kept.isdisjoint(one[100:] + other[100:])
    assert len(kept) >= 198


def test_keeps_small_languages_and_unlabelled_texts_of_any_script(spark, corpus):
    large = " ".join(np.random.default_rng(3).choice(language("en", 1, 5_000)[0].split(), 900_000))
    latin, greek = language("lo", 6), language("λό", 6)
    documents = corpus(large).unionByName(corpus(*latin[:2], lang="la")).unionByName(corpus(*greek[:2], lang="el"))
    documents = documents.unionByName(corpus(*latin[2:4], *greek[2:4], lang=None)).unionByName(corpus(*latin[4:], *greek[4:], lang=" "))
    kept = {r.text for r in judge(documents).where("kept").collect()}
    assert kept >= {*latin, *greek}


def test_distance_bounds():
    one, other = np.array([0.5, 0.5, 0.0]), np.array([0.0, 0.0, 1.0])
    assert distance(one, one) == 0 and distance(one, other) == pytest.approx(1)
    assert distance(one, other[::-1]) == distance(other[::-1], one)


def test_odd_tables(spark, corpus):
    assert quality_report(corpus()).count() == 0
    nameless = corpus("a b", "a b", ids=[None, None], lang=None).withColumn("KEPT", F.lit("old"))
    assert [(r.doc_id, r.n_words, r.kept) for r in judge(nameless).collect()] == [(None, 2, False)] * 2
