from __future__ import annotations

import random
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stratus.llm.shingle_join import components, link_documents
from stratus.llm.substring_dedup import _match, cut_repeats


def noise(seed, words):
    draw = random.Random(seed)
    return " ".join(f"{draw.choice('bcdfgé')}{draw.randrange(10**5)}" for _ in range(words))


def without_repeats(texts, length, keep_first):
    """Bytes left of each text, by looking every string up in a table of all."""
    data = [(text or "").encode() for text in texts]
    starts = [(i, a) for i, text in enumerate(data) for a in range(len(text) - length + 1)]
    times, seen = Counter(data[i][a : a + length] for i, a in starts), set()
    gone = [bytearray(len(text)) for text in data]
    for i, a in starts:
        string = data[i][a : a + length]
        if string in seen or times[string] > 1 and not keep_first:
            gone[i][a : a + length] = b"\1" * length
        seen.add(string)
    return [(bytes(b for b, g in zip(text, own, strict=True) if not g), sum(own), bytes(own).lstrip(b"\0").count(b"\0\1") + (1 in own)) for text, own in zip(data, gone, strict=True)]


@pytest.mark.parametrize("keep_first", [False, True])
def test_cut_matches_brute_force(spark, corpus, keep_first):
    passage, other = noise(1, 90), noise(2, 60)
    texts = [
        noise(3, 40) + passage + noise(4, 30), passage, passage[7:], noise(5, 9) + passage[100:520] + noise(6, 9), f"{other} {other}", "ab" * 700,
        None, "", noise(7, 300), noise(7, 300), passage[:399], passage[:401] + "é", noise(8, 500) + other[:420] + noise(9, 500),
    ]
    rows = cut_repeats(corpus(*texts).withColumn("KEPT", F.lit(0)), keep_first=keep_first).orderBy("doc_id").collect()
    assert [(bytes(r.kept), r.n_removed, r.n_spans) for r in rows] == without_repeats(texts, 400, keep_first)
    assert all(r.clean.encode() == bytes(r.kept) or len(r.clean.encode()) < len(r.kept) for r in rows)


def shingles(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def linked(texts):
    """Smallest linked position of each text, by comparing all pairs."""
    sets, group = [shingles(text) for text in texts], list(range(len(texts)))
    for i, one in enumerate(sets):
        for j in range(i):
            if one and sets[j] and 100 * len(one & sets[j]) >= 75 * len(one | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return [(len(one), g) for one, g in zip(sets, group, strict=True)]


def test_components_match_all_pairs(spark, corpus, sf001):
    draw, base = random.Random(3), noise(11, 200).split()
    near = [" ".join(word if draw.random() > 0.03 * (k % 4) else f"new{draw.random()}" for word in base) for k in range(40)]
    odd = [None, "", "  ", "one two", "ONE  two", "one two three", "same words " * 50, "same words " * 51, "a b c d e", "a b c d e"]
    sample = [r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").orderBy("doc_id").limit(400).collect()]
    texts = [*near, *odd, *sample]
    rows = link_documents(corpus(*texts)).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in rows] == linked(texts)


def test_chains_join_one_component(spark):
    pairs = [(i, i + 1) for i in range(1, 40)] + [(50, 60), (60, 55)]
    found = {r.node: r.component for r in components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(2, 41)} | {55: 50, 60: 50}


def test_odd_tables(spark, corpus):
    assert link_documents(corpus()).count() == 0 and cut_repeats(corpus()).count() == 0
    rows = link_documents(corpus("a b", "a b", "a b", ids=[None, 4, 4]).withColumn("KEYS", F.lit(0))).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in rows) == [(0, 0), (4, 4), (4, 4)]


def test_equal_rows_keep_the_first_copy(spark, corpus):
    text, other = noise(21, 90), noise(22, 90)
    rows = cut_repeats(corpus(text, text, other + text, ids=[3, 3, 5]), keep_first=True).orderBy("doc_id").collect()
    assert [r.clean for r in rows] == [text, text, other]
    assert {r.n_removed for r in cut_repeats(corpus(text, text, ids=[3, 3])).collect()} == {len(text.encode())}


def test_many_stretches_are_compared_in_little_memory():
    # Made-up stretches: random letters, two different ones for each anchor.
    draw, count = random.Random(5), 12_000
    stretches = [bytes(draw.choices(range(97, 123), k=535)) for _ in range(count)]
    first = pa.array([{"place": i, "row": i, "start": 0} for i in range(count)])
    columns = {"anchor": [i // 2 for i in range(count)], "digest": range(count), "first": first, "again": [False] * count, "stretch": stretches}
    batch = pa.RecordBatch.from_pydict({name: pa.array(values) for name, values in columns.items()})
    tracemalloc.start()
    found = sum(len(made) for made in _match(iter([batch.slice(at, 4_000) for at in range(0, count, 4_000)]), 400, False))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == count and peak < 150e6
