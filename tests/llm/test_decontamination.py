from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from stratus.llm.decontamination import contamination_report, cut_hits, find_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(documents, items, size=10):
    """doc_id -> (n_words, n_hit, sorted items), by comparing every window with every other."""
    windows = []
    for item, text in items:
        own = words_of(text)
        windows += [(item, own[k : k + size]) for k in range(max(1, len(own) - size + 1)) if own]
    found = {}
    for key, text in documents:
        own, hit, names = words_of(text), set(), set()
        for item, window in windows:
            for k in range(len(own) - len(window) + 1):
                if own[k : k + len(window)] == window:
                    hit |= set(range(k, k + len(window)))
                    names.add(str(item))
        found[key] = (len(own), len(hit), sorted(names))
    return found


LONG = " ".join(f"word{i}" for i in range(14))
ITEMS = [(1, LONG), (2, "Short ITEM é2"), (10, LONG + " more"), (3, None), (4, "?!"), (5, ""), (6, "short item É2")]
TEXTS = [
    "before " + LONG.upper() + " after", "before\n" + LONG.replace(" ", ", ") + "! short item é2.", LONG[:60], None, "", " . ",
    "short item", "x short item é2 short item é2", "short", "item é2", " ".join(["pad"] * 30_000) + " " + LONG,
]


def test_matches_brute_force(spark, corpus):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    expected = brute_force(enumerate(TEXTS), ITEMS)
    for limit in (1_000, 4):  # one broadcast, then several
        rows = find_contamination(corpus(*TEXTS), items, limit=limit).collect()
        assert {r.doc_id: (r.n_words, len(r.hit_words), r.hit_items) for r in rows} == expected


def test_report_digest_and_sample_data(spark, sf001):
    documents, items = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "benchmark"))
    some = documents.where("doc_id % 10 = 0 and length(text) < 3000")
    expected = brute_force([(r.doc_id, r.text) for r in some.collect()], [(r.item_id, r.text) for r in items.collect()])
    rows = contamination_report(some, items).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.hit_items) for r in rows} == expected
    for row in rows:
        assert row.items_sha256 == hashlib.sha256(",".join(row.hit_items).encode()).hexdigest()
        assert row.contaminated == (row.n_hit > 0)


def test_cut_keeps_the_rest_of_the_text(spark, corpus):
    items = spark.createDataFrame([(1, LONG)], "item_id long, text string")
    marked = find_contamination(corpus(f"Début: {LONG}. End", "clean", None), items)
    assert [r.text for r in cut_hits(marked).orderBy("doc_id").collect()] == ["Début: . End", "clean", None]


def test_odd_tables(spark, corpus):
    none = spark.createDataFrame([], "item_id long, text string")
    clashing = corpus(LONG, LONG, ids=[None, None]).withColumn("N_WORDS", F.lit("old")).withColumn("words", F.lit(1))
    rows = find_contamination(clashing, none).collect()
    assert [(r.doc_id, r.n_words, r.hit_words, r.words) for r in rows] == [(None, 14, [], 1)] * 2
    assert find_contamination(corpus(), none).count() == 0
