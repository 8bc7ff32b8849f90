from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from stratus.llm.source_divergence import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def audited(rows, top=200, least=3):
    """All (lang, source, part, item, value, rank), term by term."""
    counts, documents, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        terms = [re.sub("[A-Z]+", lambda part: part[0].lower(), term) for term in TERM.findall(text or "")]
        sources[lang or ""].add(source or "")
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    found = set()
    for lang, names in sources.items():
        kept = [term for term, n in documents[lang].items() if n >= least]
        total = {term: sum(counts[lang, name][term] for name in names) for term in kept}

        def shares(count):
            whole = sum(count[term] for term in kept) + len(kept)
            return {term: 1 + 10**9 * (count[term] + 1) // whole for term in kept}

        p, q = {name: shares(counts[lang, name]) for name in names}, shares(total)
        stray = lambda a, b: (a - b) ** 2 // b
        for name in names:
            pairs = [(-sum(stray(p[name][t], p[item][t]) for t in kept), item.encode()) for item in names - {name}]
            terms = [(-stray(p[name][t], q[t]), t.encode()) for t in kept if counts[lang, name][t] and p[name][t] > q[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                found |= {(lang, name, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(items, 1)}
    return found


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_matches_a_term_by_term_audit(spark, data_root, scale):
    documents = spark.read.parquet(f"{data_root}/{scale}/documents.parquet")
    rows = [tuple(row) for row in divergence(documents).collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == audited(documents.select("text", "lang", "source").collect())


def test_odd_texts_and_labels(spark, corpus):
    texts = [None, "", "1 2", "Été été ÉTÉ \x7f日本", "a-A a", "a b", "a b\x00c", "a " * 70_000, "x" * 300_000, "a b c", "b b b", "b"]
    documents = corpus(*texts).union(corpus("a b", "a", "a c", lang=None)).withColumns(
        {"source": F.when(F.col("doc_id") % 3 > 0, F.concat(F.lit("s"), F.col("doc_id") % 3)), "count": F.lit(1), "TERM": F.lit("x")}
    )
    documents = documents.union(documents.where("doc_id = 5"))
    rows = documents.select("text", "lang", "source").collect()
    for top, least in ((200, 3), (1, 1), (200, 99)):
        assert {tuple(row) for row in divergence(documents, top, least).collect()} == audited(rows, top, least)
    assert divergence(corpus()).count() == 0
