from __future__ import annotations

import random

from pyspark.sql import functions as F

from stratus.llm.sentence_dedup import drop_repeated_sentences


def prose(seed, sentences=6, words=9):
    """Made-up sentences that no other seed shares."""
    draw = random.Random(seed)
    return " ".join(" ".join(f"w{seed}x{draw.randrange(10**6)}" for _ in range(words)) + "." for _ in range(sentences))


def texts(frame):
    return [r.text for r in frame.orderBy("doc_id").collect()]


def test_later_copies_of_a_passage_go_and_the_rest_stays(spark, corpus):
    passage = prose(0)
    documents = corpus(
        f"{prose(1)} {passage} {prose(2)}", f"{prose(3)}\n{passage.upper()}\n{prose(4)}", prose(5), f"{passage} {passage}", None, ""
    )
    assert texts(drop_repeated_sentences(documents)) == [
        f"{prose(1)} {passage} {prose(2)}", f"{prose(3)}\n{prose(4)}", prose(5), "", None, "",
    ]


def test_long_and_short_sentences(spark, corpus):
    endless = " ".join(f"word{i}" for i in range(70))
    short = "Yes. No. Yes. No."
    rows = drop_repeated_sentences(corpus(endless, endless, short, short, f"{prose(9, 1)} {short}")).orderBy("doc_id").collect()
    assert [r.text for r in rows] == [endless, "", short, short, f"{prose(9, 1)} {short}"]
    assert [r.n_removed > 0 for r in rows] == [False, True, False, False, False]


def test_finds_a_passage_at_any_place_of_a_long_sentence(spark, corpus):
    words = lambda name, count: [f"{name}{i}" for i in range(count)]
    passage = words("same", 120)
    changed = [*passage[:60], "inserted", *passage[60:]]
    documents = corpus(*(" ".join(text) for text in (
        [*words("a", 33), *passage, *words("b", 30)], [*words("c", 46), *passage, *words("d", 41)], [*words("e", 5), *changed],
    )))
    first, moved, edited = (text.split() for text in texts(drop_repeated_sentences(documents)))
    assert len(first) == 183
    assert sum(word.startswith("same") for word in moved) < 40 and sum(word.startswith("same") for word in edited) < 80
    assert {*words("c", 30), *words("d", 41)[20:]} <= {*moved}


def test_odd_tables(spark, corpus):
    twice = corpus(prose(1), prose(1), prose(1), ids=[None, None, 7]).withColumn("Runs", F.lit(1)).withColumn("n_removed", F.lit("old"))
    rows = drop_repeated_sentences(twice).collect()
    assert sorted((r.doc_id or 0, r.text, r.Runs) for r in rows) == [(0, "", 1), (0, "", 1), (7, prose(1), 1)]
    assert drop_repeated_sentences(corpus()).count() == 0
