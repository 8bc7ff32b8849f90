from __future__ import annotations

import os
import random

import corpus_pipeline


def prose(seed, words):
    draw = random.Random(seed)
    return " ".join(draw.choice(["the", "of", *[f"{draw.choice('bcdf')}a{draw.choice('klmn')}{draw.choice('aeiou')}{draw.choice('rstv')}"] * 5]) for _ in range(words))


def test_each_stage_takes_effect_and_clean_text_stays(spark, tmp_path):
    passage, question = prose(1, 120), prose(2, 30)
    clean = {i: prose(100 + i, 150) for i in range(20)}
    texts = clean | {
        30: clean[3], 31: clean[4] + " end", 32: f"{prose(3, 200)} {passage} {prose(4, 200)}", 33: f"{prose(5, 200)} {passage} {prose(6, 200)}",
        34: f"{prose(7, 100)} {question} {prose(8, 100)}", 35: "too short", 36: None, 37: "",
    }
    rows = [(key, text, "en", "made", len(text or ""), 1) for key, text in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, kept int").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(found) == set(clean) | {32, 33}
    assert {key: found[key].text for key in clean} == clean and found[32].text == texts[32]
    assert passage not in found[33].text and found[33].text.startswith(prose(5, 200)[:900])
    assert all(r.kept == 1 and r.decodes and r.n_tokens > 0 and r.n_chars == len(r.text) for r in found.values())


def test_stages_keep_the_columns(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).where("doc_id % 9 = 0")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, sf001).dtypes == docs.dtypes
        assert stage(spark, docs.limit(0), sf001).count() == 0
