"""Columns derived from texts in Arrow batches."""

from __future__ import annotations

import numpy as np

from stratus.llm.textbytes import add_columns


def test_a_kept_text_is_sent_to_python_once(spark):
    rows = spark.createDataFrame([(1, "one", "en"), (2, None, "en"), (3, "three", None)], "id long, text string, lang string")

    def measured(block, languages, again):
        assert len(languages) == len(again) == len(block)
        return {"size": np.diff(block.offsets), "known": languages.is_valid()}

    added = add_columns(rows, "size long, known boolean", "text", measured, "lang", "text")
    assert "_in0" not in added._jdf.queryExecution().analyzed().toString()
    assert [tuple(r) for r in added.orderBy("id").collect()] == [(1, "one", "en", 3, True), (2, None, "en", 0, True), (3, "three", None, 5, False)]
    apart = add_columns(rows, "size long, known boolean", "text", measured, "lang", "text", keep=False)
    assert [tuple(r) for r in apart.orderBy("id").collect()] == [(1, "en", 3, True), (2, "en", 0, True), (3, None, 5, False)]
