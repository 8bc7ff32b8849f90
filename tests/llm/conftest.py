"""Small corpus tables for the tests."""

from __future__ import annotations

import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).parents[2]))

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def corpus(spark):
    """Make a documents table from texts; ids follow the order unless given."""

    def make(*texts: str | None, ids: list[int | None] | None = None, lang: str = "en"):
        keys = ids if ids is not None else range(len(texts))
        rows = [(key, text, lang, "made", len(text or "")) for key, text in zip(keys, texts, strict=True)]
        return spark.createDataFrame(rows, DOCUMENT)

    return make
