"""Quality rules: text statistics and how far a document's make-up is from its language."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.llm.textbytes import (
    LOWER, SPACED_WORD, Block, add_columns, find_words, list_array, per_text, prefix_hashes, span_hashes,
    whole_windows, window_hashes,
)
from stratus.session import ensure_checkpoint_dir, new_workspace

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: Words from which a histogram says something about a document.
MIN_COMPARED_WORDS = 50
#: Jensen-Shannon distances (0 equal, 1 disjoint) beyond which a document is rejected.
MAX_CHARACTER_DISTANCE = 0.3
MAX_WORD_DISTANCE = 0.5
#: The same for common words, as shares of the distance that a text without any of them has:
#: the limit for a very long text, and the most that a short one may reach.
LONG_TEXT_WORD_SHARE, SHORT_TEXT_WORD_SHARE = 0.55, 0.9
#: Common words to expect in a text before their absence says something.
MIN_EXPECTED_COMMON = 8

#: A common word makes up this share of its language's words, so there are 200 at most.
COMMON_SHARE = 1 / 200
#: With fewer words a language says too little about what its texts are made of.
MIN_REFERENCE_WORDS = 5_000

_CLASSES = 9
#: Lower case, upper case, digits, white space, sentence marks, other ASCII marks,
#: control characters, beyond ASCII; 8 is a byte that continues a character.
_CLASS = np.full(256, 7, np.uint8)
_CLASS[0x00:0x20], _CLASS[0x21:0x7F], _CLASS[0x80:0xC0] = 6, 5, 8
_CLASS[0x61:0x7B], _CLASS[0x41:0x5B], _CLASS[0x30:0x3A], _CLASS[0x7F] = 0, 1, 2, 6
_CLASS[[0x20, *range(0x09, 0x0E)]] = 3
_CLASS[list(b".,;:!?'\"()-")] = 4
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


class Reference(NamedTuple):
    """What a language's texts are made of: shares by character class and by common word."""

    classes: np.ndarray
    words: np.ndarray
    shares: np.ndarray


def _seen_again(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values occur twice or more, and which are equal to an earlier one."""
    order = np.argsort(hashes, kind="stable")
    same = hashes[order][1:] == hashes[order][:-1]
    twice, later = np.zeros(len(hashes), bool), np.zeros(len(hashes), bool)
    later[order[1:][same]] = True
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    return twice, later


def _statistics(block: Block) -> dict[str, np.ndarray]:
    words = find_words(block, SPACED_WORD)
    prefix, texts = prefix_hashes(block.data), np.arange(len(block), dtype=np.uint64)
    letters = SPACED_WORD[block.data] & (_CLASS[block.data] != 8)
    windows = window_hashes(span_hashes(prefix, words.start, words.end), 3)
    inside = np.flatnonzero(whole_windows(words.first, 3))
    repeated = inside[_seen_again(windows[inside] + texts[words.text[inside]] * np.uint64(0x9E3779B97F4A7C15))[0]]
    covered = np.zeros(len(words.start), bool)
    for offset in range(3):
        covered[repeated + offset] = True
    lines = np.ones(256, bool)
    lines[0x0A] = False
    line = find_words(block, lines)
    full = np.flatnonzero(np.searchsorted(words.start, line.end) > np.searchsorted(words.start, line.start))
    hashes = span_hashes(prefix, line.start[full], line.end[full]) + texts[line.text[full]] * np.uint64(0x9E3779B97F4A7C15)
    duplicate = np.zeros(len(line.start), bool)
    duplicate[full] = _seen_again(hashes)[1]
    return {
        "n_words": np.diff(words.first).astype(np.int64),
        "word_chars": per_text(letters, block.offsets),
        "n_symbols": per_text(_SYMBOL[block.data], block.offsets),
        "n_dup_lines": per_text(duplicate, line.first),
        "n_repeat_words": per_text(covered, words.first),
    }


def _hashed_words(block: Block) -> tuple[np.ndarray, np.ndarray]:
    words = find_words(block, SPACED_WORD)
    return span_hashes(prefix_hashes(LOWER[block.data]), words.start, words.end).view(np.int64), words.first


def _counts(block: Block, languages: pa.Array) -> dict[str, pa.Array]:
    """For the first text of each language in the block: its characters by class (keys below 8) and its words."""
    hashes, first = _hashed_words(block)
    names = languages.to_pylist()
    groups: dict[str | None, list[int]] = {}
    for i, name in enumerate(names):
        groups.setdefault(name, []).append(i)
    keys, counts, sizes = [], [], np.zeros(len(block), np.int64)
    for texts in groups.values():
        found, times = np.unique(np.concatenate([hashes[first[i] : first[i + 1]] for i in texts]), return_counts=True)
        classes = sum(np.bincount(_CLASS[block.data[block.offsets[i] : block.offsets[i + 1]]], minlength=_CLASSES)[:8] for i in texts)
        keys += [np.arange(8), found]
        counts += [classes, times]
        sizes[texts[0]] = 8 + len(found)
    pairs = pa.StructArray.from_arrays([pa.array(np.concatenate(keys)), pa.array(np.concatenate(counts))], ["key", "count"])
    return {"counts": list_array(pairs, sizes)}


def _label(language: str) -> Column:
    """The language of a text; null for a blank one."""
    return F.nullif(F.trim(F.col(language).cast("string")), F.lit(""))


def language_references(documents: DataFrame, text: str = "text", language: str = "lang") -> DataFrame:
    """One row per language: ``total`` words, and ``counts`` of characters by class and of common words.

    Languages with too few words to judge by have no row, nor have texts without a language.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    folder = new_workspace(spark, "languages")
    narrow = documents.select(_label(language).alias("lang"), F.col(text).alias("text")).where("lang IS NOT NULL")
    counted = (
        add_columns(narrow, "counts array<struct<key:long,count:long>>", "text", _counts, "lang")
        .select("lang", F.explode("counts").alias("one"))
        .groupBy("lang", "one.key")
        .agg(F.sum("one.count").alias("count"))
        .checkpoint()
    )
    is_word = ~F.col("key").between(0, 7)
    totals = counted.where(is_word).groupBy("lang").agg(F.sum("count").alias("total"))
    # Read back from files, a small table is known to be small, and a join with it moves no other rows.
    totals.where(F.col("total") >= MIN_REFERENCE_WORDS).write.parquet(f"{folder}/totals")
    common = counted.join(spark.read.parquet(f"{folder}/totals"), "lang").where(~is_word | (F.col("count") >= COMMON_SHARE * F.col("total")))
    pairs = F.array_sort(F.collect_list(F.struct("key", "count")))
    common.groupBy("lang", "total").agg(pairs.alias("counts")).write.parquet(f"{folder}/references")
    return spark.read.parquet(f"{folder}/references")


def _reference(total: int, counts: list[dict[str, int]]) -> Reference:
    keys, times = (np.array([pair[name] for pair in counts], np.int64) for name in ("key", "count"))
    word = (keys < 0) | (keys > 7)
    classes, shares = np.zeros(8), times[word] / total
    classes[keys[~word]] = times[~word]
    return Reference(classes / max(1, classes.sum()), keys[word], np.append(shares, 1 - shares.sum()))


def distance(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance between rows of shares: the root of the divergence in bits."""
    middle = (one + other) / 2

    def against(shares: np.ndarray) -> np.ndarray:
        ratio = np.divide(shares, middle, out=np.ones_like(middle), where=(shares > 0) & (middle > 0))
        return (shares * np.log2(ratio)).sum(-1)

    return np.sqrt(np.clip((against(one) + against(other)) / 2, 0, 1))


def word_limit(shares: np.ndarray, n_words: int) -> float:
    """The word distance beyond which a text of so many words is not in the language.

    Common words are a part of a language only, so the scale is the distance of a
    text that has none of them.  A short text strays further by chance: by about
    1 / (8 n ln 2) in divergence for each common word.
    """
    if n_words * (1 - shares[-1]) < MIN_EXPECTED_COMMON:
        return MAX_WORD_DISTANCE
    without = np.zeros(len(shares))
    without[-1] = 1
    scale, chance = distance(without, shares), (len(shares) - 1) / (8 * np.log(2) * n_words)
    return min(MAX_WORD_DISTANCE, SHORT_TEXT_WORD_SHARE * scale, np.sqrt((LONG_TEXT_WORD_SHARE * scale) ** 2 + chance))


def _distances(block: Block, languages: pa.Array, totals: pa.Array, counts: pa.Array) -> dict[str, np.ndarray]:
    hashes, first = _hashed_words(block)
    characters, common, limits = np.zeros(len(block)), np.zeros(len(block)), np.ones(len(block))
    references: dict[str, Reference] = {}
    for i, name in enumerate(languages.to_pylist()):
        own = hashes[first[i] : first[i + 1]]
        if name is None or not len(own):
            continue
        if name not in references:
            references[name] = _reference(totals[i].as_py(), counts[i].as_py())
        known = references[name]
        classes = np.bincount(_CLASS[block.data[block.offsets[i] : block.offsets[i + 1]]], minlength=_CLASSES)[:8]
        characters[i] = distance(classes / classes.sum(), known.classes)
        at = np.searchsorted(known.words, own)
        at[(at == len(known.words)) | (known.words[np.minimum(at, len(known.words) - 1)] != own if len(known.words) else True)] = len(known.words)
        common[i] = distance(np.bincount(at, minlength=len(known.words) + 1) / len(own), known.shares)
        limits[i] = word_limit(known.shares, len(own))
    return {"character_distance": characters, "word_distance": common, "_word_limit": limits}


def judge(documents: DataFrame, text: str = "text", language: str = "lang") -> DataFrame:
    """Add text statistics, distances from the document's language, and the verdict ``kept``.

    ``base_failed`` is true for a text of fewer than 50 words, or with over half of its
    words in repeated windows of three.  A longer text is also rejected when its
    characters by class or its common words are too far from those of all
    documents in its language.  The limits are wide: they catch tables, codes,
    gibberish and texts in another language, not unusual prose.

    Null and empty texts have no words and fail.  Documents without a language, or in one of
    fewer than 5,000 words in all, have distances of 0: only the other rules judge them.
    Copies count each time they occur.  Columns of the new names are replaced.
    """
    references = language_references(documents, text, language).toDF("_language", "_total", "_counts")
    labelled = documents.join(references, _label(language) == F.col("_language"), "left")
    counts = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    fields = f"{counts}, character_distance double, word_distance double, _word_limit double"
    judged = add_columns(
        labelled, fields, text, lambda block, *reference: _statistics(block) | _distances(block, *reference), "_language", "_total", "_counts"
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    near = (F.col("character_distance") <= MAX_CHARACTER_DISTANCE) & (F.col("word_distance") <= F.col("_word_limit"))
    return judged.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (near | (F.col("n_words") < MIN_COMPARED_WORDS))
    ).drop("_word_limit", "_language", "_total", "_counts")


def quality_report(documents: DataFrame) -> DataFrame:
    """One row per document with its statistics and the verdict."""
    return judge(documents.select("doc_id", "text", "lang")).drop("text", "lang")
