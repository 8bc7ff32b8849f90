"""Find benchmark passages in training documents and take them out."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.textbytes import (
    LOWER, PLAIN_WORD, Block, add_columns, blocks, find_words, list_array, prefix_hashes, span_hashes, whole_windows,
    window_hashes,
)
from stratus.session import ensure_checkpoint_dir

WINDOW_WORDS = 10

#: Benchmark windows that are broadcast at once, at about 200 bytes each.
BROADCAST_WINDOWS = 500_000

_FILTER_BITS = 22


def benchmark_windows(items: DataFrame, size: int = WINDOW_WORDS, item: str = "item_id", text: str = "text") -> DataFrame:
    """Distinct (item, window) rows: every ``size`` consecutive words of each item, joined by spaces.

    Words are lower-cased runs of digits, letters and non-ASCII characters.  An
    item of fewer words is one window; one without words or without an id has none.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for block in blocks(batch.column(1)):
                lower = LOWER[block.data]
                words = find_words(Block(lower, block.offsets), PLAIN_WORD)
                data, owners, windows = lower.tobytes(), [], []
                for i, (begin, stop) in enumerate(zip(words.first[:-1], words.first[1:], strict=True)):
                    own = [data[a:b] for a, b in zip(words.start[begin:stop], words.end[begin:stop], strict=True)]
                    found = {b" ".join(own[k : k + size]) for k in range(max(1, len(own) - size + 1))} - {b""}
                    owners += [batch.column(0)[at + i]] * len(found)
                    windows += found
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x.as_py() for x in owners], pa.string()), pa.array(windows, pa.binary())], ["item", "words"]
                )
                at += len(block)

    named = items.where(F.col(item).isNotNull()).select(F.col(item).cast("string"), F.col(text))
    return named.mapInArrow(cut, "item string, words binary").distinct()


class WindowSet:
    """A hash set of windows for lookups by whole arrays of hashes."""

    def __init__(self, rows: list) -> None:
        items: dict[bytes, list[str]] = {}
        for row in rows:
            items.setdefault(bytes(row["words"]), []).append(row["item"])
        by_size: dict[int, list[bytes]] = {}
        for words in items:
            by_size.setdefault(words.count(b" ") + 1, []).append(words)
        self.items = items
        self.by_size = {size: self._table(windows, size) for size, windows in by_size.items()}

    @staticmethod
    def _table(windows: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
        data = np.frombuffer(b"\n".join(windows), np.uint8)
        words = find_words(Block(data, np.array([0, len(data)])), PLAIN_WORD)
        hashes = np.unique(window_hashes(span_hashes(prefix_hashes(data), words.start, words.end), size)[::size])
        likely = np.zeros(1 << _FILTER_BITS, bool)
        likely[hashes >> np.uint64(64 - _FILTER_BITS)] = True
        return hashes, likely

    def find(self, hashes: np.ndarray, size: int) -> np.ndarray:
        """Indexes of the hashes that are in the set."""
        known, likely = self.by_size[size]
        maybe = np.flatnonzero(likely[hashes >> np.uint64(64 - _FILTER_BITS)])
        at = np.minimum(np.searchsorted(known, hashes[maybe]), len(known) - 1)
        return maybe[known[at] == hashes[maybe]]


def _scan(windows: WindowSet, block: Block) -> dict[str, pa.Array | np.ndarray]:
    lower = LOWER[block.data]
    words = find_words(Block(lower, block.offsets), PLAIN_WORD)
    hashes, owner, data = span_hashes(prefix_hashes(lower), words.start, words.end), words.text, lower.tobytes()
    depth = np.zeros(len(hashes) + 1, np.int64)
    items: dict[int, set[str]] = {}
    for size in windows.by_size:
        found = windows.find(window_hashes(hashes, size), size)
        for at in found[whole_windows(words.first, size)[found]].tolist():
            stop = at + size
            key = b" ".join([data[a:b] for a, b in zip(words.start[at:stop], words.end[at:stop], strict=True)])
            if key in windows.items:  # equal hashes alone do not count
                depth[at] += 1
                depth[stop] -= 1
                items.setdefault(int(owner[at]), set()).update(windows.items[key])
    hit = np.flatnonzero(np.cumsum(depth[:-1]))
    return {
        "n_words": np.diff(words.first).astype(np.int64),
        "hit_words": list_array(pa.array(hit - words.first[owner[hit]], pa.int32()), np.diff(np.searchsorted(hit, words.first))),
        "hit_items": pa.array([sorted(items.get(i, ())) for i in range(len(block))], pa.list_(pa.string())),
    }


def find_contamination(
    documents: DataFrame, items: DataFrame, size: int = WINDOW_WORDS, text: str = "text", limit: int = BROADCAST_WINDOWS
) -> DataFrame:
    """Mark the words of each document that lie in a window of a benchmark item.

    Adds ``n_words``, ``hit_words`` (positions of the words inside any occurrence of
    a window, in order) and ``hit_items`` (ids of their items as sorted strings).
    The windows are broadcast as a hash set, so documents are read once and never
    shuffled; a hit counts after its words are compared.  More than ``limit``
    windows are broadcast in several parts, with one pass over the documents each.

    Null and empty texts have no words.  Repeated documents are each marked.
    Without benchmark rows nothing is hit.  Columns of the new names are replaced.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    windows = benchmark_windows(items, size).checkpoint()
    parts = max(1, math.ceil(windows.count() / limit))
    marked = documents
    for part in range(parts):
        rows = windows.where(F.pmod(F.xxhash64("item", "words"), F.lit(parts)) == part).collect()
        shared = spark.sparkContext.broadcast(WindowSet(rows))
        if part:
            marked = marked.withColumnsRenamed({"hit_words": "_words", "hit_items": "_items"}).checkpoint()
        marked = add_columns(
            marked, "n_words long, hit_words array<int>, hit_items array<string>", text,
            lambda block, shared=shared: _scan(shared.value, block),
        )
        if part:
            marked = marked.withColumns(
                {name: F.array_sort(F.array_union(f"_{name[4:]}", name)) for name in ("hit_words", "hit_items")}
            ).drop("_words", "_items")
    return marked


def cut_hits(marked: DataFrame, text: str = "text") -> DataFrame:
    """Remove the hit words, and what stands between them, from the texts that have any."""

    @F.pandas_udf("string")
    def cut(texts: pd.Series, hits: pd.Series) -> pd.Series:
        return pd.Series([_without(one, found) for one, found in zip(texts, hits, strict=True)])

    return marked.withColumn(text, F.when(F.size("hit_words") > 0, cut(text, "hit_words")).otherwise(F.col(text)))


def _without(text: str | None, hits: np.ndarray | None) -> str | None:
    if text is None or hits is None or not len(hits):
        return text
    data = text.encode()
    lower = LOWER[np.frombuffer(data, np.uint8)]
    words = find_words(Block(lower, np.array([0, len(data)])), PLAIN_WORD)
    runs = np.split(hits, np.flatnonzero(np.diff(hits) > 1) + 1)
    kept, at = [], 0
    for run in runs:
        kept.append(data[at : words.start[run[0]]])
        at = words.end[run[-1]]
    return b"".join([*kept, data[at:]]).decode()


def contamination_report(documents: DataFrame, items: DataFrame) -> DataFrame:
    """One row per document: its words, the words hit, the items hit and their digest."""
    marked = find_contamination(documents.select("doc_id", "text"), items)
    return marked.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
        "hit_items",
    )
