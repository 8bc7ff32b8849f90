"""Remove passages that repeat across documents, found by runs of sentences."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.textbytes import (
    LOWER, PLAIN_WORD, Block, add_columns, find_words, list_array, prefix_hashes, running_hash, span_hashes,
)
from stratus.session import new_workspace

#: A run is extended by whole sentences until it has this many words.
RUN_WORDS = 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_STOP = np.zeros(256, bool)
_STOP[list(b".!?")] = True


def _sentences(block: Block, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First byte, first word and text of each sentence, whether it is a piece, and the hashes of all words.

    Sentences end after . ! ? before white space and at line breaks.  One of over
    ``longest`` words is cut into pieces before each word whose hash is the smallest
    nearby, so a passage has the same pieces wherever it stands.  Each has a word at least.
    """
    lower = LOWER[block.data]
    words = find_words(Block(lower, block.offsets), PLAIN_WORD)
    gap = _SPACE[lower]
    ends = np.zeros(len(lower) + 1, np.int64)
    stops = lower == 0x0A
    stops[:-1] |= _STOP[lower[:-1]] & gap[1:]
    np.cumsum(stops, out=ends[1:])
    owner = words.text
    fresh = np.ones(len(owner), bool)
    fresh[1:] = (owner[1:] != owner[:-1]) | (ends[words.start[1:]] != ends[words.start[:-1]])
    first = np.flatnonzero(fresh)
    hashes = span_hashes(prefix_hashes(lower), words.start, words.end)
    sizes = np.diff(np.append(first, len(owner)))
    sentence, long = np.repeat(np.arange(len(first)), sizes), np.repeat(sizes > longest, sizes)
    smallest = long.copy()
    for step in range(1, max(1, longest // 5) + 1):
        near = sentence[step:] == sentence[:-step]
        smallest[step:] &= ~near | (hashes[step:] <= hashes[:-step])
        smallest[:-step] &= ~near | (hashes[:-step] <= hashes[step:])
    first = np.flatnonzero(fresh | smallest)
    return words.start[first], first, owner[first], long[first], hashes


def _runs(block: Block, least: int) -> dict[str, pa.Array | np.ndarray]:
    _, first, owner, piece, hashes = _sentences(block, least)
    edges = np.append(first, len(hashes))
    index = np.arange(len(first))
    stop = np.maximum(index + 2, np.searchsorted(edges, first + least))
    bounds = np.searchsorted(owner, np.arange(len(block) + 1))
    whole = stop <= bounds[1:][owner]
    # Pieces differ in length, so a run also ends with each: else the last ones of a passage stay uncovered.
    last = np.flatnonzero(piece) + 1
    begin = np.minimum(last - 2, np.searchsorted(edges, edges[last] - least, "right") - 1)
    fits = begin >= bounds[owner[last - 1]]
    both = np.concatenate([index[whole] * (len(first) + 1) + stop[whole], begin[fits] * (len(first) + 1) + last[fits]])
    index, stop = np.divmod(np.unique(both), len(first) + 1)
    runs = pa.StructArray.from_arrays(
        [
            pa.array(span_hashes(running_hash(hashes), edges[index], edges[stop]).view(np.int64)),
            pa.array(index - bounds[owner[index]], pa.int32()),
            pa.array(stop - bounds[owner[index]], pa.int32()),
        ],
        ["hash", "start", "stop"],
    )
    return {"runs": list_array(runs, np.diff(np.searchsorted(index, bounds)))}


def _cut(block: Block, covered: pa.Array, least: int) -> dict[str, pa.Array | np.ndarray]:
    starts, _, owner, _, _ = _sentences(block, least)
    bounds, data = np.searchsorted(owner, np.arange(len(block) + 1)), block.data.tobytes()
    texts, removed = [], []
    for i, ranges in enumerate(covered.to_pylist()):
        begin, end = block.offsets[i], block.offsets[i + 1]
        edges = [*starts[bounds[i] : bounds[i + 1]].tolist(), end]
        gone = np.zeros(len(edges) - 1, bool)
        for span in ranges or ():
            gone[span["start"] : span["stop"]] = True
        kept = [data[begin : edges[0]], *(data[edges[k] : edges[k + 1]] for k in np.flatnonzero(~gone))]
        texts.append(b"".join(kept).decode())
        removed.append(int(gone.sum()))
    return {"_kept": pa.array(texts, pa.string()), "n_sentences": np.diff(bounds), "n_removed": np.array(removed, np.int64)}


def drop_repeated_sentences(documents: DataFrame, least: int = RUN_WORDS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove sentences that lie in a run of sentences seen before.

    From each sentence on, a run takes two sentences or more until it has ``least``
    words; longer sentences count as several.  Runs are compared by their lower-cased words over all documents; the
    first by ``key`` and place stays, and every sentence inside another one is taken
    out of ``text``.  Adds ``n_sentences`` and ``n_removed``, replacing such columns.

    Documents shorter than a run never change.  A null text stays null.  Rows
    without a key count as last.  Rows equal in key and text are one document: what
    repeats within it goes, and each row keeps its first copy.
    """
    row = F.struct(F.coalesce(F.col(key).cast("long"), F.lit((1 << 63) - 1)).alias("key"), F.xxhash64(F.coalesce(text, F.lit(""))).alias("digest"))
    cut = add_columns(
        documents.select(row.alias("_row"), F.col(text).alias("text")), "runs array<struct<hash:long,start:int,stop:int>>", "text",
        lambda block: _runs(block, least),
    )
    runs = cut.select("_row", F.explode("runs").alias("run")).select("_row", "run.*")
    earliest = (
        runs.groupBy(F.col("hash").alias("_hash"))
        .agg(F.min(F.struct("_row", "start")).alias("first"), F.max(F.struct("_row", "start")).alias("last"))
        .where(F.col("first") != F.col("last"))
    )
    # read back from files, the join below can split the copies of a frequent run over tasks
    repeated = f"{new_workspace(documents.sparkSession, 'sentences')}/repeated"
    earliest.drop("last").write.parquet(repeated)
    earliest = documents.sparkSession.read.parquet(repeated)
    later = runs.join(earliest, F.col("hash") == F.col("_hash")).where(F.struct("_row", "start") != F.col("first"))
    covered = later.groupBy(F.col("_row").alias("_covered")).agg(F.collect_set(F.struct("start", "stop")).alias("_ranges"))
    joined = documents.withColumn("_row", row).join(covered, F.col("_row") == F.col("_covered"), "left").drop("_row", "_covered")
    made = add_columns(joined, "_kept string, n_sentences long, n_removed long", text, lambda block, ranges: _cut(block, ranges, least), "_ranges")
    return made.withColumn(text, F.when(F.col("n_removed") > 0, F.col("_kept")).otherwise(F.col(text))).drop("_kept", "_ranges")


def repeated_sentence_report(documents: DataFrame) -> DataFrame:
    """One row per document: its sentences, those removed, and the text that stays."""
    return drop_repeated_sentences(documents.select("doc_id", "text")).select(
        "doc_id", "n_sentences", "n_removed", (F.col("n_removed") > 0).alias("repeats"), "text"
    )
