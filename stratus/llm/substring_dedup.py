"""Remove long byte strings that occur more than once in a corpus."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.textbytes import Block, add_columns, list_array, prefix_hashes, span_hashes
from stratus.session import new_workspace

LENGTH = 400
_GRAM = 128
#: Bits of each filter that tasks get: 16 MB for a corpus of any size.
_FILTER_BITS = 27
_FOUND = "found array<struct<anchor:long,digest:long,start:int,count:int,stretch:binary>>"
_MATCHED = "anchor long, digest long, first struct<place:long,row:long,start:int>, again boolean, shared array<struct<start:int,stop:int>>"
_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
#: Bytes of text looked at together: each takes about a hundred bytes of memory meanwhile.
_BLOCK_BYTES = 1 << 19
#: Bytes of stretches that a task compares at once, where those of one anchor are not more.
_TOGETHER = 1 << 20
#: Bytes that a stretch counts for beside its content.
_ROW_BYTES = 100


def _stretches(block: Block, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of string starts that share an anchor: text, first start, number of starts, anchor hash.

    The anchor of a string is the smallest hash of its 128-byte pieces, the first of equal
    ones.  It depends on the string alone, so equal strings have equal anchors.
    """
    gram = min(_GRAM, length)
    span, total = length - gram + 1, len(block.data)
    room = np.repeat(block.offsets[1:], np.diff(block.offsets)) - np.arange(total)
    starts = np.flatnonzero(room >= length)
    if not len(starts):
        return (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64),)
    at = np.arange(total - gram + 1)
    hashes = span_hashes(prefix_hashes(block.data), at, at + gram)
    best, where, width = hashes.copy(), at.astype(np.int32), 1
    while width < span:  # smallest of the next `width` pieces, twice as many each time
        step = min(width, span - width)
        smaller = best[step:] < best[:-step]
        best = np.where(smaller, best[step:], best[:-step])
        where = np.where(smaller, where[step:], where[:-step])
        width += step
    anchors, text = where[starts], np.searchsorted(block.offsets, starts, "right") - 1
    fresh = np.ones(len(starts), bool)
    fresh[1:] = (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(fresh)
    return text[first], starts[first], np.diff([*first, len(starts)]), hashes[anchors[first]]


def _digests(block: Block, start: np.ndarray, stop: np.ndarray) -> pa.Array:
    return pa.array(span_hashes(prefix_hashes(block.data), start, stop).view(np.int64))


def _anchors(block: Block, length: int) -> dict[str, pa.Array]:
    text, start, count, anchor = _stretches(block, length)
    rows = pa.StructArray.from_arrays([pa.array(anchor.view(np.int64)), _digests(block, start, start + count + length - 1)], ["anchor", "digest"])
    return {"anchors": list_array(rows, np.bincount(text, minlength=len(block)))}


def _in_filter(anchor: np.ndarray, bits: np.ndarray) -> np.ndarray:
    bit = anchor & np.uint64((1 << _FILTER_BITS) - 1)  # the high bits of a smallest hash are mostly zero
    return (bits[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _candidates(block: Block, length: int, filters: Broadcast) -> dict[str, pa.Array]:
    """Stretches whose anchor repeats, with their bytes where others of that anchor differ."""
    text, start, count, anchor = _stretches(block, length)
    repeated, varied = filters.value
    kept = np.flatnonzero(_in_filter(anchor, repeated))
    data, stop = block.data.tobytes(), start + count + length - 1
    needed = _in_filter(anchor[kept], varied).tolist()
    pieces = [data[a:b] if use else None for a, b, use in zip(start[kept].tolist(), stop[kept].tolist(), needed, strict=True)]
    rows = pa.StructArray.from_arrays(
        [
            pa.array(anchor[kept].view(np.int64)),
            _digests(block, start[kept], stop[kept]),
            pa.array(start[kept] - block.offsets[text[kept]], pa.int32()),
            pa.array(count[kept], pa.int32()),
            pa.array(pieces, pa.binary()),
        ],
        ["anchor", "digest", "start", "count", "stretch"],
    )
    return {"found": list_array(rows, np.bincount(text[kept], minlength=len(block)))}


def _shared(stretches: list[bytes | None], length: int, keep_first: bool) -> list[list[dict[str, int]]]:
    """For each of some different stretches, its bytes in strings that another, or an earlier, one has.

    Strings are put in order of content and then place, as in a suffix array cut off at
    ``length``; neighbours in that order show whether a string has an earlier or a later match.
    """
    whole = [stretch or b"" for stretch in stretches]
    data = np.frombuffer(b"".join(whole), np.uint8)
    sizes = np.fromiter(map(len, whole), np.int64)
    begin, counts = np.cumsum(sizes) - sizes, np.maximum(sizes - length + 1, 0)
    first = np.cumsum(counts) - counts
    at = np.arange(counts.sum()) + np.repeat(begin - first, counts)
    hashes = span_hashes(prefix_hashes(data), at, at + length)
    order = np.argsort(hashes, kind="stable")
    same = hashes[order][1:] == hashes[order][:-1]
    matched = np.zeros(len(hashes), bool)
    matched[order[1:][same]] = True
    if not keep_first:
        matched[order[:-1][same]] = True
    found = []
    for start, count in zip(first.tolist(), counts.tolist(), strict=True):
        hit = np.flatnonzero(matched[start : start + count])
        cut = np.flatnonzero(np.diff(hit) > length)
        edges = zip(hit[[0, *(cut + 1)]].tolist(), hit[[*cut, -1]].tolist(), strict=True) if len(hit) else ()
        found.append([{"start": a, "stop": b + length} for a, b in edges])
    return found


def _cut(block: Block, found: pa.Array) -> dict[str, pa.Array | np.ndarray]:
    kept, clean, removed, runs = [], [], [], []
    for i, ranges in enumerate(found.to_pylist()):
        data = block.data[block.offsets[i] : block.offsets[i + 1]]
        depth = np.zeros(len(data) + 2, np.int64)
        for span in ranges or ():
            depth[span["start"] + 1] += 1
            depth[span["stop"] + 1] -= 1
        gone = np.cumsum(depth)[:-1] > 0
        kept.append(data[~gone[1:]].tobytes())
        character = np.cumsum((data & 0xC0) != 0x80)
        clean.append(data[~np.isin(character, character[gone[1:]])].tobytes().decode() if gone.any() else data.tobytes().decode())
        removed.append(int(gone.sum()))
        runs.append(int((gone[1:] & ~gone[:-1]).sum()))
    return {"kept": pa.array(kept, pa.binary()), "clean": pa.array(clean, pa.string()), "n_removed": np.array(removed, np.int64), "n_spans": np.array(runs, np.int64)}


def _match(batches: Iterator[pa.RecordBatch], length: int, keep_first: bool) -> Iterator[pa.RecordBatch]:
    """Compare stretches that arrive in order of anchor; strings of different anchors are never equal."""
    held: list[pa.RecordBatch] = []
    size = 0

    def done() -> pa.RecordBatch:
        table = pa.Table.from_batches(held)
        shared = pa.array(_shared(table["stretch"].to_pylist(), length, keep_first), _SPANS)
        return table.drop_columns("stretch").append_column("shared", shared).combine_chunks().to_batches()[0]

    for batch in batches:
        anchors = batch["anchor"].to_numpy()
        sizes = np.cumsum(np.append(0, pc.fill_null(pc.binary_length(batch["stretch"]), 0).to_numpy().astype(np.int64) + _ROW_BYTES))
        fresh = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
        if held and len(anchors) and held[-1]["anchor"][-1].as_py() != anchors[0]:
            fresh = np.append(0, fresh)
        at = 0
        for edge in fresh.tolist():
            if size + sizes[edge] - sizes[at] >= _TOGETHER:
                held.append(batch.slice(at, edge - at))
                yield done()
                held, size, at = [], 0, edge
        if at < len(anchors):
            held.append(batch.slice(at))
            size += sizes[-1] - sizes[at]
    if held:
        yield done()


def _anchor_filters(plain: DataFrame, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Bits of two filters: anchors that occur twice or more, and those in stretches of different content."""
    found = add_columns(plain, "anchors array<struct<anchor:long,digest:long>>", "text", partial(_anchors, length=length), block_bytes=_BLOCK_BYTES)
    anchors = found.select(F.explode("anchors").alias("one")).groupBy("one.anchor").agg(
        F.count("*").alias("times"), (F.min("one.digest") != F.max("one.digest")).alias("varied")
    )
    bit = F.col("anchor").bitwiseAND((1 << _FILTER_BITS) - 1)
    bits = anchors.where("times > 1").groupBy(bit.alias("bit")).agg(F.max("varied").alias("varied"))
    position = F.expr("bitmap_bit_position(bit + 1)")
    filled = bits.groupBy(F.expr("bitmap_bucket_number(bit + 1)").alias("bucket")).agg(
        F.bitmap_construct_agg(position).alias("repeated"), F.bitmap_construct_agg(F.when(F.col("varied"), position)).alias("varied")
    )
    filters = np.zeros((1 << _FILTER_BITS) // 8, np.uint8), np.zeros((1 << _FILTER_BITS) // 8, np.uint8)
    for part in filled.toLocalIterator():  # 4096 rows of 8 KB at most
        for bits, name in zip(filters, ("repeated", "varied"), strict=True):
            size = len(part[name])
            bits[(part["bucket"] - 1) * size : part["bucket"] * size] = np.frombuffer(part[name], np.uint8)
    return filters


def cut_repeats(documents: DataFrame, length: int = LENGTH, keep_first: bool = False, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Take out every byte in a string of ``length`` bytes that also starts somewhere else.

    Adds ``kept`` (the bytes that stay), ``clean`` (the text without any character
    that lost a byte), ``n_removed`` and ``n_spans``.  With
    ``keep_first`` the first occurrence by key and place stays.  Strings are judged
    on the whole input, within a document too, and never cross documents.

    Only strings whose anchor occurs twice are compared.  Filters of fixed size pick
    them, so what they let through in error costs time but changes nothing.  Stretches of
    text with equal content are merged before those of one anchor meet, so that a passage
    with very many copies is compared once.

    Null counts as empty, and shorter texts stay as they are.  Rows equal in key and text
    repeat each other; with ``keep_first`` they count as one document, and all of them
    keep its first copies.  Columns of the new names are replaced.
    """
    spark = documents.sparkSession
    work = new_workspace(spark, "repeats")
    row = F.xxhash64(F.col(key), F.coalesce(text, F.lit("")))
    plain = documents.select(row.alias("row"), F.coalesce(F.col(key).cast("long"), F.lit((1 << 63) - 1)).alias("place"), F.col(text).alias("text"))
    filters = spark.sparkContext.broadcast(_anchor_filters(plain, length))
    add_columns(plain, _FOUND, "text", partial(_candidates, length=length, filters=filters), block_bytes=_BLOCK_BYTES).select(
        "row", "place", F.explode("found").alias("one")
    ).select(F.struct("place", "row", "one.start").alias("at"), "one.anchor", "one.digest", "one.count", "one.stretch").write.option(
        "compression", "zstd"
    ).parquet(f"{work}/stretches")
    stretches = spark.read.parquet(f"{work}/stretches")

    different = stretches.groupBy("anchor", "digest").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count("*").alias("times"), F.first("stretch").alias("stretch")
    )
    again = F.col("first") != F.col("last") if keep_first else F.col("times") > 1
    by_anchor = different.select("anchor", "digest", "first", again.alias("again"), "stretch").repartition("anchor").sortWithinPartitions("anchor", "first")
    matched = by_anchor.mapInArrow(partial(_match, length=length, keep_first=keep_first), _MATCHED)
    # read back from files, the join below can split the copies of a frequent stretch over tasks
    matched.where("again or size(shared) > 0").write.parquet(f"{work}/matched")

    whole = F.col("again") & (F.col("at") != F.col("first")) if keep_first else F.col("again")
    start = F.col("at.start")
    spans = F.when(whole, F.array(F.struct(start.alias("start"), (start + F.col("count") + (length - 1)).alias("stop")))).otherwise(
        F.transform("shared", lambda span: F.struct((span.start + start).alias("start"), (span.stop + start).alias("stop")))
    )
    covered = (
        stretches.drop("stretch").join(spark.read.parquet(f"{work}/matched"), ["anchor", "digest"])
        .select(F.col("at.row").alias("_row"), F.explode(spans).alias("span"))
        .groupBy("_row").agg(F.collect_set("span").alias("_found"))
    )
    joined = documents.withColumn("_own", row).join(covered, F.col("_own") == F.col("_row"), "left").drop("_own", "_row")
    return add_columns(joined, "kept binary, clean string, n_removed long, n_spans long", text, _cut, "_found", block_bytes=_BLOCK_BYTES).drop("_found")


def repeated_bytes_report(documents: DataFrame) -> DataFrame:
    """One row per document: its bytes, those in repeated strings, and the digest of the rest."""
    return cut_repeats(documents.select("doc_id", "text")).select(
        "doc_id", (F.octet_length("kept") + F.col("n_removed")).cast("long").alias("n_bytes"), "n_removed", "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )
