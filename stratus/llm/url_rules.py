"""Judge addresses by a list of hosts and paths that may hold many millions of entries."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.textbytes import Block, add_columns, blocks, list_array, prefix_hashes, span_hashes
from stratus.session import ensure_checkpoint_dir

#: Bits of the filter for each listed entry; about one unlisted address in 200 passes it.
BITS_PER_ENTRY = 16
#: The filter has 32 MB at most. Beyond 16 million entries more addresses pass, with the same verdicts.
MAX_FILTER_WORDS = 1 << 22

# Each entry sets four bits of one 64-bit block.
_BITS = 4
_PROBES = 1 << 20


def _places(hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The block of each hash in a filter of ``size`` blocks (a power of two), and its bits there."""
    bits = np.zeros(len(hashes), np.uint64)
    for at in range(_BITS):
        bits |= np.uint64(1) << (hashes >> np.uint64(6 * at) & np.uint64(63))
    return (hashes >> np.uint64(32) & np.uint64(size - 1)).astype(np.int64), bits


def _entry_hashes(block: Block) -> np.ndarray:
    return span_hashes(prefix_hashes(block.data), block.offsets[:-1], block.offsets[1:])


def build_filter(entries: DataFrame, count: int) -> np.ndarray:
    """A blocked Bloom filter of the one binary column of ``entries``.

    Blocks are combined by a Spark aggregate, so the driver gets the filter itself, whatever the list's size.
    """
    size = min(MAX_FILTER_WORDS, 1 << max(0, (count * BITS_PER_ENTRY // 64 - 1).bit_length()))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in blocks(batch.column(0))):
            at, bits = _places(_entry_hashes(block), size)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(bits.view(np.int64))], ["at", "bits"])

    blocked = entries.mapInArrow(place, "at long, bits long").groupBy("at").agg(F.bit_or("bits").alias("bits")).toArrow()
    found = np.zeros(size, np.uint64)
    found[blocked["at"].to_numpy()] = blocked["bits"].to_numpy().view(np.uint64)
    return found


def _candidates(known: np.ndarray, lengths: np.ndarray, block: Block, hosts: pa.Array) -> dict[str, pa.Array]:
    """Of each address, the parts that may be listed: from the start of a host label to a listed length of path."""
    prefix, data = prefix_hashes(block.data), block.data.tobytes()
    path = block.offsets[:-1] + np.asarray(hosts)
    dots = np.flatnonzero(block.data == ord(".")) + 1
    owner = np.searchsorted(block.offsets, dots - 1, "right") - 1
    inside = dots <= path[owner]
    starts = np.concatenate([block.offsets[:-1], dots[inside]])
    owner = np.concatenate([np.arange(len(block)), owner[inside]])
    pairs: list[tuple[int, bytes]] = []
    step = max(1, _PROBES // max(1, len(lengths)))
    for at in range(0, len(starts), step):
        ends = path[owner[at : at + step], None] + lengths
        row, length = np.nonzero(ends <= block.offsets[1:][owner[at : at + step], None])
        begin, end = starts[at : at + step][row], ends[row, length]
        where, bits = _places(span_hashes(prefix, begin, end), len(known))
        likely = np.flatnonzero(known[where] & bits == bits)
        found = zip(owner[at : at + step][row[likely]].tolist(), begin[likely].tolist(), end[likely].tolist(), strict=True)
        pairs += [(text, data[a:b]) for text, a, b in found]
    pairs.sort()
    counts = np.bincount(np.array([text for text, _ in pairs], np.int64), minlength=len(block))
    return {"_parts": list_array(pa.array([part for _, part in pairs], pa.binary()), counts)}


def judge_addresses(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host`` and ``path`` of each address, the ``rule`` that decides it, and the ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``).  A rule fits its host and
    all subdomains where the address's path starts with the rule's.  The longest fitting rule
    decides, of equally long ones that with the longer host, and ``block`` where the list has
    both verdicts for one rule.  An address that no rule fits gets ``default`` and a null ``rule``.

    A broadcast Bloom filter tells which parts of an address may be listed; a hash join with
    the list itself then removes the false ones.  The join is on distinct sets of such parts,
    so a host with a third of all pages takes part once.

    The host follows the first ``://`` and is lower-cased (A-Z); a null address, or one without ``://``,
    has an empty host and path.  Repeated rows are each judged.  Rules with a null host or path are
    ignored; without rules all get ``default``.  Existing columns of the new names are replaced.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    whole = F.coalesce(F.col(url), F.lit(""))
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    lower = F.translate(F.regexp_extract(whole, pattern, 1), string.ascii_uppercase, string.ascii_lowercase)
    split = pages.withColumns({"host": lower, "path": F.regexp_extract(whole, pattern, 2)})

    entry = F.concat("host", "path")
    listed = (
        rules.where(F.col("host").isNotNull() & F.col("path").isNotNull())
        .groupBy(entry.cast("binary").alias("part"), F.octet_length("host").alias("host_size"), F.octet_length("path").alias("path_size"))
        .agg(F.max("verdict").alias("verdict"))  # "block" is the greater one
        .checkpoint()
    )
    # No more lengths than the longest listed path has bytes.
    lengths = np.array(sorted(row.path_size for row in listed.select("path_size").distinct().collect()), np.int64)
    known = build_filter(listed.select("part"), listed.count())
    shared = pages.sparkSession.sparkContext.broadcast((known, lengths))
    named = split.withColumns({"_address": entry, "_host_size": F.octet_length("host")})
    probed = add_columns(named, "_parts array<binary>", "_address", lambda block, hosts: _candidates(*shared.value, block, hosts), "_host_size")

    best = F.max(F.struct(F.octet_length("part").alias("size"), "host_size", F.col("part").cast("string").alias("rule"), "verdict"))
    hits = (
        probed.select("_parts").where(F.size("_parts") > 0).distinct()
        .select("_parts", F.explode("_parts").alias("part"))
        .join(listed, "part")
        .groupBy(F.col("_parts").alias("_matched")).agg(best.alias("_best"))
    )
    return probed.join(hits, F.col("_parts") == F.col("_matched"), "left").withColumns(
        {"rule": F.col("_best.rule"), "verdict": F.coalesce("_best.verdict", F.lit(default))}
    ).drop("_address", "_host_size", "_parts", "_matched", "_best")
