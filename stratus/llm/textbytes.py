"""Vectorised helpers for UTF-8 text in Arrow batches.

Texts are handled as one numpy byte array and the offsets of each text in it.
Blocks of a few MB keep the temporary arrays of a Python worker small however
many rows a batch holds; a text is never cut, so one very long text makes one
block of its own size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

BLOCK_BYTES = 1 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)

#: Bytes of words that white space separates.
SPACED_WORD = np.ones(256, bool)
SPACED_WORD[[0x20, *range(0x09, 0x0E)]] = False

#: Bytes of words of digits, lower-case letters and everything beyond ASCII.
PLAIN_WORD = np.zeros(256, bool)
PLAIN_WORD[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

#: Maps A-Z to a-z and leaves every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


class Block(NamedTuple):
    """Consecutive texts: text i is data[offsets[i]:offsets[i + 1]]."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


class Words(NamedTuple):
    """Words of a block in order; those of text i are first[i]:first[i + 1]."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def text(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a column of texts or bytes into blocks of about ``limit`` bytes; null counts as empty."""
    column = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(column):
        stop = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield Block(data[offsets[at] : offsets[stop]], offsets[at : stop + 1] - offsets[at])
        at = stop


def find_words(block: Block, letters: np.ndarray) -> Words:
    """Maximal runs of bytes for which ``letters`` is true; a run ends with its text."""
    inside = letters[block.data]
    before, after = np.zeros_like(inside), np.zeros_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    edges = block.offsets[(block.offsets > 0) & (block.offsets < len(inside))]
    before[edges], after[edges - 1] = False, False
    start = np.flatnonzero(inside & ~before)
    return Words(start, np.flatnonzero(inside & ~after) + 1, np.searchsorted(start, block.offsets))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that each input bit changes about half of the output bits."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, _MULTIPLIER, np.uint64), np.full(size, _INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, out=up), np.cumprod(down, out=down)


def running_hash(codes: np.ndarray) -> np.ndarray:
    """Polynomial hash of every prefix of 64-bit codes: the input of ``span_hashes``."""
    up, _ = _powers(1 << max(20, int(len(codes)).bit_length()))
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * up[: len(codes)], out=total[1:])
    return total


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """``running_hash`` over bytes."""
    return running_hash(_BYTE_CODES[data])


def span_hashes(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the items start:end for many spans at once; equal items give equal hashes."""
    _, down = _powers(1 << max(20, int(len(prefix) - 1).bit_length()))
    return mix((prefix[end] - prefix[start]) * down[start] + (end - start).astype(np.uint64))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every ``size`` consecutive items, by the index of the first."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = np.full(count, size, np.uint64)
    for at in range(size):
        total *= np.uint64(_MULTIPLIER)
        total += hashes[at : at + count]
    return mix(total)


def whole_windows(first: np.ndarray, size: int) -> np.ndarray:
    """Which windows of ``size`` consecutive items lie within one text, by the index of the first."""
    count = int(first[-1]) - size + 1
    if count <= 0:
        return np.empty(0, bool)
    left = np.repeat(first[1:], np.diff(first))[:count] - np.arange(count)
    return left >= size


def per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum the values of each text's items."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return total[first[1:]] - total[first[:-1]]


def list_array(values: pa.Array, counts: np.ndarray) -> pa.ListArray:
    """A list column whose row i holds the next ``counts[i]`` values."""
    offsets = np.zeros(len(counts) + 1, np.int32)
    np.cumsum(counts, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), values)


def add_columns(
    frame: DataFrame, fields: str, column: str, compute: Callable[..., dict[str, pa.Array | np.ndarray]], *beside: str,
    keep: bool = True, block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add columns that ``compute`` derives from the texts of ``column``, block by block.

    ``compute`` also gets the block's values of the columns named in ``beside``.
    ``fields`` lists the new columns as DDL.  As with ``withColumn``, a new
    column replaces one of the same name, whatever its case.  Rows keep their
    partition and order, so nothing is shuffled.  Without ``keep`` the texts are left out.
    A smaller ``block_bytes`` suits a ``compute`` that needs many bytes of memory for each byte of text.
    """
    new = StructType.fromDDL(fields)
    taken = {name.lower() for name in new.names} | (set() if keep else {column.lower()})
    kept = [name for name in frame.columns if name.lower() not in taken]
    # A column that is kept is sent to Python once, not again as an input.
    apart = [name for name in dict.fromkeys([column, *beside]) if name not in kept]
    source = frame.select(*[frame[f"`{name}`"] for name in kept], *[frame[f"`{name}`"].alias(f"_in{i}") for i, name in enumerate(apart)])
    texts, *others = [[*kept, *apart].index(name) for name in [column, *beside]]
    schema = StructType([source.schema[name] for name in kept] + new.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for block in blocks(batch.column(texts), block_bytes):
                made = compute(block, *[batch.column(i).slice(at, len(block)) for i in others])
                columns = [batch.column(i).slice(at, len(block)) for i in range(len(kept))]
                columns += [pa.array(made[name]) if isinstance(made[name], np.ndarray) else made[name] for name in new.names]
                yield pa.RecordBatch.from_arrays(columns, [*kept, *new.names])
                at += len(block)

    return source.mapInArrow(run, schema)
