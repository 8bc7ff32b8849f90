"""Byte-level BPE: encode texts to token ids and decode them, with DuckDB inside each task.

A token file lists one token per line, as base64, with its rank.  Ranks are the
ids, and a lower rank is merged earlier.
"""

from __future__ import annotations

import base64
import hashlib

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.textbytes import Block, add_columns, blocks

#: How texts are cut before merging: contractions, letters, digits, symbols, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Bytes of words and ids after which a Python worker forgets those not used since it last did so.
_KNOWN_BYTES = 24 << 20
#: Bytes of new words that are merged at once; a longer word is merged alone.
_LEARN_BYTES = 1 << 18
#: Longer words are cut first, where no token can cover the cut.
_LONG_WORD = 48

# Each round contracts the leftmost of a word's lowest-ranked pairs.  The table keeps
# one row for each byte, whose token a round replaces: the second one of a pair
# becomes -1.  A word takes part until no pair of it is known.
_ENCODE = """
WITH RECURSIVE state (pos, word, token) USING KEY (pos) AS (
    SELECT pos, word, token FROM letters
    UNION ALL (
        WITH pairs AS MATERIALIZED (
            SELECT word, pos, token, before, merged
            FROM (
                SELECT *, lag(pos) OVER spot AS before, if(lead(word) OVER spot = word, lead(token) OVER spot, -1) AS following
                FROM (SELECT * FROM state WHERE token >= 0) WINDOW spot AS (ORDER BY pos)
            ) LEFT JOIN merges ON token = first AND following = second
        ), lowest AS (
            SELECT word, min(merged) AS lowest, arg_min(pos, (merged::BIGINT << 32) + pos) AS start
            FROM pairs WHERE merged IS NOT NULL GROUP BY word
        )
        SELECT pos, word, CAST(CASE start WHEN pos THEN lowest WHEN before THEN -1 ELSE token END AS INTEGER)
        FROM pairs JOIN lowest USING (word)
    )
)
SELECT word, token FROM state WHERE token >= 0 ORDER BY pos
"""

# The same for long words, which may repeat one pair very often: a round contracts
# every occurrence of the lowest-ranked pair, from the left.  "run" counts such pairs
# right before a token, and after an odd number of them ("aaa") the token is the
# second of a pair.
_ENCODE_LONG = """
WITH RECURSIVE state (pos, word, token) USING KEY (pos) AS (
    SELECT pos, word, token FROM letters
    UNION ALL (
        WITH pairs AS MATERIALIZED (
            SELECT word, pos, token, merged, place
            FROM (
                SELECT *, row_number() OVER spot AS place, if(lead(word) OVER spot = word, lead(token) OVER spot, -1) AS following
                FROM (SELECT * FROM state WHERE token >= 0) WINDOW spot AS (ORDER BY pos)
            ) LEFT JOIN merges ON token = first AND following = second
        ), lowest AS (
            SELECT word, min(merged) AS lowest, min(place) AS start FROM pairs GROUP BY word HAVING min(merged) IS NOT NULL
        )
        SELECT pos, word, CAST(if(run % 2 = 1, -1, if(low, merged, token)) AS INTEGER)
        FROM (
            SELECT *, place - greatest(start, 1 + coalesce(max(if(low, 0, place)) OVER (
                ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) AS run
            FROM (SELECT *, coalesce(merged = lowest, false) AS low FROM pairs JOIN lowest USING (word))
        )
    )
)
SELECT word, token FROM state WHERE token >= 0 ORDER BY pos
"""

_DECODE = """
SELECT list(piece ORDER BY pos) AS pieces FROM ids JOIN vocabulary USING (token) GROUP BY text ORDER BY text
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a token file."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def merge_table(ranks: dict[bytes, int]) -> pa.Table:
    """The pairs of tokens that a word's bytes can meet in, with the token they make."""
    pairs = [
        (ranks[token[:cut]], ranks[token[cut:]], rank)
        for token, rank in ranks.items()
        for cut in range(1, len(token))
        if token[:cut] in ranks and token[cut:] in ranks
    ]
    first, second, merged = zip(*pairs, strict=True) if pairs else ((), (), ())
    return pa.table({"first": pa.array(first, pa.int32()), "second": pa.array(second, pa.int32()), "merged": pa.array(merged, pa.int32())})


class Codec:
    """A DuckDB connection with the merge table and the words met so far."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        # Without a folder to spill to, nothing is left on the worker's disk.
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "600MB", "temp_directory": ""})
        merges = merge_table(ranks)
        vocabulary = pa.table({"token": pa.array(ranks.values(), pa.int32()), "piece": pa.array(ranks, pa.binary())})
        self.db.register("given_merges", merges)
        self.db.register("given_vocabulary", vocabulary)
        self.db.execute("CREATE TABLE merges AS FROM given_merges; CREATE TABLE vocabulary AS FROM given_vocabulary")
        self.letters = np.array([ranks[bytes([value])] for value in range(256)], np.int32)
        self.ranks, self.sizes = ranks, {}
        for token in ranks:
            self.sizes.setdefault(token[:2], set()).add(len(token))
        self.known: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}
        self.known_bytes = 0
        self.split = regex.compile(SPLIT_PATTERN).findall

    def _parts(self, word: bytes) -> list[bytes]:
        """A long word cut wherever no token of the vocabulary occurs across the cut: nothing is ever merged there."""
        if len(word) <= _LONG_WORD:
            return [word]
        cuts, reach = [0], 1
        for at in range(len(word) - 1):
            if at and at >= reach:
                cuts.append(at)
            for size in self.sizes.get(word[at : at + 2], ()):
                if at + size > reach and word[at : at + size] in self.ranks:
                    reach = at + size
            reach = max(reach, at + 1)
        if len(word) - 1 >= reach:
            cuts.append(len(word) - 1)
        return [word[a:b] for a, b in zip(cuts, [*cuts[1:], len(word)], strict=True)]

    def _merge(self, words: list[bytes], query: str) -> list[bytes]:
        """The packed ids of each word."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        letters = pa.table({
            "word": np.repeat(np.arange(len(words), dtype=np.int32), sizes),
            "pos": np.arange(sizes.sum(), dtype=np.int32),
            "token": self.letters[np.frombuffer(b"".join(words), np.uint8)],
        })
        self.db.register("letters", letters)
        found = self.db.execute(query).fetchnumpy()
        tokens, ends = found["token"].astype("<u4").tobytes(), 4 * np.searchsorted(found["word"], np.arange(len(words) + 1))
        return [tokens[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]

    def _learn(self, words: list[str]) -> None:
        cut = [self._parts(word.encode()) for word in words]
        every, ids = set().union(*cut), {}
        long = {part for part in every if len(part) > _LONG_WORD}
        for query, parts in ((_ENCODE, list(every - long)), (_ENCODE_LONG, list(long))):
            ends, at = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts))), 0
            while at < len(parts):
                stop = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + _LEARN_BYTES, "right")))
                ids.update(zip(parts[at:stop], self._merge(parts[at:stop], query), strict=True))
                at = stop
        for word, own in zip(words, cut, strict=True):
            self._remember(word, ids[own[0]] if len(own) == 1 else b"".join(map(ids.__getitem__, own)))

    def _remember(self, word: str, ids: bytes) -> None:
        self.known[word] = ids
        self.known_bytes += len(ids) + len(word) + 150

    def encode(self, block: Block) -> dict[str, pa.Array]:
        data = block.data.tobytes()
        texts = [self.split(data[a:b].decode()) for a, b in zip(block.offsets[:-1], block.offsets[1:], strict=True)]
        if self.known_bytes > _KNOWN_BYTES:
            self.before, self.known, self.known_bytes = self.known, {}, 0
        missing = set().union(*texts) - self.known.keys()
        for word in missing & self.before.keys():
            self._remember(word, self.before.pop(word))
        if fresh := list(missing - self.known.keys()):
            self._learn(fresh)
        return {"token_ids": pa.array([b"".join(map(self.known.__getitem__, words)) for words in texts], pa.binary())}

    def decode(self, block: Block) -> dict[str, pa.Array]:
        sizes = np.diff(block.offsets) // 4
        ids = pa.table({
            "text": np.repeat(np.arange(len(block), dtype=np.int32), sizes),
            "pos": np.arange(sizes.sum(), dtype=np.int32),
            "token": block.data.view("<u4").astype(np.int32),
        })
        self.db.register("ids", ids)
        pieces = self.db.sql(_DECODE).to_arrow_table()["pieces"].combine_chunks().flatten().cast(pa.large_binary())
        ends = np.frombuffer(pieces.buffers()[1], np.int64)[pieces.offset :][np.concatenate([[0], np.cumsum(sizes)])]
        data = pieces.buffers()[2].to_pybytes() if len(pieces) else b""
        return {"decoded": pa.array([data[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.binary())}

    def round_trip(self, block: Block) -> dict[str, pa.Array]:
        coded = self.encode(block)
        return coded | self.decode(next(blocks(coded["token_ids"], 1 << 60)))


_codecs: dict[str, Codec] = {}


def _codec(version: str, ranks: Broadcast) -> Codec:
    """The codec of this Python worker, which serves all its tasks."""
    if version not in _codecs:
        _codecs.clear()
        _codecs[version] = Codec(ranks.value)
    return _codecs[version]


def _shared(spark: SparkSession, path: str) -> tuple[str, Broadcast]:
    with open(path, "rb") as file:
        version = hashlib.sha256(file.read()).hexdigest()
    return version, spark.sparkContext.broadcast(read_ranks(path))


def encode(documents: DataFrame, path: str, text: str = "text") -> DataFrame:
    """Add ``token_ids``: the ids of each whole text as packed little-endian unsigned 32-bit integers.

    Each match of the split pattern is encoded on its own; strings that look like
    special tokens are ordinary text.  Null and empty texts have no ids.  An
    existing ``token_ids`` column is replaced, and rows stay where they are.
    """
    version, ranks = _shared(documents.sparkSession, path)
    return add_columns(documents, "token_ids binary", text, lambda block: _codec(version, ranks).encode(block))


def decode(encoded: DataFrame, path: str, ids: str = "token_ids") -> DataFrame:
    """Add ``decoded``: the bytes that the ids of each row stand for; null counts as no ids."""
    version, ranks = _shared(encoded.sparkSession, path)
    return add_columns(encoded, "decoded binary", ids, lambda block: _codec(version, ranks).decode(block))


def round_trip(documents: DataFrame, path: str, text: str = "text") -> DataFrame:
    """Add ``token_ids`` and ``decoded`` at once, as :func:`encode` and :func:`decode` do one after the other.

    One Python worker per task does both, with one database.
    """
    version, ranks = _shared(documents.sparkSession, path)
    fields = "token_ids binary, decoded binary"
    return add_columns(documents, fields, text, lambda block: _codec(version, ranks).round_trip(block))


def round_trip_report(documents: DataFrame, path: str) -> DataFrame:
    """One row per document: its token count and the digests of its ids and of the decoded bytes."""
    return round_trip(documents.select("doc_id", "text"), path).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
