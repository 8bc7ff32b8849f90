"""Score texts with a log-bilinear neural language model trained on the corpus itself."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.textbytes import LOWER, SPACED_WORD, Block, add_columns, blocks, find_words, list_array, prefix_hashes, span_hashes
from stratus.session import ensure_checkpoint_dir, new_workspace

#: A token with this share of all has vectors of its own, so there are 100,000 at most; the rest share one unit.
UNIT_SHARE = 1e-5
#: Tokens seen less often teach their vectors nothing.
UNIT_COUNT = 5
#: Tokens with this share are broadcast with their counts (16 MB at most); counts of rarer ones are joined.
BROADCAST_SHARE = 1e-6

_END = 0
_SIZE, _NOISE, _WEIGHT, _BATCH, _RATE = 16, 64, 10, 1024, 0.15
_VALUES = 3 * _SIZE + 1


class Vocabulary(NamedTuple):
    """Counts of the more frequent training tokens, by hash, and the unit that each is predicted as."""

    hashes: np.ndarray
    counts: np.ndarray
    units: np.ndarray
    shares: np.ndarray  # of the units; the last one stands for all other tokens
    total: int
    distinct: int
    other_total: int
    other_distinct: int


def _tokens(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Token hashes of all texts, each text closed by the end token, and where each text begins."""
    words = find_words(block, SPACED_WORD)
    hashes = span_hashes(prefix_hashes(LOWER[block.data]), words.start, words.end).view(np.int64)
    return np.insert(hashes, words.first[1:], _END), words.first + np.arange(len(words.first))


def _counts(block: Block) -> dict[str, pa.Array]:
    found, times = np.unique(_tokens(block)[0], return_counts=True)
    pairs = pa.StructArray.from_arrays([pa.array(found), pa.array(times)], ["token", "count"])
    return {"counts": list_array(pairs, np.where(np.arange(len(block)) == 0, len(found), 0))}


def count_vocabulary(counted: DataFrame) -> Vocabulary:
    """Totals over all (token, count) rows, and the frequent tokens themselves."""
    total, distinct = counted.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count(F.lit(1))).first()
    frequent = counted.where((F.col("count") >= BROADCAST_SHARE * total) | (F.col("token") == _END)).orderBy("token").toArrow()
    hashes, counts = frequent["token"].to_numpy(), frequent["count"].to_numpy()
    own = (counts >= max(UNIT_COUNT, UNIT_SHARE * total)) | (hashes == _END)
    units = np.where(own, np.cumsum(own) - 1, own.sum()).astype(np.int32)
    rest = total - int(counts[own].sum())
    shares = np.append(counts[own], rest + 1) / (total + 1)
    return Vocabulary(hashes, counts, units, shares, total, distinct, rest, distinct - int(own.sum()))


def _look_up(vocabulary: Vocabulary, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Count and unit of each token; count 0 where the table lacks it."""
    if not len(vocabulary.hashes):
        return np.zeros(len(tokens), np.int64), np.zeros(len(tokens), np.int32)
    at = np.minimum(np.searchsorted(vocabulary.hashes, tokens), len(vocabulary.hashes) - 1)
    known = vocabulary.hashes[at] == tokens
    return np.where(known, vocabulary.counts[at], 0), np.where(known, vocabulary.units[at], len(vocabulary.shares) - 1)


def _contexts(units: np.ndarray, first: np.ndarray, size: int) -> np.ndarray:
    """The two units before each token as one number; ``size`` stands before a text begins."""
    one, two = np.full(len(units), size), np.full(len(units), size)
    one[1:], two[2:] = units[:-1], units[:-2]
    begin = first[:-1]
    one[begin], two[begin] = size, size
    two[begin[begin + 1 < first[1:]] + 1] = size
    return one * (size + 1) + two


class Model:
    """The prediction is a sum of vectors of the units before; its product with a unit's vector scores the unit.

    Units of similar frequency form groups, about as many as each has members.  A
    unit's probability is that of its group times its own among the members, so
    it is normalised without a look at all units.  ``values`` has a row for each
    unit, one for the place before a text begins, and one for each group.
    """

    def __init__(self, shares: np.ndarray, values: np.ndarray | None = None) -> None:
        size = len(shares)
        width = int(np.ceil(np.sqrt(size)))
        self.members = np.split(np.argsort(-shares, kind="stable"), np.arange(width, size, width))
        self.group = np.empty(size, np.int64)
        for number, units in enumerate(self.members):
            self.group[units] = number
        self.shares = shares / shares.sum()
        self.group_shares = np.bincount(self.group, self.shares)
        if values is None:
            values = np.random.default_rng(1).normal(0, 0.1, (size + 1 + len(self.members), _VALUES))
            values[:, -1] = np.log(np.concatenate([self.shares, [1], self.group_shares]))
        # Single precision halves the time of training and scoring; sums over a text are in double.
        self.values, self.steps = values.astype(np.float32), None

    def train(self, contexts: np.ndarray, targets: np.ndarray, counts: np.ndarray) -> None:
        """Noise-contrastive estimation: tell the unit that followed, and its group, from ones drawn by their share.

        Each example is used as often as it is counted, so the steps grow with the text.
        """
        size, draw = len(self.shares), np.random.default_rng(2)
        if self.steps is None:
            self.steps = np.ones_like(self.values)
        parts = slice(0, _SIZE), slice(_SIZE, 2 * _SIZE), slice(2 * _SIZE, _VALUES)
        # Rows are fetched at random, which is faster from a table of their own for each part.
        tables = [(np.ascontiguousarray(self.values[:, part]), np.ascontiguousarray(self.steps[:, part])) for part in parts]
        one, two, out = tables

        def move(table: tuple[np.ndarray, np.ndarray], rows: np.ndarray, slope: np.ndarray) -> None:
            order = np.argsort(rows, kind="stable")
            rows = rows[order]
            first = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
            rows, total = rows[first], np.add.reduceat(slope.take(order, 0), first)
            values, steps = table
            squares = steps.take(rows, 0) + total**2
            steps[rows] = squares
            total *= np.float32(_RATE)
            total /= np.sqrt(squares, out=squares)
            values[rows] = values.take(rows, 0) + total

        def contrast(guess: np.ndarray, target: np.ndarray, odds: np.ndarray, sums: np.ndarray, start: int) -> np.ndarray:
            noise = np.minimum(np.searchsorted(sums, draw.random(_NOISE), "right"), len(odds) - 1)
            real, drawn = out[0].take(start + target, 0), out[0].take(start + noise, 0)
            right = 1 / (1 + np.exp(np.einsum("ij,ij->i", guess, real) - odds[target]))
            wrong = guess @ drawn.T
            np.exp(np.subtract(odds[noise], wrong, out=wrong), out=wrong)
            np.divide(np.float32(-_WEIGHT / _NOISE), np.add(wrong, 1, out=wrong), out=wrong)
            move(out, start + np.concatenate([target, noise]), np.concatenate([right[:, None] * guess, wrong.T @ guess]))
            return right[:, None] * real[:, :-1] + wrong @ drawn[:, :-1]

        unit_sums, group_sums = np.cumsum(self.shares), np.cumsum(self.group_shares)
        # How much likelier each is as noise, as a logarithm.
        unit_odds, group_odds = (np.log(_WEIGHT * shares).astype(np.float32) for shares in (self.shares, self.group_shares))
        examples = np.repeat(np.arange(len(counts)), counts.astype(np.int64))
        draw.shuffle(examples)
        for at in range(0, len(examples), _BATCH):
            rows = examples[at : at + _BATCH]
            before, target = np.divmod(contexts[rows], size + 1), targets[rows]
            guess = np.ones((len(rows), _SIZE + 1), np.float32)
            np.add(one[0].take(before[0], 0), two[0].take(before[1], 0), out=guess[:, :-1])
            slope = contrast(guess, target, unit_odds, unit_sums, 0)
            slope += contrast(guess, self.group[target], group_odds, group_sums, size + 1)
            move(one, before[0], slope)
            move(two, before[1], slope)
        for part, (values, steps) in zip(parts, tables, strict=True):
            self.values[:, part], self.steps[:, part] = values, steps

    def _guess(self, contexts: np.ndarray) -> np.ndarray:
        one, two = np.divmod(contexts, len(self.shares) + 1)
        return self.values[one, :_SIZE] + self.values[two, _SIZE : 2 * _SIZE]

    def _log_softmax(self, guess: np.ndarray, rows: np.ndarray, chosen: np.ndarray) -> np.ndarray:
        """Log probability of the chosen one of some rows, for each guess."""
        found = np.empty(len(guess))
        for at in range(0, len(guess), 4096):
            scores = guess[at : at + 4096] @ self.values[rows, 2 * _SIZE : -1].T + self.values[rows, -1]
            scores -= scores.max(1, keepdims=True)
            own = scores[np.arange(len(scores)), chosen[at : at + 4096]]
            found[at : at + 4096] = own - np.log(np.exp(scores, out=scores).sum(1))
        return found

    def log_shares(self, contexts: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Natural log probability of each target after its context; those of all units sum to one."""
        size = len(self.shares)
        pairs, where = np.unique(contexts * size + targets, return_inverse=True)
        contexts, targets = np.divmod(pairs, size)
        guess, group = self._guess(contexts), self.group[targets]
        found = self._log_softmax(guess, size + 1 + np.arange(len(self.members)), group)
        order = np.argsort(group, kind="stable")
        edges, place = np.searchsorted(group[order], np.arange(len(self.members) + 1)), np.empty(size, np.int64)
        for number, units in enumerate(self.members):
            place[units] = np.arange(len(units))
            own = order[edges[number] : edges[number + 1]]
            found[own] += self._log_softmax(guess[own], units, place[targets[own]])
        return found[where]


def train_model(texts: DataFrame, vocabulary: Vocabulary) -> Model:
    """Train a model on all tokens of each partition, and average each unit's values by its tokens there.

    Averages are sums by row in Spark, so the driver gets one model's numbers
    however many partitions there are.
    """
    shared = texts.sparkSession.sparkContext.broadcast(vocabulary)
    names = [f"v{i}" for i in range(_VALUES)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, size = shared.value, len(shared.value.shares)
        model, seen, begun = Model(known.shares), np.zeros(size), 0
        for block in (block for batch in batches for block in blocks(batch.column(0))):
            tokens, first = _tokens(block)
            units = _look_up(known, tokens)[1].astype(np.int64)
            model.train(_contexts(units, first, size), units, np.ones(len(units)))
            seen += np.bincount(units, minlength=size)
            begun += len(block)
        weights = np.concatenate([seen, [begun], np.bincount(model.group, seen)])
        rows = np.flatnonzero(weights)
        sums = model.values[rows] * weights[rows, None]
        yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(weights[rows]), *map(pa.array, sums.T.copy())], ["row", "weight", *names])

    trained = texts.mapInArrow(run, ", ".join(["row long", "weight double", *(f"{name} double" for name in names)]))
    means = trained.groupBy("row").agg(*[(F.sum(name) / F.sum("weight")).alias(name) for name in names]).toArrow()
    model = Model(vocabulary.shares)
    model.values[means["row"].to_numpy()] = np.column_stack([means[name].to_numpy() for name in names])
    return model


def _score(vocabulary: Vocabulary, model: Model, block: Block) -> dict[str, pa.Array | np.ndarray]:
    tokens, first = _tokens(block)
    counts, units = _look_up(vocabulary, tokens)
    size, begin = len(vocabulary.shares), first[:-1]
    logs = np.log10(counts + 1.0)
    other = units == size - 1
    shares = model.log_shares(_contexts(units, first, size), units) / np.log(10)
    inside = np.where(other, logs - np.log10(vocabulary.other_total + vocabulary.other_distinct + 1), 0)
    rare = np.flatnonzero(counts == 0)
    return {
        "n_tokens": np.diff(first).astype(np.int64),
        "n_known": np.add.reduceat((counts > 0).astype(np.int64), begin),
        "base_score": np.add.reduceat(logs - np.log10(vocabulary.total + vocabulary.distinct + 1), begin),
        "score": np.add.reduceat(shares + inside, begin),
        "_rare": list_array(pa.array(tokens[rare]), np.diff(np.searchsorted(rare, first))),
    }


def score_texts(documents: DataFrame, training: DataFrame, key: str = "doc_id", text: str = "text", keep_text: bool = True) -> DataFrame:
    """Add the log10 probability of each text, by token counts alone and by the neural model.

    Tokens are lower-cased words and an end after each text.  Adds ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (add-one counts) and
    ``score``: the model gives the unit of each token after the two before it, and counts
    share a unit's probability among the rarer tokens in it.  Both sum to one over
    all tokens, one unseen token included.

    Null and empty texts have the end token alone.  Repeated rows get equal scores.
    Without training texts every token is unseen.  Existing columns are replaced.  ``keep_text=False``
    leaves the texts out of the result, which is stored once on the way.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    texts = training.select(F.col(text).alias("text"))
    counted = (
        add_columns(texts, "counts array<struct<token:long,count:long>>", "text", _counts)
        .select(F.explode("counts").alias("one")).groupBy("one.token").agg(F.sum("one.count").alias("count")).checkpoint()
    )
    vocabulary = count_vocabulary(counted)
    shared = spark.sparkContext.broadcast((vocabulary, train_model(texts, vocabulary)))
    row = F.xxhash64(F.col(key), F.coalesce(text, F.lit("")))
    fields = "n_tokens long, n_known long, base_score double, score double"
    named = documents.withColumn("_row", row)
    scored = add_columns(named, f"{fields}, _rare array<long>", text, lambda block: _score(*shared.value, block), keep=keep_text)
    folder = new_workspace(spark, "scores")
    scored.write.parquet(folder)  # scoring is the dearest step, and its result is read twice
    scored = spark.read.schema(scored.schema).parquet(folder)
    # Equal rows send their rare tokens together: "copies" tells how many did.
    sent = scored.select("_row", F.posexplode("_rare").alias("place", "token"))
    rare = (
        sent.join(counted.withColumnRenamed("token", "_token"), F.col("token") == F.col("_token"), "left")
        .groupBy(F.col("_row").alias("_sent"))
        .agg(
            F.struct(
                F.sum(F.when(F.col("place") == 0, 1)).alias("copies"), F.count("count").alias("seen"),
                F.sum(F.log10(F.coalesce("count", F.lit(0)) + 1)).alias("log"),
            ).alias("_sums")
        )
    )
    share = lambda name: F.coalesce(F.col(f"_sums.{name}") / F.col("_sums.copies"), F.lit(0))
    return scored.drop("_rare").join(rare, F.col("_row") == F.col("_sent"), "left").withColumns(
        {
            "n_known": (F.col("n_known") + share("seen")).cast("long"), "train_tokens": F.lit(vocabulary.total).cast("long"),
            "base_score": F.col("base_score") + share("log"), "score": F.col("score") + share("log"),
        }
    ).drop("_row", "_sent", "_sums")


def score_report(documents: DataFrame) -> DataFrame:
    """Score all documents with a model that has not seen the held-out seventh of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    marked = documents.select("doc_id", "text", held_out.alias("held_out"))
    return score_texts(marked, marked.where("NOT held_out"), keep_text=False)
