"""Link documents whose sets of word shingles overlap, and group what is linked."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.llm.textbytes import (
    LOWER, SPACED_WORD, Block, add_columns, blocks, find_words, list_array, mix, prefix_hashes, span_hashes, whole_windows,
    window_hashes,
)
from stratus.session import ensure_checkpoint_dir, new_workspace

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75

#: Two sets of similarity 0.75 share none of 40 index keys of 4 minima with odds of 3 in 10 million.
_KEYS, _MINIMA = 40, 4
_SEEDS = np.random.default_rng(7).integers(1, 1 << 63, _KEYS * _MINIMA, dtype=np.uint64) | np.uint64(1)


def _shingles(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, and where each text's begin."""
    words = find_words(Block(LOWER[block.data], block.offsets), SPACED_WORD)
    hashes, counts = span_hashes(prefix_hashes(LOWER[block.data]), words.start, words.end), np.diff(words.first)
    whole = np.flatnonzero(whole_windows(words.first, SHINGLE_WORDS))
    values, owner = [window_hashes(hashes, SHINGLE_WORDS)[whole]], [words.text[whole]]
    for size in range(1, SHINGLE_WORDS):
        short = np.flatnonzero(counts == size)
        values.append(window_hashes(hashes, size)[words.first[short]])
        owner.append(short)
    found, of = np.concatenate(values), np.concatenate(owner)
    order = np.lexsort((found, of))
    found, of = found[order], of[order]
    fresh = np.ones(len(found), bool)
    fresh[1:] = (found[1:] != found[:-1]) | (of[1:] != of[:-1])
    return found[fresh], np.searchsorted(of[fresh], np.arange(len(block) + 1))


def _index_keys(block: Block) -> dict[str, pa.Array | np.ndarray]:
    found, first = _shingles(block)
    sizes = np.diff(first)
    full = np.flatnonzero(sizes)
    begin = first[:-1][full]
    keys = np.zeros((len(full), _KEYS), np.uint64)
    digest = np.zeros((2, len(block)), np.uint64)
    if len(full):
        for i, seed in enumerate(_SEEDS):
            keys[:, i // _MINIMA] = mix(keys[:, i // _MINIMA] + np.minimum.reduceat((found ^ seed) * seed, begin) + np.uint64(i))
        digest[0, full], digest[1, full] = np.add.reduceat(found, begin), np.add.reduceat(mix(found ^ _SEEDS[0]), begin)
    return {
        "n_shingles": sizes.astype(np.int64),
        "one": digest[0].view(np.int64),
        "two": digest[1].view(np.int64),
        "keys": list_array(pa.array(keys.reshape(-1).view(np.int64)), np.where(sizes > 0, _KEYS, 0)),
    }


def _similar(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose texts overlap enough, by their whole shingle sets."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for left, right in zip(_sets(batch.column(2)), _sets(batch.column(3)), strict=True):
                common = len(np.intersect1d(left, right, assume_unique=True))
                linked.append(100 * common >= SIMILAR_PERCENT * (len(left) + len(right) - common))
            yield batch.select([0, 1]).filter(pa.array(linked, pa.bool_()))

    left, right = texts.toDF("a", "left"), texts.toDF("b", "right")
    return pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(compare, "a long, b long")


def _sets(texts: pa.Array) -> Iterator[np.ndarray]:
    for block in blocks(texts):
        found, first = _shingles(block)
        yield from np.split(found, first[1:-1])


def _rare_first(sets: DataFrame, texts: DataFrame, store: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Pairs (a, b) of sets in different groups that may overlap enough, by their rarest shingles.

    Put in order of frequency, two similar sets share a shingle among the first quarter of
    each, and what follows the first such shingle is long enough in both for the overlap
    that they need.  Passages that many documents share come last, so they pair nothing.
    """

    def listed(block: Block) -> dict[str, pa.Array]:
        found, first = _shingles(block)
        return {"shingles": list_array(pa.array(found.view(np.int64)), np.diff(first))}

    chosen = texts.join(sets.select(F.col("a").alias("key")), "key", "left_semi")
    single = add_columns(chosen, "shingles array<long>", "text", listed).select(F.col("key").alias("a"), F.explode("shingles").alias("shingle"))
    entries = store(single, "apart-shingles")
    counted = entries.join(entries.groupBy("shingle").agg(F.count(F.lit(1)).alias("uses")), "shingle")
    placed = counted.withColumn("at", F.row_number().over(Window.partitionBy("a").orderBy("uses", "shingle"))).join(sets, "a")
    index = placed.where(f"uses > 1 AND at <= n - ceil({SIMILAR_PERCENT} * n / 100) + 1").select("shingle", "a", "n", "group", "at")
    index = store(index, "apart-index")
    right = index.toDF("shingle", "b", "m", "other", "place")
    rest = F.least(F.col("n") - F.col("at"), F.col("m") - F.col("place")) + 1
    return index.join(right, "shingle").where(
        (F.col("a") > F.col("b")) & (F.col("group") != F.col("other"))
        & (100 * F.least("n", "m") >= SIMILAR_PERCENT * F.greatest("n", "m"))
        & ((100 + SIMILAR_PERCENT) * rest >= SIMILAR_PERCENT * (F.col("n") + F.col("m")))
    ).select("a", "b")


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of (a, b) links; a component is named by its smallest node.

    Each round hands the smallest neighbour on to all larger neighbours and then to
    all smaller ones, which at least halves long chains.
    """
    edges, before = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint(), None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a != b").union(edges.join(least, "a").select("a", F.col("m").alias("b"))).where("a != b").distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a")
        edges = small.select(F.col("b").alias("a"), F.col("m").alias("b")).union(lowest.select("a", "m")).where("a != b").distinct().checkpoint()
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.groupBy("a").agg(F.min("b").alias("component")).withColumnRenamed("a", "node")
        before = state


def link_documents(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``n_shingles`` and ``component_id``: the smallest key that links lead to, itself included.

    A document's set holds its distinct runs of five lower-cased words; a shorter text
    is one shingle.  Two documents link when their sets overlap by 75 % or more of
    their union.  Equal sets are compared once.  The others meet in index lists; within
    a list each set is compared with the list's first set, so a group of near copies costs
    about one comparison each.  Sets whose lists hold several components after that are
    indexed once more, by their rarest shingles and the places of these.

    Null and empty texts have no shingles and link with nothing.  Rows without a key
    have no component.  Rows with equal keys share one.  Existing columns of
    the new names are replaced.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    work = new_workspace(spark, "shingles")

    def store(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    plain = documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    made = add_columns(plain, "n_shingles long, one long, two long, keys array<long>", "text", _index_keys).drop("text")
    signed = store(made, "signed")
    grouped = signed.where("n_shingles > 0 AND key IS NOT NULL").groupBy("one", "two")
    sets = store(grouped.agg(F.min("key").alias("a"), F.first("n_shingles").alias("n"), F.first("keys").alias("keys")), "sets")
    entries = sets.select("a", "n", F.explode("keys").alias("list"))
    firsts = entries.groupBy("list").agg(F.min("a").alias("b"), F.max("a").alias("last")).where("b != last").drop("last")
    members = store(entries.join(firsts, "list"), "members")
    texts = store(plain.where("key IS NOT NULL").join(members.select(F.col("a").alias("key")).distinct(), "key", "left_semi").dropDuplicates(["key"]), "texts")

    links = store(_similar(members.groupBy("a").agg(F.min("b").alias("b")).where("a != b"), texts), "links-0")
    tried = members.groupBy("a").agg(F.min("b").alias("b")).where("a != b")
    for step in (1, 2):
        found = components(links)
        placed = members.join(found.withColumnRenamed("node", "a"), "a", "left").withColumn("group", F.coalesce("component", "a")).drop("component")
        if step == 1:  # every set against the first of each of its lists
            heads = found.select(F.col("node").alias("b"), F.col("component").alias("other"))
            open_pairs = placed.join(heads, "b", "left").where("a != b AND group != coalesce(other, b)").select("a", "b")
        else:  # sets whose lists hold several components still
            mixed = placed.groupBy("list").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low != high").select("list")
            apart = store(placed.join(mixed, "list", "left_semi").select("a", "n", "group").distinct(), "apart")
            open_pairs = _rare_first(apart, texts, store)
        pairs = store(open_pairs.distinct().join(tried, ["a", "b"], "left_anti"), f"pairs-{step}")
        tried = tried.union(pairs)
        links = links.union(store(_similar(pairs, texts), f"links-{step}"))
    found = components(links)
    named = sets.join(found, F.col("a") == F.col("node"), "left").select("one", "two", F.coalesce("component", "a").alias("component_id"))
    by_key = (
        signed.join(named, ["one", "two"], "left")
        .groupBy(F.col("key").alias("_key"))
        .agg(F.min(F.coalesce("component_id", "key")).alias("component_id"))
    )
    counted = add_columns(documents, "n_shingles long", text, lambda block: {"n_shingles": np.diff(_shingles(block)[1]).astype(np.int64)})
    return counted.drop("component_id").join(by_key, F.col(key).cast("long") == F.col("_key"), "left").drop("_key")


def shingle_report(documents: DataFrame) -> DataFrame:
    """One row per document: the size of its shingle set and its component."""
    return link_documents(documents.select("doc_id", "text")).select("doc_id", "n_shingles", "component_id")
