"""Audit how far the words of each source stray from those of the other sources in its language.

Sources are compared through bitmaps: one for each source and number of occurrences, with a bit for
each term that occurs so often there.  Two sources' joint counts are then the bits that two bitmaps share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.llm.textbytes import LOWER, blocks, find_words
from stratus.session import new_workspace

#: A language's vocabulary: terms in at least so many of its documents.
MIN_DOCUMENTS = 3
#: Terms listed for each source.
TOP_TERMS = 200
#: Shares are whole numbers of this part, and one more.
PARTS = 1_000_000_000

_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_BLOCK_BYTES = 8 << 20
# Bitmap words of 64 terms that one task compares at a time.
_WORDS = 256
_CELLS = 1 << 21


def _group_numbers(languages: pa.Array, sources: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A number for each distinct (language, source), and the first row of each."""
    one, other = languages.dictionary_encode(), sources.dictionary_encode()
    codes = one.indices.to_numpy().astype(np.int64) * max(1, len(other.dictionary)) + other.indices.to_numpy()
    _, first, number = np.unique(codes, return_index=True, return_inverse=True)
    return number, first


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Terms of each (language, source) with their occurrences and documents, block by block."""
    for batch in batches:
        at = 0
        for block in blocks(batch.column(2), _BLOCK_BYTES):
            words = find_words(block, _LETTER)
            letters = LOWER[block.data[_LETTER[block.data]]]
            ends = np.zeros(len(words.start) + 1, np.int64)
            np.cumsum(words.end - words.start, out=ends[1:])
            terms = pa.Array.from_buffers(pa.large_string(), len(words.start), [None, pa.py_buffer(ends), pa.py_buffer(letters)]).dictionary_encode()
            size = max(1, len(terms.dictionary))
            own, times = np.unique(words.text * size + terms.indices.to_numpy(), return_counts=True)
            text, term = np.divmod(own, size)
            number, first = _group_numbers(batch.column(0).slice(at, len(block)), batch.column(1).slice(at, len(block)))
            pairs, where = np.unique(number[text] * size + term, return_inverse=True)
            group, term = np.divmod(pairs, size)
            rows = pa.array(at + first[group])
            columns = [batch.column(0).take(rows), batch.column(1).take(rows), terms.dictionary.take(pa.array(term)).cast(pa.string())]
            counts = [np.bincount(where, times, len(pairs)).astype(np.int64), np.bincount(where, minlength=len(pairs))]
            yield pa.RecordBatch.from_arrays([*columns, *map(pa.array, counts)], ["lang", "source", "term", "count", "documents"])
            at += len(block)


def count_terms(documents: DataFrame) -> DataFrame:
    """``count`` and ``documents`` of each (lang, source, term); null texts and labels are empty ones.

    Terms are runs of letters A-Z, lower-cased, and of all characters beyond ASCII.
    """
    plain = documents.select(*[F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("lang", "source", "text")])
    fields = "lang string, source string, term string, count long, documents long"
    found = plain.mapInArrow(_count, fields)
    return found.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))


def _share(count: Column, total: Column, terms: Column) -> Column:
    """1 + the whole part of ``PARTS`` * (count + 1) / (total + terms), exact for counts of any size."""
    top = (count + 1).cast("decimal(19,0)") * F.lit(PARTS).cast("decimal(10,0)")
    return F.call_function("div", top, (total + terms).cast("decimal(20,0)")) + 1


def _stray(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def _joint(table: pa.Table) -> pa.Table:
    """What the terms that two sources share add to their divergence, for some words of their bitmaps.

    A bitmap of zero counts is never made.  All terms first count as if only one of the two had them,
    or neither; here the shared ones are put right.
    """
    table = table.sort_by("word")
    sources = table["source"].combine_chunks().dictionary_encode()
    source, size = sources.indices.to_numpy().astype(np.int64), len(sources.dictionary)
    word, p, none = (table[name].to_numpy() for name in ("word", "p", "p_none"))
    bits, total = table["bits"].to_numpy().view(np.uint64), np.zeros(size * size, np.int64)
    edges = np.append(np.flatnonzero(np.diff(word, prepend=-1)), len(word))
    for begin, stop in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
        step = max(1, _CELLS // (stop - begin))
        for at in range(begin, stop, step):
            end = min(at + step, stop)
            shared = np.bitwise_count(bits[at:end, None] & bits[begin:stop])
            one, other = np.nonzero(shared)
            times, one, other = shared[one, other].astype(np.int64), one + at, other + begin
            apart = source[one] != source[other]
            times, one, other = times[apart], one[apart], other[apart]
            stray = lambda a, b: (a - b) ** 2 // b
            value = stray(p[one], p[other]) - stray(p[one], none[other]) - stray(none[one], p[other]) + stray(none[one], none[other])
            np.add.at(total, source[one] * size + source[other], times * value)
    found = np.flatnonzero(total)
    one, other = np.divmod(found, size)
    names = sources.dictionary
    language = pa.array([table["lang"][0].as_py()] * len(found), pa.string())
    return pa.table({"lang": language, "source": names.take(pa.array(one)), "item": names.take(pa.array(other)), "value": total[found]})


def divergence(documents: DataFrame, top: int = TOP_TERMS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Rank, for each (lang, source), the other sources by divergence and its own terms by excess.

    A term's share p in a source is ``1 + floor(PARTS * (count + 1) / (N + V))``: V terms are in at
    least ``min_documents`` documents of the language, and N is the sum of their counts.  ``part`` is

    * ``pair``: ``item`` is another source of the language and ``value`` the sum of
      floor((p - q)^2 / q) over all V terms, q being the item's share;
    * ``term``: ``item`` is a term that occurs in the source with a greater share than q in the whole
      language, and ``value`` is its floor((p - q)^2 / q); the first ``top`` are listed.

    ``rank`` counts from 1 by falling value, then by item.  All numbers are exact.

    Null texts and labels count as empty ones, repeated rows as documents of their own.  A source
    without terms is still compared.  A language with one source has no pairs, an
    empty table no rows.  Other columns are ignored.
    """
    spark = documents.sparkSession
    folder = new_workspace(spark, "divergence")
    count_terms(documents).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")

    # Numbers follow frequency, so a bitmap word holds terms of similar counts, and few bitmaps have bits in it.
    kept = counts.groupBy("lang", "term").agg(F.sum("count").alias("total"), F.sum("documents").alias("documents")).where(F.col("documents") >= min_documents)
    order = ["lang", F.col("total").desc(), "term"]
    numbered = kept.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("number", F.monotonically_increasing_id())
    numbered.drop("documents").write.parquet(f"{folder}/terms")
    terms = spark.read.parquet(f"{folder}/terms")
    languages = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("n_terms"), F.sum("total").alias("lang_total"))

    counts.join(terms, ["lang", "term"]).drop("documents").write.parquet(f"{folder}/known")
    known = spark.read.parquet(f"{folder}/known")
    sizes = known.groupBy("lang", "source").agg(F.sum("count").alias("source_total"))
    groups = documents.select(*[F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("lang", "source")]).distinct()
    groups = groups.join(languages, "lang", "left").join(sizes, ["lang", "source"], "left").na.fill(0, ["n_terms", "lang_total", "source_total"])
    # Without a vocabulary there are no shares; one in place of nothing keeps the division defined.
    whole = F.greatest("n_terms", F.lit(1))
    groups.withColumn("p_none", _share(F.lit(0), F.col("source_total"), whole)).write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")

    p = _share(F.col("count"), F.col("source_total"), F.col("n_terms"))
    levels = (
        known.groupBy("lang", "source", "count", F.shiftright("number", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, CAST(number & 63 AS INT))")).alias("bits"))
        .join(groups, ["lang", "source"])
        .select("lang", "source", p.alias("p"), "p_none", "word", "bits")
    )
    levels.write.parquet(f"{folder}/levels")
    levels = spark.read.parquet(f"{folder}/levels")
    fields = "lang string, source string, item string, value long"
    together = levels.groupBy("lang", F.floor(F.col("word") / _WORDS).alias("words")).applyInArrow(_joint, fields)

    exact = lambda value: value.cast("decimal(38,0)")
    one = groups.select("lang", "source", "p_none", "n_terms")
    other = groups.select("lang", F.col("source").alias("item"), F.col("p_none").alias("q_none"))
    pairs = one.join(other, "lang").where("source != item")
    neither = _stray(F.col("p_none"), F.col("q_none"))
    base = pairs.select("lang", "source", "item", (exact(F.col("n_terms")) * neither).alias("value"))
    # Terms of one of the two: so many at each count, and none in the other.
    alone = levels.groupBy("lang", "source", "p", "p_none").agg(F.sum(F.bit_count("bits")).alias("n")).join(other, "lang").where("source != item")
    gone = F.struct("source", "item", (_stray(F.col("p"), F.col("q_none")) - neither).alias("change"))
    back = F.struct(
        F.col("item").alias("source"), F.col("source").alias("item"),
        (_stray(F.col("q_none"), F.col("p")) - _stray(F.col("q_none"), F.col("p_none"))).alias("change"),
    )
    alone = alone.select("lang", "n", F.explode(F.array(gone, back)).alias("one")).select(
        "lang", "one.source", "one.item", (F.col("n").cast("decimal(19,0)") * F.col("one.change")).alias("value")
    )
    parts = base.union(alone.withColumn("value", exact(F.col("value")))).union(together.withColumn("value", exact(F.col("value"))))
    summed = parts.groupBy("lang", "source", "item").agg(F.sum("value").cast("long").alias("value")).withColumn("part", F.lit("pair"))

    rated = (
        known.join(groups, ["lang", "source"])
        .withColumns({"p": p, "q": _share(F.col("total"), F.col("lang_total"), F.col("n_terms"))})
        .where("p > q")
        .select("lang", "source", F.col("term").alias("item"), _stray(F.col("p"), F.col("q")).alias("value"), F.lit("term").alias("part"))
    )
    rank = F.expr("CAST(row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS INT)")
    ranked = summed.withColumn("rank", rank).unionByName(rated.withColumn("rank", rank).where(F.col("rank") <= top))
    return ranked.select("lang", "source", "part", "item", "value", "rank")
