"""Group vectors around centroids, comparing a vector with all of them only when its nearest may have changed."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.session import new_workspace

#: Vectors are compared as whole numbers: each component times this, rounded down.
SCALE = 256

# Below the first limit a squared distance of 64 components is exact as a double, below the second as a 64-bit integer.
_EXACT_DOUBLE, _EXACT_LONG = 1 << 21, 1 << 27
_ROWS = 8192
_STATE = "key long, vector binary, cluster int, distance long, other double, seen int, count long, sums array<long>"


def _usable(vectors: DataFrame, vector: str, size: int) -> DataFrame:
    """Rows whose vector has ``size`` components, all of them finite numbers."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    return vectors.where((F.size(vector) == size) & ~odd)


def _whole(vector: str | Column) -> Column:
    return F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE))


def _distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances from each vector to each centroid."""
    peak = max(np.abs(vectors).max(initial=0), np.abs(centroids).max(initial=0))
    if peak >= _EXACT_LONG:
        raise ValueError(f"a component of {peak / SCALE:g} is too large for exact distances; the limit is {_EXACT_LONG // SCALE}")
    kind = np.float64 if peak < _EXACT_DOUBLE else np.int64
    vectors, centroids = vectors.astype(kind), centroids.astype(kind)
    found = (vectors**2).sum(1)[:, None] - 2 * (vectors @ centroids.T) + (centroids**2).sum(1)
    return found.astype(np.int64)


class Bounds:
    """What is known about distances after the centroids moved, from all centroids there have been.

    A vector remembers the distance to its second nearest centroid and the round in which that was
    measured.  Since then another centroid can have come nearer by the length of its whole way at
    most.  That is from where it stood to where it stands: a centroid that moves to and fro loosens
    the bound less than the sum of its steps would.
    """

    def __init__(self, history: list[np.ndarray]) -> None:
        self.centroids = history[-1]
        moved = np.array([np.sqrt(((self.centroids - old).astype(np.float64) ** 2).sum(1)) for old in history])
        first = moved.argmax(1)
        self.first, self.most = first, moved.max(1)
        moved[np.arange(len(history)), first] = 0
        self.second = moved.max(1)

    def other(self, cluster: np.ndarray, other: np.ndarray, seen: np.ndarray) -> np.ndarray:
        """A distance below which no centroid but the vector's own can be."""
        way = np.where(self.first[seen] == cluster, self.second[seen], self.most[seen])
        return other - way - 1e-6 * (1 + other + way)

    def assign(self, vectors: np.ndarray, cluster: np.ndarray, other: np.ndarray, seen: np.ndarray) -> tuple[np.ndarray, ...]:
        """Nearest centroid, squared distance to it, bound and round of each vector; and how many were compared with all.

        Vectors with a negative ``cluster`` have none yet.  Of equally near centroids the first counts.
        """
        cluster, other, seen, distance = cluster.copy(), other.copy(), seen.copy(), np.zeros(len(vectors), np.int64)
        known = np.flatnonzero(cluster >= 0)
        gap = vectors[known].astype(np.int64) - self.centroids[cluster[known]]
        distance[known] = (gap**2).sum(1)
        safe = np.zeros(len(vectors), bool)
        safe[known] = np.sqrt(distance[known]) < self.other(cluster[known], other[known], seen[known])
        again = np.flatnonzero(~safe)
        if len(again):
            found, row = _distances(vectors[again], self.centroids), np.arange(len(again))
            cluster[again] = found.argmin(1)
            distance[again] = found[row, cluster[again]]
            found[row, cluster[again]] = np.iinfo(np.int64).max
            other[again] = np.sqrt(found.min(1).astype(np.float64))
            seen[again] = len(self.first) - 1
        return cluster, distance, other, seen, len(again)


def _round(history: list[np.ndarray], size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Assign the vectors of a partition; its last rows hold the number and sum of vectors of each cluster."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds = Bounds(history)
        counts, sums = np.zeros(len(bounds.centroids), np.int64), np.zeros((len(bounds.centroids), size), np.int64)
        names = ["key", "vector", "cluster", "distance", "other", "seen", "count", "sums"]
        for whole in batches:
            for at in range(0, whole.num_rows, _ROWS):
                batch = whole.slice(at, _ROWS)
                packed = pc.cast(batch["vector"], pa.large_binary())
                offset = np.frombuffer(packed.buffers()[1], np.int64)[packed.offset]
                vectors = np.frombuffer(packed.buffers()[2], "<i4", len(packed) * size, offset).reshape(-1, size)
                cluster, distance, other, seen, _ = bounds.assign(vectors, *(batch[name].to_numpy() for name in ("cluster", "other", "seen")))
                counts += np.bincount(cluster, minlength=len(counts))
                order = np.argsort(cluster, kind="stable")
                first = np.flatnonzero(np.diff(cluster[order], prepend=-1))
                sums[cluster[order][first]] += np.add.reduceat(vectors[order].astype(np.int64), first)
                columns = [batch["key"], batch["vector"], *map(pa.array, (cluster, distance, other, seen)), pa.nulls(len(batch), pa.int64()), pa.nulls(len(batch), pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, names)
        own = np.flatnonzero(counts)
        blank = [pa.nulls(len(own), kind) for kind in (pa.int64(), pa.binary())]
        rest = [pa.nulls(len(own), kind) for kind in (pa.int64(), pa.float64(), pa.int32())]
        yield pa.RecordBatch.from_arrays([*blank, pa.array(own.astype(np.int32)), *rest, pa.array(counts[own]), pa.array(list(sums[own]), pa.list_(pa.int64()))], names)

    return run


def _moved(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The mean of each cluster's vectors, rounded down; an empty cluster keeps its centroid."""
    parts = state.where("count IS NOT NULL").select("cluster", "count", F.posexplode("sums").alias("place", "total"))
    total = lambda name: F.sum(F.col(name).cast("decimal(38,0)"))
    moved = centroids.copy()
    for row in parts.groupBy("cluster", "place").agg(total("total").alias("total"), total("count").alias("count")).collect():
        moved[row.cluster, row.place] = int(row.total) // int(row["count"])
    return moved


def _pack(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """The first state: vectors as packed 32-bit integers, in no cluster yet."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.clip(batch.column(1).flatten().to_numpy(), -(1 << 31), (1 << 31) - 1).astype("<i4")
            width = 4 * (len(values) // max(1, batch.num_rows))
            packed = pa.FixedSizeBinaryArray.from_buffers(pa.binary(max(1, width)), batch.num_rows, [None, pa.py_buffer(values)])
            blank = [np.full(batch.num_rows, -1, np.int32), np.zeros(batch.num_rows), np.zeros(batch.num_rows, np.int32)]
            yield pa.RecordBatch.from_arrays([batch.column(0), packed.cast(pa.binary()), *map(pa.array, blank)], ["key", "vector", "cluster", "other", "seen"])

    return vectors.select(F.col(key).cast("long"), _whole(vector)).mapInArrow(run, "key long, vector binary, cluster int, other double, seen int")


def _remove(spark: SparkSession, folder: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def cluster_vectors(
    vectors: DataFrame, count: int = 40, rounds: int = 5, size: int = 64, seed: str = "2", key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """One row per vector: ``key``, its ``cluster``, the squared ``distance`` to that centroid, and the ``centroid`` itself.

    Vectors that don't have ``size`` components, all finite, are left out.  The centroids start
    as the ``count`` vectors whose keys have the smallest salted hashes, and ``rounds`` times become the
    mean of their vectors; an empty one stays.  All numbers are whole (see ``SCALE``), so results are the
    same however the rows are dealt.  Of equally near centroids the first counts.

    Each round is written and read back, so a lost executor repeats a part of one round only.
    Beside its state, a task writes one row for each cluster; the driver gets their sums.

    Repeated rows count each time and start at most one centroid each.  Rows without a key are kept.
    Fewer vectors than ``count`` give fewer centroids, an empty table no rows.  Other columns are
    ignored.  A component of 2^19 or more stops the job, since its distances have no exact 64-bit value.
    """
    spark = vectors.sparkSession
    narrow = _usable(vectors.select(F.col(key).cast("long").alias("key"), F.col(vector).alias("vector")), "vector", size)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit(""))), 256)
    chosen = narrow.select(digest.alias("digest"), _whole("vector").alias("whole")).orderBy("digest", "whole").limit(count).collect()
    history = [np.array([row.whole for row in chosen], np.int64).reshape(-1, size)]
    if not chosen:
        return spark.createDataFrame([], "key long, cluster int, distance long, centroid array<long>").withColumnRenamed("key", key)

    folder = new_workspace(spark, "centroids")
    state = _pack(narrow, "key", "vector")
    for number in range(rounds + 1):
        state.mapInArrow(_round(history, size), _STATE).write.parquet(f"{folder}/{number}")
        if number:
            _remove(spark, f"{folder}/{number - 1}")  # its successor is complete
        stored = spark.read.schema(_STATE).parquet(f"{folder}/{number}")
        if number < rounds:
            history.append(_moved(stored, history[-1]))
        state = stored.where("count IS NULL").select("key", "vector", "cluster", "other", "seen")
    centroids = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(history[-1])], "cluster int, centroid array<long>")
    rows = stored.where("count IS NULL").select(F.col("key").alias(key), "cluster", "distance")
    return rows.join(F.broadcast(centroids), "cluster").select(key, "cluster", "distance", "centroid")


def cluster_report(vectors: DataFrame) -> DataFrame:
    """One row per vector with its cluster, the distances summed over the cluster and over all, and the centroid's digest."""
    grouped = cluster_vectors(vectors)
    sums = grouped.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()
    totals = {row.cluster: int(row.total) for row in sums}
    inertia = vectors.sparkSession.createDataFrame(
        [(cluster, Decimal(total), Decimal(sum(totals.values()))) for cluster, total in totals.items()],
        "cluster int, cluster_inertia decimal(38,0), inertia decimal(38,0)",
    )
    return grouped.join(F.broadcast(inertia), "cluster").select(
        "vec_id", "cluster", "distance", F.col("cluster_inertia").cast("long"), F.col("inertia").cast("long"),
        F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"),
    )
