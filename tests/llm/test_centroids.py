from __future__ import annotations

import hashlib
import math
from collections import defaultdict

import numpy as np
import pytest

from stratus.llm import centroids

VECTOR = "vec_id long, embedding array<float>, label int"


def grouped(rows, count=40, rounds=5, size=64):
    """Cluster, distance and centroid of each usable (id, vector), with plain integers."""
    kept = [(key, tuple(math.floor(256 * x) for x in v)) for key, v in rows if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    hashed = sorted((hashlib.sha256(f"2:{'' if key is None else key}".encode()).hexdigest(), v) for key, v in kept)
    middle = [v for _, v in hashed[:count]]
    for step in range(rounds + 1):
        distances = [[sum((a - b) ** 2 for a, b in zip(v, c, strict=True)) for c in middle] for _, v in kept]
        nearest = [d.index(min(d)) for d in distances]
        if step < rounds:
            members = defaultdict(list)
            for (_, v), own in zip(kept, nearest, strict=True):
                members[own].append(v)
            middle = [tuple(sum(x) // len(members[i]) for x in zip(*members[i], strict=True)) if i in members else c for i, c in enumerate(middle)]
    return sorted(((-1 if key is None else key), own, d[own], middle[own]) for (key, _), own, d in zip(kept, nearest, distances, strict=True))


def found(frame):
    return sorted(((-1 if r.vec_id is None else r.vec_id), r.cluster, r.distance, tuple(r.centroid)) for r in frame.collect())


def test_matches_plain_integers_on_stored_vectors(spark, data_root):
    vectors = spark.read.parquet(f"{data_root}/odd/embeddings.parquet")
    rows = [(r.vec_id, r.embedding) for r in vectors.collect()]
    expected = grouped(rows)
    assert found(centroids.cluster_vectors(vectors)) == expected
    report = {r.vec_id: r for r in centroids.cluster_report(vectors).collect()}
    total = sum(d for _, _, d, _ in expected)
    for key, cluster, distance, centroid in expected:
        row = report[key]
        assert (row.cluster, row.distance, row.inertia) == (cluster, distance, total)
        assert row.cluster_inertia == sum(d for _, own, d, _ in expected if own == cluster)
        assert row.centroid_sha256 == hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()


def test_odd_vectors_ties_and_repeats(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, None), (2, []), (3, [0.0, nan]), (4, [inf, 0.0]), (5, [None, 1.0]), (6, [1.0]), (7, [0.0, 0.0]), (7, [0.0, 0.0]), (None, [2.0, 0.0])]
    rows += [(8, [1.0, 0.0]), (9, [-1e4, 3e4]), (10, [-0.001, 0.001])] + [(i, [5.0, 5.0]) for i in range(20, 60)]
    vectors = spark.createDataFrame([(*row, 0) for row in rows], VECTOR)
    for count in (3, 5, 100):
        assert found(centroids.cluster_vectors(vectors, count, size=2)) == grouped(rows, count, size=2)
    assert centroids.cluster_report(vectors.limit(0)).count() == 0
    with pytest.raises(Exception, match="too large for exact distances"):
        centroids.cluster_vectors(spark.createDataFrame([(1, [1e30], 0)], VECTOR), size=1)


def test_bounds_spare_most_comparisons_once_centroids_settle():
    draw = np.random.default_rng(1)
    vectors = (draw.normal(0, 20, (4_000, 8)) + 400 * draw.integers(0, 3, (4_000, 8))).astype(np.int32)
    middle = vectors[:12].astype(np.int64)
    history, state, compared = [middle], (np.full(4_000, -1, np.int32), np.zeros(4_000), np.zeros(4_000, np.int32)), []
    for _ in range(15):
        cluster, distance, other, seen, again = centroids.Bounds(history).assign(vectors, *state)
        direct = ((vectors[:, None].astype(np.int64) - history[-1]) ** 2).sum(2)
        assert (cluster == direct.argmin(1)).all() and (distance == direct.min(1)).all()
        state, compared = (cluster, other, seen), [*compared, again]
        history.append(np.array([vectors[cluster == i].astype(np.int64).sum(0) // max(1, (cluster == i).sum()) for i in range(12)]))
    assert compared[0] == 4_000 and compared[-1] < 2_000
