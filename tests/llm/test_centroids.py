"""Clusters against plain k-means in Python integers, and the bounds against true distances."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra import numpy as arrays

from panelmart.llm.centroids import Rotation, cluster_vectors, lower_bounds, nearest

SCHEMA = "vec_id bigint, embedding array<float>, cluster string, id int"


def plain_clusters(rows, k, rounds, scale):
    vectors = [(i, [math.floor(scale * x) for x in v]) for i, v in rows]
    order = sorted((hashlib.sha256(f"1:{i}".encode()).hexdigest(), v) for i, v in vectors if i is not None)
    centroids = [v for _, v in order[:k]]

    def closest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        members = [[v for _, v in vectors if closest(v)[1] == n] for n in range(len(centroids))]
        centroids = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, centroids)]
    found = [(i, *closest(v)) for i, v in vectors]
    sums = {n: sum(d for _, d, c in found if c == n) for n in range(len(centroids))}
    return sorted((-1 if i is None else i, n, d, sums[n], sum(sums.values()), centroids[n]) for i, d, n in found)


def clusters(spark, rows, **options):
    df = spark.createDataFrame([(i, v, "x", 1) for i, v in rows], SCHEMA).repartition(3)
    return sorted((-1 if r[0] is None else r[0], *r[1:]) for r in cluster_vectors(df, **options).collect())


def test_equals_plain_clustering(spark):
    rng = random.Random(3)
    rows = [(i, [float(np.float32(rng.gauss(i % 5, 0.4))) for _ in range(6)]) for i in range(300)]
    rows += [(1000 + i, rows[7][1]) for i in range(200)]  # one vector many times
    rows += [(None, rows[3][1]), (5, rows[8][1]), (5, rows[8][1])]
    odd = [(2000, None), (2001, []), (2002, [1.0] * 5), (2003, [1.0] * 5 + [None]), (2004, [1.0] * 5 + [math.nan])]
    odd += [(2005, [1.0] * 5 + [-math.inf]), (2006, [3e38] * 6)]
    options = {"k": 7, "rounds": 3, "scale": 8}
    assert clusters(spark, rows + odd, size=6, leading=2, **options) == plain_clusters(rows, **options)


def test_fewer_vectors_than_centroids(spark):
    rows = [(1, [0.5, 0.5]), (2, [0.5, 0.5]), (3, [9.0, 9.0])]
    found = clusters(spark, rows, size=2, leading=1)
    assert found == plain_clusters(rows, 16, 3, 64)
    assert clusters(spark, [], size=2, leading=1) == []
    assert clusters(spark, [(None, [1.0, 1.0])], size=2, leading=1) == []


@given(arrays.arrays(np.int64, (12, 5), elements=st.integers(-(2**26), 2**26)), st.integers(1, 4))
def test_bounds_rule_out_no_nearest_centroid(points, leading):
    axes, _ = np.linalg.qr(np.random.default_rng(leading).normal(size=(5, 5)))
    rotation = Rotation(points.mean(axis=0), axes[:, :leading])
    vectors, centroids = points[:8], points[8:]
    first, rest = (part.astype(np.float32).astype(float) for part in rotation.project(vectors))
    true = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    assert (lower_bounds(first, rest, *rotation.project(centroids)) <= true).all()
    best, distance = nearest(vectors, first, rest, centroids, rotation)
    assert (best == true.argmin(axis=1)).all() and (distance == true.min(axis=1)).all()
