"""Centroid clustering in exact integers, with distances filtered in a PCA-rotated space.

Vectors are rotated to their principal axes once. Of each rotated vector only
the leading coordinates and the length of the rest are kept. The squared
distance of the leading coordinates plus the squared difference of the rest
lengths never exceeds the true squared distance, so most centroids are ruled
out by a few numbers; those that are not are compared in integers.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelmart.session import cut_lineage

#: Components beyond this have squared distances that may not fit 64 bits.
LARGEST = 2**26
#: Relative error allowed for in the bounds, far above that of single precision.
SLACK = 1e-5


@dataclass
class Rotation:
    """The mean of all vectors and their leading principal axes, one in each column."""

    mean: np.ndarray
    axes: np.ndarray

    def project(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Leading rotated coordinates and residual norm of each vector."""
        centred = vectors - self.mean
        leading = centred @ self.axes
        rest = (centred**2).sum(axis=1) - (leading**2).sum(axis=1)
        return leading, np.sqrt(np.maximum(rest, 0))


def lower_bounds(leading: np.ndarray, rest: np.ndarray, centres: np.ndarray, rests: np.ndarray) -> np.ndarray:
    """A number for each vector and centroid that their squared distance doesn't fall below."""
    own = (leading**2).sum(axis=1)[:, None] + (centres**2).sum(axis=1)
    apart = own - 2 * leading @ centres.T + (rest[:, None] - rests) ** 2
    return apart - SLACK * (own + rest[:, None] ** 2 + rests**2)


def nearest(
    vectors: np.ndarray, leading: np.ndarray, rest: np.ndarray, centroids: np.ndarray, rotation: Rotation
) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector (the first of equals) and its exact squared distance."""
    bounds = lower_bounds(leading, rest, *rotation.project(centroids))
    best = bounds.argmin(axis=1)
    distance = ((vectors - centroids[best]) ** 2).sum(axis=1)
    for number, centroid in enumerate(centroids):
        left = np.flatnonzero(bounds[:, number] <= distance)
        found = ((vectors[left] - centroid) ** 2).sum(axis=1)
        closer = (found < distance[left]) | ((found == distance[left]) & (number < best[left]))
        best[left[closer]], distance[left[closer]] = number, found[closer]
    return best, distance


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def _fit_rotation(vectors: DataFrame, size: int, leading: int) -> Rotation:
    """Principal axes from the sums and products of all vectors' components."""
    upper = np.triu_indices(size + 1)

    def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1))
        for batch in batches:
            if batch.num_rows:
                rows = np.c_[np.ones(batch.num_rows), _matrix(batch.column(0), np.float64)]
                total += rows.T @ rows
        if total[0, 0]:
            yield pa.record_batch([*map(pa.array, upper), pa.array(total[upper])], ["i", "j", "total"])

    found = vectors.select("vector").mapInArrow(sums, "i long, j long, total double").groupBy("i", "j")
    moments = np.zeros((size + 1, size + 1))
    for i, j, total in found.agg(F.sum("total")).collect():  # one row for each pair of components
        moments[i, j] = moments[j, i] = total
    n = max(moments[0, 0], 1)
    mean = moments[0, 1:] / n
    _, axes = np.linalg.eigh(moments[1:, 1:] / n - np.outer(mean, mean))
    return Rotation(mean, axes[:, ::-1][:, :leading])


def _move(stored: DataFrame, centroids: np.ndarray, rotation: Rotation) -> np.ndarray:
    """Each centroid replaced by the floor of the mean of the vectors nearest to it."""
    k, size = centroids.shape

    def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, size + 1), np.int64)
        for vectors, leading, rest in map(_stored, batches):
            best, _ = nearest(vectors, leading, rest, centroids, rotation)
            for number in np.unique(best):
                members = vectors[best == number]
                total[number] += np.r_[len(members), members.sum(axis=0)]
        used = np.flatnonzero(total[:, 0])
        cluster, place = np.repeat(used, size + 1), np.tile(np.arange(size + 1), len(used))
        yield pa.record_batch([pa.array(cluster), pa.array(place), pa.array(total[used].ravel())], ["c", "i", "total"])

    columns = stored.select("vector", "leading", "rest")
    found = columns.mapInArrow(sums, "c long, i long, total long").groupBy("c", "i")
    totals = np.zeros((k, size + 1), object)
    # added up as decimals, since a sum over very many vectors may pass 64 bits
    for c, i, total in found.agg(F.sum(F.col("total").cast("decimal(38,0)"))).collect():
        totals[c, i] = int(total)
    moved = [[x // row[0] for x in row[1:]] if row[0] else old for row, old in zip(totals, centroids)]
    return np.array(moved, np.int64)


def _stored(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rest = batch.column("rest").to_numpy().astype(np.float64)
    return _matrix(batch.column("vector"), np.int64), _matrix(batch.column("leading"), np.float64), rest


def cluster_vectors(
    vectors: DataFrame,
    k: int = 16,
    rounds: int = 3,
    size: int = 64,
    scale: int = 64,
    leading: int = 12,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Assign every vector to one of ``k`` centroids, the same on every run and machine.

    Components become the integers floor(``scale`` * x). The first centroids are
    the vectors whose ids have the smallest SHA-256 of ``1:<id>``. In each round
    every vector goes to the nearest centroid (of equals, the first), and each
    centroid that has vectors moves to the floor of their mean.

    Vectors with another number of components than ``size``, or with a null, not
    finite or huge one (2**26 and more after scaling), are left out. Rows
    without an id are clustered but don't start a centroid; rows that repeat an
    id all stay. With fewer than ``k`` vectors there are fewer centroids.

    Returns one row per vector: the id, ``cluster``, ``distance`` (squared),
    ``cluster_inertia`` and ``inertia``, the distances summed over the cluster and
    over all, and ``centroid``, the components of its centroid.
    """
    x = F.col(vector_col)
    integers = F.transform(x, lambda v: F.floor(v.cast("double") * scale))

    def usable(v: Column) -> Column:
        return F.coalesce(F.abs(v.cast("double") * scale) < LARGEST, F.lit(False))  # false for NaN as well

    kept = vectors.filter((F.size(x) == size) & F.forall(x, usable))
    kept = kept.select(F.col(id_col).alias("id"), integers.cast("array<int>").alias("vector"))
    rotation = _fit_rotation(kept, size, leading)

    def rotated(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                first, rest = rotation.project(_matrix(batch.column("vector"), np.float64))
                lists = pa.ListArray.from_arrays(
                    np.arange(len(first) + 1, dtype=np.int32) * first.shape[1], first.astype(np.float32).ravel()
                )
                columns = [*batch.columns, lists, pa.array(rest.astype(np.float32))]
                yield pa.record_batch(columns, ["id", "vector", "leading", "rest"])

    id_type = kept.schema["id"].dataType.simpleString()
    stored = cut_lineage(
        kept.mapInArrow(rotated, f"id {id_type}, vector array<int>, leading array<float>, rest float")
    )
    order = F.sha2(F.concat(F.lit("1:"), F.col("id").cast("string")), 256)
    seeds = stored.filter("id IS NOT NULL").orderBy(order, "vector").limit(k).select("vector").collect()
    centroids = np.array([row["vector"] for row in seeds], np.int64).reshape(len(seeds), size)
    if not len(centroids):
        stored = stored.limit(0)
    for _ in range(rounds if len(centroids) else 0):
        centroids = _move(stored, centroids, rotation)

    def assigned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                best, distance = nearest(*_stored(batch), centroids, rotation)
                columns = [batch.column("id"), pa.array(best.astype(np.int32)), pa.array(distance)]
                yield pa.record_batch(columns, ["id", "cluster", "distance"])

    found = cut_lineage(stored.mapInArrow(assigned, f"id {id_type}, cluster int, distance long"))
    sums = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())
    rows = [(c, sums[c], sum(sums.values()), centroids[c].tolist()) for c in sorted(sums)]
    schema = "cluster int, cluster_inertia long, inertia long, centroid array<long>"
    clusters = F.broadcast(vectors.sparkSession.createDataFrame(rows, schema))  # at most k rows
    return found.join(clusters, "cluster").select(
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid"
    )
