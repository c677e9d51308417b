"""Clustering of integer vectors around centroids, with an exact search for the nearest one.

Vectors and centroids are whole numbers, so distances, sums and ties are exact
and every run gives the same clusters, however the rows are spread.

The search compares few centroids in full.  For vectors of ``d`` components,
``d`` times the squared distance is at least the squared difference of their
component sums plus the squared difference of their spreads, where the spread
is ``sqrt(d * sum of squares - sum ** 2)``.  Centroids are sorted by component
sum, and each vector looks at them outwards from its own sum: it stops once the
sums alone are too far apart, skips those whose spread rules them out, and
computes the distance to the others.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medintake.sources.tables import materialize

#: Vectors that one search handles at once.
ROWS_AT_ONCE = 1 << 14


def largest_component(width: int) -> int:
    """Greatest component with which squared distances between vectors of ``width`` components fit 64 bits."""
    return math.isqrt((1 << 62) // width) // 2


def integer_vectors(vectors: DataFrame, width: int = 64, scale: int = 1024) -> DataFrame:
    """``vec_id`` and ``vector``: each component as ``floor(scale * x)``.

    Rows whose ``embedding`` is null, has another number of components than
    ``width``, or holds a null or a value that is not finite are left out.
    Components beyond :func:`largest_component` are set to it.
    """
    limit = float(largest_component(width))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    whole = lambda x: F.floor(F.greatest(F.lit(-limit), F.least(F.lit(limit), x * scale))).cast("long")
    values = F.col("embedding").cast("array<double>")
    kept = vectors.filter((F.size("embedding") == width) & F.forall(values, finite))
    return kept.select("vec_id", F.transform(values, whole).alias("vector"))


def first_centroids(vectors: DataFrame, count: int, order: Column) -> np.ndarray:
    """The ``count`` vectors that come first in ``order``; ties go by the vectors themselves."""
    rows = vectors.select("vector", order.alias("place")).orderBy(F.col("place").asc_nulls_last(), "vector").limit(count)
    return np.array([r.vector for r in rows.collect()], dtype=np.int64)


class _Search:
    """Finds the nearest of some centroids for many vectors at once."""

    def __init__(self, centroids: np.ndarray):
        sums = centroids.sum(axis=1)
        self.number = np.argsort(sums, kind="stable")
        self.centroids, self.sums = centroids[self.number], sums[self.number]
        self.spread, self.rounding = self._spreads(self.centroids, self.sums)

    @staticmethod
    def _spreads(vectors: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The spread of each vector as a float, and a bound of its rounding error."""
        squares = vectors.shape[1] * np.einsum("ij,ij->i", vectors, vectors).astype(np.float64)
        return np.sqrt(np.maximum(squares - sums.astype(np.float64) ** 2, 0.0)), 1e-7 * (1 + np.sqrt(squares))

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid (the smaller one on ties) and squared distance of each vector."""
        rows, width = vectors.shape
        count = len(self.sums)
        sums = vectors.sum(axis=1)
        spread, rounding = self._spreads(vectors, sums)
        above = np.searchsorted(self.sums, sums)
        below = above - 1
        best = np.full(rows, np.iinfo(np.int64).max)
        cluster = np.full(rows, count, dtype=np.int64)
        open_rows = np.arange(rows)
        while len(open_rows):
            low, high = below[open_rows], above[open_rows]
            to_low = np.where(low >= 0, sums[open_rows] - self.sums[np.maximum(low, 0)], np.iinfo(np.int64).max)
            to_high = np.where(high < count, self.sums[np.minimum(high, count - 1)] - sums[open_rows], np.iinfo(np.int64).max)
            go_low = to_low <= to_high
            gap = np.minimum(to_low, to_high).astype(np.float64)
            bound = width * best[open_rows].astype(np.float64) * (1 + 1e-9)
            near = ((low >= 0) | (high < count)) & (gap * gap <= bound)
            open_rows, go_low, gap, bound = open_rows[near], go_low[near], gap[near], bound[near]
            pick = np.where(go_low, below[open_rows], above[open_rows])
            below[open_rows] -= go_low
            above[open_rows] += ~go_low
            apart = np.maximum(np.abs(spread[open_rows] - self.spread[pick]) - rounding[open_rows] - self.rounding[pick], 0.0)
            asked = gap * gap + apart * apart <= bound
            here, pick = open_rows[asked], pick[asked]
            difference = vectors[here] - self.centroids[pick]
            distance = np.einsum("ij,ij->i", difference, difference)
            number = self.number[pick]
            better = (distance < best[here]) | ((distance == best[here]) & (number < cluster[here]))
            best[here[better]], cluster[here[better]] = distance[better], number[better]
        return cluster, best


def _matrices(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(start, ROWS_AT_ONCE)
            values = part.column("vector").flatten().to_numpy(zero_copy_only=False)
            yield part, values.astype(np.int64).reshape(-1, width)


def _partial_sums(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Component sums, distances and members of each cluster in one partition."""
    search = _Search(centroids)
    count, width = centroids.shape
    sums = np.zeros((count, width), dtype=np.int64)
    members = np.zeros(count, dtype=np.int64)
    distances = [0] * count
    for _, vectors in _matrices(batches, width):
        cluster, distance = search.nearest(vectors)
        np.add.at(sums, cluster, vectors)
        members += np.bincount(cluster, minlength=count)
        for c in np.unique(cluster).tolist():
            distances[c] += sum(distance[cluster == c].tolist())  # whole numbers without a largest value
    # Positions -1 and -2 hold the members and the distances.
    columns = [np.arange(-2, width)] * count
    totals = [v for c in range(count) for v in (distances[c], int(members[c]), *sums[c].tolist())]
    yield pa.RecordBatch.from_arrays(
        [
            pa.array(np.repeat(np.arange(count), width + 2), pa.int32()),
            pa.array(np.concatenate(columns), pa.int32()),
            pa.array([str(v) for v in totals]),
        ],
        names=["cluster", "position", "total"],
    )


def _totals(vectors: DataFrame, centroids: np.ndarray) -> dict[tuple[int, int], int]:
    """Sums over all partitions; their number depends on the centroids alone."""
    parts = vectors.select("vector").mapInArrow(
        partial(_partial_sums, centroids=centroids), "cluster int, position int, total string"
    )
    rows = parts.groupBy("cluster", "position").agg(F.sum(F.col("total").cast("decimal(28,0)")).alias("total")).collect()
    return {(r.cluster, r.position): int(r.total) for r in rows}


def refine(vectors: DataFrame, centroids: np.ndarray, rounds: int = 10) -> np.ndarray:
    """Move the centroids to the means of their vectors, ``rounds`` times.

    A mean is rounded down to whole numbers.  A centroid without vectors stays.
    """
    for _ in range(rounds if len(centroids) else 0):
        totals = _totals(vectors, centroids)
        moved = centroids.copy()
        for c in range(len(centroids)):
            members = totals.get((c, -1), 0)
            if members:
                moved[c] = [totals[c, p] // members for p in range(centroids.shape[1])]
        if np.array_equal(moved, centroids):
            break  # further rounds change nothing
        centroids = moved
    return centroids


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    search = _Search(centroids)
    for part, vectors in _matrices(batches, centroids.shape[1]):
        cluster, distance = search.nearest(vectors)
        yield pa.RecordBatch.from_arrays(
            [part.column("vec_id").cast(pa.int64()), pa.array(cluster, pa.int32()), pa.array(distance)],
            names=["vec_id", "cluster", "distance"],
        )


def assign(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``vec_id``, ``cluster`` (number of the nearest centroid) and ``distance`` (squared) of each vector."""
    return vectors.select("vec_id", "vector").mapInArrow(
        partial(_assigned, centroids=centroids), "vec_id long, cluster int, distance long"
    )


def cluster(
    embeddings: DataFrame, order: Column, count: int = 8, rounds: int = 10, width: int = 64, scale: int = 1024
) -> tuple[DataFrame, DataFrame]:
    """Cluster the rows of ``embeddings (vec_id, embedding)``.

    Returns the assignment of each kept vector (:func:`assign`) and one row for
    each centroid: ``cluster``, ``centroid`` (array), ``members`` and
    ``cluster_inertia`` (squared distances added up, null beyond 64 bits).  The
    first centroids are the ``count`` vectors that come first in ``order``;
    fewer vectors make fewer centroids.  :func:`integer_vectors` says which
    rows are kept.  Rows that repeat an id are vectors of their own; other
    columns are ignored, and an empty table gives two empty ones.
    """
    spark = embeddings.sparkSession
    vectors = materialize(integer_vectors(embeddings, width, scale), "integer-vectors")
    centroids = first_centroids(vectors, count, order)
    schema = "cluster int, centroid array<long>, members long, cluster_inertia long"
    if not len(centroids):
        return spark.createDataFrame([], "vec_id long, cluster int, distance long"), spark.createDataFrame([], schema)
    centroids = refine(vectors, centroids, rounds)
    totals = _totals(vectors, centroids)
    fits = lambda v: v if v < 1 << 63 else None
    rows = [(c, v.tolist(), totals[c, -1], fits(totals[c, -2])) for c, v in enumerate(centroids)]
    return assign(vectors, centroids), spark.createDataFrame(rows, schema)
