import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from medintake.llm import centroid_clustering
from tests.llm import brute

SCHEMA = "vec_id long, embedding array<float>, cluster string"


@pytest.mark.parametrize(("count", "spread"), [(8, 3), (8, 400), (1, 50), (40, 4)])
def test_clusters_are_those_of_all_comparisons(spark, count, spread):
    pick = random.Random(count * spread)
    vectors = [(i, [pick.randint(-spread, spread) for _ in range(5)]) for i in range(300)]
    table = spark.createDataFrame([(i, [float(x) for x in v], "") for i, v in vectors], SCHEMA).repartition(5)
    assigned, centroids = centroid_clustering.cluster(table, F.col("vec_id"), count, 4, width=5, scale=1)
    got = sorted(map(tuple, assigned.collect()))
    assert got == brute.clusters(vectors, [v for _, v in vectors[:count]], 4)
    inertia = {r.cluster: (r.members, r.cluster_inertia) for r in centroids.collect()}
    for c in range(count):
        mine = [distance for _, cluster, distance in got if cluster == c]
        assert inertia[c] == (len(mine), sum(mine))


def test_rows_without_a_sound_vector_are_left_out(spark):
    rows = [
        (1, [1.5, -0.25], "kept"),
        (1, [1.5, -0.25], "the same row again"),
        (2, [1.0, None], ""),
        (3, [float("nan"), 1.0], ""),
        (4, [float("inf"), 1.0], ""),
        (5, [1.0], ""),
        (6, None, ""),
        (None, [3e38, -3e38], "beyond the largest component"),
    ]
    table = spark.createDataFrame(rows, SCHEMA)
    assigned, _ = centroid_clustering.cluster(table, F.col("vec_id"), 2, width=2, scale=4)
    assert sorted(map(tuple, assigned.collect()), key=str) == [(1, 1, 0), (1, 1, 0), (None, 0, 0)]
    vectors = centroid_clustering.integer_vectors(table, 2, 4).collect()
    limit = centroid_clustering.largest_component(2)
    assert sorted(tuple(r.vector) for r in vectors) == [(6, -1), (6, -1), (limit, -limit)]
    assert 2 * (2 * limit) ** 2 < 1 << 63


def test_an_empty_table_has_no_clusters(spark):
    assigned, centroids = centroid_clustering.cluster(spark.createDataFrame([], SCHEMA), F.col("vec_id"))
    assert assigned.count() == centroids.count() == 0


def test_equal_centroids_and_ties_go_to_the_smaller_number():
    search = centroid_clustering._Search(np.array([[4, 0], [0, 0], [0, 0], [0, 4]]))
    cluster, distance = search.nearest(np.array([[0, 0], [2, 0], [0, 2], [2, 2]]))
    assert cluster.tolist() == [1, 0, 1, 0]
    assert distance.tolist() == [0, 4, 4, 8]
