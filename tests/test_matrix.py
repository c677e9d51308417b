"""Matrix and vector jobs: restatements, brute force and literal cases."""

from __future__ import annotations

import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from medintake.operators import matrix as ops
from medintake.plans import matrix as plans
from tests.compare import assert_same, spark_rows


@pytest.mark.parametrize("name", ["matrix_transpose", "matrix_multiply", "matrix_trace"])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_restatement(spark, request, name, which):
    d = request.getfixturevalue(which)
    assert_same(getattr(plans, name)(spark, d), getattr(plans, name.upper() + "_SQL"), d)


def _ints(e):
    if e is None:
        return None
    return [None if (x is None or not math.isfinite(x)) else math.floor(float(np.float32(x)) * 1000) for x in e]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_vectors_brute_force(spark, request, which):
    d = request.getfixturevalue(which)
    rows = sorted(pq.read_table(f"{d}/embeddings.parquet", columns=["vec_id", "embedding"]).to_pylist(), key=lambda r: r["vec_id"])
    add, scatter = [], []
    for k, r in enumerate(rows):
        v = _ints(r["embedding"])
        if v is None:
            continue
        nxt = _ints(rows[k + 1]["embedding"]) if k + 1 < len(rows) else None
        added = None if nxt is None else tuple(None if a is None or b is None else a + b for a, b in zip(v, nxt))
        add.append((r["vec_id"], tuple(None if x is None else 2 * x for x in v), added))
        a = [0 if x is None else x for x in v]
        out = [0] * len(a)
        for x in a:
            out[x % len(a)] = x
        scatter.append((r["vec_id"], tuple(out)))
    assert spark_rows(plans.vector_scale_add(spark, d)) == sorted(add, key=_key)
    assert spark_rows(plans.scatter_by_index(spark, d)) == sorted(scatter, key=_key)


def _key(r):
    return tuple((x is None, repr(x)) for x in r)


def _embeddings(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>")


def test_literal_matrices(spark):
    m1 = spark.createDataFrame([(i, j, v) for i, row in enumerate([[4, 2, 0], [0, 9, 6]]) for j, v in enumerate(row)], "i long, j long, v long")
    t = sorted(tuple(r) for r in ops.matrix_transpose(m1).collect())
    assert t == sorted((j, i, v) for i, row in enumerate([[4, 2, 0], [0, 9, 6]]) for j, v in enumerate(row))
    m2 = spark.createDataFrame([(i, j, v) for i, row in enumerate([[1, 5, 2], [8, 5, 2], [0, 9, 1]]) for j, v in enumerate(row)], "i long, j long, v long")
    assert tuple(ops.matrix_trace(m2).first()) == (3, 7)
    with pytest.raises(Exception, match="not square"):
        ops.matrix_trace(m1).collect()
    # Gram matrix of rows [1,2,3], [2,3,4], [5,6,7] given as thousandths.
    emb = _embeddings(spark, [(1, [0.001, 0.002, 0.003]), (2, [0.002, 0.003, 0.004]), (3, [0.005, 0.006, 0.007])])
    a = np.array([_ints(r) for r in ([0.001, 0.002, 0.003], [0.002, 0.003, 0.004], [0.005, 0.006, 0.007])])
    g = {(r.i, r.j): r.v for r in ops.gram_matrix(emb).collect()}
    want = a.T @ a
    assert g == {(i, j): int(want[i, j]) for i in range(3) for j in range(3)}


def test_ragged_gram_and_scatter(spark):
    emb = _embeddings(spark, [(1, [0.5, float("nan"), 0.25]), (2, [0.125]), (3, None), (4, []), (5, [None, -0.5])])
    g = {(r.i, r.j): r.v for r in ops.gram_matrix(emb).collect()}
    assert g == {(0, 0): 500 * 500 + 125 * 125, (0, 2): 500 * 250, (2, 0): 500 * 250, (2, 2): 250 * 250, (1, 1): 250000}
    out = {r.vec_id: r.out for r in ops.scatter_by_index(_embeddings(spark, [(1, [0.5, 0.25, 0.125]), (2, [-0.5, 0.0]), (3, [])])).collect()}
    assert out == {1: [0, 250, 125], 2: [0, 0], 3: []}
    assert ops.matrix_entries(emb).where(F.col("i") == 5).count() == 1


def test_next_vector_with_sparse_ids(spark):
    import random

    rnd = random.Random(5)
    ids = rnd.sample(range(-10**12, 10**12), 300)
    rows = [(i, [rnd.choice([0.5, -0.25, None, float("nan"), 0.125]) for _ in range(rnd.randint(0, 4))] if rnd.random() > 0.1 else None) for i in ids]
    emb = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {r.vec_id: r.added for r in ops.vector_scale_add(emb, chunks=7).collect()}
    order = sorted(rows, key=lambda r: r[0])
    for k, (i, e) in enumerate(order):
        if e is None:
            assert i not in got
            continue
        nxt = order[k + 1][1] if k + 1 < len(order) else None
        if nxt is None:
            assert got[i] is None
        else:
            a, b = _ints(e), _ints(nxt)
            assert got[i] == [None if x is None or y is None else x + y for x, y in zip(a, b)]
