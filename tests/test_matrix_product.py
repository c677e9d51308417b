"""Products of two matrices against NumPy, and the visits of insurers' patients."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from medintake.operators import matrix_product as ops
from medintake.operators.orders import misfiled_documents
from medintake.plans import matrix as plans
from medintake.plans import orders as order_plans
from tests.compare import assert_same


def _table(spark, matrix):
    rows = [(int(i), int(j), int(matrix[i, j])) for i, j in zip(*np.nonzero(matrix), strict=True)]
    return spark.createDataFrame(rows, "i long, j long, v long").repartition(3)


def _random(seed, height, width, filled):
    pick = np.random.default_rng(seed)
    return pick.integers(-9, 10, (height, width)) * (pick.random((height, width)) < filled)


@pytest.mark.parametrize(
    ("height", "depth", "width", "filled", "piece", "at_once"),
    [
        (30, 40, 20, 1.0, 1 << 16, 1 << 22),
        (30, 40, 20, 1.0, 100, 1 << 22),
        (3, 500, 2, 0.5, 64, 1 << 22),
        (200, 3, 150, 0.4, 50, 1 << 22),
        (150, 400, 170, 0.01, 40, 1 << 22),
        (60, 20, 50, 0.6, 300, 200),  # sums held in many small parts
    ],
)
def test_products_match_numpy(spark, monkeypatch, height, depth, width, filled, piece, at_once):
    monkeypatch.setattr(ops, "PIECE_ENTRIES", piece)
    a, b = _random(1, height, depth, filled), _random(2, depth, width, filled)
    left, right = _table(spark, a), _table(spark, b)
    found = np.zeros((height, width), dtype=np.int64)
    for r in ops.matrix_product(left, right, ops.grid(left, right, piece)).collect():
        assert r.v != 0 and found[r.i, r.j] == 0
        found[r.i, r.j] = r.v
    assert (found == a @ b).all()
    # The same pieces again without Spark, with a small limit on what is held at once.
    monkeypatch.setattr(ops, "PRODUCTS_AT_ONCE", at_once)
    total = np.zeros_like(found)
    sides = [[(r.i, r.j, r.v) for r in t.collect()] for t in (left, right)]
    import pyarrow as pa

    pieces = [
        pa.StructArray.from_arrays([pa.array(c) for c in zip(*side, strict=True)], names=names)
        for side, names in zip(sides, (["i", "k", "v"], ["k", "j", "v"]), strict=True)
    ]
    for rows, columns, sums in ops._multiply(*pieces):
        assert len(sums) <= max(at_once, width)
        np.add.at(total, (rows.to_numpy(), columns.to_numpy()), sums)
    assert (total == a @ b).all()


def test_one_key_shared_by_most_entries(spark):
    """A full column times a full row, plus a little elsewhere."""
    left = spark.range(900).select(F.col("id").alias("i"), F.lit("hot").alias("j"), F.lit(2).alias("v"))
    left = left.union(spark.createDataFrame([(5, "cold", 1), (5, "cold", 1), (6, None, 9)], "i long, j string, v int"))
    right = spark.range(400).select(F.lit("hot").alias("i"), F.col("id").cast("string").alias("j"), F.lit(3).alias("v"))
    right = right.union(spark.createDataFrame([("cold", "7", -3), ("other", "7", 4)], "i string, j string, v int"))
    got = ops.matrix_product(left, right)
    assert got.count() == 900 * 400 - 1  # 2 * 3 - 2 * 3 at (5, 7)
    assert got.agg(F.sum("v")).first()[0] == 6 * (900 * 400 - 1)


def test_keys_that_never_meet(spark):
    left = spark.createDataFrame([(1, 1, 1)], "i long, j long, v long")
    assert ops.matrix_product(left, left.where("v > 1")).count() == 0
    assert ops.matrix_product(left, left.select("i", (F.col("j") + 1).alias("j"), "v")).count() == 1
    assert ops.matrix_product(left, left.select((F.col("i") + 1).alias("i"), "j", "v")).count() == 0


def test_payer_provider_matrix(spark, small_dir, mid_dir, odd_dir):
    for folder in (small_dir, mid_dir, odd_dir):
        assert_same(plans.payer_provider_matrix(spark, folder), plans.PAYER_PROVIDER_MATRIX_SQL, folder)


def test_misfiled_documents(spark, mid_dir, odd_dir):
    for folder in (mid_dir, odd_dir):
        assert_same(order_plans.misfiled_documents(spark, folder), order_plans.MISFILED_DOCUMENTS_SQL, folder)
    orders = spark.createDataFrame([(1, " 7\t"), (2, "007"), (3, "8"), (9, "8"), (4, None), (5, "")], "order_id long, account string")
    documents = [(1, 1, "a_7_1.pdf"), (2, 1, "a_007_1.PDF"), (3, 2, "a_8_x.pdf"), (4, 4, "a_8_1.pdf"), (5, 5, "a_99_1.pdf"), (6, 3, "8_1.pdf"), (7, 6, "a_8_1.pdf"), (8, 3, None)]
    rows = misfiled_documents(spark.createDataFrame(documents, "document_id long, order_id long, documentpath string"), orders).collect()
    assert sorted(tuple(r) for r in rows) == [
        (2, 1, "a_007_1.PDF", "7", "007", 2),
        (3, 2, "a_8_x.pdf", "007", "8", 9),
        (5, 5, "a_99_1.pdf", "", "99", None),
    ]
