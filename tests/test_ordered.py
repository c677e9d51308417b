"""Chunked ordered helpers against plain per-group windows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from medintake.operators import ordered
from tests.compare import spark_rows


@pytest.fixture(scope="module")
def seq(spark):
    rnd = random.Random(7)
    rows = []
    for g in ["hot", "a", "b", None]:
        keys = rnd.sample(range(-500, 5000), 400 if g == "hot" else 25)
        for k in keys:
            rows.append((g, k, rnd.choice([None, "x", "y", ""]), rnd.random() < 0.2))
    return spark.createDataFrame(rows, "g string, k long, v string, flag boolean")


@pytest.mark.parametrize("chunk_rows", [1, 3, 64, 1 << 16])
def test_context_matches_plain_windows(spark, seq, chunk_rows):
    mark = F.when(F.col("flag"), F.col("k"))
    got = ordered.ordered_context(
        seq, ["g"], "k", lag_cols=["v"], depth=2, running_max={"up": mark}, next_min={"down": mark}, chunk_rows=chunk_rows
    ).select("g", "k", "v_prev1", "v_prev2", "up", "down")
    w = Window.partitionBy("g").orderBy("k")
    want = seq.select(
        "g", "k",
        F.lag("v", 1).over(w).alias("v_prev1"),
        F.lag("v", 2).over(w).alias("v_prev2"),
        F.max(mark).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("up"),
        F.min(mark).over(w.rowsBetween(1, Window.unboundedFollowing)).alias("down"),
    )
    assert spark_rows(got) == spark_rows(want)


@pytest.mark.parametrize("chunk_rows", [1, 5, 1 << 16])
def test_ranks_match_plain_windows(spark, seq, chunk_rows):
    w = Window.partitionBy("g").orderBy("k")
    dup = seq.unionByName(seq.where(F.col("flag")))
    got = ordered.rank_in_group(dup, ["g"], "k", "r", chunk_rows).select("g", "k", "r")
    want = dup.select("g", "k", F.rank().over(w).cast("long").alias("r"))
    assert spark_rows(got) == spark_rows(want)
    got = ordered.row_number_in_group(seq, ["g"], "k", "n", chunk_rows).select("g", "k", "n")
    want = seq.select("g", "k", F.row_number().over(w).cast("long").alias("n"))
    assert spark_rows(got) == spark_rows(want)


@pytest.mark.parametrize("partitions", [None, 1, 8, 300])
def test_next_value_without_groups(spark, seq, partitions):
    rows = seq.where(F.col("g") == "hot")
    got = ordered.with_next(rows, "k", "v", "next", partitions)
    want = rows.select("k", "v", F.lead("v", 1).over(Window.partitionBy(F.lit(1)).orderBy("k")).alias("next"))
    assert spark_rows(got) == spark_rows(want)


def test_next_value_of_one_row_or_none(spark):
    rows = spark.createDataFrame([(3, [1, None])], "k long, v array<long>")
    assert [tuple(r) for r in ordered.with_next(rows, "k", "v", "next").collect()] == [(3, [1, None], None)]
    assert ordered.with_next(rows.limit(0), "k", "v", "next").count() == 0
