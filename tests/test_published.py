"""Tables that are replaced at once, and copies counted while they are written."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from medintake.plans import feeds
from medintake.sources import published
from tests.compare import assert_same, spark_rows


def test_copy_replaces_and_counts(spark, scratch_dir):
    target = f"{scratch_dir}/copy"
    with pytest.raises(FileNotFoundError):
        published.read_published(spark, target)
    first = spark.range(1000).select("id", F.lit("x").alias("kept"), F.lit(1).alias("gone")).repartition(7)
    assert feeds.copy_table(first, target, {"id": "Order ID", "gone": None}) == 1000
    before = published.read_published(spark, target)
    assert before.columns == ["Order ID", "kept"]
    assert feeds.copy_table(spark.range(3), target) == 3
    assert sorted(r.id for r in published.read_published(spark, target).collect()) == [0, 1, 2]
    assert before.count() == 1000  # a reader that began earlier keeps its rows
    assert feeds.copy_table(spark.range(0), target) == 0
    assert published.read_published(spark, target).count() == 0
    current = published.read_published(spark, target).inputFiles()[0]
    assert len(published.outdated(spark, target)) == 2
    assert not any(re.sub(r".*/rows/", "", folder) in current for folder in published.outdated(spark, target))


def test_a_table_can_be_rebuilt_from_itself(spark, scratch_dir):
    target = f"{scratch_dir}/grown"
    published.publish(spark.range(5), target)
    rows = published.read_published(spark, target)
    assert published.publish(rows.union(rows), target) == 10
    assert published.read_published(spark, target).count() == 10


def test_an_unfinished_copy_is_not_seen(spark, scratch_dir):
    target = f"{scratch_dir}/stopped"
    published.publish(spark.range(2), target)
    broken = spark.range(4).select(F.when(F.col("id") == 3, F.raise_error(F.lit("stop"))).otherwise("ok").alias("id"))
    with pytest.raises(Exception, match="stop"):
        published.publish(broken, target)
    assert published.read_published(spark, target).count() == 2


def test_one_scan_reads_writes_and_counts(spark, small_dir, scratch_dir):
    """The source counts its own rows; a second pass over it would double the number."""
    passes = spark.sparkContext.accumulator(0)

    def tick(batches):
        for batch in batches:
            passes.add(batch.num_rows)
            yield batch

    source = spark.range(500).mapInArrow(tick, "id long")
    assert feeds.copy_table(source, f"{scratch_dir}/once") == 500
    assert passes.value == 500


def test_copies_match_their_statements(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        assert_same(feeds.table_to_table(spark, folder), feeds.TABLE_TO_TABLE_SQL, folder)
        assert_same(feeds.table_copy_counts(spark, folder), feeds.TABLE_COPY_COUNTS_SQL, folder)
    assert spark_rows(feeds.table_copy_counts(spark, small_dir))[0][0] == "insurers"
