"""The change log against a plain dictionary."""

from __future__ import annotations

import random

from medintake.sources import change_log
from medintake.sources.change_log import ChangeLog

COLUMNS = "name string, rank long, value int"


def test_segments_cover_every_commit_once():
    for number in range(1, 200):
        parts = change_log.covering(number)
        held = [n for part in parts for n in range(part - (part & -part) + 1, part + 1)]
        assert sorted(held) == list(range(1, number + 1))
        earlier = change_log.covering(number - 1)
        assert set(parts) == {number} | (set(earlier) - set(change_log.merged(number)))


def test_latest_rows_are_those_of_a_dictionary(spark, scratch_dir):
    pick = random.Random(4)
    log, known = ChangeLog(f"{scratch_dir}/log", COLUMNS, buckets=5), {}
    assert change_log.read_latest(spark, log).count() == 0
    for n in range(1, 10):
        changes = [(pick.choice([None, *"abcdefgh"]), pick.randint(0, 9), n) for _ in range(pick.randint(0, 6))]
        assert change_log.record(spark.createDataFrame(changes, COLUMNS), log) == n
        for name, rank, value in changes:
            known[name] = max(known.get(name, (-1, 0)), (rank, value))
        got = {r.name: (r["rank"], r.value) for r in change_log.read_latest(spark, log).collect()}
        assert got == known
    asked = spark.createDataFrame([("a",), ("a",), ("c",), ("zz",)], "name string")
    got = {r.name: (r["rank"], r.value) for r in change_log.read_latest(spark, log, asked).collect()}
    assert got == {name: known[name] for name in "ac" if name in known}
    assert len(change_log.outdated(spark, log)) == 7  # commits 8 and 9 hold everything


def test_a_repeated_or_unfinished_commit_changes_nothing(spark, scratch_dir):
    log = ChangeLog(f"{scratch_dir}/log", COLUMNS)
    rows = spark.createDataFrame([("a", 5, 1), ("b", 1, 2)], COLUMNS)
    change_log.record(rows, log)
    before = sorted(map(tuple, change_log.read_latest(spark, log).collect()))
    change_log.record(rows, log)
    rows.write.parquet(f"{log.path}/segments/stopped")
    assert sorted(map(tuple, change_log.read_latest(spark, log).collect())) == before


def test_lookups_open_only_the_buckets_asked_for(spark, scratch_dir):
    log = ChangeLog(f"{scratch_dir}/log", "id long, rank long", buckets=16)
    change_log.record(spark.range(4000).selectExpr("id", "id AS rank"), log)
    one = change_log.read_latest(spark, log, spark.range(7, 8))
    assert [r.id for r in one.collect()] == [7]
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [bucket" in plan or "bucket#" in plan.split("PartitionFilters: [")[1].split("]")[0]
