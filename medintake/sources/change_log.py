"""Latest values by key, kept as a log of changes that merges itself.

Incremental jobs need to know what earlier runs left behind (the latest order
of an account, the load that holds a file's rows) without reading or rewriting
all of it each time.  A change log writes only what changed::

    <path>/segments/<id>/bucket=<b>/   changes, one row for each key
    <path>/commits/<n>-<id>            marker: segment <id> was the n-th

Commit ``n`` also takes in the segments before it down to ``n`` without its
lowest bit, as a binary counter carries: commit 12 merges 9 to 11, commit 13
stands alone.  So a key is rewritten about ``log2(n)`` times in all, and a
reader finds everything in at most ``log2(n)`` segments, of which it opens only
the buckets that it asks for.

Of several rows for one key, the one with the greatest ``rank`` counts, so a
repeated commit changes nothing.  One job at a time may write to a log, and
nothing is deleted.
"""

from __future__ import annotations

import uuid
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medintake.sources.published import commit, commits


class ChangeLog(NamedTuple):
    """Where a log lies, its columns (the key first, then ``rank long`` and values) and its number of buckets.

    Every job must name the same buckets; a thousand suit a billion keys.
    """

    path: str
    columns: str
    buckets: int = 32

    @property
    def key(self) -> str:
        return self.columns.split()[0]

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")


def covering(number: int) -> list[int]:
    """Commits whose segments together hold everything up to commit ``number``."""
    found = []
    while number:
        found.append(number)
        number &= number - 1
    return found


def merged(number: int) -> list[int]:
    """Earlier commits whose segments commit ``number`` takes in."""
    return [n for n in covering(number - 1) if n > number & (number - 1)]


def _read(spark: SparkSession, log: ChangeLog, numbers: list[int], names: dict[int, str]) -> DataFrame:
    paths = [f"{log.path}/segments/{names[n]}" for n in numbers]
    if not paths:
        return spark.createDataFrame([], f"{log.columns}, bucket int")
    return reduce(
        DataFrame.unionByName, [spark.read.schema(f"{log.columns}, bucket int").parquet(path) for path in paths]
    )


def _latest(rows: DataFrame, log: ChangeLog) -> DataFrame:
    values = [c for c in rows.columns if c not in (log.key, "rank", "bucket")]
    last = F.max(F.struct("rank", *values)).alias("_last")
    return rows.groupBy(log.key).agg(last).select(log.key, "_last.*")


def record(changes: DataFrame, log: ChangeLog) -> int:
    """Add ``changes`` (the log's columns) as one commit; returns its number."""
    spark = changes.sparkSession
    names = commits(spark, log.path)
    number, name = max(names, default=0) + 1, uuid.uuid4().hex
    rows = changes.withColumn("bucket", log.bucket())
    rows = _latest(rows.unionByName(_read(spark, log, merged(number), names)), log)
    rows.withColumn("bucket", log.bucket()).repartition("bucket").write.partitionBy("bucket").parquet(
        f"{log.path}/segments/{name}"
    )
    commit(spark, log.path, number, name)
    return number


def read_latest(spark: SparkSession, log: ChangeLog, keys: DataFrame | None = None) -> DataFrame:
    """The latest row of every key, or of the distinct keys in column ``<key>`` of ``keys``.

    With ``keys`` only their buckets are read, so write out or cache keys that
    are costly to compute.
    """
    names = commits(spark, log.path)
    rows = _read(spark, log, covering(max(names, default=0)), names)
    if keys is not None:
        asked = keys.select(log.key).distinct()
        buckets = [r.bucket for r in asked.select(log.bucket().alias("bucket")).distinct().collect()]
        rows = rows.where(F.col("bucket").isin(buckets)).join(asked, log.key, "left_semi")
    return _latest(rows, log)


def outdated(spark: SparkSession, log: ChangeLog) -> list[str]:
    """Folders of segments that later commits took in, which no new reader needs."""
    names = commits(spark, log.path)
    return [f"{log.path}/segments/{names[n]}" for n in sorted(set(names) - set(covering(max(names, default=0))))]
