"""Parquet tables whose whole content is replaced in one step.

Overwriting a folder leaves readers without a table while the job runs, and
with half of one if it fails.  A published table keeps each version in a
folder of its own, and one empty marker file makes a version the current one::

    <table>/rows/<id>/            rows of one version
    <table>/commits/<n>-<id>      marker: version <id> is the n-th

Readers see the rows of the version that was current when they began.  One
job at a time may write to a table.  Nothing is deleted: :func:`outdated`
lists the folders that the owner of the table can clear.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def _commit_folder(spark: SparkSession, store: str):
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{store.rstrip('/')}/commits")
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()), folder


def commits(spark: SparkSession, store: str) -> dict[int, str]:
    """The id of every version by its number, in order; empty for a new store."""
    system, folder = _commit_folder(spark, store)
    if not system.exists(folder):
        return {}
    names = sorted(status.getPath().getName().partition("-") for status in system.listStatus(folder))
    return {int(number): name for number, _, name in names}


def commit(spark: SparkSession, store: str, number: int, name: str) -> None:
    """Make version ``name`` the ``number``-th of ``store``."""
    system, folder = _commit_folder(spark, store)
    system.mkdirs(folder)
    system.createNewFile(spark._jvm.org.apache.hadoop.fs.Path(folder, f"{number:012d}-{name}"))


def publish(rows: DataFrame, table: str) -> int:
    """Replace the content of ``table`` by ``rows``; returns their number.

    The rows are counted while they are written, so their source is read once.
    ``rows`` may come from ``table`` itself.
    """
    spark = rows.sparkSession
    number, name = max(commits(spark, table), default=0) + 1, uuid.uuid4().hex
    seen = Observation()
    counted = rows.observe(seen, F.count(F.lit(1)).alias("rows"))
    counted.write.parquet(f"{table.rstrip('/')}/rows/{name}")
    commit(spark, table, number, name)
    return int(seen.get["rows"])


def read_published(spark: SparkSession, table: str) -> DataFrame:
    """The current rows of ``table``."""
    versions = commits(spark, table)
    if not versions:
        raise FileNotFoundError(f"nothing has been published at {table}")
    return spark.read.parquet(f"{table.rstrip('/')}/rows/{versions[max(versions)]}")


def outdated(spark: SparkSession, table: str) -> list[str]:
    """Folders of earlier versions, which no new reader needs."""
    versions = commits(spark, table)
    return [f"{table.rstrip('/')}/rows/{versions[n]}" for n in sorted(versions)[:-1]]
