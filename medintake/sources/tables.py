"""Parquet table access.

Every plan reads its inputs through :func:`read_table`, so the column list a
plan selects reaches the Parquet scan (``ReadSchema``) and its filters are
pushed down.  Tables live as ``<tables_dir>/<name>.parquet``.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from medintake.session import checkpoint_dir


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table lazily; nothing is scanned until an action."""
    return spark.read.parquet(table_path(tables_dir, name))


def session_folder(spark: SparkSession, label: str) -> str:
    """Create a folder below the session's checkpoint folder that goes when the session ends."""
    folder = f"{checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    system.mkdirs(path)
    system.deleteOnExit(path)
    return folder


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the session's checkpoint folder and read it back.

    A result that several branches of a plan consume (for example rows
    whose windows are expensive) is computed once instead of once per
    branch, and its lineage is cut, so a lost executor recomputes from the
    written table.  The copy is columnar, so each branch reads only its
    columns.  It goes when the session ends.
    """
    folder = session_folder(df.sparkSession, label)
    df.write.mode("append").parquet(folder)
    return df.sparkSession.read.parquet(folder)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries that run in this block delete their shuffle files when they end.

    Otherwise these files stay until the JVM collects the query as garbage,
    so the disk holds the shuffles of several large queries at once.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, "false")
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)
