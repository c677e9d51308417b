"""JDBC scans and sinks for relational sources and targets.

* :func:`read_partitioned` splits a table scan into ranges of a numeric
  column whose bounds are read from the table itself (fixed bounds only set
  strides and pile outside ids into the end partitions).
* :func:`read_query` runs a query in the database and reads its result.
* :func:`write_table` appends or overwrites with a batch size and at most
  ``max_writers`` concurrent connections.
* :func:`transfer_table` copies a table with renames and counts the rows
  during the write (one scan of the source, no separate ``count``).
* :func:`publish_in_one_transaction` runs statements on one connection and
  commits once: a stage table written in parallel is published atomically.
* :func:`load_files_through_stage` publishes each file's staged rows in its
  own transaction and reports ``(filename, rows, status)``.
* :func:`store_documents_atomically` publishes document rows in one commit,
  skipping documents already stored.

The driver for the URL must be on the Spark classpath.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from medintake.operators.feeds import map_columns


def _reader(spark: SparkSession, url: str, properties: dict[str, str] | None):
    reader = spark.read.format("jdbc").option("url", url)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader


def read_query(spark: SparkSession, url: str, query: str, properties: dict[str, str] | None = None) -> DataFrame:
    return _reader(spark, url, properties).option("query", query).load()


def column_bounds(
    spark: SparkSession, url: str, table: str, column: str, properties: dict[str, str] | None = None
) -> tuple[int | None, int | None]:
    """``min`` and ``max`` of ``column``, computed by the database."""
    row = read_query(spark, url, f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}", properties).first()
    return (row[0], row[1]) if row is not None else (None, None)


def read_partitioned(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    num_partitions: int = 8,
    fetch_size: int = 10_000,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a whole table in ``num_partitions`` ranges of ``column`` (bounds derived)."""
    lo, hi = column_bounds(spark, url, table, column, properties)
    reader = _reader(spark, url, properties).option("dbtable", table).option("fetchsize", fetch_size)
    if lo is None or hi is None or lo == hi:
        return reader.load()
    return (
        reader.option("partitionColumn", column)
        .option("lowerBound", int(lo))
        .option("upperBound", int(hi) + 1)
        .option("numPartitions", num_partitions)
        .load()
    )


def write_table(
    df: DataFrame,
    url: str,
    table: str,
    mode: str = "append",
    batch_size: int = 5_000,
    max_writers: int | None = 8,
    truncate: bool = False,
    properties: dict[str, str] | None = None,
) -> None:
    """Write ``df`` to a table; ``overwrite`` with ``truncate`` keeps the table definition."""
    writer = df.write.format("jdbc").mode(mode).option("url", url).option("dbtable", table).option("batchsize", batch_size)
    if max_writers:
        writer = writer.option("numPartitions", max_writers)
    if truncate:
        writer = writer.option("truncate", "true")
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()


def transfer_table(
    source: DataFrame,
    url: str,
    table: str,
    renames: dict[str, str | None] | None = None,
    mode: str = "overwrite",
    batch_size: int = 5_000,
    max_writers: int | None = 8,
    properties: dict[str, str] | None = None,
) -> int:
    """Copy ``source`` (renamed) into a table; returns the rows written, counted during the write."""
    mapped = map_columns(source, renames or {})
    seen = Observation("transfer")
    observed = mapped.observe(seen, F.count(F.lit(1)).alias("rows"))
    write_table(observed, url, table, mode, batch_size, max_writers, properties=properties)
    return int(seen.get["rows"])


def publish_in_one_transaction(
    spark: SparkSession, url: str, statements: Sequence[str], properties: dict[str, str] | None = None
) -> None:
    """Run ``statements`` on one driver-side connection and commit once (rollback on error)."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in (properties or {}).items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        try:
            for sql in statements:
                stmt.execute(sql)
            conn.commit()
        except Exception:
            conn.rollback()
            raise
        finally:
            stmt.close()
    finally:
        conn.close()


def load_files_through_stage(
    df: DataFrame,
    url: str,
    stage_table: str,
    target_table: str,
    file_col: str = "filename",
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Append each file's rows to ``target_table`` in its own transaction.

    All rows are first written in parallel to ``stage_table`` (replaced);
    then, per file, one ``INSERT ... SELECT`` publishes that file's rows and
    commits, so a failing file rolls back alone and the others still load.
    Files without rows are skipped.  Returns ``(filename, rows, status)``.
    Only the list of file names and their counts reach the driver.
    """
    spark = df.sparkSession
    counts = df.groupBy(file_col).agg(F.count(F.lit(1)).alias("rows")).collect()
    write_table(df, url, stage_table, mode="overwrite", properties=properties)
    cols = ", ".join(f'"{c}"' for c in df.columns)
    results = []
    for row in counts:
        name, n = row[0], row[1]
        if not n:
            results.append((name, 0, "skipped: empty"))
            continue
        quoted = str(name).replace("'", "''")
        sql = (
            f"INSERT INTO {target_table} ({cols}) SELECT {cols} FROM {stage_table} "
            f"WHERE \"{file_col}\" = '{quoted}'"
        )
        try:
            publish_in_one_transaction(spark, url, [sql], properties)
            results.append((name, n, "loaded"))
        except Exception as exc:  # the file is rolled back; the others go on
            results.append((name, 0, f"failed: {exc}"))
    return spark.createDataFrame(results, "filename string, rows long, status string")


def store_documents_atomically(
    records: DataFrame,
    url: str,
    stage_table: str,
    target_table: str,
    properties: dict[str, str] | None = None,
) -> None:
    """Write document rows (bytes included) to a stage table, then publish them in one commit.

    Rows whose ``documentpath`` and ``order_id`` are already stored are not
    inserted again, so a re-run adds nothing.
    """
    spark = records.sparkSession
    write_table(records, url, stage_table, mode="overwrite", properties=properties)
    cols = ", ".join(f'"{c}"' for c in records.columns if c != "full_path")
    sql = (
        f"INSERT INTO {target_table} ({cols}) SELECT {cols} FROM {stage_table} s "
        f"WHERE NOT EXISTS (SELECT 1 FROM {target_table} t "
        f'WHERE t."documentpath" = s."documentpath" AND t."order_id" = s."order_id")'
    )
    publish_in_one_transaction(spark, url, [sql], properties)
