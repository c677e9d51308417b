"""Claim staging rows and the store that holds them.

Flattened claim rows are staged as text, tagged with the processed file they
came from.  A load appends all of its rows to a folder of its own and decides
file by file which of them count.  It takes effect when a change log names it
as the load that holds those files' rows, so a reader sees a file's earlier
rows or its new ones, never both and never neither::

    <store>/rows/load=<id>/      rows of one load, failed files included
    <store>/outcomes/<id>/        what became of each file of the load
    <store>/current/              change log: each file with the load that holds its rows

One load at a time may write to a store, and a load writes nothing about files
that it does not carry.  Nothing is deleted: :func:`clearable_loads` lists the
folders that the owner of the store can clear.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from medintake.operators.feeds import as_text
from medintake.operators.reports import FLAT_COLUMNS
from medintake.sources.change_log import ChangeLog, read_latest, record
from medintake.sources.published import commits

STAGING_COLUMNS = FLAT_COLUMNS[1:] + ["filename"]
STAGING_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in STAGING_COLUMNS])
PROCESSED_SUFFIX = "_processed.xlsx"


def file_stem(name: Column) -> Column:
    """Name without its last extension; leading dots do not start an extension."""
    head = F.regexp_extract(name, r"(?s)^(.*)\.[^.]*$", 1)
    return F.when(head.rlike(r"[^.]"), head).otherwise(name)


def processed_file_name(source_file: Column) -> Column:
    return F.concat(file_stem(source_file), F.lit(PROCESSED_SUFFIX))


def to_staging_rows(flat: DataFrame) -> DataFrame:
    """``source_file``, the 22 flattened columns as text (null and '' as null) and ``filename``."""
    types = {f.name: f.dataType for f in flat.schema.fields}
    cols = [F.nullif(as_text(F.col(c), types[c]), F.lit("")).alias(c) for c in FLAT_COLUMNS[1:]]
    return flat.select("source_file", *cols, processed_file_name(F.col("source_file")).alias("filename"))


def _current(store: str) -> ChangeLog:
    return ChangeLog(f"{store}/current", "source_file string, rank long, load string")


def load_files(rows: DataFrame, files: DataFrame, store: str, max_length: int | None = None) -> DataFrame:
    """Load each file of ``files (source_file)`` with its ``rows`` (:func:`to_staging_rows`), one by one.

    A loaded file's rows replace its earlier ones; a file without rows is
    skipped and clears them.  A file that holds a value of more than
    ``max_length`` characters fails: none of its rows are staged, and what an
    earlier load staged for it stays.  Files are told apart by
    ``source_file``, also where two share a processed name.  Returns
    ``source_file, filename, file_rows, status, reason, staged_rows``.
    """
    spark = rows.sparkSession
    load = uuid.uuid4().hex
    too_long = F.lit(None).cast("string")
    if max_length is not None:
        too_long = F.coalesce(*[F.when(F.length(c) > max_length, F.lit(c)) for c in STAGING_COLUMNS])
    rows.withColumn("too_long", too_long).write.parquet(f"{store}/rows/load={load}")

    written = spark.read.parquet(f"{store}/rows/load={load}").groupBy("source_file")
    per_file = written.agg(F.count("*").alias("file_rows"), F.min("too_long").alias("too_long"))
    filename = processed_file_name(F.col("source_file"))
    name_too_long = F.length(filename) > max_length if max_length is not None else F.lit(False)
    status = (
        F.when(F.col("file_rows") == 0, "skipped").when(F.col("too_long").isNotNull(), "failed").otherwise("loaded")
    )
    reason = F.when(
        F.col("status") == "failed", F.format_string(f"%s holds more than {max_length} characters", "too_long")
    )
    outcomes = (
        files.select("source_file")
        .distinct()
        .join(per_file, "source_file", "left")
        .withColumn("file_rows", F.coalesce("file_rows", F.lit(0)))
        .withColumn("too_long", F.coalesce("too_long", F.when(name_too_long, "filename")))
        .withColumn("status", status)
        .select(
            "source_file",
            filename.alias("filename"),
            "file_rows",
            "status",
            reason.alias("reason"),
            F.when(F.col("status") == "loaded", F.col("file_rows")).otherwise(0).alias("staged_rows"),
        )
    )
    outcomes.write.parquet(f"{store}/outcomes/{load}")
    outcomes = spark.read.parquet(f"{store}/outcomes/{load}")

    # The log takes the files over from their earlier loads, all at once.
    number = max(commits(spark, _current(store).path), default=0) + 1
    done = outcomes.filter("status <> 'failed'")
    record(done.select("source_file", F.lit(number).cast("long").alias("rank"), F.lit(load).alias("load")), _current(store))
    return outcomes


def read_staging(spark: SparkSession, store: str) -> DataFrame:
    """The staged rows of every file's current load."""
    if not commits(spark, _current(store).path):
        return spark.createDataFrame([], STAGING_SCHEMA)
    current = read_latest(spark, _current(store))
    schema = T.StructType([T.StructField("source_file", T.StringType()), *STAGING_SCHEMA, T.StructField("load", T.StringType())])
    rows = spark.read.schema(schema).parquet(f"{store}/rows")
    return rows.join(current, ["load", "source_file"], "left_semi").select(*STAGING_COLUMNS)


def clearable_loads(spark: SparkSession, store: str) -> DataFrame:
    """``folder`` of each load whose rows no file uses any more, loads that stopped half-way included.

    Clear them while no load runs and after readers that began earlier have ended.
    """
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{store}/rows")
    found = folder.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(folder)
    names = [(status.getPath().getName().removeprefix("load="),) for status in found if status.isDirectory()]
    unused = spark.createDataFrame(names, "load string").join(read_latest(spark, _current(store)), "load", "left_anti")
    return unused.select(F.concat(F.lit(f"{store}/rows/load="), "load").alias("folder"))
