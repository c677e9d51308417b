"""File folders as tables, through Spark's ``binaryFile`` source.

Any Hadoop file system works (local, HDFS, object stores).  Listing selects
only ``path``, ``modificationTime`` and ``length``, so file contents are not
read; ``content`` is read only when a plan selects it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_file_table(
    spark: SparkSession, folder: str, glob: str | None = None, recursive: bool = False
) -> DataFrame:
    """``(path, modification_time, landed_at, length, content)`` for the files in ``folder``.

    Without ``recursive`` only files directly inside the folder are listed.
    ``landed_at`` is the modification time, the best a folder listing knows.
    Note that Spark's file listing skips names starting with '_' or '.' and
    empty files; a file table built elsewhere keeps them.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower())
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.load(folder)
    return files.select(
        "path",
        F.col("modificationTime").cast("timestamp_ntz").alias("modification_time"),
        F.col("modificationTime").cast("timestamp_ntz").alias("landed_at"),
        "length",
        "content",
    )


def list_files(spark: SparkSession, folder: str, glob: str | None = None) -> DataFrame:
    """File inventory of a folder without reading any content."""
    return read_file_table(spark, folder, glob).drop("content")
