"""Delimited feed files read under a column spec with Spark's CSV source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from medintake.operators import feeds as feed_ops


def read_spec_csv(
    spark: SparkSession,
    paths: str | list[str],
    specs: DataFrame,
    spec_name: str,
    delimiter: str = ",",
    header: bool = False,
) -> DataFrame:
    """Read delimited files with the schema a column spec declares.

    The spec is validated first, so an unsupported datatype fails before
    any file is opened.  Fields are read as text and typed with the same
    rules as :func:`medintake.operators.feeds.parse_lines` (strict integers,
    empty fields null, white space kept), and bind by position.
    """
    schema = feed_ops.spec_schema(feed_ops.spec_columns(specs, spec_name))
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = (
        spark.read.schema(text)
        .option("sep", delimiter)
        .option("header", str(header).lower())
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("enforceSchema", "true")
        .csv(paths)
    )
    return raw.select(
        *[feed_ops.typed_field(f, F.nullif(F.col(f"`{f.name}`"), F.lit(""))) for f in schema.fields]
    )


def csv_to_table(
    spark: SparkSession,
    paths: str | list[str],
    specs: DataFrame,
    spec_name: str,
    target_path: str,
    delimiter: str = ",",
    header: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """Load feed files under a spec, map columns as the spec says, and append to a Parquet table."""
    df = feed_ops.map_columns_spec(read_spec_csv(spark, paths, specs, spec_name, delimiter, header), specs, spec_name)
    if partitions:
        df = df.repartition(partitions)
    df.write.mode("append").parquet(target_path)
    return spark.read.parquet(target_path)
