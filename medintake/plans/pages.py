"""Runnable jobs over the ``pages`` table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from medintake.operators import pages as ops
from medintake.sources.tables import read_table


def config_page_scrape(
    spark: SparkSession, tables_dir: str, fields: Sequence[ops.Field] = ops.PAGE_FIELDS
) -> DataFrame:
    """The fields that a configuration names, collected from every stored web page."""
    return ops.collect_fields(read_table(spark, tables_dir, "pages"), fields)
