"""Runnable text jobs over the ``documents`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from medintake.operators import text as ops
from medintake.sources.tables import read_table


def _docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents").select("doc_id", "text")


def dedupe_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document with repeated sentences removed, first occurrences kept in order."""
    return ops.dedupe_sentences(_docs(spark, tables_dir))


def distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct white-space-separated words of each document, case-sensitive."""
    return ops.distinct_words(_docs(spark, tables_dir))


def palindrome_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct words of each document that read the same backwards."""
    return ops.palindrome_tokens(_docs(spark, tables_dir))


def title_case_and_acronym(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document with every word's first letter upper-cased, and the acronym of the initials."""
    return ops.title_case_and_acronym(_docs(spark, tables_dir))


def character_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document and distinct code point: occurrences and first 0-based position."""
    return ops.character_counts(_docs(spark, tables_dir))


def character_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: vowels, other characters, distinct vowels and the first character occurring once."""
    return ops.character_profile(_docs(spark, tables_dir))
