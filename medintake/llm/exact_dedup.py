"""Exact duplicates of whole texts, safe when one text makes up much of the input.

Texts are equal when they are identical after every run of white space became
one space.  They are combined in three steps, and each compares the whole
text, not only its digest:

1. every task merges the copies among its own rows;
2. the survivors of a text are merged in ``salts`` groups, so that no task
   receives all of a very common text;
3. the winners of those groups, at most ``salts`` for a text, are merged.

Only ids, digests and counts move afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALTS = 16

#: Words of 64 marks that tell tasks which texts may repeat.
MARKS = 1 << 17


def normalised(text: Column) -> Column:
    """The text with each run of white space as one space; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def duplicate_groups(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """One row per distinct text: ``digest`` (SHA-256), ``keep_id`` (smallest ``doc_id``) and ``group_size``."""
    text = normalised(F.col("text"))
    rows = docs.select(
        F.col("doc_id").alias("keep_id"),
        text.alias("content"),
        F.lit(1).cast("long").alias("group_size"),
        F.pmod(F.spark_partition_id(), F.lit(salts)).alias("salt"),
    )
    smallest, total = F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
    salted = rows.groupBy("salt", "content").agg(smallest, total)
    merged = salted.groupBy("content").agg(smallest, total)
    return merged.select(F.unhex(F.sha2("content", 256)).alias("digest"), "keep_id", "group_size")


def mark_duplicates(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """For each row of ``docs (doc_id, text)`` the row that stays for its text.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``.  Of equal
    texts the smallest ``doc_id`` stays; a null text equals an empty one.  A
    null id stays only where its whole group has no id.  Rows that repeat both
    id and text count in ``group_size`` and share one verdict.  An empty table
    gives an empty result; other columns are ignored.
    """
    digests = docs.select("doc_id", F.unhex(F.sha2(normalised(F.col("text")), 256)).alias("digest"))
    return digests.join(duplicate_groups(docs, salts), "digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def _repeated(hashes: DataFrame) -> DataFrame:
    """Marks of the hashes in column ``_hash`` that occur twice or more: one bit each in ``MARKS`` words of 64.

    Their size is fixed, so they can go to every task.  A hash that shares the
    bit of another one is marked as well.
    """
    found = hashes.groupBy("_hash").count().filter("count > 1")
    bit = F.expr("shiftleft(1L, cast(pmod(_hash, 64) AS int))")
    return found.groupBy(_word(F.col("_hash")).alias("_word")).agg(F.bit_or(bit).alias("_bits"))


def _word(name: Column) -> Column:
    return F.pmod(F.shiftright(name, 6), F.lit(MARKS))


def drop_duplicates(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """The rows of ``docs`` that stay, one for each distinct text, with all their columns.

    A first pass finds the hashes that repeat.  Texts whose hash stands alone
    stay where they are.  The others are merged in the three steps above, each
    taking its row along, and the row with the smallest ``doc_id`` stays (one
    without an id only if no copy has one).
    """
    rows = docs.select(F.struct(*docs.columns).alias("_row"), F.xxhash64(normalised(F.col("text"))).alias("_hash"))
    marks = F.broadcast(_repeated(rows.select("_hash")))
    marked = rows.withColumn("_word", _word(F.col("_hash"))).join(marks, "_word", "left")
    repeats = F.expr("coalesce(shiftright(_bits, cast(pmod(_hash, 64) AS int)) & 1L, 0L) = 1L")
    place = lambda row: F.struct(row["doc_id"].isNull().alias("without"), row["doc_id"].alias("doc_id"))
    copies = marked.filter(repeats).select(
        "_row", normalised(F.col("_row.text")).alias("content"), F.pmod(F.spark_partition_id(), F.lit(salts)).alias("salt")
    )
    first = F.min_by("_row", place(F.col("_row"))).alias("_row")
    winners = copies.groupBy("salt", "content").agg(first).groupBy("content").agg(first)
    return marked.filter(~repeats).select("_row.*").union(winners.select("_row.*"))
