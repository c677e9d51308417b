"""Text jobs over a document table ``(doc_id, text)``.

Words are maximal runs of characters that are not white space as
``str.split()`` sees it, characters are Unicode code points, and all
comparisons are exact (case, punctuation and Unicode form count).

Word and sentence jobs are row-local array and string expressions (``split``,
``array_distinct``, ``transform``).  Characters are counted with NumPy over
Arrow batches, several times faster than one row for each character.  No job
shuffles.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from medintake.functions.strings import WHITESPACE_CHARS

SENTENCE_SEPARATOR = ". "
VOWELS = "aeiou"

#: Characters of one text that are counted at once.
SLICE_CHARACTERS = 1 << 20


def words(text: Column | str) -> Column:
    """Words in order, repeats included.

    Every white-space character is mapped to a plain space (``translate``),
    the text is split on single spaces (no regex engine) and the empty
    pieces between adjacent spaces are dropped.
    """
    t = F.col(text) if isinstance(text, str) else text
    spaced = F.translate(t, WHITESPACE_CHARS, " " * len(WHITESPACE_CHARS))
    return F.array_remove(F.split(spaced, " "), "")


def code_points(text: Column | str) -> Column:
    """The text's code points in order (``split`` on the empty pattern)."""
    t = F.col(text) if isinstance(text, str) else text
    return F.array_remove(F.split(t, ""), "")


def dedupe_sentences(docs: DataFrame) -> DataFrame:
    """Split at every '. ', drop pieces seen before, rejoin in first-seen order."""
    pieces = F.split(F.col("text"), r"\. ", -1)
    return docs.select("doc_id", F.array_join(F.array_distinct(pieces), SENTENCE_SEPARATOR).alias("text_out"))


def distinct_words(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.explode(F.array_distinct(words("text"))).alias("word"))


def palindrome_tokens(docs: DataFrame) -> DataFrame:
    return distinct_words(docs).where(F.col("word") == F.reverse(F.col("word")))


def title_case_and_acronym(docs: DataFrame) -> DataFrame:
    """Upper-case each word's first character (rest unchanged); join initials."""
    rows = docs.where(F.col("text").isNotNull()).select("doc_id", words("text").alias("_w"))
    return rows.select(
        "doc_id",
        F.expr("array_join(transform(_w, w -> concat(upper(left(w, 1)), substring(w, 2))), ' ')").alias("title"),
        F.expr("array_join(transform(_w, w -> upper(left(w, 1))), '')").alias("acronym"),
    )


def character_use(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct code points of a text in ascending order, their occurrences and first positions.

    The time grows with the length of the text alone, and long texts are
    looked at in slices.
    """
    codes, counts, firsts = [], [], []
    for begin in range(0, len(text), SLICE_CHARACTERS):
        part = np.frombuffer(text[begin : begin + SLICE_CHARACTERS].encode("utf-32-le"), dtype=np.uint32)
        count = np.bincount(part)
        first = np.zeros(len(count), dtype=np.int64)
        first[part[::-1]] = np.arange(begin + len(part) - 1, begin - 1, -1)  # the last write wins
        found = np.flatnonzero(count)
        codes.append(found)
        counts.append(count[found])
        firsts.append(first[found])
    if len(codes) < 2:
        return (codes[0], counts[0], firsts[0]) if codes else (np.zeros(0, dtype=np.int64),) * 3
    code, place, which = np.unique(np.concatenate(codes), return_index=True, return_inverse=True)
    return code, np.bincount(which, np.concatenate(counts)).astype(np.int64), np.concatenate(firsts)[place]


def _counted(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        found = [character_use(text) for text in batch.column("text").to_pylist()]
        row = np.repeat(np.arange(len(found)), [len(codes) for codes, _, _ in found])
        code, count, first = (np.concatenate(column) for column in zip(*found, strict=True))
        names, which = np.unique(code, return_inverse=True)
        letters = pa.array([chr(c) for c in names], pa.string()).take(pa.array(which))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(row)), letters, pa.array(count), pa.array(first)], schema=schema
        )


def _profiled(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    vowels = [ord(v) for v in VOWELS]
    for batch in filter(len, batches):
        rows = []
        for text in batch.column("text").to_pylist():
            code, count, first = character_use(text)
            vowel = np.isin(code, vowels)
            once = np.flatnonzero(count == 1)
            unique = chr(code[once[first[once].argmin()]]) if len(once) else None
            rows.append((count[vowel].sum(), count[~vowel].sum(), vowel.sum(), unique))
        columns = zip(*rows, strict=True)
        arrays = [pa.array(column, field.type) for column, field in zip(columns, list(schema)[1:], strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *arrays], schema=schema)


def _map_texts(docs: DataFrame, function: Callable, columns: str) -> DataFrame:
    schema = T.StructType([docs.schema["doc_id"], *T.StructType.fromDDL(columns).fields])
    rows = docs.where(F.col("text").isNotNull()).select("doc_id", "text")
    return rows.mapInArrow(partial(function, schema=to_arrow_schema(schema)), schema)


def character_counts(docs: DataFrame) -> DataFrame:
    """Per document and distinct code point: occurrences and first 0-based position."""
    return _map_texts(docs, _counted, "ch string, n long, first_pos long")


def character_profile(docs: DataFrame) -> DataFrame:
    """Vowel and other counts, distinct vowels and the first character occurring once."""
    return _map_texts(docs, _profiled, "vowels long, others long, distinct_vowels int, first_unique string")
