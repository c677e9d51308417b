"""Work shared by every document that uses the same pre-token.

A tokenizer treats the pieces of a text between its split points separately,
and the same pieces come back all over a collection.  Each distinct piece is
therefore counted, shuffled and given to the tokenizer once.  Results of the
most common pieces, a bounded number of short ones, go to every task; the
results of all others reach their documents through a join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medintake.llm import spans

#: Cuts a block of texts into pieces: text index, first byte, end.
Cut = Callable[[spans.Block], spans.Words]

#: Pieces whose results every task holds, and the longest of them in bytes.
COMMON_PIECES = 1_000_000
COMMON_LENGTH = 64


def distinct_pieces(docs: DataFrame, cut: Cut) -> DataFrame:
    """Every distinct piece of ``docs.text`` with how often it occurs: ``piece`` (bytes), ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in spans.resumable_blocks(batch.column(0)):
                found = cut(block)
                _, first, times = np.unique(
                    spans.hashes(block.data, found.start, found.end), return_index=True, return_counts=True
                )
                piece = pa.array(spans.pieces(block.data, found.start[first], found.end[first]), pa.binary())
                yield pa.RecordBatch.from_arrays([piece, pa.array(times, pa.int64())], ["piece", "n"])

    counted = docs.select("text").mapInArrow(count, "piece binary, n long")
    return counted.groupBy("piece").agg(F.sum("n").alias("n"))


def piece_hashes(pieces: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The hash of each piece of a binary column."""
    if isinstance(pieces, pa.ChunkedArray):
        pieces = pieces.combine_chunks()
    if not len(pieces):
        return np.zeros(0, dtype=np.uint64)
    pieces = pieces.cast(pa.large_binary())
    offsets = np.frombuffer(pieces.buffers()[1], dtype=np.int64)[pieces.offset : pieces.offset + len(pieces) + 1]
    data = np.frombuffer(pieces.buffers()[2] or b"", dtype=np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    return spans.hashes(data, offsets[:-1], offsets[1:])


def common(results: DataFrame, column: str, limit: int = COMMON_PIECES) -> tuple[np.ndarray, pa.Array]:
    """Sorted hashes of the most frequent short pieces, at most ``limit``, and their results in the same order.

    Frequencies are compared in steps of a tenth, so that the cut comes from a
    short list of counts and not from sorting all pieces.
    """
    step = F.floor(F.log(1.1, "n"))
    short = results.filter(F.octet_length("piece") <= COMMON_LENGTH)
    lowest, total = None, 0
    for row in sorted(short.groupBy(step.alias("step")).count().collect(), reverse=True):
        total += row["count"]
        if total > limit:
            break
        lowest = row["step"]
    rows = short.filter(step >= lowest if lowest is not None else F.lit(False)).select("piece", column).toArrow()
    keys = piece_hashes(rows["piece"])
    order = np.argsort(keys)
    return keys[order], rows[column].combine_chunks().take(pa.array(order))


def look_up(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Index of each wanted hash among the sorted ``keys``, or -1."""
    if not len(keys):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, at, -1)


def rare_pieces(docs: DataFrame, cut: Cut, known: object) -> DataFrame:
    """Pieces of each distinct text that the broadcast hashes ``known`` lack: ``_digest, part, piece, times``.

    ``docs`` has ``_digest`` and ``text``; copies of a text give one set of
    rows.  A piece counts in each ``part`` of a long text on its own.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, part = known.value[0], 0
        for batch in batches:
            for block in spans.resumable_blocks(batch.column(1)):
                part = part + 1 if block.resumed else 0
                found = cut(block)
                key = spans.hashes(block.data, found.start, found.end)
                rare = np.flatnonzero(look_up(keys, key) < 0)
                order = rare[np.lexsort((key[rare], found.row[rare]))]
                row, key = found.row[order], key[order]
                new = np.ones(len(order), dtype=bool)
                new[1:] = (row[1:] != row[:-1]) | (key[1:] != key[:-1])
                first = np.flatnonzero(new)
                times = np.diff(np.append(first, len(order)))
                pick = order[first]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(found.row[pick] + block.first)),
                        pa.array(np.full(len(pick), part)),
                        pa.array(spans.pieces(block.data, found.start[pick], found.end[pick]), pa.binary()),
                        pa.array(times, pa.int64()),
                    ],
                    ["_digest", "part", "piece", "times"],
                )

    rows = docs.select("_digest", "text").mapInArrow(find, "_digest binary, part long, piece binary, times long")
    return rows.groupBy("_digest", "part", "piece").agg(F.max("times").alias("times"))


def with_digest(docs: DataFrame) -> DataFrame:
    """Add ``_digest``, which names the text of a row; a null text counts as empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.withColumn("text", text).withColumn("_digest", F.unhex(F.md5(text)))
