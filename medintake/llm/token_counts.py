"""Token counts of whole texts under a sentencepiece model, without making the tokens of each text.

The model joins characters within a word and the spaces before it, never
across the start of such a group, so a text has as many tokens as its groups
have together.  Each distinct group is tokenized once; documents only add up
numbers.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medintake.llm import pretokens, spans
from medintake.sources.tables import materialize

#: UTF-8 bytes of the mark that a model writes for a space.
SPACE_MARK = "▁".encode()


def space_groups(block: spans.Block) -> spans.Words:
    """Words with the spaces before them, less the one space that the model adds itself."""
    data = block.data
    space = data == 0x20
    start = space.copy()
    start[1:] &= ~space[:-1]
    if len(data) > 3:
        marked = (data[:-3] == SPACE_MARK[0]) & (data[1:-2] == SPACE_MARK[1]) & (data[2:-1] == SPACE_MARK[2])
        start[3:] &= ~marked
    first = block.offsets[:-1][np.diff(block.offsets) > 0]
    start[first] = True
    start = np.flatnonzero(start)
    end = np.append(start[1:], len(data))[: len(start)]
    whole = first[int(block.resumed) :]  # texts that begin in this block
    return spans.Words(spans.rows_of(block, start), start + ~np.isin(start, whole), end)


def _processor(model: bytes):
    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    joined = [p for p in map(processor.id_to_piece, range(processor.get_piece_size())) if re.search("[^▁]▁", p)]
    if joined:
        raise ValueError(f"the model joins words across spaces, for example {joined[0]!r}")
    return processor


def piece_lengths(docs: DataFrame, model: bytes) -> DataFrame:
    """Each distinct group with its number of tokens: ``piece, n, n_tokens``."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = _processor(model)
        lone_space = len(processor.encode("a ")) - len(processor.encode("a"))
        for batch in batches:
            texts = batch.column(0).cast(pa.string()).to_pylist()
            counts = [len(ids) if text else lone_space for text, ids in zip(texts, processor.encode(texts, num_threads=1))]
            yield batch.append_column("n_tokens", pa.array(counts, pa.int64()))

    return pretokens.distinct_pieces(docs, space_groups).mapInArrow(tokenize, "piece binary, n long, n_tokens long")


def count_tokens(docs: DataFrame, model_path: str, common_pieces: int = pretokens.COMMON_PIECES) -> DataFrame:
    """Every row of ``docs`` with ``n_bytes`` (UTF-8) and ``n_tokens`` in place of its ``text``.

    Counts are those of the sentencepiece library for the whole text, without
    begin or end tokens.  A null text counts as empty and has none.  Repeated
    rows are counted each; columns of ``docs`` under the new names are replaced.
    Working columns have names like ``_digest``.
    """
    with open(model_path, "rb") as file:
        model = file.read()
    spark = docs.sparkSession
    rest = [c for c in docs.columns if c.lower() not in ("text", "n_bytes", "n_tokens", "_digest", "_common", "_rare")]
    rows = pretokens.with_digest(docs.select("text", *rest))
    lengths = materialize(piece_lengths(docs, model), "piece-lengths")
    keys, counts = pretokens.common(lengths, "n_tokens", common_pieces)
    known = spark.sparkContext.broadcast((keys, counts.to_numpy(zero_copy_only=False)))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = known.value
        for batch in batches:
            total = np.zeros(batch.num_rows, dtype=np.int64)
            for block in spans.resumable_blocks(batch.column(0)):
                found = space_groups(block)
                at = pretokens.look_up(keys, spans.hashes(block.data, found.start, found.end))
                hit = at >= 0
                sums = np.bincount(found.row[hit], weights=counts[at[hit]], minlength=block.last - block.first)
                total[block.first : block.last] += sums.astype(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(total)], [*batch.schema.names[1:], "_common"])

    slim = rows.select("text", *rest, "_digest", F.octet_length("text").cast("long").alias("n_bytes"))
    schema = slim.drop("text").schema.add("_common", "long")
    rare = (
        pretokens.rare_pieces(rows, space_groups, known)
        .join(lengths.select("piece", "n_tokens"), "piece")
        .groupBy("_digest")
        .agg(F.sum(F.col("times") * F.col("n_tokens")).alias("_rare"))
    )
    total = F.col("_common") + F.coalesce(F.col("_rare"), F.lit(0))
    return slim.mapInArrow(add_up, schema).join(rare, "_digest", "left").select(*rest, "n_bytes", total.alias("n_tokens"))
