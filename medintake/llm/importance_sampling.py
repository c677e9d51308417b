"""Choosing documents that read like good ones: importance resampling with hashed n-grams.

Two generative models give the probability of a text from its words and word
pairs, hashed into a fixed number of buckets: one counted on documents known
to be good, one on all documents.  The log ratio of the two, with Gumbel noise
added, ranks the documents, and the top share of this ranking is a sample
drawn without replacement by importance weight.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medintake.llm import spans
from medintake.sources.tables import materialize

BUCKETS = 1 << 16

#: Share of all documents that is drawn.
SHARE = 0.75


def _features(found: spans.Hashed, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Text index and bucket of every word and word pair."""
    same = found.row[1:] == found.row[:-1]
    pair = spans.chained(found.key, 2)[same[: max(0, len(found.key) - 1)]]
    row = np.concatenate([found.row, found.row[1:][same]])
    return row, (np.concatenate([found.key, pair]) % np.uint64(buckets)).astype(np.int64)


def bucket_counts(docs: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Occurrences of each bucket over ``docs.text``; tasks send one number for each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for found in spans.hashed_words(batch.column(0)):
                total += np.bincount(_features(found, buckets)[1], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    summed = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    table = summed.toArrow()  # a row for each bucket
    total = np.zeros(buckets, dtype=np.int64)
    total[table["bucket"].to_numpy()] = table["n"].to_numpy()
    return total


def log_ratios(target: np.ndarray, raw: np.ndarray, smoothing: float = 1.0) -> np.ndarray:
    """Log of target over raw probability for each bucket.

    The target model falls back on the raw one where it has seen little, so a
    bucket that the target texts happen to lack speaks against a document only
    as far as the size of the target collection bears out.
    """
    p = (raw + smoothing) / (raw.sum() + smoothing * len(raw))
    expected = p * max(1, target.sum())
    return np.log((target + smoothing) / (expected + smoothing))


def score(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """Every row of ``docs`` with ``log_ratio`` (sum over its text) in place of the text; null counts as empty."""
    rest = [c for c in docs.columns if c.lower() not in ("text", "log_ratio")]
    shared = docs.sparkSession.sparkContext.broadcast(ratios)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = np.zeros(batch.num_rows)
            for found in spans.hashed_words(batch.column(0)):
                row, bucket = _features(found, len(ratios))
                texts = found.last - found.first
                out[found.first : found.last] = np.bincount(row, weights=shared.value[bucket], minlength=texts)
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(out)], [*rest, "log_ratio"])

    return docs.select("text", *rest).mapInArrow(rate, docs.select(*rest).schema.add("log_ratio", "double"))


def _threshold(rows: DataFrame, column: str, wanted: int, bins: int = 4096) -> float:
    """The ``wanted``-th largest value of ``column``, found by counting in ever finer bins."""
    low, high = rows.agg(F.min(column), F.max(column)).first()
    above = 0
    while high > low:
        width = (high - low) / bins
        if low + width <= low or high - width >= high:
            break
        number = F.least(F.floor((F.col(column) - low) / width), F.lit(bins - 1))
        inside = rows.filter((F.col(column) >= low) & (F.col(column) <= high))
        for number, count, least, most in sorted(
            inside.groupBy(number.alias("bin")).agg(F.count("*"), F.min(column), F.max(column)).collect(), reverse=True
        ):
            if above + count >= wanted:
                low, high = least, most
                break
            above += count
    return low


def resample(docs: DataFrame, good: DataFrame, share: float = SHARE, seed: int = 7) -> DataFrame:
    """Every row of ``docs (doc_id, text, ...)`` with ``log_ratio``, its noisy ``rank_key`` and ``kept``.

    ``good`` has the texts of the target model.  The ``share`` of all rows with
    the largest keys is kept; rows with equal keys, such as repeated ones,
    share one verdict.  Noise depends only on ``seed`` and ``doc_id``, so
    reruns agree.  Without good texts all ratios are 0 and the noise decides.
    """
    target, raw = bucket_counts(good), bucket_counts(docs)
    ratios = log_ratios(target, raw) if target.sum() else np.zeros(len(raw))
    even = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 52)) + 0.5) / (1 << 52)
    rows = score(docs, ratios).withColumn("rank_key", F.col("log_ratio") - F.log(-F.log(even)))
    rows = materialize(rows, "importance-ranks")
    wanted = int(round(share * rows.count()))
    if not wanted:
        return rows.withColumn("kept", F.lit(False))
    return rows.withColumn("kept", F.col("rank_key") >= _threshold(rows, "rank_key", wanted))
