"""Integer matrix and vector jobs over embedding tables.

An embedding table ``(vec_id, embedding array<float>)`` is read as the
sparse integer matrix ``A[vec_id, p] = floor(x * 1000)`` (x widened to
double; null and non-finite elements give no entry), stored as coordinate
rows ``(i, j, v)``.

* The transpose swaps coordinates: a projection, no shuffle.
* The Gram matrix ``Aᵀ·A`` is summed per partition with NumPy (exact 64-bit
  integer products over a dense block of the partition's rows) and the
  partial ``L × L`` blocks are added by one small aggregate, as a
  distributed Gramian is usually built; no per-row pair explosion is
  shuffled.
* Vector jobs are row-local array expressions; a row meets the next larger
  ``vec_id`` within sorted ranges that exchange only their first rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from medintake.operators.ordered import with_next

SCALE = 1000


def _finite(x: Column) -> Column:
    d = x.cast("double")
    return x.isNotNull() & ~F.isnan(d) & (F.abs(d) != F.lit(float("inf")))


def scaled_int(x: Column) -> Column:
    """``floor(x * 1000)`` as bigint, null for null or non-finite input."""
    return F.when(_finite(x), F.floor(x.cast("double") * F.lit(float(SCALE))).cast("long"))


def matrix_entries(embeddings: DataFrame) -> DataFrame:
    """Coordinate entries ``(i = vec_id, j = position, v)`` of A."""
    exploded = embeddings.select("vec_id", F.posexplode("embedding").alias("p", "x"))
    return exploded.where(_finite(F.col("x"))).select(
        F.col("vec_id").cast("long").alias("i"),
        F.col("p").cast("long").alias("j"),
        scaled_int(F.col("x")).alias("v"),
    )


def matrix_transpose(entries: DataFrame) -> DataFrame:
    return entries.select(F.col("j").alias("i"), F.col("i").alias("j"), "v")


_GRAM_SCHEMA = T.StructType(
    [
        T.StructField("i", T.LongType()),
        T.StructField("j", T.LongType()),
        T.StructField("v", T.LongType()),
        T.StructField("c", T.LongType()),
    ]
)


def _partial_gram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum ``Xᵀ X`` and the presence counts ``Mᵀ M`` over one partition."""
    gram = np.zeros((0, 0), dtype=np.int64)
    seen = np.zeros((0, 0), dtype=np.int64)
    for batch in batches:
        col = batch.column(0)
        if len(col) == 0:
            continue
        lengths = col.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
        width = int(lengths.max()) if len(lengths) else 0
        if width == 0:
            continue
        flat = col.flatten()
        values = flat.cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False)
        rows = np.repeat(np.arange(len(lengths)), lengths)
        starts = np.repeat(np.cumsum(lengths) - lengths, lengths)
        cols = np.arange(len(values)) - starts
        ok = np.isfinite(values)
        dense = np.zeros((len(lengths), width), dtype=np.int64)
        mask = np.zeros((len(lengths), width), dtype=np.int64)
        dense[rows[ok], cols[ok]] = np.floor(values[ok] * SCALE).astype(np.int64)
        mask[rows[ok], cols[ok]] = 1
        if width > gram.shape[0]:
            pad = width - gram.shape[0]
            gram = np.pad(gram, ((0, pad), (0, pad)))
            seen = np.pad(seen, ((0, pad), (0, pad)))
        gram[:width, :width] += dense.T @ dense
        seen[:width, :width] += mask.T @ mask
    ii, jj = np.nonzero(seen)
    if len(ii):
        yield pa.RecordBatch.from_arrays(
            [pa.array(ii, pa.int64()), pa.array(jj, pa.int64()), pa.array(gram[ii, jj]), pa.array(seen[ii, jj])],
            schema=pa.schema([("i", pa.int64()), ("j", pa.int64()), ("v", pa.int64()), ("c", pa.int64())]),
        )


def gram_matrix(embeddings: DataFrame) -> DataFrame:
    """``G = Aᵀ·A`` as ``(i, j, v)``, one row per position pair present in some row of A."""
    partial = embeddings.where(F.col("embedding").isNotNull()).select("embedding").mapInArrow(
        _partial_gram, _GRAM_SCHEMA
    )
    return (
        partial.groupBy("i", "j")
        .agg(F.sum("v").alias("v"), F.sum("c").alias("c"))
        .where(F.col("c") > 0)
        .select("i", "j", "v")
    )


def gram_trace(entries: DataFrame) -> DataFrame:
    """``(n, trace)`` of ``Aᵀ·A``: its diagonal holds the sums of squares of A's columns.

    The Gram matrix is square by construction, so nothing but the entries of
    A is read and no product is built.
    """
    return entries.agg(
        (F.max("j") + 1).cast("long").alias("n"),
        F.coalesce(F.sum(F.col("v") * F.col("v")), F.lit(0)).cast("long").alias("trace"),
    )


def matrix_trace(entries: DataFrame) -> DataFrame:
    """``(n, trace)`` of a square coordinate matrix; fails when rows and columns differ.

    The shape is ``1 + max(i)`` by ``1 + max(j)``.
    """
    agg = entries.agg(
        (F.max("i") + 1).alias("_rows"),
        (F.max("j") + 1).alias("_cols"),
        F.sum(F.when(F.col("i") == F.col("j"), F.col("v"))).alias("_trace"),
    )
    square = F.col("_rows") == F.col("_cols")
    return agg.select(
        F.when(square, F.col("_rows"))
        .otherwise(F.raise_error(F.format_string("matrix is not square: %d x %d", F.col("_rows"), F.col("_cols"))))
        .cast("long")
        .alias("n"),
        F.coalesce(F.col("_trace"), F.lit(0)).cast("long").alias("trace"),
    )


def int_vector(embedding: Column) -> Column:
    """Elements as ``floor(x * 1000)`` bigints; null for null or non-finite elements."""
    return F.transform(embedding, scaled_int)


def vector_scale_add(embeddings: DataFrame, chunks: int | None = None) -> DataFrame:
    """Each vector times two, and plus the vector of the next larger ``vec_id``.

    Pairs stop at the shorter vector; the sum is null when there is no next
    row or its embedding is null, and a null element gives a null sum.
    ``chunks`` sets the number of ranges that are paired side by side.
    """
    rows = embeddings.select("vec_id", int_vector(F.col("embedding")).alias("vec"))
    pairs = with_next(rows, "vec_id", "vec", "next", chunks)
    n = F.least(F.size("vec"), F.size("next"))
    added = F.when(
        F.col("next").isNotNull(),
        F.zip_with(F.slice("vec", 1, n), F.slice("next", 1, n), lambda a, b: a + b),
    )
    return pairs.where(F.col("vec").isNotNull()).select(
        "vec_id",
        F.transform("vec", lambda x: x * 2).alias("scaled"),
        added.alias("added"),
    )


def scatter_by_index(embeddings: DataFrame) -> DataFrame:
    """``out[a[k] mod L] = a[k]`` for k in order (last write wins), other slots 0.

    Row-local and O(L log L): the writes ``(slot, -k, v)`` and one default
    ``(slot, 1, 0)`` per slot are sorted together, so the first entry of
    each slot is its last write, or the default when nothing was written.
    """
    vals = F.transform("embedding", lambda x: F.coalesce(scaled_int(x), F.lit(0).cast("long")))
    rows = embeddings.where(F.col("embedding").isNotNull()).select("vec_id", vals.alias("a"))
    writes = "transform(a, (x, k) -> named_struct('s', pmod(x, size(a)), 'k', -k, 'v', x))"
    slots = "transform(sequence(0, size(a) - 1), s -> named_struct('s', cast(s AS bigint), 'k', 1, 'v', 0L))"
    return (
        rows.withColumn(
            "_w",
            F.expr(f"CASE WHEN size(a) = 0 THEN NULL ELSE array_sort(concat({writes}, {slots})) END"),
        )
        .withColumn("_f", F.expr("filter(_w, (e, p) -> CASE WHEN p = 0 THEN true ELSE e.s != _w[p - 1].s END)"))
        .select(
            "vec_id",
            F.expr("CASE WHEN size(a) = 0 THEN cast(array() AS array<bigint>) ELSE transform(_f, e -> e.v) END").alias(
                "out"
            ),
        )
    )
