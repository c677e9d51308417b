"""Order-dependent scans that stay parallel inside one large group.

A claim report is an ordered sequence of rows, and its meaning depends on
neighbouring rows (the payer two rows up, the claim a line belongs to).  A
window partitioned by file alone would put a whole file into one task, and
one file may hold a large share of all rows.  These helpers split each group
into fixed ranges of the ordering key ("chunks"), evaluate the windows per
``(group, chunk)`` and repair the chunk boundaries from a small per-chunk
summary:

* ``lag`` values for the first rows of a chunk come from the last rows of
  the preceding non-empty chunk (a halo of ``depth`` rows);
* running maxima carry in the maximum of all earlier chunks;
* "next" minima carry in the minimum of all later chunks.

The summary tables hold a few rows per chunk, so their windows (per group,
ordered by chunk) are small even for a very large group, and the join back
to the rows reuses the ``(group, chunk)`` partitioning of the main window, so
the rows themselves are shuffled once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from medintake.sources.tables import materialize

DEFAULT_CHUNK_ROWS = 1 << 16

_CHUNK = "_chunk"
_POS = "_pos"


def chunk_of(order: Column, chunk_rows: int) -> Column:
    """Floor division of the ordering key into chunk ids (negative keys included).

    A power-of-two chunk size uses an arithmetic shift, exact for any long.
    """
    if chunk_rows > 0 and chunk_rows & (chunk_rows - 1) == 0:
        return F.shiftright(order.cast("long"), chunk_rows.bit_length() - 1)
    return F.floor(order.cast("double") / F.lit(float(chunk_rows))).cast("long")


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating null keys as equal; the right copies are dropped.

    Null-safe keys also keep the planner from adding a not-null filter to
    one side only, so both sides can share one shuffle of the same rows.
    """
    renamed = right.select(
        *[F.col(k).alias(f"_k_{k}") for k in keys], *[c for c in right.columns if c not in keys]
    )
    cond = [left[k].eqNullSafe(renamed[f"_k_{k}"]) for k in keys]
    return left.join(renamed, cond, how).drop(*[f"_k_{k}" for k in keys])


def rank_in_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    out_col: str,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Add ``out_col`` = 1 + number of rows of the group with a lower ``order_col``.

    Rows with equal keys share a rank, as SQL ``rank()`` does.  The rank is
    the count of rows in earlier chunks plus the rank inside the chunk.
    """
    group = list(group_cols)
    c = df.withColumn(_CHUNK, chunk_of(F.col(order_col), chunk_rows))
    counts = c.groupBy(*group, _CHUNK).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *group, _CHUNK, F.coalesce(F.sum("_n").over(before), F.lit(0)).cast("long").alias("_offset")
    )
    inner = Window.partitionBy(*group, _CHUNK).orderBy(order_col)
    ranked = c.withColumn("_r", F.rank().over(inner))
    return (
        _null_safe_join(ranked, offsets, [*group, _CHUNK])
        .withColumn(out_col, (F.col("_offset") + F.col("_r")).cast("long"))
        .drop(_CHUNK, "_offset", "_r")
    )


def row_number_in_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    out_col: str,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    chunk: Column | None = None,
) -> DataFrame:
    """Add ``out_col`` = 1-based position in the group by ``order_col``.

    ``order_col`` must be unique within the group; the result equals SQL
    ``row_number()`` but a large group is numbered in many tasks.  ``chunk``
    is as in :func:`ordered_context`.
    """
    group = list(group_cols)
    c = df.withColumn(_CHUNK, chunk if chunk is not None else chunk_of(F.col(order_col), chunk_rows))
    counts = c.groupBy(*group, _CHUNK).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *group, _CHUNK, F.coalesce(F.sum("_n").over(before), F.lit(0)).cast("long").alias("_offset")
    )
    inner = Window.partitionBy(*group, _CHUNK).orderBy(order_col)
    numbered = c.withColumn("_r", F.row_number().over(inner))
    return (
        _null_safe_join(numbered, offsets, [*group, _CHUNK])
        .withColumn(out_col, (F.col("_offset") + F.col("_r")).cast("long"))
        .drop(_CHUNK, "_offset", "_r")
    )


def ordered_context(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    lag_cols: Sequence[str] = (),
    depth: int = 1,
    running_max: dict[str, Column] | None = None,
    next_min: dict[str, Column] | None = None,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    chunk: Column | None = None,
) -> DataFrame:
    """Add neighbour values and running bounds along ``order_col`` within each group.

    * ``<col>_prev<d>`` for each ``col`` in ``lag_cols`` and ``d`` in
      ``1..depth``: the value ``d`` rows above (null when there is none);
    * ``name`` for each ``name -> expr`` of ``running_max``: the maximum of
      ``expr`` over this row and all rows above it;
    * ``name`` for each ``name -> expr`` of ``next_min``: the minimum of
      ``expr`` over the rows strictly below this row.

    ``order_col`` must be unique within a group.  Max and min ignore nulls;
    struct values compare field by field, so a running max of
    ``struct(key, payload)`` carries forward the payload of the greatest key.

    Chunks are fixed ranges of ``chunk_rows`` key values unless ``chunk``
    gives another chunk id that never decreases as ``order_col`` grows.
    """
    group = list(group_cols)
    lag_cols = list(lag_cols)
    running_max = dict(running_max or {})
    next_min = dict(next_min or {})
    order = F.col(order_col)

    base = df.withColumn(_CHUNK, chunk if chunk is not None else chunk_of(order, chunk_rows))
    for name, expr in {**running_max, **next_min}.items():
        base = base.withColumn(f"_v_{name}", expr)

    w = Window.partitionBy(*group, _CHUNK).orderBy(order_col)
    w_upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # "Rows below" as a growing frame over the reversed order: Spark
    # evaluates a frame that ends at unboundedFollowing but starts after
    # the current row by re-aggregating per row (quadratic), while a frame
    # from unboundedPreceding grows incrementally.
    w_after = (
        Window.partitionBy(*group, _CHUNK)
        .orderBy(F.col(order_col).desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    w_all = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    cols = [F.row_number().over(w).alias(_POS), F.lead(order, depth).over(w).isNull().alias("_tail")]
    for c in lag_cols:
        for d in range(1, depth + 1):
            cols.append(F.lag(c, d).over(w).alias(f"_in_{c}_{d}"))
    for name in running_max:
        cols.append(F.max(f"_v_{name}").over(w_upto).alias(f"_in_{name}"))
        cols.append(F.max(f"_v_{name}").over(w_all).alias(f"_chunk_{name}"))
    for name in next_min:
        cols.append(F.min(f"_v_{name}").over(w_after).alias(f"_in_{name}"))
        cols.append(F.min(f"_v_{name}").over(w_all).alias(f"_chunk_{name}"))
    windowed = base.select("*", *cols)

    # Per-chunk boundary table, built from at most `depth` tail rows per chunk.
    tail = windowed.where(F.col("_tail")).select(
        *group, _CHUNK, order_col, *lag_cols,
        *[f"_chunk_{n}" for n in running_max], *[f"_chunk_{n}" for n in next_min],
    )
    wt = Window.partitionBy(*group).orderBy(order_col)
    tail_cols = [F.lead(_CHUNK, 1).over(wt).alias("_next_chunk_row")]
    for c in lag_cols:
        for d in range(1, depth):
            tail_cols.append(F.lag(c, d).over(wt).alias(f"_t_{c}_{d}"))
    for n in running_max:
        tail_cols.append(F.max(f"_chunk_{n}").over(wt.rowsBetween(Window.unboundedPreceding, 0)).alias(f"_upto_{n}"))
    wt_after = Window.partitionBy(*group).orderBy(F.col(order_col).desc()).rowsBetween(Window.unboundedPreceding, -1)
    for n in next_min:
        tail_cols.append(F.min(f"_chunk_{n}").over(wt_after).alias(f"_later_{n}"))
    last = tail.select("*", *tail_cols).where(
        F.col("_next_chunk_row").isNull() | (F.col("_next_chunk_row") != F.col(_CHUNK))
    )
    wl = Window.partitionBy(*group).orderBy(_CHUNK)
    bcols = [*group, _CHUNK]
    for c in lag_cols:
        bcols.append(F.lag(c, 1).over(wl).alias(f"_h_{c}_1"))
        for d in range(2, depth + 1):
            bcols.append(F.lag(f"_t_{c}_{d - 1}", 1).over(wl).alias(f"_h_{c}_{d}"))
    for n in running_max:
        bcols.append(F.lag(f"_upto_{n}", 1).over(wl).alias(f"_h_{n}"))
    for n in next_min:
        bcols.append(F.col(f"_later_{n}").alias(f"_h_{n}"))
    boundary = last.select(*bcols)

    joined = _null_safe_join(windowed, boundary, [*group, _CHUNK], "left")
    pos = F.col(_POS)
    out = []
    for c in lag_cols:
        for d in range(1, depth + 1):
            expr = F.when(pos > d, F.col(f"_in_{c}_{d}"))
            for p in range(1, d + 1):
                expr = expr.when(pos == p, F.col(f"_h_{c}_{d - p + 1}"))
            out.append(expr.alias(f"{c}_prev{d}"))
    for n in running_max:
        out.append(F.greatest(F.col(f"_in_{n}"), F.col(f"_h_{n}")).alias(n))
    for n in next_min:
        out.append(F.least(F.col(f"_in_{n}"), F.col(f"_h_{n}")).alias(n))
    keep = [c for c in df.columns]
    return joined.select(*keep, *out)


def _pair_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of one sorted partition, each with the value of the row after it; the last one waits for the next partition."""
    part, held, first = TaskContext.get().partitionId(), None, True

    def rows(batch: pa.RecordBatch, following: pa.Array, last: bool) -> pa.RecordBatch:
        nonlocal first
        marks = pa.array([first] + [False] * (batch.num_rows - 1)), pa.array([last] * batch.num_rows)
        first = False
        columns = [*batch.columns, following, pa.array([part] * batch.num_rows, pa.int32()), *marks]
        return pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "following", "part", "first", "last"])

    for batch in filter(len, batches):
        value = batch.column("value")
        if held is not None:
            yield rows(held, value.slice(0, 1), False)
        if batch.num_rows > 1:
            yield rows(batch.slice(0, batch.num_rows - 1), value.slice(1), False)
        held = batch.slice(batch.num_rows - 1)
    if held is not None:
        yield rows(held, pa.nulls(1, held.column("value").type), True)


def with_next(df: DataFrame, order_col: str, value_col: str, out_col: str, partitions: int | None = None) -> DataFrame:
    """``order_col``, ``value_col`` and ``out_col``: the value of the row with the next larger ``order_col``.

    Rows are sorted into ranges, every range pairs its own rows, and only the
    first value of each range travels to the range before it.  ``order_col``
    must be unique.  The last row has no next one and gets null.
    """
    rows = df.select(F.col(order_col).alias("place"), F.col(value_col).alias("value"))
    ranged = rows.repartitionByRange(partitions, "place") if partitions else rows.repartitionByRange("place")
    kind = rows.schema["value"].dataType
    added = {"following": kind, "part": T.IntegerType(), "first": T.BooleanType(), "last": T.BooleanType()}
    schema = T.StructType([*rows.schema.fields, *[T.StructField(name, of) for name, of in added.items()]])
    paired = materialize(ranged.sortWithinPartitions("place").mapInArrow(_pair_in_order, schema), "paired-rows")
    # One row for each range: its number and the first value of the range after it.
    edges = paired.where("first").select(
        (F.lag("part").over(Window.orderBy("part"))).alias("part"), F.col("value").alias("edge"), F.lit(True).alias("last")
    )
    joined = paired.join(F.broadcast(edges), ["part", "last"], "left")
    return joined.select(
        F.col("place").alias(order_col),
        F.col("value").alias(value_col),
        F.when(F.col("last"), F.col("edge")).otherwise(F.col("following")).alias(out_col),
    )
