"""Products of two sparse or dense matrices of any size.

A matrix is a table of entries ``(i, j, v)``: row key, column key and a whole
number.  Keys can be of any type, so a table of facts about pairs (insurer and
account, account and provider) is a matrix as it stands.

Both matrices are cut into tiles: keys are dealt to the rows, columns and
inner stripes of a grid by their hash, and a tile that still holds too many
entries is cut into pieces.  Tiles that share an inner stripe are joined and
multiplied with NumPy, and the sums of all stripes are added up.  A task holds
two pieces at a time, however long, wide or uneven the matrices are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: Entries in one piece of a tile.
PIECE_ENTRIES = 1 << 16

#: Products of single entries, or cells of a dense result, that are held at once.
PRODUCTS_AT_ONCE = 1 << 22


def _entries(matrix: DataFrame, row: str, column: str) -> DataFrame:
    rows = matrix.select(F.col("i").alias(row), F.col("j").alias(column), F.col("v").cast("long").alias("v"))
    return rows.where(F.col(row).isNotNull() & F.col(column).isNotNull() & (F.col("v") != 0))


def grid(left: DataFrame, right: DataFrame, entries: int = PIECE_ENTRIES) -> tuple[int, int, int]:
    """Numbers of row, inner and column stripes with which a tile holds about ``entries`` entries.

    The side of a tile follows from how densely the fuller matrix is filled.
    """
    sizes = []
    for matrix in (left, right):
        found = matrix.agg(F.count("*"), F.approx_count_distinct("i"), F.approx_count_distinct("j")).first()
        sizes.append([max(1, value) for value in found])
    side = min(math.sqrt(entries * rows * columns / count) for count, rows, columns in sizes)
    stripes = lambda keys: max(1, math.ceil(keys / side))
    return stripes(sizes[0][1]), stripes(max(sizes[0][2], sizes[1][1])), stripes(sizes[1][2])


def _pieces(matrix: DataFrame, outer: str, outer_stripes: int, inner_stripes: int, entries: int) -> DataFrame:
    """``stripe`` (inner) and ``<outer>_piece``, an array of at most ``entries`` entries of one tile."""
    stripe = lambda key, count: F.pmod(F.xxhash64(F.lit(key), F.col(key)), F.lit(count))
    rows = matrix.select("*", stripe("k", inner_stripes).alias("stripe"), stripe(outer, outer_stripes).alias("tile"))
    # Entries with one outer key stand together, so that a piece has few rows or columns of the product.
    place = F.row_number().over(Window.partitionBy("stripe", "tile").orderBy(outer))
    rows = rows.withColumn("piece", F.floor((place - 1) / entries))
    packed = rows.groupBy("stripe", "tile", "piece").agg(F.collect_list(F.struct(outer, "k", "v")).alias(f"{outer}_piece"))
    return packed.select("stripe", f"{outer}_piece")


def _codes(keys: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Each key as a number, and the keys that the numbers stand for."""
    coded = keys.dictionary_encode()
    return coded.indices.to_numpy().astype(np.int64), coded.dictionary


def _multiply(left: pa.StructArray, right: pa.StructArray) -> Iterator[tuple[pa.Array, pa.Array, np.ndarray]]:
    """Row keys, column keys and sums of the product of two pieces, in one or more parts."""
    inner, names = _codes(pa.concat_arrays([left.field("k"), right.field("k")]))
    a_inner, b_inner = inner[: len(left)], inner[len(left) :]
    rows, row_names = _codes(left.field("i"))
    columns, column_names = _codes(right.field("j"))
    a, b = left.field("v").to_numpy(), right.field("v").to_numpy()
    meets = np.bincount(b_inner, minlength=len(names))[a_inner]  # entries of the right piece that each left one meets
    height, depth, width = len(row_names), len(names), len(column_names)
    cells = max(height * depth, depth * width, height * width)
    if cells <= PRODUCTS_AT_ONCE and height * depth * width <= 16 * meets.sum():
        dense_a, dense_b = np.zeros((height, depth), dtype=np.int64), np.zeros((depth, width), dtype=np.int64)
        np.add.at(dense_a, (rows, a_inner), a)
        np.add.at(dense_b, (b_inner, columns), b)
        total = dense_a @ dense_b
        row, column = np.nonzero(total)
        yield row_names.take(pa.array(row)), column_names.take(pa.array(column)), total[row, column]
        return
    order = np.argsort(b_inner, kind="stable")
    columns, b = columns[order], b[order]
    begins = np.searchsorted(b_inner[order], a_inner)
    ends = np.cumsum(meets)
    first = 0
    while first < len(a):
        done = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + PRODUCTS_AT_ONCE, side="right")))
        part = slice(first, last)
        count = meets[part]
        mine = np.repeat(np.arange(first, min(last, len(a))), count)
        other = np.repeat(begins[part] - (np.cumsum(count) - count), count) + np.arange(count.sum())
        cell, place = np.unique(rows[mine] * width + columns[other], return_inverse=True)
        total = np.zeros(len(cell), dtype=np.int64)
        np.add.at(total, place, a[mine] * b[other])
        yield row_names.take(pa.array(cell // width)), column_names.take(pa.array(cell % width)), total
        first = last


def _products(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(batch.num_rows):
            left, right = (batch.column(name)[k].values for name in ("i_piece", "j_piece"))
            for row, column, total in _multiply(left, right):
                yield pa.RecordBatch.from_arrays([row, column, pa.array(total)], schema=schema)


def matrix_product(left: DataFrame, right: DataFrame, stripes: tuple[int, int, int] | None = None) -> DataFrame:
    """The entries ``(i, j, v)`` of ``left`` times ``right`` that are not zero.

    The columns of ``left`` are the rows of ``right``; their keys are compared
    exactly and must be of one type.  Entries that repeat a place add up, and
    those with a null key or value count for nothing.  Sums are exact in 64
    bits.  ``stripes`` sets the grid; without it both matrices are looked
    through once to choose one (:func:`grid`), so write out inputs that are
    costly to compute.
    """
    rows, inner, columns = stripes or grid(left, right)
    left, right = _entries(left, "i", "k"), _entries(right, "k", "j")
    pairs = _pieces(left, "i", rows, inner, PIECE_ENTRIES).join(_pieces(right, "j", columns, inner, PIECE_ENTRIES), "stripe")
    schema = T.StructType(
        [T.StructField("i", left.schema["i"].dataType), T.StructField("j", right.schema["j"].dataType), T.StructField("v", T.LongType())]
    )
    partial_sums = pairs.select("i_piece", "j_piece").mapInArrow(partial(_products, schema=to_arrow_schema(schema)), schema)
    return partial_sums.groupBy("i", "j").agg(F.sum("v").alias("v")).where(F.col("v") != 0)
