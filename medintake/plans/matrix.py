"""Runnable matrix and vector jobs over the ``embeddings`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from medintake.functions.strings import WHITESPACE_CHARS
from medintake.operators import matrix as ops
from medintake.operators.collection import checked_in_visits
from medintake.operators.matrix_product import matrix_product
from medintake.operators.orders import insurer_accounts
from medintake.sources.tables import materialize, read_table


def _embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")


def matrix_transpose(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transpose of the integer embedding matrix in coordinate form."""
    return ops.matrix_transpose(ops.matrix_entries(_embeddings(spark, tables_dir)))


def matrix_multiply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact integer Gram matrix of embedding positions."""
    return ops.gram_matrix(_embeddings(spark, tables_dir))


def matrix_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and trace of the embedding Gram matrix, from the squares of the embedding values."""
    return ops.gram_trace(ops.matrix_entries(_embeddings(spark, tables_dir)))


def vector_scale_add(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each integer embedding vector doubled, and added to the vector of the next id."""
    return ops.vector_scale_add(_embeddings(spark, tables_dir))


def scatter_by_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embedding values scattered to slots computed from them, last write winning."""
    return ops.scatter_by_index(_embeddings(spark, tables_dir))


def payer_provider_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits that each provider had from each insurer's patients: insurers by accounts times accounts by providers."""
    tables = [read_table(spark, tables_dir, name) for name in ("patient_orders", "patient_insurance", "insurers")]
    insured = insurer_accounts(*tables).select(F.col("insurance_id").alias("i"), F.col("account").alias("j"), F.lit(1).alias("v"))
    visits = checked_in_visits(read_table(spark, tables_dir, "encounters"))
    visits = visits.select(F.col("account").alias("i"), F.col("provider").alias("j"), F.col("visits").alias("v"))
    product = matrix_product(materialize(insured, "insured-accounts"), materialize(visits, "visits"))
    return product.select(F.col("i").alias("insurance_id"), F.col("j").alias("provider"), F.col("v").alias("visits"))


# --- DuckDB restatements -------------------------------------------------
_ENTRIES = """
SELECT vec_id AS r, CAST(p - 1 AS BIGINT) AS c, CAST(floor(CAST(x AS DOUBLE) * 1000) AS BIGINT) AS v
FROM (SELECT vec_id, unnest(embedding) AS x, generate_subscripts(embedding, 1) AS p FROM embeddings)
WHERE x IS NOT NULL AND isfinite(CAST(x AS DOUBLE))
"""

MATRIX_TRANSPOSE_SQL = f"SELECT c AS i, r AS j, v FROM ({_ENTRIES})"

MATRIX_MULTIPLY_SQL = f"""
SELECT a.c AS i, b.c AS j, CAST(sum(a.v * b.v) AS BIGINT) AS v
FROM ({_ENTRIES}) a JOIN ({_ENTRIES}) b ON a.r = b.r
GROUP BY a.c, b.c
"""

MATRIX_TRACE_SQL = f"""
SELECT CAST(max(c) + 1 AS BIGINT) AS n, CAST(sum(v * v) AS BIGINT) AS trace FROM ({_ENTRIES})
"""

_WS = WHITESPACE_CHARS.replace("'", "''")

PAYER_PROVIDER_MATRIX_SQL = f"""
WITH insured AS (
  SELECT DISTINCT i.insurance_id, trim(o.account, '{_WS}') AS account
  FROM patient_orders o JOIN patient_insurance p ON p.id = o.insurance_map_id JOIN insurers i USING (insurance_id)),
visits AS (
  SELECT trim(account, '{_WS}') AS account, provider, count(DISTINCT position) AS visits
  FROM encounters WHERE trim(status, '{_WS}') = 'CHK' AND provider IS NOT NULL GROUP BY 1, 2)
SELECT insurance_id, provider, CAST(sum(visits) AS BIGINT) AS visits
FROM insured JOIN visits USING (account) WHERE account <> '' GROUP BY ALL
"""
