"""Claim staging jobs: flattened report rows as text, tagged with their processed file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from medintake.operators import staging as ops
from medintake.plans import reports as report_plans
from medintake.sources.tables import read_table, session_folder


def _rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.to_staging_rows(report_plans.flatten_claim_report(spark, tables_dir))


def workbooks_to_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging rows of every processed report: 22 text columns and ``filename``."""
    return _rows(spark, tables_dir).select(*ops.STAGING_COLUMNS)


def load_staging(spark: SparkSession, tables_dir: str, store: str, max_length: int | None = None) -> DataFrame:
    """Flatten every report and load each into the staging store; returns what became of each file."""
    files = read_table(spark, tables_dir, "report_cells").select("source_file")
    return ops.load_files(_rows(spark, tables_dir), files, store, max_length)


def staging_load_with_rollback(
    spark: SparkSession, tables_dir: str, store: str | None = None, max_length: int = 2000
) -> DataFrame:
    """What became of each report file in a staging table of limited text width.

    Without ``store`` the rows go to a new store that lasts as long as the session.
    """
    outcomes = load_staging(spark, tables_dir, store or session_folder(spark, "claim-staging"), max_length)
    return outcomes.drop("reason")


# --- DuckDB restatement --------------------------------------------------
_TEXT_COLS = [c for c in ops.STAGING_COLUMNS if c != "filename"]


def _text(c: str) -> str:
    if c == "ispatientPatternMatch":
        return f"CASE WHEN {c} THEN 'True' WHEN NOT {c} THEN 'False' END AS {c}"
    return f"nullif(CAST({c} AS VARCHAR), '') AS {c}"


WORKBOOKS_TO_STAGING_SQL = f"""
SELECT {", ".join(_text(c) for c in _TEXT_COLS)},
  CASE WHEN regexp_matches(regexp_extract(source_file, '^(.*)\\.[^.]*$', 1), '[^.]')
       THEN regexp_extract(source_file, '^(.*)\\.[^.]*$', 1) ELSE source_file END || '_processed.xlsx' AS filename
FROM ({report_plans.FLATTEN_CLAIM_REPORT_SQL})
"""

STAGING_LOAD_SQL = f"""
WITH flat AS ({WORKBOOKS_TO_STAGING_SQL.replace("AS filename", "AS filename, source_file")}),
files AS (SELECT source_file, count(*) AS file_rows,
  max(greatest({", ".join(f"coalesce(length({c}), 0)" for c in ops.STAGING_COLUMNS)})) AS longest FROM flat GROUP BY ALL),
every_file AS (
  SELECT DISTINCT source_file, CASE WHEN regexp_matches(regexp_extract(source_file, '^(.*)\\.[^.]*$', 1), '[^.]')
    THEN regexp_extract(source_file, '^(.*)\\.[^.]*$', 1) ELSE source_file END || '_processed.xlsx' AS filename
  FROM report_cells)
SELECT source_file, filename, coalesce(file_rows, 0) AS file_rows,
  CASE WHEN file_rows IS NULL THEN 'skipped' WHEN longest > 2000 THEN 'failed' ELSE 'loaded' END AS status,
  CASE WHEN longest <= 2000 THEN file_rows ELSE 0 END AS staged_rows
FROM every_file LEFT JOIN files USING (source_file)
"""
