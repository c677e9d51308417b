"""Runnable feed and spec jobs over ``feed_lines``, ``column_specs`` and ``patient_orders``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medintake.operators import feeds as ops
from medintake.sources.published import publish, read_published
from medintake.sources.tables import materialize, read_table, session_folder


def _specs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "column_specs")


def csv_spec_scan(
    spark: SparkSession,
    tables_dir: str,
    spec_name: str = "demographics",
    delimiter: str = "|",
    header: bool = False,
    file_glob: str = "demographics_*.txt",
) -> DataFrame:
    """Demographics feed lines parsed under their column spec."""
    lines = read_table(spark, tables_dir, "feed_lines")
    return ops.csv_spec_scan(lines, _specs(spark, tables_dir), spec_name, delimiter, header, file_glob)


def map_columns_spec(spark: SparkSession, tables_dir: str, spec_name: str = "demographics") -> DataFrame:
    """The spec-read feed with columns dropped and renamed as the spec says."""
    return ops.map_columns_spec(csv_spec_scan(spark, tables_dir, spec_name), _specs(spark, tables_dir), spec_name)


def spec_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per column spec: column count, whether all datatypes are supported, the first bad one."""
    return ops.spec_validation(_specs(spark, tables_dir))


def stringify_nullify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order column as text, with empty and missing values as null."""
    return ops.stringify_nullify(read_table(spark, tables_dir, "patient_orders"))


#: Feeds by column spec: file names, delimiter, and whether line 1 holds names.
FEEDS = {"demographics": ("demographics_*.txt", "|", False), "eligibility": ("eligibility_*.csv", ",", True)}


def feed_load_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load every feed file under its column spec; returns the lines set aside, with the reason.

    Sound lines go to ``<out_dir>/<spec>``, one table for each spec, the
    others to ``<out_dir>/quarantine``.  Earlier loads under ``out_dir`` are
    replaced.  Without it the tables last as long as the session.
    """
    out_dir = out_dir or session_folder(spark, "feed-load")
    lines = read_table(spark, tables_dir, "feed_lines")
    bad = None
    for spec, (file_glob, delimiter, header) in FEEDS.items():
        columns = ops.spec_columns(_specs(spark, tables_dir), spec)
        checked = ops.check_lines(ops.select_feed_lines(lines, file_glob), columns, delimiter, header)
        ops.table_rows(checked, columns).write.mode("overwrite").parquet(f"{out_dir}/{spec}")
        faulty = checked.where(F.col("reason").isNotNull()).drop("fields")
        bad = faulty if bad is None else bad.unionByName(faulty)
    bad.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/quarantine").select("file_name", "line_number", "line", "reason", "columnname")


def demographics_history(spark: SparkSession, tables_dir: str, history: str | None = None) -> DataFrame:
    """Versions of each account's demographics over all delivered feed files, written to a history table.

    ``history`` is a published table, replaced in one step; without it the
    table lasts as long as the session.
    """
    file_glob, delimiter, header = FEEDS["demographics"]
    columns = ops.spec_columns(_specs(spark, tables_dir), "demographics")
    lines = ops.select_feed_lines(read_table(spark, tables_dir, "feed_lines"), file_glob)
    versions = materialize(ops.account_versions(ops.check_lines(lines, columns, delimiter, header), columns), "versions")
    history = history or session_folder(spark, "demographics-history")
    publish(ops.with_current(versions), history)
    return read_published(spark, history)


# --- DuckDB restatements -------------------------------------------------
SPEC_VALIDATION_SQL = """
SELECT spec_name, CAST(count(*) AS INTEGER) AS columns,
  bool_and(datatype IN ('StringType', 'IntegerType')) AS valid,
  arg_min(datatype, column_order) FILTER (WHERE datatype NOT IN ('StringType', 'IntegerType')) AS bad_type
FROM column_specs GROUP BY spec_name
"""

_TS = """CASE WHEN {c} IS NULL THEN NULL ELSE strftime({c}, '%Y-%m-%d %H:%M:%S') ||
  CASE WHEN strftime({c}, '%f') <> '000000' THEN '.' || strftime({c}, '%f') ELSE '' END END"""

STRINGIFY_NULLIFY_SQL = f"""
SELECT CAST(order_id AS VARCHAR) AS order_id, nullif(account, '') AS account,
  CAST(insurance_map_id AS VARCHAR) AS insurance_map_id, CAST(practice_id AS VARCHAR) AS practice_id,
  {_TS.format(c="creation_date")} AS creation_date,
  nullif(created_by, '') AS created_by, nullif(order_status, '') AS order_status
FROM patient_orders
"""


def csv_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eligibility feeds (comma-separated, header line) read under their spec and mapped to table columns.

    The rows a load appends to the eligibility table: parsed with the
    ``eligibility`` spec, columns dropped and renamed as its table-column
    entries say.
    """
    specs = _specs(spark, tables_dir)
    lines = read_table(spark, tables_dir, "feed_lines")
    parsed = ops.csv_spec_scan(lines, specs, "eligibility", ",", True, "eligibility_*.csv")
    return ops.map_columns_spec(parsed, specs, "eligibility")


# Column names of the copied insurance table in the target database.
INSURANCE_COPY_COLUMNS = {
    "id": "ID",
    "patient_id": "Patient ID",
    "insurance_id": "Insurance ID",
    "policy_no": "Policy No",
    "group_no": "Group No",
    "insurance_type": "InsuranceType",
    "ordinal": "Ordinal",
    "practice_id": "PracticeId",
    "created_by": "CreatedBy",
    "creation_date": "CreationDate",
}


def copy_table(source: DataFrame, target: str, columns: dict[str, str | None] | None = None) -> int:
    """Replace the published table ``target`` by ``source`` with renamed columns; returns the rows copied.

    ``columns`` maps source names to target names; None drops a column and
    names that it leaves out stay.  One job reads, writes and counts.
    """
    return publish(ops.map_columns(source, columns or {}), target)


def table_to_table(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Copy the patient-insurance table under the target's column names; returns the copy.

    Without ``target`` the copy lasts as long as the session.  For a copy
    into a database see :func:`medintake.sources.jdbc.transfer_table`.
    """
    target = target or session_folder(spark, "insurance-copy")
    copy_table(read_table(spark, tables_dir, "patient_insurance"), target, INSURANCE_COPY_COLUMNS)
    return read_published(spark, target)


#: Tables that the nightly copy replaces in the reporting database.
COPIED_TABLES = ("patient_orders", "patient_insurance", "insurers", "order_procedures")


def table_copy_counts(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Copy the order tables and report how many rows each copy has, as counted while it was written."""
    target_dir = target_dir or session_folder(spark, "table-copies")
    counts = [
        (name, copy_table(read_table(spark, tables_dir, name), f"{target_dir}/{name}")) for name in COPIED_TABLES
    ]
    return spark.createDataFrame(counts, "table_name string, rows_copied long")


TABLE_COPY_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows_copied FROM {name}" for name in COPIED_TABLES
)

TABLE_TO_TABLE_SQL = """
SELECT id AS "ID", patient_id AS "Patient ID", insurance_id AS "Insurance ID", policy_no AS "Policy No",
  group_no AS "Group No", insurance_type AS "InsuranceType", ordinal AS "Ordinal", practice_id AS "PracticeId",
  created_by AS "CreatedBy", creation_date AS "CreationDate"
FROM patient_insurance
"""
