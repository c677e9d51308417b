"""Runnable document-intake jobs over ``document_files`` and ``patient_orders``."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medintake.operators import documents as ops
from medintake.operators import orders as order_ops
from medintake.plans import orders as order_plans
from medintake.sources.tables import read_table


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "document_files")


def _orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "patient_orders")


def parse_document_filename(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account number and series read from every landed file name, or nulls."""
    return ops.parse_document_filename(_files(spark, tables_dir))


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files whose names carry an account and series, with the account's highest order id."""
    return ops.document_manifest(_files(spark, tables_dir), _orders(spark, tables_dir))


def write_document_manifest(spark: SparkSession, tables_dir: str, manifest_path: str) -> DataFrame:
    """Build the manifest and write it for the load step, replacing any earlier one.

    An empty result still writes an empty manifest, so a later load never
    reads a stale one.
    """
    ops.write_manifest(document_manifest(spark, tables_dir), manifest_path)
    return spark.read.parquet(manifest_path)


def manifest_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest files whose account has no order, which the load refuses."""
    return ops.manifest_rejects(document_manifest(spark, tables_dir))


def duplicate_document_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File names listed at two or more paths, with first and last landing times."""
    manifest = ops.document_manifest(_files(spark, tables_dir), _orders(spark, tables_dir), extra=["landed_at"])
    return ops.duplicate_document_names(manifest)


def file_disposition_plan(
    spark: SparkSession, tables_dir: str, archive_folder: str = ops.DEFAULT_ARCHIVE_FOLDER
) -> DataFrame:
    """Clean-up plan per landed file (archive first progress notes, delete the rest) with a stored flag."""
    return ops.file_disposition_plan(_files(spark, tables_dir), _orders(spark, tables_dir), archive_folder)


def folder_purge_plan(
    spark: SparkSession, tables_dir: str, folders: Iterable[str] | None = None, pdf_only: bool = False
) -> DataFrame:
    """Delete plan for every file directly inside the listed folders, optionally PDFs only."""
    return ops.folder_purge_plan(_files(spark, tables_dir), folders, pdf_only)


def file_inventory(
    spark: SparkSession, tables_dir: str, folders: Iterable[str] | None = None, pattern: str = "*.pdf"
) -> DataFrame:
    """Files directly inside the intake folders whose names match a glob, without reading content."""
    return ops.file_inventory(_files(spark, tables_dir), folders, pattern)


def newest_file_since(spark: SparkSession, tables_dir: str, since: dt.datetime | None = None) -> DataFrame:
    """Per intake folder, the newest PDF, optionally only among files changed since a time."""
    return ops.newest_file_since(_files(spark, tables_dir), since)


def orders_for_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders of the accounts named by landed document files."""
    manifest = document_manifest(spark, tables_dir)
    return order_ops.orders_for_accounts(_orders(spark, tables_dir), manifest, "account_number")


def key_set_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts named by landed files against accounts with orders: both, files only, orders only."""
    left = document_manifest(spark, tables_dir).select(F.col("account_number").alias("account"))
    right = order_ops.normalize_accounts(_orders(spark, tables_dir)).select(F.col("account_clean").alias("account"))
    return ops.key_set_reconcile(left, right)


def worklist_file_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per worklist account: landed files naming it and how many are progress notes."""
    worklist = order_plans.missing_document_worklist(spark, tables_dir)
    return ops.worklist_file_coverage(worklist, document_manifest(spark, tables_dir))


# --- DuckDB restatements -------------------------------------------------
_NAME = "regexp_extract(path, '[^/]*$')"
_PARSED = f"""
SELECT path, {_NAME} AS filename, landed_at,
  regexp_extract({_NAME}, '^(.*)_([0-9]+)_([^_]*)\\.[pP][dD][fF]$', 2) AS acc,
  regexp_extract({_NAME}, '^(.*)_([0-9]+)_([^_]*)\\.[pP][dD][fF]$', 3) AS ser,
  regexp_matches({_NAME}, '^(?s)(.*)_([0-9]+)_([^_]*)\\.[pP][dD][fF]$') AS ok
FROM document_files
"""

PARSE_DOCUMENT_FILENAME_SQL = f"""
SELECT path, filename AS file_name,
  CASE WHEN ok THEN acc END AS account_number,
  CASE WHEN ok THEN ser END AS series_number
FROM ({_PARSED})
"""

DOCUMENT_MANIFEST_SQL = f"""
SELECT f.filename, f.path AS full_path, f.acc AS account_number, f.ser AS series_number,
  (SELECT max(o.order_id) FROM patient_orders o WHERE o.account = f.acc) AS max_order_id
FROM ({_PARSED}) f WHERE f.ok
"""

MANIFEST_REJECTS_SQL = f"""
SELECT filename, full_path, account_number, series_number
FROM ({DOCUMENT_MANIFEST_SQL}) WHERE max_order_id IS NULL
"""

DUPLICATE_DOCUMENT_NAMES_SQL = f"""
SELECT filename, count(*) AS copies, min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM ({_PARSED}) WHERE ok GROUP BY filename HAVING count(*) >= 2
"""

FILE_DISPOSITION_PLAN_SQL = f"""
SELECT f.path,
  CASE WHEN regexp_full_match(f.filename, 'progress_notes_.*_1\\.pdf') THEN 'archive' ELSE 'delete' END AS action,
  CASE WHEN regexp_full_match(f.filename, 'progress_notes_.*_1\\.pdf') THEN '/data/intake/archive/' || f.filename END AS destination,
  f.path IN (SELECT full_path FROM ({DOCUMENT_MANIFEST_SQL}) WHERE max_order_id IS NOT NULL) AS loaded
FROM ({_PARSED}) f
"""

FOLDER_PURGE_PLAN_SQL = """
SELECT path, regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder, 'delete' AS action FROM document_files
"""

FILE_INVENTORY_SQL = """
SELECT path, regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder, regexp_extract(path, '[^/]*$') AS file_name,
  modification_time, length
FROM document_files WHERE lower(regexp_extract(path, '[^/]*$')) LIKE '%.pdf'
"""

NEWEST_FILE_SINCE_SQL = """
SELECT folder, arg_max(path, (modification_time, path)) AS path, max(modification_time) AS modification_time
FROM (SELECT path, modification_time, regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder
      FROM document_files WHERE lower(regexp_extract(path, '[^/]*$')) LIKE '%.pdf')
GROUP BY folder
"""

ORDERS_FOR_ACCOUNTS_SQL = f"""
SELECT order_id, account FROM patient_orders
WHERE account IN (SELECT account_number FROM ({DOCUMENT_MANIFEST_SQL}))
"""

KEY_SET_RECONCILE_SQL = f"""
WITH l AS (SELECT DISTINCT account_number AS account FROM ({DOCUMENT_MANIFEST_SQL})),
r AS (SELECT DISTINCT account_clean AS account FROM ({order_plans.NORMALIZE_ACCOUNTS_SQL}))
SELECT coalesce(l.account, r.account) AS account, l.account IS NOT NULL AS in_left, r.account IS NOT NULL AS in_right,
  CASE WHEN l.account IS NOT NULL AND r.account IS NOT NULL THEN 'both'
       WHEN l.account IS NOT NULL THEN 'left_only' ELSE 'right_only' END AS side
FROM l FULL OUTER JOIN r ON l.account = r.account
"""

WORKLIST_FILE_COVERAGE_SQL = f"""
WITH w AS ({order_plans.MISSING_DOCUMENT_WORKLIST_SQL}), m AS ({DOCUMENT_MANIFEST_SQL})
SELECT w.account,
  (SELECT count(*) FROM m WHERE m.account_number = w.account) AS files,
  (SELECT count(*) FROM m WHERE m.account_number = w.account AND starts_with(m.filename, 'progress_notes_')) AS progress_notes,
  (SELECT count(*) FROM m WHERE m.account_number = w.account) > 0 AS has_files
FROM w
"""


def _run_time() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def document_load(
    spark: SparkSession,
    tables_dir: str,
    load_time: dt.datetime | None = None,
    on_missing_order: str = "reject",
) -> DataFrame:
    """Rows to store in the document table: bytes of each manifest file against its latest order.

    Manifest files without an order are left out (see :func:`manifest_rejects`);
    with ``on_missing_order='fail'`` one such file raises before anything is
    returned.
    """
    manifest = document_manifest(spark, tables_dir)
    to_store, _ = ops.split_for_load(manifest, on_missing_order)
    return ops.document_records(to_store, _files(spark, tables_dir), load_time or _run_time())


def run_document_load(
    spark: SparkSession,
    tables_dir: str,
    store_path: str,
    rejects_path: str | None = None,
    manifest_path: str | None = None,
    load_time: dt.datetime | None = None,
    on_missing_order: str = "reject",
    archive_folder: str = ops.DEFAULT_ARCHIVE_FOLDER,
) -> DataFrame:
    """The whole load: manifest, stored documents, rejects and the clean-up plan.

    Stores each file once per path (re-runs add nothing), writes rows
    without an order to ``rejects_path`` when ``on_missing_order='reject'``,
    and returns the clean-up plan; nothing is moved or deleted.
    """
    if manifest_path:
        manifest = write_document_manifest(spark, tables_dir, manifest_path)
    else:
        manifest = document_manifest(spark, tables_dir)
    to_store, rejects = ops.split_for_load(manifest, on_missing_order)
    ops.store_documents(to_store, _files(spark, tables_dir), store_path, load_time or _run_time())
    if rejects_path and on_missing_order == "reject":
        rejects.write.mode("overwrite").parquet(rejects_path)
    return file_disposition_plan(spark, tables_dir, archive_folder)
