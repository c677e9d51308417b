"""Runnable order and worklist jobs: each reads its tables from ``tables_dir``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from medintake.functions.strings import WHITESPACE_CHARS
from medintake.operators import orders as ops
from medintake.sources.tables import read_table


def _order_tables(spark: SparkSession, tables_dir: str):
    return (
        read_table(spark, tables_dir, "patient_orders"),
        read_table(spark, tables_dir, "patient_insurance"),
        read_table(spark, tables_dir, "insurers"),
        read_table(spark, tables_dir, "order_procedures"),
        read_table(spark, tables_dir, "order_documents"),
    )


def missing_document_worklist(
    spark: SparkSession,
    tables_dir: str,
    practice_id: int = ops.DEFAULT_PRACTICE_ID,
    lookback_days: int = ops.DEFAULT_LOOKBACK_DAYS,
    as_of: dt.date = ops.DEFAULT_AS_OF,
) -> DataFrame:
    """Worklist of accounts whose recent insured orders lack documents."""
    return ops.missing_document_worklist(*_order_tables(spark, tables_dir), practice_id, lookback_days, as_of)


def recent_orders_filter(
    spark: SparkSession,
    tables_dir: str,
    practice_id: int = ops.DEFAULT_PRACTICE_ID,
    as_of: dt.date = ops.DEFAULT_AS_OF,
    lookback_days: int = ops.DEFAULT_LOOKBACK_DAYS,
) -> DataFrame:
    """One practice's orders created on or after the look-back date, with no upper bound."""
    orders = read_table(spark, tables_dir, "patient_orders").select(*ops.ORDER_COLUMNS)
    return ops.recent_orders_filter(orders, practice_id, as_of, lookback_days)


def insured_orders_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders linked to insurance map, insurer and each of their procedures."""
    orders, insurance, insurers, procedures, _ = _order_tables(spark, tables_dir)
    return ops.insured_orders_join(orders, insurance, insurers, procedures)


def orders_without_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders with no stored document at all."""
    return ops.orders_without_documents(
        read_table(spark, tables_dir, "patient_orders"),
        read_table(spark, tables_dir, "order_documents"),
    )


def normalize_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order accounts with outer white space removed; null accounts dropped."""
    return ops.normalize_accounts(read_table(spark, tables_dir, "patient_orders"))


def distinct_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct cleaned order accounts with their first order id and order count."""
    return ops.distinct_accounts(read_table(spark, tables_dir, "patient_orders"))


def max_order_per_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest order id per account as stored, with the number of orders."""
    return ops.max_order_per_account(read_table(spark, tables_dir, "patient_orders"))


def misfiled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored documents whose file name belongs to another account than their order, with the order they should be on."""
    return ops.misfiled_documents(
        read_table(spark, tables_dir, "order_documents"), read_table(spark, tables_dir, "patient_orders")
    )


# DuckDB statements stating the same results over the same tables, used by
# the test-suite as independent formulations (LEFT JOIN ... IS NULL, IN
# subqueries) of the Spark plans above.
_WS = WHITESPACE_CHARS.replace("'", "''")

MISSING_DOCUMENT_WORKLIST_SQL = f"""
SELECT DISTINCT trim(o.account, '{_WS}') AS account
FROM patient_orders o
JOIN patient_insurance pi ON o.insurance_map_id = pi.id
JOIN insurers i ON pi.insurance_id = i.insurance_id
JOIN order_procedures p ON p.order_id = o.order_id
LEFT JOIN order_documents d ON d.order_id = o.order_id
WHERE d.document_id IS NULL
  AND o.practice_id = 2113
  AND CAST(o.creation_date AS DATE) >= DATE '2024-12-31' - INTERVAL 4 DAY
  AND o.account IS NOT NULL
"""

RECENT_ORDERS_SQL = """
SELECT order_id, account, insurance_map_id, practice_id, creation_date, created_by, order_status
FROM patient_orders
WHERE practice_id = 2113
  AND CAST(creation_date AS DATE) >= DATE '2024-12-31' - INTERVAL 4 DAY
"""

INSURED_ORDERS_SQL = """
SELECT o.order_id, o.account, o.practice_id, o.creation_date, o.insurance_map_id,
       pi.insurance_id, i.payer_name, p.cpt_code
FROM patient_orders o
JOIN patient_insurance pi ON o.insurance_map_id = pi.id
JOIN insurers i ON pi.insurance_id = i.insurance_id
JOIN order_procedures p ON p.order_id = o.order_id
"""

ORDERS_WITHOUT_DOCUMENTS_SQL = """
SELECT o.order_id, o.account
FROM patient_orders o
WHERE NOT EXISTS (SELECT 1 FROM order_documents d WHERE d.order_id = o.order_id)
"""

NORMALIZE_ACCOUNTS_SQL = f"""
SELECT order_id, trim(account, '{_WS}') AS account_clean
FROM patient_orders WHERE account IS NOT NULL
"""

DISTINCT_ACCOUNTS_SQL = f"""
SELECT trim(account, '{_WS}') AS account, min(order_id) AS first_order_id, count(*) AS orders
FROM patient_orders WHERE account IS NOT NULL
GROUP BY 1
"""

MAX_ORDER_PER_ACCOUNT_SQL = """
SELECT account, max(order_id) AS max_order_id, count(*) AS orders
FROM patient_orders WHERE account IS NOT NULL
GROUP BY account
"""

MISFILED_DOCUMENTS_SQL = rf"""
WITH accounts AS (SELECT order_id, trim(account, '{_WS}') AS account FROM patient_orders),
named AS (
  SELECT document_id, order_id, documentpath,
    regexp_extract(documentpath, '^(?s)([^/]*/)*[^/]*_([0-9]+)_[^_/]*\.[pP][dD][fF]$', 2) AS file_account
  FROM order_documents)
SELECT n.document_id, n.order_id, n.documentpath, a.account AS order_account, n.file_account,
  (SELECT max(b.order_id) FROM accounts b WHERE b.account = n.file_account) AS correct_order_id
FROM named n JOIN accounts a USING (order_id)
WHERE n.file_account <> '' AND a.account <> n.file_account
"""
