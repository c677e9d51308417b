"""Runnable collection-planning jobs over ``encounters``, ``folder_entries`` and ``document_files``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from medintake.functions.strings import WHITESPACE_CHARS
from medintake.operators import collection as ops
from medintake.plans import orders as order_plans
from medintake.sources.tables import read_table


def _encounters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "encounters")


def _entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "folder_entries")


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "document_files")


def first_checked_encounter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account, the first encounter in list order whose status is checked-in."""
    return ops.first_checked_encounter(_encounters(spark, tables_dir))


def first_document_per_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account and document type, the preferred document link in the matching folder."""
    return ops.first_document_per_folder(_entries(spark, tables_dir))


def account_document_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each worklist account paired with the five document types to collect for it."""
    return ops.account_document_requests(order_plans.missing_document_worklist(spark, tables_dir))


def slugify_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scraped document labels with their file-name slugs."""
    return ops.slugify_labels(_entries(spark, tables_dir))


def document_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File-name stems of every document chosen for collection."""
    return ops.document_names(first_document_per_folder(spark, tables_dir), first_checked_encounter(spark, tables_dir))


def next_free_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smallest unused progress-note counters per account for each checked-in encounter."""
    return ops.next_free_sequence(_encounters(spark, tables_dir), _files(spark, tables_dir))


def document_collection_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents to fetch per account with the unique file names they will be stored under."""
    return ops.document_collection_plan(
        first_document_per_folder(spark, tables_dir),
        first_checked_encounter(spark, tables_dir),
        _files(spark, tables_dir),
    )


# --- DuckDB restatements -------------------------------------------------
_WS = WHITESPACE_CHARS.replace("'", "''")
_TYPES = " UNION ALL ".join(
    f"SELECT '{s}' AS search_term, '{f}' AS folder_text, '{b}' AS default_base" for s, f, b in ops.DOCUMENT_TYPES
)

FIRST_CHECKED_ENCOUNTER_SQL = f"""
SELECT account, position, encounter_type, visit_date FROM (
  SELECT *, row_number() OVER (PARTITION BY account
    ORDER BY position, encounter_type NULLS LAST, visit_date NULLS LAST, provider NULLS LAST) AS k
  FROM encounters WHERE trim(status, '{_WS}') = 'CHK'
) WHERE k = 1
"""

FIRST_DOCUMENT_PER_FOLDER_SQL = f"""
SELECT account, search_term, folder_text, default_base, position, link_id, label FROM (
  SELECT e.*, t.*, row_number() OVER (PARTITION BY e.account, t.search_term
    ORDER BY (e.link_id <> 'patientdocsTreeLink1'), e.position, e.folder, e.label NULLS LAST, e.link_id) AS k
  FROM folder_entries e JOIN ({_TYPES}) t
    ON contains(trim(regexp_replace(e.folder, '[ \\t\\n\\r\\x0B\\f]+', ' ', 'g'), ' '), t.folder_text)
  WHERE starts_with(e.link_id, 'patientdocsTreeLink')
) WHERE k = 1
"""

ACCOUNT_DOCUMENT_REQUESTS_SQL = f"""
SELECT w.account, t.search_term, t.folder_text, t.default_base
FROM ({order_plans.MISSING_DOCUMENT_WORKLIST_SQL}) w CROSS JOIN ({_TYPES}) t
"""

NEXT_FREE_SEQUENCE_SQL = f"""
WITH req AS (
  SELECT DISTINCT account, position FROM encounters WHERE trim(status, '{_WS}') = 'CHK'
),
used AS (
  SELECT DISTINCT substr(regexp_extract(name, '^(.*)_([1-9][0-9]*)\\.pdf$', 1), 16) AS account,
    CAST(regexp_extract(name, '^(.*)_([1-9][0-9]*)\\.pdf$', 2) AS BIGINT) AS n
  FROM (SELECT regexp_extract(path, '[^/]*$') AS name FROM document_files)
  WHERE regexp_matches(name, '^progress_notes_(.*)_([1-9][0-9]*)\\.pdf$')
),
need AS (SELECT account, count(*) AS r FROM req GROUP BY account),
cand AS (
  SELECT need.account, c.n FROM need, LATERAL (SELECT unnest(range(1, need.r + (SELECT count(*) FROM used u WHERE u.account = need.account) + 1)) AS n) c
),
free AS (
  SELECT account, n, row_number() OVER (PARTITION BY account ORDER BY n) AS k
  FROM cand WHERE NOT EXISTS (SELECT 1 FROM used u WHERE u.account = cand.account AND u.n = cand.n)
),
ranked AS (SELECT account, position, row_number() OVER (PARTITION BY account ORDER BY position) AS k FROM req)
SELECT r.account, r.position, CAST(f.n AS INTEGER) AS n,
  'progress_notes_' || r.account || '_' || f.n || '.pdf' AS file_name
FROM ranked r JOIN free f ON f.account = r.account AND f.k = r.k
"""


def request_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per worklist account and document type: landed files already carrying it, and whether any did."""
    from medintake.plans import documents as document_plans

    requests = account_document_requests(spark, tables_dir)
    return ops.request_coverage(requests, document_plans.document_manifest(spark, tables_dir))


REQUEST_COVERAGE_SQL = f"""
WITH r AS ({ACCOUNT_DOCUMENT_REQUESTS_SQL}),
m AS (
  SELECT regexp_extract(path, '[^/]*$') AS filename,
    regexp_extract(regexp_extract(path, '[^/]*$'), '^(.*)_([0-9]+)_([^_]*)\\.[pP][dD][fF]$', 2) AS acc
  FROM document_files
  WHERE regexp_matches(regexp_extract(path, '[^/]*$'), '^(?s)(.*)_([0-9]+)_([^_]*)\\.[pP][dD][fF]$')
)
SELECT r.account, r.search_term,
  (SELECT count(*) FROM m WHERE m.acc = r.account AND contains(m.filename, '_' || r.search_term || '_' || r.account || '_')) AS landed_files,
  (SELECT count(*) FROM m WHERE m.acc = r.account AND contains(m.filename, '_' || r.search_term || '_' || r.account || '_')) > 0 AS collected
FROM r
"""
