"""Landed document files: parse names, match orders, plan loads and clean-up.

Inputs are a file table ``(path, modification_time, landed_at, length,
content)`` - the ``binaryFile`` shape, see :mod:`medintake.sources.files` -
and the order table.  Only the operators that store documents select
``content``; everything else is planned from names and sizes, so Parquet
column pruning keeps the bytes unread.

Accounts compare exactly as stored ('007' is not '7').  Per-account facts
are hash aggregates with map-side combining, and file-to-account joins are
equality joins that AQE can split when one account owns many files.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medintake.functions import filenames as fn
from medintake.functions.patterns import ARCHIVE_NAME
from medintake.functions.strings import base_name, folder_of
from medintake.operators.orders import max_order_per_account

DEFAULT_ARCHIVE_FOLDER = "/data/intake/archive"

MANIFEST_COLUMNS = ["filename", "full_path", "account_number", "series_number", "max_order_id"]


def ntz_literal(moment: dt.datetime) -> Column:
    """A wall-clock timestamp literal, independent of the session and process time zones."""
    return F.lit(moment.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def parse_document_filename(files: DataFrame, extra: Iterable[str] = ()) -> DataFrame:
    """Account and series in each file's name, or nulls; ``extra`` names file columns to carry along."""
    named = files.select("path", base_name("path").alias("file_name"), *extra)
    return named.select(
        "path",
        "file_name",
        fn.account_number("file_name").alias("account_number"),
        fn.series_number("file_name").alias("series_number"),
        *extra,
    )


def _parsed_files(files: DataFrame, extra: Iterable[str] = ()) -> DataFrame:
    named = files.select("path", *extra, base_name("path").alias("filename"))
    return named.where(F.col("filename").rlike(fn.DOCUMENT_NAME)).select(
        F.col("filename"),
        F.col("path").alias("full_path"),
        fn.account_number("filename").alias("account_number"),
        fn.series_number("filename").alias("series_number"),
        *extra,
    )


def document_manifest(
    files: DataFrame, orders: DataFrame, extra: Iterable[str] = ()
) -> DataFrame:
    """Parsable files with the highest order id of their account (null if none).

    ``extra`` names file-table columns to carry along (e.g. ``landed_at``).
    Every account is rolled up first (map-side combined, so a hot account is
    cheap).
    """
    extra = list(extra)
    parsed = _parsed_files(files, extra)
    latest = max_order_per_account(orders).select(
        F.col("account").alias("account_number"), "max_order_id"
    )
    return parsed.join(latest, "account_number", "left").select(*MANIFEST_COLUMNS, *extra)


def write_manifest(manifest: DataFrame, path: str) -> None:
    """Write the manifest for the load step, replacing any earlier one.

    An empty manifest is written too, so a later load never reads a stale
    one.
    """
    manifest.select(*MANIFEST_COLUMNS).write.mode("overwrite").parquet(path)


def manifest_rejects(manifest: DataFrame) -> DataFrame:
    """Manifest rows whose account has no order; the load refuses them."""
    return manifest.where(F.col("max_order_id").isNull()).select(
        "filename", "full_path", "account_number", "series_number"
    )


def duplicate_document_names(manifest_with_landing: DataFrame) -> DataFrame:
    """File names listed at two or more paths, with first and last landing times."""
    return (
        manifest_with_landing.groupBy("filename")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("landed_at").alias("first_landed"),
            F.max("landed_at").alias("last_landed"),
        )
        .where(F.col("copies") >= 2)
    )


def file_disposition_plan(
    files: DataFrame, orders: DataFrame, archive_folder: str = DEFAULT_ARCHIVE_FOLDER
) -> DataFrame:
    """Per file: archive first progress notes, delete the rest; flag stored files.

    ``loaded`` is true when the file is in the manifest with an order, so a
    file deleted without ever being stored is visible.  Nothing is moved.
    """
    named = files.select("path", base_name("path").alias("_name")).withColumn(
        "account", F.when(F.col("_name").rlike(fn.DOCUMENT_NAME), fn.account_number("_name"))
    )
    archive = F.col("_name").rlike(ARCHIVE_NAME)
    return named.join(max_order_per_account(orders), "account", "left").select(
        "path",
        F.when(archive, F.lit("archive")).otherwise(F.lit("delete")).alias("action"),
        F.when(archive, F.concat(F.lit(archive_folder.rstrip("/") + "/"), F.col("_name"))).alias("destination"),
        F.coalesce(F.col("max_order_id").isNotNull(), F.lit(False)).alias("loaded"),
    )


def _in_folders(folder: Column, folders: Iterable[str] | None) -> Column:
    if folders is None:
        return F.lit(True)
    return folder.isin(sorted(set(folders)))


def folder_purge_plan(
    files: DataFrame, folders: Iterable[str] | None = None, pdf_only: bool = False
) -> DataFrame:
    """Delete plan for every file directly inside the listed folders."""
    rows = files.select("path", folder_of("path").alias("folder"))
    keep = _in_folders(F.col("folder"), folders)
    if pdf_only:
        keep = keep & fn.is_pdf_name(base_name("path"))
    return rows.where(keep).select("path", "folder", F.lit("delete").alias("action"))


def file_inventory(
    files: DataFrame, folders: Iterable[str] | None = None, pattern: str = "*.pdf"
) -> DataFrame:
    """Files directly inside the folders whose base name matches the glob (any case)."""
    rows = files.select(
        "path",
        folder_of("path").alias("folder"),
        base_name("path").alias("file_name"),
        "modification_time",
        "length",
    )
    return rows.where(_in_folders(F.col("folder"), folders) & F.col("file_name").rlike(fn.glob_to_regex(pattern)))


def newest_file_since(files: DataFrame, since: dt.datetime | None = None) -> DataFrame:
    """Per folder, the PDF with the latest modification time (ties: greatest path).

    With ``since``, only files modified at or after ``since - 0.5 s`` count.
    """
    rows = files.select("path", "modification_time").where(fn.is_pdf_name(base_name("path")))
    if since is not None:
        bound = since - dt.timedelta(milliseconds=500)
        rows = rows.where(F.col("modification_time") >= ntz_literal(bound))
    newest = F.max(F.struct("modification_time", "path")).alias("n")
    return (
        rows.groupBy(folder_of("path").alias("folder"))
        .agg(newest)
        .select("folder", F.col("n.path").alias("path"), F.col("n.modification_time").alias("modification_time"))
    )


def key_set_reconcile(left_keys: DataFrame, right_keys: DataFrame, key: str = "account") -> DataFrame:
    """One row per key of either set with membership flags and side.

    A tagged union grouped by key: no join, repeated keys collapse in the
    map-side partial aggregate.
    """
    tagged = left_keys.select(F.col(key).alias("account"), F.lit(True).alias("_l"), F.lit(False).alias("_r")).unionByName(
        right_keys.select(F.col(key).alias("account"), F.lit(False).alias("_l"), F.lit(True).alias("_r"))
    )
    flags = (
        tagged.where(F.col("account").isNotNull())
        .groupBy("account")
        .agg(F.max("_l").alias("in_left"), F.max("_r").alias("in_right"))
    )
    side = (
        F.when(F.col("in_left") & F.col("in_right"), F.lit("both"))
        .when(F.col("in_left"), F.lit("left_only"))
        .otherwise(F.lit("right_only"))
    )
    return flags.select("account", "in_left", "in_right", side.alias("side"))


def worklist_file_coverage(worklist: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per worklist account: landed files naming it and how many are progress notes."""
    per_account = manifest.groupBy(F.col("account_number").alias("account")).agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("filename").startswith("progress_notes_")).alias("progress_notes"),
    )
    return (
        worklist.select("account")
        .join(per_account, "account", "left")
        .select(
            "account",
            F.coalesce(F.col("files"), F.lit(0)).cast("long").alias("files"),
            F.coalesce(F.col("progress_notes"), F.lit(0)).cast("long").alias("progress_notes"),
        )
        .withColumn("has_files", F.col("files") > 0)
    )


def document_records(manifest: DataFrame, files: DataFrame, load_time: dt.datetime) -> DataFrame:
    """Rows to store: each manifest file's bytes against its latest order.

    Reads ``content`` only here, joining the manifest (one row per path) to
    the file table on the path.
    """
    content = files.select(F.col("path").alias("full_path"), F.col("content").alias("document"))
    return manifest.join(content, "full_path").select(
        "full_path",
        "document",
        F.col("filename").alias("document_type"),
        F.col("max_order_id").alias("order_id"),
        ntz_literal(load_time).alias("update_time"),
        F.lit(1).alias("isactive"),
        F.col("filename").alias("documentpath"),
    )


class MissingOrderError(RuntimeError):
    """Manifest files whose account has no order; the load stores nothing."""


def split_for_load(manifest: DataFrame, on_missing_order: str = "reject") -> tuple[DataFrame, DataFrame]:
    """Split the manifest into rows to store and rows without an order.

    With ``'fail'`` any row without an order raises before anything is
    written (checked by reading at most one such row); with ``'reject'``
    those rows are returned separately.
    """
    if on_missing_order not in ("fail", "reject"):
        raise ValueError("on_missing_order must be 'fail' or 'reject'")
    orphans = manifest.where(F.col("max_order_id").isNull())
    if on_missing_order == "fail" and orphans.limit(1).count() > 0:
        raise MissingOrderError("some manifest files have no order for their account; nothing was stored")
    return manifest.where(F.col("max_order_id").isNotNull()), manifest_rejects(orphans)


def store_documents(manifest: DataFrame, files: DataFrame, table_path: str, load_time: dt.datetime) -> None:
    """Append the manifest's files that are not stored yet, in one job commit.

    What to store is settled from paths alone, so bytes are read and moved
    once, and a re-run with nothing new reads none.  The first load creates
    the table.
    """
    stored = read_if_exists(manifest.sparkSession, table_path)
    if stored is not None:
        manifest = manifest.join(stored.select("full_path"), "full_path", "left_anti")
        if manifest.isEmpty():
            return
    document_records(manifest, files, load_time).write.mode("append").parquet(table_path)


def read_if_exists(spark, table_path: str) -> DataFrame | None:
    """The Parquet table at ``table_path``, or ``None`` when nothing was written there yet."""
    from pyspark.errors import AnalysisException

    try:
        return spark.read.parquet(table_path)
    except AnalysisException as exc:
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
