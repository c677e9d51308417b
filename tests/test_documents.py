"""Document intake: restatements, file-name cases, clean-up rules, loads."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from medintake.operators import documents as ops
from medintake.plans import documents as plans
from tests.compare import assert_same

NAMES = [
    "parse_document_filename", "document_manifest", "manifest_rejects", "duplicate_document_names",
    "file_disposition_plan", "folder_purge_plan", "file_inventory", "newest_file_since",
    "orders_for_accounts", "key_set_reconcile", "worklist_file_coverage",
]


@pytest.mark.parametrize("name", NAMES)
def test_matches_restatement_small(spark, small_dir, name):
    assert_same(getattr(plans, name)(spark, small_dir), getattr(plans, name.upper() + "_SQL"), small_dir)


@pytest.mark.parametrize("name", ["document_manifest", "file_disposition_plan", "key_set_reconcile", "duplicate_document_names"])
def test_matches_restatement_mid(spark, mid_dir, name):
    assert_same(getattr(plans, name)(spark, mid_dir), getattr(plans, name.upper() + "_SQL"), mid_dir)


def _files(spark, names, folder="/data/in"):
    ts = dt.datetime(2024, 1, 1)
    rows = [(f"{folder}/{n}", ts, ts, 1, b"x") for n in names]
    return spark.createDataFrame(
        rows, "path string, modification_time timestamp_ntz, landed_at timestamp_ntz, length long, content binary"
    )


NAME_CASES = [
    ("quest_Lab Documents_201497_1.pdf", "201497", "1", "delete"),
    ("2024_10_18_mr_prostate_wwo_con_X-Ray Documents_240772_1.pdf", "240772", "1", "delete"),
    ("progress_notes_152489_10.pdf", "152489", "10", "delete"),
    ("progress_notes_007_1.pdf", "007", "1", "archive"),
    ("scan_42_final.PDF", "42", "final", "delete"),
    ("42_1.pdf", None, None, "delete"),
    ("note_4x_1.pdf", None, None, "delete"),
    ("note_42_1.txt", None, None, "delete"),
    ("a_1_2.pdf.crdownload", None, None, "delete"),
    ("progress_notes_1_1.PDF", "1", "1", "delete"),
    ("progress_notes_1_11.pdf", "1", "11", "delete"),
    ("_1_2.pdf", "1", "2", "delete"),
    ("a_٣_2.pdf", None, None, "delete"),
]


def test_file_name_cases(spark):
    files = _files(spark, [c[0] for c in NAME_CASES])
    parsed = {r.file_name: (r.account_number, r.series_number) for r in ops.parse_document_filename(files).collect()}
    orders = spark.createDataFrame([(1, "007")], "order_id long, account string")
    plan = {r.path.rsplit("/", 1)[1]: r for r in ops.file_disposition_plan(files, orders, "/arch").collect()}
    for name, account, series, action in NAME_CASES:
        assert parsed[name] == (account, series), name
        assert plan[name].action == action, name
        assert plan[name].destination == (f"/arch/{name}" if action == "archive" else None)
        assert plan[name].loaded == (account == "007")


def test_inventory_purge_and_newest(spark):
    a = _files(spark, ["x.pdf", "y.PDF", "z.pdf.crdownload", "_hidden.pdf"], "/in/a")
    b = _files(spark, ["w.txt"], "/in/a/sub")
    files = a.unionByName(b)
    inv = sorted(r.file_name for r in ops.file_inventory(files, ["/in/a"]).collect())
    assert inv == ["_hidden.pdf", "x.pdf", "y.PDF"]
    purge = ops.folder_purge_plan(files, ["/in/a", "/in/a"], pdf_only=True)
    assert purge.count() == 3
    assert ops.folder_purge_plan(files, ["/in/a/sub"]).count() == 1
    newest = ops.newest_file_since(files).collect()
    assert [(r.folder, r.path) for r in newest] == [("/in/a", "/in/a/y.PDF")]
    assert ops.newest_file_since(files, dt.datetime(2024, 1, 2)).count() == 0


def test_load_fails_or_rejects(spark, small_dir, scratch_dir):
    with pytest.raises(ops.MissingOrderError):
        plans.document_load(spark, small_dir, on_missing_order="fail")
    load_time = dt.datetime(2025, 1, 2, 3, 4, 5)
    rows = plans.document_load(spark, small_dir, load_time)
    manifest = plans.document_manifest(spark, small_dir)
    assert rows.count() == manifest.where("max_order_id is not null").count()
    assert rows.where(F.col("update_time") != F.lit(load_time)).count() == 0
    store = f"{scratch_dir}/store"
    plan = plans.run_document_load(spark, small_dir, store, f"{scratch_dir}/rejects", f"{scratch_dir}/manifest", load_time)
    first = spark.read.parquet(store).count()
    plans.run_document_load(spark, small_dir, store, None, None, load_time)
    assert spark.read.parquet(store).count() == first == rows.count()
    assert spark.read.parquet(f"{scratch_dir}/rejects").count() == manifest.where("max_order_id is null").count()
    stored_bytes = {r.full_path: bytes(r.document) for r in spark.read.parquet(store).collect()}
    source = {r.path: bytes(r.content) for r in spark.read.parquet(f"{small_dir}/document_files.parquet").collect()}
    assert all(source[p] == b for p, b in stored_bytes.items())
    assert plan.count() == len(source)


def test_manifest_is_replaced_even_when_empty(spark, small_dir, scratch_dir):
    path = f"{scratch_dir}/manifest"
    full = plans.write_document_manifest(spark, small_dir, path)
    assert full.count() == plans.document_manifest(spark, small_dir).count() > 0
    ops.write_manifest(plans.document_manifest(spark, small_dir).where("false"), path)
    assert spark.read.parquet(path).count() == 0


def test_glob_patterns_ignore_case(spark):
    from medintake.functions.filenames import glob_to_regex

    names = ["a.pdf", "A.PDF", "x.pdf.crdownload", "report (1).pdf", "q?.pdf", "b.txt", "c.Pdf", "[x].pdf", "d\\e.pdf"]
    patterns = ["*.pdf", "*.PDF", "?.pdf", "report (*).pdf", "[x].pdf", "*\\e.pdf", "*"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    for p in patterns:
        got = sorted(r.n for r in df.where(F.col("n").rlike(glob_to_regex(p))).collect())
        want = sorted(n for n in names if _glob_match(p, n))
        assert got == want, p


def _glob_match(pattern, name):
    """Glob semantics with only '*' and '?' special, letter case ignored."""
    import re

    rx = "".join(".*" if c == "*" else "." if c == "?" else re.escape(c) for c in pattern)
    return re.fullmatch(rx, name, re.IGNORECASE | re.DOTALL) is not None
