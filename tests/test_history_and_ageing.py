"""Versions of account details and ages of claims, against plain loops over the same rows."""

from __future__ import annotations

import csv
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from medintake.operators import feeds as feed_ops
from medintake.operators import reports as report_ops
from medintake.plans import feeds, reports
from tests.compare import spark_rows


def _as_int(text):
    return int(text) if text else None


def _versions(lines):
    """(account, version, ...) of ``lines (file_name, line_number, line)``, walking through each account."""
    history, previous = defaultdict(list), {}
    for name, number, line in sorted(lines):
        fields = next(csv.reader([line.removesuffix("\r")], delimiter="|"))
        account = fields[0].strip()
        details = (*[f or None for f in fields[1:4]], _as_int(fields[4]))
        if previous.get(account) != details:
            history[account].append((*details, name, number))
        previous[account] = details
    return sorted(
        ((account, k + 1, *row, k + 1 == len(rows)) for account, rows in history.items() for k, row in enumerate(rows)), key=str
    )


@pytest.mark.parametrize("which", ["small_dir", "mid_dir", "odd_dir"])
def test_history_of_all_files(spark, request, which):
    folder = request.getfixturevalue(which)
    bad = {(r.file_name, r.line_number) for r in feeds.feed_load_quarantine(spark, folder).collect()}
    lines = {
        (r["file_name"], r["line_number"], r["line"])
        for r in pq.read_table(f"{folder}/feed_lines.parquet").to_pylist()
        if re.fullmatch(r"demographics_.*\.txt", r["file_name"]) and r["line"].removesuffix("\r")
    }
    got = feeds.demographics_history(spark, folder)
    assert got.columns == ["account", "version", "last_name", "first_name", "zip", "visits", "file_name", "line_number", "is_current"]
    assert sorted(map(tuple, got.collect()), key=str) == _versions(r for r in lines if r[:2] not in bad)


def test_returning_details_make_a_new_version(spark, small_dir):
    lines = [
        ("demographics_b.txt", 1, "7|Old|Ann|1|2|x"),
        ("demographics_a.txt", 2, " 7 |New|Ann|1|2|x"),
        ("demographics_a.txt", 1, "7|Old|Ann|1|2|x"),
        ("demographics_a.txt", 70000, '"7"|"New"|Ann|1|2|another phone'),
        ("demographics_a.txt", 3, "007||||||"),
        ("demographics_a.txt", 4, "007|||||"),
        ("demographics_a.txt", 5, "007|||||\r"),
    ]
    columns = feed_ops.spec_columns(spark.read.parquet(f"{small_dir}/column_specs.parquet"), "demographics")
    table = spark.createDataFrame(lines, "file_name string, line_number long, line string")
    versions = feed_ops.account_versions(feed_ops.check_lines(table, columns, "|"), columns)
    rows = sorted((r.account, r.version, r.last_name, r.file_name[-5], r.line_number, r.is_current) for r in feed_ops.with_current(versions).collect())
    assert rows == [("007", 1, None, "a", 4, True), ("7", 1, "Old", "a", 1, False), ("7", 2, "New", "a", 2, False), ("7", 3, "Old", "b", 1, True)]


def _ageing(claims, insurers):
    """Rows of the ageing report from printed claims ``(number, suffix, age, payer)``."""
    best = {}
    for number, suffix, age, payer in claims:
        place = (-1 if age is None else age, payer is None, payer)
        old = best.get((number, suffix))
        if old is None or place[0] > old[0] or (place[0] == old[0] and (place[1], place[2] or "") < (old[1], old[2] or "")):
            best[number, suffix] = place
    ages = defaultdict(list)
    for age, _, payer in best.values():
        ages[payer].append(age)
    bands = [(0, 30), (31, 60), (61, 90), (91, 120), (121, 10**9), (-1, -1)]
    return sorted(
        (
            (payer, payer in insurers, len(a), *[sum(lo <= x <= hi for x in a) for lo, hi in bands], max(a) if max(a) >= 0 else None)
            for payer, a in ages.items()
        ),
        key=str,
    )


@pytest.mark.parametrize("which", ["small_dir", "mid_dir", "odd_dir"])
def test_ages_of_all_claims(spark, request, which):
    folder = request.getfixturevalue(which)
    ctx = reports.report_context(spark, folder)
    payers = {(r.source_file, r.rownumber): r.insurancedetails for r in report_ops.payer_lookback(ctx).collect()}
    ids = {(r.source_file, r.rownumber): (r.claim_number.strip(), r.claim_suffix.strip()) for r in reports.parse_claim_id(spark, folder).collect() if r.claim_number}
    claims = []
    for row in pq.read_table(f"{folder}/report_cells.parquet", columns=["source_file", "rownumber", "c14"]).to_pylist():
        key = (row["source_file"], row["rownumber"])
        if key in payers:
            age, payer = (row["c14"] or "").strip(), (payers[key] or "").strip().upper() or None
            claims.append((*ids[key], int(age) if re.fullmatch("[0-9]{1,9}", age) else None, payer))
    insurers = {r["payer_name"].strip().upper() for r in pq.read_table(f"{folder}/insurers.parquet").to_pylist()}
    assert sorted(map(tuple, reports.claim_ageing(spark, folder).collect()), key=str) == _ageing(claims, insurers)
    assert len(spark_rows(reports.claim_ageing(spark, folder))) > 3
