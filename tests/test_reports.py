"""Claim-report operators: DuckDB restatements, a hand-traced grid, chunking, patterns."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from medintake.operators import reports as ops
from medintake.plans import reports as plans
from tests.compare import assert_same, spark_rows

NAMES = [
    "classify_report_rows", "parse_patient_header", "parse_claim_id", "extraction_audit",
    "audit_mismatch_rows", "payer_lookback", "provider_location_fallback", "claim_segments",
    "claim_line_range_join", "claim_first_dos_range", "flatten_claim_report", "report_file_summary",
]


@pytest.mark.parametrize("name", NAMES)
def test_matches_restatement_small(spark, small_dir, name):
    assert_same(getattr(plans, name)(spark, small_dir), getattr(plans, name.upper() + "_SQL"), small_dir)


@pytest.mark.parametrize("name", ["flatten_claim_report", "report_file_summary", "audit_mismatch_rows", "claim_segments"])
def test_matches_restatement_odd(spark, odd_dir, name):
    assert_same(getattr(plans, name)(spark, odd_dir), getattr(plans, name.upper() + "_SQL"), odd_dir)


def _grid(spark, rows):
    cols = ["source_file", "rownumber"] + [f"c{i}" for i in range(15)]
    full = []
    for r in rows:
        cells = [None] * 15
        for k, v in r[2].items():
            cells[k] = v
        full.append((r[0], r[1], *cells))
    return spark.createDataFrame(full, ", ".join([f"{c} string" if c != "rownumber" else "rownumber long" for c in cols]))


# A hand-traced report; all names and numbers are made up for the test.
TRACED = [
    ("a", 0, {0: "01/01/24", 1: "00000"}),
    ("a", 1, {0: "ACME HEALTH"}),
    ("a", 2, {0: "DOE, JANE [000-00-0001 / 101]", 4: "01/02/1980", 6: "P1", 12: "5001-A", 14: "30"}),
    ("a", 3, {0: "MAIN CLINIC", 4: "DR ONE", 9: "01/05/24 - 01/06/24"}),
    ("a", 4, {0: "01/05/24", 1: "99213", 2: "25", 14: "R1"}),
    ("a", 5, {0: "01/06/24", 1: "81002"}),
    ("a", 6, {0: "ROE, RICK [None /102]", 4: "03/04/1975", 6: "P2", 12: "5002-B", 14: "45"}),
    ("a", 7, {0: "EAST CLINIC", 4: "DR TWO"}),
    ("a", 8, {9: "02/01/24-02/01/24"}),
    ("a", 9, {0: "02/01/24"}),
    ("a", 10, {0: "WEST CLINIC", 4: "DR THREE", 9: "02/02/24-02/02/24"}),
    ("a", 11, {0: "BETA MUTUAL"}),
    ("a", 12, {}),
    ("a", 13, {0: "UNPARSEABLE", 6: "P3", 12: "5003-C", 14: "60"}),
    ("a", 14, {0: "NORTH CLINIC", 4: "DR FOUR", 9: "03/01/24-03/01/24"}),
]


@pytest.mark.parametrize("chunk_rows", [1 << 16, 4, 2, 1])
def test_hand_traced_flatten(spark, chunk_rows):
    grid = _grid(spark, TRACED)
    flat = ops.flatten_claim_report(ops.report_context(grid, chunk_rows))
    rows = sorted(
        flat.select(
            "rownumber", "insurancedetails", "SSN", "PatientID", "cptrownumber", "cpt", "Mods",
            "dosrangerownumber", "RenderingProvider", "location", "otherdetails",
        ).collect(),
        key=lambda r: (r[0], r[4] if r[4] is not None else -1),
    )
    assert [tuple(r) for r in rows] == [
        (2, "ACME HEALTH", "000-00-0001 ", " 101", 4, "99213", "25", 3, "DR ONE", "MAIN CLINIC", "]"),
        (2, "ACME HEALTH", "000-00-0001 ", " 101", 5, "81002", "", 3, "DR ONE", "MAIN CLINIC", "]"),
        (6, "01/06/24", "None ", "102", 9, None, "", 8, "DR TWO", "EAST CLINIC", "]"),
        (13, "BETA MUTUAL", None, None, None, None, None, None, None, None, None),
    ]


def test_hand_traced_audit(spark):
    grid = _grid(spark, TRACED)
    audit = ops.extraction_audit(grid).collect()[0]
    assert (audit.patient_rows, audit.claim_rows, audit.counts_match) == (2, 3, False)
    mismatches = [tuple(r) for r in ops.audit_mismatch_rows(grid).collect()]
    assert mismatches == [("a", 14, "missing_patient")]


def test_chunk_size_does_not_change_results(spark, small_dir):
    cells = plans.report_cells(spark, small_dir)
    # Shift one file's row numbers so chunks are negative, sparse and uneven.
    odd = cells.withColumn(
        "rownumber",
        F.when(F.col("source_file") == F.lit(cells.first().source_file), F.col("rownumber") * 3 - 7).otherwise(F.col("rownumber")),
    )
    base = ops.report_context(odd)
    small = ops.report_context(odd, chunk_rows=5)
    for fn in (ops.flatten_claim_report, ops.claim_segments, ops.payer_lookback, ops.provider_location_fallback):
        assert spark_rows(fn(base)) == spark_rows(fn(small))
    assert spark_rows(ops.audit_mismatch_rows(odd)) == spark_rows(ops.audit_mismatch_rows(odd, chunk_rows=3))


def test_flattened_row_count_rule(spark, small_dir):
    ctx = plans.report_context(spark, small_dir)
    lines = ops.claim_line_range_join(ctx)
    per_claim = lines.groupBy("source_file", "claim_rownumber").agg(F.count("cptrownumber").alias("n"))
    expected = per_claim.select(F.sum(F.greatest(F.col("n"), F.lit(1)))).first()[0]
    assert ops.flatten_claim_report(ctx).count() == expected


# Characters where the re module's and Java's default classes disagree.
PROBES = ["a", "Z", "_", "5", "٣", "²", "½", "́", "‿", "é", "一",
          " ", "\t", "\x1c", "\x1f", "\x85", "\xa0", " ", "　", "​", "᠎", "-", ","]


def test_pattern_classes_follow_re_module(spark):
    from medintake.functions import patterns as pat

    df = spark.createDataFrame([(c,) for c in PROBES], "c string")
    got = {
        r.c: (r.w, r.s, r.d)
        for r in df.select(
            "c",
            F.col("c").rlike(f"^[{pat.W}]$").alias("w"),
            F.col("c").rlike(f"^[{pat.S}]$").alias("s"),
            F.col("c").rlike(f"^{pat.D}$").alias("d"),
        ).collect()
    }
    for c in PROBES:
        want = (bool(re.fullmatch(r"\w", c)), bool(re.fullmatch(r"\s", c)), bool(re.fullmatch(r"\d", c)))
        assert got[c] == want, repr(c)


def test_plan_has_no_nested_loop_worker_or_unpartitioned_window(spark, small_dir):
    flat = ops.flatten_claim_report(ops.report_context(plans.report_cells(spark, small_dir)))
    plan = flat._jdf.queryExecution().executedPlan().toString()
    for banned in ("NestedLoopJoin", "CartesianProduct", "BatchEval", "ArrowEval"):
        assert banned not in plan
    windows = re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan)
    assert windows and all(spec.strip() for spec in windows)
    assert any("_chunk" in spec for spec in windows)


PY_PATIENT = r"([\w\s-]+), ([\w\s]+) \[(\d{3}-\d{2}-\d{4}\s?|None\s)/(\s?\d+\s?)(.*)"


def test_patient_search_on_long_cells(spark):
    from medintake.functions import patterns as pat

    # Made-up note cells, thousands of characters long.
    cells = [
        "word " * 3000 + ", x [ / y",
        "note: " + "abc def " * 1500 + "DOE, JANE [123-45-6789/ 42 ] tail",
        "-" * 5000 + "A B, C D [None / 7]",
        "x" * 4000,
    ]
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cells)], "i int, c0 string")
    got = {
        r.i: (r.m, r.g1, r.g4)
        for r in df.select(
            "i",
            F.col("c0").rlike(pat.PATIENT_SEARCH).alias("m"),
            F.regexp_extract("c0", pat.PATIENT_SEARCH, 1).alias("g1"),
            F.regexp_extract("c0", pat.PATIENT_SEARCH, 4).alias("g4"),
        ).collect()
    }
    for i, c in enumerate(cells):
        m = re.search(PY_PATIENT, c)
        assert got[i] == (m is not None, m.group(1) if m else "", m.group(4) if m else ""), i


def test_claims_by_payer_matches_restatement(spark, small_dir):
    assert_same(plans.claims_by_payer(spark, small_dir), plans.CLAIMS_BY_PAYER_SQL, small_dir)


def test_flattened_reports_written_per_file(spark, small_dir, scratch_dir):
    out = f"{scratch_dir}/flat"
    back = plans.write_flattened_reports(spark, small_dir, out)
    flat = plans.flatten_claim_report(spark, small_dir)
    assert spark_rows(back.select(*flat.columns)) == spark_rows(flat)


def _random_grid(seed, files=3, rows=60):
    import random

    rnd = random.Random(seed)
    kinds = ["payer", "claim", "bad_claim", "range", "range_blank", "line", "line_null", "blank", "note"]
    out = []
    for f in range(files):
        start = rnd.choice([0, 1, 5])
        for k in range(rows):
            kind = rnd.choice(kinds)
            cells = {}
            if kind == "payer":
                cells = {0: rnd.choice(["ACME", "", " BETA ", None])}
            elif kind in ("claim", "bad_claim"):
                cells = {0: "DOE, JO [None /7]" if kind == "claim" else "UNPARSEABLE", 4: "01/01/1980", 6: "P", 12: f"{k}-A", 14: "3"}
            elif kind == "range":
                cells = {0: "SITE", 4: "DR", 9: "01/02/24 - 01/03/24"}
            elif kind == "range_blank":
                cells = {9: "01/02/24-01/02/24"}
            elif kind == "line":
                cells = {0: "01/02/24", 1: "99213", 2: rnd.choice(["25", None]), 14: "R"}
            elif kind == "line_null":
                cells = {0: "01/02/24"}
            elif kind == "note":
                cells = {0: "Total " + "x" * rnd.randint(0, 30)}
            out.append((f"r{f}.xls", start + k, cells))
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_grids_match_restatement(spark, scratch_dir, seed):
    grid = _grid(spark, _random_grid(seed))
    folder = f"{scratch_dir}/grid{seed}"
    grid.coalesce(1).write.parquet(f"{folder}/report_cells.parquet")
    cells = spark.read.parquet(f"{folder}/report_cells.parquet")
    for chunk in (1 << 16, 4, 1):
        ctx = ops.report_context(cells, chunk)
        assert_same(ops.flatten_claim_report(ctx), plans.FLATTEN_CLAIM_REPORT_SQL, folder)
        assert_same(ops.claim_segments(ctx), plans.CLAIM_SEGMENTS_SQL, folder)
    assert_same(ops.report_file_summary(ops.report_context(cells, 3)), plans.REPORT_FILE_SUMMARY_SQL, folder)
