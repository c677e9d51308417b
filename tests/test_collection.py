"""Collection planning: restatements, brute-force name building, counters."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest

from medintake.operators import collection as ops
from medintake.operators.collection import DOCUMENT_TYPES
from medintake.plans import collection as plans
from tests.compare import assert_same, spark_rows

SQL_NAMES = ["first_checked_encounter", "first_document_per_folder", "account_document_requests", "next_free_sequence"]


@pytest.mark.parametrize("name", SQL_NAMES)
def test_matches_restatement_small(spark, small_dir, name):
    assert_same(getattr(plans, name)(spark, small_dir), getattr(plans, name.upper() + "_SQL"), small_dir)


@pytest.mark.parametrize("name", ["first_checked_encounter", "first_document_per_folder", "next_free_sequence"])
def test_matches_restatement_odd(spark, odd_dir, name):
    assert_same(getattr(plans, name)(spark, odd_dir), getattr(plans, name.upper() + "_SQL"), odd_dir)


def expected_slug(s):
    return "_".join(re.findall("[a-z0-9]+", s.lower())) or "document"


def _brute_first_docs(entries):
    best = {}
    for e in entries:
        if not e["link_id"].startswith("patientdocsTreeLink"):
            continue
        folder = " ".join(re.split(r"[ \t\n\r\x0b\f]+", e["folder"])).strip(" ")
        for term, text, base in DOCUMENT_TYPES:
            if text not in folder:
                continue
            key = (e["account"], term)
            rank = (e["link_id"] != "patientdocsTreeLink1", e["position"], e["folder"], e["label"] is None, e["label"] or "", e["link_id"])
            if key not in best or rank < best[key][0]:
                best[key] = (rank, e, base)
    return best


def _brute_first_checked(encs):
    best = {}
    for e in encs:
        if e["status"] is None or e["status"].strip() != "CHK":
            continue
        rank = (e["position"], e["encounter_type"] is None, e["encounter_type"] or "", e["visit_date"] is None, e["visit_date"] or "", e["provider"] is None, e["provider"] or "")
        if e["account"] not in best or rank < best[e["account"]][0]:
            best[e["account"]] = (rank, e)
    return best


def _stems(d):
    entries = pq.read_table(f"{d}/folder_entries.parquet").to_pylist()
    encs = pq.read_table(f"{d}/encounters.parquet").to_pylist()
    out = []
    for (account, term), (_, e, default) in _brute_first_docs(entries).items():
        label = e["label"]
        base = expected_slug(expected_slug(label)[:60]) if label is not None and label.strip() != "" else default
        out.append((account, term, e["position"], base, f"{base}_{term}_{account}"))
    for account, (_, e) in _brute_first_checked(encs).items():
        out.append((account, None, e["position"], "progress_notes", f"progress_notes_{account}"))
    return out


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_names_and_plan_brute_force(spark, request, which):
    d = request.getfixturevalue(which)
    stems = _stems(d)
    got = spark_rows(plans.document_names(spark, d))
    want = sorted(((a, t, b, s) for a, t, _, b, s in stems), key=lambda r: tuple((x is None, repr(x)) for x in r))
    assert got == want
    names = {r["path"].rsplit("/", 1)[1] for r in pq.read_table(f"{d}/document_files.parquet", columns=["path"]).to_pylist()}
    plan = []
    for a, t, pos, _, s in stems:
        n = 1
        while f"{s}_{n}.pdf" in names:
            n += 1
        plan.append((a, t, pos, f"{s}_{n}.pdf"))
    assert spark_rows(plans.document_collection_plan(spark, d)) == sorted(plan, key=lambda r: tuple((x is None, repr(x)) for x in r))


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_slugify_labels_brute_force(spark, request, which):
    d = request.getfixturevalue(which)
    entries = pq.read_table(f"{d}/folder_entries.parquet").to_pylist()
    want = [(e["account"], e["folder"], e["position"], e["label"], expected_slug(e["label"])) for e in entries if e["label"] is not None]
    assert spark_rows(plans.slugify_labels(spark, d)) == sorted(want, key=lambda r: tuple((x is None, repr(x)) for x in r))


def test_slug_examples_and_laws(spark):
    labels = [" MR Prostate (w/wo) ", "***", "İstanbul Öz", "a__b", "  ", "ß-Straße", "x" * 300]
    df = spark.createDataFrame([(x,) for x in labels], "label string")
    got = [r.s for r in df.select(ops.slugify("label").alias("s")).collect()]
    assert got == [expected_slug(x) for x in labels]
    assert got[0] == "mr_prostate_w_wo" and got[1] == "document"
    again = [r.s for r in spark.createDataFrame([(x,) for x in got], "label string").select(ops.slugify("label").alias("s")).collect()]
    assert again == got


def _encounters(spark, rows):
    return spark.createDataFrame(rows, "account string, position int, status string, encounter_type string, visit_date string, provider string")


def _landed(spark, names):
    return spark.createDataFrame([(f"/in/{n}",) for n in names], "path string")


@pytest.mark.parametrize("chunk_rows", [1 << 16, 2, 1])
def test_free_counters_fill_gaps(spark, chunk_rows):
    enc = _encounters(
        spark,
        [("42", p, s, "Visit", None, None) for p, s in [(5, "CHK"), (9, " CHK"), (12, "CHK\t"), (12, "CHK"), (20, "chk"), (30, "CHK-OUT")]]
        + [("7", 1, "CHK", None, None, None)],
    )
    files = _landed(spark, ["progress_notes_42_1.pdf", "progress_notes_42_2.pdf", "progress_notes_42_4.pdf", "progress_notes_42_04.pdf", "progress_notes_7_1.PDF"])
    got = sorted((r.account, r.position, r.n, r.file_name) for r in ops.next_free_sequence(enc, files, chunk_rows).collect())
    assert got == [
        ("42", 5, 3, "progress_notes_42_3.pdf"),
        ("42", 9, 5, "progress_notes_42_5.pdf"),
        ("42", 12, 6, "progress_notes_42_6.pdf"),
        ("7", 1, 1, "progress_notes_7_1.pdf"),
    ]


def test_next_free_sequence_brute_force_mid(spark, mid_dir):
    encs = pq.read_table(f"{mid_dir}/encounters.parquet").to_pylist()
    names = {r["path"].rsplit("/", 1)[1] for r in pq.read_table(f"{mid_dir}/document_files.parquet", columns=["path"]).to_pylist()}
    req = {}
    for e in encs:
        if e["status"] is not None and e["status"].strip() == "CHK":
            req.setdefault(e["account"], set()).add(e["position"])
    want = []
    for a, ps in req.items():
        n = 0
        for p in sorted(ps):
            n += 1
            while f"progress_notes_{a}_{n}.pdf" in names:
                n += 1
            want.append((a, p, n, f"progress_notes_{a}_{n}.pdf"))
    assert spark_rows(plans.next_free_sequence(spark, mid_dir)) == sorted(want, key=lambda r: tuple((x is None, repr(x)) for x in r))


def test_request_coverage_matches_restatement(spark, small_dir, odd_dir):
    for d in (small_dir, odd_dir):
        assert_same(plans.request_coverage(spark, d), plans.REQUEST_COVERAGE_SQL, d)


@pytest.mark.parametrize("seed", [11, 12])
def test_free_counters_random(spark, seed):
    import random

    rnd = random.Random(seed)
    accounts = ["1", "22", "007", " 9"]
    enc = [(a, rnd.randint(1, 40), rnd.choice(["CHK", " CHK", "chk", None, "PEN"]), None, None, None) for a in accounts for _ in range(25)]
    used = [f"progress_notes_{a}_{n}.pdf" for a in accounts for n in rnd.sample(range(1, 30), rnd.randint(0, 12))]
    names = set(used + ["progress_notes_1_03.pdf", "progress_notes_22_5.PDF"])
    want = []
    for a in accounts:
        positions = sorted({p for acc, p, s, *_ in enc if acc == a and s is not None and s.strip() == "CHK"})
        n = 0
        for p in positions:
            n += 1
            while f"progress_notes_{a}_{n}.pdf" in names:
                n += 1
            want.append((a, p, n, f"progress_notes_{a}_{n}.pdf"))
    files = _landed(spark, sorted(names))
    for chunk_rows in (1 << 16, 3):
        got = sorted((r.account, r.position, r.n, r.file_name) for r in ops.next_free_sequence(_encounters(spark, enc), files, chunk_rows).collect())
        assert got == sorted(want)
