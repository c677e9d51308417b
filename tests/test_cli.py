"""The command line lists the jobs and runs one into Parquet."""

from __future__ import annotations

import os

from medintake.__main__ import jobs, main


def test_list_and_run(spark, small_dir, scratch_dir, capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out
    assert "flatten_claim_report:" in listed and "missing_document_worklist:" in listed
    assert "flatten_claim_report" in jobs()
    out = os.path.join(scratch_dir, "specs")
    assert main(["run", "spec_validation", "--tables", small_dir, "--out", out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(f"{small_dir}/column_specs.parquet").select("spec_name").distinct().count()
    assert main(["run", "no_such_job", "--tables", small_dir, "--out", out]) == 2
