"""File-folder, CSV-file and landed-file stream sources on files the tests write."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from medintake.operators import documents as doc_ops
from medintake.operators import feeds as feed_ops
from medintake.sources import feeds as feed_sources
from medintake.sources import files as file_sources
from medintake.streaming import file_intake
from tests.compare import spark_rows


def _write(folder, name, data: bytes):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "wb") as fh:
        fh.write(data)


def test_folder_listing_reads_no_content(spark, scratch_dir):
    # File names and bytes are made up for the test.
    _write(scratch_dir, "quest_Lab Documents_201497_1.pdf", b"%PDF-1")
    _write(scratch_dir, "scan_42_final.PDF", b"%PDF-2")
    _write(os.path.join(scratch_dir, "sub"), "deep_1_1.pdf", b"%PDF-3")
    listing = file_sources.list_files(spark, scratch_dir)
    assert "content" not in listing.columns
    names = sorted(os.path.basename(r.path) for r in listing.collect())
    assert names == ["quest_Lab Documents_201497_1.pdf", "scan_42_final.PDF"]
    plan = listing._jdf.queryExecution().executedPlan().toString()
    assert "content" not in plan.split("ReadSchema")[-1].split("\n")[0]
    parsed = {r.file_name: r.account_number for r in doc_ops.parse_document_filename(file_sources.read_file_table(spark, scratch_dir)).collect()}
    assert parsed == {"quest_Lab Documents_201497_1.pdf": "201497", "scan_42_final.PDF": "42"}


def test_csv_files_match_line_parsing(spark, small_dir, scratch_dir):
    lines = pq.read_table(f"{small_dir}/feed_lines.parquet").to_pylist()
    folder = os.path.join(scratch_dir, "feeds")
    by_file = {}
    for r in lines:
        by_file.setdefault(r["file_name"], []).append(r)
    for name, rows in by_file.items():
        text = "\n".join(r["line"] for r in sorted(rows, key=lambda r: r["line_number"])) + "\n"
        _write(folder, name, text.encode("utf-8"))
    specs = spark.read.parquet(f"{small_dir}/column_specs.parquet")
    from_files = feed_sources.read_spec_csv(spark, os.path.join(folder, "demographics_*.txt"), specs, "demographics", "|")
    from_lines = feed_ops.csv_spec_scan(spark.read.parquet(f"{small_dir}/feed_lines.parquet"), specs)
    assert spark_rows(from_files) == spark_rows(from_lines)
    target = os.path.join(scratch_dir, "eligibility_table")
    loaded = feed_sources.csv_to_table(spark, os.path.join(folder, "eligibility_*.csv"), specs, "eligibility", target, ",", True)
    mapped = feed_ops.map_columns_spec(
        feed_ops.csv_spec_scan(spark.read.parquet(f"{small_dir}/feed_lines.parquet"), specs, "eligibility", ",", True, "eligibility_*.csv"),
        specs,
        "eligibility",
    )
    assert loaded.columns == mapped.columns
    assert spark_rows(loaded) == spark_rows(mapped)


def _latest_orders(spark, scratch_dir, orders):
    """A change log with the latest order of each account."""
    folder, latest = os.path.join(scratch_dir, "orders"), os.path.join(scratch_dir, "latest")
    orders.write.parquet(folder)
    stream = file_intake.order_stream(spark, folder)
    file_intake.start_order_tracking(stream, latest, os.path.join(scratch_dir, "orders-ckpt")).awaitTermination()
    return latest


def test_landed_file_stream_restarts(spark, scratch_dir):
    landing, store, ckpt = (os.path.join(scratch_dir, n) for n in ("landing", "store", "ckpt"))
    latest = _latest_orders(spark, scratch_dir, spark.createDataFrame([(1, "42"), (9, "42"), (3, "7")], "order_id long, account string"))
    # Made-up document bytes.
    _write(landing, "lab_42_1.pdf", b"a")
    _write(landing, "lab_42_2.pdf.crdownload", b"partial")
    file_intake.start_file_intake(file_intake.landed_file_stream(spark, landing), latest, store, ckpt).awaitTermination()
    _write(landing, "note_7_1.PDF", b"b")
    _write(landing, "note_x_1.pdf", b"c")
    file_intake.start_file_intake(file_intake.landed_file_stream(spark, landing), latest, store, ckpt).awaitTermination()
    file_intake.start_file_intake(file_intake.landed_file_stream(spark, landing), latest, store, ckpt).awaitTermination()
    got = sorted((r.filename, r.account_number, r.max_order_id, bytes(r.document)) for r in file_intake.read_intake_store(spark, store).collect())
    assert got == [("lab_42_1.pdf", "42", 9, b"a"), ("note_7_1.PDF", "7", 3, b"b")]
    assert file_intake.read_intake_store(spark, store).where(F.col("landed_at").isNull()).count() == 0


def test_relanded_path_is_stored_once(spark, scratch_dir):
    records, store, ckpt = (os.path.join(scratch_dir, n) for n in ("records", "store", "ckpt"))
    latest = _latest_orders(spark, scratch_dir, spark.createDataFrame([(1, "42")], "order_id long, account string"))
    import datetime as dt

    schema = file_intake.FILE_RECORD_SCHEMA
    first = spark.createDataFrame([("/in/a_42_1.pdf", dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1), 1, b"x")], schema)
    again = spark.createDataFrame([("/in/a_42_1.pdf", dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 2), 1, b"y")], schema)
    for part in (first, again):
        part.write.mode("append").parquet(records)
        file_intake.start_file_intake(file_intake.landed_record_stream(spark, records), latest, store, ckpt).awaitTermination()
    got = file_intake.read_intake_store(spark, store).collect()
    assert [(r.full_path, bytes(r.document)) for r in got] == [("/in/a_42_1.pdf", b"x")]
