"""Staging store replacement and the two streaming jobs, with restarts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from medintake.operators import staging as staging_ops
from medintake.plans import documents as doc_plans
from medintake.plans import staging as plans
from medintake.sources.published import commits
from medintake.streaming import document_alerts, file_intake, report_staging
from tests.compare import assert_same, spark_rows


def test_staging_rows_match_restatement(spark, small_dir):
    assert_same(plans.workbooks_to_staging(spark, small_dir), plans.WORKBOOKS_TO_STAGING_SQL, small_dir)


def test_processed_names(spark):
    df = spark.createDataFrame([("a.xls",), ("a.b.xls",), ("noext",), (".hidden",)], "s string")
    got = [r.n for r in df.select(staging_ops.processed_file_name(F.col("s")).alias("n")).collect()]
    assert got == ["a_processed.xlsx", "a.b_processed.xlsx", "noext_processed.xlsx", ".hidden_processed.xlsx"]


def _rows(spark, *files):
    """Staging rows (source_file, text) of made-up reports; all other columns are null."""
    data = [(name, text) for name, texts in files for text in texts]
    rows = spark.createDataFrame(data, "source_file string, FirstName string")
    nulls = [F.lit(None).cast("string").alias(c) for c in staging_ops.STAGING_COLUMNS if c not in ("FirstName", "filename")]
    names = spark.createDataFrame([(name,) for name, _ in files], "source_file string")
    name = staging_ops.processed_file_name(F.col("source_file")).alias("filename")
    return rows.select("source_file", "FirstName", *nulls, name), names


def _staged(spark, store):
    return sorted((r.filename, r.FirstName) for r in staging_ops.read_staging(spark, store).collect())


def test_each_file_loads_on_its_own(spark, scratch_dir):
    store = f"{scratch_dir}/store"
    assert _staged(spark, store) == []
    staging_ops.load_files(*_rows(spark, ("a.xls", ["a1", "a2"]), ("a.xlsx", ["x"]), ("b.xls", ["b"])), store)
    before = staging_ops.read_staging(spark, store)
    first = [("a_processed.xlsx", "a1"), ("a_processed.xlsx", "a2"), ("a_processed.xlsx", "x"), ("b_processed.xlsx", "b")]
    assert _staged(spark, store) == first
    # b now holds a value that does not fit, a.xls has no rows any more, and c is new.
    again = _rows(spark, ("a.xls", []), ("b.xls", ["fits", "b" * 21]), ("c.xls", ["c"]))
    outcome = staging_ops.load_files(*again, store, max_length=20)
    assert {r.source_file: (r.status, r.file_rows, r.staged_rows) for r in outcome.collect()} == {
        "a.xls": ("skipped", 0, 0), "b.xls": ("failed", 2, 0), "c.xls": ("loaded", 1, 1),
    }
    assert [r.reason for r in outcome.collect() if r.reason] == ["FirstName holds more than 20 characters"]
    assert _staged(spark, store) == [("a_processed.xlsx", "x"), ("b_processed.xlsx", "b"), ("c_processed.xlsx", "c")]
    # A reader that began before the load still sees the rows of then.
    assert sorted((r.filename, r.FirstName) for r in before.collect()) == first


def test_unfinished_load_is_not_seen(spark, scratch_dir):
    store = f"{scratch_dir}/store"
    staging_ops.load_files(*_rows(spark, ("a.xls", ["old"])), store)
    rows, _ = _rows(spark, ("a.xls", ["new"]))
    rows.write.parquet(f"{store}/rows/load=stopped")
    assert _staged(spark, store) == [("a_processed.xlsx", "old")]


def test_load_outcomes_match_restatement(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        assert_same(plans.staging_load_with_rollback(spark, folder), plans.STAGING_LOAD_SQL, folder)


def test_report_stream_survives_restarts(spark, small_dir, scratch_dir):
    cells = spark.read.parquet(f"{small_dir}/report_cells.parquet")
    files = [r.source_file for r in cells.select("source_file").distinct().orderBy("source_file").collect()]
    landing, staging, audit, ckpt = (f"{scratch_dir}/{n}" for n in ("landing", "staging", "audit", "ckpt"))
    for k, name in enumerate(files):
        cells.where(F.col("source_file") == name).coalesce(1).write.mode("append").parquet(landing)
        q = report_staging.start_report_staging(report_staging.report_grid_stream(spark, landing), staging, audit, ckpt)
        q.awaitTermination()
        if k == 0:
            # A restart with nothing new changes nothing.
            again = report_staging.start_report_staging(report_staging.report_grid_stream(spark, landing), staging, audit, ckpt)
            again.awaitTermination()
    assert spark_rows(report_staging.read_staged(spark, staging)) == spark_rows(plans.workbooks_to_staging(spark, small_dir))
    assert spark.read.parquet(audit).select("source_file").distinct().count() == len(files)


def test_file_intake_stream_survives_restarts(spark, small_dir, scratch_dir):
    files = spark.read.parquet(f"{small_dir}/document_files.parquet").select(*file_intake.FILE_RECORD_SCHEMA.fieldNames())
    records, store, ckpt, latest = (f"{scratch_dir}/{n}" for n in ("records", "store", "ckpt", "latest"))
    orders = spark.read.parquet(f"{small_dir}/patient_orders.parquet").select("order_id", "account")
    for part in orders.randomSplit([1.0, 1.0], 1):
        part.coalesce(3).write.mode("append").parquet(f"{scratch_dir}/orders")
        _track(spark, scratch_dir, latest)
    cut = files.select(F.percentile_approx("landed_at", 0.5)).first()[0]
    # The last part lands again what the first one brought.
    first, second = (files.where(test) for test in (F.col("landed_at") < F.lit(cut), F.col("landed_at") >= F.lit(cut)))
    for part in (first, second, first):
        part.write.mode("append").parquet(records)
        q = file_intake.start_file_intake(file_intake.landed_record_stream(spark, records, 1), latest, store, ckpt)
        q.awaitTermination()
    got = file_intake.read_intake_store(spark, store)
    assert got.count() == got.select("full_path").distinct().count()
    manifest = doc_plans.document_manifest(spark, small_dir)
    assert spark_rows(got.select(*manifest.columns)) == spark_rows(manifest)


def test_load_staging_job(spark, small_dir, scratch_dir):
    store = f"{scratch_dir}/staging_job"
    plans.load_staging(spark, small_dir, store)
    assert spark_rows(staging_ops.read_staging(spark, store)) == spark_rows(plans.workbooks_to_staging(spark, small_dir))


def _track(spark, scratch_dir, latest):
    """Take in the orders that landed since the last call."""
    stream = file_intake.order_stream(spark, f"{scratch_dir}/orders", 1)
    file_intake.start_order_tracking(stream, latest, f"{scratch_dir}/orders-ckpt").awaitTermination()


def test_intake_sees_orders_added_later(spark, scratch_dir):
    records, store, ckpt, latest = (f"{scratch_dir}/{n}" for n in ("records", "store", "ckpt", "latest"))
    at = dt.datetime(2024, 1, 1)
    for n, order_id in enumerate((1, 5, 3, None)):
        if order_id:
            spark.createDataFrame([(order_id, "42")], file_intake.ORDER_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/orders")
            _track(spark, scratch_dir, latest)
        rows = [(f"/in/a_{account}_{n}.pdf", at, at, 1, b"x") for account in ("42", "43")]
        rows += [(f"/in/a_42_{n}.pdf.crdownload", at, at, 1, b"x"), ("/in/a_42_0.pdf", at, at, 1, b"again")]
        spark.createDataFrame(rows, file_intake.FILE_RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(records)
        stream = file_intake.landed_record_stream(spark, records, 1)
        file_intake.start_file_intake(stream, latest, store, ckpt).awaitTermination()
    got = {r.filename: r.max_order_id for r in file_intake.read_intake_store(spark, store).collect()}
    assert got == {"a_42_0.pdf": 1, "a_42_1.pdf": 5, "a_42_2.pdf": 5, "a_42_3.pdf": 5} | {f"a_43_{n}.pdf": None for n in range(4)}
    assert file_intake.read_intake_store(spark, store).count() == 8


def test_old_loads_can_be_cleared(spark, scratch_dir):
    store = f"{scratch_dir}/store"
    staging_ops.load_files(*_rows(spark, ("a.xls", ["a1"]), ("b.xls", ["b1"])), store)
    staging_ops.load_files(*_rows(spark, ("a.xls", ["a2"])), store)
    assert staging_ops.clearable_loads(spark, store).count() == 0  # b still needs the first load
    staging_ops.load_files(*_rows(spark, ("b.xls", ["b2"])), store)
    (unused,) = [r.folder for r in staging_ops.clearable_loads(spark, store).collect()]
    assert [r.FirstName for r in spark.read.parquet(unused).orderBy("FirstName").collect()] == ["a1", "b1"]


def test_loads_write_only_about_their_own_files(spark, scratch_dir):
    """Entries written by odd-numbered loads, which merge nothing."""
    store = f"{scratch_dir}/store"
    staging_ops.load_files(*_rows(spark, *[(f"{n}.xls", ["x"]) for n in range(50)]), store)
    staging_ops.load_files(*_rows(spark, ("1.xls", ["y"])), store)
    staging_ops.load_files(*_rows(spark, ("2.xls", ["y"])), store)
    names = commits(spark, f"{store}/current")
    assert spark.read.parquet(f"{store}/current/segments/{names[3]}").count() == 1
    assert staging_ops.read_staging(spark, store).count() == 50


ALERT_ORDERS = [
    # order, account, practice, map, created, documents at
    (1, "1", 1, 7, "2024-12-01", [], "alert"),
    (2, None, 2, 7, "2024-12-01", ["2024-12-05 23:59:59"], "stored on the last day"),
    (3, "3", 2, 7, "2024-12-01", ["2024-12-06 00:00:00", None], "alert"),
    (4, "4", 2, 7, "2024-12-27", [], "due on the day itself"),
    (5, "5", 2, 8, "2024-12-01", [], "unknown insurer"),
    (6, "6", 2, None, "2024-12-01", [], "no insurance"),
    (7, "7", 2, 7, None, [], "no date"),
    (8, "8", 2, 7, "2024-12-01", ["2024-12-30 00:00:00", "2024-01-01 00:00:00"], "stored before"),
    (9, "9", 2, 7, "2024-12-01", [], "no procedure"),
    (10, "10", 2, 7, "2024-12-26", [], "alert"),
]


def test_alerts_whatever_the_batches(spark, scratch_dir):
    """Orders and documents arrive row by row in mixed order, with a restart after each."""
    insurance = spark.createDataFrame([(7, 70), (8, 80)], "id long, insurance_id long")
    insurers = spark.createDataFrame([(70,)], "insurance_id long")
    procedures = spark.createDataFrame([(n,) for n, *_ in ALERT_ORDERS if n != 9] * 2, "order_id long")
    moment = lambda text: text and dt.datetime.fromisoformat(text)
    orders = [(n, account, practice, key, moment(at)) for n, account, practice, key, at, *_ in ALERT_ORDERS]
    documents = [(n, moment(at)) for n, *_, times, _ in ALERT_ORDERS for at in times] + [(None, moment("2024-12-01"))]
    store = f"{scratch_dir}/alerts"
    for part in range(3):
        for name, rows, schema in (
            ("documents", documents, document_alerts.DOCUMENT_SCHEMA),
            ("orders", orders, document_alerts.ORDER_SCHEMA),
        ):
            spark.createDataFrame(rows[part::3] + rows[:1], schema).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/{name}")
        streams = [
            spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch_dir}/{name}")
            for name, schema in (("orders", document_alerts.ORDER_SCHEMA), ("documents", document_alerts.DOCUMENT_SCHEMA))
        ]
        for query in document_alerts.start_alert_tracking(*streams, store, f"{scratch_dir}/alert-ckpt"):
            query.awaitTermination()
    alerts = document_alerts.overdue_alerts(spark, store, insurance, insurers, procedures, dt.date(2024, 12, 31))
    due = {n: dt.date.fromisoformat(at) + dt.timedelta(4) for n, *_, at, _, why in ALERT_ORDERS if why == "alert"}
    assert sorted(map(tuple, alerts.collect())) == [(n, str(n), 1 if n == 1 else 2, day) for n, day in due.items()]
