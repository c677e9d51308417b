"""Spec-driven feeds: restatements, parsing with the csv module, column mapping rules."""

from __future__ import annotations

import csv
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from medintake.operators import feeds as ops
from medintake.plans import feeds as plans
from tests.compare import assert_same, spark_rows


@pytest.mark.parametrize("name", ["spec_validation", "stringify_nullify"])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_restatement(spark, request, name, which):
    d = request.getfixturevalue(which)
    assert_same(getattr(plans, name)(spark, d), getattr(plans, name.upper() + "_SQL"), d)


def _py_int(s):
    if s is None or not re.fullmatch(r"[+-]?[0-9]+", s):
        return None
    v = int(s)
    return v if -(2**31) <= v < 2**31 else None


def _expected(d, spec, glob, delimiter, header):
    specs = sorted((r for r in pq.read_table(f"{d}/column_specs.parquet").to_pylist() if r["spec_name"] == spec), key=lambda r: r["column_order"])
    types = [r["datatype"] for r in specs]
    by_file = {}
    for r in pq.read_table(f"{d}/feed_lines.parquet").to_pylist():
        if re.fullmatch(glob, r["file_name"]):
            by_file.setdefault(r["file_name"], []).append(r)
    out = []
    for lines in by_file.values():
        lines = [(r["line"][:-1] if r["line"].endswith("\r") else r["line"]) for r in sorted(lines, key=lambda r: r["line_number"])]
        lines = [x for x in lines if x != ""]
        if header:
            lines = lines[1:]
        for line in lines:
            fields = next(csv.reader([line], delimiter=delimiter, quotechar='"', doublequote=True))
            fields = (fields + [None] * len(types))[: len(types)]
            fields = [None if f == "" else f for f in fields]
            out.append(tuple(_py_int(f) if t == "IntegerType" else f for f, t in zip(fields, types)))
    return sorted(out, key=lambda r: tuple((x is None, repr(x)) for x in r))


@pytest.mark.parametrize("which", ["small_dir", "mid_dir", "odd_dir"])
def test_demographics_against_csv_module(spark, request, which):
    d = request.getfixturevalue(which)
    assert spark_rows(plans.csv_spec_scan(spark, d)) == _expected(d, "demographics", r"demographics_.*\.txt", "|", False)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_eligibility_with_header_and_quotes(spark, request, which):
    d = request.getfixturevalue(which)
    got = plans.csv_spec_scan(spark, d, "eligibility", ",", True, "eligibility_*.csv")
    assert spark_rows(got) == _expected(d, "eligibility", r"eligibility_.*\.csv", ",", True)


def test_mapping_swaps_drops_and_keeps(spark, small_dir):
    mapped = plans.map_columns_spec(spark, small_dir)
    assert mapped.columns == ["last_name", "account", "first_name", "ZipCode", "VisitCount"]
    raw = plans.csv_spec_scan(spark, small_dir)
    assert spark_rows(mapped) == spark_rows(raw.select("account", "last_name", "first_name", "zip", "visits"))


def test_mapping_rejects_collisions_and_ignores_unknown(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    assert ops.map_columns(df, {"a": "b", "b": "a", "zzz": "q"}).columns == ["b", "a"]
    with pytest.raises(ValueError):
        ops.map_columns(df, {"a": "c", "b": "c"})


def test_unsupported_type_fails_before_reading(spark, small_dir):
    specs = spark.read.parquet(f"{small_dir}/column_specs.parquet")
    with pytest.raises(ops.UnsupportedSpecType):
        ops.csv_spec_scan(None, specs, "legacy")


def test_stringify_forms(spark):
    import datetime as dt

    df = spark.createDataFrame(
        [(1, "", "\t", dt.datetime(2024, 1, 2, 3, 4, 5), True), (2, None, "x", dt.datetime(2024, 1, 2, 3, 4, 5, 120), False)],
        "a long, b string, c string, d timestamp_ntz, e boolean",
    )
    rows = [tuple(r) for r in ops.stringify_nullify(df).orderBy("a").collect()]
    assert rows == [("1", None, "\t", "2024-01-02 03:04:05", "True"), ("2", None, "x", "2024-01-02 03:04:05.000120", "False")]


def test_line_ends_and_odd_integers(spark):
    lines = spark.createDataFrame([("f", 1, "12\r\r"), ("f", 2, "12\r"), ("f", 3, "13\n")], "file_name string, line_number long, line string")
    schema = T.StructType([T.StructField("n", T.IntegerType())])
    texts = lines.select(ops.typed_field(schema[0], F.col("line"))).collect()
    assert [r.n for r in texts] == [None, None, None]
    assert [r.n for r in ops.parse_lines(lines.filter("line_number = 2"), schema, "|").collect()] == [12]


def test_timestamps_keep_their_clock_time(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = spark.sql("SELECT timestamp_ntz'2024-03-10 02:30:00' AS a, timestamp_ntz'2024-03-10 02:30:00.5' AS b")
        assert tuple(ops.stringify_nullify(rows).first()) == ("2024-03-10 02:30:00", "2024-03-10 02:30:00.500000")
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_lines_that_break_their_spec(spark):
    # Made-up feed lines, one for each fault and some sound ones.
    columns = [ops.SpecColumn(1, "name", "StringType", False, "name"), ops.SpecColumn(2, "age", "IntegerType", True, "age")]
    cases = {
        "a|1": None, "a|": None, '"a|b"|2\r': None, '"say ""hi"""|+3': None, 'a"b|4': None, "": None, "\r": None,
        '"a|1': ("bad_quote", None), '"a"b|1': ("bad_quote", None), '"a""|1': ("bad_quote", None),
        "a": ("field_count", None), "a|1|": ("field_count", None), "|1": ("missing", "name"), '""|x': ("missing", "name"),
        "a| 1": ("not_integer", "age"), "a|2147483648": ("not_integer", "age"), "a|1\r\r": ("not_integer", "age"),
    }
    lines = spark.createDataFrame([("f", i + 2, line) for i, line in enumerate(cases)], "file_name string, line_number long, line string")
    checked = ops.check_lines(lines, columns, "|", header=True)
    got = {r.line: (r.reason, r.columnname) for r in checked.collect() if r.reason}
    assert got == {line: fault for line, fault in cases.items() if fault}
    loaded = [tuple(r) for r in ops.table_rows(checked, columns).collect()]
    assert sorted(loaded, key=str) == sorted([("a", 1), ("a", None), ("a|b", 2), ('say "hi"', 3), ('a"b', 4)], key=str)


def test_every_line_is_loaded_or_set_aside(spark, small_dir, scratch_dir):
    bad = plans.feed_load_quarantine(spark, small_dir, scratch_dir)
    loaded = sum(spark.read.parquet(f"{scratch_dir}/{spec}").count() for spec in plans.FEEDS)
    lines = spark.read.parquet(f"{small_dir}/feed_lines.parquet")
    text = F.regexp_replace("line", r"\r\z", "")
    header = F.col("file_name").startswith("eligibility_") & (F.col("line_number") == 1)
    known = F.col("file_name").rlike(r"^(eligibility_.*\.csv|demographics_.*\.txt)$")
    assert loaded + bad.count() == lines.where(known & ~header & (text != "")).count()
    assert bad.count() > 0
