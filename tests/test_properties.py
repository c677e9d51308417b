"""Property checks: Spark column functions against str methods on generated text, and name round trips."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from medintake.functions.labels import slugify
from medintake.functions.strings import WHITESPACE_CHARS, py_strip
from medintake.operators import documents as doc_ops
from medintake.operators import text as text_ops
from medintake.plans import collection as collection_plans

ALPHABET = st.sampled_from(list("aeiouAZ_-., /[]09") + list(WHITESPACE_CHARS) + ["é", "ß", "İ", "ı", "一", "😀", "́"])
TEXTS = st.lists(st.text(alphabet=ALPHABET, max_size=40), min_size=1, max_size=30)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def expected_slug(s):
    return "_".join(re.findall("[a-z0-9]+", s.lower())) or "document"


@SETTINGS
@given(TEXTS)
def test_text_functions_follow_str_methods(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    rows = {
        r.i: r
        for r in df.select(
            "i",
            py_strip("t").alias("strip"),
            slugify("t").alias("slug"),
            text_ops.words("t").alias("words"),
            text_ops.code_points("t").alias("chars"),
        ).collect()
    }
    for i, t in enumerate(texts):
        r = rows[i]
        assert r.strip == t.strip()
        assert r.slug == expected_slug(t)
        assert r.words == t.split()
        assert r.chars == list(t)
    again = {r.i: r.s for r in spark.createDataFrame([(i, rows[i].slug) for i in rows], "i int, t string").select("i", slugify("t").alias("s")).collect()}
    assert all(again[i] == rows[i].slug for i in rows)


def test_planned_names_parse_back(spark, small_dir):
    plan = collection_plans.document_collection_plan(spark, small_dir)
    files = plan.select(F.concat(F.lit("/planned/"), F.col("file_name")).alias("path"), "account", "file_name")
    parsed = doc_ops.parse_document_filename(files.select("path")).join(
        files.select("path", "account", F.regexp_extract("file_name", r"_([0-9]+)\.pdf$", 1).alias("n")), "path"
    )
    digits = parsed.where(F.col("account").rlike("^[0-9]+$"))
    assert digits.count() > 0
    assert digits.where((F.col("account_number") != F.col("account")) | (F.col("series_number") != F.col("n"))).count() == 0


def test_lookback_bounds(spark):
    import datetime as dt

    from medintake.functions.dates import lookback_bounds_text, lookback_start

    df = spark.createDataFrame([(dt.date(2024, 3, 1),)], "d date")
    start, end = lookback_bounds_text(F.col("d"), 15)
    row = df.select(lookback_start(F.col("d"), 4).alias("s"), start.alias("a"), end.alias("b")).first()
    assert (row.s, row.a, row.b) == (dt.date(2024, 2, 26), "02/15/2024", "03/01/2024")
