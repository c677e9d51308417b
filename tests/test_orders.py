"""Order and worklist queries against DuckDB restatements, plus hand-built cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import types as T

from medintake.operators import orders as ops
from medintake.plans import orders as plans
from tests.compare import assert_same

CASES = [
    ("missing_document_worklist", plans.MISSING_DOCUMENT_WORKLIST_SQL),
    ("recent_orders_filter", plans.RECENT_ORDERS_SQL),
    ("insured_orders_join", plans.INSURED_ORDERS_SQL),
    ("orders_without_documents", plans.ORDERS_WITHOUT_DOCUMENTS_SQL),
    ("normalize_accounts", plans.NORMALIZE_ACCOUNTS_SQL),
    ("distinct_accounts", plans.DISTINCT_ACCOUNTS_SQL),
    ("max_order_per_account", plans.MAX_ORDER_PER_ACCOUNT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_restatement_small(spark, small_dir, name, sql):
    assert_same(getattr(plans, name)(spark, small_dir), sql, small_dir)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_restatement_odd(spark, odd_dir, name, sql):
    assert_same(getattr(plans, name)(spark, odd_dir), sql, odd_dir)


ORDER_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("account", T.StringType()),
        T.StructField("insurance_map_id", T.LongType()),
        T.StructField("practice_id", T.IntegerType()),
        T.StructField("creation_date", T.TimestampNTZType()),
        T.StructField("created_by", T.StringType()),
        T.StructField("order_status", T.StringType()),
    ]
)


def _orders(spark, rows):
    return spark.createDataFrame(rows, ORDER_SCHEMA)


def test_worklist_hand_case(spark):
    day = dt.datetime(2024, 12, 27)
    orders = _orders(
        spark,
        [
            (1, " 007\t", 10, 2113, day, None, None),  # qualifies; trimmed to '007'
            (2, "7", 10, 2113, day, None, None),  # '7' is not '007'
            (3, "8", 10, 2113, day - dt.timedelta(seconds=1), None, None),  # one second too early
            (4, "9", 10, 2114, day, None, None),  # other practice
            (5, "10", 11, 2113, day, None, None),  # insurer unknown
            (6, "11", 10, 2113, day, None, None),  # has a document
            (7, "12", 10, 2113, day, None, None),  # no procedure
            (8, " ", 10, 2113, dt.datetime(2025, 3, 1), None, None),  # after as_of, blank account kept as ''
            (9, None, 10, 2113, day, None, None),  # null account dropped
            (10, "007", 10, 2113, None, None, None),  # null date never qualifies
        ],
    )
    insurance = spark.createDataFrame([(10, 100), (11, 999)], "id long, insurance_id long")
    insurers = spark.createDataFrame([(100, "P", None, 0)], "insurance_id long, payer_name string, payer_type string, is_active int")
    procedures = spark.createDataFrame(
        [(o, "99213", None, 1) for o in (1, 1, 2, 3, 4, 5, 6, 8, 9, 10)], "order_id long, cpt_code string, modifier string, units int"
    )
    documents = spark.createDataFrame([(1, 6), (2, None)], "document_id long, order_id long")
    got = sorted(r.account for r in ops.missing_document_worklist(orders, insurance, insurers, procedures, documents).collect())
    assert got == ["", "007", "7"]


def test_recent_filter_pushes_predicates_to_scan(spark, small_dir):
    plan = plans.recent_orders_filter(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(practice_id), IsNotNull(creation_date), EqualTo(practice_id,2113)" in plan


def test_max_order_keeps_accounts_as_stored(spark):
    orders = _orders(spark, [(1, "100017", 1, 1, None, None, None), (5, " 100017 ", 1, 1, None, None, None), (3, "100017", 1, 1, None, None, None)])
    got = {r.account: (r.max_order_id, r.orders) for r in ops.max_order_per_account(orders).collect()}
    assert got == {"100017": (3, 2), " 100017 ": (5, 1)}
