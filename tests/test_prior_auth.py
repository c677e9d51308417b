"""Prior authorisation: rates by hand, held-out accuracy, and a planted rule."""

from __future__ import annotations

from pyspark.sql import Observation
from pyspark.sql import functions as F

from medintake.operators import prior_auth as ops
from medintake.plans import prior_auth as plans
from tests.compare import assert_same, spark_rows


def test_rates_match_restatement(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        assert_same(plans.prior_auth_rates(spark, folder), plans.PRIOR_AUTH_RATES_SQL, folder)


def test_rates_by_hand(spark):
    # Made-up orders: 1 repeats a code, 2 has another answer, 3 is still open, 4 has no insurer.
    orders = spark.createDataFrame([(1, 7), (2, 7), (3, 7), (4, None)], "order_id long, insurance_map_id long")
    procedures = spark.createDataFrame(
        [(1, "A"), (1, "A"), (1, "B"), (2, "A"), (2, None), (3, "A"), (4, "A")], "order_id long, cpt_code string"
    )
    insurance = spark.createDataFrame([(7, 70)], "id long, insurance_id long")
    insurers = spark.createDataFrame([(70, "Payer", "Commercial")], "insurance_id long, payer_name string, payer_type string")
    outcomes = spark.createDataFrame([(1, 1), (2, 0), (3, None), (4, 1), (9, 1)], "order_id long, auth_required int")
    rates = ops.prior_auth_rates(orders, procedures, insurance, insurers, outcomes)
    assert spark_rows(rates.select("cpt_code", "orders", "required", "rate")) == [("A", 2, 1, 0.5), ("B", 1, 1, 1.0)]


def test_prediction_beats_one_answer_for_all(spark, mid_dir):
    scored = plans.prior_auth_prediction(spark, mid_dir).persist()
    orders = spark.read.parquet(f"{mid_dir}/patient_orders.parquet")
    assert scored.count() == orders.count() == scored.select("order_id").distinct().count()
    held = scored.where("split = 'held_out'")
    truth = F.col("auth_required") == 1
    right, needed, n = held.agg(
        F.count_if(F.col("needs_prior_auth") == truth), F.count_if(truth), F.count("*")
    ).first()
    assert right / n > max(needed, n - needed) / n + 0.1
    assert held.select("needs_prior_auth").distinct().count() == 2
    scored.unpersist()


def test_prediction_after_observed_metrics(spark, small_dir):
    seen = Observation()
    spark.range(3).observe(seen, F.count("*").alias("n")).collect()
    assert seen.get == {"n": 3}
    scored = plans.prior_auth_prediction(spark, small_dir)
    assert scored.where("probability between 0 and 1").count() == scored.count() > 0


def test_no_answers_yet(spark, small_dir):
    names = ("patient_orders", "order_procedures", "patient_insurance", "insurers", "order_documents", "prior_auth_outcomes")
    *tables, outcomes = (spark.read.parquet(f"{small_dir}/{name}.parquet") for name in names)
    scored = ops.prior_auth_prediction(*tables, outcomes.limit(0))
    assert scored.where("probability is null and split = 'open'").count() == tables[0].count()
