"""Prior authorisation: how often payers asked for it, and which orders will need it.

Payers' answers (``order_id, auth_required``: 1 needed, 0 not needed, null
still open) are joined to what an order says before it is sent: its procedure
codes, its insurer and the documents collected for it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medintake.functions.strings import py_strip
from medintake.sources.tables import materialize, session_folder

#: Slots of the hashed procedure codes and payer attributes.
SLOTS = 1 << 14

#: One order in so many is held out to measure the model.
HOLD_OUT = 5


def order_payers(orders: DataFrame, insurance: DataFrame, insurers: DataFrame) -> DataFrame:
    """Orders with the insurer of their insurance map; orders without one are left out."""
    maps = insurance.select(F.col("id").alias("insurance_map_id"), "insurance_id")
    payers = insurers.select("insurance_id", "payer_name", "payer_type")
    return orders.select("order_id", "insurance_map_id").join(maps, "insurance_map_id").join(payers, "insurance_id")


def prior_auth_rates(
    orders: DataFrame, procedures: DataFrame, insurance: DataFrame, insurers: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Per insurer and procedure code: decided orders, and how many of them needed authorisation."""
    decided = outcomes.where(F.col("auth_required").isin(0, 1)).select("order_id", "auth_required")
    codes = procedures.where(F.col("cpt_code").isNotNull()).select("order_id", "cpt_code").distinct()
    rows = order_payers(orders, insurance, insurers).join(decided, "order_id").join(codes, "order_id")
    counted = rows.groupBy("insurance_id", "cpt_code", "payer_name").agg(
        F.count("*").alias("orders"), F.sum("auth_required").cast("long").alias("required")
    )
    return counted.withColumn("rate", F.col("required") / F.col("orders"))


def order_features(
    orders: DataFrame, procedures: DataFrame, insurance: DataFrame, insurers: DataFrame, documents: DataFrame
) -> DataFrame:
    """Every order with ``traits`` (its procedure codes and payer type) and how many ``documents`` it has."""
    codes = procedures.where(F.col("cpt_code").isNotNull()).groupBy("order_id").agg(
        F.transform(F.collect_set(py_strip(F.col("cpt_code"))), lambda c: F.concat(F.lit("cpt "), c)).alias("codes")
    )
    stored = documents.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.count("*").alias("documents"))
    payers = order_payers(orders, insurance, insurers).select(
        "order_id", F.concat(F.lit("payer "), F.coalesce("payer_type", F.lit(""))).alias("payer")
    )
    joined = orders.select("order_id").join(codes, "order_id", "left").join(payers, "order_id", "left")
    joined = joined.join(stored, "order_id", "left")
    return joined.select(
        "order_id",
        F.concat(F.coalesce("codes", F.array().cast("array<string>")), F.array(F.coalesce("payer", F.lit("no payer")))).alias("traits"),
        F.coalesce("documents", F.lit(0)).cast("double").alias("documents"),
    )


def prior_auth_prediction(
    orders: DataFrame,
    procedures: DataFrame,
    insurance: DataFrame,
    insurers: DataFrame,
    documents: DataFrame,
    outcomes: DataFrame,
) -> DataFrame:
    """Every order with the ``probability`` that it needs authorisation.

    A logistic regression learns from the orders that payers have answered,
    less the held-out ones.  ``auth_required`` is the payer's answer, null
    while there is none, and ``split`` says what the order was used for:
    ``train``, ``held_out`` or ``open``.  Without answers there is nothing to
    learn from, and the probability is null.
    """
    answers = outcomes.where(F.col("auth_required").isin(0, 1)).select("order_id", "auth_required")
    held_out = F.pmod(F.xxhash64("order_id"), F.lit(HOLD_OUT)) == 0
    split = F.when(F.col("auth_required").isNull(), "open").when(held_out, "held_out").otherwise("train")
    features = order_features(orders, procedures, insurance, insurers, documents)
    # The optimiser passes over the rows many times, so the joins are done once.
    data = materialize(features.join(answers, "order_id", "left").withColumn("split", split), "prior-auth-features")
    train = data.where(F.col("split") == "train")
    if train.isEmpty():
        scored = data.withColumn("chance", F.lit(None).cast("double"))
    else:
        stages = [
            HashingTF(inputCol="traits", outputCol="hashed", numFeatures=SLOTS, binary=True),
            VectorAssembler(inputCols=["hashed", "documents"], outputCol="features"),
            LogisticRegression(labelCol="auth_required", maxIter=25, regParam=0.001),
        ]
        # A fitted model holds the session through its training summary, and a session that has observed
        # metrics cannot travel to the tasks. A stored model has no summary.
        folder = session_folder(data.sparkSession, "prior-auth-model")
        Pipeline(stages=stages).fit(train).write().overwrite().save(folder)
        scored = PipelineModel.load(folder).transform(data).withColumn("chance", vector_to_array("probability")[1])
    return scored.select(
        "order_id",
        F.col("chance").alias("probability"),
        (F.col("chance") >= 0.5).alias("needs_prior_auth"),
        "auth_required",
        "split",
    )
