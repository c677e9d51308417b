"""Runnable prior-authorisation jobs over the order tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from medintake.operators import prior_auth as ops
from medintake.sources.tables import read_table


def _tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, name) for name in names]


def prior_auth_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each order needs prior authorisation, from procedures, insurer and documents."""
    names = ("patient_orders", "order_procedures", "patient_insurance", "insurers", "order_documents", "prior_auth_outcomes")
    return ops.prior_auth_prediction(*_tables(spark, tables_dir, *names))


def prior_auth_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often orders needed prior authorisation, for each insurer and procedure code."""
    names = ("patient_orders", "order_procedures", "patient_insurance", "insurers", "prior_auth_outcomes")
    return ops.prior_auth_rates(*_tables(spark, tables_dir, *names)).select(
        "insurance_id", "cpt_code", "payer_name", "orders", "required", "rate"
    )


PRIOR_AUTH_RATES_SQL = """
SELECT insurance_id, cpt_code, payer_name, count(*) AS orders, CAST(sum(auth_required) AS BIGINT) AS required,
  avg(auth_required) AS rate
FROM prior_auth_outcomes a JOIN patient_orders o USING (order_id)
JOIN patient_insurance m ON m.id = o.insurance_map_id JOIN insurers i USING (insurance_id)
JOIN (SELECT DISTINCT order_id, cpt_code FROM order_procedures WHERE cpt_code IS NOT NULL) p USING (order_id)
WHERE auth_required IS NOT NULL
GROUP BY ALL
"""
