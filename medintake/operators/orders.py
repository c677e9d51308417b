"""Order, insurance and document relations: filters, joins and per-account rollups.

These operators build the intake worklist: accounts of one practice whose
recent orders are insured, carry a procedure and still have no stored
document.  All joins are equality joins expressed as semi or anti joins
where only existence matters, so no join multiplies rows and Catalyst can
choose broadcast or sort-merge joins by size.  Per-account rollups are hash
aggregates with map-side partial aggregation, so a hot account is combined
before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medintake.functions.filenames import account_number
from medintake.functions.strings import base_name, py_strip

DEFAULT_PRACTICE_ID = 2113
DEFAULT_LOOKBACK_DAYS = 4
DEFAULT_AS_OF = dt.date(2024, 12, 31)

ORDER_COLUMNS = [
    "order_id", "account", "insurance_map_id", "practice_id",
    "creation_date", "created_by", "order_status",
]


def lookback_start(as_of: dt.date, lookback_days: int) -> dt.date:
    """First qualifying day: ``as_of`` minus ``lookback_days`` days."""
    return as_of - dt.timedelta(days=lookback_days)


def recent_orders_filter(
    orders: DataFrame,
    practice_id: int = DEFAULT_PRACTICE_ID,
    as_of: dt.date = DEFAULT_AS_OF,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
) -> DataFrame:
    """Orders of one practice created on or after ``as_of - lookback_days``.

    There is no upper bound, so orders dated after ``as_of`` stay.  The date
    test is written against the raw timestamp (midnight of the first day), so
    both predicates reach the Parquet scan as pushed filters.
    """
    start = F.lit(lookback_start(as_of, lookback_days)).cast("timestamp_ntz")
    return orders.where(
        (F.col("practice_id") == F.lit(practice_id))
        & (F.col("creation_date") >= start)
    )


def known_insurance_maps(insurance: DataFrame, insurers: DataFrame) -> DataFrame:
    """Insurance map ids whose insurer exists (activity does not matter)."""
    payers = insurers.select("insurance_id")
    return (
        insurance.select(F.col("id").alias("insurance_map_id"), "insurance_id")
        .join(payers, "insurance_id", "left_semi")
        .select("insurance_map_id")
    )


def insured_orders_join(
    orders: DataFrame,
    insurance: DataFrame,
    insurers: DataFrame,
    procedures: DataFrame,
) -> DataFrame:
    """Orders linked to insurance map, insurer and each of their procedures.

    Inner equality joins throughout; null keys match nothing and repeated
    procedure rows repeat the output row.
    """
    maps = insurance.select(F.col("id").alias("insurance_map_id"), "insurance_id")
    payers = insurers.select("insurance_id", "payer_name")
    procs = procedures.select("order_id", "cpt_code")
    return (
        orders.select("order_id", "account", "practice_id", "creation_date", "insurance_map_id")
        .join(maps, "insurance_map_id")
        .join(payers, "insurance_id")
        .join(procs, "order_id")
        .select(
            "order_id", "account", "practice_id", "creation_date",
            "insurance_map_id", "insurance_id", "payer_name", "cpt_code",
        )
    )


def insurer_accounts(orders: DataFrame, insurance: DataFrame, insurers: DataFrame) -> DataFrame:
    """Each pair of an insurer and an account with an order that leads to it, once; no empty accounts."""
    maps = insurance.select(F.col("id").alias("insurance_map_id"), "insurance_id")
    pairs = orders.select("insurance_map_id", py_strip("account").alias("account")).where(F.col("account") != "")
    return (
        pairs.distinct()
        .join(maps, "insurance_map_id")
        .join(insurers.select("insurance_id"), "insurance_id", "left_semi")
        .select("insurance_id", "account")
        .distinct()
    )


def misfiled_documents(documents: DataFrame, orders: DataFrame) -> DataFrame:
    """Stored documents whose file name carries another account than their order has.

    ``correct_order_id`` is the latest order of the account in the file name,
    or null.  Documents are left out where one of the two accounts is unknown.
    """
    accounts = orders.where(F.col("account").isNotNull()).select("order_id", py_strip("account").alias("account"))
    name = base_name("documentpath")
    named = documents.select("document_id", "order_id", "documentpath", account_number(name).alias("file_account"))
    misfiled = (
        named.where(F.col("file_account").isNotNull())
        .join(accounts.withColumnRenamed("account", "order_account"), "order_id")
        .where(F.col("file_account") != F.col("order_account"))
    )
    latest = accounts.groupBy(F.col("account").alias("file_account")).agg(F.max("order_id").alias("correct_order_id"))
    return misfiled.join(latest, "file_account", "left").select(
        "document_id", "order_id", "documentpath", "order_account", "file_account", "correct_order_id"
    )


def orders_without_documents(orders: DataFrame, documents: DataFrame) -> DataFrame:
    """Orders for which no stored document has the same order id (anti join)."""
    docs = documents.select("order_id").where(F.col("order_id").isNotNull())
    return orders.select("order_id", "account").join(docs, "order_id", "left_anti")


def normalize_accounts(orders: DataFrame) -> DataFrame:
    """``(order_id, account_clean)``: non-null accounts with outer white space removed."""
    return orders.where(F.col("account").isNotNull()).select(
        "order_id", py_strip("account").alias("account_clean")
    )


def distinct_accounts(orders: DataFrame) -> DataFrame:
    """Each cleaned account with its smallest order id and its order count."""
    return (
        normalize_accounts(orders)
        .groupBy(F.col("account_clean").alias("account"))
        .agg(
            F.min("order_id").alias("first_order_id"),
            F.count(F.lit(1)).alias("orders"),
        )
    )


def max_order_per_account(orders: DataFrame) -> DataFrame:
    """Highest order id per account as stored (no trimming), with the order count."""
    return (
        orders.where(F.col("account").isNotNull())
        .groupBy("account")
        .agg(F.max("order_id").alias("max_order_id"), F.count(F.lit(1)).alias("orders"))
    )


def orders_for_accounts(orders: DataFrame, accounts: DataFrame, account_col: str = "account_number") -> DataFrame:
    """Orders whose account equals one of ``accounts`` exactly (a semi join).

    A semi join never repeats an order, however many times an account is
    named, and needs no driver-side list of keys.
    """
    keys = accounts.select(F.col(account_col).alias("account")).where(F.col("account").isNotNull())
    return orders.select("order_id", "account").join(keys, "account", "left_semi").select("order_id", "account")


def missing_document_worklist(
    orders: DataFrame,
    insurance: DataFrame,
    insurers: DataFrame,
    procedures: DataFrame,
    documents: DataFrame,
    practice_id: int = DEFAULT_PRACTICE_ID,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
    as_of: dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    """Accounts with a recent, insured order that has a procedure and no document.

    The recent-order filter runs first (pushed into the scan); the insurer,
    procedure and document tests are semi/anti joins, so an order with many
    procedures is never repeated.  Accounts are trimmed of white space and
    deduplicated; ``''`` is kept as an account.
    """
    recent = recent_orders_filter(orders, practice_id, as_of, lookback_days).select(
        "order_id", "account", "insurance_map_id"
    )
    qualifying = (
        recent.join(known_insurance_maps(insurance, insurers), "insurance_map_id", "left_semi")
        .join(procedures.select("order_id"), "order_id", "left_semi")
        .join(documents.select("order_id").where(F.col("order_id").isNotNull()), "order_id", "left_anti")
    )
    return (
        qualifying.where(F.col("account").isNotNull())
        .select(py_strip("account").alias("account"))
        .distinct()
    )
