"""Alerts for orders that left the collection worklist without a document.

Orders and stored documents arrive as two streams, in any order.  Each keeps a
change log by order: what the order says, and when its first document was
stored.  A micro-batch writes only the orders that it touches, and writing a
row again changes nothing, so stops, restarts and repeated batches neither
lose an alert nor repeat it.  The alerts are read from the two logs, because a
document that arrives late can still have been stored in time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from medintake.operators.orders import DEFAULT_AS_OF, DEFAULT_LOOKBACK_DAYS, known_insurance_maps
from medintake.sources.change_log import ChangeLog, read_latest, record

ORDER_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("account", T.StringType()),
        T.StructField("practice_id", T.IntegerType()),
        T.StructField("insurance_map_id", T.LongType()),
        T.StructField("creation_date", T.TimestampNTZType()),
    ]
)
DOCUMENT_SCHEMA = T.StructType(
    [T.StructField("order_id", T.LongType()), T.StructField("update_time", T.TimestampNTZType())]
)


def _orders(store: str) -> ChangeLog:
    columns = "order_id long, rank long, account string, practice_id int, insurance_map_id long, created date"
    return ChangeLog(f"{store}/orders", columns)


def _documents(store: str) -> ChangeLog:
    """The earliest document has the greatest rank."""
    return ChangeLog(f"{store}/documents", "order_id long, rank long, stored date")


def start_alert_tracking(
    orders: DataFrame, documents: DataFrame, store: str, checkpoint_path: str, available_now: bool = True
) -> list[StreamingQuery]:
    """Start following both streams; with ``available_now`` they stop once caught up."""

    def note_orders(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("order_id").isNotNull() & F.col("creation_date").isNotNull())
        created = F.col("creation_date").cast("date").alias("created")
        rows = rows.select("order_id", F.lit(0).cast("long").alias("rank"), "account", "practice_id", "insurance_map_id", created)
        record(rows, _orders(store))

    def note_documents(batch: DataFrame, batch_id: int) -> None:
        stored = F.col("update_time").cast("date")
        rows = batch.where(F.col("order_id").isNotNull() & stored.isNotNull())
        rank = (-F.unix_date(stored)).cast("long").alias("rank")
        record(rows.select("order_id", rank, stored.alias("stored")), _documents(store))

    queries = []
    for name, stream, note in (("orders", orders, note_orders), ("documents", documents, note_documents)):
        writer = stream.writeStream.foreachBatch(note).option("checkpointLocation", f"{checkpoint_path}/{name}")
        queries.append((writer.trigger(availableNow=True) if available_now else writer).start())
    return queries


def overdue_alerts(
    spark: SparkSession,
    store: str,
    insurance: DataFrame,
    insurers: DataFrame,
    procedures: DataFrame,
    as_of: dt.date = DEFAULT_AS_OF,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
) -> DataFrame:
    """Orders due before ``as_of`` that had no document by then: ``order_id, account, practice_id, due_date``.

    An order is due ``lookback_days`` after its creation, when the worklist
    stops looking at it.  As there, it needs a known insurer and a procedure.
    """
    due = F.date_add("created", lookback_days).alias("due_date")
    orders = read_latest(spark, _orders(store)).select("order_id", "account", "practice_id", "insurance_map_id", due)
    stored = read_latest(spark, _documents(store)).select(F.col("order_id").alias("document_order"), "stored")
    in_time = (F.col("order_id") == F.col("document_order")) & (F.col("stored") <= F.col("due_date"))
    return (
        orders.where(F.col("due_date") < F.lit(as_of))
        .join(known_insurance_maps(insurance, insurers), "insurance_map_id", "left_semi")
        .join(procedures.select("order_id"), "order_id", "left_semi")
        .join(stored, in_time, "left_anti")
        .select("order_id", "account", "practice_id", "due_date")
    )
