"""Incremental document intake with Structured Streaming.

Landed files arrive as a stream of file records ``(path, modification_time,
landed_at, length, content)``: either straight from a folder through the
``binaryFile`` streaming source (:func:`landed_file_stream`), or as record
batches appended to a Parquet folder (:func:`landed_record_stream`).  Orders
arrive as a stream too, which keeps each account's latest order in a change
log (:func:`start_order_tracking`).  Each micro-batch of files drops partial
downloads, parses the names, looks up its accounts' latest orders and appends
the documents to the store.

What a batch costs depends on the batch: the paths taken so far are keyed state
of the stream, and only the looked-up accounts' part of the change log is read.
Progress and state live in the query checkpoint, so a restart neither repeats
nor skips files.  Each micro-batch writes its own ``batch_id=<n>`` folder with
overwrite, so a batch replayed after a failure replaces its earlier attempt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from medintake.functions.filenames import DOCUMENT_NAME
from medintake.functions.strings import base_name
from medintake.operators import documents as doc_ops
from medintake.operators.orders import max_order_per_account
from medintake.sources.change_log import ChangeLog, read_latest, record

FILE_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampNTZType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

STORE_COLUMNS = doc_ops.MANIFEST_COLUMNS + ["landed_at", "document"]

# The fixed schema of Spark's binaryFile source.
BINARY_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("modificationTime", T.TimestampType(), False),
        T.StructField("length", T.LongType(), False),
        T.StructField("content", T.BinaryType(), True),
    ]
)


def landed_record_stream(spark: SparkSession, records_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """File records appended as Parquet files to ``records_dir``, read as a stream."""
    reader = spark.readStream.schema(FILE_RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(records_dir)


def landed_file_stream(spark: SparkSession, folder: str, glob: str | None = None) -> DataFrame:
    """Files landing in ``folder`` (any Hadoop file system), as file records.

    Producers must move finished files into place; the source lists each
    new file once.  The landing time is the time the batch picks it up.
    Spark's file listing leaves out names starting with '_' or '.' and
    empty files; land such files through :func:`landed_record_stream`.
    """
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(folder).select(
        "path",
        F.col("modificationTime").cast("timestamp_ntz").alias("modification_time"),
        F.current_timestamp().cast("timestamp_ntz").alias("landed_at"),
        "length",
        "content",
    )


ORDER_SCHEMA = T.StructType([T.StructField("order_id", T.LongType()), T.StructField("account", T.StringType())])


def latest_orders(path: str) -> ChangeLog:
    """The change log that holds each account's latest order."""
    return ChangeLog(path, "account string, rank long")


def order_stream(spark: SparkSession, orders_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Orders appended as Parquet files to ``orders_dir``, read as a stream."""
    reader = spark.readStream.schema(ORDER_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(orders_dir)


def _start(stream: DataFrame, write_batch, checkpoint_path: str, available_now: bool, processing_time: str | None):
    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_path)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def start_order_tracking(
    stream: DataFrame,
    latest_orders_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep each account's highest order id up to date from new ``(order_id, account)`` rows."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        changed = max_order_per_account(batch).select("account", F.col("max_order_id").alias("rank"))
        record(changed, latest_orders(latest_orders_path))

    return _start(stream, write_batch, checkpoint_path, available_now, processing_time)


def finished_documents(stream: DataFrame) -> DataFrame:
    """Files with a document's name, each path once however often it lands.

    On a stream the paths seen so far are keyed state in its checkpoint.
    Partial downloads end in another suffix and are no documents yet.
    """
    return stream.where(base_name("path").rlike(DOCUMENT_NAME)).dropDuplicates(["path"])


def stored_rows(files: DataFrame, latest: DataFrame) -> DataFrame:
    """The rows to store: each file under its parsed name, with its account's latest order."""
    parsed = doc_ops.parse_document_filename(files.select("path", "landed_at", "content"), extra=["landed_at", "content"])
    orders = latest.select(F.col("account").alias("account_number"), F.col("rank").alias("max_order_id"))
    named = parsed.withColumnsRenamed({"file_name": "filename", "path": "full_path", "content": "document"})
    return named.join(orders, "account_number", "left").select(*STORE_COLUMNS)


def start_file_intake(
    stream: DataFrame,
    latest_orders_path: str,
    store_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the intake query; with ``available_now`` it stops once caught up.

    Orders that :func:`start_order_tracking` adds to ``latest_orders_path``
    while the query runs are seen by the next batch.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # The batch updates the stream's state as it is computed, so it is computed once.
        files = batch.persist()
        try:
            accounts = doc_ops.parse_document_filename(files).select(F.col("account_number").alias("account"))
            latest = read_latest(files.sparkSession, latest_orders(latest_orders_path), accounts)
            stored_rows(files, latest).write.mode("overwrite").parquet(f"{store_path}/batch_id={batch_id}")
        finally:
            files.unpersist()

    return _start(finished_documents(stream), write_batch, checkpoint_path, available_now, processing_time)


def read_intake_store(spark: SparkSession, store_path: str) -> DataFrame:
    """Stored intake rows, one per path (a replayed batch only ever lands once)."""
    stored = spark.read.parquet(store_path)
    return stored.select(*STORE_COLUMNS)
