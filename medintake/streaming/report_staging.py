"""Incremental claim-report staging with Structured Streaming.

Report grids arrive as Parquet files of ``(source_file, rownumber, c0..c14)``
rows, each landed file holding whole reports.  Every micro-batch is
flattened, audited and staged; a report's rows replace its earlier ones, so a
replayed batch or a re-delivered report leaves one copy of its rows.  The checkpoint keeps the
set of files already processed across stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from medintake.operators import reports as report_ops
from medintake.operators import staging as staging_ops

GRID_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType()), T.StructField("rownumber", T.LongType())]
    + [T.StructField(f"c{i}", T.StringType()) for i in range(15)]
)


def report_grid_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(GRID_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def stage_report_batch(batch: DataFrame, staging_path: str, audit_path: str, batch_id: int) -> None:
    """Flatten, audit and stage the whole reports of one micro-batch."""
    audit = report_ops.extraction_audit(batch).withColumn("batch_id", F.lit(batch_id))
    audit.write.mode("overwrite").parquet(f"{audit_path}/batch_id={batch_id}")
    context = report_ops.report_context(batch).persist()
    try:
        flat = report_ops.flatten_claim_report(context)
        staging_ops.load_files(staging_ops.to_staging_rows(flat), batch.select("source_file"), staging_path)
    finally:
        context.unpersist()


def start_report_staging(
    stream: DataFrame,
    staging_path: str,
    audit_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        stage_report_batch(batch, staging_path, audit_path, batch_id)

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_path)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_staged(spark: SparkSession, staging_path: str) -> DataFrame:
    return staging_ops.read_staging(spark, staging_path)
