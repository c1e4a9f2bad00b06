"""Keeping the daily table and per-type counts current as records arrive.

Records are read with Structured Streaming from a landing folder of Parquet
files in arrival order. The daily partial sums are a streaming aggregation in
``update`` mode with no watermark: a record arriving months after its day still
updates that day, and the state store holds one partial row per subject-day.
Each micro-batch's updated days are upserted into a versioned table under the
batch id, so replaying a batch after a failure writes the same version again.
Resuming from the checkpoint neither loses nor double-counts rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitalflow.constants import DAY_KEY
from vitalflow.operators import daily as daily_ops
from vitalflow.sources.versioned import VersionedTable, by_hash, by_month

RECORD_STREAM_SCHEMA = (
    "subject_id bigint, type string, sourceName string, unit string, creationDate string, "
    "startDate string, endDate string, value string, device string, ingested_at timestamp"
)


def read_landing(spark: SparkSession, folder: str, schema: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream over Parquet files landing in ``folder``, oldest first.

    A micro-batch takes all files that have landed, or at most ``files_per_batch``.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _run(writer, available_now: bool) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def start_daily_metrics(records: DataFrame, table_path: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Maintain the daily table at ``table_path`` from a stream of records."""
    spark = records.sparkSession
    table = VersionedTable(spark, table_path, by_month("date"))
    partials = daily_ops.daily_partials(records)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.upsert(daily_ops.finish_daily(batch), DAY_KEY, batch_id)

    writer = (partials.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(upsert))
    return _run(writer, available_now)


def start_record_type_counts(records: DataFrame, table_path: str, checkpoint: str,
                             available_now: bool = True) -> StreamingQuery:
    """Maintain running record counts per exact type text (null type its own row)."""
    spark = records.sparkSession
    table = VersionedTable(spark, table_path, by_hash("type"))
    counts = records.groupBy("type").agg(F.count(F.lit(1)).alias("records"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch, ["type"], batch_id)

    writer = (counts.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(upsert))
    return _run(writer, available_now)


def current_table(spark: SparkSession, table_path: str, schema: str) -> DataFrame:
    """The latest committed version of a stream's table, or an empty table."""
    df = VersionedTable(spark, table_path).read()
    return df if df is not None else spark.createDataFrame([], schema)
