"""Ingesting export uploads as they arrive.

Uploads stream in from a landing folder in upload order. Each micro-batch
validates its documents and records a status per upload; for every subject
whose newest good upload in the batch is newer than the one in use, the
subject's daily rows are replaced by those built from the new upload. Bad
uploads change nothing. The status table, the per-subject choice of upload and
the daily table are versioned by batch id, so a replayed batch is harmless and a
restarted query resumes after the last finished upload.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitalflow.operators import daily as daily_ops
from vitalflow.sources import exports
from vitalflow.sources.versioned import VersionedTable, by_hash

DOCUMENT_STREAM_SCHEMA = "doc_id bigint, subject_id bigint, file_name string, uploaded_at timestamp, body string"


class ExportStore:
    def __init__(self, spark: SparkSession, path: str):
        self.status = VersionedTable(spark, os.path.join(path, "status"), by_hash("doc_id"))
        self.chosen = VersionedTable(spark, os.path.join(path, "chosen"), by_hash("subject_id"))
        self.daily = VersionedTable(spark, os.path.join(path, "daily"), by_hash("subject_id"))

    def apply(self, documents: DataFrame, version: int) -> None:
        docs = documents.select("doc_id", "subject_id", "uploaded_at", "body")
        status = self.status.upsert(exports.ingest_status(docs), ["doc_id"], version)
        batch_status = status.join(docs.select("doc_id"), "doc_id", "left_semi")
        newest = exports.latest_good_documents(docs, batch_status) \
            .select("doc_id", "subject_id", "uploaded_at")
        prev = self.chosen.read(below=version)
        if prev is not None:
            p = prev.select("subject_id", F.struct("uploaded_at", "doc_id").alias("held"))
            newest = newest.join(p, "subject_id", "left") \
                .where(F.col("held").isNull() | (F.struct("uploaded_at", "doc_id") > F.col("held"))) \
                .drop("held")
        newest = self.chosen.upsert(newest, ["subject_id"], version) \
            .join(newest.select("doc_id"), "doc_id", "left_semi")
        records = exports.export_records(docs.join(newest.select("doc_id"), "doc_id", "left_semi"))
        self.daily.upsert(daily_ops.daily_metrics(records), ["subject_id"], version,
                          replaced=newest.select("subject_id"))


def start_export_ingest(documents: DataFrame, store_path: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Start the query that validates uploads as they arrive and maintains the daily table."""
    store = ExportStore(documents.sparkSession, store_path)

    def process(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            store.apply(batch, batch_id)
        finally:
            batch.unpersist()

    writer = documents.writeStream.option("checkpointLocation", checkpoint).foreachBatch(process)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_daily(spark: SparkSession, store_path: str) -> DataFrame | None:
    """The latest committed daily table built from uploads, or None before the first batch."""
    return VersionedTable(spark, os.path.join(store_path, "daily")).read()
