"""Keeping risk scores current as device records and self-reports stream in.

Both inputs are read as streams and unioned into one stream of tagged rows, so
a single query with a single checkpoint orders all updates. Each micro-batch:

1. folds its records into the stored daily partial sums (``DailyStore``),
2. upserts its self-reports into the stored self-report table,
3. recomputes joined rows, rolling features and scores of every subject the
   batch touched, from that subject's stored day-level history, and replaces
   the subject's rows in the scored table.

A late record or report therefore updates its own day and the rolling features
of the rows after it. All three tables are versioned by batch id, so a replayed
batch rewrites the same versions.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitalflow.operators import daily as daily_ops
from vitalflow.operators import scoring
from vitalflow.plans import chain
from vitalflow.plans.incremental import DailyStore
from vitalflow.sources.manual import typed_manual_inputs
from vitalflow.sources.versioned import VersionedTable, by_hash

RECORD_FIELDS = ["subject_id", "type", "value", "startDate", "endDate"]
MANUAL_FIELDS = ["entry_id", "subject_id", "date", "fatigue", "soreness", "readiness", "bjj",
                 "lifting", "intensity", "note", "submitted_at"]
SCORED_OUTPUT = ["subject_id", "date", "entry_id", "risk_score", "risk_level"]


class ScoredStore:
    def __init__(self, spark: SparkSession, path: str):
        self.days = DailyStore(spark, os.path.join(path, "days"))
        self.manual = VersionedTable(spark, os.path.join(path, "manual"), by_hash("entry_id"))
        self.scored = VersionedTable(spark, os.path.join(path, "scored"), by_hash("subject_id"))

    def apply(self, records: DataFrame, manual_raw: DataFrame, version: int) -> None:
        """Fold a batch into the tables; its daily sums, reports and subjects are held meanwhile, never its records."""
        partials = daily_ops.daily_partials(records).persist()
        manual_raw = manual_raw.persist()
        manual_new = typed_manual_inputs(manual_raw)
        touched = partials.select("subject_id").unionByName(manual_new.select("subject_id")).distinct().persist()
        try:
            daily = self.days.apply(partials, version)
            manual = self.manual.upsert(manual_new, ["entry_id"], version)
            combined = chain.combined_dataset(
                daily.join(touched, "subject_id", "left_semi"),
                manual.join(touched, "subject_id", "left_semi"),
            )
            scored = scoring.add_risk_score(combined).select(*SCORED_OUTPUT)
            self.scored.upsert(scored, ["subject_id"], version, replaced=touched)
        finally:
            for held in touched, manual_raw, partials:
                held.unpersist()


def tagged_union(records: DataFrame, manual: DataFrame) -> DataFrame:
    """One stream of both inputs, each row tagged with its source."""
    r = records.select(F.lit("record").alias("source"), *RECORD_FIELDS)
    m = manual.select(F.lit("manual").alias("source"), *MANUAL_FIELDS)
    return r.unionByName(m, allowMissingColumns=True)


def start_scored_days(records: DataFrame, manual: DataFrame, store_path: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Start the query that keeps risk scores current from record and self-report streams."""
    spark = records.sparkSession
    store = ScoredStore(spark, store_path)

    def process(batch: DataFrame, batch_id: int) -> None:
        store.apply(
            batch.where(F.col("source") == "record").select(*RECORD_FIELDS),
            batch.where(F.col("source") == "manual").select(*MANUAL_FIELDS),
            batch_id,
        )

    writer = tagged_union(records, manual).writeStream \
        .option("checkpointLocation", checkpoint).foreachBatch(process)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_scores(spark: SparkSession, store_path: str) -> DataFrame:
    """The latest committed scores."""
    return VersionedTable(spark, os.path.join(store_path, "scored")).read()
