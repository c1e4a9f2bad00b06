"""Streams and the incremental refresh end at the batch result, also after a stop and restart."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from vitalflow.operators import daily as daily_ops
from vitalflow.operators import scoring
from vitalflow.plans import chain, incremental
from vitalflow.sources import exports, tables
from vitalflow.sources.manual import typed_manual_inputs
from vitalflow.sources.versioned import VersionedTable
from vitalflow.streaming import daily as stream_daily
from vitalflow.streaming import exports as stream_exports
from vitalflow.streaming import scored as stream_scored

from .compare import assert_same_rows

MANUAL_SCHEMA = (
    "entry_id bigint, subject_id bigint, date string, fatigue int, soreness int, readiness int, "
    "bjj int, lifting int, intensity int, note string, submitted_at timestamp"
)
DOC_SCHEMA = "doc_id bigint, subject_id bigint, file_name string, uploaded_at timestamp, body string"


def land(df, order_col, folder, slices, first, last):
    """Write arrival slices ``first..last-1`` of ``df`` as one file each, oldest first."""
    epoch = F.unix_micros(order_col)
    lo, hi = df.agg(F.min(epoch), F.max(epoch)).first()
    sliced = df.withColumn("s", F.least(F.floor((epoch - lo) * slices / max(hi - lo, 1)), F.lit(slices - 1)))
    for i in range(first, last):
        sliced.where(F.col("s") == i).drop("s").coalesce(1).write.mode("overwrite") \
            .parquet(os.path.join(folder, f"s{i:03d}"))


def test_daily_stream_resumes_to_the_batch_table(spark, small_dir, scratch):
    records = tables.health_records(spark, small_dir)
    landing, table, ckpt = (os.path.join(scratch, x) for x in ("landing", "table", "ckpt"))

    def run():
        src = stream_daily.read_landing(spark, landing + "/*", stream_daily.RECORD_STREAM_SCHEMA)
        stream_daily.start_daily_metrics(src, table, ckpt).awaitTermination()

    land(records, "ingested_at", landing, 5, 0, 2)
    run()
    partial = VersionedTable(spark, table).read().count()
    land(records, "ingested_at", landing, 5, 2, 5)
    run()
    got = VersionedTable(spark, table).read()
    want = daily_ops.daily_metrics(records).toPandas()
    assert 0 < partial <= len(want)
    assert_same_rows(got, want, key=["subject_id", "date"])


def test_type_count_stream_keeps_null_types(spark, odd_dir, scratch):
    records = tables.health_records(spark, odd_dir)
    landing, table, ckpt = (os.path.join(scratch, x) for x in ("landing", "table", "ckpt"))
    for first, last in (0, 2), (2, 4):  # the second run resumes where the first stopped
        land(records, "ingested_at", landing, 4, first, last)
        src = stream_daily.read_landing(spark, landing + "/*", stream_daily.RECORD_STREAM_SCHEMA)
        stream_daily.start_record_type_counts(src, table, ckpt).awaitTermination()
    want = records.groupBy("type").agg(F.count(F.lit(1)).alias("records")).toPandas()
    assert want["type"].isna().any()
    assert_same_rows(VersionedTable(spark, table).read(), want, key=["type"])


def test_scored_stream_matches_the_batch_scores(spark, small_dir, scratch):
    records = tables.health_records(spark, small_dir)
    manual = tables.raw_manual_inputs(spark, small_dir)
    rec_landing, man_landing = os.path.join(scratch, "r"), os.path.join(scratch, "m")
    store, ckpt = os.path.join(scratch, "store"), os.path.join(scratch, "ckpt")
    land(records, "ingested_at", rec_landing, 3, 0, 2)
    land(manual, "submitted_at", man_landing, 3, 0, 1)

    def run():
        r = stream_daily.read_landing(spark, rec_landing + "/*", stream_daily.RECORD_STREAM_SCHEMA)
        m = stream_daily.read_landing(spark, man_landing + "/*", MANUAL_SCHEMA)
        stream_scored.start_scored_days(r, m, store, ckpt).awaitTermination()

    run()
    land(records, "ingested_at", rec_landing, 3, 2, 3)
    land(manual, "submitted_at", man_landing, 3, 1, 3)
    run()
    batch = scoring.add_risk_score(chain.combined_dataset(
        daily_ops.daily_metrics(records), typed_manual_inputs(manual)))
    want = batch.select(*stream_scored.SCORED_OUTPUT).toPandas()
    assert_same_rows(stream_scored.current_scores(spark, store), want, key=["entry_id"])


def test_scored_stream_reads_records_from_their_files(spark, small_dir, scratch, monkeypatch, capsys):
    # Records held in memory would make a task's share of them many times its share of the files.
    landing = {name: os.path.join(scratch, name) for name in ("r", "m")}
    tables.health_records(spark, small_dir).write.parquet(os.path.join(landing["r"], "s0"))
    tables.raw_manual_inputs(spark, small_dir).write.parquet(os.path.join(landing["m"], "s0"))
    monkeypatch.setattr(stream_scored.ScoredStore, "apply", lambda store, records, manual, version: records.explain())
    r = stream_daily.read_landing(spark, landing["r"] + "/*", stream_daily.RECORD_STREAM_SCHEMA)
    m = stream_daily.read_landing(spark, landing["m"] + "/*", MANUAL_SCHEMA)
    stream_scored.start_scored_days(r, m, os.path.join(scratch, "store"), os.path.join(scratch, "ckpt")).awaitTermination()
    plan = capsys.readouterr().out
    assert "Physical Plan" in plan and "InMemoryTableScan" not in plan


def test_export_stream_keeps_the_latest_good_upload(spark, small_dir, scratch):
    docs = tables.export_documents(spark, small_dir)
    landing, store, ckpt = (os.path.join(scratch, x) for x in ("landing", "store", "ckpt"))
    for first, last in (0, 1), (1, 3):  # the second run resumes where the first stopped
        land(docs, "uploaded_at", landing, 3, first, last)
        src = stream_daily.read_landing(spark, landing + "/*", DOC_SCHEMA)
        stream_exports.start_export_ingest(src, store, ckpt).awaitTermination()
    latest = exports.latest_good_documents(docs, exports.ingest_status(docs))
    want = daily_ops.daily_metrics(exports.export_records(latest)).toPandas()
    assert_same_rows(stream_exports.current_daily(spark, store), want, key=["subject_id", "date"])


def test_incremental_refresh_equals_the_full_table(spark, small_dir, scratch):
    records = tables.health_records(spark, small_dir)
    lo, hi = records.agg(F.min("ingested_at"), F.max("ingested_at")).first()
    cutoff = lo + (hi - lo) / 3
    store = incremental.DailyStore(spark, os.path.join(scratch, "store"))
    first = incremental.refresh_daily_metrics(store, records, 1, up_to=cutoff).toPandas()
    second = incremental.refresh_daily_metrics(store, records, 2, after=cutoff)
    want = daily_ops.daily_metrics(records).toPandas()
    assert_same_rows(second, want, key=["subject_id", "date"])
    # Days no later record touched are carried over unchanged.
    touched = daily_ops.contributions(records.where(F.col("ingested_at") > cutoff)) \
        .where(F.col("type").isNotNull()).select("subject_id", "date").distinct().toPandas()
    keys = set(zip(touched["subject_id"], touched["date"]))
    kept = first[[(s, d) not in keys for s, d in zip(first["subject_id"], first["date"])]]
    assert_same_rows(second.toPandas().merge(kept[["subject_id", "date"]]), kept, key=["subject_id", "date"],
                     tol=0.0)
    # Running the second refresh again, as after a stop midway, leaves the same table.
    again = incremental.refresh_daily_metrics(store, records, 2, after=cutoff)
    assert_same_rows(again, want, key=["subject_id", "date"])
