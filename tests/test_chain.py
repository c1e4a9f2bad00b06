"""The end-to-end training jobs agree with their parts and with their saved outputs."""

from __future__ import annotations

import os

import pandas as pd

from vitalflow.plans import jobs


def test_train_and_evaluate_outputs_agree(spark, small_dir, scratch):
    out = os.path.join(scratch, "run")
    preds = jobs.train_and_evaluate(spark, small_dir, out_dir=out).toPandas()
    split = jobs.chronological_split(spark, small_dir).toPandas()
    test_ids = set(split[split["split"] == "test"]["entry_id"])
    assert set(preds["entry_id"]) == test_ids and len(preds) == len(test_ids)
    assert set(preds["predicted_level"]) <= {"low", "medium", "high"}

    confusion = spark.read.parquet(os.path.join(out, "confusion")).toPandas()
    assert len(confusion) == 9 and confusion["rows"].sum() == len(preds)
    counted = preds.groupby(["risk_level", "predicted_level"]).size()
    for a, p, n in confusion.itertuples(index=False):
        assert counted.get((a, p), 0) == n

    report = spark.read.parquet(os.path.join(out, "report")).toPandas().set_index("row")
    accuracy = (preds["risk_level"] == preds["predicted_level"]).mean()
    assert abs(report.loc["accuracy", "f1"] - accuracy) < 1e-12
    assert report.loc["accuracy", "support"] == len(preds)

    dist = spark.read.parquet(os.path.join(out, "label_distribution")).toPandas()
    assert len(dist) == 6
    assert dist[dist["split"] == "test"]["rows"].sum() == len(preds)
    fill = spark.read.parquet(os.path.join(out, "fill_values")).toPandas()
    assert len(fill) == 6 and fill["median"].notna().all()


def test_saved_model_predicts_the_same(spark, small_dir, scratch):
    got = jobs.model_save_load(spark, small_dir, out_dir=os.path.join(scratch, "m")).toPandas()
    assert len(got) > 0
    assert (got["predicted_before"] == got["predicted_after"]).all()


def test_one_job_chain_matches_the_staged_jobs(spark, small_dir, scratch):
    staged = jobs.train_and_evaluate(spark, small_dir, out_dir=os.path.join(scratch, "a")).toPandas()
    whole = jobs.records_to_risk_model(spark, small_dir, out_dir=os.path.join(scratch, "b")).toPandas()
    merged = staged.merge(whole, on="entry_id", suffixes=("_staged", "_whole"))
    assert len(merged) == len(staged) == len(whole)
    assert (merged["predicted_level_staged"] == merged["predicted_level_whole"]).all()
    assert os.path.isdir(os.path.join(scratch, "b", "daily"))
    assert os.path.isdir(os.path.join(scratch, "b", "combined"))
    assert os.path.isdir(os.path.join(scratch, "b", "model"))


def test_filled_test_rows_have_no_nulls(spark, small_dir):
    filled = jobs.fit_fill_and_classifier(spark, small_dir)
    assert filled.where(" OR ".join(f"{c} IS NULL" for c in filled.columns[3:9])).count() == 0
    assert not pd.isna(filled.toPandas()["sleep_hours"]).any()
