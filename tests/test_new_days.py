"""Scores for people who upload exports, and for days that a saved model has never seen."""

from __future__ import annotations

import datetime as dt

from vitalflow.constants import MODEL_FEATURES
from vitalflow.operators import model
from vitalflow.plans import jobs, score

BODY = """<HealthData><ExportDate value="2030-01-02"/>
<Record type="HKQuantityTypeIdentifierRestingHeartRate" startDate="2030-01-01 07:00:00 +0000" endDate="2030-01-01 07:00:00 +0000" value="50"/>
<Record type="HKQuantityTypeIdentifierAppleExerciseTime" startDate="2030-01-01 09:00:00 +0000" endDate="2030-01-01 11:10:00 +0000" value="130"/>
</HealthData>"""  # made up for this test


def test_an_exporting_subject_is_scored(spark, scratch):
    stamp = dt.datetime(2030, 1, 2)
    records = ("subject_id bigint, type string, sourceName string, unit string, creationDate string, startDate string, "
               "endDate string, value string, device string, ingested_at timestamp")
    tables = {
        "subjects": ([(1, "export")], "subject_id bigint, data_source string"),
        "health_records": ([], records),
        "export_documents": ([(5, 1, "a.xml", stamp, BODY)],
                             "doc_id bigint, subject_id bigint, file_name string, uploaded_at timestamp, body string"),
        "manual_inputs": ([(9, 1, "2030-01-01", 9, 8, 5, 0, 1, 5, None, stamp)],
                          "entry_id bigint, subject_id bigint, date string, fatigue int, soreness int, readiness int, "
                          "bjj int, lifting int, intensity int, note string, submitted_at timestamp"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}.parquet")
    rows = jobs.all_subjects_scored(spark, scratch).collect()
    # Fatigue, soreness and a three-row load over 120 minutes give two points each.
    assert [(r["entry_id"], r["resting_hr"], r["workout_minutes"], r["risk_score"], r["risk_level"]) for r in rows] == [
        (9, 50.0, 130.0, 6, "high")]


def test_a_new_process_predicts_the_same_levels(spark, scratch):
    rows = [(i, "high" if i % 3 == 0 else "low", *(None if (i + k) % 7 == 0 else float((i % 3) * 5 + k)
                                                  for k in range(len(MODEL_FEATURES)))) for i in range(60)]
    data = spark.createDataFrame(rows, "entry_id bigint, risk_level string, " + ", ".join(f"{f} double" for f in MODEL_FEATURES))
    fitted, _ = model.fit_risk_model(data, dict.fromkeys(MODEL_FEATURES, 3.0))
    model.save_model(fitted, f"{scratch}/model")
    new = data.drop("risk_level").selectExpr("1L AS subject_id", "date'2030-01-01' AS date", "*")
    new.write.parquet(f"{scratch}/rows")
    here = {r["entry_id"]: r["predicted_level"] for r in model.predict(fitted, new, ["entry_id"]).collect()}
    tracker = spark.sparkContext.statusTracker()
    last_job = max(tracker.getJobIdsForGroup(None))
    score.start(spark, f"{scratch}/model", f"{scratch}/rows", f"{scratch}/out")
    # It ran on this application's executors: a second application may never get any.
    assert max(tracker.getJobIdsForGroup(None)) > last_job
    assert {r["entry_id"]: r["predicted_level"] for r in spark.read.parquet(f"{scratch}/out").collect()} == here


def test_new_days_are_all_but_the_training_rows(spark, small_dir):
    got = jobs.score_new_days(spark, small_dir).toPandas()
    trained = jobs.chronological_split(spark, small_dir).where("split = 'train'").toPandas()["entry_id"]
    everyone = jobs.all_subjects_scored(spark, small_dir).toPandas()["entry_id"]
    assert sorted(got["entry_id"]) == sorted(set(everyone) - set(trained)) and len(trained)
    held_back = jobs.predict_risk_level(spark, small_dir).toPandas().set_index("entry_id")["predicted_level"]
    assert (got.set_index("entry_id")["predicted_level"].loc[held_back.index] == held_back).all()
