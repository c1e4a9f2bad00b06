"""Sources and sinks: XML exports, headed CSV folders, self-report columns."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from vitalflow.plans import jobs
from vitalflow.sources import csv_io, exports
from vitalflow.sources.manual import MissingColumnsError, read_manual_inputs, typed_manual_inputs

from .compare import assert_same_rows

# Made-up export documents for the tests.
GOOD = """<?xml version="1.0" encoding="UTF-8"?>
<!DOCTYPE HealthData [
<!ELEMENT HealthData (ExportDate,Me,(Record|Correlation|Workout)*)>
<!ATTLIST Record type CDATA #REQUIRED unit CDATA #IMPLIED value CDATA #IMPLIED>
]>
<HealthData locale="en_GB">
 <ExportDate value="2031-01-01 09:00:00 +0000"/>
 <Me sex="unset"/>
 <Record type="HKQuantityTypeIdentifierRestingHeartRate" sourceName="R&amp;D Band" unit="count&#47;min"
   creationDate="2030-03-01 09:00:00 +0100" startDate="2030-03-01 08:00:00 +0100"
   endDate="2030-03-01 08:00:00 +0100" value=" 57 ">
  <MetadataEntry key="k" value="v"/>
 </Record>
 <!-- <Record type="HKQuantityTypeIdentifierRestingHeartRate" value="99"/> -->
 <Correlation type="HKCorrelationTypeIdentifierBloodPressure">
  <Record type="HKQuantityTypeIdentifierHeartRateVariabilitySDNN" unit="ms" value="41"
    startDate="2030-03-01 08:05:00 +0100" endDate="2030-03-01 08:05:00 +0100"/>
 </Correlation>
 <Workout workoutActivityType="Running" duration="30"/>
</HealthData>
"""
ONLY_TYPE = '<?xml version="1.0"?><HealthData><Record type="X"/></HealthData>'
CUT = GOOD[: GOOD.index("<Correlation") + 40]
UNCLOSED = GOOD.replace("</HealthData>", "")
TRAILING = GOOD + "<junk/>"
DOCS = [(1, 10, GOOD), (2, 10, ONLY_TYPE), (3, 11, CUT), (4, 11, UNCLOSED), (5, 12, None),
        (6, 12, ""), (7, 12, TRAILING), (8, 13, "<html><body>Error 500</body>"), (9, 13, GOOD)]
DOC_SCHEMA = "doc_id bigint, subject_id bigint, body string"


def test_ingest_status(spark):
    got = exports.ingest_status(spark.createDataFrame(DOCS, DOC_SCHEMA)).toPandas()
    status = dict(zip(got["doc_id"], zip(got["status"], got["records"])))
    assert status == {1: ("ok", 2), 2: ("ok", 1), 3: ("malformed", 0), 4: ("malformed", 0),
                      5: ("missing", 0), 6: ("malformed", 0), 7: ("malformed", 0),
                      8: ("malformed", 0), 9: ("ok", 2)}


def test_records_of_good_documents_only(spark):
    got = exports.export_records(spark.createDataFrame(DOCS, DOC_SCHEMA)).toPandas()
    assert sorted(got["doc_id"]) == [1, 1, 2, 9, 9]
    first = got[(got["doc_id"] == 1) & (got["type"] == "HKQuantityTypeIdentifierRestingHeartRate")].iloc[0]
    assert first["unit"] == "count/min"
    assert first["value"] == " 57 "
    only = got[got["doc_id"] == 2].iloc[0]
    assert only["type"] == "X"
    assert only[["value", "unit", "startDate", "endDate"]].isna().all()


def test_latest_good_document_per_subject(spark):
    rows = [(1, 10, dt.datetime(2030, 1, 1), GOOD), (2, 10, dt.datetime(2030, 1, 2), CUT),
            (3, 11, dt.datetime(2030, 1, 1), ONLY_TYPE), (4, 11, dt.datetime(2030, 1, 1), GOOD)]
    docs = spark.createDataFrame(rows, "doc_id bigint, subject_id bigint, uploaded_at timestamp, body string")
    chosen = exports.latest_good_documents(docs, exports.ingest_status(docs))
    assert sorted(r.doc_id for r in chosen.select("doc_id").collect()) == [1, 4]


DAILY = pd.DataFrame(
    [(1, dt.date(2030, 1, 1), 55.5, None, 7.25, 0.0), (2, dt.date(2030, 1, 2), None, 40.123456789012, None, None)],
    columns=["subject_id", "date", "resting_hr", "hrv", "sleep_hours", "workout_minutes"])


def test_daily_csv_round_trip(spark, scratch):
    df = spark.createDataFrame(DAILY)
    df = df.select(F.col("subject_id").cast("bigint"), F.col("date").cast("date"),
                   *[F.col(c).cast("double") for c in DAILY.columns[2:]])
    path = os.path.join(scratch, "daily")
    csv_io.write_csv(df, path)
    csv_io.write_csv(df, path)  # writing again replaces the folder
    back = csv_io.read_csv(spark, path, jobs.DAILY_SCHEMA, step="daily_metrics")
    assert back.schema == jobs.DAILY_SCHEMA
    assert_same_rows(back, DAILY, key=["subject_id", "date"], tol=0.0)


def test_text_survives_csv(spark, scratch):
    # Made-up note texts with separators, quotes, line breaks and non-ASCII.
    notes = ['a, "quoted" note', "two\nlines", "ünïcødé 😴", " padded ", "", None, "back\\slash\"q"]
    schema = csv_io.simple_schema("entry_id bigint, note string, submitted_at timestamp")
    ts = dt.datetime(2030, 1, 1, 12, 30, 15, 123456)
    df = spark.createDataFrame([(i, n, ts) for i, n in enumerate(notes)], schema)
    path = os.path.join(scratch, "notes")
    csv_io.write_csv(df, path)
    back = csv_io.read_csv(spark, path, schema, step="combined_dataset").orderBy("entry_id").collect()
    assert [r.note for r in back] == notes
    assert all(r.submitted_at == ts for r in back)


def test_missing_folder_names_the_step(spark, scratch):
    with pytest.raises(FileNotFoundError, match="run daily_metrics first"):
        csv_io.read_csv(spark, os.path.join(scratch, "nothing"), jobs.DAILY_SCHEMA, step="daily_metrics")


MANUAL = pd.DataFrame({
    "extra": ["x", "y"], "intensity": [5, 0], "lifting": [1, 2], "bjj": [0, 1], "readiness": [7, 11],
    "soreness": [3, -1], "fatigue": pd.array([9, None], dtype="Int64"), "date": [" 2030-01-05", "05.01.2030"], "subject_id": [1, 2],
    "entry_id": [10, 11],
})


def test_manual_columns_by_name(spark, scratch):
    path = os.path.join(scratch, "manual.csv")
    MANUAL.to_csv(path, index=False)
    got = read_manual_inputs(spark, path, fmt="csv").orderBy("entry_id").collect()
    assert got[0]["date"] == dt.date(2030, 1, 5) and got[1]["date"] is None
    assert got[0]["fatigue"] == 9 and got[1]["fatigue"] is None
    assert got[1]["soreness"] == -1 and got[1]["lifting"] == 2
    assert got[0]["extra"] == "x"


def test_missing_required_columns_are_named(spark):
    df = spark.createDataFrame(MANUAL.drop(columns=["soreness", "bjj"]).astype({"fatigue": "float"}))
    with pytest.raises(MissingColumnsError, match="soreness, bjj"):
        typed_manual_inputs(df)
    from vitalflow.sources.manual import missing_columns_table

    assert sorted(r[0] for r in missing_columns_table(spark, df).collect()) == ["bjj", "soreness"]
    renamed = spark.createDataFrame(MANUAL.rename(columns={"fatigue": "Fatigue"}).astype({"Fatigue": "float"}))
    assert [r[0] for r in missing_columns_table(spark, renamed).collect()] == ["fatigue"]
