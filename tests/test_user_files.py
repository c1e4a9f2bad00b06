"""From folders of export files and self-report CSVs to scored days. All contents are made up."""

from __future__ import annotations

import os

import pytest

from vitalflow.plans import jobs
from vitalflow.sources import exports
from vitalflow.sources.manual import MissingColumnsError, read_manual_inputs

RECORD = ('<Record type="HKQuantityTypeIdentifier{kind}" startDate="2030-01-0{day} 09:00:00 +0000" '
          'endDate="2030-01-0{day} 10:00:00 +0000" value="{value}"/>')


def put(folder: str, name: str, text: str | bytes) -> None:
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(text.encode() if isinstance(text, str) else text)


def upload(folder: str, subject: int, doc: int, day: int, text: str | bytes) -> None:
    put(folder, f"subject_id={subject}/doc_id={doc}/uploaded_at=2030-01-0{day}T10.00.00.000000Z/export.xml", text)


def export(*records: tuple, end: str = "</HealthData>") -> str:
    lines = [RECORD.format(kind=kind, day=day, value=value) for kind, day, value in records]
    return "\r\n".join(['<?xml version="1.0" encoding="UTF-8"?>', "<HealthData>", *lines, end])


def test_each_csv_file_is_read_by_its_own_header(spark, scratch):
    put(scratch, "a/one.csv", "entry_id,subject_id,date,fatigue,soreness,readiness,bjj,lifting,intensity,note\n"
                              '1,7,2030-01-01,2,9,5,0,1,4,"tired, ""very""\nand cold"\n2,7,2030-01-02,3,,5,0,1,4,\n')
    put(scratch, "b [x]/two.csv", "﻿soreness,fatigue,date,subject_id,entry_id,mood,intensity,lifting,bjj,readiness\n"
                                  "1,8,2030-01-03,7,3,good,4,1,0,5\n")
    put(scratch, "b [x]/empty.csv", "")
    rows = {r["entry_id"]: r.asDict() for r in read_manual_inputs(spark, scratch, "csv").collect()}
    assert {e: (r["fatigue"], r["soreness"], r["readiness"], r["lifting"]) for e, r in rows.items()} == {
        1: (2, 9, 5, 1), 2: (3, None, 5, 1), 3: (8, 1, 5, 1)}
    assert rows[1]["note"] == 'tired, "very"\nand cold' and rows[3]["mood"] == "good" and rows[1]["mood"] is None


def test_a_folder_without_data_or_columns_is_refused_by_name(spark, scratch):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        read_manual_inputs(spark, f"{scratch}/nowhere", "csv")
    put(scratch, "good.csv", "subject_id,date,fatigue,soreness,readiness,bjj,lifting,intensity\n7,2030-01-01,1,1,1,0,0,1\n")
    put(scratch, "bad.csv", "subject_id,date,soreness,readiness,bjj,lifting\n7,2030-01-01,1,1,1,0\n")
    with pytest.raises(MissingColumnsError, match=r"bad\.csv lacks required columns: fatigue, intensity"):
        read_manual_inputs(spark, scratch, "csv")


def test_broken_files_have_a_status_and_change_nothing(spark, scratch):
    good = export(("RestingHeartRate", 1, 50), ("AppleExerciseTime", 1, 130), ("RestingHeartRate", 2, 60))
    upload(scratch, 7, 1, 1, export(("RestingHeartRate", 1, 99)))  # older
    upload(scratch, 7, 2, 2, good)
    upload(scratch, 7, 3, 3, good[:-20])  # cut off
    upload(scratch, 7, 4, 4, b"")
    upload(scratch, 7, 5, 5, good + "<more/>")
    upload(scratch, 8, 6, 1, export(end=""))
    upload(scratch, 9, 7, 1, good.replace("\r\n", "").encode())  # one long line
    upload(scratch, 9, 8, 2, b"\xff\xfe\x00")
    parsed = exports.parsed_files(spark, scratch)
    status = {r["doc_id"]: (r["subject_id"], r["status"], r["records"]) for r in exports.parsed_status(parsed).collect()}
    assert status == {1: (7, "ok", 1), 2: (7, "ok", 3), 3: (7, "malformed", 0), 4: (7, "malformed", 0),
                      5: (7, "malformed", 0), 6: (8, "malformed", 0), 7: (9, "ok", 3), 8: (9, "malformed", 0)}

    put(scratch + "-reports", "r.csv", "soreness,fatigue,entry_id,subject_id,date,readiness,bjj,lifting,intensity,mood\n"
                                       "8,7,1,7,2030-01-01,5,0,1,4,good\n1,9,2,7,2030-01-02,5,0,1,4,\n9,9,3,8,2030-01-01,5,0,1,4,\n")
    out = scratch + "-out"
    rows = jobs.files_to_scored_days(spark, scratch, scratch + "-reports", out).orderBy("entry_id").collect()
    # Day 1: soreness 8 and a load of 130 minutes; day 2: fatigue 9 and the same load.
    assert [(r["entry_id"], r["resting_hr"], r["fatigue"], r["soreness"], r["risk_score"], r["risk_level"]) for r in rows] == [
        (1, 50.0, 7, 8, 4, "medium"), (2, 60.0, 9, 1, 4, "medium")]
    assert spark.read.parquet(f"{out}/status").count() == 8
    assert spark.read.parquet(f"{out}/combined").where("mood = 'good'").count() == 1
    assert spark.read.parquet(f"{out}/daily").where("subject_id = 7").count() == 2
