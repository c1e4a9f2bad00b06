"""A few made-up records and self-reports whose results can be worked out by hand."""

from __future__ import annotations

import datetime as dt

from vitalflow.constants import EXERCISE_TYPE, HRV_TYPE, RESTING_HR_TYPE, SLEEP_TYPE

RHR, HRV, EXERCISE, SLEEP = RESTING_HR_TYPE, HRV_TYPE, EXERCISE_TYPE, SLEEP_TYPE
ASLEEP = "HKCategoryValueSleepAnalysisAsleep"
NOON = dt.datetime(2030, 1, 9, 12)


def _record(subject, kind, day, value, hours=1.0):
    start = dt.datetime(2030, 1, day, 8)
    end = start + dt.timedelta(hours=hours)
    return subject, kind, "app", None, None, f"{start} +0100", f"{end} +0100", value, None, NOON


RECORDS = [
    _record(1, RHR, 1, "50"), _record(1, RHR, 1, "54"), _record(1, RHR, 2, "60"), _record(1, RHR, 3, "n/a"),
    _record(1, RHR, 6, "25"), _record(2, RHR, 1, "130"),
    _record(1, HRV, 1, "40"), _record(1, HRV, 2, "50"), _record(1, HRV, 6, "60"), _record(2, HRV, 1, "70"),
    _record(1, SLEEP, 1, ASLEEP, 8), _record(1, SLEEP, 2, ASLEEP, 0.5), _record(1, SLEEP, 2, "HKCategoryValueSleepAnalysisAwake", 9),
    _record(1, EXERCISE, 1, "30"), _record(1, EXERCISE, 2, "60"), _record(1, EXERCISE, 6, "90"),
    _record(1, "Steps", 1, "7,5"), _record(2, "Steps", 1, "700"), _record(2, None, 1, "1"),
    (2, "Steps", "app", None, None, "yesterday", None, "5", None, NOON),
]
# The daily table that these records give: subject, day of January, resting heart rate, HRV, sleep, exercise.
DAILY = [(1, 1, 52.0, 40.0, 8.0, 30.0), (1, 2, 60.0, 50.0, 0.5, 60.0), (1, 3, None, None, None, None),
         (1, 6, 25.0, 60.0, None, 90.0), (2, 1, 130.0, 70.0, None, None)]

# Entry, subject, day, fatigue, soreness, readiness, grappling, lifting, intensity.
REPORTS = [(11, 1, "2030-01-01", 9, 8, 5, 0, 1, 5), (12, 1, "2030-01-02", 9, 9, 5, 0, 1, 5), (13, 1, "2030-01-02", 9, 9, 5, 0, 1, 5),
           (14, 1, "2030-01-06", 1, None, 11, 2, 0, 0), (15, 1, "2030-01-07", 1, 1, 1, 0, 0, 1), (16, 2, "2030-01-01", 8, 1, 5, 0, 0, 5),
           (17, 2, "01.01.2030", 1, 1, 5, 0, 0, 5), (18, 1, "2030-01-06", 1, 2, 5, 0, 0, 5)]


def write_tables(spark, folder: str) -> str:
    records = ("subject_id bigint, type string, sourceName string, unit string, creationDate string, startDate string, "
               "endDate string, value string, device string, ingested_at timestamp")
    reports = ("entry_id bigint, subject_id bigint, date string, fatigue int, soreness int, readiness int, bjj int, "
               "lifting int, intensity int, note string, submitted_at timestamp")
    subjects = [(1, NOON, "sync", None), (2, NOON, "sync", None), (3, NOON, "export", None)]
    for name, rows, schema in (
            ("health_records", RECORDS, records), ("manual_inputs", [(*r, None, NOON) for r in REPORTS], reports),
            ("subjects", subjects, "subject_id bigint, enrolled_at timestamp, data_source string, withdrawn_at timestamp")):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder
