"""Scalar expressions: timestamp and number parsing, the risk rules and levels, type filter."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from vitalflow.constants import HRV_TYPE, RESTING_HR_TYPE
from vitalflow.functions.parsing import (
    coerce_numeric,
    local_date,
    parse_offset_timestamp,
    parse_report_date,
)
from vitalflow.functions.risk import risk_level, risk_score
from vitalflow.operators.records import filter_by_type

SCORING_SCHEMA = (
    "sleep_hours double, fatigue double, soreness double, resting_hr_diff_from_7d_mean double, "
    "hrv_diff_from_7d_mean double, workout_load_3d_sum double"
)
BASE = dict(sleep_hours=7.5, fatigue=3.0, soreness=2.0, resting_hr_diff_from_7d_mean=0.0,
            hrv_diff_from_7d_mean=0.0, workout_load_3d_sum=30.0)
COLS = list(BASE)

NAN = float("nan")
SCORE_CASES = [
    ({}, 0),
    ({"sleep_hours": 5.9}, 2),
    ({"sleep_hours": 6.0}, 0),
    ({"fatigue": 8.0}, 2),
    ({"fatigue": 7.0}, 0),
    ({"soreness": 8.0}, 2),
    ({"soreness": 7.0}, 0),
    ({"resting_hr_diff_from_7d_mean": 5.1}, 1),
    ({"resting_hr_diff_from_7d_mean": 5.0}, 0),
    ({"hrv_diff_from_7d_mean": -5.1}, 1),
    ({"hrv_diff_from_7d_mean": -5.0}, 0),
    ({"workout_load_3d_sum": 121.0}, 2),
    ({"workout_load_3d_sum": 120.0}, 0),
    ({"sleep_hours": 4.0, "fatigue": 9.0, "soreness": 9.0, "resting_hr_diff_from_7d_mean": 6.0,
      "hrv_diff_from_7d_mean": -6.0, "workout_load_3d_sum": 121.0}, 10),
    ({"sleep_hours": NAN}, 0),
    ({"resting_hr_diff_from_7d_mean": NAN}, 0),
    ({"hrv_diff_from_7d_mean": NAN}, 0),
    ({"fatigue": NAN}, 0),
    ({"sleep_hours": None}, 0),
]


def test_scores(spark):
    rows = [tuple({**BASE, **change}[c] for c in COLS) for change, _ in SCORE_CASES]
    df = spark.createDataFrame(rows, SCORING_SCHEMA)
    got = [r[0] for r in df.select(risk_score(df.columns)).collect()]
    assert got == [s for _, s in SCORE_CASES]


def test_absent_column_skips_its_rule(spark):
    df = spark.createDataFrame([(4.0, 9.0)], "sleep_hours double, fatigue double")
    assert df.select(risk_score(df.columns)).first()[0] == 4


@pytest.mark.parametrize("score,level", [(0, "low"), (2, "low"), (3, "medium"), (5, "medium"),
                                         (6, "high"), (10, "high")])
def test_levels(spark, score, level):
    df = spark.createDataFrame([(score,)], "s int")
    assert df.select(risk_level("s")).first()[0] == level


def test_timestamps(spark):
    cases = [
        ("2030-03-01 00:30:00 +0100", dt.datetime(2030, 2, 28, 23, 30), dt.date(2030, 3, 1)),
        ("2030-03-01 08:00:00 -0500", dt.datetime(2030, 3, 1, 13, 0), dt.date(2030, 3, 1)),
        ("2030-03-01 23:45:00 +0530", dt.datetime(2030, 3, 1, 18, 15), dt.date(2030, 3, 1)),
        ("2030-03-01T08:00:00+00:00", None, None),
        ("0000-00-00 00:00:00 +0000", None, None),
        ("bad", None, None),
        ("2030-02-30 08:00:00 +0100", None, None),
        (None, None, None),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "s string")
    got = df.select(parse_offset_timestamp("s"), local_date("s")).collect()
    assert [(r[0], r[1]) for r in got] == [(c[1], c[2]) for c in cases]


def test_numbers(spark):
    cases = [(" 57 ", 57.0), ("42.5", 42.5), ("-3", -3.0), ("5,5", None), ("NaN", None),
             ("Infinity", None), ("n/a", None), ("", None), (None, None), ("1e3", 1000.0),
             ("1d", None), ("2f", None), (".5", 0.5), ("1e999", None)]
    df = spark.createDataFrame([(c[0],) for c in cases], "s string")
    got = [r[0] for r in df.select(coerce_numeric("s")).collect()]
    for (text, want), value in zip(cases, got):
        assert value == want or (want is None and value is None), text
        assert value is None or not math.isnan(value)


def test_report_dates(spark):
    cases = [("2030-01-05", dt.date(2030, 1, 5)), (" 2030-01-05", dt.date(2030, 1, 5)),
             ("05.01.2030", None), ("", None), (None, None), ("2030-13-01", None)]
    df = spark.createDataFrame([(c[0],) for c in cases], "s string")
    assert [r[0] for r in df.select(parse_report_date("s")).collect()] == [c[1] for c in cases]


RECORDS = [
    (1, RESTING_HR_TYPE, "55", "count/min", "2030-03-01 08:00:00 +0100", "2030-03-01 08:00:00 +0100"),
    (1, RESTING_HR_TYPE, "60", "count/min", "2030-03-02 08:00:00 +0100", "2030-03-02 08:00:00 +0100"),
    (1, HRV_TYPE, "42.5", "ms", "2030-03-01 08:00:00 +0100", "2030-03-01 08:00:00 +0100"),
]
RECORD_SCHEMA = "subject_id bigint, type string, value string, unit string, startDate string, endDate string"


def test_filter_by_type(spark):
    df = spark.createDataFrame(RECORDS, RECORD_SCHEMA)
    assert filter_by_type(df, RESTING_HR_TYPE).count() == 2
    hrv = filter_by_type(df, HRV_TYPE).collect()
    assert len(hrv) == 1 and hrv[0]["value"] == "42.5"
    assert filter_by_type(df, "HKQuantityTypeIdentifierUnknown").count() == 0
    assert filter_by_type(spark.createDataFrame([], RECORD_SCHEMA), RESTING_HR_TYPE).count() == 0
    assert filter_by_type(df, RESTING_HR_TYPE.lower()).count() == 0
    assert filter_by_type(df, RESTING_HR_TYPE + " ").count() == 0
    assert df.count() == 3
    assert df.where(F.col("type").isNull()).count() == 0
