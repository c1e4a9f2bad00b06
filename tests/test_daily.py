"""Records to daily metrics, on hand-built records with known answers."""

from __future__ import annotations

import datetime as dt

import pandas as pd

from vitalflow.constants import EXERCISE_TYPE, HRV_TYPE, RESTING_HR_TYPE, SLEEP_TYPE
from vitalflow.operators import daily, records

from .compare import assert_same_rows

SCHEMA = "subject_id bigint, type string, value string, startDate string, endDate string"
S = "HKCategoryValueSleepAnalysis"


def t(day: int, hm: str, month: int = 3, offset: str = "+0100") -> str:
    return f"2030-{month:02d}-{day:02d} {hm}:00 {offset}"


def hand_records():
    rows = [
        (RESTING_HR_TYPE, "50", t(1, "00:30"), t(1, "00:30")),   # local day differs from the UTC day
        (RESTING_HR_TYPE, "55", t(1, "20:00"), t(1, "20:00")),
        (RESTING_HR_TYPE, "n/a", t(1, "21:00"), t(1, "21:00")),  # junk is skipped
        (HRV_TYPE, "40.5", t(1, "08:00"), t(1, "08:00")),
        (EXERCISE_TYPE, "20", t(1, "10:00"), t(1, "10:00")),
        (EXERCISE_TYPE, "15", t(1, "18:00"), t(1, "18:00")),
        (EXERCISE_TYPE, "n/a", t(2, "10:00"), t(2, "10:00")),    # junk alone sums to 0
        (SLEEP_TYPE, S + "AsleepCore", t(1, "22:30"), t(1, "23:45")),   # ends before midnight
        (SLEEP_TYPE, S + "AsleepDeep", t(1, "23:45"), t(2, "05:45")),   # takes the end day
        (SLEEP_TYPE, S + "AsleepREM", t(2, "05:15"), t(2, "05:45")),    # overlap counts twice
        (SLEEP_TYPE, S + "InBed", t(1, "22:00"), t(2, "06:00")),        # stage excluded
        (SLEEP_TYPE, S + "Asleep", t(3, "01:00"), t(3, "01:00")),       # zero length dropped
        (SLEEP_TYPE, S + "Asleep", t(3, "01:00"), "bad"),               # unparseable dropped
        (HRV_TYPE, "n/a", t(4, "08:00"), t(4, "08:00")),                # an all-null day
        ("HKQuantityTypeIdentifierStepCount", "900", t(5, "09:00"), t(5, "09:00")),
        (SLEEP_TYPE, S + "Asleep", t(30, "23:00"), t(31, "07:00", offset="+0200")),  # offset change
        (RESTING_HR_TYPE.lower(), "70", t(6, "08:00"), t(6, "08:00")),  # case matters
        (RESTING_HR_TYPE, "71", "2030-03-07T08:00:00+00:00", "2030-03-07T08:00:00+00:00"),
        (SLEEP_TYPE, S + "Asleep", t(8, "07:00"), t(8, "06:00")),       # ends before it starts
    ]
    return [(1,) + r for r in rows]


EXPECTED = pd.DataFrame(
    [
        (1, dt.date(2030, 3, 1), 52.5, 40.5, 1.25, 35.0),
        (1, dt.date(2030, 3, 2), None, None, 6.5, 0.0),
        (1, dt.date(2030, 3, 4), None, None, None, None),
        (1, dt.date(2030, 3, 31), None, None, 7.0, None),
    ],
    columns=["subject_id", "date", "resting_hr", "hrv", "sleep_hours", "workout_minutes"],
)


def test_daily_metrics_by_hand(spark):
    df = spark.createDataFrame(hand_records(), SCHEMA)
    assert_same_rows(daily.daily_metrics(df), EXPECTED, key=["subject_id", "date"])


def test_single_metrics_match_the_combined_table(spark):
    df = spark.createDataFrame(hand_records(), SCHEMA)
    hr = daily.daily_resting_hr(df).toPandas()
    assert sorted(hr["date"]) == [dt.date(2030, 3, 1)]
    sleep = daily.daily_sleep_hours(df).toPandas().set_index("date")["sleep_hours"].to_dict()
    assert sleep == {dt.date(2030, 3, 1): 1.25, dt.date(2030, 3, 2): 6.5, dt.date(2030, 3, 31): 7.0}
    ex = daily.daily_workout_minutes(df).toPandas().set_index("date")["workout_minutes"].to_dict()
    assert ex == {dt.date(2030, 3, 1): 35.0, dt.date(2030, 3, 2): 0.0}


def test_sleep_intervals(spark):
    df = spark.createDataFrame(hand_records(), SCHEMA)
    got = records.sleep_intervals(df).toPandas()
    assert sorted(got["hours"].round(6)) == [0.5, 1.25, 6.0, 7.0]
    assert (got["date"] == dt.date(2030, 3, 1)).sum() == 1


def test_partials_merge_to_the_same_table(spark):
    """Splitting the records in two and merging partial sums gives the table of all records."""
    rows = [r + (i,) for i, r in enumerate(hand_records())]
    df = spark.createDataFrame(rows, SCHEMA + ", i int")
    first = daily.daily_partials(df.where("i < 7"))
    rest = daily.daily_partials(df.where("i >= 7"))
    merged = daily.finish_daily(daily.merge_partials(first.unionByName(rest)))
    assert_same_rows(merged, EXPECTED, key=["subject_id", "date"])


def test_row_order_and_partitioning_do_not_matter(spark):
    df = spark.createDataFrame(hand_records(), SCHEMA)
    shuffled = df.repartition(7).orderBy("value", ascending=False)
    assert_same_rows(daily.daily_metrics(shuffled), EXPECTED, key=["subject_id", "date"])


def test_empty_input_keeps_the_schema(spark):
    out = daily.daily_metrics(spark.createDataFrame([], SCHEMA))
    assert out.columns == ["subject_id", "date", "resting_hr", "hrv", "sleep_hours", "workout_minutes"]
    assert out.count() == 0


def test_session_time_zone_does_not_matter(spark):
    df = spark.createDataFrame(hand_records(), SCHEMA)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("Pacific/Kiritimati", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            rows = daily.daily_metrics(df).collect()
            got = pd.DataFrame([r.asDict() for r in rows])
            assert_same_rows(got, EXPECTED, key=["subject_id", "date"])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_stage_breakdown_adds_up_to_sleep_hours(spark):
    df = spark.createDataFrame(hand_records(), SCHEMA)
    got = records.sleep_stage_breakdown(df).toPandas().set_index("date")
    assert got.loc[dt.date(2030, 3, 1), "core_hours"] == 1.25
    assert got.loc[dt.date(2030, 3, 2), "deep_hours"] == 6.0
    assert got.loc[dt.date(2030, 3, 2), "rem_hours"] == 0.5
    assert got.loc[dt.date(2030, 3, 31), "unspecified_hours"] == 7.0
    sleep = daily.daily_sleep_hours(df).toPandas().set_index("date")["sleep_hours"]
    assert got["total_hours"].sort_index().tolist() == sleep.sort_index().tolist()
