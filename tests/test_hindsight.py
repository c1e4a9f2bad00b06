"""Scores as known at report time, and double counts, by hand and by recomputing them. All rows are made up or given."""

from __future__ import annotations

import datetime as dt
import os
import time

import duckdb
import pandas as pd

from vitalflow.constants import EXERCISE_TYPE, RESTING_HR_TYPE, SLEEP_TYPE
from vitalflow.operators import daily, known
from vitalflow.plans import jobs, reference_sql

RECORDS = ("subject_id bigint, type string, sourceName string, unit string, creationDate string, startDate string, "
           "endDate string, value string, device string, ingested_at timestamp")
REPORTS = "entry_id bigint, subject_id bigint, date date, fatigue int, soreness int, submitted_at timestamp"


def at(day: int, hour: int = 12) -> dt.datetime:
    return dt.datetime(2030, 1, day, hour)


def record(kind, day, start, end, value, arrived, source="watch"):
    stamps = [f"2030-01-{day:02d} {t}:00 +0100" for t in (start, end)]
    return 1, kind, source, None, None, *stamps, value, None, arrived


def test_overlapping_sleep_and_copies_count_once(spark):
    core, rem = "HKCategoryValueSleepAnalysisAsleepCore", "HKCategoryValueSleepAnalysisAsleepREM"
    rows = [
        record(SLEEP_TYPE, 2, "00:00", "03:00", core, at(2)),
        record(SLEEP_TYPE, 2, "00:00", "03:00", core, at(3)),  # synced again: a copy
        record(SLEEP_TYPE, 2, "01:00", "02:00", rem, at(2), "phone"),  # inside the first
        record(SLEEP_TYPE, 2, "02:30", "04:00", rem, at(2), "phone"),  # reaches an hour beyond it
        record(SLEEP_TYPE, 2, "05:00", "06:00", core, at(2)),
        record(EXERCISE_TYPE, 2, "10:00", "10:30", "30", at(2)),
        record(EXERCISE_TYPE, 2, "10:00", "10:30", "30", at(4)),
        record(EXERCISE_TYPE, 2, "10:00", "10:30", "30", at(2), "phone"),  # another source, not a copy
        record(RESTING_HR_TYPE, 3, "08:00", "08:00", "50", at(3)),
        record(RESTING_HR_TYPE, 3, "08:00", "08:00", "50", at(3)),
        record(RESTING_HR_TYPE, 3, "09:00", "09:00", "56", at(3)),
    ]
    frame = spark.createDataFrame(rows, RECORDS)
    once = {r["date"].day: tuple(r)[2:] for r in daily.daily_metrics_once(frame).collect()}
    assert once == {2: (None, None, 5.0, 60.0), 3: (53.0, None, None, None)}
    plain = {r["date"].day: tuple(r)[2:] for r in daily.daily_metrics(frame).collect()}
    assert plain == {2: (None, None, 9.5, 90.0), 3: (52.0, None, None, None)}


def test_double_counts_keep_every_scored_row(spark, odd_dir):
    rows = jobs.double_count_effect(spark, odd_dir).toPandas()
    scored = jobs.scored_dataset(spark, odd_dir).toPandas()
    assert sorted(rows["entry_id"]) == sorted(scored["entry_id"]) and len(rows)
    assert (rows["sleep_hours"].isna() == rows["sleep_hours_once"].isna()).all()
    assert not (rows["sleep_hours_once"] > rows["sleep_hours"] + 1e-9).any()
    assert (rows["sleep_hours_once"] < rows["sleep_hours"]).any()


def test_only_what_had_arrived_counts(spark):
    records = spark.createDataFrame([
        record(EXERCISE_TYPE, 1, "10:00", "11:00", "100", at(1)),
        record(EXERCISE_TYPE, 2, "10:00", "11:00", "10", at(2)),
        record(EXERCISE_TYPE, 2, "12:00", "13:00", "50", at(4)),  # late: unknown to the report of day 2 and 3
        record(EXERCISE_TYPE, 3, "10:00", "11:00", "5", at(3)),
        record(EXERCISE_TYPE, 4, "10:00", "11:00", "5", at(9)),  # after every report
    ], RECORDS)
    reports = spark.createDataFrame([
        (11, 1, at(1).date(), 1, 1, at(6)),  # handed in late: unknown to the reports before it
        (12, 1, at(2).date(), 9, 1, at(2)),  # at the very moment its record arrives
        (13, 1, at(3).date(), 1, 9, at(3, 20)),
        (14, 1, at(4).date(), 9, 9, at(5)),
        (15, 1, at(3).date(), 1, 1, at(7)),  # a second report of day 3 that knows everything before
        (16, 1, None, 9, 9, at(7)),
        (17, 2, at(3).date(), 9, 9, at(7)),  # no records at all
    ], REPORTS)
    got = {r["entry_id"]: (r["known_score"], r["known_level"]) for r in known.known_scores(records, reports).collect()}
    # Loads: 11 has 100; 12 has 10; 13 has 10 + 5; 14 has no daily row yet; 15 has 60 + 5 + 5 within three rows.
    assert got == {11: (0, "low"), 12: (2, "low"), 13: (2, "low"), 15: (0, "low")}
    none = spark.createDataFrame([], REPORTS)
    assert known.known_scores(records, none).collect() == []


def test_cutoffs_are_found_for_every_day_by_sorting_only_days_with_reports(spark, capsys):
    reports = spark.createDataFrame([
        (1, 1, None, 1, 1, at(3)),
        (2, 1, None, 1, 1, at(6, 9)),
        (3, 1, None, 1, 1, at(6, 8)),
        (4, 2, None, 1, 1, at(4)),
    ], REPORTS)
    days = known.cutoffs_by_day(reports, at(2).date())
    got = {(r["subject_id"], r["arrival_day"].day): (r["cutoffs"], r["next"]) for r in days.collect()}
    assert got == {
        (1, 2): (None, at(3)), (1, 3): ([at(3)], at(6, 8)), (1, 4): (None, at(6, 8)), (1, 5): (None, at(6, 8)),
        (1, 6): ([at(6, 8), at(6, 9)], None),
        (2, 2): (None, at(4)), (2, 3): (None, at(4)), (2, 4): ([at(4)], None),
    }
    days.explain()
    plan = capsys.readouterr().out
    assert 0 < plan.index("Generate") < plan.index("Window")  # the calendar is filled in after the sort


def test_known_scores_equal_a_run_over_the_data_of_that_time(spark, small_dir):
    rows = jobs.risk_known_at_report(spark, small_dir).toPandas().sort_values("entry_id")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    reports = os.path.join(small_dir, "manual_inputs.parquet")
    submitted = dict(con.execute(f"SELECT entry_id, submitted_at FROM read_parquet('{reports}')").fetchall())
    differ = rows[rows["known_score"] != rows["final_score"]]
    assert 0 < len(differ) < len(rows)
    for _, row in [*differ.iloc[::3].iterrows(), *rows.iloc[::20].iterrows()]:
        for table, arrived in ("health_records", "ingested_at"), ("manual_inputs", "submitted_at"):
            path = os.path.join(small_dir, f"{table}.parquet")
            con.execute(f"CREATE OR REPLACE VIEW {table} AS SELECT * FROM read_parquet('{path}') "
                        f"WHERE {arrived} <= TIMESTAMP '{submitted[row['entry_id']]:%Y-%m-%d %H:%M:%S.%f}'")
        want = con.execute(f"SELECT risk_score, risk_level FROM ({reference_sql.SCORED_DATASET_SQL}) "
                           f"WHERE entry_id = {row['entry_id']}").fetchall()
        got = [] if row["known_level"] is None else [(int(row["known_score"]), row["known_level"])]
        assert got == want, row["entry_id"]


def test_a_long_history_takes_little_time():
    n = 3000
    days = [dt.date(2020, 1, 1) + dt.timedelta(i) for i in range(n)]
    evening = pd.to_datetime(days) + pd.Timedelta(hours=20)
    reports = pd.DataFrame({"subject_id": 1, "date": days, "entry_id": range(n), "fatigue": 1.0, "soreness": 1.0,
                            "submitted_at": evening})
    # Half of each day's sums arrive in time for its own report, the other half two days later.
    sums = pd.DataFrame({"subject_id": 1, "date": days * 2, "since": [*evening, *(evening + pd.Timedelta(days=2))]}
                        | dict.fromkeys(daily.PARTIAL_COLUMNS, 1.0))
    begun = time.process_time()
    rows = known._known_rows(reports, sums)
    assert time.process_time() - begun < 1
    last = rows[rows["frame"] == n - 1].sort_values("date")
    assert last["ex_sum"].tolist() == [2.0] * (known.FRAME_ROWS - 2) + [1.0, 1.0]
