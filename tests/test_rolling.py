"""Places of rows in a subject's history."""

from __future__ import annotations

import datetime as dt

from vitalflow.operators import records, rolling

SCHEMA = "subject_id bigint, date date, entry_id bigint"


def test_positions_and_first_rows_by_hand(spark):
    day = dt.date(2030, 1, 1)
    df = spark.createDataFrame([(1, day, 5), (1, day, 4), (1, day + dt.timedelta(9), 3), (2, day, 9)], SCHEMA)
    placed = {r["entry_id"]: (r["position"], r["n_rows"]) for r in
              rolling.with_positions(df, ["date", "entry_id"]).collect()}
    assert placed == {4: (1, 3), 5: (2, 3), 3: (3, 3), 9: (1, 1)}
    first = rolling.first_rows(df, ["date", "entry_id"], 2).collect()
    assert {(r["entry_id"], r["rank"]) for r in first} == {(4, 1), (5, 2), (9, 1)}


def test_empty_input(spark):
    assert rolling.with_positions(spark.createDataFrame([], SCHEMA), ["date"]).count() == 0


def test_only_the_first_days_rows_are_sorted_for_a_preview(spark):
    day = dt.date(2030, 1, 1)
    rows = [(who, day + dt.timedelta(d), 10 * d + k) for who in (1, None) for d in range(5) for k in range(2)]
    kept = records.of_first_days(spark.createDataFrame([*rows, (2, day, 0)], SCHEMA), 3).collect()
    # Three rows need two days of two rows each.
    assert sorted(map(str, kept)) == sorted(
        f"Row(subject_id={who}, date={day + dt.timedelta(d)!r}, entry_id={10 * d + k})"
        for who, d, k in [*((w, d, k) for w in (1, None) for d in range(2) for k in range(2)), (2, 0, 0)])
