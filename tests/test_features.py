"""Rolling baselines, loads, scores and gaps on a hand-computed subject."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

from vitalflow.operators import features, quality, scoring

from .compare import assert_same_rows

# day, resting_hr, sleep_hours, workout_minutes
INPUT = [
    (1, 50.0, 8.0, None), (2, None, 6.0, 60.0), (3, 52.0, None, 61.0), (4, 54.0, 5.0, None),
    (10, None, None, None), (11, 64.0, None, None), (12, 50.0, None, 30.0), (13, 60.0, 7.0, 90.0),
]
# day: 7-row mean, deviation, 3-row sleep mean, 3-row load, 7-row load, score
EXPECTED = {
    1: (None, None, 8.0, None, None, 0),
    2: (None, None, 7.0, 60.0, 60.0, 0),
    3: (None, None, 7.0, 121.0, 121.0, 2),
    4: (52.0, 2.0, 5.5, 121.0, 121.0, 4),
    10: (52.0, None, 5.0, 61.0, 121.0, 0),
    11: (55.0, 9.0, 5.0, None, 121.0, 1),
    12: (54.0, -4.0, None, 30.0, 151.0, 0),
    13: (56.0, 4.0, 7.0, 120.0, 241.0, 0),
}
SCHEMA = ("subject_id bigint, date date, resting_hr double, hrv double, sleep_hours double, "
          "workout_minutes double, entry_id bigint, fatigue int, soreness int")


def joined(spark, metric: str = "resting_hr", subject: int = 7):
    rows = []
    for day, hr, sleep, work in INPUT:
        hr_col, hrv_col = (hr, None) if metric == "resting_hr" else (None, hr)
        rows.append((subject, dt.date(2030, 1, day), hr_col, hrv_col, sleep, work, subject * 100 + day, 3, 2))
    return spark.createDataFrame(rows, SCHEMA)


def expected(metric: str, subject: int = 7) -> pd.DataFrame:
    out = []
    for day, vals in EXPECTED.items():
        out.append((subject * 100 + day, *vals[:5]))
    return pd.DataFrame(out, columns=["entry_id", f"{metric}_7d_mean", f"{metric}_diff_from_7d_mean",
                                      "sleep_3d_avg", "workout_load_3d_sum", "workout_load_7d_sum"])


@pytest.mark.parametrize("metric", ["resting_hr", "hrv"])
def test_features_by_hand(spark, metric):
    out = features.add_all_features(joined(spark, metric))
    assert_same_rows(out, expected(metric), key=["entry_id"])


def test_scores_by_hand(spark):
    out = scoring.add_risk_score(features.add_all_features(joined(spark))).toPandas()
    got = dict(zip(out["entry_id"], out["risk_score"]))
    assert got == {700 + d: v[5] for d, v in EXPECTED.items()}


def test_other_subjects_do_not_change_a_subject(spark):
    both = joined(spark, subject=7).unionByName(joined(spark, subject=8))
    out = features.add_all_features(both).where("subject_id = 7")
    assert_same_rows(out, expected("resting_hr"), key=["entry_id"])


def test_existing_feature_columns_are_replaced(spark):
    once = features.add_all_features(joined(spark))
    twice = features.add_all_features(once)
    assert twice.columns == once.columns
    assert_same_rows(twice, expected("resting_hr"), key=["entry_id"])


def test_a_day_reported_twice_orders_by_entry(spark):
    rows = [(1, dt.date(2030, 1, 1), 50.0, None, None, 10.0, 2, 3, 2),
            (1, dt.date(2030, 1, 1), 50.0, None, None, 10.0, 1, 3, 2),
            (1, dt.date(2030, 1, 2), 60.0, None, None, 30.0, 3, 3, 2)]
    out = features.add_all_features(spark.createDataFrame(rows, SCHEMA)).toPandas().set_index("entry_id")
    assert out.loc[1, "workout_load_3d_sum"] == 10.0
    assert out.loc[2, "workout_load_3d_sum"] == 20.0
    assert out.loc[3, "workout_load_3d_sum"] == 50.0
    assert out.loc[3, "resting_hr_7d_mean"] == pytest.approx(160 / 3)


def test_missing_days_by_hand(spark):
    daily = joined(spark).select("subject_id", "date", "resting_hr", "hrv", "sleep_hours", "workout_minutes")
    got = quality.missing_days(daily).collect()
    assert len(got) == 1
    assert got[0]["missing"] == 5
    assert got[0]["first_missing"] == [dt.date(2030, 1, d) for d in range(5, 10)]
    single = daily.where("date = '2030-01-01'")
    assert quality.missing_days(single).count() == 0
    assert quality.date_spine(single).count() == 1


def test_load_ratio_by_hand(spark):
    out = scoring.training_load_ratio(features.add_all_features(joined(spark))).toPandas().set_index("entry_id")
    assert pd.isna(out.loc[701, "load_ratio"])
    assert out.loc[702, "load_ratio"] == pytest.approx((60 / 2) / (60 / 2))
    assert out.loc[713, "load_ratio"] == pytest.approx((120 / 3) / (241 / 7))


def test_steady_load_has_ratio_one_from_the_first_row(spark):
    rows = [(1, dt.date(2030, 1, day), 50.0, 40.0, 8.0, 60.0, day, 3, 2) for day in range(1, 10)]
    out = scoring.training_load_ratio(features.add_all_features(spark.createDataFrame(rows, SCHEMA)))
    assert [r["load_ratio"] for r in out.orderBy("date").collect()] == [1.0] * 9
