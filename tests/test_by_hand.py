"""Profiles, summaries and previews of a few made-up rows, against answers worked out by hand."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from vitalflow.constants import MODEL_FEATURES
from vitalflow.operators import training
from vitalflow.plans import jobs

from .small_tables import DAILY, EXERCISE, HRV, RHR, SLEEP, write_tables

LEVELS = {11: (4, "medium"), 12: (6, "high"), 13: (8, "high"), 14: (2, "low"), 16: (2, "low"), 18: (2, "low")}

# Pearson correlations of the daily table: sums of products of deviations from the means.
RHR_HRV = 995 / math.sqrt(6006.75 * 500)
RHR_EXERCISE = -810 / math.sqrt(2018 / 3 * 1800)

EXPECTED = {
    "merge_coverage": [(1, 4, 6, 5), (2, 1, 1, 1)],
    "manual_day_duplicates": [(1, 2, 2, 1), (1, 6, 2, 2)],
    "manual_input_range_checks": [("fatigue", 0, 0, 0), ("soreness", 0, 0, 1), ("readiness", 0, 1, 0), ("bjj", 0, 1, 0),
                                  ("lifting", 0, 0, 0), ("intensity", 1, 0, 0)],
    "metric_chart_series": [(s, d, metric, value, 7.0 if metric == "sleep_hours" else None) for s, d, *values in DAILY
                            for metric, value in zip(("resting_hr", "hrv", "sleep_hours", "workout_minutes"), values)],
    "risk_level_counts": [("low", 3, 2), ("medium", 1, 1), ("high", 2, 1)],
    "population_daily_risk": [(1, 2, 1, 1, 0, 0.0), (2, 2, 0, 0, 2, 1.0), (6, 2, 2, 0, 0, 0.0)],
    # The second report of the day makes the mean heart rate 172 / 3, the mean HRV 140 / 3 and the load 150 minutes.
    "high_risk_alerts": [(1, 2, 12, 6, 0.5, 9, 9, None, None, 90.0), (1, 2, 13, 8, 0.5, 9, 9, 60 - 172 / 3, 50 - 140 / 3, 150.0)],
    # 1 January 2030 is a Tuesday, so its week starts on 31 December.
    "weekly_risk_summary": [(1, 31, 5, 22 / 5, 2, 1, 2), (2, 31, 1, 2.0, 1, 0, 0)],
    "preview_daily_rows": [(*row, rank) for row, rank in zip(DAILY, (1, 2, 3, 4, 1))],
    "record_parse_failures": [(SLEEP, 3, 0, 3), (EXERCISE, 3, 0, 0), (HRV, 4, 0, 0), (RHR, 6, 0, 1), ("Steps", 3, 1, 1), (None, 1, 0, 0)],
    "record_type_counts": [(SLEEP, 3, 0.15), (EXERCISE, 3, 0.15), (HRV, 4, 0.2), (RHR, 6, 0.3), ("Steps", 3, 0.15), (None, 1, 0.05)],
    "top_record_types": [(1, RHR, 6), (2, HRV, 4), (3, SLEEP, 3), (4, EXERCISE, 3), (5, "Steps", 3)],
    "summary_statistics": [("resting_hr", 4, 66.75, math.sqrt(6006.75 / 3), 25.0, 45.25, 56.0, 77.5, 130.0),
                           ("hrv", 4, 55.0, math.sqrt(500 / 3), 40.0, 47.5, 55.0, 62.5, 70.0),
                           ("sleep_hours", 2, 4.25, math.sqrt(2 * 3.75**2), 0.5, 2.375, 4.25, 6.125, 8.0),
                           ("workout_minutes", 3, 60.0, 30.0, 30.0, 45.0, 60.0, 75.0, 90.0)],
    "plausibility_checks": [("resting_hr", "below", 30.0, 1), ("resting_hr", "above", 120.0, 1), ("sleep_hours", "below", 1.0, 1),
                            ("sleep_hours", "above", 16.0, 0)],
    "table_profile": [(1, "subject_id", "bigint", 5), (2, "date", "date", 5), (3, "resting_hr", "double", 5), (4, "hrv", "double", 5),
                      (5, "sleep_hours", "double", 5), (6, "workout_minutes", "double", 5)],
    "subject_quality_profile": [(1, 15, 4, 1, 6, 2, 6, 5, 2), (2, 5, 1, 1, 1, 0, 2, 1, 1), (3, 0, 0, None, None, 0, 0, 0, 0)],
    "approx_subjects_per_type": [(SLEEP, 1, 3), (EXERCISE, 1, 3), (HRV, 2, 4), (RHR, 2, 6), ("Steps", 2, 3), (None, 1, 1)],
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    return write_tables(spark, str(tmp_path_factory.mktemp("small")))


def rows(df) -> list[tuple]:
    """Rows in one order, with days of the month for dates and rounded numbers."""
    def plain(v):
        return v.day if isinstance(v, dt.date) else round(v, 9) if isinstance(v, float) else v

    return sorted((tuple(map(plain, r)) for r in df), key=str)


@pytest.mark.parametrize("name", EXPECTED)
def test_the_job_gives_the_answers_worked_out_by_hand(spark, tables, name):
    assert rows(getattr(jobs, name)(spark, tables).collect()) == rows(EXPECTED[name])


def test_scores_and_previews_of_records(spark, tables):
    assert {r["entry_id"]: (r["risk_score"], r["risk_level"]) for r in jobs.risk_scores(spark, tables).collect()} == LEVELS
    first = jobs.preview_records(spark, tables, 2).select("subject_id", "rank", "type", "value").collect()
    # Equal starts are put in order of the type text, a missing type first.
    assert rows(first) == rows([(1, 1, SLEEP, "HKCategoryValueSleepAnalysisAsleep"), (1, 2, EXERCISE, "30"),
                                (2, 1, None, "1"), (2, 2, HRV, "70")])


def test_missing_values_per_column(spark, tables):
    nulls = {(r["table_name"], r["column"]): (r["nulls"], r["rows"]) for r in jobs.null_counts(spark, tables).collect()}
    assert {c: n for (t, c), n in nulls.items() if t == "daily"} == {
        "subject_id": (0, 5), "date": (0, 5), "resting_hr": (1, 5), "hrv": (1, 5), "sleep_hours": (3, 5), "workout_minutes": (2, 5)}
    combined = {c: n for (t, c), (n, total) in nulls.items() if t == "combined" and n and total == 6}
    assert combined == {"note": 6, "sleep_hours": 3, "workout_minutes": 1, "soreness": 1, "sleep_3d_avg": 1, "resting_hr_7d_mean": 3,
                        "resting_hr_diff_from_7d_mean": 3, "hrv_7d_mean": 3, "hrv_diff_from_7d_mean": 3,
                        "workout_load_3d_sum": 1, "workout_load_7d_sum": 1}


def test_correlations_and_statistics_within_subjects(spark, tables):
    pooled = {tuple(r[:2]): (r["pairs"], r["r"]) for r in jobs.correlation_matrix(spark, tables).collect()}
    assert len(pooled) == 16 and pooled["hrv", "resting_hr"] == pooled["resting_hr", "hrv"] == (4, pytest.approx(RHR_HRV))
    assert pooled["resting_hr", "workout_minutes"] == (3, pytest.approx(RHR_EXERCISE))
    assert pooled["sleep_hours", "hrv"] == (2, pytest.approx(-1)) and pooled["hrv", "hrv"] == (4, pytest.approx(1))
    own = {tuple(r[:3]): (r["pairs"], r["r"]) for r in jobs.per_subject_correlation(spark, tables).collect()}
    assert own[1, "hrv", "workout_minutes"] == (3, pytest.approx(1)) and own[2, "hrv", "resting_hr"] == (1, None)
    stats = {tuple(r[:2]): tuple(r[2:]) for r in jobs.per_subject_summary_statistics(spark, tables).collect()}
    assert stats[1, "hrv"] == (3, 50.0, 10.0, 40.0, 45.0, 50.0, 55.0, 60.0)
    assert stats[2, "hrv"] == (1, 70.0, None, *[70.0] * 5) and stats[2, "sleep_hours"] == (0, *[None] * 7)


def test_approximate_statistics_are_values_of_the_right_rank(spark, tables):
    got = {r["metric"]: r for r in jobs.approx_summary_statistics(spark, tables).collect()}
    assert (got["hrv"]["count"], got["hrv"]["mean"], got["hrv"]["q50"]) == (4, 55.0, 50.0)
    assert got["workout_minutes"]["q50"] == 60.0


def test_feature_rows_and_their_fill_values(spark):
    features = [(5.0, 1.0, None, 30.0, 7, None), (None, 3.0, 2.0, 50.0, 9, 4), (7.0, 8.0, None, None, None, 6)]
    columns = ", ".join(f"{f} {'int' if f in ('fatigue', 'soreness') else 'double'}" for f in MODEL_FEATURES)
    split = spark.createDataFrame([(1, dt.date(2030, 1, i), i, "train", *f, "low", "x") for i, f in enumerate(features, 1)],
                                  f"subject_id bigint, date date, entry_id bigint, split string, {columns}, risk_level string, note string")
    matrix = training.feature_matrix(split)
    assert rows(matrix.collect()) == rows((1, i, i, "train", *f, "low") for i, f in enumerate(features, 1))
    for exact in True, False:
        fill = {r["feature"]: (r["median"], r["values"]) for r in training.median_fill_values(matrix, exact=exact).collect()}
        assert fill["hrv_diff_from_7d_mean"] == (3.0, 3) and fill["resting_hr_diff_from_7d_mean"] == (2.0, 1)
        assert fill["sleep_hours"] == (6.0 if exact else 5.0, 2)
    filled = training.apply_fill_values(matrix, dict(zip(MODEL_FEATURES, (6.0, 3.0, 2.0, 40.0, 8.0, 5.0))))
    assert [tuple(r)[4:10] for r in filled.orderBy("entry_id").collect()] == [
        (5.0, 1.0, 2.0, 30.0, 7.0, 5.0), (6.0, 3.0, 2.0, 50.0, 9.0, 4.0), (7.0, 8.0, 2.0, 40.0, 8.0, 6.0)]
