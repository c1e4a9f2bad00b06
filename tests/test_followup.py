"""Recovery after exercise and readiness after flagged days, against loops over the rows. Small inputs are made up."""

from __future__ import annotations

import datetime as dt
from itertools import product

import numpy as np
import pandas as pd
import pytest

from vitalflow.operators import followup
from vitalflow.plans import jobs

DAILY = "subject_id bigint, date date, resting_hr double, hrv double, sleep_hours double, workout_minutes double"


def recovery_by_loop(daily: pd.DataFrame) -> dict:
    rows = {(r.subject_id, r.date): r for r in daily.itertuples()}
    out = {}
    for lag, metric in product(range(8), ["resting_hr", "hrv", "sleep_hours"]):
        pairs = {}
        for (subject, date), r in rows.items():
            later = rows.get((subject, date + dt.timedelta(days=lag)))
            if later and not np.isnan([r.workout_minutes, getattr(later, metric)]).any():
                pairs.setdefault(subject, []).append((r.workout_minutes, getattr(later, metric)))
        centred = [np.array(p) - np.mean(p, axis=0) for p in pairs.values()]
        x, y = np.concatenate(centred).T if centred else np.zeros((2, 0))
        flat = not len(x) or min(np.abs(x).max(), np.abs(y).max()) < 1e-9
        out[lag, metric] = (len(x), len(pairs), None if flat else np.corrcoef(x, y)[0, 1])
    return out


def assert_recovery(found: pd.DataFrame, want: dict) -> None:
    assert len(found) == len(want) == 24
    for r in found.itertuples():
        pairs, subjects, correlation = want[r.lag, r.metric]
        assert (r.pairs, r.subjects) == (pairs, subjects)
        assert pd.isna(r.correlation) if correlation is None else r.correlation == pytest.approx(correlation, abs=1e-9)


def test_recovery_equals_a_loop_over_all_pairs(spark, odd_dir):
    daily = jobs.daily_metrics(spark, odd_dir).toPandas().astype({m: float for m in ("resting_hr", "hrv", "sleep_hours", "workout_minutes")})
    assert_recovery(jobs.recovery_after_training(spark, odd_dir).toPandas(), recovery_by_loop(daily))


def test_recovery_ignores_differences_between_people(spark):
    day = dt.date(2030, 1, 1)
    rows = [(s, day + dt.timedelta(days=k), 50.0 + 40 * s + k % 3, 0.1 * 3, None, 10.0 * (k % 3) + 100 * s)
            for s in (1, 2) for k in range(6)] + [(3, day, 44.0, None, None, 5.0)]
    found = followup.recovery_after_training(spark, spark.createDataFrame(rows, DAILY)).toPandas()
    same_day = found[found["lag"] == 0].set_index("metric")
    assert same_day.loc["resting_hr", "correlation"] == pytest.approx(1)
    assert tuple(same_day.loc["resting_hr", ["pairs", "subjects"]]) == (13, 3)
    assert pd.isna(same_day.loc["hrv", "correlation"]) and same_day.loc["hrv", "pairs"] == 12
    assert same_day.loc["sleep_hours", "pairs"] == 0
    assert followup.recovery_after_training(spark, spark.createDataFrame([], DAILY)).count() == 24


def test_thresholds_equal_scoring_each_combination(spark, odd_dir):
    scored = jobs.scored_dataset(spark, odd_dir).toPandas()
    manual = jobs.manual_inputs_scan(spark, odd_dir).toPandas()
    ready = {}
    for r in manual.sort_values("entry_id").itertuples():
        if 1 <= r.readiness <= 10 and not pd.isna(r.date):
            ready[r.subject_id, r.date] = r.readiness
    after = [ready.get((r.subject_id, r.date + dt.timedelta(days=1)), np.nan) for r in scored.itertuples()]
    value = scored.astype({c: float for c in ("sleep_hours", "fatigue", "soreness", *followup.TRIED_THRESHOLDS)})
    found = jobs.tune_risk_thresholds(spark, odd_dir).toPandas().set_index(["resting_hr_bpm", "hrv_ms", "load_minutes", "risk_level"])
    assert len(found) == 81 and found.index.is_unique and len(scored)
    for bpm, ms, minutes in product([3.0, 5.0, 7.0], [3.0, 5.0, 7.0], [60.0, 120.0, 180.0]):
        score = (2 * (value["sleep_hours"] < 6) + 2 * (value["fatigue"] >= 8) + 2 * (value["soreness"] >= 8)
                 + (value["resting_hr_diff_from_7d_mean"].round(6) > bpm) + (value["hrv_diff_from_7d_mean"].round(6) < -ms)
                 + 2 * (value["workout_load_3d_sum"].round(6) > minutes))
        level = np.select([score <= 2, score <= 5], ["low", "medium"], "high")
        for name in ("low", "medium", "high"):
            next_day = pd.Series(after)[level == name]
            row = found.loc[(bpm, ms, minutes, name)]
            assert (row["days"], row["followed_days"]) == (len(next_day), next_day.notna().sum())
            assert row["next_readiness"] == pytest.approx(next_day.mean(), nan_ok=True)
