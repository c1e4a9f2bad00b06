"""Rolling personal baselines and training loads over each subject's joined rows.

Frames count rows, not calendar days: a "7-day" baseline is the current row and
the six rows before it, whatever gaps lie between them, and today is part of
its own baseline. Rows are ordered by ``date`` and then ``entry_id``, which
makes the order total when a day was reported twice.

All features of one call share one window specification, so Spark sorts once
and evaluates every frame in the same pass.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from vitalflow.constants import (
    ACUTE_LOAD_ROWS,
    BASELINE_MIN_VALUES,
    BASELINE_ROWS,
    CHRONIC_LOAD_ROWS,
    SLEEP_WINDOW,
)
from vitalflow.operators import rolling

ORDER = ["date", "entry_id"]


def rows_frame(w: WindowSpec, n: int) -> WindowSpec:
    """The current row and the ``n - 1`` rows before it."""
    return w.rowsBetween(-(n - 1), Window.currentRow)


def rolling_mean(w: WindowSpec, column: str, rows: int, min_values: int) -> Column:
    """Mean of the non-null values in the frame, null when fewer than ``min_values`` exist."""
    f = rows_frame(w, rows)
    return F.when(F.count(column).over(f) >= min_values, F.avg(column).over(f))


def rolling_sum(w: WindowSpec, column: str, rows: int) -> Column:
    """Sum of the non-null values in the frame; null, not 0, when all are null."""
    return F.sum(column).over(rows_frame(w, rows))


def baseline_columns(w: WindowSpec, column: str, rows: int = BASELINE_ROWS,
                     min_values: int = BASELINE_MIN_VALUES) -> dict[str, Column]:
    mean = rolling_mean(w, column, rows, min_values)
    return {
        f"{column}_7d_mean": mean,
        f"{column}_diff_from_7d_mean": F.col(column) - mean,
    }


def sleep_columns(w: WindowSpec, window: int = SLEEP_WINDOW) -> dict[str, Column]:
    return {f"sleep_{window}d_avg": rolling_mean(w, "sleep_hours", window, 1)}


def load_columns(w: WindowSpec) -> dict[str, Column]:
    return {
        "workout_load_3d_sum": rolling_sum(w, "workout_minutes", ACUTE_LOAD_ROWS),
        "workout_load_7d_sum": rolling_sum(w, "workout_minutes", CHRONIC_LOAD_ROWS),
    }


def feature_columns(w: WindowSpec) -> dict[str, Column]:
    cols = {}
    cols.update(baseline_columns(w, "resting_hr"))
    cols.update(baseline_columns(w, "hrv"))
    cols.update(sleep_columns(w))
    cols.update(load_columns(w))
    return cols


def add_rolling(joined: DataFrame, build: Callable[[WindowSpec], dict[str, Column]]) -> DataFrame:
    """``joined`` plus the columns that ``build`` makes for the window of a subject's rows.

    Columns of the same names already present are replaced, not duplicated.
    """
    columns = build(rolling.subject_window(*ORDER))
    return joined.drop(*columns).withColumns(columns)


def resting_hr_baseline(joined: DataFrame) -> DataFrame:
    return add_rolling(joined, lambda w: baseline_columns(w, "resting_hr"))


def hrv_baseline(joined: DataFrame) -> DataFrame:
    return add_rolling(joined, lambda w: baseline_columns(w, "hrv"))


def sleep_rolling_avg(joined: DataFrame, window: int = SLEEP_WINDOW) -> DataFrame:
    return add_rolling(joined, lambda w: sleep_columns(w, window))


def training_load_sums(joined: DataFrame) -> DataFrame:
    return add_rolling(joined, load_columns)


def add_all_features(joined: DataFrame) -> DataFrame:
    """Every input column plus the seven features; existing columns of those names are replaced."""
    return add_rolling(joined, feature_columns)


# Reference SQL (DuckDB): the joined rows with the seven features; ``joined`` is
# defined by the caller's preceding common table expressions.
COMBINED_CTE = """
combined AS (
  SELECT j.*,
    CASE WHEN count(resting_hr) OVER w7 >= 3 THEN avg(resting_hr) OVER w7 END AS resting_hr_7d_mean,
    resting_hr - CASE WHEN count(resting_hr) OVER w7 >= 3 THEN avg(resting_hr) OVER w7 END
      AS resting_hr_diff_from_7d_mean,
    CASE WHEN count(hrv) OVER w7 >= 3 THEN avg(hrv) OVER w7 END AS hrv_7d_mean,
    hrv - CASE WHEN count(hrv) OVER w7 >= 3 THEN avg(hrv) OVER w7 END AS hrv_diff_from_7d_mean,
    avg(sleep_hours) OVER w3 AS sleep_3d_avg,
    sum(workout_minutes) OVER w3 AS workout_load_3d_sum,
    sum(workout_minutes) OVER w7 AS workout_load_7d_sum
  FROM joined j
  WINDOW w7 AS (PARTITION BY subject_id ORDER BY date, entry_id ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
         w3 AS (PARTITION BY subject_id ORDER BY date, entry_id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
)"""
