"""The transparent overload-risk rules as column expressions.

Six rules add points; a missing value, or a column the table lacks, skips its
rule. The score runs from 0 to 10 and maps to a level.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitalflow.constants import (
    ACUTE_LOAD_LIMIT,
    HIGH_RATING,
    HRV_DROP,
    RESTING_HR_RISE,
    SHORT_SLEEP_HOURS,
)


def risk_rules() -> list[tuple[str, str, float, int]]:
    """(column, comparison, threshold, points) for each rule; comparisons are strict or >=."""
    return [
        ("sleep_hours", "<", SHORT_SLEEP_HOURS, 2),
        ("fatigue", ">=", HIGH_RATING, 2),
        ("soreness", ">=", HIGH_RATING, 2),
        ("resting_hr_diff_from_7d_mean", ">", RESTING_HR_RISE, 1),
        ("hrv_diff_from_7d_mean", "<", -HRV_DROP, 1),
        ("workout_load_3d_sum", ">", ACUTE_LOAD_LIMIT, 2),
    ]


def _compare(c: Column, op: str, threshold: float) -> Column:
    if op == "<":
        return c < threshold
    if op == ">":
        return c > threshold
    if op == ">=":
        return c >= threshold
    raise ValueError(f"unknown comparison {op!r}")


def risk_score(columns: list[str] | None = None, rules=None) -> Column:
    """Sum of the points of every rule that holds; rules on absent columns are skipped.

    ``columns`` is the list of columns of the table being scored. NaN counts as
    missing: in Spark ``NaN > 5`` is true, so NaN is excluded explicitly.
    """
    rules = risk_rules() if rules is None else rules
    total = F.lit(0)
    for name, op, threshold, points in rules:
        if columns is not None and name not in columns:
            continue
        c = F.col(name).cast("double")
        holds = (~F.isnan(c)) & _compare(c, op, threshold)
        total = total + F.when(holds, F.lit(points)).otherwise(F.lit(0))
    return total.cast("int")


def risk_level(score) -> Column:
    """``low`` up to 2 points, ``medium`` from 3 to 5, ``high`` from 6."""
    s = F.col(score) if isinstance(score, str) else score
    return F.when(s <= 2, "low").when(s <= 5, "medium").otherwise("high")
