"""Joining the daily table with self-reports, and the join's bookkeeping.

The join is an inner equi-join on ``(subject_id, date)``. Both sides are
day-level tables, so a subject that dominates the raw records has at most a few
rows per day here; Spark chooses a broadcast or a sort-merge join from measured
sizes, and adaptive execution splits any skewed partition of the sort-merge join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalflow.constants import DAILY_COLUMNS, MANUAL_RATINGS, MANUAL_SCALES
from vitalflow.operators.daily import DAILY_METRICS_CTE
from vitalflow.sources.manual import extra_name

# Names that the rolling features take.
FEATURE_COLUMNS = [
    "resting_hr_7d_mean", "resting_hr_diff_from_7d_mean", "hrv_7d_mean", "hrv_diff_from_7d_mean", "sleep_3d_avg",
    "workout_load_3d_sum", "workout_load_7d_sum", "risk_score", "risk_level",
]


def merge_manual_inputs(daily: DataFrame, manual: DataFrame) -> DataFrame:
    """One row per pair of a daily row and a self-report of the same subject and day.

    A day reported twice gives two rows; manual values pass unchecked; extra
    manual columns are kept after the known ones, those named like a daily metric
    or a feature with the prefix ``manual_``.
    """
    taken, renamed = [*DAILY_COLUMNS, *FEATURE_COLUMNS], []
    for name in manual.columns:
        taken.append(name if name in ("subject_id", "date") else extra_name(name, taken))
        renamed.append(taken[-1])
    manual = manual.toDF(*renamed)
    manual_cols = [f"`{c}`" for c in renamed if c not in ("subject_id", "date")]
    joined = daily.select(*DAILY_COLUMNS).join(
        manual.where(F.col("date").isNotNull()), ["subject_id", "date"], "inner"
    )
    return joined.select(*DAILY_COLUMNS, *manual_cols)


def merge_coverage(daily: DataFrame, manual: DataFrame) -> DataFrame:
    """Per subject: daily rows, dated self-reports, and rows the join yields.

    The join size is computed without running the join: per ``(subject_id,
    date)`` the joined rows are the product of the two sides' counts, so only
    day-level counts are shuffled.
    """
    d = daily.groupBy("subject_id", "date").agg(F.count(F.lit(1)).alias("d"))
    m = manual.where(F.col("date").isNotNull()).groupBy("subject_id", "date") \
        .agg(F.count(F.lit(1)).alias("m"))
    per_day = d.join(m, ["subject_id", "date"], "full")
    return per_day.groupBy("subject_id").agg(
        F.coalesce(F.sum("d"), F.lit(0)).cast("bigint").alias("daily_rows"),
        F.coalesce(F.sum("m"), F.lit(0)).cast("bigint").alias("manual_rows"),
        F.coalesce(F.sum(F.col("d") * F.col("m")), F.lit(0)).cast("bigint").alias("joined_rows"),
    )


def manual_day_duplicates(manual: DataFrame) -> DataFrame:
    """Subject-days with two or more dated self-reports, and how many distinct rating sets they hold.

    Nulls compare equal when counting distinct rating sets, so the six columns
    are packed into one struct, whose distinct count treats null fields as values.
    """
    ratings = F.struct(*[F.col(c) for c in MANUAL_RATINGS])
    per_day = manual.where(F.col("date").isNotNull()).groupBy("subject_id", "date").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_distinct(ratings).alias("distinct_values"),
    )
    return per_day.where(F.col("reports") >= 2)


def manual_input_range_checks(manual: DataFrame, scales: dict) -> DataFrame:
    """Per rating column: values under its scale, over it, and nulls; nothing removed.

    One aggregate computes all eighteen counts in a single pass; ``unpivot``
    then turns the one wide row into one row per column.
    """
    aggs = []
    for c, (lo, hi) in scales.items():
        aggs += [
            F.count_if(F.col(c) < lo).alias(f"{c}__below"),
            F.count_if(F.col(c) > hi).alias(f"{c}__above"),
            F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"),
        ]
    wide = manual.agg(*aggs)
    parts = F.array(*[
        F.struct(F.lit(c).alias("column"),
                 F.col(f"{c}__below").alias("below"),
                 F.col(f"{c}__above").alias("above"),
                 F.col(f"{c}__nulls").alias("nulls"))
        for c in scales
    ])
    return wide.select(F.explode(parts).alias("r")).select("r.*")



# Reference SQL (DuckDB) over the input tables, used by the tests as oracles.
MANUAL_CTE = r"""
manual AS (
  SELECT entry_id, subject_id,
    CASE WHEN regexp_full_match(trim(date), '\d{4}-\d{2}-\d{2}') THEN try_cast(trim(date) AS DATE) END AS date,
    fatigue, soreness, readiness, bjj, lifting, intensity, note, submitted_at
  FROM manual_inputs
)"""

JOINED_CTE = """
joined AS (
  SELECT d.subject_id, d.date, d.resting_hr, d.hrv, d.sleep_hours, d.workout_minutes,
    m.entry_id, m.fatigue, m.soreness, m.readiness, m.bjj, m.lifting, m.intensity, m.note, m.submitted_at
  FROM daily d JOIN manual m ON d.subject_id = m.subject_id AND d.date = m.date
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


MANUAL_INPUTS_SCAN_SQL = _with(MANUAL_CTE) + "\nSELECT * FROM manual"

MERGE_MANUAL_INPUTS_SQL = _with(DAILY_METRICS_CTE, MANUAL_CTE, JOINED_CTE) + "\nSELECT * FROM joined"

MERGE_COVERAGE_SQL = _with(DAILY_METRICS_CTE, MANUAL_CTE, JOINED_CTE) + """
, d AS (SELECT subject_id, count(*) AS n FROM daily GROUP BY subject_id),
m AS (SELECT subject_id, count(*) AS n FROM manual WHERE date IS NOT NULL GROUP BY subject_id),
j AS (SELECT subject_id, count(*) AS n FROM joined GROUP BY subject_id)
SELECT s.subject_id, coalesce(d.n, 0) AS daily_rows, coalesce(m.n, 0) AS manual_rows,
       coalesce(j.n, 0) AS joined_rows
FROM (SELECT subject_id FROM d UNION SELECT subject_id FROM m) s
LEFT JOIN d USING (subject_id) LEFT JOIN m USING (subject_id) LEFT JOIN j USING (subject_id)"""

MANUAL_DAY_DUPLICATES_SQL = _with(MANUAL_CTE) + """
, dated AS (SELECT * FROM manual WHERE date IS NOT NULL),
kinds AS (SELECT DISTINCT subject_id, date, fatigue, soreness, readiness, bjj, lifting, intensity FROM dated)
SELECT r.subject_id, r.date, r.reports, k.distinct_values
FROM (SELECT subject_id, date, count(*) AS reports FROM dated GROUP BY ALL HAVING count(*) >= 2) r
JOIN (SELECT subject_id, date, count(*) AS distinct_values FROM kinds GROUP BY ALL) k USING (subject_id, date)"""


def _range_check_sql(column: str, lo: int, hi: int) -> str:
    return (f"SELECT '{column}' AS \"column\", count(*) FILTER (WHERE {column} < {lo}) AS below, "
            f"count(*) FILTER (WHERE {column} > {hi}) AS above, "
            f"count(*) FILTER (WHERE {column} IS NULL) AS nulls FROM manual_inputs")


MANUAL_INPUT_RANGE_CHECKS_SQL = "\nUNION ALL\n".join(
    _range_check_sql(c, lo, hi) for c, (lo, hi) in MANUAL_SCALES.items())
