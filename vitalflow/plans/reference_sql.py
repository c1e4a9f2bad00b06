"""Reference SQL (DuckDB) for the jobs in ``jobs``, one constant per job.

Each statement reads the input tables registered as views under their own
names (``health_records``, ``manual_inputs``, ``subjects``) and states what the
job of the same name returns. The tests compare every job with its statement.
Jobs whose result has no fixed value (fitted coefficients, predictions,
approximate sketches) or needs an XML parser have no statement here.
"""

from __future__ import annotations

from vitalflow.constants import DAILY_METRICS, FEATURE_COLUMNS, MODEL_FEATURES
from vitalflow.operators.daily import (
    DAILY_HRV_SQL,
    DAILY_METRICS_CTE,
    DAILY_METRICS_SQL,
    DAILY_RESTING_HR_SQL,
    DAILY_SLEEP_HOURS_SQL,
    DAILY_WORKOUT_MINUTES_SQL,
)
from vitalflow.operators.features import COMBINED_CTE
from vitalflow.operators.merge import (
    JOINED_CTE,
    MANUAL_CTE,
    MANUAL_DAY_DUPLICATES_SQL,
    MANUAL_INPUT_RANGE_CHECKS_SQL,
    MANUAL_INPUTS_SCAN_SQL,
    MERGE_COVERAGE_SQL,
    MERGE_MANUAL_INPUTS_SQL,
)
from vitalflow.operators.records import (
    ASLEEP_STAGE_FILTER_SQL,
    FILTER_BY_TYPE_SQL,
    PREVIEW_RECORDS_SQL,
    RECORD_PARSE_FAILURES_SQL,
    RECORD_TYPE_COUNTS_SQL,
    SLEEP_INTERVALS_SQL,
    SLEEP_STAGE_BREAKDOWN_SQL,
    TOP_RECORD_TYPES_SQL,
    TYPED_RECORDS_SQL,
)
from vitalflow.operators.scoring import SCORED_CTE
from vitalflow.sources.manual import REQUIRED_COLUMNS_CHECK_SQL


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


BASE = _with(DAILY_METRICS_CTE, MANUAL_CTE, JOINED_CTE, COMBINED_CTE, SCORED_CTE)

COMBINED_DATASET_SQL = BASE + "SELECT * FROM combined"
ALL_FEATURES_SQL = COMBINED_DATASET_SQL
SCORED_DATASET_SQL = BASE + "SELECT * FROM scored"

RESTING_HR_BASELINE_SQL = BASE + (
    "SELECT subject_id, date, entry_id, resting_hr, resting_hr_7d_mean, resting_hr_diff_from_7d_mean "
    "FROM combined")
HRV_BASELINE_SQL = BASE + (
    "SELECT subject_id, date, entry_id, hrv, hrv_7d_mean, hrv_diff_from_7d_mean FROM combined")
SLEEP_ROLLING_AVG_SQL = BASE + "SELECT subject_id, date, entry_id, sleep_hours, sleep_3d_avg FROM combined"
TRAINING_LOAD_SUMS_SQL = BASE + (
    "SELECT subject_id, date, entry_id, workout_minutes, workout_load_3d_sum, workout_load_7d_sum "
    "FROM combined")

RISK_SCORES_SQL = BASE + "SELECT subject_id, date, entry_id, risk_score, risk_level FROM scored"

RISK_LEVEL_COUNTS_SQL = BASE + """
SELECT l.risk_level, count(s.subject_id) AS days, count(DISTINCT s.subject_id) AS subjects
FROM (VALUES ('low'), ('medium'), ('high')) l(risk_level)
LEFT JOIN scored s USING (risk_level) GROUP BY l.risk_level"""

POPULATION_DAILY_RISK_SQL = BASE + """
SELECT date, count(*) AS scored,
  count(*) FILTER (WHERE risk_level = 'low') AS low,
  count(*) FILTER (WHERE risk_level = 'medium') AS medium,
  count(*) FILTER (WHERE risk_level = 'high') AS high,
  count(*) FILTER (WHERE risk_level = 'high') / count(*) AS share_high
FROM scored GROUP BY date"""

WEEKLY_RISK_SUMMARY_SQL = BASE + """
SELECT subject_id, CAST(date_trunc('week', date) AS DATE) AS week_start, count(*) AS days,
  avg(risk_score) AS mean_score,
  count(*) FILTER (WHERE risk_level = 'low') AS low,
  count(*) FILTER (WHERE risk_level = 'medium') AS medium,
  count(*) FILTER (WHERE risk_level = 'high') AS high
FROM scored GROUP BY ALL"""

TRAINING_LOAD_RATIO_SQL = BASE + """
SELECT subject_id, date, entry_id, workout_load_3d_sum, workout_load_7d_sum,
  CASE WHEN workout_load_7d_sum <> 0
    THEN (workout_load_3d_sum / least(place, 3)) / (workout_load_7d_sum / least(place, 7)) END AS load_ratio
FROM (SELECT *, row_number() OVER (PARTITION BY subject_id ORDER BY date, entry_id) AS place FROM combined)"""

HIGH_RISK_ALERTS_SQL = BASE + """
SELECT subject_id, date, entry_id, risk_score, sleep_hours, fatigue, soreness,
  resting_hr_diff_from_7d_mean, hrv_diff_from_7d_mean, workout_load_3d_sum
FROM scored WHERE risk_level = 'high'"""

SPLIT = BASE + """,
positioned AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY subject_id ORDER BY date, entry_id) AS INTEGER) AS position,
    count(*) OVER (PARTITION BY subject_id) AS n_rows
  FROM scored
),
split AS (
  SELECT * EXCLUDE (n_rows),
    CASE WHEN position <= floor(n_rows * 0.8) THEN 'train' ELSE 'test' END AS split
  FROM positioned WHERE n_rows >= 20
)
"""

CHRONOLOGICAL_SPLIT_SQL = SPLIT + "SELECT subject_id, date, entry_id, position, split FROM split"

MIN_ROWS_GUARD_SQL = BASE + """
SELECT s.subject_id, coalesce(c.n, 0) AS rows, coalesce(c.n, 0) >= 20 AS eligible
FROM subjects s LEFT JOIN (SELECT subject_id, count(*) AS n FROM scored GROUP BY subject_id) c USING (subject_id)"""

LABEL_DISTRIBUTION_SQL = SPLIT + """
SELECT g.split, g.risk_level, count(s.entry_id) AS rows,
  (SELECT count(*) FROM split x WHERE x.split = g.split) AS split_rows
FROM (SELECT * FROM (VALUES ('train'), ('test')) a(split), (VALUES ('low'), ('medium'), ('high')) b(risk_level)) g
LEFT JOIN split s ON s.split = g.split AND s.risk_level = g.risk_level
GROUP BY g.split, g.risk_level"""

_FEATURES = ", ".join(f"CAST({f} AS DOUBLE) AS {f}" for f in MODEL_FEATURES)
FEATURE_MATRIX_SQL = SPLIT + f"SELECT subject_id, date, entry_id, split, {_FEATURES}, risk_level FROM split"

MEDIAN_IMPUTER_FIT_SQL = SPLIT + "\nUNION ALL\n".join(
    f"SELECT '{f}' AS feature, median(CAST({f} AS DOUBLE)) AS median, count({f}) AS \"values\" "
    f"FROM split WHERE split = 'train'"
    for f in MODEL_FEATURES)

_FILLED = ", ".join(
    f"coalesce(CAST({f} AS DOUBLE), (SELECT median(CAST({f} AS DOUBLE)) FROM split WHERE split = 'train')) AS {f}"
    for f in MODEL_FEATURES)
MEDIAN_IMPUTER_APPLY_SQL = SPLIT + f"SELECT subject_id, date, entry_id, split, {_FILLED}, risk_level FROM split"

BALANCED_CLASS_WEIGHTS_SQL = SPLIT + """
, t AS (SELECT risk_level, count(*) AS rows FROM split WHERE split = 'train' GROUP BY risk_level)
SELECT risk_level, rows, (SELECT sum(rows) FROM t) / ((SELECT count(*) FROM t) * rows) AS weight FROM t"""

STAND_IN = SPLIT + """,
pairs AS (
  SELECT * FROM (
    SELECT split, risk_level AS actual,
      lag(risk_level) OVER (PARTITION BY subject_id ORDER BY date, entry_id) AS predicted
    FROM split) WHERE split = 'test'
),
cells AS (
  SELECT a.l AS actual, p.l AS predicted,
    (SELECT count(*) FROM pairs x WHERE x.actual = a.l AND x.predicted = p.l) AS rows
  FROM (VALUES ('low'), ('medium'), ('high')) a(l), (VALUES ('low'), ('medium'), ('high')) p(l)
)
"""

CONFUSION_MATRIX_SQL = STAND_IN + "SELECT actual, predicted, rows FROM cells"

CLASSIFICATION_REPORT_SQL = STAND_IN + """,
per AS (
  SELECT l AS row,
    (SELECT rows FROM cells WHERE actual = l AND predicted = l) AS tp,
    (SELECT sum(rows) FROM cells WHERE actual = l) AS support,
    (SELECT sum(rows) FROM cells WHERE predicted = l) AS pred
  FROM (VALUES ('low'), ('medium'), ('high')) v(l)
),
m AS (
  SELECT row, support, tp,
    CASE WHEN pred > 0 THEN tp / pred ELSE 0.0 END AS precision,
    CASE WHEN support > 0 THEN tp / support ELSE 0.0 END AS recall
  FROM per
),
f AS (
  SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1
  FROM m
),
tot AS (SELECT sum(support) AS n, sum(tp) AS correct FROM f)
SELECT row, precision, recall, f1, CAST(support AS BIGINT) AS support FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, CASE WHEN n > 0 THEN correct / n ELSE 0.0 END, n FROM tot
UNION ALL SELECT 'macro', avg(precision), avg(recall), avg(f1), (SELECT n FROM tot) FROM f
UNION ALL SELECT 'weighted',
  CASE WHEN (SELECT n FROM tot) > 0 THEN sum(precision * support) / (SELECT n FROM tot) ELSE 0.0 END,
  CASE WHEN (SELECT n FROM tot) > 0 THEN sum(recall * support) / (SELECT n FROM tot) ELSE 0.0 END,
  CASE WHEN (SELECT n FROM tot) > 0 THEN sum(f1 * support) / (SELECT n FROM tot) ELSE 0.0 END,
  (SELECT n FROM tot) FROM f"""

DAILY = _with(DAILY_METRICS_CTE)

DATE_SPINE_SQL = DAILY + """
SELECT subject_id, CAST(d AS DATE) AS date FROM (
  SELECT subject_id, unnest(generate_series(CAST(min(date) AS TIMESTAMP), CAST(max(date) AS TIMESTAMP),
                                            INTERVAL 1 DAY)) AS d
  FROM daily GROUP BY subject_id)"""

MISSING_DAYS_SQL = DAILY + """,
spine AS (""" + DATE_SPINE_SQL.replace(DAILY, "") + """),
eligible AS (SELECT subject_id FROM daily GROUP BY subject_id HAVING count(*) >= 2),
gaps AS (SELECT s.subject_id, s.date FROM spine s ANTI JOIN daily d USING (subject_id, date))
SELECT e.subject_id, count(g.date) AS missing,
  coalesce(list_slice(list(g.date ORDER BY g.date) FILTER (WHERE g.date IS NOT NULL), 1, 10), []) AS first_missing
FROM eligible e LEFT JOIN gaps g USING (subject_id) GROUP BY e.subject_id"""

METRIC_CHART_SERIES_SQL = DAILY + "\nUNION ALL\n".join(
    f"SELECT subject_id, date, '{m}' AS metric, {m} AS value, "
    f"{'7.0' if m == 'sleep_hours' else 'CAST(NULL AS DOUBLE)'} AS target FROM daily"
    for m in DAILY_METRICS)

PREVIEW_DAILY_ROWS_SQL = DAILY + """
SELECT *, CAST(row_number() OVER (PARTITION BY subject_id ORDER BY date) AS INTEGER) AS rank
FROM daily QUALIFY rank <= 10"""

_DAILY_COLS = ["subject_id", "date", *DAILY_METRICS]
_COMBINED_COLS = ["subject_id", "date", *DAILY_METRICS, "entry_id", "fatigue", "soreness", "readiness", "bjj",
                  "lifting", "intensity", "note", "submitted_at", *FEATURE_COLUMNS]
NULL_COUNTS_SQL = BASE + "\nUNION ALL\n".join(
    [f"SELECT 'daily' AS table_name, '{c}' AS \"column\", count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
     f"count(*) AS rows FROM daily" for c in _DAILY_COLS]
    + [f"SELECT 'combined', '{c}', count(*) FILTER (WHERE {c} IS NULL), count(*) FROM combined"
       for c in _COMBINED_COLS])


def _describe(metric: str, group: str) -> str:
    g = f"{group}, " if group else ""
    return (f"SELECT {g}'{metric}' AS metric, count({metric}) AS count, avg({metric}) AS mean, "
            f"stddev_samp({metric}) AS std, min({metric}) AS min, quantile_cont({metric}, 0.25) AS q25, "
            f"quantile_cont({metric}, 0.5) AS q50, quantile_cont({metric}, 0.75) AS q75, max({metric}) AS max "
            f"FROM daily" + (f" GROUP BY {group}" if group else ""))


SUMMARY_STATISTICS_SQL = DAILY + "\nUNION ALL\n".join(_describe(m, "") for m in DAILY_METRICS)
PER_SUBJECT_SUMMARY_STATISTICS_SQL = DAILY + "\nUNION ALL\n".join(
    _describe(m, "subject_id") for m in DAILY_METRICS)


def _corr(a: str, b: str, group: str) -> str:
    g = f"{group}, " if group else ""
    both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
    return (f"SELECT {g}'{a}' AS metric_a, '{b}' AS metric_b, count(*) FILTER (WHERE {both}) AS pairs, "
            f"CASE WHEN count(*) FILTER (WHERE {both}) >= 2 AND regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0 "
            f"THEN regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})) END AS r "
            f"FROM daily" + (f" GROUP BY {group}" if group else ""))


CORRELATION_MATRIX_SQL = DAILY + "\nUNION ALL\n".join(
    _corr(a, b, "") for a in DAILY_METRICS for b in DAILY_METRICS)
PER_SUBJECT_CORRELATION_SQL = DAILY + "\nUNION ALL\n".join(
    _corr(a, b, "subject_id") for a in DAILY_METRICS for b in DAILY_METRICS)

PLAUSIBILITY_CHECKS_SQL = DAILY + """
SELECT 'resting_hr' AS metric, 'below' AS side, 30.0 AS bound, count(*) FILTER (WHERE resting_hr < 30) AS days FROM daily
UNION ALL SELECT 'resting_hr', 'above', 120.0, count(*) FILTER (WHERE resting_hr > 120) FROM daily
UNION ALL SELECT 'sleep_hours', 'below', 1.0, count(*) FILTER (WHERE sleep_hours < 1) FROM daily
UNION ALL SELECT 'sleep_hours', 'above', 16.0, count(*) FILTER (WHERE sleep_hours > 16) FROM daily"""

TABLE_PROFILE_SQL = DAILY + """
SELECT position, "column", data_type, (SELECT count(*) FROM daily) AS rows
FROM (VALUES (1, 'subject_id', 'bigint'), (2, 'date', 'date'), (3, 'resting_hr', 'double'),
             (4, 'hrv', 'double'), (5, 'sleep_hours', 'double'), (6, 'workout_minutes', 'double'))
     t(position, "column", data_type)"""

SUBJECT_QUALITY_PROFILE_SQL = BASE + """,
spine AS (""" + DATE_SPINE_SQL.replace(DAILY, "") + """),
gaps AS (
  SELECT s.subject_id, count(*) AS missing FROM spine s ANTI JOIN daily d USING (subject_id, date)
  WHERE s.subject_id IN (SELECT subject_id FROM daily GROUP BY subject_id HAVING count(*) >= 2)
  GROUP BY s.subject_id
),
r AS (SELECT subject_id, count(*) AS n FROM health_records GROUP BY subject_id),
d AS (
  SELECT subject_id, count(*) AS n, min(date) AS first_date, max(date) AS last_date,
    count(*) FILTER (WHERE coalesce(resting_hr < 30 OR resting_hr > 120, false)
                        OR coalesce(sleep_hours < 1 OR sleep_hours > 16, false)) AS implausible
  FROM daily GROUP BY subject_id
),
m AS (SELECT subject_id, count(*) AS n FROM manual_inputs GROUP BY subject_id),
j AS (SELECT subject_id, count(*) AS n FROM joined GROUP BY subject_id)
SELECT s.subject_id, coalesce(r.n, 0) AS records, coalesce(d.n, 0) AS daily_rows, d.first_date, d.last_date,
  coalesce(g.missing, 0) AS missing_days, coalesce(m.n, 0) AS manual_rows, coalesce(j.n, 0) AS joined_rows,
  coalesce(d.implausible, 0) AS implausible
FROM subjects s LEFT JOIN r USING (subject_id) LEFT JOIN d USING (subject_id) LEFT JOIN gaps g USING (subject_id)
LEFT JOIN m USING (subject_id) LEFT JOIN j USING (subject_id)"""

STREAMING_RECORD_TYPE_COUNTS_SQL = "SELECT type, count(*) AS records FROM health_records GROUP BY type"

# Job name -> reference SQL.
REFERENCE_SQL = {
    "daily_resting_hr": DAILY_RESTING_HR_SQL,
    "daily_hrv": DAILY_HRV_SQL,
    "daily_sleep_hours": DAILY_SLEEP_HOURS_SQL,
    "daily_workout_minutes": DAILY_WORKOUT_MINUTES_SQL,
    "daily_metrics": DAILY_METRICS_SQL,
    "filter_by_type": FILTER_BY_TYPE_SQL,
    "typed_records": TYPED_RECORDS_SQL,
    "asleep_stage_filter": ASLEEP_STAGE_FILTER_SQL,
    "sleep_intervals": SLEEP_INTERVALS_SQL,
    "sleep_stage_breakdown": SLEEP_STAGE_BREAKDOWN_SQL,
    "record_parse_failures": RECORD_PARSE_FAILURES_SQL,
    "record_type_counts": RECORD_TYPE_COUNTS_SQL,
    "top_record_types": TOP_RECORD_TYPES_SQL,
    "preview_records": PREVIEW_RECORDS_SQL,
    "manual_inputs_scan": MANUAL_INPUTS_SCAN_SQL,
    "required_columns_check": REQUIRED_COLUMNS_CHECK_SQL,
    "merge_manual_inputs": MERGE_MANUAL_INPUTS_SQL,
    "merge_coverage": MERGE_COVERAGE_SQL,
    "manual_day_duplicates": MANUAL_DAY_DUPLICATES_SQL,
    "manual_input_range_checks": MANUAL_INPUT_RANGE_CHECKS_SQL,
    "resting_hr_baseline": RESTING_HR_BASELINE_SQL,
    "hrv_baseline": HRV_BASELINE_SQL,
    "sleep_rolling_avg": SLEEP_ROLLING_AVG_SQL,
    "training_load_sums": TRAINING_LOAD_SUMS_SQL,
    "all_features": ALL_FEATURES_SQL,
    "combined_dataset": COMBINED_DATASET_SQL,
    "scored_dataset": SCORED_DATASET_SQL,
    "risk_scores": RISK_SCORES_SQL,
    "risk_level_counts": RISK_LEVEL_COUNTS_SQL,
    "population_daily_risk": POPULATION_DAILY_RISK_SQL,
    "high_risk_alerts": HIGH_RISK_ALERTS_SQL,
    "weekly_risk_summary": WEEKLY_RISK_SUMMARY_SQL,
    "training_load_ratio": TRAINING_LOAD_RATIO_SQL,
    "min_rows_guard": MIN_ROWS_GUARD_SQL,
    "chronological_split": CHRONOLOGICAL_SPLIT_SQL,
    "label_distribution": LABEL_DISTRIBUTION_SQL,
    "feature_matrix": FEATURE_MATRIX_SQL,
    "median_imputer_fit": MEDIAN_IMPUTER_FIT_SQL,
    "median_imputer_apply": MEDIAN_IMPUTER_APPLY_SQL,
    "balanced_class_weights": BALANCED_CLASS_WEIGHTS_SQL,
    "confusion_matrix": CONFUSION_MATRIX_SQL,
    "classification_report": CLASSIFICATION_REPORT_SQL,
    "date_spine": DATE_SPINE_SQL,
    "missing_days": MISSING_DAYS_SQL,
    "metric_chart_series": METRIC_CHART_SERIES_SQL,
    "preview_daily_rows": PREVIEW_DAILY_ROWS_SQL,
    "null_counts": NULL_COUNTS_SQL,
    "summary_statistics": SUMMARY_STATISTICS_SQL,
    "per_subject_summary_statistics": PER_SUBJECT_SUMMARY_STATISTICS_SQL,
    "correlation_matrix": CORRELATION_MATRIX_SQL,
    "per_subject_correlation": PER_SUBJECT_CORRELATION_SQL,
    "plausibility_checks": PLAUSIBILITY_CHECKS_SQL,
    "table_profile": TABLE_PROFILE_SQL,
    "subject_quality_profile": SUBJECT_QUALITY_PROFILE_SQL,
    "daily_metrics_csv_roundtrip": DAILY_METRICS_SQL,
    "combined_csv_roundtrip": COMBINED_DATASET_SQL,
    "daily_metrics_incremental": DAILY_METRICS_SQL,
    "streaming_daily_metrics": DAILY_METRICS_SQL,
    "streaming_record_type_counts": STREAMING_RECORD_TYPE_COUNTS_SQL,
    "streaming_scored_days": RISK_SCORES_SQL,
}
