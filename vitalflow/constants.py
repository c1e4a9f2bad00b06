"""Names and thresholds shared by every job.

Record type identifiers and sleep stage names are the strings written by the
health export format; they must match exactly (case and white space matter).
"""

from __future__ import annotations

# Record type identifiers of the four metrics that feed the daily table.
RESTING_HR_TYPE = "HKQuantityTypeIdentifierRestingHeartRate"
HRV_TYPE = "HKQuantityTypeIdentifierHeartRateVariabilitySDNN"
SLEEP_TYPE = "HKCategoryTypeIdentifierSleepAnalysis"
EXERCISE_TYPE = "HKQuantityTypeIdentifierAppleExerciseTime"
DAILY_TYPES = (RESTING_HR_TYPE, HRV_TYPE, SLEEP_TYPE, EXERCISE_TYPE)

# Sleep stage values that count as asleep.
ASLEEP_STAGES = (
    "HKCategoryValueSleepAnalysisAsleep",
    "HKCategoryValueSleepAnalysisAsleepCore",
    "HKCategoryValueSleepAnalysisAsleepDeep",
    "HKCategoryValueSleepAnalysisAsleepREM",
)

# Layout of record timestamps, e.g. "2030-03-01 08:00:00 +0100".
TIMESTAMP_PATTERN = "yyyy-MM-dd HH:mm:ss Z"

# Key of every day-level table.
DAY_KEY = ["subject_id", "date"]

DAILY_METRICS = ["resting_hr", "hrv", "sleep_hours", "workout_minutes"]
DAILY_COLUMNS = ["subject_id", "date"] + DAILY_METRICS

# Self-report columns; the first eight are required in any source.
MANUAL_REQUIRED = [
    "subject_id", "date", "fatigue", "soreness", "readiness", "bjj", "lifting", "intensity",
]
MANUAL_RATINGS = ["fatigue", "soreness", "readiness", "bjj", "lifting", "intensity"]
MANUAL_COLUMNS = ["entry_id", "subject_id", "date"] + MANUAL_RATINGS + ["note", "submitted_at"]

# Documented scales of the self-report columns: (low, high), inclusive.
MANUAL_SCALES = {
    "fatigue": (1, 10),
    "soreness": (1, 10),
    "readiness": (1, 10),
    "intensity": (1, 10),
    "bjj": (0, 1),
    "lifting": (0, 1),
}

# Rolling features in the order they are appended to the joined rows.
FEATURE_COLUMNS = [
    "resting_hr_7d_mean",
    "resting_hr_diff_from_7d_mean",
    "hrv_7d_mean",
    "hrv_diff_from_7d_mean",
    "sleep_3d_avg",
    "workout_load_3d_sum",
    "workout_load_7d_sum",
]
BASELINE_ROWS = 7
BASELINE_MIN_VALUES = 3
SLEEP_WINDOW = 3
ACUTE_LOAD_ROWS = 3
CHRONIC_LOAD_ROWS = 7

# Risk rule thresholds: heart rate deviation (bpm), HRV deviation (ms), load (minutes).
RESTING_HR_RISE = 5.0
HRV_DROP = 5.0
ACUTE_LOAD_LIMIT = 120.0
SHORT_SLEEP_HOURS = 6
HIGH_RATING = 8

RISK_LEVELS = ["low", "medium", "high"]

# Model inputs, in order, and the training setup.
MODEL_FEATURES = [
    "sleep_hours",
    "hrv_diff_from_7d_mean",
    "resting_hr_diff_from_7d_mean",
    "workout_load_7d_sum",
    "fatigue",
    "soreness",
]
TARGET = "risk_level"
TRAIN_SHARE = 0.8
MIN_TRAIN_ROWS = 20
MAX_ITER = 1000

# Plausible ranges of daily values; outside them a value is flagged, not removed.
PLAUSIBLE_BOUNDS = [
    ("resting_hr", "below", 30.0),
    ("resting_hr", "above", 120.0),
    ("sleep_hours", "below", 1.0),
    ("sleep_hours", "above", 16.0),
]

SLEEP_TARGET_HOURS = 7.0
