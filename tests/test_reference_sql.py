"""Every job with a reference SQL statement returns the statement's rows."""

from __future__ import annotations

import pytest
from pyspark.sql.types import ArrayType, DateType

from vitalflow.plans import jobs
from vitalflow.plans.reference_sql import REFERENCE_SQL

from .compare import assert_same_rows
from .conftest import data_dir, duck

KEYS = {
    "daily_resting_hr": ["subject_id", "date"],
    "daily_hrv": ["subject_id", "date"],
    "daily_sleep_hours": ["subject_id", "date"],
    "daily_workout_minutes": ["subject_id", "date"],
    "daily_metrics": ["subject_id", "date"],
    "daily_metrics_csv_roundtrip": ["subject_id", "date"],
    "daily_metrics_incremental": ["subject_id", "date"],
    "record_parse_failures": ["type"],
    "record_type_counts": ["type"],
    "top_record_types": ["rank"],
    "preview_records": ["subject_id", "rank"],
    "sleep_stage_breakdown": ["subject_id", "date"],
    "manual_inputs_scan": ["entry_id"],
    "required_columns_check": ["missing_column"],
    "merge_manual_inputs": ["entry_id"],
    "merge_coverage": ["subject_id"],
    "manual_day_duplicates": ["subject_id", "date"],
    "manual_input_range_checks": ["column"],
    "resting_hr_baseline": ["entry_id"],
    "hrv_baseline": ["entry_id"],
    "sleep_rolling_avg": ["entry_id"],
    "training_load_sums": ["entry_id"],
    "all_features": ["entry_id"],
    "combined_dataset": ["entry_id"],
    "combined_csv_roundtrip": ["entry_id"],
    "scored_dataset": ["entry_id"],
    "risk_scores": ["entry_id"],
    "risk_level_counts": ["risk_level"],
    "population_daily_risk": ["date"],
    "high_risk_alerts": ["entry_id"],
    "weekly_risk_summary": ["subject_id", "week_start"],
    "training_load_ratio": ["entry_id"],
    "min_rows_guard": ["subject_id"],
    "chronological_split": ["entry_id"],
    "label_distribution": ["split", "risk_level"],
    "feature_matrix": ["entry_id"],
    "median_imputer_fit": ["feature"],
    "median_imputer_apply": ["entry_id"],
    "balanced_class_weights": ["risk_level"],
    "confusion_matrix": ["actual", "predicted"],
    "classification_report": ["row"],
    "date_spine": ["subject_id", "date"],
    "missing_days": ["subject_id"],
    "metric_chart_series": ["subject_id", "date", "metric"],
    "preview_daily_rows": ["subject_id", "date"],
    "null_counts": ["table_name", "column"],
    "summary_statistics": ["metric"],
    "per_subject_summary_statistics": ["subject_id", "metric"],
    "correlation_matrix": ["metric_a", "metric_b"],
    "per_subject_correlation": ["subject_id", "metric_a", "metric_b"],
    "plausibility_checks": ["metric", "side"],
    "table_profile": ["position"],
    "subject_quality_profile": ["subject_id"],
}

BATCH_JOBS = sorted(n for n in REFERENCE_SQL if hasattr(jobs, n))


def check(spark, name: str, scale: str) -> None:
    tables_dir = data_dir(scale)
    result = getattr(jobs, name)(spark, tables_dir)
    expected = duck(tables_dir).sql(REFERENCE_SQL[name]).df()
    dates = [f.name for f in result.schema.fields
             if isinstance(f.dataType, DateType)
             or (isinstance(f.dataType, ArrayType) and isinstance(f.dataType.elementType, DateType))]
    assert_same_rows(result, expected, columns=result.columns, key=KEYS.get(name), date_columns=dates)


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_small_scale(spark, name):
    check(spark, name, "sf0.001")


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_odd_rows(spark, name):
    check(spark, name, "odd")
