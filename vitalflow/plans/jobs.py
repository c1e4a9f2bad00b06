"""Runnable jobs over a folder of input tables.

Every function here takes a session and the folder holding the Parquet input
tables (``health_records``, ``manual_inputs``, ``subjects``,
``export_documents``) and returns the job's result as a DataFrame. Jobs that
must leave tables behind write them below ``out_dir``, by default a fresh
folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalflow.constants import (
    DAILY_COLUMNS,
    DAILY_METRICS,
    EXERCISE_TYPE,
    MANUAL_RATINGS,
    MANUAL_SCALES,
    MIN_TRAIN_ROWS,
    MODEL_FEATURES,
    PLAUSIBLE_BOUNDS,
    SLEEP_WINDOW,
)
from vitalflow.operators import (
    daily as daily_ops,
    evaluation,
    features,
    followup,
    known,
    merge,
    model,
    quality,
    records as record_ops,
    scoring,
    training,
)
from vitalflow.plans import chain, incremental, score
from vitalflow.session import checkpointed, work_dir
from vitalflow.sources import csv_io, exports, tables
from vitalflow.sources.manual import missing_columns_table, read_manual_inputs, typed_manual_inputs

KEY_COLUMNS = ["subject_id", "date", "entry_id"]


# ---------------------------------------------------------------- inputs

def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.health_records(spark, tables_dir)


def _manual(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed_manual_inputs(tables.raw_manual_inputs(spark, tables_dir))


def _daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_ops.daily_metrics(_records(spark, tables_dir))


def _joined(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merge.merge_manual_inputs(_daily(spark, tables_dir), _manual(spark, tables_dir))


def _combined(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chain.combined_dataset(_daily(spark, tables_dir), _manual(spark, tables_dir))


def _scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.add_risk_score(_combined(spark, tables_dir))


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir or work_dir(spark, name)


# ---------------------------------------------------------------- records

def filter_by_type(spark: SparkSession, tables_dir: str, type_id: str = EXERCISE_TYPE) -> DataFrame:
    """Raw records of one exact record type."""
    return record_ops.filter_by_type(_records(spark, tables_dir), type_id)


def typed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records with a parsed start instant, local start day and numeric value."""
    return record_ops.typed_records(_records(spark, tables_dir))


def asleep_stage_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sleep records reporting an asleep stage."""
    return record_ops.asleep_stage_filter(_records(spark, tables_dir))


def sleep_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Asleep segments with their length in hours and local end day."""
    return record_ops.sleep_intervals(_records(spark, tables_dir))


def sleep_stage_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Asleep hours per subject and local end day, split by stage."""
    return record_ops.sleep_stage_breakdown(_records(spark, tables_dir))


def record_parse_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per type text: records with an unusable start or a non-numeric value."""
    return record_ops.record_parse_failures(_records(spark, tables_dir))


def preview_records(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """Each subject's first three records by local start day and start instant."""
    return record_ops.preview_records(_records(spark, tables_dir), n)


def record_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per exact type text and their share of all records."""
    return record_ops.record_type_counts(_records(spark, tables_dir))


def top_record_types(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The most frequent record types, ranked."""
    return quality.top_record_types(record_ops.record_type_counts(_records(spark, tables_dir)), n)


def approx_subjects_per_type(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct subjects per type text (HyperLogLog++), with exact record counts."""
    return _records(spark, tables_dir).groupBy("type").agg(
        F.approx_count_distinct("subject_id", rsd).alias("subjects"),
        F.count(F.lit(1)).alias("records"),
    )


# ---------------------------------------------------------------- daily table

def daily_resting_hr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean resting heart rate per subject and local start day (null when no value is numeric)."""
    return daily_ops.daily_resting_hr(_records(spark, tables_dir))


def daily_hrv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean heart rate variability per subject and local start day (null when no value is numeric).
    """
    return daily_ops.daily_hrv(_records(spark, tables_dir))


def daily_sleep_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours asleep per subject and local end day, from asleep-stage segments; overlaps count each
    time.
    """
    return daily_ops.daily_sleep_hours(_records(spark, tables_dir))


def daily_workout_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exercise minutes per subject and local start day (0.0 when every value is non-numeric)."""
    return daily_ops.daily_workout_minutes(_records(spark, tables_dir))


def daily_metrics(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the daily table from the landed records and write it, replacing any earlier one."""
    path = _out(spark, out_dir, "daily_metrics")
    return chain.write_table(_daily(spark, tables_dir), path)


DAILY_SCHEMA = csv_io.simple_schema(
    "subject_id bigint, date date, resting_hr double, hrv double, sleep_hours double, workout_minutes double")


def daily_metrics_csv_roundtrip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the daily table as a headed CSV folder and read it back by column name."""
    path = os.path.join(_out(spark, out_dir, "daily_csv"), "daily_metrics_csv")
    csv_io.write_csv(daily_ops.sort_by_date(_daily(spark, tables_dir)), path)
    return csv_io.read_csv(spark, path, DAILY_SCHEMA, step="daily_metrics")


# ---------------------------------------------------------------- self-reports and join

def manual_inputs_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The self-report table with explicit types, columns found by name."""
    return _manual(spark, tables_dir)


def required_columns_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Required self-report columns the source lacks (none for a complete source)."""
    return missing_columns_table(spark, tables.raw_manual_inputs(spark, tables_dir))


def manual_day_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subject-days reported more than once, with how many distinct rating sets they hold; such
    days multiply rows in the join.
    """
    return merge.manual_day_duplicates(_manual(spark, tables_dir))


def manual_input_range_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rating column: self-report values under and over the documented scale, and nulls;
    nothing is removed.
    """
    return merge.manual_input_range_checks(_manual(spark, tables_dir), MANUAL_SCALES)


def merge_manual_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily rows inner-joined with self-reports on subject and local day; a day reported twice
    gives two rows.
    """
    return _joined(spark, tables_dir)


def merge_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per subject: daily rows, dated self-reports and the rows their join yields."""
    return merge.merge_coverage(_daily(spark, tables_dir), _manual(spark, tables_dir))


# ---------------------------------------------------------------- features and scores

def resting_hr_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rolling 7-row resting heart rate baseline (needs 3 values) and today's deviation from it."""
    out = features.resting_hr_baseline(_joined(spark, tables_dir))
    return out.select(*KEY_COLUMNS, "resting_hr", "resting_hr_7d_mean", "resting_hr_diff_from_7d_mean")


def hrv_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rolling 7-row HRV baseline (needs 3 values) and today's deviation from it."""
    out = features.hrv_baseline(_joined(spark, tables_dir))
    return out.select(*KEY_COLUMNS, "hrv", "hrv_7d_mean", "hrv_diff_from_7d_mean")


def sleep_rolling_avg(spark: SparkSession, tables_dir: str, window: int = SLEEP_WINDOW) -> DataFrame:
    """Mean sleep hours over the current and previous ``window - 1`` joined rows."""
    out = features.sleep_rolling_avg(_joined(spark, tables_dir), window)
    return out.select(*KEY_COLUMNS, "sleep_hours", f"sleep_{window}d_avg")


def training_load_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Acute (3-row) and chronic (7-row) training loads: sums of exercise minutes, null when all
    are missing.
    """
    out = features.training_load_sums(_joined(spark, tables_dir))
    return out.select(*KEY_COLUMNS, "workout_minutes", "workout_load_3d_sum", "workout_load_7d_sum")


def all_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The joined rows with all seven rolling baselines and loads added in one pass."""
    return features.add_all_features(_joined(spark, tables_dir))


def combined_dataset(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Join daily metrics with self-reports, add the rolling features and write the combined table.
    """
    path = os.path.join(_out(spark, out_dir, "combined"), "combined")
    return chain.write_table(_combined(spark, tables_dir), path)


def scored_dataset(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read the written combined table back, recompute its features and add the risk score."""
    stored = combined_dataset(spark, tables_dir, out_dir)
    return chain.scored_dataset(stored)


def combined_csv_roundtrip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the combined table as a headed CSV folder and read it back for training."""
    path = os.path.join(_out(spark, out_dir, "combined_csv"), "combined_csv")
    combined = _combined(spark, tables_dir)
    csv_io.write_csv(daily_ops.sort_by_date(combined), path)
    return csv_io.read_csv(spark, path, combined.schema, step="combined_dataset")


def risk_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each combined subject-day's overload risk score (0 to 10) and level."""
    return _scored(spark, tables_dir).select(*KEY_COLUMNS, "risk_score", "risk_level")


def risk_level_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored subject-days and distinct subjects per risk level, all three levels present."""
    return scoring.risk_level_counts(spark, _scored(spark, tables_dir))


def population_daily_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per calendar day: scored rows by level, their total and the share scored high."""
    return scoring.population_daily_risk(_scored(spark, tables_dir))


def weekly_risk_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per subject and ISO week: reported days, mean risk score and days at each level."""
    return scoring.weekly_risk_summary(_scored(spark, tables_dir))


def training_load_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Acute-to-chronic training load ratio of every combined row (null without a chronic load)."""
    return scoring.training_load_ratio(_combined(spark, tables_dir))


def double_count_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each scored day's sleep, exercise and risk, as they are and with copied records and overlapping sleep counted once.
    """
    compared = ["sleep_hours", "workout_minutes", "risk_score", "risk_level"]
    once = scoring.add_risk_score(chain.combined_dataset(
        daily_ops.daily_metrics_once(_records(spark, tables_dir)), _manual(spark, tables_dir)))
    once = once.select(*KEY_COLUMNS, *(F.col(c).alias(f"{c}_once") for c in compared))
    return _scored(spark, tables_dir).join(once, KEY_COLUMNS).select(
        *KEY_COLUMNS, *(name for c in compared for name in (c, f"{c}_once")))


def recovery_after_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How a day's exercise goes with heart rate, HRV and sleep on that day and the seven after."""
    return followup.recovery_after_training(spark, _daily(spark, tables_dir))


def tune_risk_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days per risk level under other thresholds, and how ready their subjects felt a day later."""
    return followup.threshold_outcomes(spark, _scored(spark, tables_dir), _manual(spark, tables_dir))


def risk_known_at_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each scored day's risk as known when the self-report came in, next to the final one."""
    seen = known.known_scores(_records(spark, tables_dir), _manual(spark, tables_dir))
    final = _scored(spark, tables_dir).select(
        *KEY_COLUMNS, F.col("risk_score").alias("final_score"), F.col("risk_level").alias("final_level"))
    return final.join(seen, KEY_COLUMNS, "left").select(
        *KEY_COLUMNS, "known_score", "known_level", "final_score", "final_level")


def high_risk_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subject-days scored high, with the values each rule looked at."""
    return scoring.high_risk_alerts(_scored(spark, tables_dir))


# ---------------------------------------------------------------- quality

def date_spine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every calendar day between each subject's first and last daily row."""
    return quality.date_spine(_daily(spark, tables_dir))


def missing_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per subject with two or more daily rows: days without data, and the first ten of them."""
    return quality.missing_days(checkpointed(_daily(spark, tables_dir)))


def metric_chart_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long-format daily series per subject and metric, with the 7-hour sleep target, for charts."""
    return quality.metric_chart_series(_daily(spark, tables_dir))


def preview_daily_rows(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Each subject's ten earliest daily rows, ranked by date."""
    return quality.preview_daily_rows(_daily(spark, tables_dir), n)


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per column of the daily table and of the combined table."""
    daily = checkpointed(_daily(spark, tables_dir))
    combined = chain.combined_dataset(daily, _manual(spark, tables_dir))
    return quality.null_counts({"daily": daily, "combined": combined})


def summary_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample deviation, extremes and exact interpolated quartiles of each daily
    metric, all subjects pooled.
    """
    return quality.summary_statistics(_daily(spark, tables_dir), exact=True)


def approx_summary_statistics(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """As ``summary_statistics`` with approximate quartiles (rank error at most ``1 / accuracy``),
    for very large inputs.
    """
    return quality.summary_statistics(_daily(spark, tables_dir), exact=False, accuracy=accuracy)


def per_subject_summary_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample deviation, extremes and interpolated quartiles of each daily metric
    within each subject.
    """
    return quality.per_subject_summary_statistics(_daily(spark, tables_dir))


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlations between the four daily metrics over all subject-days, every ordered
    pair.
    """
    return quality.correlation_matrix(_daily(spark, tables_dir))


def per_subject_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlations between the four daily metrics within each subject."""
    return quality.per_subject_correlation(_daily(spark, tables_dir))


def plausibility_checks(spark: SparkSession, tables_dir: str, bounds=PLAUSIBLE_BOUNDS) -> DataFrame:
    """Daily values beyond plausible bounds, counted per check; nothing is removed."""
    return quality.plausibility_checks(spark, _daily(spark, tables_dir), bounds)


def table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of the daily table and each column's position, name and Spark type."""
    return quality.table_profile(spark, _daily(spark, tables_dir).select(*DAILY_COLUMNS))


def subject_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One data-quality line per enrolled subject: volume, coverage, gaps, join yield, implausible
    days.
    """
    records = _records(spark, tables_dir)
    # Three profiles read the daily table; compute it once.
    daily = checkpointed(daily_ops.daily_metrics(records))
    manual = _manual(spark, tables_dir)
    coverage = merge.merge_coverage(daily, manual)
    gaps = quality.missing_days(daily)
    return quality.subject_quality_profile(
        tables.subjects(spark, tables_dir), records, daily, manual, coverage, gaps)


# ---------------------------------------------------------------- training and evaluation

def _split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return training.chronological_split(_scored(spark, tables_dir))


def min_rows_guard(spark: SparkSession, tables_dir: str, min_rows: int = MIN_TRAIN_ROWS) -> DataFrame:
    """Per enrolled subject: scored rows and whether they reach the minimum for training."""
    return training.subject_row_counts(tables.subjects(spark, tables_dir), _scored(spark, tables_dir), min_rows)


def chronological_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each eligible subject's scored rows with their position and train/test split (first 80%
    train).
    """
    return _split(spark, tables_dir).select(*KEY_COLUMNS, "position", "split")


def label_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per split and risk level, all six combinations, with each split's size."""
    return training.label_distribution(spark, _split(spark, tables_dir))


def feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six model features as doubles, with split and target, for every split row."""
    return training.feature_matrix(_split(spark, tables_dir))


def _fill_values(spark: SparkSession, matrix: DataFrame, exact: bool) -> DataFrame:
    """Per-feature medians of the training rows of ``matrix``, as a small local table."""
    train = matrix.where(F.col("split") == "train")
    fill_df = training.median_fill_values(train, MODEL_FEATURES, exact=exact)
    fill_df = spark.createDataFrame(fill_df.collect(), fill_df.schema)
    training.check_fill_values(training.collect_fill_values(fill_df))
    return fill_df


def median_imputer_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median of each model feature over training rows only, the fill values."""
    return _fill_values(spark, training.feature_matrix(_split(spark, tables_dir)), exact=True)


def approx_median_imputer_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training medians of the model features with bounded rank error, for very large training
    sets.
    """
    return _fill_values(spark, training.feature_matrix(_split(spark, tables_dir)), exact=False)


def median_imputer_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every split row with its missing features filled by the training medians.

    The split is computed once and checkpointed: the medians and the filled
    rows both read it.
    """
    matrix = checkpointed(training.feature_matrix(_split(spark, tables_dir)))
    fill = training.collect_fill_values(_fill_values(spark, matrix, exact=True))
    return training.apply_fill_values(matrix, fill)


def balanced_class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per risk level present in training: its rows and the balancing weight ``n / (k * rows)``."""
    return training.balanced_class_weights(_split(spark, tables_dir).where(F.col("split") == "train"))


def _fitted(spark: SparkSession, tables_dir: str, out_dir: str | None, name: str):
    out = _out(spark, out_dir, name)
    matrix = chain.prepare_split(_scored(spark, tables_dir), out)
    fill_df, fill, fitted, levels = chain.fit_fill_and_classifier(spark, matrix)
    return out, matrix, fill, fitted, levels


def logistic_regression_fit(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit the weighted L2 logistic regression on filled training rows; one row per level and term.
    """
    _, _, _, fitted, levels = _fitted(spark, tables_dir, out_dir, "logistic_regression")
    return model.coefficients(spark, fitted, levels)


def predict_risk_level(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Predicted risk level of each test row from the fitted model, next to the rule-derived level.
    """
    _, matrix, _, fitted, _ = _fitted(spark, tables_dir, out_dir, "predict")
    return model.predict(fitted, matrix.where(F.col("split") == "test"), [*KEY_COLUMNS, "risk_level"])


def fit_fill_and_classifier(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Test rows with features filled by the saved unit's own fill stage, and their labels."""
    out, matrix, _, fitted, _ = _fitted(spark, tables_dir, out_dir, "fill_and_classifier")
    path = os.path.join(out, "model")
    model.save_model(fitted, path)
    filled = model.load_model(path).stages[0].transform(matrix.where(F.col("split") == "test"))
    return filled.select(*KEY_COLUMNS, *(F.col(f + model.FILLED_SUFFIX).alias(f) for f in MODEL_FEATURES), "risk_level")


def score_new_days(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit and save the risk model, then predict all days it wasn't trained on, of all subjects.

    The predictions come from the scoring job ``vitalflow.plans.score``, a program of its own
    that gets only the model's folder and unlabelled rows.
    """
    out, matrix, _, fitted, _ = _fitted(spark, tables_dir, out_dir, "new_days")
    model_path, rows_path, predictions = (os.path.join(out, name) for name in ("model", "rows", "predictions"))
    model.save_model(fitted, model_path)
    trained = matrix.where(F.col("split") == "train").select("entry_id")
    rows = _all_scored(spark, tables_dir, out).join(trained, "entry_id", "left_anti")
    rows.select(*KEY_COLUMNS, *MODEL_FEATURES).write.parquet(rows_path)
    score.start(spark, model_path, rows_path, predictions)
    return spark.read.parquet(predictions)


def _all_scored(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    exporting = tables.subjects(spark, tables_dir).where("data_source = 'export'").select("subject_id")
    daily = _daily(spark, tables_dir).join(exporting, "subject_id", "left_anti").select(*DAILY_COLUMNS).union(
        export_daily_metrics(spark, tables_dir, out).join(exporting, "subject_id", "left_semi").select(*DAILY_COLUMNS))
    return scoring.add_risk_score(chain.combined_dataset(daily, _manual(spark, tables_dir)))


def all_subjects_scored(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Scored days of all subjects: daily rows come from uploads for those who export, else from synced records."""
    out = _out(spark, out_dir, "all_scored")
    return chain.write_table(_all_scored(spark, tables_dir, out), os.path.join(out, "scored")).select(
        *KEY_COLUMNS, "resting_hr", "hrv", "sleep_hours", "workout_minutes", "fatigue", "soreness",
        "resting_hr_7d_mean", "hrv_7d_mean", "workout_load_3d_sum", "risk_score", "risk_level")


def model_save_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Predictions of the fitted model and of its saved-and-reloaded copy, side by side."""
    out, matrix, _, fitted, _ = _fitted(spark, tables_dir, out_dir, "model_save_load")
    path = os.path.join(out, "model")
    model.save_model(fitted, path)
    test = matrix.where(F.col("split") == "test").drop("risk_level")
    before = model.predict(fitted, test, ["entry_id"]).withColumnRenamed("predicted_level", "predicted_before")
    before = chain.write_table(before, os.path.join(out, "predicted_before"))
    reloaded = model.load_model(path)
    after = model.predict(reloaded, test, ["entry_id"]).withColumnRenamed("predicted_level", "predicted_after")
    return before.join(after, "entry_id", "inner")


def train_and_evaluate(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit on each eligible subject's earlier days, predict the later ones, report and save."""
    out = _out(spark, out_dir, "train_and_evaluate")
    scored = scored_dataset(spark, tables_dir, out)
    return chain.train_and_evaluate(spark, scored, out).predictions


def records_to_risk_model(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole chain in one job: daily table, combined table, scores, model, reports."""
    out = _out(spark, out_dir, "risk_model")
    daily = daily_metrics(spark, tables_dir, os.path.join(out, "daily"))
    combined = chain.write_table(chain.combined_dataset(daily, _manual(spark, tables_dir)),
                                 os.path.join(out, "combined"))
    scored = chain.scored_dataset(combined)
    return chain.train_and_evaluate(spark, scored, out).predictions


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report for the previous-row stand-in prediction on test rows."""
    pairs = evaluation.previous_level_prediction(_split(spark, tables_dir))
    return evaluation.classification_report(spark, evaluation.confusion_matrix(spark, pairs))


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The confusion table for the previous-row stand-in prediction on test rows."""
    pairs = evaluation.previous_level_prediction(_split(spark, tables_dir))
    return evaluation.confusion_matrix(spark, pairs)


# ---------------------------------------------------------------- exports

def export_ingest_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per uploaded export: ok, malformed or missing, and its record count."""
    return exports.ingest_status(tables.export_documents(spark, tables_dir))


def export_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of every well-formed export as flat text rows."""
    return exports.export_records(tables.export_documents(spark, tables_dir))


def export_daily_metrics(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily metrics from each subject's latest well-formed export; statuses and the table are
    written.
    """
    out = _out(spark, out_dir, "export_daily")
    docs = tables.export_documents(spark, tables_dir)
    parsed = chain.write_table(exports.parsed_documents(docs), os.path.join(out, "parsed"))
    return _latest_export_days(docs.drop("body"), parsed, out)


def _latest_export_days(docs: DataFrame, parsed: DataFrame, out: str) -> DataFrame:
    """Write the status of every upload and the daily table of each subject's latest good one."""
    status = chain.write_table(exports.parsed_status(parsed), os.path.join(out, "status"))
    latest = exports.latest_good_documents(docs, status).select("doc_id")
    recs = parsed.where("status is null").join(latest, "doc_id", "left_semi")
    return chain.write_table(daily_ops.daily_metrics(recs), os.path.join(out, "daily"))


def files_to_scored_days(spark: SparkSession, exports_dir: str, reports_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """From folders of XML export files and self-report CSVs to each reported day's risk score.

    Daily rows come from each subject's latest well-formed export (see ``exports.export_files``
    for the folder layout). Each file's status, the daily table and the combined table, with
    any further self-report columns, are written.
    """
    out = _out(spark, out_dir, "files")
    reports = read_manual_inputs(spark, reports_dir, "csv")
    parsed = chain.write_table(exports.parsed_files(spark, exports_dir), os.path.join(out, "parsed"))
    daily = _latest_export_days(exports.export_files(spark, exports_dir), parsed, out)
    combined = chain.write_table(chain.combined_dataset(daily, reports), os.path.join(out, "combined"))
    return scoring.add_risk_score(combined).select(
        *KEY_COLUMNS, *DAILY_METRICS, *MANUAL_RATINGS, "risk_score", "risk_level")


# ---------------------------------------------------------------- incremental refresh

def daily_metrics_incremental(spark: SparkSession, tables_dir: str, cutoff=None,
                              out_dir: str | None = None) -> DataFrame:
    """Build the stored daily table from records ingested up to ``cutoff``, then refresh it
    from the later records only; the result equals the daily table over all records.

    Without a ``cutoff`` the midpoint of the ingestion span is used.
    """
    records = _records(spark, tables_dir)
    if cutoff is None:
        lo, hi = records.agg(F.min("ingested_at"), F.max("ingested_at")).first()
        cutoff = lo + (hi - lo) / 2 if lo is not None else None
    store = incremental.DailyStore(spark, _out(spark, out_dir, "daily_incremental"))
    incremental.refresh_daily_metrics(store, records, 1, up_to=cutoff)
    return incremental.refresh_daily_metrics(store, records, 2, after=cutoff).select(*DAILY_COLUMNS)
