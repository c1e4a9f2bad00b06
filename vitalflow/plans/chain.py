"""The batch chain: records and self-reports to daily table, combined table,
scored days and a trained, evaluated, saved classifier.

Each stage that later stages reuse is written as a table and read back, so
lineage is cut at stage boundaries and a lost executor only recomputes work of
the current stage. Stages are plain ``DataFrame -> DataFrame`` functions; the
writers take their output folders from the caller.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalflow.constants import MIN_TRAIN_ROWS, MODEL_FEATURES, TRAIN_SHARE
from vitalflow.operators import evaluation, features, merge, model, scoring, training


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet, replacing earlier output, and return the stored rows."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def combined_dataset(daily: DataFrame, manual: DataFrame) -> DataFrame:
    """Daily rows joined with self-reports, then the seven rolling features."""
    return features.add_all_features(merge.merge_manual_inputs(daily, manual))


def scored_dataset(combined: DataFrame) -> DataFrame:
    """Combined rows with the features recomputed from the stored columns and the risk score added."""
    return scoring.add_risk_score(features.add_all_features(combined))


@dataclass
class TrainingResult:
    predictions: DataFrame
    label_distribution: DataFrame
    fill_values: DataFrame
    coefficients: DataFrame
    confusion: DataFrame
    report: DataFrame
    model: PipelineModel
    model_path: str
    levels: list


def prepare_split(scored: DataFrame, out_dir: str, share: float = TRAIN_SHARE,
                  min_rows: int = MIN_TRAIN_ROWS) -> DataFrame:
    """Guard, split and feature selection, stored once for the several passes of fitting."""
    training.require_eligible(scored, min_rows)
    split = training.chronological_split(scored, share, min_rows)
    return write_table(training.feature_matrix(split), os.path.join(out_dir, "split"))


def fit_fill_and_classifier(spark: SparkSession, matrix: DataFrame, exact_medians: bool = True):
    """Fill values from training rows only, then the classifier; returns (fill table, fill dict, model, levels)."""
    train = matrix.where(F.col("split") == "train")
    fill_df = training.median_fill_values(train, MODEL_FEATURES, exact=exact_medians)
    fill = training.collect_fill_values(fill_df)
    training.check_fill_values(fill)
    fitted, levels = model.fit_risk_model(train, fill)
    return spark.createDataFrame(fill_df.collect(), fill_df.schema), fill, fitted, levels


def train_and_evaluate(spark: SparkSession, scored: DataFrame, out_dir: str,
                       share: float = TRAIN_SHARE, min_rows: int = MIN_TRAIN_ROWS) -> TrainingResult:
    """Split, fit on pooled training rows, predict test rows, report and save the model."""
    matrix = prepare_split(scored, out_dir, share, min_rows)
    fill_df, fill, fitted, levels = fit_fill_and_classifier(spark, matrix)
    model_path = os.path.join(out_dir, "model")
    model.save_model(fitted, model_path)
    test = matrix.where(F.col("split") == "test")
    preds = write_table(
        model.predict(fitted, test, ["subject_id", "date", "entry_id", "risk_level"]),
        os.path.join(out_dir, "predictions"),
    )
    confusion = write_table(evaluation.confusion_matrix(spark, preds), os.path.join(out_dir, "confusion"))
    report = write_table(evaluation.classification_report(spark, confusion), os.path.join(out_dir, "report"))
    dist = write_table(training.label_distribution(spark, matrix), os.path.join(out_dir, "label_distribution"))
    coefs = write_table(model.coefficients(spark, fitted, levels), os.path.join(out_dir, "coefficients"))
    fill_df = write_table(fill_df, os.path.join(out_dir, "fill_values"))
    return TrainingResult(preds, dist, fill_df, coefs, confusion, report, fitted, model_path, levels)
