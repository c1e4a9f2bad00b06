"""Evaluating predicted risk levels against the rule-derived ones.

Everything is computed from the nine-cell confusion table, itself one
aggregate over the test rows, so the reports cost a single pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalflow.constants import RISK_LEVELS
from vitalflow.operators import rolling


def confusion_matrix(spark: SparkSession, pairs: DataFrame, actual: str = "risk_level",
                     predicted: str = "predicted_level") -> DataFrame:
    """Rows per (actual, predicted) level, all nine cells, zeros included."""
    counts = pairs.groupBy(F.col(actual).alias("actual"), F.col(predicted).alias("predicted")) \
        .agg(F.count(F.lit(1)).alias("rows"))
    grid = spark.createDataFrame(
        [(a, p) for a in RISK_LEVELS for p in RISK_LEVELS], "actual string, predicted string")
    # At most nine (actual, predicted) cells: a bounded table to broadcast.
    return grid.join(F.broadcast(counts), ["actual", "predicted"], "left") \
        .select("actual", "predicted", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))


def classification_report(spark: SparkSession, confusion: DataFrame) -> DataFrame:
    """Per-level precision, recall, F1 and support; accuracy; macro and weighted averages.

    A zero denominator gives 0. Levels absent from the test rows still count in
    the macro average.
    """
    c = confusion
    tp = c.where(F.col("actual") == F.col("predicted")).select(F.col("actual").alias("row"), F.col("rows").alias("tp"))
    support = c.groupBy(F.col("actual").alias("row")).agg(F.sum("rows").alias("support"))
    predicted = c.groupBy(F.col("predicted").alias("row")).agg(F.sum("rows").alias("pred"))
    per = tp.join(support, "row").join(predicted, "row")
    precision = F.coalesce(F.try_divide(F.col("tp"), F.col("pred")), F.lit(0.0))
    recall = F.coalesce(F.try_divide(F.col("tp"), F.col("support")), F.lit(0.0))
    per = per.withColumns({"precision": precision.cast("double"), "recall": recall.cast("double")})
    f1 = F.coalesce(
        F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")),
        F.lit(0.0))
    per = per.withColumn("f1", f1.cast("double")).select(
        "row", "precision", "recall", "f1", F.col("support").cast("bigint"), "tp")
    summary = per.agg(
        F.sum("tp").alias("tp"), F.sum("support").alias("total"),
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        F.sum(F.col("precision") * F.col("support")).alias("wp"),
        F.sum(F.col("recall") * F.col("support")).alias("wr"),
        F.sum(F.col("f1") * F.col("support")).alias("wf"),
    )
    tot = F.col("total")
    rows = F.array(
        F.struct(F.lit("accuracy").alias("row"), F.lit(None).cast("double").alias("precision"),
                 F.lit(None).cast("double").alias("recall"),
                 F.coalesce(F.try_divide(F.col("tp"), tot), F.lit(0.0)).cast("double").alias("f1"),
                 tot.cast("bigint").alias("support")),
        F.struct(F.lit("macro").alias("row"), F.col("mp").alias("precision"), F.col("mr").alias("recall"),
                 F.col("mf").alias("f1"), tot.cast("bigint").alias("support")),
        F.struct(F.lit("weighted").alias("row"),
                 F.coalesce(F.try_divide(F.col("wp"), tot), F.lit(0.0)).cast("double").alias("precision"),
                 F.coalesce(F.try_divide(F.col("wr"), tot), F.lit(0.0)).cast("double").alias("recall"),
                 F.coalesce(F.try_divide(F.col("wf"), tot), F.lit(0.0)).cast("double").alias("f1"),
                 tot.cast("bigint").alias("support")),
    )
    tail = summary.select(F.explode(rows).alias("r")).select("r.*")
    return per.drop("tp").unionByName(tail)


def previous_level_prediction(split: DataFrame) -> DataFrame:
    """A stand-in prediction for test rows: the level of the row just before in the subject's order.

    The first test row takes the last training row's level.
    """
    previous = F.lag("risk_level").over(rolling.subject_window("date", "entry_id"))
    return split.withColumn("predicted_level", previous).where(F.col("split") == "test")
