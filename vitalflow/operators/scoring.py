"""Rule-based overload risk per combined subject-day, and population summaries of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalflow.constants import ACUTE_LOAD_ROWS, CHRONIC_LOAD_ROWS, RISK_LEVELS
from vitalflow.functions.risk import risk_level, risk_score
from vitalflow.operators.rolling import subject_window


def add_risk_score(combined: DataFrame) -> DataFrame:
    """The input plus ``risk_score`` (0 to 10) and ``risk_level``; absent rule columns are skipped."""
    score = risk_score(combined.columns)
    return combined.withColumn("risk_score", score).withColumn("risk_level", risk_level("risk_score"))


def level_grid(spark: SparkSession) -> DataFrame:
    """The three levels with their rank, the fixed frame of every per-level report."""
    return spark.createDataFrame(
        [(lvl, i) for i, lvl in enumerate(RISK_LEVELS)], "risk_level string, level_rank int"
    )


def risk_level_counts(spark: SparkSession, scored: DataFrame) -> DataFrame:
    """Scored rows and distinct subjects per level, all three levels always present.

    Distinct subjects are counted from a ``(risk_level, subject_id)`` pre-aggregate,
    so no single task holds one level's full row set.
    """
    per_subject = scored.groupBy("risk_level", "subject_id").agg(F.count(F.lit(1)).alias("n"))
    per_level = per_subject.groupBy("risk_level").agg(
        F.sum("n").alias("days"), F.count(F.lit(1)).alias("subjects"))
    return (
        # At most one row per level: a bounded table to broadcast.
        level_grid(spark)
        .join(F.broadcast(per_level), "risk_level", "left")
        .select(
            "risk_level",
            F.coalesce("days", F.lit(0)).cast("bigint").alias("days"),
            F.coalesce("subjects", F.lit(0)).cast("bigint").alias("subjects"),
        )
    )


def population_daily_risk(scored: DataFrame) -> DataFrame:
    """Per calendar day: scored rows by level, their total and the share that is high."""
    lvl = F.col("risk_level")
    per_day = scored.groupBy("date").agg(
        F.count(F.lit(1)).alias("scored"),
        F.count_if(lvl == "low").alias("low"),
        F.count_if(lvl == "medium").alias("medium"),
        F.count_if(lvl == "high").alias("high"),
    )
    return per_day.withColumn("share_high", F.col("high") / F.col("scored"))


def weekly_risk_summary(scored: DataFrame) -> DataFrame:
    """Per subject and ISO week (starting Monday): reported days, mean score and days per level.

    A day reported twice counts twice, as in the scored rows.
    """
    lvl = F.col("risk_level")
    week = F.date_trunc("week", F.col("date")).cast("date")
    return scored.groupBy("subject_id", week.alias("week_start")).agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("risk_score").alias("mean_score"),
        F.count_if(lvl == "low").alias("low"),
        F.count_if(lvl == "medium").alias("medium"),
        F.count_if(lvl == "high").alias("high"),
    )


def training_load_ratio(combined: DataFrame) -> DataFrame:
    """Acute-to-chronic load ratio per combined row: the 3-row load per row over the 7-row load per row.

    Each sum is divided by the rows its frame holds, fewer at the start of a
    subject's history, so a steady load gives 1.0 from the first row on. The
    ratio is null when the chronic load is null or zero.
    """
    place = F.row_number().over(subject_window("date", "entry_id"))
    acute = F.col("workout_load_3d_sum") / F.least(place, F.lit(ACUTE_LOAD_ROWS))
    chronic = F.col("workout_load_7d_sum") / F.least(place, F.lit(CHRONIC_LOAD_ROWS))
    return combined.select(
        "subject_id", "date", "entry_id", "workout_load_3d_sum", "workout_load_7d_sum",
        F.when(chronic != 0, acute / chronic).alias("load_ratio"),
    )


def high_risk_alerts(scored: DataFrame) -> DataFrame:
    """Rows scored high, with the values each rule looked at."""
    return scored.where(F.col("risk_level") == "high").select(
        "subject_id", "date", "entry_id", "risk_score", "sleep_hours", "fatigue", "soreness",
        "resting_hr_diff_from_7d_mean", "hrv_diff_from_7d_mean", "workout_load_3d_sum",
    )


# Reference SQL (DuckDB): scores of the ``combined`` rows defined by the caller.
SCORED_CTE = """
scored AS (
  SELECT c.* EXCLUDE (risk_score), CAST(risk_score AS INTEGER) AS risk_score,
    CASE WHEN risk_score <= 2 THEN 'low' WHEN risk_score <= 5 THEN 'medium' ELSE 'high' END AS risk_level
  FROM (
    SELECT *,
      (CASE WHEN sleep_hours < 6 THEN 2 ELSE 0 END) + (CASE WHEN fatigue >= 8 THEN 2 ELSE 0 END)
      + (CASE WHEN soreness >= 8 THEN 2 ELSE 0 END)
      + (CASE WHEN resting_hr_diff_from_7d_mean > 5.0 THEN 1 ELSE 0 END)
      + (CASE WHEN hrv_diff_from_7d_mean < -5.0 THEN 1 ELSE 0 END)
      + (CASE WHEN workout_load_3d_sum > 120.0 THEN 2 ELSE 0 END) AS risk_score
    FROM combined
  ) c
)"""
