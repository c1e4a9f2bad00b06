"""What follows a day: recovery after exercise, and readiness after days that the risk rules flag."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalflow.constants import MANUAL_SCALES
from vitalflow.functions.risk import risk_level, risk_rules, risk_score
from vitalflow.operators.scoring import level_grid

RECOVERY_METRICS = ["resting_hr", "hrv", "sleep_hours"]
RECOVERY_DAYS = 7

# Columns whose thresholds can be tried, and the thresholds tried by default.
TRIED_THRESHOLDS = {
    "resting_hr_diff_from_7d_mean": [3.0, 5.0, 7.0],
    "hrv_diff_from_7d_mean": [3.0, 5.0, 7.0],
    "workout_load_3d_sum": [60.0, 120.0, 180.0],
}
_NAMES = dict(zip(TRIED_THRESHOLDS, ["resting_hr_bpm", "hrv_ms", "load_minutes"]))


def recovery_after_training(spark: SparkSession, daily: DataFrame, days: int = RECOVERY_DAYS) -> DataFrame:
    """How exercise on a day goes with each recovery metric 0 to ``days`` calendar days later.

    Both values of a pair count as differences from the subject's own means over its pairs of
    that lag and metric, so ``correlation`` says nothing about differences between people. It is
    null without pairs, or where either side has no spread beyond rounding error. Later days are
    found by range frames of one window per subject; only sums per subject, lag and metric are
    shuffled after it. ``daily`` has one row per subject and date.
    """
    by_day = Window.partitionBy("subject_id").orderBy(F.unix_date("date"))
    values = F.struct(*RECOVERY_METRICS)
    later = F.array(*(F.first(values).over(by_day.rangeBetween(lag, lag)) for lag in range(days + 1)))
    pairs = (
        daily.select("subject_id", "workout_minutes", later.alias("later"))
        .where("workout_minutes is not null")
        .select("subject_id", "workout_minutes", F.posexplode("later").alias("lag", "day"))
        .select("subject_id", "workout_minutes", "lag", F.explode(F.array(*(
            F.struct(F.lit(m).alias("metric"), F.col("day")[m].alias("value")) for m in RECOVERY_METRICS))).alias("of"))
        .select("subject_id", "lag", "of.metric", F.col("workout_minutes").alias("x"), F.col("of.value").alias("y"))
        .where("y is not null")
    )
    n = F.count(F.lit(1))
    own = pairs.groupBy("lag", "metric", "subject_id").agg(
        n.alias("pairs"), (n * F.covar_pop("x", "y")).alias("xy"),
        (n * F.var_pop("x")).alias("xx"), (n * F.var_pop("y")).alias("yy"),
        F.sum(F.col("x") * F.col("x")).alias("x_size"), F.sum(F.col("y") * F.col("y")).alias("y_size"))
    sums = own.groupBy("lag", "metric").agg(
        F.sum("pairs").alias("pairs"), F.count(F.lit(1)).alias("subjects"),
        *(F.sum(c).alias(c) for c in ("xy", "xx", "yy", "x_size", "y_size")))
    spread = (F.col("xx") > 1e-20 * F.col("x_size")) & (F.col("yy") > 1e-20 * F.col("y_size"))
    grid = spark.range(days + 1).select(
        F.col("id").cast("int").alias("lag"), F.explode(F.array(*map(F.lit, RECOVERY_METRICS))).alias("metric"))
    # At most one row per lag and metric: a bounded table to broadcast.
    return grid.join(F.broadcast(sums), ["lag", "metric"], "left").select(
        "lag", "metric", F.coalesce("pairs", F.lit(0)).cast("bigint").alias("pairs"),
        F.coalesce("subjects", F.lit(0)).cast("bigint").alias("subjects"),
        F.when(spread, F.col("xy") / F.sqrt(F.col("xx")) / F.sqrt(F.col("yy"))).alias("correlation"))


def next_day_readiness(manual: DataFrame) -> DataFrame:
    """Per subject and ``date``, the readiness reported for the following day; of several reports the last entry's."""
    return (manual.where(F.col("readiness").between(*MANUAL_SCALES["readiness"]) & F.col("date").isNotNull())
            .groupBy("subject_id", F.date_sub("date", 1).alias("date"))
            .agg(F.max_by("readiness", "entry_id").alias("next_readiness")))


def threshold_outcomes(spark: SparkSession, scored: DataFrame, manual: DataFrame,
                       tried: dict[str, list[float]] | None = None) -> DataFrame:
    """Days at each risk level, and the readiness reported a day later, for every combination of thresholds.

    ``tried`` replaces thresholds of the risk rules; the other rules stay. Deviations and loads
    are rounded to six decimals first. Rows are counted once by which thresholds they pass, so
    combinations are tried on that small table and not on the days themselves.
    """
    tried = tried or TRIED_THRESHOLDS
    rules = {rule[0]: rule for rule in risk_rules()}
    kept = risk_score(scored.columns, [rule for name, rule in rules.items() if name not in tried])

    def passed(name: str) -> Column:
        """The points that the rule on ``name`` gives at each of its thresholds."""
        _, op, usual, points = rules[name]
        sign = -1.0 if usual < 0 else 1.0
        return F.array(*(risk_score(["value"], [("value", op, sign * t, points)]) for t in tried[name]))

    followed = scored.join(next_day_readiness(manual), ["subject_id", "date"], "left").withColumn("kept", kept)
    for name in tried:
        followed = followed.withColumn("value", F.round(F.col(name).cast("double"), 6)).withColumn(f"{name}_points", passed(name))
    points = [f"{name}_points" for name in tried]
    groups = followed.groupBy("kept", *points).agg(
        F.count(F.lit(1)).alias("days"), F.count("next_readiness").alias("followed"), F.sum("next_readiness").alias("readiness"))
    grid = level_grid(spark).select("risk_level")
    score = F.col("kept")
    for name in tried:
        column = _NAMES.get(name, name)
        thresholds = F.array(*map(F.lit, tried[name]))
        grid = grid.withColumn(column, F.explode(thresholds))
        groups = groups.withColumn("_at", F.explode(F.arrays_zip(thresholds.alias("threshold"), F.col(f"{name}_points").alias("points"))))
        groups = groups.withColumn(column, F.col("_at")["threshold"]).withColumn(f"{name}_points", F.col("_at")["points"]).drop("_at")
        score = score + F.col(f"{name}_points")
    key = [*(_NAMES.get(name, name) for name in tried), "risk_level"]
    found = groups.withColumn("risk_level", risk_level(score)).groupBy(*key).agg(
        *(F.sum(c).alias(c) for c in ("days", "followed", "readiness")))
    # One row per combination and level: a bounded table to broadcast.
    return grid.join(F.broadcast(found), key, "left").select(
        *key, F.coalesce("days", F.lit(0)).cast("bigint").alias("days"),
        F.coalesce("followed", F.lit(0)).cast("bigint").alias("followed_days"),
        F.when(F.col("followed") > 0, F.col("readiness") / F.col("followed")).alias("next_readiness"))
