"""Preparing scored subject-days for the classifier.

Each subject's rows are ordered by ``date`` then ``entry_id``; subjects with
fewer than ``min_rows`` rows are left out, and of the rest the first
``floor(share * n)`` rows train and the later rows test. Position and ``n``
come from windows partitioned by subject over day-level rows. One model is
fitted on the pooled training rows of all eligible subjects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalflow.constants import MIN_TRAIN_ROWS, MODEL_FEATURES, RISK_LEVELS, TARGET, TRAIN_SHARE
from vitalflow.operators import rolling, stats


class NotEnoughRowsError(ValueError):
    """No subject has enough scored rows to train on."""


def subject_row_counts(subjects: DataFrame, scored: DataFrame, min_rows: int = MIN_TRAIN_ROWS) -> DataFrame:
    """Per enrolled subject: scored rows (0 if none) and whether that reaches ``min_rows``."""
    counts = scored.groupBy("subject_id").agg(F.count(F.lit(1)).alias("rows"))
    return subjects.select("subject_id").join(counts, "subject_id", "left").select(
        "subject_id",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        (F.coalesce("rows", F.lit(0)) >= min_rows).alias("eligible"),
    )


def require_eligible(scored: DataFrame, min_rows: int = MIN_TRAIN_ROWS) -> None:
    """Fail when no subject has ``min_rows`` scored rows, stating the largest count and the minimum."""
    best = scored.groupBy("subject_id").agg(F.count(F.lit(1)).alias("n")).agg(F.max("n")).first()[0]
    best = best or 0
    if best < min_rows:
        raise NotEnoughRowsError(
            f"no subject has enough rows to train on: the most any subject has is {best}, "
            f"at least {min_rows} are needed"
        )


def chronological_split(scored: DataFrame, share: float = TRAIN_SHARE,
                        min_rows: int = MIN_TRAIN_ROWS) -> DataFrame:
    """Rows of eligible subjects with their 1-based ``position`` and ``split`` (train or test)."""
    with_pos = rolling.with_positions(scored, ["date", "entry_id"])
    train_rows = F.floor(F.col("n_rows") * F.lit(share))
    return (
        with_pos.where(F.col("n_rows") >= min_rows)
        .withColumn("split", F.when(F.col("position") <= train_rows, "train").otherwise("test"))
        .drop("n_rows")
    )


def label_distribution(spark: SparkSession, split: DataFrame) -> DataFrame:
    """Rows per split and level, all six combinations, with each split's total."""
    counts = split.groupBy("split", TARGET).agg(F.count(F.lit(1)).alias("rows"))
    grid = spark.createDataFrame(
        [(s, lvl) for s in ("train", "test") for lvl in RISK_LEVELS], f"split string, {TARGET} string")
    totals = counts.groupBy("split").agg(F.sum("rows").alias("split_rows"))
    return (
        # At most six (split, level) cells and two split totals: bounded tables to broadcast.
        grid.join(F.broadcast(counts), ["split", TARGET], "left")
        .join(F.broadcast(totals), "split", "left")
        .select(
            "split", TARGET,
            F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
            F.coalesce("split_rows", F.lit(0)).cast("bigint").alias("split_rows"),
        )
    )


def feature_matrix(split: DataFrame, features: list[str] = MODEL_FEATURES) -> DataFrame:
    """The six model features as doubles, nulls kept, with the split and the target."""
    return split.select(
        "subject_id", "date", "entry_id", "split",
        *[F.col(f).cast("double").alias(f) for f in features],
        TARGET,
    )


def median_fill_values(train: DataFrame, features: list[str] = MODEL_FEATURES, exact: bool = True,
                       accuracy: int = stats.DEFAULT_ACCURACY) -> DataFrame:
    """Per feature: the median of its non-null training values and their count.

    Exact medians use the distributed order-statistic search, so no task holds
    all training values; ``exact=False`` uses ``percentile_approx``, whose rank
    error is at most ``1 / accuracy``. A feature without training values fails.
    """
    long = train.select(*features).unpivot([], features, "feature", "value")
    if exact:
        return stats.exact_quantiles(long, ["feature"], "value", [0.5], accuracy) \
            .select("feature", F.col("q").alias("median"), F.col("n").alias("values"))
    return long.groupBy("feature").agg(F.percentile_approx("value", 0.5, accuracy).alias("median"),
                                       F.count("value").alias("values"))


def check_fill_values(fill: dict[str, float | None], features: list[str] = MODEL_FEATURES) -> None:
    """Fail, naming them, when some features have no training value to take a median of."""
    empty = [f for f in features if fill.get(f) is None]
    if empty:
        raise ValueError("no training value for feature(s): " + ", ".join(empty))


def collect_fill_values(fill_df: DataFrame) -> dict[str, float | None]:
    """The six fill values as a small driver-side mapping (one row per feature)."""
    return {r.feature: r.median for r in fill_df.collect()}


def apply_fill_values(df: DataFrame, fill: dict[str, float], features: list[str] = MODEL_FEATURES) -> DataFrame:
    """Each null feature replaced by its fill value; other values unchanged."""
    return df.withColumns({f: F.coalesce(F.col(f), F.lit(float(fill[f]))) for f in features})


def balanced_class_weights(train: DataFrame) -> DataFrame:
    """Per level present in training: its rows and the weight ``n / (k * rows)``."""
    counts = train.groupBy(TARGET).agg(F.count(F.lit(1)).alias("rows"))
    whole = Window.partitionBy()
    n = F.sum("rows").over(whole)
    k = F.count(F.lit(1)).over(whole)
    return counts.select(TARGET, F.col("rows").cast("bigint"), (n / (k * F.col("rows"))).alias("weight"))
