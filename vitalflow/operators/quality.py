"""Data-quality profiling of the daily table and the raw inputs.

Every count is one aggregate over day-level rows; gaps are counted by arithmetic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalflow.constants import DAILY_COLUMNS, DAILY_METRICS, PLAUSIBLE_BOUNDS, SLEEP_TARGET_HOURS
from vitalflow.operators import rolling, stats


def date_spine(daily: DataFrame) -> DataFrame:
    """Every calendar day from each subject's first to last daily row, inclusive."""
    span = daily.groupBy("subject_id").agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    return span.select("subject_id", F.explode(F.sequence("lo", "hi")).alias("date"))


def missing_days(daily: DataFrame, first: int = 10) -> DataFrame:
    """Per subject with two or more daily rows: days without a row, and the earliest ``first`` of them.

    The daily table holds one row per subject and day, so the days missing are the span's
    length less the rows. The earliest ones lie between neighbouring rows: a row's day and
    place tell how many days were missing before it.
    """
    w = rolling.subject_window("date")
    next_day = F.lead("date").over(w)
    before = F.datediff("date", F.min("date").over(w)) + 1 - F.row_number().over(w)
    gap = F.when((F.datediff(next_day, "date") > 1) & (before < first), F.sequence(
        F.date_add("date", 1), F.least(F.date_sub(next_day, 1), F.date_add("date", first))))
    return (
        daily.select("subject_id", "date", gap.alias("gap")).groupBy("subject_id")
        .agg(F.min("date").alias("lo"), F.max("date").alias("hi"), F.count(F.lit(1)).alias("n"),
             F.collect_list("gap").alias("gaps"))
        .where(F.col("n") >= 2)
        .select("subject_id", (F.datediff("hi", "lo") + 1 - F.col("n")).cast("bigint").alias("missing"),
                F.slice(F.sort_array(F.flatten("gaps")), 1, first).alias("first_missing"))
    )


def metric_chart_series(daily: DataFrame, target: float = SLEEP_TARGET_HOURS) -> DataFrame:
    """Long-format series per subject, day and metric, with the sleep target attached."""
    long = daily.unpivot(["subject_id", "date"], DAILY_METRICS, "metric", "value")
    return long.withColumn(
        "target", F.when(F.col("metric") == "sleep_hours", F.lit(target)).cast("double")
    )


def preview_daily_rows(daily: DataFrame, n: int = 10) -> DataFrame:
    """Each subject's ``n`` earliest daily rows with their rank by date."""
    return rolling.first_rows(daily.select(*DAILY_COLUMNS), ["date"], n)


def top_record_types(type_counts: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most frequent non-null type texts; ties by type text ascending."""
    w = Window.orderBy(F.desc("records"), F.asc("type"))
    top = type_counts.where(F.col("type").isNotNull()).orderBy(F.desc("records"), F.asc("type")).limit(n)
    return top.select(F.row_number().over(w).alias("rank"), "type", "records")


def null_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: null rows and the table's row count, one pass per table."""
    parts = []
    for name, df in tables.items():
        wide = df.agg(F.count(F.lit(1)).alias("__rows"),
                      *[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in df.columns])
        entries = F.array(*[
            F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column"),
                     F.col(f"`{c}`").cast("bigint").alias("nulls"),
                     F.col("__rows").cast("bigint").alias("rows"))
            for c in df.columns
        ])
        parts.append(wide.select(F.explode(entries).alias("e")).select("e.*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def summary_statistics(daily: DataFrame, exact: bool = True, accuracy: int = stats.DEFAULT_ACCURACY) -> DataFrame:
    """Pooled description of each daily metric over all subject-days."""
    long = daily.unpivot(["subject_id", "date"], DAILY_METRICS, "metric", "value")
    return stats.describe_long(long, ["metric"], "value", exact=exact, accuracy=accuracy, pooled=True)


def per_subject_summary_statistics(daily: DataFrame) -> DataFrame:
    """Description of each subject's daily metrics; each group is one subject's days."""
    long = daily.unpivot(["subject_id", "date"], DAILY_METRICS, "metric", "value")
    return stats.describe_long(long, ["subject_id", "metric"], "value", exact=True, pooled=False)


def correlation_matrix(daily: DataFrame) -> DataFrame:
    """Pearson correlations of every ordered pair of daily metrics, subjects pooled."""
    return stats.correlation_long(daily, DAILY_METRICS, [])


def per_subject_correlation(daily: DataFrame) -> DataFrame:
    """Pearson correlations of every ordered pair of daily metrics within each subject."""
    return stats.correlation_long(daily, DAILY_METRICS, ["subject_id"])


def plausibility_checks(spark: SparkSession, daily: DataFrame, bounds=PLAUSIBLE_BOUNDS) -> DataFrame:
    """Per check: daily values strictly beyond the bound; nulls are not counted; nothing removed."""
    aggs = []
    for i, (metric, side, bound) in enumerate(bounds):
        c = F.col(metric)
        aggs.append(F.count_if(c < bound if side == "below" else c > bound).alias(f"c{i}"))
    wide = daily.agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(m).alias("metric"), F.lit(s).alias("side"), F.lit(float(b)).alias("bound"),
                 F.col(f"c{i}").cast("bigint").alias("days"))
        for i, (m, s, b) in enumerate(bounds)
    ])
    return wide.select(F.explode(entries).alias("e")).select("e.*")


def table_profile(spark: SparkSession, daily: DataFrame) -> DataFrame:
    """Row count and each column's position, name and Spark type name."""
    fields = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(daily.schema.fields)]
    rows = daily.agg(F.count(F.lit(1)).alias("rows"))
    entries = F.array(*[
        F.struct(F.lit(p).alias("position"), F.lit(n).alias("column"), F.lit(t).alias("data_type"))
        for p, n, t in fields
    ])
    return rows.select(F.explode(entries).alias("e"), "rows").select("e.*", "rows")


def _zero_if_null(c: str):
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)


def implausible_day(bounds=PLAUSIBLE_BOUNDS):
    """True for a daily row with any value beyond its plausible bound; nulls never count."""
    cond = F.lit(False)
    for metric, side, bound in bounds:
        c = F.col(metric)
        cond = cond | F.coalesce(c < bound if side == "below" else c > bound, F.lit(False))
    return cond


def subject_quality_profile(subjects: DataFrame, records: DataFrame, daily: DataFrame,
                            manual: DataFrame, joined_counts: DataFrame, gaps: DataFrame) -> DataFrame:
    """One line per enrolled subject; every count is a per-subject aggregate joined on ``subject_id``."""
    rec = records.groupBy("subject_id").agg(F.count(F.lit(1)).alias("records"))
    day = daily.groupBy("subject_id").agg(
        F.count(F.lit(1)).alias("daily_rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_if(implausible_day()).alias("implausible"),
    )
    man = manual.groupBy("subject_id").agg(F.count(F.lit(1)).alias("manual_rows"))
    out = (
        subjects.select("subject_id")
        .join(rec, "subject_id", "left")
        .join(day, "subject_id", "left")
        .join(gaps.select("subject_id", "missing"), "subject_id", "left")
        .join(man, "subject_id", "left")
        .join(joined_counts.select("subject_id", "joined_rows"), "subject_id", "left")
    )
    return out.select(
        "subject_id", _zero_if_null("records"), _zero_if_null("daily_rows"), "first_date", "last_date",
        F.coalesce(F.col("missing"), F.lit(0)).cast("bigint").alias("missing_days"),
        _zero_if_null("manual_rows"), _zero_if_null("joined_rows"), _zero_if_null("implausible"),
    )
