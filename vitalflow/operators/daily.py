"""Roll device records up into one row per subject and local day.

The four metrics come from one scan and one aggregate keyed on
``(subject_id, date)``: resting heart rate and HRV are means of numeric values
on the record's local start day, exercise minutes a sum on the start day (0.0
when the day's exercise values are all non-numeric), and sleep hours the sum of
asleep segments on their local end day. Only contributing records reach the
shuffle, and Spark combines them map-side first, so a subject holding a large
share of all records is spread over its days and reduced before the exchange.

The aggregate is split into re-aggregatable partial sums and counts
(``daily_partials``) and a final projection (``finish_daily``). Incremental and
streaming refreshes merge partials of new records into stored ones with the same
definitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalflow.constants import (
    ASLEEP_STAGES,
    DAILY_COLUMNS,
    DAILY_TYPES,
    DAY_KEY,
    EXERCISE_TYPE,
    HRV_TYPE,
    RESTING_HR_TYPE,
    SLEEP_TYPE,
)
from vitalflow.functions.parsing import (
    coerce_numeric_raw,
    duration_seconds,
    finite,
    local_date_of,
    parse_offset_timestamp,
)
from vitalflow.operators.records import sleep_intervals

PARTIAL_COLUMNS = [
    "rhr_sum", "rhr_n", "hrv_sum", "hrv_n", "sleep_seconds", "sleep_n", "ex_sum", "ex_n",
]


# Day given to records that contribute nothing; their ``type`` is null, so no
# aggregate counts them, and the group is dropped after aggregating.
NO_DAY = dt.date(1900, 1, 1)


def contributions(records: DataFrame, types=DAILY_TYPES, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per record of the daily types: key, type, number and sleep seconds, and columns to ``keep``.

    Sleep records count only for an asleep stage with both ends parsing and the
    end after the start, and belong to their local end day; other types belong
    to their local start day when the start parses. A record that contributes
    nothing keeps its row with a null ``type`` and the placeholder ``NO_DAY``.

    Each timestamp and value is parsed once, in a first projection; later
    projections only read the parsed columns. The day is never null, so
    Catalyst infers no ``date IS NOT NULL`` filter from a later join on it;
    such a filter, pushed below the projection, would parse every timestamp a
    second time.
    """
    is_sleep = F.col("type") == F.lit(SLEEP_TYPE)
    parsed = records.where(F.col("type").isin(*types)).select(
        "subject_id", "type", "value", "startDate", "endDate", *keep,
        parse_offset_timestamp("startDate").alias("_start"),
        F.when(is_sleep, parse_offset_timestamp("endDate")).alias("_end"),
        F.when(~is_sleep, coerce_numeric_raw("value")).alias("_number"),
    )
    secs = duration_seconds(F.col("_start"), F.col("_end"))
    asleep = F.col("value").isin(*ASLEEP_STAGES) & (secs > 0)
    day = F.when(is_sleep, F.when(asleep, local_date_of(F.col("_end"), F.col("endDate")))) \
        .otherwise(local_date_of(F.col("_start"), F.col("startDate")))
    dated = parsed.select(
        "subject_id", "type", day.alias("_day"),
        finite(F.col("_number")).alias("_number"),
        F.when(is_sleep & asleep, secs).alias("_seconds"), *keep,
    )
    counts = F.col("_day").isNotNull()
    return dated.select(
        "subject_id",
        F.coalesce(F.col("_day"), F.lit(NO_DAY)).alias("date"),
        F.when(counts, F.col("type")).alias("type"),
        F.when(counts, F.col("_number")).alias("number"),
        F.when(counts, F.col("_seconds")).alias("seconds"), *keep,
    )


def partial_aggregates():
    t = F.col("type")
    num = F.col("number")
    return [
        F.sum(F.when(t == RESTING_HR_TYPE, num)).alias("rhr_sum"),
        F.count(F.when(t == RESTING_HR_TYPE, num)).alias("rhr_n"),
        F.sum(F.when(t == HRV_TYPE, num)).alias("hrv_sum"),
        F.count(F.when(t == HRV_TYPE, num)).alias("hrv_n"),
        F.sum(F.when(t == SLEEP_TYPE, F.col("seconds"))).alias("sleep_seconds"),
        F.count(F.when(t == SLEEP_TYPE, F.lit(1))).alias("sleep_n"),
        F.sum(F.when(t == EXERCISE_TYPE, F.coalesce(num, F.lit(0.0)))).alias("ex_sum"),
        F.count(F.when(t == EXERCISE_TYPE, F.lit(1))).alias("ex_n"),
    ]


def daily_partials(records: DataFrame, types=DAILY_TYPES, by: tuple[str, ...] = ()) -> DataFrame:
    """Sums and counts per ``(subject_id, date)``, and per further columns ``by``; adding two partials of one key merges them.

    Groups holding only records that contribute nothing are removed by a
    condition on an aggregate (no row with a type), which Catalyst keeps above
    the aggregate.
    """
    return (
        contributions(records, types, by)
        .groupBy("subject_id", "date", *by)
        .agg(*partial_aggregates(), F.count("type").alias("_counted"))
        .where(F.col("_counted") > 0)
        .drop("_counted")
    )


def merge_partials(partials: DataFrame) -> DataFrame:
    """Add up several partial rows of the same key."""
    return partials.groupBy("subject_id", "date").agg(
        *[(F.sum(c) if not c.endswith("_n") else F.sum(c).cast("bigint")).alias(c)
          for c in PARTIAL_COLUMNS]
    )


def metrics_of_partials() -> list[Column]:
    """The four daily metrics as expressions over partial sums and counts."""
    return [
        F.when(F.col("rhr_n") > 0, F.col("rhr_sum") / F.col("rhr_n")).alias("resting_hr"),
        F.when(F.col("hrv_n") > 0, F.col("hrv_sum") / F.col("hrv_n")).alias("hrv"),
        F.when(F.col("sleep_n") > 0, F.col("sleep_seconds") / 3600.0).alias("sleep_hours"),
        F.when(F.col("ex_n") > 0, F.col("ex_sum")).cast("double").alias("workout_minutes"),
    ]


def finish_daily(partials: DataFrame) -> DataFrame:
    """The daily metrics from partial sums and counts."""
    return partials.select("subject_id", "date", *metrics_of_partials())


def sort_by_date(df: DataFrame) -> DataFrame:
    """Rows in subject and day order (then entry, when present), for files read in order.

    A global sort: Spark samples the keys, range-partitions and sorts each
    range, so no task holds more than its range. Only sinks whose file order
    matters need it; joins, windows and aggregates never do.
    """
    keys = ["subject_id", "date"] + (["entry_id"] if "entry_id" in df.columns else [])
    return df.orderBy(*keys)


def daily_metrics(records: DataFrame) -> DataFrame:
    """One row per subject and local day with any contributing record; other metrics null."""
    return finish_daily(daily_partials(records)).select(*DAILY_COLUMNS)


def daily_resting_hr(records: DataFrame) -> DataFrame:
    return finish_daily(daily_partials(records, (RESTING_HR_TYPE,))).select(
        "subject_id", "date", "resting_hr")


def daily_hrv(records: DataFrame) -> DataFrame:
    return finish_daily(daily_partials(records, (HRV_TYPE,))).select("subject_id", "date", "hrv")


def daily_sleep_hours(records: DataFrame) -> DataFrame:
    return finish_daily(daily_partials(records, (SLEEP_TYPE,))).select(
        "subject_id", "date", "sleep_hours")


def covered_sleep_hours(intervals: DataFrame) -> DataFrame:
    """Hours per subject and end day that at least one of the day's ``intervals`` covers, overlaps once.

    A day's few segments are put in order of their start; each adds what reaches beyond the
    latest end before it.
    """
    segment = F.struct(F.unix_seconds("start_at").alias("start"), F.unix_seconds("end_at").alias("end"))
    nothing = F.struct(F.lit(0).cast("bigint").alias("covered"), F.lit(None).cast("bigint").alias("reach"))
    union = F.aggregate(
        F.array_sort(F.collect_list(segment)), nothing,
        lambda done, s: F.struct(
            (done["covered"] + F.greatest(s["end"] - F.greatest(s["start"], done["reach"]), F.lit(0))).alias("covered"),
            F.greatest(s["end"], done["reach"]).alias("reach")))
    return intervals.groupBy("subject_id", "date").agg((union["covered"] / 3600.0).alias("sleep_hours"))


def daily_metrics_once(records: DataFrame) -> DataFrame:
    """The daily table with re-synced copies of a record and overlapping sleep counted once.

    Records are copies when they are equal in everything but their arrival time.
    """
    same = [c for c in records.columns if c != "ingested_at"]
    distinct = records.where(F.col("type").isin(*DAILY_TYPES)).select(*(f"`{c}`" for c in same)).distinct()
    covered = covered_sleep_hours(sleep_intervals(distinct))
    return daily_metrics(distinct).drop("sleep_hours").join(covered, DAY_KEY, "left").select(*DAILY_COLUMNS)


def daily_workout_minutes(records: DataFrame) -> DataFrame:
    return finish_daily(daily_partials(records, (EXERCISE_TYPE,))).select(
        "subject_id", "date", "workout_minutes")


# Reference SQL (DuckDB) for the daily table, used by the tests as an oracle.
DAILY_METRICS_CTE = r"""
typed AS (
  SELECT subject_id, type, value,
    CASE WHEN regexp_full_match(startDate, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} [+-]\d{4}')
         THEN try_strptime(startDate, '%Y-%m-%d %H:%M:%S %z') END AS s_ts,
    CASE WHEN regexp_full_match(endDate, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} [+-]\d{4}')
         THEN try_strptime(endDate, '%Y-%m-%d %H:%M:%S %z') END AS e_ts,
    startDate, endDate,
    CASE WHEN regexp_full_match(trim(value), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
              AND isfinite(try_cast(trim(value) AS DOUBLE))
         THEN try_cast(trim(value) AS DOUBLE) END AS num
  FROM health_records
  WHERE type IN ('HKQuantityTypeIdentifierRestingHeartRate',
                 'HKQuantityTypeIdentifierHeartRateVariabilitySDNN',
                 'HKCategoryTypeIdentifierSleepAnalysis',
                 'HKQuantityTypeIdentifierAppleExerciseTime')
),
contrib AS (
  SELECT subject_id, type, num,
    CASE WHEN type = 'HKCategoryTypeIdentifierSleepAnalysis' THEN
           CASE WHEN value IN ('HKCategoryValueSleepAnalysisAsleep', 'HKCategoryValueSleepAnalysisAsleepCore',
                               'HKCategoryValueSleepAnalysisAsleepDeep', 'HKCategoryValueSleepAnalysisAsleepREM')
                     AND s_ts IS NOT NULL AND e_ts IS NOT NULL AND e_ts > s_ts
                THEN try_cast(substr(endDate, 1, 10) AS DATE) END
         ELSE CASE WHEN s_ts IS NOT NULL THEN try_cast(substr(startDate, 1, 10) AS DATE) END
    END AS date,
    CASE WHEN type = 'HKCategoryTypeIdentifierSleepAnalysis'
         THEN epoch(e_ts) - epoch(s_ts) END AS secs
  FROM typed
),
daily AS (
  SELECT subject_id, date,
    avg(num) FILTER (WHERE type = 'HKQuantityTypeIdentifierRestingHeartRate') AS resting_hr,
    avg(num) FILTER (WHERE type = 'HKQuantityTypeIdentifierHeartRateVariabilitySDNN') AS hrv,
    sum(secs) FILTER (WHERE type = 'HKCategoryTypeIdentifierSleepAnalysis') / 3600.0 AS sleep_hours,
    CAST(sum(coalesce(num, 0.0)) FILTER (WHERE type = 'HKQuantityTypeIdentifierAppleExerciseTime') AS DOUBLE)
      AS workout_minutes
  FROM contrib WHERE date IS NOT NULL
  GROUP BY subject_id, date
)"""

DAILY_METRICS_SQL = "WITH " + DAILY_METRICS_CTE + "\nSELECT * FROM daily"


def _one_metric_sql(type_id: str, expr: str, name: str) -> str:
    return ("WITH " + DAILY_METRICS_CTE + f"""
SELECT subject_id, date, {expr} AS {name} FROM contrib
WHERE date IS NOT NULL AND type = '{type_id}' GROUP BY subject_id, date""")


DAILY_RESTING_HR_SQL = _one_metric_sql(RESTING_HR_TYPE, "avg(num)", "resting_hr")
DAILY_HRV_SQL = _one_metric_sql(HRV_TYPE, "avg(num)", "hrv")
DAILY_SLEEP_HOURS_SQL = _one_metric_sql(SLEEP_TYPE, "sum(secs) / 3600.0", "sleep_hours")
DAILY_WORKOUT_MINUTES_SQL = _one_metric_sql(
    EXERCISE_TYPE, "CAST(sum(coalesce(num, 0.0)) AS DOUBLE)", "workout_minutes")
