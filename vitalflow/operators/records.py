"""Record-level transforms: type selection, typing, sleep segments, parse audits.

Every function maps a records DataFrame (the ``health_records`` layout, with at
least ``subject_id, type, value, startDate, endDate``) to another DataFrame with
built-in expressions only, so filters on ``type`` reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalflow.constants import ASLEEP_STAGES, EXERCISE_TYPE, SLEEP_TYPE
from vitalflow.operators import rolling
from vitalflow.functions.parsing import (
    TIMESTAMP_REGEX,
    coerce_numeric,
    duration_seconds,
    local_date,
    local_date_of,
    parse_offset_timestamp,
)


def filter_by_type(records: DataFrame, type_id: str = EXERCISE_TYPE) -> DataFrame:
    """Rows whose ``type`` equals ``type_id`` exactly; copies kept, columns unchanged."""
    return records.where(F.col("type") == F.lit(type_id))


def typed_records(records: DataFrame) -> DataFrame:
    """Records whose start parses, with the start instant, its local day and a numeric value."""
    start = parse_offset_timestamp("startDate")
    return records.select(
        "subject_id",
        "type",
        coerce_numeric("value").alias("value"),
        "unit",
        start.alias("start_at"),
        "endDate",
        local_date("startDate").alias("date"),
    ).where(F.col("start_at").isNotNull())


def asleep_stage_filter(records: DataFrame) -> DataFrame:
    """Sleep records reporting one of the four asleep stages; timestamps not checked."""
    return records.where(
        (F.col("type") == F.lit(SLEEP_TYPE)) & F.col("value").isin(*ASLEEP_STAGES)
    )


def sleep_intervals(records: DataFrame) -> DataFrame:
    """Asleep segments with both ends parsing and the end after the start.

    ``hours`` is the elapsed time between the two instants, so a segment across
    a change of offset is measured correctly; ``date`` is the local day written
    in ``endDate``, so a segment ending before midnight belongs to that evening.
    """
    start = parse_offset_timestamp("startDate")
    end = parse_offset_timestamp("endDate")
    return (
        asleep_stage_filter(records)
        .select(
            "subject_id",
            F.col("value").alias("stage"),
            start.alias("start_at"),
            end.alias("end_at"),
            local_date("endDate").alias("date"),
        )
        .where(F.col("end_at") > F.col("start_at"))
        .select(
            "subject_id",
            "stage",
            "start_at",
            "end_at",
            (duration_seconds(F.col("start_at"), F.col("end_at")) / 3600.0).alias("hours"),
            "date",
        )
    )


def record_parse_failures(records: DataFrame) -> DataFrame:
    """Per exact type text: rows, rows with an unusable start, rows with a non-numeric value."""
    bad_start = F.col("startDate").isNull() | ~F.col("startDate").rlike(TIMESTAMP_REGEX) \
        | parse_offset_timestamp("startDate").isNull()
    return records.groupBy("type").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.coalesce(bad_start, F.lit(True))).alias("bad_start"),
        F.count_if(coerce_numeric("value").isNull()).alias("bad_value"),
    )


def record_type_counts(records: DataFrame) -> DataFrame:
    """Rows per exact type text (null type its own row) and their share of all rows.

    The total comes from the same aggregate through a window over the per-type
    result, whose size is the number of distinct type texts, so the table is
    scanned once.
    """
    counts = records.groupBy("type").agg(F.count(F.lit(1)).alias("records"))
    total = F.sum("records").over(Window.partitionBy())
    return counts.select("type", "records", (F.col("records") / total).alias("share"))


# Reference SQL (DuckDB) over the input tables, used by the tests as oracles.
TS_SQL = (
    r"CASE WHEN regexp_full_match({c}, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} [+-]\d{4}') "
    r"THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S %z') END"
)
NUM_SQL = (
    r"CASE WHEN regexp_full_match(trim({c}), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') "
    r"AND isfinite(try_cast(trim({c}) AS DOUBLE)) THEN try_cast(trim({c}) AS DOUBLE) END"
)


def ts_sql(column: str) -> str:
    return TS_SQL.replace("{c}", column)


def num_sql(column: str) -> str:
    return NUM_SQL.replace("{c}", column)


FILTER_BY_TYPE_SQL = "SELECT * FROM health_records WHERE type = 'HKQuantityTypeIdentifierAppleExerciseTime'"

TYPED_RECORDS_SQL = f"""
SELECT subject_id, type, {num_sql('value')} AS value, unit, {ts_sql('startDate')} AS start_at, endDate,
       CAST(substr(startDate, 1, 10) AS DATE) AS date
FROM health_records WHERE {ts_sql('startDate')} IS NOT NULL"""

ASLEEP_STAGE_FILTER_SQL = """
SELECT * FROM health_records
WHERE type = 'HKCategoryTypeIdentifierSleepAnalysis'
  AND value IN ('HKCategoryValueSleepAnalysisAsleep', 'HKCategoryValueSleepAnalysisAsleepCore',
                'HKCategoryValueSleepAnalysisAsleepDeep', 'HKCategoryValueSleepAnalysisAsleepREM')"""

SLEEP_INTERVALS_SQL = f"""
WITH s AS (
  SELECT subject_id, value AS stage, {ts_sql('startDate')} AS start_at, {ts_sql('endDate')} AS end_at, endDate
  FROM ({ASLEEP_STAGE_FILTER_SQL})
)
SELECT subject_id, stage, start_at, end_at, (epoch(end_at) - epoch(start_at)) / 3600.0 AS hours,
       CAST(substr(endDate, 1, 10) AS DATE) AS date
FROM s WHERE end_at > start_at"""

RECORD_PARSE_FAILURES_SQL = f"""
SELECT type, count(*) AS records,
       count(*) FILTER (WHERE {ts_sql('startDate')} IS NULL) AS bad_start,
       count(*) FILTER (WHERE {num_sql('value')} IS NULL) AS bad_value
FROM health_records GROUP BY type"""

RECORD_TYPE_COUNTS_SQL = """
SELECT type, count(*) AS records, count(*) / sum(count(*)) OVER () AS share
FROM health_records GROUP BY type"""

TOP_RECORD_TYPES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY records DESC, type) AS INTEGER) AS rank, type, records
FROM (SELECT type, count(*) AS records FROM health_records WHERE type IS NOT NULL GROUP BY type)
QUALIFY rank <= 20"""


def of_first_days(dated: DataFrame, n: int) -> DataFrame:
    """The rows of each subject's earliest days, just enough days to hold its first ``n`` rows."""
    days = dated.groupBy("subject_id", "date").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = rolling.subject_window("date").rowsBetween(Window.unboundedPreceding, -1)
    days = (days.withColumn("_earlier", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
            .where(F.col("_earlier") < n).select(F.col("subject_id").alias("_subject"), F.col("date").alias("_day")))
    return dated.join(days, F.col("subject_id").eqNullSafe(F.col("_subject")) & (F.col("date") == F.col("_day")), "left_semi")


def preview_records(records: DataFrame, n: int = 3) -> DataFrame:
    """Each subject's first ``n`` records, ranked 1 to ``n`` by local start day, then start instant.

    Records whose start does not parse have no place in that order and are left
    out; ties keep the order of type, value, endDate, unit and startDate text (nulls first).
    Only the rows of a subject's first days are sorted.
    """
    typed = records.select(
        "subject_id", "type", "value", "unit", "startDate", "endDate",
        parse_offset_timestamp("startDate").alias("_start"),
    ).where(F.col("_start").isNotNull()).withColumn("date", local_date_of(F.col("_start"), F.col("startDate")))
    order = ["date", "_start", "type", "value", "endDate", "unit", "startDate"]
    return rolling.first_rows(of_first_days(typed, n), order, n).select(
        "subject_id", "rank", "type", "value", "unit", "startDate", "endDate")


PREVIEW_RECORDS_SQL = f"""
WITH t AS (
  SELECT subject_id, type, value, unit, startDate, endDate, {ts_sql('startDate')} AS s,
         CAST(substr(startDate, 1, 10) AS DATE) AS date
  FROM health_records WHERE {ts_sql('startDate')} IS NOT NULL
)
SELECT subject_id,
  CAST(row_number() OVER (PARTITION BY subject_id ORDER BY date, s, type NULLS FIRST, value NULLS FIRST,
       endDate NULLS FIRST, unit NULLS FIRST, startDate) AS INTEGER) AS rank,
  type, value, unit, startDate, endDate
FROM t QUALIFY rank <= 3"""


# Output column of each asleep stage in the per-stage breakdown.
STAGE_COLUMNS = {
    "HKCategoryValueSleepAnalysisAsleepCore": "core_hours",
    "HKCategoryValueSleepAnalysisAsleepDeep": "deep_hours",
    "HKCategoryValueSleepAnalysisAsleepREM": "rem_hours",
    "HKCategoryValueSleepAnalysisAsleep": "unspecified_hours",
}


def sleep_stage_breakdown(records: DataFrame) -> DataFrame:
    """Per subject and local end day: asleep hours by stage and in total.

    The segments are those of ``sleep_intervals``; ``total_hours`` equals the
    day's ``sleep_hours`` in the daily table. A stage without segments that day
    has 0.0. Seconds are summed as integers, so the result does not depend on
    row order.
    """
    secs = duration_seconds(F.col("start_at"), F.col("end_at"))
    per_stage = [
        (F.sum(F.when(F.col("stage") == stage, secs).otherwise(F.lit(0))) / 3600.0).alias(name)
        for stage, name in STAGE_COLUMNS.items()
    ]
    return sleep_intervals(records).groupBy("subject_id", "date").agg(
        *per_stage, (F.sum(secs) / 3600.0).alias("total_hours"))


SLEEP_STAGE_BREAKDOWN_SQL = "WITH s AS (" + SLEEP_INTERVALS_SQL + "\n)\nSELECT subject_id, date, " + ", ".join(
    f"coalesce(sum(epoch(end_at) - epoch(start_at)) FILTER (WHERE stage = '{stage}'), 0) / 3600.0 AS {name}"
    for stage, name in STAGE_COLUMNS.items()
) + ", sum(epoch(end_at) - epoch(start_at)) / 3600.0 AS total_hours FROM s GROUP BY subject_id, date"
