"""Self-report columns beyond the known ones survive scan, join, features and CSV."""

from __future__ import annotations

import datetime as dt

from vitalflow.functions.parsing import coerce_numeric, parse_offset_timestamp
from vitalflow.operators import features, merge
from vitalflow.sources import csv_io
from vitalflow.sources.manual import typed_manual_inputs


def test_clashing_and_dotted_names_are_kept(spark, scratch):
    row = (1, 7, "2030-01-01", 1, 2, 3, 0, 1, 4, "tired", 55.5, 61)
    raw = spark.createDataFrame([row], "entry_id bigint, subject_id bigint, date string, fatigue int, soreness int, "
                                "readiness int, bjj int, lifting int, intensity int, Fatigue string, hrv double, "
                                "`heart.rate` int")
    daily = spark.createDataFrame([(7, dt.date(2030, 1, 1), 50.0, 40.0, 8.0, 30.0)],
                                  "subject_id bigint, date date, resting_hr double, hrv double, sleep_hours double, "
                                  "workout_minutes double")
    combined = features.add_all_features(merge.merge_manual_inputs(daily, typed_manual_inputs(raw)))
    csv_io.write_csv(combined, scratch + "/combined")
    back = csv_io.read_csv(spark, scratch + "/combined", combined.schema, step="combined")
    for table in (combined, back):
        got = table.collect()[0].asDict()
        assert (got["fatigue"], got["manual_Fatigue"]) == (1, "tired")
        assert (got["hrv"], got["manual_hrv"], got["heart.rate"]) == (40.0, 55.5, 61)


def test_a_trailing_line_break_spoils_timestamps_and_numbers(spark):
    df = spark.createDataFrame([("2030-01-01 08:00:00 +0000", "57"), ("2030-01-01 08:00:00 +0000\n", "57\n")], "t string, v string")
    got = df.select(parse_offset_timestamp("t").isNotNull().alias("t"), coerce_numeric("v").alias("v")).collect()
    assert [tuple(r) for r in got] == [(True, 57.0), (False, None)]
