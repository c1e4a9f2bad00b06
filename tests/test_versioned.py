"""Stored tables: an upsert touches only the buckets of changed keys. All rows are made up."""

from __future__ import annotations

import datetime as dt
import os

from vitalflow.sources.versioned import VersionedTable, by_hash, by_month

JAN, FEB, MAR = (dt.date(2031, month, 5) for month in (1, 2, 3))
SCHEMA = "subject_id bigint, date date, hrv double"


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_a_change_of_one_day_leaves_other_months_alone(spark, scratch):
    table = VersionedTable(spark, scratch, by_month("date"))
    key = ["subject_id", "date"]
    assert table.read() is None
    table.upsert(spark.createDataFrame([(1, JAN, 40.0), (2, JAN, 50.0), (1, FEB, 60.0)], SCHEMA), key, 0)
    before = set(table.read().inputFiles())
    change = spark.createDataFrame([(1, FEB, 61.0), (1, MAR, 70.0)], SCHEMA)
    expected = [(1, JAN, 40.0), (1, FEB, 61.0), (1, MAR, 70.0), (2, JAN, 50.0)]
    assert rows(table.upsert(change, key, 1)) == expected
    kept = {f for f in before if "bucket=2031-01" in f}
    after = set(table.read().inputFiles())
    assert kept and after & before == kept

    # Another process that runs the same version again, as after a stop, gets the same table.
    again = VersionedTable(spark, scratch, by_month("date"))
    assert rows(again.upsert(change, key, 1)) == expected
    assert rows(VersionedTable(spark, scratch).read()) == expected


def test_groups_replaced_by_nothing_and_empty_changes(spark, scratch):
    table = VersionedTable(spark, os.path.join(scratch, "groups"), by_hash("subject_id"))
    none = spark.createDataFrame([], SCHEMA)
    assert rows(table.upsert(none, ["subject_id"], 0)) == []
    table.upsert(spark.createDataFrame([(1, JAN, 40.0), (None, JAN, 50.0)], SCHEMA), ["subject_id"], 1)
    assert rows(table.upsert(none, ["subject_id"], 2)) == rows(table.read())
    gone = spark.createDataFrame([(1,)], "subject_id bigint")
    assert rows(table.upsert(none, ["subject_id"], 3, replaced=gone)) == [(None, JAN, 50.0)]
    gone = spark.createDataFrame([(None,)], "subject_id bigint")
    assert rows(table.upsert(none, ["subject_id"], 4, replaced=gone)) == []
