"""Refreshing the stored daily table from newly ingested records only.

Next to the daily table the job keeps the re-aggregatable partial sums and
counts of every ``(subject_id, date)``. A refresh reads only records ingested
after the previous cutoff, aggregates them into partials, adds the stored
partials of the keys they touch, and upserts both tables. Both are stored by
month; months without new records are neither read nor written. The work of a
refresh grows with the new records and the months they touch.

Both tables are versioned (see ``VersionedTable``): version ``n`` is computed
from the latest version below ``n``, so a refresh stopped midway and run again
produces the same tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalflow.constants import DAY_KEY
from vitalflow.operators import daily as daily_ops
from vitalflow.session import checkpointed
from vitalflow.sources.versioned import VersionedTable, by_month


class DailyStore:
    """The stored daily table and its partial sums, below one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.partials = VersionedTable(spark, os.path.join(path, "partials"), by_month("date"))
        self.daily = VersionedTable(spark, os.path.join(path, "daily"), by_month("date"))

    def current(self) -> DataFrame | None:
        return self.daily.read()

    def apply(self, new_partials: DataFrame, version: int) -> DataFrame:
        """Merge partials of new records into the store as ``version``; returns the daily table."""
        new_partials = checkpointed(new_partials)
        changed = new_partials
        prev = self.partials.read(below=version, buckets=self.partials.buckets_of(new_partials))
        if prev is not None:
            touched = new_partials.select(*DAY_KEY).distinct()
            changed = new_partials.unionByName(prev.join(touched, DAY_KEY, "left_semi"))
        changed = checkpointed(daily_ops.merge_partials(changed))
        self.partials.upsert(changed, DAY_KEY, version)
        return self.daily.upsert(daily_ops.finish_daily(changed), DAY_KEY, version)


def refresh_daily_metrics(store: DailyStore, records: DataFrame, version: int,
                          after=None, up_to=None) -> DataFrame:
    """Fold records with ``after < ingested_at <= up_to`` into the store (either bound optional)."""
    cond = F.lit(True)
    if after is not None:
        cond = cond & (F.col("ingested_at") > F.lit(after))
    if up_to is not None:
        cond = cond & (F.col("ingested_at") <= F.lit(up_to))
    new = records.where(cond)
    return store.apply(daily_ops.daily_partials(new), version)
