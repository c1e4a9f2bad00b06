"""A keyed table in buckets, each stored as numbered, immutable versions.

An upsert rewrites only the buckets that hold changed keys. It writes them into a new
folder and then appends their places to a commit log, itself a Spark-written table.
Readers take each bucket's latest committed version. An upsert stopped midway leaves no
commit and is simply run again: version ``n`` is always computed from what was committed
below ``n``, so a rerun produces the same table. This gives upserts with all-or-nothing
visibility on any shared file system, without a table format.

A table has one writer at a time (one job or one streaming query). The writer reads the
commit log once and then keeps each bucket's last two versions in mind. Folders of
superseded versions stay, for readers that still use them.
"""

from __future__ import annotations

import json
import os
import time
import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LOG_SCHEMA = "bucket string, version bigint, written_at bigint, folder string, columns string"


def by_month(column: str) -> Column:
    """A bucket per calendar month of a date."""
    return F.coalesce(F.date_format(column, "yyyy-MM"), F.lit("none"))


def by_hash(column: str, buckets: int = 16) -> Column:
    """A fixed number of buckets of about equal size."""
    return F.pmod(F.xxhash64(column), F.lit(buckets)).cast("string")


class VersionedTable:
    """``bucket`` says where a row belongs; it may use key columns only. Readers need none."""

    def __init__(self, spark: SparkSession, path: str, bucket: Column | None = None):
        self.spark = spark
        self.path = path
        self.bucket = bucket
        self.log_path = os.path.join(path, "_commits")
        self._log: list[tuple] | None = None

    def _entries(self) -> list[tuple]:
        """The commit log's rows for each bucket's last two versions."""
        if self._log is None:
            newest_first = Window.partitionBy("bucket").orderBy(F.desc("version"))
            try:
                log = self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)
                rows = log.withColumn("age", F.dense_rank().over(newest_first)).where("age <= 2").drop("age")
                self._log = [tuple(r) for r in rows.collect()]
            except AnalysisException:
                self._log = []
        return self._log

    def buckets_of(self, *keys: DataFrame) -> set[str]:
        """The buckets that hold the rows of ``keys``."""
        found = [k.select(self.bucket.alias("bucket")).distinct() for k in keys]
        return {r.bucket for df in found for r in df.collect()}

    def read(self, below: int | None = None, buckets: Iterable[str] | None = None) -> DataFrame | None:
        """The stored rows, of all versions or those below one, of all buckets or some; None before the first."""
        entries = [e for e in self._entries() if below is None or e[1] < below]
        if not entries:
            return None
        latest = {e[0]: e[3] for e in sorted(entries, key=lambda e: e[1:3])}
        folders = sorted(f for b, f in latest.items() if f and (buckets is None or b in buckets))
        schema = StructType.fromJson(json.loads(max(entries, key=lambda e: e[1:3])[4]))
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*folders)

    def _commit(self, df: DataFrame, version: int, touched: set[str]) -> None:
        """Write ``df``, the whole content of the ``touched`` buckets, and record it."""
        folder = os.path.join(self.path, f"{version:012d}-{uuid.uuid4().hex[:12]}")
        placed = df.withColumn("bucket", self.bucket)
        placed.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(folder)
        filled = {r.bucket for r in self.spark.read.schema(placed.schema).parquet(folder)
                  .select("bucket").distinct().collect()}
        now, columns = time.time_ns(), df.schema.json()
        # A version without any bucket still records the table's columns.
        entries = [(b, version, now, os.path.join(folder, f"bucket={b}") if b in filled else None, columns)
                   for b in sorted(touched) or [None]]
        self.spark.createDataFrame(entries, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.log_path)
        kept = self._entries() + entries
        last = {b: sorted({e[1] for e in kept if e[0] == b})[-2:] for b in {e[0] for e in kept}}
        self._log = [e for e in kept if e[1] in last[e[0]]]

    def upsert(self, changed: DataFrame, key: list[str], version: int,
               replaced: DataFrame | None = None) -> DataFrame:
        """Replace the rows of changed keys by ``changed``; returns the whole table.

        The replaced keys are those of ``changed`` unless ``replaced`` names them
        (for replacing every row of a group, including groups left empty). Keys
        match null-safely, so a null key is a key like any other.
        """
        changed = changed.persist()
        try:
            keys = (changed if replaced is None else replaced).select(*key).distinct()
            touched = self.buckets_of(changed, keys)
            prev = self.read(below=version, buckets=touched)
            merged = changed
            if prev is not None:
                cond = [prev[k].eqNullSafe(keys[k]) for k in key]
                merged = prev.join(keys, cond, "left_anti").unionByName(changed.select(*prev.columns))
            self._commit(merged, version, touched)
        finally:
            changed.unpersist()
        return self.read(below=version + 1)
