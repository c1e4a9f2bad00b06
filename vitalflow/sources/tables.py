"""Reading the landed input tables.

The inputs are Parquet tables named after their content (``health_records``,
``manual_inputs``, ``subjects``, ``export_documents``) inside one folder.
Parquet carries its own schema, so filters on ``type`` and the projection to the
columns a job needs are pushed into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside ``tables_dir``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` from ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def health_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Device records, one row per record as written by the device (text fields)."""
    return read_table(spark, tables_dir, "health_records")


def subjects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrolled subjects, one row each."""
    return read_table(spark, tables_dir, "subjects")


def export_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploaded XML exports, one row per upload with the whole body as text."""
    return read_table(spark, tables_dir, "export_documents")


def raw_manual_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Self-report submissions as stored, before typing (see ``manual.typed_manual_inputs``)."""
    return read_table(spark, tables_dir, "manual_inputs")
