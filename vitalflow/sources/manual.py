"""Self-reported daily ratings: required columns and typed scan.

Columns are resolved by name, never by position, so a source with reordered or
extra columns reads the same; extra columns are kept after the known ones.
"""

from __future__ import annotations

import csv
import re
from functools import reduce
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from vitalflow.constants import MANUAL_COLUMNS, MANUAL_REQUIRED
from vitalflow.functions.parsing import parse_report_date

MANUAL_TYPES = {
    "entry_id": "bigint",
    "subject_id": "bigint",
    "fatigue": "int",
    "soreness": "int",
    "readiness": "int",
    "bjj": "int",
    "lifting": "int",
    "intensity": "int",
    "note": "string",
    "submitted_at": "timestamp",
}


class MissingColumnsError(ValueError):
    """A self-report source lacks required columns."""

    def __init__(self, missing: list[str], source: str = "self-report source"):
        self.missing = list(missing)
        super().__init__(f"{source} lacks required columns: " + ", ".join(self.missing))


def missing_required(columns: list[str], required: list[str] = MANUAL_REQUIRED) -> list[str]:
    """Required names absent from ``columns`` (exact, case-sensitive), in required order."""
    present = set(columns)
    return [c for c in required if c not in present]


def check_required_columns(df: DataFrame, required: list[str] = MANUAL_REQUIRED) -> DataFrame:
    """Raise ``MissingColumnsError`` naming every absent required column; else return ``df``."""
    missing = missing_required(df.columns, required)
    if missing:
        raise MissingColumnsError(missing)
    return df


def missing_columns_table(spark: SparkSession, df: DataFrame,
                          required: list[str] = MANUAL_REQUIRED) -> DataFrame:
    """One row per required column the source lacks; the check reads only the schema."""
    return spark.createDataFrame(
        [(c,) for c in missing_required(df.columns, required)], "missing_column string"
    )


def extra_name(name: str, taken: list[str]) -> str:
    """A further self-report column's name, with ``manual_`` before it where it would clash.

    Names clash when they differ at most in case, as Spark and many stores ignore case.
    """
    used = {t.lower() for t in taken}
    while name.lower() in used:
        name = f"manual_{name}"
    return name


def typed_manual_inputs(raw: DataFrame) -> DataFrame:
    """The self-report rows with explicit types.

    ``date`` is the trimmed text read as ``yyyy-MM-dd`` (other forms give null);
    ratings and flags pass through unchanged, out-of-range values included.
    Known columns come first in a fixed order, then any extra columns; extra names
    that clash with others get the prefix ``manual_``.
    """
    check_required_columns(raw)
    names = raw.columns
    # Numbered names can hold no dots and differ in more than case.
    raw = raw.toDF(*(f"c{i}" for i in range(len(names))))
    source = {name: F.col(f"c{i}") for i, name in enumerate(names)}
    cols = []
    for name in MANUAL_COLUMNS:
        if name == "date":
            cols.append(parse_report_date(source["date"].cast("string")).alias("date"))
        elif name in source:
            cols.append(source[name].try_cast(MANUAL_TYPES[name]).alias(name))
        else:
            cols.append(F.lit(None).cast(MANUAL_TYPES[name]).alias(name))
    taken = list(MANUAL_COLUMNS)
    for name in names:
        if name not in MANUAL_COLUMNS:
            taken.append(extra_name(name, taken))
            cols.append(source[name].alias(taken[-1]))
    return raw.select(*cols)


def _files_by_header(spark: SparkSession, folder: str) -> dict[tuple[str, ...], list[str]]:
    """The CSV files below ``folder``, grouped by their header's column names; empty files are left out.

    One pass over the lines finds every file's first one. A row per file reaches the driver.
    """
    lines = spark.read.option("recursiveFileLookup", True).text(folder)
    first = (lines.where(F.col("_metadata.file_block_start") == 0)
             .select(F.col("_metadata.file_path").alias("path"), "value", F.monotonically_increasing_id().alias("line"))
             .groupBy("path").agg(F.min_by("value", "line").alias("header")))
    groups: dict[tuple[str, ...], list[str]] = {}
    for row in first.collect():
        names = tuple(next(csv.reader([row["header"].lstrip("\ufeff")]), []))
        groups.setdefault(names, []).append(unquote(row["path"]))
    return groups


def read_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """All headed CSV files below ``folder`` as text, each read by its own header.

    Files may order their columns differently or have further ones, which are null for the
    others. A missing or empty folder, and files without the required columns, raise an error
    that names them.
    """
    try:
        groups = _files_by_header(spark, folder)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e):
            raise FileNotFoundError(f"the folder of self-reports {folder} does not exist") from e
        raise
    if not groups:
        raise FileNotFoundError(f"the folder of self-reports {folder} holds no data")
    for names, files in groups.items():
        if missing := missing_required(list(names)):
            raise MissingColumnsError(missing, source=", ".join(sorted(files)))
    parts = []
    for names, files in sorted(groups.items()):
        # Path patterns are taken literally, and columns in the order that the header gave.
        literal = [re.sub(r"([\\\[\]{}*?])", r"\\\1", f) for f in files]
        columns: list[str] = []
        for name in names:
            columns.append(extra_name(name, columns))
        schema = StructType([StructField(c, StringType()) for c in columns])
        parts.append(spark.read.schema(schema).option("header", True).option("multiLine", True)
                     .option("escape", '"').csv(literal))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def read_manual_inputs(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Scan a self-report source, checking the required columns before any row is read.

    A CSV source is a folder of files, each read by its own header; Parquet keeps its types.
    """
    raw = read_csv_files(spark, path) if fmt == "csv" else spark.read.format(fmt).load(path)
    return typed_manual_inputs(raw)


# Reference SQL (DuckDB): required columns absent from the ``manual_inputs`` view.
REQUIRED_COLUMNS_CHECK_SQL = (
    "SELECT c AS missing_column FROM (VALUES "
    + ", ".join(f"('{c}')" for c in MANUAL_REQUIRED)
    + ") t(c) WHERE c NOT IN (SELECT column_name FROM information_schema.columns "
    "WHERE table_name = 'manual_inputs')"
)
