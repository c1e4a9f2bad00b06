"""Headed CSV folders for the daily and combined tables.

Writing replaces earlier output. Reading resolves every column by its header
name and casts it to the declared type, so a reordered file reads the same.
Nulls are empty fields; text with commas, quotes, line breaks or non-ASCII
survives because fields are quoted with doubled quotes and read multi-line.
Timestamps keep microseconds and an explicit offset.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# An empty text is written as a quoted empty field and a null as a bare empty
# field. On reading, quoted empties are first mapped to this marker, which no
# text holds, and then back to the empty string, so the two stay distinct.
_EMPTY = "\u0000empty\u0000"

_TYPES = {
    "bigint": LongType(), "int": IntegerType(), "double": DoubleType(),
    "string": StringType(), "date": DateType(), "timestamp": TimestampType(),
}


def simple_schema(ddl: str) -> StructType:
    """A flat schema from ``"name type, ..."`` text, without needing a session."""
    fields = []
    for part in ddl.split(","):
        name, dtype = part.split()
        fields.append(StructField(name, _TYPES[dtype], True))
    return StructType(fields)


def _options(writer_or_reader):
    return (
        writer_or_reader.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("dateFormat", "yyyy-MM-dd")
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a headed CSV folder, replacing whatever was there."""
    _options(df.write.mode("overwrite")).option("quoteAll", False).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType, step: str) -> DataFrame:
    """Read a headed CSV folder by column name and cast each column to ``schema``.

    A missing folder raises ``FileNotFoundError`` naming ``step``, the job that
    writes it.
    """
    try:
        raw = _options(spark.read).option("multiLine", True).option("emptyValue", _EMPTY).csv(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
            raise FileNotFoundError(f"{path} does not exist: run {step} first") from e
        raise
    present = set(raw.columns)
    cols = []
    for field in schema.fields:
        if field.name not in present:
            raise ValueError(f"{path} lacks column {field.name!r}")
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, TimestampType):
            c = F.try_to_timestamp(c, F.lit(TIMESTAMP_FORMAT))
        elif isinstance(field.dataType, DateType):
            c = F.try_to_date(c, "yyyy-MM-dd")
        elif isinstance(field.dataType, StringType):
            c = F.when(c == F.lit(_EMPTY), F.lit("")).otherwise(c)
        else:
            c = c.try_cast(field.dataType)
        cols.append(c.alias(field.name))
    return raw.select(*cols)
