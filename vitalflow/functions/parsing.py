"""Column expressions that turn raw record text into typed values.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# A record timestamp must be exactly "yyyy-MM-dd HH:mm:ss" plus a four-digit offset.
TIMESTAMP_REGEX = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} [+-]\d{4}\z"
# A number is an optionally signed decimal, with an optional exponent; commas,
# NaN, Infinity and other text are not numbers.
DECIMAL_REGEX = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"
# A self-reported day is exactly "yyyy-MM-dd" once surrounding spaces are trimmed.
DATE_REGEX = r"^\d{4}-\d{2}-\d{2}\z"

_MAX_DOUBLE = 1.7976931348623157e308


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_offset_timestamp(c) -> Column:
    """The UTC instant of a ``yyyy-MM-dd HH:mm:ss ±HHmm`` string, null when it does not parse.

    The pattern check admits only that exact layout; the built-in string cast
    then reads it (impossible dates and times give null). For this layout the
    cast gives the same instants as ``try_to_timestamp`` with the pattern
    ``vitalflow.constants.TIMESTAMP_PATTERN``, at a fraction of the cost.
    """
    c = _col(c)
    return F.when(c.rlike(TIMESTAMP_REGEX), c.try_cast("timestamp"))


def offset_seconds(c) -> Column:
    """The ``±HHmm`` offset at the end of a record timestamp, in seconds east of UTC."""
    c = _col(c)
    sign = F.when(F.substring(c, 21, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    hours = F.substring(c, 22, 2).try_cast("int")
    minutes = F.substring(c, 24, 2).try_cast("int")
    return sign * (hours * 3600 + minutes * 60)


def local_date_of(instant: Column, text) -> Column:
    """The local calendar day of an already parsed ``instant``, in the offset written in ``text``.

    This is the date as written in the string. Converting the instant in the
    session time zone would give another day for records near midnight.
    """
    local_seconds = F.unix_seconds(instant) + offset_seconds(text)
    return F.date_from_unix_date(F.floor(local_seconds / 86400).cast("int"))


def local_date(c) -> Column:
    """The calendar day as written in the string; null unless the whole timestamp parses."""
    c = _col(c)
    return local_date_of(parse_offset_timestamp(c), c)


def coerce_numeric_raw(c) -> Column:
    """The trimmed text as a double when it is written as a decimal number (may overflow to infinity)."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_REGEX), t.try_cast("double"))


def finite(v: Column) -> Column:
    """``v`` when it is a finite number, else null."""
    return F.when(v.between(-_MAX_DOUBLE, _MAX_DOUBLE), v)


def coerce_numeric(c) -> Column:
    """The trimmed text as a finite double, or null for anything that is not a number."""
    return finite(coerce_numeric_raw(c))


def duration_seconds(start: Column, end: Column) -> Column:
    """Whole seconds between two instants; exact across a change of offset."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def parse_report_date(c) -> Column:
    """A self-reported day: trimmed text in ``yyyy-MM-dd``, any other form gives null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DATE_REGEX), F.try_to_date(t, "yyyy-MM-dd"))

