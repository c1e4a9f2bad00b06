"""Windows over each subject's rows in date order.

After the daily roll-up a subject has about one row per day, so one window
partition holds its whole history at any population size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def subject_window(*order: str) -> WindowSpec:
    """One subject's rows, ordered by ``order``."""
    return Window.partitionBy("subject_id").orderBy(*order)


def with_positions(df: DataFrame, order: list[str], position: str = "position",
                   total: str = "n_rows") -> DataFrame:
    """``df`` plus each row's 1-based place in its subject's order and the subject's row count."""
    return df.withColumns({
        position: F.row_number().over(subject_window(*order)),
        total: F.count(F.lit(1)).over(Window.partitionBy("subject_id")),
    })


def first_rows(df: DataFrame, order: list[str], n: int, position: str = "rank") -> DataFrame:
    """Each subject's first ``n`` rows with their place; tasks cut to ``n`` rows before the shuffle."""
    return df.withColumn(position, F.row_number().over(subject_window(*order))).where(F.col(position) <= n)
