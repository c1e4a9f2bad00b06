"""Intermediate tables in the shared folder, and a fixed-size filter of ids."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalflow.session import work_dir


def all_columns(df: DataFrame) -> list[Column]:
    """Every column of ``df``, also those with dots in their names."""
    return [F.col("`" + name.replace("`", "``") + "`") for name in df.columns]


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once below the shared checkpoint folder and read back.

    Later steps read the stored rows, so a lost executor never repeats the work before.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def marked_cells(cells: DataFrame, bits: int) -> np.ndarray:
    """A bit for each of 2**bits cells, set for those in the only column; 64 cells to a number."""
    words = (cells.toDF("cell").groupBy(F.shiftright("cell", 6).cast("int").alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(cell & 63 as int))")).alias("mask"))
             .toPandas())
    table = np.zeros(1 << (bits - 6), dtype=np.int64)
    table[words["word"].to_numpy(dtype=np.int64)] = words["mask"].to_numpy(dtype=np.int64)
    return table


def is_marked(table: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Whether each cell is set in a table of ``marked_cells``."""
    return (table[cells >> 6] >> (cells & 63)) & 1 == 1


def likely_member(ids: DataFrame, column: str, bits: int = 26):
    """A test whether an id may be among ``ids``, of at most 2**bits / 8 bytes whatever their number.

    It never says no to a member. It spares a join from shuffling most rows that have no partner.
    """
    cell = F.shiftrightunsigned(F.xxhash64(F.col(column)), 64 - bits)
    table = marked_cells(ids.select(cell), bits)
    shared = ids.sparkSession.sparkContext.broadcast(table)

    @F.pandas_udf("boolean")
    def found(cells: pd.Series) -> pd.Series:
        return pd.Series(is_marked(shared.value, cells.to_numpy(dtype=np.int64)))

    def test(value: Column) -> Column:
        return found(F.shiftrightunsigned(F.xxhash64(value), 64 - bits))

    return test


def summed_vectors(df: DataFrame, parts: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[int, np.ndarray]]],
                   kind: str) -> Iterator[tuple[int, np.ndarray]]:
    """Numbered vectors that ``parts`` makes from each partition of ``df``, summed over all partitions.

    Only sums reach the driver, a row per number. ``kind`` is the numpy type they travel as.
    """

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, vector in parts(batches):
            yield pa.record_batch({"key": pa.array([key], pa.int32()),
                                   "vector": pa.array([vector.astype(kind).tobytes()], pa.binary())})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = {}
        for batch in batches:
            for key, vector in zip(batch.column(0).to_pylist(), batch.column(1)):
                total[key] = total.get(key, 0.0) + np.frombuffer(vector.as_buffer(), kind).astype(float)
        for key, vector in total.items():
            yield pa.record_batch({"key": pa.array([key], pa.int32()),
                                   "vector": pa.array([vector.tobytes()], pa.binary())})

    schema = "key int, vector binary"
    rows = df.mapInArrow(make, schema).repartition("key").mapInArrow(add, schema).toPandas()
    return ((key, np.frombuffer(vector)) for key, vector in zip(rows["key"], rows["vector"]))
