"""Text quality scores by kernel ridge regression on document statistics.

Random Fourier features approximate a Gaussian kernel over a few statistics of each
text. The normal equations of the ridge regression are summed by partition, so the
fit covers all labelled documents and its size depends on the number of features only.
An isotonic fit on out-of-fold predictions turns raw predictions into probabilities.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalflow.llm.storage import stored, summed_vectors
from vitalflow.llm.text_hash import CHUNK_BYTES, hash_chunk, row_chunks, utf8_column

FEATURES = 256
FOLDS = 4
WIDTH = 3.0
RIDGE = 1e-4

# Byte classes whose shares describe a text.
_CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b" ", b"\n\r", b".,;:'\"?()-",
            b"!", b"|", b"#$%&*+/<=>@[\\]^_`{}~", b"\t\x0b\x0c\x00"]
_CLASS = np.full(256, len(_CLASSES), dtype=np.int64)
for _k, _members in enumerate(_CLASSES):
    _CLASS[list(_members)] = _k
STATISTICS = len(_CLASSES) + 6


def text_statistics(texts: pa.Array) -> np.ndarray:
    """A row of ``STATISTICS`` numbers per text; null and empty texts have zeros only."""
    raw, offsets = utf8_column(texts)
    out, kinds = [np.zeros((0, STATISTICS))], len(_CLASSES) + 1
    for a, b in row_chunks(offsets, CHUNK_BYTES):
        part, n = offsets[a:b + 1], b - a
        some, ends = raw[part[0]:part[-1]], part - part[0]
        size = np.diff(ends)
        rows = np.repeat(np.arange(n), size)
        shares = np.bincount(rows * kinds + _CLASS[some], minlength=n * kinds).reshape(n, kinds) / np.maximum(size, 1)[:, None]
        words, first = hash_chunk(some, ends)
        count = np.diff(first)
        word_row = np.repeat(np.arange(n), count)
        again = np.zeros(len(words), dtype=bool)
        again[1:] = (words[1:] == words[:-1]) & (word_row[1:] == word_row[:-1])
        repeats = np.bincount(word_row[again], minlength=n) / np.maximum(count, 1)
        distinct = np.array([len(np.unique(words[x:y])) for x, y in zip(first[:-1], first[1:])])
        out.append(np.column_stack([
            shares, np.log1p(count), np.log1p(size), repeats, np.log1p(count) - np.log1p(distinct),
            np.where(count > 0, size / np.maximum(count, 1), 0) / 10]))
    return np.concatenate(out)


def _frequencies() -> tuple[np.ndarray, np.ndarray]:
    """The fixed random directions and phases of the Fourier features."""
    rng = np.random.default_rng(7)
    return rng.normal(size=(STATISTICS, FEATURES)) / WIDTH, rng.uniform(0, 2 * np.pi, FEATURES)


@dataclass
class QualityModel:
    """Centre and scale of the statistics, ridge weights and the calibration curve."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    probability: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        directions, phases = _frequencies()
        waves = np.cos((statistics - self.centre) / self.scale @ directions + phases) * np.sqrt(2 / FEATURES)
        return np.column_stack([waves, np.ones(len(waves))])

    def calibrated(self, predictions: np.ndarray) -> np.ndarray:
        """Probabilities; a trace of the raw prediction keeps the order within the curve's steps."""
        level = np.interp(predictions, self.raw, self.probability)
        return np.clip(0.998 * level + 0.002 / (1 + np.exp(-4 * (predictions - 0.5))), 0, 1)

    def score(self, text: Column) -> Column:
        """The probability that a text is of good quality, as a column."""
        shared = self

        @F.pandas_udf("double")
        def scored(texts: pd.Series) -> pd.Series:
            found = text_statistics(pa.array(texts, pa.large_string(), from_pandas=True))
            return pd.Series(shared.calibrated(shared.features(found) @ shared.weights))

        return scored(text)


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality") -> QualityModel:
    """Fit on all documents that ``labels`` covers; rows with a null label don't count.

    Without any label the model gives every text a probability of about 1.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    labels = labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).cast("double").alias("label")).where(
        "label is not null")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = text_statistics(batch.column(1))
            yield pa.record_batch({"doc_id": batch.column(0), "statistics": pa.array(list(found), pa.list_(pa.float64()))})

    known = stored(docs.mapInArrow(describe, "doc_id long, statistics array<double>").join(labels, "doc_id")
                   .withColumn("fold", F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS)).cast("int")), "labelled-statistics")
    each = [F.col("statistics")[k] for k in range(STATISTICS)]
    sums = known.agg(F.count("*"), *(F.avg(x) for x in each), *(F.stddev_pop(x) for x in each)).first()
    flat = np.array([0.0, 2.0]), np.array([1.0, 1.0])
    if not sums[0]:
        return QualityModel(np.zeros(STATISTICS), np.ones(STATISTICS), np.zeros(FEATURES + 1), *flat)
    centre, scale = np.array(sums[1:1 + STATISTICS]), np.array(sums[1 + STATISTICS:])
    model = QualityModel(centre, np.where(scale > 1e-9, scale, 1), np.zeros(FEATURES + 1), *flat)

    size = FEATURES + 2
    totals = np.zeros((FOLDS, size, size))
    for key, values in summed_vectors(known, _normal_equations(model), "double"):
        totals[key // size, key % size] = values
    by_fold = np.stack([_ridge(totals.sum(axis=0) - own) for own in totals])
    bins = known.mapInArrow(_binned(model, by_fold), "raw double, label double, n double").groupBy("raw").agg(
        (F.sum("label") / F.sum("n")).alias("label"), F.sum("n").alias("n"))
    curve = IsotonicRegression(featuresCol="raw", labelCol="label", weightCol="n").fit(bins)
    model.weights = _ridge(totals.sum(axis=0))
    model.raw, model.probability = curve.boundaries.toArray(), curve.predictions.toArray()
    return model


def _labelled(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Statistics, labels and folds of a batch."""
    statistics = batch.column("statistics").flatten().to_numpy().reshape(-1, STATISTICS)
    return statistics, batch.column("label").to_numpy(), batch.column("fold").to_numpy()


def _normal_equations(model: QualityModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[int, np.ndarray]]]:
    """Products of features and labels, summed by fold over a partition: a numbered row each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
        total = np.zeros((FOLDS, FEATURES + 2, FEATURES + 2))
        for batch in batches:
            statistics, label, fold = _labelled(batch)
            rows = np.column_stack([model.features(statistics), label])
            for k in range(FOLDS):
                total[k] += rows[fold == k].T @ rows[fold == k]
        yield from enumerate(total.reshape(-1, FEATURES + 2))

    return run


def _ridge(total: np.ndarray) -> np.ndarray:
    """Ridge weights from summed products, the intercept unpenalised."""
    count = max(total[-2, -2], 1.0)
    penalty = np.full(FEATURES + 1, RIDGE * count)
    penalty[-1] = 1e-9 * count
    return np.linalg.solve(total[:-1, :-1] + np.diag(penalty), total[:-1, -1])


def _binned(model: QualityModel, weights: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Labels by out-of-fold prediction, rounded to hundredths between -1 and 2."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            statistics, label, fold = _labelled(batch)
            raw = (model.features(statistics) * weights[fold]).sum(axis=1)
            yield pa.record_batch({"raw": np.clip(np.round(raw, 2), -1, 2), "label": label, "n": np.ones(len(label))})

    return run
