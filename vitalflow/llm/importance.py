"""Drawing documents that resemble a target text collection (importance resampling).

Texts are described by hashed one- and two-word features. A feature bucket's gain says how
much likelier the bucket is in the target than in the documents; a document's weight is the
mean gain of its features. Gumbel noise, fixed by seed and id, turns the highest weights
into a random draw without replacement in proportion to them.

Each task interns the n-grams of a batch in an open-addressed NumPy table (``GramTable``),
so a repeated n-gram gets its bucket once; its occurrences then only look up their slot.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from vitalflow.llm.storage import stored

# Occurrences interned at once; longer texts are taken in several parts.
BATCH_WORDS = 1 << 16

# A-Z become lower case; every ASCII byte but letters and digits becomes a space.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 or 48 <= b <= 57 else 32
                 for b in range(256))


class GramTable:
    """Distinct n-grams of a batch in slots, found by xxhash64 key and verified by their bytes.

    ``slot`` holds each occurrence's slot; ``bucket`` and ``count`` hold each slot's feature
    bucket and number of occurrences. At most half of the slots are in use.
    """

    def __init__(self, grams: list[bytes], buckets: int):
        n = len(grams)
        keys = np.fromiter(map(xxh64_intdigest, grams), np.uint64, n)
        text = np.empty(n, dtype=object)
        text[:] = grams
        size = 2 << n.bit_length()
        holder = np.full(size, -1)
        self.slot = (keys & np.uint64(size - 1)).astype(np.int64)
        open_ = np.arange(n)
        while len(open_):
            at = self.slot[open_]
            free = holder[at] < 0
            holder[at[free]] = open_[free]
            first = holder[at]
            found = keys[first] == keys[open_]
            found[found] = text[first[found]] == text[open_[found]]
            open_ = open_[~found]
            self.slot[open_] = (self.slot[open_] + 1) & (size - 1)
        self.count = np.bincount(self.slot, minlength=size)
        self.bucket = np.zeros(size, dtype=np.int64)
        used = np.flatnonzero(self.count)
        self.bucket[used] = np.fromiter(map(crc32, text[holder[used]]), np.int64, len(used)) % buckets


def _tables(texts: pa.Array, buckets: int) -> Iterator[tuple[GramTable, list[tuple[int, int, int]]]]:
    """Interned features of the texts, batch by batch, with ``(row, words, features)`` of each part of a text."""
    grams, parts, held = [], [], 0
    for row, text in enumerate(texts):
        words = (text.as_py() or "").encode().translate(_LETTERS).split()
        for at in range(0, len(words), BATCH_WORDS):
            part = words[at:at + BATCH_WORDS]
            pairs = [a + b" " + b for a, b in zip(part, words[at + 1:at + BATCH_WORDS + 1])]
            grams += part
            grams += pairs
            parts.append((row, len(part), len(part) + len(pairs)))
            held += len(part)
            if held >= BATCH_WORDS:
                yield GramTable(grams, buckets), parts
                grams, parts, held = [], [], 0
    if parts:
        yield GramTable(grams, buckets), parts


def bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all texts of the only column fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for table, _ in _tables(batch.column(0), buckets):
                np.add.at(total, table.bucket, table.count)
        yield pa.record_batch({"bucket": np.arange(buckets), "n": total})

    total = np.zeros(buckets, dtype=np.int64)
    # One row per bucket reaches the driver.
    for bucket, n in texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        total[bucket] = n
    return total


def bucket_gains(docs: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log likelihood ratio of each bucket, target to documents, rounded down."""
    buckets = len(docs)
    ratio = ((target + 1.0) * (docs.sum() + float(buckets))) / ((docs + 1.0) * (target.sum() + float(buckets)))
    return np.array([math.floor(1000 * math.log(r)) for r in ratio.tolist()], dtype=np.int64)


def _weights(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(gains)  # one number per bucket

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, features, total = np.zeros((3, batch.num_rows), dtype=np.int64)
            for table, parts in _tables(batch.column(1), len(gains)):
                row, n_words, n_features = np.array(parts).T
                running = np.append(0, np.cumsum(shared.value[table.bucket][table.slot]))
                ends = np.cumsum(n_features)
                np.add.at(words, row, n_words)
                np.add.at(features, row, n_features)
                np.add.at(total, row, running[ends] - running[ends - n_features])
            yield pa.record_batch({"doc_id": batch.column(0), "n_words": words, "n_features": features,
                                   "weight": total // np.maximum(features, 1)})

    return docs.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7,
             buckets: int = 10000, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_features, weight, score, rank)``, one row per row of ``docs``.

    Of the documents with at least ``min_words`` words, ``percent`` per cent (rounded down)
    with the highest scores are drawn and ranked from 1, ties to smaller ids, null ids last;
    all others have a null rank. Null and empty texts have no features and weight 0. Rows
    with equal ids are scored alike and ranked one after another. An empty ``docs`` gives no
    rows; an empty ``target`` prefers documents of rare features. Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    gains = bucket_gains(bucket_counts(docs.select("text"), buckets),
                         bucket_counts(target.select(text_col), buckets))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    scored = stored(_weights(docs, gains).withColumn("score", F.col("weight") + noise), "scored-documents")

    able = scored.where(F.col("n_words") >= min_words)
    # Scores are whole numbers within a few ten thousand, so their counts are few whatever the
    # number of documents, and documents are ranked within one score at a time.
    per_score = able.groupBy("score").agg(F.count("*").alias("n"))
    above = F.sum("n").over(Window.orderBy(F.desc("score"))) - F.col("n")
    wanted = F.floor(F.sum("n").over(Window.partitionBy()) * percent / 100)
    places = per_score.select("score", above.alias("above"), wanted.alias("wanted")).where("above < wanted")
    place = F.col("above") + F.row_number().over(Window.partitionBy("score").orderBy(F.asc_nulls_last("doc_id")))
    columns = ["doc_id", "n_features", "weight", "score"]
    joined = scored.join(F.broadcast(places), "score", "left")
    candidate = (F.col("n_words") >= min_words) & F.col("above").isNotNull()
    ranked = joined.where(candidate).withColumn("rank", place)
    return (ranked.select(*columns, F.when(F.col("rank") <= F.col("wanted"), F.col("rank")).cast("long").alias("rank"))
            .unionAll(joined.where(~candidate).select(*columns, F.lit(None).cast("long"))))
