"""Packing of tokenised documents into training sequences of a fixed capacity.

Lengths are whole numbers up to the capacity, so how many pieces of each length go
where can be planned from their counts alone: a table of at most ``capacity`` rows,
whatever the corpus holds. Pieces above a third of the capacity fit at most twice into
a sequence; the longest is matched with the longest that still fits beside it. Shorter
pieces then go, longest first, where the gap that remains is smallest. Spark numbers
the pieces of each length and looks their places up in the plan.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalflow.llm.byte_bpe import SPLIT_PATTERN, PartCache
from vitalflow.llm.storage import stored

# Pieces of one length are numbered in groups of about this many rows.
NUMBERED_ROWS = 1_000_000


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Where pieces go: ``(length, first number, end number, first sequence, offset)`` per run.

    The pieces of a length are numbered from 0; those of a run go to consecutive
    sequences, all at the same offset. ``counts`` has the number of pieces by length.
    """
    left = {length: n for length, n in counts.items() if n > 0}
    used = dict.fromkeys(left, 0)
    runs, gaps, sequences = [], [], 0

    def place(length: int, n: int, first: int, offset: int) -> None:
        runs.append((length, used[length], used[length] + n, first, offset))
        used[length] += n
        left[length] -= n

    large = sorted(length for length in left if 3 * length > capacity)
    for length in reversed(large):
        for other in reversed(large[:bisect_left(large, min(length, capacity - length) + 1)]):
            n = left[length] // 2 if other == length else min(left[length], left[other])
            if n:
                place(length, n, sequences, 0)
                place(other, n, sequences, length)
                insort(gaps, (capacity - length - other, sequences, n))
                sequences += n
        if left[length]:
            insort(gaps, (capacity - length, sequences, left[length]))
            sequences += left[length]
            place(length, left[length], sequences - left[length], 0)
    for length in sorted((length for length in left if 3 * length <= capacity), reverse=True):
        while left[length]:
            at = bisect_left(gaps, (length,))
            if at == len(gaps):
                n = -(-left[length] // (capacity // length))
                gaps.append((capacity, sequences, n))
                sequences += n
            gap, first, size = gaps.pop(at)
            n = min(size, left[length])
            place(length, n, first, capacity - gap)
            insort(gaps, (gap - length, first, n))
            if n < size:
                insort(gaps, (gap, first + n, size - n))
    return runs


def tokenised_pieces(docs: DataFrame, ranks: dict[bytes, int], specials: dict[str, int], end_id: int,
                     capacity: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, piece, start, length, ids)``: documents' ids, cut where they exceed the capacity.

    Each document ends with ``end_id``; a null text is that id alone. All pieces of a cut
    document but the first are full. ``ids`` are little-endian unsigned 32-bit integers.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    size, end = 4 * capacity, np.array([end_id], "<u4").tobytes()
    special_ids = {text: np.array([i], "<u4").tobytes() for text, i in specials.items()}

    def encode(text: str, cache: PartCache, rest: list[str]) -> bytes:
        for special in rest:
            if special in text:
                rest = rest[rest.index(special) + 1:]
                return special_ids[special].join(encode(part, cache, rest) for part in text.split(special))
        return cache.text(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=shared.value, special_tokens={})
        cache = PartCache(coder.encode_ordinary)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py() or "", cache, list(special_ids)) + end
                cuts = [0, *range(len(ids) % size or size, len(ids), size), len(ids)]
                rows += [(doc_id, k, a // 4, (b - a) // 4, ids[a:b]) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            yield pa.record_batch([pa.array(x, kind) for x, kind in zip(
                zip(*rows) if rows else [[]] * 5, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
                names=["doc_id", "piece", "start", "length", "ids"])

    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return docs.mapInArrow(run, "doc_id long, piece int, start long, length long, ids binary")


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: their places in sequences of ``capacity`` tokens.

    ``length`` must be from 1 to the capacity. Read twice, so ``pieces`` should be a stored table.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    full = counts.pop(capacity, 0)
    runs = plan_sequences(counts, capacity)
    partial = pieces.where(F.col("length") < capacity)
    groups = 1 + max(counts.values(), default=0) // NUMBERED_ROWS
    partial = partial.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    sizes = partial.groupBy("length", "_group").agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("length", "_group", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_base"))
    within = Window.partitionBy("length", "_group").orderBy("doc_id", "piece")
    numbered = (partial.withColumn("_number", F.row_number().over(within) - 1).join(bases, ["length", "_group"])
                .withColumn("_number", F.col("_number") + F.col("_base")))
    plan = spark.createDataFrame(runs, "length long, _from long, _to long, _first long, offset long")
    placed = (numbered.join(F.broadcast(plan), "length").where("_number >= _from and _number < _to")
              .withColumn("sequence_id", F.col("_first") + F.col("_number") - F.col("_from")))
    names = [*pieces.columns, "sequence_id", "offset"]
    if not full:
        return placed.select(names)
    alone = pieces.where(F.col("length") == capacity).withColumns({
        "sequence_id": -1 - F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})
    return placed.select(names).union(alone.select(names))


def packed_documents(docs: DataFrame, ranks: dict[bytes, int], specials: dict[str, int], end_id: int,
                     capacity: int = 1024) -> DataFrame:
    """Every document's pieces and places: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``."""

    @F.pandas_udf("long")
    def crc32(ids):
        return ids.map(zlib.crc32)

    pieces = tokenised_pieces(docs, ranks, specials, end_id, capacity)
    return pack(stored(pieces.select("doc_id", "piece", "start", "length", crc32("ids").alias("ids_crc32")),
                       "token-pieces"), capacity)
