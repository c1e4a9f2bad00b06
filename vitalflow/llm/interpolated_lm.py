"""A word bigram model by deleted interpolation, counted and applied at any corpus size.

The probability of a word mixes its share after the word before it with its smoothed
share of all words. The mixture weight depends on how often the preceding word occurs,
and is learnt by expectation-maximisation on held-out counts: each text is predicted
from the counts of all others.

Counts of all n-grams fit in no single task. Texts are dealt into blocks; a block asks
for the counts of its own distinct n-grams only, as one array for each shard of the
n-gram space, and gets arrays of the same order back. Each text is then stored as the
counts of its tokens, which is all that its probability needs once the weights are learnt.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalflow.llm.storage import stored
from vitalflow.llm.text_hash import hashed_rows, mix

# Bytes of text in a block.
BLOCK_BYTES = 6_000_000
# Contexts are told apart by frequency: a bucket for each power of two.
BUCKETS = 40
# Ratios of both estimates are summed up in steps of a quarter power of two, from 2**-40 to 2**60.
_STEPS, _LOW, _RATIOS = 4, -40, 402

_END = mix(np.array([0xE2D], dtype=np.uint64))[0]
_ONE = np.uint64(1)


def packed(counts: np.ndarray) -> bytes:
    """Whole numbers in as few bytes each as the largest needs: that number of bytes, then the numbers."""
    width = next(w for w in (1, 2, 4, 8) if w == 8 or not len(counts) or counts.max() < 1 << 8 * w)
    return bytes([width]) + counts.astype(f"<u{width}").tobytes()


def unpacked(value: pa.BinaryScalar) -> np.ndarray:
    data = value.as_buffer()
    return np.frombuffer(data, f"<u{data[0]}", offset=1).astype(np.int64)


class _Block:
    """The tokens of a block's texts, and its distinct n-grams in sorted order."""

    def __init__(self, table: pa.Table) -> None:
        texts = table.column("text")
        parts, lengths = [np.zeros(0, np.uint64)], []
        for _, words, first in hashed_rows(texts):
            size = np.diff(first)
            ends = first[1:] + np.arange(len(size))
            tokens = np.full(len(words) + len(size), _END, dtype=np.uint64)
            inside = np.ones(len(tokens), dtype=bool)
            inside[ends] = False
            tokens[inside] = words
            parts.append(tokens)
            lengths.append(size + 1)
        tokens = np.concatenate(parts)
        self.lengths = np.concatenate([np.zeros(0, np.int64), *lengths])
        self.first = np.concatenate([[0], np.cumsum(self.lengths)])
        self.text = np.repeat(np.arange(len(self.lengths)), self.lengths)
        # A text begins after the end of another: ends are counted once a text, as beginnings would be.
        before = np.roll(tokens, 1)
        before[self.first[:-1]] = _END
        pairs = mix(tokens + mix(before)) & ~_ONE  # the lowest bit tells words from pairs
        self.keys, at = np.unique(np.concatenate([tokens | _ONE, before | _ONE, pairs]), return_inverse=True)
        self.word, self.before, self.pair = np.split(at, 3)


def _shard_bounds(shards: int) -> np.ndarray:
    return np.array([k * (1 << 64) // shards for k in range(1, shards)], dtype=np.uint64)


def counted_ngrams(docs: DataFrame, blocks: int) -> DataFrame:
    """For each block and shard, the corpus counts of the block's distinct n-grams.

    ``docs`` has ``block, text, learn``; only texts to learn from are counted. ``words`` and
    ``tokens`` are the shard's distinct words and all their uses, the same in each of its rows.
    """
    bounds = _shard_bounds(blocks)

    def ask(table: pa.Table) -> pa.Table:
        own = _Block(table)
        learn = np.repeat(table.column("learn").to_numpy(), own.lengths)
        uses = np.bincount(np.concatenate([own.word[learn], own.pair[learn]]), minlength=len(own.keys))
        cuts = [0, *np.searchsorted(own.keys, bounds), len(own.keys)]
        parts = list(zip(cuts, cuts[1:]))
        return pa.table({
            "shard": pa.array(range(blocks), pa.int32()),
            "block": pa.array([table.column("block")[0].as_py()] * blocks, pa.int32()),
            "keys": pa.array([own.keys[a:b].tobytes() for a, b in parts], pa.binary()),
            "uses": pa.array([packed(uses[a:b]) for a, b in parts], pa.binary())})

    def answer(table: pa.Table) -> pa.Table:
        keys = [np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("keys")]
        uses = np.concatenate([unpacked(x) for x in table.column("uses")])
        distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
        total = np.bincount(at, uses, len(distinct)).astype(np.int64)
        words = total[distinct & _ONE == _ONE]
        counts = np.split(total[at], np.cumsum([len(k) for k in keys])[:-1])
        n = len(table)
        return pa.table({
            "block": table.column("block"), "shard": table.column("shard"),
            "counts": pa.array([packed(c) for c in counts], pa.binary()),
            "words": pa.array([int((words > 0).sum())] * n, pa.int64()),
            "tokens": pa.array([int(words.sum())] * n, pa.int64())})

    asked = docs.select("block", "text", "learn").groupBy("block").applyInArrow(
        ask, "shard int, block int, keys binary, uses binary")
    return asked.groupBy("shard").applyInArrow(
        answer, "block int, shard int, counts binary, words long, tokens long")


def _counts(answers: pa.Table) -> np.ndarray:
    """A block's counts in the order of its sorted n-grams."""
    parts = answers.sort_by("shard").column("counts")
    return np.concatenate([unpacked(x) for x in parts]).astype(np.float64)


def _bucket(count: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(np.maximum(count, 1)).astype(np.int64), BUCKETS - 1)


def counted_texts(docs: DataFrame, counts: DataFrame, tokens: int, words: int) -> DataFrame:
    """For each text, the corpus counts of its tokens (``uses``) and of their pairs with the token before (``pairs``).

    A block's first row also says how many tokens of all its texts to learn from fall in each
    ``cell`` of preceding word's frequency and ratio of both estimates; it's null in other rows.
    """

    def look_up(left: pa.Table, right: pa.Table) -> pa.Table:
        own, count = _Block(left), _counts(right)

        def others(at: np.ndarray) -> np.ndarray:
            """Counts without those from the text itself."""
            _, where, uses = np.unique(own.text * len(count) + at, return_inverse=True, return_counts=True)
            return np.maximum(count[at] - uses[where], 0)

        before = others(own.before)
        ratio = (others(own.pair) / np.maximum(before, 1)) / ((others(own.word) + 1) / (tokens + words + 1))
        step = np.where(ratio > 0, np.floor(_STEPS * (np.log2(np.maximum(ratio, 1e-12)) - _LOW)) + 1, 0)
        cells = _bucket(before) * _RATIOS + np.clip(step, 0, _RATIOS - 1).astype(np.int64)
        learn = np.repeat(left.column("learn").to_numpy(), own.lengths)
        found = [{"cell": int(c), "n": int(n)} for c, n in zip(*np.unique(cells[(before > 0) & learn], return_counts=True))]

        def by_text(at: np.ndarray) -> pa.Array:
            values = count[at].astype(np.int64)
            return pa.array([packed(values[a:b]) for a, b in zip(own.first[:-1], own.first[1:])], pa.binary())

        return pa.table({
            "doc_id": left.column("doc_id"), "uses": by_text(own.word), "pairs": by_text(own.pair),
            "cells": pa.array([found] + [None] * (len(left) - 1), pa.list_(pa.struct({"cell": pa.int64(), "n": pa.int64()})))})

    return docs.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(
        look_up, "doc_id long, uses binary, pairs binary, cells array<struct<cell:long,n:long>>")


def learnt_weights(texts: DataFrame) -> np.ndarray:
    """The weight of the bigram estimate by frequency bucket of the preceding word, from the cells of all blocks."""
    found = texts.select(F.explode("cells").alias("c")).groupBy("c.cell").agg(F.sum("c.n").alias("n")).toPandas()
    n = np.zeros(BUCKETS * _RATIOS)
    n[found["cell"].to_numpy(dtype=np.int64)] = found["n"]
    n = n.reshape(BUCKETS, _RATIOS)
    ratio = np.concatenate([[0.0], 2.0 ** ((np.arange(_RATIOS - 1) + 0.5) / _STEPS + _LOW)])
    weight = np.full((BUCKETS, 1), 0.5)
    for _ in range(200):
        share = weight * ratio / (weight * ratio + 1 - weight)
        weight = (n * share).sum(axis=1, keepdims=True) / np.maximum(n.sum(axis=1, keepdims=True), 1)
        weight = np.clip(weight, 0, 1 - 1e-6)
    # Without its own text a word may fall into the bucket below, so that its own one stays empty.
    seen = np.flatnonzero(n.sum(axis=1))
    if not len(seen):
        return weight[:, 0]
    return weight[seen[np.maximum(np.searchsorted(seen, np.arange(BUCKETS), side="right") - 1, 0)], 0]


def score_texts(docs: DataFrame, learn_col: str = "learn", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for every text.

    The model learns from rows with a true ``learn_col``. ``base_score`` is the add-one
    unigram log10 probability, ``score`` the model's. Every text ends with an end token,
    which is all that null and empty texts have.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
                       F.coalesce(learn_col, F.lit(False)).alias("learn"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    docs = docs.withColumn("block", F.pmod(F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("text"))), F.lit(blocks)).cast("int"))
    counts = stored(counted_ngrams(docs, blocks), "ngram-counts")
    totals = counts.groupBy("shard").agg(F.max("words").alias("words"), F.max("tokens").alias("tokens")).agg(
        F.sum("words"), F.sum("tokens")).first()
    words, tokens = int(totals[0] or 0), int(totals[1] or 0)
    counts = counts.select("block", "shard", "counts")
    texts = stored(counted_texts(docs, counts, tokens, words), "counted-texts")
    weights = learnt_weights(texts)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                some = batch.slice(start, 500)
                uses, pairs = ([unpacked(x) for x in some.column(k)] for k in (1, 2))
                lengths = np.array([len(x) for x in uses], dtype=np.int64)
                use, pair = (np.concatenate(x).astype(np.float64) for x in (uses, pairs))
                first = np.cumsum(lengths) - lengths
                # The end token, each text's last, also stands before its first.
                before = np.roll(use, 1)
                before[first] = use[first + lengths - 1]
                base = (use + 1) / (tokens + words + 1)
                weight = np.where(before > 0, weights[_bucket(before)], 0)
                mixed = weight * pair / np.maximum(before, 1) + (1 - weight) * base
                yield pa.record_batch({
                    "doc_id": some.column(0), "n_tokens": lengths, "n_known": np.add.reduceat((use > 0).astype(np.int64), first),
                    "train_tokens": np.full(len(some), tokens), "base_score": np.add.reduceat(np.log10(base), first),
                    "score": np.add.reduceat(np.log10(mixed), first)})

    return texts.select("doc_id", "uses", "pairs").mapInArrow(
        score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
