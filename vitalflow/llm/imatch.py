"""Document fingerprints from terms of middling document frequency.

Very common terms say nothing about a text and very rare ones are often misspelt, so
only terms within a band of inverse document frequency count; they form the lexicon.
A fingerprint hashes the sorted distinct lexicon terms of a text, and does so again for
randomised subsets of the lexicon. A change of a few terms leaves those subsets alone
that hold none of them. Subsets come in levels, each a quarter as dense as the one
before, so short and long texts both find a level with about one of their terms per subset.

Large groups of near copies would make all their words look common. A term is therefore
too common only if texts outside such groups say so.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalflow.llm.text_hash import hashed_rows, mix, sequence_hashes

LEVELS = 6
SUBSETS = 32
# Bytes of a fingerprint's first part, the hash of all its terms; each subset's hash takes two more.
_WHOLE = 8
# Near copies share the smallest hash of their three-word runs, in one of two orders.
_RUN, _ORDERS = 3, 2
# A group of near copies is large from this share of all texts on.
GROUP_SHARE = 0.01


def _smallest_runs(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each text and order, the smallest hash of its three-word runs; 0 for texts with fewer words."""
    size = np.diff(first)
    found = np.zeros((len(size), _ORDERS), dtype=np.uint64)
    long = size >= _RUN
    if long.any():
        runs = sequence_hashes(words, _RUN)
        crossing = (np.repeat(first[1:], size) - np.arange(first[0], first[-1]) < _RUN)[:len(runs)]
        for k in range(_ORDERS):
            order = mix(runs + np.uint64(k))
            order[crossing] = np.iinfo(np.uint64).max
            found[long, k] = np.minimum.reduceat(order, first[:-1][long])
    return found


def large_groups(docs: DataFrame, texts: int, text_col: str = "text") -> np.ndarray:
    """The smallest runs that at least ``GROUP_SHARE`` of all ``texts`` have in common: at most 2 / ``GROUP_SHARE``."""

    def smallest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, words, first in hashed_rows(batch.column(0)):
                runs = _smallest_runs(words, first).ravel()
                yield pa.record_batch({"run": runs[runs > 0].view(np.int64)})

    found = (docs.select(text_col).mapInArrow(smallest, "run long").groupBy("run").count()
             .where(F.col("count") >= max(2, math.ceil(GROUP_SHARE * texts))).select("run").toPandas()["run"])
    return found.to_numpy(dtype=np.int64).view(np.uint64)


def _distinct_terms(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct terms of each text, one text after another, and the number of each term's text."""
    words = words.copy()
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        words[a:b].sort()
    new = np.ones(len(words), dtype=bool)
    new[1:] = words[1:] != words[:-1]
    new[first[:-1][first[:-1] < len(words)]] = True
    return words[new], np.repeat(np.arange(len(first) - 1), np.diff(first))[new]


def lexicon(docs: DataFrame, min_share: float = 2e-4, max_share: float = 0.05, text_col: str = "text") -> np.ndarray:
    """Sorted hashes of the terms that are neither rare nor common.

    A term is rare in less than ``min_share`` of all texts, and common if more than ``max_share``
    of them hold it without belonging to a large group of near copies. Counts cover every text.
    There are at most (mean distinct terms of a text) / ``min_share`` terms, however many texts
    there are; that bounds what goes to the driver and the workers.
    """
    texts = docs.count()
    groups = large_groups(docs, texts, text_col)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counts() -> pa.RecordBatch:
            return pa.record_batch({"term": terms.view(np.int64), "uses": uses[0], "apart": uses[1]})

        terms, uses = np.zeros(0, np.uint64), np.zeros((2, 0), np.int64)
        for batch in batches:
            found, apart = [terms], [uses[1]]
            for _, words, first in hashed_rows(batch.column(0)):
                own, text = _distinct_terms(words, first)
                grouped = np.isin(_smallest_runs(words, first), groups).any(axis=1) if len(groups) else np.zeros(len(first) - 1, bool)
                found.append(own)
                apart.append((~grouped[text]).astype(np.int64))
            total = np.concatenate([uses[0], np.ones(sum(map(len, found[1:])), np.int64)])
            terms, where = np.unique(np.concatenate(found), return_inverse=True)
            uses = np.stack([np.bincount(where, n, len(terms)).astype(np.int64) for n in (total, np.concatenate(apart))])
            if len(terms) > 2_000_000:
                yield counts()
                terms, uses = terms[:0], uses[:, :0]
        yield counts()

    terms = (docs.select(text_col).mapInArrow(count, "term long, uses long, apart long")
             .groupBy("term").agg(F.sum("uses").alias("uses"), F.sum("apart").alias("apart"))
             .where((F.col("uses") >= math.ceil(min_share * texts))
                    & (F.col("apart") <= max(1, math.floor(max_share * texts))))
             .select("term").toPandas()["term"])
    return np.sort(terms.to_numpy(dtype=np.int64).view(np.uint64))


def fingerprints(column: pa.Array, terms: np.ndarray) -> np.ndarray:
    """The fingerprint of each text as a row of bytes; equal sets of terms have equal fingerprints.

    A text without lexicon terms is described by all its terms. A text without words has
    a fingerprint of zeros.
    """
    done = [np.zeros((0, _WHOLE + 2 * LEVELS * SUBSETS), np.uint8)]
    for _, words, first in hashed_rows(column):
        own, text = _distinct_terms(words, first)
        n = len(first) - 1
        if len(terms):
            known = terms[np.minimum(np.searchsorted(terms, own), len(terms) - 1)] == own
            known |= (np.bincount(text[known], minlength=n) == 0)[text]
            own, text = own[known], text[known]
        sums, value = np.zeros((LEVELS, n * SUBSETS), dtype=np.uint64), mix(own) | np.uint64(1)
        for level in range(1, LEVELS + 1):
            # Each subset takes one in 4**level terms; the terms' scrambled hashes say which.
            density = 4 ** level
            for k in range(0, SUBSETS, density):
                subset = (mix(own + np.uint64(100 * level + k)) & np.uint64(density - 1)).astype(np.int64) + k
                inside = subset < SUBSETS
                np.add.at(sums[level - 1], (text * SUBSETS + subset)[inside], value[inside])
        sums = mix(sums)
        hashes = np.where(sums == 0, 0, sums % np.uint64(0xFFFF) + np.uint64(1)).astype(">u2")
        hashes = np.ascontiguousarray(hashes.reshape(LEVELS, n, SUBSETS).swapaxes(0, 1))
        cuts = np.searchsorted(text, np.arange(n + 1)).tolist()
        whole = b"".join(hashlib.blake2b(own[a:b].tobytes(), digest_size=_WHOLE).digest() if b > a else bytes(_WHOLE)
                         for a, b in zip(cuts, cuts[1:]))
        done.append(np.hstack([np.frombuffer(whole, np.uint8).reshape(n, _WHOLE), hashes.view(np.uint8).reshape(n, -1)]))
    return np.concatenate(done)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """From 0 to 1, row by row: the share of equal hashes among subsets that hold terms of either text.

    It is taken on the sparsest level on which at least half of the subsets hold some, else on
    the densest.
    """
    x, y = (np.ascontiguousarray(p[:, _WHOLE:]).view(">u2").reshape(-1, LEVELS, SUBSETS) for p in (a, b))
    held = (x != 0) | (y != 0)
    count, same = held.sum(axis=2), (held & (x == y)).sum(axis=2)
    enough = 2 * count >= SUBSETS
    level = np.where(enough.any(axis=1), LEVELS - 1 - np.argmax(enough[:, ::-1], axis=1), 0)
    row = np.arange(len(x))
    share = same[row, level] / np.maximum(count[row, level], 1)
    return np.where((a[:, :_WHOLE] == b[:, :_WHOLE]).all(axis=1), 1.0, share)


def _in_order(docs: DataFrame) -> DataFrame:
    """``docs`` in parts of consecutive ids, each followed by a copy of the next part's first row.

    After the last part comes the very first row. Parts hold similar numbers of rows. Null ids come first.
    """
    parts = max(2, 2 * docs.sparkSession.sparkContext.defaultParallelism, docs.rdd.getNumPartitions())
    docs = docs.withColumn("place", F.coalesce("doc_id", F.lit(-(1 << 63))))
    cuts = docs.approxQuantile("place", [k / parts for k in range(1, parts)], 0.1 / parts)
    bounds = np.array(sorted({min(int(c), (1 << 63) - 1) for c in cuts}), dtype=np.int64)

    @F.pandas_udf("int")
    def part_of(place: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, place.to_numpy(), side="right"))

    # One row per part.
    firsts = (docs.select(part_of("place").alias("part"), "place").groupBy("part").agg(F.min("place").alias("place"))
              .orderBy("part").toPandas())
    starts, numbers = firsts["place"].to_numpy(dtype=np.int64), firsts["part"].to_numpy(dtype=np.int64)

    @F.pandas_udf("array<int>")
    def parts_of(place: pd.Series) -> pd.Series:
        """The part of a row, and for a part's first row also the part before, the last one before the first."""
        at = np.searchsorted(starts, place.to_numpy(), side="right") - 1
        return pd.Series([[here, before] if first else [here] for here, before, first in
                          zip(numbers[at].tolist(), numbers[at - 1].tolist(), (starts[at] == place.to_numpy()).tolist())])

    return (docs.select("doc_id", "text", "place", F.posexplode(parts_of("place")).alias("copy", "part"))
            .repartitionByRange(max(1, len(firsts)), "part").sortWithinPartitions("part", "copy", "place", "text"))


def fingerprints_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each text's fingerprint, next to those of an edited copy and of the next text.

    The edited copy has its last quarter of code points replaced by as many from the start
    of the next text in id order; the last text is followed by the first. ``near_edited``
    and ``near_next`` are the likeness of the text's fingerprint to theirs. Null texts count
    as empty, null ids come first; rows of one id follow each other in text order.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    terms = docs.sparkSession.sparkContext.broadcast(lexicon(docs))

    def prints(texts: list[str]) -> np.ndarray:
        return fingerprints(pa.array(texts, pa.large_string()), terms.value)

    def written(found: np.ndarray) -> pa.Array:
        return pa.array([row.tobytes().hex() for row in found], pa.string())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            for start in range(0, len(batch), 500):
                some = batch.slice(start, 500)
                rows = held + list(zip(*(some.column(k).to_pylist() for k in range(3))))
                held = rows[-1:]
                texts = [r[1] for r in rows]
                own = prints(texts)
                at = [k for k, r in enumerate(rows[:-1]) if not r[2]]
                edited = [texts[k][:len(texts[k]) - len(texts[k]) // 4] + texts[k + 1][:len(texts[k]) // 4] for k in at]
                changed, here = prints(edited), np.array(at, dtype=np.int64)
                yield pa.record_batch({
                    "doc_id": pa.array([rows[k][0] for k in at], pa.int64()),
                    "n_chars": pa.array([len(texts[k]) for k in at], pa.int64()),
                    "edited_sha256": pa.array([hashlib.sha256(x.encode()).hexdigest() for x in edited], pa.string()),
                    "fingerprint": written(own[here]), "edited_fingerprint": written(changed),
                    "near_edited": likeness(own[here], changed), "near_next": likeness(own[here], own[here + 1])})

    return _in_order(docs).select("doc_id", "text", "copy").mapInArrow(
        run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
             "near_edited double, near_next double")
