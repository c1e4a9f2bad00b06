"""Removing passages that occur more than once in a corpus, to the word.

A window is a run of ``length`` words. Every word that lies in a window which also starts
anywhere else, in the same document or another, is removed.

1. The rarest-looking short run of words inside a window (the one of smallest hash) is its
   seed. Equal windows have equal seeds, and neighbouring windows mostly share theirs, so a
   document falls into pieces, each holding the windows of one seed.
2. Only pieces whose seed occurs more than once can hold repeated windows. They are sent
   to the shard of their seed. Equal pieces of a batch travel once. A piece travels as hashes
   of runs of words nearly as long as a window, ``WINDOW_RUNS`` of them to a window. These
   are far fewer than its words, most of which its neighbours send as well.
3. Each seed's pieces are the reference that its suffix automaton is built from. Streaming
   the pieces through it gives, for every place, the longest passage ending there that occurs
   twice; passages of at least ``length`` words are the spans to remove.
4. The pieces of a very frequent seed are spread over several automata. Its windows are then
   also compared between these, by their digests.

The reference is as large as the corpus's repeated text, so the automata stay where the
pieces meet; a copy of all of them for every task would not scale.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5
from itertools import groupby
from operator import itemgetter
from zlib import crc32

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalflow.llm.storage import is_marked, likely_member, marked_cells, stored
from vitalflow.llm.suffix_automaton import SuffixAutomaton
from vitalflow.llm.text_hash import hashed_rows, mix, sequence_hashes

SEED_WORDS = 12
# Overlapping runs of words that make up a window.
WINDOW_RUNS = 2
# Bits of the table that tells repeated seeds from most others: 8 MB at any number of seeds.
SEED_BITS = 26
# Pieces of one automaton. A seed of more, and of over 2**-HOT_SHARE_BITS of all pieces, is
# split, so at most 2**HOT_SHARE_BITS seeds are known to every task.
AUTOMATON_PIECES = 4096
HOT_SHARE_BITS = 20
# Pieces that a task holds before it hands them on, eight bytes for each of their words.
HELD_BYTES = 1 << 22

_PIECES = "seed long, part int, runs binary, keys array<long>, starts array<int>"
_SPANS = "key long, start int, stop int, window binary"


def _pieces(texts: pa.Array, length: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For runs of rows: first row, hashes of all ``SEED_WORDS`` words in a row, and per piece its seed, row, first word and end.

    Last comes each row's first word.
    """
    for at, words, first in hashed_rows(texts, fold_case=False):
        if len(words) < length:
            continue
        grams = sequence_hashes(words, SEED_WORDS)
        seed_at = sliding_window_view(grams, length - SEED_WORDS + 1).argmin(axis=1) + np.arange(len(words) - length + 1)
        row = np.repeat(np.arange(len(first) - 1), np.diff(first))
        window = np.flatnonzero(row[:len(seed_at)] == row[length - 1:])
        if not len(window):
            continue
        new = np.append(True, (seed_at[window[1:]] != seed_at[window[:-1]]) | (np.diff(window) > 1))
        start = window[new]
        stop = np.append(window[np.flatnonzero(new)[1:] - 1], window[-1]) + length
        yield at, grams, grams[seed_at[start]].view(np.int64), row[start], np.stack([start, stop]), first


def _runs_of_window(length: int) -> int:
    """How many runs of words make up a window; no run is shorter than a seed."""
    return min(WINDOW_RUNS, length - SEED_WORDS + 1)


def _run_hashes(grams: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` words, from those of the runs of ``SEED_WORDS`` words that cover it."""
    last = size - SEED_WORDS
    out = np.zeros(len(grams) - last, dtype=np.uint64)
    for k, at in enumerate([*range(0, last, SEED_WORDS), last]):
        out += mix(grams[at:at + len(out)] + np.uint64(k + 1)) * np.uint64(2 * k + 3)
    return out


def _seed_counts(docs: DataFrame, length: int) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, seeds, *_ in _pieces(batch.column(0), length):
                seed, n = np.unique(seeds, return_counts=True)
                yield pa.record_batch({"seed": seed, "n": n})

    return docs.select("text").mapInArrow(count, "seed long, n long").groupBy("seed").agg(F.sum("n").alias("n"))


def _shared_pieces(docs: DataFrame, seeds: DataFrame, length: int) -> DataFrame:
    """The pieces of ``docs(key, text)`` whose seed may be among ``seeds(seed, n)``, equal ones of a batch together."""
    context = docs.sparkSession.sparkContext
    marked = context.broadcast(marked_cells(seeds.select(F.shiftrightunsigned("seed", 64 - SEED_BITS)), SEED_BITS))
    total = seeds.agg(F.sum("n")).first()[0] or 0
    limit = max(AUTOMATON_PIECES, total >> HOT_SHARE_BITS)
    run_words = length - _runs_of_window(length) + 1
    hot = context.broadcast({seed: n // limit + 1 for seed, n in seeds.where(F.col("n") > limit).collect()})

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = {}, 0
        for batch in batches:
            keys = batch.column(0).to_pylist()
            for at, grams, seeds, rows, spans, first in _pieces(batch.column(1), length):
                cells = (seeds.view(np.uint64) >> np.uint64(64 - SEED_BITS)).astype(np.int64)
                wanted = is_marked(marked.value, cells)
                starts = spans[0] - first[rows]
                runs = _run_hashes(grams, run_words)
                for seed, row, start, a, b in zip(*(x[wanted].tolist() for x in (seeds, rows, starts, *spans))):
                    piece = seed, runs[a:b - run_words + 1].tobytes()
                    if piece not in held:
                        held[piece] = [], []
                        size += 8 * (b - a)
                    held[piece][0].append(keys[at + row])
                    held[piece][1].append(start)
                if size > HELD_BYTES:
                    yield rows_of(held)
                    held, size = {}, 0
        yield rows_of(held)

    def rows_of(held: dict) -> pa.RecordBatch:
        parts = [crc32(piece) % hot.value[seed] if seed in hot.value else -1 for seed, piece in held]
        return pa.record_batch({
            "seed": pa.array([seed for seed, _ in held], pa.int64()), "part": pa.array(parts, pa.int32()),
            "runs": pa.array([piece for _, piece in held], pa.binary()),
            "keys": pa.array([k for k, _ in held.values()], pa.list_(pa.int64())),
            "starts": pa.array([s for _, s in held.values()], pa.list_(pa.int32()))})

    return docs.select("key", "text").mapInArrow(send, _PIECES)


def _spans(pieces: dict[bytes, list[tuple[int, int]]], length: int, split: bool) -> Iterator[tuple[int, int, int, bytes | None]]:
    """Repeated spans of the pieces of one seed, given with all their places.

    With ``split``, the seed has pieces elsewhere too: each distinct window comes with one of its
    places and its digest, so that it can be found there.
    """
    if len(pieces) == 1 and not split and len(next(iter(pieces.values()))) == 1:
        return
    runs = {piece: np.frombuffer(piece, np.uint64).tolist() for piece in pieces}
    automaton = SuffixAutomaton((runs[piece], len(places)) for piece, places in pieces.items())
    window_runs = _runs_of_window(length)
    seen = set()
    for piece, places in pieces.items():
        found = []
        for last, match in enumerate(automaton.matches(runs[piece], 2), 1):
            start, end = last - match, last + length - window_runs
            if match >= window_runs:
                if found and found[-1][1] >= start:
                    found[-1] = min(found[-1][0], start), end
                else:
                    found.append((start, end))
            if split and last >= window_runs:
                window = md5(piece[8 * (last - window_runs):8 * last]).digest()
                if window not in seen:
                    seen.add(window)
                    yield places[0][0], places[0][1] + end - length, places[0][1] + end, window
        yield from ((key, at + a, at + b, None) for key, at in places for a, b in found)


def _repeated(pieces: DataFrame, length: int) -> DataFrame:
    """``(key, start, stop)`` of every repeated span."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        found = []
        for (_, part), group in groupby(rows, itemgetter(0, 1)):
            places = {}
            for _, _, piece, keys, starts in group:
                places.setdefault(piece, []).extend(zip(keys, starts))
            found += _spans(places, length, split=part >= 0)
            if len(found) > 50_000:
                yield batch_of(found)
                found = []
        yield batch_of(found)

    def batch_of(found: list) -> pa.RecordBatch:
        columns = zip(*found) if found else ([], [], [], [])
        kinds = pa.int64(), pa.int32(), pa.int32(), pa.binary()
        return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names=["key", "start", "stop", "window"])

    spans = stored(pieces.repartition("seed", "part").sortWithinPartitions("seed", "part").mapInArrow(search, _SPANS),
                   "repeated-spans")
    place = F.struct("key", "start", "stop")
    across = (spans.where("window is not null").groupBy("window")
              # A window comes at most once from each part of its seed.
              .agg(F.collect_list(place).alias("places")).where(F.size("places") > 1)
              .select(F.explode("places").alias("place")).select("place.*"))
    return spans.where("window is null").select("key", "start", "stop").unionAll(across)


def remove_repeated_passages(docs: DataFrame, length: int = 35, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """``(doc_id, n_words, n_removed, kept)``, one row per row of ``docs``; ``kept`` is the rest of the text.

    Words are runs of anything but ASCII white space, compared as they are; ``kept`` has one
    space between them. ``length`` is at least 12. All copies of a passage go, the first one
    too. Null, empty and shorter texts lose nothing; a null text is an empty one. Repeated
    rows are copies of each other, whatever their ids, which may be null. An empty table
    gives no rows. Other columns of ``docs`` are ignored.
    """
    if length < SEED_WORDS:
        raise ValueError(f"a passage has at least {SEED_WORDS} words")
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    # Rows of equal id and text lose the same words, so they may share a key.
    keyed = docs.withColumn("key", F.xxhash64("doc_id", "text"))
    seeds = stored(_seed_counts(docs, length).where("n > 1"), "repeated-seeds")
    spans = stored(_repeated(_shared_pieces(keyed, seeds, length), length).groupBy("key")
                   .agg(F.collect_list(F.struct("start", "stop")).alias("spans")), "document-spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, gone, kept = [], [], []
            for text, spans in zip(batch.column(1), batch.column(2).to_pylist()):
                words = (text.as_py() or "").encode().split()
                total.append(len(words))
                ends = 0
                rest = []
                for start, stop in sorted((s["start"], s["stop"]) for s in spans or []):
                    rest += words[ends:start]
                    ends = max(ends, stop)
                rest += words[ends:]
                gone.append(len(words) - len(rest))
                kept.append(b" ".join(rest))
            yield pa.record_batch({"doc_id": batch.column(0), "n_words": pa.array(total, pa.int64()),
                                   "n_removed": pa.array(gone, pa.int64()),
                                   "kept": pa.array(kept, pa.binary()).cast(pa.string())})

    # Only documents with something to remove are shuffled.
    has_spans = likely_member(spans, "key")(F.col("key"))
    some = keyed.where(has_spans).join(spans, "key", "left").select("doc_id", "text", "spans")
    none = keyed.where(~has_spans).select("doc_id", "text", F.lit(None).cast(spans.schema["spans"].dataType).alias("spans"))
    return some.unionAll(none).mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")
