"""Byte-level BPE encoding and decoding by merge ranks.

A pre-token's adjacent parts are merged in the order of their merge ranks, leftmost
first among equals. A queue over ranks finds the next merge: positions wait in one
bucket per rank, a two-level bitmap marks the filled buckets, and the lowest set bit
names the next rank. Entries that a merge has made stale are skipped when they come
up. All new pre-tokens of a batch share one queue, so a rank comes up once for all of
them, and a pre-token of n bytes takes about n log n steps, however long it is.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Characters of text encoded side by side.
BATCH_CHARS = 1 << 20

# Pre-tokens of the rank files, as published with them.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# No pre-token crosses a bound of these larger parts, so each part can be split on its own.
# A word of ASCII letters is a part of its own unless it goes on with other letters.
_WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_PARTS = (r" ?[A-Za-z]++(?![^\x00-\x7f])|"
          rf" ?[^{_WHITE}]+|[{_WHITE}]+(?![^{_WHITE}])|[{_WHITE}]+")


def load_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Token bytes to rank, from a text file of base64 token and rank per line."""
    lines = spark.read.text(path).where("value <> ''").toPandas()["value"]
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, lines)}


class RankQueue:
    """Positions by merge rank; the lowest rank comes first, with all its positions."""

    def __init__(self) -> None:
        self.buckets: dict[int, list[int]] = {}
        self.words: dict[int, int] = {}
        self.summary = 0

    def push(self, rank: int, positions: list[int]) -> None:
        """Open a bucket for ``rank``; further positions are added to ``buckets`` directly."""
        self.buckets[rank] = positions
        word = rank >> 8
        self.words[word] = self.words.get(word, 0) | 1 << (rank & 255)
        self.summary |= 1 << word

    def pop(self) -> tuple[int, list[int]]:
        word = (self.summary & -self.summary).bit_length() - 1
        bits = self.words[word]
        low = bits & -bits
        rank = word << 8 | low.bit_length() - 1
        self.words[word] = bits ^ low
        if bits == low:
            self.summary ^= 1 << word
        return rank, self.buckets.pop(rank)


def encode_pieces(pieces: list[bytes], ranks: dict[bytes, int]) -> list[list[int]]:
    """The token ids of each pre-token; all of them go through one queue side by side."""
    text = b"".join([piece + b"\0" for piece in pieces])
    n = len(text)
    # Each part's neighbours by its first byte. The byte behind a pre-token leads nowhere, and
    # nothing comes before its first one, so that a slice across a bound is empty and no token.
    after, before = list(range(1, n + 2)), list(range(-1, n))
    first = 0
    for piece in pieces:
        before[first] = n
        first += len(piece) + 1
        after[first - 1] = 0
    rank_of, queue = ranks.get, RankQueue()
    buckets = queue.buckets
    merge = [rank_of(text[i:after[after[i]]]) for i in range(n)] + [None]
    for i, rank in enumerate(merge):
        if rank in buckets:
            buckets[rank].append(i)
        elif rank is not None:
            queue.push(rank, [i])
    while queue.summary:
        rank, positions = queue.pop()
        positions.sort()
        for at, i in enumerate(positions):
            if merge[i] != rank:
                continue
            gone = after[i]
            end = after[i] = after[gone]
            left = before[i]
            before[end] = i
            merge[gone] = None
            sooner = False
            merge[i] = new = rank_of(text[i:after[end]])
            if new is not None:
                sooner = new <= rank
                if new in buckets:
                    buckets[new].append(i)
                else:
                    queue.push(new, [i])
            merge[left] = new = rank_of(text[left:end])
            if new is not None:
                sooner = sooner or new <= rank
                if new in buckets:
                    buckets[new].append(left)
                else:
                    queue.push(new, [left])
            if sooner:  # the rest of the bucket waits its turn
                if rank in buckets:
                    buckets[rank] += positions[at + 1:]
                elif at + 1 < len(positions):
                    queue.push(rank, positions[at + 1:])
                break
    found, first = [], 0
    for piece in pieces:
        ids, i, first = [], first, first + len(piece) + 1
        while i < first - 1:
            ids.append(ranks[text[i:after[i]]])
            i = after[i]
        found.append(ids)
    return found


class BatchEncoder:
    """Token ids of texts, as little-endian 32-bit integers; parts of texts seen before are remembered.

    It forgets everything when full, so its memory is bounded whatever it reads.
    """

    def __init__(self, ranks: dict[bytes, int], size: int = 500_000) -> None:
        self.ranks, self.size, self.known = ranks, size, {}
        self.parts, self.split = re.compile(_PARTS), regex.compile(SPLIT_PATTERN)

    def encode(self, texts: list[str]) -> list[bytes]:
        parts = [self.parts.findall(text) for text in texts]
        every = set(chain.from_iterable(parts))
        if len(self.known) + len(every) > self.size:
            self.known = {part: self.known[part] for part in every & self.known.keys()}
        new = {part: self.split.findall(part) for part in every.difference(self.known)}
        pieces = list(set(chain.from_iterable(new.values())))
        coded = [piece.encode() for piece in pieces]
        whole = [self.ranks.get(piece) for piece in coded]
        rest = iter(encode_pieces([piece for piece, rank in zip(coded, whole) if rank is None], self.ranks))
        ids = {piece: [rank] if rank is not None else next(rest) for piece, rank in zip(pieces, whole)}
        for part, split in new.items():
            self.known[part] = array("I", [i for piece in split for i in ids[piece]]).tobytes()
        return [b"".join(map(self.known.__getitem__, p)) for p in parts]


class PartCache(dict):
    """Ids of text parts as little-endian 32-bit integers, worked out at first use.

    It forgets everything when full, so its memory is bounded whatever it reads.
    """

    def __init__(self, encode: Callable[[str], list[int]], size: int = 300_000) -> None:
        super().__init__()
        self.encode, self.size, self.parts = encode, size, re.compile(_PARTS)

    def __missing__(self, part: str) -> bytes:
        if len(self) >= self.size:
            self.clear()
        ids = np.array(self.encode(part), dtype="<u4").tobytes()
        if len(part) < 100:
            self[part] = ids
        return ids

    def text(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, self.parts.findall(text)))


def encode(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, ids)``: each text's token ids as little-endian unsigned 32-bit integers.

    Null texts count as empty and have no ids. Rows keep their number, repeated ones too.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = BatchEncoder(shared.value)
        for batch in batches:
            ids, held, size = [], [], 0
            for text in batch.column(1):
                held.append(text.as_py() or "")
                size += len(held[-1])
                if size > BATCH_CHARS:
                    ids += encoder.encode(held)
                    held, size = [], 0
            ids += encoder.encode(held)
            yield pa.record_batch({"doc_id": batch.column(0), "ids": pa.array(ids, pa.binary())})

    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return docs.mapInArrow(run, "doc_id long, ids binary")


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``(doc_id, ids, decoded)``: the bytes that the ids of ``encoded(doc_id, ids)`` stand for."""
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    shared = encoded.sparkSession.sparkContext.broadcast(tokens)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = shared.value.__getitem__
        for batch in batches:
            texts = [b"".join(map(token, np.frombuffer(ids.as_buffer(), "<u4").tolist())) for ids in batch.column(1)]
            yield pa.record_batch({"doc_id": batch.column(0), "ids": batch.column(1),
                                   "decoded": pa.array(texts, pa.binary())})

    return encoded.mapInArrow(run, "doc_id long, ids binary, decoded binary")
