"""Exact near-duplicate groups by a set-similarity join on word n-grams.

A text's set holds its distinct n-word shingles. Two texts link when their sets'
Jaccard similarity reaches the threshold; linked texts form groups.

1. Every shingle gets a sort key, rare ones first. Frequencies come from all texts,
   counted in a table of fixed size.
2. Texts with equal sets are represented by the smallest id.
3. A set's prefix is its rarest shingles, just enough that two similar sets share
   one. Prefixes are grouped by shingle.
4. In each such group every text meets the first text of its size class and its
   neighbour. It is compared with a few of those it meets, and with all of them if it
   links with none. This joins up large groups of near copies with a number of
   comparisons that grows with their members, not with their pairs.
5. Texts that share a prefix shingle but are not yet in one group are compared pair
   by pair, so no link between different groups is missed. Before that, texts outside a
   shingle's largest group are compared with some of its members.

Before two sets are compared in full, once per pair, the pair must pass the length
filter, the positional filter (what remains behind the shared shingle must suffice)
and the suffix filter (both sets split into the same cells; differences of the cells'
sizes add up to a lower bound of what the sets don't share).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalflow.llm.components import connected_components
from vitalflow.llm.storage import likely_member, stored, summed_vectors
from vitalflow.llm.text_hash import hashed_rows, sequence_hashes, shingle_sets

# Shingle frequencies are counted in 2**FREQUENCY_BITS cells, whatever the number of shingles.
FREQUENCY_BITS = 21
# Cells of the suffix filter.
CELLS = 128
# Texts of a shingle stand by size class, and within it in one of ORDERS random orders,
# chosen by the shingle; the classes' bounds shift with the order. So a member of a large
# group meets a few different members of about its size, not the same one again.
SIZE_STEP = 1.15
ORDERS = 32
# Partners that every text is compared with. All texts prefer the same ones among those they
# meet, so a large group gathers round a few members. Texts that link with none go on to the
# others.
FIRST_CHOICES = 3
# Members of a shingle's largest group that texts outside it are compared with before all others.
MEMBERS_MET = 48


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          words: int = 5, percent: int = 75) -> DataFrame:
    """``(doc_id, n_shingles, component_id)``, one row per row of ``docs``.

    ``component_id`` is the smallest id reachable over links of at least ``percent``
    per cent similarity. A text with fewer than ``words`` words is one shingle; a null,
    empty or blank text has none, links with nothing and is its own group. Ids must not
    be null; other columns of ``docs`` are ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    sets = stored(_prefixes(docs, _rarity(docs, words), words, percent), "shingle-sets")

    equal = sets.where("n > 0").groupBy("set_key").agg(F.min("doc_id").alias("first_id"))
    members = sets.select("doc_id", "n", "set_key").join(equal, "set_key", "left")
    postings = (sets.where("n > 0").join(equal, "set_key").where("doc_id = first_id")
                .select("doc_id", "n", F.posexplode("prefix").alias("pos", "gram")))
    order = F.col("gram").bitwiseAND(ORDERS - 1)
    shared = stored(postings.select("gram", "doc_id", "n", "pos").repartition("gram")
                    .withColumn("size_class", F.floor(F.log("n") / math.log(SIZE_STEP) + order / ORDERS))
                    .sortWithinPartitions("gram", "size_class", F.xxhash64("doc_id", order))
                    .mapInArrow(_partners, "gram long, doc_id long, n int, pos int, first_id long, first_n int, "
                                           "first_pos int, prev_id long, prev_n int, prev_pos int, opens boolean"),
                    "shared-grams")
    near = shared.select(F.explode(F.array(*(
        F.struct(F.col("doc_id").alias("x"), F.col("n").alias("nx"), F.col("pos").alias("px"),
                 F.col(f"{k}_id").alias("y"), F.col(f"{k}_n").alias("ny"), F.col(f"{k}_pos").alias("py"))
        for k in ("first", "prev")))).alias("pair")).select("pair.*")
    choice = F.row_number().over(Window.partitionBy("x").orderBy(F.xxhash64("y"), "y"))
    choices = stored(_filtered(near, percent).select("x", "y").distinct().withColumn("choice", choice), "choices")
    checked = stored(_verified(_ordered(choices.where(F.col("choice") <= FIRST_CHOICES)), docs, sets, words, percent),
                     "first-links")
    linked = checked.where("linked").select(F.explode(F.array("a", "b")).alias("x")).distinct()
    others = _ordered(choices.where(F.col("choice") > FIRST_CHOICES).join(linked, "x", "left_anti"))
    checked = checked.union(stored(_verified(others.join(checked, ["a", "b"], "left_anti"), docs, sets, words, percent),
                                   "further-links"))
    groups = connected_components(checked.where("linked"))

    # First some members of each shingle's largest group, to join up groups that belong together.
    for members_met in MEMBERS_MET, None:
        rest = _across(shared, groups, percent, members_met).join(checked, ["a", "b"], "left_anti")
        late = stored(_verified(rest, docs, sets, words, percent), "late-links")
        if late.where("linked").take(1):
            groups = connected_components(groups.select(F.col("id").alias("a"), F.col("component").alias("b"))
                                          .union(late.where("linked").select("a", "b")))
        checked = checked.union(late)
    return (members.join(groups, F.col("first_id") == F.col("id"), "left")
            .select("doc_id", F.col("n").cast("long").alias("n_shingles"),
                    F.coalesce("component", "first_id", "doc_id").alias("component_id")))


def _rarity(docs: DataFrame, words: int) -> np.ndarray:
    """How frequent the shingles of each frequency cell are, in quarter powers of two."""
    width = 1 << 13

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
        total = np.zeros(1 << FREQUENCY_BITS, dtype=np.uint32)
        for batch in batches:
            for _, hashes, _ in hashed_rows(batch.column(0)):
                cells = sequence_hashes(hashes, words) >> np.uint64(64 - FREQUENCY_BITS)
                np.add.at(total, cells.astype(np.int64), 1)
        yield from ((block, np.minimum(cells, 65535)) for block, cells in enumerate(total.reshape(-1, width)))

    uses = np.ones((1 << FREQUENCY_BITS) // width * width).reshape(-1, width)
    for block, total in summed_vectors(docs.select("text"), count, "uint16"):
        uses[block] = np.maximum(total, 1)
    return np.minimum(4 * np.log2(uses.reshape(-1)), 255).astype(np.uint8)


def _keys(texts: pa.Array, words: int, rarity: np.ndarray) -> Iterator[np.ndarray]:
    """Each text's distinct shingles as sorted keys, rare ones first."""
    for grams in shingle_sets(texts, words):
        level = rarity[(grams >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64)].astype(np.uint64)
        yield np.sort(level << np.uint64(56) | grams >> np.uint64(8))


def _prefixes(docs: DataFrame, rarity: np.ndarray, words: int, percent: int) -> DataFrame:
    """Per text: set size, a key that equal sets share, the prefix and the cells' sizes."""
    shared = docs.sparkSession.sparkContext.broadcast(rarity)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, set_keys, prefixes, cells = [], [], [], []
            for keys in _keys(batch.column(1), words, shared.value):
                n = len(keys)
                sizes.append(n)
                set_keys.append(np.array([keys.sum(), np.bitwise_xor.reduce(keys * (keys | np.uint64(1)))],
                                         dtype=np.uint64).tobytes())
                prefixes.append(keys[:n - (percent * n + 99) // 100 + 1].view(np.int64))
                cells.append(np.bincount((keys & np.uint64(CELLS - 1)).astype(np.int64),
                                         minlength=CELLS).clip(0, 32767).astype(np.int16))
            ends = np.cumsum([0, *map(len, prefixes)])
            yield pa.record_batch({
                "doc_id": batch.column(0), "n": pa.array(sizes, pa.int32()), "set_key": pa.array(set_keys, pa.binary()),
                "prefix": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(
                    np.concatenate([np.zeros(0, np.int64), *prefixes]), pa.int64())),
                "cells": pa.ListArray.from_arrays(
                    pa.array(np.arange(len(sizes) + 1) * CELLS, pa.int32()),
                    pa.array(np.concatenate([np.zeros(0, np.int16), *cells]), pa.int16())),
            })

    return docs.mapInArrow(build, "doc_id long, n int, set_key binary, prefix array<long>, cells array<smallint>")


def _partners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From prefix rows sorted by shingle and size class, every row that has a row of its shingle before it.

    It gets that row, and the first one of its shingle and size class. ``opens`` marks rows
    whose predecessor is their shingle's first. Only one row is kept between batches.
    """
    held = None  # the last row, its size class's first row, and whether it opened its shingle
    for batch in batches:
        rows = np.stack([batch.column(k).to_numpy().astype(np.int64) for k in range(5)])
        if held is not None:
            rows = np.concatenate([held[0], rows], axis=1)
        new_gram = np.concatenate([[held is None or held[2]], rows[0, 1:] != rows[0, :-1]])
        new_class = new_gram.copy()
        new_class[1:] |= rows[4, 1:] != rows[4, :-1]
        firsts = rows[:, np.maximum.accumulate(np.where(new_class, np.arange(rows.shape[1]), 0))]
        if held is not None:
            firsts[:, :int(np.argmax(np.append(new_class[1:], True))) + 1] = held[1]
        here = np.flatnonzero(~new_gram[1:]) + 1
        gram, now, before, first = rows[0, here], rows[1:, here], rows[1:, here - 1], firsts[1:, here]
        yield pa.record_batch({
            "gram": gram, "doc_id": now[0], "n": now[1].astype(np.int32), "pos": now[2].astype(np.int32),
            "first_id": first[0], "first_n": first[1].astype(np.int32), "first_pos": first[2].astype(np.int32),
            "prev_id": before[0], "prev_n": before[1].astype(np.int32), "prev_pos": before[2].astype(np.int32),
            "opens": new_gram[here - 1]})
        held = rows[:, -1:], firsts[:, -1:], bool(new_gram[-1])


def _overlap(n: Column, m: Column, percent: int) -> Column:
    """The fewest common shingles that make sets of ``n`` and ``m`` shingles similar."""
    return F.ceil(percent * (n + m) / F.lit(100 + percent))


def _filtered(pairs: DataFrame, percent: int) -> DataFrame:
    """Pairs of ``(x, nx, px)`` and ``(y, ny, py)`` within the length and positional filters."""
    remaining = F.least(F.col("nx") - F.col("px"), F.col("ny") - F.col("py"))
    return (pairs.where("x <> y")
            .where(F.least("nx", "ny") * 100 >= F.greatest("nx", "ny") * percent)
            .where(remaining >= _overlap(F.col("nx"), F.col("ny"), percent)))


def _ordered(pairs: DataFrame) -> DataFrame:
    """Distinct pairs ``a > b`` of ``x`` and ``y``."""
    return pairs.select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b")).distinct()


def _across(shared: DataFrame, groups: DataFrame, percent: int, members_met: int | None) -> DataFrame:
    """Candidate pairs of texts that share a prefix shingle and belong to different groups.

    Each shingle's rows outside its largest group meet all its rows, so the pairs
    within a large group are never formed; or ``members_met`` rows of that group alone.
    """
    rows = (shared.select("gram", "doc_id", "n", "pos")
            .union(shared.where("opens").select("gram", "prev_id", "prev_n", "prev_pos")))
    sizes = groups.groupBy("component").agg(F.count("*").alias("size"))
    known = groups.join(sizes, "component")
    rows = stored(rows.join(known, F.col("doc_id") == F.col("id"), "left")
                  .select("gram", "doc_id", "n", "pos", F.coalesce("component", "doc_id").alias("component"),
                          F.coalesce("size", F.lit(1)).alias("size")), "grouped-grams")
    mixed = (rows.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                      F.max_by("component", "size").alias("main"))
             .where("low <> high").select("gram", "main"))
    rows = rows.join(mixed, "gram")
    left = rows.where("component <> main").select(
        "gram", F.col("doc_id").alias("x"), F.col("n").alias("nx"), F.col("pos").alias("px"),
        F.col("component").alias("cx"))
    right = rows.select("gram", F.col("doc_id").alias("y"), F.col("n").alias("ny"), F.col("pos").alias("py"),
                        F.col("component").alias("cy"), (F.col("component") == F.col("main")).alias("in_main"))
    if members_met:
        place = F.row_number().over(Window.partitionBy("gram").orderBy(F.xxhash64("y"), "y"))
        right = right.where("in_main").withColumn("place", place).where(F.col("place") <= members_met).drop("place")
    remaining = F.least(F.col("nx") - F.col("px"), F.col("ny") - F.col("py"))
    pairs = left.join(right, (left["gram"] == right["gram"]) & (F.col("cx") != F.col("cy"))
                      & (F.col("in_main") | (F.col("x") > F.col("y")))
                      & (remaining >= _overlap(F.col("nx"), F.col("ny"), percent)))
    return _ordered(_filtered(pairs, percent))


def _verified(pairs: DataFrame, docs: DataFrame, sets: DataFrame, words: int, percent: int) -> DataFrame:
    """``pairs(a, b)`` with ``linked``: whether the whole sets are similar enough."""
    cells = sets.select(F.col("doc_id"), "n", "cells")
    apart = F.aggregate(F.zip_with("cells_a", "cells_b", lambda x, y: F.abs(x.cast("int") - y)), F.lit(0), lambda s, x: s + x)
    pairs = stored(
        pairs.join(cells.toDF("a", "n_a", "cells_a"), "a").join(cells.toDF("b", "n_b", "cells_b"), "b")
        .select("a", "b", (F.col("n_a") + F.col("n_b") - apart
                           >= 2 * _overlap(F.col("n_a"), F.col("n_b"), percent)).alias("possible")),
        "filtered-pairs")
    possible = pairs.where("possible").select("a", "b")
    wanted = likely_member(possible.select(F.explode(F.array("a", "b")).alias("doc_id")), "doc_id")
    texts = docs.where(wanted(F.col("doc_id")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(shingle_sets(batch.column(2), words), shingle_sets(batch.column(3), words)):
                both = len(x) + len(y) - len(np.union1d(x, y))
                linked.append((100 + percent) * both >= percent * (len(x) + len(y)))
            yield pa.record_batch({"a": batch.column(0), "b": batch.column(1), "linked": pa.array(linked, pa.bool_())})

    # Shuffled joins keep the filter and the comparison in different stages. With both in one,
    # every task would hold two Python workers at once.
    compared = (possible.join(texts.toDF("a", "text_a").hint("merge"), "a").join(texts.toDF("b", "text_b").hint("merge"), "b")
                .select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long, linked boolean"))
    return compared.union(pairs.where("not possible").select("a", "b", F.lit(False)))
