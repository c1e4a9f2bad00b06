"""Source divergence and importance resampling, against brute force. All texts are made up."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from vitalflow.llm import divergence, importance

ODD = [None, "", " \n\t", "One", "one TWO-three, 4four!", "été été Ünder 日本 x y", "a b " * 3000, "z" * 5000, "a b a b"]


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def some_texts(n: int, seed: int = 3) -> list[str | None]:
    rng = random.Random(seed)
    words = [f"{a}{b}" for a in "abcdefgh" for b in ("", "an", "of", "é")]
    return [*ODD, *(" ".join(rng.choices(words, range(len(words), 0, -1), k=rng.randint(1, 60))) for _ in range(n))]


def test_divergence_equals_brute_force(spark, monkeypatch):
    rng = random.Random(1)
    rows = [(i, t, rng.choice(["en", "de", None]), rng.choice(["s1", "s2", "s3", "é", None]), "x")
            for i, t in enumerate(some_texts(150))]
    rows += [(1, "a b a", "en", "s1", "x")] * 5 + [(2, "onceonly", "xx", "a", "x"), (3, None, "xx", "b", "x"), (4, "?", "yy", "c", "x")]
    docs = [(lang or "", source or "", re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered(text)))
            for _, text, lang, source, _ in rows]
    want = set()
    for lang in {d[0] for d in docs}:
        own = [d for d in docs if d[0] == lang]
        held = Counter(t for d in own for t in set(d[2]))
        terms = [t for t, n in held.items() if n >= 3]
        uses = {s: Counter(t for d in own if s in (None, d[1]) for t in d[2]) for s in {None, *(d[1] for d in own)}}

        def shares(s):
            total = sum(uses[s][t] for t in terms)
            return {t: 1 + 10**9 * (uses[s][t] + 1) // (total + len(terms)) for t in terms}

        p = {s: shares(s) for s in uses}
        for s in uses.keys() - {None}:
            pairs = [(sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in terms), o) for o in uses if o not in (None, s)]
            over = [((p[s][t] - p[None][t]) ** 2 // p[None][t], t) for t in terms if uses[s][t] and p[s][t] > p[None][t]]
            for part, found, most in ("pair", pairs, None), ("term", over, 7):
                ranked = sorted(found, key=lambda f: (-f[0], f[1].encode()))[:most]
                want |= {(lang, s, part, item, value, i + 1) for i, (value, item) in enumerate(ranked)}
    frame = spark.createDataFrame(rows, "id long, text string, lang string, source string, term string").repartition(3)
    assert set(map(tuple, divergence.source_divergence(frame, top_terms=7).collect())) == want
    # Small shards and blocks, as many sources and terms have them, change nothing.
    for name, size in ("SHARD_TERMS", 5), ("BLOCK_SOURCES", 2), ("HELD_TERMS", 10):
        monkeypatch.setattr(divergence, name, size)
    assert set(map(tuple, divergence.source_divergence(frame, top_terms=7).collect())) == want
    assert divergence.source_divergence(frame.limit(0)).collect() == []


def test_shares_stay_exact_beyond_64_bits(spark):
    row = spark.createDataFrame([(3 * 10**12, 7 * 10**12 + 1, 5)], "n long, total long, terms long")
    assert row.select(divergence._share("n", "total")).first()[0] == 1 + 10**9 * (3 * 10**12 + 1) // (7 * 10**12 + 6)


@pytest.mark.parametrize("sources,terms", [(1, 1), (3, 17), (9, 40)])
def test_joint_sums_equal_a_loop(sources, terms, monkeypatch):
    monkeypatch.setattr(divergence, "OPEN_AT_ONCE", 3)
    rng = np.random.default_rng(terms)
    used = rng.random((sources, terms)) < 0.2
    unused = rng.integers(1, 50, sources)
    share = np.where(used, rng.integers(1, 10**9, (sources, terms)), unused[:, None])
    want = [[sum((int(p) - int(q)) ** 2 // int(q) for p, q in zip(a, b)) for b in share] for a in share]
    assert divergence.joint_sums(share, unused, used).tolist() == want


def brute_force_draw(docs, target, percent, min_words):
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))
        return len(words), words + [f"{a} {b}" for a, b in zip(words, words[1:])]

    def bucket(f):
        return crc32(f.encode()) % 10000

    ours = [(i, *features(t)) for i, t in docs]
    s, t = (Counter(bucket(f) for text in side for f in text) for side in
            ([f for _, _, f in ours], [features(x)[1] for x in target]))
    total_s, total_t = s.total(), t.total()
    rows = []
    for i, words, found in ours:
        gains = [math.floor(1000 * math.log((t[b] + 1) * (total_s + 10000) / ((s[b] + 1) * (total_t + 10000))))
                 for b in map(bucket, found)]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        rows.append([i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), words])
    able = sorted((r for r in rows if r[4] >= min_words), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: k + 1 for k, r in enumerate(able[:percent * len(able) // 100])}
    return {(*r[:4], rank.get(r[0])) for r in rows}


def test_the_draw_equals_brute_force(spark):
    docs = list(enumerate(some_texts(300)))
    target = [None, *some_texts(20, seed=9)]
    frame = spark.createDataFrame([(i, t, 1, "x") for i, t in docs], "doc_id long, text string, rank long, score string")
    goal = spark.createDataFrame([(t,) for t in target], "text string")
    want = brute_force_draw(docs, target, 25, 20)
    assert set(map(tuple, importance.resample(frame.repartition(3), goal).collect())) == want


def test_the_draw_of_odd_tables(spark):
    schema = "doc_id long, text string"
    text = "a b c d e f g h i j k l m n o p q r s t u"
    goal = spark.createDataFrame([(text,)], "text string")
    assert importance.resample(spark.createDataFrame([], schema), goal).collect() == []
    frame = spark.createDataFrame([(None, text), (5, text), (5, text), (6, None)], schema)
    rows = importance.resample(frame, goal.limit(0), percent=100).collect()
    assert sorted(r["rank"] for r in rows if r["rank"]) == [1, 2, 3]
    assert {r["n_features"] for r in rows} == {0, 41}
    assert len({tuple(r[:4]) for r in rows if r["doc_id"] == 5}) == 1


def test_a_long_text_taken_in_parts_has_the_same_features(monkeypatch):
    texts = pa.array(["a b c a b", None, "a " * 50, "d"])

    def found():
        total = np.zeros((4, 2), dtype=int)
        buckets = np.zeros(1000, dtype=int)
        for table, parts in importance._tables(texts, 1000):
            np.add.at(buckets, table.bucket, table.count)
            for row, *counts in parts:
                total[row] += counts
        return total.tolist(), buckets.tolist()

    whole = found()
    assert whole[0] == [[5, 9], [0, 0], [50, 99], [1, 1]]
    monkeypatch.setattr(importance, "BATCH_WORDS", 7)
    assert found() == whole


def test_colliding_keys_are_told_apart_by_their_bytes(monkeypatch):
    monkeypatch.setattr(importance, "xxh64_intdigest", lambda gram: len(gram))
    grams = [b"aa", b"bb", b"aa", b"c", b"bb", b"dd"]
    table = importance.GramTable(grams, 1000)
    slots = dict(zip(grams, table.slot.tolist()))
    assert len(set(slots.values())) == 4 and [slots[g] for g in grams] == table.slot.tolist()
    assert {g: int(table.count[s]) for g, s in slots.items()} == Counter(grams)
    assert all(table.bucket[s] == crc32(g) % 1000 for g, s in slots.items())
