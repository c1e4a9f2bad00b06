"""Repeated passages and the suffix automaton behind them, against brute force. All texts are made up."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter

import pyarrow as pa

from vitalflow.llm import repeated_passages
from vitalflow.llm.repeated_passages import remove_repeated_passages
from vitalflow.llm.suffix_automaton import SuffixAutomaton


def brute_force(texts, length):
    docs = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen = Counter(tuple(w[i:i + length]) for w in docs for i in range(len(w) - length + 1))
    out = []
    for w in docs:
        gone = {j for i in range(len(w) - length + 1) if seen[tuple(w[i:i + length])] > 1 for j in range(i, i + length)}
        out.append((len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)))
    return out


def some_texts():
    rng = random.Random(4)
    word = lambda: f"w{rng.randint(0, 3000)}é"
    passages = [[word() for _ in range(n)] for n in (12, 34, 35, 36, 60, 200)]
    texts = [None, "", " \n\t", "one", "a " * 34, "a " * 35, "a " * 36, "x y " * 900, "A b " * 20, "a b " * 20]
    for _ in range(80):
        words = [word() for _ in range(rng.randint(0, 80))]
        for p in rng.choices(passages, k=rng.randint(0, 2)):
            a = rng.randint(0, 5)
            at = rng.randint(0, len(words))
            words[at:at] = p[a:]
        texts.append(rng.choice([" ", "\n", " \t"]).join(words))
    base = [word() for _ in range(150)]
    for _ in range(60):  # a large group of near copies
        copy = list(base)
        copy[rng.randrange(150)] = word()
        texts.append(" ".join(copy))
    return texts + texts[30:34]


def result(spark, texts, length=35, **other):
    frame = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)],
                                  "doc_id long, text string, key string, spans int").repartition(3)
    rows = remove_repeated_passages(frame, length).orderBy("doc_id").collect()
    assert [r["doc_id"] for r in rows] == list(range(len(texts)))
    return [tuple(r)[1:] for r in rows]


def test_passages_equal_brute_force(spark):
    texts = some_texts()
    assert result(spark, texts) == brute_force(texts, 35)
    assert result(spark, texts, 12) == brute_force(texts, 12)


def test_a_frequent_seed_split_over_automata_loses_nothing(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "AUTOMATON_PIECES", 3)
    monkeypatch.setattr(repeated_passages, "HELD_BYTES", 5000)
    texts = some_texts()
    assert result(spark, texts) == brute_force(texts, 35)


def test_pieces_travel_in_fewer_bytes_than_their_words(spark):
    text = " ".join(f"w{i}" for i in range(400))
    docs = spark.createDataFrame([(1, text), (2, text)], "key long, text string").coalesce(1)
    seeds = repeated_passages._seed_counts(docs, 35)
    size = repeated_passages._shared_pieces(docs, seeds, 35).selectExpr("sum(octet_length(runs))").first()[0]
    assert 0 < size < 6000


def test_odd_tables(spark):
    schema = "doc_id long, text string"
    assert remove_repeated_passages(spark.createDataFrame([], schema)).collect() == []
    text = " ".join(f"w{i}" for i in range(40))
    rows = [(None, text), (5, text + " end"), (5, "other"), (None, None)]
    got = remove_repeated_passages(spark.createDataFrame(rows, schema)).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, [(None, 40, 40, ""), (5, 41, 40, "end"), (5, 1, 0, "other"),
                                                                 (None, 0, 0, "")]))
    twice = remove_repeated_passages(spark.createDataFrame([(7, text), (7, text)], schema)).collect()
    assert [tuple(r) for r in twice] == [(7, 40, 40, "")] * 2


def test_matches_equal_a_search_of_all_runs():
    rng = random.Random(2)
    sequences = [("".join(rng.choices("abc", k=rng.randint(0, 12))), rng.randint(1, 2)) for _ in range(30)]
    uses = Counter()
    for text, times in sequences:
        for a in range(len(text)):
            for b in range(a + 1, len(text) + 1):
                uses[text[a:b]] += times
    automaton = SuffixAutomaton(sequences)
    for query in ["abcabcabcaacbb", "", "dad", sequences[0][0]]:
        for least in 1, 2, 9:
            want = [max((n for n in range(1, end + 1) if uses[query[end - n:end]] >= least), default=0)
                    for end in range(1, len(query) + 1)]
            assert automaton.matches(query, least) == want


def test_cutting_many_texts_into_pieces_takes_little_memory():
    texts = pa.array([" ".join(f"w{(i * 37 + k) % 5000}" for k in range(400)) for i in range(3000)])
    tracemalloc.start()
    pieces = sum(len(seeds) for _, _, seeds, *_ in repeated_passages._pieces(texts, 35))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert pieces >= 3000 and peak < 32 << 20
