"""Operators on texts, against brute force, exact round trips and held-out labels. All texts are made up."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vitalflow.llm import byte_bpe, imatch, interpolated_lm, jaccard_join, kernel_quality, packing, pii

SCHEMA = "doc_id long, text string, lang string, part string, id long"
ODD = [None, "", " \n\t", "one", "One two THREE", "a b c d e", "A b c d E", "é" * 3000, "x y " * 4000, "a b c d e f"]


def table(spark, texts):
    """Texts with columns of clashing names beside them."""
    return spark.createDataFrame([(i, t, None, "x", i) for i, t in enumerate(texts)], SCHEMA)


def near_copies(n: int = 120) -> list[str]:
    rng = random.Random(5)
    texts = []
    for _ in range(n // 6):
        words = [f"w{rng.randint(0, 400)}" for _ in range(rng.randint(3, 90))]
        texts.append(" ".join(words))
        for _ in range(5):
            copy = list(words)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = f"v{rng.randint(0, 99)}"
            texts.append(" ".join(copy))
    return texts


def words_of(text):
    return re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_near_duplicate_groups_equal_brute_force(spark):
    texts = [*ODD, *near_copies()]
    sets = [{tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))} if w else set() for w in map(words_of, texts)]
    group = list(range(len(texts)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                group[y] = x
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"])
           for r in jaccard_join.near_duplicate_groups(table(spark, texts)).collect()}
    assert got == {i: (len(s), root(i)) for i, s in enumerate(sets)}


def test_texts_are_filtered_and_compared_in_different_stages(spark, capsys):
    docs = table(spark, near_copies(20)).select("doc_id", "text")
    sets = jaccard_join._prefixes(docs, np.zeros(1 << jaccard_join.FREQUENCY_BITS, np.uint8), 5, 75)
    pairs = spark.createDataFrame([(1, 0)], "a long, b long")
    jaccard_join._verified(pairs, docs, sets, 5, 75).explain()
    plan = capsys.readouterr().out
    assert "MapInArrow" in plan and "BroadcastHashJoin" not in plan


def test_empty_table_has_no_groups(spark):
    assert jaccard_join.near_duplicate_groups(table(spark, [])).count() == 0


@pytest.fixture(scope="module")
def ranks(spark):
    return byte_bpe.load_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_byte_bpe_equals_the_library_and_decodes_exactly(spark, ranks):
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choice(" \n\x1c\xa0ab'stVeß漢１.,!🙂") for _ in range(50)) for _ in range(500)] + ["ab" * 9000]
    coder = tiktoken.Encoding("t", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for r in byte_bpe.decode(byte_bpe.encode(table(spark, texts), ranks), ranks).collect():
        text = texts[r["doc_id"]] or ""
        assert np.frombuffer(bytes(r["ids"]), "<u4").tolist() == coder.encode_ordinary(text)
        assert bytes(r["decoded"]) == text.encode()


def test_packing_keeps_every_token_and_fills_sequences(spark, ranks):
    texts = [*ODD, *near_copies(), "a <|endoftext|> b"]
    pieces = packing.tokenised_pieces(table(spark, texts), ranks, {"<|endoftext|>": 50256}, 2, 64).cache()
    coder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = {}
    for r in pieces.orderBy("doc_id", "piece").collect():
        found.setdefault(r["doc_id"], []).extend(np.frombuffer(bytes(r["ids"]), "<u4").tolist())
    assert found == {i: [*coder.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(texts)}
    placed = packing.pack(pieces, 64).toPandas().sort_values(["sequence_id", "offset"])
    assert len(placed) == pieces.count()
    own = placed.groupby("sequence_id")["length"]
    assert (placed["offset"] == own.cumsum() - placed["length"]).all()
    assert own.sum().max() <= 64 and own.ngroups <= 1.05 * placed["length"].sum() / 64 + 2


def test_fingerprints_of_equal_and_edited_texts(spark):
    texts = [*near_copies(), None, "", "same text here", "same text here"]
    rows = {r["doc_id"]: r for r in imatch.fingerprints_with_edits(table(spark, texts)).collect()}
    assert len(rows) == len(texts)
    assert rows[len(texts) - 1]["fingerprint"] == rows[len(texts) - 2]["fingerprint"]
    assert rows[len(texts) - 2]["near_next"] == 1.0
    assert rows[len(texts) - 3]["n_chars"] == 0
    assert imatch.fingerprints_with_edits(table(spark, [])).count() == 0
    for k, text in enumerate(texts):
        text, after = text or "", texts[(k + 1) % len(texts)] or ""
        edited = text[:len(text) - len(text) // 4] + after[:len(text) // 4]
        assert rows[k]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()


def test_fingerprints_of_near_copies_in_a_very_large_group(spark):
    rng = random.Random(3)
    vocabulary = [f"word{k}" for k in range(3000)]
    base = rng.choices(vocabulary, k=200)
    texts = []
    for k in range(600):
        words = list(base) if k < 200 else rng.choices(vocabulary, k=200)
        for _ in range(2):
            words[rng.randrange(200)] = rng.choice(vocabulary)
        texts.append(" ".join(words))
    rows = sorted(imatch.fingerprints_with_edits(table(spark, texts)).collect())
    assert np.mean([r["near_next"] for r in rows[:199]]) > 0.85
    assert np.mean([r["near_next"] for r in rows[200:599]]) < 0.2
    # Three quarters of the terms stay, which leaves a little under half of the subsets as they were.
    assert np.mean([r["near_edited"] for r in rows]) > 0.35


def test_fingerprints_of_rows_without_ids_and_repeated_rows(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (None, None), (7, "x " * 50_000), (7, "x " * 50_000)], "doc_id long, text string")
    rows = imatch.fingerprints_with_edits(docs).collect()
    assert sorted((r["doc_id"] or -1, r["n_chars"]) for r in rows) == [(-1, 0), (-1, 7), (7, 100_000), (7, 100_000)]
    assert imatch.fingerprints_with_edits(docs.where("doc_id is null")).count() == 2


def test_language_model_base_score_and_gain(spark):
    texts = [*ODD, *near_copies()]
    docs = table(spark, texts).selectExpr("*", "doc_id % 5 <> 0 AS learn")
    tokens = [[*words_of(t), None] for t in texts]
    count = Counter(w for i, t in enumerate(tokens) if i % 5 for w in t)
    total = sum(count.values())
    rows = interpolated_lm.score_texts(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        own = tokens[r["doc_id"]]
        base = sum(math.log10((count[w] + 1) / (total + len(count) + 1)) for w in own)
        assert r["base_score"] == pytest.approx(base) and r["train_tokens"] == total
        assert (r["n_tokens"], r["n_known"]) == (len(own), sum(count[w] > 0 for w in own))
    held_out = [r for r in rows if r["doc_id"] % 5 == 0]
    assert sum(r["score"] for r in held_out) > sum(r["base_score"] for r in held_out)


def test_language_model_learns_its_weights_from_all_blocks(spark, monkeypatch):
    docs = table(spark, near_copies()).selectExpr("*", "doc_id % 5 <> 0 AS learn")
    scores = []
    for size in (1 << 30, 2000):
        monkeypatch.setattr(interpolated_lm, "BLOCK_BYTES", size)
        scores.append([r["score"] for r in interpolated_lm.score_texts(docs).orderBy("doc_id").collect()])
    assert scores[0] == pytest.approx(scores[1])


def test_counts_of_any_size_stay_whole():
    for counts in ([], [0, 255], [256], [70_000, 1], [3 << 40, 0, 7]):
        column = pa.array([interpolated_lm.packed(np.array(counts, dtype=np.int64))], pa.binary())
        assert interpolated_lm.unpacked(column[0]).tolist() == counts


def test_language_model_of_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a b", True), (None, None, True), (1, "a b", None)], "doc_id long, text string, learn boolean")
    rows = interpolated_lm.score_texts(docs).collect()
    assert sorted((r["doc_id"] or 0, r["n_tokens"], r["train_tokens"]) for r in rows) == [(0, 1, 4), (0, 3, 4), (1, 3, 4)]
    assert interpolated_lm.score_texts(docs.where("false")).count() == 0


def test_quality_model_ranks_held_out_texts(spark):
    rng = random.Random(2)
    texts, labels = [], []
    for i in range(600):
        words = ["".join(rng.choice("abcdeilnorst") for _ in range(rng.randint(2, 8))) for _ in range(40)]
        labels.append((i, i % 2))
        texts.append(" ".join(words) + "." if i % 2 else "!! ".join(words).upper())
    known = spark.createDataFrame(labels, "doc_id long, quality int")
    docs = table(spark, texts + [None, ""])
    fitted = kernel_quality.fit_quality(docs, known.where("doc_id < 400"))
    scores = [r[0] for r in docs.orderBy("doc_id").select(fitted.score(docs["text"])).collect()]
    assert all(0 <= s <= 1 for s in scores)
    assert min(scores[401:600:2]) > 0.7 > max(scores[400:600:2])
    unlabelled = kernel_quality.fit_quality(docs, known.where("false"))
    assert docs.select(unlabelled.score(docs["text"]).alias("s")).where("s < 0.9").count() == 0


def test_personal_data_of_known_format(spark):
    texts = ["mail a.b@x.org or a@b@c.de%d@e.fr", "at 1.2.3.4.5.6.7.8 and 1.2.3.256", "card 4111 1111 1111 1111 not 4111 1111 1111 1112",
             "call +1 (555) 010-9999 now", None, "", "a" * 60000]
    spans = pii.find_personal_data(table(spark, texts), None).orderBy("doc_id")
    got = [r[0] for r in spans.select(pii.listed(spans["base_spans"])).collect()]
    assert got == ["email:5:14,email:20:26,email:26:33", "ip:3:10,ip:11:18", "card:5:24",
                   "phone:5:22", "", "", ""]
    assert spans.select(pii.masked(spans["text"], spans["all_spans"])).collect()[3][0] == "call <phone> now"


def test_personal_data_learnt_from_context(spark):
    texts = [f"some words customer number {'+1 (555) 010-%04d' % i if i % 4 else 'AB-%06d' % i} and more" for i in range(80)]
    docs = table(spark, texts)
    patterns = pii.learnt_patterns(docs)
    assert [tuple(r) for r in patterns.collect()] == [("customer number", pii.KINDS.index("phone"))]
    assert pii.find_personal_data(docs, patterns).where("size(all_spans) = 1").count() == len(texts)


def test_personal_data_learnt_where_identifiers_recur(spark):
    texts = [f"some words customer{' ' if i % 3 else chr(10)}number {'+1 (555) 010-%04d' % (i % 40) if i % 4 else 'AB-%06d' % (i % 40)} and more"
             for i in range(160)]
    docs = table(spark, texts)
    assert pii.find_personal_data(docs, pii.learnt_patterns(docs)).where("size(all_spans) = 1").count() == len(texts)


def test_personal_data_learnt_from_few_seeds_among_many(spark):
    texts = [f"some words customer number {'+1 (555) 010-%04d' % i if i else 'AB-000000'} and more" for i in range(6)]
    texts += [" ".join(f"w{i} x{k} {'u' * (i // 800 + 1)}{i % 800}{chr(97 + k)}@e.org" for k in range(25)) for i in range(2400)]
    docs = table(spark, texts)
    found = pii.find_personal_data(docs, pii.learnt_patterns(docs))
    assert found.where("doc_id < 6 and size(all_spans) = 1").count() == 6
    assert found.count() == len(texts)


def test_a_text_of_very_many_numbers_is_searched_in_linear_time(spark):
    rng = random.Random(8)
    numbers = [str(rng.randint(10, 99999)) for _ in range(40_000)]
    numbers[1000::4000] = ["ann@mail.example.com"] * 10
    text = ", ".join(numbers)
    found = pii.find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string"), None).first()
    emails = [(s["start"], s["end"]) for s in found["base_spans"] if s["order"] == 0]
    assert emails == [m.span() for m in re.finditer(r"ann@mail\.example\.com", text)]


def test_words_of_any_length_before_an_identifier_are_read_whole(spark):
    long = "x" * 300
    rows = spark.createDataFrame([(f"{long}\tID: ann@mail.example.com",)], "text string")
    spans = rows.select(pii.formatted_spans(F.col("text")).alias("s")).first()["s"]
    assert [s["before"] for s in spans] == [f"{long} id:"]
