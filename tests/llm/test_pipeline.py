"""Stages of the corpus pipeline. All texts are made up."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    rows = [(None, "a clean text that has no id"), (7, "one row given twice"), (7, "one row given twice"),
            (None, "another text without any id"), (7, "another text of the same id"), (8, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, set(rows)))


def test_all_stages_keep_clean_documents_and_mask_the_rest(spark, scratch):
    rng = random.Random(6)
    words = "the river runs past old houses and quiet fields under a wide sky".split()

    def good() -> str:
        return " ".join(rng.choices(words, k=60)) + "."

    address = " Write to ann.lee@mail.example.com today."
    rows = [(i, good() + address * (i % 10 == 1) if i % 2 else "x9 $$ !! ## " * rng.randint(1, 40), "en") for i in range(300)]
    rows += [(1000, rows[1][1], "en")]
    docs = spark.createDataFrame([(*r, "a", len(r[1])) for r in rows],
                                 "doc_id long, text string, lang string, `source.name` string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality")).where("doc_id < 300").write.parquet(
        f"{scratch}/labels.parquet")
    now = docs
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:3]:
        now = stage(spark, now, scratch)
        assert now.columns == docs.columns
        kept[name] = {r["doc_id"]: r["text"] for r in now.collect()}
    clean = {i for i, _, _ in rows if i % 2 or i >= 1000}
    assert kept["quality classifier"].keys() == clean
    assert len(kept["n-gram Jaccard join"].keys() & {1, 1000}) == 1
    assert kept["n-gram Jaccard join"].keys() | {1, 1000} == clean
    masked = kept["personal data"]
    assert masked[11] == rows[11][1].replace("ann.lee@mail.example.com", "<email>") and masked[3] == rows[3][1]

    coder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    packed = corpus_pipeline.run(spark, scratch).groupBy("doc_id").agg(F.sum("length").alias("n")).collect()
    tokens = {i: len(coder.encode(text, add_special_tokens=False).ids) + 1 for i, text in masked.items()}
    # Either of the two copies may stay in another run.
    assert sorted(r["n"] for r in packed) == sorted(tokens.values())
