"""One job per corpus operator: each takes a session and the folder of the input tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalflow.llm.byte_bpe import decode, encode, load_ranks
from vitalflow.llm.divergence import source_divergence
from vitalflow.llm.imatch import fingerprints_with_edits
from vitalflow.llm.importance import resample
from vitalflow.llm.interpolated_lm import score_texts
from vitalflow.llm.jaccard_join import near_duplicate_groups
from vitalflow.llm.kernel_quality import QualityModel, fit_quality
from vitalflow.llm.packing import packed_documents
from vitalflow.llm.pii import KINDS, counted, find_personal_data, learnt_patterns, listed
from vitalflow.llm.repeated_passages import remove_repeated_passages
from vitalflow.llm.url_filter import judge, labelled_urls, train
from vitalflow.llm.vector_tree import nearest_neighbours
from vitalflow.llm.warc import read_archives, resolve_revisits, write_archives
from vitalflow.session import work_dir

# Verdict, host and path: the crawl's standing rules.
URL_RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"),
             ("allow", "org", "/fr/")]

# Documents of at least this probability of good quality are kept.
QUALITY_THRESHOLD = 0.7


def _remainder(n: int) -> Column:
    """Deals documents into ``n`` parts, the same in every run; one of them is held out of training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n


def _tokenizer(folder: str | None, name: str) -> str:
    """A vocabulary file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of near duplicates: 5-word shingles, at least 75 per cent alike."""
    return near_duplicate_groups(_table(spark, tables_dir, "documents"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint, and how near it is to an edited copy's and to the next document's."""
    return fingerprints_with_edits(_table(spark, tables_dir, "documents"))


def tokenised_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Each document's number of tokens, with digests of its ids and of the bytes they decode to."""
    ranks = load_ranks(spark, _tokenizer(tokenizer_dir, "byte_bpe_multi_50k.tiktoken"))
    return decode(encode(_table(spark, tables_dir, "documents"), ranks), ranks).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The place of every document's tokens in training sequences of 1024 tokens."""
    return pack_documents(_table(spark, tables_dir, "documents"), tokenizer_dir)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    ranks = load_ranks(docs.sparkSession, _tokenizer(tokenizer_dir, "byte_bpe_50k.tiktoken"))
    return packed_documents(docs, ranks, {"<|endoftext|>": 50256}, end_id=2, capacity=1024)


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to crawl each page's URL, by rule or by classifier."""
    return judge(_table(spark, tables_dir, "pages"), URL_RULES, train(labelled_urls(spark)))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's record in deduplicated web archives, as read back from the files."""
    path = work_dir(spark, "archives")
    write_archives(resolve_revisits(_table(spark, tables_dir, "pages")), path)
    return read_archives(spark, path)


def quality_model(spark: SparkSession, docs: DataFrame, tables_dir: str) -> QualityModel:
    """The quality model, learnt from the labelled documents that aren't held out."""
    labels = _table(spark, tables_dir, "labels").where(_remainder(4) != 2)
    return fit_quality(docs, labels)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's probability of good quality, and whether it passes at 0.7."""
    docs = _table(spark, tables_dir, "documents")
    score = quality_model(spark, docs, tables_dir).score(F.col("text"))
    return (docs.select("doc_id", (_remainder(4) == 2).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by inner product."""
    return nearest_neighbours(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def document_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's log10 probability under a model learnt from those that aren't held out."""
    docs = _table(spark, tables_dir, "documents")
    scored = score_texts(docs.select("doc_id", "text", (_remainder(7) != 2).alias("learn")))
    return scored.select("doc_id", (_remainder(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The places of personal data in each document, and how many there are of each kind."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_personal_data(docs, learnt_patterns(docs)).select("doc_id", "base_spans", "all_spans")
    counts = [counted(F.col("base_spans"), k).alias(f"n_{kind}") for k, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("base_spans")), 256).alias("base_sha256"),
                        listed(F.col("all_spans")).alias("spans"))


def source_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each source's words are from those of its language's other sources, and which terms it overuses."""
    return source_divergence(_table(spark, tables_dir, "documents"))


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quarter of the longer documents, drawn by their likeness to the benchmark texts."""
    return resample(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def deduplicated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's words outside passages of 35 words that occur more than once, as a digest."""
    return remove_repeated_passages(_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
