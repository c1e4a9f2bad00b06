"""From raw documents to packed training sequences, stage by stage.

Each stage takes what the one before kept, as a stored Parquet table, and its decisions
take effect: rejected documents go, one document of each near-duplicate group stays,
personal data is masked, and what remains is packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalflow.llm.jaccard_join import near_duplicate_groups
from vitalflow.llm.pii import find_personal_data, learnt_patterns, masked
from vitalflow.llm.queries import QUALITY_THRESHOLD, pack_documents, quality_model
from vitalflow.llm.storage import all_columns, stored
from vitalflow.session import work_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts. ``sf_dir`` holds the labels it learns from."""
    score = quality_model(spark, docs, sf_dir).score(F.col("text"))
    return docs.where(score >= QUALITY_THRESHOLD)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near duplicates, whatever its id: also null and repeated ids take part."""
    # Stored, so that each row has the same key in every pass.
    keyed = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "keyed-documents")
    first = near_duplicate_groups(keyed, id_col="_row").where("doc_id = component_id").select(F.col("doc_id").alias("_row"))
    return keyed.join(first, "_row", "left_semi").select(all_columns(docs))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document, with personal data replaced by its kind; ``n_chars`` follows the new text."""
    found = find_personal_data(docs, learnt_patterns(docs))
    text = masked(F.col("text"), F.col("all_spans"))
    return (found.withColumn("text", text)
            .withColumn("n_chars", F.coalesce(F.length("text").cast("long"), F.col("n_chars"))).select(all_columns(docs)))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The places of all documents' tokens in sequences of 1024."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("personal data", mask_personal_data),
    ("best-fit packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents below ``sf_dir``; returns the last stage's table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
