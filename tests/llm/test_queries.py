"""The corpus jobs as they are run: one row per document, the columns promised, and which documents are held out."""

from __future__ import annotations

import zlib

import pandas as pd
import pytest

from vitalflow.llm import queries


@pytest.fixture(scope="module")
def ids(odd_dir):
    return sorted(pd.read_parquet(f"{odd_dir}/documents.parquet", columns=["doc_id"])["doc_id"])


def remainder(doc_id: int, n: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % n


def test_quality_of_every_document(spark, odd_dir, ids):
    found = queries.document_quality(spark, odd_dir).toPandas()
    assert list(found.columns) == ["doc_id", "held_out", "score", "predicted"]
    assert sorted(found["doc_id"]) == ids and found["score"].between(0, 1).all()
    assert [remainder(d, 4) == 2 for d in found["doc_id"]] == found["held_out"].tolist()
    assert (found["predicted"] == (found["score"] >= 0.7)).all()


def test_probability_of_every_document(spark, odd_dir, ids):
    found = queries.document_probabilities(spark, odd_dir).toPandas()
    assert sorted(found["doc_id"]) == ids
    assert [remainder(d, 7) == 2 for d in found["doc_id"]] == found["held_out"].tolist()
    assert set(found["train_tokens"]) == {found.loc[~found["held_out"], "n_tokens"].sum()}
    assert (found["n_known"] <= found["n_tokens"]).all() and (found["score"] < 0).all()


def test_packed_sequences_hold_every_document_without_gaps(spark, odd_dir, ids):
    found = queries.packed_sequences(spark, odd_dir).toPandas()
    assert sorted(set(found["doc_id"])) == sorted(set(ids))
    for _, pieces in found.sort_values("offset").groupby("sequence_id"):
        ends = (pieces["offset"] + pieces["length"]).tolist()
        assert pieces["offset"].tolist() == [0, *ends[:-1]] and ends[-1] <= 1024
    for _, pieces in found.sort_values("piece").groupby("doc_id"):
        assert pieces["start"].tolist() == [0, *pieces["length"].cumsum().tolist()[:-1]]


def test_places_of_personal_data(spark, odd_dir, ids):
    found = queries.personal_data(spark, odd_dir).toPandas()
    assert sorted(found["doc_id"]) == ids
    kinds = {kind: found["spans"].str.count(f"{kind}:") for kind in ("email", "ip", "card", "phone")}
    assert all((n >= found[f"n_{kind}"]).all() for kind, n in kinds.items())
