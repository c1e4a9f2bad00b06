"""Approximate nearest neighbours by a hierarchical k-means tree.

A tree of k-means centres is fitted on a bounded sample; every vector is then filed
under a leaf. A query walks the tree best bin first: a priority queue holds the nodes
seen so far, and the most promising one is opened next. How many leaves a query visits
is calibrated: it is widened until the neighbours of trial queries, found by comparing
them with all vectors, are reached to the wanted share.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from heapq import heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalflow.llm.storage import stored

# The tree is fitted on at most this many vectors, and has leaves of about LEAF_SAMPLE of them.
SAMPLE = 20_000
LEAF_SAMPLE = 50
BRANCHES = 16
TRIAL_QUERIES = 256
# Vectors of a leaf are compared in blocks of about this many rows.
BLOCK_ROWS = 4_000


@dataclass
class VectorTree:
    """Centres of all nodes, each node's children, and each leaf's number (-1: not a leaf)."""

    centres: np.ndarray
    children: list[list[int]] = field(default_factory=list)
    leaf: list[int] = field(default_factory=list)

    @property
    def leaves(self) -> int:
        return max(self.leaf) + 1

    def file(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector: the nearest centre is followed at every node."""
        at = np.zeros(len(vectors), dtype=np.int64)
        moving = np.arange(len(vectors))
        while len(moving):
            for node in np.unique(at[moving]):
                own, below = moving[at[moving] == node], self.children[node]
                if below:
                    at[own] = np.array(below)[_nearest(vectors[own], self.centres[below])]
            moving = moving[[bool(self.children[node]) for node in at[moving]]]
        return np.array(self.leaf)[at]

    def visit(self, query: np.ndarray, leaves: int, sizes: np.ndarray | None = None, rows: int = 0) -> list[int]:
        """The first ``leaves`` leaves, best bin first, and more until they hold ``rows`` rows by ``sizes``."""
        promise, queue, found, held = self.centres @ query, [(0.0, 0)], [], 0
        while queue and (len(found) < leaves or held < rows):
            _, node = heappop(queue)
            if self.leaf[node] >= 0:
                found.append(self.leaf[node])
                held += 0 if sizes is None else sizes[self.leaf[node]]
            for child in self.children[node]:
                heappush(queue, (-promise[child], child))
        return found


def _nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres ** 2).sum(axis=1) - 2 * vectors @ centres.T, axis=1)


def fit_tree(sample: np.ndarray, seed: int = 7) -> VectorTree:
    """Split ``sample`` by k-means again and again, down to leaves of ``LEAF_SAMPLE`` vectors."""
    rng, centres = np.random.default_rng(seed), [sample.mean(axis=0)]
    tree = VectorTree(np.zeros(0), [[]], [-1])
    waiting = [(0, sample)]
    while waiting:
        node, rows = waiting.pop()
        distinct = np.unique(rows, axis=0) if len(rows) > LEAF_SAMPLE else rows[:1]
        if len(distinct) < 2:
            tree.leaf[node] = tree.leaves
            continue
        own = distinct[rng.choice(len(distinct), min(BRANCHES, -(-len(rows) // LEAF_SAMPLE), len(distinct)), replace=False)]
        for _ in range(10):
            part = _nearest(rows, own)
            own = np.stack([rows[part == k].mean(axis=0) if (part == k).any() else own[k] for k in range(len(own))])
        part = _nearest(rows, own)
        for k in np.unique(part):
            if (part == k).all():  # nothing was split off
                tree.leaf[node] = tree.leaves
                break
            tree.children[node].append(len(centres))
            waiting.append((len(centres), rows[part == k]))
            centres.append(own[k])
            tree.children.append([])
            tree.leaf.append(-1)
    tree.centres = np.stack(centres)
    return tree


def usable_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``(vec_id, vector)`` without vectors that are null, zero or hold null or non-finite numbers."""
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (rows.select(F.col(id_col).cast("long").alias("vec_id"), vector.alias("vector"))
            .where(F.col("vector").isNotNull() & finite & F.exists("vector", lambda x: x != 0)))


def _matrix(column: pa.Array | pd.Series) -> np.ndarray:
    if isinstance(column, pd.Series):
        return np.stack(column.to_numpy())
    return column.flatten().to_numpy().reshape(len(column), -1)


def _best(queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, own: np.ndarray, k: int):
    """Query number, row number and score of each query's ``k`` nearest rows but its own, ties to smaller ids."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    for q, query in enumerate(queries):
        # Summed alike for every row, so equal vectors get equal scores.
        scores = np.einsum("vd,d->v", vectors, query)
        scores[ids == own[q]] = -np.inf
        top = np.argsort(-scores, kind="stable")[:k]
        top = top[scores[top] > -np.inf]
        yield q, order[top], scores[top]


def nearest_neighbours(rows: DataFrame, is_query: Column, k: int = 20, recall: float = 0.97, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` largest inner products found for each query row.

    Candidates are all usable rows but the query's own. ``is_query`` is a condition on
    ``vec_id``. ``recall`` is the share of true neighbours that trial queries must reach.
    All vectors must have one length. An empty table gives no rows.
    """
    schema = "query_id long, rank int, vec_id long, score double"
    spark = rows.sparkSession
    rows = usable_vectors(rows, id_col, vector_col)
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toPandas()
    if sample.empty:
        return spark.createDataFrame([], schema)
    tree = spark.sparkContext.broadcast(fit_tree(_matrix(sample["vector"])))

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield pa.record_batch({"vec_id": batch.column(0), "vector": batch.column(1),
                                       "leaf": tree.value.file(_matrix(batch.column(1)))})

    filed = stored(rows.mapInArrow(file, "vec_id long, vector array<double>, leaf long"), "filed-vectors")
    visits = _calibrated_visits(filed, tree, k, recall)
    sizes = np.zeros(tree.value.leaves, dtype=np.int64)
    for leaf, n in filed.groupBy("leaf").count().collect():
        sizes[leaf] = n
    # Rows of the query's own id are no candidates.
    own_rows = filed.where(is_query).groupBy("vec_id").count().agg(F.max("count")).first()[0] or 0

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = [tree.value.visit(query, visits, sizes, k + own_rows) for query in (_matrix(batch.column(1)) if len(batch) else [])]
            yield pa.record_batch({"query_id": batch.column(0), "query": batch.column(1),
                                   "leaves": pa.array(leaves, pa.list_(pa.int64()))})

    blocks = filed.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    vectors = (filed.join(F.broadcast(blocks), "leaf")
               .withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int")))
    queries = (filed.where(is_query).select("vec_id", "vector")
               .mapInArrow(walk, "query_id long, query array<double>, leaves array<long>")
               .select("query_id", "query", F.explode("leaves").alias("leaf")).join(F.broadcast(blocks), "leaf")
               .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []})]
        if len(left) and len(right):
            ids, own = right["vec_id"].to_numpy(), left["query_id"].to_numpy()
            found += [pd.DataFrame({"query_id": own[q], "vec_id": ids[at], "score": scores})
                      for q, at, scores in _best(_matrix(left["query"]), ids, _matrix(right["vector"]), own, k)]
        return pd.concat(found).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})

    near = (queries.select("leaf", "block", "query_id", "query").groupBy("leaf", "block")
            .cogroup(vectors.select("leaf", "block", "vec_id", "vector").groupBy("leaf", "block"))
            .applyInPandas(compare, "query_id long, vec_id long, score double"))
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (near.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _calibrated_visits(filed: DataFrame, tree, k: int, recall: float) -> int:
    """How many leaves a query must visit for trial queries to reach ``recall`` of their true neighbours."""
    trials = filed.orderBy(F.xxhash64("vec_id", F.lit(1)), "vec_id").limit(TRIAL_QUERIES).select("vec_id", "vector").toPandas()
    own, queries = trials["vec_id"].to_numpy(), _matrix(trials["vector"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK_ROWS):
                some = batch.slice(start, BLOCK_ROWS)
                leaves = some.column(2).to_numpy()
                for q, at, scores in _best(queries, some.column(0).to_numpy(), _matrix(some.column(1)), own, k):
                    yield pa.record_batch({"query": np.full(len(at), q), "leaf": leaves[at], "score": scores})

    best = Window.partitionBy("query").orderBy(F.desc("score"))
    true = (filed.mapInArrow(compare, "query long, leaf long, score double")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).toPandas())
    orders = [np.argsort(tree.value.visit(query, tree.value.leaves)) for query in queries]
    needed = np.sort([orders[q][leaf] + 1 for q, leaf in zip(true["query"], true["leaf"])])
    return int(needed[min(int(np.ceil(recall * len(needed))), len(needed)) - 1]) if len(needed) else 1
