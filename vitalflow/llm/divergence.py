"""How differently the sources of each language use words.

Every language has a matrix of counts, sources by terms. A source's term shares, smoothed so
that none is zero, are compared with every other source's and with the whole language's by
the chi-squared-like sum of ``(p - q)^2 / q``, in exact whole numbers.

The matrix is cut into shards of terms. In each shard a quadtree marks the quadrants that
hold counts. Pairs of sources go down the tree together: where both have an empty quadrant,
all its terms have the same known price, so only quadrants with counts are opened further.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalflow.llm.storage import stored

SCALE = 1_000_000_000
# Terms of a shard, sources of a block, and quadrant pairs opened at once: they bound a task's memory.
SHARD_TERMS = 4096
BLOCK_SOURCES = 128
OPEN_AT_ONCE = 1 << 18
# Distinct terms that a counting task holds before it hands them on.
HELD_TERMS = 1 << 20

# A-Z become lower case; every ASCII byte but letters becomes a space.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def term_counts(docs: DataFrame) -> DataFrame:
    """``(lang, source, term, n, docs)``: occurrences of each term and documents that hold it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses, docs_with, held = {}, {}, 0
        for batch in batches:
            for lang, source, text in zip(*(c.to_pylist() for c in batch.columns[:2]), batch.column(2)):
                terms = Counter(text.as_py().encode().translate(_LETTERS).split())
                n, d = uses.setdefault((lang, source), {}), docs_with.setdefault((lang, source), {})
                held -= len(n)
                for term, k in terms.items():
                    n[term] = n.get(term, 0) + k
                    d[term] = d.get(term, 0) + 1
                held += len(n)
                if held > HELD_TERMS:
                    yield from rows(uses, docs_with)
                    uses, docs_with, held = {}, {}, 0
        yield from rows(uses, docs_with)

    def rows(uses: dict, docs_with: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), n in uses.items():
            yield pa.record_batch({
                "lang": pa.repeat(lang, len(n)), "source": pa.repeat(source, len(n)),
                "term": pa.array(list(n), pa.binary()).cast(pa.string()), "n": pa.array(list(n.values()), pa.int64()),
                "docs": pa.array(list(docs_with[lang, source].values()), pa.int64())})

    # Tasks hand on sums, so one exchange by term serves this aggregate and the one over sources.
    counted = docs.mapInArrow(count, "lang string, source string, term string, n long, docs long").repartition("lang", "term")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(count: str, total: str) -> Column:
    """The smoothed share of ``count`` among ``total`` uses of ``terms`` terms, in billionths, exact at any size."""
    return F.expr(f"1 + ({SCALE}BD * cast({count} + 1 as decimal(20, 0))) div cast({total} + terms as decimal(20, 0))")


_DIVERGENCE = "((p - q) * (p - q)) div q"


def _pair_sums(key: tuple, cells: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
    """Each ordered pair of sources of two blocks, with its price summed over a shard's terms."""
    sources = sources.sort_values("place")
    names, block = sources["source"].to_numpy(), sources["block"].to_numpy()
    columns, column = np.unique(cells["column"].to_numpy(), return_inverse=True)
    known = np.isin(cells["place"].to_numpy(), sources["place"].to_numpy())
    row = np.searchsorted(sources["place"].to_numpy(), cells["place"].to_numpy()[known])
    share = np.repeat(sources["p"].to_numpy()[:, None], len(columns), axis=1)
    used = np.zeros(share.shape, dtype=bool)
    share[row, column[known]] = cells["p"].to_numpy()[known]
    used[row, column[known]] = True
    total = joint_sums(share, sources["p"].to_numpy(), used)
    a, b = np.nonzero((block == key[2])[:, None] & (block == key[3]) & ~np.eye(len(names), dtype=bool))
    return pd.DataFrame({"lang": key[0], "source": names[a], "item": names[b], "value": total[a, b]})


def joint_sums(share: np.ndarray, unused: np.ndarray, used: np.ndarray) -> np.ndarray:
    """``sum((p - q)^2 div q)`` over all columns for every ordered pair of rows.

    ``unused`` is the share that a row has in each column where ``used`` is false.
    """
    n, width = used.shape
    if not width:
        return np.zeros((n, n), dtype=np.int64)
    # Columns used by the same rows stand together, so that empty quadrants are large.
    order = np.lexsort(used)
    share, levels = share[:, order], [used[:, order]]
    while max(levels[-1].shape) > 1:
        low = levels[-1]
        low = np.pad(low, [(0, low.shape[0] % 2), (0, low.shape[1] % 2)])
        levels.append(low[::2, ::2] | low[1::2, ::2] | low[::2, 1::2] | low[1::2, 1::2])
    total = np.zeros((n, n), dtype=np.int64)
    empty = [np.zeros((level.shape[0],) * 2, dtype=np.int64) for level in levels]
    step = np.array(np.meshgrid([0, 1], [0, 1], [0, 1])).reshape(3, 1, 8)
    todo = [(len(levels) - 1, np.zeros((3, 1), dtype=np.int64))]
    while todo:
        depth, quads = todo.pop()
        a, b, c = quads
        level = levels[depth]
        some = level[a, c] | level[b, c]
        blank = quads[:, ~some]
        np.add.at(empty[depth], (blank[0], blank[1]), np.minimum((blank[2] + 1) << depth, width) - (blank[2] << depth))
        a, b, c = quads = quads[:, some]
        if depth == 0:
            p, q = share[a, c], share[b, c]
            np.add.at(total, (a, b), (p - q) ** 2 // q)
            continue
        rows, columns = levels[depth - 1].shape
        for at in range(0, len(a), OPEN_AT_ONCE):
            below = (2 * quads[:, at:at + OPEN_AT_ONCE, None] + step).reshape(3, -1)
            todo.append((depth - 1, below[:, (below[0] < rows) & (below[1] < rows) & (below[2] < columns)]))
    row = np.arange(n)
    blanks = sum(e[np.ix_(row >> depth, row >> depth)] for depth, e in enumerate(empty))
    p, q = unused[:, None], unused[None, :]
    return total + blanks * ((p - q) ** 2 // q)


def source_divergence(docs: DataFrame, min_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """``(lang, source, part, item, value, rank)`` for every source of every language.

    Rows of part ``pair`` rank the language's other sources by how far the source's words are
    from theirs; rows of part ``term`` rank up to ``top_terms`` terms that the source uses more
    than its language does. Terms are runs of letters (any character beyond ASCII counts as
    one) found in at least ``min_docs`` documents of the language; only A-Z are lower-cased.
    Null texts, languages and sources count as empty ones. Repeated rows count each time. A
    source without terms still takes part in pairs; without documents there are no rows. Ties
    go to the smaller item. Columns other than ``text``, ``lang`` and ``source`` are ignored.
    """
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    kept = (term_counts(docs).groupBy("lang", "term")
            # At most one entry per source.
            .agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n"),
                 F.collect_list(F.struct("source", "n")).alias("uses"))
            .where(F.col("docs") >= min_docs).drop("docs"))
    kept = stored(kept.withColumn("column", F.monotonically_increasing_id()), "kept-terms")
    uses = kept.select("lang", "term", "column", "lang_n", F.explode("uses").alias("use")).select(
        "lang", "term", "column", "lang_n", "use.source", "use.n")

    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    groups = (docs.select("lang", "source").distinct()
              .join(uses.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
              .join(langs, "lang", "left").na.fill(0, ["total", "terms", "lang_total"])
              .withColumn("place", place).withColumn("block", F.floor(F.col("place") / BLOCK_SOURCES))
              .withColumn("blocks", F.max("block").over(Window.partitionBy("lang")) + 1)
              .withColumn("shards", F.ceil(F.greatest("terms", F.lit(1)) / SHARD_TERMS)))
    groups = stored(groups, "sources")
    shares = uses.join(groups, ["lang", "source"]).withColumn("p", _share("n", "total"))

    over = (shares.withColumn("q", _share("lang_n", "lang_total")).where("p > q")
            .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr(_DIVERGENCE).alias("value")))
    shard = F.pmod(F.xxhash64("column"), "shards").alias("shard")
    every = [F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias(c) for c in ("block_a", "block_b")]
    key = ["lang", "shard", "block_a", "block_b"]
    cells = (shares.select("lang", shard, "column", "place", "p", "blocks", every[0])
             .select("lang", "shard", "column", "place", "p", "block_a", every[1]))
    sources = (groups.withColumn("p", F.when(F.col("terms") > 0, _share("0", "total")).otherwise(1))
               .select("lang", "source", "place", "p", "block", "blocks", "shards", every[0])
               .select("*", every[1]).where("block in (block_a, block_b)")
               .select("*", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard"))
               .select(*key, "source", "place", "p", "block")
               .toDF(*key, "source", "place", "p", "block"))  # columns of its own, as both sides come from ``groups``
    pairs = (cells.groupBy(*key).cogroup(sources.groupBy(*key))
             .applyInPandas(_pair_sums, "lang string, source string, item string, value long")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
             .select("lang", "source", F.lit("pair").alias("part"), "item", "value"))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).unionAll(over.withColumn("rank", rank).where(F.col("rank") <= top_terms))
