"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalflow.session import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``links(a, b)``; a component is named by its smallest id.

    Each round attaches every id's larger neighbours, then its smaller ones, to the
    smallest id it knows of, so long chains fold up in a logarithmic number of
    rounds. Self-links and repeated links do no harm; no links give no rows.
    """
    links = checkpointed(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                         .where("a <> b").distinct())
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a")
        links = checkpointed(
            small.select("a", F.col("low").alias("b"))
            .union(small.select(F.greatest("b", "low").alias("a"), F.least("b", "low").alias("b")))
            .where("a <> b").distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())
