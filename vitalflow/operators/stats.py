"""Descriptive statistics over long ``(group..., value)`` tables.

Exact quantiles over a pooled population cannot use Spark's ``percentile``
aggregate: its final merge holds every distinct value of a group in one task.
``exact_quantiles`` instead brackets each wanted order statistic with
``percentile_approx`` (rank error at most ``n / accuracy``) and then counts, in
one aggregate, the values inside the brackets, about ``8 n / accuracy`` distinct
ones at most, and how many lie between them. A bracket that misses its value is
widened and tried again.
Quantiles interpolate linearly between order statistics at ``p * (count - 1)``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from vitalflow.session import checkpointed

DEFAULT_ACCURACY = 10000


def _in_group(row: Row, groups: list[str]) -> Column:
    same = F.lit(True)
    for g in groups:
        same = same & F.col(g).eqNullSafe(F.lit(row[g]))
    return same


def _ranks(n: int, p: float) -> tuple[int, int, float]:
    """The two 0-based ranks that quantile ``p`` of ``n`` values lies between, and its place between them."""
    place = p * (n - 1)
    return math.floor(place), math.ceil(place), place - math.floor(place)


def _values_at_ranks(vals: DataFrame, brackets: list[tuple[Row, list[float], list[float]]], groups: list[str],
                     probs: list[float]) -> dict[tuple, float]:
    """The values at the wanted ranks of each group, where they lie inside its brackets.

    One aggregate counts every value inside a bracket and, as one value each, the runs of
    values between brackets; running sums of these counts are the ranks.
    """
    v = F.col("v")
    held, between, wanted = F.lit(None).cast("double"), F.lit(None).cast("boolean"), F.lit(None).cast("array<bigint>")
    for row, lows, highs in brackets:
        inside = F.lit(False)
        for low, high in zip(lows, highs):
            inside = inside | v.between(low, high)
        below = F.greatest(F.lit(-math.inf), *(F.when(v > high, F.lit(high)) for high in highs))
        here = _in_group(row, groups)
        held = F.when(here, F.when(inside, v).otherwise(below)).otherwise(held)
        between = F.when(here, ~inside).otherwise(between)
        ranks = sorted({r for p in probs for r in _ranks(row["n"], p)[:2]})
        wanted = F.when(here, F.array(*(F.lit(r).cast("bigint") for r in ranks))).otherwise(wanted)
    counted = (vals.where("v is not null").select(*groups, held.alias("held"), between.alias("between"))
               .where("held is not null")
               .groupBy(*groups, "held", "between").agg(F.count(F.lit(1)).alias("c")))
    running = F.sum("c").over(Window.partitionBy(*groups).orderBy("held", "between"))
    hits = (counted.withColumn("end", running).where(~F.col("between"))
            .withColumn("hit", F.filter(wanted, lambda r: (r < F.col("end")) & (r >= F.col("end") - F.col("c"))))
            .where(F.size("hit") > 0))
    return {(*(h[g] for g in groups), r): h["held"] for h in hits.collect() for r in h["hit"]}


def quantile_rows(vals: DataFrame, groups: list[str], probs: list[float], accuracy: int = DEFAULT_ACCURACY,
                  also: tuple[Column, ...] = ()) -> list[tuple[Row, list[float | None]]]:
    """Per group of ``vals(groups..., v)``: its count ``n`` of values, further aggregates, and exact quantiles.

    Two passes, unless a bracket misses its value: approximate quantiles, then exact counts.
    """
    width, found, known = 3.0 / accuracy, {}, {}
    rows = None
    while rows is None or len(found) < len(known):
        bounds = [max(0.0, p - width) for p in probs] + [min(1.0, p + width) for p in probs]
        now = vals.groupBy(*groups).agg(F.count("v").alias("n"), F.percentile_approx("v", bounds, accuracy).alias("_near"),
                                        *(() if rows else also)).collect()
        rows = rows or now
        known = {tuple(r[g] for g in groups): r for r in rows if r["n"]}
        open_ = [(r, r["_near"][:len(probs)], r["_near"][len(probs):]) for r in now
                 if r["n"] and tuple(r[g] for g in groups) not in found]
        at = _values_at_ranks(vals, open_, groups, probs) if open_ else {}
        for row, *_ in open_:
            key = tuple(row[g] for g in groups)
            places = [_ranks(row["n"], p) for p in probs]
            if all((*key, r) in at for low, high, _ in places for r in (low, high)):
                found[key] = [at[*key, low] + part * (at[*key, high] - at[*key, low]) for low, high, part in places]
        width *= 2
    return [(r, found.get(tuple(r[g] for g in groups), [None] * len(probs))) for r in rows]


def exact_quantiles(long: DataFrame, groups: list[str], value: str, probs: list[float],
                    accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Exact interpolated quantiles per group: ``(groups..., n, p, q)``, with ``n`` values each; null without any.

    Meant for a small number of groups; for many small groups use ``F.percentile`` in a
    ``groupBy`` instead. The values are checkpointed once, as two passes read them.
    """
    vals = checkpointed(long.select(*groups, F.col(value).cast("double").alias("v")))
    rows = [(*(r[g] for g in groups), r["n"], p, q) for r, qs in quantile_rows(vals, groups, probs, accuracy)
            for p, q in zip(probs, qs)]
    fields = [StructField(g, vals.schema[g].dataType) for g in groups]
    return long.sparkSession.createDataFrame(rows, StructType([
        *fields, StructField("n", LongType()), StructField("p", DoubleType()), StructField("q", DoubleType())]))


def describe_long(long: DataFrame, groups: list[str], value: str, exact: bool = True,
                  accuracy: int = DEFAULT_ACCURACY, pooled: bool = True) -> DataFrame:
    """count, mean, std (sample), min, q25, q50, q75, max per group.

    ``pooled`` groups (few, large) get distributed exact quantiles; otherwise the
    quantiles come from ``percentile`` per group, suitable for many groups each
    bounded in size (one subject's days). ``exact=False`` uses approximate
    quantiles with rank error at most ``1 / accuracy``.
    """
    quartiles = [0.25, 0.5, 0.75]
    names = ["count", "mean", "std", "min", "q25", "q50", "q75", "max"]

    def aggregates(v: Column) -> list[Column]:
        return [F.avg(v).alias("mean"), F.when(F.count(v) >= 2, F.stddev_samp(v)).alias("std"),
                F.min(v).alias("min"), F.max(v).alias("max")]

    if exact and pooled:
        vals = checkpointed(long.select(*groups, F.col(value).cast("double").alias("v")))
        rows = [(*(r[g] for g in groups), r["n"], r["mean"], r["std"], r["min"], *qs, r["max"])
                for r, qs in quantile_rows(vals, groups, quartiles, accuracy, tuple(aggregates(F.col("v"))))]
        return long.sparkSession.createDataFrame(rows, StructType([
            *(StructField(g, vals.schema[g].dataType) for g in groups), StructField("count", LongType()),
            *(StructField(name, DoubleType()) for name in names[1:])]))
    v = F.col(value)
    near = F.percentile(v, quartiles) if exact else F.percentile_approx(v, quartiles, accuracy)
    base = long.groupBy(*groups).agg(F.count(v).alias("count"), *aggregates(v), near.alias("qs"))
    return base.withColumns({f"q{int(100 * p)}": F.col("qs")[i] for i, p in enumerate(quartiles)}).select(*groups, *names)


def pearson(a: Column, b: Column) -> tuple[Column, Column]:
    """(pairs, r) over rows where both sides are non-null; r null below two pairs or for a constant side."""
    both = a.isNotNull() & b.isNotNull()
    x = F.when(both, a)
    y = F.when(both, b)
    pairs = F.count(x)
    sxy = F.regr_sxy(y, x)
    sxx = F.regr_sxx(y, x)
    syy = F.regr_syy(y, x)
    r = F.when((pairs >= 2) & (sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))
    return pairs, r


def correlation_long(df: DataFrame, metrics: list[str], groups: list[str]) -> DataFrame:
    """All ordered metric pairs, diagonal included, in long form: ``(groups..., metric_a, metric_b, pairs, r)``.

    One aggregate computes every pair; the symmetric half is mirrored, so
    ``r(a, b) = r(b, a)`` holds exactly.
    """
    aggs = []
    names = []
    for i, a in enumerate(metrics):
        for b in metrics[i:]:
            pairs, r = pearson(F.col(a), F.col(b))
            tag = f"{a}__{b}"
            names.append((a, b, tag))
            aggs += [pairs.alias(f"{tag}__pairs"), r.alias(f"{tag}__r")]
    wide = df.groupBy(*groups).agg(*aggs) if groups else df.agg(*aggs)
    entries = []
    for a, b, tag in names:
        for x, y in ((a, b), (b, a)) if a != b else ((a, b),):
            entries.append(F.struct(
                F.lit(x).alias("metric_a"), F.lit(y).alias("metric_b"),
                F.col(f"{tag}__pairs").cast("bigint").alias("pairs"),
                F.col(f"{tag}__r").alias("r")))
    return wide.select(*groups, F.explode(F.array(*entries)).alias("e")).select(*groups, "e.*")
