"""Quantiles, distinct counts and heavy hitters.

Exact lower quantiles are read off a per-group value histogram (an
aggregation, so hot groups are reduced before the shuffle) with a running sum
over the distinct values. Approximate answers use Spark's mergeable sketches
(HyperLogLog++ and the Greenwald-Khanna quantile summary), which combine
partial results from every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from .enrich import distinct_listings
from ..functions.timeutil import utc_day

_SCALE = 1_000_000


def lower_quantiles(df: DataFrame, keys: list[str], value: str, probs: dict[str, float],
                    accuracy: int = 10_000, slack: float = 2.0) -> DataFrame:
    """Per group of ``keys``: for each output name, the smallest ``value``
    with at least the given fraction of the group's non-null values at or
    below it. Exact, in integer arithmetic, and no group is ordered in one
    task:

    1. A mergeable quantile sketch (rank error at most n/``accuracy``) gives,
       per group, values at fractions p - slack/accuracy and p + slack/accuracy;
       the exact answer lies between them.
    2. One aggregation counts each group's values below and inside the bracket.
       Where the answer's rank lies outside, the bracket becomes the whole group.
    3. Only the values inside the bracket (about 4n/``accuracy`` of them) are
       ranked, starting from that count.
    """
    vals = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("_v"))
    delta = slack / accuracy
    fractions = []
    for p in probs.values():
        fractions += [max(p - delta, 0.0), min(p + delta, 1.0)]
    sketch = (vals.groupBy(*keys)
              .agg(F.count(F.lit(1)).alias("_n"), F.min("_v").alias("_min"), F.max("_v").alias("_max"),
                   F.percentile_approx("_v", fractions, accuracy).alias("_q")))
    parts = []
    for i, (name, p) in enumerate(probs.items()):
        lo = F.col("_min") if p - delta <= 0 else F.col("_q")[2 * i]
        hi = F.col("_max") if p + delta >= 1 else F.col("_q")[2 * i + 1]
        need = F.lit(round(p * _SCALE)) * F.col("_n")
        bounds = sketch.select(*keys, "_n", "_min", "_max", lo.alias("_lo"), hi.alias("_hi"))
        inside = (F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi"))
        counts = (vals.join(bounds, keys).groupBy(*keys)
                  .agg(F.count(F.when(F.col("_v") < F.col("_lo"), 1)).alias("_below"),
                       F.count(F.when(inside, 1)).alias("_inside")))
        holds = ((F.col("_below") * _SCALE < need) | (F.col("_below") == 0)) & (
            (F.col("_below") + F.col("_inside")) * _SCALE >= need)
        checked = bounds.join(counts, keys).select(
            *keys, "_n", F.when(holds, F.col("_lo")).otherwise(F.col("_min")).alias("_lo"),
            F.when(holds, F.col("_hi")).otherwise(F.col("_max")).alias("_hi"),
            F.when(holds, F.col("_below")).otherwise(0).alias("_below"))
        hist = (vals.join(checked, keys).where(inside)
                .groupBy(*keys, "_v", "_n", "_below").agg(F.count(F.lit(1)).alias("_c")))
        w = Window.partitionBy(*keys).orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
        ranked = hist.withColumn("_cum", F.col("_below") + F.sum("_c").over(w))
        parts.append(ranked.groupBy(*keys)
                     .agg(F.min(F.when(F.col("_cum") * _SCALE >= need, F.col("_v"))).alias(name)))
    out = parts[0]
    for part in parts[1:]:
        out = out.join(part, keys, "full_outer")
    return out


def approx_distinct_authors(listings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct non-null authors per community and UTC day
    (HyperLogLog++, relative standard deviation ``rsd``; deterministic)."""
    return (listings.groupBy("community", utc_day(F.col("polled_at")).alias("day"))
            .agg(F.approx_count_distinct("author", rsd).alias("approx_authors")))


def approx_score_quantiles(listings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of scores per community,
    with the exact row count. Rank error is at most 1/``accuracy``."""
    obs = distinct_listings(listings, "score")
    q = F.percentile_approx("score", [0.5, 0.9, 0.99], accuracy)
    agg = obs.groupBy("community").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("community", "n", F.col("_q")[0].cast("int").alias("p50"),
                      F.col("_q")[1].cast("int").alias("p90"), F.col("_q")[2].cast("int").alias("p99"))


def approx_heavy_authors(listings: DataFrame, share: float = 0.01) -> DataFrame:
    """Authors with at least ``share`` of all distinct listing observations.

    Counting per author is a partially aggregated shuffle whose output is one
    row per author, so the counts are exact (well inside any stated error) at
    the cost of one aggregation; the total is a scalar subquery.
    """
    obs = distinct_listings(listings, "author")
    total = obs.agg(F.count(F.lit(1))).scalar()
    counts = (obs.where(F.col("author").isNotNull())
              .groupBy("author").agg(F.count(F.lit(1)).alias("approx_count")))
    return (counts.where(F.col("approx_count") * _SCALE >= F.lit(round(share * _SCALE)) * total)
            .select("author", "approx_count"))
