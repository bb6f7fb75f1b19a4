"""Exact nearest-rank percentiles per group, computed without gathering a group.

The q-th percentile of a group of n values is the smallest value v such that
at least q% of the values are <= v, i.e. the value of rank ceil(q * n / 100).
Sorting a whole group in one task does not scale when one group holds a
third of the rows, so the rank is found in two passes:

1. Values are counted per group in logarithmic buckets (64 per doubling).
   The histogram is small, so running counts over it locate the bucket that
   holds each wanted rank.
2. Only values of those buckets are counted per distinct value, and running
   counts within the bucket give the exact value of the rank.

Both passes are aggregates with map-side combine; the windows run over
histogram buckets and over the distinct values of one narrow bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

_PER_DOUBLING = 64
_ZERO_BUCKET = -1_000_000
_NEGATIVE_BASE = -2_000_000


def _bucket(v: Column) -> Column:
    """Monotone bucket number of ``v``: equal or larger values never get a lower bucket."""
    pos = F.floor(F.log2(v) * _PER_DOUBLING)
    neg = F.lit(_NEGATIVE_BASE) - F.floor(F.log2(-v) * _PER_DOUBLING)
    return F.when(v > 0, pos).when(v == 0, F.lit(_ZERO_BUCKET)).otherwise(neg).cast("long")


def exact_percentiles(df: DataFrame, keys: Sequence[str], value: str,
                      percents: Sequence[int]) -> DataFrame:
    """Nearest-rank percentiles of ``value`` per ``keys`` group (NULL values ignored).

    ``percents`` are whole percents such as ``(50, 90, 99)``. Returns
    ``*keys, n`` and one column ``p<q>`` per percent, holding observed values.
    """
    keys = list(keys)
    base = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("_v"))
    base = base.withColumn("_b", _bucket(F.col("_v")))
    hist = base.groupBy(*keys, "_b").agg(F.count("*").alias("_c"))
    running = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*keys)
    cum = hist.select(
        *keys, "_b", "_c",
        F.sum("_c").over(running).alias("_cum"),
        F.sum("_c").over(whole).alias("_n"),
    )
    wanted = F.explode(F.array(*[F.lit(q) for q in percents])).alias("_q")
    targets = (
        cum.select("*", wanted)
        .withColumn("_rank", F.expr("(_n * _q + 99) div 100"))
        .where((F.col("_cum") - F.col("_c") < F.col("_rank")) & (F.col("_rank") <= F.col("_cum")))
        .select(*keys, "_b", "_q", "_n", (F.col("_rank") - (F.col("_cum") - F.col("_c"))).alias("_r"))
    )
    inside = (
        base.join(targets.select(*keys, "_b").distinct(), [*keys, "_b"], "left_semi")
        .groupBy(*keys, "_b", "_v")
        .agg(F.count("*").alias("_vc"))
    )
    in_bucket = Window.partitionBy(*keys, "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = inside.select(*keys, "_b", "_v", F.sum("_vc").over(in_bucket).alias("_vcum"),
                           (F.sum("_vc").over(in_bucket) - F.col("_vc")).alias("_vprev"))
    picked = (
        targets.join(ranked, [*keys, "_b"])
        .where((F.col("_vprev") < F.col("_r")) & (F.col("_r") <= F.col("_vcum")))
        .select(*keys, "_q", "_n", "_v")
    )
    return picked.groupBy(*keys).agg(
        F.max("_n").alias("n"),
        *[F.max(F.when(F.col("_q") == q, F.col("_v"))).alias(f"p{q}") for q in percents],
    )
