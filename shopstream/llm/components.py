"""Connected components of a large graph, by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.shared import written


def _star(pairs: DataFrame) -> DataFrame:
    """Links every node's larger neighbours to its smallest neighbour or itself."""
    both = pairs.union(pairs.select("v", "u")).toDF("u", "v")
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(pairs: DataFrame) -> DataFrame:
    """Links every node and its smaller neighbours to the smallest of them."""
    down = pairs.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    least = down.groupBy("u").agg(F.min("v").alias("m"))
    moved = down.join(least, "u").where("v > m").select("v", "m")
    return moved.union(least.select("u", "m")).toDF("u", "v").distinct()


def roots(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it reaches, for all linked nodes but the roots.

    ``links`` has two columns of one orderable type. Each step is written;
    the number of steps grows with the logarithm of the longest chain.
    """
    pairs = written(links.toDF("u", "v").where("u <> v"))
    before = None
    while True:
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return pairs.toDF("node", "root")
        before = now
        pairs = written(_small_star(_star(pairs)))
