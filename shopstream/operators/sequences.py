"""Order within groups that are too large for one task.

``Window.partitionBy(key).orderBy(order)`` puts each key's rows in one task, so a
single huge group (a crawler session with a tenth of all pageviews) becomes one
straggler. Here every key's rows are first dealt into chunks: ``chunk`` is an
expression that never falls as the order rises, such as a range of ids or an hour.
Windows run within ``(key, chunk)``, and what crosses from one chunk to the next is
carried over from one row per chunk. As a row's chunk follows from the row alone,
results do not depend on how often, or on how many tasks, Spark computes it.

Rows that are equal in key and order are copies and count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shopstream.functions.time import micros


def id_chunk(order: str) -> Column:
    """Chunks for whole-number orders: a key has at most 2^20 different ones in each."""
    return F.shiftright(order, 20)


def consecutive_pairs(df: DataFrame, key: str, order: str, value: str, chunk: Column) -> DataFrame:
    """Each pair of consecutive rows of a key, ordered by ``order``.

    Returns ``key, prev_<value>, <value>, prev_<order>, <order>``, one row per
    pair (a key with n different orders gives n - 1 pairs).
    """
    prev_v, prev_o = f"prev_{value}", f"prev_{order}"
    rows = df.select(key, order, value, chunk.alias("_chunk"))
    within = Window.partitionBy(key, "_chunk").orderBy(order)
    inner = rows.withColumns({prev_v: F.lag(value).over(within), prev_o: F.lag(order).over(within)})
    edges = rows.groupBy(key, "_chunk").agg(
        F.min(order).alias(order), F.min_by(value, order).alias(value),
        F.max(order).alias("_last"), F.max_by(value, order).alias("_last_value"))
    across = Window.partitionBy(key).orderBy("_chunk")
    straddling = edges.withColumns({prev_v: F.lag("_last_value").over(across), prev_o: F.lag("_last").over(across)})
    columns = [key, prev_v, value, prev_o, order]
    # A NULL previous order fails the comparison, as does that of a copy.
    return inner.where(F.col(prev_o) < F.col(order)).select(*columns).unionByName(
        straddling.where(F.col(prev_o) < F.col(order)).select(*columns))


def ranked(df: DataFrame, key: str, order: str, chunk: Column, rank: str, is_last: str) -> DataFrame:
    """``df`` without copies, with each row's place in its key's order.

    ``rank`` counts up from 1; ``is_last`` marks the highest order.
    """
    whole = Window.partitionBy(key, "_chunk")
    within = whole.orderBy(order)
    rows = (
        df.withColumn("_chunk", chunk)
        .withColumns({"_prev": F.lag(order).over(within), "_rank": F.dense_rank().over(within), "_top": F.max(order).over(whole)})
        .where(F.col("_prev").isNull() | (F.col("_prev") < F.col(order)))
    )
    by_chunk = Window.partitionBy(key).orderBy("_chunk")
    chunks = rows.groupBy(key, "_chunk").agg(F.max("_rank").alias("_n")).select(
        key, "_chunk",
        F.sum("_n").over(by_chunk.rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
        F.lead("_n").over(by_chunk).isNotNull().alias("_more"),
    )
    # Few keys have more than one chunk.
    chunks = chunks.where(F.col("_before").isNotNull() | F.col("_more"))
    last = (F.col(order) == F.col("_top")) & ~F.coalesce("_more", F.lit(False))
    return rows.join(chunks, [key, "_chunk"], "left").select(
        *df.columns, (F.col("_rank") + F.coalesce("_before", F.lit(0))).cast("long").alias(rank), last.alias(is_last))


def next_later(df: DataFrame, key: str, time: str, chunk: Column, name: str) -> DataFrame:
    """``df`` with ``name``: the key's next value of ``time`` that is strictly later.

    NULL for the latest rows and for those without a time.
    """
    falling = Window.partitionBy(key, "_chunk").orderBy(F.desc(time))
    step = F.when(F.col("_prev") > F.col(time), F.col("_prev"))
    rows = df.withColumn("_chunk", chunk).withColumn("_prev", F.lag(time).over(falling)).withColumn(
        # Rows of one time share what the first of them saw.
        name, F.last(step, ignorenulls=True).over(falling.rowsBetween(Window.unboundedPreceding, 0)))
    after = F.lead("_first").over(Window.partitionBy(key).orderBy("_chunk"))
    chunks = df.where(F.col(time).isNotNull()).groupBy(key, chunk.alias("_chunk")).agg(F.min(time).alias("_first")).select(
        key, "_chunk", after.alias("_after"))
    return rows.join(chunks.where(F.col("_after").isNotNull()), [key, "_chunk"], "left").select(
        *df.columns, F.coalesce(name, "_after").alias(name))


def spells(df: DataFrame, key: str, time: str, order: str, minutes: int, name: str) -> DataFrame:
    """``df`` without copies, with the number of each row's spell in ``name``.

    A key's spells count up from 1 in time; a new one starts after more than
    ``minutes`` without a row. Rows of one time are told apart by ``order``, and every
    row has a time. A chunk is twice as long as the pause, so it holds parts of two
    spells at most, and even a key that is never silent carries over one row per chunk.
    """
    pause = minutes * 60_000_000
    within = Window.partitionBy(key, "_chunk").orderBy("_at", order)
    rows = df.withColumn("_at", micros(time)).withColumn("_chunk", F.floor(F.col("_at") / (2 * pause)))
    rows = rows.withColumns({"_prev": F.lag("_at").over(within), "_copy": F.coalesce(F.lag(order).over(within) == F.col(order), F.lit(False))})
    rows = rows.withColumn("_part", F.count_if(F.col("_at") - F.col("_prev") > pause).over(within))

    by_chunk = Window.partitionBy(key).orderBy("_chunk")
    chunks = rows.groupBy(key, "_chunk").agg(F.min("_at").alias("_first"), F.max("_at").alias("_last"), F.max("_part").alias("_more"))
    joined = F.coalesce(F.col("_first") - F.lag("_last").over(by_chunk) <= pause, F.lit(False))
    chunks = chunks.withColumn("_new", F.when(joined, 0).otherwise(1)).select(
        key, "_chunk", (F.sum(F.col("_new") + F.col("_more")).over(by_chunk) - F.col("_more")).alias("_number"))
    return rows.where(~F.col("_copy")).join(chunks, [key, "_chunk"]).select(*df.columns, (F.col("_number") + F.col("_part")).alias(name))
