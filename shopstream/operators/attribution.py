"""Multi-touch attribution of orders to channels with a Markov chain.

Each visitor's journey is the sequence of channels of their sessions in time
order (NULL times last, ties by session id), from a ``start`` state to
``conversion`` when the visitor placed an order, else to ``null``.
Transition counts between states are aggregated from consecutive sessions
with the skew-safe pairing of :mod:`shopstream.operators.sequences`, so a
visitor with very many sessions is split across tasks.

The chain has one state per channel group plus three special states, so its
transition matrix is a handful of rows whatever the traffic; it is brought
to the driver and solved exactly there. A channel's removal effect is the
relative drop of the conversion probability from ``start`` when the channel
is removed (its incoming moves go to ``null``). Orders are shared out in
proportion to the removal effects.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstream.functions.channels import channel_group
from shopstream.operators.sequences import consecutive_pairs
from shopstream.operators.sessions import SID

START, CONVERSION, NULL = "(start)", "(conversion)", "(null)"

_RESULT = T.StructType([
    T.StructField("channel", T.StringType()),
    T.StructField("journeys", T.LongType()),
    T.StructField("removal_effect", T.DoubleType()),
    T.StructField("attributed_orders", T.DoubleType()),
])


def journey_transitions(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Counts of moves between journey states. Columns: ``from_state, to_state, n``.

    A journey ends with a session that places an order, and the visitor's next
    session starts a new one. The last journey may end without an order.
    """
    ordering = orders.where(F.col(SID).isNotNull()).select(SID).distinct().withColumn("_ordered", F.lit(True))
    s = sessions.join(ordering, SID, "left").select(
        "user_id",
        # Order key: time first (NULL last), then session id, as one sortable string-free struct.
        F.struct(F.col("created_at").isNull().alias("no_time"), F.col("created_at"), F.col(SID)).alias("_o"),
        F.struct(channel_group().alias("channel"), F.coalesce("_ordered", F.lit(False)).alias("ordered")).alias("visit"),
    )
    channel = F.col("visit")["channel"]
    # Visitors' sessions are chunked by day; those without a time come last.
    day = F.coalesce(F.unix_date(F.to_date(F.col("_o")["created_at"])), F.lit(2**31 - 1))
    pairs = consecutive_pairs(s, "user_id", "_o", "visit", day).select(
        F.when(F.col("prev_visit")["ordered"], F.lit(START)).otherwise(F.col("prev_visit")["channel"]).alias("from_state"),
        channel.alias("to_state"))
    ends = s.groupBy("user_id").agg(F.min_by("visit", "_o").alias("first"), F.max_by("visit", "_o").alias("last"))
    starts = ends.select(F.lit(START).alias("from_state"), F.col("first")["channel"].alias("to_state"))
    conversions = s.where(F.col("visit")["ordered"]).select(channel.alias("from_state"), F.lit(CONVERSION).alias("to_state"))
    lost = ends.where(~F.col("last")["ordered"]).select(F.col("last")["channel"].alias("from_state"), F.lit(NULL).alias("to_state"))
    return (
        pairs.unionByName(starts).unionByName(conversions).unionByName(lost)
        .groupBy("from_state", "to_state").agg(F.count("*").alias("n"))
    )


def _conversion_probability(counts: dict[tuple[str, str], int], states: list[str],
                            removed: str | None) -> float:
    transient = [s for s in states if s != removed]
    idx = {s: i for i, s in enumerate(transient)}
    a = np.zeros((len(transient), len(transient)))
    b = np.zeros(len(transient))
    totals: dict[str, int] = {}
    for (u, _), n in counts.items():
        totals[u] = totals.get(u, 0) + n
    for (u, v), n in counts.items():
        if u not in idx or totals[u] == 0:
            continue
        w = n / totals[u]
        if v == CONVERSION:
            b[idx[u]] += w
        elif v in idx:
            a[idx[u], idx[v]] += w
    p = np.linalg.solve(np.eye(len(transient)) - a, b)
    return float(p[idx[START]])


def markov_channel_attribution(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders attributed to channels by removal effect.

    Columns: ``channel, journeys`` (visitors whose journey touches the
    channel), ``removal_effect`` and ``attributed_orders``.
    """
    spark = sessions.sparkSession
    transitions = journey_transitions(sessions, orders)
    # The chain has at most (channels + 3)^2 transitions: a small, bounded result.
    counts = {(r["from_state"], r["to_state"]): r["n"] for r in transitions.collect()}
    channels = sorted({u for u, _ in counts} - {START})
    states = [START] + channels
    base = _conversion_probability(counts, states, None)
    effects = {c: (1 - _conversion_probability(counts, states, c) / base) if base > 0 else 0.0
               for c in channels}
    total_effect = sum(effects.values())
    placed = (
        orders.where(F.col(SID).isNotNull()).join(sessions.select(SID), SID, "left_semi").count()
    )
    touched = sessions.select("user_id", channel_group().alias("channel")).distinct().groupBy("channel").agg(
        F.count("*").alias("journeys"))
    shares = spark.createDataFrame(
        [(c, None, effects[c], placed * effects[c] / total_effect if total_effect > 0 else 0.0)
         for c in channels], _RESULT).drop("journeys")
    return touched.join(shares, "channel").select("channel", "journeys", "removal_effect", "attributed_orders")
