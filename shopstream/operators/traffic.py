"""Traffic-source reports: where sessions come from and how they convert.

Session counts use ``count`` over session rows because the session id is the
table's unique key. Orders are attached per session with
:func:`shopstream.operators.sessions.with_orders`, so every order of a
selected session counts (a session with two orders adds two) and phone orders
without a session never count. Unless stated, grouping keys compare exactly
as stored, and NULL forms a group of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.functions.channels import Segment
from shopstream.functions.rates import pct, rounded_ratio
from shopstream.functions.time import Period, week_num
from shopstream.operators.joins import broadcast_if_small
from shopstream.operators.sessions import SID, select_sessions, with_orders


def traffic_sources(sessions: DataFrame, period: Period,
                    by: Sequence[str] = ("utm_source", "utm_campaign", "http_referer")) -> DataFrame:
    """Sessions per source, campaign and referring site started in ``period``.

    Columns: ``utm_source, utm_campaign, referring_domain, num_sessions``.
    """
    chosen = select_sessions(sessions, period)
    out = chosen.groupBy(*by).agg(F.count(SID).alias("num_sessions"))
    if "http_referer" in by:
        out = out.withColumnRenamed("http_referer", "referring_domain")
    return out


def session_conversion(sessions: DataFrame, orders: DataFrame, period: Period,
                       segment: Segment) -> DataFrame:
    """Orders per selected session, as one row even when nothing is selected.

    Columns: ``num_sessions, num_orders, conversion_rate_pct``.
    """
    chosen = with_orders(select_sessions(sessions, period, segment).select(SID), orders)
    return (
        chosen.agg(
            F.count(SID).alias("num_sessions"),
            F.coalesce(F.sum("n_orders"), F.lit(0)).cast("long").alias("num_orders"),
        )
        .withColumn("conversion_rate_pct", pct("num_orders", "num_sessions"))
    )


def conversion_by_device(sessions: DataFrame, orders: DataFrame, period: Period,
                         segment: Segment, by: Sequence[str] = ("device_type",)) -> DataFrame:
    """Selected sessions, their orders and conversion percent per ``by`` group.

    Columns: ``*by, sessions, orders, conversion_rate_pct``.
    """
    chosen = with_orders(select_sessions(sessions, period, segment).select(SID, *by), orders)
    return (
        chosen.groupBy(*by)
        .agg(F.count(SID).alias("sessions"), F.sum("n_orders").cast("long").alias("orders"))
        .withColumn("conversion_rate_pct", pct("orders", "sessions"))
    )


def weekly_sessions(sessions: DataFrame, period: Period, segment: Segment) -> DataFrame:
    """Selected sessions per calendar year and Sunday-first week.

    The year is a grouping key but not a column. ``start_of_week`` is the
    earliest date with a session in the group, not the Sunday.
    Columns: ``start_of_week, week_num, num_sessions``.
    """
    chosen = select_sessions(sessions, period, segment)
    return (
        chosen.groupBy(F.year("created_at").alias("yr"), week_num("created_at").alias("week_num"))
        .agg(F.min(F.to_date("created_at")).alias("start_of_week"), F.count(SID).alias("num_sessions"))
        .select("start_of_week", "week_num", "num_sessions")
    )


def weekly_sessions_by_device(sessions: DataFrame, period: Period, segment: Segment,
                              column: str = "device_type",
                              values: Sequence[str] = ("desktop", "mobile")) -> DataFrame:
    """Weekly selected sessions with one count column per listed ``values``.

    A listed value with no session gives 0. ``total_sessions`` counts every
    session of the week, including unlisted and NULL values.
    Columns: ``start_of_week, week_num, <value>_sessions..., total_sessions``.
    """
    chosen = select_sessions(sessions, period, segment)
    counts = [F.count_if(F.col(column) == v).alias(f"{v}_sessions") for v in values]
    return (
        chosen.groupBy(F.year("created_at").alias("yr"), week_num("created_at").alias("week_num"))
        .agg(F.min(F.to_date("created_at")).alias("start_of_week"), *counts,
             F.count(SID).alias("total_sessions"))
        .select("start_of_week", "week_num", *[f"{v}_sessions" for v in values], "total_sessions")
    )


def conversion_vs_target(sessions: DataFrame, orders: DataFrame, period: Period,
                         target_pct: int = 4,
                         by: Sequence[str] = ("utm_source", "utm_campaign", "device_type")) -> DataFrame:
    """Conversion per group against a break-even conversion percent.

    ``gap_pct`` is the conversion percent minus ``target_pct``, computed
    exactly and then rounded; ``meets_target`` compares the exact ratio.
    Columns: ``*by, sessions, orders, conversion_rate_pct, gap_pct, meets_target``.
    """
    base = conversion_by_device(sessions, orders, period, Segment(), by)
    return (
        base.withColumn(
            "gap_pct",
            rounded_ratio(F.col("orders") * 100 - F.col("sessions") * target_pct, F.col("sessions"), 2),
        )
        .withColumn("meets_target", F.col("orders") * 100 >= F.col("sessions") * target_pct)
    )


def bid_change_impact(bid_changes: DataFrame, sessions: DataFrame, window_days: int = 21) -> DataFrame:
    """Sessions in equal windows before and after each bid change.

    A session matches a change when its source and campaign equal the change's
    exactly and, if the change names a device, its device too. Before is
    ``[changed_at - window, changed_at)``, after ``[changed_at, changed_at +
    window)``. Columns: ``bid_change_id, changed_at, direction,
    sessions_before, sessions_after, change_abs, change_pct``.

    The range join is made an equi-join on (source, campaign, day): each
    change is expanded to the days its two windows cover, and the exact time
    bounds are checked after the join. Spreading the key over days keeps a
    dominant channel from landing in one task when the join shuffles.
    """
    span = F.make_dt_interval(F.lit(window_days))
    changes = bid_changes.select(
        "bid_change_id", "changed_at", "direction",
        F.col("utm_source").alias("c_source"), F.col("utm_campaign").alias("c_campaign"),
        F.col("device_type").alias("c_device"),
    )
    days = changes.select(
        "bid_change_id", "changed_at", "c_source", "c_campaign", "c_device",
        F.explode(F.sequence(F.to_date(F.col("changed_at") - span),
                             F.to_date(F.col("changed_at") + span))).alias("day"),
    )
    s = sessions.where(F.col("created_at").isNotNull()).select(
        "created_at", "device_type", "utm_source", "utm_campaign",
        F.to_date("created_at").alias("day"),
    )
    joined = s.join(
        broadcast_if_small(days),
        (s.utm_source == days.c_source) & (s.utm_campaign == days.c_campaign) & (s.day == days.day),
    ).where(F.col("c_device").isNull() | (F.col("device_type") == F.col("c_device")))
    before = (F.col("created_at") >= F.col("changed_at") - span) & (F.col("created_at") < F.col("changed_at"))
    after = (F.col("created_at") >= F.col("changed_at")) & (F.col("created_at") < F.col("changed_at") + span)
    counts = joined.groupBy("bid_change_id").agg(
        F.count_if(before).alias("sessions_before"), F.count_if(after).alias("sessions_after"),
    )
    return (
        changes.join(counts, "bid_change_id", "left")
        .select(
            "bid_change_id", "changed_at", "direction",
            F.coalesce("sessions_before", F.lit(0).cast("long")).alias("sessions_before"),
            F.coalesce("sessions_after", F.lit(0).cast("long")).alias("sessions_after"),
        )
        .withColumn("change_abs", F.col("sessions_after") - F.col("sessions_before"))
        .withColumn("change_pct", pct("change_abs", "sessions_before"))
    )
