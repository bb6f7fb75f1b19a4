"""Channel-level reporting over the whole history.

These reports group sessions by a *normalised* channel: ad tags compared
trimmed and lower-cased (see :func:`shopstream.functions.channels.channel_group`),
so stray spellings such as ``GSearch`` or ``gsearch `` land in the right
channel. Orders are attached per session; phone orders never count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.functions.channels import channel_group, normalized
from shopstream.functions.rates import money_ratio, pct, ratio, rounded_ratio
from shopstream.functions.time import month_start, week_num
from shopstream.operators.sequences import id_chunk
from shopstream.operators.sessions import SID, with_orders

CHANNELS = ("paid_nonbrand", "paid_brand", "paid_other", "organic_search", "direct_type_in")


def with_channel(sessions: DataFrame) -> DataFrame:
    """``sessions`` with a ``channel`` column."""
    return sessions.withColumn("channel", channel_group())


def channel_normalization(sessions: DataFrame) -> DataFrame:
    """Cleaned source, campaign and device and the channel of every session.

    Columns: ``website_session_id, utm_source_norm, utm_campaign_norm,
    device_norm, channel``.
    """
    return sessions.select(
        SID,
        normalized("utm_source").alias("utm_source_norm"),
        normalized("utm_campaign").alias("utm_campaign_norm"),
        normalized("device_type").alias("device_norm"),
        channel_group().alias("channel"),
    )


def _conversion(grouped_sessions: DataFrame, keys: list) -> DataFrame:
    return (
        grouped_sessions.groupBy(*keys)
        .agg(F.count(SID).alias("sessions"), F.sum("n_orders").cast("long").alias("orders"))
        .withColumn("conversion_rate_pct", pct("orders", "sessions"))
    )


def channel_device_conversion(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Sessions, orders and conversion per channel and normalised device, all time.

    Columns: ``channel, device_norm, sessions, orders, conversion_rate_pct``.
    """
    s = sessions.select(SID, channel_group().alias("channel"), normalized("device_type").alias("device_norm"))
    return _conversion(with_orders(s, orders), ["channel", "device_norm"])


def weekly_conversion_by_channel(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Weekly sessions, orders and conversion per channel.

    Columns: ``year, week_num, channel, start_of_week, sessions, orders,
    conversion_rate_pct``.
    """
    s = sessions.where(F.col("created_at").isNotNull()).select(
        SID, F.year("created_at").alias("year"), week_num("created_at").alias("week_num"),
        channel_group().alias("channel"), F.to_date("created_at").alias("day"),
    )
    return (
        with_orders(s, orders)
        .groupBy("year", "week_num", "channel")
        .agg(F.min("day").alias("start_of_week"), F.count(SID).alias("sessions"),
             F.sum("n_orders").cast("long").alias("orders"))
        .withColumn("conversion_rate_pct", pct("orders", "sessions"))
    )


def revenue_by_channel(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Revenue, margin and revenue per session and per order of each channel.

    Columns: ``channel, sessions, orders, revenue_usd, margin_usd,
    revenue_per_session, revenue_per_order``.
    """
    s = with_orders(sessions.select(SID, channel_group().alias("channel")), orders)
    return (
        s.groupBy("channel")
        .agg(
            F.count(SID).alias("sessions"),
            F.sum("n_orders").cast("long").alias("orders"),
            F.sum("revenue_usd").cast("decimal(20,2)").alias("revenue_usd"),
            F.sum("margin_usd").cast("decimal(20,2)").alias("margin_usd"),
        )
        .withColumn("revenue_per_session", money_ratio("revenue_usd", "sessions"))
        .withColumn("revenue_per_order", money_ratio("revenue_usd", "orders"))
    )


def refund_adjusted_margin_by_channel(sessions: DataFrame, orders: DataFrame,
                                      refunds: DataFrame) -> DataFrame:
    """Revenue and margin per channel net of refunds.

    Refunds are summed per order, attached to their order (refunds of
    unknown orders cannot be credited and are left out) and so reach the
    ordering session and its channel. Net margin is margin minus refunds.
    Columns: ``channel, sessions, orders, refunded_orders, revenue_usd,
    margin_usd, refund_usd, net_margin_usd, net_margin_per_session,
    refunded_order_rate``.
    """
    zero = F.lit(0).cast("decimal(20,2)")
    per_order = refunds.groupBy("order_id").agg(F.sum("refund_amount_usd").alias("refund_usd"))
    per_session = (
        orders.where(F.col(SID).isNotNull()).select("order_id", SID, "price_usd", "cogs_usd")
        .join(per_order, "order_id", "left")
        .groupBy(SID)
        .agg(
            F.count("*").alias("n_orders"),
            F.count("refund_usd").alias("n_refunded"),
            F.sum("price_usd").alias("revenue_usd"),
            F.sum(F.col("price_usd") - F.col("cogs_usd")).alias("margin_usd"),
            F.sum("refund_usd").alias("refund_usd"),
        )
    )
    s = sessions.select(SID, channel_group().alias("channel")).join(per_session, SID, "left")
    out = s.groupBy("channel").agg(
        F.count(SID).alias("sessions"),
        F.coalesce(F.sum("n_orders"), F.lit(0)).cast("long").alias("orders"),
        F.coalesce(F.sum("n_refunded"), F.lit(0)).cast("long").alias("refunded_orders"),
        F.coalesce(F.sum("revenue_usd"), zero).cast("decimal(20,2)").alias("revenue_usd"),
        F.coalesce(F.sum("margin_usd"), zero).cast("decimal(20,2)").alias("margin_usd"),
        F.coalesce(F.sum("refund_usd"), zero).cast("decimal(20,2)").alias("refund_usd"),
    )
    return (
        out.withColumn("net_margin_usd", (F.col("margin_usd") - F.col("refund_usd")).cast("decimal(20,2)"))
        .withColumn("net_margin_per_session", money_ratio("net_margin_usd", "sessions"))
        .withColumn("refunded_order_rate", ratio("refunded_orders", "orders"))
    )


def daily_traffic_by_channel(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Sessions and orders per day and channel. Columns: ``day, channel, sessions, orders``."""
    s = sessions.where(F.col("created_at").isNotNull()).select(
        SID, F.to_date("created_at").alias("day"), channel_group().alias("channel"))
    return (
        with_orders(s, orders)
        .groupBy("day", "channel")
        .agg(F.count(SID).alias("sessions"), F.sum("n_orders").cast("long").alias("orders"))
    )


def weekday_hour_traffic(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Sessions and orders per weekday (1 = Sunday) and hour, with a daily average.

    ``avg_daily_sessions`` divides by the number of distinct dates with that
    weekday among the sessions. Columns: ``weekday, hour, sessions, orders,
    avg_daily_sessions``.
    """
    s = sessions.where(F.col("created_at").isNotNull()).select(
        SID, F.dayofweek("created_at").alias("weekday"), F.hour("created_at").alias("hour"),
        F.to_date("created_at").alias("day"),
    )
    days = s.select("weekday", "day").distinct().groupBy("weekday").agg(F.count("*").alias("n_days"))
    counts = (
        with_orders(s, orders)
        .groupBy("weekday", "hour")
        .agg(F.count(SID).alias("sessions"), F.sum("n_orders").cast("long").alias("orders"))
    )
    # At most seven weekday rows: Spark broadcasts them by size.
    return counts.join(days, "weekday").select(
        "weekday", "hour", "sessions", "orders",
        rounded_ratio("sessions", "n_days", 2).alias("avg_daily_sessions"),
    )


def brand_share_weekly(sessions: DataFrame) -> DataFrame:
    """Weekly sessions per channel and unpaid-plus-brand traffic against paid nonbrand.

    Columns: ``year, week_num, start_of_week, paid_nonbrand, paid_brand,
    organic_search, direct_type_in, free_to_nonbrand_pct``.
    """
    shown = ("paid_nonbrand", "paid_brand", "organic_search", "direct_type_in")
    s = sessions.where(F.col("created_at").isNotNull()).select(
        "created_at", channel_group().alias("channel"))
    out = s.groupBy(F.year("created_at").alias("year"), week_num("created_at").alias("week_num")).agg(
        F.min(F.to_date("created_at")).alias("start_of_week"),
        *[F.count_if(F.col("channel") == c).alias(c) for c in shown],
    )
    free = F.col("paid_brand") + F.col("organic_search") + F.col("direct_type_in")
    return out.withColumn("free_to_nonbrand_pct", pct(free, F.col("paid_nonbrand")))


def repeat_session_conversion(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """New against repeat sessions: volume, conversion and revenue per session.

    Columns: ``is_repeat_session, sessions, orders, revenue_usd,
    conversion_rate_pct, revenue_per_session``.
    """
    s = with_orders(sessions.select(SID, "is_repeat_session"), orders)
    return (
        s.groupBy("is_repeat_session")
        .agg(F.count(SID).alias("sessions"), F.sum("n_orders").cast("long").alias("orders"),
             F.sum("revenue_usd").cast("decimal(20,2)").alias("revenue_usd"))
        .withColumn("conversion_rate_pct", pct("orders", "sessions"))
        .withColumn("revenue_per_session", money_ratio("revenue_usd", "sessions"))
    )


def monthly_business_summary(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Monthly sessions, orders, conversion and revenue per order and per session.

    Columns: ``month, sessions, orders, revenue_usd, conversion_rate_pct,
    revenue_per_order, revenue_per_session``.
    """
    s = sessions.where(F.col("created_at").isNotNull()).select(SID, month_start("created_at").alias("month"))
    return (
        with_orders(s, orders)
        .groupBy("month")
        .agg(F.count(SID).alias("sessions"), F.sum("n_orders").cast("long").alias("orders"),
             F.sum("revenue_usd").cast("decimal(20,2)").alias("revenue_usd"))
        .withColumn("conversion_rate_pct", pct("orders", "sessions"))
        .withColumn("revenue_per_order", money_ratio("revenue_usd", "orders"))
        .withColumn("revenue_per_session", money_ratio("revenue_usd", "sessions"))
    )


def touch_attribution(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders credited to channels by first touch and by last touch.

    Last touch is the ordering session's channel; first touch is the channel
    of the buyer's earliest session (by start time, NULL times last, ties to
    the lowest session id), where the buyer is the ordering session's visitor.
    Only orders whose session is in ``sessions`` count.
    Columns: ``channel, first_touch_orders, last_touch_orders``.
    """
    s = sessions.select(SID, "user_id", "created_at", channel_group().alias("channel"))
    # Orders and buyers are few beside sessions. They are the side that a task holds in
    # memory, while sessions stream past and are neither sorted nor collected.
    ordered = orders.where(F.col(SID).isNotNull()).select("order_id", SID).hint("shuffle_hash")
    placed = ordered.join(s.select(SID, "user_id", F.col("channel").alias("last_channel")), SID)
    buyers = placed.select("user_id").distinct().hint("shuffle_hash")
    # A buyer with very many sessions is dealt over tasks by ranges of session ids.
    earliest = F.struct(F.col("created_at").isNull().alias("no_time"), F.col("created_at"), F.col(SID))
    first = (
        s.join(buyers, "user_id", "left_semi").withColumns({"_chunk": id_chunk(SID), "_start": earliest})
        .repartition("user_id", "_chunk")
        .groupBy("user_id", "_chunk").agg(F.min_by("channel", "_start").alias("channel"), F.min("_start").alias("_start"))
        .groupBy("user_id").agg(F.min_by("channel", "_start").alias("first_channel"))
    )
    credits = placed.join(first, "user_id").select(F.inline(F.array(
        F.struct(F.col("first_channel").alias("channel"), F.lit(1).alias("first_touch"), F.lit(0).alias("last_touch")),
        F.struct(F.col("last_channel").alias("channel"), F.lit(0).alias("first_touch"), F.lit(1).alias("last_touch")))))
    return credits.groupBy("channel").agg(
        F.sum("first_touch").cast("long").alias("first_touch_orders"),
        F.sum("last_touch").cast("long").alias("last_touch_orders"),
    )


__all__ = [
    "CHANNELS",
    "brand_share_weekly",
    "channel_device_conversion",
    "channel_normalization",
    "daily_traffic_by_channel",
    "monthly_business_summary",
    "refund_adjusted_margin_by_channel",
    "repeat_session_conversion",
    "revenue_by_channel",
    "touch_attribution",
    "weekday_hour_traffic",
    "weekly_conversion_by_channel",
    "with_channel",
]


def session_duration_quantiles(sessions: DataFrame, pageviews: DataFrame) -> DataFrame:
    """Exact median, 90th and 99th percentile session duration per channel.

    Columns: ``channel, sessions, p50_s, p90_s, p99_s``.
    """
    from shopstream.operators.navigation import session_durations
    from shopstream.operators.quantiles import exact_percentiles

    d = sessions.select(SID, channel_group().alias("channel")).join(session_durations(pageviews), SID)
    q = exact_percentiles(d, ["channel"], "duration_s", (50, 90, 99))
    return q.select("channel", F.col("n").alias("sessions"),
                    F.col("p50").alias("p50_s"), F.col("p90").alias("p90_s"), F.col("p99").alias("p99_s"))
