"""Page reports: top, entry, exit and landing pages, bounce rates.

URLs compare exactly as stored: ``/Home``, ``/products/`` and a URL with a
query string are pages of their own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions.channels import Segment, channel_group
from shopstream.functions.rates import pct, ratio
from shopstream.functions.time import Period, week_num
from shopstream.operators.sessions import (
    PVID,
    SID,
    URL,
    first_pageviews,
    session_facts,
    session_views,
    view_stats,
    with_orders,
)


def page_column(page: str, suffix: str = "sessions") -> str:
    """Column name for a page: ``/lander-1`` gives ``lander_1_sessions``."""
    stem = page.strip("/").replace("-", "_").replace("/", "_") or "root"
    return f"{stem}_{suffix}"


def top_pages(pageviews: DataFrame, period: Period, k: int | None = None) -> DataFrame:
    """Distinct sessions (not views) per URL among views timed in ``period``.

    Sessions are not read, so views of unknown sessions count. With ``k``,
    only the ``k`` pages with the most sessions are kept, ties broken by URL;
    Spark runs this as a per-task top-k merged once, without a global sort.
    Columns: ``web_page, num_sessions``.
    """
    pv = pageviews.where(period.contains("created_at")) if period.bounded else pageviews
    counts = pv.groupBy(F.col(URL).alias("web_page")).agg(F.count_distinct(SID).alias("num_sessions"))
    if k is None:
        return counts
    return counts.orderBy(F.desc("num_sessions"), F.asc("web_page")).limit(k)


def entry_pages(pageviews: DataFrame, period: Period) -> DataFrame:
    """Sessions per URL of their lowest-id view among views timed in ``period``.

    Columns: ``entry_page, entry_volume``.
    """
    return (
        first_pageviews(pageviews, period)
        .groupBy(F.col("landing_page").alias("entry_page"))
        .agg(F.count(SID).alias("entry_volume"))
    )


def bounce_rate(sessions: DataFrame, pageviews: DataFrame, period: Period,
                pages: Sequence[str] = ("/home",), segment: Segment | None = None) -> DataFrame:
    """Bounce rate of sessions started in ``period`` that land on ``pages``.

    A bounce is a session with exactly one view; sessions without views drop
    out. Exactly one row: ``total_sessions, bounced_sessions, bounce_rate``.
    """
    facts = session_views(sessions, pageviews, period, segment)
    landed = facts.where(F.col("landing_page").isin(list(pages)))
    return (
        landed.agg(
            F.count(SID).alias("total_sessions"),
            F.count_if("bounced").alias("bounced_sessions"),
        )
        .withColumn("bounce_rate", ratio("bounced_sessions", "total_sessions"))
    )


def weekly_landing_trend(sessions: DataFrame, pageviews: DataFrame, period: Period,
                         segment: Segment | None,
                         pages: Sequence[str] = ("/home", "/lander-1"),
                         split_years: bool = False) -> DataFrame:
    """Weekly sessions landing on each of ``pages`` and the overall bounce percent.

    Sessions are selected by start time; weeks are taken from the landing
    view's time. Without ``split_years`` the week number alone is the key, so
    equal weeks of different years merge. Sessions whose landing time is NULL
    (including sessions without views) form one group with NULL week.
    Columns: ``[year,] week_num, start_of_week, <page>_sessions...,
    bounce_rate_pct``.
    """
    facts = session_views(sessions, pageviews, period, segment)
    keys = [week_num("landing_at").alias("week_num")]
    if split_years:
        keys.insert(0, F.year("landing_at").alias("year"))
    counts = [F.count_if(F.col("landing_page") == p).alias(page_column(p)) for p in pages]
    out = facts.groupBy(*keys).agg(
        F.min(F.to_date("landing_at")).alias("start_of_week"),
        *counts,
        F.count_if("bounced").alias("_bounced"),
        F.count(SID).alias("_sessions"),
    )
    cols = (["year"] if split_years else []) + ["week_num", "start_of_week"]
    return out.select(*cols, *[page_column(p) for p in pages],
                      pct("_bounced", "_sessions").alias("bounce_rate_pct"))


def exit_pages(pageviews: DataFrame) -> DataFrame:
    """Views, exits (sessions whose highest-id view is the page) and exit rate per URL.

    Columns: ``pageview_url, views, exits, exit_rate``.
    """
    views = pageviews.groupBy(URL).agg(F.count_distinct(PVID).alias("views"))
    exits = (
        pageviews.groupBy(SID)
        .agg(F.max_by(F.col(URL), F.col(PVID)).alias(URL))
        .groupBy(URL)
        .agg(F.count("*").alias("exits"))
    )
    return (
        views.join(exits, URL, "left")
        .select(URL, "views", F.coalesce("exits", F.lit(0).cast("long")).alias("exits"))
        .withColumn("exit_rate", ratio("exits", "views"))
    )


def page_first_seen(pageviews: DataFrame) -> DataFrame:
    """Per URL: first and last view time, lowest view id, views and sessions.

    Columns: ``pageview_url, first_seen_at, last_seen_at, first_pageview_id,
    views, sessions``.
    """
    per_session = pageviews.groupBy(URL, SID).agg(
        F.min("created_at").alias("first"),
        F.max("created_at").alias("last"),
        F.min(PVID).alias("lowest"),
        F.count_distinct(PVID).alias("views"),
    )
    return per_session.groupBy(URL).agg(
        F.min("first").alias("first_seen_at"),
        F.max("last").alias("last_seen_at"),
        F.min("lowest").alias("first_pageview_id"),
        F.sum("views").alias("views"),
        F.count(SID).alias("sessions"),
    )


def landing_page_conversion(sessions: DataFrame, pageviews: DataFrame,
                            orders: DataFrame) -> DataFrame:
    """Sessions, bounce rate and orders per session for every landing page.

    Columns: ``landing_page, sessions, bounced_sessions, orders, bounce_rate,
    order_rate``.
    """
    facts = session_views(sessions, pageviews).where(F.col("first_pageview_id").isNotNull())
    return _landing_outcomes(facts, orders, ["landing_page"])


def landing_page_conversion_by_channel(sessions: DataFrame, pageviews: DataFrame,
                                       orders: DataFrame) -> DataFrame:
    """Landing page bounce and order rates split by marketing channel.

    The same measures as :func:`landing_page_conversion`, per normalised
    channel group, so landers can be compared within each traffic source
    (a lander built for paid search is not judged on direct traffic).
    Sessions without views have no landing page and are left out.
    Columns: ``channel, landing_page, sessions, bounced_sessions, orders,
    bounce_rate, order_rate``.
    """
    facts = (
        sessions.select(SID, channel_group().alias("channel"))
        .join(view_stats(pageviews, count_views=False).select(SID, "landing_page", "bounced"), SID)
    )
    return _landing_outcomes(facts, orders, ["channel", "landing_page"])


def _landing_outcomes(facts: DataFrame, orders: DataFrame, keys: list[str]) -> DataFrame:
    """Sessions, bounces and orders per ``keys`` of per-session ``facts`` with ``bounced``."""
    return (
        with_orders(facts, orders)
        .groupBy(*keys)
        .agg(
            F.count(SID).alias("sessions"),
            F.count_if("bounced").alias("bounced_sessions"),
            F.sum("n_orders").cast("long").alias("orders"),
        )
        .withColumn("bounce_rate", ratio("bounced_sessions", "sessions"))
        .withColumn("order_rate", ratio("orders", "sessions"))
    )


def weekly_lander_split(sessions: DataFrame, pageviews: DataFrame,
                        channels: Sequence[str] = ("paid_nonbrand", "paid_brand", "paid_other")) -> DataFrame:
    """Weekly share of each channel's sessions landing on each page.

    For the given normalised channel groups (paid traffic by default), the
    sessions of every Sunday-first week are split by landing page, with each
    page's percent of the channel's sessions that week. A page's share rising
    from 0 dates an A/B split, and a share of 100 dates a full switch.
    Sessions without a start time or without views are left out. Weeks are
    numbered as :func:`~shopstream.functions.time.week_num`; ``start_of_week``
    is the week's Sunday, or 1 January for week 0.
    Columns: ``year, week_num, start_of_week, channel, landing_page,
    sessions, share_pct``.
    """
    s = sessions.where(F.col("created_at").isNotNull()).select(
        SID, "created_at", channel_group().alias("channel"))
    s = s.where(F.col("channel").isin(list(channels)))
    landed = s.join(view_stats(pageviews, count_views=False).select(SID, "landing_page"), SID)
    day = F.to_date("created_at")
    weekly = landed.groupBy(
        F.year("created_at").alias("year"),
        week_num("created_at").alias("week_num"),
        F.greatest(F.date_sub(day, F.dayofweek("created_at") - 1), F.trunc(day, "year")).alias("start_of_week"),
        "channel", "landing_page",
    ).agg(F.count(SID).alias("sessions"))
    # The window runs over the aggregated rows: a few per channel and week.
    total = F.sum("sessions").over(Window.partitionBy("year", "week_num", "channel"))
    return weekly.withColumn("share_pct", pct(F.col("sessions"), total))


def session_depth_histogram(sessions: DataFrame, pageviews: DataFrame,
                            orders: DataFrame) -> DataFrame:
    """Sessions and their orders per number of distinct views (0 if none).

    Columns: ``n_views, sessions, orders``.
    """
    facts = session_facts(sessions, pageviews).select(SID, "n_views")
    return (
        with_orders(facts, orders)
        .groupBy("n_views")
        .agg(F.count(SID).alias("sessions"), F.sum("n_orders").cast("long").alias("orders"))
    )


def sessions_without_views(sessions: DataFrame, pageviews: DataFrame) -> DataFrame:
    """Sessions with no pageview row at all, with their channel and device."""
    viewed = pageviews.select(SID).distinct()
    return sessions.join(viewed, SID, "left_anti").select(
        SID, "created_at", "utm_source", "utm_campaign", "device_type", "http_referer"
    )


def orphan_pageviews(pageviews: DataFrame, sessions: DataFrame) -> DataFrame:
    """Distinct pageview rows whose session id is not in the sessions table."""
    return (
        pageviews.join(sessions.select(SID), SID, "left_anti")
        .select(PVID, "created_at", SID, URL)
        .distinct()
    )


__all__ = [
    "bounce_rate",
    "entry_pages",
    "exit_pages",
    "landing_page_conversion",
    "landing_page_conversion_by_channel",
    "orphan_pageviews",
    "page_column",
    "page_first_seen",
    "session_depth_histogram",
    "sessions_without_views",
    "top_pages",
    "weekly_lander_split",
    "weekly_landing_trend",
]
