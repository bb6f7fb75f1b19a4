"""Session-level building blocks over pageviews and orders.

Conventions used throughout the package:

* A session's views are its distinct ``website_pageview_id`` values. A row
  delivered twice is the same view; a reload is a second row with a new id,
  hence a second view.
* "First" means lowest view id, not earliest time: late rows can carry an
  earlier time than the real landing view.

First views and bounces are computed with map-side partial aggregation before
the shuffle on the session id, so one very large session (a crawler owning a
tenth of all views) is reduced inside each input task rather than in a single
reducer. Only reports that return the number of views shuffle every view id. Lookups of the first view use ``min_by`` instead of a minimum joined
back to the table.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.functions.channels import Segment
from shopstream.functions.time import Period

SID = "website_session_id"
PVID = "website_pageview_id"
URL = "pageview_url"

PAGEVIEW_COLUMNS = [PVID, "created_at", SID, URL]


def distinct_pageviews(pageviews: DataFrame) -> DataFrame:
    """One row per view: rows repeated whole are kept once."""
    return pageviews.select(*PAGEVIEW_COLUMNS).distinct()


def select_sessions(sessions: DataFrame, period: Period | None = None,
                    segment: Segment | None = None) -> DataFrame:
    """Sessions whose start time is in ``period`` and that are in ``segment``."""
    out = sessions
    if period is not None and period.bounded:
        out = out.where(period.contains("created_at"))
    if segment is not None:
        out = out.where(segment.contains())
    return out


def view_stats(pageviews: DataFrame, count_views: bool = True,
               first_after: Column | None = None) -> DataFrame:
    """Per session id: first view id, its URL and time, and the view count.

    Columns: ``website_session_id, first_pageview_id, landing_page,
    landing_at, bounced`` and, with ``count_views``, ``n_views`` (distinct view
    ids). A session bounced if its lowest view id is also its highest. That
    needs no distinct count, so a report that reads ``bounced`` and not
    ``n_views`` shuffles one partial row per session and input task.
    With ``first_after`` (a view-id bound), the first view is the lowest id
    strictly above it, and ``n_views`` still counts all of the session's views;
    sessions with no view above the bound get NULL first-view columns.
    """
    order = F.col(PVID)
    if first_after is not None:
        order = F.when(F.col(PVID) > first_after, F.col(PVID))
    aggs = [
        F.min(order).alias("first_pageview_id"),
        F.min_by(F.col(URL), order).alias("landing_page"),
        F.min_by(F.col("created_at"), order).alias("landing_at"),
        (F.min(PVID) == F.max(PVID)).alias("bounced"),
    ]
    if count_views:
        aggs.append(F.count_distinct(PVID).alias("n_views"))
    return pageviews.groupBy(SID).agg(*aggs)


def first_pageviews(pageviews: DataFrame, period: Period | None = None) -> DataFrame:
    """Each session's lowest-id view among views whose time is in ``period``.

    Reads pageviews alone, so views of sessions missing from the sessions
    table appear too. Columns: ``website_session_id, first_pageview_id,
    landing_page, landing_at``.
    """
    pv = pageviews
    if period is not None and period.bounded:
        pv = pv.where(period.contains("created_at"))
    return view_stats(pv, count_views=False).drop("bounced")


def session_facts(sessions: DataFrame, pageviews: DataFrame,
                  period: Period | None = None,
                  segment: Segment | None = None) -> DataFrame:
    """The columns of :func:`session_views` without ``bounced``."""
    return session_views(sessions, pageviews, period, segment).drop("bounced")


def session_views(sessions: DataFrame, pageviews: DataFrame,
                  period: Period | None = None,
                  segment: Segment | None = None) -> DataFrame:
    """One fact row per selected session, over all of its views.

    Columns: ``website_session_id, first_pageview_id, landing_page,
    landing_at, n_views, bounced``. A session without views has NULL first-view
    columns and ``n_views`` 0; views of sessions not in ``sessions`` are
    ignored. ``period`` filters on the session start time.
    """
    chosen = select_sessions(sessions, period, segment).select(SID)
    stats = view_stats(pageviews)
    return (
        chosen.join(stats, SID, "left")
        .select(
            SID,
            "first_pageview_id",
            "landing_page",
            "landing_at",
            F.coalesce("n_views", F.lit(0).cast("long")).alias("n_views"),
            F.coalesce("bounced", F.lit(False)).alias("bounced"),
        )
    )


def sessions_landing_on(facts: DataFrame, pages: Iterable[str]) -> DataFrame:
    """Sessions whose landing page is exactly one of ``pages``.

    ``facts`` is the output of :func:`session_facts` (or any frame with
    ``website_session_id`` and ``landing_page``).
    """
    return facts.where(F.col("landing_page").isin(list(pages))).select(SID, "landing_page")


def bounced_sessions(facts: DataFrame) -> DataFrame:
    """Sessions with exactly one view, with their landing page.

    ``facts`` is the output of :func:`session_views`.
    """
    return facts.where("bounced").select(SID, "landing_page")


def session_landings(sessions: DataFrame, pageviews: DataFrame,
                     period: Period | None = None,
                     segment: Segment | None = None) -> DataFrame:
    """Landing time and page of every selected session (NULLs without views)."""
    chosen = select_sessions(sessions, period, segment).select(SID)
    stats = view_stats(pageviews, count_views=False)
    return chosen.join(stats, SID, "left").select(SID, "landing_at", "landing_page")


def order_totals(orders: DataFrame) -> DataFrame:
    """Per session id: orders placed, revenue and margin (phone orders dropped).

    Columns: ``website_session_id, n_orders, revenue_usd, margin_usd``; the
    money columns are ``decimal(20,2)``.
    """
    return (
        orders.where(F.col(SID).isNotNull())
        .groupBy(SID)
        .agg(
            F.count("*").alias("n_orders"),
            F.sum("price_usd").cast("decimal(20,2)").alias("revenue_usd"),
            F.sum(F.col("price_usd") - F.col("cogs_usd")).cast("decimal(20,2)").alias("margin_usd"),
        )
    )


def with_orders(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """``sessions`` (one row per session) with ``n_orders``, ``revenue_usd``
    and ``margin_usd`` attached; 0 for sessions without orders.

    Orders are reduced to one row per session before the join, so the join is
    one-to-one and a session with two orders contributes both.
    """
    totals = order_totals(orders)
    zero = F.lit(0).cast("decimal(20,2)")
    return (
        sessions.join(totals, SID, "left")
        .withColumn("n_orders", F.coalesce("n_orders", F.lit(0).cast("long")))
        .withColumn("revenue_usd", F.coalesce("revenue_usd", zero))
        .withColumn("margin_usd", F.coalesce("margin_usd", zero))
    )
