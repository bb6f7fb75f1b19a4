"""A/B tests of landing and billing pages.

A variant's launch is the lowest view id of its page over the whole table.
Bounds on view ids are strict, so the launch view itself is excluded. The
launch is computed as an uncorrelated scalar subquery: Spark runs it once and
pushes the resulting bound into the Parquet scan.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.functions.channels import Segment
from shopstream.functions.rates import ratio, rounded_ratio
from shopstream.functions.time import Period
from shopstream.operators.sessions import (
    PAGEVIEW_COLUMNS,
    PVID,
    SID,
    URL,
    select_sessions,
    view_stats,
    with_orders,
)

# Two-sided 95% quantile of the standard normal distribution.
Z_95 = 1.959964


def launch_id(pageviews: DataFrame, page: str, require_time: bool) -> Column:
    """Scalar column: lowest view id of ``page`` (exact URL), NULL if never viewed.

    With ``require_time`` views without a time are ignored.
    """
    cond = F.col(URL) == page
    if require_time:
        cond = cond & F.col("created_at").isNotNull()
    return pageviews.where(cond).agg(F.min(PVID)).scalar()


def variant_launch(pageviews: DataFrame, page: str) -> DataFrame:
    """Earliest time and lowest id of the timed views of ``page``, independently.

    Exactly one row: ``first_seen_at, first_pageview_id`` (NULLs if none).
    """
    return (
        pageviews.where((F.col(URL) == page) & F.col("created_at").isNotNull())
        .agg(F.min("created_at").alias("first_seen_at"), F.min(PVID).alias("first_pageview_id"))
    )


def pageviews_after_launch(pageviews: DataFrame, page: str, require_time: bool = False) -> DataFrame:
    """Distinct pageview rows with an id strictly above ``page``'s launch id."""
    bound = launch_id(pageviews, page, require_time)
    return pageviews.where(F.col(PVID) > bound).select(*PAGEVIEW_COLUMNS).distinct()


def landing_test_sessions(sessions: DataFrame, pageviews: DataFrame, control: str, variant: str,
                          period: Period, segment: Segment | None) -> DataFrame:
    """Per selected session landing on ``control`` or ``variant`` after launch.

    The landing is the session's lowest view id above the variant's launch
    (timed views only when finding the launch), while ``bounced`` looks at all
    of the session's views, including those before the launch. Columns:
    ``website_session_id, landing_page, bounced`` plus the session columns.
    """
    bound = launch_id(pageviews, variant, require_time=True)
    stats = view_stats(pageviews, count_views=False, first_after=bound)
    chosen = select_sessions(sessions, period, segment)
    return (
        chosen.join(stats, SID)
        .where(F.col("landing_page").isin(control, variant))
    )


def landing_page_test(sessions: DataFrame, pageviews: DataFrame, control: str, variant: str,
                      period: Period, segment: Segment | None, by: tuple[str, ...] = ()) -> DataFrame:
    """Bounce rate of the control and variant landing pages after launch.

    Columns: ``landing_page, *by, total_sessions, bounced_sessions, bounce_rate``.
    """
    landed = landing_test_sessions(sessions, pageviews, control, variant, period, segment)
    return (
        landed.groupBy("landing_page", *by)
        .agg(F.count(SID).alias("total_sessions"),
             F.count_if("bounced").alias("bounced_sessions"))
        .withColumn("bounce_rate", ratio("bounced_sessions", "total_sessions"))
    )


def billing_test_views(pageviews: DataFrame, control: str, variant: str, period: Period) -> DataFrame:
    """Distinct (billing page, session) pairs of post-launch views in ``period``.

    The launch counts views without a time. Columns: ``billing_page,
    website_session_id``.
    """
    bound = launch_id(pageviews, variant, require_time=False)
    return (
        pageviews.where((F.col(PVID) > bound) & period.contains("created_at")
                        & F.col(URL).isin(control, variant))
        .select(F.col(URL).alias("billing_page"), SID)
        .distinct()
    )


def billing_page_test(pageviews: DataFrame, orders: DataFrame, control: str, variant: str,
                      period: Period, sessions: DataFrame | None = None,
                      by: tuple[str, ...] = ()) -> DataFrame:
    """Sessions, orders and orders per session of each billing page after launch.

    A session that saw both pages counts in both rows with all its orders, so
    ``order_rate`` can exceed 1. With ``by`` (session columns such as
    ``device_type``), each view's session is looked up in ``sessions`` and
    views of unknown sessions drop out.
    Columns: ``billing_page, *by, sessions, orders, order_rate``.
    """
    views = billing_test_views(pageviews, control, variant, period)
    if by:
        views = views.join(sessions.select(SID, *by), SID)
    return (
        with_orders(views, orders)
        .groupBy("billing_page", *by)
        .agg(F.count(SID).alias("sessions"), F.sum("n_orders").cast("long").alias("orders"))
        .withColumn("order_rate", ratio("orders", "sessions"))
    )


def _arms(counts: DataFrame, page_col: str, n_col: str, x_col: str, control: str,
          variant: str) -> DataFrame:
    """Collapse a two-row test result into one row of control and variant counts."""
    def pick(page: str, col: str) -> Column:
        return F.max(F.when(F.col(page_col) == page, F.col(col)))
    return counts.agg(
        pick(control, n_col).alias("n_c"), pick(control, x_col).alias("x_c"),
        pick(variant, n_col).alias("n_v"), pick(variant, x_col).alias("x_v"),
    )


def variant_lift(counts: DataFrame, test: str, page_col: str, n_col: str, x_col: str,
                 control: str, variant: str) -> DataFrame:
    """Lift of a variant's rate ``x/n`` over the control's, from exact counts.

    Columns: ``test, control_page, variant_page, control_rate, variant_rate,
    lift_points, lift_relative_pct``; NULL when an arm is missing or a
    divisor is 0.
    """
    arms = _arms(counts, page_col, n_col, x_col, control, variant)
    n_c, x_c, n_v, x_v = (F.col(c).cast("decimal(19,0)") for c in ("n_c", "x_c", "n_v", "x_v"))
    diff_num = x_v * n_c - x_c * n_v
    return arms.select(
        F.lit(test).alias("test"),
        F.lit(control).alias("control_page"),
        F.lit(variant).alias("variant_page"),
        ratio("x_c", "n_c").alias("control_rate"),
        ratio("x_v", "n_v").alias("variant_rate"),
        F.when(F.col("n_c") != 0, rounded_ratio(diff_num, n_v * n_c, 4)).alias("lift_points"),
        F.when(F.col("n_c") != 0, rounded_ratio(diff_num, n_v * x_c, 2, scale=100))
        .alias("lift_relative_pct"),
    )


def two_proportion_test(counts: DataFrame, test: str, page_col: str, n_col: str, x_col: str,
                        control: str, variant: str) -> DataFrame:
    """Two-proportion z-test and 95% interval of ``p = x/n``, variant minus control.

    Columns: ``test, n_control, x_control, n_variant, x_variant, diff, z,
    ci_low, ci_high``. Values are unrounded; NULL when an arm is empty.
    """
    arms = _arms(counts, page_col, n_col, x_col, control, variant)
    n_c, x_c, n_v, x_v = (F.col(c).cast("double") for c in ("n_c", "x_c", "n_v", "x_v"))
    ok = (F.col("n_c") > 0) & (F.col("n_v") > 0)
    p_c = x_c / n_c
    p_v = x_v / n_v
    pooled = (x_c + x_v) / (n_c + n_v)
    se0 = F.sqrt(pooled * (1 - pooled) * (1 / n_c + 1 / n_v))
    se = F.sqrt(p_c * (1 - p_c) / n_c + p_v * (1 - p_v) / n_v)
    diff = p_v - p_c
    return arms.select(
        F.lit(test).alias("test"),
        F.col("n_c").cast("long").alias("n_control"),
        F.col("x_c").cast("long").alias("x_control"),
        F.col("n_v").cast("long").alias("n_variant"),
        F.col("x_v").cast("long").alias("x_variant"),
        F.when(ok, diff).alias("diff"),
        F.when(ok & (se0 != 0), diff / se0).alias("z"),
        F.when(ok, diff - Z_95 * se).alias("ci_low"),
        F.when(ok, diff + Z_95 * se).alias("ci_high"),
    )


def billing_converting_sessions(pageviews: DataFrame, orders: DataFrame, control: str, variant: str,
                                period: Period) -> DataFrame:
    """Per billing page: sessions, and sessions with at least one order."""
    views = billing_test_views(pageviews, control, variant, period)
    return (
        with_orders(views, orders)
        .groupBy("billing_page")
        .agg(F.count(SID).alias("sessions"), F.count_if(F.col("n_orders") > 0).alias("converted"))
    )


