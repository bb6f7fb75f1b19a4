"""The shop's reports with their standard parameters.

Every function takes ``(spark, data_dir)`` and returns a lazy DataFrame over
the tables under ``data_dir``. Parameters live in
:mod:`shopstream.plans.params`; the operators they call take them as
arguments, so other cut-offs, pages or segments are one call away.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstream.operators import (
    approx,
    attribution,
    channels,
    clickstream,
    commerce,
    experiments,
    funnels,
    modeling,
    navigation,
    pages,
    quality,
    sessions,
    traffic,
    trends,
)
from shopstream.plans import params as P
from shopstream.sources import Tables


# --------------------------------------------------------------------------
# Traffic sources and channel conversion (session start time).

def traffic_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions per source, campaign and referrer before the first cut-off."""
    t = Tables(spark, data_dir)
    return traffic.traffic_sources(t.sessions, P.TRAFFIC_SOURCES_PERIOD)


def session_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion of paid nonbrand sessions, to compare with the break-even rate."""
    t = Tables(spark, data_dir)
    return traffic.session_conversion(t.sessions, t.orders, P.SESSION_CONVERSION_PERIOD, P.SEGMENT)


def weekly_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly paid nonbrand sessions, to see the effect of a bid change."""
    t = Tables(spark, data_dir)
    return traffic.weekly_sessions(t.sessions, P.WEEKLY_SESSIONS_PERIOD, P.SEGMENT)


def conversion_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid nonbrand conversion per device type, to set device bids."""
    t = Tables(spark, data_dir)
    return traffic.conversion_by_device(t.sessions, t.orders, P.CONVERSION_BY_DEVICE_PERIOD, P.SEGMENT)


def weekly_sessions_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly paid nonbrand sessions split into desktop and mobile."""
    t = Tables(spark, data_dir)
    return traffic.weekly_sessions_by_device(t.sessions, P.WEEKLY_BY_DEVICE_PERIOD, P.SEGMENT,
                                             "device_type", P.DEVICES)


def conversion_vs_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion per source, campaign and device against the break-even rate."""
    t = Tables(spark, data_dir)
    return traffic.conversion_vs_target(t.sessions, t.orders, P.CONVERSION_BY_DEVICE_PERIOD,
                                        P.TARGET_CONVERSION_PCT)


def bid_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions before and after each recorded bid change."""
    t = Tables(spark, data_dir)
    return traffic.bid_change_impact(t.bid_changes, t.sessions, P.BID_CHANGE_WINDOW_DAYS)


# --------------------------------------------------------------------------
# Website performance.

def top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages ranked by the sessions that viewed them."""
    t = Tables(spark, data_dir)
    return pages.top_pages(t.pageviews, P.TOP_PAGES_PERIOD)


def entry_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entry pages ranked by the sessions that started on them."""
    t = Tables(spark, data_dir)
    return pages.entry_pages(t.pageviews, P.ENTRY_PAGES_PERIOD)


def bounce_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounce rate of sessions landing on the home page, all channels."""
    t = Tables(spark, data_dir)
    return pages.bounce_rate(t.sessions, t.pageviews, P.BOUNCE_RATE_PERIOD, P.HOME_PAGES)


def variant_launch(spark: SparkSession, data_dir: str) -> DataFrame:
    """When the new lander first appeared."""
    t = Tables(spark, data_dir)
    return experiments.variant_launch(t.pageviews, P.LANDING_VARIANT)


def landing_page_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounce rates of the home page and the new lander after its launch."""
    t = Tables(spark, data_dir)
    return experiments.landing_page_test(t.sessions, t.pageviews, P.LANDING_CONTROL, P.LANDING_VARIANT,
                                         P.LANDING_TEST_PERIOD, P.SEGMENT)


def session_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing time and page of each paid nonbrand session in the summer range."""
    t = Tables(spark, data_dir)
    return sessions.session_landings(t.sessions, t.pageviews, P.LANDINGS_PERIOD, P.SEGMENT)


def weekly_landing_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly home versus lander sessions with the overall bounce percent."""
    t = Tables(spark, data_dir)
    return pages.weekly_landing_trend(t.sessions, t.pageviews, P.LANDINGS_PERIOD, P.SEGMENT,
                                      (P.LANDING_CONTROL, P.LANDING_VARIANT))


def funnel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions reaching each funnel step."""
    t = Tables(spark, data_dir)
    return funnels.funnel_counts(t.sessions, t.pageviews, P.FUNNEL_STEPS, P.FUNNEL_PERIOD, P.SEGMENT)


def funnel_clickthrough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click-through percent between consecutive funnel steps."""
    return funnels.funnel_clickthrough(funnel_counts(spark, data_dir), P.FUNNEL_STEPS)


def billing_page_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per session of the old and new billing page after launch."""
    t = Tables(spark, data_dir)
    return experiments.billing_page_test(t.pageviews, t.orders, P.BILLING_CONTROL, P.BILLING_VARIANT,
                                         P.BILLING_TEST_PERIOD)


# --------------------------------------------------------------------------
# Session-level building blocks.

def first_pageviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """First view of each session among views before the entry-page cut-off."""
    t = Tables(spark, data_dir)
    return sessions.first_pageviews(t.pageviews, P.ENTRY_PAGES_PERIOD)


def session_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing view and view count of every session."""
    t = Tables(spark, data_dir)
    return sessions.session_facts(t.sessions, t.pageviews)


def sessions_landing_on(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions landing on the home page or the new lander."""
    t = Tables(spark, data_dir)
    facts = sessions.session_facts(t.sessions, t.pageviews)
    return sessions.sessions_landing_on(facts, (P.LANDING_CONTROL, P.LANDING_VARIANT))


def bounced_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions with exactly one view."""
    t = Tables(spark, data_dir)
    return sessions.bounced_sessions(sessions.session_views(t.sessions, t.pageviews))


def pageviews_after_launch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views made after the new billing page launched."""
    t = Tables(spark, data_dir)
    return experiments.pageviews_after_launch(t.pageviews, P.BILLING_VARIANT, require_time=False)


def pageview_step_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-range views of paid nonbrand sessions flagged by funnel step."""
    t = Tables(spark, data_dir)
    return funnels.pageview_step_flags(t.sessions, t.pageviews, P.FUNNEL_STEPS, P.FUNNEL_PERIOD,
                                       P.SEGMENT)


def session_step_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per paid nonbrand session, the funnel steps it reached."""
    t = Tables(spark, data_dir)
    return funnels.session_step_flags(t.sessions, t.pageviews, P.FUNNEL_STEPS, P.FUNNEL_PERIOD,
                                      P.SEGMENT)


# --------------------------------------------------------------------------
# Comparisons of results.

def variant_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lift of the new lander and the new billing page over their controls."""
    landing = landing_page_test(spark, data_dir)
    billing = billing_page_test(spark, data_dir)
    return experiments.variant_lift(
        landing, "landing", "landing_page", "total_sessions", "bounced_sessions",
        P.LANDING_CONTROL, P.LANDING_VARIANT,
    ).unionByName(experiments.variant_lift(
        billing, "billing", "billing_page", "sessions", "orders",
        P.BILLING_CONTROL, P.BILLING_VARIANT,
    ))


def funnel_bottlenecks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel steps ranked by click-through, worst first."""
    return funnels.funnel_bottlenecks(funnel_counts(spark, data_dir), P.FUNNEL_STEPS)


# --------------------------------------------------------------------------
# Channel reporting over the whole history (normalised channels).

def channel_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned ad tags, device and channel group of every session."""
    return channels.channel_normalization(Tables(spark, data_dir).sessions)


def channel_device_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion per channel and device over the whole history."""
    t = Tables(spark, data_dir)
    return channels.channel_device_conversion(t.sessions, t.orders)


def weekly_conversion_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly conversion per channel."""
    t = Tables(spark, data_dir)
    return channels.weekly_conversion_by_channel(t.sessions, t.orders)


def revenue_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, margin and revenue per session of each channel."""
    t = Tables(spark, data_dir)
    return channels.revenue_by_channel(t.sessions, t.orders)


def refund_adjusted_margin_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, margin and refunds per channel, with margin net of refunds."""
    t = Tables(spark, data_dir)
    return channels.refund_adjusted_margin_by_channel(t.sessions, t.orders, t.refunds)


def daily_traffic_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sessions and orders per channel."""
    t = Tables(spark, data_dir)
    return channels.daily_traffic_by_channel(t.sessions, t.orders)


def weekday_hour_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions and orders by weekday and hour."""
    t = Tables(spark, data_dir)
    return channels.weekday_hour_traffic(t.sessions, t.orders)


def brand_share_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly brand and unpaid traffic against paid nonbrand traffic."""
    return channels.brand_share_weekly(Tables(spark, data_dir).sessions)


def repeat_session_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """New against repeat sessions."""
    t = Tables(spark, data_dir)
    return channels.repeat_session_conversion(t.sessions, t.orders)


def monthly_business_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sessions, orders, conversion and revenue."""
    t = Tables(spark, data_dir)
    return channels.monthly_business_summary(t.sessions, t.orders)


def touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders credited to channels by first and last touch."""
    t = Tables(spark, data_dir)
    return channels.touch_attribution(t.sessions, t.orders)


# --------------------------------------------------------------------------
# Products and orders.

def product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly items, revenue and margin per product."""
    t = Tables(spark, data_dir)
    return commerce.product_sales(t.order_items, t.products)


def monthly_refund_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly refund rate per product by month of sale."""
    t = Tables(spark, data_dir)
    return commerce.monthly_refund_rates(t.order_items, t.refunds)


def cross_sell_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products bought together."""
    t = Tables(spark, data_dir)
    return commerce.cross_sell_pairs(t.orders, t.order_items)


def product_page_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product page views going on to the cart and to the order confirmation."""
    t = Tables(spark, data_dir)
    return commerce.product_page_funnel(t.products, t.pageviews)


# --------------------------------------------------------------------------
# Data quality and repair lists.

def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of known defects in the raw tables."""
    t = Tables(spark, data_dir)
    return quality.data_quality_report(t.sessions, t.pageviews, t.orders)


def orphan_pageviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pageviews whose session is missing."""
    t = Tables(spark, data_dir)
    return pages.orphan_pageviews(t.pageviews, t.sessions)


def sessions_without_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions that recorded no pageview."""
    t = Tables(spark, data_dir)
    return pages.sessions_without_views(t.sessions, t.pageviews)


# --------------------------------------------------------------------------
# Page behaviour over the whole history.

def exit_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exits and exit rate per page."""
    return pages.exit_pages(Tables(spark, data_dir).pageviews)


def page_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue of page URLs with first and last sighting and volume."""
    return pages.page_first_seen(Tables(spark, data_dir).pageviews)


def landing_page_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, bounce rate and orders per session of every landing page."""
    t = Tables(spark, data_dir)
    return pages.landing_page_conversion(t.sessions, t.pageviews, t.orders)


def landing_page_conversion_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing page bounce and order rates within each marketing channel."""
    t = Tables(spark, data_dir)
    return pages.landing_page_conversion_by_channel(t.sessions, t.pageviews, t.orders)


def weekly_lander_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly share of paid sessions landing on each page, to date A/B splits."""
    t = Tables(spark, data_dir)
    return pages.weekly_lander_split(t.sessions, t.pageviews)


def session_depth_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions and orders per number of pages viewed."""
    t = Tables(spark, data_dir)
    return pages.session_depth_histogram(t.sessions, t.pageviews, t.orders)


# --------------------------------------------------------------------------
# Test and funnel breakdowns.

def billing_test_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """The billing page test split by device type."""
    t = Tables(spark, data_dir)
    return experiments.billing_page_test(t.pageviews, t.orders, P.BILLING_CONTROL, P.BILLING_VARIANT,
                                         P.BILLING_TEST_PERIOD, sessions=t.sessions, by=("device_type",))


def landing_test_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landing page test split by device type."""
    t = Tables(spark, data_dir)
    return experiments.landing_page_test(t.sessions, t.pageviews, P.LANDING_CONTROL, P.LANDING_VARIANT,
                                         P.LANDING_TEST_PERIOD, P.SEGMENT, by=("device_type",))


def ab_test_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-proportion z-tests of the landing and billing page tests."""
    t = Tables(spark, data_dir)
    landing = landing_page_test(spark, data_dir)
    billing = experiments.billing_converting_sessions(t.pageviews, t.orders, P.BILLING_CONTROL,
                                                      P.BILLING_VARIANT, P.BILLING_TEST_PERIOD)
    return experiments.two_proportion_test(
        landing, "landing", "landing_page", "total_sessions", "bounced_sessions",
        P.LANDING_CONTROL, P.LANDING_VARIANT,
    ).unionByName(experiments.two_proportion_test(
        billing, "billing", "billing_page", "sessions", "converted",
        P.BILLING_CONTROL, P.BILLING_VARIANT,
    ))


def ordered_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions passing the funnel steps in order, from the new lander."""
    t = Tables(spark, data_dir)
    return funnels.ordered_funnel(t.sessions, t.pageviews, P.FUNNEL_STEPS, P.ORDERED_FUNNEL_ENTRY,
                                  P.FUNNEL_PERIOD, P.SEGMENT)


def funnel_by_landing_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel counts per landing page."""
    t = Tables(spark, data_dir)
    return funnels.funnel_by_landing_page(t.sessions, t.pageviews, P.FUNNEL_STEPS, P.FUNNEL_PERIOD,
                                          P.SEGMENT)


def funnel_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel counts per device type."""
    t = Tables(spark, data_dir)
    return funnels.funnel_counts(t.sessions, t.pageviews, P.FUNNEL_STEPS, P.FUNNEL_PERIOD, P.SEGMENT,
                                 by=("device_type",))


# --------------------------------------------------------------------------
# Navigation, durations and approximate dashboards.

def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direct page-to-page moves within sessions."""
    return navigation.page_transitions(Tables(spark, data_dir).pageviews)


def session_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact session duration percentiles per channel."""
    t = Tables(spark, data_dir)
    return channels.session_duration_quantiles(t.sessions, t.pageviews)


def approx_top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated sessions per page over the whole history."""
    return approx.approx_top_pages(Tables(spark, data_dir).pageviews)


def approx_distinct_users_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct visitors per channel."""
    return approx.approx_distinct_users_by_channel(Tables(spark, data_dir).sessions)


def approx_pages_per_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate views-per-session percentiles per channel."""
    t = Tables(spark, data_dir)
    return approx.approx_pages_per_session_quantiles(t.sessions, t.pageviews)


def page_conversion_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance of reaching the order confirmation page from every page."""
    return navigation.page_conversion_probability(Tables(spark, data_dir).pageviews)


# --------------------------------------------------------------------------
# Models and attribution.

def conversion_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order propensity of recent sessions, learned from earlier ones."""
    t = Tables(spark, data_dir)
    return modeling.conversion_propensity(t.sessions, t.pageviews, t.orders, P.PROPENSITY_CUTOFF)


def session_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly sessions per channel for the coming weeks."""
    t = Tables(spark, data_dir)
    return modeling.session_volume_forecast(t.sessions, t.bid_changes)


def markov_channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders attributed to channels by Markov removal effect."""
    t = Tables(spark, data_dir)
    return attribution.markov_channel_attribution(t.sessions, t.orders)


# --------------------------------------------------------------------------
# Routes, tracking faults and development over time.

def visit_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, orders and revenue of every route through the site."""
    t = Tables(spark, data_dir)
    return clickstream.visit_paths(t.pageviews, t.orders)


def order_tracking_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions whose orders and confirmation views disagree."""
    t = Tables(spark, data_dir)
    return clickstream.order_tracking_audit(t.pageviews, t.orders, t.sessions)


def traffic_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a channel and device broke from their usual level."""
    t = Tables(spark, data_dir)
    return trends.traffic_alerts(t.sessions, t.orders)


def conversion_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """What moved each month's overall conversion."""
    t = Tables(spark, data_dir)
    return trends.conversion_change_drivers(t.sessions, t.orders)


def visitor_cohort_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns, orders and revenue of visitors by month since their first visit."""
    t = Tables(spark, data_dir)
    return trends.visitor_cohort_value(t.sessions, t.orders, t.refunds)


def rebuilt_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits by inactivity, whatever session their views were filed under."""
    t = Tables(spark, data_dir)
    return clickstream.rebuilt_visits(t.pageviews, t.sessions)


def first_order_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of visitors who have ordered, by days since their first visit."""
    t = Tables(spark, data_dir)
    return trends.first_order_delay(t.sessions, t.orders)
