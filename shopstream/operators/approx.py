"""Approximate reports for fast dashboards.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles
the Greenwald-Khanna sketch (``percentile_approx``); both merge partial
sketches across tasks, so their memory stays fixed however large a group is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.functions.channels import channel_group
from shopstream.operators.sessions import PVID, SID, URL

# Relative standard deviation of the distinct-count sketches: 1% keeps every
# estimate well inside a 5% error bound.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: rank error at most 1/accuracy.
QUANTILE_ACCURACY = 10_000


def approx_top_pages(pageviews: DataFrame) -> DataFrame:
    """Estimated distinct sessions per URL. Columns: ``pageview_url, sessions_est``."""
    return pageviews.groupBy(URL).agg(
        F.approx_count_distinct(SID, DISTINCT_RSD).cast("double").alias("sessions_est"))


def approx_distinct_users_by_channel(sessions: DataFrame) -> DataFrame:
    """Exact sessions and estimated distinct visitors per channel.

    Columns: ``channel, sessions, users_est``.
    """
    return sessions.groupBy(channel_group().alias("channel")).agg(
        F.count(SID).alias("sessions"),
        F.approx_count_distinct("user_id", DISTINCT_RSD).cast("double").alias("users_est"),
    )


def approx_pages_per_session_quantiles(sessions: DataFrame, pageviews: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of views per session, per channel.

    Sessions without views are left out. Columns: ``channel, sessions, p50,
    p90, p99``.
    """
    stats = pageviews.groupBy(SID).agg(F.count_distinct(PVID).alias("n_views"))
    s = sessions.select(SID, channel_group().alias("channel")).join(stats, SID)
    q = F.percentile_approx("n_views", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        s.groupBy("channel")
        .agg(F.count(SID).alias("sessions"), q.alias("_q"))
        .select("channel", "sessions",
                *[F.col("_q")[i].cast("long").alias(name) for i, name in enumerate(("p50", "p90", "p99"))])
    )
