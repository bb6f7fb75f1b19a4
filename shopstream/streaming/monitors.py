"""Continuously updated monitors of traffic, bounces, conversion, abandoned carts and the billing test.

* The traffic monitor is a streaming aggregation: hourly session counts per
  channel are kept in the query's state (one row per hour and channel, so
  the state grows with the time span, not with traffic) and every
  micro-batch publishes a full snapshot.
* The pageview feed is cleaned by comparing each micro-batch with what has been
  kept of the same months. There is no watermark: a view may come years late, and
  so may its copies.
* Bounce, conversion, cart and billing-test monitors land their feeds (cleaned
  pageviews, sessions, orders) into checkpointed append-only sinks and read
  the report over everything landed so far. Orders may land before or
  after their session, and views before the billing variant's launch view,
  yet every read reflects all data that has arrived.

Every function runs the streams until the available input is consumed and
returns the monitor's current result. Calling it again resumes from the
checkpoints; rows already processed are never counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.functions.channels import channel_group
from shopstream.functions.time import hour_start
from shopstream.operators import clickstream, experiments
from shopstream.operators.sessions import SID, view_stats, with_orders
from shopstream.plans import params as P
from shopstream.plans.storage import job_dir, publish, published
from shopstream.sources.schemas import schema_of
from shopstream.sources.tables import read_table
from shopstream.streaming.arrivals import arrived_views
from shopstream.streaming.feeds import land, read_feed, run_available


def _dirs(spark: SparkSession, job: str, data_dir: str, out_dir: str | None) -> str:
    return (out_dir or job_dir(spark, job, data_dir)).rstrip("/")


def streaming_traffic_monitor(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly sessions per channel. Columns: ``window_start, channel, sessions``."""
    base = _dirs(spark, "traffic_monitor", data_dir, out_dir)
    snapshots = f"{base}/snapshots"
    counts = (
        read_feed(spark, data_dir, "website_sessions", max_files_per_trigger)
        .where(F.col("created_at").isNotNull())
        .groupBy(hour_start("created_at").alias("window_start"),
                 channel_group().alias("channel"))
        .agg(F.count("*").alias("sessions"))
    )

    query = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", f"{base}/checkpoint")
        .foreachBatch(lambda batch, _: publish(batch, snapshots) and None)
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    latest = published(spark, snapshots)
    if latest is None:
        return spark.createDataFrame([], "window_start timestamp_ntz, channel string, sessions bigint")
    return latest


def _land_table(spark: SparkSession, data_dir: str, table: str, base: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    land(read_feed(spark, data_dir, table, max_files_per_trigger),
         f"{base}/{table}", f"{base}/checkpoints/{table}")
    return spark.read.schema(schema_of(table)).parquet(f"{base}/{table}")


def streaming_pageview_dedup(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """The clean pageview sink: one row per distinct pageview row."""
    base = _dirs(spark, "pageview_dedup", data_dir, out_dir)
    return arrived_views(spark, data_dir, base, max_files_per_trigger)


def streaming_bounce_monitor(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily sessions and bounces per landing page from the pageview feed.

    Columns: ``landing_date, landing_page, sessions, bounced_sessions``.
    """
    base = _dirs(spark, "bounce_monitor", data_dir, out_dir)
    views = arrived_views(spark, data_dir, base, max_files_per_trigger)
    stats = view_stats(views, count_views=False).where(F.col("landing_at").isNotNull())
    return stats.groupBy(F.to_date("landing_at").alias("landing_date"), "landing_page").agg(
        F.count(SID).alias("sessions"), F.count_if("bounced").alias("bounced_sessions"))


def streaming_conversion_monitor(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily sessions and their orders per channel from the session and order feeds.

    Columns: ``day, channel, sessions, orders``.
    """
    base = _dirs(spark, "conversion_monitor", data_dir, out_dir)
    sessions = _land_table(spark, data_dir, "website_sessions", base, max_files_per_trigger)
    orders = _land_table(spark, data_dir, "web_orders", base, max_files_per_trigger)
    s = sessions.where(F.col("created_at").isNotNull()).select(
        SID, F.to_date("created_at").alias("day"), channel_group().alias("channel")).dropDuplicates([SID])
    return (
        with_orders(s, orders.dropDuplicates(["order_id"]))
        .groupBy("day", "channel")
        .agg(F.count(SID).alias("sessions"), F.sum("n_orders").cast("long").alias("orders"))
    )


def streaming_billing_test_monitor(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Running billing page test over the landed pageview and order feeds.

    Columns: ``billing_page, sessions, orders, order_rate``.
    """
    base = _dirs(spark, "billing_test_monitor", data_dir, out_dir)
    views = arrived_views(spark, data_dir, base, max_files_per_trigger)
    orders = _land_table(spark, data_dir, "web_orders", base, max_files_per_trigger)
    return experiments.billing_page_test(views, orders.dropDuplicates(["order_id"]), P.BILLING_CONTROL,
                                         P.BILLING_VARIANT, P.BILLING_TEST_PERIOD)


def streaming_abandoned_carts(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Visitors who left a cart and have not ordered since, over everything that has arrived.

    An order takes its buyer off the list, also if it arrives before the cart view.
    Columns: ``user_id, carted_at, website_session_id, furthest_step, product_id``.
    """
    base = _dirs(spark, "abandoned_carts", data_dir, out_dir)
    views = arrived_views(spark, data_dir, base, max_files_per_trigger)
    sessions = _land_table(spark, data_dir, "website_sessions", base, max_files_per_trigger)
    orders = _land_table(spark, data_dir, "web_orders", base, max_files_per_trigger)
    return clickstream.abandoned_carts(views, sessions, orders, read_table(spark, data_dir, "products"))


__all__ = [
    "streaming_abandoned_carts",
    "streaming_billing_test_monitor",
    "streaming_bounce_monitor",
    "streaming_conversion_monitor",
    "streaming_pageview_dedup",
    "streaming_traffic_monitor",
]
