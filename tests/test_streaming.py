"""Streaming monitors: final results equal the batch reports, across a restart."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shopstream.functions.channels import channel_group
from shopstream.functions.time import hour_start
from shopstream.plans import reports
from shopstream.plans.sql import reference_sql
from shopstream.sources.tables import read_table
from shopstream.streaming import arrivals, monitors
from tests.compare import duck
from tests.conftest import data_dir

SOURCE = "odd"


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _feed(spark, root, table, order, part, parts=3):
    """Deliver one half of ``table`` to a feed folder, file after file in ``order``.

    Files arrive one at a time, as a feed delivers them, so the stream sees
    them in arrival order.
    """
    df = read_table(spark, data_dir(SOURCE), table)
    # Whole-table windows are fine here: the test tables are small.
    chunk = F.ntile(2 * parts).over(Window.orderBy(order))
    df = df.withColumn("_chunk", chunk).cache()
    for c in range((part - 1) * parts + 1, part * parts + 1):
        (df.where(F.col("_chunk") == c).drop("_chunk").coalesce(1)
         .write.mode("append").parquet(os.path.join(root, f"{table}.parquet")))
    df.unpersist()


@pytest.fixture()
def feeds(spark, scratch_dir):
    root = os.path.join(scratch_dir, "feeds")

    def arrive(part):
        _feed(spark, root, "website_sessions", "website_session_id", part)
        _feed(spark, root, "website_pageviews", "website_pageview_id", part)
        _feed(spark, root, "web_orders", "order_id", part)
    return root, arrive


def test_traffic_monitor(spark, scratch_dir, feeds):
    root, arrive = feeds
    out = os.path.join(scratch_dir, "out")
    arrive(1)
    monitors.streaming_traffic_monitor(spark, root, out, max_files_per_trigger=2)
    arrive(2)
    got = monitors.streaming_traffic_monitor(spark, root, out, max_files_per_trigger=2)
    s = read_table(spark, data_dir(SOURCE), "website_sessions").where(F.col("created_at").isNotNull())
    want = s.groupBy(hour_start("created_at").alias("window_start"), channel_group().alias("channel")).agg(
        F.count("*").alias("sessions"))
    assert _rows(got) == _rows(want)


def test_pageview_dedup_and_bounce_monitor(spark, scratch_dir, feeds):
    root, arrive = feeds
    out = os.path.join(scratch_dir, "out")
    arrive(1)
    monitors.streaming_bounce_monitor(spark, root, out, max_files_per_trigger=2)
    arrive(2)
    got = monitors.streaming_bounce_monitor(spark, root, out, max_files_per_trigger=2)
    con = duck(data_dir(SOURCE))
    want = con.execute("""
        WITH v AS (SELECT DISTINCT * FROM website_pageviews),
        s AS (SELECT website_session_id, MIN(website_pageview_id) f, COUNT(*) n FROM v GROUP BY 1)
        SELECT CAST(v.created_at AS DATE), v.pageview_url, COUNT(*), COUNT(*) FILTER (WHERE s.n = 1)
        FROM s JOIN v ON v.website_pageview_id = s.f WHERE v.created_at IS NOT NULL GROUP BY 1, 2""").fetchall()
    assert _rows(got) == sorted(tuple(r) for r in want)
    clean = monitors.streaming_pageview_dedup(spark, root, os.path.join(scratch_dir, "dedup"))
    distinct = con.execute("SELECT DISTINCT * FROM website_pageviews").fetchall()
    assert _rows(clean) == sorted(tuple(r) for r in distinct)


def test_views_may_arrive_in_any_order(spark, scratch_dir):
    """Made-up views: old ones come last, and copies come in later files and later runs."""
    root, out = os.path.join(scratch_dir, "feeds"), os.path.join(scratch_dir, "out")

    def deliver(*views):
        rows = spark.createDataFrame(views, "id long, at string, sid long, url string")
        rows.select(F.col("id").alias("website_pageview_id"), F.col("at").cast("timestamp_ntz").alias("created_at"), F.col("sid").alias("website_session_id"),
                    F.col("url").alias("pageview_url")).coalesce(1).write.mode("append").parquet(os.path.join(root, "website_pageviews.parquet"))

    new, old, untimed = (9, "2014-05-01 10:00:00", 1, "/home"), (2, "2012-03-30 10:00:00", 2, "/cart"), (5, None, 3, "/home")
    deliver(new, untimed)
    deliver((8, "2014-04-01 10:00:00", 1, "/home"), new)
    assert monitors.streaming_pageview_dedup(spark, root, out, max_files_per_trigger=1).count() == 3
    deliver(old, untimed)
    deliver(new, old, old)
    got = monitors.streaming_pageview_dedup(spark, root, out, max_files_per_trigger=1)
    assert [r[0] for r in _rows(got)] == [2, 5, 8, 9]
    assert monitors.streaming_pageview_dedup(spark, root, out).count() == 4


def test_a_batch_that_is_run_again_counts_once(spark, scratch_dir):
    views = read_table(spark, data_dir("sf0.001"), "website_pageviews")
    keep = arrivals.new_views(scratch_dir)
    for number in (0, 1, 1, 0):
        keep(views.where(F.col("website_pageview_id") % 2 <= number), number)
    rows = arrivals.read_batches(spark, scratch_dir, arrivals.VIEWS)
    assert rows.count() == views.distinct().count()


def test_conversion_and_billing_monitors(spark, scratch_dir, feeds):
    root, arrive = feeds
    out = os.path.join(scratch_dir, "out")
    arrive(1)
    monitors.streaming_conversion_monitor(spark, root, out, max_files_per_trigger=2)
    monitors.streaming_billing_test_monitor(spark, root, out + "b", max_files_per_trigger=2)
    arrive(2)
    conv = monitors.streaming_conversion_monitor(spark, root, out, max_files_per_trigger=2)
    bill = monitors.streaming_billing_test_monitor(spark, root, out + "b", max_files_per_trigger=2)
    daily = reports.daily_traffic_by_channel(spark, data_dir(SOURCE))
    assert _rows(conv) == _rows(daily.select("day", "channel", "sessions", "orders"))
    assert _rows(bill) == _rows(reports.billing_page_test(spark, data_dir(SOURCE)))


def test_abandoned_carts_across_a_restart(spark, scratch_dir, feeds):
    """Visitors whose order comes in the second run leave the list."""
    root, arrive = feeds
    out = os.path.join(scratch_dir, "out")
    read_table(spark, data_dir(SOURCE), "products").write.parquet(os.path.join(root, "products.parquet"))
    arrive(1)
    before = {r.user_id for r in monitors.streaming_abandoned_carts(spark, root, out, max_files_per_trigger=2).collect()}
    arrive(2)
    got = monitors.streaming_abandoned_carts(spark, root, out, max_files_per_trigger=2)
    want = duck(data_dir(SOURCE)).execute(reference_sql("streaming_abandoned_carts")).fetchall()
    assert _rows(got.select(*[c for c in got.columns if c != "product_id"])) == sorted(r[:4] for r in want)
    assert {r.user_id: r.product_id for r in got.collect()} == {r[0]: r[4] for r in want}
    assert before - {r[0] for r in want}
