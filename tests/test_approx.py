"""Approximate reports stay within their stated error bounds."""

from __future__ import annotations

from pyspark.sql import functions as F

from shopstream.functions.channels import channel_group
from shopstream.plans import reports
from tests.conftest import data_dir


def test_approx_top_pages_within_five_percent(spark):
    path = data_dir("sf0.01")
    est = {r[0]: r[1] for r in reports.approx_top_pages(spark, path).collect()}
    pv = spark.read.parquet(f"{path}/website_pageviews.parquet")
    exact = {r[0]: r[1] for r in pv.groupBy("pageview_url").agg(F.count_distinct("website_session_id")).collect()}
    assert set(est) == set(exact)
    for url, n in exact.items():
        assert abs(est[url] - n) <= 0.05 * n


def test_approx_distinct_users_within_five_percent(spark):
    path = data_dir("sf0.01")
    rows = {r["channel"]: r for r in reports.approx_distinct_users_by_channel(spark, path).collect()}
    s = spark.read.parquet(f"{path}/website_sessions.parquet")
    exact = s.groupBy(channel_group().alias("channel")).agg(
        F.count("*").alias("sessions"), F.count_distinct("user_id").alias("users")).collect()
    assert len(rows) == len(exact)
    for e in exact:
        r = rows[e["channel"]]
        assert r["sessions"] == e["sessions"]
        assert abs(r["users_est"] - e["users"]) <= 0.05 * e["users"]


def test_approx_quantiles_rank_error(spark):
    path = data_dir("odd")
    got = {r["channel"]: r for r in reports.approx_pages_per_session_quantiles(spark, path).collect()}
    s = spark.read.parquet(f"{path}/website_sessions.parquet")
    pv = spark.read.parquet(f"{path}/website_pageviews.parquet")
    depth = pv.groupBy("website_session_id").agg(F.count_distinct("website_pageview_id").alias("n"))
    per = (s.select("website_session_id", channel_group().alias("channel")).join(depth, "website_session_id")
           .groupBy("channel").agg(F.collect_list("n").alias("ns")).collect())
    for row in per:
        ns = row["ns"]
        r = got[row["channel"]]
        assert r["sessions"] == len(ns)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = r[col]
            assert sum(1 for n in ns if n < v) / len(ns) <= q + 0.01
            assert sum(1 for n in ns if n <= v) / len(ns) >= q - 0.01
