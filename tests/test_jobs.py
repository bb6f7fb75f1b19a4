"""Batch runs, ingest jobs and incremental facts: results, reruns and restarts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from shopstream.plans import incremental, ingest, reports, runs
from shopstream.plans.storage import publish, published
from shopstream.plans.sql import reference_sql
from shopstream.sources.schemas import schema_of
from shopstream.sources.tables import read_table
from tests.compare import assert_same, duck
from tests.conftest import data_dir


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_runs_write_every_report_and_rerun_the_same(spark, scratch_dir):
    path = data_dir("sf0.01")
    first = _rows(runs.traffic_analysis_run(spark, path, scratch_dir))
    again = _rows(runs.traffic_analysis_run(spark, path, scratch_dir))
    assert first == again
    assert [r[0] for r in first] == sorted(n for n, _ in runs.TRAFFIC_ANALYSIS)
    for name, count in first:
        assert count == getattr(reports, name)(spark, path).count()
        assert published(spark, runs.report_output(scratch_dir, name)).count() == count


def test_website_performance_run(spark, scratch_dir):
    path = data_dir("odd")
    result = dict(_rows(runs.website_performance_run(spark, path, scratch_dir)))
    assert set(result) == {n for n, _ in runs.WEBSITE_PERFORMANCE}
    assert result["funnel_counts"] == 1 and result["bounce_rate"] == 1
    assert result == dict(_rows(runs.website_performance_run(spark, path, scratch_dir)))


def test_ingest_sessions_quarantines_and_is_idempotent(spark, scratch_dir):
    path = data_dir("odd")
    clean = ingest.ingest_sessions(spark, path, scratch_dir)
    raw = read_table(spark, path, "website_sessions")
    assert _rows(clean) == _rows(raw.where(F.col("created_at").isNotNull()))
    q = ingest.quarantined(spark, scratch_dir, "website_sessions")
    assert q.count() == raw.where(F.col("created_at").isNull()).count()
    assert set(r[0] for r in q.select("reason").distinct().collect()) <= {"null_created_at"}
    assert _rows(ingest.ingest_sessions(spark, path, scratch_dir)) == _rows(clean)


def test_ingest_pageviews(spark, scratch_dir):
    path = data_dir("odd")
    clean = ingest.ingest_pageviews(spark, path, scratch_dir)
    con = duck(path)
    want = con.execute("""
        SELECT DISTINCT * FROM website_pageviews
        WHERE created_at IS NOT NULL
          AND website_session_id IN (SELECT website_session_id FROM website_sessions)""").fetchall()
    got = _rows(clean)
    assert got == sorted(tuple(r) for r in want)
    assert clean.select("website_pageview_id").distinct().count() == clean.count()
    assert _rows(ingest.ingest_pageviews(spark, path, scratch_dir)) == got


def _raw_views(spark, folder):
    """Made-up views, some repeated, without a time or of an unknown session; returns the ids of valid ones."""
    sessions = spark.range(40).select(*[F.col("id").cast(f.dataType).alias(f.name) if f.name == "website_session_id"
                                        else F.lit(None).cast(f.dataType).alias(f.name) for f in schema_of("website_sessions")])
    sessions.write.parquet(f"{folder}/website_sessions.parquet")
    time = F.when(F.col("id") % 10 > 0, F.lit("2013-01-01")).cast("timestamp_ntz")
    views = spark.range(100).select(F.col("id").alias("website_pageview_id"), time.alias("created_at"),
                                    (F.col("id") % 50).alias("website_session_id"), F.lit("/home").alias("pageview_url"))
    views.union(views.where("website_pageview_id % 7 = 0")).write.parquet(f"{folder}/website_pageviews.parquet")
    return [n for n in range(100) if n % 10 and n % 50 < 40]


def test_ingest_shuffles_whole_views_only_if_repeated(spark, scratch_dir, monkeypatch):
    valid, out, plans = _raw_views(spark, f"{scratch_dir}/raw"), f"{scratch_dir}/out", {}

    def record(df, path, *args):
        plans[os.path.relpath(path, out)] = df._jdf.queryExecution().executedPlan().toString()
        return publish(df, path, *args)

    monkeypatch.setattr(ingest, "publish", record)
    assert [r[0] for r in _rows(ingest.ingest_pageviews(spark, f"{scratch_dir}/raw", out))] == valid
    for output in ("clean/website_pageviews", "quarantine/website_pageviews"):
        above, *below = plans[output].split("Exchange hashpartitioning")
        assert "LeftAnti" in above and len(below) == 1 and "LeftSemi" in below[0], plans[output]


def test_ingest_with_long_lists_of_exceptions(spark, scratch_dir, monkeypatch):
    valid = _raw_views(spark, f"{scratch_dir}/raw")
    monkeypatch.setattr(ingest, "SHORT_LIST", 0)
    assert [r[0] for r in _rows(ingest.ingest_pageviews(spark, f"{scratch_dir}/raw", f"{scratch_dir}/out"))] == valid


def test_ingest_orders(spark, scratch_dir):
    path = data_dir("odd")
    clean = ingest.ingest_orders(spark, path, scratch_dir)
    con = duck(path)
    want = con.execute("""
        SELECT o.* FROM web_orders o
        JOIN (SELECT order_id, SUM(price_usd) p, SUM(cogs_usd) c FROM order_items GROUP BY 1) i
          ON i.order_id = o.order_id
        WHERE o.price_usd = i.p AND o.cogs_usd = i.c""").fetchall()
    assert _rows(clean) == sorted(tuple(r) for r in want)
    assert _rows(ingest.ingest_orders(spark, path, scratch_dir)) == _rows(clean)


def test_ingest_takes_in_added_and_changed_files(spark, scratch_dir):
    """Made-up sessions and views: a correction, a bad row, and a session that arrives after its view."""
    raw, out = os.path.join(scratch_dir, "raw"), os.path.join(scratch_dir, "out")

    def deliver(table, *rows):
        keys = ("website_session_id", "device_type") if table == "website_sessions" else ("website_pageview_id", "website_session_id")
        given = spark.createDataFrame(rows, f"{keys[0]} long, {keys[1]} {'string' if keys[1] == 'device_type' else 'long'}, at string")
        schema = schema_of(table)
        cols = [F.col("at").cast("timestamp_ntz").alias("created_at") if f.name == "created_at"
                else F.col(f.name).cast(f.dataType) if f.name in keys else F.lit(None).cast(f.dataType).alias(f.name) for f in schema]
        given.select(*cols).coalesce(1).write.mode("append").parquet(f"{raw}/{table}.parquet")

    deliver("website_sessions", (1, "desktop", "2012-05-01"), (2, "mobile", None))
    deliver("website_pageviews", (10, 1, "2012-05-01"), (11, 3, "2012-05-02"))
    assert ingest.ingest_sessions(spark, raw, out).count() == 1
    assert [r[0] for r in _rows(ingest.ingest_pageviews(spark, raw, out).select("website_pageview_id"))] == [10]
    deliver("website_sessions", (1, "tablet", "2012-05-01"), (3, "mobile", "2012-05-02"))
    got = _rows(ingest.ingest_sessions(spark, raw, out).select("website_session_id", "device_type"))
    assert got == [(1, "tablet"), (3, "mobile")]
    assert ingest.quarantined(spark, out, "website_sessions").count() == 1
    assert [r[0] for r in _rows(ingest.ingest_pageviews(spark, raw, out).select("website_pageview_id"))] == [10, 11]
    assert ingest.quarantined(spark, out, "website_pageviews").count() == 0


def test_orders_are_checked_again_when_items_come(spark, scratch_dir):
    """Made-up orders: a late item makes one order's total wrong and another's right."""
    raw, out = os.path.join(scratch_dir, "raw"), os.path.join(scratch_dir, "out")

    def deliver(table, *rows):
        given = spark.createDataFrame(rows, "id long, order_id long, price string")
        schema = schema_of(table)
        cols = {"price_usd": F.col("price"), "refund_amount_usd": F.col("price"), "cogs_usd": F.lit("0.00"), "order_id": F.col("order_id"),
                schema.names[0]: F.col("id")}
        given.select(*[cols.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schema]).coalesce(1).write.mode("append").parquet(f"{raw}/{table}.parquet")

    def clean(folder):
        return [r[0] for r in _rows(ingest.ingest_orders(spark, raw, folder).select("order_id"))]

    deliver("web_orders", (1, 1, "10.00"), (2, 2, "12.00"), (3, 3, "5.00"))
    deliver("order_items", (11, 1, "10.00"), (12, 2, "10.00"), (13, 9, "1.00"))
    deliver("order_item_refunds", (21, 1, "10.00"))
    assert clean(out) == [1]
    deliver("order_items", (14, 1, "3.00"), (15, 2, "2.00"))
    assert clean(out) == [2] == clean(out + "-fresh")
    assert dict(_rows(ingest.quarantined(spark, out, "web_orders").select("order_id", "reason"))) == {1: "price_mismatch", 3: "no_items"}
    assert _rows(ingest.quarantined(spark, out, "order_items").select("order_item_id", "reason")) == [(13, "unknown_order")]
    assert ingest.quarantined(spark, out, "order_item_refunds").count() == 1


def test_incremental_facts_take_in_rows_of_finished_days(spark, scratch_dir):
    """Files come in three parts: up to the middle of a day, most of the late rows, and copies of all."""
    path = data_dir("odd")
    feeds, state = os.path.join(scratch_dir, "feeds"), os.path.join(scratch_dir, "state")
    early = F.coalesce(F.col("created_at") < "2013-07-01 12:00:00", F.lit(False))
    parts = [early, ~early & (F.col("website_session_id") % 3 > 0), F.lit(True)]
    for n, part in enumerate(parts):
        for table in ("website_sessions", "website_pageviews"):
            rows = read_table(spark, path, table)
            # Views are delivered again with the last part; sessions only once.
            once = part if n < 2 or table == "website_pageviews" else ~(parts[0] | parts[1])
            rows.where(once).write.mode("append").parquet(f"{feeds}/{table}.parquet")
        result = incremental.session_facts_incremental(spark, feeds, state)
    assert_same(result, duck(path), reference_sql("session_facts"))
    again = incremental.session_facts_incremental(spark, feeds, state)
    assert again.inputFiles() == result.inputFiles()


def test_incremental_registered_query(spark):
    path = data_dir("sf0.001")
    assert_same(incremental.session_facts_incremental(spark, path), duck(path), reference_sql("session_facts"))
