"""Clickstream, routes, alerts and cohorts on small made-up shops, and the laws they keep."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from shopstream.functions.pages import clean_page
from shopstream.operators import channels, clickstream, trends
from shopstream.plans import reports, runs
from shopstream.plans.storage import published
from shopstream.sources.schemas import schema_of
from shopstream.sources.tables import read_table
from tests.conftest import data_dir

DAY = dt.datetime(2013, 1, 1)


def visits(spark, *rows):
    """Sessions given as id, user, start and device; all are paid nonbrand."""
    full = [(i, at, user, 0, "gsearch", "nonbrand", None, device, None) for i, user, at, device in rows]
    return spark.createDataFrame(full, schema_of("website_sessions"))


def placed(spark, *rows):
    """Orders given as id, time, session, user and price."""
    full = [(i, at, sid, user, 1, 1, Decimal(price), Decimal(0)) for i, at, sid, user, price in rows]
    return spark.createDataFrame(full, schema_of("web_orders"))


def test_clean_pages(spark):
    urls = ["/Home", " /home/ ", "/cart?x=/Y", "?a", "", "///", "/a b/\t/", "/lander-1?"]
    want = ["/home", "/home", "/cart", "/", "/", "/", "/a b", "/lander-1"]
    df = spark.createDataFrame([(u,) for u in urls], "url string").select("url", clean_page("url").alias("page"))
    got = {r.url: (r.page, r.again) for r in df.select("*", clean_page("page").alias("again")).collect()}
    assert got == {u: (w, w) for u, w in zip(urls, want)}


def test_clickstream_of_a_crawler_session(spark):
    """Session 1 is so long that its ids and hours fall into many chunks; view 3 comes late and twice."""
    step = 700_000
    views = [(k * step, DAY + dt.timedelta(minutes=25 * k), 1, "/Home") for k in range(5, 40)]
    views += [(3, DAY + dt.timedelta(days=9), 1, "/cart/"), (4, None, 1, "/x?y"), (5, DAY, 2, "/home"), (6, DAY, 2, "/cart"), (7, DAY, 9, "/")]
    pv = spark.createDataFrame(views + views[:3] + views[-5:], schema_of("website_pageviews"))
    got = clickstream.clickstream(pv, visits(spark, (1, 1, DAY, "Desktop "), (2, 2, DAY, None))).collect()
    assert len(got) == len(views)
    one = sorted((r for r in got if r.website_session_id == 1), key=lambda r: r.website_pageview_id)
    assert [r.view_number for r in one] == list(range(1, 38)) and [r.is_exit for r in one] == [False] * 36 + [True]
    assert [r.seconds_on_page for r in one[:3]] == [None, None, 1500.0]
    assert one[-1].seconds_on_page == (9 * 24 * 60 - 39 * 25) * 60 and {r.device for r in one} == {"desktop"}
    two = {r.page: (r.view_number, r.is_exit, r.seconds_on_page, r.channel) for r in got if r.website_session_id == 2}
    assert two == {"/home": (1, False, None, "paid_nonbrand"), "/cart": (2, True, None, "paid_nonbrand")}
    assert [(r.channel, r.device) for r in got if r.website_session_id == 9] == [(None, None)]


def test_clickstream_mart_is_replaced(spark, scratch_dir):
    path = data_dir("sf0.001")
    first = runs.clickstream_mart(spark, path, scratch_dir)
    n = first.count()
    runs.clickstream_mart(spark, path, scratch_dir)
    assert published(spark, scratch_dir).count() == n
    laws = first.groupBy("website_session_id").agg(F.count_if(F.col("view_number") == 1).alias("starts"), F.count_if("is_exit").alias("exits"))
    assert laws.where("starts <> 1 or exits <> 1").isEmpty()


def test_visit_paths(spark):
    urls = {1: ["/home", "/CART", "/home?x", "/cart/"], 2: ["/Home", "/cart"], 3: ["/cart", "/home"]}
    views = [(10 * sid + k, None, sid, url) for sid, own in urls.items() for k, url in enumerate(own)]
    pv = spark.createDataFrame(views + views, schema_of("website_pageviews"))
    got = clickstream.visit_paths(pv, placed(spark, (1, DAY, 1, 1, "5.00"), (2, DAY, 1, 1, "2.50"), (3, DAY, None, 1, "9.00"), (4, DAY, 8, 1, "9.00")))
    assert sorted(map(tuple, got.collect())) == [("/cart > /home", 2, 1, 0, Decimal("0.00")), ("/home > /cart", 2, 2, 2, Decimal("7.50"))]


def test_paths_cover_all_sessions(spark):
    path = data_dir("odd")
    total = reports.visit_paths(spark, path).agg(F.sum("sessions")).first()[0]
    assert total == read_table(spark, path, "website_pageviews").select("website_session_id").distinct().count()


def test_tracking_faults(spark):
    """A lost order, a lost view, a repeated order, an unknown session; reloads and phone orders are no faults."""
    views = [(1, DAY, 1, "/thank-you"), (2, DAY, 3, "/Thank-You/"), (3, DAY, 4, "/thank-you?a"), (4, DAY, 4, "/thank-you"), (5, DAY, 5, "/home")]
    pv = spark.createDataFrame(views + views[:1], schema_of("website_pageviews"))
    orders = placed(spark, (7, DAY, 3, 3, "10.00"), (6, DAY, 3, 3, "4.00"), (8, DAY + dt.timedelta(1), 3, 3, "1.00"),
                    (9, DAY, 4, 4, "2.00"), (10, DAY, 6, 6, "3.00"), (11, DAY, None, 6, "3.00"))
    got = clickstream.order_tracking_audit(pv, orders, visits(spark, *((i, i, DAY, None) for i in (1, 3, 4, 5))))
    assert sorted(map(tuple, got.collect())) == [(1, True, 1, 0, Decimal(0)), (3, True, 1, 3, Decimal("11.00")), (6, False, 0, 1, Decimal(0))]


def test_alerts_find_planted_days(spark):
    """Twenty sessions a day, but none on day 70 and sixty on day 80; the tablet shows up once."""
    counts = {d: 20 for d in range(90)} | {70: 0, 80: 60}
    rows, sid = [], 0
    for day, n in counts.items():
        for _ in range(n):
            sid += 1
            rows.append((sid, sid, DAY + dt.timedelta(days=day, hours=3), "mobile"))
    rows.append((sid + 1, 1, DAY + dt.timedelta(days=60), "tablet"))
    rows.append((sid + 2, 1, None, "mobile"))
    got = trends.traffic_alerts(visits(spark, *rows), placed(spark, (1, DAY, 1, 1, "1.00"))).collect()
    assert len(got) == 90 * 2 * 2
    assert {((r.day - DAY.date()).days, r.metric, r.alert) for r in got if r.alert} == {(70, "sessions", "drop"), (80, "sessions", "spike")}
    day = {(r.day - DAY.date()).days: r for r in got if r.device == "mobile" and r.metric == "sessions"}
    assert day[55].expected is None and day[55].threshold is None
    assert (day[56].value, day[56].expected, day[56].threshold) == (20, 20.0, 3 * 20**0.5)


def test_drivers_add_up_to_the_change(spark):
    path = data_dir("odd")
    rows = reports.conversion_change_drivers(spark, path).collect()
    months = {r.month for r in rows}
    assert len(months) > 10
    for month in months:
        own = [r for r in rows if r.month == month]
        now, before = sum(r.sessions for r in own), sum(r.previous_sessions for r in own)
        change = 100 * (sum(r.orders for r in own) / now - sum(r.previous_orders for r in own) / before)
        assert abs(sum(r.mix_effect + r.rate_effect for r in own) - change) < 1e-6 * len(own) + 1e-9


def test_drivers_skip_a_month_after_a_gap(spark):
    at = [dt.datetime(2013, m, 5) for m in (1, 2, 4)]
    s = visits(spark, (1, 1, at[0], "mobile"), (2, 2, at[0], "desktop"), (3, 3, at[1], "mobile"), (4, 4, at[2], "mobile"))
    got = trends.conversion_change_drivers(s, placed(spark, (1, at[0], 2, 2, "1.00")))
    # Desktop leaves: the change of -50 points is all mix, as its rate is taken to stay.
    assert sorted(map(tuple, got.collect())) == [
        (dt.date(2013, 2, 1), "paid_nonbrand", "desktop", 0, 1, 0, 1, -37.5, 0.0), (dt.date(2013, 2, 1), "paid_nonbrand", "mobile", 1, 1, 0, 0, -12.5, 0.0)]


def test_cohorts(spark):
    """Visitor 1 returns in March, buys by phone before the first visit and in March, and sends a part back."""
    jan, feb, mar = (dt.datetime(2013, m, 9) for m in (1, 2, 3))
    s = visits(spark, (5, 1, feb, None), (6, 1, mar, None), (7, 2, feb, None), (8, 3, None, None))
    orders = placed(spark, (1, jan, None, 1, "10.00"), (2, mar, 6, 1, "5.00"), (3, mar, None, 3, "99.00"))
    refunds = spark.createDataFrame([(1, mar, 1, 1, Decimal("3.00")), (2, mar, 1, 1, Decimal("0.75"))], schema_of("order_item_refunds"))
    got = trends.visitor_cohort_value(s, orders, refunds).collect()
    first = (dt.date(2013, 2, 1), "paid_nonbrand")
    assert sorted(map(tuple, got)) == [(*first, 0, 2, 2, 1, Decimal("6.25"), Decimal("3.13")), (*first, 1, 2, 1, 1, Decimal("5.00"), Decimal("5.63"))]


def test_cohort_orders_are_all_orders_of_visitors(spark):
    path = data_dir("odd")
    users = read_table(spark, path, "website_sessions").where("created_at is not null").select("user_id").distinct()
    want = read_table(spark, path, "web_orders").join(users, "user_id", "left_semi").count()
    assert reports.visitor_cohort_value(spark, path).agg(F.sum("orders")).first()[0] == want


def seen(spark, *rows):
    """Views given as id, time, session and URL."""
    return spark.createDataFrame(list(rows), schema_of("website_pageviews"))


def test_rebuilt_visits(spark):
    """Sessions 1 and 2 are one visit, session 1 goes on days later, and a pause of 30 minutes is none."""
    at = lambda minutes, micros=0: DAY + dt.timedelta(minutes=minutes, microseconds=micros)
    s = visits(spark, (1, 7, DAY, None), (2, 7, DAY, None), (3, 8, DAY, None))
    views = [(1, at(50), 1, "/home"), (2, at(80), 2, "/cart"), (3, at(80), 1, "/billing"), (4, at(110, 1), 2, "/Home"), (5, at(9000), 1, "/cart"),
             (6, at(0), 3, "/b"), (7, at(0), 3, "/a"), (8, None, 3, "/home"), (9, at(1), 4, "/home")]
    got = clickstream.rebuilt_visits(seen(spark, *views, views[1], views[4], views[5]), s)
    assert sorted(map(tuple, got.collect())) == [
        (7, 1, at(50), at(80), "/home", "/billing", 3, 2), (7, 2, at(110, 1), at(110, 1), "/Home", "/Home", 1, 1),
        (7, 3, at(9000), at(9000), "/cart", "/cart", 1, 1), (8, 1, at(0), at(0), "/b", "/a", 2, 1)]


def test_visits_of_a_crawler(spark):
    """A made-up crawler that is never silent for weeks, then pauses now and then, against a plain walk over its views."""
    rng, minute, times = random.Random(5), 0, []
    for k in range(6000):
        minute += rng.choice((1, 5, 29, 30)) if k < 3000 else rng.choice((2, 30, 31, 59, 61, 200))
        times.append(DAY + dt.timedelta(minutes=minute))
    want = []
    for k, time in enumerate(times):
        if k == 0 or time - times[k - 1] > dt.timedelta(minutes=30):
            want.append([time, time, 0])
        want[-1][1:] = time, want[-1][2] + 1
    s = visits(spark, *[(i, 1, DAY, None) for i in range(40)])
    got = clickstream.rebuilt_visits(seen(spark, *[(k, time, k % 40, "/home") for k, time in enumerate(times)]).repartition(7), s)
    assert [[r.started_at, r.ended_at, r.views] for r in got.orderBy("visit_number").collect()] == want
    assert got.where(F.col("visit_number") == 1).first().sessions == 40


def test_first_order_delay(spark):
    """Visitor 1 orders after 25 hours, 2 never, 3 at once, 4 ordered before the first visit, 5 came on the last day."""
    hour = lambda n: DAY + dt.timedelta(hours=n)
    s = visits(spark, (1, 1, hour(0), None), (2, 1, hour(20), None), (3, 2, hour(0), None), (4, 3, hour(5), None), (5, 4, hour(5), None), (6, 5, hour(72), None),
               (7, 6, None, None))
    orders = placed(spark, (1, hour(25), 2, 1, "1.00"), (2, hour(30), 2, 1, "1.00"), (3, hour(5), None, 3, "1.00"), (4, hour(4), None, 4, "1.00"))
    got = sorted(map(tuple, trends.first_order_delay(s, orders).collect()))
    assert [r[:4] for r in got] == [("paid_nonbrand", 0, 4, 1), ("paid_nonbrand", 1, 2, 1), ("paid_nonbrand", 2, 1, 0), ("paid_nonbrand", 3, 1, 0)]
    assert [r[4] for r in got] == [0.25, 0.625, 0.625, 0.625]


def test_abandoned_carts(spark):
    """User 1 left at billing, 2 ordered at the time of the cart view, 3 came back after an order, 4 has an untimed cart view only."""
    at = lambda minutes: DAY + dt.timedelta(minutes=minutes)
    s = visits(spark, *[(i, i, DAY, None) for i in (1, 2, 3, 4)], (5, 3, DAY, None))
    products = spark.createDataFrame([(2, DAY, "Otter", "/otter"), (1, DAY, "Otter", "/Otter/"), (3, DAY, "Newt", "/newt")], schema_of("products"))
    views = [(1, at(1), 1, "/newt"), (2, at(2), 1, "/otter?x=1"), (3, at(3), 1, "/Cart/"), (4, None, 1, "/billing-2"), (5, at(4), 2, "/cart"),
             (6, at(1), 3, "/cart"), (7, at(1), 3, "/shipping"), (8, at(9), 5, "/cart"), (9, None, 4, "/cart"), (10, at(1), 6, "/cart")]
    orders = placed(spark, (1, at(4), None, 2, "1.00"), (2, at(5), 3, 3, "1.00"))
    want = [(1, at(3), 1, "billing", 1), (3, at(9), 5, "cart", None)]
    assert sorted(map(tuple, clickstream.abandoned_carts(seen(spark, *views), s, orders, products).collect())) == want
    twice = [df.unionAll(df) for df in (seen(spark, *views), s, orders, products)]
    assert sorted(map(tuple, clickstream.abandoned_carts(*twice).collect())) == want


def test_nothing_happened(spark):
    s, o = visits(spark), placed(spark)
    products = spark.createDataFrame([], schema_of("products"))
    pv, r = spark.createDataFrame([], schema_of("website_pageviews")), spark.createDataFrame([], schema_of("order_item_refunds"))
    for df in (clickstream.clickstream(pv, s), clickstream.visit_paths(pv, o), clickstream.order_tracking_audit(pv, o, s), trends.traffic_alerts(s, o),
               trends.conversion_change_drivers(s, o), trends.visitor_cohort_value(s, o, r), clickstream.rebuilt_visits(pv, s),
               clickstream.abandoned_carts(pv, s, o, products), trends.first_order_delay(s, o)):
        assert df.count() == 0


def test_first_touch_of_a_buyer_with_sessions_far_apart(spark):
    """Made-up visits: buyer 1 comes ever again, first without a time; visitor 3 buys nothing."""
    sessions = [(n << 18, 1, None if n < 5 else f"2013-01-{31 - n:02d}", "nonbrand" if n == 29 else "brand") for n in range(1, 30)]
    sessions += [(7, 2, None, "nonbrand"), (8, 2, None, "brand"), (9, 3, "2013-01-01", "brand")]
    s = spark.createDataFrame(sessions, "website_session_id long, user_id long, at string, utm_campaign string").select(
        "*", F.col("at").cast("timestamp_ntz").alias("created_at"), F.lit("gsearch").alias("utm_source"), F.lit(None).cast("string").alias("http_referer"))
    orders = spark.createDataFrame([(1, 1 << 18), (2, 9 << 18), (3, 8), (4, None), (5, 99)], "order_id long, website_session_id long")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = channels.touch_attribution(s, orders)
        assert sorted(map(tuple, got.collect())) == [("paid_brand", 0, 3), ("paid_nonbrand", 3, 0)]
        # Sessions are compared with the buyers before anything sorts or collects them.
        plan = got._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "ShuffledHashJoin [user_id" in plan and "LeftSemi" in plan, plan
