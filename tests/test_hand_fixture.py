"""Reports on a nine-session shop built by hand to hit the tricky cases.

All rows are made up for the test. Session 1 starts on a Saturday and lands
on a Sunday; session 2 launches the new lander; session 4 walks the whole
funnel with a reload and two orders; session 5 has no views; session 6 has
no ad tags and launches the new billing page; session 7 skips steps and sees
both billing pages; session 8's view ids disagree with their times; session
9 starts exactly on the upper bound.
"""

from __future__ import annotations

import datetime as dt

import pytest

from shopstream.functions.channels import PAID_NONBRAND
from shopstream.functions.time import Period
from shopstream.operators import experiments, funnels, pages, sessions, traffic
from shopstream.sources.schemas import schema_of

G = "https://g.example"
LO, HI = "2012-06-01", "2012-06-10"
STEPS = (("products", "/products"), ("item", "/item"), ("cart", "/cart"),
         ("shipping", "/shipping"), ("billing", "/billing"), ("thank_you", "/thank-you"))


def t(day: int, h: int = 0, m: int = 0, s: int = 0) -> dt.datetime:
    return dt.datetime(2012, 6, day, h, m, s)


@pytest.fixture(scope="module")
def shop(spark):
    sess = [
        (1, t(2, 23, 59, 50), "gsearch", "nonbrand", G, "desktop"),
        (2, t(3, 10), "gsearch", "nonbrand", G, "mobile"),
        (3, t(4, 10), "gsearch", "nonbrand", G, "desktop"),
        (4, t(5, 10), "gsearch", "nonbrand", G, "desktop"),
        (5, t(6, 10), "gsearch", "nonbrand", G, "tablet"),
        (6, t(7, 10), None, None, None, "mobile"),
        (7, t(8, 10), "gsearch", "nonbrand", G, "mobile"),
        (8, t(9, 9), "gsearch", "brand", G, "desktop"),
        (9, t(10), "gsearch", "nonbrand", G, "desktop"),
    ]
    s = spark.createDataFrame(
        [(i, c, 100 + i, 0, src, camp, None, dev, ref) for i, c, src, camp, ref, dev in sess],
        schema_of("website_sessions"))
    views = []

    def walk(first_id, sid, start, urls):
        for k, url in enumerate(urls):
            views.append((first_id + k, start + dt.timedelta(minutes=k), sid, url))

    walk(1, 1, t(3, 0, 0, 5), ["/home"])
    walk(2, 2, t(3, 10), ["/lander-1", "/products"])
    walk(4, 3, t(4, 10), ["/lander-1"])
    walk(5, 4, t(5, 10), ["/home", "/products", "/products", "/item", "/cart", "/shipping", "/billing",
                          "/thank-you"])
    walk(13, 6, t(7, 10), ["/home", "/billing-2"])
    walk(15, 7, t(8, 10), ["/lander-1", "/cart", "/billing", "/billing-2", "/thank-you"])
    views.append((20, t(9, 9, 1), 8, "/home"))
    views.append((21, t(9, 9), 8, "/products"))
    walk(22, 9, t(10), ["/home", "/products"])
    pv = spark.createDataFrame(views, schema_of("website_pageviews"))
    o = spark.createDataFrame(
        [(1, t(5, 11), 4, 104, 1, 1, None, None), (2, t(5, 11), 4, 104, 1, 1, None, None),
         (3, t(8, 11), 7, 107, 1, 1, None, None)], schema_of("web_orders"))
    return s, pv, o


def rows(df, order=None):
    out = [tuple(r) for r in df.collect()]
    return out if order else sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


BEFORE = Period.before(HI)


def test_traffic_sources(shop):
    s, _, _ = shop
    got = {r[:3]: r[3] for r in rows(traffic.traffic_sources(s, BEFORE))}
    assert got == {("gsearch", "nonbrand", G): 6, (None, None, None): 1, ("gsearch", "brand", G): 1}


def test_conversion(shop):
    s, _, o = shop
    assert rows(traffic.session_conversion(s, o, BEFORE, PAID_NONBRAND)) == [(6, 3, 50.0)]
    got = rows(traffic.conversion_by_device(s, o, BEFORE, PAID_NONBRAND))
    assert got == sorted([("desktop", 3, 2, 66.67), ("mobile", 2, 1, 50.0), ("tablet", 1, 0, 0.0)])


def test_weeks(shop):
    s, _, _ = shop
    assert rows(traffic.weekly_sessions(s, BEFORE, PAID_NONBRAND)) == [
        (dt.date(2012, 6, 2), 22, 1), (dt.date(2012, 6, 3), 23, 5)]
    assert rows(traffic.weekly_sessions_by_device(s, Period.open(LO, HI), PAID_NONBRAND)) == [
        (dt.date(2012, 6, 2), 22, 1, 0, 1), (dt.date(2012, 6, 3), 23, 2, 2, 5)]


def test_pages(shop):
    s, pv, _ = shop
    top = dict(rows(pages.top_pages(pv, BEFORE)))
    assert top == {"/home": 4, "/lander-1": 3, "/products": 3, "/billing": 2, "/billing-2": 2, "/cart": 2,
                   "/thank-you": 2, "/item": 1, "/shipping": 1}
    # Top three: ties at 3 sessions are broken by URL.
    assert pages.top_pages(pv, BEFORE, k=3).collect() == [("/home", 4), ("/lander-1", 3), ("/products", 3)]
    assert dict(rows(pages.entry_pages(pv, BEFORE))) == {"/home": 4, "/lander-1": 3}
    assert rows(pages.bounce_rate(s, pv, BEFORE)) == [(4, 1, 0.25)]


def test_landing_test_and_launch(shop):
    s, pv, _ = shop
    assert rows(experiments.variant_launch(pv, "/lander-1")) == [(t(3, 10), 2)]
    got = rows(experiments.landing_page_test(s, pv, "/home", "/lander-1", BEFORE, PAID_NONBRAND))
    assert got == [("/home", 1, 0, 0.0), ("/lander-1", 2, 1, 0.5)]


def test_landings_and_trend(shop):
    s, pv, _ = shop
    landings = rows(sessions.session_landings(s, pv, Period.closed(LO, HI), PAID_NONBRAND))
    assert len(landings) == 7 and (5, None, None) in landings
    trend = rows(pages.weekly_landing_trend(s, pv, Period.closed(LO, HI), PAID_NONBRAND))
    assert trend == sorted([(24, dt.date(2012, 6, 10), 1, 0, 0.0), (23, dt.date(2012, 6, 3), 2, 3, 40.0),
                            (None, None, 0, 0, 0.0)], key=lambda r: tuple((v is None, str(v)) for v in r))


def test_funnel(shop):
    s, pv, _ = shop
    counts = funnels.funnel_counts(s, pv, STEPS, Period.closed(LO, HI), PAID_NONBRAND)
    assert rows(counts) == [(6, 2, 1, 2, 1, 2, 2)]
    assert rows(funnels.funnel_clickthrough(counts, STEPS)) == [(6, 33.33, 50.0, 200.0, 50.0, 200.0, 100.0)]
    ranked = {r[0]: r for r in rows(funnels.funnel_bottlenecks(counts, STEPS))}
    assert ranked[1][5] == 1 and ranked[3][5] == 5 and ranked[5][5] == 6
    assert ranked[3][3] == -1


def test_billing_test(shop):
    _, pv, o = shop
    got = rows(experiments.billing_page_test(pv, o, "/billing", "/billing-2", BEFORE))
    assert got == [("/billing", 1, 1, 1.0), ("/billing-2", 1, 1, 1.0)]


def test_ordered_funnel_needs_sequence(shop):
    s, pv, _ = shop
    got = rows(funnels.ordered_funnel(s, pv, STEPS, "/lander-1", Period.closed(LO, HI), PAID_NONBRAND))
    # Sessions 2, 3 and 7 enter on the lander; only session 2 views /products, and nobody goes further.
    assert got == [(3, 1, 0, 0, 0, 0, 0)]


def test_empty_selection_gives_one_row(shop):
    s, _, o = shop
    nothing = Period.before("2000-01-01")
    assert rows(traffic.session_conversion(s, o, nothing, PAID_NONBRAND)) == [(0, 0, None)]
    assert rows(traffic.conversion_by_device(s, o, nothing, PAID_NONBRAND)) == []


def test_session_spanning_launch(spark):
    s = spark.createDataFrame([(1, t(1), 1, 0, "gsearch", "nonbrand", None, "desktop", G),
                               (2, t(1), 2, 0, "gsearch", "nonbrand", None, "desktop", G)],
                              schema_of("website_sessions"))
    pv = spark.createDataFrame([(1, t(1), 1, "/products"), (2, t(1, 1), 2, "/lander-1"), (3, t(1, 2), 1, "/home")],
                               schema_of("website_pageviews"))
    got = rows(experiments.landing_page_test(s, pv, "/home", "/lander-1", BEFORE, PAID_NONBRAND))
    assert got == [("/home", 1, 0, 0.0)]


def test_launch_without_time_and_missing_variant(spark):
    pv = spark.createDataFrame([(1, t(1), 1, "/home"), (2, None, 2, "/billing-2"), (3, t(1, 5), 2, "/billing"),
                                (4, t(1, 6), 3, "/billing-2")], schema_of("website_pageviews"))
    assert rows(experiments.variant_launch(pv, "/lander-1")) == [(None, None)]
    after = rows(experiments.pageviews_after_launch(pv, "/billing-2"))
    assert [r[0] for r in after] == [3, 4]
    assert [r[0] for r in rows(experiments.pageviews_after_launch(pv, "/lander-1"))] == []


def test_reload_and_repeated_rows(spark):
    s = spark.createDataFrame([(1, t(1), 1, 0, None, None, None, "desktop", None),
                               (2, t(1), 2, 0, None, None, None, "desktop", None)], schema_of("website_sessions"))
    # Session 1 reloads the home page; session 2's only view is delivered twice.
    pv = spark.createDataFrame([(1, t(1), 1, "/home"), (2, t(1, 1), 1, "/home"),
                                (3, t(1), 2, "/home"), (3, t(1), 2, "/home")], schema_of("website_pageviews"))
    facts = {r[0]: r for r in rows(sessions.session_facts(s, pv))}
    assert facts[1][4] == 2 and facts[2][4] == 1
    assert rows(sessions.bounced_sessions(sessions.session_views(s, pv))) == [(2, "/home")]


def test_mixed_case_source_is_outside_segment(spark):
    s = spark.createDataFrame([(1, t(1), 1, 0, "GSearch", "nonbrand", None, "desktop", G)],
                              schema_of("website_sessions"))
    o = spark.createDataFrame([], schema_of("web_orders"))
    assert rows(traffic.session_conversion(s, o, BEFORE, PAID_NONBRAND)) == [(0, 0, None)]
