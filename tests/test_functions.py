"""Expression helpers: Sunday-first weeks, exact rounding, channels, periods."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shopstream.functions.channels import channel_group, normalized
from shopstream.functions.rates import money_ratio, pct, ratio, rounded_ratio
from shopstream.functions.time import Period, hour_start, week_num


def test_week_numbers(spark):
    days = ["2012-01-01", "2012-04-14", "2012-04-15", "2012-12-31", "2013-01-01", "2013-01-06"]
    df = spark.createDataFrame([(d,) for d in days], "d string").select(week_num(F.to_date("d")).alias("w"))
    assert [r[0] for r in df.collect()] == [1, 15, 16, 53, 0, 1]


def test_week_numbers_match_strftime_over_decades(spark):
    df = spark.sql("SELECT explode(sequence(DATE'2000-01-01', DATE'2030-12-31')) AS d")
    got = {r[0]: r[1] for r in df.select("d", week_num("d")).collect()}
    for d, w in got.items():
        assert w == int(d.strftime("%U"))


def test_rounding_is_exact_half_up(spark):
    df = spark.createDataFrame([(23, 160), (1, 0), (0, 5), (-23, 160), (2, 3), (None, 4)], "n long, d long")
    out = df.select(pct("n", "d"), ratio("n", "d"), rounded_ratio("n", "d", 2)).collect()
    assert [tuple(r) for r in out] == [(14.38, 0.1438, 0.14), (None, None, None), (0.0, 0.0, 0.0),
                                       (-14.38, -0.1438, -0.14), (66.67, 0.6667, 0.67), (None, None, None)]


def test_rounding_never_disagrees_with_exact_decimals(spark):
    pairs = [(n, d) for d in range(1, 301) for n in range(0, d + 1)]
    df = spark.createDataFrame(pairs, "n long, d long").select("n", "d", pct("n", "d").alias("p"))
    for n, d, p in df.collect():
        exact = (Decimal(100 * n) / Decimal(d)).quantize(Decimal("0.01"), rounding="ROUND_HALF_UP")
        assert p == float(exact), (n, d, p)


def test_money_ratio(spark):
    df = spark.createDataFrame([(Decimal("10.05"), 2), (Decimal("1.00"), 0)], "a decimal(20,2), d long")
    assert [r[0] for r in df.select(money_ratio("a", "d")).collect()] == [Decimal("5.03"), None]


def test_channels_ignore_case_and_space(spark):
    rows = [(" GSearch ", "NonBrand", None), ("bsearch", "brand ", "x"), ("socialbook", "desktop_targeted", None),
            (None, None, "https://www.gsearch.example"), (None, None, None)]
    df = spark.createDataFrame(rows, "utm_source string, utm_campaign string, http_referer string")
    got = [r[0] for r in df.select(channel_group()).collect()]
    assert got == ["paid_nonbrand", "paid_brand", "paid_other", "organic_search", "direct_type_in"]
    assert df.select(normalized("utm_source")).first()[0] == "gsearch"


def test_periods_and_hours_ignore_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    df = spark.sql("SELECT TIMESTAMP_NTZ'2012-03-11 02:30:00' AS t")
    assert df.select(hour_start("t")).first()[0] == dt.datetime(2012, 3, 11, 2, 0)
    assert df.where(Period.closed("2012-03-11 02:30:00", "2012-03-11 02:30:00").contains("t")).count() == 1
    assert df.where(Period.before("2012-03-11 02:30:00").contains("t")).count() == 0
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")


def test_lift_of_arms_with_billions_of_sessions(spark):
    from shopstream.operators.experiments import variant_lift

    counts = spark.createDataFrame([("/a", 4_000_000_000, 1_000_000_000), ("/b", 4_000_000_000, 1_200_000_000)], "page string, n long, x long")
    row = variant_lift(counts, "t", "page", "n", "x", "/a", "/b").first()
    assert (row.lift_points, row.lift_relative_pct) == (0.05, 20.0)
