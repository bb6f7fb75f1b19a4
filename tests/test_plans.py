"""Plan shape: no Cartesian products or Python evaluation, filters reach the scan."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from shopstream.plans import reports
from tests.conftest import data_dir

REPORTS = sorted(
    name for name, fn in vars(reports).items()
    if callable(fn) and getattr(fn, "__module__", "") == reports.__name__
    and name not in {"conversion_propensity", "page_conversion_probability", "markov_channel_attribution"}
)
# Windows without a partition key are allowed only over a handful of step rows.
UNPARTITIONED_WINDOW_OK = {"funnel_bottlenecks"}


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", REPORTS)
def test_plan_shape(spark, name):
    plan = plan_of(getattr(reports, name)(spark, data_dir("sf0.001")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, bad
    windows = [b for b in plan.split("\n\n") if b.lstrip("()0123456789 ").startswith("Window")]
    if name not in UNPARTITIONED_WINDOW_OK:
        for block in windows:
            assert _partitioned(block), block


def _partitioned(block: str) -> bool:
    """Whether a Window node's spec starts with a partition key (not an order or frame)."""
    spec = block.split("windowspecdefinition(", 1)[1]
    depth, first = 0, ""
    for ch in spec:
        if ch in "([":
            depth += 1
        elif ch in ")]":
            if depth == 0:
                break
            depth -= 1
        elif ch == "," and depth == 0:
            break
        first += ch
    return not (first.startswith("specifiedwindowframe") or " ASC" in first or " DESC" in first)


def test_window_check_sees_unpartitioned_windows(spark):
    plan = plan_of(reports.funnel_bottlenecks(spark, data_dir("sf0.001")))
    block = next(b for b in plan.split("\n\n") if b.lstrip("()0123456789 ").startswith("Window"))
    assert not _partitioned(block)


def test_filters_are_pushed_to_the_scan(spark):
    plan = plan_of(reports.conversion_by_device(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(created_at), IsNotNull(utm_source), IsNotNull(utm_campaign)" in plan
    assert "EqualTo(utm_source,gsearch)" in plan
    top = plan_of(reports.top_pages(spark, data_dir("sf0.001")))
    assert "LessThan(created_at,2012-06-09T00:00)" in top
    assert "ReadSchema: struct<created_at:timestamp_ntz,website_session_id:bigint,pageview_url:string>" in top


def test_launch_bound_is_a_pushed_scalar_subquery(spark):
    plan = plan_of(reports.pageviews_after_launch(spark, data_dir("sf0.001")))
    assert "GreaterThan(website_pageview_id,ScalarSubquery" in plan


def test_session_filter_prunes_pageview_scan_when_joins_shuffle(spark):
    """With shuffle joins (large tables), Catalyst builds a Bloom filter from the
    selected sessions and applies it to the pageview scan before aggregating."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "1",
    }
    saved = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        buf = io.StringIO()
        with contextlib.redirect_stdout(buf):
            reports.bounce_rate(spark, data_dir("sf0.001")).explain(mode="extended")
        assert "might_contain" in buf.getvalue()
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)


@pytest.mark.parametrize("report", [reports.bounce_rate, reports.bounced_sessions, reports.landing_page_test,
                                    reports.landing_test_by_device, reports.weekly_landing_trend,
                                    reports.landing_page_conversion, reports.landing_page_conversion_by_channel,
                                    reports.ab_test_significance])
def test_bounces_need_no_distinct_count(spark, report):
    """View ids are reduced to their ends per session before the shuffle."""
    plan = plan_of(report(spark, data_dir("sf0.001")))
    assert "partial_max(website_pageview_id" in plan
    assert not re.search(r"count\(distinct website_pageview_id|count\(website_pageview_id", plan)
