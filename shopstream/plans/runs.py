"""Batch entry points that write what they compute.

Two runs write a family of reports each, one output per report under
``<output_dir>/<report>``, and return the number of rows of each. Another writes the
clickstream table for other reports to read. Every run replaces the output of the
one before (see :mod:`shopstream.plans.storage`), so running twice over the same
input gives the same outputs and rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shopstream.operators import clickstream
from shopstream.plans import reports
from shopstream.plans.storage import job_dir, publish
from shopstream.sources import Tables

Report = Callable[[SparkSession, str], DataFrame]

TRAFFIC_ANALYSIS: Sequence[tuple[str, Report]] = (
    ("traffic_sources", reports.traffic_sources),
    ("session_conversion", reports.session_conversion),
    ("weekly_sessions", reports.weekly_sessions),
    ("conversion_by_device", reports.conversion_by_device),
    ("weekly_sessions_by_device", reports.weekly_sessions_by_device),
)

WEBSITE_PERFORMANCE: Sequence[tuple[str, Report]] = (
    ("top_pages", reports.top_pages),
    ("entry_pages", reports.entry_pages),
    ("bounce_rate", reports.bounce_rate),
    ("variant_launch", reports.variant_launch),
    ("landing_page_test", reports.landing_page_test),
    ("session_landings", reports.session_landings),
    ("weekly_landing_trend", reports.weekly_landing_trend),
    ("funnel_counts", reports.funnel_counts),
    ("funnel_clickthrough", reports.funnel_clickthrough),
    ("billing_page_test", reports.billing_page_test),
)

_RESULT = T.StructType([
    T.StructField("report_name", T.StringType(), False),
    T.StructField("rows_written", T.LongType(), False),
])


def run_reports(spark: SparkSession, data_dir: str, output_dir: str,
                family: Sequence[tuple[str, Report]], parallelism: int = 4) -> DataFrame:
    """Write every report of ``family`` under ``output_dir``; return the row counts.

    Reports are independent, so up to ``parallelism`` of them are submitted
    at once from separate threads; Spark schedules their jobs side by side,
    which keeps the cluster busy while small reports finish.
    """
    def write(item: tuple[str, Report]) -> tuple[str, int]:
        name, build = item
        return name, publish(build(spark, data_dir), report_output(output_dir, name)).count()

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        counts = list(pool.map(write, family))
    return spark.createDataFrame(counts, _RESULT)


def report_output(output_dir: str, name: str) -> str:
    """Where a run with ``output_dir`` writes report ``name``."""
    return f"{output_dir.rstrip('/')}/{name}"


def traffic_analysis_run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the five traffic-source reports and write each to its own output."""
    out = output_dir or job_dir(spark, "traffic_analysis", data_dir)
    return run_reports(spark, data_dir, out, TRAFFIC_ANALYSIS)


def website_performance_run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the ten website-performance reports and write each to its own output."""
    out = output_dir or job_dir(spark, "website_performance", data_dir)
    return run_reports(spark, data_dir, out, WEBSITE_PERFORMANCE)


def clickstream_mart(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the clickstream table, every view with its page, visit, place and time; return it."""
    t = Tables(spark, data_dir)
    return publish(clickstream.clickstream(t.pageviews, t.sessions), output_dir or job_dir(spark, "clickstream", data_dir))
