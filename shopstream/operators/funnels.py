"""Conversion funnels.

A funnel is a list of ``(name, url)`` steps. The standard funnel is
*independent*: a session reaches a step if it viewed that exact URL among the
in-range views, whatever the order, so a later step can count more sessions
than an earlier one. :func:`ordered_funnel` is the strict alternative where
steps must be passed in sequence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shopstream.functions.channels import Segment
from shopstream.functions.rates import pct
from shopstream.functions.time import Period
from shopstream.operators.sessions import PVID, SID, URL, select_sessions, view_stats

Steps = Sequence[tuple[str, str]]


def _step_views(sessions: DataFrame, pageviews: DataFrame, steps: Steps, period: Period,
                segment: Segment | None) -> DataFrame:
    """Views timed in ``period`` of sessions in ``segment``, with 0/1 step flags.

    Rows repeated whole are not removed here; callers that only take maxima
    do not need it.
    """
    chosen = select_sessions(sessions, None, segment).select(SID)
    views = pageviews.where(period.contains("created_at")).join(chosen, SID, "left_semi")
    flags = [F.when(F.col(URL) == url, 1).otherwise(0).alias(f"{name}_flag") for name, url in steps]
    return views.select(PVID, SID, URL, *flags)


def pageview_step_flags(sessions: DataFrame, pageviews: DataFrame, steps: Steps, period: Period,
                        segment: Segment | None) -> DataFrame:
    """One row per distinct in-range view of a selected session, with step flags.

    Columns: ``website_pageview_id, website_session_id, pageview_url,
    <step>_flag...``.
    """
    return _step_views(sessions, pageviews, steps, period, segment).distinct()


def session_step_flags(sessions: DataFrame, pageviews: DataFrame, steps: Steps, period: Period,
                       segment: Segment | None) -> DataFrame:
    """Per session with an in-range view: whether it reached each step (0/1).

    Columns: ``website_session_id, made_to_<step>...``.
    """
    views = _step_views(sessions, pageviews, steps, period, segment)
    return views.groupBy(SID).agg(
        *[F.max(f"{name}_flag").alias(f"made_to_{name}") for name, _ in steps]
    )


def _count_steps(flags: DataFrame, steps: Steps, by: Sequence[str] = ()) -> DataFrame:
    counts = [F.count_if(F.col(f"made_to_{name}") == 1).alias(f"to_{name}") for name, _ in steps]
    grouped = flags.groupBy(*by) if by else flags
    return grouped.agg(F.count(SID).alias("total_sessions"), *counts)


def funnel_counts(sessions: DataFrame, pageviews: DataFrame, steps: Steps, period: Period,
                  segment: Segment | None, by: Sequence[str] = ()) -> DataFrame:
    """Sessions with an in-range view, and how many reached each step.

    ``by`` names session columns (such as ``device_type``) to split on; with
    none, exactly one row. Columns: ``*by, total_sessions, to_<step>...``.
    """
    flags = session_step_flags(sessions, pageviews, steps, period, segment)
    if by:
        flags = flags.join(sessions.select(SID, *by), SID)
    return _count_steps(flags, steps, by)


def funnel_by_landing_page(sessions: DataFrame, pageviews: DataFrame, steps: Steps, period: Period,
                           segment: Segment | None) -> DataFrame:
    """Funnel counts split by each session's landing page over all its views.

    Columns: ``landing_page, total_sessions, to_<step>...``.
    """
    flags = session_step_flags(sessions, pageviews, steps, period, segment)
    landing = view_stats(pageviews, count_views=False).select(SID, "landing_page")
    return _count_steps(flags.join(landing, SID), steps, ["landing_page"])


def funnel_clickthrough(counts: DataFrame, steps: Steps) -> DataFrame:
    """Each step count as a percent of the one before it (the first of the total).

    Columns: ``total_sessions, to_<step>_pct...``.
    """
    prev = ["total_sessions"] + [f"to_{name}" for name, _ in steps[:-1]]
    return counts.select(
        "total_sessions",
        *[pct(f"to_{name}", p).alias(f"to_{name}_pct") for (name, _), p in zip(steps, prev)],
    )


def funnel_bottlenecks(counts: DataFrame, steps: Steps) -> DataFrame:
    """One row per step ranked by click-through, worst first.

    ``sessions_lost`` is the previous count minus this one (it may be
    negative for an unordered funnel). ``bottleneck_rank`` orders the exact
    ratios ascending, ties by step order, NULL ratios last.
    Columns: ``step_order, step_url, sessions_reached, sessions_lost,
    clickthrough_pct, bottleneck_rank``.
    """
    prev = ["total_sessions"] + [f"to_{name}" for name, _ in steps[:-1]]
    rows = F.array(*[
        F.struct(
            F.lit(i + 1).alias("step_order"),
            F.lit(url).alias("step_url"),
            F.col(f"to_{name}").alias("sessions_reached"),
            F.col(p).alias("prev"),
        )
        for i, ((name, url), p) in enumerate(zip(steps, prev))
    ])
    long = counts.select(F.inline(rows))
    exact = F.when(F.col("prev") != 0,
                   F.col("sessions_reached").cast("decimal(38,18)") / F.col("prev").cast("decimal(38,0)"))
    # The window spans the handful of step rows of one funnel, never session data.
    rank_window = Window.orderBy(exact.asc_nulls_last(), F.col("step_order"))
    return long.select(
        "step_order",
        "step_url",
        "sessions_reached",
        (F.col("prev") - F.col("sessions_reached")).alias("sessions_lost"),
        pct("sessions_reached", "prev").alias("clickthrough_pct"),
        F.row_number().over(rank_window).alias("bottleneck_rank"),
    )


def ordered_funnel(sessions: DataFrame, pageviews: DataFrame, steps: Steps, entry_page: str,
                   period: Period, segment: Segment | None) -> DataFrame:
    """Sessions passing the steps in sequence, from a required entry page.

    Selected sessions (``period`` on start time, ``segment``) whose lowest-id
    view is ``entry_page``. A session reaches step k if it has views of steps
    1..k with strictly increasing ids. Matching is greedy, step by step: the
    earliest view of step k after the view matched for step k-1. Each step is
    one join of that step's views with the previous step's match per session,
    then a minimum per session, so no session's views are ever gathered in
    one place. Exactly one row: ``total_sessions, to_<step>...``.
    """
    chosen = select_sessions(sessions, period, segment).select(SID)
    landing = view_stats(pageviews, count_views=False)
    entered = (
        chosen.join(landing, SID)
        .where(F.col("landing_page") == entry_page)
        .select(SID, F.col("first_pageview_id").alias("matched"))
    )
    step_urls = [url for _, url in steps]
    candidate = pageviews.where(F.col(URL).isin(step_urls)).join(entered.select(SID), SID, "left_semi")
    reached = entered
    stages = [entered.select(F.lit(0).alias("step"))]
    for k, (_, url) in enumerate(steps, start=1):
        views = candidate.where(F.col(URL) == url).select(SID, PVID)
        reached = (
            views.join(reached, SID)
            .where(F.col(PVID) > F.col("matched"))
            .groupBy(SID)
            .agg(F.min(PVID).alias("matched"))
        )
        stages.append(reached.select(F.lit(k).alias("step")))
    union = stages[0]
    for stage in stages[1:]:
        union = union.unionByName(stage)
    return union.agg(
        F.count_if(F.col("step") == 0).alias("total_sessions"),
        *[F.count_if(F.col("step") == k).alias(f"to_{name}") for k, (name, _) in enumerate(steps, start=1)],
    )
