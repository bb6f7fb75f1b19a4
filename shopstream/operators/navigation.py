"""Navigation between pages: transitions and the chance of reaching an order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.functions.time import micros
from shopstream.operators.sequences import consecutive_pairs, id_chunk
from shopstream.operators.sessions import PVID, SID, URL


def view_transitions(pageviews: DataFrame) -> DataFrame:
    """One row per consecutive pair of distinct views within a session, by id.

    Columns: ``website_session_id, from_url, to_url``.
    """
    pairs = consecutive_pairs(pageviews, SID, PVID, URL, id_chunk(PVID))
    return pairs.select(SID, F.col(f"prev_{URL}").alias("from_url"), F.col(URL).alias("to_url"))


def page_transitions(pageviews: DataFrame) -> DataFrame:
    """How often visitors move directly from one page to another.

    Columns: ``from_url, to_url, transitions, sessions``.
    """
    return view_transitions(pageviews).groupBy("from_url", "to_url").agg(
        F.count("*").alias("transitions"), F.count_distinct(SID).alias("sessions"))


def session_durations(pageviews: DataFrame) -> DataFrame:
    """Seconds from the first to the last timed view, for sessions with two or more timed views.

    Columns: ``website_session_id, duration_s``. Durations are computed on the
    zone-free timestamps, so they do not depend on the session time zone.
    """
    timed = pageviews.where(F.col("created_at").isNotNull())
    return (
        timed.groupBy(SID)
        .agg((F.min(PVID) < F.max(PVID)).alias("_several"), F.min("created_at").alias("_lo"),
             F.max("created_at").alias("_hi"))
        .where(F.col("_several"))
        .select(SID, ((micros("_hi") - micros("_lo")) / 1e6).alias("duration_s"))
    )


EXIT = "exit"
#: Number of the goal page; other pages count up from 0.
GOAL = -1


def transition_counts(pageviews: DataFrame, absorbing: str = "/thank-you") -> DataFrame:
    """Counts of moves ``from_url -> to_url``, with ``exit`` after each session's last view.

    Moves out of ``absorbing`` are dropped. Columns: ``from_url, to_url, n``.
    """
    moves = view_transitions(pageviews).select("from_url", "to_url")
    exits = (
        pageviews.groupBy(SID).agg(F.max_by(F.col(URL), F.col(PVID)).alias("from_url"))
        .select("from_url", F.lit(EXIT).alias("to_url"))
    )
    return (
        moves.unionByName(exits)
        .where(F.col("from_url") != absorbing)
        .groupBy("from_url", "to_url")
        .agg(F.count("*").alias("n"))
    )


def page_conversion_probability(pageviews: DataFrame, goal: str = "/thank-you",
                                tolerance: float = 1e-12, max_sweeps: int = 10_000,
                                check_every: int = 6) -> DataFrame:
    """Chance of reaching ``goal`` before leaving the site, from every page.

    The site is an absorbing Markov chain: states are URLs plus ``exit``,
    with ``goal`` and ``exit`` absorbing and transition probabilities taken
    from observed moves. The probabilities solve ``p(u) = sum_v T(u,v) p(v)``
    with ``p(goal) = 1`` and ``p(exit) = 0``. They are found by value
    iteration, a sparse matrix-vector product per sweep (a join of the
    transitions with the current vector and a sum per page), which converges
    from below at the rate of the chain's spectral radius. Every
    ``check_every`` sweeps the vector is checkpointed, cutting the lineage,
    and the largest change over those sweeps is compared with ``tolerance``.
    Raises an error if the values still change after ``max_sweeps``.
    Columns: ``pageview_url, probability``; ``goal`` is included if viewed.
    """
    counts = transition_counts(pageviews, goal).checkpoint()
    # URLs with query strings are long and many, so the sweeps know pages by number. The
    # checkpoint fixes the numbers.
    pages = counts.select("from_url").distinct().withColumn("page", F.monotonically_increasing_id()).checkpoint()
    entered = pages.where(F.col("from_url") != EXIT).select(F.col("from_url").alias("to_url"), F.col("page").alias("to"))
    numbered = (
        counts.join(pages, "from_url").join(entered, "to_url", "left")
        .select("page", F.coalesce("to", F.when(F.col("to_url") == goal, GOAL)).alias("to"), "n")
    )
    out = counts.groupBy("from_url").agg(F.sum("n").alias("out_n")).join(pages, "from_url").select("page", "out_n")
    # Moves into transient pages or the goal; the goal keeps probability 1 and
    # exits contribute 0, so they need no row.
    moves = (
        numbered.where(F.col("to").isNotNull()).join(out, "page")
        .select("page", "to", (F.col("n") / F.col("out_n")).alias("w"))
        .repartition("to")
        .checkpoint()
    )
    goal_row = moves.sparkSession.range(1).select(F.lit(GOAL).cast("long").alias("to"), F.lit(1.0).alias("p_to"))

    def sweep(p: DataFrame) -> DataFrame:
        known = p.select(F.col("page").alias("to"), F.col("p").alias("p_to")).unionByName(goal_row)
        return moves.join(known, "to").groupBy("page").agg(F.sum(F.col("w") * F.col("p_to")).alias("p"))

    p = sweep(pages.select("page", F.lit(0.0).alias("p")).where(F.lit(False))).checkpoint()
    done = 1
    while True:
        if done >= max_sweeps:
            raise RuntimeError(f"page probabilities did not converge in {max_sweeps} sweeps")
        prev = p
        for _ in range(check_every):
            p = sweep(p)
        p = p.checkpoint()
        done += check_every
        change = (
            p.join(prev.withColumnRenamed("p", "prev"), "page", "left")
            .agg(F.max(F.abs(F.col("p") - F.coalesce("prev", F.lit(0.0))))).first()[0]
        )
        if change is None or change <= tolerance:
            break
    p = pages.join(p, "page", "left").select("from_url", F.coalesce("p", F.lit(0.0)).alias("p"))
    # One row if the goal page was ever viewed; the limit picks that one row.
    viewed_goal = pageviews.where(F.col(URL) == goal).select(F.col(URL).alias("from_url")).limit(1)
    result = p.unionByName(viewed_goal.select("from_url", F.lit(1.0).alias("p")))
    return result.select(F.col("from_url").alias("pageview_url"), F.col("p").alias("probability"))
