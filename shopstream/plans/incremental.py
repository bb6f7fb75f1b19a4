"""Keep the session facts table current as sessions and views arrive.

Each batch of new files is summed up once: the sessions that it brings, and for
each session id its number of new views and the first of them. The facts are the
sum of these parts. Copies of a view are found when they arrive, so parts never
count one twice, and a late view with a lower id changes the landing page. A run
without new files reads neither views nor parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstream.operators.sessions import PVID, SID, URL
from shopstream.plans.storage import is_current, job_dir, publish, published
from shopstream.streaming.arrivals import batch_folder, batch_paths, digest, follow, new_views, read_batches
from shopstream.streaming.feeds import read_feed

FACTS = T.StructType([
    T.StructField(SID, T.LongType()),
    T.StructField("first_pageview_id", T.LongType()),
    T.StructField("landing_page", T.StringType()),
    T.StructField("landing_at", T.TimestampNTZType()),
    T.StructField("n_views", T.LongType()),
])
PARTS = T.StructType([*FACTS, T.StructField("has_session", T.BooleanType())])


def view_parts(views: DataFrame) -> DataFrame:
    """Facts of the sessions in ``views``, which holds no copies."""
    return views.groupBy(SID).agg(
        F.min(PVID).alias("first_pageview_id"),
        F.min_by(URL, PVID).alias("landing_page"),
        F.min_by("created_at", PVID).alias("landing_at"),
        F.count("*").alias("n_views"),
        F.lit(False).alias("has_session"),
    )


def merge_facts(parts: DataFrame) -> DataFrame:
    """The session facts table from its parts: one row per arrived session."""
    return (
        parts.groupBy(SID).agg(
            F.min("first_pageview_id").alias("first_pageview_id"),
            F.min_by("landing_page", "first_pageview_id").alias("landing_page"),
            F.min_by("landing_at", "first_pageview_id").alias("landing_at"),
            F.coalesce(F.sum("n_views"), F.lit(0)).cast("long").alias("n_views"),
            F.max("has_session").alias("has_session"),
        )
        .where(F.col("has_session")).drop("has_session")
    )


def session_facts_incremental(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Session facts over all files that have arrived in ``data_dir``."""
    base = (state_dir or job_dir(spark, "session_facts_incremental", data_dir)).rstrip("/")
    sessions, views, facts = f"{base}/session_parts", f"{base}/view_parts", f"{base}/facts"
    none = spark.createDataFrame([], PARTS)

    def add_sessions(batch: DataFrame, number: int) -> None:
        rows = batch.select(SID, F.lit(True).alias("has_session"))
        publish(rows.unionByName(none, allowMissingColumns=True).select(*PARTS.names), batch_folder(sessions, number))

    follow([
        (read_feed(spark, data_dir, "website_sessions", max_files_per_trigger), f"{base}/checkpoints/sessions", add_sessions),
        (read_feed(spark, data_dir, "website_pageviews", max_files_per_trigger), f"{base}/checkpoints/views",
         new_views(f"{base}/views", lambda kept, number: publish(view_parts(kept), batch_folder(views, number)) and None)),
    ])
    made_from = digest(*batch_paths(spark, sessions), *batch_paths(spark, views))
    if not is_current(spark, facts, made_from):
        parts = read_batches(spark, sessions, PARTS).unionByName(read_batches(spark, views, PARTS))
        publish(merge_facts(parts), facts, made_from)
    return published(spark, facts, FACTS)
