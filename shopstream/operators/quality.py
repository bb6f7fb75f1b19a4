"""Data-quality checks over the raw tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.functions.channels import normalized
from shopstream.operators.sessions import PAGEVIEW_COLUMNS, SID, URL


def _noncanonical_utm() -> Column:
    def off(c: str) -> Column:
        return F.col(c).isNotNull() & (F.col(c) != normalized(c))
    return off("utm_source") | off("utm_campaign")


def _noncanonical_url() -> Column:
    u = F.col(URL)
    return (
        u.contains("?")
        | u.rlike(r"\s")
        | (u != F.lower(u))
        | (u.endswith("/") & (F.length(u) > 1))
    )


def data_quality_report(sessions: DataFrame, pageviews: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per known defect check: failing rows and total rows of its table.

    Columns: ``table_name, check_name, failing_rows, total_rows``.
    """
    # Session ids are the sessions table's unique key.
    known = sessions.select(SID).withColumn("_known", F.lit(True))

    s = sessions.agg(
        F.count("*").alias("total"),
        F.count_if(F.col("created_at").isNull()).alias("null_created_at"),
        F.count_if(_noncanonical_utm()).alias("noncanonical_utm"),
        F.count_if(F.col("device_type").isNull() | ~F.col("device_type").isin("desktop", "mobile"))
        .alias("unknown_device"),
    )
    pv = pageviews.select(*PAGEVIEW_COLUMNS)
    copies = pv.groupBy(*PAGEVIEW_COLUMNS).agg(F.count("*").alias("n")).agg(
        F.sum("n").alias("total"), F.sum(F.col("n") - 1).alias("repeated_rows"))
    p = (
        pv.join(known, SID, "left")
        .agg(
            F.count("*").alias("total"),
            F.count_if(F.col("created_at").isNull()).alias("null_created_at"),
            F.count_if(F.col("_known").isNull()).alias("orphan_session"),
            F.count_if(_noncanonical_url()).alias("noncanonical_url"),
        )
    )
    o = (
        orders.join(known, SID, "left")
        .agg(
            F.count("*").alias("total"),
            F.count_if(F.col(SID).isNull()).alias("null_session"),
            F.count_if(F.col(SID).isNotNull() & F.col("_known").isNull()).alias("orphan_session"),
        )
    )

    def rows(df: DataFrame, table: str, checks: list[str]) -> DataFrame:
        return df.select(F.inline(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("check_name"),
                     F.coalesce(F.col(c), F.lit(0)).cast("long").alias("failing_rows"),
                     F.coalesce(F.col("total"), F.lit(0)).cast("long").alias("total_rows"))
            for c in checks
        ])))

    return (
        rows(s, "website_sessions", ["null_created_at", "noncanonical_utm", "unknown_device"])
        .unionByName(rows(copies, "website_pageviews", ["repeated_rows"]))
        .unionByName(rows(p, "website_pageviews", ["null_created_at", "orphan_session", "noncanonical_url"]))
        .unionByName(rows(o, "web_orders", ["null_session", "orphan_session"]))
    )


__all__ = ["data_quality_report"]
