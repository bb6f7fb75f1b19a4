"""What has arrived from feeds, kept batch by batch.

Spark's stream checkpoint knows which files were read, so every run takes in new
files only. Each micro-batch is an output of its own,
``<folder>/batch=<number>`` (see :mod:`shopstream.plans.storage`). A batch that was
stopped is run again by Spark with the same number and rows, and its new output
stands in for the old one: nothing is lost and nothing counts twice.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstream.operators.sessions import PAGEVIEW_COLUMNS
from shopstream.plans.storage import newest_run, publish
from shopstream.sources.files import folder_names
from shopstream.sources.schemas import schema_of
from shopstream.streaming.feeds import read_feed, run_available

#: Takes a batch and its number.
Handler = Callable[[DataFrame, int], None]


def batch_folder(folder: str, number: int) -> str:
    return f"{folder}/batch={number:09d}"


def batch_paths(spark: SparkSession, folder: str, before: int | None = None) -> list[str]:
    """Where the finished batches of ``folder`` lie, up to but without number ``before``."""
    names = sorted(n for n in folder_names(spark, folder) if n.startswith("batch="))
    runs = [newest_run(spark, f"{folder}/{n}") for n in names if before is None or int(n.split("=")[1]) < before]
    return [r for r in runs if r]


def read_batches(spark: SparkSession, folder: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """Rows of the finished batches of ``folder``, up to but without number ``before``."""
    paths = batch_paths(spark, folder, before)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", folder).parquet(*paths).select(*schema.names)


def digest(*paths: str) -> str:
    """A short name for a set of batches."""
    return hashlib.sha1("\n".join(sorted(paths)).encode()).hexdigest()[:16]


def follow(feeds: Sequence[tuple[DataFrame, str, Handler]]) -> None:
    """Hand what is new in each feed to its handler; feeds run side by side.

    A feed is a stream, the folder of its checkpoint and a handler.
    """
    started = [stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
               for stream, checkpoint, handle in feeds]
    for query in started:
        run_available(query)


def _month(time: Column) -> Column:
    return F.date_format(time, "yyyy-MM")


VIEWS = T.StructType([*schema_of("website_pageviews"), T.StructField("month", T.StringType())])


def new_views(folder: str, also: Handler | None = None) -> Handler:
    """Keeps the views of a batch that no earlier batch in ``folder`` holds.

    Copies of a view may come any time and any number of times. They share the
    view's time, so a batch is compared with what is held of its own months.
    ``also`` is given the kept views.
    """
    def keep(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        rows = batch.select(*PAGEVIEW_COLUMNS).distinct().withColumn("month", _month(F.col("created_at")))
        if batch_paths(spark, folder, number):
            # At most one short text for each month of the shop's history.
            months = [r["month"] for r in rows.select("month").distinct().collect()]
            held = read_batches(spark, folder, VIEWS, number).where(F.col("month").isin([m for m in months if m]) | F.col("month").isNull())
            same = [rows[c].eqNullSafe(held[c]) for c in (*PAGEVIEW_COLUMNS, "month")]
            rows = rows.join(held, same, "left_anti")
        kept = publish(rows.hint("rebalance", "month"), batch_folder(folder, number), partition_by=["month"])
        if also:
            also(kept, number)

    return keep


def arrived_views(spark: SparkSession, data_dir: str, base: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in new pageview files; return each distinct row that ever arrived once."""
    folder = f"{base}/views"
    follow([(read_feed(spark, data_dir, "website_pageviews", max_files_per_trigger), f"{base}/checkpoints/views", new_views(folder))])
    return read_batches(spark, folder, VIEWS).select(*PAGEVIEW_COLUMNS)
