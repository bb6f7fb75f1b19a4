"""Load raw files into clean, keyed tables with a quarantine for bad rows.

A load takes in the files that are new since the last one and keeps their rows. Of
all rows with one key, the one from the newest file counts. Every row is then
checked against all that has arrived, so loading in parts gives what one load of
everything gives: a view gets in once its session has come, and an order leaves
again when a late item changes its total. Valid rows are the output
``<table_dir>/clean/<table>``; the others, with a ``reason``, are
``<table_dir>/quarantine/<table>``. A load without new files changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstream.operators.sessions import PVID, SID
from shopstream.plans.storage import is_current, job_dir, publish, published
from shopstream.sources.schemas import schema_of
from shopstream.streaming.arrivals import batch_folder, batch_paths, digest, follow, read_batches
from shopstream.streaming.feeds import read_feed

KEYS = {"website_sessions": SID, "website_pageviews": PVID, "web_orders": "order_id",
        "order_items": "order_item_id", "order_item_refunds": "order_item_refund_id"}
#: Ids that every task may hold, some 100 bytes each.
SHORT_LIST = 3_000_000
#: Adds a ``reason`` to rows, NULL for valid ones.
Check = Callable[[DataFrame], DataFrame]


def quarantined(spark: SparkSession, table_dir: str, table: str) -> DataFrame | None:
    """Rows of ``table`` that are not valid so far, with a reason."""
    return published(spark, f"{table_dir}/quarantine/{table}")


def _arrived(spark: SparkSession, data_dir: str, base: str, *tables: str) -> tuple[dict[str, DataFrame], str]:
    """Take in new files of ``tables``; all rows of each with their ``_age``, and a name for all that came."""
    def keep(table: str) -> Callable[[DataFrame, int], None]:
        return lambda batch, number: publish(batch, batch_folder(f"{base}/{table}", number)) and None

    age = F.struct("_metadata.file_modification_time", "_metadata.file_path").alias("_age")
    follow([(read_feed(spark, data_dir, t).select("*", age), f"{base}/checkpoints/{t}", keep(t)) for t in tables])
    aged = T.StructType([T.StructField("file_modification_time", T.TimestampType()), T.StructField("file_path", T.StringType())])
    found = {t: read_batches(spark, f"{base}/{t}", T.StructType([*schema_of(t), T.StructField("_age", aged)])) for t in tables}
    return found, digest(*(p for t in tables for p in batch_paths(spark, f"{base}/{t}")))


def _listed(ids: DataFrame, folder: str, made_from: str) -> DataFrame:
    """``ids`` as an output of its own, written unless that is done.

    A list of exceptions is mostly short. Then every task gets it whole, and the rows
    that it is compared with are not shuffled.
    """
    if not is_current(ids.sparkSession, folder, made_from):
        publish(ids, folder, made_from)
    listed = published(ids.sparkSession, folder, ids.schema)
    return F.broadcast(listed) if listed.count() <= SHORT_LIST else listed


def _newest(rows: DataFrame, table: str, base: str, made_from: str) -> DataFrame:
    """One row per key of the arrived ``rows`` of ``table``: the one from the newest file."""
    key, names = KEYS[table], schema_of(table).names
    ids = rows.groupBy(key).agg(F.count("*").alias("_n")).where(F.col("_n") > 1).select(F.col(key).alias("_repeated"))
    repeated = _listed(ids, f"{base}/repeated/{table}", made_from)
    same = F.col(key).eqNullSafe(F.col("_repeated"))
    newest = rows.join(repeated, same, "left_semi").groupBy(key).agg(F.max_by(F.struct(*names), "_age").alias("_row"))
    return rows.join(repeated, same, "left_anti").select(*names).unionByName(newest.select("_row.*"))


def _load(spark: SparkSession, table_dir: str, table: str, rows: DataFrame, check: Check, made_from: str) -> DataFrame:
    """Publish the valid and the other ``rows`` of ``table`` unless that is done; return the valid ones."""
    clean, schema = f"{table_dir}/clean/{table}", schema_of(table)
    if not is_current(spark, clean, made_from):
        checked = check(rows)
        publish(checked.where(F.col("reason").isNotNull()), f"{table_dir}/quarantine/{table}", made_from)
        publish(checked.where(F.col("reason").isNull()).select(*schema.names), clean, made_from)
    return published(spark, clean, schema)


def _known(rows: DataFrame, others: DataFrame, key: str, reason: str, folder: str, made_from: str) -> Check:
    """Checks that ``key`` is one of those in ``others``; ``rows`` holds all rows to check."""
    ids = rows.select(key).distinct().join(others.select(key).distinct(), key, "left_anti")
    unknown = _listed(ids.select(F.col(key).alias("_unknown"), F.lit(reason).alias("reason")), folder, made_from)
    return lambda checked: checked.join(unknown, F.col(key).eqNullSafe(F.col("_unknown")), "left").drop("_unknown")


def _timed(rows: DataFrame) -> DataFrame:
    return rows.withColumn("reason", F.when(F.col("created_at").isNull(), "null_created_at"))


def ingest_sessions(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Load sessions; rows without a start time are quarantined. Returns the clean table."""
    out = table_dir or job_dir(spark, "ingest", data_dir)
    base = f"{out}/arrived/for_sessions"
    found, made_from = _arrived(spark, data_dir, base, "website_sessions")
    sessions = _newest(found["website_sessions"], "website_sessions", base, made_from)
    return _load(spark, out, "website_sessions", sessions, _timed, made_from)


def ingest_pageviews(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Load pageviews: repeated deliveries kept once; views without a time or
    a known session are quarantined. Returns the clean table."""
    out = table_dir or job_dir(spark, "ingest", data_dir)
    base = f"{out}/arrived/for_pageviews"
    found, made_from = _arrived(spark, data_dir, base, "website_pageviews", "website_sessions")
    views, sessions = found.values()
    known = _known(views, sessions, SID, "unknown_session", f"{base}/unknown/website_sessions", made_from)

    def check(rows: DataFrame) -> DataFrame:
        untimed = F.when(F.col("created_at").isNull(), "null_created_at")
        return known(rows).withColumn("reason", F.coalesce(untimed, "reason"))

    return _load(spark, out, "website_pageviews", _newest(views, "website_pageviews", base, made_from), check, made_from)


def ingest_orders(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Load orders with their items and refunds, checking references and totals.

    An order is valid when it has items and its price and cost equal the sums
    over its items. Invalid orders, items of unknown orders and refunds of
    unknown items are quarantined with a reason. Returns the clean orders.
    """
    out = table_dir or job_dir(spark, "ingest", data_dir)
    base = f"{out}/arrived/for_orders"
    found, made_from = _arrived(spark, data_dir, base, "web_orders", "order_items", "order_item_refunds")
    orders, items, refunds = (_newest(rows, table, base, made_from) for table, rows in found.items())

    def totals_agree(rows: DataFrame) -> DataFrame:
        totals = items.groupBy("order_id").agg(
            F.sum("price_usd").alias("_items_price"), F.sum("cogs_usd").alias("_items_cogs"))
        return rows.join(totals, "order_id", "left").withColumn(
            "reason",
            F.when(F.col("_items_price").isNull(), "no_items")
            .when(F.col("price_usd") != F.col("_items_price"), "price_mismatch")
            .when(F.col("cogs_usd") != F.col("_items_cogs"), "cogs_mismatch"),
        ).drop("_items_price", "_items_cogs")

    known_order = _known(items, orders, "order_id", "unknown_order", f"{base}/unknown/web_orders", made_from)
    known_item = _known(refunds, items, "order_item_id", "unknown_item", f"{base}/unknown/order_items", made_from)
    _load(spark, out, "order_items", items, known_order, made_from)
    _load(spark, out, "order_item_refunds", refunds, known_item, made_from)
    return _load(spark, out, "web_orders", orders, totals_agree, made_from)
