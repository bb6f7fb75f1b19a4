"""Declared schemas of the input tables.

Reading with a declared schema (instead of inferring one) keeps every job's
types stable across files and lets Spark skip schema discovery on large
directories. Times are ``timestamp_ntz``: shop-local wall-clock times with no
zone, so results never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

_ts = T.TimestampNTZType()
_money = T.DecimalType(10, 2)


def _fields(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


SCHEMAS: dict[str, T.StructType] = {
    "website_sessions": _fields(
        ("website_session_id", T.LongType()),
        ("created_at", _ts),
        ("user_id", T.LongType()),
        ("is_repeat_session", T.ByteType()),
        ("utm_source", T.StringType()),
        ("utm_campaign", T.StringType()),
        ("utm_content", T.StringType()),
        ("device_type", T.StringType()),
        ("http_referer", T.StringType()),
    ),
    "website_pageviews": _fields(
        ("website_pageview_id", T.LongType()),
        ("created_at", _ts),
        ("website_session_id", T.LongType()),
        ("pageview_url", T.StringType()),
    ),
    "web_orders": _fields(
        ("order_id", T.LongType()),
        ("created_at", _ts),
        ("website_session_id", T.LongType()),
        ("user_id", T.LongType()),
        ("primary_product_id", T.IntegerType()),
        ("items_purchased", T.IntegerType()),
        ("price_usd", _money),
        ("cogs_usd", _money),
    ),
    "order_items": _fields(
        ("order_item_id", T.LongType()),
        ("created_at", _ts),
        ("order_id", T.LongType()),
        ("product_id", T.IntegerType()),
        ("is_primary_item", T.ByteType()),
        ("price_usd", _money),
        ("cogs_usd", _money),
    ),
    "order_item_refunds": _fields(
        ("order_item_refund_id", T.LongType()),
        ("created_at", _ts),
        ("order_item_id", T.LongType()),
        ("order_id", T.LongType()),
        ("refund_amount_usd", _money),
    ),
    "products": _fields(
        ("product_id", T.IntegerType()),
        ("created_at", _ts),
        ("product_name", T.StringType()),
        ("page_url", T.StringType()),
    ),
    "channel_bid_changes": _fields(
        ("bid_change_id", T.IntegerType()),
        ("changed_at", _ts),
        ("utm_source", T.StringType()),
        ("utm_campaign", T.StringType()),
        ("device_type", T.StringType()),
        ("direction", T.StringType()),
    ),
}


def schema_of(table: str) -> T.StructType:
    """The declared schema of ``table``; raises ``KeyError`` for unknown names."""
    return SCHEMAS[table]
