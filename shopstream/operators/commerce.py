"""Product and order reports: sales, refunds, cross-sell, product page funnel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.functions.rates import ratio
from shopstream.functions.time import month_start
from shopstream.operators.joins import broadcast_if_small
from shopstream.operators.sessions import PVID, SID, URL


def _zero_money():
    return F.lit(0).cast("decimal(20,2)")


def product_sales(order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly items sold, primary items, revenue and margin per product.

    Refunds are not subtracted. Columns: ``product_id, month, product_name,
    items_sold, primary_items, revenue_usd, margin_usd``.
    """
    sales = order_items.groupBy("product_id", month_start("created_at").alias("month")).agg(
        F.count("*").alias("items_sold"),
        F.count_if(F.col("is_primary_item") == 1).alias("primary_items"),
        F.sum("price_usd").cast("decimal(20,2)").alias("revenue_usd"),
        F.sum(F.col("price_usd") - F.col("cogs_usd")).cast("decimal(20,2)").alias("margin_usd"),
    )
    # The catalogue is a small dimension: Spark broadcasts it by size.
    names = products.select("product_id", "product_name")
    return sales.join(names, "product_id", "left").select(
        "product_id", "month", "product_name", "items_sold", "primary_items", "revenue_usd", "margin_usd")


def monthly_refund_rates(order_items: DataFrame, refunds: DataFrame) -> DataFrame:
    """Refund rate per product and month of sale.

    Columns: ``product_id, month, items_sold, items_refunded, refund_usd,
    refund_rate``.
    """
    per_item = refunds.groupBy("order_item_id").agg(
        F.sum("refund_amount_usd").cast("decimal(20,2)").alias("refund_usd"))
    items = order_items.select("order_item_id", "product_id", month_start("created_at").alias("month"))
    return (
        items.join(per_item, "order_item_id", "left")
        .groupBy("product_id", "month")
        .agg(
            F.count("*").alias("items_sold"),
            F.count("refund_usd").alias("items_refunded"),
            F.coalesce(F.sum("refund_usd"), _zero_money()).cast("decimal(20,2)").alias("refund_usd"),
        )
        .withColumn("refund_rate", ratio("items_refunded", "items_sold"))
    )


def cross_sell_pairs(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Orders per primary product and cross-sold product, with the share of the primary's orders.

    An order without cross-sold items forms the pair with a NULL
    cross-sold product. Columns: ``primary_product_id, cross_sell_product_id,
    orders, share``.
    """
    cross = order_items.where(F.col("is_primary_item") == 0).select(
        "order_id", F.col("product_id").alias("cross_sell_product_id")).distinct()
    o = orders.select("order_id", "primary_product_id")
    pairs = o.join(cross, "order_id", "left").groupBy("primary_product_id", "cross_sell_product_id").agg(
        F.count_distinct("order_id").alias("orders"))
    totals = o.groupBy("primary_product_id").agg(F.count("order_id").alias("primary_orders"))
    return pairs.join(totals, "primary_product_id").select(
        "primary_product_id", "cross_sell_product_id", "orders",
        ratio("orders", "primary_orders").alias("share"))


def product_page_funnel(products: DataFrame, pageviews: DataFrame) -> DataFrame:
    """Per product page: sessions that viewed it and those going on to cart and order.

    For each session its first view of the product page is the lowest such
    id; the session reaches the cart (or the confirmation page) if it has a
    ``/cart`` (``/thank-you``) view with a higher id, which holds exactly when
    its highest such id is higher. Columns: ``product_id, page_url, sessions,
    to_cart, to_thank_you, cart_rate, order_rate``.
    """
    page_urls = products.select(F.col("page_url").alias(URL)).distinct()
    firsts = (
        pageviews.join(broadcast_if_small(page_urls), URL, "left_semi")
        .groupBy(SID, URL)
        .agg(F.min(PVID).alias("first_id"))
    )
    later = (
        pageviews.where(F.col(URL).isin("/cart", "/thank-you"))
        .groupBy(SID)
        .agg(F.max(F.when(F.col(URL) == "/cart", F.col(PVID))).alias("last_cart"),
             F.max(F.when(F.col(URL) == "/thank-you", F.col(PVID))).alias("last_thank_you"))
    )
    per_page = (
        firsts.join(later, SID, "left")
        .groupBy(F.col(URL).alias("page_url"))
        .agg(
            F.count(SID).alias("sessions"),
            F.count_if(F.col("last_cart") > F.col("first_id")).alias("to_cart"),
            F.count_if(F.col("last_thank_you") > F.col("first_id")).alias("to_thank_you"),
        )
    )
    zero = F.lit(0).cast("long")
    return (
        products.select("product_id", "page_url")
        .join(per_page, "page_url", "left")
        .select(
            "product_id", "page_url",
            F.coalesce("sessions", zero).alias("sessions"),
            F.coalesce("to_cart", zero).alias("to_cart"),
            F.coalesce("to_thank_you", zero).alias("to_thank_you"),
        )
        .withColumn("cart_rate", ratio("to_cart", "sessions"))
        .withColumn("order_rate", ratio("to_thank_you", "sessions"))
    )
