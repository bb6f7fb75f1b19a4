"""What visitors did, view by view: the clickstream table, routes and tracking faults."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.functions.channels import channel_group, normalized
from shopstream.functions.pages import clean_page
from shopstream.functions.time import micros
from shopstream.operators.joins import broadcast_if_small
from shopstream.operators.sequences import id_chunk, next_later, ranked, spells
from shopstream.operators.sessions import PAGEVIEW_COLUMNS, PVID, SID, URL, order_totals

CONFIRMATION_PAGE = "/thank-you"
CART_PAGE, SHIPPING_PAGE = "/cart", "/shipping"
BILLING_PAGES = ("/billing", "/billing-2")
#: A visitor who is silent for longer has left.
VISIT_PAUSE_MINUTES = 30


def clickstream(pageviews: DataFrame, sessions: DataFrame) -> DataFrame:
    """Every view once, with its page, its visit's channel and device, its place and its time.

    ``view_number`` counts a session's views by id from 1, and ``is_exit`` marks the
    last. ``seconds_on_page`` runs to the session's next strictly later view time;
    NULL if there is none or the view has no time. Views of unknown sessions have
    neither channel nor device. A session of any size is dealt over many tasks.
    """
    hour = F.unix_date(F.to_date("created_at")) * 24 + F.hour("created_at")
    views = ranked(pageviews.select(*PAGEVIEW_COLUMNS), SID, PVID, id_chunk(PVID), "view_number", "is_exit")
    views = next_later(views, SID, "created_at", hour, "_left_at")
    visits = sessions.select(SID, channel_group().alias("channel"), normalized("device_type").alias("device"))
    return views.join(visits, SID, "left").select(
        PVID, SID, "created_at", clean_page(URL).alias("page"), "channel", "device", "view_number", "is_exit",
        ((micros("_left_at") - micros("created_at")) / 1e6).alias("seconds_on_page"),
    )


def visit_paths(pageviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Sessions, orders and revenue of every route through the site.

    A session's route is its distinct pages in the order of their first views, so
    reloads and returns change nothing. Views are reduced to one row per session
    and page in the tasks that read them, so a crawler's route costs as many rows as
    the site has pages. Columns: ``path, pages, sessions, orders, revenue_usd``.
    """
    firsts = pageviews.groupBy(SID, clean_page(URL).alias("page")).agg(F.min(PVID).alias("first"))
    routes = firsts.groupBy(SID).agg(F.array_sort(F.collect_list(F.struct("first", "page")))["page"].alias("route"))
    placed = order_totals(orders).select(SID, "n_orders", "revenue_usd")
    return (
        routes.join(placed, SID, "left")
        .groupBy(F.array_join("route", " > ").alias("path"), F.size("route").alias("pages"))
        .agg(F.count("*").alias("sessions"), F.coalesce(F.sum("n_orders"), F.lit(0)).cast("long").alias("orders"),
             F.coalesce(F.sum("revenue_usd"), F.lit(0)).cast("decimal(20,2)").alias("revenue_usd"))
    )


def order_tracking_audit(pageviews: DataFrame, orders: DataFrame, sessions: DataFrame,
                         confirmation_page: str = CONFIRMATION_PAGE) -> DataFrame:
    """Sessions whose orders and views of the order confirmation disagree, or that ordered twice.

    Lists sessions with confirmation views and no order (a lost order), with orders
    and no confirmation view (a lost view) and with several orders (a repeated
    submit). ``repeated_revenue_usd`` sums all but the earliest order. Reloads of the
    confirmation page are no fault, and orders without a session are left out.
    Columns: ``website_session_id, known_session, confirmation_views, orders,
    repeated_revenue_usd``.
    """
    seen = pageviews.where(clean_page(URL) == confirmation_page).groupBy(SID).agg(F.count_distinct(PVID).alias("confirmation_views"))
    placed = orders.where(F.col(SID).isNotNull()).groupBy(SID).agg(
        F.count("*").alias("orders"),
        (F.sum("price_usd") - F.min_by("price_usd", F.struct("created_at", "order_id"))).cast("decimal(20,2)").alias("repeated_revenue_usd"))
    both = seen.join(placed, SID, "full").where(
        F.col("orders").isNull() | F.col("confirmation_views").isNull() | (F.col("orders") > 1))
    known = sessions.select(SID, F.lit(True).alias("known_session"))
    return both.join(known, SID, "left").select(
        SID, F.coalesce("known_session", F.lit(False)).alias("known_session"),
        F.coalesce("confirmation_views", F.lit(0)).cast("long").alias("confirmation_views"),
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        F.coalesce("repeated_revenue_usd", F.lit(0)).cast("decimal(20,2)").alias("repeated_revenue_usd"))


def rebuilt_visits(pageviews: DataFrame, sessions: DataFrame, pause_minutes: int = VISIT_PAUSE_MINUTES) -> DataFrame:
    """Visits as visitors made them: a user's views without a pause of more than ``pause_minutes``.

    Sessions that were left open for days fall apart, and those that were split in two
    come together. Views without a time or with an unknown session are left out.
    Columns: ``user_id, visit_number, started_at, ended_at, entry_page, exit_page,
    views, sessions``.
    """
    views = pageviews.where(F.col("created_at").isNotNull()).select(*PAGEVIEW_COLUMNS).join(sessions.select(SID, "user_id"), SID)
    numbered = spells(views, "user_id", "created_at", PVID, pause_minutes, "visit_number")
    place = F.struct("created_at", PVID)
    # Sessions first, as a visit can have any number of them.
    by_session = numbered.groupBy("user_id", "visit_number", SID).agg(
        F.min(place).alias("first"), F.min_by(URL, place).alias("entry"), F.max(place).alias("last"), F.max_by(URL, place).alias("exit"),
        F.count("*").alias("views"))
    return by_session.groupBy("user_id", "visit_number").agg(
        F.min("first.created_at").alias("started_at"), F.max("last.created_at").alias("ended_at"),
        F.min_by("entry", "first").alias("entry_page"), F.max_by("exit", "last").alias("exit_page"),
        F.sum("views").alias("views"), F.count("*").alias("sessions"))


def abandoned_carts(pageviews: DataFrame, sessions: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Visitors who left a cart and have not ordered since, with the step and product they left.

    One row per user with a timed view of the cart and no order at or after the latest
    one. ``furthest_step`` (``cart``, ``shipping`` or ``billing``) and ``product_id``,
    the product whose page was viewed last, are those of that view's session. Repeated
    rows of any table change nothing. Columns: ``user_id, carted_at,
    website_session_id, furthest_step, product_id``.
    """
    page = F.col("page")
    shown = products.groupBy(clean_page("page_url").alias("page")).agg(F.min("product_id").alias("product_id"))
    views = pageviews.select(SID, PVID, "created_at", clean_page(URL).alias("page")).join(broadcast_if_small(shown), "page", "left")
    steps = views.where(page.isin(CART_PAGE, SHIPPING_PAGE, *BILLING_PAGES) | F.col("product_id").isNotNull()).groupBy(SID).agg(
        F.max(F.when((page == CART_PAGE) & F.col("created_at").isNotNull(), F.struct("created_at", PVID))).alias("carted"),
        F.when(F.bool_or(page.isin(*BILLING_PAGES)), "billing").when(F.bool_or(page == SHIPPING_PAGE), "shipping").otherwise("cart").alias("furthest_step"),
        F.max(F.when(F.col("product_id").isNotNull(), F.struct(PVID, "product_id")))["product_id"].alias("product_id"))
    carts = steps.where(F.col("carted").isNotNull()).join(sessions.select(SID, "user_id"), SID)
    latest = carts.groupBy("user_id").agg(F.max(F.struct("carted", SID, "furthest_step", "product_id")).alias("left"))
    ordered = orders.groupBy("user_id").agg(F.max("created_at").alias("ordered_at"))
    return (
        latest.join(ordered, "user_id", "left")
        .where(F.col("ordered_at").isNull() | (F.col("ordered_at") < F.col("left.carted.created_at")))
        .select("user_id", F.col("left.carted.created_at").alias("carted_at"), f"left.{SID}", "left.furthest_step", "left.product_id")
    )
