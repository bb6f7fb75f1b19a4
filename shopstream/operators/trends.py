"""Following traffic, conversion and visitors over time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shopstream.functions.channels import channel_group, normalized
from shopstream.functions.rates import money_ratio
from shopstream.functions.time import micros, month_start
from shopstream.operators.sessions import SID, with_orders

#: Earlier days that a day is compared with: the same weekday of eight weeks.
LAGS = tuple(range(7, 57, 7))


def segment_counts(sessions: DataFrame, orders: DataFrame, period: F.Column) -> DataFrame:
    """Sessions that have a start time, and their orders, per ``period``, channel and device."""
    started = sessions.where(F.col("created_at").isNotNull()).select(
        SID, period.alias("period"), channel_group().alias("channel"), normalized("device_type").alias("device"))
    return with_orders(started, orders).groupBy("period", "channel", "device").agg(
        F.count("*").alias("sessions"), F.sum("n_orders").cast("long").alias("orders"))


def _median(values: F.Column, n: int) -> F.Column:
    """Median of an array of ``n`` values, an even number."""
    ordered = F.array_sort(values)
    return (ordered[n // 2 - 1] + ordered[n // 2]) / 2


def traffic_alerts(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Days on which a channel and device had far more or fewer sessions or orders than usual.

    Usual is the median of the same weekday in the eight weeks before. A day is a
    ``drop`` or ``spike`` if it is further from that than six times the median
    distance of those eight days, three times the root of the usual count, and 3.
    Every group has a row for each day and metric from the first to the last day of
    traffic, so a day on which a channel falls silent stands out too. Columns:
    ``day, channel, device, metric, value, expected, threshold, alert``.
    """
    counts = segment_counts(sessions, orders, F.to_date("created_at"))
    span = sessions.agg(F.min(F.to_date("created_at")).alias("first"), F.max(F.to_date("created_at")).alias("last"))
    days = F.sequence(span.select("first").scalar(), span.select("last").scalar())
    zero = F.lit(0).cast("long")
    calendar = counts.select("channel", "device").distinct().select(
        F.explode(days).alias("period"), "channel", "device", zero.alias("sessions"), zero.alias("orders"))
    daily = counts.unionByName(calendar).groupBy("period", "channel", "device").agg(
        F.sum("sessions").alias("sessions"), F.sum("orders").alias("orders"))
    metrics = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in ("sessions", "orders")]))
    rows = daily.select(F.col("period").alias("day"), "channel", "device", metrics.alias("m")).select("day", "channel", "device", "m.*")

    # A group's window has one row per day, however much traffic it had.
    series = Window.partitionBy("channel", "device", "metric").orderBy("day")
    rows = rows.withColumn("_usual", F.array(*[F.lag("value", n).over(series) for n in LAGS]))
    expected = F.when(F.lag("value", LAGS[-1]).over(series).isNotNull(), _median(F.col("_usual"), len(LAGS)))
    rows = rows.withColumn("expected", expected)
    spread = _median(F.transform("_usual", lambda v: F.abs(v - F.col("expected"))), len(LAGS))
    threshold = F.when(F.col("expected").isNotNull(), F.greatest(6 * spread, 3 * F.sqrt("expected"), F.lit(3.0)))
    off = F.col("value") - F.col("expected")
    return rows.withColumn("threshold", threshold).select(
        "day", "channel", "device", "metric", "value", "expected", "threshold",
        F.when(off < -F.col("threshold"), "drop").when(off > F.col("threshold"), "spike").alias("alert"))


def conversion_change_drivers(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """What each channel and device added to a month's change in overall conversion.

    ``rate_effect`` is what came from the segment's own conversion rate and
    ``mix_effect`` what came from its share of traffic, in percentage points. Both
    use the means of the two months, so a month's effects add up to the whole change.
    A segment without sessions in one month is taken to have converted there as in
    the other. Columns: ``month, channel, device, sessions, previous_sessions,
    orders, previous_orders, mix_effect, rate_effect``.
    """
    counts = segment_counts(sessions, orders, month_start("created_at"))
    zero = F.lit(0).cast("long")
    names = ("sessions", "orders", "previous_sessions", "previous_orders")
    # Each count is this month's for its own month and the earlier one for the next.
    now = counts.withColumns({"previous_sessions": zero, "previous_orders": zero})
    then = counts.select(F.add_months("period", 1).alias("period"), "channel", "device", zero.alias("sessions"), zero.alias("orders"),
                         F.col("sessions").alias("previous_sessions"), F.col("orders").alias("previous_orders"))
    rows = now.unionByName(then).groupBy("period", "channel", "device").agg(*[F.sum(c).alias(c) for c in names])
    month = Window.partitionBy("period")
    rows = rows.withColumns({f"all_{c}": F.sum(c).over(month) for c in names})
    rows = rows.where((F.col("all_sessions") > 0) & (F.col("all_previous_sessions") > 0))

    share, before = F.col("sessions") / F.col("all_sessions"), F.col("previous_sessions") / F.col("all_previous_sessions")
    own = F.when(F.col("sessions") > 0, F.col("orders") / F.col("sessions"))
    earlier = F.when(F.col("previous_sessions") > 0, F.col("previous_orders") / F.col("previous_sessions"))
    rate, previous_rate = F.coalesce(own, earlier), F.coalesce(earlier, own)
    overall = (F.col("all_orders") / F.col("all_sessions") + F.col("all_previous_orders") / F.col("all_previous_sessions")) / 2
    return rows.select(
        F.col("period").alias("month"), "channel", "device", "sessions", "previous_sessions", "orders", "previous_orders",
        F.round(100 * (share - before) * ((rate + previous_rate) / 2 - overall), 6).alias("mix_effect"),
        F.round(100 * (rate - previous_rate) * ((share + before) / 2), 6).alias("rate_effect"))


def visitor_cohort_value(sessions: DataFrame, orders: DataFrame, refunds: DataFrame) -> DataFrame:
    """Returns, orders and net revenue of visitors by month since their first visit.

    Visitors are grouped by the month and channel of their first session. Each group
    has a row for every month from then to the latest one with any session or order.
    Orders count by buyer, with or without a session, those from before the first
    visit in month 0; refunds lower the month of their order. ``value_per_visitor``
    is the net revenue up to and including the month for each visitor of the group.
    Columns: ``cohort_month, channel, month_number, visitors, active_visitors,
    orders, net_revenue_usd, value_per_visitor``.
    """
    started = sessions.where(F.col("created_at").isNotNull()).select(SID, "user_id", "created_at", channel_group().alias("channel"))
    visitors = started.groupBy("user_id").agg(F.min(F.struct("created_at", SID, "channel")).alias("first")).select(
        "user_id", month_start("first.created_at").alias("cohort_month"), "first.channel")
    active = started.select("user_id", month_start("created_at").alias("month")).distinct().withColumn("active_visitors", F.lit(1))
    refunded = refunds.groupBy("order_id").agg(F.sum("refund_amount_usd").alias("refund_usd"))
    net = F.col("price_usd") - F.coalesce("refund_usd", F.lit(0).cast("decimal(10,2)"))
    bought = orders.join(refunded, "order_id", "left").groupBy("user_id", month_start("created_at").alias("month")).agg(
        F.count("*").alias("orders"), F.sum(net).cast("decimal(20,2)").alias("net"))

    key = ["cohort_month", "channel"]
    events = active.unionByName(bought, allowMissingColumns=True).join(visitors, "user_id")
    number = F.greatest(F.months_between("month", "cohort_month").cast("int"), F.lit(0))
    sums = ("active_visitors", "orders", "net")
    grouped = events.groupBy(*key, number.alias("month_number")).agg(*[F.sum(c).alias(c) for c in sums])

    sizes = visitors.groupBy(*key).agg(F.count("*").alias("visitors"))
    latest = started.select("created_at").unionByName(orders.select("created_at")).agg(month_start(F.max("created_at"))).scalar()
    months = F.sequence(F.lit(0), F.months_between(latest, "cohort_month").cast("int"))
    grid = sizes.select("*", F.explode(months).alias("month_number"))
    rows = grid.join(grouped, [*key, "month_number"], "left")
    zero = F.lit(0).cast("decimal(20,2)")
    so_far = F.sum(F.coalesce("net", zero)).over(Window.partitionBy(*key).orderBy("month_number"))
    return rows.select(
        *key, "month_number", "visitors", F.coalesce("active_visitors", F.lit(0)).cast("long").alias("active_visitors"),
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"), F.coalesce("net", zero).cast("decimal(20,2)").alias("net_revenue_usd"),
        money_ratio(so_far, "visitors").alias("value_per_visitor"))


def first_order_delay(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """How many days after their first visit visitors place a first order, per channel of that visit.

    Visitors who have not ordered yet are followed to the latest time in the tables, so
    recent ones count as far as they can be seen: ``ordered_share`` is the estimated
    share that has ordered by the end of the day (Kaplan-Meier). Those who ordered
    before their first visit are left out. Every day from 0 to the channel's longest
    delay has a row. Columns: ``channel, day_number, at_risk, first_orders,
    ordered_share``.
    """
    started = sessions.where(F.col("created_at").isNotNull()).select(SID, "user_id", "created_at", channel_group().alias("channel"))
    visitors = started.groupBy("user_id").agg(F.min(F.struct("created_at", SID, "channel")).alias("first"))
    bought = orders.groupBy("user_id").agg(F.min("created_at").alias("ordered_at"))
    latest = started.select("created_at").unionByName(orders.select("created_at")).agg(F.max("created_at")).scalar()
    followed = visitors.join(bought, "user_id", "left").where(F.col("ordered_at").isNull() | (F.col("ordered_at") >= F.col("first.created_at")))
    days = F.floor((micros(F.coalesce("ordered_at", latest)) - micros("first.created_at")) / 86_400_000_000).cast("int")
    counts = followed.groupBy("first.channel", days.alias("day_number")).agg(F.count("*").alias("visitors"), F.count("ordered_at").alias("first_orders"))

    # From here on there is one row per channel and day.
    calendar = counts.groupBy("channel").agg(F.max("day_number").alias("most")).select("channel", F.explode(F.sequence(F.lit(0), "most")).alias("day_number"))
    key = ["channel", "day_number"]
    rows = calendar.join(counts, key, "left").select(*key, *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("visitors", "first_orders")])
    series = Window.partitionBy("channel")
    rows = rows.withColumn("at_risk", F.sum("visitors").over(series.orderBy(F.desc("day_number"))))
    not_yet = F.product(1 - F.col("first_orders") / F.col("at_risk")).over(series.orderBy("day_number"))
    return rows.select(*key, "at_risk", "first_orders", (1 - not_yet).alias("ordered_share"))
