"""Models learned from the shop's history: conversion propensity and volume forecasts."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shopstream.functions.channels import channel_group, normalized
from shopstream.functions.time import ts
from shopstream.operators.sessions import SID, view_stats

_CATEGORICAL = ("cell", "landing", "hour", "weekday", "repeat")


def _landing_key(col: str) -> F.Column:
    """Landing URL without query string, surrounding space, case or trailing slash."""
    path = F.regexp_replace(normalized(F.split(F.col(col), r"\?").getItem(0)), "(.)/+$", "$1")
    return F.coalesce(path, F.lit("(none)"))


def session_features(sessions: DataFrame, pageviews: DataFrame) -> DataFrame:
    """What is known when a session starts: its tags, device, time and landing page.

    Columns: ``website_session_id, created_at`` and the categorical features
    ``cell`` (channel and device), ``landing``, ``hour``, ``weekday``, ``repeat``.
    """
    landing = view_stats(pageviews, count_views=False).select(SID, "landing_page")
    return sessions.join(landing, SID, "left").select(
        SID, "created_at",
        F.concat_ws("|", channel_group(), F.coalesce(normalized("device_type"), F.lit("(none)"))).alias("cell"),
        _landing_key("landing_page").alias("landing"),
        F.hour("created_at").cast("string").alias("hour"),
        F.dayofweek("created_at").cast("string").alias("weekday"),
        F.col("is_repeat_session").cast("string").alias("repeat"),
    )


def conversion_propensity(sessions: DataFrame, pageviews: DataFrame, orders: DataFrame,
                          cutoff: str, reg_param: float = 0.001, max_iter: int = 100,
                          tol: float = 1e-8) -> DataFrame:
    """Score sessions started at or after ``cutoff`` by their chance of ordering.

    A logistic regression over one-hot session features (channel and device
    cell, landing page, hour, weekday, repeat visit) is fitted with Spark ML
    on sessions started before ``cutoff``, labelled 1 when an order carries
    the session id. Those sessions are first counted per feature combination
    and label, and the fit weights each combination by its count, which gives
    the same loss as one row per session. Categories unseen in training share
    one extra slot.
    Columns: ``website_session_id, score`` with ``score`` in [0, 1].
    """
    feats = session_features(sessions, pageviews)
    buyers = orders.where(F.col(SID).isNotNull()).select(SID).distinct().withColumn("label", F.lit(1.0))
    train = (
        feats.where(F.col("created_at") < ts(cutoff))
        .join(buyers, SID, "left")
        .withColumn("label", F.coalesce("label", F.lit(0.0)))
    )
    score = feats.where(F.col("created_at") >= ts(cutoff))
    cats = list(_CATEGORICAL)
    # Sessions with equal features share one feature vector, so the fit runs on
    # one weighted row per (feature combination, label): the weighted loss is
    # the same sum, and every optimiser pass reads a table whose size is bounded
    # by the category counts instead of by the number of sessions.
    combos = train.groupBy(*cats).agg(
        F.sum("label").alias("_pos"), (F.count("*") - F.sum("label")).alias("_neg"))
    weighted = combos.select(
        *cats, F.explode(F.array(
            F.struct(F.lit(1.0).alias("label"), F.col("_pos").alias("weight")),
            F.struct(F.lit(0.0).alias("label"), F.col("_neg").alias("weight")),
        )).alias("_row"),
    ).select(*cats, "_row.label", "_row.weight").where(F.col("weight") > 0)
    stages = [
        StringIndexer(inputCols=cats, outputCols=[f"{c}_ix" for c in cats], handleInvalid="keep",
                      stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=[f"{c}_ix" for c in cats], outputCols=[f"{c}_oh" for c in cats],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=[f"{c}_oh" for c in cats], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                           regParam=reg_param, maxIter=max_iter, tol=tol, standardization=False),
    ]
    # The fit scans its input several times; a checkpoint computes the grouped
    # table once and cuts the lineage for every later pass.
    model = Pipeline(stages=stages).fit(weighted.checkpoint())
    return model.transform(score).select(SID, vector_to_array("probability")[1].alias("score"))


def week_start(col: str) -> F.Column:
    """The Sunday on or before the date of ``col``."""
    return F.date_sub(F.to_date(col), F.dayofweek(col) - 1)


def weekly_channel_sessions(sessions: DataFrame) -> DataFrame:
    """Sessions per channel and Sunday-started week, complete weeks only.

    A channel has a row for each week from its first one to the shop's last
    complete one; weeks without traffic count zero.
    Columns: ``channel, week_start, sessions``.
    """
    s = sessions.where(F.col("created_at").isNotNull())
    weekly = s.groupBy(channel_group().alias("channel"), week_start("created_at").alias("week_start")).agg(
        F.count("*").alias("sessions"))
    # Weeks ending after the last day of data are incomplete.
    last_week = F.date_sub(s.agg(F.max(F.to_date("created_at"))).scalar(), 6)
    weekly = weekly.where(F.col("week_start") <= last_week)
    weeks = weekly.groupBy("channel").agg(F.min("week_start").alias("first")).select(
        "channel", F.explode(F.sequence("first", last_week, F.expr("interval 7 days"))).alias("week_start"), F.lit(0).cast("long").alias("sessions"))
    return weekly.unionByName(weeks).groupBy("channel", "week_start").agg(F.sum("sessions").alias("sessions"))


def session_volume_forecast(sessions: DataFrame, bid_changes: DataFrame, horizon_weeks: int = 8,
                            history_weeks: int = 26, min_regime_weeks: int = 8) -> DataFrame:
    """Forecast weekly sessions per channel for the next ``horizon_weeks`` weeks.

    Per channel, a log-linear trend ``log(1 + sessions) = a + b * week`` is fitted
    by least squares on its recent complete weeks: the last
    ``history_weeks`` weeks, shortened to the weeks since the channel's latest
    bid change when at least ``min_regime_weeks`` weeks have passed since it
    (a bid change starts a new regime). The fit uses closed-form sums per
    channel; the 80% band comes from the residual spread. Columns:
    ``channel, week_start, forecast_sessions, lower_80, upper_80,
    fit_weeks, latest_bid_change``. All channels are forecast for the same weeks,
    those after the last complete one. The fit is on ``log(1 + sessions)``, so
    weeks without traffic pull a channel that fell silent towards zero.
    """
    weekly = weekly_channel_sessions(sessions)
    changes = bid_changes.select(
        channel_group("utm_source", "utm_campaign", F.lit("x")).alias("channel"), "changed_at")
    latest_change = changes.groupBy("channel").agg(F.max("changed_at").alias("latest_bid_change"))
    # Every channel's weeks run to the same last one.
    framed = (
        weekly.withColumn("last_week", F.max("week_start").over(Window.partitionBy("channel"))).join(latest_change, "channel", "left")
        .withColumn("age", F.datediff("last_week", "week_start") / 7)
        .withColumn("since_change", F.datediff("last_week", F.to_date("latest_bid_change")) / 7)
    )
    use_regime = F.col("since_change").isNotNull() & (F.col("since_change") >= min_regime_weeks)
    window = F.when(use_regime, F.least(F.col("since_change"), F.lit(history_weeks - 1))).otherwise(
        history_weeks - 1)
    fit_rows = framed.where(F.col("age") <= window).select(
        "channel", "last_week", "latest_bid_change", (-F.col("age")).alias("x"),
        F.log1p("sessions").alias("y"))
    fit = fit_rows.groupBy("channel", "last_week", "latest_bid_change").agg(
        F.count("*").alias("n"), F.sum("x").alias("sx"), F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"), F.sum(F.col("x") * F.col("y")).alias("sxy"),
        F.sum(F.col("y") * F.col("y")).alias("syy"),
    )
    det = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(det != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / det).otherwise(0.0)
    coef = fit.withColumn("b", slope).withColumn("a", (F.col("sy") - F.col("b") * F.col("sx")) / F.col("n"))
    sse = (F.col("syy") - 2 * F.col("a") * F.col("sy") - 2 * F.col("b") * F.col("sxy")
           + F.col("n") * F.col("a") * F.col("a") + 2 * F.col("a") * F.col("b") * F.col("sx")
           + F.col("b") * F.col("b") * F.col("sxx"))
    coef = coef.withColumn(
        "sigma", F.when(F.col("n") > 2, F.sqrt(F.greatest(sse, F.lit(0.0)) / (F.col("n") - 2))).otherwise(0.0))
    ahead = coef.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon_weeks))).alias("h"))
    z80 = 1.281552
    mean = F.col("a") + F.col("b") * F.col("h")
    return ahead.select(
        "channel",
        F.date_add("last_week", F.col("h") * 7).alias("week_start"),
        F.greatest(F.expm1(mean), F.lit(0.0)).alias("forecast_sessions"),
        F.greatest(F.expm1(mean - z80 * F.col("sigma")), F.lit(0.0)).alias("lower_80"),
        F.greatest(F.expm1(mean + z80 * F.col("sigma")), F.lit(0.0)).alias("upper_80"),
        F.col("n").alias("fit_weeks"),
        "latest_bid_change",
    )


__all__ = ["conversion_propensity", "session_features", "session_volume_forecast",
           "weekly_channel_sessions"]
