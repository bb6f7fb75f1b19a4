"""Models: propensity beats the channel-device baseline, forecasts hold out,
and Markov attribution matches a brute-force journey count."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from shopstream.functions.channels import channel_group, normalized
from shopstream.operators import attribution, modeling
from shopstream.plans import reports
from shopstream.sources import Tables
from shopstream.sources.schemas import schema_of
from tests.conftest import data_dir


def _auc(scores: np.ndarray, labels: np.ndarray) -> float:
    ranks = pd.Series(scores).rank(method="average").to_numpy()
    pos = labels == 1
    n_pos, n_neg = pos.sum(), (~pos).sum()
    return (ranks[pos].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_propensity_beats_cell_baseline(spark):
    path = data_dir("sf0.01")
    t = Tables(spark, path)
    scored = reports.conversion_propensity(spark, path)
    buyers = t.orders.where(F.col("website_session_id").isNotNull()).select("website_session_id").distinct()
    s = t.sessions.select("website_session_id", "created_at",
                          channel_group().alias("channel"), normalized("device_type").alias("device"))
    lab = s.join(buyers.withColumn("y", F.lit(1)), "website_session_id", "left").fillna(0, ["y"])
    cut = F.lit("2014-09-01 00:00:00").cast("timestamp_ntz")
    base = (lab.where(F.col("created_at") < cut).groupBy("channel", "device")
            .agg(F.avg("y").alias("base")))
    test = lab.where(F.col("created_at") >= cut).join(base, ["channel", "device"], "left").fillna(0.0, ["base"])
    pdf = test.join(scored, "website_session_id").select("y", "base", "score").toPandas()
    assert len(pdf) == test.count() == scored.count()
    assert pdf["score"].between(0, 1).all()
    y = pdf["y"].to_numpy()
    assert _auc(pdf["score"].to_numpy(), y) >= _auc(pdf["base"].to_numpy(), y) - 0.01


def test_propensity_grouped_fit_equals_per_session_fit(spark):
    """Fitting on weighted feature combinations gives the per-session model."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    path = data_dir("sf0.01")
    t = Tables(spark, path)
    cutoff = "2014-09-01 00:00:00"
    scored = modeling.conversion_propensity(t.sessions, t.pageviews, t.orders, cutoff,
                                            max_iter=200, tol=1e-10)
    feats = modeling.session_features(t.sessions, t.pageviews)
    buyers = t.orders.where(F.col("website_session_id").isNotNull()).select("website_session_id").distinct()
    cut = F.lit(cutoff).cast("timestamp_ntz")
    train = (feats.where(F.col("created_at") < cut)
             .join(buyers.withColumn("label", F.lit(1.0)), "website_session_id", "left")
             .fillna(0.0, ["label"]))
    cats = ["cell", "landing", "hour", "weekday", "repeat"]
    plain = Pipeline(stages=[
        StringIndexer(inputCols=cats, outputCols=[f"{c}_ix" for c in cats], handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"{c}_ix" for c in cats], outputCols=[f"{c}_oh" for c in cats],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=[f"{c}_oh" for c in cats], outputCol="features"),
        LogisticRegression(regParam=0.001, maxIter=200, tol=1e-10, standardization=False),
    ]).fit(train)
    expected = plain.transform(feats.where(F.col("created_at") >= cut)).select(
        "website_session_id", vector_to_array("probability")[1].alias("expected"))
    both = scored.join(expected, "website_session_id").toPandas()
    assert len(both) == scored.count() > 0
    assert np.allclose(both["score"], both["expected"], atol=1e-5)


def test_forecast_holds_out_against_naive(spark):
    t = Tables(spark, data_dir("sf0.1"))
    cut = F.lit("2014-10-05 00:00:00").cast("timestamp_ntz")
    history = t.sessions.where(F.col("created_at") < cut)
    fc = modeling.session_volume_forecast(history, t.bid_changes, horizon_weeks=8).toPandas()
    actual = modeling.weekly_channel_sessions(t.sessions).toPandas()
    last = modeling.weekly_channel_sessions(history).toPandas()
    naive = last.sort_values("week_start").groupby("channel").tail(1).set_index("channel")["sessions"]
    m = fc.merge(actual, on=["channel", "week_start"])
    assert len(m) >= 8 * 4
    err_model = (np.abs(m["forecast_sessions"] - m["sessions"]) / m["sessions"]).mean()
    err_naive = (np.abs(m["channel"].map(naive) - m["sessions"]) / m["sessions"]).mean()
    assert err_model <= 1.5 * err_naive
    assert (fc["lower_80"] <= fc["forecast_sessions"]).all() and (fc["forecast_sessions"] <= fc["upper_80"]).all()


def test_forecast_of_a_channel_that_fell_silent(spark):
    """Made-up traffic: organic visits end in March, direct ones go on; both are forecast for the new year."""
    rows = [(w * 100 + k, dt.datetime(2013, 1, 6) + dt.timedelta(weeks=w, hours=k), "x" if k % 2 else None) for w in range(52) for k in range(20) if w < 12 or k % 2 == 0]
    s = spark.createDataFrame([(i, at, i, 0, None, None, None, None, ref) for i, at, ref in rows], schema_of("website_sessions"))
    last = spark.createDataFrame([(1, dt.datetime(2014, 1, 4), 1, 0, None, None, None, None, None)], schema_of("website_sessions"))
    got = modeling.session_volume_forecast(s.union(last), spark.createDataFrame([], schema_of("channel_bid_changes")), horizon_weeks=2).collect()
    assert {(r.channel, r.week_start) for r in got} == {(c, dt.date(2014, 1, d)) for c in ("organic_search", "direct_type_in") for d in (5, 12)}
    for r in got:
        assert abs(r.forecast_sessions - (10 if r.channel == "direct_type_in" else 0)) < 0.5


def test_markov_transitions_match_brute_force(spark):
    path = data_dir("odd")
    t = Tables(spark, path)
    got = {(r[0], r[1]): r[2] for r in attribution.journey_transitions(t.sessions, t.orders).collect()}
    s = t.sessions.select("website_session_id", "user_id", "created_at", channel_group().alias("ch")).toPandas()
    ordering = set(t.orders.where("website_session_id is not null").select("website_session_id").toPandas()["website_session_id"])
    s["no_time"] = s["created_at"].isna()
    s = s.sort_values(["user_id", "no_time", "created_at", "website_session_id"])
    want: dict = {}
    for user, g in s.groupby("user_id", sort=False):
        at = attribution.START
        for sid, channel in zip(g["website_session_id"], g["ch"]):
            moves = [(at, channel)] + ([(channel, attribution.CONVERSION)] if sid in ordering else [])
            at = attribution.START if sid in ordering else channel
            for move in moves:
                want[move] = want.get(move, 0) + 1
        if at != attribution.START:
            want[(at, attribution.NULL)] = want.get((at, attribution.NULL), 0) + 1
    assert got == want
    result = reports.markov_channel_attribution(spark, path).toPandas()
    placed = t.orders.join(t.sessions, "website_session_id", "left_semi").count()
    assert abs(result["attributed_orders"].sum() - placed) < 1e-6
