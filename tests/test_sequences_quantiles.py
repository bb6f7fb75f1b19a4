"""Skew-safe consecutive pairs and exact percentiles against brute force."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from shopstream.operators.quantiles import exact_percentiles
from shopstream.operators.sequences import consecutive_pairs, next_later, ranked


def _brute_pairs(rows):
    by_key = {}
    for k, o, v in rows:
        by_key.setdefault(k, []).append((o, v))
    out = []
    for k, items in by_key.items():
        items.sort()
        for (o1, v1), (o2, v2) in zip(items, items[1:]):
            out.append((k, v1, v2, o1, o2))
    return sorted(out)


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_pairs_split_large_group(spark, reuse):
    rnd = random.Random(7)
    # One key owns most rows, as a crawler session would; ids are sparse.
    rows = [(1, o, f"p{rnd.randint(0, 5)}") for o in rnd.sample(range(100000), 3000)]
    rows += [(k, o, f"p{rnd.randint(0, 5)}") for k in range(2, 300)
             for o in rnd.sample(range(100000), rnd.randint(1, 6))]
    df = spark.createDataFrame(rows, "k long, o long, v string")
    # Pairs are complete even if no two branches of the plan share an exchange.
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        got = consecutive_pairs(df.union(df.where("o % 3 = 0")), "k", "o", "v", F.floor(F.col("o") / 4321))
        result = sorted(tuple(r) for r in got.select("k", "prev_v", "v", "prev_o", "o").collect())
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert result == _brute_pairs(rows)


def test_pairs_single_rows_and_empty_chunks(spark):
    rows = [(5, 1, "a"), (6, 1, "b"), (6, 2, "c"), (7, 10, "d")]
    df = spark.createDataFrame(rows, "k long, o long, v string")
    got = consecutive_pairs(df, "k", "o", "v", F.col("o"))
    assert sorted(tuple(r) for r in got.select("k", "prev_v", "v", "prev_o", "o").collect()) == [
        (6, "b", "c", 1, 2)]


def test_ranks_and_next_times_of_a_split_group(spark):
    """One key spans many chunks; orders are repeated as copies, times are tied or missing."""
    rnd = random.Random(11)
    rows = [(1, o, rnd.choice([None, *range(0, 900, 7)])) for o in rnd.sample(range(50000), 800)]
    rows += [(k, o, rnd.choice([None, 5, 6, 400])) for k in range(2, 60) for o in rnd.sample(range(50000), rnd.randint(1, 5))]
    df = spark.createDataFrame(rows + rows[::5], "k long, o long, t long")
    got = next_later(ranked(df, "k", "o", F.floor(F.col("o") / 999), "n", "last"), "k", "t", F.floor(F.col("t") / 50), "later")
    want = []
    for k in {r[0] for r in rows}:
        own = sorted(r[1:] for r in rows if r[0] == k)
        for n, (o, t) in enumerate(own, 1):
            later = [u for _, u in own if t is not None and u is not None and u > t]
            want.append((k, o, t, n, n == len(own), min(later, default=None)))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def _nearest_rank(values, q):
    s = sorted(values)
    r = math.ceil(len(s) * q / 100)
    return s[r - 1]


def test_exact_percentiles_match_sorting(spark):
    rnd = random.Random(3)
    rows = []
    for g in ("a", "b", "c"):
        n = {"a": 5000, "b": 7, "c": 1}[g]
        for _ in range(n):
            # Odd values on purpose: zeros, negatives, repeats and wide ranges.
            v = rnd.choice([0.0, -rnd.expovariate(0.1), rnd.expovariate(0.001), 3.5, 1e-7 * rnd.random()])
            rows.append((g, v))
    rows.append(("a", None))
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r for r in exact_percentiles(df, ["g"], "v", (50, 90, 99)).collect()}
    for g in ("a", "b", "c"):
        vals = [v for k, v in rows if k == g and v is not None]
        assert got[g]["n"] == len(vals)
        for q in (50, 90, 99):
            assert got[g][f"p{q}"] == _nearest_rank(vals, q)
