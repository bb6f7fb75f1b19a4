"""Conversion probabilities solve the absorbing chain built from the views."""

from __future__ import annotations

import duckdb
import numpy as np

from shopstream.operators import navigation
from shopstream.plans import reports
from tests.conftest import data_dir


def _solve(path: str) -> dict[str, float]:
    con = duckdb.connect()
    rows = con.execute(f"""
        WITH v AS (SELECT DISTINCT website_session_id s, website_pageview_id i, pageview_url u
                   FROM '{path}/website_pageviews.parquet'),
        o AS (SELECT u, lead(u) OVER (PARTITION BY s ORDER BY i) AS nu FROM v)
        SELECT u, COALESCE(nu, 'exit'), COUNT(*) FROM o WHERE u <> '/thank-you' GROUP BY 1, 2""").fetchall()
    states = sorted({r[0] for r in rows})
    idx = {u: k for k, u in enumerate(states)}
    out: dict[str, int] = {}
    for u, _, k in rows:
        out[u] = out.get(u, 0) + k
    a = np.zeros((len(states), len(states)))
    b = np.zeros(len(states))
    for u, t, k in rows:
        if t == "/thank-you":
            b[idx[u]] += k / out[u]
        elif t in idx:
            a[idx[u], idx[t]] += k / out[u]
    p = np.linalg.solve(np.eye(len(states)) - a, b)
    result = {u: float(p[idx[u]]) for u in states}
    seen = con.execute(f"SELECT COUNT(*) FROM '{path}/website_pageviews.parquet' WHERE pageview_url = '/thank-you'")
    if seen.fetchone()[0]:
        result["/thank-you"] = 1.0
    return result


def test_probabilities_solve_the_chain(spark):
    path = data_dir("odd")
    got = {r[0]: r[1] for r in reports.page_conversion_probability(spark, path).collect()}
    want = _solve(path)
    assert set(got) == set(want)
    for url, p in want.items():
        assert abs(got[url] - p) < 1e-12, url


def test_only_page_tables_hold_urls(spark, monkeypatch):
    """What is kept between sweeps does not grow with the length of URLs."""
    rows = [(s, 10 * s + n, url) for s in range(9) for n, url in enumerate(["/home", f"/cart?id={s}", "/home", "/thank-you"][: 1 + s % 4])]
    views = spark.createDataFrame(rows, "website_session_id long, website_pageview_id long, pageview_url string")
    kept, kind = [], type(views)
    checkpoint = kind.checkpoint

    def record(df, *args):
        kept.append({t for _, t in df.dtypes})
        return checkpoint(df, *args)

    monkeypatch.setattr(kind, "checkpoint", record)
    navigation.page_conversion_probability(views)
    assert len(kept) > 4 and sum("string" in types for types in kept) == 2
