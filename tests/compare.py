"""Helpers to compare a Spark result with a DuckDB result of the same report."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import DateType

TABLES = (
    "website_sessions",
    "website_pageviews",
    "web_orders",
    "order_items",
    "order_item_refunds",
    "products",
    "channel_bid_changes",
)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``data_dir`` as a view."""
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _as_dates(row: tuple, positions: list[int]) -> tuple:
    """Date columns as ``date`` values (pandas turns DuckDB dates into timestamps)."""
    if not positions:
        return row
    out = list(row)
    for i in positions:
        if isinstance(out[i], datetime.datetime):
            out[i] = out[i].date()
    return tuple(out)


def _key(row: tuple) -> tuple:
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def same_values(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if rel == 0:
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    from decimal import Decimal
    if isinstance(a, Decimal) or isinstance(b, Decimal):
        return Decimal(str(a)) == Decimal(str(b))
    return a == b


def assert_same(result: DataFrame, con: duckdb.DuckDBPyConnection, sql: str, rel: float = 0.0):
    """Rows of ``result`` equal those of ``sql`` as multisets, columns in order."""
    got = result.toPandas()
    want = con.execute(sql).fetchdf()
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    dates = [i for i, f in enumerate(result.schema.fields) if isinstance(f.dataType, DateType)]
    g = sorted((_as_dates(r, dates) for r in rows_of(got)), key=_key)
    w = sorted((_as_dates(r, dates) for r in rows_of(want)), key=_key)
    assert len(g) == len(w), f"{len(g)} rows from Spark, {len(w)} from SQL"
    for rg, rw in zip(g, w):
        assert all(same_values(x, y, rel) for x, y in zip(rg, rw)), (rg, rw)
