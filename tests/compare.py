"""Comparing a Spark result with a DuckDB result, order-insensitively."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = (
    "dam_prices", "load_plans", "generation_plans", "balancing_prices", "realised_generation", "offer_volumes",
    "gas_days", "reserve_feeds", "weather_sites", "weather_payloads",
)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) if abs(v) < 1e12 else float(f"{v:.9e}")
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str, columns: list[str]) -> list[tuple]:
    res = con.sql(sql)
    got = [c for c in res.columns]
    assert [c.lower() for c in got] == [c.lower() for c in columns], f"columns {got} != {columns}"
    return [tuple(_norm(x) for x in r) for r in res.fetchall()]


def _key(r):
    return tuple((x is None, str(x)) for x in r)


def assert_same_rows(a: list[tuple], b: list[tuple], rel: float = 1e-6) -> None:
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    sa, sb = sorted(a, key=_key), sorted(b, key=_key)
    for x, y in zip(sa, sb):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert math.isclose(u, v, rel_tol=rel, abs_tol=1e-6), f"{x} != {y}"
            else:
                assert u == v, f"{x} != {y}"
