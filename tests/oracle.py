"""Helpers to compare a Spark result with a DuckDB statement over the same
Parquet tables, as bags of normalised rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = [
    "postings_legacy", "postings_rebuilt", "accounts_legacy", "accounts_rebuilt",
    "fx_rates_legacy", "fx_rates_rebuilt", "recon_plan", "orders", "lineitem", "customer", "nation", "events",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, places=None):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0.0:
            return 0.0
        if places is not None:
            return round(v, places)
        return v
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else "NaN"
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(norm(x, places) for x in v.values())
    if hasattr(v, "asDict") and hasattr(v, "__fields__"):
        return tuple(norm(x, places) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    return v


def spark_bag(df, places=None) -> Counter:
    return Counter(tuple(norm(x, places) for x in r) for r in df.collect())


def duck_bag(con, sql: str, places=None) -> Counter:
    return Counter(tuple(norm(x, places) for x in r) for r in con.execute(sql).fetchall())


def duck_columns(con, sql: str) -> list[str]:
    return [d[0] for d in con.execute(f"SELECT * FROM ({sql}) LIMIT 0").description]
