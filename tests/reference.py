"""Runs reference SQL in DuckDB over a data folder and compares with Spark results."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("interaction_log", "raw_interactions", "interaction_archive", "user_aggregates", "item_aggregates")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _value(v):
    """One value in a form both engines agree on: instants as UTC micros, floats to 10 digits."""
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.10g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", (v - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1))
    if isinstance(v, dt.date):
        return ("d", v.toordinal())
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple((k, _value(x)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, _value(x)) for k, x in v.asDict().items())
    return v


def as_bag(rows) -> list[tuple]:
    return sorted((tuple(_value(x) for x in r) for r in rows), key=repr)


def run_sql(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    return [c[0] for c in cur.description], as_bag(cur.fetchall())
