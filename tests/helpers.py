"""Helpers to build small logs and compare results as multisets of plain values."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession

from tallyspark.schemas import ENVELOPE

UTC = dt.timezone.utc
BASE = dt.datetime(2026, 3, 5, 12, 0, tzinfo=UTC)


def make_log(spark: SparkSession, payloads: list[str | bytes | None], broker_times=None) -> DataFrame:
    """A log with one message per payload in partition 0, offsets from 0."""
    rows = []
    for i, p in enumerate(payloads):
        value = p.encode("utf-8") if isinstance(p, str) else p
        ts = broker_times[i] if broker_times else BASE + dt.timedelta(seconds=i)
        rows.append((None, value, "interaction", 0, i, ts, 0))
    return spark.createDataFrame(rows, ENVELOPE)


def plain(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(UTC).replace(tzinfo=None)
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "asDict"):
        return tuple(sorted((k, plain(x)) for k, x in v.asDict().items()))
    return v


def bag(rows) -> list[tuple]:
    """Rows as a sorted list of tuples of plain values (a multiset)."""
    return sorted((tuple(plain(x) for x in r) for r in rows), key=repr)


def utc(*args) -> dt.datetime:
    """A naive datetime meaning UTC, as Spark returns timestamps in a UTC session."""
    return dt.datetime(*args)
