"""Approximate queries stay within their error allowances against exact answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tallyspark.functions.events import utc_date
from tallyspark.operators import counts, messages, sketches
from tallyspark.sources import tables as T
from tests.conftest import data_root


def _events(spark, data_dir):
    return messages.valid_events(T.interaction_log(spark, data_dir))


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_distinct_users_per_item_within_5_percent(spark, folder):
    mid_dir = str(data_root() / folder)
    events = _events(spark, mid_dir)
    exact = {r.item_id: r.distinct_users for r in counts.distinct_users_per_item(events).collect()}
    approx = {r.item_id: r.approx_distinct_users for r in sketches.approx_distinct_users_per_item(events).collect()}
    assert set(approx) == set(exact)
    for item, n in exact.items():
        assert approx[item] >= 1 and abs(approx[item] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_daily_active_users_within_2_percent(spark, folder):
    mid_dir = str(data_root() / folder)
    events = _events(spark, mid_dir)
    exact = {
        r.d: r.n for r in events.groupBy(utc_date(F.col("timestamp")).alias("d")).agg(F.count_distinct("user_id").alias("n")).collect()
    }
    approx = {r.event_date: r.approx_users for r in sketches.approx_daily_active_users(events).collect()}
    assert set(approx) == set(exact)
    for day, n in exact.items():
        assert abs(approx[day] - n) <= 0.02 * n


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_quantiles_within_rank_error(spark, folder):
    mid_dir = str(data_root() / folder)
    totals = counts.user_interaction_counts(_events(spark, mid_dir))
    values = sorted(r.total_interactions for r in totals.collect())
    n = len(values)
    row = sketches.approx_total_quantiles(totals).first()
    for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        target = math.ceil(q * n)
        positions = [i + 1 for i, v in enumerate(values) if v == got]
        assert positions and min(abs(p - target) for p in positions) <= 0.01 * n


def test_quantiles_of_nothing(spark, mid_dir):
    totals = counts.user_interaction_counts(_events(spark, mid_dir).filter(F.lit(False)))
    assert tuple(sketches.approx_total_quantiles(totals).first()) == (None, None, None)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_heavy_hitters(spark, folder):
    mid_dir = str(data_root() / folder)
    item_counts = counts.item_interaction_counts(_events(spark, mid_dir))
    exact = {r.item_id: r.total_interactions for r in item_counts.collect()}
    total = sum(exact.values())
    got = {r.item_id: r.approx_count for r in sketches.heavy_hitter_items(item_counts).collect()}
    assert {i for i, c in exact.items() if c >= 0.01 * total} <= set(got)
    assert all(exact[i] >= 0.009 * total and abs(c - exact[i]) <= 0.001 * total for i, c in got.items())
