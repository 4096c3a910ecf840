"""Attribution, returning users and daily counts against plain Python over small made-up events."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tallyspark.operators import journeys
from tallyspark.operators.counts import count_by
from tallyspark.operators.messages import valid_events
from tallyspark.plans.log_queries import returning_users_by_week
from tallyspark.sinks import daily_counts
from tallyspark.sources import tables as T
from tests.helpers import bag, make_log

SCHEMA = "user_id long, item_id long, interaction_type string, timestamp timestamp"
MONDAY = dt.datetime(2026, 3, 2)


@pytest.mark.parametrize("chunk_seconds", [60, 3600, 10**7])
def test_purchases_get_the_last_click_before_them(spark, chunk_seconds):
    draw = random.Random(3)
    kinds = ["click", "click", "purchase", "view", "PURCHASE", " click"]
    # Whole minutes, so that many events share their time; one user has most of them.
    rows = [
        (draw.choice([1, 1, 1, 2]), draw.randint(1, 3), draw.choice(kinds), MONDAY + dt.timedelta(minutes=draw.randint(0, 400)))
        for _ in range(600)
    ] + [(3, 1, "purchase", MONDAY), (3, 1, "purchase", MONDAY)]
    expected = set()
    for user, item, kind, time in rows:
        if kind == "purchase":
            clicks = [t for u, i, k, t in rows if (u, i, k) == (user, item, "click") and t <= time]
            expected.add((user, item, time, max(clicks, default=None)))
    found = journeys.purchase_attribution(spark.createDataFrame(rows, SCHEMA), chunk_seconds)
    assert bag(found.collect()) == bag(expected)


def test_returning_users_come_from_stored_sketches(spark, work_dir):
    week = dt.timedelta(days=7)
    active = {MONDAY: range(0, 30_000), MONDAY + week: range(20_000, 50_000), MONDAY + 3 * week: range(90_000, 90_010)}
    rows = [(user, 1, "click", start + dt.timedelta(days=user % 7)) for start, users in active.items() for user in users]
    events = spark.createDataFrame(rows, SCHEMA)
    # Two batches with late events, as two runs would add them; the second repeats part of the first.
    for part in (events.where("user_id % 3 > 0"), events.where("user_id % 3 < 2")):
        journeys.week_sketches(part).write.mode("append").parquet(work_dir + "/weeks")
    found = {(r.week_start, r.later_week_start): r for r in journeys.returning_users(spark.read.parquet(work_dir + "/weeks")).collect()}
    assert len(found) == 3
    for (first, later), r in found.items():
        a, b = (set(next(u for s, u in active.items() if s.date() == day)) for day in (first, later))
        allowed = 0.02 * len(a | b)
        assert abs(r.approx_returning - len(a & b)) <= allowed and abs(r.approx_lost - len(a - b)) <= allowed


def test_returning_users_of_the_log_are_near_the_exact_numbers(spark, mid_dir):
    events = valid_events(T.interaction_log(spark, mid_dir))
    users = {}
    for r in events.selectExpr("trunc(to_date(timestamp), 'week') AS week", "user_id").distinct().collect():
        users.setdefault(r.week, set()).add(r.user_id)
    found = returning_users_by_week(spark, mid_dir).collect()
    assert {(r.week_start, r.later_week_start) for r in found} == {(a, b) for a in users for b in users if a < b}
    for r in found:
        a, b = users[r.week_start], users[r.later_week_start]
        assert abs(r.approx_returning - len(a & b)) <= 0.02 * len(a | b)
        assert abs(r.approx_lost - len(a - b)) <= 0.02 * len(a | b)


def test_a_day_counts_once_and_changes_only_its_dates(spark, work_dir):
    payload = lambda user, day: f'{{"user_id": {user}, "item_id": 1, "interaction_type": "click", "timestamp": "2026-03-{day:02}T08:00:00"}}'
    got = [(1, 3, 3), (1, 3, 3), (2, 3, 3), (2, 2, 4), (3, 3, 4), (1, 3, 4), (1, 4, 4)]  # user, event day, broker day
    times = [dt.datetime(2026, 3, ingest, 9, tzinfo=dt.timezone.utc) for *_, ingest in got] + [dt.datetime(2026, 3, 4, tzinfo=dt.timezone.utc)]
    log = make_log(spark, [payload(user, day) for user, day, _ in got] + ["not json"], times)
    path = work_dir + "/counts"
    for day in (3, 4, 4, 3):
        daily_counts.add_day(log, dt.date(2026, 3, day), path)
    counts = daily_counts.read_daily_counts(spark, path)
    day = lambda n: dt.date(2026, 3, n)
    assert bag(daily_counts.refresh_history(counts).collect()) == bag(
        [(day(3), day(3), 3, 3, 2), (day(4), day(2), 1, 1, 1), (day(4), day(3), 2, 5, 3), (day(4), day(4), 1, 1, 1)]
    )
    totals = counts.groupBy("user_id").agg({"interactions": "sum"})
    assert bag(totals.collect()) == bag([(r.user_id, r.total_interactions) for r in count_by(valid_events(log), "user_id").collect()])
