"""Counting, raw-table and dashboard semantics on eight hand-made events.

The events are made up for the test: a late click beats an early view in storage order, two
events share a millisecond, one event is an exact repeat and one arrives 18 days late.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyspark.operators import archive, counts, raw_table, snapshots
from tests.helpers import bag, utc

EIGHT = [
    ("view", utc(2025, 1, 18, 10, 0, 0), 11100, 1),
    ("click", utc(2025, 1, 18, 10, 0, 1, 123456), 11100, 2),
    ("click", utc(2025, 1, 18, 10, 0, 1, 123999), 11100, 2),
    ("click", utc(2025, 1, 18, 9, 0, 0), 11100, 3),
    ("purchase", utc(2025, 1, 18, 10, 0, 2), 11101, 1),
    ("purchase", utc(2025, 1, 18, 10, 0, 2), 11101, 1),
    ("view", utc(2025, 1, 19, 8, 0, 0), 11198, 9),
    ("view", utc(2025, 1, 1, 0, 0, 0), 11101, 1),
]
SCHEMA = "interaction_type string, timestamp timestamp, user_id bigint, item_id bigint"


@pytest.fixture
def events(spark):
    return spark.createDataFrame(EIGHT, SCHEMA)


def test_user_and_item_counts(events):
    users = bag(counts.user_interaction_counts(events).collect())
    assert users == bag([(11100, 4, 4.0), (11101, 3, 3.0), (11198, 1, 1.0)])
    items = bag(counts.item_interaction_counts(events).collect())
    assert items == bag([(1, 4, 4.0), (2, 2, 2.0), (3, 1, 1.0), (9, 1, 1.0)])


def test_divisor_two_reproduces_documented_samples(events):
    rows = {r.user_id: r.average_interactions for r in counts.user_interaction_counts(events, divisor=2).collect()}
    assert rows[11100] == 2.0


def test_dedupe_collapses_repeats_and_same_millisecond(events):
    rows = raw_table.dedupe_events(events).collect()
    assert len(rows) == 6
    assert (11100, "click", 2, utc(2025, 1, 18, 10, 0, 1, 123000)) in [tuple(r) for r in rows]


def test_activity_summary_uses_storage_order(events):
    summary = bag(raw_table.activity_summary(raw_table.dedupe_events(events)).collect())
    assert summary == bag(
        [
            (utc(2025, 1, 18, 10, 0, 1, 123000), 11100, "click", 3),
            (utc(2025, 1, 18, 10, 0, 2), 11101, "purchase", 2),
            (utc(2025, 1, 19, 8), 11198, "view", 1),
        ]
    )


def test_storage_order_compares_bytes(spark):
    rows = [(" click", utc(2025, 1, 2), 1, 9), ("Click", utc(2025, 1, 1), 1, 1), ("click", utc(2024, 1, 1), 1, 1)]
    raw = spark.createDataFrame(rows, "interaction_type string, timestamp timestamp, user_id bigint, item_id bigint")
    first = raw_table.activity_summary(raw).collect()[0]
    assert first.interaction_type == " click" and first.interaction_count == 3


def test_share_extremes_and_active_days(events):
    items = counts.item_interaction_counts(events)
    share = {r.item_id: r.share for r in counts.with_share(items).collect()}
    assert share == {1: 0.5, 2: 0.25, 3: 0.125, 9: 0.125}
    assert tuple(counts.count_extremes(items).first()) == (4, 1, 8)
    avg = {r.user_id: r.avg_per_active_day for r in counts.average_per_active_day(events).collect()}
    assert avg == {11100: 4.0, 11101: 1.5, 11198: 1.0}


def test_extremes_of_nothing(spark, events):
    empty = counts.item_interaction_counts(events.filter(F.lit(False)))
    assert tuple(counts.count_extremes(empty).first()) == (None, None, 0)


def test_top_by_count_breaks_ties_by_key(spark):
    c = spark.createDataFrame([(5, 3), (2, 3), (9, 7), (1, 1)], "item_id bigint, total_interactions bigint")
    rows = [tuple(r) for r in counts.top_by_count(c, "item_id", n=3).collect()]
    assert rows == [(1, 9, 7), (2, 2, 3), (3, 5, 3)]


def test_same_millisecond_collisions(events):
    rows = [tuple(r) for r in raw_table.same_millisecond_collisions(events).collect()]
    assert rows == [(11100, "click", 2, utc(2025, 1, 18, 10, 0, 1, 123000), 2, 2)]


def test_last_not_null_chooses_each_measure_alone(spark):
    rows = [(1, 0, 2), (1, 1, 4), (2, 0, 2), (2, 1, None), (3, 0, None)]
    df = spark.createDataFrame(rows, "k int, o int, v int")
    got = {r.k: r.v for r in archive.last_not_null(df, ["k"], ["o"], {"v": "v"}).collect()}
    assert got == {1: 4, 2: 2, 3: None}


def test_last_known_activity_orders_by_ingest_then_id(spark):
    t0 = dt.datetime(2026, 3, 1, 12)
    docs = [
        ("b", "view", t0, 1.0, 10.0, t0),
        ("a", "click", None, 1.0, None, t0),
        ("c", None, t0, 1.0, 11.0, t0 - dt.timedelta(days=1)),
        ("d", "view", t0, None, 12.0, t0 + dt.timedelta(days=1)),
    ]
    schema = "_id string, interaction_type string, timestamp timestamp, user_id double, item_id double, ingest_timestamp timestamp"
    got = [tuple(r) for r in archive.last_known_activity(spark.createDataFrame(docs, schema)).collect()]
    assert got == [(1, "view", 10, t0)]


def test_stored_share_keeps_text_keys_and_nulls(spark):
    snap = spark.createDataFrame(
        [("5.0", 2, 2.0, None), ("5", 6, 6.0, None), ("7", None, None, None)],
        "item_id string, total_interactions int, average_interactions double, timestamp timestamp",
    )
    got = bag(snapshots.stored_share(snap, "item_id").collect())
    assert got == bag([("5.0", 2, 0.25), ("5", 6, 0.75), ("7", None, None)])


def test_migrate_snapshot_flags_two_text_forms(spark):
    snap = spark.createDataFrame(
        [("11101.0", 3, 3.0, None), ("11101", 4, 4.0, None), ("1.00111E7", 1, None, None), (" 5", 1, 1.0, None),
         ("2.5", 1, 1.0, None), ("abc", 1, 1.0, None)],
        "user_id string, total_interactions int, average_interactions double, timestamp timestamp",
    )
    got = {r.source_key: (r.user_id, r.conflicting) for r in snapshots.migrate_snapshot(snap, "user_id").collect()}
    assert got == {
        "11101.0": (11101, True),
        "11101": (11101, True),
        "1.00111E7": (10011100, False),
        " 5": (None, False),
        "2.5": (None, False),
        "abc": (None, False),
    }


def test_snapshot_drift(spark):
    snap = spark.createDataFrame(
        [("1.0", 3, 3.0, None), ("1", 4, 4.0, None), ("2", 5, 5.0, None), ("4", 2, 2.0, None)],
        "user_id string, total_interactions int, average_interactions double, timestamp timestamp",
    )
    log_counts = spark.createDataFrame([(2, 5), (3, 1), (4, 3)], "user_id bigint, total_interactions bigint")
    got = bag(snapshots.snapshot_drift(snap, log_counts, "user_id").collect())
    assert got == bag(
        [(1, 2, None, 0, False), (2, 1, 5, 5, True), (3, 0, None, 1, False), (4, 1, 2, 3, False)]
    )


def test_conform_aggregates_text_and_int(spark):
    c = spark.createDataFrame([(2305843022458855123, 5, 5.0)], "user_id bigint, total_interactions bigint, average_interactions double")
    row = snapshots.conform_aggregates(c, "user_id").first()
    assert tuple(row) == ("2305843022458855123", 5, 5.0, None)
    big = spark.createDataFrame([(1, 2**40, 1.0)], "user_id bigint, total_interactions bigint, average_interactions double")
    with pytest.raises(Exception):
        snapshots.conform_aggregates(big, "user_id").collect()


def test_type_spellings_group_variants(spark):
    rows = [(t, utc(2025, 1, 1), 1, 1) for t in ["click", "click", "Click", " click", "view"]]
    got = bag(counts.type_spellings(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == bag([("click", "click", 2, 0.5), ("click", "Click", 1, 0.25), ("click", " click", 1, 0.25), ("view", "view", 1, 1.0)])


def test_partition_coverage_finds_gaps_and_repeats(spark):
    from tallyspark.operators.log_reports import partition_coverage
    from tests.helpers import make_log

    log = make_log(spark, ["{}"] * 4).withColumn("offset", F.element_at(F.array(F.lit(0), F.lit(1), F.lit(1), F.lit(5)), (F.col("offset") + 1).cast("int")).cast("bigint"))
    row = partition_coverage(log).first()
    assert (row.messages, row.first_offset, row.last_offset, row.missing_offsets, row.repeated_offsets) == (4, 0, 5, 3, 1)


def test_retention_cohorts(events):
    got = bag(counts.retention_cohorts(events).collect())
    d = __import__("datetime").date
    assert got == bag([(d(2025, 1, 18), 0, 1), (d(2025, 1, 1), 0, 1), (d(2025, 1, 1), 17, 1), (d(2025, 1, 19), 0, 1)])


def test_conform_aggregates_fails_on_overflow_without_ansi(spark):
    c = spark.createDataFrame([(1, 2**40, 1.0)], "user_id bigint, total_interactions bigint, average_interactions double")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(Exception, match="INT"):
            snapshots.conform_aggregates(c, "user_id").collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")


def test_lost_offsets_are_found_within_and_across_blocks(spark):
    from tallyspark.operators.log_reports import lost_offset_ranges, partition_coverage

    gaps = [(100, 102), (107, 107), (32_760, 32_775), (65_537, 139_999), (150_000, 150_000)]
    there = " AND ".join(f"id NOT BETWEEN {first} AND {last}" for first, last in gaps)
    rows = spark.range(150_002).where(there)
    rows = rows.unionByName(rows.where("id % 1000 = 1")).selectExpr("'t' AS topic", "0 AS partition", "id AS offset", "timestamp '2026-03-01' AS timestamp")
    found = lost_offset_ranges(rows).orderBy("first_missing").collect()
    assert [(r.first_missing, r.last_missing) for r in found] == gaps
    assert partition_coverage(rows).first().missing_offsets == sum(r.lost_offsets for r in found)
