"""Streaming jobs: drained streams equal batch results for any order and split, restarts
resume, and a failing query stops the others. Events are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyspark.operators import counts, messages
from tallyspark.streaming import jobs as S
from tests.helpers import bag, make_log

PAYLOADS = [
    '{"user_id": 1, "item_id": 5, "interaction_type": "click", "timestamp": "2026-03-05T12:00:00.123456"}',
    '{"user_id": 1, "item_id": 5, "interaction_type": "click", "timestamp": "2026-03-05T12:00:00.123456"}',
    '{"user_id": 2, "item_id": 5, "interaction_type": "view", "timestamp": "2026-02-10T08:00:00"}',
    '{"user_id": 3, "item_id": 6, "interaction_type": "purchase", "timestamp": 1772712000}',
    "not json",
    None,
    '{"user_id": "4", "item_id": 6, "interaction_type": "view", "timestamp": "2026-03-05T12:00:00"}',
    '{"user_id": 2, "item_id": 7, "interaction_type": "view", "timestamp": "2026-03-05T12:59:59.999999"}',
]


def _land_in_parts(spark, landing, parts):
    for part in parts:
        log = make_log(spark, [PAYLOADS[i] for i in part])
        log = log.withColumn("offset", F.element_at(F.array(*[F.lit(i) for i in part]), (F.col("offset") + 1).cast("int")).cast("bigint"))
        log.coalesce(1).write.mode("append").parquet(landing)


def _batch_counts(spark):
    return bag(counts.user_interaction_counts(messages.valid_events(make_log(spark, PAYLOADS))).collect())


def test_store_batch_replay_changes_nothing(spark, work_dir):
    from tallyspark.operators.messages import classify_messages
    from tallyspark.sinks.raw_table import read_raw_table

    raw, quarantine = f"{work_dir}/raw", f"{work_dir}/quarantine"
    batch = classify_messages(make_log(spark, PAYLOADS))
    for _ in range(2):
        S.store_classified_batch(batch, 7, raw, quarantine)
    assert read_raw_table(spark, raw).count() == 4
    assert sorted(r.offset for r in spark.read.parquet(quarantine).collect()) == [4, 5, 6]


def test_counts_per_key_keeps_keys_apart(spark):
    events = messages.valid_events(make_log(spark, PAYLOADS))
    got = bag(S.counts_per_key(events).collect())
    assert got == bag([("user_id", 1, 2), ("user_id", 2, 2), ("user_id", 3, 1), ("item_id", 5, 3), ("item_id", 6, 1), ("item_id", 7, 1)])


def _fanout_tables(work_dir):
    return S.FanoutTables(
        user_snapshot=f"{work_dir}/users", item_snapshot=f"{work_dir}/items", raw_table=f"{work_dir}/raw",
        quarantine=f"{work_dir}/quarantine", checkpoint_root=f"{work_dir}/cp",
    )
