"""The live job's command, into each kind of serving store. Events are made up for the test."""

from __future__ import annotations

import pytest

from tallyspark import live
from tallyspark.sinks.target import Target
from tests.helpers import bag, make_log

EVENT = '{"user_id": %d, "item_id": 5, "interaction_type": "%s", "timestamp": "2026-03-05T12:00:0%d"}'
FIRST = [EVENT % (1, "click", 0), EVENT % (1, "click", 0), EVENT % (2, "view", 1), "not json"]
SECOND = [EVENT % (1, "click", 0), EVENT % (2, "view", 2)]
USERS = [("1", 3, 3.0, None), ("2", 2, 2.0, None)]


def _run_twice(spark, work_dir, *store):
    for payloads in (FIRST, SECOND):
        make_log(spark, payloads).write.mode("append").parquet(f"{work_dir}/landing")
        assert live.main(["--landing", f"{work_dir}/landing", "--work", f"{work_dir}/work", "--available-now", *store]) == 0


def test_file_tables_and_archive(spark, work_dir):
    _run_twice(spark, work_dir, "--archive")
    work = f"{work_dir}/work"
    assert bag(spark.read.parquet(f"{work}/user_aggregates").collect()) == bag([(1, 3, 3.0), (2, 2, 2.0)])
    assert spark.read.parquet(f"{work}/interaction_data").count() == 3
    assert spark.read.parquet(f"{work}/quarantine").count() == 1
    assert spark.read.json(f"{work}/archive").count() == 6


def test_catalog_tables(spark, work_dir):
    _run_twice(spark, work_dir, "--namespace", "live_test")
    assert bag(spark.table("live_test.user_aggregates").collect()) == bag(USERS)
    assert bag(spark.table("live_test.item_aggregates").collect()) == bag([("5", 5, 5.0, None)])
    assert spark.table("live_test.interaction_data").count() == 3


def test_connector_gets_its_options_and_each_batch(spark, work_dir):
    # A file format stands in for the connector: its ``path`` option names the table.
    users, raw = (Target(fmt="json", options={"path": f"{work_dir}/{name}"}) for name in ("users", "raw"))
    from tallyspark.operators.messages import classify_messages
    from tallyspark.streaming import jobs

    for batch_id, payloads in enumerate((FIRST, SECOND)):
        batch = classify_messages(make_log(spark, payloads))
        jobs.replace_key_snapshots(jobs.counts_per_key(batch.where("valid"), ("user_id",)), {"user_id": users})
        jobs.store_classified_batch(batch, batch_id, raw, f"{work_dir}/quarantine")
    # JSON leaves the null snapshot time out.
    stored = spark.read.json(f"{work_dir}/users").select("user_id", "total_interactions")
    assert bag(stored.collect()) == bag([("1", 1), ("2", 1)])
    # A keyed store would hold the repeated event once.
    assert spark.read.json(f"{work_dir}/raw").count() == 4


def test_arguments_name_the_stores_tables():
    args = live.arguments().parse_args(
        ["--kafka", "broker:1", "--work", "/w", "--format", "some.store", "--option", "keyspace=k", "--option", "url=a=b"]
    )
    options = {"keyspace": "k", "url": "a=b", "table": "user_aggregates"}
    assert live.serving_tables(args).user_snapshot == Target(fmt="some.store", options=options)
    with pytest.raises(ValueError):
        Target()
