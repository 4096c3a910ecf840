"""Plan shapes the library relies on for large data, checked on the optimized and physical plans."""

from __future__ import annotations

import datetime as dt

from tallyspark.operators import counts, messages
from tallyspark.operators import raw_table as raw_ops
from tallyspark.sinks import raw_table as raw_sink
from tallyspark.sources import tables as T


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def _physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_validity_filter_stays_above_the_parse(spark, small_dir):
    plan = _optimized(counts.user_interaction_counts(messages.valid_events(T.interaction_log(spark, small_dir))))
    filter_at = plan.index("Filter")
    assert plan.index("CollectMetrics") > filter_at
    assert "parseJson" not in plan[filter_at : plan.index("\n", filter_at)]
    assert plan.count("parseJson") == 1


def test_log_scan_reads_only_the_payload(spark, small_dir):
    plan = _physical(counts.user_interaction_counts(messages.valid_events(T.interaction_log(spark, small_dir))))
    assert "ReadSchema: struct<value:binary>" in plan


def test_counts_aggregate_partially_before_the_shuffle(spark, small_dir):
    plan = _physical(counts.user_interaction_counts(messages.valid_events(T.interaction_log(spark, small_dir))))
    assert "partial_count" in plan


def test_upsert_reads_only_touched_dates_and_times(spark, work_dir):
    path = f"{work_dir}/raw"
    rows = [(1, "view", 1, dt.datetime(2025, 1, d, h)) for d in (1, 2, 3) for h in (0, 12)]
    schema = "user_id bigint, interaction_type string, item_id bigint, timestamp timestamp"
    raw_sink.write_raw_table(raw_ops.with_event_date(raw_ops.dedupe_events(spark.createDataFrame(rows, schema))), path)
    spark.createDataFrame([rows[2]], schema).write.parquet(f"{work_dir}/batch")
    batch = raw_ops.with_event_date(raw_ops.dedupe_events(spark.read.parquet(f"{work_dir}/batch")))
    existing = raw_sink._rows_to_compare(batch, raw_sink._existing_rows(spark, path))
    plan = _physical(existing)
    partition_filters = plan[plan.index("PartitionFilters: [") :][:300]
    assert "event_date" in partition_filters
    assert "GreaterThanOrEqual(timestamp" in plan
    assert existing.count() == 1


def test_top_k_is_a_take_ordered(spark, small_dir):
    item_counts = counts.item_interaction_counts(messages.valid_events(T.interaction_log(spark, small_dir)))
    plan = _physical(counts.top_by_count(item_counts.select("item_id", "total_interactions"), "item_id"))
    assert "TakeOrderedAndProject" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_share_uses_a_scalar_subquery(spark, small_dir):
    item_counts = counts.item_interaction_counts(messages.valid_events(T.interaction_log(spark, small_dir)))
    plan = _physical(counts.with_share(item_counts))
    assert "Subquery" in plan and "CartesianProduct" not in plan and "Window" not in plan


def test_repeated_messages_are_combined_before_one_shuffle(spark, small_dir):
    from tallyspark.operators.log_reports import repeated_messages

    plan = _physical(repeated_messages(T.interaction_log(spark, small_dir)))
    assert "Join" not in plan and plan.count("FileScan") == 1 and plan.count("Exchange") == 1
