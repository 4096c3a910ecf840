"""Whole-table properties on the sf0.01 data: totals agree, splits are complete, reports add up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyspark.operators import counts, log_reports, messages, raw_table
from tallyspark.sources import tables as T


@pytest.fixture(scope="module")
def log(spark, mid_dir):
    return T.interaction_log(spark, mid_dir)


def test_totals_agree(log):
    events = messages.valid_events(log)
    n_valid = events.count()
    user_sum = counts.user_interaction_counts(events).agg(F.sum("total_interactions")).first()[0]
    item_sum = counts.item_interaction_counts(events).agg(F.sum("total_interactions")).first()[0]
    type_sum = counts.interaction_type_counts(events).agg(F.sum("interactions")).first()[0]
    assert user_sum == item_sum == type_sum == n_valid


def test_valid_plus_rejected_is_everything(log):
    valid, rejected = messages.split_rejects(log)
    assert valid.count() + rejected.count() == log.count()
    reasons = messages.reject_reasons(log).agg(F.sum("messages")).first()[0]
    assert reasons == rejected.count()


def test_lag_bands_sum_to_events(log):
    report = log_reports.delivery_lag_report(messages.valid_events(log))
    bands = ["ahead", "under_1s", "under_1m", "under_1h", "under_1d", "over_1d"]
    assert report.filter(sum(F.col(b) for b in bands) != F.col("events")).count() == 0


def test_raw_set_is_at_most_valid_count(log):
    events = messages.valid_events(log)
    deduped = raw_table.dedupe_events(events)
    assert deduped.count() <= events.count()
    assert deduped.count() == deduped.select(*raw_table.RAW_KEY).distinct().count()
