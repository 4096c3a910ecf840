"""Queries over the interaction log of a data folder, each ``fn(spark, data_dir) -> DataFrame``.

Each reads ``<data_dir>/interaction_log.parquet`` whole, parses and validates it, and answers
one question. Only the columns a query needs reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.operators import counts as C
from tallyspark.operators import journeys, log_reports, messages, raw_table, recommendations, related_items, sessions, sketches, snapshots
from tallyspark.session import new_work_dir, stored, use_utc
from tallyspark.sources import tables as T


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return T.interaction_log(spark, data_dir)


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.valid_events(_log(spark, data_dir))


def _user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.user_interaction_counts(_events(spark, data_dir))


def _item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.item_interaction_counts(_events(spark, data_dir))


# --- parsing and validation -------------------------------------------------------------------


def decode_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message's payload as text."""
    return messages.decode_payload(_log(spark, data_dir))


def parse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four typed event fields of every message."""
    return messages.parse_events(_log(spark, data_dir))


def json_to_struct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message's payload as one event struct, with its log position."""
    return messages.json_to_struct(_log(spark, data_dir))


def parse_with_ingest_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message's event fields and its broker time."""
    return messages.parse_with_ingest_time(_log(spark, data_dir))


def split_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message with its parse and a ``valid`` flag (valid and rejected in one table)."""
    return messages.mark_valid(_log(spark, data_dir))


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message's time member as text and as a timestamp."""
    return messages.parse_event_time(_log(spark, data_dir))


def truncate_to_millis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid event's time and its millisecond-truncated stored form."""
    return messages.truncate_event_times(_log(spark, data_dir))


def reject_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected messages counted by first reason."""
    return messages.reject_reasons(_log(spark, data_dir))


# --- counts -----------------------------------------------------------------------------------


def user_interaction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time valid interactions per user."""
    return _user_counts(spark, data_dir)


def item_interaction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time valid interactions per item."""
    return _item_counts(spark, data_dir)


def conform_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user counts in the serving table's shape."""
    return snapshots.conform_aggregates(_user_counts(spark, data_dir), "user_id")


def item_share_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each item's fraction of all valid interactions."""
    return C.with_share(_item_counts(spark, data_dir)).select("item_id", "total_interactions", "share")


def item_count_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest, smallest and summed per-item counts."""
    return C.count_extremes(_item_counts(spark, data_dir))


def average_per_active_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: interactions per day with an interaction."""
    return C.average_per_active_day(_events(spark, data_dir))


def top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten items with the most valid interactions."""
    return C.top_by_count(_item_counts(spark, data_dir).select("item_id", "total_interactions"), "item_id")


def top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten users with the most valid interactions, with their share of all."""
    counts = C.with_share(_user_counts(spark, data_dir).select("user_id", "total_interactions"))
    return C.top_by_count(counts, "user_id")


def interaction_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid interactions and distinct users per exact type."""
    return C.interaction_type_counts(_events(spark, data_dir))


def user_item_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interactions per user, item and type, with first and last event time."""
    return C.user_item_type_counts(_events(spark, data_dir))


def daily_interaction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC event date and type: interactions, distinct users, distinct items."""
    return C.daily_interaction_counts(_events(spark, data_dir))


def hourly_interaction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC event hour and type: interactions and distinct users."""
    return C.hourly_interaction_counts(_events(spark, data_dir))


def purchase_conversion_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item: views, clicks, purchases and purchases per view."""
    return C.purchase_conversion_by_item(_events(spark, data_dir))


def distinct_users_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item: exact distinct users and interactions."""
    return C.distinct_users_per_item(_events(spark, data_dir))


def user_first_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: first and last event and broker times."""
    return C.user_first_last_seen(_events(spark, data_dir))


# --- raw-table semantics ----------------------------------------------------------------------


def dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log's valid events collapsed onto the raw table's key."""
    return raw_table.dedupe_events(_events(spark, data_dir))


def same_millisecond_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw-table keys under which events with different microseconds collapse."""
    return raw_table.same_millisecond_collisions(_events(spark, data_dir))


def user_activity_after_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's activity scatter over the stored raw table merged with the log."""
    existing = raw_table.from_stored_raw(T.raw_interactions(spark, data_dir))
    return raw_table.activity_summary(raw_table.merge_raw(existing, _events(spark, data_dir)))


# --- approximate ------------------------------------------------------------------------------


def approx_distinct_users_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per item."""
    return sketches.approx_distinct_users_per_item(_events(spark, data_dir))


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per UTC event date."""
    return sketches.approx_daily_active_users(_events(spark, data_dir))


def approx_user_total_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 of per-user totals."""
    return sketches.approx_total_quantiles(_user_counts(spark, data_dir))


def approx_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items with at least one percent of valid interactions."""
    return sketches.heavy_hitter_items(_item_counts(spark, data_dir))


# --- log operations ---------------------------------------------------------------------------


def delivery_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per broker day: valid events by delivery-lag band."""
    return log_reports.delivery_lag_report(_events(spark, data_dir))


def repeated_message_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads delivered more than once."""
    use_utc(spark)
    return log_reports.repeated_messages(T.interaction_log(spark, data_dir))


def log_partition_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log partition: messages, offset range, missing and repeated offsets."""
    return log_reports.partition_coverage(_log(spark, data_dir))


def type_spelling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact type spellings of valid events grouped under their trimmed lower-case form."""
    return C.type_spellings(_events(spark, data_dir))


def user_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per first-activity date and days since it: how many of that cohort's users were active."""
    return C.retention_cohorts(_events(spark, data_dir))


def user_session_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user session (30 minutes of event-time inactivity ends one): start, end, events."""
    return sessions.user_sessions(_events(spark, data_dir))


def snapshot_drift_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored user snapshot against counts recomputed from the log."""
    stored = T.read_table(spark, data_dir, T.USER_SNAPSHOT)
    return snapshots.snapshot_drift(stored, _user_counts(spark, data_dir), "user_id")



def item_purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item: users who viewed, then clicked, then purchased it."""
    return C.purchase_funnel(_events(spark, data_dir))


def item_recommendation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten items that suit each user best among those new to them."""
    return recommendations.recommend_items(_events(spark, data_dir))


def related_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten items whose buyers overlap most with each purchased item's, as a table to look items up in."""
    related = related_items.related_items(_events(spark, data_dir))
    # Each item's rows lie together, in files that hold a range of items.
    return stored(related.repartitionByRange("item_id").sortWithinPartitions("item_id", "rank"), "related_items")


def purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each purchase with the click that it is credited to."""
    return journeys.purchase_attribution(_events(spark, data_dir))


def returning_users_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate returning and lost users for any two weeks, from one stored sketch a week."""
    path = f"{new_work_dir(spark, 'week_sketches')}/users"
    journeys.week_sketches(_events(spark, data_dir)).write.mode("append").parquet(path)
    return journeys.returning_users(spark.read.parquet(path))


def lost_offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranges of offsets that never reached the landed log."""
    return log_reports.lost_offset_ranges(_log(spark, data_dir))


def payload_field_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field that payloads carry, with its kinds of value."""
    return messages.payload_fields(_log(spark, data_dir))
