"""Queries over the stored tables of a data folder, each ``fn(spark, data_dir) -> DataFrame``.

These are the dashboard's panel queries and the reports over the raw event table, the stored
count snapshots and the event archive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.events import encode_event
from tallyspark.functions.events import format_event_time as format_time
from tallyspark.operators import archive, raw_table, snapshots
from tallyspark.session import use_utc
from tallyspark.sources import tables as T
from tallyspark.sources.log import read_event_log as read_log


def _stored_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return raw_table.from_stored_raw(T.raw_interactions(spark, data_dir))


def read_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log's envelope columns, one row per message, as landed files."""
    use_utc(spark)
    return read_log(spark, T.table_path(data_dir, T.LOG))


def scan_user_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole stored user snapshot (the dashboard's bar chart)."""
    use_utc(spark)
    return T.scan_snapshot(spark, T.table_path(data_dir, T.USER_SNAPSHOT), "user_id")


def scan_item_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole stored item snapshot (the dashboard's pie chart)."""
    use_utc(spark)
    return T.scan_snapshot(spark, T.table_path(data_dir, T.ITEM_SNAPSHOT), "item_id")


def scan_event_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every archived document."""
    use_utc(spark)
    return T.scan_event_archive(spark, T.table_path(data_dir, T.ARCHIVE_TABLE))


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's activity scatter: per user, row count and first row in storage order."""
    return raw_table.activity_summary(_stored_raw(spark, data_dir))


def item_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's pie: each stored item row's share of the stored total."""
    return snapshots.stored_share(scan_item_aggregates(spark, data_dir), "item_id")


def scaled_average(spark: SparkSession, data_dir: str, divisor: float = 1) -> DataFrame:
    """Stored user averages recomputed as total / divisor."""
    return snapshots.rescale_average(scan_user_aggregates(spark, data_dir), "user_id", divisor)


def encode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored raw event with the producer's JSON message bytes."""
    raw = _stored_raw(spark, data_dir)
    value = encode_event(F.col("user_id"), F.col("item_id"), F.col("interaction_type"), F.col("timestamp"))
    return raw.select("user_id", "interaction_type", "item_id", "timestamp", value.alias("value"))


def format_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored event time with its producer-style ISO-8601 text."""
    use_utc(spark)
    raw = T.raw_interactions(spark, data_dir)
    return raw.select("timestamp", format_time(F.col("timestamp")).alias("time_text"))


def last_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: last non-null archived type, item and event time, in ingest order."""
    use_utc(spark)
    return archive.last_known_activity(scan_event_archive(spark, data_dir))


def archive_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived documents and distinct users per type."""
    return archive.archive_type_counts(scan_event_archive(spark, data_dir))


def archive_replayed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events archived more than once."""
    return archive.replayed_documents(scan_event_archive(spark, data_dir))
