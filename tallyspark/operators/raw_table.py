"""The raw event table's semantics: a set keyed on user, type, item and millisecond time.

The serving store keeps one row per ``(user_id, interaction_type, item_id, timestamp)`` with the
time cut to whole milliseconds, partitions rows by user and orders them by type, item and time.
These transforms reproduce what that key and that order mean for the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.events import truncate_to_millis, utc_date
from tallyspark.functions.ids import id_from_double
from tallyspark.schemas import RAW_KEY


def to_raw_rows(events: DataFrame) -> DataFrame:
    """Events projected onto the raw table's key, time truncated to the millisecond."""
    return events.select(
        "user_id", "interaction_type", "item_id", truncate_to_millis(F.col("timestamp")).alias("timestamp")
    )


def dedupe_events(events: DataFrame) -> DataFrame:
    """One row per raw-table key: re-sends and same-millisecond twins collapse.

    Plans as a partial hash aggregate on the four key columns before the shuffle; the shuffle is
    hashed on all four columns, so a user with many events still spreads over many reducers.
    """
    return to_raw_rows(events).dropDuplicates(list(RAW_KEY))


def from_stored_raw(stored: DataFrame) -> DataFrame:
    """The exported raw table with its double ids taken as the integers they equal."""
    return stored.select(
        id_from_double(F.col("user_id")).alias("user_id"),
        "interaction_type",
        id_from_double(F.col("item_id")).alias("item_id"),
        "timestamp",
    )


def with_event_date(raw: DataFrame) -> DataFrame:
    """Adds ``event_date``, the UTC date of the row's time: the table's partition column."""
    return raw.withColumn("event_date", utc_date(F.col("timestamp")))


def merge_raw(existing: DataFrame, events: DataFrame) -> DataFrame:
    """The raw table after adding events: existing rows plus one row per new key.

    ``existing`` is already a set; the union is deduplicated on the key in one aggregate.
    """
    return existing.select(*RAW_KEY).unionByName(to_raw_rows(events)).dropDuplicates(list(RAW_KEY))


def activity_summary(raw: DataFrame) -> DataFrame:
    """Per user: row count and the time and type of the first row in storage order.

    Storage order is interaction type, then item, then time, ascending, with strings compared
    by their UTF-8 bytes. Rows are first reduced to one per user, type and item by a hash aggregate, which
    needs no sort and spreads a very active user's rows over many tasks.
    """
    kinds = raw.groupBy("user_id", "interaction_type", "item_id").agg(F.count(F.lit(1)).alias("rows"), F.min("timestamp").alias("timestamp"))
    first = F.min(F.struct("interaction_type", "item_id", "timestamp"))
    agg = kinds.groupBy("user_id").agg(F.sum("rows").alias("interaction_count"), first.alias("_first"))
    return agg.select(
        F.col("_first.timestamp").alias("timestamp"),
        "user_id",
        F.col("_first.interaction_type").alias("interaction_type"),
        "interaction_count",
    )


def same_millisecond_collisions(events: DataFrame) -> DataFrame:
    """Raw-table keys under which events with different full-precision times collapse."""
    grouped = events.groupBy(
        "user_id", "interaction_type", "item_id", truncate_to_millis(F.col("timestamp")).alias("stored_time")
    ).agg(
        F.count_distinct("timestamp").alias("distinct_event_times"),
        F.count(F.lit(1)).alias("messages"),
    )
    return grouped.filter(F.col("distinct_event_times") >= 2).select(
        "user_id",
        "interaction_type",
        "item_id",
        F.col("stored_time").alias("timestamp"),
        "distinct_event_times",
        "messages",
    )


def compare_with_store(events: DataFrame, stored: DataFrame) -> DataFrame:
    """Each event of a log or of the exported raw table once, and which of the two has it.

    The export keeps ids as doubles, so the log's ids are rounded to doubles for the comparison.
    ``exact_ids`` lists the log's own (user, item) ids of the event. One aggregate finds all of it.
    """
    key = [F.col(name).cast("double").alias(name) if name.endswith("_id") else name for name in RAW_KEY]
    logged = to_raw_rows(events).select(*key, F.struct("user_id", "item_id").alias("ids"), F.lit(True).alias("logged"))
    kept = to_raw_rows(stored).select(*key, F.lit(None).alias("ids"), F.lit(False).alias("logged"))
    return logged.unionByName(kept).groupBy(*RAW_KEY).agg(
        F.bool_or("logged").alias("in_log"),
        F.bool_or(~F.col("logged")).alias("in_store"),
        F.collect_set("ids").alias("exact_ids"),
    )


def missing_events(compared: DataFrame) -> DataFrame:
    """The events that only the log has, with their exact ids, ready to be upserted."""
    lost = compared.where("NOT in_store").select("interaction_type", "timestamp", F.inline("exact_ids"))
    return with_event_date(lost.select(*RAW_KEY))


def reconciliation_by_date(compared: DataFrame) -> DataFrame:
    """Per UTC event date: events in the log, in the store, and in only one of them."""
    return with_event_date(compared).groupBy("event_date").agg(
        F.count_if("in_log").alias("log_events"),
        F.count_if("in_store").alias("stored_events"),
        F.count_if(~F.col("in_store")).alias("missing_events"),
        F.count_if(~F.col("in_log")).alias("extra_events"),
    )
