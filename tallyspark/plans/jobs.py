"""Batch jobs that write tables, each runnable as ``fn(spark, data_dir) -> DataFrame``.

A job reads the stored tables of ``data_dir`` and writes its outputs under a fresh folder in the
shared work root (``spark.checkpoint.dir``); it never writes into ``data_dir``. Where a job
changes an existing table (upsert, replace, append, purge), it first loads the stored table into
its own working copy, then changes that copy. The returned DataFrame reads the job's result
back from storage.

The library functions the jobs are built from take explicit paths and can be pointed at
production tables directly.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.events import utc_date
from tallyspark.functions.ids import id_from_double
from tallyspark.operators import messages, raw_table, snapshots
from tallyspark.operators.counts import user_interaction_counts
from tallyspark.session import new_work_dir, use_utc
from tallyspark.sinks import archive as archive_sink
from tallyspark.sinks import daily_counts
from tallyspark.sinks.log import publish_events as publish
from tallyspark.sinks.raw_table import read_raw_table, write_raw_table
from tallyspark.sinks.raw_table import upsert_raw_events as upsert
from tallyspark.sinks.snapshot import replace_snapshot as replace
from tallyspark.sources import tables as T
from tallyspark.schemas import ARCHIVE, snapshot_schema


# --- building blocks with explicit paths --------------------------------------------------------


def migrate_raw_table(stored_raw: DataFrame, path: str) -> None:
    """Writes the exported raw table (double ids) as the new raw table: integer ids, partitioned
    by UTC event date. No row is dropped or added."""
    write_raw_table(raw_table.with_event_date(raw_table.from_stored_raw(stored_raw)), path)


def load_raw_set(stored_raw: DataFrame, path: str) -> None:
    """Writes the exported raw table as the keyed raw-event set the upserts maintain.

    Like ``migrate_raw_table``, but rows repeated in the export are written once, so the table
    starts as what its key promises: one row per (user, type, item, millisecond time).
    """
    keyed = raw_table.from_stored_raw(stored_raw).dropDuplicates(list(raw_table.RAW_KEY))
    write_raw_table(raw_table.with_event_date(keyed), path)


def backfill_raw_table(log: DataFrame, raw_path: str, quarantine_path: str) -> None:
    """Validates landed log messages, quarantines the rejected ones and upserts the valid events.

    The parsed log is persisted (memory, spilling to disk) while both outputs are written, so
    the log is read and parsed once; only rejected messages keep their payload text in it, which
    keeps the persisted rows small. A lost executor's blocks are recomputed from the files.
    """
    classified = messages.classify_messages(log)
    slim = classified.select(
        *messages.POSITION,
        "ingest_timestamp",
        F.when(~F.col("valid"), F.col("payload")).alias("payload"),
        "user_id",
        "interaction_type",
        "item_id",
        "timestamp",
        "valid",
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rejected = slim.filter(~F.col("valid")).select(*messages.POSITION, "payload", "ingest_timestamp")
        rejected.write.mode("append").parquet(quarantine_path)
        valid = slim.filter(F.col("valid")).select("user_id", "interaction_type", "item_id", "timestamp")
        upsert(valid, raw_path)
    finally:
        slim.unpersist()


def migrate_snapshot_table(snapshot: DataFrame, key: str, path: str) -> None:
    """Writes the text-keyed snapshot with integer ids and a ``conflicting`` flag."""
    snapshots.migrate_snapshot(snapshot, key).write.mode("errorifexists").parquet(path)


def dump_and_purge_archive(spark: SparkSession, archive_path: str, dump_path: str) -> DataFrame:
    """Copies every archived document to ``dump_path``, then empties the archive in place.

    The dump is fully written before the purge starts, so a failure leaves the archive intact.
    """
    docs = T.scan_event_archive(spark, archive_path)
    docs.write.mode("errorifexists").parquet(dump_path)
    archive_sink.purge_archive(spark, archive_path, docs.schema)
    return spark.read.schema(docs.schema).parquet(dump_path)


def archive_documents(log: DataFrame) -> DataFrame:
    """Archive documents for log messages: a new ``_id`` and the parse with broker time."""
    classified = messages.classify_messages(log)
    doc_id = archive_sink.document_id(F.col("ingest_timestamp"), F.col("topic"), F.col("partition"), F.col("offset"), uuid.uuid4().hex)
    return classified.select(
        doc_id.alias("_id"), "interaction_type", "timestamp", "user_id", "item_id", "ingest_timestamp"
    )


# --- runnable jobs over a data folder -----------------------------------------------------------


def _stage_raw(spark: SparkSession, data_dir: str, work: str) -> str:
    path = f"{work}/raw_table"
    load_raw_set(T.raw_interactions(spark, data_dir), path)
    return path


def raw_table_migration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Converts the exported raw table to integer ids, partitioned by event date."""
    use_utc(spark)
    path = f"{new_work_dir(spark, 'raw_table_migration')}/raw_table"
    migrate_raw_table(T.raw_interactions(spark, data_dir), path)
    return read_raw_table(spark, path)


def event_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merges the landed log's valid events into the raw table without adding repeats."""
    use_utc(spark)
    work = new_work_dir(spark, "event_backfill")
    raw_path = _stage_raw(spark, data_dir, work)
    log = T.interaction_log(spark, data_dir)
    backfill_raw_table(log, raw_path, f"{work}/quarantine")
    return read_raw_table(spark, raw_path)


def upsert_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw table after upserting the log's valid events into the stored raw table."""
    use_utc(spark)
    work = new_work_dir(spark, "upsert_raw_events")
    raw_path = _stage_raw(spark, data_dir, work)
    upsert(messages.valid_events(T.interaction_log(spark, data_dir)), raw_path)
    return read_raw_table(spark, raw_path).select("user_id", "interaction_type", "item_id", "timestamp")


def replace_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user snapshot table after replacing the stored one with counts from the log."""
    use_utc(spark)
    path = f"{new_work_dir(spark, 'replace_snapshot')}/user_aggregates"
    T.read_table(spark, data_dir, T.USER_SNAPSHOT).write.parquet(path)
    log = T.interaction_log(spark, data_dir)
    counts = user_interaction_counts(messages.valid_events(log))
    replace(snapshots.conform_aggregates(counts, "user_id"), path)
    return spark.read.schema(snapshot_schema("user_id")).parquet(path)


def append_event_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive after appending one document per log message to the stored archive."""
    use_utc(spark)
    path = f"{new_work_dir(spark, 'append_event_archive')}/archive"
    stored = T.read_table(spark, data_dir, T.ARCHIVE_TABLE)
    stored.select(
        "_id",
        "interaction_type",
        "timestamp",
        id_from_double(F.col("user_id")).alias("user_id"),
        id_from_double(F.col("item_id")).alias("item_id"),
        "ingest_timestamp",
    ).write.parquet(path)
    log = T.interaction_log(spark, data_dir)
    archive_sink.append_documents(archive_documents(log), path)
    return spark.read.parquet(path)


def purge_event_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive read back after removing every document from a copy of the stored one."""
    use_utc(spark)
    path = f"{new_work_dir(spark, 'purge_event_archive')}/archive"
    T.read_table(spark, data_dir, T.ARCHIVE_TABLE).write.parquet(path)
    archive_sink.purge_archive(spark, path, ARCHIVE)
    return T.scan_event_archive(spark, path)


def archive_dump_and_purge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reads out every archived document, then empties the archive; returns the dump."""
    use_utc(spark)
    work = new_work_dir(spark, "archive_dump_and_purge")
    archive_path = f"{work}/archive"
    T.read_table(spark, data_dir, T.ARCHIVE_TABLE).write.parquet(archive_path)
    return dump_and_purge_archive(spark, archive_path, f"{work}/dump")


def user_snapshot_migration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the user snapshot with integer ids and conflict flags; returns it."""
    use_utc(spark)
    path = f"{new_work_dir(spark, 'user_snapshot_migration')}/user_snapshot"
    migrate_snapshot_table(T.read_table(spark, data_dir, T.USER_SNAPSHOT), "user_id", path)
    return spark.read.parquet(path)


def item_snapshot_migration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the item snapshot with integer ids and conflict flags; returns it."""
    use_utc(spark)
    path = f"{new_work_dir(spark, 'item_snapshot_migration')}/item_snapshot"
    migrate_snapshot_table(T.read_table(spark, data_dir, T.ITEM_SNAPSHOT), "item_id", path)
    return spark.read.parquet(path)


def publish_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes the stored raw events as log messages (envelope files); returns the messages.

    The number of delivered messages is recorded in the returned DataFrame's metadata
    (``df.delivered``) as reported by the write.
    """
    use_utc(spark)
    path = f"{new_work_dir(spark, 'publish_events')}/log"
    events = raw_table.from_stored_raw(T.raw_interactions(spark, data_dir))
    delivered = publish(events, path)
    out = spark.read.parquet(path).select("key", "value", "topic")
    out.delivered = delivered
    return out


def dashboard_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers the dashboard's three panels over the stored tables and writes each panel.

    Panels: the activity scatter (per user: first row in storage order and row count), the item
    pie (each stored item row's share) and the user bar chart (the stored user snapshot). The
    returned table lists every panel row in one long shape: panel, key, label, time and value.
    """
    use_utc(spark)
    out = new_work_dir(spark, "dashboard_refresh")
    scatter = raw_table.activity_summary(raw_table.from_stored_raw(T.raw_interactions(spark, data_dir)))
    pie = snapshots.stored_share(T.read_table(spark, data_dir, T.ITEM_SNAPSHOT), "item_id")
    bars = T.read_table(spark, data_dir, T.USER_SNAPSHOT)
    scatter.write.parquet(f"{out}/activity_scatter")
    pie.write.parquet(f"{out}/item_pie")
    bars.write.parquet(f"{out}/user_bars")
    rows = [
        spark.read.parquet(f"{out}/activity_scatter").select(
            F.lit("activity_scatter").alias("panel"),
            F.col("user_id").cast("string").alias("key"),
            F.col("interaction_type").alias("label"),
            F.col("timestamp").alias("time"),
            F.col("interaction_count").cast("double").alias("value"),
        ),
        spark.read.parquet(f"{out}/item_pie").select(
            F.lit("item_pie").alias("panel"),
            F.col("item_id").alias("key"),
            F.col("total_interactions").cast("string").alias("label"),
            F.lit(None).cast("timestamp").alias("time"),
            F.col("share").alias("value"),
        ),
        spark.read.parquet(f"{out}/user_bars").select(
            F.lit("user_bars").alias("panel"),
            F.col("user_id").alias("key"),
            F.col("average_interactions").cast("string").alias("label"),
            F.col("timestamp").alias("time"),
            F.col("total_interactions").cast("double").alias("value"),
        ),
    ]
    return rows[0].unionByName(rows[1]).unionByName(rows[2])


def daily_counts_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One run per broker day of the log, in order; returns what each run changed."""
    use_utc(spark)
    path = f"{new_work_dir(spark, 'daily_counts')}/counts"
    log = T.interaction_log(spark, data_dir)
    days = log.select(utc_date(F.col("timestamp")).alias("day")).distinct().where("day IS NOT NULL").orderBy("day")
    for row in days.collect():
        daily_counts.add_day(log, row.day, path)
    return daily_counts.refresh_history(daily_counts.read_daily_counts(spark, path))
