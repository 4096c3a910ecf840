"""The long-running streaming jobs over the interaction log.

The deployed job keeps three outputs up to date: all-time per-user and per-item counts
(complete output, each snapshot table replaced every micro-batch) and the deduplicated raw
event table (upserted every micro-batch); rejected messages go to a quarantine table. It runs
as two queries, each reading and parsing the log once: one stateful count for both keys, and
one stateless store of raw events and rejects. The archive job appends every message, readable or not, as a document.

Late data: the counts have no watermark, so an event counts however late it arrives and no
state expires. State holds one row per user or item; for many keys, run with the RocksDB
state store (``spark.sql.streaming.stateStore.providerClass``). Each query has its own stable
checkpoint folder, so a restart resumes from the recorded log positions and state.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyspark.functions.events import scaled_average
from tallyspark.operators.messages import POSITION, classify_messages, parse_with_ingest_time
from tallyspark.operators.snapshots import conform_aggregates
from tallyspark.sinks.raw_table import upsert_raw_events
from tallyspark.sinks.snapshot import replace_snapshot
from tallyspark.sinks.target import Target

ARCHIVE_TRIGGER = "5 seconds"


def _trigger(writer, trigger: str | None, available_now: bool):
    if available_now:
        return writer.trigger(availableNow=True)
    if trigger:
        return writer.trigger(processingTime=trigger)
    return writer


def start_snapshot_query(
    counts: DataFrame,
    table_path: str,
    checkpoint: str,
    name: str,
    trigger: str | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Complete-mode counts; every micro-batch replaces the snapshot table at ``table_path``."""
    writer = (
        counts.writeStream.queryName(name)
        .outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, _batch_id: replace_snapshot(batch, table_path))
    )
    return _trigger(writer, trigger, available_now).start()


def start_raw_upsert_query(
    events: DataFrame,
    table_path: str,
    checkpoint: str,
    name: str = "raw_upsert",
    trigger: str | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Upserts each micro-batch's valid events into the raw table; replays add nothing."""
    writer = (
        events.writeStream.queryName(name)
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, _batch_id: upsert_raw_events(batch, table_path))
    )
    return _trigger(writer, trigger, available_now).start()


def start_append_query(
    rows: DataFrame,
    destination: str | Target,
    checkpoint: str,
    name: str,
    trigger: str | None = None,
    available_now: bool = False,
    fmt: str = "parquet",
) -> StreamingQuery:
    """Appends rows to a file table (Parquet, or ``fmt`` such as json), a catalog table or a store.

    Spark's log of written files makes each batch land in file tables exactly once. What a store
    behind a connector does with a replayed batch is up to the connector.
    """
    writer = rows.writeStream.queryName(name).outputMode("append").option("checkpointLocation", checkpoint)
    writer = _trigger(writer, trigger, available_now)
    if not isinstance(destination, Target):
        return writer.format(fmt).option("path", destination).start()
    if destination.table:
        return writer.toTable(destination.table)
    return writer.format(destination.fmt).options(**destination.options).start()


def supervise(spark: SparkSession, queries: list[StreamingQuery], poll_seconds: float = 1.0) -> None:
    """Waits until every query ends; when one fails, stops all of them and re-raises its error.

    Only the given queries are watched, so queries of other jobs in the same session neither
    end nor fail this wait.
    """
    try:
        while True:
            for q in queries:
                if q.exception() is not None:
                    raise q.exception()
            active = [q for q in queries if q.isActive]
            if not active:
                return
            active[0].awaitTermination(poll_seconds)
    finally:
        for q in queries:
            if q.isActive:
                q.stop()


def drain(spark: SparkSession, queries: list[StreamingQuery]) -> None:
    """Processes everything currently in the source, then stops the queries (for any trigger)."""
    try:
        for q in queries:
            q.processAllAvailable()
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
    for q in queries:
        if q.exception() is not None:
            raise q.exception()


@dataclass(frozen=True)
class FanoutTables:
    """Where the deployed job keeps its outputs and checkpoints.

    Snapshots and raw table are paths of Parquet tables, or tables of a serving store.
    """

    user_snapshot: str | Target
    item_snapshot: str | Target
    raw_table: str | Target
    quarantine: str
    checkpoint_root: str

    def checkpoint(self, query: str) -> str:
        return f"{self.checkpoint_root.rstrip('/')}/{query}"


# The two keys the deployed job keeps all-time counts for.
COUNT_KEYS = ("user_id", "item_id")


def counts_per_key(events: DataFrame, keys: tuple[str, ...] = COUNT_KEYS) -> DataFrame:
    """All-time counts for several keys in one aggregation: ``key_kind``, ``key``, total.

    Each event contributes one row per key, so one stateful query (one read and one parse of
    the log) keeps the user counts and the item counts together. Partial aggregation collapses
    the rows per key before the shuffle.
    """
    pairs = F.array(*[F.struct(F.lit(k).alias("key_kind"), F.col(k).alias("key")) for k in keys])
    keyed = events.select(F.inline(pairs))
    return keyed.groupBy("key_kind", "key").agg(F.count(F.lit(1)).alias("total_interactions"))


def replace_key_snapshots(batch: DataFrame, destinations: dict[str, str | Target], divisor: float = 1) -> None:
    """Replaces each key's snapshot table with its rows of a complete-mode count batch.

    A serving store gets them in its own form, with the key as text.
    """
    batch.persist()
    try:
        for key, destination in destinations.items():
            rows = batch.filter(F.col("key_kind") == key).select(
                F.col("key").alias(key),
                "total_interactions",
                scaled_average(F.col("total_interactions"), divisor).alias("average_interactions"),
            )
            if isinstance(destination, Target):
                rows = conform_aggregates(rows, key)
            replace_snapshot(rows, destination)
    finally:
        batch.unpersist()


def store_classified_batch(batch: DataFrame, batch_id: int, raw_table: str | Target, quarantine_path: str) -> None:
    """Writes one micro-batch of classified messages: rejects to the quarantine, valid events
    upserted into the raw table. Both writes are idempotent, so a replayed batch changes nothing:
    the batch's quarantine folder is overwritten and the upsert skips keys already present."""
    # Only rejected messages keep their payload text in the persisted batch.
    slim = batch.withColumn("payload", F.when(~F.col("valid"), F.col("payload"))).persist()
    try:
        rejected = slim.filter(~F.col("valid")).select(*POSITION, "payload", "ingest_timestamp")
        rejected.write.mode("overwrite").parquet(f"{quarantine_path.rstrip('/')}/batch={batch_id}")
        valid = slim.filter(F.col("valid")).select("user_id", "interaction_type", "item_id", "timestamp")
        upsert_raw_events(valid, raw_table)
    finally:
        slim.unpersist()


def start_interaction_fanout(
    log_stream: DataFrame,
    tables: FanoutTables,
    trigger: str | None = None,
    available_now: bool = False,
) -> list[StreamingQuery]:
    """Starts the deployed job over one streaming log, as two queries.

    ``interaction_counts`` keeps the all-time per-user and per-item counts in one stateful
    aggregation and replaces both snapshot tables every micro-batch. ``interaction_store``
    upserts the valid events into the raw table and quarantines the rejected messages with
    payload and log position. Each query has a stable checkpoint under
    ``tables.checkpoint_root``; each reads and parses the log once.
    """
    classified = classify_messages(log_stream)
    events = classified.filter(F.col("valid")).select(*COUNT_KEYS)
    snapshots = {"user_id": tables.user_snapshot, "item_id": tables.item_snapshot}
    counts_writer = (
        counts_per_key(events).writeStream.queryName("interaction_counts")
        .outputMode("complete")
        .option("checkpointLocation", tables.checkpoint("interaction_counts"))
        .foreachBatch(lambda batch, _batch_id: replace_key_snapshots(batch, snapshots))
    )
    store_writer = (
        classified.writeStream.queryName("interaction_store")
        .outputMode("append")
        .option("checkpointLocation", tables.checkpoint("interaction_store"))
        .foreachBatch(
            lambda batch, batch_id: store_classified_batch(batch, batch_id, tables.raw_table, tables.quarantine)
        )
    )
    return [
        _trigger(counts_writer, trigger, available_now).start(),
        _trigger(store_writer, trigger, available_now).start(),
    ]


def start_interaction_archive(
    log_stream: DataFrame,
    archive: str | Target,
    checkpoint: str,
    trigger: str | None = ARCHIVE_TRIGGER,
    fmt: str = "parquet",
    available_now: bool = False,
) -> StreamingQuery:
    """Starts the archive job: every message, readable or not, appended with its broker time.

    ``archive`` is a path, whose document format is ``fmt`` (``json`` writes one JSON document per
    line), or a store's table.
    """
    docs = parse_with_ingest_time(log_stream)
    return start_append_query(docs, archive, checkpoint, "interaction_archive", trigger, available_now, fmt)


def hourly_item_counts(events: DataFrame) -> DataFrame:
    """Counts per item and UTC event-time hour; with no watermark late events keep counting."""
    grouped = events.groupBy(F.window("timestamp", "1 hour").alias("w"), "item_id").agg(
        F.count(F.lit(1)).alias("interaction_count")
    )
    return grouped.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "item_id", "interaction_count"
    )
