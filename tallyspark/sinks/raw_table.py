"""The raw event table as Parquet partitioned by UTC event date, kept as a set on its key.

Plain Parquet has no MERGE, but every column of the raw table is part of its key, so an upsert
is an anti-join and an append: rows already present are skipped and only new keys are written,
into the dates the new events fall in. Replaying a batch therefore adds nothing, and a retried
or partly committed write converges on the same table.

Files are written sorted by event time within each date, so each Parquet row group covers a
narrow time range. An upsert reads the existing table only in the dates its events fall in
(partition pruning) and only the row groups that overlap its overall time range. One writer at a
time is assumed.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tallyspark.operators.raw_table import dedupe_events, with_event_date
from tallyspark.schemas import RAW_KEY, RAW_TABLE
from tallyspark.sinks import exchange
from tallyspark.sinks.target import Target

PARTITION_COLUMN = "event_date"
RAW_COLUMNS = (*RAW_KEY, PARTITION_COLUMN)
TARGET_FILE_BYTES = 128 * 1024 * 1024


def write_raw_table(raw: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Writes raw rows (with ``event_date``) as a date-partitioned Parquet table.

    Rows are rebalanced on the date (few, large files per date; adaptive execution splits a
    busy date) and sorted by event time within each task, which keeps row-group time ranges
    narrow for the upsert's reads.
    """
    rows = raw.select(*RAW_COLUMNS).hint("rebalance", PARTITION_COLUMN)
    rows = rows.sortWithinPartitions(PARTITION_COLUMN, "timestamp")
    rows.write.mode(mode).partitionBy(PARTITION_COLUMN).parquet(path)


def read_raw_table(spark, path: str) -> DataFrame:
    """The raw table at ``path`` with its declared schema (an empty table reads as no rows)."""
    return spark.read.schema(RAW_TABLE).parquet(path).select(*RAW_COLUMNS)


def _existing_rows(spark, path: str) -> DataFrame:
    """The table's rows; a table whose folder was never written (created empty) has none."""
    try:
        return read_raw_table(spark, path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], RAW_TABLE)


def _rows_to_compare(new_rows: DataFrame, existing: DataFrame) -> DataFrame | None:
    """The table's rows that may equal one of a batch: those of its dates, within its time range.

    The dates prune partitions and the time range prunes row groups. A batch touches at most as many
    dates as the calendar has, so their list stays small. None for an empty batch.
    """
    ranges = new_rows.groupBy(PARTITION_COLUMN).agg(F.min("timestamp"), F.max("timestamp")).collect()
    if not ranges:
        return None
    dates, firsts, lasts = zip(*ranges)
    return existing.where(
        F.col(PARTITION_COLUMN).isin(*dates) & F.col("timestamp").between(F.lit(min(firsts)), F.lit(max(lasts)))
    )


def upsert_raw_events(events: DataFrame, destination: str | Target) -> None:
    """Adds events to the raw table; a key already present adds no row.

    ``events`` carries user_id, interaction_type, item_id and the full-precision event time. The
    table is a path or a catalog table, partitioned by event date. A store behind a connector must
    itself hold one row per key, as key-value stores do: it gets each batch's distinct events.
    """
    spark = events.sparkSession
    table = destination.table if isinstance(destination, Target) else None
    if isinstance(destination, Target) and not table:
        destination.write(dedupe_events(events))
        return
    stored = spark.table(table) if table else _existing_rows(spark, destination)
    new_rows = with_event_date(dedupe_events(events)).persist()
    try:
        existing = _rows_to_compare(new_rows, stored)
        if existing is None:
            return
        fresh = new_rows.join(existing, on=[*RAW_KEY, PARTITION_COLUMN], how="left_anti")
        if table:
            destination.write(fresh.hint("rebalance", PARTITION_COLUMN).sortWithinPartitions(PARTITION_COLUMN, "timestamp"))
        else:
            write_raw_table(fresh, destination, mode="append")
    finally:
        new_rows.unpersist()


def _files_per_date(spark, path: str) -> dict[dt.date, Row]:
    """Per event date in the table: ``events``, data ``files`` and their ``bytes``.

    Reads no column data. The result has one row per calendar date.
    """
    files = (
        spark.read.schema(RAW_TABLE)
        .parquet(path)
        .groupBy(PARTITION_COLUMN, "_metadata.file_path", "_metadata.file_size")
        .agg(F.count("*").alias("events"))
    )
    dates = files.groupBy(PARTITION_COLUMN).agg(
        F.sum("events").alias("events"), F.count("*").alias("files"), F.sum("file_size").alias("bytes")
    )
    return {row[PARTITION_COLUMN]: row for row in dates.collect()}


def _merge_files(spark, path: str, wanted: dict[dt.date, int]) -> None:
    """Rewrites the given dates in at most the wanted number of files each; other dates stay as they are."""
    dates = F.col(PARTITION_COLUMN).isin(*wanted)
    files = spark.createDataFrame(list(wanted.items()), f"{PARTITION_COLUMN} DATE, files INT")
    file = F.pmod(F.xxhash64(*RAW_KEY), F.col("files"))
    rows = exchange.rows_with_copies(spark, path, RAW_TABLE).where(dates)
    if exchange.unfinished_copies(spark, path):
        rows = rows.distinct()

    def put_in_place(merged: DataFrame) -> None:
        (
            merged.join(F.broadcast(files), PARTITION_COLUMN)
            .repartition(sum(wanted.values()), PARTITION_COLUMN, file)
            .select(*RAW_COLUMNS)
            .sortWithinPartitions(PARTITION_COLUMN, "timestamp")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(PARTITION_COLUMN)
            .parquet(path)
        )

    exchange.exchange(spark, path, lambda copy: write_raw_table(rows, copy), put_in_place)


def complete_interrupted(spark, path: str, target_bytes: int = TARGET_FILE_BYTES) -> None:
    """Puts rows back in place that an interrupted rewrite of some dates left in a copy only."""
    cut_off = [_files_per_date(spark, copy) for copy in exchange.unfinished_copies(spark, path)]
    if cut_off:
        _merge_files(spark, path, {day: _needed(date, target_bytes) for dates in cut_off for day, date in dates.items()})


def _needed(date: Row, target_bytes: int) -> int:
    return max(1, math.ceil(date.bytes / target_bytes))


def rewrite_dates(spark, path: str, dates: list[dt.date], change: Callable[[DataFrame], DataFrame]) -> None:
    """Replaces the rows of some event dates by ``change`` of them; equal rows become one."""
    changed = change(read_raw_table(spark, path).where(F.col(PARTITION_COLUMN).isin(*dates))).select(*RAW_COLUMNS).distinct()

    def put_in_place(rows: DataFrame) -> None:
        laid_out = rows.select(*RAW_COLUMNS).hint("rebalance", PARTITION_COLUMN).sortWithinPartitions(PARTITION_COLUMN, "timestamp")
        writer = laid_out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(PARTITION_COLUMN).parquet(path)

    exchange.exchange(spark, path, lambda copy: write_raw_table(changed, copy), put_in_place)


def compact_raw_table(spark, path: str, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Merges the small files that appends leave in the raw table; its rows stay the same.

    A date is rewritten only if it has more files than its size needs, so a second run rewrites
    nothing. No other writer may be active. Returns ``event_date``, ``events``, ``files_before`` and
    ``files_after`` for every date. If a run is cut off, dates may be missing until the next one, which
    completes the exchange first.
    """
    complete_interrupted(spark, path, target_bytes)
    before = after = _files_per_date(spark, path)
    # Merged files can be smaller together than before, which may allow for another merge.
    while wanted := {day: n for day, date in after.items() if date.files > (n := _needed(date, target_bytes))}:
        _merge_files(spark, path, wanted)
        after = _files_per_date(spark, path)
    return spark.createDataFrame(
        [(day, date.events, before[day].files, date.files) for day, date in after.items()],
        f"{PARTITION_COLUMN} DATE, events BIGINT, files_before BIGINT, files_after BIGINT",
    )
