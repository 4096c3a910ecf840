"""Jobs that repair, compare and clean the stored tables.

The building blocks take explicit locations. The runnable jobs, ``fn(spark, data_dir) -> DataFrame``,
never write into ``data_dir``: they work on tables in a fresh folder under the shared work root.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tallyspark.functions.events import kind_whole_number
from tallyspark.functions.ids import double_names_any, id_from_double, may_be_rounded, text_names_any
from tallyspark.operators import counts, messages, raw_table, snapshots
from tallyspark.plans.jobs import backfill_raw_table, load_raw_set
from tallyspark.schemas import EVENT_FIELDS
from tallyspark.session import new_work_dir, use_utc
from tallyspark.sinks import catalog, exchange
from tallyspark.sinks.raw_table import RAW_COLUMNS, complete_interrupted, read_raw_table, rewrite_dates, upsert_raw_events
from tallyspark.sources import tables as T

# The account that load tests run under.
LOAD_TEST_USER = 11100


# --- building blocks with explicit locations ------------------------------------------------------


def replay_quarantine(spark: SparkSession, quarantine_path: str, raw_path: str) -> None:
    """Parses quarantined messages again, with lenient ids, and upserts those that became valid.

    Ids may now be any JSON number that is whole, or a string of digits. Messages that are still
    invalid stay in the quarantine. The upsert comes first and skips stored events, and the quarantine's
    rewrite can be cut off without losing a message, so the job can be run again after a failure at any point.
    """
    stored = exchange.rows_with_copies(spark, quarantine_path)
    if exchange.unfinished_copies(spark, quarantine_path):
        stored = stored.distinct()
    position = [name for name in stored.columns if name != "payload"]
    log = stored.select(*position, F.col("payload").cast("binary").alias("value"))
    parsed = messages.parsed_messages(log, position, read_id=kind_whole_number)
    upsert_raw_events(parsed.where("_valid").select(*EVENT_FIELDS), raw_path)

    def put_in_place(rest: DataFrame) -> None:
        writer = rest.select(*stored.columns).write.mode("overwrite")
        # A stream's quarantine has one folder per micro-batch.
        (writer.partitionBy("batch") if "batch" in position else writer).parquet(quarantine_path)

    rest = parsed.where("NOT _valid").select(*stored.columns)
    exchange.exchange(spark, quarantine_path, rest.write.parquet, put_in_place)


def restore_serving_store(
    archive: DataFrame,
    namespace: str,
    location: str | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> None:
    """Rebuilds the raw event table and both count snapshots of a lost store from the archive.

    Missing tables are created with the store's format and connection options; rows already in them
    are replaced. Documents with a missing field or an id that is no 64-bit integer are skipped.
    """
    spark = archive.sparkSession
    catalog.create_serving_tables(spark, namespace, location, fmt, options)
    # Archives written from messages have integer ids; as doubles they would lose digits above 2^53.
    exact = lambda name: F.col(name) if archive.schema[name].dataType == LongType() else id_from_double(F.col(name).cast("double"))
    ids = {name: exact(name) for name in ("user_id", "item_id")}
    events = archive.withColumns(ids).select(*EVENT_FIELDS).dropna()
    raw = raw_table.with_event_date(raw_table.dedupe_events(events)).select(*RAW_COLUMNS)
    raw.write.insertInto(f"{namespace}.{catalog.RAW_TABLE}", overwrite=True)
    for key, table in (("user_id", catalog.USER_SNAPSHOT), ("item_id", catalog.ITEM_SNAPSHOT)):
        snapshot = snapshots.conform_aggregates(counts.count_by(events, key), key)
        snapshot.write.insertInto(f"{namespace}.{table}", overwrite=True)


def exact_ids(events: DataFrame) -> DataFrame:
    """What rounded ids stand for, as far as the events tell: ``column``, ``rounded`` and ``exact``.

    An id counts as exact if it is the only one in the events that a double would round to ``rounded``. Ids
    that the events hold themselves, and ids that several would round to, are left out.
    """
    both = F.array(*(F.struct(F.lit(name).alias("column"), F.col(name).alias("id")) for name in ("user_id", "item_id")))
    known = events.select(F.inline(both)).where(may_be_rounded(F.col("id")))
    grouped = known.groupBy("column", id_from_double(F.col("id").cast("double")).alias("rounded")).agg(
        F.min("id").alias("exact"), F.max("id").alias("_last")
    )
    return grouped.where("exact = _last AND exact != rounded").drop("_last")


def repair_rounded_ids(spark: SparkSession, raw_path: str, exact: DataFrame) -> None:
    """Gives the raw table's rounded ids their exact values back; events that become equal merge into one.

    ``exact`` has the columns of ``exact_ids``. Only event dates with such an id are rewritten, so a second run
    changes nothing; a run that was cut off is completed by the next one.
    """
    complete_interrupted(spark, raw_path)
    names = ("user_id", "item_id")
    of = {name: exact.where(F.col("column") == name).select(F.col("rounded").alias(name), F.col("exact").alias(f"exact_{name}")) for name in names}
    large = {name: read_raw_table(spark, raw_path).where(may_be_rounded(F.col(name))) for name in names}
    touched = [large[name].join(of[name], name, "left_semi").select("event_date") for name in names]
    dates = [row.event_date for row in touched[0].unionByName(touched[1]).distinct().collect()]
    if not dates:
        return

    def repaired(rows: DataFrame) -> DataFrame:
        for name in names:
            rows = rows.join(of[name], name, "left").withColumn(name, F.coalesce(f"exact_{name}", name))
        return rows

    rewrite_dates(spark, raw_path, dates, repaired)


def restored_rows(spark: SparkSession, namespace: str) -> DataFrame:
    """Every row of a store's two count snapshots, with the number of its raw events."""
    raw = spark.table(f"{namespace}.{catalog.RAW_TABLE}")
    parts = []
    for key, table in (("user_id", catalog.USER_SNAPSHOT), ("item_id", catalog.ITEM_SNAPSHOT)):
        stored = raw.groupBy(F.col(key).cast("string").alias("id")).agg(F.count("*").alias("stored_events"))
        snapshot = spark.table(f"{namespace}.{table}").withColumnRenamed(key, "id")
        parts.append(
            snapshot.join(stored, "id", "left").select(
                F.lit(table).alias("source_table"),
                "id",
                "total_interactions",
                "average_interactions",
                F.coalesce("stored_events", F.lit(0)).alias("stored_events"),
            )
        )
    return parts[0].unionByName(parts[1])


def _without_users_messages(log: DataFrame, user_ids: Collection[int]) -> DataFrame:
    whole = log.select(F.struct(*log.columns).alias("message"), "value")
    parsed = messages.parsed_messages(whole, ["message"], read_id=kind_whole_number)
    theirs = F.coalesce(F.col("user_id").isin(list(user_ids)), F.lit(False))
    return parsed.where(~theirs).select("message.*")


def erase_users(spark: SparkSession, data_dir: str, target_dir: str, user_ids: Collection[int]) -> DataFrame:
    """Writes the log, raw table, archive and user snapshot to ``target_dir`` without some users' rows.

    Returns ``table_name``, ``rows_removed`` and ``rows_kept`` per table. The tables of ``data_dir``
    stay until their owner, having moved readers to the new ones, drops them. A message belongs to
    the user that its payload names, be its other fields readable or not. Ids stored as doubles match
    every given id that rounds to them.
    """
    tables = {name: T.read_table(spark, data_dir, name) for name in (T.LOG, T.RAW, T.ARCHIVE_TABLE, T.USER_SNAPSHOT)}
    by_double = ~double_names_any(F.col("user_id"), user_ids)
    left = {
        T.LOG: _without_users_messages(tables[T.LOG], user_ids),
        T.RAW: tables[T.RAW].where(by_double),
        T.ARCHIVE_TABLE: tables[T.ARCHIVE_TABLE].where(by_double),
        T.USER_SNAPSHOT: tables[T.USER_SNAPSHOT].where(~text_names_any(F.col("user_id"), user_ids)),
    }
    report = []
    for name, rows in left.items():
        rows.write.parquet(T.table_path(target_dir, name))
        kept = T.read_table(spark, target_dir, name).count()
        report.append((name, tables[name].count() - kept, kept))
    return spark.createDataFrame(report, "table_name STRING, rows_removed BIGINT, rows_kept BIGINT")


# --- runnable jobs over a data folder -----------------------------------------------------------


def quarantine_replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw table after a backfill of the log and a lenient replay of what it quarantined."""
    use_utc(spark)
    work = new_work_dir(spark, "quarantine_replay")
    raw_path, quarantine = f"{work}/raw_table", f"{work}/quarantine"
    load_raw_set(T.raw_interactions(spark, data_dir), raw_path)
    backfill_raw_table(T.interaction_log(spark, data_dir), raw_path, quarantine)
    replay_quarantine(spark, quarantine, raw_path)
    return read_raw_table(spark, raw_path)


def rounded_id_repair_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw table after a backfill, with the exact ids that the exported rows had lost."""
    use_utc(spark)
    work = new_work_dir(spark, "rounded_id_repair")
    raw_path, log = f"{work}/raw_table", T.interaction_log(spark, data_dir)
    load_raw_set(T.raw_interactions(spark, data_dir), raw_path)
    backfill_raw_table(log, raw_path, f"{work}/quarantine")
    exact_ids(messages.valid_events(log)).write.parquet(f"{work}/exact_ids")
    repair_rounded_ids(spark, raw_path, spark.read.parquet(f"{work}/exact_ids"))
    return read_raw_table(spark, raw_path)


def store_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log and raw table compared per event date; events that the store lost go to a table."""
    use_utc(spark)
    work = new_work_dir(spark, "store_reconciliation")
    events = messages.valid_events(T.interaction_log(spark, data_dir))
    raw_table.compare_with_store(events, T.raw_interactions(spark, data_dir)).write.parquet(f"{work}/compared")
    compared = spark.read.parquet(f"{work}/compared")
    raw_table.missing_events(compared).write.parquet(f"{work}/missing_events")
    return raw_table.reconciliation_by_date(compared)


def serving_restore_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A new serving store rebuilt from the event archive: the rows of its count snapshots."""
    use_utc(spark)
    namespace = f"restored_{uuid.uuid4().hex[:12]}"
    archive = T.read_table(spark, data_dir, T.ARCHIVE_TABLE)
    restore_serving_store(archive, namespace, new_work_dir(spark, "serving_restore"))
    return restored_rows(spark, namespace)


def user_erasure_job(spark: SparkSession, data_dir: str, user_ids: Collection[int] = (LOAD_TEST_USER,)) -> DataFrame:
    """Rows removed and kept per table when all rows of some users are erased."""
    use_utc(spark)
    return erase_users(spark, data_dir, new_work_dir(spark, "user_erasure"), user_ids)
