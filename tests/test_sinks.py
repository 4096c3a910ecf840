"""Writers: raw-table upsert, snapshot replace, archive append and purge, log publishing.

Events are made up for the test.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from tallyspark.operators import raw_table
from tallyspark.schemas import ARCHIVE
from tallyspark.sinks import archive as archive_sink
from tallyspark.sinks.log import publish_events
from tallyspark.sinks.raw_table import read_raw_table, upsert_raw_events, write_raw_table
from tallyspark.sinks.snapshot import replace_snapshot
from tests.test_semantics import EIGHT, SCHEMA


def _empty_raw(spark, path):
    events = spark.createDataFrame([], SCHEMA)
    write_raw_table(raw_table.with_event_date(raw_table.dedupe_events(events)), path)


def test_upsert_adds_only_new_keys_and_is_idempotent(spark, work_dir):
    path = f"{work_dir}/raw"
    _empty_raw(spark, path)
    first_four = spark.createDataFrame(EIGHT[:4], SCHEMA)
    all_eight = spark.createDataFrame(EIGHT, SCHEMA)
    upsert_raw_events(first_four, path)
    assert read_raw_table(spark, path).count() == 3
    upsert_raw_events(all_eight, path)
    assert read_raw_table(spark, path).count() == 6
    upsert_raw_events(all_eight, path)
    table = read_raw_table(spark, path)
    assert table.count() == 6
    assert table.select(*raw_table.RAW_KEY).distinct().count() == 6
    dates = {r.event_date.isoformat() for r in table.select("event_date").distinct().collect()}
    assert dates == {"2025-01-01", "2025-01-18", "2025-01-19"}


def test_upsert_result_does_not_depend_on_batch_split(spark, work_dir):
    one, many = f"{work_dir}/one", f"{work_dir}/many"
    _empty_raw(spark, one)
    _empty_raw(spark, many)
    upsert_raw_events(spark.createDataFrame(EIGHT, SCHEMA), one)
    for row in reversed(EIGHT):
        upsert_raw_events(spark.createDataFrame([row], SCHEMA), many)
    a = sorted(tuple(r) for r in read_raw_table(spark, one).collect())
    b = sorted(tuple(r) for r in read_raw_table(spark, many).collect())
    assert a == b and len(a) == 6


def test_replace_snapshot_drops_missing_keys(spark, work_dir):
    path = f"{work_dir}/snap"
    schema = "user_id string, total_interactions int, average_interactions double, timestamp timestamp"
    replace_snapshot(spark.createDataFrame([("1", 1, 1.0, None), ("2", 2, 2.0, None)], schema), path)
    replace_snapshot(spark.createDataFrame([("2", 5, 5.0, None)], schema), path)
    replace_snapshot(spark.createDataFrame([("2", 5, 5.0, None)], schema), path)
    assert [tuple(r) for r in spark.read.parquet(path).collect()] == [("2", 5, 5.0, None)]


def test_purge_keeps_archive_and_append_after_purge(spark, work_dir):
    path = f"{work_dir}/archive"
    docs = spark.createDataFrame(
        [("a", "view", None, 1.0, 2.0, None), ("b", None, None, None, None, None)], ARCHIVE
    )
    archive_sink.append_documents(docs, path)
    archive_sink.purge_archive(spark, path)
    back = spark.read.parquet(path)
    assert back.count() == 0 and back.columns == ARCHIVE.fieldNames()
    archive_sink.purge_archive(spark, path)
    archive_sink.append_documents(docs.limit(1), path)
    assert [r._id for r in spark.read.parquet(path).collect()] == ["a"]


def test_publish_counts_and_lands_envelope(spark, work_dir):
    events = spark.createDataFrame(EIGHT, SCHEMA)
    delivered = publish_events(events, f"{work_dir}/log")
    assert delivered == 8
    landed = spark.read.parquet(f"{work_dir}/log")
    assert landed.count() == 8
    assert landed.filter(F.col("key").isNotNull()).count() == 0
    assert {r.topic for r in landed.select("topic").distinct().collect()} == {"interaction"}


def test_document_ids_are_unique_per_message(spark):
    from tests.helpers import make_log

    log = make_log(spark, ["{}"] * 50)
    ids = log.select(
        archive_sink.document_id(F.col("timestamp"), F.col("topic"), F.col("partition"), F.col("offset")).alias("i")
    )
    rows = [r.i for r in ids.collect()]
    assert len(set(rows)) == 50 and all(len(i) == 24 for i in rows)


def test_create_serving_tables_is_idempotent(spark, work_dir):
    from tallyspark.sinks.catalog import create_serving_tables, table_location

    create_serving_tables(spark, "serving_test", f"{work_dir}/tables")
    spark.sql("INSERT INTO serving_test.user_aggregates VALUES ('11101', 3, 3.0, NULL)")
    create_serving_tables(spark, "serving_test", f"{work_dir}/tables")
    assert spark.table("serving_test.user_aggregates").count() == 1
    assert spark.table("serving_test.interaction_data").columns == [
        "user_id", "interaction_type", "item_id", "timestamp", "event_date"
    ]
    raw_path = table_location(spark, "serving_test.interaction_data")
    upsert_raw_events(spark.createDataFrame(EIGHT, SCHEMA), raw_path)
    spark.sql("REFRESH TABLE serving_test.interaction_data")
    spark.sql("MSCK REPAIR TABLE serving_test.interaction_data")
    assert spark.table("serving_test.interaction_data").count() == 6


def test_upsert_with_late_events_keeps_the_set(spark, work_dir):
    import datetime as dt

    path = f"{work_dir}/raw"
    _empty_raw(spark, path)
    base = dt.datetime(2025, 1, 18, 10, 0)
    first = [(1, "view", 1, base + dt.timedelta(hours=h)) for h in range(0, 30, 3)]
    upsert_raw_events(spark.createDataFrame(first, "user_id bigint, interaction_type string, item_id bigint, timestamp timestamp"), path)
    again = first[2:4] + [(2, "view", 1, base + dt.timedelta(hours=7, minutes=5)), (1, "view", 1, base - dt.timedelta(days=9))]
    upsert_raw_events(spark.createDataFrame(again, "user_id bigint, interaction_type string, item_id bigint, timestamp timestamp"), path)
    table = read_raw_table(spark, path)
    assert table.count() == 12 and table.select(*raw_table.RAW_KEY).distinct().count() == 12


SCHEMA_COLUMNS = ["interaction_type", "timestamp", "user_id", "item_id"]
