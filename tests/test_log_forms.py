"""The log may be one file or a folder of files, and upserts may touch any number of dates."""

import datetime as dt

import pytest

from tallyspark.operators.sessions import user_sessions
from tallyspark.plans import jobs
from tallyspark.sinks import archive as archive_sink
from tallyspark.sinks.log import publish_events
from tallyspark.sinks.raw_table import read_raw_table, upsert_raw_events
from tallyspark.sources import tables as T

EVENT = "user_id bigint, interaction_type string, item_id bigint, timestamp timestamp"


@pytest.fixture(scope="module")
def both_forms(spark, small_dir, tmp_path_factory):
    """The same tables twice: the log as one file, and as a folder of four."""
    root = tmp_path_factory.mktemp("forms")
    (root / "folder").mkdir()
    for name in (T.LOG, T.RAW):
        rows = spark.read.parquet(T.table_path(small_dir, name))
        rows.repartition(4).write.parquet(T.table_path(str(root / "folder"), name))
    return small_dir, str(root / "folder")


def test_upsert_over_a_thousand_dates_with_gaps(spark, work_dir):
    rows = [(i % 7, "view", i, dt.datetime(2015, 1, 1) + dt.timedelta(days=2 * i, hours=i % 24)) for i in range(1000)]
    events = spark.createDataFrame(rows, EVENT)
    for _ in range(2):
        upsert_raw_events(events, f"{work_dir}/raw")
        assert read_raw_table(spark, f"{work_dir}/raw").count() == 1000


def test_publish_archive_purge_append_and_scan(spark, work_dir):
    at = dt.datetime(2025, 1, 1, 12)
    events = spark.createDataFrame([(i, "click", 1, at) for i in range(20)], EVENT)
    log_path, archive = f"{work_dir}/log", f"{work_dir}/archive"
    publish_events(events, log_path)
    publish_events(events, log_path)
    log = spark.read.parquet(log_path)
    assert log.select("partition", "offset").distinct().count() == 40
    archive_sink.purge_archive(spark, archive)
    for appends in (1, 2):
        archive_sink.append_documents(jobs.archive_documents(log), archive)
        docs = T.scan_event_archive(spark, archive)
        assert docs.select("_id").distinct().count() == docs.count() == 40 * appends
        assert docs.where("user_id IS NULL OR _id IS NULL").count() == 0


def test_sessions_of_a_known_timeline(spark):
    start = dt.datetime(2025, 1, 1)
    minutes = [0, 29, 59, 90, 90, 200]  # pauses of 29, 30, 31, 0 and 110 minutes
    rows = [(1, "view", 1, start + dt.timedelta(minutes=m)) for m in minutes]
    got = user_sessions(spark.createDataFrame(rows, EVENT)).orderBy("session_start").collect()
    assert [(r.session_start, r.interactions) for r in got] == [
        (start, 3),
        (start + dt.timedelta(minutes=90), 2),
        (start + dt.timedelta(minutes=200), 1),
    ]
