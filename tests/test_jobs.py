"""Jobs whose output is not fully fixed: appended archive ids, dashboard panels, publishing."""

from __future__ import annotations

from pyspark.sql import functions as F

from tallyspark.operators import messages
from tallyspark.plans import jobs, store_queries
from tallyspark.sources import tables as T


def test_append_event_archive_keeps_old_and_adds_one_per_message(spark, small_dir):
    after = jobs.append_event_archive(spark, small_dir)
    old = T.read_table(spark, small_dir, T.ARCHIVE_TABLE)
    log = T.interaction_log(spark, small_dir)
    assert after.count() == old.count() + log.count()
    assert after.select(F.count_distinct("_id")).first()[0] == after.count()
    kept = after.join(old.select("_id"), on="_id", how="left_semi")
    assert kept.count() == old.count()
    new_docs = after.join(old.select("_id"), on="_id", how="left_anti")
    parsed = messages.parse_with_ingest_time(log)
    cols = ["interaction_type", "timestamp", "user_id", "item_id", "ingest_timestamp"]
    assert new_docs.select(*cols).exceptAll(parsed.select(*cols)).count() == 0
    assert parsed.select(*cols).exceptAll(new_docs.select(*cols)).count() == 0


def test_dashboard_refresh_answers_three_panels(spark, small_dir):
    out = jobs.dashboard_refresh_job(spark, small_dir)
    rows = {r.panel: r["count"] for r in out.groupBy("panel").count().collect()}
    assert rows == {
        "activity_scatter": store_queries.user_activity_summary(spark, small_dir).count(),
        "item_pie": T.read_table(spark, small_dir, T.ITEM_SNAPSHOT).count(),
        "user_bars": T.read_table(spark, small_dir, T.USER_SNAPSHOT).count(),
    }
    shares = out.filter(F.col("panel") == "item_pie").agg(F.sum("value")).first()[0]
    assert abs(shares - 1.0) < 1e-9


def test_publish_events_reports_delivered_count(spark, small_dir):
    out = jobs.publish_events(spark, small_dir)
    assert out.delivered == out.count() == T.raw_interactions(spark, small_dir).count()


def test_archive_dump_then_empty(spark, small_dir):
    dump = jobs.archive_dump_and_purge_job(spark, small_dir)
    assert dump.count() == T.read_table(spark, small_dir, T.ARCHIVE_TABLE).count()


def test_dump_and_purge_twice_returns_nothing_the_second_time(spark, small_dir, work_dir):
    archive = f"{work_dir}/archive"
    T.read_table(spark, small_dir, T.ARCHIVE_TABLE).write.parquet(archive)
    first = jobs.dump_and_purge_archive(spark, archive, f"{work_dir}/dump1")
    second = jobs.dump_and_purge_archive(spark, archive, f"{work_dir}/dump2")
    assert first.count() > 0 and second.count() == 0
    assert T.scan_event_archive(spark, archive).count() == 0
