"""Repair, comparison and clean-up of the stored tables, on small rows with known answers."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallyspark.operators import counts, messages, raw_table
from tallyspark.plans import maintenance
from tallyspark.plans.jobs import archive_documents, backfill_raw_table
from tallyspark.schemas import ARCHIVE, ENVELOPE, STORED_RAW, snapshot_schema
from tallyspark.sinks import exchange
from tallyspark.sinks.archive import append_documents
from tallyspark.sinks.log import publish_event_stream
from tallyspark.sinks.raw_table import compact_raw_table, read_raw_table, upsert_raw_events, write_raw_table
from tallyspark.sources import tables as T
from tests.helpers import bag, make_log, utc


def message(user, item=5, kind="click", time="2026-03-05T12:00:00"):
    """A made-up message; ``user`` and ``item`` are JSON text."""
    return f'{{"user_id": {user}, "item_id": {item}, "interaction_type": "{kind}", "timestamp": "{time}"}}'


def events(spark, rows):
    return spark.createDataFrame(rows, "user_id long, interaction_type string, item_id long, timestamp timestamp")


@pytest.mark.parametrize(
    "text, expected",
    [
        ("7", 7),
        ("7.0", 7),
        ("70.0", 70),
        ("1.1E4", 11000),
        ("7.5", None),
        ('"7"', 7),
        ('"-7"', -7),
        ('"7.0"', None),
        ('" 7"', None),
        ('"9007199254740993"', 9007199254740993),
        ("9223372036854775808", None),
        ("-9223372036854775809", None),
        ("1e300", None),
        ("null", None),
        ("[7]", None),
    ],
)
def test_lenient_ids(spark, text, expected):
    parsed = messages.parsed_messages(make_log(spark, [message(text)]), read_id=maintenance.kind_whole_number)
    assert parsed.first().user_id == expected


def test_replay_releases_once_and_keeps_the_rest(spark, work_dir):
    log = make_log(spark, [message(1), message("2.0"), message('"2"'), message("2.5"), "not json", None])
    raw, quarantine = f"{work_dir}/raw", f"{work_dir}/quarantine"
    backfill_raw_table(log, raw, quarantine)
    for _ in range(2):
        maintenance.replay_quarantine(spark, quarantine, raw)
        assert sorted(r.user_id for r in read_raw_table(spark, raw).collect()) == [1, 2]
        rest = spark.read.parquet(quarantine).select("offset", "payload")
        assert bag(rest.collect()) == bag([(3, message("2.5")), (4, "not json"), (5, None)])


def test_compaction_merges_each_date_and_keeps_rows(spark, work_dir):
    path = f"{work_dir}/raw"
    rows = [(u, "view", u % 3, dt.datetime(2026, 3, 1 + u % 2, 5, u)) for u in range(40)] + [
        (99, "view", 1, dt.datetime(2026, 3, 9))
    ]
    for part in (rows[:20], rows[20:30], rows[30:]):
        write_raw_table(raw_table.with_event_date(events(spark, part)), path, mode="append")
    before = bag(read_raw_table(spark, path).collect())
    first, second = (bag(compact_raw_table(spark, path).collect()) for _ in range(2))
    days = [dt.date(2026, 3, d) for d in (1, 2, 9)]
    assert first == [(days[0], 20, 3, 1), (days[1], 20, 3, 1), (days[2], 1, 1, 1)]
    assert second == [(day, n, 1, 1) for day, n in zip(days, (20, 20, 1))]
    assert bag(read_raw_table(spark, path).collect()) == before
    upsert_raw_events(events(spark, [rows[0], (100, "view", 1, dt.datetime(2026, 3, 9))]), path)
    assert read_raw_table(spark, path).count() == 42


class CutOff(Exception):
    """Stands for a process that dies."""


@pytest.fixture(params=["old files gone", "new files in place"])
def interrupted(request, monkeypatch):
    """Makes the next exchange of table parts stop before or after the new files are written."""
    whole = exchange.exchange

    def cut_off(spark, path, write_copy, put_in_place):
        def stop(rows):
            if request.param == "new files in place":
                put_in_place(rows)
            else:
                for file in Path(path).rglob("*.parquet"):
                    file.unlink()
            raise CutOff

        whole(spark, path, write_copy, stop)

    monkeypatch.setattr(exchange, "exchange", cut_off)
    return lambda: monkeypatch.setattr(exchange, "exchange", whole)


def test_compaction_completes_an_interrupted_run(spark, work_dir, interrupted):
    path = f"{work_dir}/raw"
    rows = [(u, "view", 1, dt.datetime(2026, 3, 1 + u % 2, 5, u)) for u in range(30)]
    for part in (rows[:10], rows[10:]):
        write_raw_table(raw_table.with_event_date(events(spark, part)), path, mode="append")
    before = bag(read_raw_table(spark, path).collect())
    with pytest.raises(CutOff):
        compact_raw_table(spark, path)
    interrupted()
    late = (99, "view", 1, dt.datetime(2026, 3, 1, 9))
    write_raw_table(raw_table.with_event_date(events(spark, [late])), path, mode="append")  # stored in between
    compact_raw_table(spark, path)
    after = read_raw_table(spark, path)
    assert bag(after.where("user_id < 99").collect()) == before and after.count() == len(before) + 1
    assert {r.files_before for r in compact_raw_table(spark, path).collect()} == {1}


def test_replay_completes_an_interrupted_run(spark, work_dir, interrupted):
    log = make_log(spark, [message(1), message("2.0"), message("2.5"), "not json", None])
    raw, quarantine = f"{work_dir}/raw", f"{work_dir}/quarantine"
    backfill_raw_table(log, raw, quarantine)
    with pytest.raises(CutOff):
        maintenance.replay_quarantine(spark, quarantine, raw)
    interrupted()
    for _ in range(2):
        maintenance.replay_quarantine(spark, quarantine, raw)
        assert sorted(r.user_id for r in read_raw_table(spark, raw).collect()) == [1, 2]
        assert sorted(r.offset for r in spark.read.parquet(quarantine).collect()) == [2, 3, 4]


def test_compaction_never_adds_files(spark, work_dir):
    path = f"{work_dir}/raw"
    for part in range(4):
        rows = [(part * 500 + i, "view", i, dt.datetime(2026, 3, 1, 0, 0, part)) for i in range(500)]
        write_raw_table(raw_table.with_event_date(events(spark, rows)), path, mode="append")
    row = compact_raw_table(spark, path, target_bytes=8_000).first()
    assert row.events == 2000 and row.files_after <= row.files_before
    again = compact_raw_table(spark, path, target_bytes=8_000).first()
    assert again.files_before == again.files_after == row.files_after


def test_funnel_follows_time_order(spark):
    at = lambda minute: dt.datetime(2026, 3, 1, 0, minute)
    out = counts.purchase_funnel(
        events(
            spark,
            [
                # In order, with equal times.
                (1, "view", 5, at(1)), (1, "click", 5, at(1)), (1, "purchase", 5, at(1)),
                # Clicked before and after the view, purchased in between.
                (2, "click", 5, at(0)), (2, "view", 5, at(1)), (2, "purchase", 5, at(2)), (2, "click", 5, at(3)),
                # Clicked too early only; never viewed; another spelling.
                (3, "click", 5, at(0)), (3, "view", 5, at(1)), (4, "purchase", 5, at(1)), (5, "View", 6, at(1)),
            ],
        )
    )
    assert bag(out.collect()) == [(5, 3, 2, 1), (6, 0, 0, 0)]


def test_rounded_ids_get_their_exact_values_back(spark, work_dir):
    big = 2**61
    at, other = dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 2)
    # One exact id rounds to ``big + 512``; two to ``2 * big``; ``big`` itself is a known user.
    known = [big + 513, 2 * big + 1, 2 * big - 1, big, big + 1, 7]
    log = events(spark, [(user, "view", 1, at) for user in known])
    raw = f"{work_dir}/raw"
    stored = [(big + 512, "view", 1, at), (big + 513, "view", 1, at), (big + 512, "click", 1, at), (2 * big, "view", 1, at), (big, "view", 1, at)]
    write_raw_table(raw_table.with_event_date(events(spark, [*stored, (7, "view", big + 512, other)])), raw)
    untouched = {f for f in spark.read.parquet(raw).inputFiles() if "2026-03-02" in f}
    for _ in range(2):
        maintenance.repair_rounded_ids(spark, raw, maintenance.exact_ids(log))
        found = {tuple(r)[:3] for r in read_raw_table(spark, raw).collect()}
        assert found == {
            (big + 513, "view", 1), (big + 513, "click", 1), (2 * big, "view", 1), (big, "view", 1), (7, "view", big + 512)
        }
        assert read_raw_table(spark, raw).count() == 5
        assert untouched <= set(spark.read.parquet(raw).inputFiles())
    upsert_raw_events(events(spark, [(big + 513, "view", 1, at), (8, "view", 1, at)]), raw)
    assert read_raw_table(spark, raw).count() == 6


def test_reconciliation_rounds_ids_and_keeps_exact_ones(spark):
    big = 2**61 + 1
    late = dt.datetime(2026, 3, 2)
    logged = events(spark, [(big, "view", 1, late), (big + 2, "view", 2, late), (big + 2, "view", 2, late)])
    stored = spark.createDataFrame([(float(big), "view", 1.0, late), (3.0, "view", 1.0, late)], STORED_RAW)
    compared = raw_table.compare_with_store(logged, stored)
    assert bag(raw_table.reconciliation_by_date(compared).collect()) == [(late.date(), 2, 2, 1, 1)]
    assert bag(raw_table.missing_events(compared).collect()) == [(big + 2, "view", 2, utc(2026, 3, 2), late.date())]


def test_restore_skips_unusable_documents_and_can_run_again(spark, work_dir):
    at = dt.datetime(2026, 3, 1)
    docs = [
        ("a", "view", at, 1.0, 2.0, at), ("b", "view", at, 1.0, 2.0, at), ("c", "click", at, 1.0, 3.0, at),
        ("d", None, at, 1.0, 2.0, at), ("e", "view", at, 1.5, 2.0, at), ("f", None, None, None, None, at),
    ]
    archive = spark.createDataFrame(docs, ARCHIVE)
    for _ in range(2):
        maintenance.restore_serving_store(archive, "restore_test", f"{work_dir}/store")
        assert bag(maintenance.restored_rows(spark, "restore_test").collect()) == bag(
            [
                ("user_aggregates", "1", 3, 3.0, 2),
                ("item_aggregates", "2", 2, 2.0, 1),
                ("item_aggregates", "3", 1, 1.0, 1),
            ]
        )


def test_streamed_messages_are_archived_and_restored_with_exact_ids(spark, work_dir):
    users = [2**53 + 1, 2**61 + 1, 7]
    rows = events(spark, [(user, "view", 5, dt.datetime(2026, 3, 1)) for user in users])
    for part in range(2):  # two files, taken up one micro-batch each
        rows.write.mode("append").parquet(f"{work_dir}/events")
        stream = spark.readStream.schema(rows.schema).parquet(f"{work_dir}/events")
        publish_event_stream(stream, f"{work_dir}/log", f"{work_dir}/checkpoint").processAllAvailable()
        for query in spark.streams.active:
            query.stop()
    log = spark.read.schema(ENVELOPE).parquet(f"{work_dir}/log")
    append_documents(archive_documents(log), f"{work_dir}/archive")
    archive = spark.read.parquet(f"{work_dir}/archive")
    assert archive.select("_id").distinct().count() == archive.count() == 6
    maintenance.restore_serving_store(archive, "exact_ids", f"{work_dir}/store")
    restored = {r.id for r in maintenance.restored_rows(spark, "exact_ids").where("source_table = 'user_aggregates'").collect()}
    assert restored == set(map(str, users))


def test_erasure_finds_every_form_of_an_id(spark, work_dir):
    at = dt.datetime(2026, 3, 1)
    source = f"{work_dir}/source"
    gone = ['{"user_id": "7"}', message("7.0"), message(7), message(7)]
    stay = [message(8), message("null"), '{"item_id": 7}', "not json", None]
    tables = {
        T.LOG: make_log(spark, gone + stay),
        T.RAW: spark.createDataFrame([(7.0, "view", 1.0, at), (8.0, "view", 7.0, at)], STORED_RAW),
        T.ARCHIVE_TABLE: spark.createDataFrame([("a", "view", at, 7.0, 1.0, at), ("b", None, None, None, None, at)], ARCHIVE),
        T.USER_SNAPSHOT: spark.createDataFrame(
            [(key, 1, 1.0, None) for key in ("7", "7.0", "0.7E1", "77", " 7", "7.5")], snapshot_schema("user_id")
        ),
    }
    for name, rows in tables.items():
        rows.write.parquet(T.table_path(source, name))
    once = maintenance.erase_users(spark, source, f"{work_dir}/once", [7])
    assert {tuple(r) for r in once.collect()} == {(T.LOG, 4, 5), (T.RAW, 1, 1), (T.ARCHIVE_TABLE, 1, 1), (T.USER_SNAPSHOT, 3, 3)}
    kept = T.interaction_log(spark, f"{work_dir}/once")
    assert bag(kept.collect()) == bag(tables[T.LOG].where(F.col("offset") >= len(gone)).collect())
    again = maintenance.erase_users(spark, f"{work_dir}/once", f"{work_dir}/twice", [7])
    assert {r.rows_removed for r in again.collect()} == {0}
