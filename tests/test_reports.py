"""Reports over events, against answers worked out by hand. Events are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from tallyspark.operators import archive, counts, log_reports
from tests.helpers import bag, make_log, utc

SCHEMA = "user_id bigint, item_id bigint, interaction_type string, timestamp timestamp, ingest_timestamp timestamp"
NOON = utc(2026, 3, 5, 12)
LATE = utc(2026, 3, 5, 23, 59, 59)
NEXT = utc(2026, 3, 6)
EVENTS = [
    (1, 5, "view", NOON, NOON),
    (1, 5, "view", NOON, NEXT),
    (2, 5, "view", LATE, LATE),
    (2, 5, "click", NEXT, NEXT),
    (1, 5, "purchase", NEXT, NEXT),
    (1, 6, "purchase", LATE, NEXT),
    (1, 6, "View", NOON, NOON),
]
DAY, NEXT_DAY = NOON.date(), NEXT.date()


@pytest.mark.parametrize(
    "report, expected",
    [
        (counts.interaction_type_counts, [("view", 3, 2), ("click", 1, 1), ("purchase", 2, 1), ("View", 1, 1)]),
        (
            counts.daily_interaction_counts,
            [(DAY, "view", 3, 2, 1), (DAY, "View", 1, 1, 1), (DAY, "purchase", 1, 1, 1), (NEXT_DAY, "click", 1, 1, 1), (NEXT_DAY, "purchase", 1, 1, 1)],
        ),
        (
            counts.hourly_interaction_counts,
            [
                (NOON, "view", 2, 1), (NOON, "View", 1, 1), (utc(2026, 3, 5, 23), "view", 1, 1),
                (utc(2026, 3, 5, 23), "purchase", 1, 1), (NEXT, "click", 1, 1), (NEXT, "purchase", 1, 1),
            ],
        ),
        (counts.distinct_users_per_item, [(5, 2, 5), (6, 1, 2)]),
        (counts.user_first_last_seen, [(1, NOON, NEXT, NOON, NEXT, 5), (2, LATE, NEXT, LATE, NEXT, 2)]),
        (
            counts.user_item_type_counts,
            [
                (1, 5, "view", 2, NOON, NOON), (2, 5, "view", 1, LATE, LATE), (2, 5, "click", 1, NEXT, NEXT),
                (1, 5, "purchase", 1, NEXT, NEXT), (1, 6, "purchase", 1, LATE, LATE), (1, 6, "View", 1, NOON, NOON),
            ],
        ),
    ],
)
def test_counts(spark, report, expected):
    assert bag(report(spark.createDataFrame(EVENTS, SCHEMA)).collect()) == bag(expected)


def test_conversion_is_purchases_per_view(spark):
    # Types count exactly as sent: "View" is no view, so item 6 has none to divide by.
    found = counts.purchase_conversion_by_item(spark.createDataFrame(EVENTS, SCHEMA)).collect()
    assert bag(found) == bag([(5, 3, 1, 1, 1 / 3), (6, 0, 0, 1, None)])


def test_lag_bands_begin_at_their_lower_edge(spark):
    second, lags = 1_000_000, []
    for edge in (0, second, 60 * second, 3600 * second, 86_400 * second):
        lags += [edge - 1, edge]
    events = [(1, 1, "view", NOON - dt.timedelta(microseconds=lag), NOON) for lag in lags]
    row = log_reports.delivery_lag_report(spark.createDataFrame(events, SCHEMA)).collect()
    assert bag(row) == bag([(DAY, 10, 1, 2, 2, 2, 2, 1)])


def test_repeated_messages_are_equal_to_the_byte(spark):
    event = '{"user_id": 1, "item_id": 5, "interaction_type": "click", "timestamp": "2026-03-05T12:00:00"}'
    log = make_log(spark, [event, "{}", event + " ", None, "{}", event, None, "{}"])
    at = lambda seconds: utc(2026, 3, 5, 12, 0, seconds)
    expected = [(event, 2, at(0), at(5), True), ("{}", 3, at(1), at(7), False)]
    assert bag(log_reports.repeated_messages(log).collect()) == bag(expected)


def test_archive_reports(spark):
    schema = "_id string, interaction_type string, timestamp timestamp, user_id double, item_id double, ingest_timestamp timestamp"
    documents = [
        ("a", "view", NOON, 1.0, 5.0, NOON),
        ("b", "view", NOON, 1.0, 5.0, NEXT),
        ("c", "view", NOON, 2.0, 5.0, NOON),
        ("d", None, None, None, None, NOON),
        ("e", None, None, None, None, NOON),
    ]
    stored = spark.createDataFrame(documents, schema)
    assert bag(archive.archive_type_counts(stored).collect()) == bag([("view", 3, 2), (None, 2, 0)])
    copies = archive.replayed_documents(stored).collect()
    assert [(r.user_id, r.item_id, r.copies, r.first_ingest_time, r.last_ingest_time) for r in copies] == [(1, 5, 2, NOON, NEXT)]
