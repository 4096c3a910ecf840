"""Parsing rules for log payloads, on hand-made messages including broken ones.

All payloads here are made up for the test.
"""

from __future__ import annotations

import pytest

from tallyspark.operators import messages
from tests.helpers import bag, make_log, utc

GOOD = '{"user_id": 7, "item_id": 5, "interaction_type": "click", "timestamp": "2025-01-18T12:00:00.123456"}'


def _one(spark, payload):
    rows = messages.parse_events(make_log(spark, [payload])).collect()
    assert len(rows) == 1
    return tuple(rows[0])


CASES = [
    (GOOD, ("click", utc(2025, 1, 18, 12, 0, 0, 123456), 7, 5)),
    (GOOD.replace(".123456", ""), ("click", utc(2025, 1, 18, 12), 7, 5)),
    (GOOD.replace(".123456", ".000Z"), ("click", utc(2025, 1, 18, 12), 7, 5)),
    (GOOD.replace("12:00:00.123456", "14:00:00+02:00"), ("click", utc(2025, 1, 18, 12), 7, 5)),
    (GOOD.replace("12:00:00.123456", "07:00:00-05:00"), ("click", utc(2025, 1, 18, 12), 7, 5)),
    (GOOD.replace("T12:00:00.123456", " 12:00"), ("click", utc(2025, 1, 18, 12), 7, 5)),
    (GOOD.replace('"2025-01-18T12:00:00.123456"', "1737201600"), ("click", utc(2025, 1, 18, 12), 7, 5)),
    (GOOD.replace('"2025-01-18T12:00:00.123456"', '"1737201600"'), ("click", None, 7, 5)),
    (GOOD.replace('"2025-01-18T12:00:00.123456"', "1737201600.5"), ("click", None, 7, 5)),
    (GOOD.replace("2025-01-18T12:00:00.123456", "soon"), ("click", None, 7, 5)),
    (GOOD.replace("2025-01-18T12:00:00.123456", ""), ("click", None, 7, 5)),
    (GOOD.replace("2025-01-18T12:00:00.123456", "2026-13-45T99:00:00"), ("click", None, 7, 5)),
    (GOOD.replace("2025-01-18T12:00:00.123456", "2025-01-18T12:00:00.1234567"), ("click", None, 7, 5)),
    (GOOD.replace("2025-01-18T12:00:00.123456", "2025-01-18"), ("click", None, 7, 5)),
    (GOOD.replace('"user_id": 7', '"user_id": 9007199254740993'), ("click", utc(2025, 1, 18, 12, 0, 0, 123456), 9007199254740993, 5)),
    (GOOD.replace('"user_id": 7', '"user_id": 9223372036854775807'), ("click", utc(2025, 1, 18, 12, 0, 0, 123456), 9223372036854775807, 5)),
    (GOOD.replace('"user_id": 7', '"user_id": 9223372036854775808'), ("click", utc(2025, 1, 18, 12, 0, 0, 123456), None, 5)),
    (GOOD.replace('"user_id": 7', '"user_id": -3'), ("click", utc(2025, 1, 18, 12, 0, 0, 123456), -3, 5)),
    (GOOD.replace('"user_id": 7', '"user_id": "7"'), ("click", utc(2025, 1, 18, 12, 0, 0, 123456), None, 5)),
    (GOOD.replace('"user_id": 7', '"user_id": 7.0'), ("click", utc(2025, 1, 18, 12, 0, 0, 123456), None, 5)),
    (GOOD.replace('"user_id": 7', '"user_id": 7e0'), ("click", utc(2025, 1, 18, 12, 0, 0, 123456), None, 5)),
    (GOOD.replace('"user_id": 7', '"user_id": null'), ("click", utc(2025, 1, 18, 12, 0, 0, 123456), None, 5)),
    (GOOD.replace('"click"', '" Click"'), (" Click", utc(2025, 1, 18, 12, 0, 0, 123456), 7, 5)),
    (GOOD.replace('"click"', '"caf\\u00e9"'), ("café", utc(2025, 1, 18, 12, 0, 0, 123456), 7, 5)),
    (GOOD.replace('"click"', '""'), ("", utc(2025, 1, 18, 12, 0, 0, 123456), 7, 5)),
    (GOOD.replace('"click"', "5"), (None, utc(2025, 1, 18, 12, 0, 0, 123456), 7, 5)),
    (GOOD.replace('"click"', '{"a": 1}'), (None, utc(2025, 1, 18, 12, 0, 0, 123456), 7, 5)),
    (GOOD[:-1] + ', "session_id": "s-1", "context": {"x": [1, 2]}}', ("click", utc(2025, 1, 18, 12, 0, 0, 123456), 7, 5)),
    ('{"user_id":7}', (None, None, 7, None)),
    ("{}", (None, None, None, None)),
    ("not json", (None, None, None, None)),
    ("[" + GOOD + "]", (None, None, None, None)),
    (GOOD[:40], (None, None, None, None)),
    ("42", (None, None, None, None)),
    ("2026-03-05 12:00:00 INFO consumer started", (None, None, None, None)),
    ("", (None, None, None, None)),
    (None, (None, None, None, None)),
]


@pytest.mark.parametrize("payload,expected", CASES)
def test_parse_rules(spark, payload, expected):
    assert _one(spark, payload) == expected


def test_json_to_struct_null_for_empty_and_missing(spark):
    log = make_log(spark, [None, "", "not json", GOOD])
    events = [r.event for r in messages.json_to_struct(log).orderBy("offset").collect()]
    assert events[0] is None and events[1] is None
    assert tuple(events[2]) == (None, None, None, None)
    assert tuple(events[3]) == ("click", utc(2025, 1, 18, 12, 0, 0, 123456), 7, 5)


def test_split_rejects_partitions_every_message(spark):
    payloads = [GOOD, GOOD, "not json", None, '{"user_id": 7}', GOOD.replace('"click"', '""')]
    log = make_log(spark, payloads)
    valid, rejected = messages.split_rejects(log)
    assert valid.count() == 3
    assert sorted(r.offset for r in rejected.collect()) == [2, 3, 4]
    assert [r.payload for r in rejected.orderBy("offset").collect()] == ["not json", None, '{"user_id": 7}']
    flags = [r.valid for r in messages.mark_valid(log).orderBy("offset").collect()]
    assert flags == [True, True, False, False, False, True]


def test_reject_reasons_first_reason(spark):
    payloads = [
        None,
        "",
        "[1]",
        '{"item_id": 1, "interaction_type": "view", "timestamp": "2026-03-05T12:00:00"}',
        '{"user_id": 1, "interaction_type": "view", "timestamp": "2026-03-05T12:00:00"}',
        '{"user_id": 1, "item_id": 1, "timestamp": "2026-03-05T12:00:00"}',
        '{"user_id": 1, "item_id": 1, "interaction_type": "view", "timestamp": "soon"}',
        "{}",
        GOOD,
    ]
    got = bag(messages.reject_reasons(make_log(spark, payloads)).collect())
    assert got == bag(
        [
            ("no_payload", 2),
            ("not_object", 1),
            ("user_id", 2),
            ("item_id", 1),
            ("interaction_type", 1),
            ("timestamp", 1),
        ]
    )


def test_parse_event_time_text(spark):
    payloads = [
        GOOD,
        GOOD.replace('"2025-01-18T12:00:00.123456"', "1737201600"),
        '{"user_id": 1}',
        '{"timestamp": null}',
        "not json",
    ]
    rows = messages.parse_event_time(make_log(spark, payloads)).orderBy("offset").collect()
    assert [(r.time_text, r.event_time) for r in rows] == [
        ("2025-01-18T12:00:00.123456", utc(2025, 1, 18, 12, 0, 0, 123456)),
        ("1737201600", utc(2025, 1, 18, 12)),
        (None, None),
        (None, None),
        (None, None),
    ]


def test_decode_payload_keeps_bytes_and_replaces_invalid(spark):
    payloads = ['{"a": "ü"}', b"\xff\xfeab", None, ""]
    rows = messages.decode_payload(make_log(spark, payloads)).collect()
    assert [r.payload for r in rows] == ['{"a": "ü"}', "��ab", None, ""]


def test_payload_must_be_one_object_and_nothing_else(spark):
    # Made-up payloads around one valid event.
    event = '{"user_id": 1, "item_id": 2, "interaction_type": "click", "timestamp": "2025-01-18T12:00:00"}'
    odd = [
        event + event,
        event[:-1] + "} junk }",
        event + ", {}",
        event + ",0],[{}",
        event[:-1] + ', "user_id": 3}',
        event.replace('00"}', '00\\n"}'),
    ]
    rows = messages.split_rejects(make_log(spark, [event, f" {event}\n", *odd]))
    assert rows[0].count() == 2
    assert rows[1].count() == len(odd)


def test_number_times_keep_their_literal(spark):
    payloads = ['{"timestamp": 1737201600.50}', '{"timestamp":1737201600.0}', '{"a": {"timestamp": 1.50}, "timestamp": 5}']
    rows = messages.parse_event_time(make_log(spark, payloads)).orderBy("offset").collect()
    assert [r.time_text for r in rows] == ["1737201600.50", "1737201600.0", "5"]


def test_payload_fields_and_their_kinds(spark):
    made_up = [
        '{"a": 7, "A": 7.0, "s": "7", "big": 12345678901234567890, "e": 1e3, "n": null, "o": {"x": 1}, "l": [1], "b": true}',
        '{"a": "x", "\\u0061b": -1, " a": false}', '{"a": 1}', "[1]", "7", "{}", "not json", '{"a": 1', "", None,
    ]
    found = {(r.field_name, r.value_kind): r.messages for r in messages.payload_fields(make_log(spark, made_up)).collect()}
    assert found == {
        ("a", "integer"): 2, ("a", "string"): 1, ("A", "number"): 1, ("s", "string"): 1, ("big", "integer"): 1, ("e", "number"): 1,
        ("n", "null"): 1, ("o", "object"): 1, ("l", "array"): 1, ("b", "boolean"): 1, ("ab", "integer"): 1, (" a", "boolean"): 1,
    }
