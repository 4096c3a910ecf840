"""Encoding events as producer JSON, formatting times, and converting ids.

The events are made up for the test, including types with quotes, control characters and
non-ASCII text.
"""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyspark.functions.events import encode_event, format_event_time, truncate_to_millis
from tallyspark.functions.ids import id_from_double, id_from_text
from tallyspark.operators import messages
from tallyspark.sinks.log import to_messages
from tests.helpers import make_log, utc

SCHEMA = "user_id bigint, interaction_type string, item_id bigint, timestamp timestamp"


def _python_producer(user_id, item_id, itype, ts):
    # The producer's own encoding: json.dumps with its default separators and ASCII output.
    return json.dumps(
        {"user_id": user_id, "item_id": item_id, "interaction_type": itype, "timestamp": ts.isoformat()}
    ).encode("utf-8")


def test_encode_matches_producer_and_parses_back(spark):
    rows = [
        (11101, "click", 5, utc(2025, 1, 18, 12, 34, 56, 123456)),
        (2305843022458855123, ' Cl"ick\\', 1, utc(2026, 3, 5, 12)),
        (-4, "vi\new\t\x01", 9, utc(1969, 12, 31, 23, 59, 59, 999999)),
        (1, "café 😀", 2, utc(2026, 3, 5, 12, 0, 0, 1000)),
        (2, "", 3, utc(2026, 3, 5, 12, 0, 0, 10)),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    enc = df.select("*", encode_event(F.col("user_id"), F.col("item_id"), F.col("interaction_type"), F.col("timestamp")).alias("value"))
    for r in enc.collect():
        assert bytes(r.value) == _python_producer(r.user_id, r.item_id, r.interaction_type, r.timestamp)
    log = make_log(spark, [bytes(r.value) for r in enc.orderBy("user_id").collect()])
    back = [tuple(r) for r in messages.parse_events(log).collect()]
    expected = [(t, ts, u, i) for u, t, i, ts in sorted(rows)]
    assert back == expected


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.integers(min_value=-(2**63), max_value=2**63 - 1),
    st.text(max_size=12),
    st.integers(min_value=0, max_value=253402300799 * 10**6),
)
def test_encode_round_trip_property(spark, uid, itype, micros):
    df = spark.createDataFrame([(uid, itype, 1, None)], SCHEMA).withColumn("timestamp", F.timestamp_micros(F.lit(micros)))
    value = to_messages(df).first().value
    row = messages.parse_events(make_log(spark, [bytes(value)])).first()
    assert (row.interaction_type, row.user_id, row.item_id) == (itype, uid, 1)
    assert row.timestamp == df.first().timestamp


def test_format_event_time(spark):
    df = spark.createDataFrame(
        [(utc(2026, 3, 5, 12, 0, 0, 123456),), (utc(2026, 3, 5, 12),), (utc(2026, 3, 5, 1, 2, 3, 4000),)], "t timestamp"
    )
    got = [r[0] for r in df.select(format_event_time(F.col("t"))).collect()]
    assert got == ["2026-03-05T12:00:00.123456", "2026-03-05T12:00:00", "2026-03-05T01:02:03.004000"]


def test_truncate_to_millis_never_rounds_up(spark):
    df = spark.createDataFrame(
        [(utc(2025, 1, 18, 10, 0, 1, 123999),), (utc(2025, 1, 18, 10, 0, 1, 123000),), (utc(1969, 12, 31, 23, 59, 59, 999999),)],
        "t timestamp",
    )
    got = [r[0] for r in df.select(truncate_to_millis(F.col("t"))).collect()]
    assert got == [utc(2025, 1, 18, 10, 0, 1, 123000), utc(2025, 1, 18, 10, 0, 1, 123000), utc(1969, 12, 31, 23, 59, 59, 999000)]


def test_id_conversions(spark):
    texts = ["11101", "-7", "11101.0", "1.00111E7", "2.305843022458855E18", "9223372036854775807", "9223372036854775808",
             "9.3E18", "2.5", " 11101", "11101 ", "abc", "", None, "1e3", "NaN"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(id_from_text(F.col("t"))).collect()]
    assert got == [11101, -7, 11101, 10011100, int(2.305843022458855e18), 9223372036854775807, None,
                   None, None, None, None, None, None, None, 1000, None]
    doubles = spark.createDataFrame([(11101.0,), (2.305843022458855e18,), (1.5,), (float("nan"),), (None,), (1e19,)], "d double")
    got = [r[0] for r in doubles.select(id_from_double(F.col("d"))).collect()]
    assert got == [11101, int(2.305843022458855e18), None, None, None, None]
