"""Sessions against a brute-force pass over each user's ordered events.

Event times are made up for the test; a small gap and chunk exercise stitching across chunks.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tallyspark.operators.sessions import user_sessions
from tests.helpers import bag

BASE = dt.datetime(2026, 3, 5, 12, 0)
SCHEMA = "user_id bigint, timestamp timestamp"


def _brute_force(rows, gap_seconds):
    out = []
    for user in sorted({u for u, _ in rows}):
        times = sorted(t for u, t in rows if u == user)
        start = prev = times[0]
        n = 0
        for t in times:
            if (t - prev).total_seconds() > gap_seconds:
                out.append((user, start, prev, n))
                start, n = t, 0
            prev = t
            n += 1
        out.append((user, start, prev, n))
    return bag(out)


def test_sessions_fixed_cases(spark):
    seconds = [0, 0, 59, 61, 200, 500, 501, 2000, 2000]
    rows = [(1, BASE + dt.timedelta(seconds=s)) for s in seconds] + [(2, BASE)]
    got = bag(user_sessions(spark.createDataFrame(rows, SCHEMA), gap_seconds=300, chunk_seconds=60).collect())
    assert got == _brute_force(rows, 300)
    assert len(got) == 3


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(1, 3), st.integers(0, 4000)), min_size=1, max_size=40))
def test_sessions_match_brute_force(spark, events):
    rows = [(u, BASE + dt.timedelta(seconds=s)) for u, s in events]
    got = bag(user_sessions(spark.createDataFrame(rows, SCHEMA), gap_seconds=120, chunk_seconds=60).collect())
    assert got == _brute_force(rows, 120)
