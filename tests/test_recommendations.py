"""Recommended items: new to the user, complete, ranked, and after the user's taste. Events are made up."""

from __future__ import annotations

from collections import defaultdict

from tallyspark.operators import recommendations

SCHEMA = "user_id bigint, item_id bigint"


def _recommended(spark, events, k):
    found = defaultdict(list)
    for row in recommendations.recommend_items(spark.createDataFrame(events, SCHEMA), k, tastes=2).collect():
        found[row.user_id].append((row.rank, row.item_id, row.score))
    return {user: sorted(rows) for user, rows in found.items()}


def test_each_user_gets_the_best_new_items(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "AVERAGE_USERS", 1)
    # Even users like items 0 to 9, odd ones 10 to 19; each lacks two of them. User 100 has all, 101 all but one.
    likes = {u: {10 * (u % 2) + i for i in range(10) if i not in (u // 2 % 10, (u // 2 + 3) % 10)} for u in range(40)}
    likes |= {100: set(range(20)), 101: set(range(19)), 2**61 + 1: {0, 1, 2, 3}}
    events = [(u, i) for u, items in likes.items() for i in items] + [(0, 5)] * 3
    got = _recommended(spark, events, 4)
    assert set(got) == set(likes) - {100}
    for user, rows in got.items():
        ranks, items, scores = zip(*rows)
        assert ranks == tuple(range(1, min(4, 20 - len(likes[user])) + 1))
        assert len(set(items)) == len(items) and not set(items) & likes[user]
        assert list(scores) == sorted(scores, reverse=True)
    assert all({i // 10 for _, i, _ in got[u][:2]} == {u % 2} for u in range(40))


def test_no_events_give_no_recommendations(spark):
    assert _recommended(spark, [], 4) == {}
