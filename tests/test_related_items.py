"""Related items against plain Python over small made-up purchases, for any limit of heavy buyers."""

from __future__ import annotations

import itertools
import random

import pytest

from tallyspark.operators.related_items import related_items
from tests.helpers import bag

SCHEMA = "user_id long, item_id long, interaction_type string"


def _expected(rows, k):
    buyers = {}
    for user, item, kind in rows:
        if kind == "purchase":
            buyers.setdefault(item, set()).add(user)
    found = []
    for item, own in buyers.items():
        others = [(-len(own & b) / len(own | b), other, len(own & b)) for other, b in buyers.items() if other != item and own & b]
        found += [(item, rank, other, shared, -score) for rank, (score, other, shared) in enumerate(sorted(others)[:k], 1)]
    return bag(found)


@pytest.mark.parametrize("seed", [1, 2])
@pytest.mark.parametrize("heavy", [0, 5, 20, 1000])
def test_related_items_equal_brute_force(spark, seed, heavy):
    draw = random.Random(seed)
    # Users 1 to 3 buy nearly everything, and many items have no other buyer.
    rows = [(user, item, "purchase") for user in (1, 2, 3) for item in range(80) if draw.random() < 0.8]
    rows += [(draw.randint(4, 60), int(draw.paretovariate(0.6)) % 80, draw.choice(["purchase", "purchase", "Purchase", "view"])) for _ in range(300)]
    rows += [(99, 500, "purchase"), (98, 501, "purchase"), (98, 502, "purchase")]
    found = related_items(spark.createDataFrame(rows + rows[:50], SCHEMA), 4, heavy)
    assert bag(found.collect()) == _expected(rows, 4)


def _most_rows(plan):
    """The most rows that any step of an executed plan made."""
    rows = plan.metrics().get("numOutputRows")
    inner = [plan.children().apply(i) for i in range(plan.children().size())]
    kind = plan.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        inner.append(plan.executedPlan())
    elif kind.endswith("QueryStageExec"):
        inner.append(plan.plan())
    return max([rows.get().value() if rows.isDefined() else 0, *map(_most_rows, inner)])


def test_items_of_one_busy_buyer_are_not_all_compared(spark):
    # User 0 buys all 780 items, and each two of 40 others have one of them in common.
    bought = [(user, item, "purchase") for item, pair in enumerate(itertools.combinations(range(1, 41), 2)) for user in (0, *pair)]
    found = related_items(spark.createDataFrame(bought, SCHEMA), 4, 30)
    assert bag(found.collect()) == _expected(bought, 4)
    assert _most_rows(found._jdf.queryExecution().executedPlan()) < 780 * 780 / 4


def test_no_purchases_give_no_rows(spark):
    assert related_items(spark.createDataFrame([(1, 2, "view")], SCHEMA)).count() == 0
