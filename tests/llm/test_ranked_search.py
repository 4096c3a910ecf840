"""Ranked search against scores computed for every document, on small made-up texts."""

import math
import random
import re
from collections import Counter

import pytest

from tallyspark.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
draw = random.Random(11)
#: Frequent and rare words.
VOCABULARY = [f"{a}{b}" for a in "abcdeé" for b in range(60)]
WEIGHTS = [1 / (i + 1) for i in range(len(VOCABULARY))]


def prose(n):
    return " ".join(draw.choices(VOCABULARY, WEIGHTS, k=n))


def terms(text):
    lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    return TERM.findall(lower)


def brute_force(docs, items, k):
    counts = {doc_id: Counter(terms(text)) for doc_id, text in docs}
    counts = {doc_id: own for doc_id, own in counts.items() if own}
    n, words = len(counts), sum(sum(c.values()) for c in counts.values())
    frequency = Counter(t for own in counts.values() for t in own)
    expected = set()
    for item_id, text in items:
        scores = []
        for doc_id, own in counts.items():
            m = 50 + 50 * sum(own.values()) * n // words
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * frequency[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 20 * m))
                for t in set(terms(text)) if own[t]
            )
            scores += [(-score, doc_id)] if score else []
        expected |= {(item_id, rank, doc_id, -s) for rank, (s, doc_id) in enumerate(sorted(scores)[:k], 1)}
    return expected


@pytest.mark.parametrize("shard, passes", [(10_000, 1000), (37, 5)])
def test_ranking_equals_scores_of_all_documents(spark, monkeypatch, shard, passes):
    monkeypatch.setattr(ranked_search, "SHARD", shard)
    monkeypatch.setattr(ranked_search, "PASS_ITEMS", passes)
    docs = [(i, prose(draw.choice([1, 5, 40, 200]))) for i in range(600)]
    docs += [(600 + i, docs[i][1]) for i in range(40)]  # equal scores
    docs += [(700, None), (701, ""), (702, "?! -"), (703, "É-é_A1A1 x" * 3000), (704, "A1,b2.C3")]
    items = [(f"q{i}", prose(12)) for i in range(12)] + [("none", None), ("odd", "É!é zzz"), ("nowhere", "zzz")]
    rows = spark.createDataFrame([(*d, "clash", 0) for d in docs], "doc_id long, text string, item_id string, score int").repartition(3)
    wanted = spark.createDataFrame(items, "item_id string, text string")
    found = ranked_search.search(rows, wanted, 10)
    assert {tuple(r) for r in found.collect()} == brute_force(docs, items, 10)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a"), (2, "c"), (3, "d")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "a"), (7, "c"), (None, "b")], "item_id long, text string")
    found = {(r.item_id, r["rank"], r.doc_id) for r in ranked_search.search(docs, items).collect()}
    assert found == {(7, 1, 2), (7, 2, 1), (7, 3, 1), (None, 1, 1), (None, 2, 1)}
    assert ranked_search.search(docs.where("false"), items).count() == 0
    assert ranked_search.search(docs, items.where("false")).count() == 0
