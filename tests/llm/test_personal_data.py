"""Personal data: the plain patterns against Python's own matcher, and what the labelers add. All data is made up."""

import hashlib
import random
import re

import numpy as np

from tallyspark.llm import personal_data

BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
draw = random.Random(8)


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d // 10 + d % 10 for d in doubled) % 10 == 0


def passes(kind, match):
    digits = re.sub("[^0-9]", "", match)
    return {
        "email": True,
        "ip": kind == "ip" and all(int(part) <= 255 for part in match.split(".")),
        "card": 12 <= len(digits) <= 19 and luhn(digits),
        "phone": 9 <= len(digits) <= 15,
    }[kind]


def plain_spans(text):
    found = [
        (m.start(), i, m.end())
        for i, (kind, pattern) in enumerate(BASE.items())
        for m in re.finditer(pattern, text or "")
        if passes(kind, m.group())
    ]
    return [f"{list(BASE)[i]}:{start}:{end}" for start, i, end in sorted(found)]


def card():
    start = "4" + "".join(draw.choices("0123456789", k=14))
    return next(start + d for d in "0123456789" if luhn(start + d))


def fragments():
    alphabet = "0123456789 ....--++@@()ab_é😀"
    pieces = ["a.b@c.de", "x@y.z_d@e.f", "1.2.3.4", "300.1.2.3.4.5", "+49 (30) 1234567", card(), "4111-1111 1111-1111", "+1 555"]
    return "".join(draw.choice([draw.choice(pieces), "".join(draw.choices(alphabet, k=6))]) for _ in range(12))


def test_plain_spans_equal_pythons(spark, tmp_path):
    texts = [fragments() for _ in range(1500)] + [None, "", "0" * 30_000, "1 " * 30_000, "a" * 20_000, "1.2.3.4 " * 3000, "a@" * 20_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows.repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    for r in personal_data.document_personal_data(spark, str(tmp_path)).collect():
        expected = plain_spans(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest(), texts[r.doc_id]
        assert [r[f"n_{kind}"] for kind in BASE] == [sum(s.startswith(kind) for s in expected) for kind in BASE]
        listed = [s for s in r.spans.split(",") if s]
        assert set(expected) <= set(listed) and len(listed) == len(expected) + r.n_added


def test_labelers_add_what_the_patterns_miss(spark):
    number = lambda n: "".join(draw.choices("123456789", k=n))
    national = lambda: f"({number(3)}) {number(3)}-{number(4)}"
    texts = [f"words and words, call +1 {national()} soon" for _ in range(150)]
    texts += [f"words, phone {national()} soon" for _ in range(40)]
    texts += [f"as in version {number(3)} {number(3)} {number(4)} of it" for _ in range(60)]
    texts += ["nothing here at all", "mail name at host dot com"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.spans for r in personal_data.find_personal_data(rows).collect()}
    text_of = lambda i: [texts[i][s.start : s.end] for s in found[i]]
    assert all([s.sure for s in found[i]] == [True] for i in range(150))
    assert all(text_of(i) == [texts[i][13:27]] and not found[i][0].sure for i in range(150, 190))
    assert not any(found[i] for i in range(190, 251))


def test_reliabilities_follow_from_agreement():
    drawn = np.random.default_rng(6)
    truth = drawn.random(4000) < 0.4
    votes = np.stack([np.where(drawn.random(4000) < right, truth, ~truth) * 2 - 1 for right in (0.95, 0.9, 0.85, 0.5)], axis=1)
    found = personal_data.vote_probabilities(votes, np.ones(4000), np.zeros(4000, bool)) > 0.5
    alone = votes[:, 2] > 0
    assert np.mean(found == truth) > 0.94 > np.mean(alone == truth)


def test_rows_without_text_or_id(spark):
    rows = spark.createDataFrame([(1, None), (1, "a@b.c"), (None, "a@b.c")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, len(r.spans)) for r in personal_data.find_personal_data(rows).collect()) == [(0, 1), (1, 0), (1, 1)]
    assert personal_data.find_personal_data(rows.where("false")).count() == 0
