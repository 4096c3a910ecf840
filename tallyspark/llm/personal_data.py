"""Personal data in texts: plain patterns, and what labelers that vote learn to add to them.

Spans of four kinds are found by fixed patterns, and these always count. Candidates for more come from
looser patterns (numbers without a country prefix, addresses written out as "name at host dot com")
and from matches that fail a pattern's own check, such as a card number with a mistyped digit.

1. Labelers vote on every candidate and every sure span: its form (a pattern with its check), lists of known
   endings, issuers and prefixes, and the words before it. Each may say yes, no or nothing.
2. Expectation-maximisation estimates per kind how reliable each labeler is, from their agreement with each
   other and with the sure spans.
3. A logistic classifier learns the resulting probabilities from the votes and the shape of a span, for
   all kinds together, and decides on the candidates.

Everything that touches rows is a DataFrame expression. Only the counts of the different combinations of votes
and shapes reach the driver; their number doesn't depend on the data's size.

The patterns take time in proportion to a text's length, whatever it holds: no run of characters is tried from
each of its positions.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.llm.tables import kept, read

KINDS = ("email", "ip", "card", "phone")
LABELERS = 4
#: A candidate counts from this probability on.
LEAST_PROBABILITY = 0.9

_LOCAL, _LABEL = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"
_NO_WORD_BEFORE, _NO_WORD_AFTER = r"(?<![0-9A-Za-z+._-])", r"(?![0-9A-Za-z])"


class Pattern(NamedTuple):
    kind: str
    sure: bool
    needs: str
    regex: str


#: The first four find the spans that always count, if they pass the check of their kind. Only texts with
#: what a pattern ``needs`` are searched by it.
PATTERNS = (
    Pattern("email", True, "@", rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@{_LABEL}++(?:\.{_LABEL}++)++"),
    Pattern("ip", True, "[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    Pattern("card", True, "[0-9]", r"[0-9](?:[\x20-]?[0-9])++"),
    Pattern("phone", True, "[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]"),
    Pattern(
        "email", False, "dot",
        rf"(?<!{_LOCAL}){_LOCAL}{{1,64}}+ ?(?:\(at\)|\[at\]|\bat\b) ?{_LABEL}{{1,63}}+(?: ?(?:\(dot\)|\[dot\]|\bdot\b) ?{_LABEL}{{1,63}}+){{1,4}}",
    ),
    Pattern("ip", False, ":", rf"(?<![0-9A-Za-z:])[0-9A-Fa-f]{{1,4}}(?::[0-9A-Fa-f]{{1,4}}){{7}}(?![0-9A-Za-z:])"),
    Pattern("card", False, "[0-9]", rf"{_NO_WORD_BEFORE}[0-9]{{4}}(?:[./_\xA0][0-9]{{4}}){{3}}{_NO_WORD_AFTER}"),
    Pattern("phone", False, "[0-9]", rf"{_NO_WORD_BEFORE}(?:\([0-9]{{2,5}}\) ?|[0-9]{{2,5}}[ /-])[0-9]{{2,5}}(?:[ /-][0-9]{{2,5}}){{1,3}}{_NO_WORD_AFTER}"),
)

#: Common last parts of host names.
ENDINGS = ("com", "org", "net", "edu", "gov", "info", "io", "de", "at", "ch", "fr", "es", "it", "uk", "us", "eu")
#: Digits that card numbers of the large issuers start with.
ISSUERS = "^(4|5[1-5]|2[2-7]|3[47]|6011|65)"
#: Calling codes of North America, Europe and some large countries.
CALLING_CODES = r"^(1|7|20|27|3[0-469]|4[0-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])"
#: Addresses that belong to no single machine.
SHARED_ADDRESSES = r"^(0|10|127|255)\.|^192\.168\.|^169\.254\."
#: Words that announce a span of a kind, in English, French, German and Spanish.
CUES = {
    "email": ("mail", "contact", "kontakt", "courriel", "correo", "write to"),
    "ip": ("ip", "host", "server", "serveur", "servidor", "address", "login"),
    "card": ("card", "carte", "karte", "tarjeta", "visa", "mastercard", "payment"),
    "phone": ("phone", "tel", "call", "fax", "mobile", "handy", "appel", "llam", "anruf"),
}
#: Words before numbers that are none of these.
OTHER_NUMBERS = ("version", "isbn", "issn", "page", "section", "seite", "order", "invoice", "rev", "no.", "nr.", "§")


def _matches(docs: DataFrame) -> DataFrame:
    """Each row with an array of its matches; where one begins follows from the lengths before it."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", text.alias("text"))
    rows = rows.withColumns({f"has {needs}": F.col("text").rlike(needs) for needs in sorted({p.needs for p in PATTERNS})})
    found = {
        f"found_{i}": F.when(F.col(f"has {p.needs}"), F.regexp_extract_all("text", F.lit(p.regex), F.lit(0))).otherwise(F.array().cast("array<string>"))
        for i, p in enumerate(PATTERNS)
    }
    rows = rows.withColumns(found)
    rows = rows.withColumns({f"around_{i}": F.when(F.size(f"found_{i}") > 0, F.split("text", p.regex, -1)) for i, p in enumerate(PATTERNS)})

    def spans(i: int) -> Column:
        gaps = F.col(f"around_{i}")
        return F.transform(
            f"found_{i}",
            lambda match, at: F.struct(
                F.lit(i).alias("pattern"),
                at.alias("place"),
                match.alias("match"),
                F.char_length(F.get(gaps, at)).alias("gap"),
                F.lower(F.right(F.get(gaps, at), F.lit(40))).alias("before"),
                F.left(F.get(gaps, at + 1), F.lit(1)).alias("after"),
            ),
        )

    return rows.select("row", "doc_id", F.concat(*(spans(i) for i in range(len(PATTERNS)))).alias("matches"))


def _luhn(digits: Column) -> Column:
    """Whether a card number's check digit is right."""
    backwards = F.reverse(digits)
    single, doubled = F.regexp_replace(backwards, "(.).?", "$1"), F.regexp_replace(backwards, ".(.?)", "$1")
    values = F.split(F.concat(single, F.translate(doubled, "0123456789", "0246813579")), "")
    return F.aggregate(values, F.lit(0), lambda total, digit: total + digit.cast("int")) % 10 == 0


def _one_of_kind(**columns: Column) -> Column:
    """The column given for the span's kind."""
    first, *others = columns.items()
    chosen = F.when(F.col("kind") == first[0], first[1])
    for kind, column in others:
        chosen = chosen.when(F.col("kind") == kind, column)
    return chosen


def _vote(yes: Column, no: Column) -> Column:
    return F.when(no, -1).when(yes, 1).otherwise(0)


def _spans(matches: DataFrame) -> DataFrame:
    """A row for each match: where it is, whether it is sure, the labelers' ``votes`` and its ``shape``."""
    so_far = Window.partitionBy("row", "pattern").orderBy("place")
    found = matches.select("row", F.explode("matches").alias("m")).select("row", "m.*")
    found = found.withColumn("end", F.sum(F.col("gap") + F.char_length("match")).over(so_far))
    kinds, sure = F.array(*(F.lit(p.kind) for p in PATTERNS)), F.array(*(F.lit(p.sure) for p in PATTERNS))
    found = found.select(
        "row", "match", "before", "after", "end",
        (F.col("end") - F.char_length("match")).alias("start"),
        F.get(kinds, F.col("pattern")).alias("kind"),
        F.get(sure, F.col("pattern")).alias("strict"),
        F.regexp_replace("match", "[^0-9]", "").alias("digits"),
    )
    match, digits, before, count = F.col("match"), F.col("digits"), F.col("before"), F.char_length("digits")
    part = "0*+(?:|[1-9][0-9]?|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
    passes = _one_of_kind(
        email=F.lit(True),
        ip=~F.col("strict") | match.rlike(rf"^{part}(\.{part}){{3}}$"),
        card=F.when(count.between(12, 19), _luhn(digits)).otherwise(False),
        phone=count.between(9, 15),
    )
    # Short numbers are no candidates: they would be most of all matches.
    found = found.withColumn("passes", passes).where(F.col("passes") | (F.col("kind") == "ip") | (count >= 12))
    listed = _one_of_kind(
        email=F.lower(F.regexp_extract(match, "([A-Za-z0-9-]+)$", 1)).isin(*ENDINGS),
        ip=~match.rlike(SHARED_ADDRESSES),
        card=digits.rlike(ISSUERS),
        phone=~F.col("strict") | digits.rlike(CALLING_CODES),
    )
    cued = _one_of_kind(**{kind: before.rlike("|".join(words)) for kind, words in CUES.items()})
    other = before.rlike("(" + "|".join(OTHER_NUMBERS).replace(".", r"\.") + r")\W*$")
    glued = before.rlike(r"[\p{L}\p{N}_]$") | F.col("after").rlike(r"[\p{L}\p{N}_]")
    votes = [
        _vote(F.col("strict") & F.col("passes"), ~F.col("passes")),
        _vote(listed & (F.col("strict") | (F.col("kind") != "phone")), ~listed),
        _vote(cued, other),
        _vote(F.lit(False), glued),
    ]
    size = F.when(F.col("kind") == "email", 0).otherwise(F.least(F.floor(count / 4), F.lit(5))).cast("int")
    return found.select(
        "row", "kind", F.col("start").cast("long").alias("start"), F.col("end").cast("long").alias("end"),
        (F.col("strict") & F.col("passes")).alias("sure"), F.array(*votes).alias("votes"),
        F.struct(F.col("strict").alias("strict"), size.alias("size"), match.contains(" ").alias("spaced")).alias("shape"),
    )


def vote_probabilities(votes: np.ndarray, counts: np.ndarray, certain: np.ndarray, rounds: int = 100) -> np.ndarray:
    """The probability of each combination of votes (rows of -1, 0 and 1) to mean yes.

    Expectation-maximisation: the probabilities tell how often each labeler says yes to true and to
    false spans, and these shares tell the probabilities. A 0 is no evidence, and without any vote yes and no
    are equally likely. Combinations marked in ``certain`` mean yes in any case. Labelers count as better than
    chance from the start, which also decides which of the two groups is the true one.
    """
    better = np.array([[3.0, 1.0], [1.0, 3.0]]) * max(1.0, 0.002 * counts.sum())  # no and yes to false and true spans
    yes = np.where(certain, 1, 1 / (1 + np.exp(-2.0 * votes.sum(axis=1))))
    for _ in range(rounds):
        weights = np.stack([1 - yes, yes]) * counts
        logs = np.zeros((2, len(votes)))
        for column in votes.T:
            seen = np.stack([weights[:, column == v].sum(axis=1) for v in (-1, 1)], axis=1) + better
            logs += np.where(column == 0, 0, np.log(seen / seen.sum(axis=1, keepdims=True))[:, (column + 1) // 2])
        yes = np.where(certain, 1, 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500))))
    return yes


def _features(kind: str, votes: list[int], shape: Row) -> list[str]:
    return [kind, *(f"vote {i} {v}" for i, v in enumerate(votes)), *(f"{k} {str(v).lower()}" for k, v in shape.asDict().items())]


def learn_spans(spans: DataFrame) -> dict[str, float]:
    """The classifier's weight for each feature of a span (``""``: the constant)."""
    rows = sorted(spans.groupBy("kind", "votes", "shape").count().collect(), key=str)
    counts = np.array([r["count"] for r in rows], float)
    votes = np.array([r["votes"] for r in rows], int).reshape(len(rows), LABELERS)
    target = np.zeros(len(rows))
    for kind in KINDS:
        own = np.array([r["kind"] == kind for r in rows], bool)
        if own.any():
            target[own] = vote_probabilities(votes[own], counts[own], votes[own, 0] == 1)
    named = [["", *_features(r["kind"], r["votes"], r["shape"])] for r in rows]
    names = sorted({name for own in named for name in own})
    x = np.array([[name in own for name in names] for own in named], float).reshape(len(rows), len(names))
    weights = np.zeros(len(names))
    for _ in range(30):  # Newton's method; the penalty keeps weights of rare features small
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (counts * (target - p)) - weights
        curve = (x * (counts * p * (1 - p))[:, None]).T @ x + np.eye(len(names))
        weights = weights + np.clip(np.linalg.solve(curve, slope), -2, 2)
    return dict(zip(names, weights.tolist()))


def _probability(weights: dict[str, float]) -> Column:
    """The classifier as an expression over a span's columns."""
    total = F.lit(weights.get("", 0.0))
    value = lambda name, condition: F.when(condition, F.lit(weights[name])).otherwise(0.0)
    for name in weights:
        head, _, last = name.rpartition(" ")
        if name in KINDS:
            total += value(name, F.col("kind") == name)
        elif head.startswith("vote"):
            total += value(name, F.get("votes", F.lit(int(head[5:]))) == int(last))
        elif name:
            total += value(name, F.col(f"shape.{head}").cast("string") == last)
    return 1 / (1 + F.exp(-total))


def _apart(spans: DataFrame) -> DataFrame:
    """The sure spans, and those others that share no character with a sure one."""
    sure = lambda column: F.when(F.col("sure"), F.col(column))
    up_to, onwards = (
        Window.partitionBy("row").orderBy(order).rangeBetween(Window.unboundedPreceding, 0) for order in (F.asc("start"), F.desc("start"))
    )
    spans = spans.withColumn("reached", F.max(sure("end")).over(up_to)).withColumn("next", F.min(sure("start")).over(onwards))
    free = (F.coalesce("reached", F.lit(0)) <= F.col("start")) & F.coalesce(F.col("next") >= F.col("end"), F.lit(True))
    return spans.where(F.col("sure") | free).drop("reached", "next")


def _likely(spans: DataFrame) -> DataFrame:
    """The sure spans, and those likely ones that share no character with a likely one before them."""
    likely = spans.where(F.col("sure") | (F.col("probability") >= LEAST_PROBABILITY))
    before = Window.partitionBy("row", "sure").orderBy("start", "end", "kind").rowsBetween(Window.unboundedPreceding, -1)
    return likely.withColumn("reached", F.max("end").over(before)).where(
        F.col("sure") | (F.coalesce("reached", F.lit(0)) <= F.col("start"))
    )


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of each row of ``docs`` (``doc_id``, ``text``).

    ``spans`` is an array of ``start``, ``kind`` (its place in ``KINDS``), ``end``, ``sure`` and ``probability``, in this
    order; places count characters from 0, the end excluded. Texts that are null or empty have no spans.
    Rows that repeat an id, or have none, each get a row.
    """
    matches = kept(_matches(docs), "personal-matches")
    spans = kept(_apart(_spans(matches)), "personal-spans")
    found = _likely(spans.withColumn("probability", _probability(learn_spans(spans))))
    number = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int") - 1
    one = F.struct("start", number.alias("kind"), "end", "sure", "probability")
    listed = found.groupBy("row").agg(F.sort_array(F.collect_list(one)).alias("spans"))
    empty = F.array().cast(listed.schema["spans"].dataType)
    return matches.select("row", "doc_id").join(listed, "row", "left").select("doc_id", F.coalesce("spans", empty).alias("spans"))


def _listing(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, with commas between them."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document how many spans of each kind the plain patterns find, and a listing of all spans.

    ``base_sha256`` is the hash of the listing of the plain patterns' spans; ``n_added`` counts the others.
    """
    found = find_personal_data(read(spark, data_dir, "documents"))
    sure = F.filter("spans", lambda s: s["sure"])
    of_kind = F.transform(sure, lambda s: s["kind"])
    counts = [
        (F.size(sure) - F.size(F.array_remove(of_kind, i))).cast("long").alias(f"n_{kind}") for i, kind in enumerate(KINDS)
    ]
    return found.select(
        "doc_id", *counts, F.sha2(_listing(sure), 256).alias("base_sha256"), _listing(F.col("spans")).alias("spans"),
        (F.size("spans") - F.size(sure)).cast("long").alias("n_added"),
    )
