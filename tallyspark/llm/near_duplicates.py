"""Groups of near-duplicate documents, found by colliding MinHash signature coordinates.

A document's set holds its distinct word shingles. Two documents are linked if their sets'
Jaccard similarity reaches a percentage; groups are the connected components of the links.

1. Documents with equal sets form one class; only classes are compared.
2. A signature has some minima as coordinates. A linked pair agrees in a number of them that
   ``signature_size`` derives from the percentage; a pair exactly at the threshold misses it with a
   probability of at most ``MISS``.
3. Each class is posted under its coordinate values, rarest first. Values that no other class has
   are skipped, classes left with fewer shared values than that have no partner, and of the
   others only the prefix that a partner can't miss entirely is posted.
4. Within a posting list every class meets one hub, the class with the most shared values. Only
   where classes of a list still lie in different groups are further pairs made, and only if the
   words that nobody else has leave room for the required similarity.
5. Every link is confirmed on the full sets.

No step emits all pairs of a group, and no group meets in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm import texts
from tallyspark.llm.components import connected_components
from tallyspark.llm.tables import kept, read


#: The highest probability that a linked pair is missed.
MISS = 1e-6


def signature_size(percent: int) -> tuple[int, int]:
    """Coordinates of a signature, and how many of them a linked pair has in common at least."""
    n, p = 32 if percent >= 85 else 40, percent / 100
    matches, missed = 0, (1 - p) ** n
    while missed <= MISS and matches < n:
        matches += 1
        missed += comb(n, matches) * p**matches * (1 - p) ** (n - matches)
    if not matches:
        raise ValueError(f"signatures can't find pairs with a similarity of only {percent} %")
    return n, matches


def _multipliers(n: int) -> np.ndarray:
    return texts.mix(np.arange(1, n + 1, dtype=np.uint64)) | np.uint64(1)


def _sets(column: pa.Array, words: int) -> Iterator[tuple[np.ndarray, np.ndarray, list[bytes]]]:
    """Per block: distinct shingle hashes, where each text's begin, and a 128-bit name per set."""
    for block in texts.blocks(column):
        hashes, offsets = texts.distinct(*texts.shingles(texts.words(block), words))
        halves = [
            texts.per_text(np.add, texts.mix(hashes ^ np.uint64(salt)), offsets, 0) for salt in (1, 2)
        ]
        names = np.stack(halves, axis=1).astype(">u8").tobytes()
        yield hashes, offsets, [names[i : i + 16] for i in range(0, len(names), 16)]


def _signatures(words: int, coordinates: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = _multipliers(coordinates)
        for batch in batches:
            first = 0
            for hashes, offsets, names in _sets(batch.column("text"), words):
                n = len(names)
                minima = np.empty((n, coordinates), np.int64)
                for i, factor in enumerate(factors):
                    values = (hashes * factor) >> np.uint64(32)
                    least = texts.per_text(np.minimum, values, offsets, 0).astype(np.int64)
                    minima[:, i] = least | (i << 32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(first, n),
                        pa.array(np.diff(offsets)),
                        pa.array(names, pa.binary()),
                        texts.lists(minima.ravel(), np.arange(n + 1) * coordinates),
                    ],
                    ["doc_id", "n_shingles", "node", "signature"],
                )
                first += n

    return run


def _full_sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for hashes, offsets, names in _sets(batch.column("text"), words):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names, pa.binary()), texts.lists(hashes.view(np.int64), offsets)],
                    ["node", "shingles"],
                )

    return run


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """For each document (``doc_id``, ``text``) its near-duplicate group.

    Returns ``doc_id``, ``n_shingles`` (the size of its set), ``component_id`` (the smallest
    ``doc_id`` of its group) and ``kept`` (whether it is that document). A text with fewer than
    ``words`` words has its whole word sequence as its set; a text that is null or has no words
    has an empty set and forms a group of its own. Rows that repeat a ``doc_id`` each get a row.
    A row whose ``doc_id`` is null takes part and is never kept; its ``component_id`` is null if
    its group has no document with an id.
    """
    coordinates, matches = signature_size(percent)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = kept(
        docs.mapInArrow(
            _signatures(words, coordinates),
            "doc_id long, n_shingles long, node binary, signature array<long>",
        ),
        "signatures",
    )
    full = rows.where("n_shingles > 0")
    classes = full.groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"), F.first("signature").alias("signature")
    )
    postings = kept(_prefix_postings(classes, coordinates, matches), "postings")
    sets = kept(_candidate_sets(docs, classes, postings, words), "sets")
    linked = _links(postings, sets, matches, percent)
    groups = kept(
        classes.select("node", "doc_id")
        .join(connected_components(linked), "node", "left")
        .withColumn("component", F.coalesce("component", "node")),
        "groups",
    )
    least = groups.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = groups.join(least, "component").select("node", "component_id")
    return (
        full.join(named, "node")
        .select("doc_id", "n_shingles", "component_id")
        .unionByName(rows.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))
    )


def _prefix_postings(classes: DataFrame, coordinates: int, matches: int) -> DataFrame:
    """``value``, ``node``, ``n`` and ``shared`` (how many of its values other classes have)."""
    values = classes.select("node", "n", F.explode("signature").alias("value"))
    common = values.groupBy("value").agg(F.count("*").alias("frequency")).where("frequency > 1")
    return (
        values.join(common, "value")
        .groupBy("node", "n")
        .agg(F.sort_array(F.collect_list(F.struct("frequency", "value"))).alias("values"))
        .withColumn("shared", F.size("values"))
        .where(F.col("shared") >= matches)
        .select("node", "n", "shared", F.explode(F.slice("values", 1, F.col("shared") - (matches - 1))).alias("v"))
        .select("v.value", "node", "n", "shared")
    )


def _candidate_sets(docs: DataFrame, classes: DataFrame, postings: DataFrame, words: int) -> DataFrame:
    """The full set and signature of each posted class, from one of its documents."""
    wanted = classes.join(postings.select("node").distinct(), "node")
    ids = wanted.select(F.col("doc_id").alias("id"))
    found = docs.join(ids, F.col("doc_id").eqNullSafe(F.col("id")), "left_semi").select("text")
    shingles = found.mapInArrow(_full_sets(words), "node binary, shingles array<long>")
    one = shingles.groupBy("node").agg(F.first("shingles").alias("shingles"))
    return wanted.select("node", "n", "signature").join(one, "node")


def _confirmed(pairs: DataFrame, sets: DataFrame, matches: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose signatures agree often enough and whose sets are similar."""
    side = lambda name: sets.select(
        F.col("node").alias(name), F.struct("n", "signature", "shingles").alias(f"set_{name}")
    )
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    return both.where(_similar(F.col("set_a"), F.col("set_b"), matches, percent)).select("a", "b")


def _similar(a: Column, b: Column, matches: int, percent: int) -> Column:
    """Whether two signatures agree often enough, and then whether the full sets are similar."""
    common = F.size(F.array_intersect(a["shingles"], b["shingles"]))
    return (F.size(F.array_intersect(a["signature"], b["signature"])) >= matches) & (
        common * 100 >= (a["n"] + b["n"] - common) * percent
    )


def _links(postings: DataFrame, sets: DataFrame, matches: int, percent: int) -> DataFrame:
    """Confirmed links that connect the same groups as all links do."""
    hubs = postings.groupBy("value").agg(F.max(F.struct("shared", "node")).alias("hub"))
    to_hub = (
        postings.join(hubs, "value")
        .select(F.col("node").alias("a"), F.col("hub.node").alias("b"))
        .where("a != b")
        .distinct()
    )
    first = kept(_confirmed(to_hub, sets, matches, percent), "hub-links")
    labels = connected_components(first)
    placed = postings.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = (
        placed.groupBy("value")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"))
        .where("low != high")
    )
    open_lists = kept(placed.join(mixed.select("value"), "value"), "open-lists")
    # Words that only one class has bound its similarity to any other: a partner holds at most
    # n - alone of its shingles.
    members = open_lists.select("node").distinct()
    alone = (
        sets.join(members, "node")
        .select("node", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), F.count("*").alias("holders"))
        .where("holders = 1")
        .groupBy("node")
        .agg(F.count("*").alias("alone"))
    )
    live = open_lists.join(alone, "node", "left").withColumn("common", F.col("n") - F.coalesce("alone", F.lit(0)))
    room = lambda common, n, other: common * (100 + percent) >= (n + other) * percent
    least = live.groupBy("value").agg(F.min("n").alias("least"))
    live = live.join(least, "value").where(room(F.col("common"), F.col("n"), F.greatest("least", F.col("common"))))
    values = live.groupBy("node").agg(F.collect_set("value").alias("values"))
    whole = values.join(sets, "node").select("node", F.struct("n", "values", "signature", "shingles").alias("set"))
    live = kept(live.select("value", "node", "component", "n", "common").join(whole, "node"), "live-postings")
    a, b = live.alias("a"), live.alias("b")
    # Two classes meet in the first list they share; the join returns confirmed links only.
    rest = a.join(
        b,
        (F.col("a.value") == F.col("b.value"))
        & (F.col("a.node") < F.col("b.node"))
        & (F.col("a.component") != F.col("b.component"))
        & room(F.least("a.common", "b.common"), F.col("a.n"), F.col("b.n"))
        & (F.array_min(F.array_intersect("a.set.values", "b.set.values")) == F.col("a.value"))
        & _similar(F.col("a.set"), F.col("b.set"), matches, percent),
    ).select(F.col("a.node").alias("a"), F.col("b.node").alias("b"))
    return first.unionByName(kept(rest, "rest-links"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents by three-word shingles at a similarity of 0.85."""
    return near_duplicate_groups(read(spark, data_dir, "documents"), words=3, percent=85)


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents without those whose group keeps another one; repeated rows go as well.

    Documents without an id stay. Columns are unchanged.
    """
    groups = near_duplicate_groups(docs)
    gone = groups.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.bool_or("kept").alias("any")).where("NOT any")
    return docs.join(gone.select("doc_id"), "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(*(f"`{c}`" for c in docs.columns))
