"""Ranked lexical search: bundles of partial scores pass through the owners of the terms.

The index is partitioned by term. Each owner holds the posting lists of some terms, and all owners hold
about as many postings. A search item's bundle carries the scores it has gathered so far, for those
documents only that have any, from one owner to the next; each adds what its own terms contribute.
After the last owner the best documents are selected.

The rarest terms come first, since they contribute most. What the owners still to come can add to a
document has an upper bound, so a document leaves the bundle as soon as enough others are certain to
beat it. No document that belongs in the result is lost.

Documents are numbered within shards of bounded size, and a bundle has one part for each shard. More documents
make more shards, not larger groups. All scores are whole numbers. Terms are told apart by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tallyspark.llm import texts
from tallyspark.llm.tables import kept, read

OWNERS = 4
#: Documents of a shard at most, and search items answered in one pass over the documents, about.
SHARD, PASS_ITEMS = 10_000, 1000
#: A document's length changes its scores by this part, in percent.
LENGTH_SHARE = 50

_BETWEEN = np.ones(256, bool)
_BETWEEN[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False

# A row holds a term's postings in a shard, or, with the term -1, describes the shard's documents.
INDEX = (
    "shard long, term int, documents long, words long, places array<int>, counts array<int>, "
    "ids array<long>, lengths array<long>, peaks array<int>"
)
BUNDLES = "shard long, item int, places array<int>, scores array<long>"


class Terms(NamedTuple):
    """The weight and the owner of each term, and what a score needs to know of all documents."""

    weights: np.ndarray
    owners: np.ndarray
    documents: int
    words: int


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in texts.blocks(batch.column("text")):
            found = texts.words(block, _BETWEEN)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(block.first, block.last - block.first), texts.lists(found.hashes.view(np.int64), found.offsets)],
                ["item_id", "terms"],
            )


def _index(vocabulary: np.ndarray) -> Callable:
    """Posting lists of the vocabulary's terms, a shard at a time."""

    def rows(shard: int, ids: list, lengths: list, postings: list) -> pa.RecordBatch:
        terms, places, counts = (np.concatenate(x) for x in zip(*postings))
        lengths = np.concatenate(lengths)
        peaks = np.zeros(len(lengths), np.int64)
        np.maximum.at(peaks, places, counts)
        order = np.argsort(terms, kind="stable")
        own, firsts = np.unique(terms[order], return_index=True)
        offsets = np.concatenate([firsts, [len(terms)]])
        lists = lambda values, kind: pa.concat_arrays([texts.lists(values[order].astype(kind), offsets), pa.nulls(1, pa.list_(pa.from_numpy_dtype(kind)))])
        only = lambda values, kind: pa.array([None] * len(own) + [values], pa.list_(kind))
        return pa.RecordBatch.from_arrays(
            [
                pa.array(np.full(len(own) + 1, shard)),
                pa.array(np.append(own, -1).astype(np.int32)),
                pa.array(np.append(np.diff(offsets), (lengths > 0).sum())),
                pa.array(np.append(np.zeros(len(own), np.int64), lengths.sum())),
                lists(places, np.int32),
                lists(counts, np.int32),
                only(pa.concat_arrays(ids), pa.int64()),
                only(lengths, pa.int64()),
                only(peaks, pa.int32()),
            ],
            ["shard", "term", "documents", "words", "places", "counts", "ids", "lengths", "peaks"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, first, ids, lengths, postings = TaskContext.get().partitionId() << 32, 0, [], [], []
        for batch in batches:
            for block in texts.blocks(batch.column("text"), most=SHARD):
                n = block.last - block.first
                if first + n > SHARD:
                    yield rows(shard, ids, lengths, postings)
                    shard, first, ids, lengths, postings = shard + 1, 0, [], [], []
                found = texts.words(block, _BETWEEN)
                sizes = np.diff(found.offsets)
                term = np.minimum(np.searchsorted(vocabulary, found.hashes), max(len(vocabulary) - 1, 0))
                known = vocabulary[term] == found.hashes if len(vocabulary) else np.zeros(len(term), bool)
                pairs, counts = np.unique(np.repeat(np.arange(n), sizes)[known] + term[known] * n, return_counts=True)
                postings.append((pairs // n, pairs % n + first, counts))
                ids.append(batch.column("doc_id").slice(block.first, n))
                lengths.append(sizes)
                first += n
        if first:
            yield rows(shard, ids, lengths, postings)

    return run


def _factor(counts: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """What an occurrence count contributes for each unit of the term's weight."""
    return (1_000_000_000 * counts) // np.maximum(1000 * counts + 20 * norms, 1)


def _own(items: list[np.ndarray], terms: Terms, owner: int) -> list[list[tuple[int, int]]]:
    return [[(int(t), int(terms.weights[t])) for t in item if terms.owners[t] == owner and terms.weights[t]] for item in items]


def _visit(items: list[np.ndarray], terms: Terms, owner: int, k: int) -> Callable:
    """An owner's work on a shard: adds its terms' contributions to the scores of the items' bundles."""
    own, last = _own(items, terms, owner), owner == OWNERS - 1
    to_come = [int(terms.weights[item[terms.owners[item] > owner]].sum()) for item in items]
    documents, words = terms.documents, terms.words

    def run(bundles: pa.Table, postings: pa.Table) -> pa.Table:
        row = {term: at for at, term in enumerate(postings.column("term").to_pylist())}
        values = lambda name, at: postings.column(name)[at].values.to_numpy(zero_copy_only=False)
        about = row.pop(-1)
        ids = postings.column("ids")[about].values
        norms = 100 - LENGTH_SHARE + (LENGTH_SHARE * values("lengths", about) * documents) // max(words, 1)
        named = ids.is_valid().to_numpy(zero_copy_only=False)
        highest = _factor(values("peaks", about).astype(np.int64), norms)
        places = {term: values("places", at) for term, at in row.items()}
        factors = {term: _factor(values("counts", at).astype(np.int64), norms[places[term]]) for term, at in row.items()}
        carried = {item: i for i, item in enumerate(bundles.column("item").to_pylist())}
        out = []
        for item, mine in enumerate(own):
            scores = np.zeros(len(norms), np.int64)
            if item in carried:
                scores[bundles.column("places")[carried[item]].values.to_numpy()] = bundles.column("scores")[carried[item]].values.to_numpy()
            for term, weight in mine:
                if term in places:
                    scores[places[term]] += weight * factors[term]
            scores[~named] = 0
            sure = np.partition(scores, -k)[-k] if len(scores) > k else 0
            left = np.flatnonzero((scores > 0) & (scores + to_come[item] * highest >= sure))
            if len(left):
                out.append((item, left, scores[left]))
        sizes = [len(left) for _, left, _ in out]
        left = np.concatenate([np.zeros(0, np.int64), *(x for _, x, _ in out)])
        scores = np.concatenate([np.zeros(0, np.int64), *(x for _, _, x in out)])
        found = np.array([item for item, _, _ in out], np.int32)
        if last:
            return pa.table({"item": np.repeat(found, sizes), "doc_id": ids.take(pa.array(left)), "score": scores})
        offsets = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        shard = np.full(len(out), postings.column("shard")[0].as_py())
        return pa.table({"shard": shard, "item": found, "places": texts.lists(left.astype(np.int32), offsets), "scores": texts.lists(scores, offsets)})

    return run


def _terms(index: DataFrame, size: int) -> Terms:
    """Weights by document frequency, and owners with about as many postings each, the rarest terms first."""
    found = index.groupBy("term").agg(F.sum("documents").alias("documents"), F.sum("words").alias("words")).collect()
    whole = next((r for r in found if r["term"] == -1), None)
    documents = whole["documents"] if whole else 0
    frequency = np.zeros(size, np.int64)
    for r in found:
        if r["term"] >= 0:
            frequency[r["term"]] = r["documents"]
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * int(n) + 1))) if n else 0 for n in frequency]
    order = np.argsort(frequency, kind="stable")
    middle = np.cumsum(frequency[order]) - frequency[order] / 2
    owners = np.zeros(size, np.int64)
    owners[order] = np.minimum(OWNERS * middle / max(frequency.sum(), 1), OWNERS - 1)
    return Terms(np.array(weights, np.int64), owners, documents, whole["words"] if whole else 0)


def _pass(docs: DataFrame, wanted: DataFrame, k: int) -> DataFrame:
    """The best documents of one block of items, whose terms fit into memory."""
    spark = docs.sparkSession
    rows = wanted.collect()
    hashes = [np.unique(np.array(r["terms"], np.int64).view(np.uint64)) for r in rows]
    vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *hashes]))
    items = [np.searchsorted(vocabulary, own) for own in hashes]
    index = kept(docs.mapInArrow(_index(vocabulary), INDEX), "postings")
    terms = _terms(index, len(vocabulary))
    owners = spark.createDataFrame([(i, int(owner)) for i, owner in enumerate(terms.owners)], "term int, owner int")
    owned = index.join(F.broadcast(owners), "term", "left").drop("documents", "words")
    bundles = spark.createDataFrame([], BUNDLES)
    for owner in range(OWNERS):
        postings = owned.where((F.col("owner") == owner) | (F.col("term") == -1)).drop("owner")
        schema = BUNDLES if owner < OWNERS - 1 else "item int, doc_id long, score long"
        bundles = bundles.groupBy("shard").cogroup(postings.groupBy("shard")).applyInArrow(_visit(items, terms, owner, k), schema)
    best = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ranked = bundles.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    names = spark.createDataFrame(
        [(i, r["item_id"]) for i, r in enumerate(rows)],
        StructType([StructField("item", ranked.schema["item"].dataType), wanted.schema["item_id"]]),
    )
    return ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """Each item's ``k`` best documents with a score above 0, equal scores by ``doc_id``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``. Returns ``item_id``,
    ``rank`` from 1, ``doc_id`` and ``score``. Rows that repeat an ``item_id`` make one item with the terms of all;
    rows of ``docs`` that repeat a ``doc_id`` are ranked each on its own. Documents without an id
    count in the frequencies but are not returned. Texts without any term, null ones included, match nothing.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    kind = items.schema["item_id"].dataType.simpleString()
    parts = items.select("item_id", F.col("text").cast("string").alias("text")).mapInArrow(_item_terms, f"item_id {kind}, terms array<long>")
    wanted = kept(
        parts.groupBy("item_id").agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms")).where(F.size("terms") > 0),
        "search-items",
    )
    passes = wanted.count() // PASS_ITEMS + 1
    block = F.pmod(F.xxhash64("item_id"), F.lit(passes))
    found = [_pass(docs, wanted.where(block == i), k) for i in range(passes)]
    if passes > 1:
        found = [kept(part, "ranked") for part in found]
    result = found[0]
    for part in found[1:]:
        result = result.unionByName(part)
    return result


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return search(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
