"""Removing passages that also occur in an earlier document, by sorting suffixes to a fixed depth.

Two suffixes that agree in their first ``width`` units (bytes or words) start the same window; a
window that also starts in a document with a smaller id is removed. Sorting goes digit by digit, the
most significant first, and a group with a single document needs no further digit:

1. The first digit of a window is its lowest-hashed stretch of ``STRETCH`` units, which windows next
   to each other mostly share, so one entry stands for about ``width / 3`` windows. Entries are
   dealt into buckets by this digit and sorted within.
2. The second digit is all the text that an entry's windows cover. Entries that agree in it share all
   their windows; the smallest id keeps them, the others lose them.
3. Where the remaining entries differ, at the edges of repeated passages, a window that two documents share must
   agree on at least half of its remaining text on one side of the stretch. Entries for which that
   holds are left, and their windows are compared whole.

Equal entries of one batch are reduced to the smallest document before they are dealt out, so a
passage found everywhere adds one entry per batch. Digits are hashes of 64 bits. The text on either
side of a stretch has only 16, since whole windows are compared after it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm import texts
from tallyspark.llm.tables import free_shuffles, kept, read

STRETCH = 12
#: Text bytes per bucket of entries, about; there are never fewer than ``LEAST_BUCKETS``.
BUCKET_BYTES, LEAST_BUCKETS = 1 << 24, 256

_ENTRIES = (
    "bucket int, digits array<long>, covers array<long>, sides array<int>, docs array<long>,"
    " places array<long>, found_docs array<long>, found_places array<long>"
)
#: A place packs where the first of an entry's windows starts, and how many follow it. In between,
#: until entries are sorted, it also has the distance to the entry's stretch.
_COUNT_BITS = 12


def _units(block: texts.Block, by_word: bool) -> tuple[np.ndarray, np.ndarray]:
    """The symbols of a block's texts, and the index of each text's first."""
    if by_word:
        found = texts.words(block)
        return found.hashes, found.offsets
    return texts.byte_symbols(block.data), block.offsets


def _entries(symbols: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """Digit, cover, sides, text index and place of each entry of a block."""
    stretches = width - STRETCH + 1
    n = len(symbols) - width + 1
    if n <= 0:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    spans = texts.Spans(symbols)
    at = np.arange(len(symbols) - STRETCH + 1)
    digits = spans.hash(at, at + STRETCH)
    mask = np.uint64((1 << 24) - 1)
    lowest = (digits & ~mask) | (at.astype(np.uint64) & mask)
    size = 1
    while size * 2 <= stretches:
        lowest = np.minimum(lowest[:-size], lowest[size:])
        size *= 2
    if size < stretches:
        lowest = np.minimum(lowest[: n], lowest[stretches - size :][:n])
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    valid = np.flatnonzero(owner[:n] == owner[width - 1 :])
    if not len(valid):
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    low = (lowest[valid] & mask).astype(np.int64)
    chosen = valid + ((low - valid) & int(mask))
    new = np.flatnonzero(np.concatenate([[True], chosen[1:] != chosen[:-1]]))
    first = valid[new]
    more = np.diff(np.append(new, len(valid))) - 1
    at = chosen[new]
    text = owner[first]
    half = stretches // 2
    before = spans.hash(np.maximum(at - half, offsets[text]), at)
    after = spans.hash(at + STRETCH, np.minimum(at + STRETCH + half, offsets[text + 1]))
    covers = spans.hash(first, first + more + width)
    sides = before >> np.uint64(48) << np.uint64(16) | after >> np.uint64(48)
    place = (first - offsets[text] << _COUNT_BITS | at - first) << _COUNT_BITS | more
    return digits[at], covers, sides, text, place


def _deal(buckets: int, width: int, by_word: bool) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            parts = []
            for block in texts.blocks(batch.column("text")):
                digits, covers, sides, owner, place = _entries(*_units(block, by_word), width)
                digits, covers, sides = digits.astype(np.uint64), covers.astype(np.uint64), sides.astype(np.uint32)
                parts.append((digits, covers, sides, ids[block.first + owner], place))
            if not parts:
                continue
            digits, covers, sides, docs, places = (np.concatenate(p) for p in zip(*parts))
            bucket = (digits >> np.uint64(32)) % np.uint64(buckets)
            order = np.lexsort((docs, covers, digits, bucket))
            bucket, digits, covers, sides, docs, places = (
                x[order] for x in (bucket, digits, covers, sides, docs, places)
            )
            if not len(digits):
                continue
            new = np.ones(len(digits), bool)
            new[1:] = (digits[1:] != digits[:-1]) | (covers[1:] != covers[:-1])
            smallest = docs[new][np.cumsum(new) - 1]
            later = docs > smallest
            keys = np.unique(bucket)
            columns = [pa.array(keys.astype(np.int32))]
            for values, chosen in (
                (digits.view(np.int64), ~later),
                (covers.view(np.int64), ~later),
                (sides.view(np.int32), ~later),
                (docs, ~later),
                (places, ~later),
                (docs, later),
                (places, later),
            ):
                edges = np.append(np.searchsorted(bucket[chosen], keys), chosen.sum())
                columns.append(texts.lists(values[chosen], edges))
            yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in _ENTRIES.split(", ")])

    return run


def _in_several(keys: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Whether more than one document has the entry's key."""
    order = np.lexsort((docs, keys))
    keys, docs = keys[order], docs[order]
    edges = np.append(np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)]), len(keys))
    several = docs[edges[:-1]] < docs[edges[1:] - 1]
    out = np.empty(len(keys), bool)
    out[order] = np.repeat(several, np.diff(edges))
    return out


def _sort_bucket(table: pa.Table, half: int) -> pa.Table:
    """Places found to repeat an earlier document (``digit`` null), and those still to compare."""
    flat = lambda name: table[name].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    names = ("digits", "covers", "sides", "docs", "places")
    digits, covers, sides, docs, places = (flat(c) for c in names)
    order = np.lexsort((docs, covers, digits))
    digits, covers, sides, docs, places = (x[order] for x in (digits, covers, sides, docs, places))
    new_group = np.append(True, digits[1:] != digits[:-1])[: len(digits)]
    new = new_group | np.append(True, covers[1:] != covers[:-1])[: len(digits)]
    done = docs > docs[new][np.cumsum(new) - 1]
    # Of equal entries the smallest document stands for all; it may share windows with other entries.
    rest = np.flatnonzero(~done)
    group = np.cumsum(new_group)[rest] << 16
    before = _in_several(group | sides[rest] >> 16 & 0xFFFF, docs[rest])
    after = _in_several(group | sides[rest] & 0xFFFF, docs[rest])
    rest, before, after = (x[before | after] for x in (rest, before, after))
    # Windows with less than half of their other text on the shared side can't be shared.
    first, to_stretch, more = _unpack(places[rest])
    start = np.where(before, first, np.maximum(first, first + to_stretch - half))
    end = np.where(after, first + more, np.minimum(first + more, first + to_stretch - half))
    rest, start, end = (x[start <= end] for x in (rest, start, end))
    first, _, more = _unpack(np.concatenate([flat("found_places"), places[done]]))
    return pa.table(
        {
            "doc_id": np.concatenate([flat("found_docs"), docs[done], docs[rest]]),
            "place": np.concatenate([first << _COUNT_BITS | more, start << _COUNT_BITS | end - start]),
            "open": np.arange(len(first) + len(rest)) >= len(first),
        }
    )


def _unpack(places: np.ndarray) -> tuple[np.ndarray, ...]:
    mask = (1 << _COUNT_BITS) - 1
    return places >> 2 * _COUNT_BITS, places >> _COUNT_BITS & mask, places & mask


def _windows(width: int, by_word: bool) -> Callable:
    """Every window of the open places: its hash, document and start."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            places = batch.column("places")
            for block in texts.blocks(batch.column("text")):
                symbols, offsets = _units(block, by_word)
                own = places.slice(block.first, block.last - block.first)
                counts = own.value_lengths().to_numpy()
                flat = own.flatten().to_numpy()
                owner = np.repeat(np.arange(len(counts)), counts)
                first, more = flat >> _COUNT_BITS, flat & ((1 << _COUNT_BITS) - 1)
                sizes = more + 1
                starts = np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                owner = np.repeat(owner, sizes)
                at = starts + offsets[owner]
                hashes = texts.Spans(symbols).hash(at, at + width)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes.view(np.int64)), pa.array(ids[block.first + owner]), pa.array(starts)],
                    ["window", "doc_id", "start"],
                )

    return run


_NAMED = "doc_id IS NOT NULL AND text IS NOT NULL"


def repeated_places(docs: DataFrame, width: int = 50, by_word: bool = False) -> DataFrame:
    """For each document with repeated windows (``doc_id``), its ``places``.

    A place is ``start * 4096 + n``: the windows starting at unit ``start`` and the ``n`` units after
    it also start in a document with a smaller id. Rows without an id or text take no part; rows that
    repeat an id must repeat its text.
    """
    docs = docs.select("doc_id", "text").where(_NAMED)
    size = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    buckets = max(LEAST_BUCKETS, size // BUCKET_BYTES)
    half = (width - STRETCH + 1) // 2
    places = kept(
        docs.mapInArrow(_deal(buckets, width, by_word), _ENTRIES)
        .groupBy("bucket")
        .applyInArrow(lambda table: _sort_bucket(table, half), "doc_id long, place long, open boolean"),
        "places",
    )
    free_shuffles(docs.sparkSession)
    unsure = places.where("open").groupBy("doc_id").agg(F.collect_set("place").alias("places"))
    windows = docs.join(unsure, "doc_id").mapInArrow(
        _windows(width, by_word), "window long, doc_id long, start long"
    )
    smallest = windows.groupBy("window").agg(F.min("doc_id").alias("smallest"))
    late = windows.join(smallest, "window").where("doc_id > smallest")
    return (
        places.where("NOT open")
        .select("doc_id", "place")
        .unionByName(late.select("doc_id", F.shiftleft("start", _COUNT_BITS).alias("place")))
        .groupBy("doc_id")
        .agg(F.collect_set("place").alias("places"))
    )


def _removed(block: texts.Block, places: pa.Array, width: int, by_word: bool) -> np.ndarray:
    """Which bytes of a block the repeated windows cover."""
    own = places.slice(block.first, block.last - block.first)
    counts = own.value_lengths().fill_null(0).to_numpy()
    flat = own.flatten().to_numpy()
    owner = np.repeat(np.arange(len(counts)), counts)
    first = flat >> _COUNT_BITS
    last = first + (flat & ((1 << _COUNT_BITS) - 1)) + width - 1
    if by_word:
        found = texts.words(block)
        first, last = found.starts[found.offsets[owner] + first], found.ends[found.offsets[owner] + last]
    else:
        first, last = first + block.offsets[owner], last + 1 + block.offsets[owner]
    change = np.zeros(len(block.data) + 1, np.int64)
    np.add.at(change, first, 1)
    np.add.at(change, last, -1)
    return np.cumsum(change[:-1]) > 0


def _digests(width: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in texts.blocks(batch.column("text")):
                gone = _removed(block, batch.column("places"), width, by_word=False)
                rows = []
                for a, b in zip(block.offsets[:-1], block.offsets[1:]):
                    own = gone[a:b]
                    runs = int(own[:1].sum() + (own[1:] & ~own[:-1]).sum())
                    rows.append((b - a, own.sum(), runs, hashlib.sha256(block.data[a:b][~own]).hexdigest()))
                sizes, removed, runs, digests = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(block.first, len(rows)),
                        pa.array(sizes, pa.int64()),
                        pa.array(removed, pa.int64()),
                        pa.array(runs, pa.int64()),
                        pa.array(digests),
                    ],
                    ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
                )

    return run


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of each document without the 50-byte strings of earlier documents.

    ``n_removed`` bytes in ``n_spans`` runs go; ``kept_sha256`` is the digest of the other bytes.
    """
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    # The same filter as in ``repeated_places``, so that one shuffle of the texts serves both joins.
    named = docs.where(_NAMED).join(repeated_places(docs), "doc_id", "left")
    rest = docs.where(f"NOT ({_NAMED})").withColumn("places", F.lit(None).cast("array<long>"))
    return named.unionByName(rest).mapInArrow(
        _digests(50), "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    )


def drop_repeated_passages(docs: DataFrame, words: int = 50) -> DataFrame:
    """The documents without passages of ``words`` words or more that an earlier document has.

    The smallest ``doc_id`` keeps a passage. Documents left without any word go; other columns are
    unchanged, except that ``n_chars``, where present, counts the remaining text.
    """

    @F.arrow_udf("string")
    def cut(column: pa.Array, places: pa.Array) -> pa.Array:
        out = []
        for block in texts.blocks(column):
            gone = _removed(block, places, words, by_word=True)
            for a, b in zip(block.offsets[:-1], block.offsets[1:]):
                out.append(block.data[a:b][~gone[a:b]].tobytes().decode())
        return pa.array(out, pa.string())

    places = repeated_places(docs, words, by_word=True).withColumnRenamed("doc_id", "__id")
    joined = docs.join(places.withColumnRenamed("places", "__places"), F.col("doc_id") == F.col("__id"), "left")
    text = F.when(F.col("__places").isNull(), F.col("text")).otherwise(
        cut(F.col("text"), F.coalesce("__places", F.array().cast("array<long>")))
    )
    out = joined.withColumn("text", text).where("__places IS NULL OR text RLIKE '[^\\\\s]'")
    if "n_chars" in docs.columns:
        out = out.withColumn(
            "n_chars", F.when(F.col("__places").isNull(), F.col("n_chars")).otherwise(F.length("text").cast("long"))
        )
    return out.select(*(F.col(f"`{c}`") for c in docs.columns))
