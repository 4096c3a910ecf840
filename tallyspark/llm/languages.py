"""Language identification by nearest centroid.

A text is a vector of hashed byte n-grams (one to three bytes, letters only, case ignored), weighted
by term frequency and inverse document frequency and scaled to length one. Every language has
several centroids, found by clustering its documents, since one language may come in several styles.
A text gets the language of the centroid with the highest cosine, and is rejected if it fits that
centroid much worse than most texts the centroid was learned from. The fit is the cosine as a
part of the highest one that so few n-grams can reach, since short texts are far from any centroid.

Labelled texts may be odd ones. Those far from all others make no centroid, and a centroid's limit
comes from a quantile of its members' fits, which single texts don't move.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm import texts
from tallyspark.llm.tables import held_out, read, small_batches

DIMENSIONS = 4096
#: Texts counted at once: a row of counts takes 48 KB, however short its text is.
TEXTS = 256
CLUSTERS = 4
#: Documents per language that the centroids are fitted to, about; document frequencies use all.
SAMPLE = 1000
#: A cluster has this part of its language's texts at least, and this many.
LEAST_SHARE, LEAST_MEMBERS = 0.01, 5
#: A text is rejected below this part of the fit that all but this share (``LOW``) of a centroid's texts reach.
MARGIN, LOW = 0.45, 0.25

UNKNOWN = "und"
_LETTER = np.zeros(256, np.uint64)
_LETTER[97:123] = np.arange(97, 123)
_LETTER[65:91] = np.arange(97, 123)
_LETTER[128:] = np.arange(128, 256)


class Centroids(NamedTuple):
    languages: list[str]
    vectors: np.ndarray
    floors: np.ndarray
    idf: np.ndarray


def _counts(block: texts.Block) -> np.ndarray:
    """N-gram counts, a row for each text."""
    n = block.last - block.first
    symbols = _LETTER[block.data]
    owner = np.repeat(np.arange(n), np.diff(block.offsets))
    out = np.zeros(n * DIMENSIONS, np.float32)
    gram = np.zeros(len(symbols), np.uint64)
    for size in (1, 2, 3):
        gram = gram[: len(symbols) - size + 1] * np.uint64(257) + symbols[size - 1 :]
        if not len(gram):
            break
        inside = (owner[: len(gram)] == owner[size - 1 :]) & (gram > 0)
        place = (gram * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(52)
        at = owner[: len(gram)][inside] * DIMENSIONS + place[inside].astype(np.int64)
        out += np.bincount(at, minlength=len(out))
    return out.reshape(n, DIMENSIONS)


def _vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    weighted = np.log1p(counts) * idf
    return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-9)


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, docs = np.zeros(DIMENSIONS, np.int64), 0
    for batch in batches:
        for block in texts.blocks(batch.column("text"), most=TEXTS):
            total += (_counts(block) > 0).sum(axis=0)
            docs += block.last - block.first
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.arange(-1, DIMENSIONS)), pa.array(np.concatenate([[docs], total]))], ["place", "n"]
    )


def _k_means(vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means: centroids, and the nearest one of each vector."""
    centres = vectors[:1]
    while len(centres) < min(k, len(vectors)):  # start from texts far from all centroids so far
        centres = np.vstack([centres, vectors[np.argmin((vectors @ centres.T).max(axis=1))]])
    for _ in range(12):
        nearest = (vectors @ centres.T).argmax(axis=1)
        sums = np.stack([vectors[nearest == i].sum(axis=0) for i in range(len(centres))])
        sizes = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(sizes > 0, sums / np.maximum(sizes, 1e-9), centres)
    return centres, (vectors @ centres.T).argmax(axis=1)


def _clusters(vectors: np.ndarray, k: int) -> np.ndarray:
    """Centroids of clusters with enough members; texts in smaller ones are set aside as odd."""
    least = max(LEAST_MEMBERS, LEAST_SHARE * len(vectors))
    for _ in range(10):
        centres, nearest = _k_means(vectors, k)
        members = np.bincount(nearest, minlength=len(centres))
        large = members >= min(least, members.max(initial=0))
        if large.all():
            break
        vectors = vectors[large[nearest]]
    return centres[large]


def _reach(centres: np.ndarray) -> np.ndarray:
    """The highest cosine with each centroid that a text of 0, 1, 2, ... different n-grams can have."""
    squares = np.sort(centres.astype(np.float64) ** 2, axis=1)[:, ::-1]
    return np.sqrt(np.maximum(np.insert(np.cumsum(squares, axis=1), 0, 1, axis=1), 1e-9))


def _nearest(counts: np.ndarray, idf: np.ndarray, centres: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each text's nearest centroid, its cosine and its fit."""
    cosines = _vectors(counts, idf) @ centres.T
    best, highest = cosines.argmax(axis=1), cosines.max(axis=1)
    return best, highest, highest / reach[best, (counts > 0).sum(axis=1)]


def learn_languages(labelled: DataFrame) -> Centroids:
    """Centroids from rows with ``doc_id``, ``text`` and ``lang``; rows without a label are ignored."""
    small_batches(labelled.sparkSession)
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", "lang")
    rows = labelled.select("text").mapInArrow(_document_frequencies, "place long, n long")
    found = {r["place"]: r["n"] for r in rows.groupBy("place").agg(F.sum("n").alias("n")).collect()}
    frequency = np.array([found.get(i, 0) for i in range(DIMENSIONS)], np.float64)
    idf = np.log((1 + found.get(-1, 0)) / (1 + frequency)).astype(np.float32) + 0.1

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "text"])
        counts = np.vstack([_counts(b) for b in texts.blocks(pa.array(group["text"]), most=TEXTS)])
        counts = counts[counts.any(axis=1)]
        centres = _clusters(_vectors(counts, idf), CLUSTERS)
        best, _, fits = _nearest(counts, idf, centres, _reach(centres))
        floors = [MARGIN * np.quantile(fits[best == i], LOW) if (best == i).any() else 1.0 for i in range(len(centres))]
        return pd.DataFrame({"lang": group["lang"].iloc[0], "vector": list(centres), "floor": floors})

    # One row per language; broadcast, or all texts would be shuffled by language.
    share = labelled.groupBy("lang").agg((F.lit(float(SAMPLE)) / F.count("*")).alias("share"))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / float(1 << 20)
    sample = labelled.join(F.broadcast(share), "lang").where(place < F.col("share")).where(F.col("text").rlike(r"\p{L}"))
    fitted = sample.select("doc_id", "text", "lang").groupBy("lang").applyInPandas(
        fit, "lang string, vector array<float>, floor double"
    )
    rows = sorted(fitted.collect(), key=lambda r: (r["lang"], r["vector"]))
    vectors = np.array([r["vector"] for r in rows], np.float32).reshape(len(rows), DIMENSIONS)
    return Centroids([r["lang"] for r in rows], vectors, np.array([r["floor"] for r in rows]), idf)


def language_of(text: Column, model: Centroids) -> Column:
    """A struct of ``lang``, ``score`` (the cosine) and ``accepted`` for each text.

    Texts that are null or have no letter get the language ``und``, score 0, and are rejected.
    """

    reach = _reach(model.vectors)

    @F.arrow_udf("lang string, score double, accepted boolean")
    def identify(column: pa.Array) -> pa.Array:
        langs, scores, accepted = [], [], []
        for block in texts.blocks(column, most=TEXTS):
            data = block.data.tobytes()
            lettered = [
                any(map(str.isalpha, data[a:b].decode(errors="replace")))
                for a, b in zip(block.offsets[:-1], block.offsets[1:])
            ]
            if not model.languages:
                langs += [UNKNOWN] * len(lettered)
                scores += [0.0] * len(lettered)
                accepted += [False] * len(lettered)
                continue
            for known, best, cosine, fit in zip(lettered, *_nearest(_counts(block), model.idf, model.vectors, reach)):
                langs.append(model.languages[best] if known else UNKNOWN)
                scores.append(min(1.0, max(0.0, float(cosine))) if known else 0.0)
                accepted.append(bool(known and fit >= model.floors[best]))
        return pa.StructArray.from_arrays(
            [pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(accepted, pa.bool_())],
            ["lang", "score", "accepted"],
        )

    # Spark repeats a deterministic function wherever its result is used, filters included.
    return identify.asNondeterministic()(text)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read(spark, data_dir, "documents")
    aside = held_out("doc_id", 4, 2)
    found = docs.select(
        "doc_id", aside.alias("held_out"), language_of(F.col("text"), learn_languages(docs.where(~aside))).alias("found")
    )
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted")


def keep_identified(docs: DataFrame) -> DataFrame:
    """The documents whose language is recognised, with ``lang`` set to it."""
    found = docs.withColumn("__found", language_of(F.col("text"), learn_languages(docs)))
    return found.where("__found.accepted").withColumn("lang", F.col("__found.lang")).select(
        *(F.col(f"`{c}`") for c in docs.columns)
    )
