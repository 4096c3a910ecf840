"""Selecting documents that resemble good ones, by importance resampling.

Two generative models of hashed words and word pairs, one of text marked as good and one of all text,
give every document the logarithm of its likelihood ratio. Adding Gumbel noise and taking the k
highest draws k documents without replacement, each in proportion to its ratio.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm import texts
from tallyspark.llm.mixing import BITS, budget_thresholds
from tallyspark.llm.tables import kept, read

BUCKETS = 1 << 16
#: Documents labelled as good that the model of good text is fitted to, about.
SAMPLE = 20_000


def _grams(block: texts.Block) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of each text's words and word pairs, and the index of each text's first."""
    found = texts.words(block)
    owner = np.repeat(np.arange(len(found.offsets) - 1), np.diff(found.offsets))
    pairs = texts.mix(found.hashes[:-1] * np.uint64(3) + found.hashes[1:])
    same = owner[:-1] == owner[1:]
    grams = np.concatenate([found.hashes, pairs[same]]) >> np.uint64(48)
    owner = np.concatenate([owner, owner[:-1][same]])
    order = np.argsort(owner, kind="stable")
    return grams[order].astype(np.int64), np.searchsorted(owner[order], np.arange(len(found.offsets)))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    raw, target = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
    for batch in batches:
        good = batch.column("good").to_numpy(zero_copy_only=False)
        for block in texts.blocks(batch.column("text")):
            grams, offsets = _grams(block)
            raw += np.bincount(grams, minlength=BUCKETS)
            marked = np.repeat(good[block.first : block.last], np.diff(offsets))
            target += np.bincount(grams[marked], minlength=BUCKETS)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(raw), pa.array(target)], ["gram", "raw", "target"])


def log_ratios(docs: DataFrame) -> np.ndarray:
    """Each hash bucket's log ratio of its probabilities in good (``good``) and in all documents."""
    rows = docs.select("text", "good").mapInArrow(_count, "gram long, raw long, target long")
    counts = np.ones((2, BUCKETS))
    for gram, raw, target in rows.groupBy("gram").agg(F.sum("raw"), F.sum("target")).collect():
        counts[:, gram] += raw, target
    raw, target = np.log(counts / counts.sum(axis=1, keepdims=True))
    return target - raw


def resample(docs: DataFrame, share: float, seed: int = 0) -> DataFrame:
    """Draws ``share`` of the documents by importance; ``docs`` has ``doc_id``, ``text``, ``good``.

    Returns ``doc_id``, ``log_ratio`` (0 for a text without words), ``selected``. The noise comes
    from the id and text, so reruns agree, and rows that repeat both are drawn together.
    """
    ratios = log_ratios(docs)

    @F.arrow_udf("log_ratio double, key long")
    def weigh(text: pa.Array, noise: pa.Array) -> pa.Array:
        sums = [texts.per_text(np.add, ratios[g], o, 0) for g, o in map(_grams, texts.blocks(text))]
        ratio = np.concatenate(sums) if sums else np.zeros(0)
        uniform = (noise.to_numpy().view(np.uint64) >> np.uint64(11)).astype(float) + 0.5
        value = ratio - np.log(-np.log(uniform / 2.0**53))
        # Doubles in an order that whole numbers keep, highest first.
        bits = (-value).view(np.int64)
        ordered = np.where(bits < 0, ~bits, bits | np.int64(-(1 << 63))).view(np.uint64)
        key = (ordered >> np.uint64(64 - BITS)).astype(np.int64)
        return pa.StructArray.from_arrays([pa.array(ratio), pa.array(key)], ["log_ratio", "key"])

    noise = F.xxhash64("doc_id", "text", F.lit(seed))
    rows = kept(docs.select("doc_id", weigh(F.col("text"), noise).alias("w")).select("doc_id", "w.*"), "ratios")
    sized = rows.select(F.lit(None).cast("string").alias("source"), F.lit(1).alias("size"), "key")
    threshold, at_it = budget_thresholds(sized, {None: share * rows.count()})[None]
    # Rows at the threshold itself are taken if that comes nearer to the share.
    return rows.select("doc_id", "log_ratio", (F.col("key") < threshold + int(at_it > 0.5)).alias("selected"))


def sampled_ids(ids: DataFrame, size: int = SAMPLE) -> DataFrame:
    """About ``size`` of the distinct ``doc_id`` values, the same ones on every run."""
    ids = ids.where("doc_id IS NOT NULL").select("doc_id").distinct()
    share = min(1.0, size / max(1, ids.count()))
    return ids.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) < F.lit(int(share * (1 << 40))))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, drawn towards those labelled as good, as many as the labels call good.

    The model of good text learns from about ``SAMPLE`` labelled documents, that of all text from
    every document.
    """
    labels = read(spark, data_dir, "labels").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    share = labels.agg(F.avg(F.coalesce("quality", F.lit(0)))).first()[0] or 0.0
    # The sample's size bounds the broadcast, and no text is shuffled to find its label.
    good = F.broadcast(sampled_ids(labels.where("quality = 1")).withColumn("good", F.lit(True)))
    docs = read(spark, data_dir, "documents").join(good, "doc_id", "left")
    return resample(docs.select("doc_id", "text", F.coalesce("good", F.lit(False)).alias("good")), share)
