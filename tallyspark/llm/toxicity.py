"""Toxicity of documents, by a bidirectional gated recurrent network over overlapping windows.

A word enters the network as what it says by itself and what its characters say: the log-odds of
toxic documents among those with the word, and the highest and the mean log-odds of its five-byte
stretches, which also catch inflected and unknown forms. Attention pools the states of a window into
one score, and a document scores as its highest window. Part of the sample of labelled documents
gives the log-odds, the rest trains the network, each document by its highest window.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm import recurrent, texts
from tallyspark.llm.tables import held_out, read

#: Labelled documents that the model is fitted to, about.
SAMPLE = 12_000
WINDOW, STRIDE, SIZE = 24, 12, 8
TABLE_BITS, GRAM = 18, 5
ROUNDS, EPOCHS = 4, 5
#: Windows scored at once.
GROUP = 4096
TOXIC_FROM = 0.3


class Toxicity(NamedTuple):
    word_odds: np.ndarray
    gram_odds: np.ndarray
    weights: dict[str, np.ndarray]


def _features(block: texts.Block) -> tuple[texts.Words, np.ndarray, np.ndarray]:
    """The words of a block, their table places, and the place of the stretch from every byte."""
    found = texts.words(block)
    symbols = texts.byte_symbols(texts.LOWER[block.data])
    grams = np.zeros(len(symbols), np.uint64)
    for i in range(min(GRAM, len(symbols))):
        grams[: len(symbols) - i] = grams[: len(symbols) - i] * np.uint64(0x9E3779B97F4A7C15) + symbols[i:]
    shift = np.uint64(64 - TABLE_BITS)
    return found, (found.hashes >> shift).astype(np.int64), (texts.mix(grams) >> shift).astype(np.int64)


def _odds(column: pa.Array, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds tables of words and stretches, drawn to the overall odds where few documents tell."""
    counts = np.zeros((2, 2, 1 << TABLE_BITS))
    for block in texts.blocks(column):
        found, words, grams = _features(block)
        owner = np.repeat(np.arange(block.last - block.first), np.diff(found.offsets))
        byte_owner = np.repeat(np.arange(block.last - block.first), np.diff(block.offsets))
        for kind, (own, places) in enumerate(((owner, words), (byte_owner, grams))):
            once = np.unique(own << TABLE_BITS | places)
            label = toxic[block.first + (once >> TABLE_BITS)]
            np.add.at(counts[kind], (label, once & (1 << TABLE_BITS) - 1), 1)
    share = min(max(toxic.mean(), 0.01), 0.99) if len(toxic) else 0.5
    odds = np.log((counts[:, 1] + 2 * share) / (counts[:, 0] + 2 * (1 - share))) - np.log(share / (1 - share))
    return odds[0].astype(np.float32), odds[1].astype(np.float32)


def _word_inputs(block: texts.Block, word_odds: np.ndarray, gram_odds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Three values for each word of a block, and the index of each text's first word."""
    found, words, grams = _features(block)
    if not len(words):
        return np.zeros((0, 3), np.float32), found.offsets
    odds = np.append(gram_odds[grams], np.float32(0))
    start = np.maximum(found.starts - 1, 0)  # with the byte before, to tell a word's beginning
    end = np.maximum(found.ends - GRAM + 1, start + 1)
    edges = np.ravel(np.column_stack([start, end]))
    highest = np.maximum.reduceat(odds, edges)[::2]
    mean = np.add.reduceat(odds, edges)[::2] / (end - start)
    short = found.ends - found.starts < GRAM - 1
    return np.column_stack([word_odds[words], np.where(short, 0, highest), np.where(short, 0, mean)]), found.offsets


def _windows(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word indices of all windows (-1 past the end of a text), and the text of each."""
    counts = np.diff(offsets)
    each = np.where(counts > 0, 1 + np.maximum(0, -(-(counts - WINDOW) // STRIDE)), 0)
    owner = np.repeat(np.arange(len(counts)), each)
    nth = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
    at = (offsets[owner] + nth * STRIDE)[:, None] + np.arange(WINDOW)
    return np.where(at < offsets[owner + 1][:, None], at, -1), owner


def _forward(inputs: np.ndarray, at: np.ndarray, w: dict, trace: dict | None = None) -> np.ndarray:
    """The logit of each window."""
    padded = np.vstack([inputs, np.zeros((1, inputs.shape[1]), np.float32)])
    at = at.T
    states = []
    for side, order in (("f", at), ("b", at[::-1])):
        steps = None if trace is None else trace.setdefault(side, [])
        projected = padded @ w[f"in_{side}"] + w[f"bias_{side}"]
        start = np.zeros((at.shape[1], SIZE), np.float32)
        states.append(recurrent.run(projected[order], w[f"state_{side}"], start, trace=steps))
    both = np.concatenate([states[0], states[1][::-1]], axis=2)
    focus = np.where(at >= 0, both @ w["focus"], -1e9)
    focus = np.exp(focus - focus.max(axis=0))
    focus /= focus.sum(axis=0)
    pooled = np.einsum("tb,tbh->bh", focus, both)
    if trace is not None:
        trace.update(both=both, focus=focus, pooled=pooled, rows=padded[at])
    return pooled @ w["out"] + w["base"][0]


def _logits(inputs: np.ndarray, at: np.ndarray, w: dict) -> np.ndarray:
    """The logit of each window, a group of windows at a time: a long text has very many."""
    out = [np.zeros(0, np.float32)]
    for i in range(0, len(at), GROUP):
        group = at[i : i + GROUP]
        first, last = group[0, 0], group.max() + 1
        out.append(_forward(inputs[first:last].astype(np.float32), np.where(group < 0, -1, group - first), w))
    return np.concatenate(out)


def _gradients(slope: np.ndarray, w: dict, trace: dict) -> dict:
    both, focus, rows = trace["both"], trace["focus"], trace["rows"]
    out = {"out": trace["pooled"].T @ slope, "base": slope.sum(keepdims=True)}
    d_pooled = slope[:, None] * w["out"]
    d_focus = np.einsum("tbh,bh->tb", both, d_pooled)
    d_focus = focus * (d_focus - (focus * d_focus).sum(axis=0))
    out["focus"] = np.einsum("tb,tbh->h", d_focus, both)
    d_both = focus[:, :, None] * d_pooled + d_focus[:, :, None] * w["focus"]
    for side, d_states, x in (("f", d_both[:, :, :SIZE], rows), ("b", d_both[::-1, :, SIZE:], rows[::-1])):
        d_inputs, out[f"state_{side}"] = recurrent.back(d_states, w[f"state_{side}"], trace[side])
        out[f"in_{side}"] = np.einsum("tbi,tbg->ig", x, d_inputs)
        out[f"bias_{side}"] = d_inputs.sum(axis=(0, 1))
    return out


def _highest(scores: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """The position of each text's highest window."""
    order = np.lexsort((-scores, owner))
    return order[np.append(True, owner[order][1:] != owner[order][:-1])] if len(order) else order


def _train(column: pa.Array, toxic: np.ndarray, word_odds: np.ndarray, gram_odds: np.ndarray) -> dict:
    draw = np.random.default_rng(7)
    normal = lambda *shape: draw.normal(0, 0.3, shape).astype(np.float32)
    w = {"focus": normal(2 * SIZE), "out": normal(2 * SIZE), "base": np.full(1, -2, np.float32)}
    for side in "fb":
        w |= {f"in_{side}": normal(3, 3 * SIZE), f"bias_{side}": np.zeros(3 * SIZE, np.float32), f"state_{side}": normal(SIZE, 3 * SIZE)}
    parts = []
    for block in texts.blocks(column):
        inputs, offsets = _word_inputs(block, word_odds, gram_odds)
        at, owner = _windows(offsets)
        parts.append((inputs.astype(np.float32), at, owner + block.first))
    steps = recurrent.Adam(w, 0.01)
    for turn in range(ROUNDS):
        rows, labels = [], []
        for inputs, at, owner in parts:
            if not len(at):
                continue
            padded = np.vstack([inputs, np.zeros((1, 3), np.float32)])
            scores = _forward(inputs, at, w) if turn else padded[at].max(axis=(1, 2))
            best = _highest(scores, owner)
            rows.append(padded[at[best]] * (at[best] >= 0)[:, :, None])
            labels.append((toxic[owner[best]], at[best] >= 0))
        if not rows:
            break
        x, y, inside = np.concatenate(rows), np.concatenate([a for a, _ in labels]), np.concatenate([b for _, b in labels])
        for _ in range(EPOCHS):
            order = draw.permutation(len(x))
            for i in range(0, len(x), 128):
                some = order[i : i + 128]
                places = np.where(inside[some], np.arange(len(some) * WINDOW).reshape(-1, WINDOW), -1)
                trace: dict = {}
                logits = _forward(x[some].reshape(-1, 3), places, w, trace)
                steps.update(_gradients(((recurrent.sigmoid(logits) - y[some]) / len(some)).astype(np.float32), w, trace))
    return w


def learn_toxicity(labelled: DataFrame) -> Toxicity:
    """Fits the model to about ``SAMPLE`` of the rows (``doc_id``, ``text``, ``toxic`` 0 or 1)."""
    labelled = labelled.where("text IS NOT NULL AND toxic IN (0, 1)")
    share = min(1.0, SAMPLE / max(1, labelled.count()))
    place = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 20))
    sample = labelled.select("text", F.col("toxic").cast("int").alias("toxic"), place.alias("place"))
    rows = sample.where(F.col("place") < share * (1 << 20)).toArrow().sort_by("place")
    toxic, column = rows["toxic"].to_numpy(), rows["text"].combine_chunks()
    cut = len(toxic) * 2 // 3
    word_odds, gram_odds = _odds(column.slice(0, cut), toxic[:cut])
    return Toxicity(word_odds, gram_odds, _train(column.slice(cut), toxic[cut:], word_odds, gram_odds))


def toxicity(text: Column, model: Toxicity) -> Column:
    """A score from 0 to 1 for each whole text; 0 if it has no words."""

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        out = []
        for block in texts.blocks(column):
            inputs, offsets = _word_inputs(block, model.word_odds, model.gram_odds)
            at, owner = _windows(offsets)
            logits = _logits(inputs, at, model.weights)
            highest = texts.per_text(np.maximum, logits, np.searchsorted(owner, np.arange(len(offsets))), -np.inf)
            out.append(recurrent.sigmoid(highest.astype(float)))
        return pa.array(np.concatenate(out) if out else np.zeros(0))

    return score(text)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores every document, learning from three quarters of the labelled ones."""
    docs, aside = read(spark, data_dir, "documents"), held_out("doc_id", 4, 2)
    labels = read(spark, data_dir, "labels").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    model = learn_toxicity(docs.where(~aside).select("doc_id", "text").join(labels, "doc_id"))
    scored = docs.select("doc_id", aside.alias("held_out"), toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))
