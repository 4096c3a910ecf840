"""Log-likelihood of whole documents under a gated recurrent language model.

A document's tokens are its words, case of A-Z ignored, and one end. Words are grouped into cells: a
frequent word has its own, the others share one by their last two bytes. The network predicts the
next cell in two steps, a group of 16 cells and a cell in it; within a cell, words have their share
of the cell's counts. Its state is carried through the whole document.

Counts cover all learning documents. The most frequent words, at most ``FREQUENT``, are looked up
where a document is read; the others are joined. The network is fitted, by backpropagation through
windows of ``STEPS`` tokens, to all learning documents too. About ``SAMPLE`` of them give it a start.
Then come ``ROUNDS`` rounds, each with its share of the documents: every partition trains a copy on
its own documents, and the mean of the copies, weighted by their tokens, goes into the next round.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm import recurrent, texts
from tallyspark.llm.tables import held_out, kept, read

FREQUENT = 1 << 18
SAMPLE, EPOCHS, ROUNDS = 1500, 2, 3
SIZE, STEPS, ROWS = 24, 32, 64
#: Copies of the network are added up in so many groups before they are collected.
SUMS = 32
#: Cells: the end, frequent words, then words by their last bytes.
CELLS, GROUP, OWN = 256, 16, 128
#: Stands for the end of a document among the word hashes.
END = np.uint64(1)


class Model(NamedTuple):
    total: int
    distinct: int
    keys: np.ndarray
    counts: np.ndarray
    cells: np.ndarray
    cell_counts: np.ndarray
    weights: dict[str, np.ndarray]


def _tokens(block: texts.Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and shared cells of each text's tokens, the end included; index of each text's first."""
    found = texts.words(block)
    last = texts.LOWER[block.data[found.ends - 1]].astype(np.int64)
    second = np.where(found.ends - found.starts > 1, texts.LOWER[block.data[np.maximum(found.ends - 2, 0)]], 0)
    cells = OWN + (last * 31 + second) % (CELLS - OWN)
    ends = found.offsets[1:]
    return np.insert(found.hashes, ends, END), np.insert(cells, ends, 0), found.offsets + np.arange(len(found.offsets))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = []
        for block in texts.blocks(batch.column("text")):
            hashes, cells, _ = _tokens(block)
            keys, first, n = np.unique(hashes, return_index=True, return_counts=True)
            parts.append((keys, cells[first], n))
        if not parts:
            continue
        hashes, cells, n = (np.concatenate(p) for p in zip(*parts))
        keys, first, place = np.unique(hashes, return_index=True, return_inverse=True)
        sums = np.bincount(place, n).astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys.view(np.int64)), pa.array(cells[first].astype(np.int32)), pa.array(sums)], ["word", "cell", "n"]
        )


def _frequent(counts: DataFrame) -> tuple[np.ndarray, ...]:
    """Hash, cell and count of the most frequent words, sorted by hash, and the least count taken."""
    least, taken = 1, 0
    for n, words in counts.groupBy("n").agg(F.count("*")).orderBy(F.desc("n")).toLocalIterator():
        taken += words
        if taken > FREQUENT:
            least = n + 1
            break
    rows = counts.where(F.col("n") >= least).toArrow()
    keys = rows["word"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return keys[order], rows["cell"].to_numpy()[order].astype(np.int64), rows["n"].to_numpy()[order], least


def _look_up(hashes: np.ndarray, cells: np.ndarray, keys, counts, own) -> tuple[np.ndarray, np.ndarray]:
    """Counts (0 if not frequent) and final cells of tokens."""
    if not len(keys):
        return np.zeros(len(hashes), np.int64), cells
    at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
    known = keys[at] == hashes
    return np.where(known, counts[at], 0), np.where(known, own[at], cells)


def _cells(column: pa.Array, keys, counts, own) -> np.ndarray:
    """The final cells of all texts' tokens, one text after another."""
    found = [np.zeros(0, np.int64)]
    for block in texts.blocks(column):
        hashes, shared, _ = _tokens(block)
        found.append(_look_up(hashes, shared, keys, counts, own)[1])
    return np.concatenate(found)


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(axis=1, keepdims=True)
    return x - np.log(np.exp(x).sum(axis=1, keepdims=True))


def _predict(states: np.ndarray, cells: np.ndarray, w: dict, slopes: dict | None = None) -> np.ndarray:
    """Natural log-probability of each cell after its state; ``slopes`` gets the loss's gradients."""
    group, member = cells // GROUP, cells % GROUP
    row = np.arange(len(cells))
    logs = _log_softmax(states @ w["groups"] + w["group_bias"])
    out = logs[row, group]
    if slopes is not None:
        d = np.exp(logs)
        d[row, group] -= 1
        slopes |= {"groups": states.T @ d, "group_bias": d.sum(axis=0), "states": d @ w["groups"].T}
        slopes |= {"members": np.zeros_like(w["members"]), "member_bias": np.zeros_like(w["member_bias"])}
    order = np.argsort(group.astype(np.uint8), kind="stable")
    edges = np.searchsorted(group[order], np.arange(CELLS // GROUP + 1))
    for g in np.flatnonzero(np.diff(edges)):
        some = order[edges[g] : edges[g + 1]]
        logs = _log_softmax(states[some] @ w["members"][g] + w["member_bias"][g])
        own = np.arange(len(some)), member[some]
        out[some] += logs[own]
        if slopes is not None:
            d = np.exp(logs)
            d[own] -= 1
            slopes["members"][g], slopes["member_bias"][g] = states[some].T @ d, d.sum(axis=0)
            slopes["states"][some] += d @ w["members"][g].T
    return out


def _start(cell_counts: np.ndarray) -> dict[str, np.ndarray]:
    """Weights before training: every cell has its share of the tokens."""
    draw = np.random.default_rng(11)
    normal = lambda *shape: draw.normal(0, 0.1, shape).astype(np.float32)
    shares = cell_counts.reshape(-1, GROUP)
    return {
        "inputs": normal(CELLS, 3 * SIZE),
        "state": normal(SIZE, 3 * SIZE),
        "groups": normal(SIZE, CELLS // GROUP),
        "group_bias": np.log(shares.sum(axis=1)).astype(np.float32),
        "members": normal(CELLS // GROUP, SIZE, GROUP),
        "member_bias": np.log(shares).astype(np.float32),
    }


def _train(cells: np.ndarray, steps: recurrent.Adam, rows: int) -> None:
    """Fits the network once to a stream of documents' cells, each document closed by its end."""
    if not len(cells):
        return
    w = steps.parameters
    length = -(-len(cells) // rows)
    before = np.resize(np.insert(cells[:-1], 0, 0), rows * length).reshape(rows, length).T
    after = np.resize(cells, rows * length).reshape(rows, length).T
    state = np.zeros((rows, SIZE), np.float32)
    for t in range(0, length, STEPS):
        given, wanted = before[t : t + STEPS], after[t : t + STEPS].ravel()
        keep, trace, slopes = (given != 0).astype(np.float32), [], {}
        states = recurrent.run(w["inputs"][given], w["state"], state, keep, trace)
        _predict(states.reshape(-1, SIZE), wanted, w, slopes)
        d_states = slopes.pop("states").reshape(states.shape)
        d_inputs, slopes["state"] = recurrent.back(d_states, w["state"], trace, keep)
        slopes["inputs"] = np.zeros_like(w["inputs"])
        np.add.at(slopes["inputs"], given.ravel(), d_inputs.reshape(-1, 3 * SIZE))
        steps.update({name: slope / len(wanted) for name, slope in slopes.items()})
        state = states[-1]


def _train_copy(model: Model):
    """Trains a copy of the network on a partition's texts; gives its weights times its tokens."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps, tokens = recurrent.Adam({k: v.copy() for k, v in model.weights.items()}, 0.002), 0
        for batch in batches:
            cells = _cells(batch.column("text"), model.keys, model.counts, model.cells)
            # Few rows where there is little text, so that it still makes several steps.
            _train(cells, steps, min(4 * ROWS, max(8, len(cells) // (32 * STEPS))))
            tokens += len(cells)
        if tokens:
            flat = np.concatenate([v.ravel() for v in steps.parameters.values()]).astype(np.float64) * tokens
            yield pa.RecordBatch.from_arrays([pa.array([tokens]), texts.lists(flat, np.array([0, len(flat)]))], ["tokens", "weights"])

    return run


def _add_up(copies: pd.DataFrame) -> pd.DataFrame:
    copies = copies.sort_values("part")
    return pd.DataFrame({"tokens": [copies["tokens"].sum()], "weights": [np.sum(np.stack(copies["weights"]), axis=0)]})


def _train_round(docs: DataFrame, model: Model) -> dict[str, np.ndarray]:
    """The mean of the copies that the partitions of ``docs`` train."""
    copies = docs.select("text").mapInArrow(_train_copy(model), "tokens long, weights array<double>")
    copies = copies.withColumn("part", F.spark_partition_id())
    sums = copies.groupBy(F.col("part") % SUMS).applyInPandas(_add_up, "tokens long, weights array<double>").toPandas()
    if not len(sums):
        return model.weights
    mean = np.sum(np.stack(sums.sort_values("tokens")["weights"]), axis=0) / sums["tokens"].sum()
    edges = np.cumsum([v.size for v in model.weights.values()])[:-1]
    parts = np.split(mean.astype(np.float32), edges)
    return {k: part.reshape(v.shape) for (k, v), part in zip(model.weights.items(), parts)}


def _document_logs(cells: np.ndarray, offsets: np.ndarray, w: dict) -> np.ndarray:
    """Natural log-probability of each document's cells, all documents of a batch side by side."""
    sizes = np.diff(offsets)
    order = np.argsort(-sizes, kind="stable")
    sizes, first = sizes[order], offsets[:-1][order]
    out, state = np.zeros(len(sizes)), np.zeros((len(sizes), SIZE), np.float32)
    previous = np.insert(cells[:-1], 0, 0)
    previous[offsets[:-1]] = 0
    for t in range(0, int(sizes.max(initial=0)), STEPS):
        rows = int(np.searchsorted(-sizes, -t))  # documents longer than t
        at = first[:rows] + t + np.arange(STEPS)[:, None]
        inside = at < (first + sizes)[:rows]
        at = np.minimum(at, len(cells) - 1)
        states = recurrent.run(w["inputs"][previous[at]], w["state"], state[:rows])
        logs = _predict(states[inside], cells[at[inside]], w)
        out[:rows] += np.bincount(np.nonzero(inside)[1], logs, minlength=rows)
        state = states[-1]
    back = np.empty(len(order))
    back[order] = out
    return back


def learn_language_model(docs: DataFrame) -> tuple[Model, DataFrame]:
    """The model of the documents (``doc_id``, ``text``), and the counts of words not frequent."""
    counted = docs.select("text").mapInArrow(_count, "word long, cell int, n long")
    counts = kept(counted.groupBy("word").agg(F.min("cell").alias("cell"), F.sum("n").alias("n")), "word-counts")
    keys, cells, n, least = _frequent(counts)
    own = cells.copy()
    words = np.flatnonzero(keys != END)
    top = words[np.lexsort((keys[words], -n[words]))][: OWN - 1]
    own[top] = np.arange(1, len(top) + 1)
    # Words seen count half more than they occur; a shared cell also has half a count for unseen ones.
    sums = np.full(CELLS, 0.5)
    total = distinct = 0
    for cell, occurrences, different in counts.groupBy("cell").agg(F.sum("n"), F.count("*")).collect():
        sums[cell] += occurrences + different / 2
        total, distinct = total + occurrences, distinct + different
    np.add.at(sums, cells[top], -(n[top] + 0.5))
    sums[own[top]] = n[top] + 0.5
    sums[0] = max(0.5, sums[0] - 0.5)
    share = min(1.0, SAMPLE / max(1, docs.count()))
    place = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 20))
    sample = docs.select("text", place.alias("place")).where(F.col("place") < share * (1 << 20)).toArrow().sort_by("place")
    steps = recurrent.Adam(_start(sums), 0.005)
    for _ in range(EPOCHS):
        _train(_cells(sample["text"], keys, n, own), steps, ROWS)
    model = Model(total, distinct, keys, n, own, sums, steps.parameters)
    for i in range(ROUNDS):
        model = model._replace(weights=_train_round(docs.where(F.pmod(place, F.lit(ROUNDS)) == i), model))
    return model, counts.where(F.col("n") < least).select("word", "n")


def _score(model: Model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for block in texts.blocks(batch.column("text")):
                hashes, shared, offsets = _tokens(block)
                counts, cells = _look_up(hashes, shared, model.keys, model.counts, model.cells)
                known = counts > 0
                parts.append(
                    (
                        np.diff(offsets),
                        np.add.reduceat(known.astype(np.int64), offsets[:-1]),
                        np.add.reduceat(np.where(known, np.log10(counts + 0.5), 0), offsets[:-1]),
                        np.add.reduceat(np.log10(model.cell_counts)[cells], offsets[:-1]),
                        cells.astype(np.int16),
                        hashes[~known],
                    )
                )
            if not parts:
                continue
            sizes, known, words, shares, cells, rare = (np.concatenate(p) for p in zip(*parts))
            offsets = np.append(0, np.cumsum(sizes))
            network = _document_logs(cells.astype(np.int64), offsets, model.weights) / np.log(10)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("held_out"),
                    pa.array(sizes),
                    pa.array(known),
                    pa.array(words),
                    pa.array(network - shares),
                    texts.lists(rare.view(np.int64), np.append(0, np.cumsum(sizes - known))),
                ],
                ["doc_id", "held_out", "n_tokens", "known", "words", "network", "rare"],
            )

    return run


def score_documents(docs: DataFrame, model: Model, rare_counts: DataFrame) -> DataFrame:
    """Log10 probability of each document (``doc_id``, ``held_out``, ``text``; null text: empty).

    ``base_score`` is that of the words' frequencies alone, ``score`` the model's. ``n_known`` of the
    ``n_tokens`` tokens occur in the ``train_tokens`` learned from.
    """
    scored = docs.select("doc_id", "held_out", "text").mapInArrow(
        _score(model),
        "doc_id long, held_out boolean, n_tokens long, known long, words double, network double, rare array<long>",
    )
    scored = kept(scored.withColumn("row", F.monotonically_increasing_id()), "scored")
    found = (
        scored.select("row", F.explode("rare").alias("word"))
        .join(rare_counts, "word")
        .groupBy("row")
        .agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 0.5)).alias("more_words"))
    )
    more = F.coalesce("more", F.lit(0))
    n_known = F.col("known") + more
    words = F.col("words") + F.coalesce("more_words", F.lit(0.0)) + (F.col("n_tokens") - n_known) * F.log10(F.lit(0.5))
    everything = float(np.log10(model.total + 0.5 * (model.distinct + 1)))
    return scored.drop("rare").join(found, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        n_known.alias("n_known"),
        F.lit(model.total).cast("long").alias("train_tokens"),
        (words - F.col("n_tokens") * everything).alias("base_score"),
        (words + F.col("network")).alias("score"),
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores every document, learning from four fifths of them."""
    docs = read(spark, data_dir, "documents").select("doc_id", held_out("doc_id", 5, 1).alias("held_out"), "text")
    model, rare_counts = learn_language_model(docs.where(~F.col("held_out")))
    return score_documents(docs, model, rare_counts)
