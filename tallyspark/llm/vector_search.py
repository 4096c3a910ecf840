"""Exact top-k search by integer inner product over an impact-ordered index.

A batch of vectors is indexed by postings: a segment lists the vectors whose component in one dimension has
one quantised size, its impact. Segments are processed from the highest impact down, each for a whole block of
queries. After an impact, the components not yet seen can change a score by at most the product of their norm and the
query's, so a vector whose bound stays below a query's k-th best is out for good. Processing stops
when few possible members are left, which are then scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.llm.tables import kept, read

SCALE = 64
#: Queries answered in one pass over the vectors, about; more queries take more passes.
PASS_QUERIES = 20_000
#: Queries and vectors compared at once within a task.
QUERY_BLOCK, VECTOR_BLOCK = 512, 1024
#: Quantised sizes of components.
IMPACTS = 8
#: Stop when at most this many possible members per query are left.
FEW = 64


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Integer vectors as rows; shorter ones end in zeros."""
    sizes = column.value_lengths().to_numpy()
    out = np.zeros((len(column), width))
    inside = np.arange(width) < sizes[:, None]
    out[inside] = column.flatten().to_numpy()
    return out


def _largest(vectors: np.ndarray) -> float:
    return max(np.abs(vectors).max(initial=0), 1)


def _segments(vectors: np.ndarray) -> list[tuple[list[tuple[int, np.ndarray, np.ndarray]], np.ndarray]]:
    """Posting segments by falling impact: for each dimension the vectors with a component of that size.

    Each impact comes with the norms of what the vectors hold below it. Zeros have no posting.
    """
    scaled = (vectors / _largest(vectors)).astype(np.float32)
    impact = np.ceil(np.abs(scaled) * IMPACTS).astype(np.int8)
    out = []
    for level in range(IMPACTS, 0, -1):
        dimensions, rows = np.nonzero((impact == level).T)
        found, starts = np.unique(dimensions, return_index=True)
        postings = [(d, r, scaled[r, d][:, None]) for d, r in zip(found, np.split(rows, starts[1:]))]
        out.append((postings, np.linalg.norm(np.where(impact < level, vectors, 0), axis=1)))
    return out


def _best(queries, query_ids, vectors, ids, segments, k, least) -> tuple[np.ndarray, ...]:
    """Query index, vector id and score of every vector that may be among a query's k best."""
    # Scores are added up in single precision, in units that keep them small; what that may lose widens the bounds.
    unit = _largest(queries) * _largest(vectors)
    weights = np.ascontiguousarray((queries / _largest(queries)).T, np.float32)
    norms = np.linalg.norm(queries, axis=1)[:, None]
    whole = np.linalg.norm(vectors, axis=1)
    rounding = whole * (queries.shape[1] + 2) * 2.0**-22
    # A row for each vector, so that a posting adds to all queries at once.
    sums = np.zeros((len(vectors), len(queries)), np.float32)
    own = query_ids[:, None] == ids
    possible = ~own
    for postings, rest in segments:
        for dimension, rows, values in postings:
            sums[rows] += values * weights[dimension]
        # While much is left to add, nothing can be ruled out.
        if rest.sum() > whole.sum() / 4:
            continue
        scores, slack = sums.T * unit, norms * (rest + rounding)
        if len(ids) > k:
            sure = np.where(own, -np.inf, scores - slack)
            least = np.maximum(least, np.partition(sure, len(ids) - k, axis=1)[:, len(ids) - k])
        possible = (scores + slack >= least[:, None]) & ~own
        if possible.sum() <= FEW * len(queries):
            break
    q, v = np.nonzero(possible)
    exact = np.einsum("ij,ij->i", queries[q], vectors[v])
    return q, ids[v], exact


def _top(q: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of each query's k best, ties to the smaller id."""
    order = np.lexsort((ids, -scores, q))
    first = np.searchsorted(q[order], q[order])
    return order[np.arange(len(order)) - first < k]


def _search(queries: np.ndarray, query_ids: np.ndarray, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        q, ids, scores = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        least = np.full(len(queries), -np.inf)
        for batch in batches:
            for at in range(0, batch.num_rows, VECTOR_BLOCK):
                part = batch.slice(at, VECTOR_BLOCK)
                vectors, own = _matrix(part.column("vector"), queries.shape[1]), part.column("vec_id").to_numpy()
                segments = _segments(vectors)
                found = [(q, ids, scores)]
                for i in range(0, len(queries), QUERY_BLOCK):
                    to = slice(i, i + QUERY_BLOCK)
                    a, b, c = _best(queries[to], query_ids[to], vectors, own, segments, k, least[to])
                    found.append((a + i, b, c))
                q, ids, scores = (np.concatenate(x) for x in zip(*found))
                top = _top(q, ids, scores, k)
                q, ids, scores = q[top], ids[top], scores[top]
                full = np.flatnonzero(np.bincount(q, minlength=len(queries)) == k)
                least[full] = scores[np.searchsorted(q, full, "right") - 1]
        yield pa.RecordBatch.from_arrays(
            [pa.array(query_ids[q]), pa.array(ids), pa.array(scores.astype(np.int64))], ["query_id", "vec_id", "score"]
        )

    return run


def integer_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector``, each component x as floor(64 * x).

    Rows without an id, without a vector, or with a null or non-finite component are left out.
    """
    x = F.col("embedding").cast("array<double>")
    good = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return (
        embeddings.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & good)
        .select(F.col("vec_id").cast("long").alias("vec_id"), F.transform(x, lambda v: F.floor(v * SCALE).cast("double")).alias("vector"))
    )


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Each query's ``k`` best vectors other than those with its own id.

    Both frames have ``vec_id`` and ``vector`` (whole numbers; scores are exact below 2**53).
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``. Queries are taken in passes of
    bounded size; each task returns ``k`` rows per query.
    """
    size = queries.agg(F.count("*"), F.max(F.size("vector"))).first()
    n = size[0] // PASS_QUERIES + 1
    out = []
    for i in range(n):
        block = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(n)) == i).toArrow()
        ids = block["vec_id"].combine_chunks().to_numpy()
        matrix = _matrix(block["vector"].combine_chunks(), size[1] or 0)
        found = vectors.mapInArrow(_search(matrix, ids, k), "query_id long, vec_id long, score long")
        best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        out.append(ranked.select("query_id", "rank", "vec_id", "score"))
    result = out[0] if n == 1 else kept(out[0], "top-k")
    for more in out[1:]:
        result = result.unionByName(kept(more, "top-k"))
    return result


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best partners of every embedding whose id is divisible by 20."""
    vectors = integer_vectors(read(spark, data_dir, "embeddings"))
    return top_k(vectors, vectors.where("vec_id % 20 = 0"), 20)
