"""Whitening of embeddings from exact cross-products.

Components become whole numbers, and their scatter is counted rather than multiplied: each block
of rows packs every bit of every dimension into words, 64 rows a word, and the number of rows in
which bit a of one dimension and bit b of another are both set, times 2^(a+b), adds up to the exact
cross-product. Values are taken above the block's smallest one, so few bits are needed.

Sums stay whole numbers of any size until the covariance is centred, so it doesn't suffer from a mean
that is large against the spread, and is the same however Spark splits the rows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.tables import read

#: A component x becomes floor(SCALE * x) + OFFSET.
SCALE, OFFSET = 1024, 100_000
#: Rows whose bits are packed and compared at once.
ROWS = 16_384
#: Components from here on don't fit the whole numbers; their rows count as not finite.
LIMIT = 2.0**40
#: A direction with less of the variance than this has none: what is left of it is rounding.
LEAST = 1e-13


class Whitening(NamedTuple):
    """Sums over ``n`` rows, and the directions (columns) with their variances, the largest first."""

    n: int
    sums: list[int]
    variances: np.ndarray
    directions: np.ndarray
    explained: np.ndarray
    error: float


def _rows(column: pa.Array, at: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Places and whole numbers of the rows that take part, by their number of components."""
    part = column.slice(at, ROWS)
    sizes = part.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = part.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    starts, out = np.cumsum(sizes) - sizes, {}
    for size in np.unique(sizes[sizes > 0]):
        places = np.flatnonzero(sizes == size)
        values = flat[starts[places][:, None] + np.arange(size)]
        good = (np.abs(values) < LIMIT).all(axis=1)
        out[int(size)] = at + places[good], np.floor(values[good] * SCALE).astype(np.int64) + OFFSET
    return out


def cross_products(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums of the columns, and of the products of any two, as Python's whole numbers."""
    n, size = values.shape
    low = values.min(axis=0)
    above = (values - low).view(np.uint64)
    widths = [int(top).bit_length() for top in above.max(axis=0)]
    owner = np.repeat(np.arange(size), widths)
    bit = np.concatenate([np.arange(w) for w in widths]).astype(np.uint64)
    planes = np.zeros((len(owner), -(-n // 64) * 8), np.uint8)
    for i, (column, place) in enumerate(zip(owner, bit)):
        packed = np.packbits((above[:, column] >> place).astype(np.uint8) & 1)
        planes[i, : len(packed)] = packed
    planes = planes.view(np.uint64)
    weights = np.array([1 << int(b) for b in bit], object)
    products = np.zeros((size, size), object)
    sums = np.zeros(size, object)
    np.add.at(sums, owner, weights * np.bitwise_count(planes).sum(axis=1, dtype=np.int64))
    for i, plane in enumerate(planes):
        both = np.bitwise_count(planes[i:] & plane).sum(axis=1, dtype=np.int64)
        np.add.at(products[owner[i]], owner[i:], weights[i] * weights[i:] * both)
        if len(both) > 1:  # the other half, from the pairs that come later in the order of planes
            np.add.at(products[:, owner[i]], owner[i + 1 :], weights[i] * weights[i + 1 :] * both[1:])
    low = low.astype(object)
    return sums + n * low, products + np.outer(low, sums) + np.outer(sums, low) + n * np.outer(low, low)


def _scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each vector size: the number of rows (i = j = -1), sums (j = -1) and products (j <= i)."""
    totals = defaultdict(int)
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            for size, (_, values) in _rows(batch.column(0), at).items():
                if len(values):
                    sums, products = cross_products(values)
                    whole = np.zeros((size + 1, size + 1), object)
                    whole[0, 0], whole[1:, 0], whole[1:, 1:] = len(values), sums, products
                    totals[size] += whole
    for size, whole in totals.items():
        i, j = np.tril_indices(size + 1)
        total = pa.array([Decimal(x) for x in whole[i, j]], pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(i), size)), pa.array(i - 1), pa.array(j - 1), total], ["size", "i", "j", "total"]
        )


def learn_whitening(vectors: DataFrame, column: str = "embedding", components: int = 8) -> Whitening | None:
    """The directions of the largest variance over all rows; None if no row has a usable vector.

    Rows take part if their vector isn't null or empty and has only finite components. Where vectors
    differ in length, those of the most frequent length take part (of the longest, if equally many).
    What reaches the driver depends on the vectors' length alone.
    """
    parts = vectors.select(F.col(column)).mapInArrow(_scatter, "size long, i long, j long, total decimal(38,0)")
    found = parts.groupBy("size", "i", "j").agg(F.sum("total").alias("total"))
    largest = found.where("i = -1").orderBy(F.desc("total"), F.desc("size")).first()
    if largest is None:
        return None
    size, n = largest["size"], int(largest["total"])
    whole = np.zeros((size + 1, size + 1), object)
    for r in found.where(F.col("size") == size).collect():
        whole[r["i"] + 1, r["j"] + 1] = whole[r["j"] + 1, r["i"] + 1] = int(r["total"])
    sums = whole[0, 1:]
    centred = n * whole[1:, 1:] - np.outer(sums, sums)
    covariance = np.array([[x / (n * n) for x in row] for row in centred])
    variances, directions = np.linalg.eigh(covariance)
    order = np.argsort(-variances)[:components]
    trace = sum(centred.diagonal()) / (n * n)
    order = order[variances[order] > LEAST * trace]
    scaled = directions[:, order] / np.sqrt(variances[order])
    error = np.abs(scaled.T @ covariance @ scaled - np.eye(len(order))).max(initial=0)
    return Whitening(n, list(sums), variances[order], directions[:, order], variances[order] / trace, float(error))


def whiten(vectors: DataFrame, model: Whitening | None, id_column: str = "vec_id", column: str = "embedding") -> DataFrame:
    """A row for each vector that takes part and each direction, numbered from 1.

    ``whitened`` is the centred vector along the direction, scaled to a variance of 1. ``deviation``
    is the exact squared distance from the mean, times n squared (null from 10^38 on). ``explained`` is the direction's part
    of the whole variance, and ``identity_error`` the largest entry by which the covariance of the
    whitened vectors differs from the identity. Rows that repeat an id each get their rows, and a null
    id stays null. Directions without any variance have no rows.
    """
    kind = vectors.schema[id_column].dataType.simpleString()
    schema = f"{id_column} {kind}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema)
    n, sums, variances, directions, explained, error = model
    mean = np.array([s // n for s in sums])
    rest = np.array([s % n for s in sums])  # S = n * mean + rest
    count = len(variances)
    scaled = directions / np.sqrt(variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                places, values = _rows(batch.column(1), at).get(len(sums), (np.zeros(0, np.int64), None))
                if not len(places) or not count:
                    continue
                away = values - mean.astype(np.int64)
                top = int(np.abs(away).max())
                wide = away.astype(object) if top * max(top, n) * len(sums) >= 1 << 62 else away
                squares, mixed = (wide * wide).sum(axis=1), (wide * rest.astype(wide.dtype)).sum(axis=1)
                constant = sum(int(r) ** 2 for r in rest)
                exact = (n * n * int(a) - 2 * n * int(b) + constant for a, b in zip(squares, mixed))
                deviation = [Decimal(x) if x < 10**38 else None for x in exact]
                whitened = (away - (rest / n).astype(np.float64)) @ scaled
                each = np.repeat(np.arange(len(places)), count)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(places[each])),
                        pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(places))),
                        pa.array(np.full(len(each), n)),
                        pa.array(deviation, pa.decimal128(38, 0)).take(pa.array(each)),
                        pa.array(whitened.ravel()),
                        pa.array(np.tile(explained, len(places))),
                        pa.array(np.full(len(each), error)),
                    ],
                    [id_column, "component", "n", "deviation", "whitened", "explained", "identity_error"],
                )

    return vectors.select(id_column, column).mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the eight directions of the largest variance.

    ``deviation`` is null where it exceeds 64 bits; ``deviation_exact`` never is.
    """
    embeddings = read(spark, data_dir, "embeddings")
    found = whiten(embeddings, learn_whitening(embeddings))
    exact = F.col("deviation")
    return found.select(
        "vec_id", "component", "n", exact.try_cast("long").alias("deviation"), "whitened", "explained", "identity_error",
        exact.alias("deviation_exact"),
    )
