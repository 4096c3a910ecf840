"""Whitened vectors against direct computation with whole numbers of any size."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyspark.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, component string"


@pytest.fixture(scope="module")
def values():
    drawn = np.random.default_rng(2)
    return (drawn.normal(size=(700, 12)) @ drawn.normal(size=(12, 12)) * 0.1 + 3).astype(np.float32)


def test_cross_products_equal_multiplication():
    drawn = np.random.default_rng(4)
    for n, size in ((1, 1), (63, 3), (130, 5)):
        x = drawn.integers(-(1 << 50), 1 << 50, (n, size))
        x[:, 0] = 7  # a constant column has no bits of its own
        sums, products = whitening.cross_products(x)
        whole = x.astype(object)
        assert (sums == whole.sum(axis=0)).all() and (products == whole.T @ whole).all()


def test_whitened_rows_equal_direct_computation(spark, values):
    odd = [(900, None, ""), (901, [], ""), (902, [None] * 12, ""), (903, [float("inf")] * 12, ""), (904, [1.0, 2.0], "")]
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(values)] + odd + [(None, values[0].tolist(), "")]
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = whitening.whiten(vectors, whitening.learn_whitening(vectors)).collect()

    x = np.floor(1024 * np.vstack([values, values[:1]]).astype(float)).astype(int) + 100_000
    n = len(x)
    away = (n * x - x.sum(axis=0)).astype(object)
    variances = np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1]
    assert len(found) == 8 * n
    by_component = {k: sorted((r for r in found if r.component == k and r.vec_id is not None), key=lambda r: r.vec_id) for k in range(1, 9)}
    for k, rows_k in by_component.items():
        assert [int(r.deviation) for r in rows_k] == (away[:-1] ** 2).sum(axis=1).tolist()
        assert rows_k[0].n == n and rows_k[0].explained == pytest.approx(variances[k - 1] / variances.sum())
    whitened = np.array([[r.whitened for r in rows_k] for rows_k in by_component.values()])
    whitened = np.hstack([whitened, whitened[:, :1]])
    assert np.abs(whitened @ whitened.T / n - np.eye(8)).max() < 1e-9 and found[0].identity_error < 1e-9


def test_rows_without_variance_or_without_vectors(spark):
    same = spark.createDataFrame([(i, [1.0, float(i % 2)], "") for i in range(4)], SCHEMA)
    found = whitening.whiten(same, whitening.learn_whitening(same)).collect()
    assert [r.component for r in found] == [1] * 4 and {round(abs(r.whitened), 9) for r in found} == {1.0}
    none = same.where("false")
    assert whitening.whiten(none, whitening.learn_whitening(none)).count() == 0
    huge = spark.createDataFrame([(1, [1e9, 0.0], ""), (2, [-1e9, 0.0], "")], "vec_id long, embedding array<double>, component string")
    assert whitening.whiten(huge, whitening.learn_whitening(huge)).where(F.col("deviation") > 0).count() == 2
