"""Whitening against exact arithmetic and a plain covariance, on made-up vectors."""

import math
import tempfile
from fractions import Fraction

import numpy as np
import pytest

from panelcast.llm.whitening import embedding_whitening, products, solve


@pytest.mark.parametrize("low, high, rows", [(-80, 80, 500), (0, 1, 64), (5, 6, 1), (-(1 << 45), 1 << 45, 200), (-1, 1 << 20, 3000)])
def test_products_are_exact(low, high, rows):
    x = np.random.default_rng(2).integers(low, high, (rows, 5))
    x[:, 3] = 7  # a constant column has no bit planes
    want = x.astype(object).T @ x.astype(object)
    assert (products(x) == want).all()


def run(spark, rows, schema="vec_id long, embedding array<float>, label int"):
    folder = tempfile.mkdtemp(prefix="embeddings-")
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/embeddings.parquet")
    return embedding_whitening(spark, folder).collect()


def test_components_are_white(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(300, 6)) * [3, 1, 0.5, 0.2, 0.1, 2] @ rng.normal(size=(6, 6))).astype(np.float32)
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)] + [(1000 + i, vectors[0].tolist(), 1) for i in range(200)]
    bad = [(2000, None, 0), (2001, [1.0] * 5 + [None], 0), (2002, [math.nan] * 6, 0), (2003, [math.inf] + [1.0] * 5, 0), (None, vectors[1].tolist(), 0)]
    got = run(spark, rows + bad)
    assert len(got) == 4 * (len(rows) + 1)
    x = np.floor(256 * vectors.astype(np.float64)).astype(int)
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    by_key = {(r.vec_id, r.component): r for r in got}
    for i in range(300):
        for k in range(1, 5):
            r = by_key[i, k]
            assert r.n == n and r.deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[i], sums))
            assert abs(abs(r.whitened) - abs((x[i] - sums / n) @ axes[:, -k] / math.sqrt(values[-k]))) < 1e-6
            assert abs(r.explained - values[-k] / values.sum()) < 1e-9 and r.identity_error < 1e-9
    assert by_key[1000, 2].whitened == by_key[0, 2].whitened
    _, place = np.unique(x, axis=0, return_index=True)
    white = np.array([[by_key[i, k].whitened for k in range(1, 5)] for i in place.tolist()])
    assert np.abs(np.cov(white.T, bias=True) - np.eye(4)).max() < 1e-6


def test_covariance_is_centred_before_rounding():
    # Far from zero, products of doubles would lose the variance altogether.
    x = [10 ** 12 + v for v in (1, 2, 3, 4)]
    model = solve(4, [sum(x)], np.array([[sum(v * v for v in x)]], object), 1)
    assert model.variances[0] == float(Fraction(5, 4))


def test_few_or_no_vectors(spark):
    assert run(spark, []) == [] and run(spark, [(1, None, 0)]) == []
    one = run(spark, [(1, [0.5, 1.0], 0), (2, [0.5, 1.0], 0)])  # a single distinct vector varies in no direction
    assert [(r.component, r.n, r.deviation, r.whitened, r.explained) for r in one] == [(1, 1, 0, None, 0.0), (2, 1, 0, None, 0.0)] * 2
    mixed = run(spark, [(1, [0.0, 1.0], 0), (2, [1.0, 0.0], 0), (3, [1.0], 0)])
    assert {r.vec_id for r in mixed} == {1, 2}
