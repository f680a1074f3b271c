"""Whitened vectors agree with a plain eigendecomposition of the covariance."""

import numpy as np
import pytest

from tillflow.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, label int, n long"


def _expected(vectors):
    x = np.floor(np.array(vectors, np.float32).astype(float) * 1024) + 100000
    centred = x - x.mean(0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(x))
    order = np.argsort(-values)
    return x, values[order], centred @ directions[:, order] / np.sqrt(np.maximum(values[order], 1e-300))


@pytest.mark.parametrize("width, count", [(24, 3000), (5, 400)])
def test_matches_eigendecomposition(spark, width, count):
    random = np.random.default_rng(width)
    vectors = random.standard_normal((count, width)) @ np.diag(0.8 ** np.arange(width)) + 3
    rows = [(i, v.tolist(), 0, 1) for i, v in enumerate(vectors)]
    odd = [(-1, None, 0, 1), (-2, [None] * width, 0, 1), (-3, [float("nan")] * width, 0, 1), (-4, [], 0, 1), (-5, [float("inf")] * width, 0, 1), (-6, [1.0], 0, 1)]
    got = whiten(spark.createDataFrame(rows + odd, SCHEMA).repartition(7)).collect()
    x, values, whitened = _expected(vectors)
    size = min(8, width)
    assert len(got) == count * size
    deviation = ((count * x - x.sum(0)) ** 2).sum(1)
    found = np.zeros((count, size))
    for r in got:
        found[r.vec_id, r.component - 1] = r.whitened
        assert r.n == count and r.deviation == int(deviation[r.vec_id]) and r.identity_error < 1e-9
        assert abs(r.explained / (values[r.component - 1] / values.sum()) - 1) < 1e-9
    for k in range(size):
        sign = np.sign(found[0, k] * whitened[0, k])
        assert np.abs(found[:, k] * sign - whitened[:, k]).max() < 1e-6


def test_equal_deviations_are_all_found(spark):
    corners = [[a, b, c] for a in (0.0, 1.0) for b in (0.0, 1.0) for c in (0.0, 4.0)]
    rows = [(i, v, 0, 1) for i, v in enumerate(corners)]
    got = whiten(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == 24 and max(r.identity_error for r in got) < 1e-9
    assert sorted(round(r.explained * 18, 6) for r in got if r.vec_id == 0) == [1, 1, 16]


def test_vectors_without_variance_give_no_rows(spark):
    same = spark.createDataFrame([(i, [1.0, 2.0], 0, 1) for i in range(5)], SCHEMA)
    line = spark.createDataFrame([(i, [float(i), 2.0 * i], 0, 1) for i in range(5)] * 2, SCHEMA)
    assert whiten(same).count() == whiten(same.limit(1)).count() == whiten(same.where("false")).count() == 0
    assert {r.component for r in whiten(line).collect()} == {1} and whiten(line).count() == 10
