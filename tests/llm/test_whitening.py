"""Whitened vectors against numpy's eigenvectors of the covariance matrix."""

import numpy as np
import pytest

from quarry.llm import whitening

VECTORS = "vec_id long, embedding array<float>, n string, x string"


def expected(vectors, count):
    """Mean, unit eigenvectors and eigenvalues of the distinct vectors in fixed point."""
    x = np.unique(np.array([np.floor(256 * np.float32(v).astype(float)) for v in vectors]), axis=0)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True).reshape(x.shape[1], -1))
    return len(x), x.sum(axis=0), values[::-1][:count], axes[:, ::-1][:, :count], values.sum()


@pytest.mark.parametrize("width,rank", [(3, 3), (20, 20), (20, 5), (64, 64)])
def test_components_match_numpy(spark, width, rank):
    rng = np.random.default_rng(width + rank)
    some = rng.standard_normal((500, rank)) * np.linspace(3, 1, rank) @ rng.standard_normal((rank, width)) / 4 + 1
    some = [*some.tolist(), *some[:50].tolist()]
    odd = [None, [], [1.0], [None] * width, [float("nan")] + [0.0] * (width - 1), [float("inf")] * width, [1e30] * width]
    rows = [(i, v, "clash", "clash") for i, v in enumerate([*some, *odd])]
    found = whitening.whiten(spark.createDataFrame(rows, VECTORS).repartition(7)).toPandas()
    n, sums, values, axes, trace = expected(some, 4)
    k = min(4, width)
    assert sorted(found.vec_id) == sorted(np.repeat(np.arange(550), k)) and (found.n == n).all() and (found.identity_error < 1e-9).all()
    x = np.floor(256 * np.float32(some).astype(float))
    for c, part in found.groupby("component"):
        part = part.sort_values("vec_id")
        whitened = (x - sums / n) @ axes[:, c - 1] / np.sqrt(values[c - 1])
        assert np.allclose(whitened * np.sign(whitened[0] * part.whitened.iloc[0]), part.whitened, atol=1e-8)
        assert np.allclose(part.explained, values[c - 1] / trace, rtol=1e-9)
        assert part.deviation.tolist() == [int(((n * v - sums) ** 2).sum()) for v in x.astype(np.int64)]


def test_repeated_eigenvalues_are_all_found():
    x = np.diag([5.0, 5.0, 5.0, 2.0, *[1.0] * 30])
    multiply = lambda right: (np.linalg.qr(x @ right, "r"), x.T @ x @ right, 0.0)
    axes, values = whitening.principal_components(multiply, 34, 4)
    assert np.allclose(values, [5, 5, 5, 2]) and np.allclose(axes.T @ axes, np.eye(4)) and np.allclose(np.abs(axes[:3, :3].T @ axes[:3, :3]), np.eye(3))


def test_large_sums_and_vectors_without_variance(spark):
    far = spark.createDataFrame([(1, [8e6, 0.0], "", ""), (2, [-8e6, 1.0], "", ""), (None, [-8e6, 1.0], "", "")], VECTORS)
    found = whitening.whiten(far).collect()
    assert sorted((str(r.vec_id), r.component, r.n) for r in found) == [("1", 1, 2), ("2", 1, 2), ("None", 1, 2)] and {r.deviation for r in found} == {None}
    assert all(abs(abs(r.whitened) - 1) < 1e-12 and abs(r.distance - 8e6) < 1e-6 for r in found)
    same = spark.createDataFrame([(i, [1.0, 2.0], "", "") for i in range(3)], VECTORS)
    assert whitening.whiten(same).count() == 0 and whitening.whiten(same.limit(0)).count() == 0
