"""Concepts of a document-term matrix against numpy's singular value decomposition."""

import numpy as np
import pytest

from quarry.operators import concepts

ENTRIES = "doc string, term string, weight double"


@pytest.mark.parametrize("block", [512, 9])
def test_concepts_match_numpy(spark, monkeypatch, block):
    monkeypatch.setattr(concepts, "BLOCK_DOCS", block)
    rng = np.random.default_rng(2)
    a = rng.poisson(0.5, (60, 200)) * rng.gamma(1, 1, 200) + 3 * np.outer(rng.random(60) > 0.7, rng.random(200) > 0.8)
    a[:, 7] = 0
    rows = [(f"d{i}", f"t{j}", float(a[i, j])) for i in range(60) for j in range(200) if a[i, j] or (i == 0 and j == 7)]
    found, values = concepts.term_concepts(spark.createDataFrame(rows, ENTRIES).repartition(4), 6, 1e-9)
    left, want, right = np.linalg.svd(a)
    assert np.allclose(values, want[:6], rtol=1e-6)
    v = np.zeros((200, 6))
    for r in found.collect():
        v[int(r.term[1:])] = r.weights
    assert found.count() == 200 and np.allclose(v.T @ v, np.eye(6), atol=1e-8) and (v[np.abs(v).argmax(axis=0), range(6)] > 0).all()
    assert np.allclose(np.abs((v * right[:6].T).sum(axis=0)), 1, atol=1e-4)


def test_small_and_empty_matrices(spark):
    found, values = concepts.term_concepts(spark.createDataFrame([("d", "a", 3.0), ("d", "b", 4.0), ("e", "c", 0.0)], ENTRIES))
    assert np.allclose(values, [5]) and {r.term: tuple(np.round(r.weights, 9)) for r in found.collect()} == {"a": (0.6,), "b": (0.8,), "c": (0.0,)}
    found, values = concepts.term_concepts(spark.createDataFrame([("d", "a", 0.0)], ENTRIES))
    assert values == [] and [tuple(r) for r in found.collect()] == [("a", [])]
    found, values = concepts.term_concepts(spark.createDataFrame([], ENTRIES))
    assert values == [] and found.count() == 0
