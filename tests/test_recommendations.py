"""Recommended items against a search over every user and item."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle

from quarry.operators import recommend

FACTORS = "id int, features array<float>"


@pytest.mark.parametrize("shard,chunk", [(None, 4096), (40, 7), (1000, 16)])
def test_recommendations_equal_a_full_search(spark, monkeypatch, shard, chunk):
    monkeypatch.setattr(recommend, "CHUNK_ITEMS", chunk)
    monkeypatch.setattr(recommend, "CHUNK_USERS", 9)
    # Whole numbers make ties; user 3 rated everything, user 4 all but three items, user 5 nothing.
    rng = np.random.default_rng(1)
    users, items = rng.integers(-3, 4, (50, 3)), rng.integers(-3, 4, (150, 3)) * np.linspace(2, 0.5, 150).round(1)[:, None]
    users[7] = 0
    rated = {(u, i) for u in range(50) for i in rng.choice(150, 20) if u != 5} | {(3, i) for i in range(150)} | {(4, i) for i in range(147)}
    table = lambda m: spark.createDataFrame([(n, v.tolist()) for n, v in enumerate(m.astype(float))], FACTORS)
    pairs = spark.createDataFrame([(int(u), int(i)) for u, i in rated] * 2, "user int, item int")
    found = recommend.recommend_unrated(table(users), table(items), pairs, 5, shard).collect()
    scores = users @ np.float32(items).astype(float).T
    want = []
    for u in range(50):
        open_items = sorted((-scores[u, i], i) for i in range(150) if (u, i) not in rated)
        want += [(u, n + 1, i, round(-s, 6)) for n, (s, i) in enumerate(open_items[:5])]
    assert sorted((r.user, r["rank"], r.item, round(r.prediction, 6)) for r in found) == sorted(want)


def test_no_factors_give_no_recommendations(spark):
    none, some = spark.createDataFrame([], FACTORS), spark.createDataFrame([(1, [1.0])], FACTORS)
    pairs = spark.createDataFrame([], "user int, item int")
    assert recommend.recommend_unrated(none, none, pairs).count() == 0 and recommend.recommend_unrated(none, some, pairs).count() == 0
    assert [tuple(r) for r in recommend.recommend_unrated(some, some, pairs).collect()] == [(1, 1, 1, 1.0)]


def test_a_shard_reaches_tasks_in_single_precision():
    n, rank = 20_000, 10
    shard = pa.table({"id": pa.array(range(n), pa.int32()), "features": pa.array([[1.0] * rank] * n, pa.list_(pa.float32())), "length": [rank ** 0.5] * n})
    assert len(cloudpickle.dumps(recommend._shard_search(shard, None, 10))) < n * (4 * rank + 4 + 8) + 50_000
