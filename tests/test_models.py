import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from quarry.operators.clustering import assign, cost, fit_kmeans, model_centers, valid_points
from quarry.operators.recommend import fit_als, predict_pairs
from quarry.operators.regression import fit_lasso, fit_least_squares


def three_class(spark, labels=(0.0, 1.0, 2.0)):
    # Made-up labeled rows: six per class; feature c dominates class c (10 against 1 elsewhere, summed over rows).
    rows, sid = [], 0
    for c, lab in enumerate(labels):
        for r in range(6):
            f = [0.0, 0.0, 0.0]
            f[c] = 10.0 / 6
            for j in range(3):
                if j != c:
                    f[j] = 1.0 / 6
            rows.append((sid, float(lab), f))
            sid += 1
    return spark.createDataFrame(rows, "sample_id long, label double, features array<double>")


def test_kmeans_recovers_blobs_and_assigns_nearest(spark):
    rng = np.random.default_rng(3)
    centers = np.array([[0.1, 0.1, 0.1], [0.9, 0.1, 0.5], [0.5, 0.9, 0.9]])
    rows = [(i, None, (centers[i % 3] + rng.normal(0, 0.02, 3)).tolist()) for i in range(300)]
    rows += [(1000, "bad", [0.1, 0.2]), (1001, "nan", [float("nan"), 0.0, 0.0])]
    df = spark.createDataFrame(rows, "point_id long, name string, features array<double>")
    valid, invalid = valid_points(df)
    assert invalid.count() == 2
    got = np.array(sorted(model_centers(fit_kmeans(valid, 3, 10, 42))))
    assert np.allclose(got, np.array(sorted(centers.tolist())), atol=0.02)
    assigned = assign(valid, got.tolist()).collect()
    for r in assigned:
        d = [float(np.sum((np.array(r.features) - c) ** 2)) for c in got]
        assert r.cluster == int(np.argmin(d))
    assert math.isclose(cost(valid, got.tolist()), sum(r.distance_sq for r in assigned), rel_tol=1e-9)


def test_least_squares_matches_numpy_and_lasso_penalty_law(spark):
    rng = np.random.default_rng(5)
    x = rng.uniform(1000, 5000, size=(200, 3))
    y = x @ np.array([2.0, -0.5, 1.5]) + rng.normal(0, 50, 200)
    df = spark.createDataFrame([(float(a), float(b), float(c), float(t)) for (a, b, c), t in zip(x, y)],
                               "quota double, bidders double, warning_price double, lowest_price double")
    cols = ["quota", "bidders", "warning_price"]
    w = fit_least_squares(df, cols, "lowest_price").coefficients.toArray()
    assert np.allclose(w, np.linalg.lstsq(x, y, rcond=None)[0], rtol=1e-6)
    norms = [np.abs(fit_lasso(df, cols, "lowest_price", p).coefficients.toArray()).sum() for p in (0.01, 100.0, 10000.0)]
    assert norms[0] >= norms[1] - 1e-6 >= norms[2] - 2e-6


def test_als_prediction_is_factor_dot_product_and_drops_unknown(spark):
    u = np.array([[1.0, 0.5], [0.2, 1.0], [1.0, 1.0], [0.5, 0.1]])
    v = np.array([[1.0, 0.0], [0.0, 1.0], [1.0, 1.0], [0.3, 0.7]])
    full = u @ v.T
    rows = [(i, j, float(full[i, j])) for i in range(4) for j in range(4)]
    ratings = spark.createDataFrame(rows, "user int, item int, rating double")
    model = fit_als(ratings, rank=2, max_iter=20, reg=0.001, blocks=2)
    pairs = spark.createDataFrame([(0, 0), (3, 2), (9, 1)], "user int, item int")
    got = {(r.user, r.item): r.prediction for r in predict_pairs(model, pairs).collect()}
    assert (9, 1) not in got
    uf = {r.id: np.array(r.features) for r in model.userFactors.collect()}
    itf = {r.id: np.array(r.features) for r in model.itemFactors.collect()}
    for (a, b), p in got.items():
        assert math.isclose(p, float(uf[a] @ itf[b]), rel_tol=1e-5)
    scored = predict_pairs(model, ratings).agg(F.avg((F.col("prediction") - F.col("rating")) ** 2)).first()[0]
    assert scored < 1e-3


def test_observed_sum_of_small_values(spark, scratch):
    from quarry.plans.ratings import write_with_observed_sum
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "rating double")
    got = write_with_observed_sum(df, os.path.join(scratch, "written"))
    assert got["rows_written"] == 4 and got["rating_sum"] == 10.0


def test_nearest_of_many_centers_matches_numpy(spark):
    rng = np.random.default_rng(4)
    points, centers = rng.random((60, 3)), rng.random((50, 3))
    df = spark.createDataFrame([(i, p) for i, p in enumerate(points.tolist())], "id long, features array<double>")
    apart = ((points[:, None] - centers) ** 2).sum(axis=2)
    found = {r.id: r.cluster for r in assign(df, centers.tolist()).collect()}
    assert found == dict(enumerate(apart.argmin(axis=1).tolist()))
