"""k-means jobs over ``named_points`` (point_id, name, features array<double> of 3)."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.clustering import assign, centers_table, cost, fit_kmeans, model_centers, nearest, valid_points
from quarry.session import checkpointed, table, write_report

SEED = 42


def points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "named_points")


def kmeans_named_points(spark: SparkSession, tables_dir: str, k: int = 3, max_iter: int = 10) -> DataFrame:
    """Cluster valid points into k groups; each point gets its nearest reported center.
    Centers, cost and the count of skipped points are written as a report."""
    valid, invalid = valid_points(points(spark, tables_dir))
    valid = valid.transform(checkpointed)
    centers = model_centers(fit_kmeans(valid, k, max_iter, SEED))
    write_report(spark, "kmeans", {"centers": centers, "cost": cost(valid, centers), "skipped": invalid.count()})
    return assign(valid, centers).select("point_id", "name", "cluster")


def cluster_summary(spark: SparkSession, df: DataFrame, k: int, iterations: int) -> DataFrame:
    """Fit k-means on the valid points of ``df``; one row per center with its member count
    and the total cost."""
    valid, _ = valid_points(df)
    valid = valid.transform(checkpointed)
    centers = model_centers(fit_kmeans(valid, k, iterations, SEED))
    total = cost(valid, centers)
    members = assign(valid, centers).groupBy("cluster").agg(F.count(F.lit(1)).alias("members"))
    return (centers_table(spark, centers).join(members, "cluster", "left")
            .select("cluster", "center", F.coalesce("members", F.lit(0)).cast("long").alias("members"),
                    F.lit(total).alias("cost")))


def kmeans_from_args(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The command-line k-means job with k = 3 and 10 iterations on the points table."""
    return cluster_summary(spark, points(spark, tables_dir), 3, 10)


def compare_k(valid: DataFrame, ks: Iterable[int], iterations: int = 10) -> DataFrame:
    """Cluster the points with each number of groups: cost, silhouette (by squared distances), and
    whether that number separates them best.  The smallest of equally good numbers is chosen."""
    valid = valid.transform(checkpointed)
    scored = ClusteringEvaluator(featuresCol="_q_x", predictionCol="cluster", metricName="silhouette", distanceMeasure="squaredEuclidean")
    rows = []
    for k in ks:
        centers = model_centers(fit_kmeans(valid, k, iterations, SEED))
        grouped = assign(valid, centers).select(array_to_vector("features").alias("_q_x"), "cluster")
        several = grouped.select("cluster").distinct().count() > 1
        rows.append((k, cost(valid, centers), scored.evaluate(grouped) if several else 0.0))
    best = max(rows, key=lambda r: (r[2], -r[0]))
    return valid.sparkSession.createDataFrame([(*r, r is best) for r in rows], "k int, cost double, silhouette double, chosen boolean")


def kmeans_choose_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Say which of 2 to 10 groups separates the valid points best."""
    return compare_k(valid_points(points(spark, tables_dir))[0], range(2, 11))


def fixed_centers(valid: DataFrame, k: int = 3) -> list[list[float]]:
    """The features of the k valid points with the lowest point_id, in that order."""
    return [[float(x) for x in r[0]] for r in valid.orderBy("point_id").select("features").limit(k).collect()]


def kmeans_cost_fixed_centers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid point count and the sum of squared distances to the nearest fixed center."""
    valid, _ = valid_points(points(spark, tables_dir))
    centers = fixed_centers(valid)
    _, d = nearest("features", centers)
    return valid.agg(F.count(F.lit(1)).alias("points"), F.coalesce(F.sum(d), F.lit(0.0)).alias("cost"))


def kmeans_assign_fixed_centers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest fixed center and squared distance for every valid point."""
    valid, _ = valid_points(points(spark, tables_dir))
    return assign(valid, fixed_centers(valid)).select("point_id", "cluster", "distance_sq")


_FIXED_SQL = """
WITH v AS (SELECT * FROM named_points
           WHERE features IS NOT NULL AND len(features) = 3
             AND len(list_filter(features, lambda x: x IS NULL OR isnan(x))) = 0),
c AS (SELECT features AS c, row_number() OVER (ORDER BY point_id) - 1 AS i FROM v ORDER BY point_id LIMIT 3),
d AS (SELECT v.point_id, c.i,
             (v.features[1] - c.c[1]) * (v.features[1] - c.c[1]) + (v.features[2] - c.c[2]) * (v.features[2] - c.c[2])
             + (v.features[3] - c.c[3]) * (v.features[3] - c.c[3]) AS d
      FROM v, c),
best AS (SELECT point_id, arg_min(i, (d, i)) AS cluster, min(d) AS distance_sq FROM d GROUP BY point_id)"""

KMEANS_ASSIGN_FIXED_CENTERS_SQL = _FIXED_SQL + """
SELECT point_id, CAST(cluster AS INTEGER) AS cluster, distance_sq FROM best
"""

KMEANS_COST_FIXED_CENTERS_SQL = _FIXED_SQL + """
SELECT count(*) AS points, coalesce(sum(distance_sq), 0.0) AS cost FROM best
"""
