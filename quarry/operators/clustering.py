"""k-means: fitting, centers as a table, nearest-center assignment and cost for given centers.

Assignment to given centers is a JVM expression over the feature array (k small literal
arrays), so it needs no join and no Python.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.vectors import squared_distance


def valid_points(df: DataFrame, features: str = "features", dims: int = 3):
    """``(valid, invalid)``: valid rows hold exactly ``dims`` elements, none null or NaN."""
    f = F.col(features)
    ok = f.isNotNull() & (F.size(f) == dims) & ~F.exists(f, lambda x: x.isNull() | F.isnan(x))
    return df.where(ok), df.where(~ok | ok.isNull())


def fit_kmeans(df: DataFrame, k: int = 3, max_iter: int = 10, seed: int = 42, features: str = "features") -> KMeansModel:
    """Euclidean k-means with parallel k-means++ initialization."""
    data = df.select(array_to_vector(features).alias("_q_x"))
    return KMeans(k=k, maxIter=max_iter, seed=seed, initMode="k-means||", featuresCol="_q_x").fit(data)


def model_centers(model: KMeansModel) -> list[list[float]]:
    return [[float(x) for x in c] for c in model.clusterCenters()]


def centers_table(spark: SparkSession, centers: list[list[float]]) -> DataFrame:
    return spark.createDataFrame([(i, c) for i, c in enumerate(centers)], "cluster int, center array<double>")


def nearest(features: str, centers: list[list[float]]) -> tuple[Column, Column]:
    """(index, squared distance) of the nearest center; the lowest index wins a tie."""
    given = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centers])
    apart = F.transform(given, lambda c, i: F.struct(squared_distance(F.col(features), c).alias("d"), i.alias("i")))
    best = F.array_min(apart)
    return best["i"], best["d"]


def assign(df: DataFrame, centers: list[list[float]], features: str = "features") -> DataFrame:
    """Add ``cluster`` and ``distance_sq`` for the nearest of ``centers``."""
    i, d = nearest(features, centers)
    return df.withColumn("cluster", i.cast("int")).withColumn("distance_sq", d)


def cost(df: DataFrame, centers: list[list[float]], features: str = "features") -> float:
    """Sum of squared distances to the nearest center (0.0 over no rows)."""
    _, d = nearest(features, centers)
    got = df.agg(F.sum(d)).first()[0]
    return float(got) if got is not None else 0.0
