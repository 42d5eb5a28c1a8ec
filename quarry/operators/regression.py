"""Linear models without intercept: least squares and the L1-penalized (lasso) variant."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def feature_vector(cols: list[str]) -> F.Column:
    """A dense vector of the given numeric columns, as doubles."""
    return array_to_vector(F.array(*[F.col(c).cast("double") for c in cols]))


def fit_least_squares(df: DataFrame, features: list[str], label: str) -> LinearRegressionModel:
    """Exact least squares, no intercept, no penalty: MLlib's normal-equation solver, which
    aggregates X'X and X'y across the cluster and solves the small system on the driver."""
    data = df.select(feature_vector(features).alias("_q_x"), F.col(label).cast("double").alias("_q_y"))
    return LinearRegression(featuresCol="_q_x", labelCol="_q_y", fitIntercept=False, regParam=0.0,
                            solver="normal", standardization=False).fit(data)


def fit_lasso(df: DataFrame, features: list[str], label: str, penalty: float = 0.01,
              max_iter: int = 1000, tol: float = 1e-12) -> LinearRegressionModel:
    """Minimize (1 / 2n) sum (w.x - y)^2 + penalty * |w|_1 with no intercept and unscaled features."""
    data = df.select(feature_vector(features).alias("_q_x"), F.col(label).cast("double").alias("_q_y"))
    return LinearRegression(featuresCol="_q_x", labelCol="_q_y", fitIntercept=False, regParam=penalty,
                            elasticNetParam=1.0, standardization=False, maxIter=max_iter, tol=tol).fit(data)


def predict_linear(model: LinearRegressionModel, df: DataFrame, features: list[str], out: str = "prediction") -> DataFrame:
    """Add ``out`` = w . x computed on the JVM from the fitted weights."""
    w = [float(x) for x in model.coefficients.toArray()]
    expr = F.lit(0.0)
    for c, wi in zip(features, w):
        expr = expr + F.col(c).cast("double") * F.lit(wi)
    return df.withColumn(out, expr)


def mean_squared_error(prediction: str = "prediction", label: str = "label") -> F.Column:
    """Mean of (prediction - label)^2, as an aggregate expression."""
    return F.avg(F.pow(F.col(prediction) - F.col(label), 2))
