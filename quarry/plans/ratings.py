"""Rating jobs over ``ratings`` (rating_id, user, item, rating, rated_at): ALS training error,
prediction of later pairs, the composite-key join to the latest rating, and a sum observed
while writing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quarry.operators.recommend import fit_als, predict_pairs, recommend_unrated
from quarry.operators.regression import mean_squared_error
from quarry.session import checkpointed, output_dir, table

SEED = 42
# 2026-01-01 00:00:00 UTC in seconds since the epoch: the train / predict cut of als_predict_pairs.
CUTOFF_EPOCH_SECONDS = 1767225600


def ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "ratings")


def training_ratings(df: DataFrame) -> DataFrame:
    """Rows with a rating, each rating_id once (rows sharing a rating_id are copies)."""
    return df.where(F.col("rating").isNotNull()).dropDuplicates(["rating_id"])


def ratings_als_training_mse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank-10 ALS (20 iterations, lambda 0.01) and its MSE over the training ratings, each scored once."""
    train = training_ratings(ratings(spark, tables_dir)).transform(checkpointed)
    model = fit_als(train, seed=SEED)
    model.write().save(f"{output_dir(spark, 'als')}/model")
    scored = predict_pairs(model, train)
    mse = scored.agg(mean_squared_error("prediction", "rating").alias("mse"))
    counts = train.agg(F.count(F.lit(1)).alias("ratings_used"), F.count_distinct("user").alias("users"),
                       F.count_distinct("item").alias("items"))
    c, m = counts.first(), mse.first()
    return spark.createDataFrame([(c["ratings_used"], c["users"], c["items"], m["mse"])],
                                 "ratings_used long, users long, items long, mse double")


def als_predict_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on ratings before 2026; predict every distinct pair rated from 2026 on whose user
    and item are both known to the model."""
    usable = (ratings(spark, tables_dir).where(F.col("rating").isNotNull() & F.col("rated_at").isNotNull())
              .dropDuplicates(["rating_id"]).withColumn("_q_early", F.unix_seconds("rated_at") < CUTOFF_EPOCH_SECONDS)
              .transform(checkpointed))
    model = fit_als(usable.where("_q_early"), seed=SEED)
    pairs = usable.where(~F.col("_q_early")).select("user", "item").distinct()
    return predict_pairs(model, pairs).select("user", "item", "prediction")


def user_item_recommendations(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """For every user the ``k`` items they haven't rated that the rank-10 factor model scores highest."""
    train = training_ratings(ratings(spark, tables_dir)).transform(checkpointed)
    model = fit_als(train, seed=SEED)
    return recommend_unrated(model.userFactors, model.itemFactors, train.select("user", "item"), k)


def latest_per_pair(df: DataFrame) -> DataFrame:
    """Per (user, item): the rating of the latest row (null rated_at is earliest; ties go to
    the larger rating_id).  Partial aggregation keeps a hot user cheap."""
    order = F.struct(F.coalesce(F.unix_micros("rated_at"), F.lit(-(2 ** 63)).cast("long")).alias("t"),
                     F.col("rating_id").alias("id"))
    return df.groupBy("user", "item").agg(F.max_by("rating", order).alias("latest_rating"))


def latest_rating_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rating joined on (user, item) with the latest rating of that pair."""
    df = ratings(spark, tables_dir)
    return df.join(latest_per_pair(df), ["user", "item"], "inner").select(
        "rating_id", "user", "item", "rating", "latest_rating")


LATEST_RATING_JOIN_SQL = """
WITH latest AS (
  SELECT "user", item,
         arg_max_null(rating, (coalesce(epoch_us(rated_at), -9223372036854775808), rating_id)) AS latest_rating
  FROM ratings GROUP BY "user", item)
SELECT r.rating_id, r."user", r.item, r.rating, l.latest_rating
FROM ratings r JOIN latest l ON r."user" = l."user" AND r.item = l.item
"""


def write_with_observed_sum(df: DataFrame, path: str, value: str = "rating", mode: str = "errorifexists") -> dict:
    """Write the rows with a ``value`` and obtain their count and sum in the same pass.

    The metrics ride along with the write (an observation), so they describe exactly the
    committed rows; retried task attempts are not counted twice.
    """
    obs = Observation("written")
    kept = df.where(F.col(value).isNotNull())
    kept.observe(obs, F.count(F.lit(1)).alias("rows_written"), F.sum(value).alias("rating_sum")) \
        .write.mode(mode).parquet(path)
    return obs.get


def observed_rating_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the usable ratings and report their count and rating sum from that pass."""
    got = write_with_observed_sum(ratings(spark, tables_dir), output_dir(spark, "usable_ratings"))
    return spark.createDataFrame([(got["rows_written"], got["rating_sum"])], "rows_written long, rating_sum double")


OBSERVED_RATING_SUM_SQL = """
SELECT count(*) AS rows_written, sum(rating) AS rating_sum FROM ratings WHERE rating IS NOT NULL
"""


def item_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item: ratings (copies of one rating_id once, null ratings left out), their mean,
    and distinct raters.  Distinct raters come from (item, user) pairs combined before the
    shuffle, so a catalog item rated by most users is split like any other key."""
    rated = ratings(spark, tables_dir).where(F.col("rating").isNotNull()).dropDuplicates(["rating_id"])
    return rated.groupBy("item").agg(F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("mean_rating"),
                                     F.count_distinct("user").alias("raters"))


ITEM_RATING_STATS_SQL = """
SELECT item, count(*) AS ratings, avg(rating) AS mean_rating, count(DISTINCT "user") AS raters
FROM (SELECT DISTINCT ON (rating_id) * FROM ratings WHERE rating IS NOT NULL)
GROUP BY item
"""
