"""Explicit-feedback matrix factorization (ALS) and scoring."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.indexing import row_index
from quarry.session import output_dir, shared_dir

# Item factors sent to the tasks at once, and the scores that a task holds at once.
SHARD_BYTES = 32 << 20
CHUNK_ITEMS = 4096
CHUNK_USERS = 512


def fit_als(ratings: DataFrame, rank: int = 10, max_iter: int = 20, reg: float = 0.01, seed: int = 42,
            user: str = "user", item: str = "item", rating: str = "rating", blocks: int | None = None) -> ALSModel:
    """Fit ALS.  Lineage is cut every 5 iterations in the shared checkpoint folder, unknown
    users and items are dropped when scoring, and the factor blocks follow the cluster's
    parallelism rather than a fixed 10."""
    spark = ratings.sparkSession
    shared_dir(spark)
    n_blocks = blocks or max(10, spark.sparkContext.defaultParallelism)
    als = ALS(rank=rank, maxIter=max_iter, regParam=reg, seed=seed, userCol=user, itemCol=item, ratingCol=rating,
              coldStartStrategy="drop", checkpointInterval=5, numUserBlocks=n_blocks, numItemBlocks=n_blocks)
    return als.fit(ratings.select(user, item, F.col(rating).cast("float").alias(rating)))


def predict_pairs(model: ALSModel, pairs: DataFrame) -> DataFrame:
    """Add ``prediction`` (double) for each (user, item) pair whose user and item are both known;
    other pairs are dropped."""
    return model.transform(pairs).withColumn("prediction", F.col("prediction").cast("double"))


def recommend_unrated(users: DataFrame, items: DataFrame, rated: DataFrame, k: int = 10, shard_items: int | None = None) -> DataFrame:
    """The ``k`` items that each user hasn't rated with the highest predictions: ``(user, rank, item, prediction)``.

    ``users`` and ``items`` hold factors as ``(id, features)``, ``rated`` the ``(user, item)`` pairs to
    leave out; a tie goes to the smaller item.  The result is exact.  Items are searched in shards of
    bounded size, those with the longest factors first, and a user is done once no item to come can reach
    its list, since a product is never larger than the product of both lengths.  What a user has rated is
    gathered per shard, so even one who rated everything costs a task one shard's worth at a time."""
    spark = users.sparkSession
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
    placed = row_index(items.select("id", "features", length.alias("length")), [F.desc("length"), "id"], "place")
    first = placed.first()
    out = output_dir(spark, "recommendations")
    shard_items = shard_items or max(1, SHARD_BYTES // (8 * len(first.features) if first else 8))
    shard = lambda c: F.floor(F.col(c) / shard_items)
    taken = rated.distinct().join(placed.select(F.col("id").alias("item"), "place"), "item").select(F.col("user").alias("id"), "place")
    state = users.select("id", "features", F.array().cast("array<int>").alias("item"), F.array().cast("array<double>").alias("prediction"))
    number = -(-placed.count() // shard_items)
    for i in range(number):
        part = placed.where(shard("place") == i).orderBy("place").toArrow()
        later = placed.where(F.col("place") == (i + 1) * shard_items).first()
        skip = taken.where(shard("place") == i).groupBy("id").agg(F.collect_list((F.col("place") - i * shard_items).cast("int")).alias("skip"))
        search = _shard_search(part, later.length if later else None, k)
        state.join(skip, "id", "left").mapInArrow(search, f"{_STATE}, open boolean").write.parquet(f"{out}/shard={i}")
        state = spark.read.schema(f"{_STATE}, open boolean").parquet(f"{out}/shard={i}").where("open").drop("open")
        if state.isEmpty():
            break
    if not number:
        return spark.createDataFrame([], "user int, rank int, item int, prediction double")
    found = spark.read.schema(f"{_STATE}, open boolean, shard int").parquet(out).where("not open")
    ranked = found.select(F.col("id").alias("user"), F.posexplode(F.arrays_zip("item", "prediction")).alias("rank", "r"))
    return ranked.select("user", (F.col("rank") + 1).alias("rank"), "r.item", "r.prediction")


_STATE = "id int, features array<float>, item array<int>, prediction array<double>"


def _shard_search(shard: pa.Table, next_length: float | None, k: int):
    """A task's step over batches of users: merge each one's list with its best items of ``shard``.

    ``next_length`` is that of the longest factor in later shards, None for the last shard.  Factors travel
    and stay in single precision; only those being multiplied are widened."""
    ids = shard["id"].to_numpy()
    factors = shard["features"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    lengths = shard["length"].to_numpy()
    margin = 1 + 1e-9

    def best(user: np.ndarray, item: np.ndarray, score: np.ndarray, n: int) -> tuple:
        """The ``k`` best entries of each user, in order, and each user's least score that still counts."""
        order = np.lexsort((item, -score, user))
        user, item, score = user[order], item[order], score[order]
        rank = np.arange(len(user)) - np.searchsorted(user, user)
        least = np.full(n, -np.inf)
        least[user[rank == k - 1]] = score[rank == k - 1]
        return user[rank < k], item[rank < k], score[rank < k], least

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), CHUNK_USERS):
                batch = whole.slice(start, CHUNK_USERS)
                n = len(batch)
                own = batch["features"].flatten().to_numpy().astype(float).reshape(n, -1)
                reach = np.linalg.norm(own, axis=1) * margin
                counts = lambda c: pc.fill_null(pc.list_value_length(batch[c]), 0).to_numpy()
                user, item, score, least = best(np.repeat(np.arange(n), counts("item")), batch["item"].flatten().to_numpy(), batch["prediction"].flatten().to_numpy(), n)
                skip_user, skip = np.repeat(np.arange(n), counts("skip")), batch["skip"].flatten().to_numpy()
                order = np.argsort(skip, kind="stable")
                skip_user, skip = skip_user[order], skip[order]
                for a in range(0, len(ids), CHUNK_ITEMS):
                    rows = np.flatnonzero(reach * lengths[a] >= least)
                    if not len(rows):
                        break
                    scores = np.full((n, min(CHUNK_ITEMS, len(ids) - a)), -np.inf)
                    scores[rows] = own[rows] @ factors[a:a + CHUNK_ITEMS].astype(float).T
                    here = slice(*np.searchsorted(skip, (a, a + CHUNK_ITEMS)))
                    scores[skip_user[here], skip[here] - a] = -np.inf
                    floor = least[:, None]
                    if np.isinf(least).any() and scores.shape[1] > k:
                        floor = np.maximum(floor, np.partition(scores, -k, axis=1)[:, -k:].min(axis=1, keepdims=True))
                    r, c = np.nonzero((scores >= floor) & (scores > -np.inf))
                    user, item, score, least = best(np.concatenate([user, r]), np.concatenate([item, ids[a + c]]), np.concatenate([score, scores[r, c]]), n)
                still = np.full(n, False) if next_length is None else reach * next_length >= least
                offsets = pa.array(np.searchsorted(user, np.arange(n + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays([
                    batch["id"], batch["features"], pa.ListArray.from_arrays(offsets, pa.array(item, pa.int32())),
                    pa.ListArray.from_arrays(offsets, pa.array(score)), pa.array(still)], ["id", "features", "item", "prediction", "open"])

    return search
