"""Approximate nearest neighbours by a hierarchical k-means tree with best-bin-first search."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.batches import run_numbers, saved, schema_with
from quarry.session import table

BLOCK_ROWS = 4096


@dataclass
class Tree:
    """Node i has the children ``first[i]`` to ``last[i]`` (none for a leaf) and a center."""

    centers: np.ndarray
    first: np.ndarray
    last: np.ndarray

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector, going to the nearest center on each level."""
        at = np.zeros(len(vectors), np.int64)
        inner = self.last > self.first
        while len(left := np.unique(at[inner[at]])):
            for node in left:
                rows = np.flatnonzero(at == node)
                at[rows] = self.first[node] + nearest(vectors[rows], self.centers[self.first[node]:self.last[node]])
        return at

    def leaves(self, vector: np.ndarray) -> Iterator[int]:
        """All leaves, the one whose center is nearest among those in reach first."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            a, b = self.first[node], self.last[node]
            if a == b:
                yield node
            else:
                apart = ((self.centers[a:b] - vector) ** 2).sum(axis=1)
                for i, d in enumerate(apart.tolist()):
                    heapq.heappush(queue, (d, int(a) + i))

    def way(self, vector: np.ndarray, visits: int, held: dict[int, int], wanted: int) -> list[int]:
        """The first ``visits`` leaves, and more until they hold ``wanted`` keys, of which each leaf has ``held``."""
        way, found = [], 0
        for leaf in self.leaves(vector):
            if len(way) >= visits and found >= wanted:
                break
            way.append(leaf)
            found += held.get(leaf, 0)
        return way


def nearest(vectors: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """The number of each vector's nearest center."""
    return np.argmin((centers ** 2).sum(axis=1) - 2 * vectors @ centers.T, axis=1)


def fit_tree(sample: np.ndarray, branching: int, leaf_rows: int, seed: int, rounds: int = 8) -> Tree:
    """Split the sample by k-means, and each part again until it has at most ``leaf_rows`` vectors."""
    random = np.random.default_rng(seed)
    centers, first, last, parts = [sample.mean(axis=0)], [0], [0], [np.arange(len(sample))]
    node = 0
    while node < len(parts):
        rows = parts[node]
        if len(rows) > leaf_rows:
            own = sample[rows]
            means = own[random.choice(len(own), min(branching, len(own)), replace=False)]
            for _ in range(rounds):
                to = nearest(own, means)
                used = np.unique(to)
                means = np.stack([own[to == i].mean(axis=0) for i in used])
            to = nearest(own, means)
            if len(used := np.unique(to)) > 1:
                first[node], last[node] = len(parts), len(parts) + len(used)
                for i in used:
                    centers.append(means[i])
                    parts.append(rows[to == i])
                    first.append(0)
                    last.append(0)
        node += 1
    return Tree(np.stack(centers), np.array(first), np.array(last))


def stacked(column: pa.Array) -> np.ndarray:
    """Vectors of equal length as a matrix in double precision."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def closest(queries: np.ndarray, vectors: np.ndarray, ids: pa.Array, k: int) -> list[np.ndarray]:
    """The ``k`` nearest keys of each query: its row, their distances, keys and rows.

    ``ids`` lists the keys that share each vector.  A product of matrices finds which vectors can
    be among the nearest; their distances are then taken exactly."""
    keys, owners = ids.flatten().to_numpy(), ids.value_parent_indices().to_numpy()
    first = np.searchsorted(owners, np.arange(len(vectors) + 1))
    squares = (vectors ** 2).sum(axis=1)
    out = []
    for q, (query, row) in enumerate(zip(queries, squares - 2 * queries @ vectors.T, strict=True)):
        bound = np.partition(row, k - 1)[k - 1] if len(row) > k else np.inf
        near = np.flatnonzero(row <= bound + 1e-9 * (squares.max() + query @ query))
        apart = np.sqrt(((vectors[near] - query) ** 2).sum(axis=1))
        n = first[near + 1] - first[near]
        places, apart, rows = np.repeat(first[near], n) + run_numbers(n), np.repeat(apart, n), np.repeat(near, n)
        best = np.lexsort((keys[places], apart))[:k]
        out.append((np.full(len(best), q), apart[best], keys[places][best], rows[best]))
    return [np.concatenate(c) for c in zip(*out, strict=True)]


def search(vectors: DataFrame, is_query: Column, k: int = 10, key: str = "vec_id", vector: str = "embedding", recall: float = 0.94,
           sample_rows: int = 20_000, leaf_rows: int = 1000, branching: int = 12, trial_queries: int = 200, seed: int = 7) -> DataFrame:
    """For each row that ``is_query`` selects, its ``k`` nearest others by Euclidean distance.

    A tree is fitted on about ``sample_rows`` vectors, and every vector is put into its leaf.
    Search visits the leaves that are nearest to the query.  How many is found on about
    ``trial_queries`` queries whose true neighbours are known from comparing them with every row:
    visits widen until ``recall`` of those neighbours is reached.  A query whose leaves hold too few
    keys for ``k`` neighbours goes on to further ones.

    Equal vectors are searched once, and of each only the ``k + 1`` smallest keys can be among the
    results, so many copies of one vector cost no more than one.  Vectors that are null, zero, hold
    a null or non-finite component, or differ in length from most others take no part.  Returns
    ``query_id``, ``rank`` (from 1), ``key`` and ``score``, ties by smaller key; fewer than ``k``
    rows only if there are fewer others.  Keys should be unique: rows with a query's key are not its neighbours."""
    spark = vectors.sparkSession
    v = F.col(vector)
    usable = v.isNotNull() & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    rows = vectors.where(usable).select(F.col(key).cast("long").alias("id"), v.cast("array<double>").alias("v"), is_query.alias("asks")).where("id is not null")
    lengths = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    results = f"query_id long, rank int, {key} long, score double"
    if lengths is None:
        return spark.createDataFrame([], results)
    rows = rows.where(F.size("v") == lengths["n"])
    order = Window.partitionBy("v").orderBy("id")
    distinct = saved(rows.withColumn("n", F.row_number().over(order)).where(F.col("n") <= k + 1).groupBy("v").agg(F.sort_array(F.collect_list("id")).alias("ids")), "vectors")
    total = distinct.count()
    chosen = F.pmod(F.xxhash64("v", F.lit(seed)), F.lit(1 << 30)) < sample_rows / total * (1 << 30)
    sample = distinct.where(chosen).select("v").toArrow()["v"].combine_chunks()
    sample = stacked(sample if len(sample) else distinct.select("v").limit(1).toArrow()["v"].combine_chunks())
    tree = fit_tree(sample, branching, max(4, leaf_rows * len(sample) // total), seed)

    def put(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tree.leaf_of(stacked(batch["v"])))], [*batch.schema.names, "leaf"])

    index = saved(distinct.mapInArrow(put, schema_with(distinct, "leaf long")), "vector-index")
    asking = saved(rows.where("asks").select("v", "id"), "queries")
    queries = asking.groupBy("v").agg(F.min("id").alias("q"))

    trial = queries.orderBy(F.xxhash64("v")).limit(trial_queries).select("v").toArrow()["v"].combine_chunks()
    if not len(trial):
        return spark.createDataFrame([], results)
    trial = stacked(trial)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            q, score, ids, rows = closest(trial, stacked(batch["v"]), batch["ids"], k + 1)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (q, score, ids, batch["leaf"].to_numpy()[rows])], ["q", "score", "id", "leaf"])

    best = Window.partitionBy("q").orderBy("score", "id")
    truth = index.mapInArrow(compare, "q long, score double, id long, leaf long").withColumn("n", F.row_number().over(best)).where(F.col("n") <= k + 1).select("q", "leaf").collect()
    ranks = [{leaf: i for i, leaf in enumerate(tree.leaves(x))} for x in trial]
    needed = np.array([ranks[r.q][r.leaf] for r in truth])
    visits, leaves = 1, len(ranks[0])
    while visits < leaves and (needed < visits).mean() < recall:
        visits = min(leaves, visits + 1 + visits // 8)

    sizes = index.groupBy("leaf").agg(F.count("*").alias("vectors"), F.sum(F.size("ids")).alias("keys")).collect()
    held_keys = {r.leaf: r["keys"] for r in sizes}

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ways = [tree.way(x, visits, held_keys, k + 1) for x in stacked(batch["v"])]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ways, pa.list_(pa.int64()))], ["v", "q", "leaves"])

    blocks = -(-max(r.vectors for r in sizes) // BLOCK_ROWS)
    routed = queries.mapInArrow(route, "v array<double>, q long, leaves array<long>").select("v", "q", F.explode("leaves").alias("leaf")).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    held = index.withColumn("block", F.pmod(F.xxhash64("v"), F.lit(blocks)).cast("int"))

    def visit(asked: pa.Table, own: pa.Table) -> pa.Table:
        if not len(asked) or not len(own):
            return pa.table({c: pa.array([], t) for c, t in (("q", pa.int64()), ("score", pa.float64()), ("id", pa.int64()))})
        vectors, ids = (own[c].combine_chunks() for c in ("v", "ids"))
        q, score, ids, _ = closest(stacked(asked["v"].combine_chunks()), stacked(vectors), ids, k + 1)
        return pa.table({"q": asked["q"].to_numpy()[q], "score": score, "id": ids})

    found = routed.groupBy("leaf", "block").cogroup(held.groupBy("leaf", "block")).applyInArrow(visit, "q long, score double, id long")
    top = found.withColumn("n", F.row_number().over(best)).where(F.col("n") <= k + 1).groupBy("q").agg(F.sort_array(F.collect_list(F.struct("score", "id"))).alias("near"))
    others = F.slice(F.filter("near", lambda x: x.id != F.col("id")), 1, k)
    return asking.join(queries, "v").join(top, "q").select(F.col("id").alias("query_id"), F.posexplode(others).alias("n", "x")).select("query_id", (F.col("n") + 1).alias("rank"), F.col("x.id").alias(key), F.col("x.score").alias("score"))


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return search(table(spark, tables, "embeddings"), F.col("vec_id") % 100 == 0)
