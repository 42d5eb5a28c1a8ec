"""Principal components of vectors, and vectors whitened by them."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.batches import saved
from quarry.session import table

#: Vectors are stored in blocks of this many, so that each pass reads few large rows.
BLOCK_ROWS = 1024
#: Partial results of tasks are merged in so many groups before the driver merges the groups.
GROUPS = 64
#: Directions found in each pass over the vectors.
DIRECTIONS = 8
#: A component is found when what it leaves over is below this share of the largest one's deviation.
TOLERANCE = 1e-14
#: Below this share of the largest deviation a direction counts as having none.
FLAT = 1e-10
#: Entries are whole numbers below this in size.
LARGEST = 1 << 31


def fixed_point(vector: Column, scale: int) -> Column:
    """A vector's entries times ``scale``, rounded down to whole numbers.

    Null for a vector that is null or empty, or holds an entry that is null, not finite or too large."""
    entries = vector.cast("array<double>")
    fits = F.forall(entries, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x * scale) < LARGEST), F.lit(False)))
    return F.when((F.size(entries) > 0) & fits, F.transform(entries, lambda x: F.floor(x * scale).cast("int")))


def matrix(rows: pa.Array) -> np.ndarray:
    """Arrow lists of equal length as a matrix."""
    return rows.flatten().to_numpy().reshape(len(rows), -1)


def packed(vectors: DataFrame) -> DataFrame:
    """Store the one column of ``vectors`` as blocks of many rows, each as the bytes of a matrix."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [matrix(batch[0].slice(i, BLOCK_ROWS)).astype("<i4").tobytes() for i in range(0, len(batch), BLOCK_ROWS)]
            yield pa.RecordBatch.from_arrays([pa.array(parts, pa.binary())], ["rows"])

    return saved(vectors.mapInArrow(pack, "rows binary"), "vector-blocks")


def reduced(blocks: DataFrame, width: int, part: Callable, merge: Callable) -> tuple:
    """Apply ``part`` to the matrix of each block and ``merge`` lists of results, until one is left.

    Results are merged in each task, then in groups of tasks, then here."""
    row = lambda result: pa.table({"part": pa.array([pickle.dumps(result)], pa.binary())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            for raw in batch["rows"]:
                own = part(np.frombuffer(raw.as_buffer(), "<i4").reshape(-1, width))
                held = own if held is None else merge([held, own])
        if held is not None:
            yield from row(held).to_batches()

    tasks = blocks.mapInArrow(run, "part binary").select("part", (F.spark_partition_id() % GROUPS).alias("group"))
    groups = tasks.groupBy("group").applyInArrow(lambda g: row(merge([pickle.loads(p) for p in g["part"].to_pylist()])), "part binary")
    return merge([pickle.loads(r.part) for r in groups.collect()])


def products(blocks: DataFrame, mean: np.ndarray, n: int, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """One pass of X times ``right``, then the transpose of X times that.

    X holds the vectors less their mean, over the root of their number.  Returns the triangular factor
    of the first product, which itself stays in the tasks, the second product, and the sum of X's squares."""

    def part(rows: np.ndarray) -> tuple:
        x = (rows - mean) / np.sqrt(n)
        left = x @ right
        return np.linalg.qr(left, "r"), x.T @ left, float((x * x).sum())

    def merge(parts: list) -> tuple:
        factors, back, squares = zip(*parts, strict=True)
        return np.linalg.qr(np.concatenate(factors), "r"), sum(back), sum(squares)

    return reduced(blocks, len(mean), part, merge)


def new_directions(wanted: np.ndarray, known: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Unit vectors at right angles to each other and to the ``known`` ones, which span ``wanted`` first.

    Where ``wanted`` brings nothing new, random directions fill up, so that no part of the space is missed."""
    found = known
    width = min(DIRECTIONS, len(known) - known.shape[1])
    for v in [*wanted.T, *rng.standard_normal((2 * width, len(known)))]:
        size = np.linalg.norm(v)
        for _ in range(3):
            v = v - found @ (found.T @ v)
        if found.shape[1] < known.shape[1] + width and np.linalg.norm(v) > FLAT * size:
            found = np.column_stack([found, v / np.linalg.norm(v)])
    return found[:, known.shape[1]:]


def principal_components(multiply: Callable, width: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` leading right singular vectors of a matrix X as columns, and their singular values.

    Golub-Kahan-Lanczos bidiagonalisation in blocks: products with X and its transpose alternate, and
    new directions on either side are made orthogonal to all earlier ones.  A left direction has an entry
    for each row of X, so it is never stored: it is X times a short vector, and its products with others
    follow from its product with the transpose.  ``multiply`` makes both products in one pass."""
    rng = np.random.default_rng(0)
    v, short, back, small = np.zeros((width, 0)), np.zeros((width, 0)), np.zeros((width, 0)), np.zeros((0, 0))
    new = new_directions(np.zeros((width, 0)), v, rng)
    while True:
        shares = back.T @ new
        right = new - short @ shares
        again = back.T @ right
        factor, product, _ = multiply(right - short @ again)
        _, sizes, turn = np.linalg.svd(factor, full_matrices=False)
        kept = sizes > FLAT * max(sizes[0], np.linalg.norm(small))
        turned = turn[kept].T / sizes[kept]
        small = np.block([[small, shares + again], [np.zeros((kept.sum(), small.shape[1])), sizes[kept, None] * turn[kept]]])
        v, short, back = np.column_stack([v, new]), np.column_stack([short, (right - short @ again) @ turned]), np.column_stack([back, product @ turned])
        left, values, rows = np.linalg.svd(small, full_matrices=False)
        components = v @ rows[:count].T
        rest = np.linalg.norm(back @ left[:, :count] - components * values[:count], axis=0)
        if v.shape[1] == width or (len(rest) == count and (rest <= TOLERANCE * values[0]).all()):
            found = values[:count] > FLAT * values.max(initial=0)
            return components[:, found], values[:count][found]
        new = new_directions(product @ turned, v, rng)


def whiten(vectors: DataFrame, components: int = 4, scale: int = 256, vector: str = "embedding", key: str = "vec_id") -> DataFrame:
    """Project vectors on their leading principal components, each scaled to unit variance.

    Entries count as whole multiples of 1/``scale``, rounded down.  Mean and components are those of the
    distinct vectors, so copies don't weigh more.  A vector that is null or empty, or that holds an entry
    that is null, not finite or 2^31 or more after scaling, takes no part; nor does one of another length
    than the most common (of equally common ones, the longest).

    Returns a row for each other row of ``vectors`` and component: ``key``, ``component`` (1 has the
    largest variance), ``n`` (distinct vectors), ``deviation`` (the squared distance from the mean, times
    ``n`` squared, exactly; null beyond 64 bits), ``distance`` (from the mean), ``whitened``, ``explained``
    (share of all variance) and ``identity_error`` (largest difference between the covariance of whitened
    vectors and the identity).  Directions without variance are no components: if all vectors are equal,
    there are no rows."""
    spark = vectors.sparkSession
    schema = ("id long, component int, n long, deviation long, distance double, whitened double, explained double, identity_error double")
    points = saved(vectors.select(F.col(key).cast("long").alias("id"), fixed_point(F.col(vector), scale).alias("x")).where("x is not null"), "points")
    common = points.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    nothing = spark.createDataFrame([], schema).withColumnRenamed("id", key)
    if common is None:
        return nothing
    width = common.width
    points = points.where(F.size("x") == width)
    blocks = packed(points.select("x").distinct())
    n, sums = reduced(blocks, width, lambda x: (len(x), x.sum(axis=0, dtype=np.int64)), lambda parts: tuple(map(sum, zip(*parts, strict=True))))
    multiply = lambda right: products(blocks, sums / n, n, right)
    axes, deviations = principal_components(multiply, width, components)
    if not len(deviations):
        return nothing
    axes = axes / deviations
    factor, _, variance = multiply(axes)
    error = float(np.abs(factor.T @ factor - np.eye(len(deviations))).max())
    explained = deviations ** 2 / variance
    k, mean, all_squares = len(deviations), sums / n, sum(int(s) ** 2 for s in sums)

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch["x"]).astype(np.int64)
            reach = max(np.abs(x).max(initial=0), np.abs(sums).max()) * np.abs(x).max(initial=0) * float(width)
            exact = x if reach < 2 ** 62 else x.astype(object)
            squares, crossed = (exact * exact).sum(axis=1).tolist(), (exact @ sums.astype(exact.dtype)).tolist()
            deviation = [n * n * s - 2 * n * c + all_squares for s, c in zip(squares, crossed, strict=True)]
            deviation = pa.array([d if d < 1 << 63 else None for d in deviation], pa.int64())
            centred = x - mean
            row = np.repeat(np.arange(len(x)), k)
            yield pa.RecordBatch.from_arrays([
                batch["id"].take(pa.array(row)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))), pa.array(np.full(len(row), n)),
                deviation.take(pa.array(row)), pa.array(np.linalg.norm(centred, axis=1)[row] / scale), pa.array((centred @ axes).ravel()),
                pa.array(np.tile(explained, len(x))), pa.array(np.full(len(row), error))], [f.split()[0] for f in schema.split(", ")])

    return points.mapInArrow(transform, schema).withColumnRenamed("id", key)


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """All embeddings on their four leading principal components."""
    return whiten(table(spark, tables, "embeddings"))
