"""Main concepts of a document-term matrix of any width, by randomized block power iteration."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import stored

# Directions iterated beyond those asked for; they make the others converge faster.
EXTRA = 12
# Documents, and entries of theirs, multiplied together in one task.  The more they are, the fewer rows of V
# are sent to several tasks.
BLOCK_DOCS = 1 << 13
BLOCK_ENTRIES = 1 << 20
MAX_STEPS = 30


def _matrix(rows: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Arrow lists of equal length as a matrix."""
    flat = (rows.combine_chunks() if isinstance(rows, pa.ChunkedArray) else rows).flatten().to_numpy()
    return flat.reshape(len(rows), -1 if len(rows) else 0)


def _summed(parts: DataFrame, size: int) -> np.ndarray:
    """The sum of the arrays in column ``z``, added up in the cluster: ``size`` numbers reach the driver."""
    out = np.zeros(size)
    for r in parts.select(F.posexplode("z")).groupBy("pos").agg(F.sum("col").alias("s")).collect():
        out[r.pos] = r.s
    return out


def _products(rows: DataFrame) -> np.ndarray:
    """The products of each two columns of the tall matrix whose rows are in ``z``."""
    width = len(rows.first().z)

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            z = _matrix(batch["z"])
            total += z.T @ z if len(z) else 0
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel()])], ["z"])

    return _summed(rows.select("z").mapInArrow(part, "z array<double>"), width * width).reshape(width, width)


def _upright(products: np.ndarray) -> np.ndarray:
    """What to multiply a tall matrix by so that its columns are orthonormal, given their products.

    Directions that hold nothing are left out."""
    sizes, turn = np.linalg.eigh(products)
    kept = sizes > 1e-13 * max(sizes.max(), np.finfo(float).tiny)
    return turn[:, kept] / np.sqrt(sizes[kept])


def _power_step(docs: DataFrame, needed: DataFrame, rows: DataFrame, turn: np.ndarray) -> tuple[DataFrame, np.ndarray]:
    """With V = rows x turn, the rows of A'AV, and the products of the columns of AV.

    A task takes a block of documents and the rows of V for their terms alone.  The products are summed
    with the rows, under negative numbers."""
    width = turn.shape[1]

    def multiply(docs: pa.Table, own: pa.Table) -> pa.Table:
        terms, v = own["term"].to_numpy(), _matrix(own["z"]) @ turn
        order = np.argsort(terms)
        lists = docs["terms"].combine_chunks()
        column = order[np.searchsorted(terms, lists.flatten().to_numpy(), sorter=order)]
        row = np.repeat(np.arange(len(docs)), pc.list_value_length(lists).to_numpy())
        x = docs["weights"].combine_chunks().flatten().to_numpy()
        left, back = np.zeros((len(docs), width)), np.zeros_like(v)
        for i in range(width):
            left[:, i] = np.bincount(row, x * v[column, i], len(left))
            back[:, i] = np.bincount(column, x * left[row, i], len(back))
        z = np.vstack([back, left.T @ left])
        offsets = pa.array(np.arange(0, z.size + 1, width), pa.int32())
        return pa.table({"term": np.concatenate([terms, -1 - np.arange(width)]), "z": pa.ListArray.from_arrays(offsets, pa.array(z.ravel()))})

    right = needed.join(rows, "term").groupBy("block")
    parts = docs.groupBy("block").cogroup(right).applyInArrow(multiply, "term long, z array<double>")
    total = parts.groupBy("term").agg(*[F.sum(F.get("z", F.lit(i))).alias(f"z{i}") for i in range(width)])
    both = stored(total.select("term", F.array(*[f"z{i}" for i in range(width)]).alias("z")), "directions")
    products = both.where("term < 0").orderBy(F.desc("term")).collect()
    return both.where("term >= 0"), np.array([r.z for r in products])


def term_concepts(weights: DataFrame, k: int = 20, tolerance: float = 1e-3) -> tuple[DataFrame, list[float]]:
    """The ``k`` leading right singular vectors of the matrix with a row per document and a column per term.

    ``weights`` holds its entries ``(doc, term, weight)``.  Returns ``(term, weights)``, with each term's
    element in every vector, and the singular values, largest first; those below 1e-9 times the largest are
    left out.  The largest element of each vector is positive.  Steps go on until no value changes by more
    than ``tolerance`` of itself.  Everything as long as the vocabulary or the documents stays in tables."""
    terms = stored(weights.select("term").distinct().withColumn("id", F.monotonically_increasing_id()), "terms")
    entries = weights.join(terms, "term").select("doc", F.struct(F.col("id").alias("t"), F.col("weight").cast("double").alias("w")).alias("e"))
    docs = stored(entries.groupBy("doc").agg(F.collect_list("e").alias("e")).select(F.xxhash64("doc").alias("doc"), F.col("e.t").alias("terms"), F.col("e.w").alias("weights")), "documents")
    n_docs, n_entries = docs.agg(F.count("*"), F.coalesce(F.sum(F.size("terms")), F.lit(0))).first()
    blocks = max(1, -(-n_docs // BLOCK_DOCS), -(-n_entries // BLOCK_ENTRIES))
    docs = docs.select(F.pmod("doc", F.lit(blocks)).alias("block"), "terms", "weights")
    needed = stored(docs.select("block", F.explode("terms").alias("term")).distinct(), "block-terms")
    width = k + EXTRA
    random = [F.xxhash64("id", F.lit(i)) / F.lit(float(1 << 63)) for i in range(width)]
    rows = stored(terms.select(F.col("id").alias("term"), F.array(*random).alias("z")), "directions")
    values, turn = np.zeros(0), None
    if not rows.isEmpty():
        turn = _upright(_products(rows))
        for _ in range(MAX_STEPS):
            before, last = values, (rows, turn)
            rows, products = _power_step(docs, needed, rows, turn)
            sizes, mix = np.linalg.eigh(products)
            values = np.sqrt(np.maximum(sizes[::-1][:k], 0))
            if not values.max(initial=0) or (len(values) == len(before) and (np.abs(values - before) <= tolerance * values).all()):
                break
            turn = _upright(_products(rows))
        values = values[values > 1e-9 * values.max(initial=0)]
        rows, turn = last[0], last[1] @ mix[:, ::-1][:, :len(values)]
    if not len(values):
        return terms.select("term", F.array().cast("array<double>").alias("weights")), []

    def largest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                v = _matrix(batch["z"]) @ turn
                top = v[np.abs(v).argmax(axis=0), np.arange(v.shape[1])]
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(top))), pa.array(top)], ["i", "top"])

    tops = rows.mapInArrow(largest, "i long, top double").groupBy("i").agg(F.max_by("top", F.abs("top")).alias("top")).collect()
    signed = turn * np.array([np.sign(r.top) for r in sorted(tops, key=lambda r: r.i)])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = _matrix(batch["z"]) @ signed if len(batch) else []
            yield pa.RecordBatch.from_arrays([batch["term"], pa.array(list(v), pa.list_(pa.float64()))], ["id", "weights"])

    return rows.mapInArrow(project, "id long, weights array<double>").join(terms, "id").select("term", "weights"), values.tolist()
