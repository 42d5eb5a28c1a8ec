"""Array and vector expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def argmax_first(arr) -> Column:
    """0-based index of the largest element, scanning from 0 and moving only to a strictly
    larger element (the first wins a tie; a NaN is never larger; a NaN at 0 stays)."""
    a = F.col(arr) if isinstance(arr, str) else arr
    start = F.struct(F.lit(0).alias("i"), F.try_element_at(a, F.lit(1)).alias("best"), F.lit(0).alias("n"))

    def step(acc, x):
        better = (~F.isnan(x)) & (~F.isnan(acc["best"])) & (x > acc["best"])
        return F.struct(F.when(better, acc["n"]).otherwise(acc["i"]).alias("i"),
                        F.when(better, x).otherwise(acc["best"]).alias("best"),
                        (acc["n"] + 1).alias("n"))

    return F.aggregate(a, start, step)


def dense_from_sparse(indices, values, size: int) -> Column:
    """A dense array of ``size`` values: element i is the value at index i, else 0.

    ``indices`` ascend strictly.  Runs of zeros are put between the values row by row, so memory
    holds one row at a time, whatever its width."""
    idx, val = F.coalesce(F.col(indices), F.array().cast("array<int>")), F.col(values)
    gaps = F.zip_with(F.concat(F.array(F.lit(-1)), idx), F.concat(idx, F.array(F.lit(size))), lambda a, b: b - a - 1)
    given = F.coalesce(F.transform(val, lambda x: F.array(x)), F.array().cast("array<array<double>>"))
    none = F.array().cast("array<double>")
    return F.flatten(F.zip_with(gaps, given, lambda gap, x: F.concat(F.array_repeat(F.lit(0.0), gap), F.coalesce(x, none))))


def squared_distance(a, b) -> Column:
    """Squared Euclidean distance of two equal-length arrays."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda s, x: s + x)
