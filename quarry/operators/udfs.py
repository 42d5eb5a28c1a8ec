"""Caller-supplied Python functions, run on the Arrow-batched paths.

- :func:`map_column`      one-to-one, as a scalar pandas UDF (Series -> Series).
- :func:`flat_map_column` one-to-many, as an Arrow Python UDTF joined laterally.
- :func:`reduce_by_key`   an associative, commutative binary reducer per key: combined
  inside each partition first, so the final step per key sees one value per partition,
  never the whole group.
- :func:`map_partitions`  an iterator-to-iterator function per partition.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def map_column(df: DataFrame, fn: Callable[[pd.Series], pd.Series], column: str, out: str,
               return_type: T.DataType | str, keep: Iterable[str] = ()) -> DataFrame:
    """Apply ``fn`` to batches of ``column``; one output value per input row."""
    udf = F.pandas_udf(fn, returnType=return_type)
    return df.select(*keep, udf(F.col(column)).alias(out))


def flat_map_column(df: DataFrame, fn: Callable[[object], Iterable[tuple]], column: str,
                    return_schema: str, keep: Iterable[str] = ()) -> DataFrame:
    """Apply generator ``fn`` to every value of ``column``; each yielded tuple is a row
    beside the ``keep`` columns of its input row.  Rows yielding nothing disappear."""

    class _Rows:
        def eval(self, value):
            yield from fn(value)

    table_fn = F.udtf(_Rows, returnType=return_schema, useArrow=True)
    out_cols = [f.name for f in T._parse_datatype_string(return_schema).fields]
    return df.lateralJoin(table_fn(F.col(column).outer())).select(*keep, *out_cols)


def reduce_within_groups(df: DataFrame, key: str, value: str, reducer: Callable[[object, object], object],
                         flush_at: int, fan_in: int) -> DataFrame:
    """Reduce ``value`` to at most ``fan_in`` rows per ``key``, however many partitions hold it."""
    schema = T.StructType([df.schema[key], df.schema[value]])

    def combine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc: dict = {}
        for pdf in batches:
            for k, v in zip(pdf[key].tolist(), pdf[value].tolist()):
                acc[k] = reducer(acc[k], v) if k in acc else v
            if len(acc) >= flush_at:
                yield pd.DataFrame({key: list(acc.keys()), value: list(acc.values())})
                acc = {}
        if acc:
            yield pd.DataFrame({key: list(acc.keys()), value: list(acc.values())})

    partial = df.select(key, value).mapInPandas(combine, schema)
    dealt = partial.withColumn("_q_group", F.pmod(F.spark_partition_id(), F.lit(fan_in)))
    return _reduce_groups(dealt, [key, "_q_group"], key, value, reducer, schema)


def _reduce_groups(df: DataFrame, by: list[str], key: str, value: str, reducer: Callable[[object, object], object],
                   schema: T.StructType) -> DataFrame:
    def finish(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({key: [pdf[key].iloc[0]], value: [functools.reduce(reducer, pdf[value].tolist())]})

    return df.groupBy(*by).applyInPandas(finish, schema)


def reduce_by_key(df: DataFrame, key: str, value: str, reducer: Callable[[object, object], object],
                  flush_at: int = 100_000, fan_in: int = 256) -> DataFrame:
    """Reduce ``value`` per ``key`` with ``reducer(a, b)``.

    Each partition keeps at most ``flush_at`` running values (a hash combiner that flushes early
    rather than growing).  What partitions have for a key is reduced in ``fan_in`` groups, and
    then to one value.  ``value`` keeps its type.
    """
    few = reduce_within_groups(df, key, value, reducer, flush_at, fan_in)
    return _reduce_groups(few, [key], key, value, reducer, few.schema)


def map_partitions(df: DataFrame, fn: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]],
                   schema: T.StructType | str) -> DataFrame:
    """Run ``fn`` over each partition's stream of pandas batches."""
    return df.mapInPandas(fn, schema)
