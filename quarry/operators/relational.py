"""Relational helpers: inline literal datasets and broadcasting behind a size check."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest table shipped whole to every task by checked_broadcast.
BROADCAST_MAX_BYTES = 64 << 20


def inline_pairs(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """A dataset of literal values or pairs written in the job's code."""
    return spark.createDataFrame(list(rows), schema)


def checked_broadcast(small: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark ``small`` for broadcast once its rows are known to hold at most ``max_bytes`` as text;
    a larger table is an error, since a lookup table that has outgrown its bound needs another join."""
    size = small.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    if size > max_bytes:
        raise ValueError(f"the table to broadcast holds {size} bytes, over the limit of {max_bytes}")
    return F.broadcast(small)
