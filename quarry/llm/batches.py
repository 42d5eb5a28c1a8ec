"""Helpers for Arrow batches of text, and for results that are kept between steps."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.session import output_dir

SLICE_BYTES = 4 << 20


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the session's shared folder and read it back.

    Later steps then start from files that every executor sees, so a lost executor costs a
    re-read instead of the whole lineage."""
    path = output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def schema_with(df: DataFrame, more: str) -> T.StructType:
    """The columns of ``df`` followed by others, given as DDL."""
    return T.StructType([*df.schema.fields, *T.StructType.fromDDL(more).fields])


def slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds about ``max_bytes`` of text at most in each; a longer
    text travels alone and whole.  Bounds a worker's memory whatever the batch size is."""
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < len(batch):
            before = size[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(size, before + max_bytes, "right")))
            yield batch.slice(start, end - start)
            start = end


def raw(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and where each starts (one more entry than texts)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[at[0]:at[-1]], at - at[0]


def strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The texts ``data[offsets[i]:offsets[i + 1]]`` as one Arrow array."""
    parts = [None, pa.py_buffer(np.ascontiguousarray(offsets, np.int64)), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, parts)


def byte_table(lower: bool = False, blank: str = "") -> np.ndarray:
    """A map of bytes: A-Z to lower case if asked, and the characters of ``blank`` to a space."""
    table = np.arange(256, dtype=np.uint8)
    if lower:
        table[ord("A"):ord("Z") + 1] += 32
    table[[ord(c) for c in blank]] = 32
    return table


def words(texts: pa.Array, table: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Split texts at ASCII white space, after mapping their bytes by ``table``.

    Returns the number of each word in a list of distinct words, where each text's words start
    (one more entry than texts), and that list.  A null text has no words."""
    data, offsets = raw(texts)
    lists = pc.ascii_split_whitespace(strings(data if table is None else table[data], offsets))
    flat = lists.flatten()
    filled = pc.greater(pc.binary_length(flat), 0)
    before = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False))])
    at = lists.offsets.to_numpy()
    encoded = flat.filter(filled).dictionary_encode()
    return encoded.indices.to_numpy(), before[at - at[0]].astype(np.int64), encoded.dictionary


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers, one to one."""
    x = x.astype(np.uint64, copy=True)
    with np.errstate(over="ignore"):
        x ^= x >> np.uint64(30)
        x *= np.uint64(0xBF58476D1CE4E5B9)
        x ^= x >> np.uint64(27)
        x *= np.uint64(0x94D049BB133111EB)
        x ^= x >> np.uint64(31)
    return x


def word_hashes(distinct: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word that depends on its bytes alone."""
    data, offsets = raw(distinct)
    if not len(distinct):
        return np.zeros(0, np.uint64)
    place = np.arange(len(data), dtype=np.uint64) - np.repeat(offsets[:-1], np.diff(offsets)).astype(np.uint64)
    with np.errstate(over="ignore"):
        terms = mix((place << np.uint64(8)) + data + np.uint64(1))
        return mix(np.add.reduceat(terms, offsets[:-1]) + np.diff(offsets).astype(np.uint64))


def run_numbers(lengths: np.ndarray) -> np.ndarray:
    """0, 1, ... within each of the runs whose lengths are given."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - lengths, lengths)


def bit_filter(hashes: DataFrame, bits: int) -> np.ndarray:
    """A filter of 2^bits bits that passes every hash in the one column of ``hashes``, and few others.

    Its size doesn't depend on how many there are; a full one only passes more."""
    h = F.col(hashes.columns[0])
    at = F.shiftright(h.bitwiseAND((1 << bits) - 1), 6).alias("at")
    filled = hashes.select(at, h.alias("h")).groupBy("at").agg(F.bit_or(F.expr("shiftleft(1L, cast(h & 63 as int))")).alias("bits")).toArrow()
    out = np.zeros(1 << bits - 6, np.uint64)
    out[filled["at"].to_numpy()] = filled["bits"].to_numpy().view(np.uint64)
    return out


def passes(bit_filter_: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of these 64-bit hashes the filter passes."""
    bit = hashes.view(np.uint64) & np.uint64(len(bit_filter_) * 64 - 1)
    return (bit_filter_[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1) == 1
