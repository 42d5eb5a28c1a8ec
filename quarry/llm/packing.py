"""Best-fit-decreasing packing of tokenized documents into sequences of a fixed length."""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm.batches import saved, schema_with, slices
from quarry.session import table

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: tiktoken fails on runs of white space that are much longer than this.
LONG_RUN = 50_000


def tokenizer_file() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@lru_cache(2)
def encoder(definition: str) -> Callable[[str], list[int]]:
    """What turns a text into ids, from the text of a tokenizers JSON file with a byte-level BPE.

    Ids are those of the tokenizers library without special tokens around the text; an added token
    within it gets its own id.  Texts without added tokens or very long white space go through
    tiktoken, which gives the same ids in a fraction of the time."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    to_byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    read = json.loads(definition)
    added = {t["content"] for t in read["added_tokens"]}
    ranks = {bytes(map(to_byte.__getitem__, token)): i for token, i in read["model"]["vocab"].items() if token not in added}
    fast = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    whole = Tokenizer.from_str(definition)
    long_run = re.compile(rf"\s{{{LONG_RUN}}}")

    def encode(text: str) -> list[int]:
        if any(t in text for t in added) or (len(text) >= LONG_RUN and long_run.search(text)):
            return whole.encode(text, add_special_tokens=False).ids
        return fast.encode_ordinary(text)

    return encode


def cuts(length: int, capacity: int) -> list[int]:
    """Where the pieces of a document start, and its end: all but the first are full."""
    return [0, *range((length - 1) % capacity + 1, length + 1, capacity)]


def piece_lengths(docs: DataFrame, vocabulary: str, capacity: int = 2048, end_id: int = 0, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Tokenize whole texts, each ended by ``end_id``, and cut those that are over ``capacity``.

    Returns ``key``, ``piece`` (from 0), ``start`` (ids of the document before it), ``length`` and
    ``ids_crc32`` (of the ids as little-endian unsigned 32-bit numbers).  A null text is empty:
    one piece that holds the end alone."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary)
        for batch in slices(batches, text):
            rows = []
            for doc, whole in zip(batch[key].to_pylist(), batch[text].to_pylist(), strict=True):
                ids = np.array([*encode(whole or ""), end_id], "<u4")
                at = cuts(len(ids), capacity)
                rows += [(doc, i, a, b - a, zlib.crc32(ids[a:b])) for i, (a, b) in enumerate(zip(at, at[1:], strict=False))]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    names, types = [key, "piece", "start", "length", "ids_crc32"], [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
    return docs.select(F.col(key).cast("long").alias(key), text).mapInArrow(measure, f"`{key}` long, piece int, start long, length long, ids_crc32 long")


class OpenBins:
    """Sequences with room left, in runs of numbers, under a tree over their remaining capacity."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.filled = [0] * (2 * self.leaves)
        self.runs: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]

    def _count(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.filled[node] += change
            node //= 2

    def add(self, room: int, first: int, n: int) -> None:
        if room and n:
            self.runs[room].append((first, n))
            self._count(room, 1)

    def tightest(self, length: int) -> int | None:
        """The smallest remaining capacity of at least ``length`` that a sequence has."""
        node = length + self.leaves
        while not self.filled[node]:
            while node & 1:
                node //= 2
            if not node:
                return None
            node += 1
            if node & (node - 1) == 0:
                return None
        while node < self.leaves:
            node = 2 * node + (not self.filled[2 * node])
        return node - self.leaves

    def take(self, room: int) -> tuple[int, int]:
        self._count(room, -1)
        return self.runs[room].pop()


def best_fit_decreasing(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Place ``counts[length]`` pieces of each length, longest first, each into the open sequence
    that it fills best.

    Pieces of one length are alike, and so are sequences with the same room, so whole runs are
    placed at once; the work depends on the number of lengths, not of pieces.  Each result
    (length, rank, sequence, each, offset) says where pieces of a length go from that rank on:
    ``each`` to a sequence, from ``offset`` on, in sequences from that number on."""
    steps, bins, opened = [], OpenBins(capacity), 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = bins.tightest(length)
            each = (room or capacity) // length
            needed = -(-left // each)
            if room is None:
                room, first, n = capacity, opened, needed
                opened += needed
            else:
                first, n = bins.take(room)
            used = min(n, needed)
            placed = min(left, used * each)
            full, rest = divmod(placed, each)
            steps.append((length, rank, first, each, capacity - room))
            bins.add(room, first + used, n - used)
            bins.add(room - each * length, first, full)
            bins.add(room - rest * length, first + full, int(rest > 0))
            rank, left = rank + placed, left - placed
    return steps


def place(pieces: DataFrame, capacity: int = 2048, key: str = "doc_id") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces, which have ``key``, ``piece`` and ``length``.

    The driver sees one count for each length.  Pieces of a length are numbered in buckets by a
    hash of their key, so that no length, however common, is numbered by one task."""
    buckets = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = pieces.withColumn("_bucket", F.pmod(F.xxhash64(key, "piece"), F.lit(buckets)))
    counted = saved(dealt.groupBy("length", "_bucket").agg(F.count("*").alias("_n")), "piece-counts")
    totals = {r.length: r.n for r in counted.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    steps = np.array(sorted(best_fit_decreasing(totals, capacity)), np.int64).reshape(-1, 5)
    earlier = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = counted.select("length", "_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    own = Window.partitionBy("length", "_bucket").orderBy(key, "piece")
    ranked = dealt.join(before, ["length", "_bucket"]).withColumn("_rank", F.col("_before") + F.row_number().over(own) - 1)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts = (steps[:, 0] << 48) + steps[:, 1]
        for batch in batches:
            length, rank = (batch[c].to_numpy() for c in ("length", "_rank"))
            _, first_rank, first, each, offset = steps[np.searchsorted(starts, (length << 48) + rank, "right") - 1].T
            row, place = np.divmod(rank - first_rank, each)
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(first + row), pa.array(offset + place * length)], names)

    kept = pieces.columns
    names = [*kept, "sequence_id", "offset"]
    return ranked.select(*kept, "_rank").mapInArrow(assign, schema_with(pieces, "sequence_id long, offset long"))


def pack(docs: DataFrame, vocabulary: str, capacity: int = 2048, end_id: int = 0, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Pack whole documents into few sequences of at most ``capacity`` ids.

    Returns what ``piece_lengths`` does, with each piece's ``sequence_id`` and ``offset``.  Other
    columns of ``docs`` are ignored.  Rows that are equal in ``key`` are packed one by one."""
    return place(saved(piece_lengths(docs, vocabulary, capacity, end_id, text, key), "pieces"), capacity, key)


def packed_ids(docs: DataFrame, placed: DataFrame, vocabulary: str, end_id: int = 0, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The ids of every placed piece, for writing the sequences: ``sequence_id``, ``offset``, ``key``,
    ``piece`` and ``ids``.  Only texts and places travel; ids are made again where they are written.
    Rows of ``docs`` that are equal in ``key`` must have equal texts."""
    places = placed.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("piece", "start", "length", "sequence_id", "offset"))).alias("places"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        to_ids = encoder(vocabulary)
        for batch in slices(batches, text):
            rows = []
            for doc, whole, its in zip(*(batch[c].to_pylist() for c in (key, text, "places")), strict=True):
                ids = [*to_ids(whole or ""), end_id]
                rows += [(p["sequence_id"], p["offset"], doc, p["piece"], ids[p["start"]:p["start"] + p["length"]]) for p in its]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True)], ["sequence_id", "offset", key, "piece", "ids"])

    types = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.int32())]
    texts = docs.select(F.col(key).cast("long").alias(key), text).dropDuplicates([key])
    return texts.join(places, key).mapInArrow(encode, f"sequence_id long, offset long, `{key}` long, piece int, ids array<int>")


def read_vocabulary(path: str | None = None) -> str:
    """The text of a tokenizers JSON file on the driver, which tasks get with their code."""
    with open(path or tokenizer_file(), encoding="utf-8") as f:
        return f.read()


def document_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 ids, each document ended by id 0."""
    return pack(table(spark, tables, "documents"), read_vocabulary())
