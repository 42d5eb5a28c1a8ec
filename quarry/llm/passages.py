"""Removal of passages that an earlier document has, by super-k-mer partitioning.

Each window of consecutive words has a minimiser: of the short word sequences in it, the one with the
smallest hash.  Equal windows have equal minimisers.  Neighbouring windows that share one travel as
one packed string to that minimiser's bucket, where sorting brings equal windows together."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.batches import bit_filter, mix, passes, run_numbers, slices, word_hashes, words
from quarry.session import table

GRAM = 4
ODD = mix(np.arange(1, GRAM + 1)) | np.uint64(1)
COMMON = np.uint64(1 << 63)
#: A document's key and a hash of its text, which tells rows with one key apart.
Doc = tuple[int, int]


def gram_hashes(hashes: np.ndarray) -> np.ndarray:
    """The hash of each GRAM consecutive words, below 2^63."""
    n = max(0, len(hashes) - GRAM + 1)
    with np.errstate(over="ignore"):
        return mix(sum((hashes[i:i + n] * ODD[i] for i in range(GRAM)), np.zeros(n, np.uint64))) >> np.uint64(1)


def common_grams(texts: pa.Array, share: float = 0.002) -> np.ndarray:
    """Short sequences that more than ``share`` of a sample's texts have, sorted.

    They are minimisers only of windows that have no other, so wording that many documents share
    in different surroundings doesn't fill one bucket."""
    ids, bounds, distinct = words(texts)
    grams = gram_hashes(word_hashes(distinct)[ids])
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))[:len(grams)]
    order = np.lexsort((owner, grams))
    grams, owner = grams[order], owner[order]
    first = np.ones(len(grams), bool)
    first[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
    found, n = np.unique(grams[first], return_counts=True)
    return found[n > max(2, share * len(texts))]


def sliding_minimum(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` consecutive entries."""
    size = 1
    while 2 * size <= width:
        x = np.minimum(x[:-size], x[size:])
        size *= 2
    return np.minimum(x[:len(x) - (width - size)], x[width - size:]) if size < width else x


def super_kmers(ids: np.ndarray, bounds: np.ndarray, hashes: np.ndarray, width: int, common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows with one minimiser: it, the first word, and the number of words."""
    empty = np.zeros(0, np.int64)
    if len(ids) < width:
        return empty.astype(np.uint64), empty, empty
    grams = gram_hashes(hashes[ids])
    if len(common):
        grams[common[np.minimum(np.searchsorted(common, grams), len(common) - 1)] == grams] |= COMMON
    least = sliding_minimum(grams, width - GRAM + 1)
    ends = np.repeat(bounds[1:], np.diff(bounds))[:len(least)]
    start = np.flatnonzero(np.arange(len(least)) + width <= ends)
    least = least[start]
    new = np.flatnonzero(np.concatenate([[True], (least[1:] != least[:-1]) | (start[1:] != start[:-1] + 1)])) if len(start) else empty
    return least[new], start[new], np.diff(np.append(new, len(start))) + width - 1


def joined(ids: np.ndarray, distinct: pa.Array, start: np.ndarray, length: np.ndarray) -> pa.Array:
    """Runs of words as texts, with one space between words."""
    values = distinct.cast(pa.string()).take(pa.array(ids[np.repeat(start, length) + run_numbers(length)]))
    offsets = pa.array(np.concatenate([[0], np.cumsum(length)]), pa.int32())
    return pc.binary_join(pa.ListArray.from_arrays(offsets, values), " ")


def shared_minimisers(docs: DataFrame, text: str, key: str, width: int, common: np.ndarray, bits: int) -> np.ndarray:
    """A filter of 2^bits bits that has every minimiser that two documents share.

    Windows of other minimisers have no equal elsewhere and needn't travel.  A full filter only lets more through."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            ids, bounds, distinct = words(batch[text])
            least, start, _ = super_kmers(ids, bounds, word_hashes(distinct), width, common)
            owner = batch[key].to_numpy()[np.searchsorted(bounds, start, "right") - 1]
            yield pa.RecordBatch.from_arrays([pa.array(least.view(np.int64)), pa.array(owner)], ["least", "id"])

    found = docs.mapInArrow(find, "least long, id long").groupBy("least").agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a < b")
    return bit_filter(found.select("least"), bits)


def repeated_spans(group: list[tuple[str, Doc, int]], width: int) -> Iterator[tuple[Doc, int, int]]:
    """What to remove of one bucket's packed strings, which are sorted: document, first word, end.

    Each is (packed words, document, first word).  A string that an earlier document has goes
    whole.  The windows of the others are sorted, and go where an earlier document has them."""
    firsts = []
    for packed, same in groupby(group, key=lambda r: r[0]):
        same = list(same)
        for _, doc, start in same:
            if doc[0] > same[0][1][0]:
                yield doc, start, start + packed.count(" ") + 1
            else:
                firsts.append((packed, doc, start))
    if len({doc[0] for _, doc, _ in firsts}) < 2:
        return
    windows = []
    for packed, doc, start in firsts:
        at = [0, *(i + 1 for i, c in enumerate(packed) if c == " "), len(packed) + 1]
        windows += [(packed[at[i]:at[i + width] - 1], doc, start + i) for i in range(len(at) - width)]
    windows.sort()
    for _, same in groupby(windows, key=lambda r: r[0]):
        _, first, _ = next(same)
        yield from ((doc, start, start + width) for _, doc, start in same if doc[0] > first[0])


def find_repeats(docs: DataFrame, width: int, text: str, key: str, sample_docs: int, filter_bits: int) -> DataFrame:
    """For each document with passages that an earlier one has, their spans in words."""
    share = min(1.0, sample_docs / max(1, docs.count()))
    sample = docs.where(F.pmod(F.xxhash64(key), F.lit(1 << 30)) < share * (1 << 30)).select(text).toArrow()[text].combine_chunks()
    common = common_grams(sample)
    shared = shared_minimisers(docs, text, key, width, common, filter_bits)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            ids, bounds, distinct = words(batch[text])
            least, start, length = super_kmers(ids, bounds, word_hashes(distinct), width, common)
            go = passes(shared, least)
            least, start, length = least[go], start[go], length[go]
            row = np.searchsorted(bounds, start, "right") - 1
            owner, packed = batch[key].to_numpy()[row], joined(ids, distinct, start, length)
            # of equal strings in a batch only the first document's needs to travel
            same = packed.dictionary_encode().indices.to_numpy()
            first = np.full(same.max() + 1 if len(same) else 0, np.iinfo(np.int64).max)
            np.minimum.at(first, same, owner)
            settled = owner > first[same]
            bucket = np.where(settled, mix(owner) >> np.uint64(1), least).view(np.int64)
            packed = pc.if_else(pa.array(settled), pa.scalar(None, pa.string()), packed)
            columns = [pa.array(bucket), packed, pa.array(owner), pa.array(batch["version"].to_numpy()[row]), pa.array(start - bounds[row]), pa.array(length)]
            yield pa.RecordBatch.from_arrays(columns, ["bucket", "packed", "id", "version", "start", "n"])

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)

        out: list[tuple[Doc, int, int]] = []
        for _, group in groupby(rows(), key=lambda r: r[0]):
            travelled = []
            for _, packed, key, version, start, n in group:
                if packed is None:
                    out.append(((key, version), start, start + n))
                else:
                    travelled.append((packed, (key, version), start))
            out += repeated_spans(travelled, width)
            if len(out) > 50_000:
                yield spans(out)
                out = []
        if out:
            yield spans(out)

    dealt = docs.mapInArrow(deal, "bucket long, packed string, id long, version long, start long, n long")
    buckets = dealt.repartition("bucket").sortWithinPartitions("bucket", "packed", "id", "version", "start")
    return buckets.mapInArrow(settle, "id long, version long, start long, stop long").groupBy("id", "version").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))


def spans(found: list[tuple[Doc, int, int]]) -> pa.RecordBatch:
    """Spans of documents, joined where they overlap."""
    out: list[list] = []
    for doc, start, stop in sorted(found):
        if out and out[-1][0] == doc and start <= out[-1][2]:
            out[-1][2] = max(stop, out[-1][2])
        else:
            out.append([doc, start, stop])
    columns = zip(*((*doc, start, stop) for doc, start, stop in out), strict=True)
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["id", "version", "start", "stop"])


def remove_repeats(docs: DataFrame, width: int = 50, text: str = "text", key: str = "doc_id", sample_docs: int = 3000, filter_bits: int = 27) -> DataFrame:
    """Remove each word that is in a window of ``width`` words that a document with a smaller key also has.

    Words are what stands between ASCII white space.  Windows are judged on the texts as given, not on
    what is left of them.  Returns ``key``, ``n_words``, ``n_removed`` and ``kept_text``: the words that
    stay, with one space between.  A null text has no words.  A row without a key loses nothing, and
    texts that share a key lose nothing to each other."""
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"), F.xxhash64(text).alias("version"))
    found = find_repeats(docs.where("id is not null"), width, "text", "id", sample_docs, filter_bits)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            ids, bounds, distinct = words(batch["text"])
            change = np.zeros(len(ids) + 1, np.int64)
            lists = batch["spans"]
            inner, row = lists.flatten(), lists.value_parent_indices().to_numpy() if lists.null_count < len(lists) else np.zeros(0, np.int64)
            np.add.at(change, inner.field("start").to_numpy() + bounds[row], 1)
            np.add.at(change, inner.field("stop").to_numpy() + bounds[row], -1)
            kept = np.cumsum(change)[:-1] == 0
            before = np.concatenate([[0], np.cumsum(kept)])[bounds]
            texts = joined(ids[kept], distinct, before[:-1], np.diff(before))
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(np.diff(bounds)), pa.array(np.diff(bounds) - np.diff(before)), texts], [key, "n_words", "n_removed", "kept_text"])

    return docs.join(found, ["id", "version"], "left").mapInArrow(cut, f"`{key}` long, n_words long, n_removed long, kept_text string")


def document_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without the passages that earlier ones have."""
    left = remove_repeats(table(spark, tables, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
