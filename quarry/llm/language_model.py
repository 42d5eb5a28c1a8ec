"""Scores of texts under a hashed maximum-entropy model with class-factored softmax.

A word's probability is that of its class, given the words before it, times its share of the class.
Class probabilities are a softmax over summed weights of n-gram and skip features: the first, second
and third word before.  Frequent words are classes of their own.  Others are grouped by the frequent
words that they stand near, and by how common they are.  Words beyond a bounded vocabulary form the
last class; their counts stay in a table that texts are joined to."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.batches import byte_table, saved, slices, word_hashes, words
from quarry.llm.language_id import fold
from quarry.session import table

LOWER = byte_table(lower=True)
#: The end of a text counts as a word; no word holds a space.
END = word_hashes(pa.array([" "]))[0]
MARKERS, GROUPS, OWN, TIERS = 64, 6, 35, (1_000, 20_000, 200_000)
CLASSES = OWN + (GROUPS + 1) * (len(TIERS) + 1) + 1
#: The most frequent words have a feature of their own; others share that of their class.  Then comes the start of a text.
NAMED = 2048
FEATURES = NAMED + CLASSES + 1
CONTEXT = 3
BLOCK = 128
SMOOTH = 0.1


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each token's number in a list of distinct ones, where texts start, and the distinct tokens' hashes."""
    ids, bounds, distinct = words(texts, LOWER)
    ids = np.insert(ids.astype(np.int64), bounds[1:], len(distinct))
    return ids, bounds + np.arange(len(bounds)), np.append(word_hashes(distinct), END)


def last_marker(groups: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The group of the last marker before each token in its text, or GROUPS if there is none.
    ``groups`` is -1 where a token is no marker."""
    places = np.where(groups >= 0, np.arange(len(groups)), -1)
    before = np.concatenate([[-1], np.maximum.accumulate(places)[:-1]]) if len(groups) else places
    known = before >= np.repeat(bounds[:-1], np.diff(bounds))
    return np.where(known, groups[before], GROUPS)


def marker_groups(docs: DataFrame, text: str) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent words of all texts, as sorted hashes, and a group for each: those that
    follow the same markers belong together."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            ids, _, hashes = tokens(batch[text])
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(np.bincount(ids, minlength=len(hashes)))], ["word", "n"])

    often = docs.select(text).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    top = often.orderBy(F.desc("n"), "word").limit(MARKERS).toArrow()["word"].to_numpy().view(np.uint64)
    if not len(top):
        return top, np.zeros(0, np.int64)
    order = np.argsort(top)

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            ids, bounds, hashes = tokens(batch[text])
            place = find(top[order], hashes)
            number = np.where(place >= 0, order[place], -1)[ids]
            at = np.flatnonzero(number >= 0)
            inside = np.diff(np.searchsorted(bounds, at, "right")) == 0
            found, n = np.unique(number[at[:-1]][inside] * len(top) + number[at[1:]][inside], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], ["pair", "n"])

    met = docs.select(text).mapInArrow(follow, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pairs = np.zeros(len(top) ** 2)
    pairs[met["pair"].to_numpy()] = met["n"].to_numpy()
    pairs = pairs.reshape(len(top), -1)
    profile = np.sqrt((pairs + pairs.T + 0.01) / (pairs + pairs.T + 0.01).sum(axis=1, keepdims=True))
    centers = profile[:1]
    while len(centers) < min(GROUPS, len(top)):
        apart = ((profile[:, None] - centers) ** 2).sum(axis=2).min(axis=1)
        centers = np.vstack([centers, profile[apart.argmax()]])
    for _ in range(10):
        group = ((profile[:, None] - centers) ** 2).sum(axis=2).argmin(axis=1)
        centers = np.stack([profile[group == g].mean(axis=0) if (group == g).any() else centers[g] for g in range(len(centers))])
    return top[order], group[order]


def find(sorted_hashes: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Where each hash is in a sorted list, or -1."""
    if not len(sorted_hashes):
        return np.full(len(hashes), -1)
    at = np.minimum(np.searchsorted(sorted_hashes, hashes), len(sorted_hashes) - 1)
    return np.where(sorted_hashes[at] == hashes, at, -1)


def count_words(docs: DataFrame, markers: np.ndarray, groups: np.ndarray, text: str) -> DataFrame:
    """How often each word (by its 64-bit hash) occurs in all texts: in total, and after markers of each group."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            ids, bounds, hashes = tokens(batch[text])
            place = find(markers, hashes)
            group = np.where(place >= 0, groups[place], -1)[ids]
            pairs, n = np.unique(ids * (GROUPS + 1) + last_marker(group, bounds), return_counts=True)
            word, near = np.divmod(pairs, GROUPS + 1)
            yield pa.RecordBatch.from_arrays([pa.array(hashes[word].view(np.int64)), pa.array(near.astype(np.int32)), pa.array(n)], ["word", "near", "n"])

    found = docs.select(text).mapInArrow(count, "word long, near int, n long")
    near = [F.sum(F.when(F.col("near") == g, F.col("n")).otherwise(0)).alias(f"n{g}") for g in range(GROUPS + 1)]
    return found.groupBy("word").agg(F.sum("n").alias("n"), *near)


@dataclass
class Vocabulary:
    """Frequent words by sorted hash.  ``rank`` leads to the other lists, which have the words in order
    of frequency and, at last, an entry for all other words."""

    hashes: np.ndarray
    rank: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    features: np.ndarray
    share: np.ndarray
    prior: np.ndarray


def vocabulary(counts: DataFrame, total: int, size: int) -> tuple[Vocabulary, int]:
    """The words that occur often enough that at most ``size`` do, and that least count."""
    often = counts.groupBy("n").count().orderBy(F.desc("n"))
    least, held = 1 << 62, 0
    for r in often.toLocalIterator():
        held += r["count"]
        if held > size:
            break
        least = r.n
    sums = counts.agg(*[F.sum(f"n{g}") for g in range(GROUPS + 1)]).first()
    shares = F.array(*[F.col(f"n{g}") / F.lit(max(1, s or 0)) for g, s in enumerate(sums)])
    near = F.array_position(shares, F.array_max(shares)).cast("int") - 1
    found = counts.where(F.col("n") >= least).select("word", "n", near.alias("near")).toArrow()
    hashes, n, near = (found[c].to_numpy() for c in ("word", "n", "near"))
    hashes = hashes.view(np.uint64)
    order = np.lexsort((hashes, -n))
    hashes, n, near = hashes[order], n[order], near[order]
    tier = np.searchsorted(TIERS, np.arange(len(n)), "right")
    classes = np.append(np.where(np.arange(len(n)) < OWN, np.arange(len(n)), OWN + near * (len(TIERS) + 1) + tier), CLASSES - 1)
    features = np.where(np.arange(len(n) + 1) < min(NAMED, len(n)), np.arange(len(n) + 1), NAMED + classes)
    mass = np.bincount(classes, np.append(n, max(1, total - n.sum())), CLASSES)
    share = np.append(np.log10(n / mass[classes[:-1]]), 0.0)
    by_hash = np.argsort(hashes)
    prior = np.log((mass + SMOOTH) / (mass + SMOOTH).sum())
    return Vocabulary(hashes[by_hash], by_hash, n, classes, features, share, prior), least


def encode(docs: DataFrame, words_: Vocabulary, text: str) -> DataFrame:
    """Each text as ranks in the vocabulary (32-bit numbers, -1 for other words), and the hashes of those others."""

    def ranks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            ids, bounds, hashes = tokens(batch[text])
            place = find(words_.hashes, hashes)
            rank = np.where(place >= 0, words_.rank[place] if len(words_.rank) else -1, -1).astype("<i4")[ids]
            rare = np.flatnonzero(rank < 0)
            others = pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, bounds).astype(np.int32)), pa.array(hashes[ids[rare]].view(np.int64)))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array([rank[a:b].tobytes() for a, b in zip(bounds, bounds[1:], strict=False)], pa.binary()), others], [*kept, "ranks", "others"])

    kept = [c for c in docs.columns if c != text]
    types = dict(docs.dtypes)
    return docs.mapInArrow(ranks, ", ".join(f"`{c}` {types[c]}" for c in kept) + ", ranks binary, others array<long>")


def contexts(rank: np.ndarray, bounds: np.ndarray, features: np.ndarray) -> np.ndarray:
    """For each token the features of the words before it, in as many columns."""
    own, place = features[rank], np.arange(len(rank)) - np.repeat(bounds[:-1], np.diff(bounds))
    out = np.full((len(rank), CONTEXT), FEATURES - 1)
    for i in range(CONTEXT):
        out[i + 1:, i] = np.where(place[i + 1:] > i, own[:-i - 1], FEATURES - 1)
    return out + np.arange(CONTEXT) * FEATURES


def class_probabilities(weights: np.ndarray, prior: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The softmax over classes for each row of features."""
    x = weights[rows[:, 0]] + prior
    for i in range(1, CONTEXT):
        x += weights[rows[:, i]]
    x -= x.max(axis=1, keepdims=True)
    np.exp(x, out=x)
    x /= x.sum(axis=1, keepdims=True)
    return x


def joined_ranks(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The ranks of a batch of encoded texts end to end, and where each text starts."""
    blobs = batch["ranks"].to_pylist()
    return np.frombuffer(b"".join(blobs), "<i4"), np.concatenate([[0], np.cumsum([len(b) // 4 for b in blobs])]).astype(np.int64)


def descend(weights: np.ndarray, squares: np.ndarray, prior: np.ndarray, rows: np.ndarray, wanted: np.ndarray, rate: float) -> None:
    """One gradient step on some tokens, scaled for each feature by its earlier gradients."""
    slope = class_probabilities(weights, prior, rows)
    slope[np.arange(len(wanted)), wanted] -= 1
    for i in range(CONTEXT):
        order = np.argsort(rows[:, i], kind="stable")
        used, first = np.unique(rows[order, i], return_index=True)
        sums = np.add.reduceat(slope[order], first, axis=0)
        squares[used] += (sums ** 2).mean(axis=1)
        weights[used] -= rate * sums / np.sqrt(squares[used, None] + 1)


def train(encoded: DataFrame, words_: Vocabulary, rounds: int, rate: float, step: int = 2048) -> np.ndarray:
    """Fit the weights in one pass over all texts, a share of them in each round.

    In a round every task starts from the same weights and takes gradient steps on its own texts.
    The weights that tasks reach are then averaged by the number of tokens, in blocks of features."""
    prior, features, classes = words_.prior.astype(np.float32), words_.features, words_.classes
    weights = np.zeros((-(-CONTEXT * FEATURES // BLOCK) * BLOCK, CLASSES), np.float32)
    for turn in range(rounds):
        start = weights

        def learn(batches: Iterator[pa.RecordBatch], start: np.ndarray = start) -> Iterator[pa.RecordBatch]:
            own, squares, seen = start.copy(), np.zeros(len(start), np.float32), 0
            for batch in slices(batches, "ranks"):
                rank, bounds = joined_ranks(batch)
                rows, wanted = contexts(rank, bounds, features), classes[rank]
                for i in range(0, len(rank), step):
                    descend(own, squares, prior, rows[i:i + step], wanted[i:i + step], rate)
                seen += len(rank)
            if seen:
                blocks = own.reshape(-1, BLOCK * CLASSES)
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(blocks))), pa.array([b.tobytes() for b in blocks], pa.binary()), pa.array([seen] * len(blocks), pa.int64())], ["block", "weights", "seen"])

        def average(parts: pa.Table) -> pa.Table:
            total, seen = 0, np.array(parts["seen"].to_pylist(), float)
            for blob, n in zip(parts["weights"], seen / seen.sum(), strict=True):
                total = total + np.frombuffer(blob.as_buffer(), np.float32) * np.float32(n)
            return pa.table({"block": parts["block"][:1], "weights": pa.array([total.astype(np.float32).tobytes()], pa.binary())})

        share = encoded.where(F.pmod(F.col("row"), F.lit(rounds)) == turn).select("ranks")
        blocks = share.mapInArrow(learn, "block long, weights binary, seen long").groupBy("block").applyInArrow(average, "block long, weights binary").collect()
        if blocks:
            weights = np.concatenate([np.frombuffer(b.weights, np.float32) for b in sorted(blocks, key=lambda b: b.block)]).reshape(-1, CLASSES)
    return weights


def score(docs: DataFrame, held_out: Column, text: str = "text", key: str = "doc_id", vocabulary_size: int = 1_000_000,
          rounds: int = 3, rate: float = 0.3) -> DataFrame:
    """Score every whole text under a model learned from all rows that aren't ``held_out``.

    Word groups, counts and weights all come from all of those texts.  Only words that are among the ``vocabulary_size`` most frequent travel to tasks with the
    model.  Returns ``key``, ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (seen in
    training), ``train_tokens``, ``base_score`` (log10 under smoothed word frequencies) and ``score``
    (log10 under the model).  A null text is empty: its end alone is scored."""
    docs = docs.select(F.col(key), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.coalesce(text, F.lit("")).alias("text"))
    training = docs.where("not held_out")
    counts = saved(count_words(training, *marker_groups(training, "text"), "text"), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    known, least = vocabulary(counts, total, vocabulary_size)
    encoded = saved(encode(docs.withColumn("row", F.monotonically_increasing_id()), known, "text"), "encoded-texts")
    weights = train(encoded.where("not held_out"), known, rounds, rate)
    logs, prior = np.append(np.log10(known.counts + SMOOTH), 0.0), known.prior.astype(np.float32)

    def evaluate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "ranks"):
            rank, bounds = joined_ranks(batch)
            rows, wanted, own = contexts(rank, bounds, known.features), known.classes[rank], known.share[rank]
            for i in range(0, len(rank), 4096):
                p = class_probabilities(weights, prior, rows[i:i + 4096])
                own[i:i + 4096] += np.log10(np.maximum(p[np.arange(len(p)), wanted[i:i + 4096]], 1e-30))
            sums = [np.add.reduceat(x, bounds[:-1]) for x in (logs[rank], own, (rank >= 0).astype(np.int64))]
            yield pa.RecordBatch.from_arrays([batch["row"], batch[key], batch["held_out"], pa.array(np.diff(bounds)), *map(pa.array, sums)], ["row", key, "held_out", "n_tokens", "logs", "own", "usual"])

    kind = dict(docs.dtypes)[key]
    scored = encoded.select("row", key, "held_out", "ranks").mapInArrow(evaluate, f"row long, `{key}` {kind}, held_out boolean, n_tokens long, logs double, own double, usual long")
    rare = encoded.select("row", F.explode("others").alias("word")).join(counts.where(F.col("n") < least).select("word", "n"), "word", "left")
    rare = rare.groupBy("row").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTH)).alias("rare_logs"), F.count("n").alias("rare_known"))
    base = float(np.log10(total + SMOOTH * (distinct + 1)))
    held = int(known.counts.sum())
    rest = float(np.log10(total - held + SMOOTH * (distinct - len(known.counts) + 1)))
    zero = lambda c: F.coalesce(c, F.lit(0))
    return scored.join(rare, "row", "left").select(
        key, "held_out", "n_tokens", (F.col("usual") + zero("rare_known")).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + zero("rare_logs") - F.col("n_tokens") * base).alias("base_score"),
        (F.col("own") + zero("rare_logs") - (F.col("n_tokens") - F.col("usual")) * rest).alias("score"))


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score all documents under a model learned from nine tenths of them."""
    return score(table(spark, tables, "documents"), fold("doc_id", 10) == 0)
