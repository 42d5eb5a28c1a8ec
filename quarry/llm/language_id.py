"""Language identification by rank-order profiles of character n-grams (Cavnar and Trenkle)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.batches import schema_with, slices
from quarry.session import table

UNKNOWN = "und"


@dataclass
class Profiles:
    """The most frequent n-grams of each language: ``ranks[i, j]`` is the rank of n-gram
    ``grams[j]`` in ``languages[i]``, or ``size`` if it isn't among the first ``size``."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    size: int


@lru_cache(1)
def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or a space if it is no letter."""
    points = map(chr, range(0x110000))
    return np.fromiter((ord(c.lower()[0]) if c.isalpha() else 32 for c in points), np.int64, 0x110000)


def gram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of one to three letters of a text, and how often each occurs.

    Runs of other characters count as one space, which may start or end an n-gram.  Each
    character takes 21 bits of an n-gram's number."""
    c = _letters()[np.frombuffer(f" {text or ''} ".encode("utf-32-le", "surrogatepass"), np.uint32)]
    letter = c != 32
    c = c[np.concatenate([[True], letter[1:] | letter[:-1]])]
    if len(c) < 2:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    two = (c[:-1] << 21) | c[1:]
    three = ((two[:-1] << 21) | c[2:])[c[1:-1] != 32]
    return np.unique(np.concatenate([c[c != 32], two, three]), return_counts=True)


def top_grams(text: str | None, size: int) -> np.ndarray:
    """The ``size`` most frequent n-grams of a text, most frequent first, ties by number."""
    grams, counts = gram_counts(text)
    return grams[np.argsort(-counts, kind="stable")[:size]]


def fit_profiles(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
                 size: int = 400, docs_per_language: int = 2000) -> Profiles:
    """Learn each language's profile from rows that have a text and a language.

    About ``docs_per_language`` rows of each language are used, chosen by a hash of ``key``; all,
    if there are fewer.  What comes to the driver is one count and ``size`` n-grams for each language."""
    rows = labelled.select(F.col(key).alias("k"), F.col(text).alias("t"), F.col(lang).alias("l")).where("t is not null and l is not null")
    shares = rows.groupBy("l").agg(F.least(F.lit(1.0), docs_per_language / F.count("*")).alias("share")).collect()
    shares = rows.sparkSession.createDataFrame(shares, "l string, share double")
    chosen = rows.join(F.broadcast(shares), "l").where(F.pmod(F.xxhash64("k"), F.lit(1 << 30)) < F.col("share") * (1 << 30))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "t"):
            names = np.array(batch["l"].to_pylist(), object)
            texts = np.array(batch["t"].to_pylist(), object)
            for name in dict.fromkeys(names):
                found = [gram_counts(t) for t in texts[names == name]]
                grams, places = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
                total = np.bincount(places, np.concatenate([n for _, n in found]), len(grams)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(grams), pa.string()), pa.array(grams), pa.array(total)], ["l", "gram", "n"])

    counted = chosen.select("l", "t").mapInArrow(count, "l string, gram long, n long").groupBy("l", "gram").agg(F.sum("n").alias("n"))
    best = Window.partitionBy("l").orderBy(F.desc("n"), "gram")
    kept = counted.withColumn("rank", F.row_number().over(best) - 1).where(F.col("rank") < size).select("l", "gram", "rank").collect()
    languages = sorted({r.l for r in kept})
    grams = np.unique(np.array([r.gram for r in kept], np.int64))
    ranks = np.full((len(languages), len(grams) + 1), size, np.int64)
    for r in kept:
        ranks[languages.index(r.l), np.searchsorted(grams, r.gram)] = r.rank
    return Profiles(languages, grams, ranks, size)


def nearest_profile(text: str | None, profiles: Profiles) -> tuple[str, float]:
    """The language with the smallest out-of-place distance to a text, and a score.

    The distance sums, over the text's most frequent n-grams, how far each one's rank is from its
    rank in the profile.  The score is 1 for equal ranks and 0 if no n-gram is in the profile."""
    own = top_grams(text, profiles.size)
    if not len(own) or not profiles.languages:
        return UNKNOWN, 0.0
    at = np.searchsorted(profiles.grams, own)
    at[(at == len(profiles.grams)) | (profiles.grams[np.minimum(at, len(profiles.grams) - 1)] != own)] = len(profiles.grams)
    ranks = profiles.ranks[:, at]
    apart = np.where(ranks < profiles.size, np.abs(ranks - np.arange(len(own))), profiles.size).sum(axis=1)
    best = int(np.argmin(apart))
    return profiles.languages[best], float(1 - apart[best] / (profiles.size * len(own)))


def identify(docs: DataFrame, profiles: Profiles, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` to each row, from its whole text alone.

    A text that is null or has no letter gets ``und`` and 0; ties go to the language that sorts
    first.  Columns of those names are replaced; all others are kept."""
    docs = docs.drop("lang_pred", "score")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            found = [nearest_profile(t, profiles) for t in batch[text].to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())], [*batch.schema.names, "lang_pred", "score"])

    return docs.mapInArrow(predict, schema_with(docs, "lang_pred string, score double"))


def with_letters(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows whose text has a letter."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            yield batch.filter(pa.array([any(map(str.isalpha, t or "")) for t in batch[text].to_pylist()], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def fold(key: str, folds: int) -> Column:
    """A row's fold, from its key alone."""
    return F.crc32(F.col(key).cast("string")) % folds


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learned from the four fifths that aren't held out."""
    docs = table(spark, tables, "documents")
    profiles = fit_profiles(docs.where(fold("doc_id", 5) != 0))
    found = identify(docs.select("doc_id", "text"), profiles)
    return found.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score")
