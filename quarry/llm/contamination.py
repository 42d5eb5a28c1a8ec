"""Finding benchmark passages in documents by winnowed fingerprints."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.batches import saved
from quarry.session import table

#: What separates words: all of ASCII but letters and digits.
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def word_hashes(text: Column) -> Column:
    """The hash of each word of a text, in order, with A-Z in lower case; null has no words."""
    plain = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.transform(F.split(plain, GAP), lambda word: F.xxhash64(word)), F.xxhash64(F.lit("")))


def word_count(text: Column) -> Column:
    """The number of words of a text."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), GAP), "")).cast("long")


def shortest_gram(span: int) -> int:
    """Words in each hashed gram: the first and the last gram of a span then cover all of it."""
    return (span + 1) // 2


def fingerprints(hashed: DataFrame, span: int) -> DataFrame:
    """Winnow the column ``hashes``: one row per fingerprint, in place of that column.

    Each run of ``span`` words keeps the smallest hash among its grams (Schleimer et al., 2003), so
    two texts that share such a run share its fingerprint.  Neighbouring runs with the same smallest
    hash make one row: ``mark``, ``start`` (the word where the first of them starts) and ``grams``
    (the hashes of their grams).  Texts of fewer words have no fingerprint."""
    k = shortest_gram(span)
    per_run = span - k + 1
    runs = F.size("hashes") - (span - 1)
    at = lambda name, i: F.get(F.col(name), i)
    gram = lambda i: F.xxhash64(*[at("hashes", i + j) for j in range(k)])
    smallest = lambda i: F.array_min(F.array(*[at("grams", i + j) for j in range(per_run)]))
    first = lambda i: ~at("marks", i).eqNullSafe(at("marks", i - 1))
    row = lambda start, end: F.struct(
        at("marks", start).alias("mark"), start.alias("start"), F.slice("grams", start + 1, end - start + (per_run - 1)).alias("grams"))
    others = [c for c in hashed.columns if c != "hashes"]
    grams = hashed.where(runs > 0).select(*others, runs.alias("runs"), F.transform(F.sequence(F.lit(0), F.size("hashes") - k), gram).alias("grams"))
    marks = grams.select("*", F.transform(F.sequence(F.lit(0), F.col("runs") - 1), smallest).alias("marks"))
    starts = marks.select("*", F.filter(F.sequence(F.lit(0), F.col("runs") - 1), first).alias("starts"))
    ends = F.concat(F.slice("starts", 2, F.size("starts")), F.array("runs"))
    return starts.select(*others, F.inline(F.zip_with("starts", ends, row)))


def runs_of(found: DataFrame, span: int) -> DataFrame:
    """Extend fingerprints to the runs of ``span`` words that they stand for.

    One row per run: ``start``, and ``head`` and ``tail``, the hashes of its first and last gram,
    which together tell all its words."""
    last = span - shortest_gram(span)
    others = [c for c in found.columns if c not in ("mark", "start", "grams")]
    steps = F.explode(F.sequence(F.lit(0), F.size("grams") - (last + 1))).alias("step")
    gram = lambda i: F.get("grams", i)
    return found.select(*others, "start", "grams", steps).select(
        *others, (F.col("start") + F.col("step")).alias("start"), gram(F.col("step")).alias("head"), gram(F.col("step") + last).alias("tail"))


def contamination(docs: DataFrame, benchmark: DataFrame, span: int = 10, text: str = "text", key: str = "doc_id", item: str = "item_id") -> DataFrame:
    """Find each document's words that lie in passages of ``benchmark``.

    A passage is a run of ``span`` consecutive words of an item, or the whole item if it has fewer.
    Case of A-Z, punctuation and white space don't count.  Every occurrence is found: fingerprints
    of both sides are joined, and those that meet are extended to whole runs.

    Returns one row per row of ``docs``: ``key``, ``n_words``, ``n_hit`` (words inside any passage),
    ``n_items``, ``items_sha256`` (digest of the ids of the items found, sorted as text and joined by
    commas) and ``contaminated``.  A text that is null or has no words has no hits, and such an item
    is never found.  Items with the same id count as one; an item without an id marks words but isn't
    listed.  Rows with equal keys are judged apart."""
    items = saved(benchmark.select(F.col(item).cast("string").alias("item"), word_hashes(F.col(text)).alias("hashes")), "benchmark-hashes")
    short = [r.n for r in items.select(F.size("hashes").alias("n")).where(f"n between 1 and {span - 1}").distinct().collect()]
    digest = F.unhex(F.md5(F.coalesce(F.col(text), F.lit("")))).alias("digest")
    hashed = docs.select(digest, word_hashes(F.col(text)).alias("hashes"))

    hits, passages = [], []
    for n in [*short, span]:
        own = fingerprints(items.where(F.size("hashes") == n) if n < span else items, n)
        marks = saved(own.select("mark").distinct(), "benchmark-marks")
        passages.append(runs_of(own, n).select(F.lit(n).alias("span"), "head", "tail", "item").distinct())
        met = fingerprints(hashed, n).join(marks, "mark", "left_semi")
        hits.append(runs_of(met, n).select("digest", "start", F.lit(n).alias("span"), "head", "tail"))
    union = lambda parts: parts[0] if len(parts) == 1 else union([parts[0].union(parts[1]), *parts[2:]])

    # Passages that the same items hold share one set of items, known by a digest that needs no order.
    passage = ["span", "head", "tail"]
    listed = saved(union(passages), "passages")
    member = F.xxhash64("item"), F.xxhash64("item", F.lit(1))
    group = F.concat_ws(" ", F.count("item"), *(F.bit_xor(m) for m in member)).alias("items")
    sets = saved(listed.groupBy(*passage).agg(group), "passage-items")
    shown = sets.groupBy("items").agg(F.min(F.struct(*passage)).alias("p")).select("items", "p.*")
    members = listed.where("item is not null").join(shown, passage).select("items", "item")

    found = saved(union(hits).join(sets, passage).select("digest", "start", (F.col("start") + F.col("span")).alias("end"), "items").distinct(), "passage-hits")
    words = covered(found)
    texts = found.groupBy("digest").agg(F.array_sort(F.collect_set("items")).alias("all_items"))
    names = F.array_sort(F.collect_set("item"))
    lists = texts.select("all_items").distinct().select("all_items", F.explode("all_items").alias("items")).join(members, "items").groupBy("all_items").agg(
        F.count_distinct("item").alias("n_items"), F.sha2(F.array_join(names, ","), 256).alias("items_sha256"))
    answers = saved(texts.join(lists, "all_items", "left").drop("all_items").join(words, "digest"), "contaminated-texts")
    zero = F.lit(0).cast("long")
    return docs.select(F.col(key).alias(key), digest, word_count(F.col(text)).alias("n_words")).join(answers, "digest", "left").select(
        key, "n_words", F.coalesce("n_hit", zero).alias("n_hit"), F.coalesce("n_items", zero).alias("n_items"),
        F.coalesce("items_sha256", F.sha2(F.lit(""), 256)).alias("items_sha256"), F.col("n_hit").isNotNull().alias("contaminated"))


def covered(found: DataFrame) -> DataFrame:
    """How many words the intervals from ``start`` to before ``end`` cover in each text: ``n_hit``."""
    spans = found.groupBy("digest", "start").agg(F.max("end").alias("end"))
    before = F.expr("max(end) over (partition by digest order by start rows between unbounded preceding and 1 preceding)")
    new = F.greatest(F.lit(0), F.col("end") - F.greatest("start", F.coalesce("before", F.lit(0))))
    return spans.withColumn("before", before).groupBy("digest").agg(F.sum(new).alias("n_hit"))


def document_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """For every document the words it shares with the benchmark, in runs of ten words or more."""
    return contamination(table(spark, tables, "documents"), table(spark, tables, "benchmark"))
