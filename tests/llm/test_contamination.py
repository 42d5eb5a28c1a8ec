"""Benchmark passages in documents, against a search for every passage in every text."""

import hashlib
import random
import re

import pytest

from quarry.llm import contamination

DOCS, ITEMS = "doc_id long, text string, mark string, digest string", "item_id long, text string"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if c < "\x80" else c for c in text or ""))


def expected(text, items, span):
    own, hit, found = words(text), set(), set()
    for item, passage in items:
        w = words(passage)
        n = min(span, len(w))
        runs = {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if n else set()
        for i in range(len(own) - n + 1):
            if tuple(own[i:i + n]) in runs:
                hit.update(range(i, i + n))
                found.add(str(item))
    return len(own), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)


@pytest.mark.parametrize("span", [1, 4, 10])
def test_hits_match_a_search_for_every_passage(spark, span):
    # Made-up texts of few different words, so that passages recur, overlap and repeat within themselves.
    rng = random.Random(span)
    soup = lambda n: " ".join(rng.choices(["a", "B", "c3", "é", "d"], k=n))
    items = [(i, soup(rng.randint(8, 30))) for i in range(12)] + [(100, "x y"), (101, "Lone"), (102, None), (103, " ,;"), (3, "a second text of item three that is long enough"), (104, "q " * 15)]
    texts = [soup(rng.choice([5, 40, 200])) for _ in range(25)] + [f"so, {t}! thus" for _, t in items] + [None, "", "-- \n", "X, y lone", "q " * 40, "Q " * 9, "p " * 5000]
    texts += texts[:3] + [f"{items[0][1]} | {items[1][1]}"]
    docs = spark.createDataFrame([(i // 2 if i < 4 else i, t, "clash", "clash") for i, t in enumerate(texts)], DOCS)
    found = contamination.contamination(docs.repartition(3), spark.createDataFrame(items, ITEMS), span)
    assert sorted(map(tuple, found.collect())) == sorted((i // 2 if i < 4 else i, *expected(t, items, span)) for i, t in enumerate(texts))


def test_documents_and_benchmarks_may_be_empty(spark):
    docs, items = spark.createDataFrame([(None, "one two", None, None)], DOCS), spark.createDataFrame([(None, "one two")], ITEMS)
    empty = hashlib.sha256(b"").hexdigest()
    assert contamination.contamination(docs.limit(0), items).count() == 0
    assert [tuple(r) for r in contamination.contamination(docs, items.limit(0)).collect()] == [(None, 2, 0, 0, empty, False)]
    assert [tuple(r) for r in contamination.contamination(docs, items).collect()] == [(None, 2, 2, 0, empty, True)]
