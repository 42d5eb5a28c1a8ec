"""Corpus operators against brute force on small rows that are made up for these tests."""

import hashlib
import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quarry.llm import exact_dedup, language_id, language_model, licenses, mixing, near_dedup, neighbours, packing, passages, warc
from quarry.llm.batches import word_hashes
from quarry.session import output_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def texts():
    """Invented word soup with copies, near copies, a shared passage, an empty, a null and a long text."""
    rng = random.Random(5)
    soup = lambda n, letters: " ".join("".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(n))
    out = [soup(80, "abcdef" if i % 2 else "uvwxyz") for i in range(30)]
    shared = soup(60, "mnop")
    near = out[3].split()
    near[40] = "changed"
    return [*out, out[3], out[3].upper(), " ".join(near), f"one {shared} two", f"three\n{shared} four", None, "", "  \t\n", "12 34", "La " * 90, soup(3000, "abc"), "MIT License", out[3]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(10 * i, t, "aa" if i % 2 else "uu", None if i % 7 == 0 else f"s{i % 3}", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df, key="doc_id"):
    rows = {r[key]: r for r in df.collect()}
    assert len(rows) == df.count()
    return rows


def test_languages_are_told_apart_and_odd_texts_are_unknown(docs, nothing, texts):
    found = by_id(language_id.identify(docs.withColumn("score", F.lit("clash")), language_id.fit_profiles(docs.where("doc_id < 200"))))
    assert all(found[10 * i].lang_pred == ("aa" if i % 2 else "uu") for i in range(20, 30))
    assert all((found[10 * i].lang_pred, found[10 * i].score) == ("und", 0.0) for i in (35, 36, 37, 38))
    assert language_id.identify(nothing, language_id.fit_profiles(nothing)).count() == 0


def test_repeated_windows_match_brute_force(docs, nothing, texts):
    found, first = by_id(passages.remove_repeats(docs, width=20)), {}
    for i, text in enumerate(texts):
        words = (text or "").split()
        gone = set()
        for k in range(len(words) - 19):
            if first.setdefault(tuple(words[k:k + 20]), i) < i:
                gone.update(range(k, k + 20))
        row = found[10 * i]
        assert (row.n_words, row.n_removed, row.kept_text) == (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    assert passages.remove_repeats(nothing).count() == 0


def test_best_fit_equals_a_search_over_all_bins():
    for seed in range(40):
        rng = random.Random(seed)
        capacity = rng.choice([7, 16, 50])
        items = [rng.randint(1, capacity) for _ in range(rng.randint(1, 150))]
        counts = {n: items.count(n) for n in items}
        bins, own = [], {}
        for n in sorted(items, reverse=True):
            fits = [b for b in bins if sum(b) + n <= capacity]
            max(fits, key=sum).append(n) if fits else bins.append([n])
        steps = packing.best_fit_decreasing(counts, capacity)
        for i, (n, rank, sequence, each, _) in enumerate(steps):
            end = steps[i + 1][1] if i + 1 < len(steps) and steps[i + 1][0] == n else counts[n]
            for k in range(end - rank):
                own[sequence + k // each] = own.get(sequence + k // each, 0) + n
        assert sorted(own.values()) == sorted(map(sum, bins))


def test_packed_sequences_hold_every_id_once(docs, nothing, texts):
    vocabulary = packing.read_vocabulary()
    placed = packing.pack(docs, vocabulary, capacity=256).cache()
    by_sequence = {}
    for r in placed.collect():
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in by_sequence.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 256
    from tokenizers import Tokenizer
    tokenizer, whole = Tokenizer.from_file(packing.tokenizer_file()), {}
    crc = {(r.doc_id, r.piece): r.ids_crc32 for r in placed.collect()}
    for r in sorted(packing.packed_ids(docs, placed, vocabulary).collect(), key=lambda r: r.piece):
        assert crc[r.doc_id, r.piece] == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        whole[r.doc_id] = whole.get(r.doc_id, []) + r.ids
    assert whole == {10 * i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}
    assert packing.pack(nothing, vocabulary).count() == 0


def test_added_tokens_and_very_long_runs_get_the_ids_of_the_whole_tokenizer():
    from tokenizers import Tokenizer
    encode, tokenizer = packing.encoder(packing.read_vocabulary()), Tokenizer.from_file(packing.tokenizer_file())
    assert encode("one<|endoftext|> two").count(50256) == 1
    # Made-up texts: an added token within prose, and runs that no real text has.
    for text in ("one<|endoftext|> two", "a" + " " * 1_200_000 + "b", "a" + "\n " * 600_000, "ab" * 200_000):
        assert encode(text) == tokenizer.encode(text, add_special_tokens=False).ids


def test_shared_wording_alone_puts_no_documents_together(spark):
    # Made-up texts that draw most of their passages from a common stock, as real prose draws on set phrases.
    rng = random.Random(9)
    stock = [" ".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(300)]
    prose = [" ".join(rng.choices(stock, k=30) + [str(rng.random()) for _ in range(40)]) for _ in range(300)]
    prose += [f"{t} end" for t in prose[:150]] + [f"start {prose[0]} {i}" for i in range(40)]
    docs = spark.createDataFrame(list(enumerate(prose)), "id long, text string")
    signed = near_dedup.sign(docs, 3).cache()
    pairs = near_dedup.families(signed.select("id", "posts"), near_dedup.least_matches(0.85)).collect()
    assert {(r.node, r.root) for r in pairs} == {(300 + i, i) for i in range(150)} | {(450 + i, 0) for i in range(40)}


def test_near_groups_match_all_pairs(docs, nothing, texts):
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i:i + 3]) for i in range(len(w) - 2)} or ({tuple(w)} if w else set()))
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and 100 * len(a & b) >= 85 * len(a | b):
                    root[i] = min(root[i], root[j])
    found = by_id(near_dedup.near_groups(docs, 3, 85))
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in found.items()} == {10 * i: (len(s), 10 * root[i], root[i] == i) for i, s in enumerate(sets)}
    assert near_dedup.near_groups(nothing).count() == 0


def test_digest_index_remembers_earlier_rows(spark, docs, nothing, texts):
    index = exact_dedup.new_index(spark)
    found = by_id(exact_dedup.add_to_index(docs, index))
    same = lambda t: [10 * i for i, other in enumerate(texts) if (other or "").lower() == (t or "").lower()]
    assert {i: (r.keep_id, r.group_size) for i, r in found.items()} == {10 * i: (max(same(t)), len(same(t))) for i, t in enumerate(texts)}
    later = spark.createDataFrame([(9000, texts[0]), (9001, "new"), (9002, "NEW"), (None, "no key")], "doc_id long, text string")
    rows = exact_dedup.add_to_index(later, index).collect()
    assert {(r.doc_id, r.keep_id, r.kept) for r in rows} == {(9000, 0, False), (9001, 9002, False), (9002, 9002, True), (None, None, True)}
    assert exact_dedup.add_to_index(nothing, index).count() == 0


def test_archives_round_trip(spark):
    long = "<p>é\r\n\r\nx</p>" * 100
    pages = spark.createDataFrame([(1, "http://www.b.org/x y", long), (2, "https://a.b.org/", long), (3, None, None), (4, "http://b.org", "short"), (5, "http://b.org", "short")], "page_id long, url string, html string")
    path = warc.write_archives(pages, output_dir(spark, "archives"), F.lit("2024-01-01T00:00:00Z"), records_per_file=2)
    found = warc.capture_index(warc.read_archives(spark, path)).collect()
    assert [(r.url_key, r.page_id) for r in found] == sorted((r.url_key, r.page_id) for r in found)
    assert {r.page_id: (r.record_type, r.refers_to) for r in found} == {1: ("revisit", 2), 2: ("response", None), 3: ("response", None), 4: ("response", None), 5: ("response", None)}
    assert {r.page_id: r.payload_digest for r in found}[1] == hashlib.sha1(long.encode()).hexdigest()
    runs = [sorted(((j, "", f"k{(i * j) % 5}", "t") for j in range(i)), key=warc.order) for i in range(1, 8)]
    assert list(map(warc.order, warc.merged(runs))) == sorted(warc.order(c) for r in runs for c in r)


def test_mix_reaches_targets_and_serves_overlapping_sources(spark, docs, nothing):
    sizes = spark.createDataFrame([("b", 1000), (None, 500), ("a", 10)], "source string, size long")
    wanted = {r.source: r.target for r in mixing.targets(sizes, (5, 2, 1), 3).collect()}
    assert wanted == {"a": 30.0, "b": pytest.approx(1480 * 2 / 3), None: pytest.approx(1480 / 3)}
    assert mixing.min_cost_flow([10, 10], [[0], [0, 1]], [20, 10], 3) in ([10, 20], [15, 15], [20, 10])
    rows = spark.range(2000).select(F.col("id").alias("doc_id"), (F.col("id") % 50 + 1).alias("size"), F.when(F.col("id") % 3 == 0, F.array(F.lit("a"), F.lit("b"))).otherwise(F.array(F.lit("b"))).alias("s"))
    mixed = mixing.mix(rows, F.col("size"), F.col("s"), (1,))
    assert mixed.agg(F.max("repeats")).first()[0] <= 3
    total = rows.agg(F.sum("size")).first()[0]
    both = mixed.groupBy("sources").agg(F.sum(F.col("size") * F.col("repeats")).alias("n")).agg(F.sum("n")).first()[0]
    assert both > 0.99 * total
    assert mixing.mix(nothing, F.lit(1), F.array("source"), (1,)).count() == 0


def test_mix_takes_documents_that_fit_beside_a_very_long_one(spark):
    rows = spark.createDataFrame([(i, 300 if i % 201 else 100_000, [f"s{i // 201}"]) for i in range(8 * 201)], "doc_id long, size long, s array<string>")
    mixed = mixing.mix(rows, F.col("size"), F.col("s"), (58, 262))
    taken = {r.s: (r.target, r.n) for r in mixed.groupBy(F.col("sources")[0].alias("s")).agg(F.sum(F.col("size") * F.col("repeats")).alias("n"), F.first("targets")[0].alias("target")).collect()}
    small = {s: n for s, (target, n) in taken.items() if target < 60_000}
    assert sorted(small) == ["s0", "s2", "s4", "s6"]
    assert all(abs(n - 58_000) <= 300 for n in small.values()), taken
    assert all(abs(n - target) <= 300 for target, n in taken.values()), taken


def shares(sizes, weights, most):
    """Targets by filling up one source after the other, the one with the least size for its weight first."""
    weight = {s: weights[i % len(weights)] for i, s in enumerate(sorted(sizes))}
    left, open_, out = sum(sizes.values()), sum(weight.values()), {}
    for s in sorted(sizes, key=lambda s: sizes[s] / weight[s]):
        out[s] = min(most * sizes[s], left * weight[s] / open_)
        left, open_ = left - out[s], open_ - weight[s]
    return out


def test_thousands_of_sources_reach_their_targets(spark):
    rows = spark.range(60_000).select(F.col("id").alias("doc_id"), (F.col("id") % 97).alias("size"), F.array(F.concat(F.lit("s"), F.pmod(F.xxhash64("id"), F.lit(6000)))).alias("s"))
    mixed = mixing.mix(rows, F.col("size"), F.col("s"), (5, 2, 1)).withColumn("s", F.col("sources")[0])
    found = mixed.groupBy("s").agg(F.sum("size").alias("size"), F.sum(F.col("size") * F.col("repeats")).alias("n"), F.max("repeats").alias("most"), F.max(F.col("targets")[0]).alias("target")).collect()
    wanted = shares({r.s: r["size"] for r in found}, (5, 2, 1), 3)
    assert len(found) > 5900 and max(r.most for r in found) == 3
    assert all(r.target == pytest.approx(wanted[r.s]) for r in found)
    assert all(abs(r.n - r.target) <= 49 for r in found)  # half of the longest document


def test_neighbours_of_copies_and_odd_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = [*rng.normal(size=(300, 8)).tolist(), *[[1.0] * 8] * 40, None, [0.0] * 8, [float("nan")] * 8, [1.0, None] * 4]
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    found, good = {}, np.array(vectors[:340])
    for r in neighbours.search(df, F.col("vec_id") % 20 == 0, k=5, recall=1.0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    for q in range(0, 340, 20):
        apart = np.sqrt(((good - good[q]) ** 2).sum(axis=1))
        assert found.pop(q) == [int(i) for i in np.lexsort((np.arange(340), apart)) if i != q][:5]
    assert not found
    assert neighbours.search(df.limit(0), F.lit(True)).count() == 0


def test_an_outlier_alone_in_its_leaf_has_neighbours(spark):
    df = spark.createDataFrame([(i, [i / 100, 1.0]) for i in range(100)] + [(100, [1e6, 1.0])], "vec_id long, embedding array<double>")
    found = neighbours.search(df, F.lit(True), k=10, leaf_rows=100, branching=2)
    assert {r.query_id: r["count"] for r in found.groupBy("query_id").count().collect()} == dict.fromkeys(range(101), 10)
    assert [r.vec_id for r in found.where("query_id = 100").orderBy("rank").collect()] == list(range(99, 89, -1))


def test_model_learns_from_context_and_counts_are_exact(spark, nothing):
    rng = random.Random(1)
    tongues = [[f"{c}{i}" for i in range(40)] for c in "xy"]
    texts = [" ".join(rng.choices(tongues[i % 2], range(40, 0, -1), k=60)) for i in range(400)] + [None, "never seen"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    held = F.col("doc_id") % 5 == 1
    found = by_id(language_model.score(df, held))
    assert sum(r.score for r in found.values() if r.held_out) > sum(r.base_score for r in found.values() if r.held_out)
    counts = Counter(w for i, t in enumerate(texts) if i % 5 != 1 for w in [*(t or "").split(), " "])
    total = sum(counts.values())
    for size in (10, 1000):
        for i, r in by_id(language_model.score(df, held, vocabulary_size=size)).items():
            tokens = [*(texts[i] or "").split(), " "]
            base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in tokens)
            assert (r.n_tokens, r.n_known, r.train_tokens, r.base_score) == (len(tokens), sum(w in counts for w in tokens), total, pytest.approx(base))
    assert language_model.score(nothing, F.lit(False)).count() == 0


def test_word_groups_come_from_all_texts(spark):
    # One text in 5,000 holds the most frequent word of all.
    df = spark.createDataFrame([(f"a{i % 90} b c",) for i in range(4999)] + [("bell " * 9000 + "b",)], "text string").repartition(3)
    markers, groups = language_model.marker_groups(df, "text")
    bell, b, c = (word_hashes(pa.array([w]))[0] for w in ("bell", "b", "c"))
    assert len(markers) == len(groups) == 64 and {bell, b, c, language_model.END} <= set(markers)
    assert (np.diff(markers.astype(object)) > 0).all() and groups[markers == bell] != groups[markers == c]


def test_templates_accept_only_their_wording(docs, nothing):
    automaton = licenses.compile_template("licensed [to you] under {2} terms")
    ends = lambda text: automaton.longest(text.split(), 0)
    assert [ends(t) for t in ("licensed under terms", "licensed to you under my own terms x", "licensed to under terms", "licensed under a b c terms")] == [3, 7, None, None]
    found = by_id(licenses.scan(docs))
    assert [(p.label, p.start) for p in found[410].phrases] == [("mit", 0)]
    assert licenses.scan(nothing).count() == 0


# Made-up holders and products in the wording of public licenses, and for each a text that lacks or changes mandatory words.
BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
       "conditions are met:\n1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
       "following disclaimer.\n2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
       "the following disclaimer in the documentation and/or other materials provided with the distribution.\n")
NAMES = ("3. Neither the name of Example Works Ltd. nor the names of its contributors may be used to endorse or promote products "
         "derived from this software without specific prior written permission.\n")
AS_IS = ("THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, "
         "BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.")
GNU = ("This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free "
       "Software Foundation, either version 3 of the License, or (at your option) any later version.")
NOTICES = [
    ("bsd-2-clause", BSD + AS_IS, BSD.replace("must retain", "may retain") + AS_IS),
    ("bsd-3-clause", BSD + NAMES + AS_IS, BSD + NAMES.replace("without specific", "with") + AS_IS),
    ("mpl-2.0-notice", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "This Source Code Form is subject to the Mozilla Public License, v. 2.0."),
    ("lgpl-notice", GNU.format("library", "Lesser General Public License"), GNU.format("library", "Lesser Public License")),
    ("agpl-notice", GNU.format("program", "Affero General Public License"), GNU.format("program", "Affero License")),
    ("gpl-notice", GNU.format("program", "General Public License"), GNU.format("program", "Public License")),
]


def test_common_notices_match_and_changed_ones_do_not(spark):
    texts = [(label, good, text) for label, *both in NOTICES for good, text in zip((True, False), both, strict=True)]
    found = licenses.scan(spark.createDataFrame(texts, "label string, good boolean, text string")).collect()
    assert {(r.label, r.good): [x.label for x in r.licenses] for r in found} == {(label, good): [label] * good for label, good, _ in texts}
