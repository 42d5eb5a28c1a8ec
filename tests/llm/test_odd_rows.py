"""Corpus operators and pipeline stages on rows with nulls, repeats and columns named like their own."""

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from quarry.llm import exact_dedup, language_id, language_model, licenses, mixing, near_dedup, neighbours, packing, passages, warc
from quarry.session import output_dir

CLASHING = ["id", "k", "t", "l", "n", "size", "place", "piece", "length", "hash", "digest", "score", "root", "spans", "repeats", "_copy", "_bucket", "_digest", "_id", "refers_to", "row", "taken_id", "version", "total"]
# Made-up texts: rows 1 and 2 repeat each other in full, and keys or any other column may be null.
PROSE = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(120))
ROWS = [(1, PROSE, "aa", "s"), (1, PROSE, "aa", "s"), (None, PROSE, None, None), (None, "only here, without a key", "aa", None),
        (2, None, "aa", "s"), (3, "", None, "s"), (4, "short one", "bb", None), (5, PROSE.upper(), "aa", "s"), (6, PROSE + " more", "aa", "r")]


@pytest.fixture(scope="module")
def odd(spark):
    df = spark.createDataFrame([(*r, len(r[1] or "")) for r in ROWS], "doc_id long, text string, lang string, source string, n_chars long")
    return df.select("*", *(F.lit("clash").alias(c) for c in CLASHING)).repartition(2).cache()


@pytest.fixture(scope="module")
def vocabulary():
    return packing.read_vocabulary()


def test_every_operator_answers_for_every_row(spark, odd, vocabulary):
    results = {
        "languages": language_id.identify(odd, language_id.fit_profiles(odd)),
        "passages": passages.remove_repeats(odd),
        "near copies": near_dedup.near_groups(odd),
        "copies": exact_dedup.add_to_index(odd, exact_dedup.new_index(spark)),
        "mix": mixing.mix(odd, mixing.word_count(F.col("text")), F.array("source"), (5, 2, 1)),
        "packing": packing.pack(odd, vocabulary),
        "licenses": licenses.scan(odd),
        "scores": language_model.score(odd, F.lit(False)),
    }
    ids = sorted(str(r[0]) for r in ROWS)
    for name, found in results.items():
        assert sorted(str(r.doc_id) for r in found.collect()) == ids, name


def test_archives_and_neighbours_take_clashing_columns(spark, odd):
    pages = odd.select(F.col("doc_id").alias("page_id"), F.lit(None).cast("string").alias("url"), F.col("text").alias("html"), *CLASHING)
    path = warc.write_archives(pages, output_dir(spark, "archives"), F.lit("2024-01-01T00:00:00Z"))
    assert warc.capture_index(warc.read_archives(spark, path)).count() == len(ROWS)
    vectors = odd.select(F.col("doc_id").alias("vec_id"), F.array(F.lit(1.0), F.col("n_chars").cast("double")).alias("embedding"), *CLASHING)
    found = neighbours.search(vectors, F.col("vec_id") == 4, k=3).collect()
    assert [r["rank"] for r in sorted(found, key=lambda r: r["rank"])] == [1, 2, 3]


def test_stages_keep_clean_rows_and_one_of_each_copy(spark, odd):
    docs = odd.select("doc_id", "text", "lang", "source", "n_chars")
    ids = lambda df: sorted(str(r.doc_id) for r in df.collect())
    assert ids(corpus_pipeline.known_language(spark, docs, "")) == sorted(str(r[0]) for r in ROWS if r[1])
    assert ids(corpus_pipeline.exact_copies(spark, docs, "")) == ["3", "4", "5", "6", "None"]
    assert ids(corpus_pipeline.near_copies(spark, docs, "")) == ["1", "1", "2", "3", "4", "None", "None"]
    twice = spark.createDataFrame([(1, "a b c", "aa", "s", 5)] * 2 + [(None, "d e", "aa", "s", 3)], docs.schema)
    assert ids(corpus_pipeline.source_mix(spark, twice, "")) == ["1", "1", "None"]


def test_source_mix_keeps_columns_named_like_its_own(spark, odd):
    mixed = corpus_pipeline.source_mix(spark, odd, "")
    assert mixed.columns == odd.columns
    assert {r["repeats"] for r in mixed.collect()} == {"clash"}


def test_texts_that_share_a_key_lose_nothing_to_each_other(spark):
    later = "other " + PROSE
    docs = spark.createDataFrame([(1, PROSE), (1, "start " + PROSE), (1, "a b c"), (2, later), (2, "d e f")], "doc_id long, text string")
    removed = {(r.doc_id, r.n_words): r.n_removed for r in passages.remove_repeats(docs).collect()}
    assert removed == {(1, 120): 0, (1, 121): 0, (1, 3): 0, (2, 121): 120, (2, 3): 0}


def test_pages_that_share_a_key_are_archived_one_by_one(spark):
    long = "x" * 1000
    pages = spark.createDataFrame([(1, "http://a.example/", long), (1, "http://b.example/", "short"), (2, "http://c.example/", long), (None, "http://d.example/", long)], "page_id long, url string, html string")
    path = warc.write_archives(pages, output_dir(spark, "archives"), F.lit("2024-01-01T00:00:00Z"))
    found = {r.url[7]: (r.page_id, r.record_type, r.refers_to, r.payload_bytes) for r in warc.read_archives(spark, path).collect()}
    assert found == {"a": (1, "revisit", 2, 1000), "b": (1, "response", None, 5), "c": (2, "response", None, 1000), "d": (None, "response", None, 1000)}


def test_texts_without_any_known_language_stay(spark, odd):
    docs = odd.select("doc_id", "text", F.lit(None).cast("string").alias("lang"), "source", "n_chars")
    kept = corpus_pipeline.known_language(spark, docs, "").collect()
    assert sorted(str(r.doc_id) for r in kept) == sorted(str(r[0]) for r in ROWS if r[1])


def test_stages_take_empty_tables(spark, odd):
    docs = odd.select("doc_id", "text", "lang", "source", "n_chars").limit(0)
    assert all(stage(spark, docs, "").count() == 0 for _, stage in corpus_pipeline.STAGES)
