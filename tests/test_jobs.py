"""Jobs over the stored tables: each job with a check query is compared with DuckDB over the
same files; the others are checked against the laws their results must satisfy."""

import datetime
import math
import os

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.functions.pytext import split_tokens, utf16_len
from murmur import bucket
from quarry.plans import auction, corpus, dictionary, features, points, ratings, relational, streams, svm

WITH_SQL = [
    (corpus.word_count_by_word, corpus.WORD_COUNT_BY_WORD_SQL),
    (corpus.word_count_text_output, corpus.WORD_COUNT_TEXT_OUTPUT_SQL),
    (corpus.line_tokens, corpus.LINE_TOKENS_SQL),
    (corpus.explode_words, corpus.EXPLODE_WORDS_SQL),
    (corpus.line_lengths, corpus.LINE_LENGTHS_SQL),
    (corpus.total_line_length, corpus.TOTAL_LINE_LENGTH_SQL),
    (corpus.line_filter_count_save, corpus.LINE_FILTER_COUNT_SAVE_SQL),
    (corpus.line_row_index, corpus.LINE_ROW_INDEX_SQL),
    (corpus.first_line, corpus.FIRST_LINE_SQL),
    (corpus.positional_zip_lines, corpus.POSITIONAL_ZIP_LINES_SQL),
    (corpus.text_folder_roundtrip, corpus.TEXT_FOLDER_ROUNDTRIP_SQL),
    (corpus.udf_line_map, corpus.UDF_LINE_MAP_SQL),
    (corpus.udtf_line_split, corpus.UDTF_LINE_SPLIT_SQL),
    (corpus.udaf_key_reduce, corpus.UDAF_KEY_REDUCE_SQL),
    (corpus.partition_map, corpus.PARTITION_MAP_SQL),
    (corpus.corpus_file_stats, corpus.CORPUS_FILE_STATS_SQL),
    (corpus.corpus_inverted_index, corpus.CORPUS_INVERTED_INDEX_SQL),
    (dictionary.dictionary_build, dictionary.DICTIONARY_BUILD_SQL),
    (dictionary.dictionary_extend, dictionary.DICTIONARY_EXTEND_SQL),
    (dictionary.dictionary_encode, dictionary.DICTIONARY_ENCODE_SQL),
    (dictionary.dictionary_decode, dictionary.DICTIONARY_DECODE_SQL),
    (dictionary.encode_corpus_lines, dictionary.ENCODE_CORPUS_LINES_SQL),
    (features.lda_count_vectors, features.LDA_COUNT_VECTORS_SQL),
    (svm.sparse_svm_parse, svm.SPARSE_SVM_PARSE_SQL),
    (svm.sparse_to_dense_vectors, svm.SPARSE_TO_DENSE_VECTORS_SQL),
    (auction.auction_field_parse, auction.AUCTION_FIELD_PARSE_SQL),
    (auction.auction_price_class_bayes, auction.AUCTION_PRICE_CLASS_BAYES_SQL),
    (auction.quota_sum, auction.QUOTA_SUM_SQL),
    (points.kmeans_cost_fixed_centers, points.KMEANS_COST_FIXED_CENTERS_SQL),
    (points.kmeans_assign_fixed_centers, points.KMEANS_ASSIGN_FIXED_CENTERS_SQL),
    (ratings.latest_rating_join, ratings.LATEST_RATING_JOIN_SQL),
    (ratings.observed_rating_sum, ratings.OBSERVED_RATING_SUM_SQL),
    (ratings.item_rating_stats, ratings.ITEM_RATING_STATS_SQL),
    (relational.inline_pairs_dataset, relational.INLINE_PAIRS_DATASET_SQL),
    (relational.pair_value_suffix, relational.PAIR_VALUE_SUFFIX_SQL),
    (relational.broadcast_lookup, relational.BROADCAST_LOOKUP_SQL),
    (streams.socket_batch_word_count, streams.SOCKET_BATCH_WORD_COUNT_SQL),
    (streams.socket_batch_preview, streams.SOCKET_BATCH_PREVIEW_SQL),
    (streams.telemetry_hourly_report, streams.TELEMETRY_HOURLY_REPORT_SQL),
    (streams.chatter_user_sessions, streams.CHATTER_USER_SESSIONS_SQL),
]


def norm(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def duck(sql, tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(tables_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{tables_dir}/{f}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", WITH_SQL, ids=[j.__name__ for j, _ in WITH_SQL])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    tables = os.path.join(data_root, folder)
    df = job(spark, tables)
    got = sorted(repr(tuple(norm(x) for x in r)) for r in df.collect())
    cols, rows = duck(sql, tables)
    assert df.columns == cols
    assert got == sorted(repr(tuple(norm(x) for x in r)) for r in rows)


def test_word_count_sorted_by_utf16(spark, sf001):
    words = [r.word for r in corpus.word_count_by_word(spark, sf001).collect()]
    assert words == sorted(words, key=lambda w: w.encode("utf-16-be"))


def test_approximations_within_bounds(spark, sf001):
    exact = corpus.word_count_by_word(spark, sf001).count()
    est = corpus.approx_distinct_words(spark, sf001).first().distinct_words
    assert abs(est - exact) <= 0.05 * exact
    lengths = sorted(utf16_len(r.value) for r in spark.read.parquet(f"{sf001}/corpus_lines.parquet").collect())
    n = len(lengths)
    q = corpus.approx_line_length_quantiles(spark, sf001).orderBy("probability").collect()
    assert [r.probability for r in q] == [0.5, 0.9, 0.99]
    for r in q:
        lo = sum(1 for x in lengths if x < r.length)
        hi = sum(1 for x in lengths if x <= r.length)
        assert lo - 0.01 * n <= r.probability * n <= hi + 0.01 * n and r.length in lengths
    keys = streams.approx_distinct_keys_per_topic(spark, sf001).collect()
    con = duckdb.connect()
    for r in keys:
        ex = con.sql(f"SELECT count(DISTINCT key) FROM '{sf001}/kafka_records.parquet' WHERE topic = '{r.topic}'").fetchall()[0][0]
        assert abs(r.distinct_keys - ex) <= 0.05 * ex


def test_hashed_term_counts_add_up(spark, sf001):
    got = features.hashed_term_counts(spark, sf001).groupBy("line_id").agg(F.sum("count").alias("n"))
    per = {r.line_id: r.n for r in got.collect()}
    for r in spark.read.parquet(f"{sf001}/corpus_lines.parquet").collect():
        n = len(split_tokens(r.value))
        assert per.get(r.line_id, 0) == n
    tb = features.term_bucket(spark, sf001).collect()
    assert all(r.num_buckets == 1048576 and r.bucket == bucket(r.word) for r in tb)


def test_word_vectors_and_synonyms(spark, sf001):
    vec = features.word_vectors(spark, sf001)
    cols, rows = duck(features.WORD_VECTORS_VOCABULARY_SQL, sf001)
    assert {r.word for r in vec.collect()} == {r[0] for r in rows}
    assert vec.where("size != 100").count() == 0
    syn = features.word2vec_synonyms(spark, sf001).orderBy("rank").collect()
    assert [r.rank for r in syn] == [1, 2, 3]
    sims = [r.similarity for r in syn]
    assert sims == sorted(sims, reverse=True) and all(-1 <= s <= 1 for s in sims)
    assert syn[0].query not in [r.word for r in syn]
    with pytest.raises(ValueError):
        features.word2vec_synonyms(spark, sf001, query="no-such-word-here")


def test_lda_topics_laws(spark, sf001):
    topics = features.lda_topics(spark, sf001).collect()
    vectors = features.lda_count_vectors(spark, sf001).collect()
    totals = np.sum([r.counts for r in vectors], axis=0)
    w = np.zeros((3, 1000))
    for r in topics:
        w[r.topic, r.term_index] = r.weight
    assert np.allclose(w.sum(axis=0), totals, rtol=1e-3, atol=1e-3)
    probs = {}
    for r in topics:
        probs[r.topic] = probs.get(r.topic, 0.0) + r.probability
    assert all(math.isclose(p, 1.0, rel_tol=1e-9) for p in probs.values())


def test_cluster_and_rating_jobs(spark, sf001):
    summary = points.kmeans_from_args(spark, sf001).collect()
    assigned = points.kmeans_assign_fixed_centers(spark, sf001).count()
    assert sum(r.members for r in summary) == assigned and len(summary) <= 3
    named = points.kmeans_named_points(spark, sf001)
    assert named.count() == assigned and named.where("cluster < 0 or cluster > 2").count() == 0
    mse = ratings.ratings_als_training_mse(spark, sf001).first()
    assert mse.mse >= 0 and mse.ratings_used > 0
    pairs = ratings.als_predict_pairs(spark, sf001)
    assert pairs.groupBy("user", "item").count().where("count > 1").count() == 0


def test_stream_jobs(spark, sf001):
    kv = streams.kafka_key_value_print(spark, sf001)
    landed = streams.kafka_records_to_folder(spark, sf001)
    total = spark.read.parquet(f"{sf001}/kafka_records.parquet").count()
    assert kv.count() == total and landed.count() == total
    assert landed.groupBy("topic", "partition", "offset").count().where("count > 1").count() == 0
    chatter = streams.kafka_chatter_word_count(spark, sf001)
    raw = spark.read.parquet(f"{sf001}/kafka_records.parquet").where("topic = 'chatter' and value is not null")
    expected = sum(len(split_tokens(bytes(r.value).decode("utf-8", errors="replace"))) for r in raw.collect())
    assert chatter.agg(F.sum("count")).first()[0] == expected
