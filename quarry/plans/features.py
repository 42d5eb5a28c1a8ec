"""Feature jobs over ``corpus_lines``: hashed term counts, term buckets, word vectors and topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import tokenize, utf16_key
from quarry.operators.embeddings import fit_word2vec, synonyms, word_vectors as model_vectors
from quarry.operators.features import hashed_counts_long, term_buckets
from quarry.operators.topics import count_vectors, fit_lda, topic_terms
from quarry.operators.words import word_counts
from quarry.plans.corpus import TOKENS_SQL, corpus
from quarry.session import checkpointed, write_report

SEED = 42


def hashed_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw term counts per line in 2^20 hash buckets, one row per occupied bucket."""
    lines = corpus(spark, tables_dir).select("line_id", tokenize("value").alias("tokens"))
    return hashed_counts_long(lines, "line_id")


def term_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hash bucket of every distinct token, and the bucket count."""
    words = corpus(spark, tables_dir).select(F.explode(tokenize("value")).alias("word")).distinct()
    return term_buckets(words)


def _sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus(spark, tables_dir).select(tokenize("value").alias("tokens"))


def default_query_word(lines: DataFrame, min_chars: int = 3) -> str:
    """The most frequent token of at least ``min_chars`` characters (ties: UTF-16 order)."""
    counts = word_counts(lines).where(F.length("word") >= min_chars)
    row = counts.orderBy(F.desc("count"), utf16_key("word")).select("word").first()
    if row is None:
        raise ValueError("no token is long enough to serve as the query word")
    return row[0]


def word2vec_synonyms(spark: SparkSession, tables_dir: str, query: str | None = None) -> DataFrame:
    """Train vectors of size 100 on the lines (minimum count 5) and list the query word's
    three nearest words by cosine similarity."""
    lines = corpus(spark, tables_dir)
    word = query if query is not None else default_query_word(lines)
    model = fit_word2vec(_sentences(spark, tables_dir), seed=SEED)
    return synonyms(model, word, 3)


def word_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The learned vector of every word occurring at least 5 times."""
    return model_vectors(fit_word2vec(_sentences(spark, tables_dir), seed=SEED))


WORD_VECTORS_VOCABULARY_SQL = f"""
SELECT word FROM (SELECT unnest({TOKENS_SQL}) AS word FROM corpus_lines) GROUP BY word HAVING count(*) >= 5
"""


def lda_count_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file, counts of the 1000 most frequent tokens."""
    vectors, _ = count_vectors(corpus(spark, tables_dir))
    return vectors


LDA_COUNT_VECTORS_SQL = f"""
WITH tok AS (SELECT path, unnest({TOKENS_SQL}) AS word FROM corpus_lines),
vocab AS (SELECT word, row_number() OVER (ORDER BY count(*) DESC, word) - 1 AS term_index
          FROM tok WHERE word <> '' GROUP BY word QUALIFY term_index < 1000),
docs AS (SELECT path, row_number() OVER (ORDER BY path) - 1 AS doc_id FROM (SELECT DISTINCT path FROM corpus_lines)),
cnt AS (SELECT path, term_index, count(*) AS c FROM tok JOIN vocab USING (word) GROUP BY path, term_index),
grid AS (SELECT docs.path, docs.doc_id, r.range AS j FROM docs, range(0, 1000) r)
SELECT grid.doc_id, grid.path, list(CAST(coalesce(cnt.c, 0) AS DOUBLE) ORDER BY grid.j) AS counts
FROM grid LEFT JOIN cnt ON cnt.path = grid.path AND cnt.term_index = grid.j
GROUP BY grid.doc_id, grid.path
"""


def lda_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit 3-topic EM LDA (20 iterations) to the file count vectors; each term's weight per topic."""
    vectors, vocab = count_vectors(corpus(spark, tables_dir))
    model = fit_lda(vectors.transform(checkpointed), k=3, max_iter=20, seed=SEED)
    write_report(spark, "lda", {"vocabulary_size": model.vocabSize(), "k": 3})
    return topic_terms(spark, model)
