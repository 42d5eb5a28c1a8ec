"""Topic-model inputs and outputs: term-count vectors over a frequent vocabulary, EM LDA, and
the topic-term matrix as a long table."""

from __future__ import annotations

from pyspark.ml.clustering import LDA, LDAModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpointed

from quarry.functions.text import tokenize, utf16_key
from quarry.operators.indexing import row_index


def top_vocabulary(tokens: DataFrame, size: int = 1000, word: str = "word") -> DataFrame:
    """The ``size`` most frequent tokens ('' left out), ties by UTF-16 order:
    ``(term_index, term)`` with 0 the most frequent.  A top-k, so one bounded merge."""
    counts = tokens.where(F.col(word) != "").groupBy(word).agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.desc("n"), utf16_key(word)).limit(size)
    return row_index(top, [F.desc("n"), utf16_key(word)], "term_index").select(
        F.col("term_index").cast("int"), F.col(word).alias("term"))


def count_vectors(lines: DataFrame, doc: str = "path", text: str = "value", size: int = 1000):
    """Term-count vectors per document over the top ``size`` terms.

    Returns ``(vectors, vocabulary)``: vectors are ``(doc_id, doc, counts array<double>)`` with
    doc_id the 0-based position of ``doc`` in ascending order.  The vocabulary has exactly
    ``size`` rows, so it is broadcast; counts are combined per (doc, term) before the
    per-document collect, which then holds at most ``size`` entries.
    """
    tokens = lines.select(doc, F.explode(tokenize(text)).alias("word"))
    vocab = top_vocabulary(tokens, size).transform(checkpointed)
    per_term = (tokens.join(F.broadcast(vocab.withColumnRenamed("term", "word")), "word")
                .groupBy(doc, "term_index").agg(F.count(F.lit(1)).cast("double").alias("c")))
    sparse = per_term.groupBy(doc).agg(F.map_from_entries(F.collect_list(F.struct("term_index", "c"))).alias("m"))
    docs = row_index(lines.select(doc).distinct(), [doc], "doc_id")
    dense = F.transform(F.sequence(F.lit(0), F.lit(size - 1)),
                        lambda j: F.coalesce(F.element_at(F.col("m"), j), F.lit(0.0)))
    vectors = docs.join(sparse, doc, "left").select("doc_id", doc, F.when(F.col("m").isNull(),
                                                                          F.array_repeat(F.lit(0.0), size))
                                                    .otherwise(dense).alias("counts"))
    return vectors, vocab


def fit_lda(vectors: DataFrame, counts: str = "counts", k: int = 3, max_iter: int = 20, seed: int = 42,
            optimizer: str = "em") -> LDAModel:
    """Latent Dirichlet allocation (EM by default, with default priors)."""
    data = vectors.select(array_to_vector(counts).alias("features"))
    return LDA(k=k, maxIter=max_iter, seed=seed, optimizer=optimizer, featuresCol="features",
               checkpointInterval=10).fit(data)


def topic_terms(spark, model: LDAModel) -> DataFrame:
    """(topic, term_index, weight, probability): weight is the topic-term matrix entry (expected
    counts under EM), probability the weight over the topic's total.  The matrix is the
    model's own parameters, vocabulary x k values."""
    m = model.topicsMatrix().toArray()
    rows = [(t, j, float(m[j, t])) for t in range(m.shape[1]) for j in range(m.shape[0])]
    long = spark.createDataFrame(rows, "topic int, term_index int, weight double")
    totals = [float(m[:, t].sum()) for t in range(m.shape[1])]
    total = F.element_at(F.array(*[F.lit(x) for x in totals]), F.col("topic") + 1)
    return long.withColumn("probability", F.col("weight") / total)

