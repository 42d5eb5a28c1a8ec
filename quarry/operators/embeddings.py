"""Skip-gram word vectors (MLlib Word2Vec) and lookups on them."""

from __future__ import annotations

from pyspark.ml.feature import Word2Vec, Word2VecModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fit_word2vec(sentences: DataFrame, tokens: str = "tokens", vector_size: int = 100, min_count: int = 5,
                 seed: int = 42, num_partitions: int | None = None, max_iter: int = 1) -> Word2VecModel:
    """Train skip-gram vectors.  Training is spread over ``num_partitions`` (default: the
    session's parallelism) instead of MLlib's default of a
    single partition; every sentence is used."""
    parts = num_partitions or sentences.sparkSession.sparkContext.defaultParallelism
    w2v = Word2Vec(vectorSize=vector_size, minCount=min_count, seed=seed, inputCol=tokens,
                   numPartitions=parts, maxIter=max_iter)
    return w2v.fit(sentences.select(tokens))


def word_vectors(model: Word2VecModel) -> DataFrame:
    """(word, vector array<double>, size) for every vocabulary word."""
    v = model.getVectors()
    return v.select("word", vector_to_array("vector").alias("vector")).withColumn("size", F.size("vector"))


def synonyms(model: Word2VecModel, word: str, k: int = 3) -> DataFrame:
    """The ``k`` words nearest to ``word`` by cosine similarity, ranked from 1."""
    vocab = model.getVectors().where(F.col("word") == word).limit(1).count()
    if vocab == 0:
        raise ValueError(f"word {word!r} is not in the model's vocabulary")
    near = model.findSynonyms(word, k)
    ranked = near.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("similarity"), "word")))
    return ranked.select(F.lit(word).alias("query"), F.col("rank").cast("int"), "word",
                         F.col("similarity").cast("double"))
