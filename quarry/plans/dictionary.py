"""Dictionary jobs over ``corpus_lines``: ids from 1 in first-seen order (lines by path, then
line_no, tokens by position), extending a stored dictionary, encoding and decoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.dictionary import build_dictionary, decode_ids, encode_lines, encode_tokens, extend_dictionary
from quarry.operators.words import explode_tokens
from quarry.plans.corpus import TOKENS_SQL, corpus
from quarry.session import checkpointed, output_dir

# The file whose lines make the stored dictionary in the extend and encode jobs.
SEED_PATH = "texts/shared/long_chronicle.txt"


def dictionary_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct token with its id, from 1, in first-seen order."""
    return build_dictionary(corpus(spark, tables_dir))


def _versions(spark: SparkSession, store: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(store)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(path) if st.isDirectory()]
    return sorted(int(n.split("=", 1)[1]) for n in names if n.startswith("version=") and n[8:].isdigit())


def read_stored(spark: SparkSession, store: str) -> DataFrame:
    """The latest version of the dictionary table kept under ``store``."""
    versions = _versions(spark, store)
    if not versions:
        raise FileNotFoundError(f"no dictionary version under {store}")
    return spark.read.parquet(f"{store}/version={versions[-1]}")


def store_dictionary(spark: SparkSession, store: str, dictionary: DataFrame) -> int:
    """Write ``dictionary`` as the next version under ``store``; earlier versions stay."""
    versions = _versions(spark, store)
    nxt = versions[-1] + 1 if versions else 0
    dictionary.select("word", "id").write.mode("errorifexists").parquet(f"{store}/version={nxt}")
    return nxt


def merge_into_stored(spark: SparkSession, store: str, new_lines: DataFrame) -> DataFrame:
    """Merge ``new_lines`` into the latest stored dictionary and store the result as the new
    latest version.  Existing ids never change; merging the same lines again changes nothing."""
    store_dictionary(spark, store, extend_dictionary(read_stored(spark, store), new_lines))
    return read_stored(spark, store)


def dictionary_extend(spark: SparkSession, tables_dir: str, seed_path: str = SEED_PATH) -> DataFrame:
    """Store the dictionary of ``seed_path``'s lines, then merge all other lines into it."""
    lines = corpus(spark, tables_dir)
    store = output_dir(spark, "dictionary")
    store_dictionary(spark, store, build_dictionary(lines.where(F.col("path") == seed_path)))
    return merge_into_stored(spark, store, lines.where(F.col("path") != seed_path))


def dictionary_encode(spark: SparkSession, tables_dir: str, seed_path: str = SEED_PATH) -> DataFrame:
    """Every token occurrence with its id in the dictionary of ``seed_path`` (null if absent)."""
    lines = corpus(spark, tables_dir)
    dictionary = build_dictionary(lines.where(F.col("path") == seed_path))
    occ = explode_tokens(lines).select("line_id", F.col("position").cast("int").alias("position"), "word")
    return encode_tokens(occ, dictionary).select("line_id", "position", "word", "id")


def dictionary_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode the ids 0 to n+1 and one null against the dictionary of all lines (n words)."""
    dictionary = build_dictionary(corpus(spark, tables_dir)).transform(checkpointed)
    n = dictionary.count()
    ids = spark.range(0, n + 2).select(F.col("id").cast("long")).unionByName(
        spark.range(1).select(F.lit(None).cast("long").alias("id")))
    return decode_ids(ids, dictionary).select("id", "word")


def encode_corpus_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line as the ids of its tokens in the dictionary of all lines."""
    lines = corpus(spark, tables_dir)
    return encode_lines(lines, build_dictionary(lines))


_OCCURRENCES_SQL = f"""
occ AS (
  SELECT path, tokens[pos] AS word,
         row_number() OVER (ORDER BY path, line_no, line_id, pos) AS g
  FROM (SELECT path, line_no, line_id, {TOKENS_SQL} AS tokens FROM corpus_lines) t, range(1, len(tokens) + 1) r(pos)
)"""

DICTIONARY_BUILD_SQL = f"""
WITH {_OCCURRENCES_SQL}
SELECT word, row_number() OVER (ORDER BY min(g)) AS id FROM occ GROUP BY word
"""

DICTIONARY_EXTEND_SQL = f"""
WITH {_OCCURRENCES_SQL},
stored AS (SELECT word, row_number() OVER (ORDER BY min(g)) AS id FROM occ WHERE path = '{SEED_PATH}' GROUP BY word),
fresh AS (SELECT word, min(g) AS m FROM occ WHERE path <> '{SEED_PATH}' AND word NOT IN (SELECT word FROM stored)
          GROUP BY word)
SELECT word, id FROM stored
UNION ALL
SELECT word, (SELECT coalesce(max(id), 0) FROM stored) + row_number() OVER (ORDER BY m) FROM fresh
"""

DICTIONARY_ENCODE_SQL = f"""
WITH {_OCCURRENCES_SQL},
dict AS (SELECT word, row_number() OVER (ORDER BY min(g)) AS id FROM occ WHERE path = '{SEED_PATH}' GROUP BY word),
tok AS (SELECT line_id, CAST(pos - 1 AS INTEGER) AS position, tokens[pos] AS word
        FROM (SELECT line_id, {TOKENS_SQL} AS tokens FROM corpus_lines) t, range(1, len(tokens) + 1) r(pos))
SELECT tok.line_id, tok.position, tok.word, dict.id FROM tok LEFT JOIN dict USING (word)
"""

DICTIONARY_DECODE_SQL = f"""
WITH {_OCCURRENCES_SQL},
dict AS (SELECT word, row_number() OVER (ORDER BY min(g)) AS id FROM occ GROUP BY word),
ids AS (SELECT range AS id FROM range(0, (SELECT count(*) FROM dict) + 2) UNION ALL SELECT NULL)
SELECT ids.id, dict.word FROM ids LEFT JOIN dict ON ids.id = dict.id
"""

ENCODE_CORPUS_LINES_SQL = f"""
WITH {_OCCURRENCES_SQL},
dict AS (SELECT word, row_number() OVER (ORDER BY min(g)) AS id FROM occ GROUP BY word),
tok AS (SELECT line_id, pos, tokens[pos] AS word
        FROM (SELECT line_id, {TOKENS_SQL} AS tokens FROM corpus_lines) t, range(1, len(tokens) + 1) r(pos))
SELECT l.line_id, coalesce(e.ids, []::BIGINT[]) AS ids
FROM corpus_lines l
LEFT JOIN (SELECT line_id, list(dict.id ORDER BY pos) AS ids FROM tok JOIN dict USING (word) GROUP BY line_id) e
USING (line_id)
"""
