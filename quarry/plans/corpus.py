"""Jobs over ``corpus_lines`` (line_id, path, line_no, value): counting, tokenizing, indexing,
text folders and caller-supplied functions.

Every job takes ``(spark, tables_dir)`` and returns a DataFrame; jobs that write folders put
them under the session's shared folder (see :mod:`quarry.session`).
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quarry.functions.pytext import longer_line, split_tokens, utf16_len
from quarry.functions.text import token_count, tokenize, utf16_length
from quarry.operators import udfs
from quarry.operators.indexing import positional_zip, row_index
from quarry.operators.words import explode_tokens, pair_lines, sort_by_word, word_counts
from quarry.session import output_dir, table
from quarry.sources.text import read_numbered_lines, write_files_by_key, write_lines

LINE_ORDER = ("path", "line_no", "line_id")

# DuckDB expressions for the split rule and the UTF-16 length, used by the check queries below.
TOKENS_SQL = ("(CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[] "
              "ELSE string_split(rtrim(value, ' '), ' ') END)")
UTF16_LENGTH_SQL = "(length(value) + length(regexp_replace(value, '[\\x{0}-\\x{FFFF}]', '', 'g')))"


def corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "corpus_lines")


# ---------------------------------------------------------------- word counts

def count_words_sorted(lines: DataFrame) -> DataFrame:
    """Word counts in ascending UTF-16 order of the word."""
    return sort_by_word(word_counts(lines))


def word_count_by_word(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts over all lines, sorted ascending by word (the flagship batch job)."""
    return count_words_sorted(corpus(spark, tables_dir))


def run_word_count(spark: SparkSession, input_path: str, output_path: str, mode: str = "errorifexists") -> DataFrame:
    """Job entry: read the lines table at ``input_path``, write sorted counts to ``output_path``."""
    counts = count_words_sorted(spark.read.parquet(input_path))
    counts.write.mode(mode).parquet(output_path)
    return spark.read.parquet(output_path).orderBy(F.encode("word", "UTF-16BE"))


WORD_COUNT_BY_WORD_SQL = f"""
SELECT word, count(*) AS count
FROM (SELECT unnest({TOKENS_SQL}) AS word FROM corpus_lines)
GROUP BY word
"""


def word_count_text_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write word counts as '(word,count)' text lines, replacing the folder; read it back."""
    out = output_dir(spark, "word_count_text")
    write_lines(pair_lines(word_counts(corpus(spark, tables_dir))), out, mode="overwrite")
    return spark.read.option("lineSep", "\n").text(out).select(F.col("value").alias("line"))


WORD_COUNT_TEXT_OUTPUT_SQL = f"""
SELECT '(' || word || ',' || CAST(count(*) AS VARCHAR) || ')' AS line
FROM (SELECT unnest({TOKENS_SQL}) AS word FROM corpus_lines)
GROUP BY word
"""


# ---------------------------------------------------------------- tokens and lengths

def line_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line's tokens under the split rule."""
    return corpus(spark, tables_dir).select("line_id", tokenize("value").alias("tokens"))


LINE_TOKENS_SQL = f"SELECT line_id, {TOKENS_SQL} AS tokens FROM corpus_lines"


def explode_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per token occurrence with its 0-based position."""
    return explode_tokens(corpus(spark, tables_dir)).select(
        "line_id", F.col("position").cast("int").alias("position"), "word")


EXPLODE_WORDS_SQL = f"""
SELECT line_id, CAST(pos - 1 AS INTEGER) AS position, tokens[pos] AS word
FROM (SELECT line_id, {TOKENS_SQL} AS tokens FROM corpus_lines) t,
     range(1, len(tokens) + 1) r(pos)
"""


def line_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line's length in UTF-16 code units."""
    return corpus(spark, tables_dir).select("line_id", utf16_length("value").alias("length"))


LINE_LENGTHS_SQL = f"SELECT line_id, CAST({UTF16_LENGTH_SQL} AS INTEGER) AS length FROM corpus_lines"


def total_line_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line count and the 64-bit sum of UTF-16 line lengths."""
    return corpus(spark, tables_dir).agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum(utf16_length("value").cast("long")), F.lit(0).cast("long")).alias("total_length"))


TOTAL_LINE_LENGTH_SQL = f"""
SELECT count(*) AS lines, CAST(coalesce(sum({UTF16_LENGTH_SQL}), 0) AS BIGINT) AS total_length FROM corpus_lines
"""


# ---------------------------------------------------------------- filter, count, save

def count_and_save_matches(lines: DataFrame, out: str, substrings=("a", "b"), save_for: str = "a",
                           text: str = "value", mode: str = "errorifexists") -> dict:
    """In one pass: count all lines and the lines holding each substring (literal,
    case-sensitive), and write the lines holding ``save_for`` as a text folder."""
    obs = Observation("line_matches")
    metrics = [F.count(F.lit(1)).alias("total_lines")]
    metrics += [F.count_if(F.col(text).contains(s)).alias(f"lines_with_{s}") for s in substrings]
    observed = lines.observe(obs, *metrics)
    write_lines(observed.where(F.col(text).contains(save_for)).select(text), out, mode=mode)
    return obs.get


def line_filter_count_save(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of all lines and of lines with 'a' and 'b'; lines with 'a' saved as text."""
    got = count_and_save_matches(corpus(spark, tables_dir), output_dir(spark, "lines_with_a"))
    return spark.createDataFrame([(got["total_lines"], got["lines_with_a"], got["lines_with_b"])],
                                 "total_lines long, lines_with_a long, lines_with_b long")


LINE_FILTER_COUNT_SAVE_SQL = """
SELECT count(*) AS total_lines,
       count(*) FILTER (WHERE contains(value, 'a')) AS lines_with_a,
       count(*) FILTER (WHERE contains(value, 'b')) AS lines_with_b
FROM corpus_lines
"""


# ---------------------------------------------------------------- order-dependent jobs

def line_row_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap-free 0-based index of every line in (path, line_no) order."""
    df = corpus(spark, tables_dir).select("line_id", "path", "line_no", "value")
    return row_index(df, LINE_ORDER).select("row_index", "line_id", "path", "line_no", "value")


LINE_ROW_INDEX_SQL = """
SELECT row_number() OVER (ORDER BY path, line_no, line_id) - 1 AS row_index, line_id, path, line_no, value
FROM corpus_lines
"""


def first_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first line in (path, line_no) order: a top-1 per partition, then one merge."""
    return corpus(spark, tables_dir).select("line_id", "path", "line_no", "value").orderBy(*LINE_ORDER).limit(1)


FIRST_LINE_SQL = """
SELECT line_id, path, line_no, value FROM corpus_lines ORDER BY path, line_no, line_id LIMIT 1
"""


def positional_zip_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line values zipped by position with separately computed token counts of the same lines."""
    lines = corpus(spark, tables_dir)
    left = lines.select("path", "line_no", "line_id", "value")
    right = lines.select(F.col("path").alias("r_path"), F.col("line_no").alias("r_line_no"),
                         F.col("line_id").alias("r_line_id"), token_count("value").alias("token_count"))
    zipped = positional_zip(left, right, LINE_ORDER, ("r_path", "r_line_no", "r_line_id"))
    return zipped.select("row_index", "value", F.col("token_count").cast("int").alias("token_count"))


POSITIONAL_ZIP_LINES_SQL = f"""
SELECT row_number() OVER (ORDER BY path, line_no, line_id) - 1 AS row_index, value,
       CAST(len({TOKENS_SQL}) AS INTEGER) AS token_count
FROM corpus_lines
"""


def text_folder_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write one text file per path (CRLF for '.md', else LF) and read the folder back."""
    out = output_dir(spark, "text_folder")
    write_files_by_key(corpus(spark, tables_dir), out)
    return read_numbered_lines(spark, out).select("path", "line_no", "value")


TEXT_FOLDER_ROUNDTRIP_SQL = """
SELECT path, CAST(row_number() OVER (PARTITION BY path ORDER BY line_no, line_id) AS INTEGER) AS line_no, value
FROM corpus_lines
"""


# ---------------------------------------------------------------- caller functions

def trimmed_utf16_length(values: pd.Series) -> pd.Series:
    """The caller function of udf_line_map: UTF-16 length after trimming U+0020 at both ends."""
    return values.map(lambda s: utf16_len(s.strip(" "))).astype("int32")


def udf_line_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A caller's one-to-one function per line: the space-trimmed line's UTF-16 length."""
    return udfs.map_column(corpus(spark, tables_dir), trimmed_utf16_length, "value", "result", "int",
                           keep=("line_id",))


UDF_LINE_MAP_SQL = """
SELECT line_id, CAST(length(trim(value, ' ')) + length(regexp_replace(trim(value, ' '), '[\\x{0}-\\x{FFFF}]', '', 'g'))
       AS INTEGER) AS result
FROM corpus_lines
"""


def distinct_tokens_first(value: str):
    """Yield (token, first_position) for each distinct token of a line."""
    seen = set()
    for i, tok in enumerate(split_tokens(value)):
        if tok not in seen:
            seen.add(tok)
            yield tok, i


def udtf_line_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A caller's one-to-many function per line: each distinct token once, at its first position."""
    return udfs.flat_map_column(corpus(spark, tables_dir), distinct_tokens_first, "value",
                                "token string, first_position int", keep=("line_id",))


UDTF_LINE_SPLIT_SQL = f"""
SELECT line_id, tokens[pos] AS token, CAST(min(pos) - 1 AS INTEGER) AS first_position
FROM (SELECT line_id, {TOKENS_SQL} AS tokens FROM corpus_lines) t, range(1, len(tokens) + 1) r(pos)
GROUP BY line_id, tokens[pos]
"""


def udaf_key_reduce(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A caller's reducer per key: each file's longest line (ties: smaller by UTF-16 units)."""
    reduced = udfs.reduce_by_key(corpus(spark, tables_dir), "path", "value", longer_line)
    return reduced.select("path", F.col("value").alias("longest"), utf16_length("value").alias("length"))


UDAF_KEY_REDUCE_SQL = f"""
SELECT path, min(value) AS longest, CAST(max(l) AS INTEGER) AS length
FROM (SELECT path, value, {UTF16_LENGTH_SQL} AS l, max({UTF16_LENGTH_SQL}) OVER (PARTITION BY path) AS m
      FROM corpus_lines)
WHERE l = m
GROUP BY path
"""


def token_counts_per_partition(batches):
    """The caller function of partition_map: each line's token count, batch by batch."""
    for pdf in batches:
        yield pd.DataFrame({"line_id": pdf["line_id"],
                            "token_count": pdf["value"].map(lambda s: len(split_tokens(s))).astype("int32")})


def partition_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A caller's iterator-to-iterator function per partition: each line's token count."""
    return udfs.map_partitions(corpus(spark, tables_dir).select("line_id", "value"), token_counts_per_partition,
                               "line_id long, token_count int")


PARTITION_MAP_SQL = f"SELECT line_id, CAST(len({TOKENS_SQL}) AS INTEGER) AS token_count FROM corpus_lines"


# ---------------------------------------------------------------- sketches

def approx_distinct_words(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct tokens."""
    return (explode_tokens(corpus(spark, tables_dir), keep=())
            .agg(F.approx_count_distinct("word", rsd).cast("double").alias("distinct_words")))


def approx_line_length_quantiles(spark: SparkSession, tables_dir: str, probabilities=(0.5, 0.9, 0.99),
                                 accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of UTF-16 line length (rank error at most n / accuracy)."""
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    q = corpus(spark, tables_dir).agg(
        F.percentile_approx(utf16_length("value"), probs, accuracy).alias("q"))
    return q.select(F.posexplode("q").alias("i", "length")).select(
        probs[F.col("i")].alias("probability"), F.col("length").cast("int").alias("length"))


def corpus_file_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: lines, tokens, distinct tokens and the longest line's UTF-16 length.

    Distinct tokens are counted from (path, word) pairs combined before the shuffle, so the
    largest file is split like any other key."""
    lines = corpus(spark, tables_dir)
    per_line = lines.groupBy("path").agg(F.count(F.lit(1)).alias("lines"),
                                         F.sum(token_count("value").cast("long")).alias("tokens"),
                                         F.max(utf16_length("value")).alias("longest_line"))
    distinct = (explode_tokens(lines, keep=("path",)).select("path", "word").distinct()
                .groupBy("path").agg(F.count(F.lit(1)).alias("distinct_tokens")))
    return per_line.join(distinct, "path", "left").select(
        "path", "lines", "tokens", F.coalesce("distinct_tokens", F.lit(0)).cast("long").alias("distinct_tokens"),
        "longest_line")


CORPUS_FILE_STATS_SQL = f"""
WITH t AS (SELECT path, {TOKENS_SQL} AS tokens, {UTF16_LENGTH_SQL} AS l FROM corpus_lines),
d AS (SELECT path, count(DISTINCT w) AS distinct_tokens FROM (SELECT path, unnest(tokens) AS w FROM t) GROUP BY path)
SELECT t.path, count(*) AS lines, CAST(sum(len(tokens)) AS BIGINT) AS tokens,
       CAST(coalesce(any_value(d.distinct_tokens), 0) AS BIGINT) AS distinct_tokens, CAST(max(l) AS INTEGER) AS longest_line
FROM t LEFT JOIN d USING (path)
GROUP BY t.path
"""


def corpus_inverted_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The search index of the corpus: for every word and file, how often it occurs and on which lines.

    Words are split at spaces only and are never empty.  Counts and line numbers are combined in
    each task before the shuffle."""
    words = corpus(spark, tables_dir).select("path", "line_no", F.explode(F.split("value", " ")).alias("word"))
    return words.where("word != ''").groupBy("word", "path").agg(
        F.count(F.lit(1)).alias("count"), F.sort_array(F.collect_set("line_no")).alias("line_nos"))


CORPUS_INVERTED_INDEX_SQL = """
SELECT word, path, count(*) AS count, list_sort(list(DISTINCT line_no)) AS line_nos
FROM (SELECT path, line_no, unnest(string_split(value, ' ')) AS word FROM corpus_lines)
WHERE word <> ''
GROUP BY word, path
"""
