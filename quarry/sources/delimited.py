"""Delimited text lines: numeric vectors, named vectors, labeled rows, ratings and the
headerless auction CSV, each with the writer that renders a table back into that form.

Parsing is ANSI casting on the JVM, so a malformed number fails the job instead of becoming
a silent null (numbers such as '.28' are accepted).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Characters up to U+0020 count as white space at the ends of a line, as in Java's trim.
_EDGE_SPACE = r"^[\x00-\x20]+|[\x00-\x20]+$"

AUCTION_CSV_SCHEMA = ("month string, quota int, lowest_price double, average_price double, cutoff_time string, "
                      "cutoff_rank string, bidders int, warning_price double")


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def edge_trim(c) -> Column:
    """Trim every character up to U+0020 from both ends."""
    return F.regexp_replace(_c(c), _EDGE_SPACE, "")


def numbers(c, sep: str = " ") -> Column:
    """A separated list of numbers as array<double>."""
    return F.split(_c(c), sep, -1).cast("array<double>")


def parse_vector_lines(df: DataFrame, text: str = "value") -> DataFrame:
    """``v1 v2 ... vn`` (trimmed) -> ``features array<double>``."""
    return df.select(numbers(edge_trim(text)).alias("features"))


def parse_named_vector_lines(df: DataFrame, text: str = "value") -> DataFrame:
    """``name v1 ... vn`` -> ``(name, features)``."""
    t = F.split(F.col(text), " ", -1)
    return df.select(t[0].alias("name"), F.slice(t, 2, F.size(t) - 1).cast("array<double>").alias("features"))


def parse_labeled_text_lines(df: DataFrame, text: str = "value") -> DataFrame:
    """``label,f1 f2 ... fn`` -> ``(label, features)``."""
    parts = F.split(F.col(text), ",", 2)
    return df.select(parts[0].cast("double").alias("label"), numbers(parts[1]).alias("features"))


def parse_labeled_csv_lines(df: DataFrame, text: str = "value") -> DataFrame:
    """``label,f1,...,fn`` of any width -> ``(label, features)``."""
    t = F.split(F.col(text), ",", -1)
    return df.select(t[0].cast("double").alias("label"),
                     F.slice(t, 2, F.size(t) - 1).cast("array<double>").alias("features"))


def parse_rating_lines(df: DataFrame, text: str = "value") -> DataFrame:
    """``user,item,rating[,...]`` -> ``(user int, item int, rating double)``; later fields ignored."""
    t = F.split(F.col(text), ",", -1)
    return df.select(F.trim(t[0]).cast("int").alias("user"), F.trim(t[1]).cast("int").alias("item"),
                     t[2].cast("double").alias("rating"))


def read_auction_csv(spark: SparkSession, path: str) -> DataFrame:
    """The headerless 8-field auction CSV by position; a malformed row fails the read."""
    return spark.read.schema(AUCTION_CSV_SCHEMA).option("mode", "FAILFAST").option("header", "false").csv(path)


def _joined(arr: Column, sep: str) -> Column:
    return F.array_join(arr.cast("array<string>"), sep)


def vector_lines(df: DataFrame, features: str = "features") -> DataFrame:
    return df.select(_joined(F.col(features), " ").alias("value"))


def named_vector_lines(df: DataFrame, name: str = "name", features: str = "features") -> DataFrame:
    return df.select(F.concat_ws(" ", F.col(name), _joined(F.col(features), " ")).alias("value"))


def labeled_text_lines(df: DataFrame, label: str = "label", features: str = "features") -> DataFrame:
    return df.select(F.concat(F.col(label).cast("string"), F.lit(","), _joined(F.col(features), " ")).alias("value"))


def labeled_csv_lines(df: DataFrame, label: str = "label", features: str = "features") -> DataFrame:
    return df.select(F.concat(F.col(label).cast("string"), F.lit(","), _joined(F.col(features), ",")).alias("value"))


def rating_lines(df: DataFrame, extra: str | None = None) -> DataFrame:
    cols = [F.col("user").cast("string"), F.col("item").cast("string"), F.col("rating").cast("string")]
    if extra:
        cols.append(F.col(extra).cast("string"))
    return df.select(F.concat_ws(",", *cols).alias("value"))


def write_auction_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    cols = [c.split()[0] for c in AUCTION_CSV_SCHEMA.split(", ")]
    df.select(*cols).write.mode(mode).option("header", "false").csv(path)
