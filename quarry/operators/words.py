"""Word-level operators: exploding lines into tokens and counting words."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import tokenize, utf16_key


def explode_tokens(df: DataFrame, text: str = "value", keep: Sequence[str] = ("line_id",),
                   position: str = "position", word: str = "word") -> DataFrame:
    """One row per token occurrence: ``keep`` columns, 0-based ``position``, ``word``.

    A line of only spaces gives no row; an empty line gives one row with word ''.
    """
    return df.select(*keep, F.posexplode(tokenize(text)).alias(position, word))


def word_counts(df: DataFrame, text: str = "value", word: str = "word", count: str = "count") -> DataFrame:
    """Occurrences of every distinct token over all rows (partial counts are combined map-side,
    so a very frequent word costs no more than any other)."""
    return (df.select(F.explode(tokenize(text)).alias(word))
            .groupBy(word).agg(F.count(F.lit(1)).alias(count)))


def sort_by_word(df: DataFrame, word: str = "word") -> DataFrame:
    """Order ascending by ``word`` comparing UTF-16 code units (Java's String order)."""
    return df.orderBy(utf16_key(word))


def pair_lines(df: DataFrame, key: str = "word", value: str = "count", out: str = "line") -> DataFrame:
    """Render pairs as text lines ``(key,value)``, unescaped."""
    return df.select(F.concat(F.lit("("), F.col(key), F.lit(","), F.col(value).cast("string"), F.lit(")")).alias(out))
