"""A string <-> id dictionary with ids from 1 in first-seen order, kept as a table.

The dictionary is a DataFrame ``(word string, id long)``: it grows with the vocabulary,
so it is never held in one map cell or on the driver.  Joins against it are left to the
planner, which broadcasts it at run time only when the adaptive plan measures it small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import tokenize
from quarry.operators.indexing import row_index


def first_seen(lines: DataFrame, order: Sequence[str] = ("path", "line_no", "line_id"), text: str = "value") -> DataFrame:
    """Each distinct token with the (order..., position) of its first occurrence, as ``first``."""
    occ = lines.select(*order, F.posexplode(tokenize(text)).alias("position", "word"))
    return occ.groupBy("word").agg(F.min(F.struct(*order, "position")).alias("first"))


def build_dictionary(lines: DataFrame, order: Sequence[str] = ("path", "line_no", "line_id"),
                     text: str = "value", start_id: int = 1) -> DataFrame:
    """Give every distinct token an id from ``start_id``, in first-seen order."""
    firsts = first_seen(lines, order, text)
    keys = [F.col(f"first.{c}") for c in (*order, "position")]
    return row_index(firsts, keys, "id", start=start_id).select("word", "id")


def extend_dictionary(stored: DataFrame, new_lines: DataFrame, order: Sequence[str] = ("path", "line_no", "line_id"),
                      text: str = "value") -> DataFrame:
    """Merge the tokens of ``new_lines`` into ``stored``: stored words keep their ids, new words
    continue from the largest stored id in first-seen order over the new lines."""
    top = stored.agg(F.max("id")).first()[0] or 0
    fresh = first_seen(new_lines, order, text).join(stored.select("word"), "word", "left_anti")
    keys = [F.col(f"first.{c}") for c in (*order, "position")]
    added = row_index(fresh, keys, "id", start=int(top) + 1).select("word", "id")
    return stored.select("word", "id").unionByName(added)


def encode_tokens(occurrences: DataFrame, dictionary: DataFrame, word: str = "word", out: str = "id") -> DataFrame:
    """Attach each occurrence's dictionary id; null when the dictionary lacks the word."""
    return occurrences.join(dictionary.select(F.col("word").alias(word), F.col("id").alias(out)), word, "left")


def decode_ids(ids: DataFrame, dictionary: DataFrame, id_col: str = "id", out: str = "word") -> DataFrame:
    """Attach the word of each id; null for a null or unknown id."""
    d = dictionary.select(F.col("id").alias("_q_id"), F.col("word").alias(out))
    return ids.join(d, ids[id_col] == d["_q_id"], "left").drop("_q_id")


def encode_lines(lines: DataFrame, dictionary: DataFrame, key: str = "line_id", text: str = "value") -> DataFrame:
    """Each line as the list of ids of its tokens, in order ([] for a line of only spaces)."""
    occ = lines.select(key, F.posexplode_outer(tokenize(text)).alias("position", "word"))
    coded = encode_tokens(occ, dictionary)
    return (coded.groupBy(key)
            .agg(F.sort_array(F.collect_list(F.when(F.col("position").isNotNull(),
                                                     F.struct("position", "id")))).alias("_q_p"))
            .select(key, F.transform("_q_p", lambda s: s["id"]).alias("ids")))
