"""Sparse labeled text, ``label index:value ...`` with 1-based indices (the LIBSVM format).

:func:`parse_sparse_lines` checks lines held in a table and splits them into good rows and
quarantined rows with a reason; :func:`write_libsvm` and :func:`read_libsvm` move good rows
through Spark's own LIBSVM source, which yields sparse vectors for the estimators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import checkpointed

# A number as the format writes it, and one 'index:value' item after the label.
NUMBER = r"[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?"
ITEM = rf"^\d+:{NUMBER}$"
INT_MAX = 2147483647


def parse_sparse_lines(df: DataFrame, key: str = "line_id", text: str = "value", materialize: bool = False):
    """Return ``(good, bad)``.

    good: ``(key, label double, indices array<int> (0-based), values array<double>)``.
    bad: ``(key, text, reason)``.  A trimmed line is a label then items ``index:value``
    separated by one or more spaces; empty lines are skipped without a reason.  Each
    item is checked alone, so a line may have any number of them.
    With ``materialize`` the checked rows are checkpointed once, for callers that use both
    outputs.
    """
    line = F.trim(F.col(text))
    parts = F.split(line, " +")
    items = F.slice(parts, 2, F.size(parts))
    side = lambda i: F.transform(items, lambda x: F.get(F.split(x, ":"), F.lit(i)))
    parsed = df.where(line != "").select(
        key, F.col(text).alias("_q_text"),
        F.when(parts[0].rlike(f"^{NUMBER}$"), parts[0].try_cast("double")).alias("label"),
        F.forall(items, lambda x: x.rlike(ITEM)).alias("_q_shape"),
        F.transform(side(0), lambda x: x.try_cast("long")).alias("_q_idx"),
        F.transform(side(1), lambda x: x.try_cast("double")).alias("values"))
    idx = F.col("_q_idx")
    reason = (F.when(F.col("label").isNull(), "label is not a number")
              .when(~F.col("_q_shape") | F.exists(idx, lambda i: i.isNull()) | (F.coalesce(F.array_max(idx), F.lit(0)) > INT_MAX),
                    "an item is not index:value")
              .when(F.coalesce(F.array_min(idx), F.lit(1)) < 1, "an index is below 1")
              .when(idx != F.sort_array(F.array_distinct(idx)), "indices are not strictly ascending"))
    tagged = parsed.withColumn("reason", reason)
    if materialize:
        tagged = tagged.transform(checkpointed)
    good = tagged.where(F.col("reason").isNull()).select(
        key, "label", F.transform(idx, lambda i: (i - 1).cast("int")).alias("indices"), "values")
    bad = tagged.where(F.col("reason").isNotNull()).select(key, F.col("_q_text").alias(text), "reason")
    return good, bad


def libsvm_lines(good: DataFrame) -> DataFrame:
    """Render good rows back as LIBSVM text lines (1-based indices)."""
    pairs = F.transform(F.arrays_zip("indices", "values"),
                        lambda p: F.concat((p["indices"] + 1).cast("string"), F.lit(":"), p["values"].cast("string")))
    return good.select(F.concat_ws(" ", F.col("label").cast("string"), F.array_join(pairs, " ")).alias("value"))


def write_libsvm(good: DataFrame, path: str, mode: str = "errorifexists") -> None:
    libsvm_lines(good).write.mode(mode).text(path)


def read_libsvm(spark: SparkSession, path: str, num_features: int) -> DataFrame:
    """``(label double, features vector)`` via Spark's LIBSVM source."""
    return spark.read.format("libsvm").option("numFeatures", num_features).load(path)
