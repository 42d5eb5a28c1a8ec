"""Gap-free row numbering, positional zips and seeded splits that do not depend on partitioning.

A global ``row_number()`` window runs in one task, and ``monotonically_increasing_id`` has
gaps.  :func:`row_index` instead sorts once (a range shuffle, so a hot key is spread over
several partitions), numbers rows inside each sorted partition, and adds the row counts of
all earlier partitions.  Only one row per partition ever meets in a single place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import checkpointed, shared_dir


def row_index(df: DataFrame, order: Sequence, name: str = "row_index", start: int = 0) -> DataFrame:
    """Add ``name``: the 0-based (or ``start``-based) position of each row in ``order``.

    ``order`` must be a total order (end it with a unique column); then the result is the
    same however the input is split.  The sorted, tagged rows are checkpointed to the shared
    folder so that counting and numbering see the same partitions, and a lost executor does
    not force a re-sort.
    """
    spark = df.sparkSession
    shared_dir(spark)
    tagged = (df.orderBy(*order)
              .withColumn("_q_pid", F.spark_partition_id())
              .withColumn("_q_mid", F.monotonically_increasing_id())
              .transform(checkpointed))
    per_part = tagged.groupBy("_q_pid").agg(F.count(F.lit(1)).alias("_q_n"),
                                            F.min("_q_mid").alias("_q_first"))
    # One row per partition of `tagged`: a bound set by the partition count, not the data.
    before = Window.orderBy("_q_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select("_q_pid", "_q_first",
                              F.coalesce(F.sum("_q_n").over(before), F.lit(0)).alias("_q_off"))
    out = (tagged.join(F.broadcast(offsets), "_q_pid")
           .withColumn(name, (F.col("_q_off") + F.col("_q_mid") - F.col("_q_first") + F.lit(start)).cast("long"))
           .drop("_q_pid", "_q_mid", "_q_first", "_q_off"))
    return out.select(name, *[c for c in out.columns if c != name])


def positional_zip(left: DataFrame, right: DataFrame, left_order: Sequence, right_order: Sequence,
                   name: str = "row_index") -> DataFrame:
    """Pair row i of ``left`` with row i of ``right`` (both in their given order).

    Columns of the two sides must not clash.  If the sides differ in size the job fails.
    """
    a = row_index(left, left_order, name)
    b = row_index(right, right_order, name)
    a_cols = [c for c in a.columns if c != name]
    b_cols = [c for c in b.columns if c != name]
    joined = a.withColumn("_q_l", F.lit(True)).join(b.withColumn("_q_r", F.lit(True)), name, "full_outer")
    check = F.when(F.col("_q_l").isNull() | F.col("_q_r").isNull(),
                   F.raise_error(F.lit("positional_zip: the two datasets differ in size")))
    # The filter evaluates `check` on every row, so an unmatched row stops the job.
    return joined.where(check.isNull()).select(name, *a_cols, *b_cols)


def seeded_fraction(id_col, seed: int) -> Column:
    """A number in [0, 1) fixed by the id and the seed: the first 8 hex digits of
    ``md5('<id>:<seed>')`` over 2^32.  It depends on nothing but the row's id."""
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    digest = F.md5(F.concat(c.cast("string"), F.lit(f":{seed}")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def seeded_split(df: DataFrame, id_col: str, weights=(0.7, 0.3), seed: int = 11, flag: str = "in_train") -> DataFrame:
    """Add boolean ``flag``: true for the first part of a ``weights`` split, decided per id."""
    total = float(sum(weights))
    return df.withColumn(flag, seeded_fraction(id_col, seed) < F.lit(weights[0] / total))
