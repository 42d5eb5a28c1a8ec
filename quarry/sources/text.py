"""Plain-text folders: reading lines, writing lines, and one file per key with line numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str, line_sep: str | None = None) -> DataFrame:
    """One row ``(value)`` per line of every file under ``path``; blank lines are kept.

    By default LF, CRLF and CR end a line; give ``line_sep`` to split on one separator only.
    """
    reader = spark.read
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    return reader.text(path)


def write_lines(df: DataFrame, path: str, column: str | None = None, mode: str = "errorifexists",
                line_sep: str = "\n") -> None:
    """Write one line per row of a string column.  ``mode='errorifexists'`` refuses an
    existing folder; ``'overwrite'`` replaces it."""
    col = column or df.columns[0]
    df.select(F.col(col).alias("value")).write.mode(mode).option("lineSep", line_sep).text(path)


def write_files_by_key(df: DataFrame, path: str, key: str = "path", order: str = "line_no", value: str = "value",
                       crlf_suffix: str | None = ".md", mode: str = "errorifexists") -> None:
    """Write one text file per distinct ``key``, its values in ``order``; keys ending in
    ``crlf_suffix`` get CRLF terminators, the rest LF.

    Each key becomes a ``key=<value>`` sub-folder.  All rows of a key go to one task, since a
    file has a single writer.
    """
    text = F.col(value)
    if crlf_suffix:
        text = F.when(F.col(key).endswith(crlf_suffix), F.concat(text, F.lit("\r"))).otherwise(text)
    (df.select(F.col(key), F.col(order), text.alias("value"))
       .repartition(F.col(key))
       .sortWithinPartitions(key, order)
       .select(key, "value")
       .write.mode(mode).partitionBy(key).option("lineSep", "\n").text(path))


def read_numbered_lines(spark: SparkSession, path: str, key: str = "path") -> DataFrame:
    """Read a folder written by :func:`write_files_by_key` back as ``(key, line_no, value)``.

    Lines end at LF; one CR before the LF is stripped.  ``line_no`` is the 1-based position
    in the file.  It is derived without a global sort: rows of one file block are read in
    order by one task, so each block's rows are counted, the counts are summed per file in
    block order, and each row adds its position inside its block.
    """
    raw = (spark.read.schema(f"value string, `{key}` string").option("lineSep", "\n").text(path)
           .select(F.col(key), F.regexp_replace("value", "\r\\z", "").alias("value"),
                   F.col("_metadata.file_path").alias("_q_f"),
                   F.col("_metadata.file_block_start").alias("_q_b"),
                   F.monotonically_increasing_id().alias("_q_m")))
    blocks = raw.groupBy("_q_f", "_q_b").agg(F.count(F.lit(1)).alias("_q_n"), F.min("_q_m").alias("_q_m0"))
    earlier = Window.partitionBy("_q_f").orderBy("_q_b").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_q_off", F.coalesce(F.sum("_q_n").over(earlier), F.lit(0)))
    return (raw.join(blocks, ["_q_f", "_q_b"])
            .select(F.col(key), (F.col("_q_off") + F.col("_q_m") - F.col("_q_m0") + 1).cast("int").alias("line_no"),
                    "value"))
