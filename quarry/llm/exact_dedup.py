"""Exact deduplication against a persistent index of text digests."""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.batches import saved
from quarry.session import output_dir, table

#: DuckDB: what ``document_copies`` returns.
DOCUMENT_COPIES_SQL = """
WITH digests AS (
  SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
  FROM documents
)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, text_sha256
FROM digests
WINDOW same AS (PARTITION BY text_sha256)
"""


def text_digest(text: Column) -> Column:
    """SHA-256 of a text with A-Z in lower case; null counts as empty."""
    plain = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.unhex(F.sha2(plain, 256))


def open_index(spark: SparkSession, name: str, path: str, buckets: int | None = None) -> str:
    """Open the digest index stored at ``path`` as table ``name``; a new path gives an empty one.

    The table is bucketed and sorted by digest, so that joins on the digest read it without a
    shuffle.  ``buckets`` is fixed when the index is first made, by default to the session's number
    of shuffle partitions."""
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} (digest BINARY, keep_id BIGINT) USING parquet "
        f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'"
    )
    return name


def add_to_index(docs: DataFrame, index: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Say for each row whether its text is new to ``index``, and add the new texts to it.

    Of equal texts in ``docs`` the row with the largest ``key`` stays, unless the index already
    has the text; then the row that brought it stays.  Adding the same rows again changes nothing
    and gives the same answers.  Returns ``key``, ``digest``, ``keep_id``, ``group_size`` (equal
    texts in ``docs``) and ``kept``.  Rows without a key are kept if no row with one has their
    text; rows that are equal in key and text get equal answers."""
    spark = docs.sparkSession
    digests = saved(docs.select(F.col(key).alias("id"), text_digest(F.col(text)).alias("digest")), "digests")
    groups = digests.groupBy("digest").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
    fresh = groups.select("digest", "keep_id").join(spark.table(index).hint("merge"), "digest", "left_anti")
    buckets = int(spark.sql(f"DESCRIBE EXTENDED {index}").where("col_name = 'Num Buckets'").first().data_type)
    fresh.repartition(buckets, "digest").write.mode("append").format("parquet").bucketBy(buckets, "digest").sortBy("digest").saveAsTable(index)
    answers = saved(groups.drop("keep_id").join(spark.table(index).hint("merge"), "digest"), "digest-answers")
    return digests.join(answers, "digest").select(
        F.col("id").alias(key), "digest", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"))


def new_index(spark: SparkSession) -> str:
    """An empty index in the session's shared folder."""
    return open_index(spark, f"digests_{uuid.uuid4().hex}", output_dir(spark, "digest-index"))


def document_copies(spark: SparkSession, tables: str) -> DataFrame:
    """For every document the one that stays of those with the same text."""
    answers = add_to_index(table(spark, tables, "documents"), new_index(spark))
    return answers.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
