"""Small relational jobs: an inline literal dataset, pair value rewriting, and a lookup against
a small shared table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.relational import checked_broadcast, inline_pairs
from quarry.session import table

# Weights per event type, written inline in the job: the literal pairs of inline_pairs_dataset.
EVENT_WEIGHTS = [("view", 1), ("click", 2), ("signup", 3), ("purchase", 5), ("error", 0)]


def inline_pairs_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A key-value dataset from literals (event type, weight), applied to the events table:
    each pair with the number of events of its type."""
    pairs = inline_pairs(spark, EVENT_WEIGHTS, "key string, value int")
    counts = (table(spark, tables_dir, "events").groupBy(F.col("event_type").alias("key"))
              .agg(F.count(F.lit(1)).alias("events")))
    # The literal side is as small as the code that holds it.
    return F.broadcast(pairs).join(counts, "key", "left").select(
        "key", "value", F.coalesce("events", F.lit(0)).cast("long").alias("events"))


INLINE_PAIRS_DATASET_SQL = """
WITH pairs(key, value) AS (VALUES ('view', 1), ('click', 2), ('signup', 3), ('purchase', 5), ('error', 0))
SELECT p.key, CAST(p.value AS INTEGER) AS value, CAST(count(e.event_type) AS BIGINT) AS events
FROM pairs p LEFT JOIN events e ON e.event_type = p.key
GROUP BY p.key, p.value
"""


def pair_value_suffix(spark: SparkSession, tables_dir: str, suffix: str = "_changed") -> DataFrame:
    """Events as (event_type, user_id) pairs with ``suffix`` appended to the value; keys and
    duplicates kept, a null value written as 'null'."""
    ev = table(spark, tables_dir, "events")
    return ev.select(F.col("event_type").alias("key"),
                     F.concat(F.coalesce(F.col("user_id").cast("string"), F.lit("null")), F.lit(suffix)).alias("value"))


PAIR_VALUE_SUFFIX_SQL = """
SELECT event_type AS key, coalesce(CAST(user_id AS VARCHAR), 'null') || '_changed' AS value FROM events
"""


def broadcast_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer with the name of its nation, the nation table shipped to every task
    once its size is checked."""
    customers = table(spark, tables_dir, "customer").select("c_custkey", "c_name", "c_nationkey")
    nations = table(spark, tables_dir, "nation").select("n_nationkey", "n_name")
    lookup = checked_broadcast(nations)
    return customers.join(lookup, customers["c_nationkey"] == lookup["n_nationkey"], "left").select(
        "c_custkey", "c_name", "n_name")


BROADCAST_LOOKUP_SQL = """
SELECT c.c_custkey, c.c_name, n.n_name FROM customer c LEFT JOIN nation n ON c.c_nationkey = n.n_nationkey
"""
