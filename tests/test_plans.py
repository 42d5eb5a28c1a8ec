"""Physical-plan properties that keep the jobs cheap on large inputs."""

import re

from pyspark.sql import functions as F

from quarry.operators.indexing import row_index
from quarry.plans import corpus, ratings, relational


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_word_count_prunes_columns_and_combines_before_shuffle(spark, sf001):
    p = plan(corpus.word_count_by_word(spark, sf001))
    assert re.search(r"ReadSchema: struct<value:string>", p)
    assert "partial_count" in p
    assert p.index("partial_count") > p.index("Exchange hashpartitioning")


def test_total_length_reads_one_column(spark, sf001):
    p = plan(corpus.total_line_length(spark, sf001))
    assert "ReadSchema: struct<value:string>" in p and "partial_sum" in p


def test_lookup_is_broadcast_after_check(spark, sf001):
    p = plan(relational.broadcast_lookup(spark, sf001))
    assert "BroadcastHashJoin" in p and "LeftOuter" in p
    assert "ReadSchema: struct<n_nationkey:int,n_name:string>" in p


def test_latest_rating_aggregates_partially(spark, sf001):
    p = plan(ratings.latest_rating_join(spark, sf001))
    assert "partial_max_by" in p


def test_first_line_is_a_top_one_not_a_sort(spark, sf001):
    p = plan(corpus.first_line(spark, sf001))
    assert "TakeOrderedAndProject(limit=1" in p


def test_row_index_windows_only_over_partition_counts(spark):
    df = spark.range(1000).select(F.col("id").alias("k"), (F.col("id") % 7).alias("g")).repartition(5)
    indexed = row_index(df, ["g", "k"])
    p = plan(indexed)
    assert "Window" in p
    # the only window runs over one row per sorted partition, which is broadcast back
    assert "BroadcastHashJoin" in p or "BroadcastExchange" in p
    assert indexed.count() == 1000
