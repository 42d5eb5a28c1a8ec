"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.batches import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node reaches: columns ``node`` and ``root``, without the roots.

    ``edges`` has the columns ``a`` and ``b``.  Alternates two steps until nothing changes: every
    node links its larger neighbours to its smallest one, then its smaller ones (Kiveris et al.,
    2014).  The number of rounds grows with the logarithm of the graph's size."""
    links = saved(edges.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    before = None
    while before != (before := links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()):
        both = links.union(links.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        links = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v").distinct()
        least = links.groupBy("u").agg(F.min("v").alias("m"))
        near = links.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v")
        links = saved(near.union(least).distinct(), "links")
    return links.select(F.col("u").alias("node"), F.col("v").alias("root"))
