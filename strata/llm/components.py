"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """(``node``, ``label``) for every node of ``edges`` (columns ``a``, ``b``).

    ``label`` is the smallest node of the component. Alternates the large-star
    and small-star steps of Kiveris et al. (2014): each node's larger, then
    smaller neighbours are rewired to its smallest one, until every component
    is a star. Rows per step never exceed twice the edges. Edges with a null
    end are left out.
    """
    checkpoint_root(edges.sparkSession)
    stars = (edges.filter("a <> b")
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        large = (both.join(lowest, "a").filter("b > a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(lowest, "a").filter("b > low")
                 .select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(lowest.withColumnRenamed("low", "b")).distinct())
        stars = small.checkpoint()
        state = stars.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return stars.select(F.col("a").alias("node"), F.col("b").alias("label")).unionByName(
        stars.select(F.col("b").alias("node"), F.col("b").alias("label")).distinct())
