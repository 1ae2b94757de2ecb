"""Connected components of a graph given as a table of links, by DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_dir


def _stored(spark: SparkSession, df: DataFrame) -> DataFrame:
    path = work_dir(spark, "links")
    df.write.parquet(path)
    return spark.read.parquet(path)


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """For each node that has a link, the smallest node it can reach: columns node, component.

    `links` has columns a and b of one orderable type; direction, repeats, loops and nulls don't matter.
    Every round points each node and its neighbours to the smallest among them (first the larger
    neighbours, then the smaller ones), which about halves the longest path, and stores the links, so that
    neither the plan nor a lost executor's work grows with the rounds. It ends when all links are stars.
    """
    a, b = F.greatest("a", "b"), F.least("a", "b")
    links = _stored(spark, links.where("a != b").select(a.alias("a"), b.alias("b")).distinct())
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        # Larger neighbours go to the smallest node around.
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.union(least.where("m < a")).distinct()
        # Smaller neighbours, and the node itself, do so too.
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b"))
                                            .alias("a"), F.col("m").alias("b"))
        links = _stored(spark, small.where("a != b").distinct())
        heads = links.select("b").distinct()
        moving = links.join(heads.withColumnRenamed("b", "a"), "a", "left_semi").limit(1).count()
        several = links.groupBy("a").count().where("count > 1").limit(1).count()
        if not moving and not several:
            heads = heads.select(F.col("b").alias("node"), F.col("b").alias("component"))
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(heads)
