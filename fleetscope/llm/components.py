"""Connected components of a graph given as a table of links, computed in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = links.select("a", "b").union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    moved = down.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).distinct()


def _all_stars(links: DataFrame) -> bool:
    """Whether no node has two links down, or links both down and up."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("down"), F.lit(0).alias("up")).union(
        links.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("down").alias("down"), F.max("up").alias("up")).where("down + up > 1 AND down > 0").count() == 0


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """The smallest node (``component``) reachable from each ``node`` of ``links`` (a, b; longs).

    Alternates large-star and small-star steps, which keep the components and turn each into
    a star around its smallest node in a number of rounds that grows with the logarithm of its
    size. Every round is written below ``folder``, so a lost executor costs one round at most and
    plans stay short. Links with a null end or from a node to itself are ignored.
    """
    spark = links.sparkSession
    links = links.where("a != b").select(F.greatest("a", "b").cast("long").alias("a"), F.least("a", "b").cast("long").alias("b"))
    step = 0
    while True:
        links.write.parquet(f"{folder}/links-{step}")
        links = spark.read.schema("a long, b long").parquet(f"{folder}/links-{step}")
        if _all_stars(links):
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        step += 1
        links = _small_star(_large_star(links))
