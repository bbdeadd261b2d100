"""Connected components of a graph given by its links, entirely in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import materialize, new_run_dir


def _towards_least(links: DataFrame, larger: bool) -> DataFrame:
    """Re-link the larger (or the smaller) neighbours of each node, and itself, to the least of them all."""
    both = links.union(links.select("b", "a")).toDF("a", "b") if larger else links
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    moved = both.join(least, "a")
    if larger:
        moved = moved.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", "least"))
    return moved.where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node: the least node that its links (a, b) reach.

    Alternates between linking larger and smaller neighbours to the least one
    until nothing changes, which takes a number of rounds that grows with the
    logarithm of the graph.  Neighbour lists are never gathered.
    """
    spark = links.sparkSession
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    links, before = materialize(spark, links, new_run_dir(spark, "links")), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select("b", "b").distinct())
        before = state
        links = materialize(spark, _towards_least(_towards_least(links, True), False), new_run_dir(spark, "links"))
