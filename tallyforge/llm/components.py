"""Connected components of a graph given as links between numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` (a, b) to (node, component), where component is the least node reachable.

    Each round first links the larger neighbours of every node, then its smaller
    ones, to the least node in sight. Distances shrink by about half in a round,
    until each node is linked to the least node of its component alone. No step
    gathers the neighbours of a node in one place: only their minimum is taken, and
    the join that follows may split a crowded node. Rounds are checkpointed, so a
    lost executor costs one round at most.
    """
    shared_dir(links.sparkSession)  # checkpoints go to the shared folder
    edges = (links.where(F.col("a") != F.col("b"))
             .select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
             .distinct().checkpoint())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("least"))
        larger = (both.join(least, "high").where(F.col("low") > F.col("high"))
                  .select(F.col("low").alias("high"), F.col("least").alias("low")).distinct())
        least = larger.groupBy("high").agg(F.min("low").alias("least"))
        smaller = larger.join(least, "high")
        edges = (smaller.select(F.col("low").alias("high"), F.col("least").alias("low"))
                 .unionByName(smaller.select("high", F.col("least").alias("low")))
                 .where(F.col("high") != F.col("low")).distinct().checkpoint())
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
