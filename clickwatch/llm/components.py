"""Connected components of a graph whose links are a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _priority(node: str) -> Column:
    # Hashed, so that a chain of nodes in ascending order still shrinks by a large part each round.
    return F.struct(F.xxhash64(node).alias("hash"), F.col(node).alias("node"))


def components(links: DataFrame) -> DataFrame:
    """``links`` (a long, b long) -> one row ``node, root`` per node that has a link.

    Nodes of one component share a root, one of them. Each round merges every node
    into its neighbour of smallest hash and keeps the links between what remains,
    so the graph shrinks until no link is left. All of it stays in DataFrames;
    counts of a node's links are combined before the shuffle. Rounds are
    checkpointed, so their lineage doesn't grow.
    """
    links = links.where("a <> b").select("a", "b").distinct().checkpoint()
    found = None
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min(_priority("b")).alias("low"))
        parents = lowest.select(
            F.col("a").alias("node"), F.least("low", _priority("a"))["node"].alias("parent")
        ).checkpoint()
        if found is None:
            found = parents.withColumnRenamed("parent", "root")
        else:
            step = parents.select(F.col("node").alias("root"), "parent")
            found = found.join(step, "root", "left").select("node", F.coalesce("parent", "root").alias("root"))
        left, right = (parents.select(F.col("node").alias(c), F.col("parent").alias(f"p{c}")) for c in "ab")
        merged = links.join(left, "a").join(right, "b").where("pa <> pb")
        links = merged.select(F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b")).distinct().checkpoint()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")) if found is None else found
