"""Connected components of a link table, without gathering links or labels in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopshift.llm.tables import written


def _once(links: DataFrame) -> DataFrame:
    """Each link once, the smaller node first."""
    return links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (a, b) with the smallest node that it reaches.

    Union-find as joins.  In each turn every node joins the neighbour that comes first in an
    order drawn anew for the turn, and links within what has been joined are dropped.  So the
    links shrink by a constant factor a turn, for long chains as for crowded groups.
    Returns (node, component).  An empty link table gives an empty result; links of
    a node with itself are allowed.
    """
    edges = written(_once(links.where("a is not null and b is not null")), "links")
    labels, turn = _both_ways(edges).select(F.col("a").alias("node"), F.col("a").alias("label")).distinct(), 0
    while not edges.isEmpty():
        place = lambda node: F.struct(F.xxhash64(node, F.lit(turn)).alias("order"), F.col(node).alias("id"))
        joined = written(_both_ways(edges).groupBy("a").agg(F.min(place("b")).alias("first"))
                         .select(F.col("a").alias("label"), F.least(place("a"), "first")["id"].alias("into")), "joined")
        labels = written(labels.join(joined, "label", "left").select("node", F.coalesce("into", "label").alias("label")), "labels")
        moved = edges.join(joined.toDF("a", "new_a"), "a").join(joined.toDF("b", "new_b"), "b").where("new_a <> new_b")
        edges = written(_once(moved.select(F.col("new_a").alias("a"), F.col("new_b").alias("b"))), "links")
        turn += 1
    smallest = labels.groupBy("label").agg(F.min("node").alias("component"))
    return labels.join(smallest, "label").select("node", "component")
