"""Connected components of a graph held as a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from logmetrics.session import ensure_checkpoint_dir


def cut(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and go on from there, so that
    later steps neither repeat its work nor depend on a lost executor."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links(a, b)``; the component is its smallest node.

    Each round points every node to its smallest neighbour, follows the pointers
    twice and contracts the graph, so the links left shrink quickly whatever the
    shape; aggregates combine on the map side, so a hub costs no more than others.
    Null ends and loops are ignored; no links give no rows.
    """
    left = cut(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    nodes = left.select(F.col("a").alias("node")).union(left.select("b")).distinct()
    found = nodes.withColumn("component", F.col("node"))
    while not left.isEmpty():
        both = left.union(left.select("b", "a"))
        parent = cut(both.groupBy(F.col("a").alias("v")).agg(F.min("b").alias("p")).select("v", F.least("v", "p").alias("p")))
        for _ in range(2):
            up = parent.select(F.col("v").alias("p"), F.col("p").alias("pp"))
            parent = parent.join(up, "p").select("v", F.col("pp").alias("p"))
        parent = cut(parent)
        step = parent.select(F.col("v").alias("component"), "p")
        found = cut(found.join(step, "component", "left").select("node", F.coalesce("p", "component").alias("component")))
        a = parent.select(F.col("v").alias("a"), F.col("p").alias("pa"))
        b = parent.select(F.col("v").alias("b"), F.col("p").alias("pb"))
        moved = left.join(a, "a").join(b, "b").where("pa <> pb")
        left = cut(moved.select(F.greatest("pa", "pb").alias("a"), F.least("pa", "pb").alias("b")).distinct())
    return found
