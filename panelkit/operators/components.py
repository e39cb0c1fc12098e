"""Connected components of a graph held in a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.operators.joins import materialized


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of the edges (``a``, ``b``) with the smallest node it reaches.

    Returns one row (``node``, ``component``) per node. Each step points the
    neighbours of a node at the smallest node among them, first the larger and
    then the smaller neighbours; the number of steps grows with the logarithm
    of the longest path. All steps are groupings and joins, so a node with very
    many neighbours is never gathered in one task. Each step's edges are
    written to the shared folder, which cuts the lineage.
    """
    links = materialized(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct(), "links")
    while not _all_stars(links):
        links = materialized(_small_star(_large_star(links)), "links")
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots).distinct()


def _all_stars(links: DataFrame) -> bool:
    """True when every node but the smallest of its component has one link, to that smallest node."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        links.select("b", F.lit(0), F.lit(1)))
    return (ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
            .where("up > 1 OR up = 1 AND down = 1").isEmpty())


def _large_star(links: DataFrame) -> DataFrame:
    """Point each node's larger neighbours at the smallest of the node and its neighbours."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Point each node and its smaller neighbours at the smallest of them."""
    low = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(low.select("a", F.col("low").alias("b"))).distinct()
