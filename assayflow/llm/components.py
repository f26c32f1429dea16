"""Connected components of a table of links, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayflow.session import Scratch


def components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """(node, component) for every node of `links` (a, b); `component` is the smallest node that can be reached.

    Each pass ties the larger neighbours of every node to its smallest neighbour, then does the same for the smaller
    neighbours, until every component is a star around its smallest node. Passes grow with the logarithm of the longest chain.
    Minima are aggregates, so a node with very many links costs no more than its rows.
    """
    state = scratch.keep(links.select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u")).filter("u != v").distinct())
    while _open(state):
        forth, back = (F.struct(F.col(x).alias("node"), F.col(y).alias("near")) for x, y in (("v", "u"), ("u", "v")))
        both = state.select(F.explode(F.array(forth, back)).alias("e")).select("e.*")
        least = both.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("root"))
        large = scratch.keep(both.filter("near > node").join(least, "node").select(F.col("near").alias("v"), F.col("root").alias("u")))
        least = large.groupBy("v").agg(F.min("u").alias("root"))
        small = large.join(least, "v").select(F.when(F.col("u") == F.col("root"), F.col("v")).otherwise(F.col("u")).alias("v"), F.col("root").alias("u"))
        state = scratch.keep(small.filter("u != v").distinct())
    roots = state.select(F.col("v").alias("node"), F.col("u").alias("component"))
    return roots.unionByName(roots.select(F.col("component").alias("node"), "component").distinct())


def _open(links: DataFrame) -> bool:
    """Whether some node is tied to several others, or to one that is tied itself."""
    tied, centre = (F.struct(F.col(x).alias("node"), F.lit(t).alias("tied")) for x, t in (("v", 1), ("u", 0)))
    nodes = links.select(F.explode(F.array(tied, centre)).alias("e")).select("e.*").groupBy("node").agg(F.sum("tied").alias("ties"), F.min("tied").alias("least"))
    return not nodes.filter("ties > 1 or (ties = 1 and least = 0)").isEmpty()
