"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.session import prepare, shared_dir


def _smallest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("root"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Node and root (smallest node reachable) of every node that has an edge in `edges` (a, b).

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest one, then its smaller neighbours and itself to
    their smallest.  Both keep the components and end in stars around the
    roots.  Neighbours are only ever aggregated or joined, never gathered, so
    a node may have any number of them.
    """
    shared_dir(prepare(edges.sparkSession))
    edges = edges.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        roots = _smallest(both).select("a", F.least("a", "root").alias("root"))
        large = both.join(roots, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("root").alias("b"))
        large = large.where(F.col("a") != F.col("b")).distinct()
        # From here on every edge leads from a node to a smaller one.
        roots = _smallest(large)
        small = large.join(roots, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).unionByName(
            roots.select("a", F.col("root").alias("b")))
        edges = small.where(F.col("a") != F.col("b")).distinct().checkpoint()
        was, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if was == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
