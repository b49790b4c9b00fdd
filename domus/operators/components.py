"""Connected components of a graph given as a table of edges, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from domus.session import checkpoint_root


def _toward_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Point the neighbours of each node at the smallest node among them and the node itself.

    ``larger_only`` re-points the neighbours larger than the node (the large star), else the node
    itself and its smaller neighbours (the small star, for edges that point from larger to smaller).
    """
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    if larger_only:
        least = least.select("a", F.least("a", "least").alias("least"))
        moved = edges.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        moved = moved.union(least.select("a", F.col("least").alias("b")))
    return moved.where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Each node of ``edges`` (columns a, b) with the smallest node it can reach.

    Alternates large-star and small-star steps (Kiveris et al., 2014), which need a number of rounds
    that grows with the logarithm of the longest path, until the edges stop changing. A hub's
    neighbours are never collected: its smallest neighbour is a partial aggregate, and the join back
    is one that adaptive execution can split. Each round is cut off in the shared checkpoint folder.
    Edges with a null end and loops are ignored. Columns returned: node, component.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    seen = None
    while True:
        mark = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if mark == seen or not mark[0]:
            break
        seen = mark
        both = edges.union(edges.select("b", "a"))
        edges = _toward_smallest(_toward_smallest(both, True), False).checkpoint()
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(edges.select("b", "b").distinct())
