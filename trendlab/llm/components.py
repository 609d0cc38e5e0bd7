"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlab.llm.storage import checkpointed, checkpointed_with_count


def _to_roots(parents: DataFrame) -> DataFrame:
    """Follow (node, root) to the end of each chain, doubling the steps each time."""
    while True:
        up = parents.select(F.col("node").alias("root"), F.col("root").alias("above"))
        followed = parents.join(up, "root").select("node", F.col("above").alias("root"), (F.col("above") != F.col("root")).alias("moved"))
        parents, moved = checkpointed_with_count(followed, F.col("moved"))
        if not moved:
            return parents.select("node", "root")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b); root is the smallest node of its component.

    Every node points to its smallest neighbour if that is smaller; the trees
    this makes are merged into their roots, and the links between different
    trees form the next, smaller graph. Their number at least halves per
    round. A node without links is not in the result.
    """
    both = links.where("a <> b").select("a", "b")
    edges = checkpointed(both.union(both.select("b", "a")).distinct())
    labels = None
    while True:
        nearest = edges.groupBy("a").agg(F.min("b").alias("b"))
        roots = _to_roots(checkpointed(nearest.select(F.col("a").alias("node"), F.least("a", "b").alias("root"))))
        if labels is None:
            labels = roots
        else:
            above = roots.select(F.col("node").alias("root"), F.col("root").alias("above"))
            labels = checkpointed(labels.join(above, "root", "left").select("node", F.coalesce("above", "root").alias("root")))
        of_a = roots.select(F.col("node").alias("a"), F.col("root").alias("ra"))
        of_b = roots.select(F.col("node").alias("b"), F.col("root").alias("rb"))
        between = edges.join(of_a, "a").join(of_b, "b").where("ra <> rb").select(F.col("ra").alias("a"), F.col("rb").alias("b")).distinct()
        edges, left = checkpointed_with_count(between, F.lit(True))
        if not left:
            return labels
