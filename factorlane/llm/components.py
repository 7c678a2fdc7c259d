"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorlane.session import ensure_checkpoint_dir


def _toward_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours to the smallest node among them and itself.

    The minimum is aggregated before the join, so a hub's edges can be split over tasks.
    """
    both = edges if not larger_only else edges.union(edges.select("b", "a"))
    smallest = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
    linked = both.join(smallest, "a")
    if larger_only:
        moved = linked.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = linked.select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            smallest.select("a", F.col("m").alias("b"))
        )
    return moved.where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) of every node that has an edge in ``edges`` (a, b): its smallest reachable node.

    Alternates two star operations until every component is a star around its smallest
    node; the number of passes grows with the logarithm of the longest path.  Each
    pass is checkpointed, so a lost executor costs one pass at most.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    state = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state, before = state.checkpoint(), None
    while True:
        mark = state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before or mark[0] == 0:
            break
        before = mark
        state = _toward_smallest(_toward_smallest(state, larger_only=True), larger_only=False).checkpoint()
    nodes = state.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return nodes.union(state.select("b", "b").distinct())
