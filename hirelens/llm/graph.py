"""Connected components of a link table, kept on the cluster from start to end."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.session import checkpoint_root


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum("b"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _hang_on_minimum(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Re-link the neighbours of every node to the smallest id among them and the node.

    Both ways, only larger neighbours move; otherwise each node moves with its
    smaller neighbours.
    """
    arcs = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if both_ways else edges
    least = arcs.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
    joined = arcs.join(least, "a")
    if both_ways:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).union(
            least.select("a", F.col("low").alias("b")))
    return moved.where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(id, component_id) for every id that has a link, component_id being the smallest id it reaches.

    ``edges`` has two long columns, in any direction and with repeats; loops and
    nulls are ignored. Star contraction ends after a number of passes that grows
    with the logarithm of the longest chain. Each pass is checkpointed to the
    shared folder, so a lost executor costs that pass alone.
    """
    checkpoint_root(edges.sparkSession)
    a, b = edges.columns[:2]
    links = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"), (F.col(a) + F.col(b)).alias("s"))
    links = links.where("a <> b AND s IS NOT NULL").select("a", "b").distinct().checkpoint()
    state = _state(links)
    while state[0]:
        links = _hang_on_minimum(_hang_on_minimum(links, True), False).checkpoint()
        before, state = state, _state(links)
        if state == before:
            break
    roots = links.select(F.col("b").alias("id")).distinct()
    return links.select(F.col("a").alias("id"), F.col("b").alias("component_id")).union(
        roots.select("id", F.col("id").alias("component_id")))
