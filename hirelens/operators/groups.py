"""Connected groups of a table of links, found without leaving the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.session import checkpoint_root


def _hook(links: DataFrame, upwards: bool) -> DataFrame:
    """Move each id's larger neighbours (``upwards``), or its smaller ones and itself, to the smallest id around it."""
    seen = links.union(links.select("low", "high")).toDF("id", "other") if upwards else links.toDF("id", "other")
    nearest = seen.groupBy("id").agg(F.min("other").alias("least")).withColumn("least", F.least("id", "least"))
    moved = seen.join(nearest, "id").where(F.col("other") > F.col("id") if upwards else F.lit(True)).select("other", "least")
    if not upwards:
        moved = moved.union(nearest.select("id", "least"))
    return moved.toDF("high", "low").where("high <> low").distinct()


def connected_groups(links: DataFrame) -> DataFrame:
    """(id, group) for every id in ``links`` that has a link to another; ``group`` is the smallest id it reaches.

    The two columns of ``links`` hold ids of any ordered type, in either direction
    and with repeats; NULLs and links of an id to itself are ignored. The number of
    passes grows with the logarithm of the longest chain, and each is checkpointed.
    """
    checkpoint_root(links.sparkSession)
    a, b = (F.col(c) for c in links.columns)
    rest = links.where(a.isNotNull() & b.isNotNull() & (a != b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct().checkpoint()
    state = None
    while True:
        found = rest.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if found == state or not found[0]:
            break
        state, rest = found, _hook(_hook(rest, True), False).checkpoint()
    return rest.select(F.col("high").alias("id"), F.col("low").alias("group")).union(rest.select("low", "low").distinct())
