"""Top-1 per key: the newest row of an append-only log, taken whole."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str | list[str], order: list[Column]) -> DataFrame:
    """One row per ``key``: the first row under ``order`` (give it a total order).

    ``row_number() = 1`` lets Spark insert a partial WindowGroupLimit before
    the shuffle, so each map task sends at most one row per key: a key that
    holds a third of the rows still costs one row per task on the wire.
    """
    rank = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    return df.withColumn("_rank", rank).filter(F.col("_rank") == 1).drop("_rank")


def enrichment_order() -> list[Column]:
    """Newest extraction first; ties broken on the stored values so the pick is repeatable."""
    return [F.col("extracted_at").desc(), F.col("role_category").asc_nulls_last(),
            F.col("seniority").asc_nulls_last(), F.col("remote_type").asc_nulls_last(),
            F.col("min_years_experience").asc_nulls_last(),
            F.concat_ws("\u001f", F.coalesce(F.col("skills"), F.array().cast("array<string>"))).asc()]


def fit_order() -> list[Column]:
    """Newest score first; ties broken on the stored values."""
    return [F.col("scored_at").desc(), F.col("fit_score").desc_nulls_last(),
            F.col("verdict").asc_nulls_last(), F.col("reason").asc_nulls_last()]


def latest_enrichment(log: DataFrame) -> DataFrame:
    """Latest extraction per posting_key, copied whole (keys without a posting are kept)."""
    return latest_per_key(log.filter(F.col("posting_key").isNotNull()), "posting_key", enrichment_order())


def latest_fit(log: DataFrame) -> DataFrame:
    """Latest fit score per posting_key, copied whole (odd scores and verdicts stay)."""
    return latest_per_key(log.filter(F.col("posting_key").isNotNull()), "posting_key", fit_order())
