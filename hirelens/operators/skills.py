"""Skill rows from the latest extraction: explode, trim, fold aliases, deduplicate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def explode_skills(latest: DataFrame) -> DataFrame:
    """One row per trimmed, non-empty skill element; repeats in one array stay."""
    exploded = latest.select("posting_key", F.explode("skills").alias("raw_skill"))
    trimmed = exploded.select("posting_key", F.regexp_replace("raw_skill", r"^\s+|\s+$", "").alias("skill"))
    return trimmed.filter(F.col("skill").isNotNull() & (F.col("skill") != ""))


def alias_lookup(aliases: DataFrame) -> DataFrame:
    """Aliases keyed by lower-case spelling; spellings differing only in case collapse to one."""
    return (aliases.filter(F.col("alias").isNotNull() & F.col("canonical").isNotNull())
            .groupBy(F.lower("alias").alias("alias_key"))
            .agg(F.min("canonical").alias("canonical")))


def canonicalize_skills(skills: DataFrame, aliases: DataFrame) -> DataFrame:
    """Replace a skill by the canonical name of an alias equal to it ignoring case.

    Unmatched skills keep their spelling, so case still separates them.
    """
    lookup = alias_lookup(aliases)
    joined = skills.join(lookup, F.lower(skills["skill"]) == lookup["alias_key"], "left")
    return joined.select("posting_key", F.coalesce(F.col("canonical"), F.col("skill")).alias("skill"))


def job_skills(latest: DataFrame, aliases: DataFrame) -> DataFrame:
    """Distinct (posting_key, canonical skill): two aliases of one skill count once."""
    return canonicalize_skills(explode_skills(latest), aliases).distinct()


def skill_mentions(latest: DataFrame) -> DataFrame:
    """How often each raw skill spelling is named, before alias folding."""
    return (explode_skills(latest).groupBy("skill").agg(F.count(F.lit(1)).alias("mentions"))
            .orderBy(F.col("mentions").desc(), F.col("skill").asc()))
