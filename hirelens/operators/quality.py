"""Data-quality audits: NULLs in required columns and duplicated keys."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class DataQualityError(RuntimeError):
    """Raised when a model fails a required check."""


# Required columns per model.
NOT_NULL_CHECKS = {
    "staged_postings": ["posting_key", "listing_id", "source"],
    "snapshots": ["snapshot_id", "posting_key"],
    "resolved": ["posting_key"],
    "lifecycle": ["posting_key", "first_seen", "last_seen", "repost_count"],
    "enriched": ["posting_key", "remote_type"],
    "job_skills": ["posting_key", "skill"],
    "posting_lifecycle": ["posting_key", "is_active", "ghost_suspected"],
    "market_trends": ["snapshot_date"],
    "salary_benchmarks": ["role_category"],
    "skill_demand": ["skill"],
    "active_matches": ["posting_key", "fit_score"],
}

# Columns whose non-NULL values must be unique per model.
UNIQUE_CHECKS = {
    "snapshots": "snapshot_id",
    "resolved": "posting_key",
    "lifecycle": "posting_key",
    "enriched": "posting_key",
    "posting_lifecycle": "posting_key",
    "market_trends": "snapshot_date",
    "skill_demand": "skill",
    "active_matches": "posting_key",
}


def null_counts(df: DataFrame, model: str, columns: list[str]) -> DataFrame:
    """One row per column: NULLs in it. One aggregation pass over the model."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("null_rows")) for c in columns
    ])).alias("r"))
    return stacked.select(F.lit(model).alias("model"), "r.column_name", "r.null_rows",
                          (F.col("r.null_rows") == 0).alias("passed"))


def duplicated_keys(df: DataFrame, model: str, column: str) -> DataFrame:
    """Non-NULL key values occurring more than once, with their counts."""
    dup = (df.filter(F.col(column).isNotNull()).groupBy(F.col(column).cast("string").alias("key_value"))
           .agg(F.count(F.lit(1)).alias("occurrences")).filter(F.col("occurrences") > 1))
    return dup.select(F.lit(model).alias("model"), F.lit(column).alias("column_name"), "key_value", "occurrences")


def audit_not_null(models: dict[str, DataFrame], checks: dict[str, list[str]] | None = None) -> DataFrame:
    checks = checks or NOT_NULL_CHECKS
    parts = [null_counts(models[m], m, cols) for m, cols in checks.items() if m in models]
    return reduce(DataFrame.unionByName, parts)


def audit_unique(models: dict[str, DataFrame], checks: dict[str, str] | None = None) -> DataFrame:
    checks = checks or UNIQUE_CHECKS
    parts = [duplicated_keys(models[m], m, col) for m, col in checks.items() if m in models]
    return reduce(DataFrame.unionByName, parts)


def expect_not_null(df: DataFrame, model: str, columns: list[str]) -> None:
    failed = [r for r in null_counts(df, model, columns).collect() if not r["passed"]]
    if failed:
        raise DataQualityError(f"{model}: NULLs in " + ", ".join(f"{r['column_name']} ({r['null_rows']})" for r in failed))


def expect_unique(df: DataFrame, model: str, column: str) -> None:
    sample = duplicated_keys(df, model, column).limit(5).collect()
    if sample:
        raise DataQualityError(f"{model}: duplicated {column}: " + ", ".join(r["key_value"] for r in sample))
