"""Serving marts: market trends, salaries, enrichment overlay, skill demand, matches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.functions import numeric, times

SALARY_LO = 20_000
SALARY_HI = 1_000_000

# Roles of the extraction vocabulary that are worth scoring.
TARGET_ROLES = ["Analytics Engineer", "Data Engineer", "Data Analyst", "BI", "Data Scientist", "ML Engineer"]


def market_trends(snapshots: DataFrame) -> DataFrame:
    """Per ingest day: distinct postings, remote postings and share, raw companies and sources.

    Only five narrow columns leave the scan; the four distinct counts are
    expanded and pre-aggregated per (day, value) before the shuffle.
    """
    daily = snapshots.select(times.day_of("ingested_at").alias("snapshot_date"), "posting_key",
                             "remote", "company", "source")
    agg = daily.groupBy("snapshot_date").agg(
        F.countDistinct("posting_key").alias("active_postings"),
        F.countDistinct(F.when(F.col("remote"), F.col("posting_key"))).alias("remote_postings"),
        F.countDistinct("company").alias("hiring_companies"),
        F.countDistinct("source").alias("sources"))
    return agg.select(
        "snapshot_date", "active_postings", "remote_postings",
        numeric.ratio_half_up(F.col("remote_postings"), F.col("active_postings"), 3).alias("remote_share"),
        "hiring_companies", "sources").orderBy("snapshot_date")


def role_from_title(title: Column) -> Column:
    """Title-based role, case ignored, first match wins; the title is not padded."""
    t = F.lower(F.coalesce(title, F.lit("")))
    return (F.when(t.contains("analytics engineer"), F.lit("Analytics Engineer"))
            .when(t.contains("data engineer"), F.lit("Data Engineer"))
            .when(t.contains("data analyst"), F.lit("Data Analyst"))
            .when(t.contains("business intelligence") | t.contains(" bi "), F.lit("BI"))
            .otherwise(F.lit("Other")))


def salary_mid(lo: int = SALARY_LO, hi: int = SALARY_HI) -> Column:
    """Midpoint of both bounds, else the known one; NULL outside [lo, hi]."""
    mn, mx = F.col("salary_min"), F.col("salary_max")
    point = F.when(mn.isNotNull() & mx.isNotNull(), (mn + mx) / 2).otherwise(F.coalesce(mn, mx))
    return F.when(point.between(lo, hi), point)


def remote_bucket() -> Column:
    return F.when(F.col("remote") == F.lit(True), F.lit("Remote")).otherwise(F.lit("Onsite/Hybrid/Unknown"))


def classify_role(resolved: DataFrame) -> DataFrame:
    return resolved.select("posting_key", "title", role_from_title(F.col("title")).alias("role_category"))


def salary_midpoint(resolved: DataFrame, lo: int = SALARY_LO, hi: int = SALARY_HI) -> DataFrame:
    return resolved.select("posting_key", "salary_min", "salary_max", salary_mid(lo, hi).alias("salary_mid"))


def salary_inputs(resolved: DataFrame, lo: int = SALARY_LO, hi: int = SALARY_HI) -> DataFrame:
    return resolved.select(role_from_title(F.col("title")).alias("role_category"),
                           remote_bucket().alias("remote_bucket"), salary_mid(lo, hi).alias("salary_mid"))


def salary_benchmarks(resolved: DataFrame, lo: int = SALARY_LO, hi: int = SALARY_HI) -> DataFrame:
    """Per (title role, remote bucket): counts and rounded mean, exact median, min and max.

    The exact median keeps one count per distinct salary in each group's
    buffer, so memory grows with distinct salaries, not with rows.
    """
    s = salary_inputs(resolved, lo, hi)
    agg = s.groupBy("role_category", "remote_bucket").agg(
        F.count(F.lit(1)).alias("n_postings"),
        F.count("salary_mid").alias("n_with_salary"),
        F.round(F.avg("salary_mid"), 0).alias("avg_salary"),
        F.round(F.median("salary_mid"), 0).alias("median_salary"),
        F.round(F.min("salary_mid"), 0).alias("min_salary"),
        F.round(F.max("salary_mid"), 0).alias("max_salary"))
    return agg.orderBy("role_category", "remote_bucket")


def enrich_postings(resolved: DataFrame, latest_extraction: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Resolved postings overlaid with their latest extracted fields; ``keep`` names columns carried along.

    remote_type keeps an extracted value even when it is 'unknown'; only a
    missing one falls back to the source flag, then to 'unknown'.
    """
    e = latest_extraction.select("posting_key", "skills", "seniority", "remote_type", "role_category",
                                 "min_years_experience", F.lit(True).alias("_extracted"))
    joined = resolved.join(e, "posting_key", "left")
    remote_type = F.coalesce(F.col("remote_type"),
                             F.when(F.col("remote") == F.lit(True), F.lit("remote")), F.lit("unknown"))
    return joined.select(
        "posting_key", "company", "title", "location", "url", "source", "salary_min", "salary_max",
        "posted_at", *[c for c in resolved.columns if c == "description"], remote_type.alias("remote_type"), "seniority", "role_category",
        "min_years_experience", "skills", F.coalesce(F.col("_extracted"), F.lit(False)).alias("is_enriched"), *(keep or []))


def skill_demand(skills: DataFrame, enriched: DataFrame) -> DataFrame:
    """Per canonical skill: postings, companies and Analytics/Data Engineer postings.

    Skill rows are distinct per (posting, skill) and the enriched side has
    one row per posting, so posting counts are plain counts; only companies
    need a distinct count. A skill named by a third of all postings is
    pre-aggregated on the map side before its shuffle.
    """
    e = enriched.select("posting_key", "company", "role_category")
    joined = skills.join(e, "posting_key", "inner")
    return joined.groupBy("skill").agg(
        F.count(F.lit(1)).alias("postings"),
        F.countDistinct("company").alias("companies"),
        F.count(F.when(F.col("role_category") == "Analytics Engineer", F.lit(1))).alias("ae_postings"),
        F.count(F.when(F.col("role_category") == "Data Engineer", F.lit(1))).alias("de_postings"))


def active_matches(records: DataFrame, latest_extraction: DataFrame, fit_latest: DataFrame) -> DataFrame:
    """Active, scored postings with their latest extraction and fit, best fit first.

    ``records`` holds each posting with its lifecycle, so inactive ones leave before any join.
    """
    enriched = enrich_postings(records.filter(F.col("is_active")), latest_extraction,
                               ["is_active", "first_seen", "repost_count", "days_span"])
    joined = enriched.join(fit_latest.select("posting_key", "fit_score", "verdict", "reason"), "posting_key", "inner")
    return joined.select(
        "posting_key", "company", "title", "role_category", "location", "remote_type", "seniority",
        "salary_min", "salary_max", "skills", "url", "fit_score", "verdict", "reason", "is_active",
        "first_seen", "repost_count", "days_span").orderBy(F.col("fit_score").desc_nulls_last(),
                                                           F.col("posting_key"))


def pending_extraction(resolved: DataFrame, extraction_log: DataFrame, limit: int | None = None) -> DataFrame:
    """Resolved postings with a description that no extraction row mentions."""
    done = extraction_log.select("posting_key").filter(F.col("posting_key").isNotNull())
    todo = (resolved.filter(F.col("description").isNotNull() & (F.length("description") > 0))
            .join(done, "posting_key", "left_anti")
            .select("posting_key", "title", "company", "location", "description"))
    return todo.limit(limit) if limit is not None else todo


def pending_scoring(enriched: DataFrame, fit_log: DataFrame, limit: int | None = None,
                    roles: list[str] | None = None) -> DataFrame:
    """Enriched postings in the target roles that no fit row mentions."""
    done = fit_log.select("posting_key").filter(F.col("posting_key").isNotNull())
    todo = (enriched.filter(F.col("role_category").isin(roles or TARGET_ROLES))
            .join(done, "posting_key", "left_anti")
            .select("posting_key", "title", "company", "location", "remote_type", "role_category",
                    "salary_min", "salary_max", "skills", "description"))
    return todo.limit(limit) if limit is not None else todo
