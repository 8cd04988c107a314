"""Report queries over the marts: headline figures, top-k lists and trend tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions import numeric
from hirelens.operators.latest import latest_enrichment


def summary_kpis(matches: DataFrame) -> DataFrame:
    """One row: matched postings, companies, mean fit (1 dp) and remote percentage (1 dp)."""
    return matches.agg(
        F.count(F.lit(1)).alias("active_postings"),
        F.countDistinct("company").alias("hiring_companies"),
        numeric.mean_half_up(F.sum("fit_score"), F.count("fit_score"), 1).alias("avg_fit_score"),
        numeric.pct_half_up(F.count(F.when(F.lower("remote_type") == "remote", F.lit(1))),
                            F.count(F.lit(1)), 1).alias("remote_pct"))


def top_skills(demand: DataFrame, k: int = 15) -> DataFrame:
    """The k skills named by the most postings, with both role counts."""
    return (demand.orderBy(F.col("postings").desc(), F.col("skill").asc()).limit(k)
            .select("skill", "postings", "ae_postings", "de_postings"))


def top_companies(matches: DataFrame, k: int = 15) -> DataFrame:
    """The k companies with the most matched open roles, with their mean fit (0 dp)."""
    per_company = matches.groupBy("company").agg(
        F.count(F.lit(1)).alias("open_roles"),
        numeric.mean_half_up(F.sum("fit_score"), F.count("fit_score"), 0).alias("avg_fit"))
    return per_company.orderBy(F.col("open_roles").desc(), F.col("company").asc_nulls_last()).limit(k)


def _remote_pct() -> F.Column:
    # remote_share already carries 3 decimals, so x100 to 1 decimal is exact.
    return (F.round(F.col("remote_share") * 1000, 0) / 10).alias("remote_pct")


def market_trend_report(trends: DataFrame) -> DataFrame:
    """Daily postings, hiring companies and remote percentage."""
    return trends.select("snapshot_date", "active_postings", "hiring_companies", _remote_pct()).orderBy("snapshot_date")


def remote_trend_report(trends: DataFrame) -> DataFrame:
    """Daily postings, remote postings, remote percentage and hiring companies."""
    return trends.select("snapshot_date", "active_postings", "remote_postings", _remote_pct(),
                         "hiring_companies").orderBy("snapshot_date")


def latest_market_snapshot(trends: DataFrame) -> DataFrame:
    """The newest day's market row; no row when the mart is empty."""
    return trends.orderBy(F.col("snapshot_date").desc()).limit(1)


def ghost_summary(lifecycle_mart: DataFrame) -> DataFrame:
    """Over active postings: total, ghosts, ghost percent, mean reposts and mean days open."""
    active = lifecycle_mart.filter(F.col("is_active"))
    total = F.count(F.lit(1))
    ghosts = F.sum(F.when(F.col("ghost_suspected"), F.lit(1)).otherwise(F.lit(0)))
    return active.agg(
        total.alias("total_active"),
        ghosts.cast("long").alias("ghost_count"),
        numeric.pct_half_up(F.coalesce(ghosts, F.lit(0)), total, 1).alias("ghost_pct"),
        numeric.mean_half_up(F.sum("repost_count"), F.count("repost_count"), 1).alias("avg_reposts"),
        numeric.mean_half_up(F.sum("days_span"), F.count("days_span"), 0).alias("avg_days_open"))


def ghost_reasons(lifecycle_mart: DataFrame) -> DataFrame:
    """Suspected ghosts by reason family, active or not."""
    reason = (F.when(F.col("ghost_reason").startswith("reposted"), F.lit("Reposted 2+ times"))
              .when(F.col("ghost_reason").startswith("open"), F.lit("Open 60+ days"))
              .otherwise(F.lit("Other")))
    return (lifecycle_mart.filter(F.col("ghost_suspected")).groupBy(reason.alias("reason"))
            .agg(F.count(F.lit(1)).alias("jobs")).orderBy(F.col("jobs").desc(), F.col("reason")))


def ghost_jobs_top(lifecycle_mart: DataFrame, k: int = 100) -> DataFrame:
    """The k active suspected ghosts with the most reposts, then the longest span."""
    flagged = lifecycle_mart.filter(F.col("ghost_suspected") & F.col("is_active"))
    return (flagged.orderBy(F.col("repost_count").desc(), F.col("days_span").desc(), F.col("posting_key"))
            .limit(k).select("posting_key", "company", "title", "location", "first_seen", "repost_count",
                             "days_span", "ghost_reason", "url"))


def salary_detail(benchmarks: DataFrame) -> DataFrame:
    """Salary benchmarks with the percentage of postings carrying a usable salary."""
    return benchmarks.withColumn(
        "salary_coverage_pct", numeric.pct_half_up(F.col("n_with_salary"), F.col("n_postings"), 0)
    ).orderBy("role_category", "remote_bucket")


def role_salary_summary(benchmarks: DataFrame) -> DataFrame:
    """Per title role over buckets with salaries: summed counts and the mean of bucket medians."""
    with_salary = benchmarks.filter(F.col("n_with_salary") > 0)
    medians = F.col("median_salary").cast("long")
    return (with_salary.groupBy("role_category").agg(
        F.sum("n_postings").cast("long").alias("total_postings"),
        F.sum("n_with_salary").cast("long").alias("postings_with_salary"),
        numeric.mean_half_up(F.sum(medians), F.count(medians), 0).alias("blended_median"))
        .orderBy(F.col("blended_median").desc_nulls_last(), F.col("role_category")))


def skill_shares(demand: DataFrame) -> DataFrame:
    """Every skill with the share of its postings in the two engineering roles (1 dp)."""
    return demand.select(
        "skill", "postings", "companies", "ae_postings", "de_postings",
        numeric.pct_half_up(F.col("ae_postings"), F.col("postings"), 1).alias("ae_pct"),
        numeric.pct_half_up(F.col("de_postings"), F.col("postings"), 1).alias("de_pct"),
    ).orderBy(F.col("postings").desc(), F.col("skill"))


def role_skill_split(demand: DataFrame, k: int = 20) -> DataFrame:
    """The k skills most used by Analytics and Data Engineer postings together."""
    both = F.col("ae_postings") + F.col("de_postings")
    return (demand.filter(both > 0).orderBy(both.desc(), F.col("skill")).limit(k)
            .select("skill", "ae_postings", "de_postings"))


def enrichment_profile(enrichment_log: DataFrame, column: str) -> DataFrame:
    """Postings per stored value of one extracted field (latest extraction per posting)."""
    latest = latest_enrichment(enrichment_log)
    return (latest.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.col("n").desc(), F.col(column).asc_nulls_last()))


def ghost_rate_by_company(lifecycle_mart: DataFrame) -> DataFrame:
    """Per employer with active postings: how many are suspected ghosts, and how often it reposts."""
    company = F.substring_index("posting_key", "|", 1).alias("company_norm")
    ghosts, total = F.count_if("ghost_suspected"), F.count(F.lit(1))
    return lifecycle_mart.filter(F.col("is_active")).groupBy(company).agg(
        total.alias("active_postings"), ghosts.alias("ghost_postings"), numeric.pct_half_up(ghosts, total, 1).alias("ghost_pct"),
        F.count_if(F.col("repost_count") >= 1).alias("reposted_postings"), F.sum("repost_count").cast("long").alias("reposts"))
