"""Approximate marts for long histories: HLL distinct counts and GK quantiles.

Distinct counts use DataSketches HLL sketches. A sketch has a fixed size
(2^lg_k slots) whatever the group holds, merges across partitions, and
stays exact-in-practice for small counts (it stores coupons until it
fills up), so dashboards over years of history need neither a shuffle
of every distinct value nor memory that grows with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.functions import numeric, times
from hirelens.operators.marts import salary_inputs

DEFAULT_LG_K = 14
QUANTILE_ACCURACY = 10_000


def approx_distinct(col: Column, lg_k: int = DEFAULT_LG_K) -> Column:
    """Estimated distinct non-NULL values of ``col``."""
    return F.round(F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))).cast("long")


def approx_market_trends(snapshots: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    daily = snapshots.select(times.day_of("ingested_at").alias("snapshot_date"), "posting_key", "remote", "company",
                             "source")
    agg = daily.groupBy("snapshot_date").agg(
        approx_distinct(F.col("posting_key"), lg_k).alias("active_postings"),
        approx_distinct(F.when(F.col("remote"), F.col("posting_key")), lg_k).alias("remote_postings"),
        approx_distinct(F.col("company"), lg_k).alias("hiring_companies"),
        approx_distinct(F.col("source"), lg_k).alias("sources"))
    return agg.select("snapshot_date", "active_postings", "remote_postings",
                      numeric.ratio_half_up(F.col("remote_postings"), F.col("active_postings"), 3).alias("remote_share"),
                      "hiring_companies", "sources").orderBy("snapshot_date")


def approx_salary_quantiles(resolved: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Quartiles and 90th percentile of salary_mid per (title role, remote bucket); actual salary values."""
    s = salary_inputs(resolved).filter(F.col("salary_mid").isNotNull())
    qs = F.percentile_approx("salary_mid", [0.25, 0.5, 0.75, 0.9], accuracy)
    agg = s.groupBy("role_category", "remote_bucket").agg(F.count(F.lit(1)).alias("n_with_salary"), qs.alias("q"))
    return agg.select("role_category", "remote_bucket", "n_with_salary", F.col("q")[0].alias("p25"),
                      F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"), F.col("q")[3].alias("p90")
                      ).orderBy("role_category", "remote_bucket")


def approx_skill_demand(skills: DataFrame, enriched: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    e = enriched.select("posting_key", "company", "role_category")
    joined = skills.join(e, "posting_key", "inner")
    role = F.col("role_category")
    return joined.groupBy("skill").agg(
        approx_distinct(F.col("posting_key"), lg_k).alias("postings"),
        approx_distinct(F.col("company"), lg_k).alias("companies"),
        approx_distinct(F.when(role == "Analytics Engineer", F.col("posting_key")), lg_k).alias("ae_postings"),
        approx_distinct(F.when(role == "Data Engineer", F.col("posting_key")), lg_k).alias("de_postings"))
