"""How demand, sources and extraction develop: trends over days, runs and posting ages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions import numeric, times


def skill_demand_trend(snapshots: DataFrame, latest_extraction: DataFrame, job_skills: DataFrame) -> DataFrame:
    """Per day and canonical skill: postings seen that day that name it, and their share of all extracted ones.

    The share keeps a day with more polls from looking like more demand.
    """
    seen = snapshots.select(times.day_of("ingested_at").alias("snapshot_date"), "posting_key", "company").distinct()
    extracted = seen.join(latest_extraction.select("posting_key", "role_category"), "posting_key")
    totals = extracted.groupBy("snapshot_date").agg(F.countDistinct("posting_key").alias("extracted"))

    def postings_of(role: str):
        return F.countDistinct(F.when(F.col("role_category") == role, F.col("posting_key")))

    counted = extracted.join(job_skills, "posting_key").groupBy("snapshot_date", "skill").agg(
        F.countDistinct("posting_key").alias("postings"), F.countDistinct("company").alias("companies"),
        postings_of("Analytics Engineer").alias("ae_postings"), postings_of("Data Engineer").alias("de_postings"))
    return counted.join(totals, "snapshot_date").select(
        "snapshot_date", "skill", "postings", "companies", "ae_postings", "de_postings",
        numeric.ratio_half_up(F.col("postings"), F.col("extracted"), 3).alias("skill_share"))


def source_volume(landed: DataFrame, history: int = 84, limit: float = 3.0) -> DataFrame:
    """Listings of every source in every four-hour window, with an alert where they leave the usual range.

    Usual is the mean of the ``history`` windows before, give or take ``limit``
    standard deviations; with fewer windows before, only silence is reported.
    Windows in which a source landed nothing have a row as well.
    """
    rows = landed.where("ingested_at IS NOT NULL").select(
        "source", "source_posting_id", F.window("ingested_at", "4 hours")["start"].cast("timestamp_ntz").alias("window_start"))
    first, last = (rows.select(end("window_start")).scalar() for end in (F.min, F.max))
    every = rows.select("source").distinct().withColumn("window_start", F.explode(F.sequence(first, last, F.expr("INTERVAL 4 HOURS"))))
    counts = rows.groupBy("source", "window_start").agg(F.countDistinct("source_posting_id").alias("listings"))
    before = Window.partitionBy("source").orderBy("window_start").rowsBetween(-history, -1)
    full = F.count("listings").over(before) == history
    volume = every.join(counts, ["source", "window_start"], "left").withColumn("listings", F.coalesce("listings", F.lit(0)))
    volume = volume.withColumns({"expected": F.when(full, F.avg("listings").over(before)),
                                 "spread": F.when(full, F.stddev_samp("listings").over(before))})
    alert = (F.when(F.col("listings") == 0, "silent")
             .when(F.col("listings") < F.col("expected") - limit * F.col("spread"), "low")
             .when(F.col("listings") > F.col("expected") + limit * F.col("spread"), "high"))
    return volume.select("source", "window_start", "listings", "expected", "spread", alert.alias("alert"))


def extraction_quality_by_source(enriched: DataFrame, job_skills: DataFrame, latest_fit: DataFrame) -> DataFrame:
    """Per source: how much the extraction found, how well postings score and how long their descriptions are."""
    named = job_skills.groupBy("posting_key").agg(F.count("*").alias("n_skills"))
    rows = enriched.join(named, "posting_key", "left").join(latest_fit.select("posting_key", "fit_score"), "posting_key", "left")

    def over_extracted(value):
        return F.avg(F.when(F.col("is_enriched"), value))

    return rows.groupBy("source").agg(
        F.count("*").alias("postings"), F.count_if("is_enriched").alias("extracted"),
        over_extracted(F.coalesce("n_skills", F.lit(0))).alias("avg_skills"),
        over_extracted((F.col("remote_type") == "unknown").cast("int")).alias("unknown_remote_share"),
        over_extracted(F.col("fit_score")).alias("avg_fit"),
        F.avg(F.coalesce(F.length("description"), F.lit(0))).alias("avg_description_chars"))


def time_to_close_curves(lifecycle: DataFrame) -> DataFrame:
    """Per normalized title: the share of postings still open after each number of days at which one closed.

    Open postings count as long as they have lasted so far (Kaplan-Meier), so
    unfinished ones neither count as closed nor drop out.
    """
    per_day = lifecycle.groupBy(F.split("posting_key", r"\|")[1].alias("title_norm"), F.col("days_span").alias("days_open")).agg(
        F.count("*").alias("ended"), F.count_if(~F.col("is_active")).alias("closed"))
    by_day = Window.partitionBy("title_norm").orderBy("days_open")
    at_risk = per_day.withColumn("at_risk", F.sum("ended").over(by_day.rowsBetween(0, Window.unboundedFollowing)))
    share = F.product(1 - F.col("closed") / F.col("at_risk")).over(by_day.rowsBetween(Window.unboundedPreceding, 0))
    return at_risk.withColumn("still_open_share", share).where("closed > 0").select(
        "title_norm", "days_open", "at_risk", "closed", "still_open_share")
