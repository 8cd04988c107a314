"""Daily digests of new matches for every candidate profile."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A posting is open on a day if it was seen in so many hours before the day's end.
OPEN_HOURS = 36


def _days_open() -> Column:
    """The days on which a posting seen at ``ingested_at`` counts as open, at most two with the default hours."""
    day = F.to_date("ingested_at")
    last = F.to_date(F.col("ingested_at") + F.make_dt_interval(F.lit(0), F.lit(OPEN_HOURS - 24)))
    return F.sequence(day, last)


def postings_by_day(snapshots: DataFrame) -> DataFrame:
    """Each posting's current company, title and url, and the days on which it was open.

    One pass and one shuffle: the newest snapshot and the set of days, which is bounded
    by the time span, come out of the same aggregation.
    """
    newest_first = F.struct(-F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("ingested_at")), "listing_id", "snapshot_id")
    return snapshots.withColumn("day", F.explode(_days_open())).groupBy("posting_key").agg(
        F.min_by(F.struct("company", "title", "url"), newest_first).alias("current"), F.collect_set("day").alias("open_days"))


def first_scores(fit_log: DataFrame) -> DataFrame:
    """(profile_id, posting_key, digest_date, fit_score): each pair on the day it was first scored.

    The score is the last of that day; of equal times the highest counts, NULL lowest.
    """
    pair = Window.partitionBy("profile_id", "posting_key")
    dated = fit_log.withColumn("digest_date", F.to_date(F.min("scored_at").over(pair)))
    last = F.row_number().over(pair.orderBy(F.desc("scored_at"), F.desc_nulls_last("fit_score")))
    return dated.where(F.to_date("scored_at") == F.col("digest_date")).withColumn("place", last).where("place = 1").select(
        "profile_id", "posting_key", "digest_date", "fit_score")


def daily_match_digest(snapshots: DataFrame, fit_log: DataFrame, profiles: DataFrame) -> DataFrame:
    """Postings first scored on a day and still open at its end, ranked for each profile and day.

    A pair of profile and posting is in one digest only, however often it is scored
    again. Only profiles in ``profiles`` get digests. Equal scores share a rank, and
    postings without a score come last. Scores stay as logged, even beyond 0 to 100.
    """
    known = profiles.select("profile_id").distinct()
    scored = first_scores(fit_log.join(known, "profile_id", "left_semi"))
    open_ = scored.join(postings_by_day(snapshots), "posting_key").where(F.array_contains("open_days", F.col("digest_date")))
    rank = F.rank().over(Window.partitionBy("profile_id", "digest_date").orderBy(F.desc_nulls_last("fit_score")))
    return open_.select("profile_id", "digest_date", rank.cast("long").alias("fit_rank"), "posting_key", "fit_score", "current.company", "current.title", "current.url")
