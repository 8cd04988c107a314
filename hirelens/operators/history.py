"""Snapshot history, entity resolution and posting lifecycle."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens import schemas
from hirelens.functions import times
from hirelens.operators.latest import latest_per_key

DEFAULT_ACTIVE_HOURS = 36
DEFAULT_GHOST_REPOSTS = 2
DEFAULT_GHOST_DAYS = 60


def snapshot_id(listing: Column, ingested_at: Column) -> Column:
    """Lower-case hex MD5 of listing_id '|' ingested_at (yyyy-MM-dd HH:mm:ss.SSS)."""
    return F.md5(F.concat(listing, F.lit("|"), times.stamp_text(ingested_at)))


def snapshot_order(described: bool = True) -> list[Column]:
    """Total order among repeats of one listing in one batch (they are normally identical).

    Long descriptions are compared through their MD5, computed once per row,
    rather than character by character inside the sort. They come after all
    other columns, so rows without them (``described`` False) keep the same
    repeat in every column they have.
    """
    first = [F.col(c).asc_nulls_last() for c in (
        "url", "company", "title", "location", "remote", "salary_min", "salary_max", "salary_currency", "posted_at",
        "posting_key")]
    if not described:
        return first
    return first + [F.md5(F.col("description")).asc_nulls_last(), F.col("description").asc_nulls_last()]


def build_snapshots(staged: DataFrame) -> DataFrame:
    """One row per (listing, ingest stamp); repeats in one batch collapse to one whole row.

    Staged rows without their description give the same snapshots without it.
    """
    rows = staged.filter(F.col("ingested_at").isNotNull()).withColumn(
        "snapshot_id", snapshot_id(F.col("listing_id"), F.col("ingested_at")))
    newest = latest_per_key(rows, "snapshot_id", snapshot_order("description" in staged.columns))
    return newest.select(*[c for c in schemas.SNAPSHOT_COLUMNS if c in newest.columns])


def resolution_order() -> list[Column]:
    """Newest snapshot first; simultaneous listings broken by listing_id, then snapshot_id."""
    return [F.col("ingested_at").desc(), F.col("listing_id").asc_nulls_last(), F.col("snapshot_id").asc()]


def resolve_postings(snapshots: DataFrame) -> DataFrame:
    """One current record per posting_key, copied whole from its newest snapshot."""
    newest = latest_per_key(snapshots, "posting_key", resolution_order()).withColumnRenamed("ingested_at", "last_snapshot_at")
    return newest.select(*[c for c in schemas.RESOLVED_COLUMNS if c in newest.columns])


def latest_run_at(snapshots: DataFrame) -> Column:
    """The newest ingest stamp over the whole table, as a scalar subquery (one value)."""
    return snapshots.select(F.max("ingested_at")).scalar()


def _as_of_column(as_of, latest: Column) -> Column:
    if as_of is None:
        return F.to_date(latest)
    if isinstance(as_of, (dt.date, dt.datetime, str)):
        return F.to_date(F.lit(str(as_of)[:10]))
    return F.to_date(as_of)


def posting_history(snapshots: DataFrame) -> DataFrame:
    """Per posting: first and last seen, distinct listings, reposts, calendar span and snapshots."""
    return _with_spans(snapshots.groupBy("posting_key").agg(
        F.min("ingested_at").alias("first_seen"), F.max("ingested_at").alias("last_seen"),
        F.countDistinct("listing_id").alias("n_listings"), F.count(F.lit(1)).alias("n_snapshots")))


def _with_spans(seen: DataFrame) -> DataFrame:
    return seen.withColumns({"repost_count": F.col("n_listings") - F.lit(1),
                             "days_span": times.calendar_days(F.col("first_seen"), F.col("last_seen")).cast("int")})


def job_lifecycle(snapshots: DataFrame, as_of=None, hours: int = DEFAULT_ACTIVE_HOURS,
                  latest: Column | None = None) -> DataFrame:
    """Posting history plus activity against the newest ingest run.

    ``is_active``: last seen at or after the newest stamp overall minus
    ``hours`` (the bound is active). ``days_since_first_seen`` counts calendar
    days to ``as_of``, which defaults to the day of the newest run. ``latest``
    gives the newest stamp where it is known from a cheaper source.
    """
    return _with_activity(posting_history(snapshots), as_of, hours, latest_run_at(snapshots) if latest is None else latest)


def _with_activity(hist: DataFrame, as_of, hours: int, latest: Column) -> DataFrame:
    """Posting histories, with any further columns of theirs, completed to lifecycles."""
    lifecycle = ["posting_key", "first_seen", "last_seen", "n_listings", "repost_count", "days_span", "n_snapshots"]
    return hist.select(
        *lifecycle,
        (F.col("last_seen") >= latest - F.make_dt_interval(F.lit(0), F.lit(hours))).alias("is_active"),
        F.datediff(_as_of_column(as_of, latest), F.to_date("first_seen")).alias("days_since_first_seen"),
        *[c for c in hist.columns if c not in lifecycle])


def posting_records(snapshots: DataFrame, as_of=None, hours: int = DEFAULT_ACTIVE_HOURS,
                    latest: Column | None = None) -> DataFrame:
    """Every posting's lifecycle together with its current record, from one pass over the snapshots.

    Equals :func:`job_lifecycle` joined to :func:`resolve_postings`. Snapshots are
    first folded to one row per listing, then listings to one per posting, so both
    steps combine on the map side and the history is built only once.
    """
    record = F.struct(*[c for c in schemas.RESOLVED_COLUMNS if c in snapshots.columns and c != "posting_key"])
    listings = snapshots.groupBy("posting_key", "listing_id").agg(
        F.max_by(record, "ingested_at").alias("record"), F.min("ingested_at").alias("first_seen"),
        F.max("ingested_at").alias("last_seen"), F.count(F.lit(1)).alias("n_snapshots"))
    newest_first = F.struct(F.lit("9999-12-31").cast("timestamp_ntz") - F.col("last_seen"), F.col("listing_id"))
    postings = listings.groupBy("posting_key").agg(
        F.min_by("record", newest_first).alias("record"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
        F.count("listing_id").alias("n_listings"), F.sum("n_snapshots").alias("n_snapshots"))
    return _with_activity(_with_spans(postings).select("*", "record.*").drop("record"), as_of, hours,
                          latest_run_at(snapshots) if latest is None else latest)


def posting_activity(snapshots: DataFrame, as_of=None, hours: int = DEFAULT_ACTIVE_HOURS,
                     latest: Column | None = None) -> DataFrame:
    """Per posting: last seen, the newest run stamp, activity flag and age at ``as_of``."""
    latest = latest_run_at(snapshots) if latest is None else latest
    as_of_day = _as_of_column(as_of, latest)
    per_key = snapshots.groupBy("posting_key").agg(F.min("ingested_at").alias("first_seen"),
                                                   F.max("ingested_at").alias("last_seen"))
    return per_key.select(
        "posting_key", "last_seen", latest.alias("latest_run_at"),
        (F.col("last_seen") >= latest - F.make_dt_interval(F.lit(0), F.lit(hours))).alias("is_active"),
        F.datediff(as_of_day, F.to_date("first_seen")).alias("days_since_first_seen"))


def ghost_columns(reposts: int = DEFAULT_GHOST_REPOSTS, days: int = DEFAULT_GHOST_DAYS) -> tuple[Column, Column]:
    """ghost_suspected and ghost_reason; reposts take precedence over age."""
    reposted = F.col("repost_count") >= reposts
    stale = F.col("is_active") & (F.col("days_span") >= days)
    suspected = F.coalesce(reposted | stale, F.lit(False))
    reason = (F.when(reposted, F.concat(F.lit("reposted "), F.col("repost_count").cast("string"), F.lit(" times")))
              .when(stale, F.concat(F.lit("open "), F.col("days_span").cast("string"), F.lit(" days"))))
    return suspected.alias("ghost_suspected"), reason.alias("ghost_reason")


def flag_ghosts(lifecycle: DataFrame, reposts: int = DEFAULT_GHOST_REPOSTS,
                days: int = DEFAULT_GHOST_DAYS) -> DataFrame:
    """Ghost flag and reason per posting from its lifecycle."""
    suspected, reason = ghost_columns(reposts, days)
    return lifecycle.select("posting_key", "repost_count", "days_span", "is_active", suspected, reason)


def posting_lifecycle_mart(records: DataFrame, reposts: int = DEFAULT_GHOST_REPOSTS,
                           days: int = DEFAULT_GHOST_DAYS) -> DataFrame:
    """Every resolved posting with its lifecycle (see :func:`posting_records`) and ghost flag."""
    suspected, reason = ghost_columns(reposts, days)
    return records.select(
        "posting_key", "company", "title", "location", "remote", "salary_min", "salary_max", "url",
        "source", "first_seen", "last_seen", "is_active", "repost_count", "days_span",
        "days_since_first_seen", suspected, reason)


def reappearance_gaps(snapshots: DataFrame, hours: int = DEFAULT_ACTIVE_HOURS) -> DataFrame:
    """One row per two consecutive sightings of a listing, with the polls of its source that missed it in between.

    ``reappeared``: at least one poll missed it and the gap is longer than
    ``hours``. Polls are numbered per source, so missed ones follow from two
    numbers instead of a join over time ranges.
    """
    polls = snapshots.select("source", "ingested_at").distinct().withColumn(
        "poll", F.row_number().over(Window.partitionBy("source").orderBy("ingested_at")))
    seen = Window.partitionBy("posting_key", "listing_id").orderBy("ingested_at")
    numbered = snapshots.select("posting_key", "listing_id", "source", "ingested_at").join(polls, ["source", "ingested_at"])
    gaps = numbered.select("posting_key", "listing_id", F.lag("ingested_at").over(seen).alias("seen_until"),
                           F.col("ingested_at").alias("seen_again"), (F.col("poll") - F.lag("poll").over(seen) - 1).cast("long").alias("missed_polls"))
    elapsed = F.timestamp_diff("MICROSECOND", F.col("seen_until"), F.col("seen_again")) / F.lit(3.6e9)
    return gaps.where("seen_until IS NOT NULL").withColumn("gap_hours", elapsed).select(
        "posting_key", "listing_id", "seen_until", "seen_again", "gap_hours", "missed_polls",
        ((F.col("missed_polls") > 0) & (F.col("gap_hours") > hours)).alias("reappeared"))
