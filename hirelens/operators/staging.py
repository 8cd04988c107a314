"""Staging: normalized keys, listing ids and parsed times for landed postings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelens.functions import text, times


def with_posting_key(postings: DataFrame) -> DataFrame:
    """Add company_norm, title_norm, location_norm and posting_key."""
    return (postings
            .withColumn("company_norm", text.company_norm("company"))
            .withColumn("title_norm", text.title_norm("title"))
            .withColumn("location_norm", text.location_norm("location"))
            .withColumn("posting_key", text.posting_key("company_norm", "title_norm", "location_norm")))


def with_keys(postings: DataFrame) -> DataFrame:
    """Add company_norm, title_norm, location_norm, posting_key and listing_id."""
    return (with_posting_key(postings)
            .withColumn("listing_id", text.listing_id("source", "source_posting_id")))


def parse_posted_at(postings: DataFrame) -> DataFrame:
    """posted_at as UTC ``timestamp_ntz``; ISO-8601 text is converted, unreadable text is NULL."""
    if isinstance(postings.schema["posted_at"].dataType, T.StringType):
        return postings.withColumn("posted_at", times.iso_to_utc("posted_at"))
    return postings.withColumn("posted_at", F.col("posted_at").cast("timestamp_ntz"))


def stage_postings(landed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Landed rows with keys and typed times; rows without a company or title key are dropped.

    Repeats stay. This is a narrow transform: no shuffle, and Catalyst pushes
    any later filter on the source columns into the scan. ``keep`` names
    extra input columns carried along.
    """
    staged = with_keys(parse_posted_at(landed))
    staged = staged.filter((F.col("company_norm") != "") & (F.col("title_norm") != ""))
    return staged.select(
        "source", "source_posting_id", "company", "title", "location", "url", "description",
        "remote", F.col("salary_min").cast("double").alias("salary_min"),
        F.col("salary_max").cast("double").alias("salary_max"), "salary_currency",
        "posted_at", F.col("ingested_at").cast("timestamp_ntz").alias("ingested_at"),
        "company_norm", "title_norm", "location_norm", "posting_key", "listing_id", "raw_payload",
        *(keep or []))


def posting_keys(landed: DataFrame) -> DataFrame:
    """The resolution key and listing id of every landed row, repeats kept."""
    return with_keys(landed).select("source", "source_posting_id", "ingested_at", "posting_key", "listing_id")


def normalized_companies(landed: DataFrame) -> DataFrame:
    """company_norm for each distinct raw company spelling (NULL included)."""
    return landed.select("company").distinct().withColumn("company_norm", text.company_norm("company"))


def normalized_titles(landed: DataFrame) -> DataFrame:
    """title_norm for each distinct raw title (NULL included)."""
    return landed.select("title").distinct().withColumn("title_norm", text.title_norm("title"))


def location_buckets(landed: DataFrame) -> DataFrame:
    """location_norm for each distinct raw location (NULL included)."""
    return landed.select("location").distinct().withColumn("location_norm", text.location_norm("location"))


def filter_relevant_titles(postings: DataFrame) -> DataFrame:
    """Keep ATS rows whose padded title names a data role; other sources pass unfiltered."""
    is_ats = F.coalesce(F.col("source").startswith("ats:"), F.lit(False))
    return postings.filter(~is_ats | text.is_relevant_title("title"))

