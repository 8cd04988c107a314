"""Reading the stored tables under a data folder.

Each table is a Parquet file or folder named ``<name>.parquet``. Only the
columns a job selects are read (Catalyst prunes the scan), and filters on
them are pushed into the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelens import schemas


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def store(df: DataFrame, path: str) -> DataFrame:
    """Write a table and return the stored copy, which no longer depends on how it was made."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _conform(df: DataFrame, ddl: str) -> DataFrame:
    """Select the declared columns with their declared types; absent columns read as NULL."""
    declared = spark_schema(ddl)
    present = set(df.columns)
    cols = []
    for field in declared.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def spark_schema(ddl: str) -> T.StructType:
    """A declared schema from its DDL text."""
    return T.StructType.fromDDL(ddl)


def landed_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The append-only landing table in canonical form."""
    return _conform(read_table(spark, data_dir, "landed_postings"), schemas.LANDED_DDL)


def job_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append-only log of extracted fields."""
    return _conform(read_table(spark, data_dir, "job_enrichment"), schemas.ENRICHMENT_DDL)


def job_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append-only log of fit scores."""
    return _conform(read_table(spark, data_dir, "job_fit"), schemas.FIT_DDL)


def skill_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    return _conform(read_table(spark, data_dir, "skill_aliases"), "alias string, canonical string")


def board_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return _conform(read_table(spark, data_dir, "board_registry"), "name string, ats string, slug string")


def board_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return _conform(read_table(spark, data_dir, "board_responses"),
                    "source string, slug string, body string, fetched_at timestamp_ntz")


def posting_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return _conform(read_table(spark, data_dir, "posting_messages"),
                    "key string, value string, topic string, partition int, offset bigint, "
                    "timestamp timestamp_ntz")


def candidate_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return _conform(read_table(spark, data_dir, "candidate_profiles"),
                    "profile_id bigint, target_titles array<string>, core_stack array<string>, "
                    "experience_years int, seniority array<string>, salary_floor_usd int, "
                    "locations array<string>, remote_preference string, dealbreakers array<string>")


def posting_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full page text of listings, one row per listing."""
    return _conform(read_table(spark, data_dir, "posting_pages"),
                    "listing_id string, company string, title string, location string, page_text string, "
                    "fetched_at timestamp_ntz")


def profile_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append-only log of fit scores of the candidate profiles that have no log of their own."""
    return _conform(read_table(spark, data_dir, "profile_fit"), "profile_id bigint, " + schemas.FIT_DDL)
