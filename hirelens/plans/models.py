"""The posting models, built in dependency order from landing and logs.

The snapshot table is the one large shared input. Runs that share it
across several jobs or steps write it once, partitioned by ingest date
(``store_snapshots=True`` or a stored ``snapshots_path``), and every model
reads it back with only the columns it needs. A single query keeps the
build inside its own plan, where Spark reuses the one shuffle that feeds
every branch. Other models are lazy DataFrames; a pipeline that reads one
of them several times asks for it to be written too (``materialize=True``),
which also cuts the lineage.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens import schemas
from hirelens.operators import history, marts, quality, skills, staging
from hirelens.operators.latest import latest_enrichment, latest_fit
from hirelens.session import new_run_dir
from hirelens.sources import tables

PARTITION_COLUMN = "ingest_date"


def write_snapshots(snapshots: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write snapshots as Parquet partitioned by ingest date.

    The rebalance hint clusters rows by ingest date before the write and
    lets AQE split a large date over several tasks and merge small ones, so
    the file count follows the data size instead of tasks x dates.
    """
    (snapshots.withColumn(PARTITION_COLUMN, F.to_date("ingested_at"))
     .hint("rebalance", PARTITION_COLUMN)
     .write.mode(mode).option("partitionOverwriteMode", "static").partitionBy(PARTITION_COLUMN).parquet(path))


def read_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Read a snapshot table; the partition column stays available for pruning."""
    return spark.read.parquet(path)


class PostingModels:
    """Lazily built models over one data folder and one run folder."""

    def __init__(self, spark: SparkSession, data_dir: str, as_of=None, run_dir: str | None = None,
                 materialize: bool = False, check: bool = False, landed: DataFrame | None = None,
                 enrichment_log: DataFrame | None = None, fit_log: DataFrame | None = None,
                 snapshots_path: str | None = None, store_snapshots: bool = False):
        """``landed``, ``enrichment_log`` and ``fit_log`` replace the stored tables of ``data_dir``;
        ``snapshots_path`` names an already stored snapshot table to use instead of a full build;
        with ``store_snapshots`` False a full build stays part of each query's plan instead of
        being written first."""
        self.spark = spark
        self.data_dir = data_dir
        self.as_of = as_of
        self.run_dir = run_dir or new_run_dir(spark, "models")
        self.materialize = materialize
        self.check = check
        self._landed = landed
        self._enrichment_log = enrichment_log
        self._fit_log = fit_log
        self.snapshots_path = snapshots_path
        self.store_snapshots = store_snapshots or materialize or check

    def path(self, name: str) -> str:
        return os.path.join(self.run_dir, name)

    def _keep(self, name: str, df: DataFrame) -> DataFrame:
        if not self.materialize:
            return df
        df.write.mode("overwrite").parquet(self.path(name))
        return self.spark.read.parquet(self.path(name))

    # inputs
    @cached_property
    def landed(self) -> DataFrame:
        return self._landed if self._landed is not None else tables.landed_postings(self.spark, self.data_dir)

    @cached_property
    def enrichment_log(self) -> DataFrame:
        if self._enrichment_log is not None:
            return self._enrichment_log
        return tables.job_enrichment(self.spark, self.data_dir)

    @cached_property
    def fit_log(self) -> DataFrame:
        return self._fit_log if self._fit_log is not None else tables.job_fit(self.spark, self.data_dir)

    @cached_property
    def aliases(self) -> DataFrame:
        return tables.skill_aliases(self.spark, self.data_dir)

    # models
    @cached_property
    def staged(self) -> DataFrame:
        return staging.stage_postings(self.landed)

    @cached_property
    def stored_snapshots(self) -> DataFrame:
        """The snapshot table as stored, including its ingest_date partition column."""
        if self.snapshots_path:
            stored = read_snapshots(self.spark, self.snapshots_path)
        elif not self.store_snapshots:
            return history.build_snapshots(self.staged).withColumn(PARTITION_COLUMN, F.to_date("ingested_at"))
        else:
            path = self.path("snapshots")
            write_snapshots(history.build_snapshots(self.staged), path)
            stored = read_snapshots(self.spark, path)
        if self.check:
            quality.expect_unique(stored, "snapshots", "snapshot_id")
            quality.expect_not_null(stored, "snapshots", ["snapshot_id", "posting_key"])
        return stored

    @cached_property
    def snapshots(self) -> DataFrame:
        return self.stored_snapshots.select(*schemas.SNAPSHOT_COLUMNS)

    @cached_property
    def sightings(self) -> DataFrame:
        """The snapshots without descriptions, so that the largest column is never read for models that need none."""
        if self.snapshots_path or self.store_snapshots:
            return self.stored_snapshots.drop("description")
        return history.build_snapshots(self.staged.drop("description")).withColumn(PARTITION_COLUMN, F.to_date("ingested_at"))

    @cached_property
    def latest_run(self) -> Column:
        """The newest ingest stamp; without stored snapshots it comes from the staged rows, which needs no shuffle."""
        return history.latest_run_at(self.stored_snapshots if self.snapshots_path or self.store_snapshots else self.staged)

    @cached_property
    def resolved(self) -> DataFrame:
        return self._keep("resolved", history.resolve_postings(self.stored_snapshots))

    @cached_property
    def resolved_brief(self) -> DataFrame:
        """Resolved postings without descriptions."""
        return self.resolved.drop("description") if self.materialize else history.resolve_postings(self.sightings)

    @cached_property
    def lifecycle(self) -> DataFrame:
        return self._keep("lifecycle", history.job_lifecycle(self.sightings, self.as_of, latest=self.latest_run))

    @cached_property
    def posting_records(self) -> DataFrame:
        """Resolved postings without descriptions, with their lifecycles; stored models are joined, others built in one pass."""
        if self.materialize:
            return self.resolved_brief.join(self.lifecycle, "posting_key")
        return history.posting_records(self.sightings, self.as_of, latest=self.latest_run)

    @cached_property
    def latest_extraction(self) -> DataFrame:
        return latest_enrichment(self.enrichment_log)

    @cached_property
    def latest_fit(self) -> DataFrame:
        return latest_fit(self.fit_log)

    @cached_property
    def enriched(self) -> DataFrame:
        return self._keep("enriched", marts.enrich_postings(self.resolved, self.latest_extraction))

    @cached_property
    def enriched_brief(self) -> DataFrame:
        """Enriched postings without descriptions."""
        if self.materialize:
            return self.enriched.drop("description")
        return marts.enrich_postings(self.resolved_brief, self.latest_extraction)

    @cached_property
    def job_skills(self) -> DataFrame:
        return self._keep("job_skills", skills.job_skills(self.latest_extraction, self.aliases))

    @cached_property
    def posting_lifecycle(self) -> DataFrame:
        return self._keep("posting_lifecycle", history.posting_lifecycle_mart(self.posting_records))

    @cached_property
    def market_trends(self) -> DataFrame:
        return self._keep("market_trends", marts.market_trends(self.sightings))

    @cached_property
    def salary_benchmarks(self) -> DataFrame:
        return self._keep("salary_benchmarks", marts.salary_benchmarks(self.resolved_brief))

    @cached_property
    def skill_demand(self) -> DataFrame:
        return self._keep("skill_demand", marts.skill_demand(self.job_skills, self.enriched_brief))

    @cached_property
    def active_matches(self) -> DataFrame:
        return self._keep("active_matches", marts.active_matches(self.posting_records, self.latest_extraction, self.latest_fit))

    def all_models(self) -> dict[str, DataFrame]:
        return {
            "staged_postings": self.staged, "snapshots": self.snapshots, "resolved": self.resolved,
            "lifecycle": self.lifecycle, "enriched": self.enriched, "job_skills": self.job_skills,
            "posting_lifecycle": self.posting_lifecycle, "market_trends": self.market_trends,
            "salary_benchmarks": self.salary_benchmarks, "skill_demand": self.skill_demand,
            "active_matches": self.active_matches,
        }
