"""Whole runs: a model refresh, and the four-hourly scheduled run."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens import schemas
from hirelens.operators import enrichment_pass, extraction, marts, quality, scoring
from hirelens.plans.export import write_extracts
from hirelens.plans.models import PostingModels
from hirelens.session import new_run_dir
from hirelens.sources import boards, messages, tables
from hirelens.streaming import landing
from hirelens.streaming import snapshots as stream_snaps
from hirelens.streaming import sources as stream_sources

SUMMARY_SCHEMA = "step string, model string, row_count bigint, failed_checks bigint, detail string"


def _audit(models: dict[str, DataFrame], run_dir: str) -> tuple[DataFrame, DataFrame]:
    nulls = quality.audit_not_null(models)
    dups = quality.audit_unique(models)
    nulls.write.mode("overwrite").parquet(os.path.join(run_dir, "audit_not_null"))
    dups.write.mode("overwrite").parquet(os.path.join(run_dir, "audit_unique"))
    spark = next(iter(models.values())).sparkSession
    return (spark.read.parquet(os.path.join(run_dir, "audit_not_null")),
            spark.read.parquet(os.path.join(run_dir, "audit_unique")))


def _model_summary(spark: SparkSession, models: dict[str, DataFrame], nulls: DataFrame, dups: DataFrame,
                   step: str) -> list[tuple]:
    failed = {r["model"]: r["n"] for r in nulls.filter(~F.col("passed")).groupBy("model").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    duplicated = {r["model"]: r["n"] for r in dups.groupBy("model").agg(F.count(F.lit(1)).alias("n")).collect()}
    return [(step, name, df.count(), failed.get(name, 0) + duplicated.get(name, 0), None) for name, df in models.items()]


def refresh_models(spark: SparkSession, data_dir: str, as_of=None, run_dir: str | None = None) -> DataFrame:
    """Rebuild every model in dependency order, loading the stream's new snapshots incrementally.

    The snapshot table starts as a full build of the landing table, then
    takes the staged posting messages through the strict high-water-mark
    load. Each model is written once and read back by the models that
    depend on it; all audits run at the end. Returns one row per model.
    """
    run_dir = run_dir or new_run_dir(spark, "refresh")
    initial = PostingModels(spark, data_dir, as_of=as_of, run_dir=run_dir, store_snapshots=True)
    initial.stored_snapshots
    staged, _ = stream_snaps.staged_stream_rows(messages.read_messages(tables.posting_messages(spark, data_dir)))
    mark = stream_snaps.load_snapshots_incremental(spark, initial.path("snapshots"), staged)
    m = PostingModels(spark, data_dir, as_of=as_of, run_dir=run_dir, materialize=True,
                      snapshots_path=initial.path("snapshots"))
    models = m.all_models()
    nulls, dups = _audit(models, run_dir)
    rows = _model_summary(spark, models, nulls, dups, "refresh")
    rows.append(("load_snapshots", "snapshots", None, None, f"high-water mark {mark['high_water_mark']}"))
    return spark.createDataFrame(rows, SUMMARY_SCHEMA)


def scheduled_refresh(spark: SparkSession, data_dir: str, profile_id: int = 1, now: dt.datetime | None = None,
                      state_dir: str | None = None) -> DataFrame:
    """One scheduled run: ingest, publish, land, build, extract, score, rebuild, export.

    Board responses are mapped and published to a topic folder; the landing
    stream drains the posting topic and that folder together (checkpointed);
    models are built from the landed rows; pending postings go through the
    extraction backend and then the scoring backend, each a cached pass
    appending to its log; the dependent models are rebuilt from the extended
    logs and the five extracts are written. Returns one row per step.

    ``state_dir`` holds what runs pass on to each other: topic, landed rows,
    stream checkpoint, both logs and the extracts. The next run with the same
    folder lands only new messages and sends only postings that no run has
    sent; a run started again with its ``now`` reuses its stored answers.
    Without a folder the run starts afresh.
    """
    state_dir = state_dir or new_run_dir(spark, "scheduled")
    now = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    pass_id = now.strftime("%Y%m%dT%H%M%S")
    run_dir = os.path.join(state_dir, "runs", pass_id)
    steps: list[tuple] = []

    responses = tables.board_responses(spark, data_dir).repartition("source", "slug", "fetched_at")  # few rows, but long to parse
    postings, rejected = boards.ingest(responses, tables.board_registry(spark, data_dir))
    postings.write.mode("overwrite").parquet(os.path.join(run_dir, "ingested"))
    rejected.write.mode("overwrite").parquet(os.path.join(run_dir, "ingest_rejects"))
    ingested = spark.read.parquet(os.path.join(run_dir, "ingested"))
    steps.append(("ingest", "board_postings", ingested.count(), spark.read.parquet(os.path.join(run_dir, "ingest_rejects")).count(), None))

    topic = os.path.join(state_dir, "topic", pass_id)
    published = messages.to_messages(ingested, now).select(
        "key", "value", F.lit("published").alias("topic"), F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"), messages.batch_stamp(now).alias("timestamp"))
    if not enrichment_pass.exists(spark, os.path.join(topic, "_SUCCESS")):
        published.write.mode("overwrite").parquet(topic)
    steps.append(("publish", "messages", spark.read.parquet(topic).count(), 0, None))

    stream = (stream_sources.message_files_stream(spark, tables.table_path(data_dir, "posting_messages"))
              .unionByName(stream_sources.message_files_stream(spark, os.path.join(state_dir, "topic", "*"))))
    landing.land(stream, os.path.join(state_dir, "landed"), os.path.join(state_dir, "land_rejects"),
                 os.path.join(state_dir, "_checkpoint_land"))
    landed_stream = landing.read_landed(spark, os.path.join(state_dir, "landed")).drop("partition", "offset")
    landed = tables.landed_postings(spark, data_dir).unionByName(landed_stream.select(*tables.landed_postings(spark, data_dir).columns))
    steps.append(("land", "landed_postings", landed_stream.count(), 0, None))

    extraction_log, score_log = os.path.join(state_dir, "enrichment_log"), os.path.join(state_dir, "fit_log")
    first = PostingModels(
        spark, data_dir, run_dir=os.path.join(run_dir, "models_pre"), materialize=True, landed=landed,
        enrichment_log=tables.job_enrichment(spark, data_dir).unionByName(enrichment_pass.read_log(spark, extraction_log)),
        fit_log=tables.job_fit(spark, data_dir).unionByName(enrichment_pass.read_log(spark, score_log, schemas.FIT_DDL)))
    pending = marts.pending_extraction(first.resolved, first.enrichment_log)
    extracted, counts = enrichment_pass.run_pass(pending, extraction.RuleExtractor(first.aliases),
                                                 extraction_log, pass_id, run_dir, now)
    steps.append(("extract", "job_enrichment", counts["done"], counts["failed"], None))
    enrichment_log = first.enrichment_log.unionByName(extracted.select(*schemas.ENRICHMENT_COLUMNS))

    after_extract = PostingModels(spark, data_dir, run_dir=os.path.join(run_dir, "models_mid"), materialize=True,
                                  snapshots_path=first.path("snapshots"), enrichment_log=enrichment_log,
                                  fit_log=first.fit_log, landed=landed)
    to_score = after_extract.enriched.join(
        marts.pending_scoring(after_extract.enriched, after_extract.fit_log).select("posting_key"), "posting_key", "left_semi")
    scorer = scoring.RuleScorer(scoring.load_profile(tables.candidate_profiles(spark, data_dir), profile_id))
    scored, fit_counts = enrichment_pass.run_pass(to_score, scorer, score_log,
                                                  f"{pass_id}-fit", run_dir, now, stamp_column="scored_at",
                                                  columns=schemas.FIT_COLUMNS)
    steps.append(("score", "job_fit", fit_counts["done"], fit_counts["failed"], None))
    fit_log = after_extract.fit_log.unionByName(scored.select(*schemas.FIT_COLUMNS))

    final = PostingModels(spark, data_dir, run_dir=os.path.join(run_dir, "models"), materialize=True,
                          snapshots_path=first.path("snapshots"), enrichment_log=enrichment_log, fit_log=fit_log,
                          landed=landed)
    models = final.all_models()
    nulls, dups = _audit(models, os.path.join(run_dir, "models"))
    steps += _model_summary(spark, models, nulls, dups, "build")
    for name, rows in write_extracts(models, os.path.join(state_dir, "extracts"), pass_id):
        steps.append(("export", name, rows, 0, None))
    return spark.createDataFrame(steps, SUMMARY_SCHEMA)
