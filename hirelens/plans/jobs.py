"""Named jobs: each takes a session and the folder holding the stored tables.

A job reads the tables it needs from ``data_dir``, builds its model with
the operators, writes it where the job's purpose is a stored table (under
the run folder beneath ``spark.checkpoint.dir``), runs that model's checks
and returns the result as a DataFrame.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens import schemas
from hirelens.session import new_run_dir, shared_root
from hirelens.sources import boards, messages
from hirelens.streaming import landing
from hirelens.streaming import snapshots as stream_snaps
from hirelens.streaming import sources as stream_sources

from hirelens.operators import approx, changes, digest
from hirelens.operators import enrichment_pass as enrichment_pass_op
from hirelens.operators import extraction, ghost_risk, history, learning, marts, monitoring, pay_premium, quality, relocations, reports, scoring, skills, staging
from hirelens.operators import text_salaries
from hirelens.operators.latest import latest_enrichment as _latest_enrichment
from hirelens.operators.latest import latest_fit as _latest_fit
from hirelens.plans import export, pipelines
from hirelens.plans.models import PostingModels
from hirelens.sources import tables


def _publish(models: PostingModels, name: str, df: DataFrame, unique: str | None = None,
             not_null: list[str] | None = None) -> DataFrame:
    """Write a model under the run folder, check it and return the stored copy."""
    path = models.path(name)
    df.write.mode("overwrite").parquet(path)
    stored = models.spark.read.parquet(path)
    if unique:
        quality.expect_unique(stored, name, unique)
    if not_null:
        quality.expect_not_null(stored, name, not_null)
    return stored


# staging

def stage_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows with normalized keys and UTC times; rows without company or title keys dropped."""
    staged = staging.stage_postings(tables.landed_postings(spark, data_dir))
    quality.expect_not_null(staged, "staged_postings", ["posting_key", "listing_id", "source"])
    return staged


def posting_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolution key and listing id of every landed row."""
    return staging.posting_keys(tables.landed_postings(spark, data_dir))


def normalize_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized company for every distinct raw spelling."""
    return staging.normalized_companies(tables.landed_postings(spark, data_dir))


def normalize_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized title core for every distinct raw title."""
    return staging.normalized_titles(tables.landed_postings(spark, data_dir))


def bucket_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location bucket for every distinct raw location."""
    return staging.location_buckets(tables.landed_postings(spark, data_dir))


def filter_relevant_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows of data roles; ATS rows with other titles are dropped."""
    return staging.filter_relevant_titles(tables.landed_postings(spark, data_dir))


# history

def build_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full build of the snapshot table, written partitioned by ingest date and checked."""
    return PostingModels(spark, data_dir, check=True).snapshots


def resolve_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current record per logical posting, written and checked for unique keys."""
    m = PostingModels(spark, data_dir)
    return _publish(m, "resolved", m.resolved, unique="posting_key")


def job_lifecycle(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """First and last seen, listings, reposts, span, snapshots and activity per posting."""
    m = PostingModels(spark, data_dir, as_of=as_of)
    return _publish(m, "lifecycle", m.lifecycle, unique="posting_key",
                    not_null=["posting_key", "first_seen", "last_seen", "repost_count"])


def posting_activity(spark: SparkSession, data_dir: str, as_of=None, hours: int = 36) -> DataFrame:
    """Activity against the newest ingest run and age at ``as_of`` per posting."""
    m = PostingModels(spark, data_dir)
    return history.posting_activity(m.sightings, as_of, hours, m.latest_run)


def flag_ghosts(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Ghost flag and reason per posting."""
    return history.flag_ghosts(PostingModels(spark, data_dir, as_of=as_of).lifecycle)


def posting_lifecycle_mart(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Serving table of resolved postings with lifecycle and ghost flag, written and checked."""
    m = PostingModels(spark, data_dir, as_of=as_of)
    return _publish(m, "posting_lifecycle", m.posting_lifecycle, unique="posting_key",
                    not_null=["is_active", "ghost_suspected"])


def ghost_jobs_top(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k active suspected ghosts with the most reposts, then the longest span."""
    return reports.ghost_jobs_top(PostingModels(spark, data_dir).posting_lifecycle, k)


def ghost_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline ghost figures over active postings."""
    return reports.ghost_summary(PostingModels(spark, data_dir).posting_lifecycle)


def ghost_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suspected ghosts by reason family."""
    return reports.ghost_reasons(PostingModels(spark, data_dir).posting_lifecycle)


def track_listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every listing: what it showed, from when to when, and what was edited."""
    return changes.listing_changes(PostingModels(spark, data_dir).snapshots)


# market and salary marts

def ghost_rate_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of suspected ghosts among the active postings of each employer."""
    return reports.ghost_rate_by_company(PostingModels(spark, data_dir).posting_lifecycle)


def posting_reappearance_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps between consecutive sightings of each listing, telling reposts from listings that never left."""
    return history.reappearance_gaps(PostingModels(spark, data_dir).sightings)


def market_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily market volume and composition, written and checked."""
    m = PostingModels(spark, data_dir)
    return _publish(m, "market_trends", m.market_trends, unique="snapshot_date",
                    not_null=["snapshot_date"]).orderBy("snapshot_date")


def market_trend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.market_trend_report(PostingModels(spark, data_dir).market_trends)


def remote_trend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.remote_trend_report(PostingModels(spark, data_dir).market_trends)


def latest_market_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.latest_market_snapshot(PostingModels(spark, data_dir).market_trends)


def classify_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title-based role of each resolved posting."""
    return marts.classify_role(PostingModels(spark, data_dir).resolved_brief)


def salary_midpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable salary point of each resolved posting."""
    return marts.salary_midpoint(PostingModels(spark, data_dir).resolved_brief)


def salary_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary statistics per title role and remote bucket, written and checked."""
    m = PostingModels(spark, data_dir)
    return _publish(m, "salary_benchmarks", m.salary_benchmarks,
                    not_null=["role_category"]).orderBy("role_category", "remote_bucket")


def salary_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.salary_detail(PostingModels(spark, data_dir).salary_benchmarks)


def role_salary_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.role_salary_summary(PostingModels(spark, data_dir).salary_benchmarks)


def fill_text_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary of each listing, from its board or else from the pay range on its page."""
    return text_salaries.fill_text_salaries(PostingModels(spark, data_dir).sightings, tables.posting_pages(spark, data_dir))


def skill_pay_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more or less listings pay that ask for a skill, all else equal."""
    m = PostingModels(spark, data_dir)
    factors = tables.store(pay_premium.listing_factors(m.sightings, m.enrichment_log, m.aliases), m.path("pay_factors"))
    return pay_premium.skill_pay_premium(factors)


def merge_relocated_postings(spark: SparkSession, data_dir: str, threshold: float = 0.8) -> DataFrame:
    """Posting keys that advertise one role in several places, by their page texts."""
    return relocations.merge_relocated_postings(tables.posting_pages(spark, data_dir), threshold)


# enrichment overlays and skills

def latest_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest extraction per posting from the enrichment log."""
    return _latest_enrichment(tables.job_enrichment(spark, data_dir))


def latest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest fit score per posting from the fit log."""
    return _latest_fit(tables.job_fit(spark, data_dir))


def explode_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    return skills.explode_skills(_latest_enrichment(tables.job_enrichment(spark, data_dir)))


def canonicalize_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    exploded = skills.explode_skills(_latest_enrichment(tables.job_enrichment(spark, data_dir)))
    return skills.canonicalize_skills(exploded, tables.skill_aliases(spark, data_dir))


def job_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct canonical skills per posting, checked for NULLs."""
    out = skills.job_skills(_latest_enrichment(tables.job_enrichment(spark, data_dir)),
                            tables.skill_aliases(spark, data_dir))
    quality.expect_not_null(out, "job_skills", ["posting_key", "skill"])
    return out


def enrichment_skill_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return skills.skill_mentions(_latest_enrichment(tables.job_enrichment(spark, data_dir)))


def enrichment_remote_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.enrichment_profile(tables.job_enrichment(spark, data_dir), "remote_type")


def enrichment_role_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.enrichment_profile(tables.job_enrichment(spark, data_dir), "role_category")


def enrich_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolved postings overlaid with their latest extraction, written and checked."""
    m = PostingModels(spark, data_dir)
    return _publish(m, "enriched", m.enriched, unique="posting_key", not_null=["remote_type"])


def skill_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-skill demand, written and checked."""
    m = PostingModels(spark, data_dir)
    return _publish(m, "skill_demand", m.skill_demand, unique="skill", not_null=["skill"])


def top_skills(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    return reports.top_skills(PostingModels(spark, data_dir).skill_demand, k)


def top_skills_25(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_skills(PostingModels(spark, data_dir).skill_demand, 25)


def skill_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.skill_shares(PostingModels(spark, data_dir).skill_demand)


def role_skill_split(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return reports.role_skill_split(PostingModels(spark, data_dir).skill_demand, k)


def pending_extraction(spark: SparkSession, data_dir: str, limit: int | None = None) -> DataFrame:
    """Resolved postings with a description that were never extracted."""
    m = PostingModels(spark, data_dir)
    return marts.pending_extraction(m.resolved, m.enrichment_log, limit)


def pending_scoring(spark: SparkSession, data_dir: str, limit: int | None = None) -> DataFrame:
    """Enriched postings in the target roles that were never scored."""
    m = PostingModels(spark, data_dir)
    return marts.pending_scoring(m.enriched, m.fit_log, limit)


# matches

def active_matches(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Ranked match list, written and checked."""
    m = PostingModels(spark, data_dir, as_of=as_of)
    stored = _publish(m, "active_matches", m.active_matches, unique="posting_key", not_null=["fit_score"])
    return stored.orderBy(stored["fit_score"].desc_nulls_last(), stored["posting_key"])


def summary_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.summary_kpis(PostingModels(spark, data_dir).active_matches)


def top_companies(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    return reports.top_companies(PostingModels(spark, data_dir).active_matches, k)


def daily_match_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every profile's new matches of each day, best fit first."""
    m = PostingModels(spark, data_dir)
    log = tables.profile_fit(spark, data_dir).unionByName(m.fit_log.withColumn("profile_id", F.lit(scoring.DEFAULT_PROFILE).cast("long")))
    return digest.daily_match_digest(m.sightings, log, tables.candidate_profiles(spark, data_dir))


# board responses and the posting topic

def _boards(spark: SparkSession, data_dir: str):
    return tables.board_responses(spark, data_dir), tables.board_registry(spark, data_dir)


def map_adzuna(spark: SparkSession, data_dir: str) -> DataFrame:
    return boards.map_provider(*_boards(spark, data_dir), "adzuna")


def map_usajobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return boards.map_provider(*_boards(spark, data_dir), "usajobs")


def map_greenhouse(spark: SparkSession, data_dir: str) -> DataFrame:
    return boards.map_provider(*_boards(spark, data_dir), "greenhouse")


def map_lever(spark: SparkSession, data_dir: str) -> DataFrame:
    return boards.map_provider(*_boards(spark, data_dir), "lever")


def map_ashby(spark: SparkSession, data_dir: str) -> DataFrame:
    return boards.map_provider(*_boards(spark, data_dir), "ashby")


def attach_boards(spark: SparkSession, data_dir: str) -> DataFrame:
    return boards.attach_boards(*_boards(spark, data_dir))


def infer_remote(spark: SparkSession, data_dir: str) -> DataFrame:
    return boards.infer_remote(tables.landed_postings(spark, data_dir))


def ingest_board_responses(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Canonical postings of all boards, written; unreadable bodies written to the rejects."""
    run_dir = run_dir or new_run_dir(spark, "ingest")
    postings, rejected = boards.ingest(*_boards(spark, data_dir))
    rejected.write.mode("overwrite").parquet(os.path.join(run_dir, "rejects"))
    postings.write.mode("overwrite").parquet(os.path.join(run_dir, "postings"))
    return spark.read.parquet(os.path.join(run_dir, "postings"))


def publish_posting_messages(spark: SparkSession, data_dir: str, now: dt.datetime | None = None,
                             run_dir: str | None = None) -> DataFrame:
    """Ingested postings as keyed JSON messages, written to a file sink with one batch stamp."""
    run_dir = run_dir or new_run_dir(spark, "publish")
    postings, _ = boards.ingest(*_boards(spark, data_dir))
    path = os.path.join(run_dir, "messages")
    messages.to_messages(postings, now).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def land_posting_stream(spark: SparkSession, data_dir: str, run_dir: str | None = None, max_messages: int = 50_000) -> DataFrame:
    """Drain the posting topic into the landing table, resumable from its checkpoint.

    At most ``max_messages`` are landed at a time, which never changes the landed rows.
    """
    run_dir = run_dir or new_run_dir(spark, "landing")
    stream = stream_sources.message_files_stream(spark, tables.table_path(data_dir, "posting_messages"))
    landing_path = os.path.join(run_dir, "landed")
    landing.land(stream, landing_path, os.path.join(run_dir, "rejects"), os.path.join(run_dir, "_checkpoint"), max_messages)
    return landing.read_landed(spark, landing_path)


def recover_lost_messages(spark: SparkSession, data_dir: str, recovered_path: str | None = None) -> DataFrame:
    """Land the messages that the topic carried but landing never received; returns those of this run.

    They are appended to ``recovered_path``, which belongs to the landing table: what
    earlier runs put there counts as landed, so a second run finds nothing.
    """
    run_dir = new_run_dir(spark, "recovered")
    recovered_path = recovered_path or os.path.join(run_dir, "landed")
    landed = tables.landed_postings(spark, data_dir).select("source", "source_posting_id", "ingested_at")
    if enrichment_pass_op.exists(spark, recovered_path):
        landed = landed.unionByName(landing.read_landed(spark, recovered_path).select(*landed.columns))
    lost = tables.store(landing.lost_messages(tables.posting_messages(spark, data_dir), landed), os.path.join(run_dir, "found"))
    lost.write.mode("append").parquet(recovered_path)
    return lost


def stream_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored snapshots plus every new snapshot of the posting stream, folded batch by batch."""
    m = PostingModels(spark, data_dir, store_snapshots=True)
    m.stored_snapshots
    fold = stream_snaps.SnapshotFold(spark, m.path("snapshots"), m.path("stream_additions"), m.path("stream_rejects"))
    stream = stream_sources.message_files_stream(spark, tables.table_path(data_dir, "posting_messages"))
    return stream_snaps.stream_snapshots(stream, fold, m.path("_checkpoint_snapshots"))


def stream_market_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily market counts over the snapshots of the posting stream, kept per micro-batch."""
    run_dir = new_run_dir(spark, "stream-trends")
    fold = stream_snaps.SnapshotFold(spark, None, os.path.join(run_dir, "snapshots"), os.path.join(run_dir, "rejects"))
    stream = stream_sources.message_files_stream(spark, tables.table_path(data_dir, "posting_messages"))
    return stream_snaps.stream_market_trends(stream, fold, os.path.join(run_dir, "trends"),
                                             os.path.join(run_dir, "_checkpoint"))


def load_snapshots_incremental(spark: SparkSession, data_dir: str, lateness: dt.timedelta = dt.timedelta(0)) -> DataFrame:
    """Stored snapshots after one incremental load of the staged posting messages."""
    m = PostingModels(spark, data_dir, store_snapshots=True)
    m.stored_snapshots
    staged, _ = stream_snaps.staged_stream_rows(messages.read_messages(tables.posting_messages(spark, data_dir)))
    staged = tables.store(staged, m.path("staged_messages"))  # read for the dates, then for the snapshots
    stream_snaps.load_snapshots_incremental(spark, m.path("snapshots"), staged, lateness)
    stored = spark.read.parquet(m.path("snapshots"))
    quality.expect_unique(stored, "snapshots", "snapshot_id")
    return stored.select(*schemas.SNAPSHOT_COLUMNS)


def catch_up_snapshot_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots after replaying one strict high-water-mark load per 4-hour window of the backlog."""
    m = PostingModels(spark, data_dir, store_snapshots=True)
    staged = stream_snaps.staged_with_message_time(tables.posting_messages(spark, data_dir))
    table, report = stream_snaps.catch_up_loads(m.stored_snapshots, staged)
    report.write.mode("overwrite").parquet(m.path("catch_up_report"))
    table.write.mode("overwrite").parquet(m.path("caught_up"))
    return spark.read.parquet(m.path("caught_up"))


# extraction and scoring

def extract_posting_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extracted fields for every pending posting, from the offline rule backend."""
    m = PostingModels(spark, data_dir)
    pending = marts.pending_extraction(m.resolved, m.enrichment_log)
    return extraction.RuleExtractor(m.aliases).extract(pending).drop("error")


def offline_extraction_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The offline rule backend applied to every resolved posting."""
    m = PostingModels(spark, data_dir)
    return extraction.RuleExtractor(m.aliases, max_chars=None).extract(m.resolved).drop("error")


def enrichment_pass(spark: SparkSession, data_dir: str, backend=None, now: dt.datetime | None = None,
                    log_path: str | None = None, run_dir: str | None = None) -> DataFrame:
    """One extraction pass over the pending postings; returns the log rows it appended.

    Postings that earlier passes appended to ``log_path`` are no longer
    pending. A pass restarted with its ``run_dir`` and ``now`` reuses the
    answers it has stored.
    """
    m = PostingModels(spark, data_dir, run_dir=run_dir)
    log_path = log_path or m.path("enrichment_log")
    pending = marts.pending_extraction(m.resolved, m.enrichment_log.unionByName(enrichment_pass_op.read_log(spark, log_path)))
    backend = backend or extraction.RuleExtractor(m.aliases)
    now = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    appended, counts = enrichment_pass_op.run_pass(pending, backend, log_path, now.strftime("%Y%m%dT%H%M%S"), m.run_dir, now)
    return appended


def _profile(spark: SparkSession, data_dir: str, profile_id: int) -> dict:
    return scoring.load_profile(tables.candidate_profiles(spark, data_dir), profile_id)


def score_posting_fit(spark: SparkSession, data_dir: str, profile_id: int = scoring.DEFAULT_PROFILE, now: dt.datetime | None = None) -> DataFrame:
    """Fit scores of the pending postings against one candidate profile (offline rules)."""
    m = PostingModels(spark, data_dir)
    pending = marts.pending_scoring(m.enriched, m.fit_log).select("posting_key")
    rows = m.enriched.join(pending, "posting_key", "left_semi")
    return scoring.scored_rows(rows, scoring.RuleScorer(_profile(spark, data_dir, profile_id)), now)


def offline_fit_rules(spark: SparkSession, data_dir: str, profile_id: int = scoring.DEFAULT_PROFILE, now: dt.datetime | None = None) -> DataFrame:
    """The offline scoring rules applied to every enriched posting."""
    m = PostingModels(spark, data_dir)
    return scoring.scored_rows(m.enriched, scoring.RuleScorer(_profile(spark, data_dir, profile_id), max_chars=None), now)


# learned labels

def _keep_model(models: PostingModels, name: str, model, figures: dict, metrics: dict | None) -> None:
    """Save a fitted model and its holdout figures under the run folder, and hand the figures to ``metrics``."""
    model.save(models.spark, models.path(name))
    learning.write_settings(models.spark, models.path(f"{name}_holdout"), figures)
    if metrics is not None:
        metrics.update(figures, model_path=models.path(name))


def _learn_label(spark: SparkSession, data_dir: str, label: str, metrics: dict | None) -> DataFrame:
    m = PostingModels(spark, data_dir, materialize=True)
    model, accuracy = learning.train_label_model(m.resolved, m.enriched.filter("is_enriched"), label)
    _keep_model(m, f"{label}_model", model, {"holdout_accuracy": accuracy}, metrics)
    return model.predict(m.resolved)


def learn_role_classifier(spark: SparkSession, data_dir: str, metrics: dict | None = None) -> DataFrame:
    """Predicted role category for every resolved posting; the model and its holdout accuracy are stored."""
    return _learn_label(spark, data_dir, "role_category", metrics)


def learn_seniority_classifier(spark: SparkSession, data_dir: str, metrics: dict | None = None) -> DataFrame:
    """Predicted seniority for every resolved posting; the model and its holdout accuracy are stored."""
    return _learn_label(spark, data_dir, "seniority", metrics)


def learn_fit_score(spark: SparkSession, data_dir: str, metrics: dict | None = None) -> DataFrame:
    """Predicted fit score for every enriched posting; the model, its holdout error and the mean's are stored."""
    m = PostingModels(spark, data_dir, materialize=True)
    model, mae, base = learning.train_fit_model(m.enriched, m.latest_fit)
    _keep_model(m, "fit_model", model, {"holdout_mae": mae, "mean_predictor_mae": base}, metrics)
    return model.predict(m.enriched)


def learn_ghost_risk(spark: SparkSession, data_dir: str, metrics: dict | None = None) -> DataFrame:
    """Risk of every posting to turn out a ghost, from its first snapshot; the model and its holdout result are stored."""
    m = PostingModels(spark, data_dir, store_snapshots=True)
    first = ghost_risk.first_sightings(m.snapshots)
    model, figures = ghost_risk.train_ghost_risk(first, m.posting_lifecycle)
    _keep_model(m, "ghost_risk_model", model, figures, metrics)
    return model.predict(first)


# trends and monitoring

def skill_demand_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily demand for each canonical skill among the postings seen that day."""
    m = PostingModels(spark, data_dir)
    return monitoring.skill_demand_trend(m.sightings, m.latest_extraction, m.job_skills)


def monitor_source_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed listings per source and four-hourly run, flagging silent and unusual ones."""
    return monitoring.source_volume(tables.landed_postings(spark, data_dir))


def detect_payload_drift(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Fields that boards added to, dropped from or retyped in their payloads within the last ``days``."""
    return changes.payload_drift(tables.landed_postings(spark, data_dir), days)


def extraction_quality_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the extraction finds per source, and how well its postings score."""
    m = PostingModels(spark, data_dir)
    return monitoring.extraction_quality_by_source(m.enriched, m.job_skills, m.latest_fit)


def time_to_close_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of postings still open after each number of days, per normalized title."""
    return monitoring.time_to_close_curves(PostingModels(spark, data_dir).lifecycle)


# approximate marts

def approx_market_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_market_trends(PostingModels(spark, data_dir).sightings)


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_salary_quantiles(PostingModels(spark, data_dir).resolved_brief)


def approx_skill_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    m = PostingModels(spark, data_dir)
    return approx.approx_skill_demand(m.job_skills, m.enriched_brief)


# audits

def audit_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of the required columns of every model, one row per check."""
    m = PostingModels(spark, data_dir, materialize=True)
    return quality.audit_not_null(m.all_models())


def audit_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicated non-NULL keys of the models whose key must be unique."""
    m = PostingModels(spark, data_dir, materialize=True)
    return quality.audit_unique(m.all_models())


# runs and extracts

def export_marts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Materialize the five marts and write their serving extracts; one row per extract.

    Without ``root`` they go to the folder ``extracts`` of the shared folder, the same
    in every run, so that readers find the newest version there.
    """
    m = PostingModels(spark, data_dir, materialize=True)
    written = export.write_extracts(m.all_models(), root or os.path.join(shared_root(spark), "extracts"))
    return spark.createDataFrame(written, "extract string, row_count bigint")


def refresh_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipelines.refresh_models(spark, data_dir)


def scheduled_refresh(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """One scheduled run; runs that share ``state_dir`` continue where the last one ended."""
    return pipelines.scheduled_refresh(spark, data_dir, state_dir=state_dir)
