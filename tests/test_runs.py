"""Whole runs: the model refresh and the scheduled run."""

import datetime as dt
import os

from hirelens.plans import pipelines
from hirelens.plans.export import read_extract


def scheduled(spark, folder, hour, state_dir):
    run = pipelines.scheduled_refresh(spark, folder, now=dt.datetime(2026, 4, 1, hour), state_dir=state_dir)
    return {(r.step, r.model): r for r in run.collect()}


def test_scheduled_run_builds_clean_models_and_matching_extracts(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    run_dir = str(tmp_path / "run")
    steps = scheduled(spark, folder, 8, run_dir)
    assert {s for s, _ in steps} == {"ingest", "publish", "land", "extract", "score", "build", "export"}
    assert steps[("ingest", "board_postings")].row_count == steps[("publish", "messages")].row_count
    assert all(r.failed_checks == 0 for (s, _), r in steps.items() if s == "build")
    for extract, mart in [("active_jobs", "active_matches"), ("market_trends", "market_trends"),
                          ("posting_lifecycle", "posting_lifecycle"), ("salary_benchmarks", "salary_benchmarks"),
                          ("skill_demand", "skill_demand")]:
        assert steps[("export", extract)].row_count == steps[("build", mart)].row_count
    trends = read_extract(spark, os.path.join(run_dir, "extracts"), "market_trends")
    assert trends.count() == steps[("build", "market_trends")].row_count and "sources" not in trends.columns

    # The next run finds the same board responses again, but no new messages in the topic and nothing left to send.
    following = scheduled(spark, folder, 12, run_dir)
    landed, published = ("land", "landed_postings"), ("publish", "messages")
    assert following[landed].row_count == steps[landed].row_count + following[published].row_count
    assert steps[("extract", "job_enrichment")].row_count > 0 == following[("extract", "job_enrichment")].row_count
    assert following[("score", "job_fit")].row_count == 0


def test_refresh_reports_every_model_without_failed_checks(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    rows = pipelines.refresh_models(spark, folder, run_dir=str(tmp_path / "refresh")).collect()
    models = {r.model: r for r in rows if r.step == "refresh"}
    assert set(models) == {"staged_postings", "snapshots", "resolved", "lifecycle", "enriched", "job_skills",
                           "posting_lifecycle", "market_trends", "salary_benchmarks", "skill_demand", "active_matches"}
    assert all(r.failed_checks == 0 for r in models.values())
    assert models["resolved"].row_count == models["lifecycle"].row_count == models["posting_lifecycle"].row_count
