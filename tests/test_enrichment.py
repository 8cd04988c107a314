"""Enrichment passes with a fake backend, the rule backends, approximate marts, extracts and learned labels."""

import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from hirelens.operators import enrichment_pass, extraction, marts, scoring
from hirelens.plans import export, jobs
from hirelens.plans.models import PostingModels


def flaky_backend(batch: pd.DataFrame) -> pd.DataFrame:
    """Made-up answers for the test: fails every posting whose key contains 'analyst'."""
    failed = batch["posting_key"].str.contains("analyst")
    return pd.DataFrame({
        "posting_key": batch["posting_key"],
        "skills": [["SQL"] for _ in range(len(batch))],
        "seniority": "mid", "remote_type": "unknown", "role_category": "Other", "min_years_experience": 3,
        "error": failed.map(lambda f: "backend timeout" if f else None),
    })


def working_backend(batch: pd.DataFrame) -> pd.DataFrame:
    out = flaky_backend(batch)
    out["error"] = None
    return out


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_failed_postings_stay_pending_and_the_next_pass_takes_them(spark, folder, tmp_path):
    m = PostingModels(spark, folder, run_dir=str(tmp_path / "models"))
    pending = marts.pending_extraction(m.resolved, m.enrichment_log)
    keys = {r[0] for r in pending.select("posting_key").collect()}
    log = str(tmp_path / "log")
    now = dt.datetime(2026, 4, 1, 8, 0, 0)
    appended, counts = enrichment_pass.run_pass(pending, extraction.CallableExtractor(flaky_backend), log, "p1",
                                                str(tmp_path), now)
    failed = {k for k in keys if "analyst" in k}
    assert counts == {"done": len(keys) - len(failed), "failed": len(failed)}
    assert {r[0] for r in appended.select("posting_key").collect()} == keys - failed
    assert appended.filter(F.col("extracted_at") != F.lit(now)).count() == 0

    # A rerun of the same pass reuses its stored answers instead of calling the backend again.
    again, counts_again = enrichment_pass.run_pass(pending, extraction.CallableExtractor(working_backend), log, "p1",
                                                   str(tmp_path), now)
    assert counts_again == counts and again.count() == appended.count()

    log_now = m.enrichment_log.unionByName(enrichment_pass.read_log(spark, log))
    still = marts.pending_extraction(m.resolved, log_now)
    assert {r[0] for r in still.select("posting_key").collect()} == failed
    _, second = enrichment_pass.run_pass(still, extraction.CallableExtractor(working_backend), log, "p2",
                                         str(tmp_path), now + dt.timedelta(hours=4))
    assert second == {"done": len(failed), "failed": 0}
    assert marts.pending_extraction(m.resolved, m.enrichment_log.unionByName(
        enrichment_pass.read_log(spark, log))).count() == 0


class StoppingBackend:
    """Answers like the rules but stops at its n-th call, and remembers whom it was asked about."""

    def __init__(self, calls: int):
        self.calls, self.asked = calls, []

    def extract(self, pending):
        if not self.calls:
            raise RuntimeError("stopped")
        self.calls -= 1
        self.asked += [r.posting_key for r in pending.select("posting_key").collect()]
        return extraction.RuleExtractor().extract(pending)


def test_a_stopped_pass_sends_only_open_slices_when_it_goes_on(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(enrichment_pass, "SLICE_POSTINGS", 20)
    schema = "posting_key string, title string, company string, location string, description string"
    pending = spark.createDataFrame([(f"k{i}", "Data Engineer", "Acme", None, "SQL") for i in range(90)], schema)
    args = (str(tmp_path / "log"), "p", str(tmp_path / "work"), dt.datetime(2026, 4, 1))
    first, second = StoppingBackend(2), StoppingBackend(99)
    with pytest.raises(RuntimeError):
        enrichment_pass.run_pass(pending, first, *args)
    later = pending.union(spark.createDataFrame([("new", "x", None, None, None)], schema))
    appended, counts = enrichment_pass.run_pass(later, second, *args)
    assert 0 < len(first.asked) < 90 and sorted(first.asked + second.asked) == sorted(r.posting_key for r in pending.collect())
    assert counts == {"done": 90, "failed": 0} and appended.count() == 90
    _, nothing = enrichment_pass.run_pass(pending.limit(0), second, args[0], "q", *args[2:])
    assert nothing == {"done": 0, "failed": 0}


def test_a_slice_is_spread_over_all_tasks(spark, tmp_path):
    tasks = []

    class Counting(extraction.RuleExtractor):
        def extract(self, pending):
            tasks.append(pending.rdd.getNumPartitions())
            return super().extract(pending)

    pending = spark.createDataFrame([(f"k{i}", "Data Engineer", "Acme", None, "SQL") for i in range(90)],
                                    "posting_key string, title string, company string, location string, description string")
    _, counts = enrichment_pass.run_pass(pending, Counting(), str(tmp_path / "log"), "p", str(tmp_path / "work"), dt.datetime(2026, 4, 1))
    assert counts["done"] == 90 and tasks == [spark.sparkContext.defaultParallelism]


def test_rule_extraction_caps_the_request_text(spark):
    df = spark.createDataFrame([("k", "Senior Analytics Engineer", "Acme", "Remote", "x" * 8000 + " Snowflake")],
                               "posting_key string, title string, company string, location string, description string")
    r = extraction.RuleExtractor().extract(df).first()
    assert (r.seniority, r.remote_type, r.role_category) == ("senior", "remote", "Analytics Engineer")
    assert "Snowflake" not in r.skills


def test_rule_scores_are_bounded_and_dealbreakers_cap(spark):
    profile = {"core_stack": ["SQL", "dbt"], "target_titles": ["Analytics Engineer"], "seniority": ["senior"],
               "salary_floor_usd": 100000, "locations": ["Remote"], "remote_preference": "remote",
               "dealbreakers": ["security clearance required"]}
    rows = spark.createDataFrame([
        ("a", "Senior Analytics Engineer", ["sql", "DBT"], "senior", "Analytics Engineer", 150000.0, None, "remote", "Austin", "ok"),
        ("b", "Senior Analytics Engineer", ["sql", "DBT"], "senior", "Analytics Engineer", 150000.0, None, "remote", "Austin",
         "Security clearance required."),
        ("c", None, None, None, None, None, None, None, None, None),
    ], "posting_key string, title string, skills array<string>, seniority string, role_category string, "
       "salary_max double, salary_min double, remote_type string, location string, description string")
    got = {r.posting_key: r for r in scoring.RuleScorer(profile).extract(rows).collect()}
    assert got["a"].fit_score == 100 and got["a"].verdict == "strong"
    assert got["b"].fit_score == 20 and got["b"].verdict == "weak"
    assert 0 <= got["c"].fit_score <= 100


def _within(exact, estimate):
    return estimate == exact if exact < 100 else abs(estimate - exact) <= 0.05 * exact


def test_approximate_marts_stay_within_bounds(spark, folder):
    exact = {r.snapshot_date: r for r in jobs.market_trends(spark, folder).collect()}
    approx = {r.snapshot_date: r for r in jobs.approx_market_trends(spark, folder).collect()}
    assert set(exact) == set(approx)
    for day, e in exact.items():
        a = approx[day]
        for c in ["active_postings", "remote_postings", "hiring_companies", "sources"]:
            assert _within(e[c], a[c]), (day, c)
        if e.remote_share is not None:
            assert abs(e.remote_share - a.remote_share) <= 0.02
    ed = {r.skill: r for r in jobs.skill_demand(spark, folder).collect()}
    ad = {r.skill: r for r in jobs.approx_skill_demand(spark, folder).collect()}
    assert set(ed) == set(ad)
    assert all(_within(ed[s][c], ad[s][c]) for s in ed for c in ["postings", "companies", "ae_postings", "de_postings"])


def test_approximate_quantiles_are_group_values_near_their_rank(spark, folder):
    m = PostingModels(spark, folder)
    values = marts.salary_inputs(m.resolved).filter(F.col("salary_mid").isNotNull()).toPandas()
    for r in jobs.approx_salary_quantiles(spark, folder).collect():
        group = sorted(values[(values.role_category == r.role_category) &
                              (values.remote_bucket == r.remote_bucket)].salary_mid)
        n = len(group)
        assert n == r.n_with_salary
        for q, v in [(0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.9, r.p90)]:
            assert v in group
            ranks = [i + 1 for i, x in enumerate(group) if x == v]
            assert min(abs(k - q * n) for k in ranks) <= max(1, 0.01 * n) + 1


def test_extracts_are_versioned_and_the_newest_committed_one_is_read(spark, folder, tmp_path):
    m = PostingModels(spark, folder, materialize=True, run_dir=str(tmp_path / "m"))
    models = m.all_models()
    root = str(tmp_path / "extracts")
    first = export.write_extracts(models, root, "v1")
    second = export.write_extracts(models, root, "v2")
    assert first == second
    trends = export.read_extract(spark, root, "market_trends")
    assert "sources" not in trends.columns and trends.count() == dict(second)["market_trends"]
    assert export.current_version(spark, root, "skill_demand").endswith("v=v2")


def test_results_do_not_depend_on_partition_count(spark, folder):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(tuple(r) for r in jobs.posting_lifecycle_mart(spark, folder).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        b = sorted(tuple(r) for r in jobs.posting_lifecycle_mart(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


@pytest.fixture(scope="module")
def larger(data_root):
    return os.path.join(data_root, "sf0.1")


def test_learned_role_and_seniority_beat_their_bars(spark, larger):
    role, seniority = {}, {}
    preds = jobs.learn_role_classifier(spark, larger, metrics=role)
    assert role["holdout_accuracy"] >= 0.75
    assert preds.filter(~F.col("role_category").isin(extraction.ROLE_CATEGORIES)).count() == 0
    jobs.learn_seniority_classifier(spark, larger, metrics=seniority)
    assert seniority["holdout_accuracy"] >= 0.7


def test_learned_fit_beats_the_mean(spark, larger):
    metrics = {}
    preds = jobs.learn_fit_score(spark, larger, metrics=metrics)
    assert metrics["holdout_mae"] <= 0.9 * metrics["mean_predictor_mae"]
    assert preds.filter((F.col("predicted_fit") < 0) | (F.col("predicted_fit") > 100)).count() == 0


def test_a_second_pass_sends_only_what_failed(spark, data_root, tmp_path):
    folder, log = os.path.join(data_root, "sf0.001"), str(tmp_path / "log")
    sent = jobs.pending_extraction(spark, folder).count()
    first = jobs.enrichment_pass(spark, folder, extraction.CallableExtractor(flaky_backend), dt.datetime(2026, 4, 1), log)
    second = jobs.enrichment_pass(spark, folder, extraction.CallableExtractor(working_backend), dt.datetime(2026, 4, 2), log)
    assert 0 < first.count() < sent and first.count() + second.count() == sent
    assert first.join(second, "posting_key").count() == 0
