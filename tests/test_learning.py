"""Saved models repeat their predictions, and sparse labels still give an answer for every posting."""

import datetime as dt
import os

import numpy as np
import pytest

from hirelens.operators import ghost_risk, learning
from hirelens.operators.extraction import ROLE_CATEGORIES
from hirelens.plans import jobs
from hirelens.plans.models import PostingModels


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_saved_models_repeat_their_predictions(spark, folder):
    metrics, m = {}, PostingModels(spark, folder, materialize=True)
    found = rows(jobs.learn_seniority_classifier(spark, folder, metrics))
    assert rows(learning.LabelModel.load(spark, metrics["model_path"]).predict(m.resolved)) == found
    assert learning.read_settings(spark, metrics["model_path"] + "_holdout") == {"holdout_accuracy": metrics["holdout_accuracy"]}
    found = rows(jobs.learn_fit_score(spark, folder, metrics))
    assert rows(learning.FitModel.load(spark, metrics["model_path"]).predict(m.enriched)) == found
    found = rows(jobs.learn_ghost_risk(spark, folder, metrics))
    assert rows(ghost_risk.GhostRiskModel.load(spark, metrics["model_path"]).predict(ghost_risk.first_sightings(m.snapshots))) == found


def test_without_labels_the_rule_or_the_mean_answers(spark, folder):
    m = PostingModels(spark, folder, materialize=True)
    model, accuracy = learning.train_label_model(m.resolved, m.enriched.limit(0), "role_category")
    found = model.predict(m.resolved).collect()
    assert accuracy is None and len(found) == m.resolved.count() and {r.role_category for r in found} <= set(ROLE_CATEGORIES)
    fit, mae, base = learning.train_fit_model(m.enriched, m.latest_fit.limit(0))
    assert mae is None and base is None and {r.predicted_fit for r in fit.predict(m.enriched).collect()} == {0.0}


def made_up_postings(spark, ghosts: bool):
    """Postings of which those of one source often turn into ghosts."""
    pick, out, life = np.random.default_rng(6), [], []
    for i in range(1200):
        source = f"s{i % 4}"
        ghost = ghosts and pick.random() < (0.6 if i % 4 == 0 else 0.1)
        first = dt.datetime(2026, 1, 1) + dt.timedelta(days=int(pick.integers(0, 60)))
        out += [(f"k{i}", f"Co {i % 9}", "Data Analyst", None, source, None, None, None, "text", None if i % 5 else first, first, f"l{i}", f"n{i}"),
                (f"k{i}", "later", "later", None, f"later{ghost}", True, 1.0, None, None, first, first + dt.timedelta(1), "a", "a")]
        life.append((f"k{i}", ghost, i % 3 == 0))
    return (spark.createDataFrame(out, "posting_key string, company string, title string, location string, source string, remote boolean, salary_min double, salary_max double, "
                                       "description string, posted_at timestamp_ntz, ingested_at timestamp_ntz, listing_id string, snapshot_id string"),
            spark.createDataFrame(life, "posting_key string, ghost_suspected boolean, is_active boolean"))


def test_ghost_risk_learns_from_first_snapshots_only(spark):
    snapshots, lifecycle = made_up_postings(spark, ghosts=True)
    first = ghost_risk.first_sightings(snapshots)
    assert first.where("title = 'later'").count() == 0
    model, figures = ghost_risk.train_ghost_risk(first, lifecycle)
    held = model.predict(first).join(ghost_risk.outcomes(lifecycle), "posting_key").filter(learning.is_holdout()).collect()
    pairs = [(a.ghost_risk > b.ghost_risk) + (a.ghost_risk == b.ghost_risk) / 2 for a in held if a.label for b in held if not b.label]
    assert figures["pairs_in_order"] == pytest.approx(np.mean(pairs)) and 0.7 < figures["pairs_in_order"] < 0.95
    assert figures["holdout_ghosts"] == sum(r.label for r in held)


def test_ghost_risk_without_past_ghosts(spark):
    snapshots, lifecycle = made_up_postings(spark, ghosts=False)
    model, figures = ghost_risk.train_ghost_risk(ghost_risk.first_sightings(snapshots), lifecycle)
    found = model.predict(ghost_risk.first_sightings(snapshots)).collect()
    assert len(found) == 1200 and {r.ghost_risk for r in found} == {0.0} and figures["pairs_in_order"] is None
