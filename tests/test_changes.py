"""Listing versions, payload drift, pay premiums and lost messages on small made-up rows and against plain restatements."""

import datetime as dt
import math
import os

import numpy as np

from hirelens.operators import changes, pay_premium
from hirelens.plans import jobs
from hirelens.plans.models import PostingModels


def day(n, hour=0):
    return dt.datetime(2026, 1, n, hour)


def test_versions_end_where_a_value_changes_vanishes_or_returns(spark):
    titles = [("l", 3, "B"), ("l", 1, "A"), ("l", 2, "A"), ("l", 4, None), ("l", 5, "B"), ("l", 6, "B"), ("m", 2, None), ("None", 1, "A")]
    rows = [(f"s{i}", "k", listing, listing, "c", title, None, "u", "d", None, 1.0, 2.0, day(n)) for i, (listing, n, title) in enumerate(titles)]
    snapshots = spark.createDataFrame(rows, "snapshot_id string, posting_key string, listing_id string, source_posting_id string, company string, title string, "
                                            "location string, url string, description string, remote boolean, salary_min double, salary_max double, ingested_at timestamp_ntz")
    found = changes.listing_changes(snapshots).orderBy("listing_id", "version").collect()
    assert [(r.listing_id, r.version, r.valid_from, r.valid_to, r.n_snapshots, r.changed, r.title) for r in found] == [
        ("l", 1, day(1), day(3), 2, [], "A"), ("l", 2, day(3), day(4), 1, ["title"], "B"), ("l", 3, day(4), day(5), 1, ["title"], None),
        ("l", 4, day(5), None, 2, ["title"], "B"), ("m", 1, day(2), None, 1, [], None)]


def test_payload_drift_reports_new_gone_and_retyped_fields(spark):
    payloads = [("a", 1, '{"id": 1, "tags": [{"x": "1"}, {"x": 2}], "old": true}'), ("a", 1, '{"id": 2, "tags": [], "old": null}'),
                ("a", 8, '{"id": "3", "half \\ud800": 1e999}'), ("a", 8, "cut {"), ("a", 7, "[NaN]"), ("b", 1, "null"), ("b", 1, "7")]
    landed = spark.createDataFrame([(s, day(n), p) for s, n, p in payloads], "source string, ingested_at timestamp_ntz, raw_payload string")
    found = {tuple(r)[:3]: tuple(r)[3:] for r in changes.payload_drift(landed).collect()}
    assert found == {
        ("a", "$", "object"): (day(1), day(8), 1.0, 1 / 3, None), ("a", "$", "unreadable"): (day(7), day(8), 0.0, 2 / 3, "new"),
        ("a", "$.id", "number"): (day(1), day(1), 1.0, 0.0, "gone"), ("a", "$.id", "string"): (day(8), day(8), 0.0, 1 / 3, "new"),
        ("a", "$.tags", "array"): (day(1), day(1), 1.0, 0.0, "gone"), ("a", "$.tags[]", "object"): (day(1), day(1), 0.5, 0.0, "gone"),
        ("a", "$.tags[].x", "string"): (day(1), day(1), 0.5, 0.0, "gone"), ("a", "$.tags[].x", "number"): (day(1), day(1), 0.5, 0.0, "gone"),
        ("a", "$.old", "boolean"): (day(1), day(1), 0.5, 0.0, "gone"), ("a", "$.half ?", "number"): (day(8), day(8), 0.0, 1 / 3, "new"),
        ("b", "$", "number"): (day(1), day(1), None, 0.5, None)}
    assert changes.payload_drift(landed.limit(0)).collect() == []


def least_squares(rows):
    """Premiums from the normal equations, solved directly."""
    names = sorted({f for _, factors in rows for f in factors})
    x = np.array([[1.0, *(n in factors for n in names)] for _, factors in rows])
    penalty = np.eye(len(names) + 1)
    penalty[0, 0] = 0
    effects = np.linalg.solve(x.T @ x + penalty, x.T @ np.array([pay for pay, _ in rows]))[1:]
    return {n[6:]: 100 * math.expm1(e) for n, e in zip(names, effects) if n.startswith("skill:")}


def test_premiums_solve_the_normal_equations(spark, data_root):
    m = PostingModels(spark, os.path.join(data_root, "sf0.01"))
    listings = pay_premium.listing_factors(m.sightings, m.enrichment_log, m.aliases).persist()
    rows = [(r.log_pay, set(r.factors)) for r in listings.collect()]
    found = {r.skill: r for r in pay_premium.skill_pay_premium(listings).collect()}
    expected = least_squares(rows)
    assert len(expected) > 10 and found.keys() == expected.keys()
    assert all(abs(found[s].premium_pct - p) < 1e-6 for s, p in expected.items())
    assert all(found[s].n_listings == sum(f"skill:{s}" in f for _, f in rows) for s in expected)
    alike = spark.createDataFrame([(11.0, ["skill:a", "role:x"]), (11.0, ["role:x"])], "log_pay double, factors array<string>")
    assert [tuple(r) for r in pay_premium.skill_pay_premium(alike).collect()] == [("a", 1, 0.0)]
    assert pay_premium.skill_pay_premium(alike.limit(0)).collect() == []


def test_newest_snapshot_and_all_extractions_of_the_latest_time_count(spark):
    snapshots = spark.createDataFrame(
        [("1", "k", "l", "7", "Data Engineer", True, 100_000.0, None, day(2)), ("2", "k", "l", "7", "Data Engineer", None, 50_000.0, None, day(1)),
         ("3", "k", "n", "None", "Data Engineer", None, 90_000.0, None, day(1)), ("4", "other", "o", "8", "Chef", None, 90_000.0, None, day(1))],
        "snapshot_id string, posting_key string, listing_id string, source_posting_id string, title string, remote boolean, salary_min double, salary_max double, ingested_at timestamp_ntz")
    log = spark.createDataFrame([("k", ["SQL"], day(3)), ("k", ["postgres", "SQL"], day(3)), ("k", ["Go"], day(2))], "posting_key string, skills array<string>, extracted_at timestamp_ntz")
    aliases = spark.createDataFrame([("Postgres", "PostgreSQL")], "alias string, canonical string")
    (found,) = pay_premium.listing_factors(snapshots, log, aliases).collect()
    assert (found.log_pay, sorted(found.factors)) == (math.log(100_000), ["remote", "role:Data Engineer", "skill:PostgreSQL", "skill:SQL"])


def test_recovered_messages_are_not_found_again(spark, data_root, tmp_path):
    folder, recovered = os.path.join(data_root, "sf0.01"), str(tmp_path / "recovered")
    first = jobs.recover_lost_messages(spark, folder, recovered)
    assert first.count() == spark.read.parquet(recovered).count() > 0
    assert jobs.recover_lost_messages(spark, folder, recovered).count() == 0
