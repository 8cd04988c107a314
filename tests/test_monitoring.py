"""Trends, source volume and closing times, and the audits, on small made-up rows."""

import datetime as dt

from hirelens.operators import monitoring, quality


def test_skill_shares_count_each_posting_once_a_day(spark):
    at = lambda day, hour: dt.datetime(2026, 1, day, hour)
    seen = spark.createDataFrame([("a", "Acme", at(1, 0)), ("a", "Acme", at(1, 4)), ("b", None, at(1, 0)), ("c", "Beta", at(1, 0)), ("a", "Acme", at(2, 0)), ("x", "X", at(2, 0))],
                                 "posting_key string, company string, ingested_at timestamp_ntz")
    latest = spark.createDataFrame([("a", "Data Engineer"), ("b", None), ("c", "Analytics Engineer")], "posting_key string, role_category string")
    skills = spark.createDataFrame([("a", "SQL"), ("b", "SQL"), ("a", "dbt")], "posting_key string, skill string")
    found = monitoring.skill_demand_trend(seen, latest, skills).collect()
    assert sorted((r.snapshot_date.day, *tuple(r)[1:]) for r in found) == [
        (1, "SQL", 2, 1, 0, 1, 0.667), (1, "dbt", 1, 1, 0, 1, 0.333), (2, "SQL", 1, 1, 0, 1, 1.0), (2, "dbt", 1, 1, 0, 1, 1.0)]


def test_source_volume_reports_silence_and_outliers(spark):
    start = dt.datetime(2026, 1, 1)
    sizes = {"steady": [3, 4, 3, 4, 3, 30], "gone": [2, 2, 2, 2, 0, 1]}
    rows = [(source, f"{i}", start + dt.timedelta(hours=4 * w, minutes=7)) for source, counts in sizes.items()
            for w, n in enumerate(counts) for i in [*range(n), *range(n)]]
    landed = spark.createDataFrame(rows, "source string, source_posting_id string, ingested_at timestamp_ntz")
    found = {(r.source, r.window_start): r for r in monitoring.source_volume(landed, history=4).collect()}
    last = [[found[source, start + dt.timedelta(hours=4 * w)] for w in range(6)] for source in sizes]
    assert [[r.listings for r in rows] for rows in last] == list(sizes.values())
    assert [[r.alert for r in rows] for rows in last] == [[None] * 5 + ["high"], [None] * 4 + ["silent", None]]
    assert [r.expected for r in last[0]] == [None] * 4 + [3.5, 3.5]
    assert monitoring.source_volume(landed.limit(0)).collect() == []


def test_extraction_quality_counts_unscored_and_unskilled_postings_fairly(spark):
    enriched = spark.createDataFrame([("a", "s", True, "unknown", "1234"), ("b", "s", True, "remote", None), ("c", "s", False, "unknown", "12"), ("d", "t", False, "unknown", None)],
                                     "posting_key string, source string, is_enriched boolean, remote_type string, description string")
    skills = spark.createDataFrame([("a", "SQL"), ("a", "dbt"), ("a", "Go"), ("z", "SQL")], "posting_key string, skill string")
    fit = spark.createDataFrame([("b", 70), ("c", 10)], "posting_key string, fit_score int")
    found = monitoring.extraction_quality_by_source(enriched, skills, fit).orderBy("source").collect()
    assert [tuple(r) for r in found] == [("s", 3, 2, 1.5, 0.5, 70.0, 2.0), ("t", 1, 0, None, None, None, 0.0)]


def test_open_postings_stay_at_risk_until_their_last_day(spark):
    rows = [("c|analyst|x", 1, False), ("c|analyst|y", 2, True), ("d|analyst|x", 3, False), ("e|analyst|x", 3, True), ("c|engineer|x", 5, True), ("c|chef|x", 4, False)]
    life = spark.createDataFrame(rows, "posting_key string, days_span int, is_active boolean")
    found = monitoring.time_to_close_curves(life).orderBy("title_norm", "days_open").collect()
    assert [tuple(r) for r in found] == [("analyst", 1, 4, 1, 0.75), ("analyst", 3, 2, 1, 0.375), ("chef", 4, 1, 1, 0.0)]


def test_audits_report_planted_nulls_and_duplicates(spark):
    models = {"m": spark.createDataFrame([("a", 1), ("a", None), ("a", 2), (None, None), (None, 3), ("b", 4)], "k string, v int")}
    assert [tuple(r) for r in quality.audit_not_null(models, {"m": ["k", "v"]}).collect()] == [("m", "k", 2, False), ("m", "v", 2, False)]
    assert [tuple(r) for r in quality.audit_unique(models, {"m": "k"}).collect()] == [("m", "k", "a", 3)]
    assert quality.audit_unique({"m": models["m"].limit(0)}, {"m": "k"}).collect() == []
