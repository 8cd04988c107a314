"""Inputs that must not pass as readable, whole-text rules, and the repost reports on made-up rows."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from hirelens.functions.text import strict_json
from hirelens.functions.times import iso_to_utc
from hirelens.operators.extraction import RuleExtractor
from hirelens.operators.history import reappearance_gaps
from hirelens.operators.reports import ghost_rate_by_company
from hirelens.operators.scoring import RuleScorer
from hirelens.operators.skills import explode_skills
from hirelens.plans.models import write_snapshots
from hirelens.sources.messages import landed_rows, read_messages, rejected_messages
from hirelens.streaming.snapshots import read_table_or_none


def test_only_single_json_values_are_readable(spark):
    texts = ['{"a": 1}', '[{"a": 1}]', '{"a": 1} <html>502', '{"a": 1}, {"a": 2}', "{'a': 1}", '{"a": ', "", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    found = [r[0] for r in rows.orderBy("i").select(strict_json("t")).collect()]
    assert found == texts[:2] + [None] * 6


def test_mistyped_fields_are_null_and_odd_values_are_rejected(spark):
    values = ['{"title": 5, "company": {"b": 1}, "remote": "true", "salary_min": "9", "salary_max": 9.5, "location": "x", "posted_at": null, "raw_payload": {"z": 1, "a": [1.50]}}',
              ' {"title": "t", "remote": false, "salary_min": 100000, "ingested_at": 7}', '{"title": "t"} {', '{"title": "t"}] <html>', '["t"]', '{"title": ', "", None]
    rows = spark.createDataFrame([(i, 0, "k", v, None) for i, v in enumerate(values)], "offset long, partition int, key string, value string, timestamp timestamp_ntz")
    read = read_messages(rows)
    landed = {r.offset: {k: v for k, v in r.asDict().items() if v is not None} for r in landed_rows(read).collect()}
    assert landed == {0: {"offset": 0, "partition": 0, "salary_max": 9.5, "location": "x", "raw_payload": landed[0]["raw_payload"]},
                      1: {"offset": 1, "partition": 0, "title": "t", "remote": False, "salary_min": 100000.0}}
    assert json.loads(landed[0]["raw_payload"]) == {"z": 1, "a": [1.5]}
    assert {r.offset: r.reason for r in rejected_messages(read).collect()} == {**dict.fromkeys(range(2, 7), "not a JSON object"), 7: "null value"}


def test_offsets_and_unknown_zones(spark):
    cases = {"2026-01-01T10:00:00+05": 5, "2026-01-01T10:00:00+05:00": 5, "2026-01-01T10:00:00Z": 10, "2026-01-01 10:00:00": 10,
             "2026-01-01T10:00:00 EST": None, "2026-01-01T10:00:00Zulu": None}
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(cases)], "i int, t string")
    assert [r[0] and r[0].hour for r in rows.orderBy("i").select(iso_to_utc("t")).collect()] == list(cases.values())


def test_offline_rules_read_whole_descriptions(spark):
    text = "x " * 9000 + "Snowflake on-site travel"
    row = spark.createDataFrame([("k", "Analyst", "Acme", "Oslo", text, [], "mid", "Data Analyst", "unknown", None, None)],
                                "posting_key string, title string, company string, location string, description string, skills array<string>, "
                                "seniority string, role_category string, remote_type string, salary_min double, salary_max double")
    assert RuleExtractor(max_chars=None).extract(row).first().skills == ["Snowflake"]
    assert RuleExtractor().extract(row).first().skills == []
    profile = {"dealbreakers": ["travel"]}
    assert "dealbreaker" in RuleScorer(profile, max_chars=None).extract(row).first().reason
    assert "dealbreaker" not in RuleScorer(profile).extract(row).first().reason


def test_rules_do_not_take_other_terms_for_skills_or_ages_for_experience(spark):
    made_up = [("a", "Director of R&D", "Must be 18 years of age. Go to market."), ("b", "Developer", "R, Go and SQL. 18 years old or more, 3+ years of work.")]
    rows = spark.createDataFrame([(k, t, None, None, d) for k, t, d in made_up], "posting_key string, title string, company string, location string, description string")
    found = {r.posting_key: (sorted(r.skills), r.min_years_experience) for r in RuleExtractor().extract(rows).collect()}
    assert found == {"a": ([], None), "b": (["Go", "R", "SQL"], 3)}


def test_skills_lose_all_outer_white_space(spark):
    rows = spark.createDataFrame([("k", ["\tSQL\n", " \t ", None])], "posting_key string, skills array<string>")
    assert [r.skill for r in explode_skills(rows).collect()] == ["SQL"]


def test_a_rebuild_replaces_old_days_and_faults_are_raised(spark, tmp_path):
    path = str(tmp_path / "snapshots")
    assert read_table_or_none(spark, path) is None
    days = spark.createDataFrame([(str(d), dt.datetime(2026, 1, d)) for d in (1, 2, 3)], "snapshot_id string, ingested_at timestamp_ntz")
    write_snapshots(days, path)
    write_snapshots(days.where("snapshot_id = '2'"), path)
    assert read_table_or_none(spark, path).count() == 1
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken" / "part-0.parquet").write_text("no parquet")
    with pytest.raises(Exception):
        read_table_or_none(spark, str(tmp_path / "broken")).count()


def test_gaps_tell_reposts_from_missing_polls(spark):
    at = lambda day, hour=0: dt.datetime(2026, 1, day, hour)
    rows = [("k", "a:1", "a", at(1)), ("k", "a:1", "a", at(4)), ("k", "a:1", "a", at(5)), ("k", "a:2", "a", at(2)), ("j", "b:1", "b", at(1)), ("j", "b:1", "b", at(9))]
    found = reappearance_gaps(spark.createDataFrame(rows, "posting_key string, listing_id string, source string, ingested_at timestamp_ntz"))
    assert sorted((r.listing_id, r.seen_again.day, r.gap_hours, r.missed_polls, r.reappeared) for r in found.collect()) == [
        ("a:1", 4, 72.0, 1, True), ("a:1", 5, 24.0, 0, False), ("b:1", 9, 192.0, 0, False)]


def test_ghost_rate_adds_up_by_employer(spark):
    rows = [("acme|x|y", True, True, 4), ("acme|z|y", True, False, 0), ("acme|w|y", False, True, 5), ("beta|x|y", True, False, 1)]
    mart = spark.createDataFrame(rows, "posting_key string, is_active boolean, ghost_suspected boolean, repost_count long")
    assert [tuple(r) for r in ghost_rate_by_company(mart).orderBy("company_norm").collect()] == [("acme", 2, 1, 50.0, 1, 4), ("beta", 1, 0, 0.0, 1, 1)]
    assert ghost_rate_by_company(mart.where(F.lit(False))).collect() == []
