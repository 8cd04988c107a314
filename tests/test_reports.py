"""Reports, latest rows and title rules on small made-up rows with ties, NULLs and shares that need rounding."""

import datetime as dt

from hirelens.operators import history, marts, reports, staging
from hirelens.operators.latest import latest_enrichment, latest_fit
from hirelens.sources import boards


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_match_reports_round_half_up_and_break_ties_by_name(spark):
    matches = spark.createDataFrame([("Beta", 70, "remote"), ("Acme", 71, "Remote"), ("Acme", None, None), ("Beta", 71, "hybrid"), (None, 50, "onsite"), ("Zeta", 10, None)],
                                    "company string, fit_score int, remote_type string")
    assert rows(reports.summary_kpis(matches)) == [(6, 3, 54.4, 33.3)]
    assert rows(reports.top_companies(matches, 3)) == [("Acme", 2, 71.0), ("Beta", 2, 71.0), ("Zeta", 1, 10.0)]


def test_skill_reports(spark):
    demand = spark.createDataFrame([("b", 8, 3, 1, 0), ("a", 8, 2, 0, 1), ("c", 9, 1, 0, 0), ("d", 3, 1, 1, 2)],
                                   "skill string, postings bigint, companies bigint, ae_postings bigint, de_postings bigint")
    assert rows(reports.top_skills(demand, 2)) == [("c", 9, 0, 0), ("a", 8, 0, 1)]
    assert rows(reports.skill_shares(demand)) == [("c", 9, 1, 0, 0, 0.0, 0.0), ("a", 8, 2, 0, 1, 0.0, 12.5), ("b", 8, 3, 1, 0, 12.5, 0.0), ("d", 3, 1, 1, 2, 33.3, 66.7)]
    assert rows(reports.role_skill_split(demand, 2)) == [("d", 1, 2), ("a", 0, 1)]


def test_trend_reports(spark):
    trends = spark.createDataFrame([(dt.date(2026, 1, 2), 8, 1, 0.125, 3, 2), (dt.date(2026, 1, 1), 2, 0, 0.0, 1, 1)],
                                   "snapshot_date date, active_postings bigint, remote_postings bigint, remote_share double, hiring_companies bigint, sources bigint")
    assert rows(reports.market_trend_report(trends)) == [(dt.date(2026, 1, 1), 2, 1, 0.0), (dt.date(2026, 1, 2), 8, 3, 12.5)]
    assert rows(reports.remote_trend_report(trends)) == [(dt.date(2026, 1, 1), 2, 0, 0.0, 1), (dt.date(2026, 1, 2), 8, 1, 12.5, 3)]
    assert reports.latest_market_snapshot(trends).first().snapshot_date == dt.date(2026, 1, 2)


def test_ghost_reports_tell_active_ghosts_from_closed_ones(spark):
    seen = dt.datetime(2026, 1, 1)
    data = [("a", True, True, 2, 10, "reposted 2 times"), ("b", True, True, 2, 11, "reposted 2 times"), ("c", False, True, 5, 1, "reposted 5 times"),
            ("d", True, True, 0, 60, "open 60 days"), ("e", True, False, 1, 1, None), ("f", True, True, 2, 11, "reposted 2 times")]
    mart = spark.createDataFrame([(k, k, k, k, seen, active, ghost, n, span, why, k) for k, active, ghost, n, span, why in data],
                                 "posting_key string, company string, title string, location string, first_seen timestamp_ntz, is_active boolean, "
                                 "ghost_suspected boolean, repost_count bigint, days_span int, ghost_reason string, url string")
    assert rows(reports.ghost_summary(mart)) == [(5, 4, 80.0, 1.4, 19.0)]
    assert rows(reports.ghost_reasons(mart)) == [("Reposted 2+ times", 4), ("Open 60+ days", 1)]
    assert [r.posting_key for r in reports.ghost_jobs_top(mart, 3).collect()] == ["b", "f", "a"]


def test_salary_reports_skip_buckets_without_pay(spark):
    benchmarks = spark.createDataFrame([("BI", "Remote", 8, 1, 101.0), ("BI", "Onsite", 3, 2, 100.0), ("Other", "Onsite", 2, 0, None)],
                                       "role_category string, remote_bucket string, n_postings bigint, n_with_salary bigint, median_salary double")
    assert [tuple(r)[:2] + tuple(r)[-1:] for r in reports.salary_detail(benchmarks).collect()] == [("BI", "Onsite", 67.0), ("BI", "Remote", 13.0), ("Other", "Onsite", 0.0)]
    assert rows(reports.role_salary_summary(benchmarks)) == [("BI", 11, 3, 101.0)]


def test_latest_rows_are_taken_whole_and_ties_repeat(spark):
    early, late = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)
    log = spark.createDataFrame([("a", ["x"], "senior", "remote", "BI", 3, early), ("a", None, None, None, None, None, late), ("b", ["y"], None, "hybrid", "BI", 1, late),
                                 ("b", ["y"], None, "hybrid", "Analyst", 1, late), (None, None, None, None, None, None, late)],
                                "posting_key string, skills array<string>, seniority string, remote_type string, role_category string, min_years_experience int, extracted_at timestamp_ntz")
    assert sorted((r.posting_key, r.skills, r.role_category) for r in latest_enrichment(log).collect()) == [("a", None, None), ("b", ["y"], "Analyst")]
    assert rows(reports.enrichment_profile(log, "remote_type")) == [("hybrid", 1), (None, 1)]
    fit = spark.createDataFrame([("a", 90, "strong", "", early), ("a", None, None, None, late), ("b", 10, "weak", "", late), ("b", 20, "weak", "", late)],
                                "posting_key string, fit_score int, verdict string, reason string, scored_at timestamp_ntz")
    assert sorted((r.posting_key, r.fit_score) for r in latest_fit(fit).collect()) == [("a", None), ("b", 20)]


def test_title_rules(spark):
    titles = ["Senior ANALYTICS Engineer", "Data Engineer / Data Analyst", "BI", "Head of BI ", "Lead BI Developer", "Chef", None]
    found = marts.classify_role(spark.createDataFrame([(str(i), t) for i, t in enumerate(titles)], "posting_key string, title string"))
    assert [r.role_category for r in found.orderBy("posting_key").collect()] == ["Analytics Engineer", "Data Engineer", "Other", "BI", "BI", "Other", "Other"]
    landed = spark.createDataFrame([("ats:lever", t) for t in titles] + [("adzuna", "Chef"), (None, "Cook")], "source string, title string")
    assert rows(staging.filter_relevant_titles(landed)) == [("ats:lever", t) for t in titles[:5]] + [("adzuna", "Chef"), (None, "Cook")]


def test_only_unscored_postings_of_target_roles_are_pending(spark):
    enriched = spark.createDataFrame([(k, role) for k, role in [("a", "BI"), ("b", "BI"), ("c", "Other"), ("d", None)]], "posting_key string, role_category string")
    for name in ("title", "company", "location", "remote_type", "salary_min", "salary_max", "skills", "description"):
        enriched = enriched.selectExpr("*", f"'' AS {name}")
    log = spark.createDataFrame([("b",), (None,)], "posting_key string")
    assert [r.posting_key for r in marts.pending_scoring(enriched, log).collect()] == ["a"]


def test_records_equal_lifecycles_joined_to_resolved_postings(spark):
    at = lambda d, h=0: dt.datetime(2026, 1, d, h)
    seen = [("k", "s:2", at(3)), ("k", "s:1", at(3)), ("k", "s:1", at(1)), ("k", "s:3", at(2, 5)), ("j", "s:9", at(1))]
    snapshots = spark.createDataFrame([(f"{i}", k, listing, f"title {i}", t) for i, (k, listing, t) in enumerate(seen)],
                                      "snapshot_id string, posting_key string, listing_id string, title string, ingested_at timestamp_ntz")
    found = history.posting_records(snapshots)
    resolved = snapshots.selectExpr("*", *[f"CAST(NULL AS string) AS {c}" for c in ("company", "location", "url", "source", "remote", "salary_min", "salary_max", "salary_currency", "posted_at")])
    expected = history.job_lifecycle(snapshots).join(history.resolve_postings(resolved).select("posting_key", "title"), "posting_key")
    assert sorted(rows(found.select(expected.columns))) == sorted(rows(expected))
    assert {r.posting_key: r.title for r in found.collect()} == {"k": "title 1", "j": "title 4"}


def test_remote_is_never_false_unless_a_board_says_so(spark):
    landed = spark.createDataFrame([("ats:ashby", "1", dt.datetime(2026, 1, 1), "x", "y", "", '{"isRemote": false}'), ("ats:lever", "2", dt.datetime(2026, 1, 1), "Analyst", "Remote, US", "", '{"categories": {"location": "Remote, US"}, "text": "Analyst"}'),
                                    ("ats:lever", "3", dt.datetime(2026, 1, 1), "Analyst", "Oslo", "", '{"categories": {"location": "Oslo"}, "text": "Analyst"}')],
                                   "source string, source_posting_id string, ingested_at timestamp_ntz, title string, location string, description string, raw_payload string")
    assert {r.source_posting_id: r[-1] for r in boards.infer_remote(landed).collect()} == {"1": False, "2": True, "3": None}
