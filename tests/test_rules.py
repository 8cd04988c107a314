"""Hand-built edge cases for the key, time, rounding and model rules."""

import datetime as dt

from pyspark.sql import functions as F

from hirelens.functions import numeric, text, times
from hirelens.operators import extraction, history, marts, reports, skills, staging

LANDED_COLS = ["source", "source_posting_id", "company", "title", "location", "url", "description", "remote",
               "salary_min", "salary_max", "salary_currency", "posted_at", "ingested_at", "raw_payload"]
LANDED_DDL = ("source string, source_posting_id string, company string, title string, location string, url string, "
              "description string, remote boolean, salary_min double, salary_max double, salary_currency string, "
              "posted_at string, ingested_at timestamp_ntz, raw_payload string")


def ts(s):
    return dt.datetime.fromisoformat(s)


def landed(spark, rows):
    """Landed rows made up for the tests; unspecified columns default to NULL."""
    full = []
    for r in rows:
        base = dict.fromkeys(LANDED_COLS)
        base.update({"source": "adzuna", "source_posting_id": "1", "raw_payload": "{}"})
        base.update(r)
        full.append(tuple(base[c] for c in LANDED_COLS))
    return spark.createDataFrame(full, LANDED_DDL)


def test_posting_keys_follow_the_normalization_rules(spark):
    cases = [
        ("Department of Energy - Agency Wide", "Management and Program Analyst", "Washington, District of Columbia",
         "department-of-energy-agency-wide|management-and-program-analyst|washington-district-of-columbia"),
        ("Wellington Management", "Product Reporting Analyst", "Boston, Suffolk County",
         "wellington-management|product-reporting-analyst|boston-suffolk-county"),
        ("Acme, Inc.", "Sr. Analytics Engineer II (Remote)", "Remote - US", "acme|analytics-engineer|remote"),
        ("The Acme Company", "Senior Analytics Engineer", "remote", "acme|analytics-engineer|remote"),
        ("Costco", "Contract Specialist (Senior)", "Kelly AFB, Texas", "costco|specialist|kelly-afb-texas"),
        ("Café Co.", "Full-Time Data Engineer IV", "", "caf|data-engineer|"),
        ("The Company, Inc.", "Senior Lead", "US", "||us"),
        ("éco Co", "Part Time Staff Analyst", None, "co|analyst|"),
        (None, None, None, "||"),
    ]
    df = spark.createDataFrame([c[:3] for c in cases], "company string, title string, location string")
    got = staging.with_keys(df.withColumn("source", F.lit("x")).withColumn("source_posting_id", F.lit("y")))
    assert [r.posting_key for r in got.collect()] == [c[3] for c in cases]


def test_noise_words_go_wherever_they_stand(spark):
    df = spark.createDataFrame([("Senior Lead II",), ("iii iv v analyst",), ("Leader",), ("Ｓｅｎｉｏｒ Analyst",)], "t string")
    got = [r[0] for r in df.select(text.title_norm("t")).collect()]
    assert got == ["", "analyst", "leader", "analyst"]


def test_location_bucket(spark):
    df = spark.createDataFrame([("Anywhere in the U.S. (Remote)",), ("Washington, DC",), ("",), (None,), ("  REMOTE ",)], "l string")
    assert [r[0] for r in df.select(text.location_norm("l")).collect()] == ["remote", "washington-dc", "", "", "remote"]


def test_iso_text_to_utc(spark):
    df = spark.createDataFrame([("2026-01-19T11:26:46-05:00",), ("2026-01-11T00:00:00.0000",), ("2026-02-20T20:01:11.000+00:00",),
                                ("2026-01-07T08:16:56Z",), ("not a time",), (None,), ("2026-01-01T00:30:00+0130",)], "s string")
    got = [r[0] for r in df.select(times.iso_to_utc("s")).collect()]
    assert got == [ts("2026-01-19 16:26:46"), ts("2026-01-11 00:00:00"), ts("2026-02-20 20:01:11"),
                   ts("2026-01-07 08:16:56"), None, None, ts("2025-12-31 23:00:00")]


def test_epoch_millis_keep_milliseconds(spark):
    got = spark.range(1).select(times.epoch_millis_to_utc(F.lit(1780000000123))).first()[0]
    assert got == ts("2026-05-28 20:26:40.123")


def test_stamp_text_is_millisecond_text(spark):
    df = spark.createDataFrame([(ts("2026-01-01 04:00:11.494"),), (ts("2026-01-01 04:00:00"),), (ts("2026-01-01 04:00:00.123456"),)],
                               "t timestamp_ntz")
    assert [r[0] for r in df.select(times.stamp_text("t")).collect()] == [
        "2026-01-01 04:00:11.494", "2026-01-01 04:00:00.000", "2026-01-01 04:00:00.123"]


def test_half_up_ratios(spark):
    df = spark.createDataFrame([(57, 200), (1, 8), (0, 5), (3, 0), (-1, 8)], "n long, d long")
    got = [tuple(r) for r in df.select(numeric.ratio_half_up(F.col("n"), F.col("d"), 2),
                                       numeric.pct_half_up(F.col("n"), F.col("d"), 1)).collect()]
    assert got == [(0.29, 28.5), (0.13, 12.5), (0.0, 0.0), (None, None), (-0.13, -12.5)]


def test_repeats_collapse_and_newest_snapshot_wins_whole(spark):
    rows = [
        {"company": "Acme", "title": "Data Engineer", "location": "Austin", "source_posting_id": "1",
         "salary_min": 100000.0, "ingested_at": ts("2026-01-01 00:00:00")},
        {"company": "Acme", "title": "Data Engineer", "location": "Austin", "source_posting_id": "1",
         "salary_min": 100000.0, "ingested_at": ts("2026-01-01 00:00:00")},
        {"company": "Acme", "title": "Data Engineer", "location": "Austin", "source_posting_id": "2",
         "ingested_at": ts("2026-01-02 00:00:00")},
        {"company": "", "title": "Data Engineer", "location": "Austin", "ingested_at": ts("2026-01-02 00:00:00")},
    ]
    staged = staging.stage_postings(landed(spark, rows))
    snaps = history.build_snapshots(staged)
    assert snaps.count() == 2
    resolved = history.resolve_postings(snaps).collect()
    assert len(resolved) == 1 and resolved[0].salary_min is None
    assert resolved[0].last_snapshot_at == ts("2026-01-02 00:00:00")


def _snapshots(spark, rows):
    return spark.createDataFrame(rows, "posting_key string, listing_id string, ingested_at timestamp_ntz, "
                                       "remote boolean, company string, source string")


def test_lifecycle_bounds(spark):
    snaps = _snapshots(spark, [
        ("a", "l1", ts("2026-03-01 23:59:00"), None, "A", "adzuna"),
        ("a", "l1", ts("2026-03-02 00:01:00"), None, "A", "adzuna"),
        ("b", "l2", ts("2026-03-01 12:01:00"), None, "B", "adzuna"),   # exactly 36 hours before the newest
        ("c", "l3", ts("2026-03-01 12:00:59"), None, "C", "adzuna"),   # one second earlier
        ("d", "l4", ts("2026-03-03 00:01:00"), None, "D", "adzuna"),
    ])
    got = {r.posting_key: r for r in history.job_lifecycle(snaps, as_of="2026-03-10").collect()}
    assert got["a"].days_span == 1 and got["a"].repost_count == 0
    assert got["b"].is_active and not got["c"].is_active
    assert got["a"].days_since_first_seen == 9


def test_ghost_rules(spark):
    life = spark.createDataFrame([
        ("p1", 2, 70, True), ("p2", 1, 60, True), ("p3", 1, 59, True), ("p4", 0, 70, False), ("p5", 2, 3, False),
    ], "posting_key string, repost_count long, days_span int, is_active boolean")
    got = {r.posting_key: (r.ghost_suspected, r.ghost_reason) for r in history.flag_ghosts(life).collect()}
    assert got == {"p1": (True, "reposted 2 times"), "p2": (True, "open 60 days"), "p3": (False, None),
                   "p4": (False, None), "p5": (True, "reposted 2 times")}


def test_market_day_counts_remote_and_non_remote_once_each(spark):
    snaps = _snapshots(spark, [
        ("a", "l1", ts("2026-03-01 01:00:00"), True, "A", "adzuna"),
        ("a", "l2", ts("2026-03-01 05:00:00"), None, "A ", "usajobs"),
        ("b", "l3", ts("2026-03-01 05:00:00"), False, None, "usajobs"),
    ])
    r = marts.market_trends(snaps).collect()
    assert len(r) == 1
    assert (r[0].active_postings, r[0].remote_postings, r[0].remote_share, r[0].hiring_companies, r[0].sources) == (
        2, 1, 0.5, 2, 2)


def test_salary_midpoint_and_empty_group(spark):
    resolved = spark.createDataFrame([
        ("k1", "Senior BI Analyst", True, 100000.0, 140000.0), ("k2", "BI Analyst", None, None, 90000.0),
        ("k3", "Data Analyst", None, 1.0, 1.0), ("k4", "Data Analyst", None, 20000.0, None),
        ("k5", "Recruiter", None, None, None),
    ], "posting_key string, title string, remote boolean, salary_min double, salary_max double")
    mids = {r.posting_key: r.salary_mid for r in marts.salary_midpoint(resolved).collect()}
    assert mids == {"k1": 120000.0, "k2": 90000.0, "k3": None, "k4": 20000.0, "k5": None}
    bench = {(r.role_category, r.remote_bucket): r for r in marts.salary_benchmarks(resolved).collect()}
    assert bench[("BI", "Remote")].median_salary == 120000.0
    other = bench[("Other", "Onsite/Hybrid/Unknown")]
    assert other.n_postings == 2 and other.n_with_salary == 1
    da = bench[("Data Analyst", "Onsite/Hybrid/Unknown")]
    assert da.n_with_salary == 1 and da.median_salary == 20000.0


def test_enrichment_overlay_keeps_extracted_unknown(spark):
    resolved = spark.createDataFrame([("k1", True), ("k2", True), ("k3", None)], "posting_key string, remote boolean")
    for c in ["company", "title", "location", "url", "source", "description"]:
        resolved = resolved.withColumn(c, F.lit(None).cast("string"))
    resolved = (resolved.withColumn("salary_min", F.lit(None).cast("double"))
                .withColumn("salary_max", F.lit(None).cast("double"))
                .withColumn("posted_at", F.lit(None).cast("timestamp_ntz")))
    latest = spark.createDataFrame([("k2", None, None, "unknown", None, None, ts("2026-01-01 00:00:00"))],
                                   "posting_key string, skills array<string>, seniority string, remote_type string, "
                                   "role_category string, min_years_experience int, extracted_at timestamp_ntz")
    got = {r.posting_key: (r.remote_type, r.is_enriched) for r in marts.enrich_postings(resolved, latest).collect()}
    assert got == {"k1": ("remote", False), "k2": ("unknown", True), "k3": ("unknown", False)}


def test_skills_trim_fold_and_deduplicate(spark):
    latest = spark.createDataFrame([("k", ["Apache Spark", " Spark ", "", "dbt", "DBT", None, "postgres", "Postgres"]),
                                    ("n", None)], "posting_key string, skills array<string>")
    aliases = spark.createDataFrame([("Apache Spark", "Spark"), ("Postgres", "PostgreSQL"), ("postgres", "PostgreSQL")],
                                    "alias string, canonical string")
    exploded = [r.skill for r in skills.explode_skills(latest).collect()]
    assert exploded == ["Apache Spark", "Spark", "dbt", "DBT", "postgres", "Postgres"]
    assert skills.canonicalize_skills(skills.explode_skills(latest), aliases).count() == 6
    got = sorted(r.skill for r in skills.job_skills(latest, aliases).collect())
    assert got == ["DBT", "PostgreSQL", "Spark", "dbt"]


def test_report_figures_on_empty_input(spark):
    empty = spark.createDataFrame([], "is_active boolean, ghost_suspected boolean, repost_count long, days_span int")
    r = reports.ghost_summary(empty).collect()
    assert len(r) == 1 and r[0].total_active == 0 and r[0].ghost_pct is None and r[0].ghost_count is None
    m = spark.createDataFrame([], "company string, fit_score int, remote_type string")
    k = reports.summary_kpis(m).collect()
    assert len(k) == 1 and k[0].active_postings == 0 and k[0].avg_fit_score is None and k[0].remote_pct is None


def test_skills_are_found_by_any_spelling_in_a_large_alias_table(spark):
    aliases = spark.range(250_000).select(F.concat(F.lit("tool"), "id").alias("alias"), F.concat(F.lit("Tool "), "id").alias("canonical"))
    more = spark.createDataFrame([("Google Big Query", "BigQuery"), ("C++", "C++"), ("k8s", "Kubernetes"), (None, "x"), ("y", None), ("..", "dots")], "alias string, canonical string")
    texts = ["We use PowerBI, power-bi and Power BI.", "google big\nquery; c++ not C; K8S,TOOL249999!", "sql server and MySQL, Node.js; scala2", "excellent rusty tools", "", None]
    rows = spark.createDataFrame([(str(i), "Analyst", None, None, t) for i, t in enumerate(texts)], "posting_key string, title string, company string, location string, description string")
    found = {r.posting_key: r.skills for r in extraction.RuleExtractor(aliases.union(more)).extract(rows).collect()}
    assert found == {"0": ["Power BI"], "1": ["BigQuery", "C++", "Kubernetes", "Tool 249999"], "2": ["MySQL", "Node.js", "SQL", "SQL Server"], "3": [], "4": [], "5": []}


def test_results_do_not_depend_on_the_session_time_zone(spark):
    rows = [{"company": "Acme", "title": "Data Engineer", "location": "Austin", "source_posting_id": str(i),
             "posted_at": "2026-03-08T02:30:00-05:00", "ingested_at": ts("2026-03-08 02:30:00.250")} for i in range(3)]
    before = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for zone in ["UTC", "America/New_York", "Asia/Kolkata"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            snaps = history.build_snapshots(staging.stage_postings(landed(spark, rows)))
            results.append((sorted((r.snapshot_id, r.posted_at) for r in snaps.collect()),
                            [tuple(r) for r in marts.market_trends(snaps).collect()],
                            spark.range(1).select(times.to_iso_utc(F.lit("2026-03-08 02:30:00").cast("timestamp_ntz"))).first()[0]))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    for other in results[1:]:
        assert other[0] == results[0][0]
        assert other[1] == results[0][1]
        assert other[2] == results[0][2]
    assert results[0][0][0][1] == ts("2026-03-08 07:30:00")
    assert results[0][2] == "2026-03-08T02:30:00.000000+00:00"
