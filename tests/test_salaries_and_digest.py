"""Pay read from page text and the daily digest, on made-up texts, listings and scores."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hirelens.operators.digest import daily_match_digest
from hirelens.operators.text_salaries import fill_text_salaries, stated_pay_range

TEXTS = {
    "Comp $120-150k.": (120000, 150000), "Range: $95k–$130K plus equity": (95000, 130000), "$150,000 - $120,000 high to low": (120000, 150000),
    "Pay band $101,500 – $133,250.": (101500, 133250), "$120,000.50 — $150,000.75 annually": (120000.5, 150000.75), "BETWEEN $90000 TO $110000": (90000, 110000),
    "Signing bonus of $1,500 - $3,000. Then $80,000 to 95,000": (80000, 95000), "$42.50 - $55 per hour": None, "Up to $150,000.": None, "€90,000 – €110,000 gross": None,
    "$500 - $90,000 - $120,000": (90000, 120000), "$900 - 120k": (120000, 900000), "$1500 - 120k": None, "$20,000-$1,000,000": (20000, 1000000), "$19,999-$100,000; $30000-1000001": None,
    "$120k\n-\t$140k": (120000, 140000), "": None, None: None, "We manage $3 - 5 million; $120,000 and $130,000": None,
}


def test_pay_ranges_in_text(spark):
    rows = spark.createDataFrame([(t,) for t in TEXTS], "t string").select("t", stated_pay_range("t").alias("pay")).collect()
    assert {r.t: r.pay and tuple(r.pay) for r in rows} == TEXTS


def test_board_salaries_stay_and_gaps_are_filled(spark):
    at = lambda day: dt.datetime(2026, 1, day)
    snapshots = spark.createDataFrame([
        ("a", "k1", 1.0, None, at(2), "s1"), ("a", "k0", None, None, at(1), "s0"), ("b", "k2", None, None, at(1), "s2"), ("b", "k2", 5.0, 6.0, at(0 + 1) - dt.timedelta(1), "s3"),
        ("c", "k3", None, None, at(1), "s4"), ("d", "k4", None, None, at(1), "s5")],
        "listing_id string, posting_key string, salary_min double, salary_max double, ingested_at timestamp_ntz, snapshot_id string")
    pages = spark.createDataFrame([(i, "pay $100k - $120k") for i in ("a", "b", "unlisted")] + [("c", "none")], "listing_id string, page_text string")
    found = fill_text_salaries(snapshots, pages).orderBy("listing_id").collect()
    assert [tuple(r) for r in found] == [("a", "k1", 1.0, None, "board"), ("b", "k2", 100000.0, 120000.0, "text"), ("c", "k3", None, None, None), ("d", "k4", None, None, None)]


@pytest.fixture
def seen(spark):
    """Postings by the only time they were seen; the digest day is 10 January."""
    times = {"noon": (9, 12, 0), "before_noon": (9, 11, 59), "midnight": (11, 0, 0), "late": (10, 23, 59), "start": (10, 0, 0), "tie": (10, 5, 0), "unscored": (10, 5, 0)}
    rows = [(k, f"Co {k}", "T", "u", dt.datetime(2026, 1, *t), "l", f"s{k}") for k, t in times.items()]
    rows += [("late", "Old name", "T", "u", dt.datetime(2026, 1, 2), "l", "older"), ("late", "Second listing", "T", "u", dt.datetime(2026, 1, 10, 23, 59), "m", "a")]
    return spark.createDataFrame(rows, "posting_key string, company string, title string, url string, ingested_at timestamp_ntz, listing_id string, snapshot_id string")


def test_digest_holds_open_postings_once_with_their_score_of_the_day(spark, seen):
    def log(key, score, day, hour=9, profile=2):
        return profile, key, score, dt.datetime(2026, 1, day, hour)

    rows = [log("noon", 50, 10), log("before_noon", 99, 10), log("midnight", 99, 10), log("late", 10, 10), log("late", 70, 10, 20), log("late", 60, 10, 20), log("late", None, 10, 20),
            log("late", 95, 12), log("start", 120, 10, 23), log("tie", 70, 10), log("unscored", None, 10), log("gone", 90, 10), log("late", 1, 10, profile=9), log("tie", 5, 10, profile=3)]
    profiles = spark.createDataFrame([(2,), (3,), (3,), (4,)], "profile_id long")
    found = daily_match_digest(seen, spark.createDataFrame(rows, "profile_id long, posting_key string, fit_score int, scored_at timestamp_ntz"), profiles)
    assert found.select(F.countDistinct("digest_date")).first()[0] == 1
    got = sorted((r.profile_id, r.fit_rank, r.posting_key, r.fit_score, r.company) for r in found.collect())
    assert got == [(2, 1, "start", 120, "Co start"), (2, 2, "late", 70, "Co late"), (2, 2, "tie", 70, "Co tie"), (2, 4, "noon", 50, "Co noon"), (2, 5, "unscored", None, "Co unscored"),
                   (3, 1, "tie", 5, "Co tie")]
