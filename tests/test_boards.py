"""Board responses to canonical postings, built from small hand-made bodies."""

import datetime as dt
import json

from pyspark.sql import functions as F

from hirelens.sources import boards, messages

RESP = "source string, slug string, body string, fetched_at timestamp_ntz"
REG = "name string, ats string, slug string"
T0 = dt.datetime(2026, 1, 1, 4, 0, 11, 494000)


def _responses(spark, rows):
    return spark.createDataFrame([(s, g, b, T0) for s, g, b in rows], RESP)


def _registry(spark):
    return spark.createDataFrame([
        ("Acme Data", "greenhouse", "acme"), ("Acme Data", "greenhouse", "acme"), ("Beta Co", "lever", "beta"),
        ("Gamma", "ashby", "gamma"), ("No Slug", "ashby", ""), ("Elsewhere", "workday", "acme"),
    ], REG)


def test_each_provider_maps_and_bad_bodies_are_rejected(spark):
    # Response bodies, including the truncated and HTML ones, are made up for the test.
    adzuna = json.dumps({"results": [
        {"id": "1", "title": "Data Engineer (Remote)", "company": {"display_name": "X Inc"},
         "location": {"display_name": "Austin"}, "redirect_url": "u", "description": "d", "salary_min": 100000,
         "created": "2026-01-01T00:00:00Z"},
        {"title": None, "location": {"display_name": "Remote - US"}}]})
    usajobs = json.dumps({"SearchResult": {"SearchResultItems": [
        {"MatchedObjectId": "7", "MatchedObjectDescriptor": {
            "PositionTitle": "IT Specialist", "OrganizationName": "Agency", "PositionLocationDisplay": "Multiple",
            "PositionLocation": [{"LocationName": "Remote, US"}], "PositionURI": "p",
            "UserArea": {"Details": {"JobSummary": "s"}},
            "PositionRemuneration": [{"MinimumRange": "n/a", "MaximumRange": "90000"}],
            "PublicationStartDate": "2026-01-02T00:00:00.0000"}},
        {"MatchedObjectId": "8", "MatchedObjectDescriptor": {"PositionTitle": "Analyst", "PositionRemuneration": []}}]}})
    greenhouse = json.dumps({"jobs": [
        {"id": 5000000178, "title": "BI Analyst", "location": {"name": "Boston"}, "absolute_url": "g",
         "content": "&lt;p&gt;x&lt;/p&gt;", "updated_at": "2026-01-19T11:26:46-05:00"},
        {"id": "x0-6", "title": "Account Executive", "location": "Remote"}]})
    lever = json.dumps([{"id": "a", "text": "Analytics Engineer", "categories": {"location": "Remote"},
                         "hostedUrl": "h", "descriptionPlain": "", "description": "full", "createdAt": 1780000000123}])
    ashby = json.dumps({"jobs": [{"id": "z", "title": "Data Analyst", "location": "NYC", "jobUrl": "",
                                  "applyUrl": "apply", "descriptionPlain": None, "descriptionHtml": "<p>h</p>",
                                  "isRemote": False, "publishedAt": "2026-02-20T20:01:11.000+00:00"}]})
    responses = _responses(spark, [
        ("adzuna", "data engineer", adzuna), ("usajobs", None, usajobs), ("greenhouse", "acme", greenhouse),
        ("lever", "beta", lever), ("ashby", "gamma", ashby), ("ashby", "gamma", '{"jobs": []}'),
        ("lever", "beta", "["), ("usajobs", None, "<html>502</html>"), ("greenhouse", "ACME", greenhouse),
        ("ashby", "", ashby), ("other", "x", "{}"),
    ])
    postings, rejects = boards.ingest(responses, _registry(spark))
    rows = {(r.source, r.source_posting_id): r for r in postings.collect()}
    assert set(rows) == {("adzuna", "1"), ("adzuna", "None"), ("usajobs", "7"), ("usajobs", "8"),
                         ("ats:greenhouse", "5000000178"), ("ats:lever", "a"), ("ats:ashby", "z")}
    a = rows[("adzuna", "1")]
    assert (a.remote, a.salary_min, a.salary_max, a.salary_currency) == (True, 100000.0, None, "USD")
    assert a.posted_at == dt.datetime(2026, 1, 1) and a.ingested_at == T0
    assert rows[("adzuna", "None")].title == "" and rows[("adzuna", "None")].remote is True
    u = rows[("usajobs", "7")]
    assert (u.salary_min, u.salary_max, u.remote, u.description) == (None, 90000.0, True, "s")
    assert rows[("usajobs", "8")].salary_max is None and rows[("usajobs", "8")].remote is None
    g = rows[("ats:greenhouse", "5000000178")]
    assert g.company == "Acme Data" and g.description == "&lt;p&gt;x&lt;/p&gt;"
    assert g.posted_at == dt.datetime(2026, 1, 19, 16, 26, 46) and g.remote is None
    lv = rows[("ats:lever", "a")]
    assert lv.description == "full" and lv.posted_at == dt.datetime(2026, 5, 28, 20, 26, 40, 123000)
    s = rows[("ats:ashby", "z")]
    assert (s.url, s.description, s.remote) == ("apply", "<p>h</p>", False)
    assert json.loads(g.raw_payload) == json.loads(greenhouse)["jobs"][0]
    reasons = sorted((r.source, r.reason) for r in rejects.collect())
    assert reasons == [("lever", "unreadable body"), ("other", "unknown source"), ("usajobs", "unreadable body")]


def test_map_provider_keeps_non_data_titles_and_attach_skips_unknown_boards(spark):
    body = json.dumps({"jobs": [{"id": "1", "title": "Account Executive"}]})
    responses = _responses(spark, [("greenhouse", "acme", body), ("greenhouse", "nobody", body), ("greenhouse", None, body)])
    assert boards.map_provider(responses, _registry(spark), "greenhouse").count() == 1
    assert boards.map_responses(responses, _registry(spark)).count() == 0
    attached = boards.attach_boards(responses, _registry(spark)).collect()
    assert [(r.slug, r.company) for r in attached] == [("acme", "Acme Data")]


def test_messages_round_trip(spark):
    # The posting is made up for the test.
    posting = spark.createDataFrame([
        ("adzuna", "1", "Café Ltd", "  Data Engineer ", "Zürich", "u", "d\nline", True, 1.5, None, "USD",
         dt.datetime(2026, 1, 1, 0, 0, 0, 123000), None, '{"id": "1", "n": [1, 2.5, null]}'),
    ], "source string, source_posting_id string, company string, title string, location string, url string, "
       "description string, remote boolean, salary_min double, salary_max double, salary_currency string, "
       "posted_at timestamp_ntz, ingested_at timestamp_ntz, raw_payload string")
    now = dt.datetime(2026, 3, 1, 12, 0, 0)
    msgs = messages.to_messages(posting, now)
    m = msgs.first()
    assert m.key == "adzuna:1"
    value = json.loads(m.value)
    assert value["ingested_at"] == "2026-03-01T12:00:00.000000+00:00" and value["raw_payload"] == {"id": "1", "n": [1, 2.5, None]}
    framed = msgs.select("key", "value", F.lit("t").alias("topic"), F.lit(0).alias("partition"),
                         F.lit(0).cast("long").alias("offset"), F.lit(None).cast("timestamp_ntz").alias("timestamp"))
    read = messages.read_messages(framed)
    back, bad = messages.landed_rows(read), messages.rejected_messages(read)
    r = back.first()
    assert bad.count() == 0
    assert (r.company, r.title, r.location, r.description, r.remote, r.salary_min) == (
        "Café Ltd", "  Data Engineer ", "Zürich", "d\nline", True, 1.5)
    assert r.ingested_at == now and json.loads(r.raw_payload) == {"id": "1", "n": [1, 2.5, None]}
