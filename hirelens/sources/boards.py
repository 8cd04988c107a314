"""Raw job-board responses to canonical postings.

One scan of the responses feeds every provider: the body is parsed once
against its provider's envelope (items are kept as JSON text), ATS boards
are routed to the registry by (provider, slug), the items are exploded
once, and each item is parsed once against its provider's item schema. A
body that is not JSON of its provider's shape yields no rows and goes to
the rejects frame instead, so one bad body or provider never stops the
others.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens import schemas
from hirelens.functions import text, times

ATS_PROVIDERS = ["greenhouse", "lever", "ashby"]
PROVIDERS = ["adzuna", "usajobs"] + ATS_PROVIDERS

# Canonical source name per provider.
SOURCE_NAMES = {"adzuna": "adzuna", "usajobs": "usajobs", "greenhouse": "ats:greenhouse",
                "lever": "ats:lever", "ashby": "ats:ashby"}

_ENVELOPES = {
    "adzuna": (schemas.ADZUNA_ENVELOPE, lambda e: e["results"]),
    "usajobs": (schemas.USAJOBS_ENVELOPE, lambda e: e["SearchResult"]["SearchResultItems"]),
    "greenhouse": (schemas.JOBS_ENVELOPE, lambda e: e["jobs"]),
    "lever": (schemas.LEVER_ENVELOPE, lambda e: e),
    "ashby": (schemas.JOBS_ENVELOPE, lambda e: e["jobs"]),
}

_ITEMS = {"adzuna": schemas.ADZUNA_ITEM, "usajobs": schemas.USAJOBS_ITEM, "greenhouse": schemas.GREENHOUSE_ITEM,
          "lever": schemas.LEVER_ITEM, "ashby": schemas.ASHBY_ITEM}


def _items(body: Column, source: Column) -> Column:
    """The body's item array (as JSON texts) for its provider; NULL when unreadable."""
    expr = None
    for provider, (ddl, pick) in _ENVELOPES.items():
        items = pick(F.from_json(text.strict_json(body), ddl))
        expr = F.when(source == provider, items) if expr is None else expr.when(source == provider, items)
    return expr


def registry_routes(registry: DataFrame) -> DataFrame:
    """(ats, slug) -> company for usable registry rows; a pair listed twice counts once."""
    usable = registry.filter(F.col("ats").isin(ATS_PROVIDERS) & F.col("slug").isNotNull() & (F.col("slug") != ""))
    return usable.groupBy("ats", "slug").agg(F.min("name").alias("company"))


def attach_boards(responses: DataFrame, registry: DataFrame) -> DataFrame:
    """ATS responses whose (provider, slug) is registered, with the registry company name."""
    routes = registry_routes(registry).withColumnRenamed("slug", "route_slug")
    ats = responses.filter(F.col("source").isin(ATS_PROVIDERS))
    joined = ats.join(routes, (ats["source"] == routes["ats"]) & (ats["slug"] == routes["route_slug"]))
    return joined.select("source", "slug", "company", "body", "fetched_at")


def _routed(responses: DataFrame, registry: DataFrame) -> DataFrame:
    """All responses with a registry company for ATS boards (NULL for the two search APIs)."""
    routes = registry_routes(registry).withColumnRenamed("slug", "route_slug")
    joined = responses.join(routes, (responses["source"] == routes["ats"]) & (responses["slug"] == routes["route_slug"]), "left")
    return joined.select("source", "slug", F.col("company").alias("board_company"), "body", "fetched_at")


def _with_items(responses: DataFrame) -> DataFrame:
    return responses.withColumn("items", _items(F.col("body"), F.col("source")))


def rejects(responses: DataFrame) -> DataFrame:
    """Responses that cannot be read: unknown provider, or a body not of the provider's shape."""
    parsed = _with_items(responses)
    reason = (F.when(~F.coalesce(F.col("source").isin(PROVIDERS), F.lit(False)), F.lit("unknown source"))
              .when(F.col("items").isNull(), F.lit("unreadable body")))
    return (parsed.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("source", "slug", "fetched_at", "reason"))


def _s(col: Column) -> Column:
    return F.coalesce(col, F.lit(""))


def _first_nonempty(a: Column, b: Column) -> Column:
    return F.when(a.isNull() | (a == ""), _s(b)).otherwise(a)


def _canonical(provider: str, p: Column, company: Column) -> dict[str, Column]:
    """Canonical fields from a parsed item ``p`` of ``provider``."""
    null_d = F.lit(None).cast("double")
    null_s = F.lit(None).cast("string")
    if provider == "adzuna":
        title, location = _s(p["title"]), _s(p["location"]["display_name"])
        return dict(source_posting_id=p["id"], company=_s(p["company"]["display_name"]), title=title,
                    location=location, url=_s(p["redirect_url"]), description=_s(p["description"]),
                    remote=text.contains_remote(title, location), salary_min=p["salary_min"].try_cast("double"),
                    salary_max=p["salary_max"].try_cast("double"), salary_currency=F.lit("USD"),
                    posted_at=times.iso_to_utc(p["created"]))
    if provider == "usajobs":
        d = p["MatchedObjectDescriptor"]
        pay = F.get(d["PositionRemuneration"], 0)
        location = _s(d["PositionLocationDisplay"])
        return dict(source_posting_id=p["MatchedObjectId"], company=_s(d["OrganizationName"]),
                    title=_s(d["PositionTitle"]), location=location, url=_s(d["PositionURI"]),
                    description=_s(d["UserArea"]["Details"]["JobSummary"]),
                    remote=text.contains_remote(location, d["PositionLocation"]),
                    salary_min=pay["MinimumRange"].try_cast("double"), salary_max=pay["MaximumRange"].try_cast("double"),
                    salary_currency=F.lit("USD"), posted_at=times.iso_to_utc(d["PublicationStartDate"]))
    if provider == "greenhouse":
        location = _s(p["location"]["name"])
        return dict(source_posting_id=p["id"], company=company, title=_s(p["title"]), location=location,
                    url=_s(p["absolute_url"]), description=_s(p["content"]), remote=text.contains_remote(location),
                    salary_min=null_d, salary_max=null_d, salary_currency=null_s,
                    posted_at=times.iso_to_utc(p["updated_at"]))
    if provider == "lever":
        location = _s(p["categories"]["location"])
        return dict(source_posting_id=p["id"], company=company, title=_s(p["text"]), location=location,
                    url=_s(p["hostedUrl"]), description=_first_nonempty(p["descriptionPlain"], p["description"]),
                    remote=text.contains_remote(location), salary_min=null_d, salary_max=null_d,
                    salary_currency=null_s, posted_at=times.epoch_millis_to_utc(p["createdAt"]))
    if provider == "ashby":
        return dict(source_posting_id=p["id"], company=company, title=_s(p["title"]), location=_s(p["location"]),
                    url=_first_nonempty(p["jobUrl"], p["applyUrl"]),
                    description=_first_nonempty(p["descriptionPlain"], p["descriptionHtml"]),
                    remote=p["isRemote"], salary_min=null_d, salary_max=null_d, salary_currency=null_s,
                    posted_at=times.iso_to_utc(p["publishedAt"]))
    raise ValueError(provider)


def map_responses(responses: DataFrame, registry: DataFrame, providers: list[str] | None = None,
                  relevant_only: bool = True) -> DataFrame:
    """Canonical postings from the readable responses of ``providers``.

    ATS items are kept only for registered boards; with ``relevant_only``
    they must also have a data or analytics title. Repeated items and
    responses stay repeated.
    """
    providers = providers or PROVIDERS
    wanted = responses.filter(F.col("source").isin(providers))
    routed = _routed(wanted, registry)
    routed = routed.filter(~F.col("source").isin(ATS_PROVIDERS) | F.col("board_company").isNotNull())
    exploded = (_with_items(routed).filter(F.col("items").isNotNull())
                .select("source", "board_company", "fetched_at", F.explode("items").alias("item")))
    parsed_cols = {pv: F.when(F.col("source") == pv, F.from_json("item", _ITEMS[pv])) for pv in providers}
    parsed = exploded.select("source", "board_company", "fetched_at", "item",
                             *[c.alias(f"p_{pv}") for pv, c in parsed_cols.items()])
    fields = ["source_posting_id", "company", "title", "location", "url", "description", "remote", "salary_min",
              "salary_max", "salary_currency", "posted_at"]
    per_provider = {pv: _canonical(pv, F.col(f"p_{pv}"), F.col("board_company")) for pv in providers}
    out = []
    for f in fields:
        expr = None
        for pv in providers:
            value = per_provider[pv][f]
            expr = F.when(F.col("source") == pv, value) if expr is None else expr.when(F.col("source") == pv, value)
        out.append(expr.alias(f))
    source_name = None
    for pv in providers:
        name = F.lit(SOURCE_NAMES[pv])
        source_name = (F.when(F.col("source") == pv, name) if source_name is None
                       else source_name.when(F.col("source") == pv, name))
    mapped = parsed.select(source_name.alias("source"), *out, F.col("fetched_at").alias("ingested_at"),
                           F.col("item").alias("raw_payload"))
    mapped = mapped.withColumn("source_posting_id", F.coalesce(F.col("source_posting_id"), F.lit("None")))
    if relevant_only:
        mapped = mapped.filter(~F.col("source").startswith("ats:") | text.is_relevant_title("title"))
    return mapped.select(*schemas.CANONICAL_COLUMNS)


def map_provider(responses: DataFrame, registry: DataFrame, provider: str) -> DataFrame:
    """Canonical postings of one provider, without the title filter."""
    return map_responses(responses, registry, [provider], relevant_only=False)


def ingest(responses: DataFrame, registry: DataFrame, extra: list[DataFrame] | None = None) -> tuple[DataFrame, DataFrame]:
    """(canonical postings of all providers, rejected responses).

    ``extra`` canonical frames (for example postings mapped elsewhere) are
    combined in by column name.
    """
    postings = map_responses(responses, registry)
    return (combine(postings, *extra) if extra else postings), rejects(responses)


_REMOTE_PAYLOADS = {
    "adzuna": "title string, location struct<display_name string>",
    "usajobs": "MatchedObjectDescriptor struct<PositionLocationDisplay string, PositionLocation string>",
    "ats:greenhouse": "location struct<name string>",
    "ats:lever": "categories struct<location string>",
    "ats:ashby": "isRemote boolean",
}


def infer_remote(postings: DataFrame) -> DataFrame:
    """Per-source remote flag re-derived from each posting's raw payload: TRUE, NULL, or Ashby's FALSE."""
    p = {s: F.from_json(text.strict_json("raw_payload"), ddl) for s, ddl in _REMOTE_PAYLOADS.items()}
    flag = (F.when(F.col("source") == "adzuna", text.contains_remote(p["adzuna"]["title"],
                                                                      p["adzuna"]["location"]["display_name"]))
            .when(F.col("source") == "usajobs",
                  text.contains_remote(p["usajobs"]["MatchedObjectDescriptor"]["PositionLocationDisplay"],
                                       p["usajobs"]["MatchedObjectDescriptor"]["PositionLocation"]))
            .when(F.col("source") == "ats:greenhouse", text.contains_remote(p["ats:greenhouse"]["location"]["name"]))
            .when(F.col("source") == "ats:lever", text.contains_remote(p["ats:lever"]["categories"]["location"]))
            .when(F.col("source") == "ats:ashby", p["ats:ashby"]["isRemote"]))
    return postings.select("source", "source_posting_id", "ingested_at", flag.alias("remote"))


def combine(*frames: DataFrame) -> DataFrame:
    """Bag union of canonical posting frames by column name."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
