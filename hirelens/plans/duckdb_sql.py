"""DuckDB statements stating what the named jobs return.

Each constant is a complete query over the stored tables registered as
views under their own names (landed_postings, job_enrichment, job_fit,
skill_aliases, ...). They are an independent statement of each job's
result, used to test the Spark jobs; shared steps are common table
expressions composed below.

RE2 has no look-around, so a whole word is matched with its neighbouring
non-word characters and the replacement is repeated: each pass removes at
least every other word of a run of adjacent noise words.
"""

from __future__ import annotations

from hirelens.functions.text import COMPANY_NOISE_WORDS, RELEVANT_TITLE_KEYWORDS, TITLE_NOISE_WORDS

_NON_WORD = r"[^\pL\pN_]"


def _strip_words(expr: str, words: list[str], passes: int = 5) -> str:
    pattern = rf"(^|{_NON_WORD})(?:{'|'.join(words)})({_NON_WORD}|$)"
    out = expr
    for _ in range(passes):
        out = f"regexp_replace({out}, '{pattern}', '\\1 \\2', 'g')"
    return out


def _slug(expr: str) -> str:
    return f"regexp_replace(regexp_replace(lower({expr}), '[^a-z0-9]+', '-', 'g'), '^-+|-+$', '', 'g')"


def _company_norm(col: str) -> str:
    base = f"regexp_replace(lower(trim(coalesce({col}, ''))), '[,.]', ' ', 'g')"
    return _slug(_strip_words(base, COMPANY_NOISE_WORDS))


def _title_norm(col: str) -> str:
    return _slug(_strip_words(f"lower(coalesce({col}, ''))", TITLE_NOISE_WORDS))


def _location_norm(col: str) -> str:
    t = f"lower(trim(coalesce({col}, '')))"
    return f"CASE WHEN contains({t}, 'remote') THEN 'remote' ELSE {_slug(t)} END"


def _iso_to_utc(col: str) -> str:
    s = f"trim({col})"
    zone = f"regexp_extract({s}, '[T ][0-9:.]+(Z|z|[+-][0-9]{{2}}:?[0-9]{{2}})$', 1)"
    local = f"CASE WHEN {zone} = '' THEN {s} ELSE left({s}, length({s}) - length({zone})) END"
    digits = f"regexp_replace({zone}, '[^0-9]', '', 'g')"
    minutes = (f"CASE WHEN length({digits}) = 4 THEN (CASE WHEN {zone} LIKE '-%' THEN -1 ELSE 1 END) * "
               f"(CAST(substr({digits}, 1, 2) AS INTEGER) * 60 + CAST(substr({digits}, 3, 2) AS INTEGER)) ELSE 0 END")
    return f"(try_cast({local} AS TIMESTAMP) - to_minutes({minutes}))"


def _ratio(num: str, den: str, decimals: int) -> str:
    scale = 10 ** decimals
    return (f"CASE WHEN ({den}) > 0 THEN sign({num}) * floor((abs({num}) * {2 * scale} + ({den})) / (2 * ({den}))) "
            f"/ {scale} END")


def _pct(num: str, den: str, decimals: int) -> str:
    return _ratio(f"(100 * ({num}))", den, decimals)


def _relevant(title: str) -> str:
    padded = f"(' ' || lower(coalesce({title}, '')) || ' ')"
    return "(" + " OR ".join(f"contains({padded}, '{k}')" for k in RELEVANT_TITLE_KEYWORDS) + ")"


def _role_from_title(title: str) -> str:
    t = f"lower(coalesce({title}, ''))"
    return (f"CASE WHEN contains({t}, 'analytics engineer') THEN 'Analytics Engineer' "
            f"WHEN contains({t}, 'data engineer') THEN 'Data Engineer' "
            f"WHEN contains({t}, 'data analyst') THEN 'Data Analyst' "
            f"WHEN contains({t}, 'business intelligence') OR contains({t}, ' bi ') THEN 'BI' ELSE 'Other' END")


_CTE = {
    "keyed": f"""keyed AS (
  SELECT *, {_company_norm('company')} AS company_norm, {_title_norm('title')} AS title_norm,
         {_location_norm('location')} AS location_norm
  FROM landed_postings)""",
    "staged": f"""staged AS (
  SELECT source, source_posting_id, company, title, location, url, description, remote,
         CAST(salary_min AS DOUBLE) AS salary_min, CAST(salary_max AS DOUBLE) AS salary_max, salary_currency,
         {_iso_to_utc('posted_at')} AS posted_at, ingested_at, company_norm, title_norm, location_norm,
         company_norm || '|' || title_norm || '|' || location_norm AS posting_key,
         coalesce(source, '') || ':' || coalesce(source_posting_id, '') AS listing_id, raw_payload
  FROM keyed WHERE company_norm <> '' AND title_norm <> '')""",
    "snapshots": """snapshots AS (
  SELECT snapshot_id, posting_key, listing_id, source, source_posting_id, company, title, location, url, remote,
         salary_min, salary_max, salary_currency, posted_at, ingested_at, description
  FROM (SELECT *, row_number() OVER (PARTITION BY snapshot_id ORDER BY url ASC NULLS LAST, company ASC NULLS LAST,
          title ASC NULLS LAST, location ASC NULLS LAST, remote ASC NULLS LAST, salary_min ASC NULLS LAST,
          salary_max ASC NULLS LAST, salary_currency ASC NULLS LAST, posted_at ASC NULLS LAST,
          md5(description) ASC NULLS LAST, description ASC NULLS LAST, posting_key ASC NULLS LAST) AS rn
        FROM (SELECT *, md5(listing_id || '|' || strftime(ingested_at, '%Y-%m-%d %H:%M:%S.%g')) AS snapshot_id
              FROM staged WHERE ingested_at IS NOT NULL))
  WHERE rn = 1)""",
    "resolved": """resolved AS (
  SELECT posting_key, company, title, location, url, source, remote, salary_min, salary_max, salary_currency,
         posted_at, ingested_at AS last_snapshot_at, description
  FROM (SELECT *, row_number() OVER (PARTITION BY posting_key ORDER BY ingested_at DESC,
          listing_id ASC NULLS LAST, snapshot_id ASC) AS rn FROM snapshots)
  WHERE rn = 1)""",
    "lifecycle": """lifecycle AS (
  SELECT posting_key, first_seen, last_seen, n_listings, n_listings - 1 AS repost_count,
         CAST(date_diff('day', CAST(first_seen AS DATE), CAST(last_seen AS DATE)) AS INTEGER) AS days_span,
         n_snapshots,
         last_seen >= (SELECT max(ingested_at) FROM snapshots) - INTERVAL 36 HOURS AS is_active,
         CAST(date_diff('day', CAST(first_seen AS DATE), CAST((SELECT max(ingested_at) FROM snapshots) AS DATE))
              AS INTEGER) AS days_since_first_seen
  FROM (SELECT posting_key, min(ingested_at) AS first_seen, max(ingested_at) AS last_seen,
               count(DISTINCT listing_id) AS n_listings, count(*) AS n_snapshots
        FROM snapshots GROUP BY posting_key))""",
    "posting_lifecycle": """posting_lifecycle AS (
  SELECT r.posting_key, r.company, r.title, r.location, r.remote, r.salary_min, r.salary_max, r.url, r.source,
         l.first_seen, l.last_seen, l.is_active, l.repost_count, l.days_span, l.days_since_first_seen,
         coalesce(l.repost_count >= 2 OR (l.is_active AND l.days_span >= 60), false) AS ghost_suspected,
         CASE WHEN l.repost_count >= 2 THEN 'reposted ' || l.repost_count || ' times'
              WHEN l.is_active AND l.days_span >= 60 THEN 'open ' || l.days_span || ' days' END AS ghost_reason
  FROM resolved r JOIN lifecycle l USING (posting_key))""",
    "latest_enrichment": """latest_enrichment AS (
  SELECT posting_key, skills, seniority, remote_type, role_category, min_years_experience, extracted_at
  FROM (SELECT *, row_number() OVER (PARTITION BY posting_key ORDER BY extracted_at DESC,
          role_category ASC NULLS LAST, seniority ASC NULLS LAST, remote_type ASC NULLS LAST,
          min_years_experience ASC NULLS LAST,
          array_to_string(coalesce(skills, CAST([] AS VARCHAR[])), chr(31)) ASC) AS rn
        FROM job_enrichment WHERE posting_key IS NOT NULL)
  WHERE rn = 1)""",
    "latest_fit": """latest_fit AS (
  SELECT posting_key, fit_score, verdict, reason, scored_at
  FROM (SELECT *, row_number() OVER (PARTITION BY posting_key ORDER BY scored_at DESC,
          fit_score DESC NULLS LAST, verdict ASC NULLS LAST, reason ASC NULLS LAST) AS rn
        FROM job_fit WHERE posting_key IS NOT NULL)
  WHERE rn = 1)""",
    "enriched": """enriched AS (
  SELECT r.posting_key, r.company, r.title, r.location, r.url, r.source, r.salary_min, r.salary_max, r.posted_at,
         r.description,
         coalesce(e.remote_type, CASE WHEN r.remote THEN 'remote' END, 'unknown') AS remote_type,
         e.seniority, e.role_category, e.min_years_experience, e.skills, e.posting_key IS NOT NULL AS is_enriched
  FROM resolved r LEFT JOIN latest_enrichment e USING (posting_key))""",
    "exploded_skills": """exploded_skills AS (
  SELECT posting_key, skill FROM (SELECT posting_key, trim(unnest(skills)) AS skill FROM latest_enrichment)
  WHERE skill IS NOT NULL AND skill <> '')""",
    "canonical_skills": """canonical_skills AS (
  SELECT e.posting_key, coalesce(a.canonical, e.skill) AS skill
  FROM exploded_skills e LEFT JOIN (
    SELECT lower(alias) AS alias_key, min(canonical) AS canonical FROM skill_aliases
    WHERE alias IS NOT NULL AND canonical IS NOT NULL GROUP BY lower(alias)) a
  ON lower(e.skill) = a.alias_key)""",
    "job_skills": """job_skills AS (SELECT DISTINCT posting_key, skill FROM canonical_skills)""",
    "skill_demand": """skill_demand AS (
  SELECT s.skill, count(*) AS postings, count(DISTINCT e.company) AS companies,
         count(*) FILTER (WHERE e.role_category = 'Analytics Engineer') AS ae_postings,
         count(*) FILTER (WHERE e.role_category = 'Data Engineer') AS de_postings
  FROM job_skills s JOIN enriched e USING (posting_key) GROUP BY s.skill)""",
    "active_matches": """active_matches AS (
  SELECT e.posting_key, e.company, e.title, e.role_category, e.location, e.remote_type, e.seniority,
         e.salary_min, e.salary_max, e.skills, e.url, f.fit_score, f.verdict, f.reason, l.is_active, l.first_seen,
         l.repost_count, l.days_span
  FROM enriched e JOIN lifecycle l USING (posting_key) JOIN latest_fit f USING (posting_key)
  WHERE l.is_active)""",
    "market_trends": f"""market_trends AS (
  SELECT snapshot_date, active_postings, remote_postings, {_ratio('remote_postings', 'active_postings', 3)} AS remote_share,
         hiring_companies, sources
  FROM (SELECT date_trunc('day', ingested_at) AS snapshot_date, count(DISTINCT posting_key) AS active_postings,
               count(DISTINCT CASE WHEN remote THEN posting_key END) AS remote_postings,
               count(DISTINCT company) AS hiring_companies, count(DISTINCT source) AS sources
        FROM snapshots GROUP BY 1))""",
    "salary_inputs": f"""salary_inputs AS (
  SELECT posting_key, title, salary_min, salary_max, {_role_from_title('title')} AS role_category,
         CASE WHEN remote THEN 'Remote' ELSE 'Onsite/Hybrid/Unknown' END AS remote_bucket,
         CASE WHEN p BETWEEN 20000 AND 1000000 THEN p END AS salary_mid
  FROM (SELECT *, CASE WHEN salary_min IS NOT NULL AND salary_max IS NOT NULL THEN (salary_min + salary_max) / 2
                       ELSE coalesce(salary_min, salary_max) END AS p FROM resolved))""",
    "salary_benchmarks": """salary_benchmarks AS (
  SELECT role_category, remote_bucket, count(*) AS n_postings, count(salary_mid) AS n_with_salary,
         round(avg(salary_mid), 0) AS avg_salary, round(median(salary_mid), 0) AS median_salary,
         round(min(salary_mid), 0) AS min_salary, round(max(salary_mid), 0) AS max_salary
  FROM salary_inputs GROUP BY role_category, remote_bucket)""",
}

_DEPENDS = {
    "keyed": [], "staged": ["keyed"], "snapshots": ["staged"], "resolved": ["snapshots"],
    "lifecycle": ["snapshots"], "posting_lifecycle": ["resolved", "lifecycle"], "latest_enrichment": [],
    "latest_fit": [], "enriched": ["resolved", "latest_enrichment"], "exploded_skills": ["latest_enrichment"],
    "canonical_skills": ["exploded_skills"], "job_skills": ["canonical_skills"],
    "skill_demand": ["job_skills", "enriched"], "active_matches": ["enriched", "lifecycle", "latest_fit"],
    "market_trends": ["snapshots"], "salary_inputs": ["resolved"], "salary_benchmarks": ["salary_inputs"],
}


def _with(*names: str) -> str:
    ordered: list[str] = []

    def visit(n: str) -> None:
        for d in _DEPENDS[n]:
            visit(d)
        if n not in ordered:
            ordered.append(n)

    for n in names:
        visit(n)
    return "WITH " + ",\n".join(_CTE[n] for n in ordered) + "\n"


STAGE_POSTINGS_SQL = _with("staged") + "SELECT * FROM staged"

POSTING_KEYS_SQL = _with("keyed") + """SELECT source, source_posting_id, ingested_at,
  company_norm || '|' || title_norm || '|' || location_norm AS posting_key,
  coalesce(source, '') || ':' || coalesce(source_posting_id, '') AS listing_id FROM keyed"""

NORMALIZE_COMPANY_SQL = f"SELECT company, {_company_norm('company')} AS company_norm FROM (SELECT DISTINCT company FROM landed_postings)"
NORMALIZE_TITLE_SQL = f"SELECT title, {_title_norm('title')} AS title_norm FROM (SELECT DISTINCT title FROM landed_postings)"
BUCKET_LOCATION_SQL = f"SELECT location, {_location_norm('location')} AS location_norm FROM (SELECT DISTINCT location FROM landed_postings)"

FILTER_RELEVANT_TITLES_SQL = (f"SELECT * FROM landed_postings WHERE NOT coalesce(source LIKE 'ats:%', false) "
                              f"OR {_relevant('title')}")

BUILD_SNAPSHOTS_SQL = _with("snapshots") + "SELECT * FROM snapshots"
RESOLVE_POSTINGS_SQL = _with("resolved") + "SELECT * FROM resolved"
JOB_LIFECYCLE_SQL = _with("lifecycle") + "SELECT * FROM lifecycle"

POSTING_ACTIVITY_SQL = _with("snapshots") + """SELECT posting_key, max(ingested_at) AS last_seen,
  (SELECT max(ingested_at) FROM snapshots) AS latest_run_at,
  max(ingested_at) >= (SELECT max(ingested_at) FROM snapshots) - INTERVAL 36 HOURS AS is_active,
  CAST(date_diff('day', CAST(min(ingested_at) AS DATE), CAST((SELECT max(ingested_at) FROM snapshots) AS DATE))
       AS INTEGER) AS days_since_first_seen
FROM snapshots GROUP BY posting_key"""

FLAG_GHOSTS_SQL = _with("lifecycle") + """SELECT posting_key, repost_count, days_span, is_active,
  coalesce(repost_count >= 2 OR (is_active AND days_span >= 60), false) AS ghost_suspected,
  CASE WHEN repost_count >= 2 THEN 'reposted ' || repost_count || ' times'
       WHEN is_active AND days_span >= 60 THEN 'open ' || days_span || ' days' END AS ghost_reason
FROM lifecycle"""

POSTING_LIFECYCLE_MART_SQL = _with("posting_lifecycle") + "SELECT * FROM posting_lifecycle"

GHOST_JOBS_TOP_SQL = _with("posting_lifecycle") + """SELECT posting_key, company, title, location, first_seen,
  repost_count, days_span, ghost_reason, url
FROM posting_lifecycle WHERE ghost_suspected AND is_active
ORDER BY repost_count DESC, days_span DESC, posting_key LIMIT 100"""

GHOST_SUMMARY_SQL = _with("posting_lifecycle") + f"""SELECT count(*) AS total_active,
  CAST(sum(CASE WHEN ghost_suspected THEN 1 ELSE 0 END) AS BIGINT) AS ghost_count,
  {_pct('coalesce(sum(CASE WHEN ghost_suspected THEN 1 ELSE 0 END), 0)', 'count(*)', 1)} AS ghost_pct,
  {_ratio('sum(repost_count)', 'count(repost_count)', 1)} AS avg_reposts,
  {_ratio('sum(days_span)', 'count(days_span)', 0)} AS avg_days_open
FROM posting_lifecycle WHERE is_active"""

GHOST_REASONS_SQL = _with("posting_lifecycle") + """SELECT CASE WHEN ghost_reason LIKE 'reposted%' THEN 'Reposted 2+ times'
  WHEN ghost_reason LIKE 'open%' THEN 'Open 60+ days' ELSE 'Other' END AS reason, count(*) AS jobs
FROM posting_lifecycle WHERE ghost_suspected GROUP BY 1 ORDER BY jobs DESC, reason"""

MARKET_TRENDS_SQL = _with("market_trends") + "SELECT * FROM market_trends ORDER BY snapshot_date"

MARKET_TREND_REPORT_SQL = _with("market_trends") + """SELECT snapshot_date, active_postings, hiring_companies,
  round(remote_share * 1000, 0) / 10 AS remote_pct FROM market_trends ORDER BY snapshot_date"""

REMOTE_TREND_REPORT_SQL = _with("market_trends") + """SELECT snapshot_date, active_postings, remote_postings,
  round(remote_share * 1000, 0) / 10 AS remote_pct, hiring_companies FROM market_trends ORDER BY snapshot_date"""

LATEST_MARKET_SNAPSHOT_SQL = _with("market_trends") + "SELECT * FROM market_trends ORDER BY snapshot_date DESC LIMIT 1"

CLASSIFY_ROLE_SQL = _with("salary_inputs") + "SELECT posting_key, title, role_category FROM salary_inputs"
SALARY_MIDPOINT_SQL = _with("salary_inputs") + "SELECT posting_key, salary_min, salary_max, salary_mid FROM salary_inputs"
SALARY_BENCHMARKS_SQL = _with("salary_benchmarks") + "SELECT * FROM salary_benchmarks ORDER BY role_category, remote_bucket"

SALARY_DETAIL_SQL = _with("salary_benchmarks") + f"""SELECT *, {_pct('n_with_salary', 'n_postings', 0)} AS salary_coverage_pct
FROM salary_benchmarks ORDER BY role_category, remote_bucket"""

ROLE_SALARY_SUMMARY_SQL = _with("salary_benchmarks") + f"""SELECT role_category, sum(n_postings) AS total_postings,
  sum(n_with_salary) AS postings_with_salary,
  {_ratio('sum(CAST(median_salary AS BIGINT))', 'count(median_salary)', 0)} AS blended_median
FROM salary_benchmarks WHERE n_with_salary > 0 GROUP BY role_category
ORDER BY blended_median DESC NULLS LAST, role_category"""

LATEST_ENRICHMENT_SQL = _with("latest_enrichment") + "SELECT * FROM latest_enrichment"
LATEST_FIT_SQL = _with("latest_fit") + "SELECT * FROM latest_fit"
EXPLODE_SKILLS_SQL = _with("exploded_skills") + "SELECT * FROM exploded_skills"
CANONICALIZE_SKILLS_SQL = _with("canonical_skills") + "SELECT * FROM canonical_skills"
JOB_SKILLS_SQL = _with("job_skills") + "SELECT * FROM job_skills"
ENRICH_POSTINGS_SQL = _with("enriched") + "SELECT * FROM enriched"
SKILL_DEMAND_SQL = _with("skill_demand") + "SELECT * FROM skill_demand"

ENRICHMENT_SKILL_PROFILE_SQL = _with("exploded_skills") + """SELECT skill, count(*) AS mentions FROM exploded_skills
GROUP BY skill ORDER BY mentions DESC, skill"""
ENRICHMENT_REMOTE_PROFILE_SQL = _with("latest_enrichment") + """SELECT remote_type, count(*) AS n FROM latest_enrichment
GROUP BY remote_type ORDER BY n DESC, remote_type NULLS LAST"""
ENRICHMENT_ROLE_PROFILE_SQL = _with("latest_enrichment") + """SELECT role_category, count(*) AS n FROM latest_enrichment
GROUP BY role_category ORDER BY n DESC, role_category NULLS LAST"""

TOP_SKILLS_SQL = _with("skill_demand") + """SELECT skill, postings, ae_postings, de_postings FROM skill_demand
ORDER BY postings DESC, skill LIMIT 15"""
TOP_SKILLS_25_SQL = _with("skill_demand") + """SELECT skill, postings, ae_postings, de_postings FROM skill_demand
ORDER BY postings DESC, skill LIMIT 25"""
SKILL_SHARES_SQL = _with("skill_demand") + f"""SELECT skill, postings, companies, ae_postings, de_postings,
  {_pct('ae_postings', 'postings', 1)} AS ae_pct, {_pct('de_postings', 'postings', 1)} AS de_pct
FROM skill_demand ORDER BY postings DESC, skill"""
ROLE_SKILL_SPLIT_SQL = _with("skill_demand") + """SELECT skill, ae_postings, de_postings FROM skill_demand
WHERE ae_postings + de_postings > 0 ORDER BY ae_postings + de_postings DESC, skill LIMIT 20"""

PENDING_EXTRACTION_SQL = _with("resolved") + """SELECT posting_key, title, company, location, description FROM resolved
WHERE description IS NOT NULL AND length(description) > 0
  AND posting_key NOT IN (SELECT posting_key FROM job_enrichment WHERE posting_key IS NOT NULL)"""

PENDING_SCORING_SQL = _with("enriched") + """SELECT posting_key, title, company, location, remote_type, role_category,
  salary_min, salary_max, skills, description FROM enriched
WHERE role_category IN ('Analytics Engineer', 'Data Engineer', 'Data Analyst', 'BI', 'Data Scientist', 'ML Engineer')
  AND posting_key NOT IN (SELECT posting_key FROM job_fit WHERE posting_key IS NOT NULL)"""

ACTIVE_MATCHES_SQL = _with("active_matches") + "SELECT * FROM active_matches ORDER BY fit_score DESC NULLS LAST, posting_key"

SUMMARY_KPIS_SQL = _with("active_matches") + f"""SELECT count(*) AS active_postings,
  count(DISTINCT company) AS hiring_companies,
  {_ratio('sum(fit_score)', 'count(fit_score)', 1)} AS avg_fit_score,
  {_pct("count(*) FILTER (WHERE lower(remote_type) = 'remote')", 'count(*)', 1)} AS remote_pct
FROM active_matches"""

TOP_COMPANIES_SQL = _with("active_matches") + f"""SELECT company, count(*) AS open_roles,
  {_ratio('sum(fit_score)', 'count(fit_score)', 0)} AS avg_fit
FROM active_matches GROUP BY company ORDER BY open_roles DESC, company NULLS LAST LIMIT 15"""


def _json_text(field: str) -> str:
    return f"(CASE WHEN json_type(value, '$.{field}') = 'VARCHAR' THEN value->>'{field}' END)"


def _json_typed(field: str, kinds: tuple[str, ...], cast: str) -> str:
    kinds_sql = ", ".join(f"'{k}'" for k in kinds)
    return f"CASE WHEN json_type(value, '$.{field}') IN ({kinds_sql}) THEN CAST(value->>'{field}' AS {cast}) END"


_NUMBER = ("DOUBLE", "BIGINT", "UBIGINT", "HUGEINT")

_STREAM_CTE = {
    "stream_landed": f"""stream_landed AS (
  SELECT "partition", "offset", "timestamp" AS message_time,
         {_json_text('source')} AS source, {_json_text('source_posting_id')} AS source_posting_id,
         {_json_text('company')} AS company, {_json_text('title')} AS title, {_json_text('location')} AS location,
         {_json_text('url')} AS url, {_json_text('description')} AS description,
         {_json_typed('remote', ('BOOLEAN',), 'BOOLEAN')} AS remote,
         {_json_typed('salary_min', _NUMBER, 'DOUBLE')} AS salary_min,
         {_json_typed('salary_max', _NUMBER, 'DOUBLE')} AS salary_max,
         {_json_text('salary_currency')} AS salary_currency, {_json_text('posted_at')} AS posted_at,
         {_iso_to_utc(_json_text('ingested_at'))} AS ingested_at,
         CASE WHEN json_type(value, '$.raw_payload') = 'NULL' THEN NULL ELSE json(value->'raw_payload') END AS raw_payload
  FROM posting_messages WHERE json_valid(value) AND json_type(value) = 'OBJECT')""",
    "stream_keyed": f"""stream_keyed AS (
  SELECT *, {_company_norm('company')} AS company_norm, {_title_norm('title')} AS title_norm,
         {_location_norm('location')} AS location_norm
  FROM stream_landed WHERE ingested_at IS NOT NULL)""",
    "stream_staged": f"""stream_staged AS (
  SELECT source, source_posting_id, company, title, location, url, description, remote, salary_min, salary_max,
         salary_currency, {_iso_to_utc('posted_at')} AS posted_at, ingested_at,
         company_norm || '|' || title_norm || '|' || location_norm AS posting_key,
         coalesce(source, '') || ':' || coalesce(source_posting_id, '') AS listing_id, message_time,
         md5(coalesce(source, '') || ':' || coalesce(source_posting_id, '') || '|'
             || strftime(ingested_at, '%Y-%m-%d %H:%M:%S.%g')) AS snapshot_id
  FROM stream_keyed WHERE company_norm <> '' AND title_norm <> '')""",
}

_SNAPSHOT_ORDER = """url ASC NULLS LAST, company ASC NULLS LAST, title ASC NULLS LAST, location ASC NULLS LAST,
  remote ASC NULLS LAST, salary_min ASC NULLS LAST, salary_max ASC NULLS LAST, salary_currency ASC NULLS LAST,
  posted_at ASC NULLS LAST, md5(description) ASC NULLS LAST, description ASC NULLS LAST,
  posting_key ASC NULLS LAST"""

_SNAPSHOT_COLS = """snapshot_id, posting_key, listing_id, source, source_posting_id, company, title, location, url,
  remote, salary_min, salary_max, salary_currency, posted_at, ingested_at, description"""


def _one_per_id(rows: str) -> str:
    return (f"SELECT {_SNAPSHOT_COLS} FROM (SELECT *, row_number() OVER (PARTITION BY snapshot_id ORDER BY "
            f"{_SNAPSHOT_ORDER}) AS rn FROM {rows}) WHERE rn = 1")


def _with_stream(*names: str) -> str:
    base = _with(*names) if names else "WITH "
    stream = ",\n".join(_STREAM_CTE[n] for n in ("stream_landed", "stream_keyed", "stream_staged"))
    return base + (",\n" if names else "") + stream + "\n"


LAND_POSTING_STREAM_SQL = _with_stream() + """SELECT "partition", "offset", source, source_posting_id, company, title,
  location, url, description, remote, salary_min, salary_max, salary_currency, posted_at, ingested_at, raw_payload
FROM stream_landed"""

STREAM_SNAPSHOTS_SQL = _with_stream("snapshots") + f"""SELECT * FROM snapshots
UNION ALL
SELECT * FROM ({_one_per_id('stream_staged')}) WHERE snapshot_id NOT IN (SELECT snapshot_id FROM snapshots)"""

LOAD_SNAPSHOTS_INCREMENTAL_SQL = _with_stream("snapshots") + f"""SELECT * FROM snapshots
UNION ALL
SELECT * FROM ({_one_per_id("(SELECT * FROM stream_staged WHERE ingested_at > (SELECT coalesce(max(ingested_at), TIMESTAMP '1900-01-01') FROM snapshots))")})
WHERE snapshot_id NOT IN (SELECT snapshot_id FROM snapshots)"""

CATCH_UP_SNAPSHOT_LOADS_SQL = _with_stream("snapshots") + f""", loads AS (
  SELECT *, time_bucket(INTERVAL 4 HOURS, message_time) AS load_start FROM stream_staged),
marks AS (
  SELECT load_start, greatest(coalesce((SELECT max(ingested_at) FROM snapshots), TIMESTAMP '1900-01-01'),
         coalesce(max(load_max) OVER (ORDER BY load_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                  TIMESTAMP '1900-01-01')) AS mark_before
  FROM (SELECT load_start, max(ingested_at) AS load_max FROM loads GROUP BY load_start)),
taken AS (SELECT l.* FROM loads l JOIN marks m USING (load_start) WHERE l.ingested_at > m.mark_before)
SELECT * FROM snapshots
UNION ALL
SELECT * FROM ({_one_per_id('taken')}) WHERE snapshot_id NOT IN (SELECT snapshot_id FROM snapshots)"""

STREAM_MARKET_TRENDS_SQL = _with_stream() + f""", stream_snapshots AS ({_one_per_id('stream_staged')})
SELECT snapshot_date, active_postings, remote_postings, {_ratio('remote_postings', 'active_postings', 3)} AS remote_share,
       hiring_companies, sources
FROM (SELECT date_trunc('day', ingested_at) AS snapshot_date, count(DISTINCT posting_key) AS active_postings,
             count(DISTINCT CASE WHEN remote THEN posting_key END) AS remote_postings,
             count(DISTINCT company) AS hiring_companies, count(DISTINCT source) AS sources
      FROM stream_snapshots GROUP BY 1)
ORDER BY snapshot_date"""


_NOT_NULL = [
    ("staged_postings", "staged", ["posting_key", "listing_id", "source"]),
    ("snapshots", "snapshots", ["snapshot_id", "posting_key"]),
    ("resolved", "resolved", ["posting_key"]),
    ("lifecycle", "lifecycle", ["posting_key", "first_seen", "last_seen", "repost_count"]),
    ("enriched", "enriched", ["posting_key", "remote_type"]),
    ("job_skills", "job_skills", ["posting_key", "skill"]),
    ("posting_lifecycle", "posting_lifecycle", ["posting_key", "is_active", "ghost_suspected"]),
    ("market_trends", "market_trends", ["snapshot_date"]),
    ("salary_benchmarks", "salary_benchmarks", ["role_category"]),
    ("skill_demand", "skill_demand", ["skill"]),
    ("active_matches", "active_matches", ["posting_key", "fit_score"]),
]
_UNIQUE = [("snapshots", "snapshots", "snapshot_id"), ("resolved", "resolved", "posting_key"),
           ("lifecycle", "lifecycle", "posting_key"), ("enriched", "enriched", "posting_key"),
           ("posting_lifecycle", "posting_lifecycle", "posting_key"), ("market_trends", "market_trends", "snapshot_date"),
           ("skill_demand", "skill_demand", "skill"), ("active_matches", "active_matches", "posting_key")]
_ALL_MODELS = ("staged", "snapshots", "resolved", "lifecycle", "enriched", "job_skills", "posting_lifecycle",
               "market_trends", "salary_benchmarks", "skill_demand", "active_matches")

AUDIT_NOT_NULL_SQL = _with(*_ALL_MODELS) + "\nUNION ALL\n".join(
    f"SELECT '{model}' AS model, '{col}' AS column_name, count(*) FILTER (WHERE {col} IS NULL) AS null_rows, "
    f"count(*) FILTER (WHERE {col} IS NULL) = 0 AS passed FROM {cte}"
    for model, cte, cols in _NOT_NULL for col in cols)

AUDIT_UNIQUE_SQL = _with(*_ALL_MODELS) + "\nUNION ALL\n".join(
    f"SELECT '{model}' AS model, '{col}' AS column_name, CAST({col} AS VARCHAR) AS key_value, count(*) AS occurrences "
    f"FROM {cte} WHERE {col} IS NOT NULL GROUP BY {col} HAVING count(*) > 1"
    for model, cte, col in _UNIQUE)

EXPORT_MARTS_SQL = _with("active_matches", "market_trends", "posting_lifecycle", "salary_benchmarks", "skill_demand") + (
    "SELECT 'active_jobs' AS extract, count(*) AS row_count FROM active_matches UNION ALL "
    "SELECT 'market_trends', count(*) FROM market_trends UNION ALL "
    "SELECT 'posting_lifecycle', count(*) FROM posting_lifecycle UNION ALL "
    "SELECT 'salary_benchmarks', count(*) FROM salary_benchmarks UNION ALL "
    "SELECT 'skill_demand', count(*) FROM skill_demand")


def _txt(path: str) -> str:
    return f"coalesce({path}, '')"


def _remote_of(*texts: str) -> str:
    cond = " OR ".join(f"contains(lower(coalesce({t}, '')), 'remote')" for t in texts)
    return f"CASE WHEN {cond} THEN true END"


def _first_nonempty(a: str, b: str) -> str:
    return f"CASE WHEN coalesce({a}, '') = '' THEN coalesce({b}, '') ELSE {a} END"


_ROUTES = """routes AS (
  SELECT ats, slug, min(name) AS company FROM board_registry
  WHERE ats IN ('greenhouse', 'lever', 'ashby') AND slug IS NOT NULL AND slug <> '' GROUP BY ats, slug)"""

_ENVELOPE_PATH = {"adzuna": "$.results", "usajobs": "$.SearchResult.SearchResultItems", "greenhouse": "$.jobs",
                  "lever": "$", "ashby": "$.jobs"}


def _items_sql(provider: str) -> str:
    path = _ENVELOPE_PATH[provider]
    routed = provider in ("greenhouse", "lever", "ashby")
    join = "JOIN routes r ON r.ats = b.source AND r.slug = b.slug" if routed else ""
    company = "r.company" if routed else "CAST(NULL AS VARCHAR)"
    return (f"SELECT b.fetched_at, {company} AS board_company, unnest(CAST(json_extract(b.body, '{path}') AS JSON[])) AS item "
            f"FROM board_responses b {join} WHERE b.source = '{provider}' AND json_valid(b.body) "
            f"AND json_type(b.body, '{path}') = 'ARRAY'")


_TAIL = "fetched_at AS ingested_at, CAST(item AS VARCHAR) AS raw_payload"

_MAPPED = {
    "adzuna": f"""SELECT 'adzuna' AS source, coalesce(item->>'id', 'None') AS source_posting_id,
  {_txt("item->'company'->>'display_name'")} AS company, {_txt("item->>'title'")} AS title,
  {_txt("item->'location'->>'display_name'")} AS location, {_txt("item->>'redirect_url'")} AS url,
  {_txt("item->>'description'")} AS description,
  {_remote_of("item->>'title'", "item->'location'->>'display_name'")} AS remote,
  TRY_CAST(item->>'salary_min' AS DOUBLE) AS salary_min, TRY_CAST(item->>'salary_max' AS DOUBLE) AS salary_max,
  'USD' AS salary_currency, {_iso_to_utc("item->>'created'")} AS posted_at, {_TAIL}
FROM ({_items_sql('adzuna')})""",
    "usajobs": f"""SELECT 'usajobs' AS source, coalesce(item->>'MatchedObjectId', 'None') AS source_posting_id,
  {_txt("item->'MatchedObjectDescriptor'->>'OrganizationName'")} AS company,
  {_txt("item->'MatchedObjectDescriptor'->>'PositionTitle'")} AS title,
  {_txt("item->'MatchedObjectDescriptor'->>'PositionLocationDisplay'")} AS location,
  {_txt("item->'MatchedObjectDescriptor'->>'PositionURI'")} AS url,
  {_txt("item->'MatchedObjectDescriptor'->'UserArea'->'Details'->>'JobSummary'")} AS description,
  {_remote_of("item->'MatchedObjectDescriptor'->>'PositionLocationDisplay'", "item->'MatchedObjectDescriptor'->>'PositionLocation'")} AS remote,
  TRY_CAST(item->'MatchedObjectDescriptor'->'PositionRemuneration'->0->>'MinimumRange' AS DOUBLE) AS salary_min,
  TRY_CAST(item->'MatchedObjectDescriptor'->'PositionRemuneration'->0->>'MaximumRange' AS DOUBLE) AS salary_max,
  'USD' AS salary_currency, {_iso_to_utc("item->'MatchedObjectDescriptor'->>'PublicationStartDate'")} AS posted_at,
  {_TAIL}
FROM ({_items_sql('usajobs')})""",
    "greenhouse": f"""SELECT 'ats:greenhouse' AS source, coalesce(item->>'id', 'None') AS source_posting_id,
  board_company AS company, {_txt("item->>'title'")} AS title, {_txt("item->'location'->>'name'")} AS location,
  {_txt("item->>'absolute_url'")} AS url, {_txt("item->>'content'")} AS description,
  {_remote_of("item->'location'->>'name'")} AS remote, CAST(NULL AS DOUBLE) AS salary_min,
  CAST(NULL AS DOUBLE) AS salary_max, CAST(NULL AS VARCHAR) AS salary_currency,
  {_iso_to_utc("item->>'updated_at'")} AS posted_at, {_TAIL}
FROM ({_items_sql('greenhouse')})""",
    "lever": f"""SELECT 'ats:lever' AS source, coalesce(item->>'id', 'None') AS source_posting_id,
  board_company AS company, {_txt("item->>'text'")} AS title, {_txt("item->'categories'->>'location'")} AS location,
  {_txt("item->>'hostedUrl'")} AS url, {_first_nonempty("item->>'descriptionPlain'", "item->>'description'")} AS description,
  {_remote_of("item->'categories'->>'location'")} AS remote, CAST(NULL AS DOUBLE) AS salary_min,
  CAST(NULL AS DOUBLE) AS salary_max, CAST(NULL AS VARCHAR) AS salary_currency,
  make_timestamp(TRY_CAST(item->>'createdAt' AS BIGINT) * 1000) AS posted_at, {_TAIL}
FROM ({_items_sql('lever')})""",
    "ashby": f"""SELECT 'ats:ashby' AS source, coalesce(item->>'id', 'None') AS source_posting_id,
  board_company AS company, {_txt("item->>'title'")} AS title, {_txt("item->>'location'")} AS location,
  {_first_nonempty("item->>'jobUrl'", "item->>'applyUrl'")} AS url,
  {_first_nonempty("item->>'descriptionPlain'", "item->>'descriptionHtml'")} AS description,
  CASE WHEN json_type(item, '$.isRemote') = 'BOOLEAN' THEN CAST(item->>'isRemote' AS BOOLEAN) END AS remote,
  CAST(NULL AS DOUBLE) AS salary_min, CAST(NULL AS DOUBLE) AS salary_max, CAST(NULL AS VARCHAR) AS salary_currency,
  {_iso_to_utc("item->>'publishedAt'")} AS posted_at, {_TAIL}
FROM ({_items_sql('ashby')})""",
}

MAP_ADZUNA_SQL = f"WITH {_ROUTES}\n{_MAPPED['adzuna']}"
MAP_USAJOBS_SQL = f"WITH {_ROUTES}\n{_MAPPED['usajobs']}"
MAP_GREENHOUSE_SQL = f"WITH {_ROUTES}\n{_MAPPED['greenhouse']}"
MAP_LEVER_SQL = f"WITH {_ROUTES}\n{_MAPPED['lever']}"
MAP_ASHBY_SQL = f"WITH {_ROUTES}\n{_MAPPED['ashby']}"

INGEST_BOARD_RESPONSES_SQL = f"WITH {_ROUTES},\nmapped AS (\n" + "\nUNION ALL\n".join(_MAPPED.values()) + f""")
SELECT * FROM mapped WHERE NOT starts_with(source, 'ats:') OR {_relevant('title')}"""

ATTACH_BOARDS_SQL = f"""WITH {_ROUTES}
SELECT b.source, b.slug, r.company, b.body, b.fetched_at
FROM board_responses b JOIN routes r ON r.ats = b.source AND r.slug = b.slug
WHERE b.source IN ('greenhouse', 'lever', 'ashby')"""

INFER_REMOTE_SQL = f"""SELECT source, source_posting_id, ingested_at,
  CASE WHEN NOT json_valid(raw_payload) THEN NULL
       WHEN source = 'adzuna' THEN {_remote_of("raw_payload->>'title'", "raw_payload->'location'->>'display_name'")}
       WHEN source = 'usajobs' THEN {_remote_of("raw_payload->'MatchedObjectDescriptor'->>'PositionLocationDisplay'", "raw_payload->'MatchedObjectDescriptor'->>'PositionLocation'")}
       WHEN source = 'ats:greenhouse' THEN {_remote_of("raw_payload->'location'->>'name'")}
       WHEN source = 'ats:lever' THEN {_remote_of("raw_payload->'categories'->>'location'")}
       WHEN source = 'ats:ashby' THEN CASE WHEN json_type(raw_payload, '$.isRemote') = 'BOOLEAN'
                                          THEN CAST(raw_payload->>'isRemote' AS BOOLEAN) END
  END AS remote
FROM landed_postings"""

# Every '$' of a page is tried, since RE2 finds no overlapping ranges by itself.
_RANGE = r"(?i)^\$((?:[0-9]{1,3}(?:,[0-9]{3})+|[0-9]+)(?:\.[0-9]+)?)(k?)[\s\pZ]*(?:[-–—]|to)[\s\pZ]*\$?((?:[0-9]{1,3}(?:,[0-9]{3})+|[0-9]+)(?:\.[0-9]+)?)(k?)"

FILL_TEXT_SALARIES_SQL = _with("snapshots") + f""", starts AS (
  SELECT listing_id, place, substr(page_text, place, 80) AS piece
  FROM (SELECT listing_id, page_text, unnest(range(1, length(page_text) + 1)) AS place FROM posting_pages)
  WHERE substr(page_text, place, 1) = '$'),
amounts AS (
  SELECT listing_id, place, CAST(replace(regexp_extract(piece, '{_RANGE}', 1), ',', '') AS DOUBLE) AS a, regexp_extract(piece, '{_RANGE}', 2) AS ak,
         CAST(replace(regexp_extract(piece, '{_RANGE}', 3), ',', '') AS DOUBLE) AS b, regexp_extract(piece, '{_RANGE}', 4) AS bk
  FROM starts WHERE regexp_matches(piece, '{_RANGE}')),
ranges AS (
  SELECT listing_id, place, CASE WHEN ak <> '' OR (bk <> '' AND a < 1000) THEN a * 1000 ELSE a END AS a, CASE WHEN bk <> '' THEN b * 1000 ELSE b END AS b FROM amounts),
stated AS (
  SELECT listing_id, least(a, b) AS low, greatest(a, b) AS high
  FROM (SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY place) AS n FROM ranges WHERE least(a, b) >= 20000 AND greatest(a, b) <= 1000000)
  WHERE n = 1),
listed AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY ingested_at DESC, snapshot_id) AS n FROM snapshots) WHERE n = 1)
SELECT l.listing_id, l.posting_key,
       CASE WHEN l.salary_min IS NULL AND l.salary_max IS NULL THEN s.low ELSE l.salary_min END AS salary_min,
       CASE WHEN l.salary_min IS NULL AND l.salary_max IS NULL THEN s.high ELSE l.salary_max END AS salary_max,
       CASE WHEN l.salary_min IS NOT NULL OR l.salary_max IS NOT NULL THEN 'board' WHEN s.low IS NOT NULL THEN 'text' END AS salary_source
FROM listed l LEFT JOIN stated s USING (listing_id)"""

DAILY_MATCH_DIGEST_SQL = _with("resolved") + """, logged AS (
  SELECT profile_id, posting_key, fit_score, scored_at FROM profile_fit
  UNION ALL SELECT 1, posting_key, fit_score, scored_at FROM job_fit),
first_days AS (
  SELECT profile_id, posting_key, CAST(min(scored_at) AS DATE) AS digest_date FROM logged
  WHERE profile_id IN (SELECT profile_id FROM candidate_profiles) GROUP BY profile_id, posting_key),
scores AS (
  SELECT * FROM (SELECT d.*, l.fit_score, row_number() OVER (PARTITION BY d.profile_id, d.posting_key ORDER BY l.scored_at DESC, l.fit_score DESC NULLS LAST) AS n
                 FROM first_days d JOIN logged l ON l.profile_id = d.profile_id AND l.posting_key = d.posting_key AND CAST(l.scored_at AS DATE) = d.digest_date)
  WHERE n = 1)
SELECT s.profile_id, s.digest_date, rank() OVER (PARTITION BY s.profile_id, s.digest_date ORDER BY s.fit_score DESC NULLS LAST) AS fit_rank,
       s.posting_key, s.fit_score, r.company, r.title, r.url
FROM scores s JOIN resolved r USING (posting_key)
WHERE EXISTS (SELECT 1 FROM snapshots p WHERE p.posting_key = s.posting_key AND p.ingested_at >= CAST(s.digest_date AS TIMESTAMP) - INTERVAL 12 HOURS
              AND p.ingested_at < CAST(s.digest_date AS TIMESTAMP) + INTERVAL 24 HOURS)"""

_TRACKED = ["company", "description", "location", "remote", "salary_max", "salary_min", "title", "url"]

TRACK_LISTING_CHANGES_SQL = _with("snapshots") + f""", compared AS (
  SELECT *, row_number() OVER listing AS place,
         list_filter([{', '.join(f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER listing THEN '{c}' END" for c in _TRACKED)}], lambda x: x IS NOT NULL) AS differing
  FROM snapshots WHERE source_posting_id IS DISTINCT FROM 'None' WINDOW listing AS (PARTITION BY listing_id ORDER BY ingested_at)),
versioned AS (
  SELECT *, sum(CASE WHEN place = 1 OR len(differing) > 0 THEN 1 ELSE 0 END) OVER (PARTITION BY listing_id ORDER BY ingested_at) AS version FROM compared)
SELECT listing_id, version, min(ingested_at) AS valid_from,
  lead(min(ingested_at)) OVER (PARTITION BY listing_id ORDER BY version) AS valid_to, count(*) AS n_snapshots,
  CASE WHEN version = 1 THEN [] ELSE arg_min(differing, ingested_at) END AS changed,
  {', '.join(f'min({c}) AS {c}' for c in ['posting_key', 'company', 'title', 'location', 'url', 'description', 'remote', 'salary_min', 'salary_max'])}
FROM versioned GROUP BY listing_id, version"""

RECOVER_LOST_MESSAGES_SQL = _with_stream() + """SELECT "partition", "offset", source, source_posting_id, company, title,
  location, url, description, remote, salary_min, salary_max, salary_currency, posted_at, ingested_at, raw_payload
FROM stream_landed
WHERE (source, source_posting_id, ingested_at) NOT IN (SELECT (source, source_posting_id, ingested_at) FROM landed_postings)
  AND source IS NOT NULL AND source_posting_id IS NOT NULL AND ingested_at <= (SELECT max(ingested_at) FROM landed_postings)
QUALIFY row_number() OVER (PARTITION BY source, source_posting_id, ingested_at ORDER BY "partition", "offset") = 1"""
