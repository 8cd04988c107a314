"""Declared schemas: canonical postings, logs, payload shapes and outputs."""


# One observation of a listing as landed; times are text on the wire.
LANDED_DDL = (
    "source string, source_posting_id string, company string, title string, "
    "location string, url string, description string, remote boolean, "
    "salary_min double, salary_max double, salary_currency string, "
    "posted_at string, ingested_at timestamp_ntz, raw_payload string"
)

# Canonical posting produced by the board mappers (posted_at already parsed).
CANONICAL_COLUMNS = [
    "source", "source_posting_id", "company", "title", "location", "url",
    "description", "remote", "salary_min", "salary_max", "salary_currency",
    "posted_at", "ingested_at", "raw_payload",
]

STAGED_COLUMNS = [
    "source", "source_posting_id", "company", "title", "location", "url",
    "description", "remote", "salary_min", "salary_max", "salary_currency",
    "posted_at", "ingested_at", "company_norm", "title_norm", "location_norm",
    "posting_key", "listing_id", "raw_payload",
]

SNAPSHOT_COLUMNS = [
    "snapshot_id", "posting_key", "listing_id", "source", "source_posting_id",
    "company", "title", "location", "url", "remote", "salary_min", "salary_max",
    "salary_currency", "posted_at", "ingested_at", "description",
]

RESOLVED_COLUMNS = [
    "posting_key", "company", "title", "location", "url", "source", "remote",
    "salary_min", "salary_max", "salary_currency", "posted_at",
    "last_snapshot_at", "description",
]

ENRICHMENT_DDL = (
    "posting_key string, skills array<string>, seniority string, remote_type string, "
    "role_category string, min_years_experience int, extracted_at timestamp_ntz"
)
ENRICHMENT_COLUMNS = [
    "posting_key", "skills", "seniority", "remote_type", "role_category",
    "min_years_experience", "extracted_at",
]
EXTRACTED_FIELDS = ["skills", "seniority", "remote_type", "role_category", "min_years_experience"]

FIT_DDL = "posting_key string, fit_score int, verdict string, reason string, scored_at timestamp_ntz"
FIT_COLUMNS = ["posting_key", "fit_score", "verdict", "reason", "scored_at"]

# Message value of the posting topic: the canonical posting as JSON, with
# raw_payload as a nested object (read back as JSON text).
MESSAGE_VALUE_DDL = (
    "source string, source_posting_id string, company string, title string, "
    "location string, url string, description string, remote boolean, "
    "salary_min double, salary_max double, salary_currency string, "
    "posted_at string, ingested_at string, raw_payload string"
)

# Envelope shapes of the board responses; items are kept as JSON text.
ADZUNA_ENVELOPE = "results array<string>"
USAJOBS_ENVELOPE = "SearchResult struct<SearchResultItems array<string>>"
JOBS_ENVELOPE = "jobs array<string>"
LEVER_ENVELOPE = "array<string>"

ADZUNA_ITEM = (
    "id string, title string, company struct<display_name string>, "
    "location struct<display_name string>, redirect_url string, description string, "
    "salary_min string, salary_max string, created string"
)
USAJOBS_ITEM = (
    "MatchedObjectId string, MatchedObjectDescriptor struct<PositionTitle string, "
    "OrganizationName string, PositionLocationDisplay string, PositionLocation string, "
    "PositionURI string, UserArea struct<Details struct<JobSummary string>>, "
    "PositionRemuneration array<struct<MinimumRange string, MaximumRange string>>, "
    "PublicationStartDate string>"
)
GREENHOUSE_ITEM = (
    "id string, title string, location struct<name string>, absolute_url string, "
    "content string, updated_at string"
)
LEVER_ITEM = (
    "id string, text string, categories struct<location string>, hostedUrl string, "
    "descriptionPlain string, description string, createdAt string"
)
ASHBY_ITEM = (
    "id string, title string, location string, jobUrl string, applyUrl string, "
    "descriptionPlain string, descriptionHtml string, isRemote boolean, publishedAt string"
)
