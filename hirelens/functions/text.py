"""Normalization rules that turn raw company, title and location text into keys.

All rules are native column expressions, so they run inside whole-stage
codegen on the executors. A word character is any Unicode letter or digit
(or '_'), so 'Café Co.' keeps 'café' while 'Co.' is dropped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as part of a word when matching whole words.
WORD_CHARS = r"\p{L}\p{N}_"

# Legal-form words removed from company names.
COMPANY_NOISE_WORDS = ["inc", "llc", "ltd", "corp", "co", "the", "company"]

# Seniority, level and work-mode words removed from titles.
TITLE_NOISE_WORDS = [
    "sr", "snr", "senior", "jr", "junior", "staff", "lead", "principal",
    "i", "ii", "iii", "iv", "v", "remote", "hybrid", "onsite", "contract",
    "fulltime", "full-time", "full time", "parttime", "part-time", "part time",
]

# Title keywords that mark a data or analytics role on ATS boards; matched
# against ' ' + lower(title) + ' '.
RELEVANT_TITLE_KEYWORDS = [
    "analyt", "data engineer", "data analyst", "business intelligence", " bi ",
    "analytics engineer",
]


def whole_words_pattern(words: list[str]) -> str:
    """Regex matching any of ``words`` not adjacent to a word character."""
    alternatives = "|".join(w.replace(" ", r"\ ") for w in words)
    return rf"(?<![{WORD_CHARS}])(?:{alternatives})(?![{WORD_CHARS}])"


COMPANY_NOISE_PATTERN = whole_words_pattern(COMPANY_NOISE_WORDS)
TITLE_NOISE_PATTERN = whole_words_pattern(TITLE_NOISE_WORDS)


def _text(col: Column | str) -> Column:
    return F.coalesce(F.col(col) if isinstance(col, str) else col, F.lit(""))


def slug(col: Column | str) -> Column:
    """Lower-case; each run of characters outside a-z0-9 becomes '-'; outer '-' stripped."""
    dashed = F.regexp_replace(F.lower(_text(col)), "[^a-z0-9]+", "-")
    return F.regexp_replace(dashed, "^-+|-+$", "")


def company_norm(col: Column | str) -> Column:
    """Company key: punctuation and legal-form words dropped, then slugged."""
    text = F.lower(F.trim(_text(col)))
    text = F.regexp_replace(text, "[,.]", " ")
    text = F.regexp_replace(text, COMPANY_NOISE_PATTERN, " ")
    return slug(text)


def title_norm(col: Column | str) -> Column:
    """Title core: seniority, level and work-mode words dropped wherever they stand."""
    text = F.regexp_replace(F.lower(_text(col)), TITLE_NOISE_PATTERN, " ")
    return slug(text)


def location_norm(col: Column | str) -> Column:
    """'remote' when the location mentions it anywhere, else the slug of the place."""
    text = F.lower(F.trim(_text(col)))
    return F.when(text.contains("remote"), F.lit("remote")).otherwise(slug(text))


def posting_key(company_key: Column | str, title_key: Column | str, location_key: Column | str) -> Column:
    """company|title|location; empty parts keep their separators."""
    return F.concat(_text(company_key), F.lit("|"), _text(title_key), F.lit("|"), _text(location_key))


def listing_id(source: Column | str, source_posting_id: Column | str) -> Column:
    """One board's advert: source ':' source_posting_id."""
    return F.concat(_text(source), F.lit(":"), _text(source_posting_id))


def mentions_any(text: Column, keywords: list[str]) -> Column:
    """TRUE when ``text`` contains any keyword as a substring."""
    cond = F.lit(False)
    for kw in keywords:
        cond = cond | text.contains(kw)
    return cond


def is_relevant_title(title: Column | str) -> Column:
    """Whether a title names a data or analytics role (padded, case-insensitive)."""
    padded = F.concat(F.lit(" "), F.lower(_text(title)), F.lit(" "))
    return mentions_any(padded, RELEVANT_TITLE_KEYWORDS)


def contains_remote(*cols: Column) -> Column:
    """TRUE when any text mentions 'remote' (case ignored), else NULL; never FALSE."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.coalesce(F.lower(c).contains("remote"), F.lit(False))
    return F.when(cond, F.lit(True))


def strict_json(text: Column | str) -> Column:
    """The text if it is exactly one JSON value, else NULL: no trailing text, joined values or single quotes."""
    c = F.col(text) if isinstance(text, str) else text
    listed = F.try_parse_json(F.concat(F.lit("["), c, F.lit("]")))
    one = F.try_variant_get(listed, "$[0]", "variant").isNotNull() & F.try_variant_get(listed, "$[1]", "variant").isNull()
    return F.when(one & F.try_parse_json(c).isNotNull(), c)
