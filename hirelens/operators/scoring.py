"""Fit scoring backends: a 0-100 score, a verdict and a one-sentence reason per posting.

The default :class:`RuleScorer` adds integer points for the factors a
candidate cares about: stack overlap 40, title or role 20, seniority 10,
salary floor 15 and location 15. A dealbreaker caps the score at 20.
``strong`` is 70 or more, ``possible`` 40 or more, else ``weak``. The
profile is one row chosen by key; its values become literals in the plan,
so no join is needed to score every posting against it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.operators.extraction import described
from hirelens.sources.messages import batch_stamp

MAX_DESCRIPTION_CHARS = 3000
#: The profile whose scores the fit log holds.
DEFAULT_PROFILE = 1
VERDICTS = ["strong", "possible", "weak"]

SCORE_SCHEMA = "posting_key string, fit_score int, verdict string, reason string, error string"


def load_profile(profiles: DataFrame, profile_id: int = DEFAULT_PROFILE) -> dict:
    """The profile with ``profile_id`` as a plain dict (exactly one row by key)."""
    rows = profiles.filter(F.col("profile_id") == profile_id).limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"expected one profile {profile_id}, found {len(rows)}")
    return rows[0].asDict()


def _lower_list(values) -> list[str]:
    return [v.lower() for v in (values or []) if v]


def _any_contains(text: Column, needles: list[str]) -> Column:
    cond = F.lit(False)
    for n in needles:
        cond = cond | text.contains(n)
    return cond


class RuleScorer:
    """Offline scoring rules over enriched fields and the first ``max_chars`` description characters, or all with None."""

    def __init__(self, profile: dict, max_chars: int | None = MAX_DESCRIPTION_CHARS):
        self.profile = profile
        self.max_chars = max_chars

    def score_columns(self) -> tuple[Column, Column, Column]:
        p = self.profile
        stack = _lower_list(p.get("core_stack"))
        skills = F.transform(F.coalesce(F.col("skills"), F.array().cast("array<string>")), lambda s: F.lower(F.trim(s)))
        overlap = F.size(F.array_intersect(F.array_distinct(skills), F.array(*[F.lit(s) for s in stack]).cast("array<string>")))
        stack_pts = (F.round(F.lit(40) * overlap / F.lit(len(stack))).cast("int") if stack else F.lit(0))

        title = F.lower(F.coalesce(F.col("title"), F.lit("")))
        targets = _lower_list(p.get("target_titles"))
        role = F.lower(F.coalesce(F.col("role_category"), F.lit("")))
        title_hit = _any_contains(title, targets) | role.isin(targets) if targets else F.lit(False)
        title_pts = F.when(title_hit, F.lit(20)).otherwise(F.lit(0))

        levels = _lower_list(p.get("seniority"))
        seniority_pts = F.when(F.lower(F.col("seniority")).isin(levels), F.lit(10)).otherwise(F.lit(0)) if levels else F.lit(0)

        floor = p.get("salary_floor_usd")
        top = F.coalesce(F.col("salary_max"), F.col("salary_min"))
        if floor:
            salary_pts = F.when(top.isNull(), F.lit(7)).when(top >= floor, F.lit(15)).otherwise(F.lit(0))
        else:
            salary_pts = F.lit(15)

        places = _lower_list(p.get("locations"))
        remote_ok = any("remote" in x for x in places) or "remote" in (p.get("remote_preference") or "").lower()
        hybrid_ok = "hybrid" in (p.get("remote_preference") or "").lower()
        loc = F.lower(F.coalesce(F.col("location"), F.lit("")))
        rtype = F.lower(F.coalesce(F.col("remote_type"), F.lit("")))
        place_hit = _any_contains(loc, [x for x in places if x != "remote"])
        location_pts = (F.when((rtype == "remote") & F.lit(remote_ok), F.lit(15)).when(place_hit, F.lit(15))
                        .when((rtype == "hybrid") & F.lit(hybrid_ok), F.lit(10)).otherwise(F.lit(0)))

        text = F.lower(described(self.max_chars))
        breakers = _lower_list(p.get("dealbreakers"))
        blocked = _any_contains(text, breakers)
        if any("onsite" in b for b in breakers):
            blocked = blocked | ((rtype == "onsite") & ~place_hit)

        raw = stack_pts + title_pts + seniority_pts + salary_pts + location_pts
        score = F.when(blocked, F.least(raw, F.lit(20))).otherwise(raw).cast("int")
        verdict = F.when(score >= 70, F.lit("strong")).when(score >= 40, F.lit("possible")).otherwise(F.lit("weak"))
        reason = F.concat(
            F.lit("Matches "), overlap.cast("string"), F.lit(f" of {len(stack)} core skills"),
            F.when(title_hit, F.lit(", a target role")).otherwise(F.lit(", not a target role")),
            F.when(location_pts > 0, F.lit(", workable location")).otherwise(F.lit(", location does not fit")),
            F.when(blocked, F.lit(", and hits a dealbreaker.")).otherwise(F.lit(".")))
        return score, verdict, reason

    def extract(self, pending: DataFrame) -> DataFrame:
        score, verdict, reason = self.score_columns()
        return pending.select("posting_key", score.alias("fit_score"), verdict.alias("verdict"), reason.alias("reason"),
                              F.lit(None).cast("string").alias("error"))


def scored_rows(pending: DataFrame, scorer: RuleScorer, now: dt.datetime | None = None) -> DataFrame:
    """(posting_key, fit_score, verdict, reason, scored_at) for every pending posting."""
    out = scorer.extract(pending).drop("error")
    return out.withColumn("scored_at", batch_stamp(now))
