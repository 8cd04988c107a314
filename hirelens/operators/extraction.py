"""Field extraction backends: skills, seniority, remote type, role and years from posting text.

Two backends share one contract: given pending postings they return the
five extracted fields and an ``error`` column (NULL on success).

* :class:`RuleExtractor` (the default) uses native column expressions: words
  and short phrases looked up among all known skill spellings, and ordered
  patterns for the enumerated fields.
* :class:`CallableExtractor` sends each request to a user function (for
  example a model client) through ``mapInPandas``: one call per Arrow
  batch, one client per partition, nothing collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_DESCRIPTION_CHARS = 8000

# Canonical skill names the rule backend looks for.
SKILL_DICTIONARY = [
    "SQL", "Python", "R", "Scala", "Java", "Go", "JavaScript", "TypeScript", "dbt", "Snowflake", "BigQuery",
    "Redshift", "Databricks", "Spark", "Kafka", "Flink", "Airflow", "Dagster", "Prefect", "Fivetran", "Airbyte",
    "Looker", "Tableau", "Power BI", "Metabase", "Superset", "Qlik", "Excel", "AWS", "GCP", "Azure", "PostgreSQL",
    "MySQL", "SQL Server", "MongoDB", "Git", "Terraform", "Kubernetes", "Docker", "PyTorch", "TensorFlow",
    "scikit-learn", "pandas", "Node.js", "Hadoop", "SAS",
]

# Extracted enumerations.
SENIORITY_LEVELS = ["junior", "mid", "senior", "staff", "lead", "manager", "unknown"]
REMOTE_TYPES = ["remote", "hybrid", "onsite", "unknown"]
ROLE_CATEGORIES = ["Analytics Engineer", "Data Engineer", "Data Analyst", "BI", "Data Scientist", "ML Engineer", "Other"]

EXTRACTED_SCHEMA = ("posting_key string, skills array<string>, seniority string, remote_type string, "
                    "role_category string, min_years_experience int, error string")


def request_text(max_chars: int = MAX_DESCRIPTION_CHARS) -> Column:
    """The text one request carries: title, company, location and the description's first ``max_chars``."""
    return F.concat_ws("\n", F.coalesce(F.col("title"), F.lit("")), F.coalesce(F.col("company"), F.lit("")),
                       F.coalesce(F.col("location"), F.lit("")),
                       described(max_chars))


def described(max_chars: int | None) -> Column:
    """The description, whole or up to ``max_chars``; empty where there is none."""
    text = F.coalesce(F.col("description"), F.lit(""))
    return text if max_chars is None else F.substring(text, 1, max_chars)


# "R&D" and "Go to market" hold no skill, though R and Go are skills.
_NO_SKILL = r"(?<![\p{L}\p{N}_])\p{L}{1,2} ?& ?\p{L}{1,2}(?![\p{L}\p{N}_])|(?<![\p{L}\p{N}_])Go[\s-]to\b"


def phrase_keys(text: Column | str, lengths: list[int]) -> Column:
    """Lookup keys of the runs of as many words as ``lengths`` name, each key once.

    Words are runs of letters, digits, '_', '+' and '#'. A key joins its words, so
    'Power BI', 'Power-BI' and 'PowerBI' have one. Case counts only for keys of one
    or two characters, such as R and Go.
    """
    found = F.regexp_extract_all(F.regexp_replace(text, _NO_SKILL, " | "), F.lit(r"[\p{L}\p{N}_+#]+"), F.lit(0))

    def runs(words: Column, n: int) -> Column:
        joined = F.transform(F.sequence(F.lit(1), F.size(words) - (n - 1)), lambda i: F.array_join(F.slice(words, i, n), ""))
        return F.when(F.size(words) >= n, joined).otherwise(F.array().cast("array<string>"))

    keys = F.transform(F.array(found), lambda words: F.concat(*[runs(words, n) for n in lengths]))[0]  # inside a lambda the words are found once
    return F.array_distinct(F.transform(keys, lambda k: F.when(F.length(k) > 2, F.lower(k)).otherwise(k)))


def skill_lookup(spark: SparkSession, aliases: DataFrame | None = None) -> DataFrame:
    """(words, key, skill): every spelling of the dictionary and of ``aliases``, with its lookup key and number of words.

    The dictionary is made of literals, so Spark knows how small the lookup is and need not shuffle what is joined to it.
    """
    spellings = spark.range(1).select(F.explode(F.array(*map(F.lit, SKILL_DICTIONARY))).alias("alias")).select("alias", F.col("alias").alias("canonical"))
    if aliases is not None:
        spellings = spellings.union(aliases.select("alias", "canonical"))
    words = F.regexp_extract_all("alias", F.lit(r"[\p{L}\p{N}_+#]+"), F.lit(0))
    keyed = spellings.select(F.size(words).alias("words"), F.array_join(words, "").alias("key"), F.col("canonical").alias("skill")).where("words > 0 AND skill IS NOT NULL")
    return keyed.withColumn("key", F.when(F.length("key") > 2, F.lower("key")).otherwise(F.col("key"))).distinct()


def seniority_from(title: Column) -> Column:
    t = F.lower(F.coalesce(title, F.lit("")))
    return (F.when(t == "", F.lit("unknown"))
            .when(t.rlike(r"\b(manager|director|head of|vp)\b"), F.lit("manager"))
            .when(t.rlike(r"\b(staff|principal)\b"), F.lit("staff"))
            .when(t.rlike(r"\blead\b"), F.lit("lead"))
            .when(t.rlike(r"\b(senior|sr|snr)\b"), F.lit("senior"))
            .when(t.rlike(r"\b(junior|jr|entry|intern|associate)\b"), F.lit("junior"))
            .otherwise(F.lit("mid")))


def remote_type_from(title: Column, location: Column, description: Column) -> Column:
    head = F.lower(F.concat_ws(" ", F.coalesce(title, F.lit("")), F.coalesce(location, F.lit(""))))
    body = F.lower(F.coalesce(description, F.lit("")))

    def mode(t: Column) -> Column:
        return (F.when(t.contains("hybrid"), F.lit("hybrid")).when(t.contains("remote"), F.lit("remote"))
                .when(t.rlike(r"on-?site|in[- ]office"), F.lit("onsite")))

    return F.coalesce(mode(head), mode(body), F.lit("unknown"))


def role_from(title: Column) -> Column:
    t = F.lower(F.coalesce(title, F.lit("")))
    return (F.when(t.contains("analytics engineer"), F.lit("Analytics Engineer"))
            .when(t.rlike(r"data (engineer|architect|platform)|ingénieur données|ingeniero de datos|dateningenieur"),
                  F.lit("Data Engineer"))
            .when(t.rlike(r"\b(ml|machine learning)\b.*engineer|mlops"), F.lit("ML Engineer"))
            .when(t.contains("data scientist") | t.contains("data science"), F.lit("Data Scientist"))
            .when(t.rlike(r"\bbi\b|business intelligence"), F.lit("BI"))
            .when(t.rlike(r"program analyst"), F.lit("Other"))
            .when(t.rlike(r"analyst|analytics"), F.lit("Data Analyst"))
            .otherwise(F.lit("Other")))


def years_from(text: Column) -> Column:
    """The first number of years that is not an age."""
    found = F.regexp_extract(text, r"(?i)(\d{1,2})\s*\+?\s*(?:-\s*\d{1,2}\s*)?years?\b(?!\s+(?:of age|old)\b)", 1)
    return F.when(found != "", found.cast("int"))


class RuleExtractor:
    """Default offline backend: fixed rules as native expressions; never fails a row.

    ``max_chars`` None reads whole descriptions.
    """

    def __init__(self, aliases: DataFrame | None = None, max_chars: int | None = MAX_DESCRIPTION_CHARS):
        self.aliases = aliases
        self.max_chars = max_chars

    def extract(self, pending: DataFrame) -> DataFrame:
        """One row per posting key; its skills come from joining its words and short phrases to all known spellings."""
        text = request_text(self.max_chars)
        lookup = skill_lookup(pending.sparkSession, self.aliases)
        lengths = sorted(r.words for r in lookup.select("words").distinct().collect())
        read = pending.select(
            "posting_key", seniority_from(F.col("title")).alias("seniority"), remote_type_from(F.col("title"), F.col("location"), described(self.max_chars)).alias("remote_type"),
            role_from(F.col("title")).alias("role_category"), years_from(text).alias("min_years_experience"), phrase_keys(text, lengths).alias("keys"))
        keys = F.concat(F.array(F.lit(None).cast("string")), F.col("keys"))  # the empty key keeps postings without any skill
        spread = read.select(*read.columns[:-1], F.explode(keys).alias("key"))  # on its own, so that the texts are read once and not for every key
        found = spread.join(lookup.drop("words"), "key", "left").where("key IS NULL OR skill IS NOT NULL").groupBy("posting_key", "seniority", "remote_type", "role_category", "min_years_experience").agg(
            F.array_sort(F.collect_set("skill")).alias("skills"))
        return found.select("posting_key", "skills", "seniority", "remote_type", "role_category", "min_years_experience", F.lit(None).cast("string").alias("error"))


class CallableExtractor:
    """Backend that calls ``fn`` on batches of requests on the executors.

    ``fn`` takes a pandas DataFrame with ``posting_key`` and ``request`` and
    returns one row per request with the five fields and ``error`` (NULL on
    success). A rate quota is met by choosing ``partitions``: each partition
    is one sequential client, so the cluster makes at most that many calls
    at a time.
    """

    def __init__(self, fn: Callable[[pd.DataFrame], pd.DataFrame], max_chars: int = MAX_DESCRIPTION_CHARS,
                 partitions: int | None = None):
        self.fn = fn
        self.max_chars = max_chars
        self.partitions = partitions

    def extract(self, pending: DataFrame) -> DataFrame:
        requests = pending.select("posting_key", request_text(self.max_chars).alias("request"))
        if self.partitions:
            requests = requests.repartition(self.partitions, "posting_key")
        fn = self.fn

        def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                try:
                    out = fn(batch)
                except Exception as exc:  # a failed call fails every row of that batch, which stays pending
                    out = pd.DataFrame({"posting_key": batch["posting_key"], "error": str(exc)})
                for col in ["skills", "seniority", "remote_type", "role_category", "min_years_experience", "error"]:
                    if col not in out:
                        out[col] = None
                out["min_years_experience"] = pd.array(out["min_years_experience"], dtype="Int32")
                yield out[["posting_key", "skills", "seniority", "remote_type", "role_category",
                           "min_years_experience", "error"]]

        return requests.mapInPandas(call, EXTRACTED_SCHEMA)
