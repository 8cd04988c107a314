"""Postings that advertise one role in several places, recognised by nearly identical page texts.

Two pages of one employer and title belong together when they share most of their
phrases (runs of three words). Comparing all pages of an employer would grow with
the square of their number, so pairs come from an index on rare phrases: two texts
that share enough always share one of their rarest phrases. What most pages of a
role have in common is settled first by comparing each page with two others per
phrase; the remaining pairs are only those between groups that are still apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.operators.groups import connected_groups
from hirelens.operators.staging import with_posting_key
from hirelens.session import new_run_dir
from hirelens.sources.tables import store


def phrases(text: Column | str, *context: Column | str) -> Column:
    """Hashes of the distinct runs of three words in ``text``, told apart by ``context`` too.

    Words are runs of letters or digits; case, spacing and punctuation do not matter.
    """
    found = F.transform(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)), F.lower)
    runs = F.transform(F.array(found), lambda words: F.when(F.size(words) >= 3, F.transform(  # inside a lambda the words are found once
        F.sequence(F.lit(1), F.size(words) - 2), lambda i: F.xxhash64(*context, *(F.element_at(words, i + k) for k in range(3))))))
    return F.array_distinct(F.coalesce(runs[0], F.array().cast("array<bigint>")))


def _least(share: float | Column, n: str) -> Column:
    """``share`` of ``n`` rounded up, but never too high by a rounding error."""
    return F.ceil(share * F.col(n) - F.lit(1e-6)).cast("int")


def _rare_phrases(texts: DataFrame, threshold: float) -> DataFrame:
    """(phrase, text_id, n, indexed): the rarest phrases of each text, enough to meet every text like it.

    ``indexed`` marks those that suffice on the side of the shorter text.
    """
    spread = texts.select("text_id", "n", F.explode("phrases").alias("phrase"))
    held = spread.groupBy("phrase").agg(F.count("*").alias("held"))
    place = F.row_number().over(Window.partitionBy("text_id").orderBy("held", "phrase"))
    ranked = spread.join(held, "phrase").withColumn("place", place)
    shorter = 2 * threshold / (1 + threshold)
    return ranked.where((F.col("held") > 1) & (F.col("place") <= F.col("n") - _least(threshold, "n") + 1)).select(
        "phrase", "text_id", "n", (F.col("place") <= F.col("n") - _least(shorter, "n") + 1).alias("indexed"))


def _star_pairs(rare: DataFrame, threshold: float) -> DataFrame:
    """Each text with two others that hold one of its rare phrases and have about its length."""
    length = F.log("n") / -F.log(F.lit(threshold))
    bands = F.array(F.struct(F.lit(0).alias("shift"), F.floor(length).alias("band")), F.struct(F.lit(1).alias("shift"), F.floor(length + 0.5).alias("band")))
    banded = rare.select("phrase", "text_id", F.explode(bands).alias("size"))
    centres = banded.groupBy("phrase", "size").agg(F.array(*[F.min_by("text_id", F.xxhash64("text_id", F.lit(i))) for i in range(2)]).alias("centres"))
    return banded.join(centres, ["phrase", "size"]).select(F.col("text_id").alias("a"), F.explode("centres").alias("b"))


def _pairs_between(rare: DataFrame, groups: DataFrame, threshold: float) -> DataFrame:
    """All pairs that share a rare phrase and are in different groups."""
    known = rare.join(groups.withColumnRenamed("id", "text_id"), "text_id", "left").withColumn("group", F.coalesce("group", "text_id"))
    shorter = known.where("indexed").select("phrase", F.col("group").alias("other"), F.col("text_id").alias("b"), F.col("n").alias("n_b"))
    others = shorter.select("phrase", "other").distinct()
    return (known.join(others, "phrase").where("group <> other").join(shorter, ["phrase", "other"])
            .where((F.col("n_b") <= F.col("n")) & (F.col("n_b") >= _least(threshold, "n"))).select(F.col("text_id").alias("a"), "b"))


def _confirmed(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """The pairs whose whole sets of phrases are alike enough."""
    once = pairs.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    both = once.join(texts.select(F.col("text_id").alias("a"), F.col("phrases").alias("phrases_a")), "a").join(
        texts.select(F.col("text_id").alias("b"), F.col("phrases").alias("phrases_b")), "b")
    shared = both.select("a", "b", F.size(F.array_intersect("phrases_a", "phrases_b")).alias("shared"), (F.size("phrases_a") + F.size("phrases_b")).alias("total"))
    return shared.where(F.col("shared") >= F.lit(str(threshold)).cast("decimal(10,9)") * (F.col("total") - F.col("shared"))).select("a", "b")


def merge_relocated_postings(pages: DataFrame, threshold: float = 0.8) -> DataFrame:
    """One row per posting key with the role it belongs to: (posting_key, role_key, n_keys, n_pages).

    ``pages`` needs company, title, location and page_text; pages without a company
    or title key are dropped. Two pages match if both keys are equal and they share
    at least ``threshold`` of the phrases found in either. Keys with matching pages
    are one role, also through a chain of others. role_key is the role's smallest
    posting key; n_keys and n_pages count its keys and their pages. Pages with fewer
    than three words match none. Repeated pages count each time.

    Phrases and texts are told apart by 64-bit hashes. Work is spread by phrase, not
    by employer, so an employer with a large share of all pages still uses many tasks.
    """
    spark, folder = pages.sparkSession, new_run_dir(pages.sparkSession, "relocated")
    keyed = with_posting_key(pages).where("company_norm <> '' AND title_norm <> ''")
    read = store(keyed.select("posting_key", F.xxhash64("company_norm", "title_norm").alias("role"), phrases("page_text", "company_norm", "title_norm").alias("phrases"))
                 .withColumns({"n": F.size("phrases"), "text_id": F.xxhash64("phrases")}), f"{folder}/pages")
    worded = read.where("n > 0")
    several = worded.groupBy("role").agg(F.min("text_id").alias("low"), F.max("text_id").alias("high")).where("low < high").select("role")
    texts = store(worded.join(several, "role", "left_semi").dropDuplicates(["text_id"]).select("text_id", "n", "phrases"), f"{folder}/texts")
    rare = store(_rare_phrases(texts, threshold), f"{folder}/rare")
    near = store(_confirmed(_star_pairs(rare, threshold), texts, threshold), f"{folder}/near")
    apart = _confirmed(_pairs_between(rare, connected_groups(near), threshold), texts, threshold)

    holders = worded.select("text_id", "posting_key").distinct()
    first = holders.groupBy("text_id").agg(F.min("posting_key").alias("first_key"))
    matched = near.union(apart).join(first.toDF("a", "key_a"), "a").join(first.toDF("b", "key_b"), "b").select("key_a", "key_b")
    roles = connected_groups(matched.union(holders.join(first, "text_id").select("posting_key", "first_key")))
    counted = read.groupBy("posting_key").agg(F.count("*").alias("pages"))
    placed = counted.join(roles.toDF("posting_key", "role_key"), "posting_key", "left").withColumn("role_key", F.coalesce("role_key", "posting_key"))
    sizes = placed.groupBy("role_key").agg(F.count("*").alias("n_keys"), F.sum("pages").alias("n_pages"))
    return placed.join(sizes, "role_key").select("posting_key", "role_key", "n_keys", "n_pages")
