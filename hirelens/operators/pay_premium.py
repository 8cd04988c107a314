"""What a skill adds to or takes from pay, with role, remote work and other skills held equal."""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.operators import changes, marts, skills
from hirelens.operators.latest import latest_per_key

_SKILL, _ROLE, _REMOTE = "skill:", "role:", "remote"


def listing_factors(snapshots: DataFrame, extraction_log: DataFrame, aliases: DataFrame) -> DataFrame:
    """(log_pay, factors) of each listing with usable pay and an extraction, from its newest snapshot.

    Where extractions of a posting share the latest time, the skills of all count.
    """
    known = snapshots.where(F.col("source_posting_id").isNull() | (F.col("source_posting_id") != changes.NO_ID))
    newest = latest_per_key(known, "listing_id", [F.col("ingested_at").desc(), F.col("snapshot_id")])
    paid = newest.select("posting_key", F.ln(marts.salary_mid()).alias("log_pay"), marts.role_from_title(F.col("title")).alias("role"),
                         "remote").where("log_pay IS NOT NULL")
    age = F.rank().over(Window.partitionBy("posting_key").orderBy(F.col("extracted_at").desc()))
    latest = extraction_log.where("posting_key IS NOT NULL").withColumn("age", age).where("age = 1")
    named = skills.job_skills(latest, aliases).groupBy("posting_key").agg(F.collect_list(F.concat(F.lit(_SKILL), "skill")).alias("skills"))
    rows = paid.join(latest.select("posting_key").distinct(), "posting_key").join(named, "posting_key", "left")
    other = F.array_compact(F.array(F.concat(F.lit(_ROLE), "role"), F.when(F.col("remote"), F.lit(_REMOTE))))
    return rows.select("log_pay", F.concat(F.coalesce("skills", F.array().cast("array<string>")), other).alias("factors"))


def skill_pay_premium(listings: DataFrame) -> DataFrame:
    """(skill, n_listings, premium_pct) from the rows of :func:`listing_factors`.

    Log pay is a constant plus one effect for each factor. The effects have the
    least sum of squared errors over all listings plus squared effects, which draws
    rare skills towards no premium instead of leaving them out.
    """
    spark = listings.sparkSession
    schema = "skill string, n_listings bigint, premium_pct double"
    n, mean, spread = listings.agg(F.count("*"), F.avg("log_pay"), F.stddev_pop("log_pay")).first()
    counted = listings.select(F.explode("factors").alias("factor")).where(F.col("factor").startswith(_SKILL)).groupBy("factor").agg(
        F.count("*").alias("n_listings")).select(F.substring("factor", len(_SKILL) + 1, 2**31 - 1).alias("skill"), "n_listings")
    if not n:
        return spark.createDataFrame([], schema)
    if not spread:
        return counted.withColumn("premium_pct", F.lit(0.0))
    # The penalty is meant for labels of unit spread, which the fit gives them itself.
    scaled = listings.select(((F.col("log_pay") - mean) / spread).alias("label"), "factors")
    vocabulary = CountVectorizer(inputCol="factors", outputCol="features", binary=True, vocabSize=2**31 - 1, minDF=1).fit(scaled)
    model = LinearRegression(regParam=1 / n, elasticNetParam=0.0, standardization=False, tol=1e-12, maxIter=1000).fit(vocabulary.transform(scaled))
    effects = [(f[len(_SKILL):], float(e) * spread) for f, e in zip(vocabulary.vocabulary, model.coefficients.toArray()) if f.startswith(_SKILL)]
    return counted.join(spark.createDataFrame(effects, "skill string, effect double"), "skill").select(
        "skill", "n_listings", (100 * F.expm1("effect")).alias("premium_pct"))
