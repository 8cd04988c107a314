"""The risk that a posting turns out to be a ghost, told from what its first snapshot shows.

Past postings that were flagged are ghosts, and those that closed without a flag are
not; postings still open and unflagged have no answer yet and are left out of training.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.functions import text
from hirelens.operators.latest import latest_per_key
from hirelens.operators.learning import is_holdout, read_settings, title_tokens, write_settings

NUMBERS = ["posted_day", "posted_known", "salary_known", "description_length"]


def first_sightings(snapshots: DataFrame) -> DataFrame:
    """The earliest snapshot of every posting."""
    return latest_per_key(snapshots, "posting_key", [F.col("ingested_at").asc(), F.col("listing_id").asc_nulls_last(), F.col("snapshot_id").asc()])


def _named(prefix: str, value: Column) -> Column:
    return F.concat(F.lit(prefix), F.coalesce(value.cast("string"), F.lit("none")))


class GhostRiskModel:
    """A logistic regression on first snapshots, or a constant where training knows only one outcome.

    ``mean_day`` stands in for a missing posting day.
    """

    def __init__(self, mean_day: float, constant: float, pipeline: PipelineModel | None):
        self.mean_day, self.constant, self.pipeline = mean_day, constant, pipeline

    def features(self, first: DataFrame) -> DataFrame:
        tokens = F.concat(title_tokens(), F.array(_named("source:", F.col("source")), _named("remote:", F.col("remote")), _named("place:", text.location_norm("location")),
                                                  _named("company:", text.company_norm("company"))))
        return first.select(
            "posting_key", tokens.alias("tokens"), F.coalesce(_day("posted_at"), F.lit(self.mean_day)).alias("posted_day"), F.col("posted_at").isNotNull().cast("double").alias("posted_known"),
            (F.col("salary_min").isNotNull() | F.col("salary_max").isNotNull()).cast("double").alias("salary_known"),
            F.log1p(F.coalesce(F.length("description"), F.lit(0))).alias("description_length"))

    def risk(self, features: DataFrame) -> DataFrame:
        """``features`` with ghost_risk, from 0 to 1."""
        if self.pipeline is None:
            return features.withColumn("ghost_risk", F.lit(self.constant))
        return self.pipeline.transform(features).withColumn("ghost_risk", vector_to_array("probability")[1])

    def predict(self, first: DataFrame) -> DataFrame:
        """(posting_key, ghost_risk) for every first snapshot."""
        return self.risk(self.features(first)).select("posting_key", "ghost_risk")

    def save(self, spark: SparkSession, path: str) -> None:
        if self.pipeline is not None:
            self.pipeline.write().overwrite().save(f"{path}/pipeline")
        write_settings(spark, f"{path}/settings", {"mean_day": self.mean_day, "constant": self.constant, "learned": self.pipeline is not None})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> GhostRiskModel:
        kept = read_settings(spark, f"{path}/settings")
        return cls(kept["mean_day"], kept["constant"], PipelineModel.load(f"{path}/pipeline") if kept["learned"] else None)


def _day(col: str) -> Column:
    """Days since 2020 as a fraction; recent postings have had less time to turn into ghosts."""
    return F.timestamp_diff("SECOND", F.lit("2020-01-01").cast("timestamp_ntz"), F.col(col)) / F.lit(86400.0)


def outcomes(lifecycle: DataFrame) -> DataFrame:
    """(posting_key, label): 1 for flagged postings, 0 for those that closed without a flag."""
    return lifecycle.where("ghost_suspected OR NOT is_active").select("posting_key", F.col("ghost_suspected").cast("double").alias("label"))


def pairs_in_order(scored: DataFrame) -> float:
    """Share of all pairs of one ghost and one other posting in which the ghost has the higher risk; ties count half.

    It is the area under the ROC curve, which Spark finds by sorting instead of making pairs.
    """
    return BinaryClassificationEvaluator(rawPredictionCol="ghost_risk", labelCol="label", numBins=0).evaluate(scored)


def train_ghost_risk(first: DataFrame, lifecycle: DataFrame, num_features: int = 1 << 12) -> tuple[GhostRiskModel, dict]:
    """Fit the risk on postings that are not held out; returns the model and its result on the holdout."""
    labelled = first.join(outcomes(lifecycle), "posting_key")
    train = labelled.filter(~is_holdout())
    share, day = train.agg(F.avg("label"), F.avg(_day("posted_at"))).first()
    model = GhostRiskModel(day or 0.0, share or 0.0, None)
    rows = model.features(labelled).join(labelled.select("posting_key", "label"), "posting_key")
    if share and share < 1:
        model.pipeline = Pipeline(stages=[
            HashingTF(inputCol="tokens", outputCol="words", numFeatures=num_features, binary=True),
            VectorAssembler(inputCols=[*NUMBERS, "words"], outputCol="features"),
            LogisticRegression(regParam=0.02, maxIter=100),
        ]).fit(rows.filter(~is_holdout()))
    held = model.risk(rows.filter(is_holdout()))
    ghosts, others = held.agg(F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)).first()
    return model, {"holdout_ghosts": ghosts, "holdout_others": others, "pairs_in_order": pairs_in_order(held) if ghosts and others else None}
