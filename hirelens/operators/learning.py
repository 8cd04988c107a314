"""Learned labels from the enrichment and fit logs, with Spark ML.

Features are hashed tokens (title words and word pairs, company, location,
description, and for fit scores the enriched categorical fields and
skills), so the feature space stays fixed however large the vocabulary
grows. Training is distributed; nothing is collected but the metrics.
Postings whose posting_key MD5 starts with 0-3 are held out.
"""

from __future__ import annotations

import json

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.operators.extraction import ROLE_CATEGORIES, SENIORITY_LEVELS, remote_type_from, role_from, seniority_from

_SPLIT = r"[^\p{L}\p{N}+#]+"


def is_holdout() -> Column:
    """Held-out rows: posting_key MD5 starting with a hex digit 0-3."""
    return F.substring(F.md5(F.coalesce(F.col("posting_key"), F.lit(""))), 1, 1).isin("0", "1", "2", "3")


def _words(col: str, prefix: str) -> Column:
    toks = F.filter(F.split(F.lower(F.coalesce(F.col(col), F.lit(""))), _SPLIT), lambda t: t != "")
    return F.transform(toks, lambda t: F.concat(F.lit(prefix), t))


def _pairs(col: str, prefix: str) -> Column:
    toks = F.filter(F.split(F.lower(F.coalesce(F.col(col), F.lit(""))), _SPLIT), lambda t: t != "")
    n = F.size(toks)
    pairs = F.transform(F.sequence(F.lit(1), n - 1),
                        lambda i: F.concat(F.lit(prefix), F.element_at(toks, i), F.lit("_"), F.element_at(toks, i + 1)))
    return F.when(n >= 2, pairs).otherwise(F.array().cast("array<string>"))


def rule_tokens() -> Column:
    """The offline rules' answers from the same text, as tokens the model can weigh."""
    return F.array(F.concat(F.lit("rr:"), role_from(F.col("title"))),
                   F.concat(F.lit("rs:"), seniority_from(F.col("title"))),
                   F.concat(F.lit("rt:"), remote_type_from(F.col("title"), F.col("location"), F.col("description"))))


def title_tokens() -> Column:
    """Words and word pairs of the title."""
    return F.concat(_words("title", "t:"), _pairs("title", "tp:"))


def text_tokens() -> Column:
    """Tokens of title (words and pairs), company, location and description."""
    return F.concat(title_tokens(), _words("company", "c:"),
                    _words("location", "l:"), _words("description", "d:"))


def _classifier(label: str, num_features: int = 1 << 16) -> Pipeline:
    """Text tokens weighted by TF-IDF, plus the rule answers as their own unweighted block
    (IDF would discount them for appearing in every posting)."""
    return Pipeline(stages=[
        StringIndexer(inputCol=label, outputCol="label", handleInvalid="skip"),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features),
        IDF(inputCol="tf", outputCol="tfidf"),
        HashingTF(inputCol="rules", outputCol="rule_tf", numFeatures=1 << 10),
        VectorAssembler(inputCols=["tfidf", "rule_tf"], outputCol="features"),
        LogisticRegression(maxIter=50, regParam=0.02, elasticNetParam=0.0, family="multinomial"),
    ])


def is_validation() -> Column:
    """Training rows set aside to tune the rule weight: posting_key MD5 starting with 4 or 5."""
    return F.substring(F.md5(F.coalesce(F.col("posting_key"), F.lit(""))), 1, 1).isin("4", "5")


RULE_WEIGHTS = [0.0, 0.25, 0.5, 1.0, 2.0]

# Allowed answers of each learned label, and the offline rule that answers from the title.
LABELS = {"role_category": (ROLE_CATEGORIES, role_from), "seniority": (SENIORITY_LEVELS, seniority_from)}


def write_settings(spark: SparkSession, path: str, settings: dict) -> None:
    """Store what a saved model needs besides its pipeline, as one line of JSON."""
    spark.createDataFrame([(json.dumps(settings),)], "settings string").coalesce(1).write.mode("overwrite").text(path)


def read_settings(spark: SparkSession, path: str) -> dict:
    return json.loads(spark.read.text(path).first()[0])


def _save_pipeline(pipeline: PipelineModel | None, path: str) -> None:
    if pipeline is not None:
        pipeline.write().overwrite().save(path)


class LabelModel:
    """A text classifier stacked with its label's offline rule.

    The answer is the class with the greatest probability after ``weight`` was
    added to the rule's class. Without a pipeline, as when training had fewer
    than two classes, the rule answers alone.
    """

    def __init__(self, label: str, classes: list[str], weight: float, pipeline: PipelineModel | None):
        self.label, self.classes, self.weight, self.pipeline = label, classes, weight, pipeline

    def answers(self, features: DataFrame, weights: list[float] | None = None) -> DataFrame:
        """``features`` with the answer for each weight (by default the model's own) in an array."""
        weights = [self.weight] if weights is None else weights
        if self.pipeline is None:
            return features.withColumn("answers", F.array(*[F.col("rule_answer")] * len(weights)))
        classes = F.array(*[F.lit(x) for x in self.classes])
        rule = F.array_position(classes, F.col("rule_answer")) - 1

        def answer(weight: float) -> Column:
            raised = F.transform(vector_to_array("probability"), lambda p, i: p + F.when(i == rule, F.lit(weight)).otherwise(F.lit(0.0)))
            return F.element_at(classes, F.array_position(raised, F.array_max(raised)).cast("int"))
        return self.pipeline.transform(features).withColumn("answers", F.array(*[answer(w) for w in weights]))

    def predict(self, postings: DataFrame) -> DataFrame:
        """(posting_key, label) for every posting, from its title, company, location and description."""
        return self.answers(label_features(postings, self.label)).select("posting_key", F.col("answers")[0].alias(self.label))

    def save(self, spark: SparkSession, path: str) -> None:
        _save_pipeline(self.pipeline, f"{path}/pipeline")
        write_settings(spark, f"{path}/settings", {"label": self.label, "classes": self.classes, "weight": self.weight, "learned": self.pipeline is not None})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LabelModel:
        kept = read_settings(spark, f"{path}/settings")
        return cls(kept["label"], kept["classes"], kept["weight"], PipelineModel.load(f"{path}/pipeline") if kept["learned"] else None)


def label_features(postings: DataFrame, label: str) -> DataFrame:
    rule = LABELS[label][1](F.col("title"))
    return postings.select("posting_key", text_tokens().alias("tokens"), rule_tokens().alias("rules"), rule.alias("rule_answer"))


def _learned(rows: DataFrame, label: str, weight: float = 0.0) -> LabelModel:
    if rows.select(label).distinct().limit(2).count() < 2:
        return LabelModel(label, [], weight, None)
    fitted = _classifier(label).fit(rows)
    # The label indexer only serves training: new postings have no label, and a held-out label that training lacks is an error.
    return LabelModel(label, list(fitted.stages[0].labels), weight, PipelineModel(fitted.stages[1:]))


def train_label_model(postings: DataFrame, labelled: DataFrame, label: str) -> tuple[LabelModel, float | None]:
    """Fit a text classifier for ``label``; returns it with its accuracy on the holdout, None without one.

    ``postings`` needs posting_key, title, company, location, description;
    ``labelled`` needs posting_key and ``label``. The weight of the rule's answer
    is chosen on a validation slice of the training rows, so small training sets
    lean on the rule and large ones on the model. Labels that are not among the
    allowed ones are ignored.
    """
    labels = labelled.filter(F.col(label).isin(LABELS[label][0])).select("posting_key", label)
    data = label_features(postings, label).join(labels, "posting_key")

    def right(scored: DataFrame, n: int) -> list[float | None]:
        return list(scored.agg(*[F.avg((F.col("answers")[i] == F.col(label)).cast("double")) for i in range(n)]).first())

    train = data.filter(~is_holdout())
    scores = right(_learned(train.filter(~is_validation()), label).answers(train.filter(is_validation()), RULE_WEIGHTS), len(RULE_WEIGHTS))
    best = max(range(len(RULE_WEIGHTS)), key=lambda i: (scores[i] or 0.0, -i))
    model = _learned(train, label, RULE_WEIGHTS[best])
    return model, right(model.answers(data.filter(is_holdout())), 1)[0]


def fit_tokens() -> Column:
    def tag(col: str, prefix: str) -> Column:
        return F.array(F.concat(F.lit(prefix), F.lower(F.coalesce(F.col(col), F.lit("none")))))
    skills = F.transform(F.coalesce(F.col("skills"), F.array().cast("array<string>")),
                         lambda s: F.concat(F.lit("s:"), F.lower(F.trim(s))))
    return F.concat(_words("title", "t:"), _pairs("title", "tp:"), _words("company", "c:"), _words("location", "l:"),
                    tag("remote_type", "rt:"), tag("seniority", "se:"), tag("role_category", "rc:"), skills)


def _numeric(col: str) -> Column:
    return F.coalesce(F.col(col).cast("double"), F.lit(-1.0))


RESIDUAL_WEIGHTS = [0.0, 0.5, 1.0]
PRIOR_STRENGTH = 3.0


def _role_prior(train: DataFrame) -> tuple[DataFrame, float]:
    """Per extracted role, the mean training score shrunk toward the overall mean."""
    overall = train.agg(F.avg("label")).first()[0] or 0.0
    per_role = train.groupBy("role_key").agg(F.sum("label").alias("s"), F.count(F.lit(1)).alias("n"))
    prior = per_role.select("role_key", ((F.col("s") + F.lit(PRIOR_STRENGTH * overall)) /
                                         (F.col("n") + F.lit(PRIOR_STRENGTH))).alias("prior"))
    return prior, overall


class FitModel:
    """Mean score of each role, shrunk toward the overall mean, plus boosted trees on the remaining error."""

    def __init__(self, prior: DataFrame, overall: float, weight: float, pipeline: PipelineModel | None):
        self.prior, self.overall, self.weight, self.pipeline = prior, overall, weight, pipeline

    def with_prior(self, features: DataFrame) -> DataFrame:
        return features.join(self.prior, "role_key", "left").withColumn("prior", F.coalesce("prior", F.lit(self.overall)))

    def scores(self, features: DataFrame, weights: list[float] | None = None) -> DataFrame:
        """``features`` with the score for each weight of the trees (by default the model's own) in an array."""
        known = self.with_prior(features)
        scored = known.withColumn("prediction", F.lit(0.0)) if self.pipeline is None else self.pipeline.transform(known)
        return scored.withColumn("scores", F.array(*[
            F.greatest(F.lit(0.0), F.least(F.lit(100.0), F.col("prior") + F.lit(w) * F.col("prediction"))) for w in weights or [self.weight]]))

    def predict(self, enriched: DataFrame) -> DataFrame:
        """(posting_key, predicted_fit) for every enriched posting."""
        return self.scores(fit_features(enriched)).select("posting_key", F.col("scores")[0].alias("predicted_fit"))

    def save(self, spark: SparkSession, path: str) -> None:
        _save_pipeline(self.pipeline, f"{path}/pipeline")
        self.prior.write.mode("overwrite").parquet(f"{path}/prior")
        write_settings(spark, f"{path}/settings", {"overall": self.overall, "weight": self.weight, "learned": self.pipeline is not None})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FitModel:
        kept = read_settings(spark, f"{path}/settings")
        return cls(spark.read.parquet(f"{path}/prior"), kept["overall"], kept["weight"], PipelineModel.load(f"{path}/pipeline") if kept["learned"] else None)


def fit_features(enriched: DataFrame) -> DataFrame:
    return enriched.select("posting_key", fit_tokens().alias("tokens"), _numeric("min_years_experience").alias("years"),
                           _numeric("salary_min").alias("smin"), _numeric("salary_max").alias("smax"), F.coalesce(F.col("role_category"), F.lit("")).alias("role_key"))


def _learned_fit(train: DataFrame, num_features: int, weight: float = 1.0) -> FitModel:
    prior, overall = _role_prior(train)
    start = FitModel(prior, overall, weight, None)
    if train.isEmpty():
        return start
    pipeline = Pipeline(stages=[
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features),
        VectorAssembler(inputCols=["tf", "years", "smin", "smax"], outputCol="features"),
        GBTRegressor(labelCol="residual", maxIter=60, maxDepth=4, stepSize=0.1, seed=7),
    ])
    start.pipeline = pipeline.fit(start.with_prior(train).withColumn("residual", F.col("label") - F.col("prior")))
    return start


def train_fit_model(enriched: DataFrame, fit_latest: DataFrame, num_features: int = 1 << 12) -> tuple[FitModel, float | None, float | None]:
    """Regress logged fit scores on enriched fields; returns the model, its mean error on the holdout and that of the training mean.

    The weight of the boosted trees is chosen on a validation slice of the training rows.
    """
    labels = fit_latest.filter(F.col("fit_score").between(0, 100)).select("posting_key", F.col("fit_score").cast("double").alias("label"))
    data = fit_features(enriched).join(labels, "posting_key")
    train = data.filter(~is_holdout())

    def errors(scored: DataFrame, n: int) -> list[float | None]:
        return list(scored.agg(*[F.avg(F.abs(F.col("scores")[i] - F.col("label"))) for i in range(n)]).first())

    tuned = errors(_learned_fit(train.filter(~is_validation()), num_features).scores(train.filter(is_validation()), RESIDUAL_WEIGHTS), len(RESIDUAL_WEIGHTS))
    best = min(range(len(RESIDUAL_WEIGHTS)), key=lambda i: (float("inf") if tuned[i] is None else tuned[i], i))
    model = _learned_fit(train, num_features, RESIDUAL_WEIGHTS[best])
    test = data.filter(is_holdout())
    base = test.agg(F.avg(F.abs(F.lit(model.overall) - F.col("label")))).first()[0]
    return model, errors(model.scores(test), 1)[0], base
