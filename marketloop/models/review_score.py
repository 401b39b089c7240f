"""Predict a review's score from its text alone with ridge regression, to impute missing scores."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, concat_ws, expr, lit

from marketloop.models.learning import (
    PersistableTextModel,
    fit_without_summary,
    materialize_training_set,
    with_word_features,
)

LOWEST_SCORE, HIGHEST_SCORE = 1.0, 5.0

# Ridge penalty, expressed as a number of reviews: a word seen about this often has its weight shrunk by half.
PRIOR_REVIEWS = 10


def with_valid_score(reviews: DataFrame) -> DataFrame:
    """Set ``score`` to null if it is outside the valid range."""
    return reviews.withColumn(
        "score",
        expr(f"if(score BETWEEN {LOWEST_SCORE} AND {HIGHEST_SCORE}, score, NULL)"),
    )


def _build_features(reviews: DataFrame) -> DataFrame:
    return with_word_features(
        reviews, concat_ws(" ", "review_comment_title", "review_comment_message")
    )


@dataclass(frozen=True)
class ReviewScoreModel(PersistableTextModel):
    """Ridge regression that falls back to the mean score if the training labels do not vary."""

    REGRESSION = LinearRegressionModel

    mean_score: float
    regression: LinearRegressionModel | None

    @classmethod
    def fit(cls, reviews: DataFrame) -> ReviewScoreModel:
        """Fit on reviews with a non-null ``score``."""
        examples = _build_features(reviews).selectExpr("features", "score AS label")
        examples, metrics = materialize_training_set(
            examples, mean=avg("label"), varied=expr("min(label) < max(label)")
        )
        if not metrics["varied"]:
            return cls(metrics["mean"] or (LOWEST_SCORE + HIGHEST_SCORE) / 2, None)
        ridge = LinearRegression(
            regParam=PRIOR_REVIEWS / metrics["size"],
            standardization=False,
            maxIter=30,
            tol=1e-4,
        )
        return cls(metrics["mean"], fit_without_summary(ridge, examples))

    def score(self, reviews: DataFrame) -> DataFrame:
        """Add ``predicted_score``, clamped to the valid range."""
        if self.regression is None:
            return reviews.withColumn("predicted_score", lit(self.mean_score))
        clamped_score_sql = f"least(greatest(prediction, {LOWEST_SCORE}D), {HIGHEST_SCORE}D) AS predicted_score"
        return self.regression.transform(_build_features(reviews)).selectExpr(
            *reviews.columns, clamped_score_sql
        )
