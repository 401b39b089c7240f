"""Predict an opportunity's win probability from its notes, value and number of contacts.

Stage and status are excluded from the features because they leak the label on closed deals.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from marketloop.models.learning import (
    PersistableTextModel,
    fit_without_summary,
    materialize_training_set,
    with_word_features,
)

HAS_VALUE_SQL = "estimated_value > 0 AND estimated_value < double('inf')"
NUMERIC_FEATURES = {
    "_log_value": f"if({HAS_VALUE_SQL}, ln(estimated_value), 0)",
    "_no_value": f"if({HAS_VALUE_SQL}, 0D, 10D)",
    "_log_contacts": "ln(1 + size(contacts))",
}

# L2 regularization strength for word weights, expressed as a number of deals.
PRIOR_DEALS = 20


def _build_features(opportunities: DataFrame) -> DataFrame:
    with_numeric_features = opportunities.withColumns(
        {name: expr(sql) for name, sql in NUMERIC_FEATURES.items()}
    )
    assembler = VectorAssembler(
        inputCols=["_notes", *NUMERIC_FEATURES], outputCol="features"
    )
    return assembler.transform(
        with_word_features(with_numeric_features, "notes", "_notes")
    )


@dataclass(frozen=True)
class OpportunityWinModel(PersistableTextModel):
    """Logistic regression that falls back to a smoothed win rate if the training data lacks wins or losses."""

    REGRESSION = LogisticRegressionModel

    win_rate: float
    regression: LogisticRegressionModel | None

    @classmethod
    def fit(cls, closed_opportunities: DataFrame) -> OpportunityWinModel:
        """Fit on won and lost opportunities."""
        examples = _build_features(closed_opportunities).selectExpr(
            "features", "double(status = 'won') AS label"
        )
        examples, metrics = materialize_training_set(
            examples, won=expr("count_if(label = 1)")
        )
        win_rate = (metrics["won"] + 1) / (metrics["size"] + 2)
        if metrics["won"] in (0, metrics["size"]):
            return cls(win_rate, None)
        estimator = LogisticRegression(
            regParam=PRIOR_DEALS / metrics["size"],
            standardization=False,
            maxIter=30,
            tol=1e-4,
        )
        return cls(win_rate, fit_without_summary(estimator, examples))

    def score(self, opportunities: DataFrame) -> DataFrame:
        """Add ``win_probability`` and ``expected_value``."""
        if self.regression is None:
            scored = opportunities.withColumn("win_probability", lit(self.win_rate))
        else:
            win_probability = vector_to_array(col("probability"))[1].alias(
                "win_probability"
            )
            scored = self.regression.transform(_build_features(opportunities)).select(
                *opportunities.columns, win_probability
            )
        return scored.withColumn(
            "expected_value", expr("win_probability * estimated_value")
        )
