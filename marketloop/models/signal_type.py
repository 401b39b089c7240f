"""Classify a work text's primary signal type from reviewed examples, covering topics that no keyword matches."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, array_position, col, expr, get, lit

from marketloop.models.learning import (
    PersistableTextModel,
    fit_without_summary,
    materialize_training_set,
    with_word_features,
)

# L2 regularization strength for word weights, expressed as a number of texts.
PRIOR_TEXTS = 3

# Each label needs one weight per hash bucket, so this caps the model, which is sent to every task, at 32 MB.
MAX_LABELS = 256


@dataclass(frozen=True)
class SignalTypeModel(PersistableTextModel):
    """The labels seen in training and, if there are at least two, a softmax regression on bag-of-words features."""

    REGRESSION = LogisticRegressionModel

    labels: list[str]
    regression: LogisticRegressionModel | None

    @classmethod
    def fit(cls, labelled_texts: DataFrame) -> SignalTypeModel:
        """Fit on texts labelled with a ``reviewed_type``."""
        examples, metrics = materialize_training_set(
            with_word_features(labelled_texts, "text").select(
                "features", "reviewed_type"
            )
        )
        labels = sorted(
            label
            for (label,) in examples.select("reviewed_type")
            .distinct()
            .take(MAX_LABELS + 1)
        )
        if len(labels) > MAX_LABELS:
            raise ValueError(
                f"reviewed_type has over {MAX_LABELS} values; it should name types, not hold free text"
            )
        if len(labels) < 2:
            return cls(labels, None)
        label_index = (array_position(lit(labels), col("reviewed_type")) - 1).cast(
            "double"
        )
        estimator = LogisticRegression(
            family="multinomial",
            regParam=PRIOR_TEXTS / metrics["size"],
            standardization=False,
            maxIter=30,
            tol=1e-3,
        )
        return cls(
            labels,
            fit_without_summary(estimator, examples.withColumn("label", label_index)),
        )

    def score(self, texts: DataFrame) -> DataFrame:
        """Add ``predicted_type`` and its predicted probability as ``confidence``."""
        if self.regression is None:
            fallback_label, confidence = (
                (self.labels[0], 1.0) if self.labels else ("others", 0.0)
            )
            return texts.withColumns(
                {"predicted_type": lit(fallback_label), "confidence": lit(confidence)}
            )
        return self.regression.transform(with_word_features(texts, "text")).select(
            *texts.columns,
            get(lit(self.labels), expr("int(prediction)")).alias("predicted_type"),
            array_max(vector_to_array(col("probability"))).alias("confidence"),
        )
