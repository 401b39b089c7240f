"""Shared model utilities: bag-of-words features, training data preparation and evaluation metrics."""

from __future__ import annotations

import json
from typing import Any, ClassVar, Self

from pyspark.ml import Estimator, Model
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from marketloop.functions.text import or_default, tokenize_text
from marketloop.sources import files
from marketloop.sources.scratch import materialize_with_metrics

# Words are hashed into this many buckets, so model size does not grow with the vocabulary.
NUM_WORD_FEATURES = 1 << 14


def with_word_features(
    df: DataFrame, text: Column | str, output: str = "features"
) -> DataFrame:
    """Add a sparse binary bag-of-words vector for the text. Null text is treated as empty."""
    hashing_tf = HashingTF(
        inputCol="_words", outputCol=output, numFeatures=NUM_WORD_FEATURES, binary=True
    )
    return hashing_tf.transform(
        df.withColumn("_words", tokenize_text(or_default(text)))
    ).drop("_words")


def materialize_training_set(
    examples: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize examples, since fitting scans them repeatedly, and return them with ``size`` and other metrics."""
    return materialize_with_metrics(examples, size=count("*"), **metrics)


def fit_without_summary(estimator: Estimator, examples: DataFrame) -> Model:
    """Fit a model and drop its training summary, which references the session and cannot be serialized to executors."""
    model = estimator.fit(examples)
    model._java_obj.setSummary(examples.sparkSession._jvm.scala.Option.empty())
    return model


class PersistableTextModel:
    """Persistence mixin for a dataclass with JSON-serializable fields and an optional ``regression``."""

    REGRESSION: ClassVar[type]

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model to a new folder. It cannot be loaded until the write is complete."""
        fields = dict(vars(self))
        if (regression := fields.pop("regression")) is not None:
            regression.save(f"{folder}/regression")
        files.write_line_atomically(spark, f"{folder}/model.json", json.dumps(fields))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a model written by :meth:`save`."""
        fields = json.loads(files.first_line(spark, f"{folder}/model.json"))
        regression_path = f"{folder}/regression"
        return cls(
            **fields,
            regression=(
                cls.REGRESSION.load(regression_path)
                if files.exists(spark, regression_path)
                else None
            ),
        )


def area_under_roc(
    predictions: DataFrame, score_col: str, label_col: str
) -> float | None:
    """Return the ROC AUC, or None unless both positive and negative labels are present."""
    scores_and_labels = predictions.selectExpr(
        f"double({score_col}) AS rawPrediction", f"double({label_col}) AS label"
    )
    if not scores_and_labels.agg(expr("min(label) < max(label)")).first()[0]:
        return None
    return BinaryClassificationEvaluator().evaluate(scores_and_labels)
