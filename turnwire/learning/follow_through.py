"""Predict from a signal's own features whether the price will move in the signaled direction."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.sql import DataFrame

from turnwire.learning.classifier import (
    score_with_saved,
    started_before,
    train_and_score,
)
from turnwire.operators.selection import filter_directional_signals
from turnwire.sinks.warehouse import Warehouse

MODEL_NAME = "follow_through"

_NUMERIC_FEATURES = (
    "hr1_value",
    "expected_magnitude_pct",
    "remaining_magnitude_pct",
    "expected_duration_days",
    "remaining_days",
)
_NUM_HASH_FEATURES = 256
_OUTPUT_COLUMNS = ("run_id", "row_no", "followed", "probability")


def build_follow_through_examples(
    runs: DataFrame, signals: DataFrame, split_date: date
) -> DataFrame:
    """Build one example per directional signal that has both prices. Prices define the label and are not features.

    Numeric features are asinh-transformed, which preserves their sign and keeps outliers from dominating. Missing
    values are imputed with 0 and flagged in an indicator column.
    """
    label_sql = "if(direction = 'up', last_close_price > reversal_price, last_close_price < reversal_price)"
    return (
        filter_directional_signals(signals)
        .dropna(subset=["reversal_price", "last_close_price"])
        .join(
            runs.select("run_id", started_before(split_date).alias("is_training")),
            "run_id",
        )
        .selectExpr(
            "run_id",
            "row_no",
            f"{label_sql} AS followed",
            f"double({label_sql}) AS label",
            "1 AS weight",
            "is_training",
            "direction",
            "sector",
            *[
                f"coalesce(asinh({feature}), 0D) AS {feature}"
                for feature in _NUMERIC_FEATURES
            ],
            *[
                f"{feature} IS NULL AS {feature}_absent"
                for feature in _NUMERIC_FEATURES
            ],
        )
    )


def train_follow_through(
    runs: DataFrame, signals: DataFrame, split_date: date, warehouse: Warehouse
) -> DataFrame:
    """Train a logistic regression on runs before ``split_date`` and score the signals of the held-out runs."""
    input_cols = [
        *_NUMERIC_FEATURES,
        *[f"{feature}_absent" for feature in _NUMERIC_FEATURES],
        "categories",
    ]
    estimator = Pipeline(
        stages=[
            FeatureHasher(
                inputCols=["direction", "sector"],
                outputCol="categories",
                numFeatures=_NUM_HASH_FEATURES,
            ),
            VectorAssembler(inputCols=input_cols, outputCol="features"),
            LogisticRegression(regParam=0.001, maxIter=50),
        ]
    )
    predictions = train_and_score(
        build_follow_through_examples(runs, signals, split_date),
        estimator,
        warehouse,
        MODEL_NAME,
    )
    return predictions.select(*_OUTPUT_COLUMNS)


def score_follow_through(
    runs: DataFrame, signals: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Score the signals of new runs with the saved model."""
    return score_with_saved(
        build_follow_through_examples(runs, signals, date.min), warehouse, MODEL_NAME
    ).select(*_OUTPUT_COLUMNS)
