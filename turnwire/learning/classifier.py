"""Train a classifier on earlier runs, evaluate it on later runs and persist it for scoring future runs.

An *examples* DataFrame has a 0/1 ``label``, a ``weight``, ``is_training`` and the estimator's input columns.
"""

import uuid
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnwire.execution import run_concurrently, stage
from turnwire.sinks.catalog import MODELS
from turnwire.sinks.warehouse import Warehouse


def started_before(split_date: date) -> Column:
    """Return whether a row's run started before ``split_date`` and so belongs to the training period."""
    return F.to_date("started_at") < F.lit(split_date.isoformat()).cast("date")


def train_and_score(
    examples: DataFrame, estimator: Pipeline, warehouse: Warehouse, model_name: str
) -> DataFrame:
    """Fit on the training examples and return the held-out examples with a ``probability`` column.

    The model is saved, and its path and held-out ROC AUC are recorded under ``model_name``. If the training set does
    not contain both labels, no model is fitted and every probability is 0.5.
    """
    examples = stage(examples)
    counts = {
        (row[0], row[1]): row[2]
        for row in examples.groupBy("is_training", "label").sum("weight").take(4)
    }
    train_counts, test_counts = (
        [n for (split, _), n in counts.items() if split == flag]
        for flag in (True, False)
    )

    model = (
        estimator.fit(examples.filter("is_training"))
        if len(train_counts) == 2
        else None
    )
    predictions = stage(_predict_probability(model, examples.filter("NOT is_training")))
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="probability", weightCol="weight"
    )
    model_path, auc = run_concurrently(
        warehouse.spark,
        lambda: _save_model(model, warehouse, model_name) if model else None,
        lambda: evaluator.evaluate(predictions) if len(test_counts) == 2 else None,
    )
    record = {
        "model": model_name,
        "model_path": model_path,
        "training_examples": sum(train_counts),
        "held_out_examples": sum(test_counts),
        "held_out_auc": auc,
    }
    single_row_df = warehouse.spark.range(1, numPartitions=1)
    warehouse.write(
        MODELS,
        single_row_df.withColumns(
            {column: F.lit(value) for column, value in record.items()}
        ),
    )
    return predictions


def score_with_saved(
    examples: DataFrame, warehouse: Warehouse, model_name: str
) -> DataFrame:
    """Add a ``probability`` column using the latest model trained under ``model_name``."""
    record = warehouse.read(MODELS).filter(F.col("model") == model_name).first()
    if record is None:
        raise LookupError(
            f"No model {model_name!r} has been trained in {warehouse.folder}."
        )
    return _predict_probability(
        PipelineModel.load(record.model_path) if record.model_path else None, examples
    )


def _save_model(model: PipelineModel, warehouse: Warehouse, model_name: str) -> str:
    path = warehouse.path(f"saved_models/{model_name}/{uuid.uuid4().hex}")
    model.save(path)
    return path


def _predict_probability(model: PipelineModel | None, frame: DataFrame) -> DataFrame:
    if model is None:
        return frame.withColumn("probability", F.lit(0.5))
    return model.transform(frame).select(
        *frame.columns, vector_to_array(F.col("probability"))[1].alias("probability")
    )
