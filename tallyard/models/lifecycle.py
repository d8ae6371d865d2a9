"""Shared helpers for training, saving, evaluating and publishing models."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.sources.store import Store

MODEL, PREDICTIONS = "model", "predictions"

CUTOFF = date(2024, 6, 1)
# Round predictions to hide floating-point differences caused by task completion order during training.
DECIMALS = 6

log = logging.getLogger(__name__)


def fit_and_save_model(
    store: Store, train_df: DataFrame, *stages: Estimator | Transformer
) -> PipelineModel:
    """Fit and save a pipeline, then return the reloaded model so that scoring uses the persisted version."""
    if train_df.isEmpty():
        raise ValueError("there are no examples to learn from before the cutoff")
    Pipeline(stages=list(stages)).fit(train_df).save(store.new_export(MODEL))
    return load_model(store)


def load_model(store: Store) -> PipelineModel:
    """Load the most recently saved model from a job's output directory."""
    return PipelineModel.load(store.export(MODEL))


def positive_probability() -> Column:
    """Return a binary classifier's positive-class probability."""
    return F.round(vector_to_array("probability")[1], DECIMALS).alias("probability")


def save_predictions(store: Store, predictions_df: DataFrame) -> DataFrame:
    """Overwrite the `predictions` table and return a DataFrame that reads from it."""
    store.replace(PREDICTIONS, predictions_df)
    return store.read(PREDICTIONS)


def compute_roc_auc(predictions_df: DataFrame, label_col: str) -> float | None:
    """Compute the exact ROC AUC of `probability` over labelled rows. Return None unless both classes are present."""
    labelled_df = predictions_df.select(
        "probability", F.col(label_col).cast("double").alias("label")
    ).dropna()
    if labelled_df.agg(F.max("label") - F.min("label")).first()[0] != 1:
        return None
    return BinaryClassificationEvaluator(
        rawPredictionCol="probability", numBins=0
    ).evaluate(labelled_df)


def publish(store: Store, job_name: str, **metrics: float | None) -> None:
    """Log a job's evaluation metrics and publish them together with all of its outputs."""
    store.notes["metrics"] = metrics
    store.publish()
    log.info(
        "%s: %s",
        job_name,
        ", ".join(f"{name}={value}" for name, value in metrics.items()),
    )


def read_metrics(spark: SparkSession, out_dir: str) -> dict[str, float | None]:
    """Return the metrics that the latest run published to `out_dir`."""
    return Store(spark, out_dir).notes["metrics"]
