"""Save and load fitted models so new data can be scored without retraining."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from rollbook.sources.stored import current_version, write_version


def save_model(spark: SparkSession, model: PipelineModel, path: str) -> None:
    """Save the model, replacing the previous version only after the write completes."""
    write_version(spark, path, model.save)


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load the latest saved version of the model."""
    return PipelineModel.load(current_version(spark, path))
