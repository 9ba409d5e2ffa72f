"""Save MLlib models."""

from __future__ import annotations

from typing import TypeVar

from pyspark.ml import Model
from pyspark.sql import SparkSession

from starsift.sources.filesystem import prepare_output_folder, join_path, literal_path

SavedModel = TypeVar("SavedModel", bound=Model)


def save_model(spark: SparkSession, model: SavedModel, path: str) -> SavedModel:
    """Save a model to ``<path>/model``, overwriting any existing one, and return the reloaded model."""
    prepare_output_folder(spark, path)
    model.write().save(join_path(path, "model"))
    return type(model).load(literal_path(join_path(path, "model")))
