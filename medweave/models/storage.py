"""Persistence for models and their evaluation metrics."""

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from medweave.sources.tables import save_table
from medweave.sources.versions import next_version_path

log = logging.getLogger(__name__)


def save_model(spark: SparkSession, model: PipelineModel, output: str) -> PipelineModel:
    """Write a new version of ``<output>/model`` and reload it, so that scoring uses the persisted model."""
    path = next_version_path(spark, f"{output}/model")
    model.save(path)
    return PipelineModel.load(path)


def report_metrics(metrics: DataFrame, output: str) -> None:
    """Write a single-row metrics table to ``<output>/metrics`` and log it."""
    saved_metrics = save_table(metrics, output, "metrics")
    log.info("metrics in %s: %s", output, saved_metrics.first().asDict())
