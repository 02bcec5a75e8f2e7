"""Queries that train and apply a model."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from medweave.models.failure import predict_failures
from medweave.models.latency import fit_chunk_overhead
from medweave.models.panels import classify_panels
from medweave.models.predicates import LEARNING_PERIOD, recommend
from medweave.operators.citations import get_citation_pairs
from medweave.operators.registry import DEFAULT_SINCE
from medweave.sources.scratch import new_scratch_folder
from medweave.sources.tables import read_table

FAILURE_CUTOFF = datetime(2025, 3, 21)


def fit_latency_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the transfer latency added per megabyte and per chunk."""
    return fit_chunk_overhead(read_table(spark, data_dir, "transfer_attempts"))


def predict_transfer_failure(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = FAILURE_CUTOFF,
) -> DataFrame:
    """Predict the failure probability of each transfer at or after ``cutoff``, training on earlier transfers."""
    attempts = read_table(spark, data_dir, "transfer_attempts")
    return predict_failures(attempts, cutoff, output or new_scratch_folder(spark))


def classify_summary_panel(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: date = DEFAULT_SINCE,
) -> DataFrame:
    """Predict the review panel of each summary text, training on devices decided on or before ``cutoff``."""
    texts = read_table(spark, data_dir, "summary_texts")
    registry = read_table(spark, data_dir, "submissions")
    return classify_panels(texts, registry, cutoff, output or new_scratch_folder(spark))


def recommend_predicates(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: date = DEFAULT_SINCE,
    learning_period: timedelta = LEARNING_PERIOD,
) -> DataFrame:
    """Recommend earlier devices as likely predicates for each submission decided after ``cutoff``.

    The weight of each candidate source is fitted on the ``learning_period`` before the cutoff.
    """
    registry = read_table(spark, data_dir, "submissions")
    citations = read_table(spark, data_dir, "citations")
    return recommend(
        registry,
        get_citation_pairs(citations),
        cutoff,
        output or new_scratch_folder(spark),
        learning_period,
    )
