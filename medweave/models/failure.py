"""Predict the probability that a transfer fails, using features available before it is sent."""

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medweave.functions.dates import timestamp_ntz_literal
from medweave.functions.timing import power_of_two_floor
from medweave.models.storage import report_metrics, save_model
from medweave.operators.transfers import deduplicate_attempts, succeeded
from medweave.sources.scratch import materialize
from medweave.sources.tables import save_table

NUM_HASH_FEATURES = 2**14
# Total L2 penalty, not per attempt. Failures occur in bursts, so a sender's effective sample size is
# smaller than its attempt count.
PRIOR_STRENGTH = 60.0
PROBABILITY_DECIMALS = 6

_FEATURE_COLUMNS = ["sender", "pdu_label", "size_class", "hour"]


def _extract_features(attempts: DataFrame) -> DataFrame:
    """Deduplicate attempts and derive their categorical features and ``failed`` label."""
    size = F.col("image_bytes")
    return deduplicate_attempts(
        attempts,
        "sender",
        "pdu_label",
        F.when(size > 0, power_of_two_floor(size)).cast("string").alias("size_class"),
        F.hour("sent_at").cast("string").alias("hour"),
        (~succeeded()).alias("failed"),
    )


def _aggregate_training_data(attempts: DataFrame) -> DataFrame:
    """Count attempts by features and ``label``, so that the cost of an optimizer pass does not grow with the log.

    One success and one failure with null features are added as pseudocounts, so the fit is defined for any input.
    """
    counts = (
        _extract_features(attempts)
        .groupBy(*_FEATURE_COLUMNS, F.col("failed").cast("long").alias("label"))
        .count()
    )
    pseudocounts = attempts.sparkSession.range(0, 2, 1, 1).select(
        F.col("id").alias("label"), F.lit(1).alias("count")
    )
    return materialize(
        counts.unionByName(pseudocounts, allowMissingColumns=True).hint("rebalance")
    )


def _log_loss(probability: Column) -> Column:
    return F.avg(
        -F.log(F.when(F.col("failed"), probability).otherwise(1 - probability))
    )


def train(attempts: DataFrame) -> tuple[PipelineModel, float]:
    """Fit a logistic regression on the attempts and return it with the overall failure rate."""
    training_data = _aggregate_training_data(attempts)
    total, failures = training_data.agg(
        F.sum("count"), F.sum(F.col("count") * F.col("label"))
    ).first()
    hasher = FeatureHasher(
        inputCols=_FEATURE_COLUMNS, outputCol="features", numFeatures=NUM_HASH_FEATURES
    )
    regression = LogisticRegression(
        weightCol="count",
        regParam=PRIOR_STRENGTH / total,
        standardization=False,
        maxIter=30,
        tol=1e-4,
    )
    return Pipeline(stages=[hasher, regression]).fit(training_data), failures / total


def score(model: PipelineModel, attempts: DataFrame) -> DataFrame:
    """Return ``(attempt_id, failed, probability)``, with the probability strictly between 0 and 1.

    The probability is rounded to mask nondeterminism from floating-point summation order during training.
    """
    epsilon = 10.0**-PROBABILITY_DECIMALS
    probability = F.round(
        vector_to_array(F.col("probability"))[1], PROBABILITY_DECIMALS
    )
    clipped = F.least(F.greatest(probability, F.lit(epsilon)), F.lit(1 - epsilon))
    return model.transform(_extract_features(attempts)).select(
        "attempt_id", "failed", clipped.alias("probability")
    )


def predict_failures(attempts: DataFrame, cutoff: datetime, output: str) -> DataFrame:
    """Train on the attempts sent before ``cutoff`` and ``score`` the rest with the saved model.

    Writes ``model``, ``predictions`` and ``metrics`` to ``output``. The metrics compare the log loss against a
    baseline that always predicts the training failure rate.
    """
    is_before_cutoff = F.col("sent_at") < timestamp_ntz_literal(cutoff)
    model, failure_rate = train(attempts.filter(is_before_cutoff))
    scored = score(
        save_model(attempts.sparkSession, model, output),
        attempts.filter(~is_before_cutoff),
    )
    predictions = save_table(scored, output, "predictions")
    metrics = predictions.agg(
        F.count("*").alias("attempts"),
        _log_loss(F.col("probability")).alias("log_loss"),
        _log_loss(F.lit(failure_rate)).alias("baseline_log_loss"),
    )
    report_metrics(metrics, output)
    return predictions
