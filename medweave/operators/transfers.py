"""Analytics over the attempt log, which has one row per image transfer attempt.

The log may contain duplicate rows. It may also be heavily skewed by run or sender, so these operators
avoid sorting an entire run in a single task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from medweave.functions.generic import integer_divide
from medweave.functions.timing import MEGABYTE, is_finite, power_of_two_floor
from medweave.operators.ordered import (
    ScalableWindow,
    compute_exact_percentiles,
    with_global_position,
)
from medweave.operators.skew import skew_join

OUTCOMES = ("not_connected", "no_answer", "refused", "succeeded")
MIN_OUTAGE_FAILURES = 5
OUTLIER_IQR_FACTOR = 3
QUANTILE_RANK_ERROR = 0.001


def outcome() -> Column:
    """Classify an attempt's outcome. Any non-zero status, including a warning, counts as refused."""
    return (
        F.when(~F.col("established").eqNullSafe(True), "not_connected")
        .when(F.isnull("store_status"), "no_answer")
        .when(F.col("store_status") != 0, "refused")
        .otherwise("succeeded")
    )


def succeeded() -> Column:
    """Return whether an attempt connected and its image was stored. Never null."""
    return F.col("established").eqNullSafe(True) & F.col("store_status").eqNullSafe(0)


def is_timed() -> Column:
    """Return whether an attempt's start and end times are both finite. Never null."""
    return is_finite(F.col("start_time")) & is_finite(F.col("end_time"))


def seconds() -> Column:
    """Return an attempt's unrounded duration in seconds, measured on its run's clock."""
    return F.col("end_time") - F.col("start_time")


def deduplicate_attempts(attempts: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``attempt_id`` and ``columns``, then deduplicate, so only those columns are shuffled."""
    return attempts.select("attempt_id", *columns).distinct()


def filter_successful_transfers(attempts: DataFrame) -> DataFrame:
    """Return the deduplicated attempts eligible for a timing log: successful, with finite start and end times."""
    return deduplicate_attempts(
        attempts.filter(succeeded() & is_timed()),
        "run_id",
        "pdu_label",
        "start_time",
        "end_time",
    )


def find_unlogged_attempts(attempts: DataFrame) -> DataFrame:
    """Return the attempts excluded from timing logs, with the exclusion ``reason``."""
    reason = F.when(succeeded(), "untimed").otherwise(outcome())
    return (
        attempts.filter(~(succeeded() & is_timed()))
        .distinct()
        .withColumn("reason", reason)
    )


def timings(attempts: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``attempt_id``, ``columns`` and ``seconds`` for each successful, timed attempt."""
    return deduplicate_attempts(
        attempts.filter(succeeded() & is_timed()), *columns, seconds().alias("seconds")
    )


def _filter_known_size(attempts: DataFrame) -> DataFrame:
    return attempts.filter("pdu_label IS NOT NULL AND image_bytes > 0")


def compute_latency_distribution(attempts: DataFrame) -> DataFrame:
    """Compute the mean, standard deviation and exact percentiles of transfer latency per chunk size."""
    return compute_exact_percentiles(
        with_global_position(
            timings(attempts, "pdu_label").drop("attempt_id"), "pdu_label", "seconds"
        ),
        ["pdu_label"],
        "seconds",
        {"p50_s": 50, "p90_s": 90, "p99_s": 99},
        timings=F.count("*"),
        mean_s=F.avg("seconds"),
        stddev_s=F.stddev_samp("seconds"),
    )


def estimate_latency_percentiles(
    attempts: DataFrame, rank_error: float = QUANTILE_RANK_ERROR
) -> DataFrame:
    """Compute approximate latency percentiles per chunk size, daily and overall (``all``), without sorting."""
    quantiles = {"p50_s": 0.5, "p95_s": 0.95, "p99_s": 0.99}
    estimates = F.percentile_approx(
        "seconds", list(quantiles.values()), round(1 / rank_error)
    )
    pdu_label, day = F.col("pdu_label"), F.col("day")
    period_stats = (
        timings(attempts, pdu_label, F.col("sent_at").cast("date").alias("day"))
        .groupingSets([[pdu_label, day], [pdu_label]], pdu_label, day)
        .agg(F.count("*").alias("timings"), estimates.alias("estimates"))
    )
    return period_stats.select(
        pdu_label,
        F.coalesce(day.cast("string"), F.lit("all")).alias("period"),
        "timings",
        *(F.col("estimates")[i].alias(name) for i, name in enumerate(quantiles)),
    )


def compute_failure_rates(attempts: DataFrame) -> DataFrame:
    """Compute attempt counts by outcome and the failure rate per sender and chunk size."""
    outcome_col = F.col("outcome")
    group_keys = ["sender", "pdu_label"]
    return (
        deduplicate_attempts(attempts, *group_keys, outcome().alias("outcome"))
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("attempts"),
            *(F.count_if(outcome_col == name).alias(name) for name in OUTCOMES),
            (F.count_if(outcome_col != "succeeded") / F.count("*")).alias(
                "failure_rate"
            ),
        )
    )


def rank_chunk_sizes(attempts: DataFrame) -> DataFrame:
    """Rank chunk sizes by mean latency within each power-of-two image size bucket."""
    size_class = power_of_two_floor(F.col("image_bytes")).alias("size_class")
    mean_latencies = (
        timings(_filter_known_size(attempts), size_class, "pdu_label")
        .groupBy("size_class", "pdu_label")
        .agg(F.count("*").alias("timings"), F.avg("seconds").alias("mean_s"))
    )
    rank_window = Window.partitionBy("size_class").orderBy(
        "mean_s", "pdu_label"
    )  # Small partitions: one row per label.
    return mean_latencies.withColumns(
        {
            "rank": F.row_number().over(rank_window),
            "best_mean_s": F.first("mean_s").over(rank_window),
        }
    )


def find_latency_outliers(
    attempts: DataFrame, iqr_factor: float = OUTLIER_IQR_FACTOR
) -> DataFrame:
    """Return transfers whose latency exceeds ``Q3 + iqr_factor * IQR`` for their group.

    Transfers are grouped by chunk size and image size in whole megabytes.
    """
    group_keys = ["pdu_label", "image_mb"]
    image_mb = integer_divide(F.col("image_bytes"), MEGABYTE).alias("image_mb")
    ranked = with_global_position(
        timings(_filter_known_size(attempts), "run_id", "pdu_label", image_mb),
        *group_keys,
        "seconds",
    )
    quartiles = compute_exact_percentiles(
        ranked, group_keys, "seconds", {"q1": 25, "q3": 75}
    )
    thresholds = quartiles.select(
        *group_keys,
        (F.col("q3") + iqr_factor * (F.col("q3") - F.col("q1"))).alias("limit_s"),
    )
    return skew_join(ranked.drop("position"), thresholds, group_keys).filter(
        "seconds > limit_s"
    )


def _explode_start_end_events(attempts: DataFrame, *columns: Column | str) -> DataFrame:
    """Explode each attempt with a positive duration into a start event (``step`` 1) and an end event (-1)."""
    intervals = deduplicate_attempts(
        attempts.filter(is_timed() & (seconds() > 0)),
        "run_id",
        "start_time",
        "end_time",
        *columns,
    )
    events = intervals.withColumn("step", F.explode(F.lit([1, -1])))
    is_start = F.col("step") == 1
    return events.withColumns(
        {
            "clock": F.when(is_start, F.col("start_time")).otherwise(F.col("end_time")),
            "seconds": F.when(is_start, seconds()),
        }
    )


def compute_concurrency(attempts: DataFrame) -> DataFrame:
    """Compute each run's peak concurrency, when it was first reached, busy time and mean concurrency.

    A sweep line over the start and end events gives the in-flight count after each event. End events sort
    first on ties, so an attempt that starts exactly when another ends does not overlap it.
    """
    events = _explode_start_end_events(attempts).drop("start_time", "end_time")
    window = (
        ScalableWindow(events, "run_id", "clock", "step", "attempt_id")
        .running_sum("in_flight", "step")
        .following("next_clock", "clock")
    )
    concurrency_levels = (
        window.rows.filter("in_flight > 0")
        .groupBy("run_id", "in_flight")
        .agg(
            F.count("seconds").alias("started"),
            F.sum("seconds").alias("seconds"),
            F.min("clock").alias("first_at"),
            F.sum(F.col("next_clock") - F.col("clock")).alias("lasted"),
        )
    )
    return concurrency_levels.groupBy("run_id").agg(
        F.sum("started").alias("attempts"),
        F.max("in_flight").alias("peak"),
        F.max_by("first_at", "in_flight").alias("peak_at"),
        F.sum("lasted").alias("busy_seconds"),
        (F.sum("seconds") / F.sum("lasted")).alias("mean_in_flight"),
    )


def compute_latency_by_concurrency(attempts: DataFrame) -> DataFrame:
    """Aggregate latency by chunk size and the run's in-flight attempt count when the transfer started."""
    success_latency = F.when(F.col("succeeded"), F.col("seconds"))
    event_totals = (
        _explode_start_end_events(attempts, "pdu_label", succeeded().alias("succeeded"))
        .groupBy("run_id", "clock", "pdu_label")
        .agg(
            F.sum("step").alias("step"),
            F.count(success_latency).alias("timings"),
            F.sum(success_latency).alias("total_s"),
            F.max(success_latency).alias("max_s"),
        )
    )
    window = ScalableWindow(event_totals, "run_id", "clock").running_sum(
        "in_flight", "step"
    )
    return (
        window.rows.filter("timings > 0")
        .groupBy("pdu_label", "in_flight")
        .agg(
            F.sum("timings").alias("timings"),
            (F.sum("total_s") / F.sum("timings")).alias("mean_s"),
            F.max("max_s").alias("max_s"),
        )
    )


def detect_outages(
    attempts: DataFrame, min_failures: int = MIN_OUTAGE_FAILURES
) -> DataFrame:
    """Find streaks of at least ``min_failures`` consecutive failures in a run, with their recovery times.

    Uses gaps-and-islands grouping: the failures in a streak and the success that ends it share the same
    count of prior successes.
    """
    unique_attempts = deduplicate_attempts(
        attempts, "run_id", "sent_at", succeeded().cast("int").alias("success")
    )
    window = ScalableWindow(
        unique_attempts, "run_id", "sent_at", "attempt_id"
    ).running_sum("so_far", "success")
    is_failure = F.col("success") == 0
    streaks = window.rows.groupBy(
        "run_id", (F.col("so_far") - F.col("success")).alias("stretch")
    ).agg(
        F.min_by("attempt_id", F.struct("sent_at", "attempt_id")).alias(
            "first_attempt_id"
        ),
        F.count_if(is_failure).alias("failures"),
        F.min("sent_at").alias("started_at"),
        F.max(F.when(is_failure, F.col("sent_at"))).alias("last_failed_at"),
        F.max(F.when(~is_failure, F.col("sent_at"))).alias("recovered_at"),
    )
    return streaks.filter(F.col("failures") >= min_failures).drop("stretch")


def reconcile(attempts: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Reconcile sender attempts with receiver arrivals and assign a ``verdict`` to each instance UID."""
    uid = F.col("sop_instance_uid")
    attempt_counts = (
        deduplicate_attempts(
            attempts.filter(uid.isNotNull()), uid, succeeded().alias("succeeded")
        )
        .groupBy(uid)
        .agg(F.count("*").alias("attempts"), F.count_if("succeeded").alias("successes"))
    )
    arrival_counts = (
        arrivals.filter(uid.isNotNull())
        .groupBy(uid)
        .agg(F.count_distinct("arrival_id").alias("arrivals"))
    )
    has_arrived = F.col("arrivals") > 0
    verdict = (
        F.when(F.col("attempts") == 0, "unannounced")
        .when(
            F.col("successes") > 0, F.when(has_arrived, "confirmed").otherwise("lost")
        )
        .otherwise(F.when(has_arrived, "stored_despite_failure").otherwise("failed"))
    )
    return (
        attempt_counts.join(arrival_counts, "sop_instance_uid", "full")
        .fillna(0)
        .withColumn("verdict", verdict)
    )
