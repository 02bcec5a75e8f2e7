"""Queries and data quality checks for the device registry. All its columns are strings and IDs may repeat."""

from datetime import date
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medweave.functions.dates import decision_date, parse_registry_date
from medweave.functions.generic import map_from_dict
from medweave.functions.text import empty_to_null, is_full_match
from medweave.operators.ordered import summarize_day_counts
from medweave.operators.skew import skew_join
from medweave.sources.tables import REGISTRY_COLUMNS

DEFAULT_SINCE = date(2021, 1, 1)


def filter_decided_since(registry: DataFrame, since: date = DEFAULT_SINCE) -> DataFrame:
    """Add ``decision_date`` and keep rows decided strictly after ``since``. Rows with invalid dates are dropped."""
    return registry.withColumn("decision_date", decision_date()).filter(
        F.col("decision_date") > since
    )


def normalized_applicant() -> Column:
    """Return ``applicant`` with ASCII letters uppercased and spaces collapsed and trimmed; null if empty."""
    uppercased = F.translate("applicant", ascii_lowercase, ascii_uppercase)
    return empty_to_null(F.trim(F.regexp_replace(uppercased, " +", " ")))


def get_registered_devices(registry: DataFrame) -> DataFrame:
    """Deduplicate the registry to one row per ``device``.

    Conflicts resolve to the earliest valid date as ``decided`` and the minimum ``panel``, ``productcode``
    and normalized ``applicant``. A device is ``withdrawn`` if any of its rows is. Spark prunes any
    aggregates that the caller does not use.
    """
    return (
        registry.filter(F.col("knumber").isNotNull())
        .groupBy(F.col("knumber").alias("device"))
        .agg(
            F.min(decision_date()).alias("decided"),
            F.min("panel").alias("panel"),
            F.min("productcode").alias("productcode"),
            F.min(normalized_applicant()).alias("applicant"),
            F.bool_or(F.col("decision") == "WITHDRAWN").alias("withdrawn"),
        )
    )


def get_decision_dates(registry: DataFrame) -> DataFrame:
    """Return ``(device, decided)`` for registered devices with a valid decision date."""
    return (
        get_registered_devices(registry)
        .select("device", "decided")
        .filter(F.col("decided").isNotNull())
    )


def get_product_codes(registry: DataFrame) -> DataFrame:
    """Return the distinct ``(device, productcode)`` pairs where neither value is null."""
    return (
        registry.select(F.col("knumber").alias("device"), "productcode")
        .dropna()
        .distinct()
    )


def _failure_counts_by_rule() -> dict[str, Column]:
    """Map each data quality rule to the number of a distinct row's ``copies`` that violate it."""
    key, copies = F.col("knumber"), F.col("copies")
    received_date = parse_registry_date(F.col("datereceived"))
    decided_date = decision_date()
    return {
        "missing_key": F.when(key.isNull(), copies),
        "malformed_key": F.when(~is_full_match(key, "K[0-9]{5,}"), copies),
        "repeated_row": copies - 1,
        "conflicting_key": F.when(F.col("versions") > 1, copies),
        "bad_received": F.when(received_date.isNull(), copies),
        "bad_decision": F.when(decided_date.isNull(), copies),
        "decided_before_received": F.when(decided_date < received_date, copies),
    }


def check_registry(registry: DataFrame) -> DataFrame:
    """Return distinct rows with a ``copies`` count and ``faults``, a map from violated rule to failure count."""
    distinct_df = registry.groupBy(*REGISTRY_COLUMNS).agg(F.count("*").alias("copies"))
    conflicting_keys = (
        distinct_df.groupBy("knumber")
        .agg(F.count("knumber").alias("versions"))
        .filter("versions > 1")
    )
    violations = F.map_filter(
        map_from_dict(_failure_counts_by_rule()), lambda _, count: count > 0
    )
    return (
        skew_join(distinct_df, conflicting_keys, "knumber", "left")
        .withColumn("faults", violations)
        .drop("versions")
    )


def count_registry_faults(checked_df: DataFrame) -> DataFrame:
    """Return ``(rule, failing_rows, total_rows)`` for every ``check_registry`` rule, even with no failures."""
    total_rows = F.zeroifnull(F.sum("copies")).alias("total_rows")
    rule_counts = (
        F.struct(
            F.lit(rule).alias("rule"),
            F.zeroifnull(F.sum(f"faults.{rule}")).alias("failing_rows"),
            total_rows,
        )
        for rule in _failure_counts_by_rule()
    )
    return checked_df.agg(F.array(*rule_counts).alias("counts")).select(
        F.inline("counts")
    )


def summarize_review_times(registry: DataFrame) -> DataFrame:
    """Summarize the days from receipt to each device's first decision, by panel and decision year."""
    valid_df = registry.select(
        "knumber",
        decision_date().alias("decided"),
        parse_registry_date(F.col("datereceived")).alias("received"),
        "panel",
    ).filter("knumber IS NOT NULL AND decided >= received")
    first_review = F.min(F.struct("decided", "received", F.isnull("panel"), "panel"))
    reviews = (
        valid_df.groupBy("knumber")
        .agg(first_review.alias("review"))
        .select(
            "review.panel",
            F.year("review.decided").alias("decision_year"),
            F.datediff("review.decided", "review.received").alias("days"),
        )
    )
    keys = ["panel", "decision_year"]
    return summarize_day_counts(
        reviews, keys, "days", {"median_days": 50, "p90_days": 90}
    ).select(
        *keys,
        F.col("count").alias("devices"),
        F.col("mean").alias("mean_days"),
        "median_days",
        "p90_days",
        F.col("max").alias("max_days"),
    )
