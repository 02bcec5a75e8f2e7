"""Reports that join citations with the registry.

``pairs`` is always the output of ``get_citation_pairs``. A few predicates are cited by a large share of all
devices, so every join on an id is written so that skewed partitions can be split.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from medweave.operators.ordered import summarize_day_counts
from medweave.operators.registry import get_product_codes, get_registered_devices
from medweave.operators.skew import skew_join, tagged_union
from medweave.sources.scratch import materialize

TEN_YEARS_IN_DAYS = 3652
HEAVY_HITTER_MIN_SHARE = 0.0002
SKETCH_MERGE_GROUPS = 128


def get_citation_pairs(citations: DataFrame) -> DataFrame:
    """Return the distinct ``(device, predicate)`` pairs, excluding null ids and self-citations."""
    return (
        citations.filter("device != predicate").select("device", "predicate").distinct()
    )


def _join_registry_attribute(
    pairs: DataFrame, registry: DataFrame, attribute: str, suffix: str
) -> DataFrame:
    """Add a registry attribute as ``device_<suffix>`` and ``predicate_<suffix>``, dropping pairs missing either."""
    lookup = (
        get_registered_devices(registry)
        .select("device", attribute)
        .filter(F.col(attribute).isNotNull())
    )
    for join_key in ("device", "predicate"):
        pairs = skew_join(
            pairs, lookup.toDF(join_key, f"{join_key}_{suffix}"), join_key
        )
    return pairs


def rank_most_cited(
    pairs: DataFrame, registry: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each panel's ``top_n`` predicates by citing device count, with their share of the panel's citations."""
    panels = get_registered_devices(registry).select(
        F.col("device").alias("predicate"), "panel"
    )
    counts = (
        pairs.groupBy("predicate")
        .agg(F.count("*").alias("citing_devices"))
        .join(panels, "predicate", "left")
    )
    totals = counts.groupBy("panel").agg(F.sum("citing_devices").alias("total"))
    # Spark applies the rank limit in each task before the shuffle, so a large panel is not a bottleneck.
    rank = F.row_number().over(
        Window.partitionBy("panel").orderBy(F.desc("citing_devices"), "predicate")
    )
    top_predicates = counts.withColumn("rank", rank).filter(F.col("rank") <= top_n)
    share = F.col("citing_devices") / F.col("total")
    return skew_join(top_predicates, totals, "panel").select(
        "panel", "rank", "predicate", "citing_devices", share.alias("share")
    )


def _digit_wildcard_keys(device_id: Column) -> Column:
    """Return one join key per digit of an id, made up of the substrings before and after that digit."""
    positions = F.sequence(F.lit(1), F.greatest(F.length(device_id), F.lit(1)))
    digit_positions = F.filter(
        positions, lambda pos: F.substr(device_id, pos, F.lit(1)).between("0", "9")
    )
    return F.transform(
        digit_positions,
        lambda pos: F.struct(
            F.left(device_id, pos - 1).alias("before"),
            F.substr(device_id, pos + 1).alias("after"),
        ),
    )


def suggest_id_corrections(pairs: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the pairs with an unregistered predicate, suggesting a correction for single-digit errors.

    Ids that differ in one digit match once that digit is masked, so candidates come from an equi-join with
    at most ten registered ids per key. A candidate is plausible if it shares a product code with the citing
    device, and is suggested if it is the only plausible one.
    """
    registered = get_registered_devices(registry).select("device")
    unmatched = skew_join(pairs, registered.toDF("predicate"), "predicate", "left_anti")
    wildcard_keys = registered.select(
        F.col("device").alias("candidate"),
        F.inline(_digit_wildcard_keys(F.col("device"))),
    )
    candidates = (
        unmatched.select("predicate")
        .distinct()
        .select("predicate", F.inline(_digit_wildcard_keys(F.col("predicate"))))
        .join(wildcard_keys.hint("merge"), ["before", "after"])
        .select("predicate", "candidate")
    )
    product_codes = get_product_codes(registry)
    candidate_codes = skew_join(
        candidates, product_codes.toDF("candidate", "productcode"), "candidate", "left"
    )
    flagged = skew_join(
        skew_join(unmatched, candidate_codes, "predicate", "left"),
        product_codes.withColumn("same_kind", F.lit(True)),
        ["device", "productcode"],
        "left",
    )
    plausible_id = F.when(
        F.col("same_kind") & (F.col("candidate") != F.col("device")), F.col("candidate")
    )
    # An id has at most nine candidates per digit, which bounds the size of the collected sets.
    candidate_sets = flagged.groupBy("device", "predicate").agg(
        F.collect_set("candidate").alias("near"),
        F.collect_set(plausible_id).alias("likely"),
    )
    return candidate_sets.select(
        "device",
        "predicate",
        F.size("near").cast("long").alias("candidates"),
        F.size("likely").cast("long").alias("plausible"),
        F.when(F.size("likely") == 1, F.get("likely", 0)).alias("suggestion"),
    )


def find_anachronistic_citations(pairs: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the pairs whose predicate was decided after the device. ``mutual`` flags reciprocal citations."""
    anachronistic = _join_registry_attribute(pairs, registry, "decided", "date").filter(
        "predicate_date > device_date"
    )
    reversed_pairs = pairs.select(
        F.col("predicate").alias("device"), F.col("device").alias("predicate")
    )
    return anachronistic.join(
        reversed_pairs.withColumn("mutual", F.lit(True)),
        ["device", "predicate"],
        "left",
    ).select(
        "device",
        "predicate",
        "device_date",
        "predicate_date",
        F.datediff("predicate_date", "device_date").alias("days_ahead"),
        F.col("mutual").isNotNull().alias("mutual"),
    )


def summarize_predicate_ages(pairs: DataFrame, registry: DataFrame) -> DataFrame:
    """Summarize, per decision year, the age of predicates in days at the citing device's decision date."""
    ages = _join_registry_attribute(pairs, registry, "decided", "date").select(
        F.year("device_date").alias("decision_year"),
        "device",
        F.datediff("device_date", "predicate_date").alias("age"),
    )
    ages = materialize(ages.filter("age >= 0"))
    counts = ages.groupBy("decision_year").agg(
        F.count_distinct("device").alias("devices"),
        F.count_if(F.col("age") > TEN_YEARS_IN_DAYS).alias("over_ten_years"),
    )
    summary = summarize_day_counts(
        ages, ["decision_year"], "age", {"median_age_days": 50}
    )
    return summary.join(counts, "decision_year").select(
        "decision_year",
        F.col("count").alias("pairs"),
        "devices",
        F.col("mean").alias("mean_age_days"),
        "median_age_days",
        F.col("max").alias("max_age_days"),
        "over_ten_years",
    )


def aggregate_product_code_flows(pairs: DataFrame, registry: DataFrame) -> DataFrame:
    """Aggregate pairs by predicate and device product code, with each flow's share of the citing code's pairs."""
    with_codes = _join_registry_attribute(pairs, registry, "productcode", "code")
    flows = materialize(
        with_codes.groupBy("predicate_code", "device_code").agg(
            F.count("*").alias("pairs"),
            F.count_distinct("device").alias("devices"),
            F.count_distinct("predicate").alias("predicates"),
        )
    )
    totals = flows.groupBy("device_code").agg(F.sum("pairs").alias("total"))
    share = F.col("pairs") / F.col("total")
    return (
        skew_join(flows, totals, "device_code").withColumn("share", share).drop("total")
    )


def compute_applicant_reliance(pairs: DataFrame, registry: DataFrame) -> DataFrame:
    """Return each applicant's share of citations to its own devices and the other applicant it cites most."""
    flows = _join_registry_attribute(pairs, registry, "applicant", "applicant").groupBy(
        F.col("device_applicant").alias("applicant"),
        F.col("predicate_applicant").alias("cited"),
    )
    is_same_applicant = F.col("cited") == F.col("applicant")
    count = F.col("count")
    own_pairs = F.sum(F.when(is_same_applicant, count).otherwise(0))
    return (
        flows.count()
        .groupBy("applicant")
        .agg(
            F.sum(count).alias("pairs"),
            own_pairs.alias("own_pairs"),
            (own_pairs / F.sum(count)).alias("own_share"),
            F.min_by(
                "cited", F.when(~is_same_applicant, F.struct(-count, "cited"))
            ).alias("top_other"),
        )
    )


def compute_monthly_growth(citations: DataFrame) -> DataFrame:
    """Count mentions, new edges and new nodes per ``mined_at`` month, with running totals of edges and nodes."""
    month = F.trunc(F.col("mined_at").cast("date"), "month").alias("month_start")
    mentions = citations.select("device", "predicate", month).dropna()
    first_month = F.min("month_start").alias("month_start")
    edges = mentions.groupBy("device", "predicate").agg(first_month)
    endpoints = edges.select(
        F.explode(F.array("device", "predicate")).alias("node"), "month_start"
    )
    dfs_by_metric = {
        "mentions": mentions,
        "new_edges": edges,
        "new_nodes": endpoints.groupBy("node").agg(first_month),
    }
    monthly_counts = (
        tagged_union(dfs_by_metric, "kind", "month_start")
        .groupBy("month_start")
        .agg(*(F.count_if(F.col("kind") == name).alias(name) for name in dfs_by_metric))
    )
    cumulative_window = Window.orderBy(
        "month_start"
    )  # Safe without partitioning: one row per calendar month.
    return monthly_counts.withColumns(
        {
            "total_edges": F.sum("new_edges").over(cumulative_window),
            "total_nodes": F.sum("new_nodes").over(cumulative_window),
        }
    )


def find_frequent_predicates(
    citations: DataFrame, min_share: float = HEAVY_HITTER_MIN_SHARE
) -> DataFrame:
    """Return the predicates with at least ``min_share`` of all mentions, and possibly some with over half of that.

    Counting uses a fixed-size frequent-items sketch, which avoids a shuffle by predicate. The error is less
    than a quarter of ``min_share``. Per-task sketches are merged in two stages, because merging them all in a
    single task would be slow.
    """
    max_items_tracked = math.ceil(20 / min_share)
    top_k = math.ceil(2 / min_share)
    sketches = (
        citations.filter("predicate IS NOT NULL")
        .groupBy(F.spark_partition_id() % SKETCH_MERGE_GROUPS)
        .agg(
            F.count("*").alias("rows"),
            F.expr(
                f"approx_top_k_accumulate(predicate, {max_items_tracked}) AS sketch"
            ),
        )
    )
    # Group by an always-true key, because a global aggregate would fail on tasks that have no sketch.
    merged = sketches.groupBy(F.col("rows") > 0).agg(
        F.sum("rows").alias("total_mentions"),
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
    )
    top_predicates = merged.select(
        F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})")), "total_mentions"
    )
    heavy_hitters = top_predicates.filter(
        F.col("count") >= 0.75 * min_share * F.col("total_mentions")
    )
    return heavy_hitters.toDF("predicate", "mentions", "total_mentions")
