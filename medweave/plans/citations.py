"""Queries over citations extracted from the summary texts and over the stored citations table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medweave.functions.documents import device_id_from_path, device_ids
from medweave.operators import citations, mining
from medweave.operators.graph.overlap import find_overlapping_pairs
from medweave.sources.edge_lists import (
    is_serializable_edge,
    scan_edge_list,
    write_edge_list,
)
from medweave.sources.scratch import new_scratch_folder
from medweave.sources.tables import read_table, save_table


def _read_citation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return citations.get_citation_pairs(read_table(spark, data_dir, "citations"))


def text_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the device ID from each file path. The ID is null for non-text files."""
    device = device_id_from_path(F.col("file_path")).alias("device")
    return read_table(spark, data_dir, "summary_texts").select("file_path", device)


def ids_per_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all device IDs from each text file as a comma-separated string, in order of appearance."""
    joined_ids = F.array_join(device_ids(F.col("body")), ",").alias("device_ids")
    return read_table(spark, data_dir, "summary_texts").select("file_path", joined_ids)


def mined_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every device ID mention from the texts, with its source file and citing device."""
    return mining.extract_citations(
        read_table(spark, data_dir, "summary_texts").drop("written_at")
    )


def export_edge_list(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the stored citations as an edge list and read it back. Unserializable rows go to ``quarantine``."""
    output = output or new_scratch_folder(spark)
    stored_citations = read_table(spark, data_dir, "citations")
    save_table(stored_citations.filter(~is_serializable_edge()), output, "quarantine")
    return scan_edge_list(
        spark, write_edge_list(stored_citations.filter(is_serializable_edge()), output)
    )


def citation_contexts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each extracted ID with its surrounding text, for verifying edges and spotting false positives."""
    return mining.extract_citation_contexts(
        read_table(spark, data_dir, "summary_texts")
    )


def missed_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find citations that extraction misses because the ID is lowercase or has a space, hyphen or line break."""
    return mining.find_nonstandard_citations(
        read_table(spark, data_dir, "summary_texts"),
        read_table(spark, data_dir, "submissions"),
    )


def remined_citation_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff re-extracted citations against the stored ones, returning additions and removals."""
    return mining.diff_citations(
        read_table(spark, data_dir, "summary_texts"),
        read_table(spark, data_dir, "citations"),
    )


def most_cited_predicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten predicates per review panel by number of citing devices."""
    return citations.rank_most_cited(
        _read_citation_pairs(spark, data_dir),
        read_table(spark, data_dir, "submissions"),
    )


def resolve_unknown_predicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find citations of IDs missing from the registry and suggest corrections for single-digit errors."""
    return citations.suggest_id_corrections(
        _read_citation_pairs(spark, data_dir),
        read_table(spark, data_dir, "submissions"),
    )


def anachronistic_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find citations whose predicate was decided after the citing device, the usual cause of cycles."""
    return citations.find_anachronistic_citations(
        _read_citation_pairs(spark, data_dir),
        read_table(spark, data_dir, "submissions"),
    )


def predicate_age_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the age of cited predicates by the citing device's decision year."""
    return citations.summarize_predicate_ages(
        _read_citation_pairs(spark, data_dir),
        read_table(spark, data_dir, "submissions"),
    )


def product_code_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate citations by product code pair, showing where devices cite predicates with a different code."""
    return citations.aggregate_product_code_flows(
        _read_citation_pairs(spark, data_dir),
        read_table(spark, data_dir, "submissions"),
    )


def applicant_predicate_reliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each applicant's self-citation rate and the other applicant it cites most."""
    return citations.compute_applicant_reliance(
        _read_citation_pairs(spark, data_dir),
        read_table(spark, data_dir, "submissions"),
    )


def co_cited_predicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of predicates co-cited by at least two devices."""
    predicate_pairs = find_overlapping_pairs(
        _read_citation_pairs(spark, data_dir), "predicate", "device"
    )
    return predicate_pairs.toDF(
        "predicate_a", "predicate_b", "shared_devices", "jaccard"
    )


def sibling_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of devices that share at least two predicates and are therefore comparable."""
    device_pairs = find_overlapping_pairs(
        _read_citation_pairs(spark, data_dir), "device", "predicate"
    )
    return device_pairs.toDF("device_a", "device_b", "shared_predicates", "jaccard")


def graph_growth_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nodes and edges that each month's mining runs added to the lineage graph."""
    return citations.compute_monthly_growth(read_table(spark, data_dir, "citations"))


def approx_heavy_predicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequently cited IDs with a sketch. These may be true hubs or false positives."""
    return citations.find_frequent_predicates(read_table(spark, data_dir, "citations"))
