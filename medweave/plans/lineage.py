"""Queries on the lineage graph."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medweave.functions.dates import timestamp_ntz_literal
from medweave.jobs.lineage import FamilyTable, build_from_texts
from medweave.operators.graph import ancestry, cycles, model
from medweave.operators.graph.backbone import backbone
from medweave.operators.graph.communities import detect_communities
from medweave.operators.graph.components import find_strongly_connected_components
from medweave.operators.graph.influence import page_rank
from medweave.operators.mining import extract_citations
from medweave.operators.registry import get_decision_dates, get_registered_devices
from medweave.sources import snapshots
from medweave.sources.edge_lists import (
    summarize_edge_list_validation,
    parse_numbered_edge_lines,
)
from medweave.sources.scratch import materialize, new_scratch_folder
from medweave.sources.tables import read_table, save_table
from medweave.sources.versions import next_version_path

FAMILY_CUTOVER = datetime(2026, 1, 1)


def _read_citation_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.build_citation_edges(read_table(spark, data_dir, "citations"))


def _dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_decision_dates(read_table(spark, data_dir, "submissions"))


def build_lineage_graph(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the lineage graph from the summary texts and return its edges. Writes ``nodes`` and ``edges``."""
    return build_from_texts(
        read_table(spark, data_dir, "summary_texts"),
        output or new_scratch_folder(spark),
    ).edges


def saved_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nodes and edges of the graph built from the saved citations."""
    return model.union_nodes_and_edges(
        model.build_graph(read_table(spark, data_dir, "citations"))
    )


def merged_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge citations from the summary texts into the saved graph; return its nodes and edges, flagging new ones."""
    existing_graph = model.build_graph(read_table(spark, data_dir, "citations"))
    extracted_citations = extract_citations(
        read_table(spark, data_dir, "summary_texts")
    )
    return model.union_nodes_and_edges(
        model.merge_graph(existing_graph, extracted_citations)
    )


def validate_edge_lists(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report which edge lists would fail strict parsing, and at which lines. Writes ``bad_lines``."""
    lines = parse_numbered_edge_lines(read_table(spark, data_dir, "graph_files"))
    bad_lines = lines.filter("NOT good").select("file_path", "line_no", "line")
    save_table(bad_lines, output or new_scratch_folder(spark), "bad_lines")
    return summarize_edge_list_validation(lines)


def export_graph_snapshot(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the full graph to ``graph.json`` in node-link format and return its entries as written.

    If a citation has only one non-null ID, that ID is still included as a node.
    """
    citations = read_table(spark, data_dir, "citations")
    nodes = model.get_edge_endpoints(
        citations.select("predicate", "device").toDF(*model.EDGE_KEYS)
    ).dropna()
    path = f"{output or new_scratch_folder(spark)}/graph.json"
    snapshots.write_single_document(
        model.Graph(nodes, model.build_citation_edges(citations)), path
    )
    return snapshots.scan_written_entries(spark, path)


def export_mined_graph(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the graph built from the summary texts as node-link shards in ``snapshots``; return the entries in order."""
    edges = materialize(
        model.build_citation_edges(
            extract_citations(read_table(spark, data_dir, "summary_texts"))
        )
    )
    snapshot_dir = next_version_path(
        spark, f"{output or new_scratch_folder(spark)}/snapshots"
    )
    snapshots.write_graph(
        model.Graph(model.get_edge_endpoints(edges), edges), snapshot_dir
    )
    entries = snapshots.scan_snapshots(spark, snapshot_dir).filter(
        "kind IN ('node', 'edge')"
    )
    entry_keys = entries.select(
        "source", F.when(F.col("kind") == "edge", F.col("target")).alias("target")
    )
    return snapshots.assign_entry_positions(entry_keys, *model.EDGE_KEYS)


def device_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's in-degree (predicates), out-degree (direct descendants) and role in the lineage."""
    return model.compute_degrees(_read_citation_edges(spark, data_dir))


def simple_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per simple cycle in the citation graph, with its length."""
    return cycles.simple_cycles(
        materialize(_read_citation_edges(spark, data_dir))
    ).select(
        F.array_join("cycle", model.CHAIN_SEPARATOR).alias("cycle"),
        F.size("cycle").alias("length"),
    )


def cycle_out_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per outgoing edge of each device in each citation cycle."""
    edges = materialize(_read_citation_edges(spark, data_dir))
    return cycles.join_cycle_out_edges(cycles.simple_cycles(edges), edges)


def lineage_cycle_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each device in each citation cycle with all the devices that cite it, for review."""
    edges = materialize(_read_citation_edges(spark, data_dir))
    return cycles.build_cycle_report(cycles.simple_cycles(edges), edges)


def device_ancestors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find all direct and indirect ancestors of each device (transitive closure). Writes ``ancestry``."""
    return save_table(
        ancestry.find_ancestors(_read_citation_edges(spark, data_dir)),
        output or new_scratch_folder(spark),
        "ancestry",
    )


def lineage_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each device's oldest known ancestor and the citation path between them."""
    return ancestry.find_oldest_ancestors(
        _read_citation_edges(spark, data_dir), _dates(spark, data_dir)
    )


def longest_predicate_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each device's generation: its longest path through predicates with strictly decreasing decision dates."""
    return ancestry.compute_generations(
        _read_citation_edges(spark, data_dir), _dates(spark, data_dir)
    )


def withdrawn_predicate_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find devices that have a withdrawn ancestor."""
    withdrawn = get_registered_devices(
        read_table(spark, data_dir, "submissions")
    ).filter("withdrawn")
    exposed = ancestry.compute_exposure(
        _read_citation_edges(spark, data_dir), withdrawn
    )
    return exposed.withColumnRenamed("flagged_ancestors", "withdrawn_ancestors")


def approx_descendant_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of direct and indirect descendants of each device."""
    return ancestry.estimate_descendants(_read_citation_edges(spark, data_dir))


def device_families(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutover: datetime = FAMILY_CUTOVER,
) -> DataFrame:
    """Return each device's family (connected component) now and before ``cutover``. Writes and updates ``families``."""
    citations = read_table(spark, data_dir, "citations")
    is_before_cutover = F.col("mined_at") < timestamp_ntz_literal(cutover)
    table = FamilyTable(spark, output or new_scratch_folder(spark))
    previous_families = table.rebuild(
        model.build_citation_edges(citations.filter(is_before_cutover))
    )
    current_families = table.merge(
        model.build_citation_edges(citations.filter(~is_before_cutover))
    )
    return current_families.join(
        previous_families.select("node", F.col("family").alias("earlier_family")),
        "node",
        "left",
    )


def citation_loop_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group devices into strongly connected components and return each component's topological layer."""
    return find_strongly_connected_components(_read_citation_edges(spark, data_dir))


def predicate_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each device's influence with PageRank, accounting for direct and indirect citations."""
    return page_rank(_read_citation_edges(spark, data_dir))


def lineage_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each device to a densely connected community of technologically related devices."""
    return detect_communities(_read_citation_edges(spark, data_dir))


def lineage_backbone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each citation as part of the transitive reduction, implied by a longer path, or part of a cycle."""
    return backbone(_read_citation_edges(spark, data_dir))
