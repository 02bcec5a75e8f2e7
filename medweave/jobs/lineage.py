"""Build, import and update the persisted lineage graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medweave.operators.graph.components import find_connected_components
from medweave.operators.graph.model import (
    EDGE_KEYS,
    NODE_KEYS,
    Graph,
    get_edge_endpoints,
    union_nodes_and_edges,
    merge_graph,
)
from medweave.operators.mining import extract_citations, build_weighted_edges
from medweave.sources.edge_lists import (
    select_edge_list_files,
    read_edge_lines,
    scan_edge_list,
)
from medweave.sources.keyed_table import KeyedTable
from medweave.sources.listing import list_files
from medweave.sources.paths import exists
from medweave.sources.scratch import materialize
from medweave.sources.side_by_side import run_concurrently
from medweave.sources.snapshot_entries import read_snapshot_entries
from medweave.sources.snapshots import (
    find_graph_errors,
    build_graph_from_entries,
    is_snapshot,
    scan_snapshots,
    count_snapshot_elements,
    write_graph,
)
from medweave.sources.tables import save_table


def save_graph(graph: Graph, output: str) -> Graph:
    """Write the ``<output>/nodes`` and ``<output>/edges`` tables and return the saved graph."""
    nodes, edges = run_concurrently(
        graph.nodes.sparkSession,
        lambda: save_table(graph.nodes, output, "nodes"),
        lambda: save_table(graph.edges, output, "edges"),
    )
    return Graph(nodes, edges)


def build_from_texts(texts: DataFrame, output: str) -> Graph:
    """Build and save the citation graph of ``texts``, with ``mentions`` and ``files`` counts on each edge."""
    edges = save_table(build_weighted_edges(extract_citations(texts)), output, "edges")
    return Graph(save_table(get_edge_endpoints(edges), output, "nodes"), edges)


def import_snapshots(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Import the snapshots under ``folder`` as node and edge tables and return element counts per file."""
    entries = scan_snapshots(spark, folder)
    save_graph(build_graph_from_entries(entries), output)
    return count_snapshot_elements(entries)


def update_graph(
    spark: SparkSession, folder: str, output: str, mined_edges_path: str | None = None
) -> DataFrame:
    """Merge the edge lists and snapshots under ``folder`` and return the union of the resulting nodes and edges.

    ``mined_edges_path`` optionally points to an additional edge list. The inputs are not modified. ``output`` must
    not exist yet. It receives the node and edge tables, the new ``snapshots``, each input snapshot's graph-level
    attributes in ``graph_attributes``, and invalid lines, invalid entries and unreadable snapshots in ``quarantine``.
    All IDs are treated as strings; ``jobs.graph_folders`` updates each folder independently and preserves ID types.
    """
    if exists(spark, output):
        raise FileExistsError(f"{output} exists; the merged graph goes to a new place")
    listing = list_files(spark, folder)
    entries, edge_lines = run_concurrently(
        spark,
        lambda: read_snapshot_entries(listing.filter(is_snapshot()), folder),
        lambda: materialize(read_edge_lines(select_edge_list_files(listing), folder)),
    )
    graph_attributes = (
        entries.filter("kind = 'graph'").select("file_path", "attributes").dropna()
    )
    citations = edge_lines.filter("good").select("device", "predicate")
    if mined_edges_path is not None:
        citations = citations.unionByName(scan_edge_list(spark, mined_edges_path))
    merged_graph, *_ = run_concurrently(
        spark,
        lambda: save_graph(
            merge_graph(build_graph_from_entries(entries), citations), output
        ),
        lambda: save_table(
            find_graph_errors(entries, edge_lines), output, "quarantine"
        ),
        lambda: save_table(graph_attributes, output, "graph_attributes"),
    )
    write_graph(merged_graph, f"{output}/snapshots")
    return union_nodes_and_edges(merged_graph)


class AppendOnlyGraph:
    """An append-only graph stored in ``<folder>/nodes`` and ``<folder>/edges``.

    Edges have an optional ``first_seen`` timestamp, which can only be updated to an earlier value.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.nodes = KeyedTable(spark, f"{folder}/nodes", NODE_KEYS, "id string")
        self.edges = KeyedTable(
            spark,
            f"{folder}/edges",
            EDGE_KEYS,
            "source string, target string, first_seen timestamp_ntz",
        )

    def start_from(self, edges: DataFrame) -> None:
        """Initialise the graph with ``edges`` if it does not exist yet."""
        if self.edges.is_new():
            self.add(edges)

    def add(self, edges: DataFrame, all_new: bool = False) -> None:
        """Upsert edges that are new or have an earlier ``first_seen``. ``edges`` must already be deduplicated.

        Nodes are written first, so an interruption leaves no dangling edges. Set ``all_new`` to skip the anti-join
        when existing edges have already been filtered out.
        """
        if "first_seen" not in edges.columns:
            edges = edges.withColumn("first_seen", F.lit(None).cast("timestamp_ntz"))
        self.nodes.upsert(
            get_edge_endpoints(edges).join(
                self.nodes.all_rows(), NODE_KEYS, "left_anti"
            )
        )
        stored_edges = self.edges.all_rows().toDF(
            "stored_source", "stored_target", "stored_seen"
        )
        is_redundant = F.expr(
            "source = stored_source AND target = stored_target AND (first_seen < stored_seen) IS NOT TRUE"
        )
        self.edges.upsert(
            edges if all_new else edges.join(stored_edges, is_redundant, "left_anti")
        )


class FamilyTable:
    """Each node's connected component (family), stored in ``<folder>/families`` and updated incrementally."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = KeyedTable(
            spark,
            f"{folder}/families",
            ["node"],
            "node string, family string, family_size bigint",
        )

    def rebuild(self, edges: DataFrame) -> DataFrame:
        """Recompute all connected components from ``edges`` and return the updated table."""
        self.table.replace(find_connected_components(edges))
        return self.table.current()

    def merge(self, edges: DataFrame) -> DataFrame:
        """Merge the components connected by new ``edges`` and return the updated table."""
        self.table.replace(find_connected_components(edges, self.table.current()))
        return self.table.current()
