"""Read and write graph snapshots as node-link JSON: ``{"nodes": [{"id"}], "links": [{"source", "target"}], ...}``.

A graph is written as multiple snapshot files (shards) whose union is the full graph. It can also be exported as a
single document for tools that require one.
"""

import math
import posixpath
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medweave.functions.generic import map_from_dict
from medweave.functions.json_text import to_json_members, to_json_object, to_json_string
from medweave.functions.text import base_name
from medweave.operators.graph.model import EDGE_KEYS, Graph, consolidate_graph
from medweave.operators.ordered import with_global_position
from medweave.operators.skew import tagged_union, union_all
from medweave.sources.joined_files import write_bounded_files, write_joined_files
from medweave.sources.listing import list_files
from medweave.sources.paths import exists
from medweave.sources.snapshot_entries import LAYOUT, read_snapshot_entries

SNAPSHOT_NAME = "current_graph.json"
ENTRIES_PER_SHARD = 100_000
DEFAULT_HEADER = {"directed": "true", "multigraph": "false"}

_SECTIONS = ["header", "graph", "node", "edge"]
_ID_SORT_COLUMNS = ["source_text", "target_text"]


def is_snapshot(name: str = SNAPSHOT_NAME) -> Column:
    """Return a predicate matching listed files whose base name is ``name``."""
    return base_name(F.col("file_path")) == name


def scan_snapshots(
    spark: SparkSession, folder: str, name: str = SNAPSHOT_NAME
) -> DataFrame:
    """Read the entries of every file called ``name`` in a folder tree. See ``read_snapshot_entries`` for the schema."""
    return read_snapshot_entries(
        list_files(spark, folder).filter(is_snapshot(name)), folder
    )


def find_graph_errors(entries: DataFrame, edge_lines: DataFrame) -> DataFrame:
    """Return ``(file_path, text, fault)`` for malformed edge lines, invalid entries and unreadable snapshots."""
    errors_by_type = {
        "bad_line": edge_lines.filter("NOT good").withColumn("text", F.col("line")),
        "bad_entry": entries.filter("bad_entry IS NOT NULL").withColumn(
            "text", F.col("bad_entry")
        ),
        "unreadable_snapshot": entries.filter("NOT readable").withColumn(
            "text", F.lit(None)
        ),
    }
    return tagged_union(errors_by_type, "fault", "file_path", "text")


def build_graph_from_entries(entries: DataFrame) -> Graph:
    """Merge the entries of all snapshots into one graph. Edge endpoints become nodes even if not listed as nodes."""
    nodes = entries.filter(F.col("kind") == "node").select(
        F.col("source").alias("id"), "attributes"
    )
    return consolidate_graph(nodes, entries.filter(F.col("kind") == "edge"))


def read_graph(spark: SparkSession, folder: str, name: str = SNAPSHOT_NAME) -> Graph:
    """Read a graph from the readable snapshots in a folder tree. Return an empty graph if the folder is missing."""
    return build_graph_from_entries(scan_snapshots(spark, folder, name))


def count_snapshot_elements(entries: DataFrame) -> DataFrame:
    """Count the distinct nodes and edges in each snapshot file. All counts are null for an unreadable file."""
    is_edge = F.col("kind") == "edge"
    endpoints = (
        entries.select(
            "file_path",
            "readable",
            F.when(F.isnotnull("source"), F.col("kind")).alias("kind"),
            *EDGE_KEYS,
        )
        .distinct()
        .select("*", F.posexplode(F.array("source", "target")).alias("end", "id"))
    )
    is_outgoing = is_edge & (F.col("end") == 0)
    node_stats = endpoints.groupBy("file_path", "readable", "id").agg(
        F.bool_or(~is_edge).alias("listed"),
        F.bool_or(is_edge).alias("linked"),
        F.count_if(is_outgoing).alias("edges"),
        F.count_if(is_outgoing & (F.col("source") == F.col("target"))).alias("loops"),
    )
    counts = {
        "node_count": F.count("id"),
        "edge_count": F.sum("edges"),
        "self_loops": F.sum("loops"),
        "isolated_nodes": F.count_if(~F.col("linked")),
        "unlisted_nodes": F.count_if(~F.col("listed")),
    }
    return node_stats.groupBy("file_path", "readable").agg(
        *(
            F.when(F.col("readable"), count).alias(name)
            for name, count in counts.items()
        )
    )


def _serialize_elements(elements: DataFrame) -> DataFrame:
    kind = F.col("kind")
    attributes = F.col("attributes")
    endpoints = {endpoint: F.col(endpoint) for endpoint in EDGE_KEYS}
    json_text = (
        F.when(kind == "node", to_json_object(attributes, id=F.col("source")))
        .when(kind == "edge", to_json_object(attributes, **endpoints))
        .otherwise(F.concat_ws(",", to_json_members(attributes)))
    )
    return elements.withColumns(
        {
            "section": (F.array_position(F.lit(_SECTIONS), kind) - 1).cast("int"),
            "text": json_text,
        }
    )


def write_node_link_documents(elements: DataFrame, root: str) -> None:
    """Write ``elements(file_path, kind, source, target, attributes)`` as node-link JSON, one entry per line.

    Ids must already be JSON-encoded. Each document needs one ``header`` element and may be of any size. Entries are
    sorted by id.
    """
    write_joined_files(_serialize_elements(elements), root, LAYOUT, *EDGE_KEYS)


def _hash_partition_items(
    graph: Graph, document_count: int, path_fn: Callable[[Column], Column]
) -> DataFrame:
    """Hash-partition a graph's entries into documents by source and target, to avoid skew from high-degree nodes."""
    nodes = graph.nodes.withColumns(
        {"kind": F.lit("node"), "source": F.col("id"), "target": F.col("id")}
    )
    entries = union_all(
        [nodes, graph.edges.withColumn("kind", F.lit("edge"))], fill_missing=True
    ).withColumns(
        {"document": F.pmod(F.xxhash64(*EDGE_KEYS), F.lit(document_count))}
        | {f"{endpoint}_text": F.col(endpoint) for endpoint in EDGE_KEYS}
        | {endpoint: to_json_string(F.col(endpoint)) for endpoint in EDGE_KEYS}
    )
    documents = graph.nodes.sparkSession.range(0, document_count, 1, 1).toDF("document")
    headers = documents.withColumns(
        {"kind": F.lit("header"), "attributes": map_from_dict(DEFAULT_HEADER)}
    )
    elements = union_all([entries, headers], fill_missing=True).withColumn(
        "file_path", path_fn(F.col("document"))
    )
    return _serialize_elements(elements)


def write_graph(
    graph: Graph, folder: str, entries_per_shard: int = ENTRIES_PER_SHARD
) -> None:
    """Write a graph to a new folder as snapshots of about ``entries_per_shard`` entries, one task per snapshot."""
    if exists(graph.nodes.sparkSession, folder):
        raise FileExistsError(
            f"{folder} exists; shards left in it would become part of the graph"
        )
    shard_count = max(
        1, math.ceil(union_all(graph, fill_missing=True).count() / entries_per_shard)
    )
    items = _hash_partition_items(
        graph,
        shard_count,
        lambda shard: F.format_string(f"shard%07d/{SNAPSHOT_NAME}", shard),
    )
    write_bounded_files(items, folder, LAYOUT, *_ID_SORT_COLUMNS)


def write_single_document(graph: Graph, path: str) -> None:
    """Write a graph as a single document, one entry per line in id order, overwriting any existing file."""
    folder, name = posixpath.split(path)
    write_joined_files(
        _hash_partition_items(graph, 1, lambda _: F.lit(name)),
        folder or ".",
        LAYOUT,
        *_ID_SORT_COLUMNS,
    )


def assign_entry_positions(entries: DataFrame, *order_by: str) -> DataFrame:
    """Number ``entries(source, target)`` within each section, returning ``(section, position, source, target)``.

    Rows with a null ``target`` are treated as nodes.
    """
    is_node = F.isnull("target")
    numbered = with_global_position(entries, ~is_node, *order_by)
    node_count = numbered.filter(is_node).count()
    return numbered.select(
        F.when(is_node, "nodes").otherwise("links").alias("section"),
        (F.col("position") - F.when(is_node, 0).otherwise(node_count)).alias(
            "position"
        ),
        *EDGE_KEYS,
    )


def scan_written_entries(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``write_single_document``, numbering entries in file order with ``assign_entry_positions``."""
    entry = F.from_json(
        F.rtrim("value", F.lit(",")), "id string, source string, target string"
    )
    lines = spark.read.text(path).select(
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"),
        entry.alias("entry"),
    )
    entries = lines.select(
        "block",
        "line",
        F.coalesce("entry.id", "entry.source").alias("source"),
        "entry.target",
    )
    return assign_entry_positions(entries.filter("source IS NOT NULL"), "block", "line")
