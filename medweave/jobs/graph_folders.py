"""Update each working folder's graph snapshot independently, preserving its existing contents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medweave.functions.generic import map_from_dict
from medweave.functions.json_text import to_json_object, to_json_string
from medweave.functions.text import parent_folder, join_path
from medweave.operators.graph.model import EDGE_KEYS, merge_attributes
from medweave.operators.skew import skew_join, union_all
from medweave.sources.edge_lists import select_edge_list_files, read_edge_lines
from medweave.sources.listing import list_files
from medweave.sources.scratch import materialize
from medweave.sources.snapshot_entries import read_snapshot_entries
from medweave.sources.snapshots import (
    DEFAULT_HEADER,
    find_graph_errors,
    is_snapshot,
    write_node_link_documents,
)
from medweave.sources.tables import save_table

NEXT_SNAPSHOT_NAME = "graph.json"

_ELEMENT_KEYS = ["folder", "kind", *EDGE_KEYS]


def _folder() -> Column:
    return parent_folder(F.col("file_path")).alias("folder")


def _to_graph_elements(entries: DataFrame) -> DataFrame:
    """Return the entries with JSON-encoded IDs, so the number 7 and the string "7" remain distinct nodes."""
    json_ids = (
        F.coalesce(
            F.when(F.col(f"{key}_is_text"), to_json_string(F.col(key))), key
        ).alias(key)
        for key in EDGE_KEYS
    )
    return entries.filter("kind IS NOT NULL").select(
        _folder(), "kind", *json_ids, "attributes", "place"
    )


def _merge_graph_elements(
    entries: DataFrame, edge_lines: DataFrame, folders: DataFrame
) -> DataFrame:
    """Return each folder's header, graph and deduplicated nodes and edges. Later attribute values take precedence."""
    endpoint_ids = to_json_string(F.col("predicate")), to_json_string(F.col("device"))
    citation_edges = edge_lines.filter("good").select(
        _folder(), F.lit("edge"), *endpoint_ids
    )
    headers = folders.withColumns(
        {
            "kind": F.lit("header"),
            "attributes": map_from_dict(DEFAULT_HEADER),
            "place": F.lit(-1),
        }
    )
    combined = union_all(
        [_to_graph_elements(entries), citation_edges.toDF(*_ELEMENT_KEYS), headers],
        fill_missing=True,
    )
    endpoints = combined.filter("kind = 'edge'").select(
        "folder", F.explode(F.array(*EDGE_KEYS)).alias("id")
    )
    nodes = endpoints.select("folder", F.lit("node"), "id", "id").toDF(*_ELEMENT_KEYS)
    elements = merge_attributes(
        union_all([combined, nodes], fill_missing=True), _ELEMENT_KEYS, -F.col("place")
    )
    return skew_join(elements, folders, "folder", "left_semi")


def update_folders(spark: SparkSession, root: str, output: str) -> DataFrame:
    """Merge snapshots and edge lists into a ``graph.json`` in each folder under ``root`` that has either.

    Graph, node and edge attributes are preserved, as are non-string IDs. Folders with an unreadable snapshot are
    skipped. Unreadable snapshots and invalid lines and entries are written to ``<output>/quarantine``.
    Returns the written elements as ``(folder, kind, source, target, attributes)``, with IDs and attributes as JSON.
    """
    listing = list_files(spark, root)
    edge_list_files = materialize(select_edge_list_files(listing))
    entries = read_snapshot_entries(listing.filter(is_snapshot()), root)
    edge_lines = materialize(read_edge_lines(edge_list_files, root))
    save_table(find_graph_errors(entries, edge_lines), output, "quarantine")

    input_files = entries.select("file_path", "readable").union(
        edge_list_files.select("list_path", F.lit(True))
    )
    readable_folders = (
        input_files.groupBy(_folder())
        .agg(F.every("readable").alias("readable"))
        .filter("readable")
    )
    folders = materialize(readable_folders.select("folder"))
    file_path = join_path(F.col("folder"), F.lit(NEXT_SNAPSHOT_NAME))
    write_node_link_documents(
        materialize(_merge_graph_elements(entries, edge_lines, folders)).withColumn(
            "file_path", file_path
        ),
        root,
    )

    written_files = list_files(spark, root).join(
        folders.select(file_path.alias("file_path")), "file_path", "left_semi"
    )
    written_elements = _to_graph_elements(read_snapshot_entries(written_files, root))
    return written_elements.filter("kind != 'header'").select(
        "folder",
        "kind",
        F.coalesce("source", F.lit("")).alias("source"),
        F.when(F.col("kind") == "edge", F.col("target")).otherwise("").alias("target"),
        to_json_object(F.col("attributes")).alias("attributes"),
    )
