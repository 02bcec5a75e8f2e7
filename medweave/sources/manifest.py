"""A manifest table of a folder tree's contents, which planning scans instead of listing the tree.

The manifest is validated on every read. Tasks compare each folder's modification time with the one recorded when it
was listed, and re-list only the folders that changed. New files are therefore found regardless of who added them or
when, even mid-job. Object stores have no folder modification times, so there every folder is listed on every run, with
one task per shard.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medweave.functions.text import parent_folder
from medweave.operators.skew import skew_join, repartition_by_load, union_all
from medweave.sources.listing import (
    ENTRY_SCHEMA,
    MANIFEST_DIR,
    select_files,
    expand_folders,
    expand_trees,
    list_tree_entries,
)
from medweave.sources.paths import make_folder
from medweave.sources.scratch import materialize, materialize_counted
from medweave.sources.shards import deduplicate_files_by_name
from medweave.sources.tables import save_table
from medweave.sources.versions import current_version_path

_ENTRIES_TABLE = "entries"


def _refresh_entries(manifest: DataFrame, root: str) -> DataFrame:
    """Return the tree's current entries, or the same ``manifest`` object if no folder has changed."""
    kind = F.col("kind")
    folders = manifest.filter("kind = 'folder'")
    to_check = repartition_by_load(
        folders.withColumn("kind", F.lit("closed")), "file_path"
    )
    checked, change_count = materialize_counted(
        expand_folders(to_check, root), kind != "unchanged"
    )
    if not change_count:
        return manifest
    unchanged_folders = checked.filter(kind == "unchanged").select(
        F.col("file_path").alias("folder")
    )
    folder_key = F.when(kind == "folder", F.col("file_path")).otherwise(
        parent_folder(F.col("file_path"))
    )
    unchanged_entries = skew_join(
        manifest.withColumn("folder", folder_key),
        unchanged_folders,
        "folder",
        "left_semi",
    ).drop("folder")
    new_folders = checked.filter(kind == "closed").join(
        folders, "file_path", "left_anti"
    )
    expanded_entries = expand_trees(
        new_folders.unionByName(checked.filter(kind == "named")), root
    )
    return union_all(
        [
            unchanged_entries,
            checked.filter(kind.isin("file", "folder")),
            expanded_entries,
        ]
    )


def list_current_files(spark: SparkSession, root: str, keep: bool = False) -> DataFrame:
    """Return ``(name, file_path, fault)`` for every file currently in a folder tree; empty if the folder is missing.

    If ``keep`` is true, the listing is saved as the folder's manifest. Otherwise nothing is written to the folder.
    """
    manifest_dir = f"{root}/{MANIFEST_DIR}"
    if keep:
        make_folder(spark, manifest_dir)
    version_path = current_version_path(spark, f"{manifest_dir}/{_ENTRIES_TABLE}")
    manifest = (
        spark.read.schema(ENTRY_SCHEMA).parquet(version_path) if version_path else None
    )
    entries = (
        list_tree_entries(spark, root)
        if manifest is None
        else _refresh_entries(manifest, root)
    )
    if entries is not manifest:
        entries = (
            save_table(entries, manifest_dir, _ENTRIES_TABLE)
            if keep
            else materialize(entries)
        )
    return deduplicate_files_by_name(
        select_files(entries).select("file_path", "fault")
    ).select("name", "file_path", "fault")
