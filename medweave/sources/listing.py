"""Distributed listing of folder trees, with each folder listed by a single Spark task.

Each row has a ``file_path`` relative to the root and a ``kind``. A ``file`` has a ``size`` and ``modified`` time, or a
``fault``; an unreadable folder is reported as a file with a fault. A ``closed`` folder has not been listed yet. A
``folder`` has been listed, and carries its modification time only if any later change is guaranteed to alter it.

Where each size requires its own stat call, the listing task emits files with kind ``named``. These are repartitioned
along with the closed folders, which spreads the stat calls across all tasks, even for a single flat folder.
"""

import posixpath
import time
from collections.abc import Iterator
from itertools import batched, chain

import pyarrow as pa
from pyarrow import compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from medweave.operators.skew import repartition_by_load
from medweave.sources.files import (
    UNFINISHED,
    FileEntry,
    FolderClient,
    classify_file_error,
    read_files,
)
from medweave.sources.paths import to_absolute_uri
from medweave.sources.scratch import materialize

# Subfolder that holds the library's metadata about a folder. It is always excluded from listings.
MANIFEST_DIR = "_manifest"

_ENTRY_ARROW_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "kind": pa.string(),
        "size": pa.int64(),
        "modified": pa.int64(),
        "fault": pa.string(),
    }
)
ENTRY_SCHEMA = from_arrow_schema(_ENTRY_ARROW_SCHEMA)

# Folders down to this depth are distributed across tasks; deeper ones are listed in their parent's task.
_DISTRIBUTED_LISTING_LEVELS = 2
_ENTRIES_PER_BATCH = 10_000
# File system timestamps either have at least this resolution or are limited to whole seconds.
_MTIME_RESOLUTION_SECONDS = 0.02


def _entry_to_row(entry: FileEntry, path: str) -> dict:
    if entry.is_folder:
        return {"file_path": path, "kind": "closed"}
    kind = "named" if entry.size is None and entry.fault is None else "file"
    return {
        "file_path": path,
        "kind": kind,
        "size": entry.size,
        "modified": entry.modified,
        "fault": entry.fault,
    }


def _stat_entry(client: FolderClient, row: dict) -> dict:
    return (
        _entry_to_row(client.described(row["file_path"]), row["file_path"])
        if row["kind"] == "named"
        else row
    )


def _list_children(
    client: FolderClient, folder: str, mtime_ns: int | None
) -> Iterator[dict]:
    try:
        entries = client.entries(folder)
    except OSError as error:
        if (fault := classify_file_error(error)) != "missing":
            yield {"file_path": folder, "kind": "file", "fault": fault}
        return
    yield {
        "file_path": folder,
        "kind": "folder",
        "modified": mtime_ns if mtime_ns and mtime_ns % 10**9 else None,
    }
    for entry in entries:
        if entry.name != MANIFEST_DIR and not entry.name.endswith(UNFINISHED):
            yield _entry_to_row(entry, posixpath.join(folder, entry.name))


def _list_folders(
    client: FolderClient, folders: list[dict], recursive: bool
) -> Iterator[dict]:
    """List folders one clock tick after reading their mtimes, so any change the listing misses has a later mtime."""
    while folders:
        mtimes = [client.last_change(folder["file_path"]) for folder in folders]
        subfolders = []
        time.sleep(_MTIME_RESOLUTION_SECONDS)
        for folder, mtime_ns in zip(folders, mtimes):
            if mtime_ns is not None and mtime_ns == folder.get("modified"):
                yield folder | {"kind": "unchanged"}
                continue
            for entry in _list_children(client, folder["file_path"], mtime_ns):
                if recursive and entry["kind"] == "closed":
                    subfolders.append(entry)
                else:
                    yield _stat_entry(client, entry) if recursive else entry
        folders = subfolders


def expand_folders(entries: DataFrame, root: str, recursive: bool = False) -> DataFrame:
    """Stat each ``named`` file and list each ``closed`` folder in ``entries``. If ``recursive``, repeat until none remain.

    A folder whose mtime still matches ``modified`` is marked ``unchanged`` instead of being listed.
    """
    root_uri = to_absolute_uri(entries.sparkSession, root)

    def expand_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client = FolderClient(root_uri)
        for batch in batches:
            needs_stat, needs_listing = (
                compute.equal(batch["kind"], kind) for kind in ("named", "closed")
            )
            yield batch.filter(
                compute.invert(compute.or_(needs_stat, needs_listing))
            ).cast(_ENTRY_ARROW_SCHEMA)
            files = (
                _stat_entry(client, row) for row in batch.filter(needs_stat).to_pylist()
            )
            expanded_rows = chain(
                files,
                _list_folders(
                    client, batch.filter(needs_listing).to_pylist(), recursive
                ),
            )
            for chunk in batched(expanded_rows, _ENTRIES_PER_BATCH):
                yield pa.RecordBatch.from_pylist(list(chunk), _ENTRY_ARROW_SCHEMA)

    return entries.to(ENTRY_SCHEMA).mapInArrow(expand_partition, ENTRY_SCHEMA)


def expand_trees(entries: DataFrame, root: str) -> DataFrame:
    """Recursively list each ``closed`` folder in ``entries`` and stat all files."""
    for level in range(1, _DISTRIBUTED_LISTING_LEVELS + 1):
        entries = expand_folders(
            repartition_by_load(entries, "file_path"),
            root,
            recursive=level == _DISTRIBUTED_LISTING_LEVELS,
        )
    return entries


def list_tree_entries(spark: SparkSession, root: str) -> DataFrame:
    """List ``root`` and all files and folders under it, or nothing if it is missing. Each action reruns the listing."""
    root_entry = spark.range(0, 1, 1, 1).select(
        F.lit("").alias("file_path"), F.lit("closed").alias("kind")
    )
    return expand_trees(expand_folders(root_entry, root), root)


def select_files(entries: DataFrame) -> DataFrame:
    """Return ``(file_path, size, modified, fault)`` for the entries that are files."""
    return entries.where("kind = 'file'").drop("kind")


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Recursively list the files under ``root``, with the columns of ``select_files``.

    The listing is materialized, so a retried task sees the same files even if the job has since written to the folder,
    and joins are planned with accurate size statistics.
    """
    return materialize(select_files(list_tree_entries(spark, root)))


def scan_files(spark: SparkSession, root: str, path_filter: Column) -> DataFrame:
    """Read ``(file_path, body, fault)`` for the files under ``root`` whose ``file_path`` satisfies ``path_filter``."""
    return read_files(
        list_files(spark, root).where(path_filter).select("file_path"), root
    )
