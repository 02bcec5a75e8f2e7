"""Versioned outputs: each is a folder of numbered versions, and readers use the latest complete one.

Rewriting an output adds a version instead of overwriting the folder. Readers therefore see the old rows until
the new ones are fully committed, an interrupted job loses no data, and no job deletes anything in its target path.
"""

import re

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F

from medweave.sources.paths import list_child_names, exists, hadoop_path

# Spark creates this file in the output folder once every task of a write has been committed.
_SUCCESS_MARKER = "_SUCCESS"


def writer_with_success_marker(df: DataFrame) -> DataFrameWriter:
    """Return a writer that creates the marker ``is_complete`` checks for, even if the cluster has disabled it."""
    return df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")


def mark_complete(spark: SparkSession, path: str) -> str:
    """Create the success marker in ``path`` and return ``path``."""
    file_system, marker_path = hadoop_path(spark, f"{path}/{_SUCCESS_MARKER}")
    file_system.create(marker_path).close()
    return path


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether a write to ``path`` has finished."""
    return exists(spark, f"{path}/{_SUCCESS_MARKER}")


def _list_numbered_versions(spark: SparkSession, folder: str) -> list[tuple[int, str]]:
    matches = (
        re.fullmatch(r"v([0-9]+)(?:-\w+)?", name)
        for name in list_child_names(spark, folder)
    )
    return sorted((int(match[1]), match[0]) for match in matches if match)


def list_versions(spark: SparkSession, folder: str) -> list[str]:
    """Return the paths of all versions in ``folder``, including incomplete ones, newest first."""
    return [
        f"{folder}/{name}"
        for _, name in reversed(_list_numbered_versions(spark, folder))
    ]


def next_version_path(spark: SparkSession, folder: str) -> str:
    """Return the path for a new version."""
    latest_version, _ = max(_list_numbered_versions(spark, folder), default=(0, ""))
    return f"{folder}/v{latest_version + 1:08d}"


def current_version_path(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the latest complete version, or ``None`` if there is none."""
    return next(
        (path for path in list_versions(spark, folder) if is_complete(spark, path)),
        None,
    )


def resolve_read_path(spark: SparkSession, path: str) -> str:
    """Return the current version of ``path``, or ``path`` itself if it is not versioned."""
    return current_version_path(spark, path) or path


def select_current_part_files(listing: DataFrame, name: str) -> DataFrame:
    """Filter a listing to the current version's part files for each output named ``name``, adding ``output``."""
    pattern = rf"(?s)\A((?:.*/)?{re.escape(name)})/v([0-9]{{1,18}})/([^/]+)\z"
    output, version, file_name = (
        F.regexp_extract("file_path", pattern, group) for group in (1, 2, 3)
    )
    # An output's file count is bounded by the number of tasks that wrote to it, so window partitions stay small.
    latest = F.max(F.when(file_name == _SUCCESS_MARKER, version.try_cast("long"))).over(
        Window.partitionBy("output")
    )
    versioned = (
        listing.withColumn("output", output)
        .filter("output != ''")
        .withColumn("_last", latest)
    )
    return versioned.filter(
        (version.try_cast("long") == F.col("_last")) & file_name.startswith("part-")
    ).drop("_last")
