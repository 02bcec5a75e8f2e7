"""Readers and writers for edge lists: headerless, unquoted ``device,predicate`` lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medweave.functions.text import (
    base_name,
    parent_folder,
    is_full_match,
    split_lines,
    strip_ascii,
)
from medweave.sources.file_sources import (
    is_skipped_by_spark,
    read_lines,
    union_skipped_files,
)
from medweave.sources.listing import list_files
from medweave.sources.versions import (
    select_current_part_files,
    writer_with_success_marker,
    next_version_path,
    resolve_read_path,
)

EDGE_LIST_NAME = "edges.txt"


def _is_edge_list() -> Column:
    return base_name(F.col("file_path")) == EDGE_LIST_NAME


def _format_edge_line() -> Column:
    return F.concat("device", F.lit(","), "predicate")


def is_serializable_edge() -> Column:
    """Check that a citation round-trips: no null ID, embedded comma or line feed, or whitespace around the line."""
    round_trips = is_full_match(_format_edge_line(), r"[^,\n]*,[^,\n]*") & (
        strip_ascii(_format_edge_line()) == _format_edge_line()
    )
    return round_trips.eqNullSafe(True)


def write_edge_list(citations: DataFrame, folder: str) -> str:
    """Write one line per citation to ``<folder>/edges.txt``, superseding any previous version, and return the path.

    Each version is a folder of part files, so tasks can write in parallel. A citation that cannot be
    serialized fails the job; see ``is_serializable_edge``.
    """
    path = f"{folder}/{EDGE_LIST_NAME}"
    error_message = F.format_string(
        "an edge list cannot hold the ids '%s' and '%s'", "device", "predicate"
    )
    lines = citations.select(
        F.when(is_serializable_edge(), _format_edge_line()).otherwise(
            F.raise_error(error_message)
        )
    )
    writer_with_success_marker(lines).text(
        next_version_path(citations.sparkSession, path)
    )
    return path


def parse_edge_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line`` into ``device`` and ``predicate``, setting ``good`` if the stripped line has exactly two fields."""
    fields = F.split(strip_ascii(F.col("line")), ",")
    is_valid = F.size(fields) == 2
    return lines.withColumns(
        {
            "good": is_valid,
            "device": F.when(is_valid, F.get(fields, 0)),
            "predicate": F.when(is_valid, F.get(fields, 1)),
        }
    )


def scan_edge_list(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(device, predicate)`` rows from a plain or versioned edge list. A malformed line fails the job."""
    error_message = F.format_string(
        "not a device,predicate line in %s: '%s'", "file_path", "line"
    )
    raw_lines = spark.read.text(resolve_read_path(spark, path), lineSep="\n")
    lines = parse_edge_lines(
        raw_lines.selectExpr("_metadata.file_name AS file_path", "value AS line")
    )
    return lines.filter(F.assert_true("good", error_message).isNull()).select(
        "device", "predicate"
    )


def select_edge_list_files(listing: DataFrame) -> DataFrame:
    """Filter a listing to edge list files and add ``list_path``, the path of the list each file belongs to.

    A list is either a file named ``edges.txt`` or the current version in a ``write_edge_list`` folder of that name.
    """
    plain_files = listing.filter(_is_edge_list()).withColumn(
        "list_path", F.col("file_path")
    )
    return plain_files.unionByName(
        select_current_part_files(listing, EDGE_LIST_NAME).withColumnRenamed(
            "output", "list_path"
        )
    )


def read_edge_lines(files: DataFrame, root: str) -> DataFrame:
    """Parse all lines, valid or not, of the files from ``select_edge_list_files``, with the list path as ``file_path``."""
    spark = files.sparkSession
    file_path = F.col("file_path")
    part_files = files.filter(
        (file_path != F.col("list_path")) & ~is_skipped_by_spark(file_path)
    )
    # Safe to collect: one folder per versioned list is less than the file index Spark's text source will hold.
    version_folders = [
        folder
        for (folder,) in part_files.select(parent_folder(file_path))
        .distinct()
        .collect()
    ]
    lines = read_lines(spark, root, EDGE_LIST_NAME).union(
        read_lines(spark, root, "part-*", version_folders)
    )
    list_path = F.when(_is_edge_list(), file_path).otherwise(
        parent_folder(parent_folder(file_path))
    )
    return parse_edge_lines(
        union_skipped_files(lines, files, root).withColumn("file_path", list_path)
    )


def scan_edge_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read and parse all lines, valid or not, of every edge list under ``folder``."""
    return read_edge_lines(select_edge_list_files(list_files(spark, folder)), folder)


def parse_numbered_edge_lines(files: DataFrame) -> DataFrame:
    """Parse the edge lists in ``(file_path, body)`` rows into lines with a 1-based ``line_no``.

    An empty list yields one row in which only the path is non-null.
    """
    lines = split_lines(F.col("body"))
    edge_lists = files.filter(_is_edge_list())
    numbered_lines = edge_lists.select(
        "file_path", F.posexplode_outer(lines).alias("line_no", "line")
    )
    return parse_edge_lines(
        numbered_lines.withColumn("line_no", F.col("line_no").cast("long") + 1)
    )


def summarize_edge_list_validation(lines: DataFrame) -> DataFrame:
    """Aggregate ``parse_numbered_edge_lines`` output per list: line counts and whether a strict read would succeed."""
    is_malformed = ~F.col("good")
    return lines.groupBy("file_path").agg(
        F.count("line_no").alias("total_lines"),
        F.count_if(is_malformed).alias("bad_lines"),
        F.min(F.when(is_malformed, F.col("line_no"))).alias("first_bad_line"),
        F.count_distinct("device", "predicate").alias("distinct_pairs"),
        (F.count_if(is_malformed) == 0).alias("accepted"),
    )
