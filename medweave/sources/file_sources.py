"""Recursive reads through Spark's built-in file sources with root-relative paths, and line readers for text files.

The built-in sources split large files and read in the JVM, but they skip certain file names. Those files are found
in a listing and read separately, so none are lost.
"""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medweave.functions.text import split_lines
from medweave.sources.files import FILES_PER_TASK, decode_body_utf8, read_files
from medweave.sources.paths import exists, to_absolute_uri

_TASK_BYTES = "spark.sql.files.maxPartitionBytes"
_OPEN_COST = "spark.sql.files.openCostInBytes"
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def is_skipped_by_spark(path: Column) -> Column:
    """Check whether Spark's file sources skip or fail on a path: a segment starts with ``_`` or ``.``, or has a colon."""
    return path.rlike(r"(?<![^/])[_.]|:|\._COPYING_(?![^/])")


def _relative_path(spark: SparkSession, root: str) -> Column:
    encoded_path = F.regexp_replace("_metadata.file_path", r"\A[^:]+:(?://[^/]*)?", "")
    absolute_path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
    prefix = unquote(urlsplit(to_absolute_uri(spark, root)).path).rstrip("/") + "/"
    relative_path = F.substr(absolute_path, F.lit(len(prefix) + 1))
    return F.when(
        relative_path == "", F.substring_index(absolute_path, "/", -1)
    ).otherwise(relative_path)


def read_source(
    spark: SparkSession,
    source: str,
    root: str,
    glob: str = "*",
    within: Sequence[str] = ("",),
    **options: str,
) -> DataFrame:
    """Read files whose names match ``glob`` with a Spark file source, excluding ``is_skipped_by_spark`` paths.

    Each row includes its ``file_path`` and ``block``, the start offset of its file split. ``within`` limits the search
    to the given paths under the root. A missing root and files deleted during the read yield no rows.
    """
    paths = (
        [f"{root}/{folder}".removesuffix("/") for folder in within]
        if exists(spark, root)
        else []
    )
    reader = spark.read.format(source).options(
        recursiveFileLookup=True, pathGlobFilter=glob, ignoreMissingFiles=True
    )
    df = reader.load(
        [re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in paths], **options
    )
    file_path = _relative_path(spark, root)
    block_start = F.col("_metadata.file_block_start")
    return df.filter(~is_skipped_by_spark(file_path)).select(
        file_path.alias("file_path"), block_start.alias("block"), "*"
    )


def read_lines(
    spark: SparkSession, root: str, glob: str = "*", within: Sequence[str] = ("",)
) -> DataFrame:
    """Read ``(file_path, block, line)`` rows via ``read_source``, splitting on line feeds and replacing invalid UTF-8."""
    df = read_source(spark, "text", root, glob, within, lineSep="\n")
    return df.select("file_path", "block", F.make_valid_utf8("value").alias("line"))


def _get_conf_bytes(spark: SparkSession, setting: str) -> int:
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        spark.conf.get(setting)
    )


def _max_unsplit_bytes(spark: SparkSession) -> int:
    """Return the largest file size that Spark's file sources never split."""
    return min(_get_conf_bytes(spark, _TASK_BYTES), _get_conf_bytes(spark, _OPEN_COST))


@contextmanager
def packing_files(files: DataFrame) -> Iterator[None]:
    """Temporarily configure Spark's file sources to pack up to ``FILES_PER_TASK`` listed files into each task.

    By default, Spark lists with one task per folder and charges an open cost of megabytes per file, so a task gets only
    a few small files. This sets the partition size to the bytes a task would have read from files of the mean ``size``,
    or to the open cost if larger. Large files are therefore partitioned as before, and small-file tasks stay small.
    """
    spark = files.sparkSession
    num_files, mean_size = files.agg(
        F.count("*"), F.greatest(F.avg("size"), F.lit(1))
    ).first()
    default_task_bytes = (
        _get_conf_bytes(spark, _TASK_BYTES)
        * mean_size
        / (mean_size + _get_conf_bytes(spark, _OPEN_COST))
    )
    task_bytes = max(int(default_task_bytes), _max_unsplit_bytes(spark))
    conf_overrides = {
        _TASK_BYTES: task_bytes,
        _OPEN_COST: task_bytes // FILES_PER_TASK,
        _LISTING_TASKS: max(
            spark.sparkContext.defaultParallelism, num_files // FILES_PER_TASK
        ),
    }
    original_conf = {key: spark.conf.get(key) for key in conf_overrides}
    try:
        for key, value in conf_overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def read_listed_lines(files: DataFrame, root: str) -> DataFrame:
    """Read lines like ``read_lines``, from an existing file listing with a ``size`` column.

    Spark's text source would list the tree again with one task per folder and pack only a few dozen small files per
    task. It is therefore used only for files large enough to split; the rest are read whole, many per task.
    """
    spark, files = files.sparkSession, files.filter(
        ~is_skipped_by_spark(F.col("file_path"))
    )
    is_large = F.zeroifnull("size") > _max_unsplit_bytes(spark)
    large_paths = [
        path for (path,) in files.filter(is_large).select("file_path").collect()
    ]
    # Strip the byte order mark to match Spark's text source.
    text = F.regexp_replace("body", r"\A\uFEFF", "")
    small_files = decode_body_utf8(
        read_files(files.filter(~is_large).select("file_path"), root)
    ).withColumn("body", text)
    lines = small_files.select(
        "file_path",
        F.lit(0).cast("long").alias("block"),
        F.explode(split_lines(F.col("body"))),
    )
    return read_lines(spark, root, within=large_paths).union(lines)


def union_skipped_files(lines: DataFrame, files: DataFrame, root: str) -> DataFrame:
    """Union ``lines`` with the lines of any ``files`` that Spark skipped, read whole. Return ``(file_path, line)``."""
    lines = lines.drop("block")
    skipped = files.select("file_path").filter(is_skipped_by_spark(F.col("file_path")))
    if skipped.isEmpty():
        return lines
    return lines.union(
        decode_body_utf8(read_files(skipped, root)).select(
            "file_path", F.explode(split_lines(F.col("body")))
        )
    )
