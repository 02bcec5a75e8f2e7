"""Scratch storage for intermediate results, kept in the shared checkpoint directory to survive executor loss."""

import re
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from medweave.sources.paths import hadoop_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# A scratch table is only read by the process that wrote it, so it needs no _SUCCESS marker.
_NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}
_PROCESS_FOLDER = f"medweave-{uuid.uuid4().hex}"

_table_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)
_checkpoint_dir_lock = threading.Lock()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    with _checkpoint_dir_lock:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="medweave-"))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique folder path under this process's subfolder of the checkpoint directory."""
    parent = _scope_folder.get() or f"{_get_checkpoint_dir(spark)}/{_PROCESS_FOLDER}"
    return f"{parent}/{uuid.uuid4().hex}"


def _delete_scratch_folder(spark: SparkSession, path: str) -> None:
    file_system, jvm_path = hadoop_path(spark, path)
    file_system.delete(jvm_path, True)


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a path from ``new_scratch_folder`` and delete the folder on exit."""
    path = new_scratch_folder(spark)
    try:
        yield path
    finally:
        _delete_scratch_folder(spark, path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete all scratch folders that this thread created within the block."""
    with temporary_folder(spark) as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle cleanup within the block, so Spark deletes a query's shuffle files as soon as it finishes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and truncate their lineage by writing them to a scratch table.

    Unlike ``checkpoint()``, a table gives downstream steps column pruning and accurate size statistics.
    A checkpoint keeps the old size estimate, which is squared by every join in a loop. The upstream
    shuffle files are never read again, so Spark is asked to delete them when the write finishes.
    """
    spark = rows.sparkSession
    path = new_scratch_folder(rows.sparkSession)
    with freeing_shuffles(spark):
        rows.write.options(**_NO_SUCCESS_MARKER_OPTIONS).parquet(path)
    table = spark.read.schema(rows.schema).parquet(path)
    _table_folders[table] = path
    return table


def materialize_counted(
    rows: DataFrame, condition: Column | bool = True
) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count those matching ``condition``. Counting during the write avoids an extra job."""
    observation = Observation()
    table = materialize(
        rows.observe(observation, F.count_if(F.lit(condition)).alias("rows"))
    )
    return table, observation.get["rows"]


def release(*tables: DataFrame) -> None:
    """Delete scratch tables that are no longer needed. DataFrames not returned by ``materialize`` are ignored."""
    for table in tables:
        if (path := _table_folders.pop(table, None)) is not None:
            _delete_scratch_folder(table.sparkSession, path)


def clear_scratch(spark: SparkSession) -> None:
    """Delete all scratch folders created by this process. This invalidates any DataFrames that read from them."""
    _delete_scratch_folder(spark, f"{_get_checkpoint_dir(spark)}/{_PROCESS_FOLDER}")
