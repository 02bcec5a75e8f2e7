"""Whole-file reads and writes in Spark tasks.

Spark's built-in file sources hold the entire listing in one process, skip empty files and names that start
with ``_`` or ``.``, and offer no control over output file names. That makes them unsuitable for a document
store, so these functions access storage through Arrow instead.
"""

import errno
import os
import posixpath
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medweave.operators.skew import repartition_by_load
from medweave.sources.paths import to_absolute_uri

FILES_PER_TASK = 1_000
# Suffix of temporary files that are still being written.
UNFINISHED = ".unfinished-write"

# File systems where uploads are atomic and a rename requires a copy.
_OBJECT_STORES = ("s3", "gcs")
# File systems that update a folder's modification time whenever an entry is added or removed.
_TIMING_FOLDERS = ("local", "hdfs")
# Non-retryable errors that affect a single file, mapped to their fault codes.
_FAULTS = {
    errno.ENOENT: "missing",
    errno.ENOTDIR: "missing",
    errno.ELOOP: "link_loop",
    errno.EACCES: "forbidden",
    errno.EPERM: "forbidden",
}

_BYTES_PER_BATCH = 32 * 2**20
_FILES_PER_BATCH = 10_000
_WRITE_BUFFER = 2**16


class FileEntry(NamedTuple):
    """A directory entry. ``modified`` is in nanoseconds; it and ``size`` are ``None`` until known."""

    name: str
    is_folder: bool = False
    size: int | None = None
    modified: int | None = None
    fault: str | None = None


def classify_file_error(error: OSError) -> str:
    """Return the fault code for a non-retryable file error. Re-raise any other error so that Spark retries the task."""
    code = errno.ENOENT if isinstance(error, FileNotFoundError) else error.errno
    if code not in _FAULTS:
        raise error
    return _FAULTS[code]


def _to_file_entry(entry: os.DirEntry) -> FileEntry:
    if (
        name := os.fsencode(entry.name).decode(errors="backslashreplace")
    ) != entry.name:
        return FileEntry(name, fault="bad_name")
    try:
        return FileEntry(name, entry.is_dir())
    except OSError as error:
        return FileEntry(name, fault=classify_file_error(error))


class FolderClient:
    """Per-task file system client for paths relative to a root URI from ``to_absolute_uri``."""

    def __init__(self, uri: str):
        self._file_system, self._root = fs.FileSystem.from_uri(
            re.sub("^s3[an]:", "s3:", uri)
        )
        self._last_made: str | None = None

    def entries(self, folder: str) -> Iterator[FileEntry]:
        """List the direct children of a subfolder.

        Mounted file systems list names in bulk but need a stat call per size, so that is deferred to ``described``.
        """
        path = f"{self._root}/{folder}"
        if isinstance(self._file_system, fs.LocalFileSystem):
            # Unlike Arrow, os.scandir streams the entries.
            return map(_to_file_entry, os.scandir(path))
        file_infos = self._file_system.get_file_info(fs.FileSelector(path))
        return (
            FileEntry(info.base_name, not info.is_file, info.size, info.mtime_ns)
            for info in file_infos
        )

    def described(self, path: str) -> FileEntry:
        """Stat a file on a mounted file system. Return its size and mtime, or a fault for a missing file or broken link."""
        try:
            stat_result = os.stat(f"{self._root}/{path}")
        except OSError as error:
            return FileEntry(path, fault=classify_file_error(error))
        return FileEntry(
            path, size=stat_result.st_size, modified=stat_result.st_mtime_ns
        )

    def last_change(self, folder: str) -> int | None:
        """Return when an entry was last added to or removed from a subfolder, or ``None`` if this is not tracked."""
        if self._file_system.type_name not in _TIMING_FOLDERS:
            return None
        return self._file_system.get_file_info(f"{self._root}/{folder}").mtime_ns

    def holds(self, path: str) -> bool:
        """Return whether a file exists at ``path``."""
        return self._file_system.get_file_info(f"{self._root}/{path}").is_file

    def read(self, path: str) -> bytes:
        """Read an entire file."""
        with self._file_system.open_input_file(f"{self._root}/{path}") as stream:
            return stream.read()

    def read_part(self, path: str, start: int, end: int) -> bytes:
        """Read the byte range ``[start, end)`` of a file."""
        with self._file_system.open_input_file(f"{self._root}/{path}") as stream:
            return stream.read_at(end - start, start)

    @contextmanager
    def writer(self, path: str) -> Iterator[pa.NativeFile]:
        """Open a stream for an atomic write: the file at ``path`` is created or replaced only once it is complete."""
        target_path = self._inside(path)
        if (folder := posixpath.dirname(target_path)) != self._last_made:
            self._file_system.create_dir(folder)
            self._last_made = folder
        temp_path = f"{folder}/{uuid.uuid4().hex}{UNFINISHED}"
        with self._output(temp_path) as stream:
            yield stream
        self._file_system.move(temp_path, target_path)

    def write(self, path: str, body: bytes) -> None:
        """Write an entire file atomically like ``writer``, using a single request where the storage allows."""
        is_object_store = self._file_system.type_name in _OBJECT_STORES
        with (
            self._output(self._inside(path)) if is_object_store else self.writer(path)
        ) as stream:
            stream.write(body)

    def _inside(self, path: str) -> str:
        if {"", ".", ".."} & set(path.split("/")):
            raise ValueError(f"{path!r} does not name a file inside the destination")
        return f"{self._root}/{path}"

    def _output(self, path: str) -> pa.NativeFile:
        return self._file_system.open_output_stream(
            path, compression=None, buffer_size=_WRITE_BUFFER
        )


def repartition_files(
    files: DataFrame, path_column: str = "file_path", size: Column | None = None
) -> DataFrame:
    """Repartition a DataFrame with one row per file so that a task retry repeats a bounded amount of work.

    If ``size`` shows that ``FILES_PER_TASK`` files would not fill a batch, each task gets up to one full batch instead.
    """
    load = 1 / FILES_PER_TASK
    if size is not None:
        batch_fraction = F.greatest(
            size / _BYTES_PER_BATCH, F.lit(1 / _FILES_PER_BATCH)
        )
        load = F.when(
            size.isNotNull() & (batch_fraction < load), batch_fraction
        ).otherwise(load)
    return repartition_by_load(files, path_column, load=load)


def file_exists(spark: SparkSession, root: str, path: Column) -> Column:
    """Check whether a file currently exists at ``path`` under ``root``. Much cheaper than a listing for a few paths."""
    root_uri = to_absolute_uri(spark, root)

    @F.arrow_udf("boolean")
    def exists_udf(paths: pa.Array) -> pa.Array:
        return pa.array(
            map(FolderClient(root_uri).holds, paths.to_pylist()), pa.bool_()
        )

    return exists_udf.asNondeterministic()(path)


def _read_first_available(
    client: FolderClient, paths: Sequence[str]
) -> tuple[bytes | None, str | None]:
    for path in paths:
        try:
            return client.read(path), None
        except OSError as error:
            fault = classify_file_error(error)
    return None, fault


def read_files(
    files: DataFrame, root: str, *path_columns: str, size: Column | None = None
) -> DataFrame:
    """Add the binary ``body`` of each listed file. Apply filters and joins first, as the listing is much smaller.

    Reads ``file_path`` by default, or the first readable path in ``path_columns``. If the file is missing or cannot be
    opened, the body is null and ``fault`` gives the reason. Pass ``size`` to pack small files into fewer tasks.
    """
    root_uri = to_absolute_uri(files.sparkSession, root)
    files = files.drop("fault")
    path_columns = path_columns or ("file_path",)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client = FolderClient(root_uri)
        for batch in batches:
            buffer, buffered_bytes = [], 0
            for num_read, paths in enumerate(
                zip(*(batch[name].to_pylist() for name in path_columns)), start=1
            ):
                buffer.append(_read_first_available(client, paths))
                buffered_bytes += len(buffer[-1][0] or b"")
                if buffered_bytes >= _BYTES_PER_BATCH or num_read == len(batch):
                    bodies, faults = zip(*buffer)
                    chunk = batch.slice(
                        num_read - len(buffer), len(buffer)
                    ).append_column("body", pa.array(bodies, pa.binary()))
                    yield chunk.append_column("fault", pa.array(faults, pa.string()))
                    buffer, buffered_bytes = [], 0

    repartitioned = repartition_files(files, path_columns[0], size)
    return repartitioned.mapInArrow(
        read_partition, f"{files.schema.toDDL()}, body binary, fault string"
    )


def decode_body_utf8(files: DataFrame) -> DataFrame:
    """Decode ``body`` as UTF-8, substituting the replacement character for invalid bytes."""
    return files.withColumn("body", F.make_valid_utf8(F.col("body").cast("string")))


def write_files_lazily(files: DataFrame, root: str, *path_columns: str) -> DataFrame:
    """Return the rows without ``body``. Evaluating the result writes each body to each of its paths under ``root``.

    Null paths are skipped, and a null body creates an empty file. Writes are idempotent, so task retries
    are safe. A path that would escape ``root`` fails the job.
    """
    root_uri = to_absolute_uri(files.sparkSession, root)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client = FolderClient(root_uri)
        for batch in batches:
            for body, *paths in zip(
                batch["body"], *(batch[name].to_pylist() for name in path_columns)
            ):
                for path in paths:
                    if path is not None:
                        client.write(path, body.as_py() or b"")
            yield batch.drop_columns(["body"])

    return files.withColumn("body", F.col("body").cast("binary")).mapInArrow(
        write_partition, files.drop("body").schema
    )


def write_files(files: DataFrame, root: str) -> None:
    """Eagerly write each row's ``body`` to its ``file_path`` under ``root``. See ``write_files_lazily``."""
    write_files_lazily(
        files.select("file_path", "body"), root, "file_path"
    ).write.format("noop").mode("append").save()
