"""Write named text files by concatenating the sorted rows of a DataFrame.

Each file has a single writer. Files of bounded size, such as shards, are written by the task that holds their rows.
For a file of unbounded size, all tasks sort the rows and spool their text, then one task concatenates the bytes.
"""

import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from medweave.operators.skew import repartition_by_load
from medweave.sources.files import FolderClient
from medweave.sources.paths import to_absolute_uri
from medweave.sources.scratch import temporary_folder

_SPOOL_SEGMENT_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "section": pa.int32(),
        "spool": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)


class FileLayout(NamedTuple):
    """Output format: each section's header (``openings``) and delimited items, followed by a footer (``closing``)."""

    openings: Sequence[str]
    separator: str
    closing: str


def _spool_items(items: DataFrame, spool_dir_uri: str, separator: str) -> DataFrame:
    """Write each partition's separator-prefixed items to its own spool file and return each segment's byte range."""

    def spool_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spool_name, end = uuid.uuid4().hex, 0
        with FolderClient(spool_dir_uri).writer(spool_name) as stream:
            for batch in batches:
                segments = []
                for section_key, rows in groupby(
                    zip(*batch.to_pydict().values()), itemgetter(0, 1)
                ):
                    start, end = end, end + stream.write(
                        "".join(separator + row[2] for row in rows).encode()
                    )
                    segments.append(
                        dict(
                            zip(
                                _SPOOL_SEGMENT_SCHEMA.names,
                                (*section_key, spool_name, start, end),
                            )
                        )
                    )
                yield pa.RecordBatch.from_pylist(segments, _SPOOL_SEGMENT_SCHEMA)

    segments = items.select("file_path", "section", "text").mapInArrow(
        spool_partition, from_arrow_schema(_SPOOL_SEGMENT_SCHEMA)
    )
    return segments.withColumn("task", F.spark_partition_id())


def _assemble_files(
    parts: DataFrame,
    root: str,
    layout: FileLayout,
    get_content: Callable[[tuple], bytes],
) -> None:
    """Write files from sorted ``(file_path, section, ...)`` rows. ``get_content`` must return separator-prefixed bytes."""
    root_uri = to_absolute_uri(parts.sparkSession, root)
    separator_size = len(layout.separator.encode())

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client = FolderClient(root_uri)
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for path, file_rows in groupby(rows, itemgetter(0)):
            with client.writer(path) as stream:
                next_section = 0
                for section, section_rows in groupby(file_rows, itemgetter(1)):
                    stream.write(
                        "".join(layout.openings[next_section : section + 1]).encode()
                    )
                    stream.write(get_content(next(section_rows))[separator_size:])
                    stream.writelines(map(get_content, section_rows))
                    next_section = section + 1
                stream.write(
                    "".join([*layout.openings[next_section:], layout.closing]).encode()
                )
        yield from ()

    parts.mapInArrow(write_partition, parts.schema).write.format("noop").mode(
        "append"
    ).save()


def write_bounded_files(
    items: DataFrame, root: str, layout: FileLayout, *order: Column | str
) -> None:
    """Write ``items(file_path, section, text)`` to their files under ``root``, overwriting existing files.

    ``section`` is a 0-based index into ``layout.openings``, and ``order`` sorts the items within a section.
    """
    sorted_items = repartition_by_load(items, "file_path").sortWithinPartitions(
        "file_path", "section", *order
    )
    parts = sorted_items.select(
        "file_path", "section", F.concat(F.lit(layout.separator), "text").cast("binary")
    )
    _assemble_files(parts, root, layout, itemgetter(2))


def write_joined_files(
    items: DataFrame, root: str, layout: FileLayout, *order: Column | str
) -> None:
    """Write files like ``write_bounded_files``, for formats that require a single file regardless of size."""
    with temporary_folder(items.sparkSession) as spool_dir:
        spool_dir_uri = to_absolute_uri(items.sparkSession, spool_dir)
        segments = _spool_items(
            items.orderBy("file_path", "section", *order),
            spool_dir_uri,
            layout.separator,
        )
        sorted_segments = (
            repartition_by_load(segments, "file_path")
            .sortWithinPartitions("file_path", "task", "start")
            .drop("task")
        )
        _assemble_files(
            sorted_segments,
            root,
            layout,
            lambda segment: FolderClient(spool_dir_uri).read_part(*segment[2:]),
        )
