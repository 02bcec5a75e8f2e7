"""Hash-prefix sharding of folders, so that their files can be listed in parallel.

A single folder can only be listed by one task. A sharded folder stores each file in a subfolder named after the leading
hex digits of the hash of its name: ``raw/K200001.pdf`` is stored at ``raw/shard=3f/K200001.pdf``. A file's logical name
omits the shard, so a folder can mix sharded and unsharded files, and other tools can keep writing to the top level.

A folder starts flat and gains a digit whenever its shards are full. Files are never moved, so shards of different
widths coexist. If a name has several copies, the one with the longest shard prefix is the latest.
"""

import json
from collections.abc import Sequence
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medweave.functions.text import base_name, parent_folder, join_path, sha256
from medweave.operators.skew import deduplicate_by_max
from medweave.sources.files import FolderClient
from medweave.sources.listing import MANIFEST_DIR
from medweave.sources.paths import to_absolute_uri

# Each hex digit multiplies the number of shards by 16.
DEFAULT_DIGITS, MAX_DIGITS = 2, 4
FILES_PER_SHARD = 10_000

_SHARDING_METADATA_PATH = f"{MANIFEST_DIR}/sharding"


class ShardingState(NamedTuple):
    """A folder's shard prefix ``widths``, newest first, and the number of ``files`` written at the current width."""

    widths: Sequence[int] = (0,)
    files: int = 0
    files_per_shard: float = FILES_PER_SHARD

    @classmethod
    def of(cls, spark: SparkSession, folder: str) -> Self:
        """Load a folder's sharding state. A folder that is missing or has no sharding metadata is treated as flat."""
        client = FolderClient(to_absolute_uri(spark, folder))
        return (
            cls(**json.loads(client.read(_SHARDING_METADATA_PATH)))
            if client.holds(_SHARDING_METADATA_PATH)
            else cls()
        )

    def record(self, spark: SparkSession, folder: str) -> int:
        """Save this state as the folder's sharding metadata and return the current prefix width."""
        FolderClient(to_absolute_uri(spark, folder)).write(
            _SHARDING_METADATA_PATH, json.dumps(self._asdict()).encode()
        )
        return self.widths[0]

    def widened(self, digits: int) -> Self:
        """Return a copy widened to ``digits`` with the file count reset, or ``self`` if already at least that wide."""
        return (
            self._replace(widths=(digits, *self.widths), files=0)
            if digits > self.widths[0]
            else self
        )


def get_shard_digits(spark: SparkSession, folder: str) -> int:
    """Return the shard prefix width used for new files in a folder, or 0 if the folder is flat or missing."""
    return ShardingState.of(spark, folder).widths[0]


def enable_sharding(
    spark: SparkSession,
    folder: str,
    digits: int = DEFAULT_DIGITS,
    files_per_shard: float | None = None,
) -> int:
    """Enable sharding for future writes to a folder and return its shard prefix width.

    An already sharded folder keeps its width until its shards reach ``files_per_shard`` files each. An infinite limit
    pins the width, so combining it with ``digits=0`` keeps a folder flat for tools that require that.
    """
    if not 0 <= digits <= MAX_DIGITS:
        raise ValueError(f"shards are named by at most {MAX_DIGITS} digits")
    state = ShardingState.of(spark, folder)
    new_state = state.widened(state.widths[0] or digits)._replace(
        files_per_shard=files_per_shard or state.files_per_shard
    )
    return new_state.record(spark, folder)


def ensure_shard_capacity(spark: SparkSession, folder: str, file_count: int) -> int:
    """Add a batch to the folder's file count, widen the shard prefix if it would exceed capacity, and return the width.

    The folder is not listed, so the cost is independent of its size. Concurrent writers are not supported.
    """
    state = ShardingState.of(spark, folder)
    sufficient_widths = (
        digits
        for digits in range(MAX_DIGITS)
        if state.files + file_count <= state.files_per_shard * 16**digits
    )
    new_state = state.widened(next(sufficient_widths, MAX_DIGITS))
    return (
        new_state._replace(files=new_state.files + file_count).record(spark, folder)
        if file_count
        else state.widths[0]
    )


def inherit_sharding(spark: SparkSession, folder: str, source_folder: str) -> None:
    """Shard a folder like ``source_folder``, if that is sharded. Intended for outputs with one file per source file."""
    if digits := get_shard_digits(spark, source_folder):
        enable_sharding(spark, folder, digits)


def sharded_path(name: Column, digits: int) -> Column:
    """Return the storage path for ``name`` when its parent folder has a shard prefix width of ``digits``."""
    if not digits:
        return name
    relative_path = F.concat(
        F.lit("shard="),
        F.left(sha256(base_name(name)), F.lit(digits)),
        F.lit("/"),
        base_name(name),
    )
    return F.when(name.isNotNull(), join_path(parent_folder(name), relative_path))


def candidate_shard_paths(
    spark: SparkSession, folder: str, name: Column
) -> list[Column]:
    """Return the ``sharded_path`` of ``name`` at each width the folder has used. The first existing path wins."""
    return [
        sharded_path(name, digits) for digits in ShardingState.of(spark, folder).widths
    ]


def deduplicate_files_by_name(files: DataFrame) -> DataFrame:
    """Add each file's logical ``name`` and deduplicate on it, keeping the copy with the longest shard prefix."""
    name = F.regexp_replace(
        "file_path", rf"(?<![^/])shard=[0-9a-f]{{1,{MAX_DIGITS}}}/(?=[^/]+\z)", ""
    )
    return deduplicate_by_max(
        files.withColumn("name", name), "name", F.length("file_path"), "file_path"
    )
