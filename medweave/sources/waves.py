"""Call an external service in bounded batches, persisting each batch before the next starts.

A service accepts limited concurrency, so only a few tasks may call it. If those tasks held the whole workload, one
failure would repeat a large share of it. With batching, a failed task repeats only its partition of one batch, and an
interrupted job repeats one batch.

Each batch has a fixed overhead of a few Spark jobs, so the batch size grows as long as the service responds quickly.
"""

import math
import time
from collections.abc import Callable, Iterator
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medweave.operators.skew import union_all
from medweave.sources.paths import list_child_names
from medweave.sources.scratch import (
    materialize,
    materialize_counted,
    release,
    temporary_folder,
)

CALLS_PER_TASK = 500
WAVE_SECONDS = 60

# Maximum growth factor between batches and maximum buckets per batch, in case the service slows down.
_GROWTH, _MOST_PARTS = 4, 100

# Compact the results of this many batches into one table to keep the final query plan small.
_WAVES_PER_TABLE = 64


def _adaptive_batches(paths: list[str], max_size: int) -> Iterator[list[str]]:
    """Yield batches of up to ``max_size`` paths: first one, then sized by the last throughput for ``WAVE_SECONDS``."""
    batch_size = 1
    while paths:
        start_time = time.monotonic()
        yield paths[:batch_size]
        growth_factor = WAVE_SECONDS / max(
            time.monotonic() - start_time, WAVE_SECONDS / _GROWTH
        )
        paths = paths[batch_size:]
        batch_size = min(max(int(batch_size * growth_factor), 1), max_size)


def _split_into_batches(
    df: DataFrame, key: Column, bucket_size: int, max_buckets: int
) -> Iterator[DataFrame]:
    """Yield batches of whole hash buckets. Buckets are stored separately, so each batch scans only its own rows."""
    spark, (materialized, row_count) = df.sparkSession, materialize_counted(df)
    if row_count <= bucket_size:
        yield materialized
    else:
        with temporary_folder(spark) as folder:
            bucketed = materialized.withColumn(
                "wave",
                F.pmod(F.xxhash64(key), F.lit(math.ceil(row_count / bucket_size))),
            )
            bucketed.hint("rebalance", "wave").write.partitionBy("wave").parquet(folder)
            paths = sorted(
                f"{folder}/{name}"
                for name in list_child_names(spark, folder)
                if name.startswith("wave=")
            )
            yield from (
                spark.read.schema(df.schema).parquet(*batch)
                for batch in _adaptive_batches(paths, max_buckets)
            )
    release(materialized)


def process_in_batches(
    df: DataFrame,
    key: Column,
    process_batch: Callable[[DataFrame], DataFrame],
    parallelism: int,
    calls_per_task: int | None = None,
) -> DataFrame:
    """Apply ``process_batch`` to each batch of ``df`` and union the results. It must run eagerly and store its result.

    Each batch has ``parallelism`` partitions of about ``calls_per_task`` rows. Rows with the same ``key`` share a
    partition. If ``calls_per_task`` is omitted, the first batch uses ``CALLS_PER_TASK`` and later batches are sized
    to take ``WAVE_SECONDS``.
    """
    bucket_size = parallelism * (calls_per_task or CALLS_PER_TASK)
    max_buckets = 1 if calls_per_task else _MOST_PARTS
    results = (
        process_batch(batch.repartition(parallelism, key))
        for batch in _split_into_batches(df, key, bucket_size, max_buckets)
    )
    tables = []
    for result_group in batched(results, _WAVES_PER_TABLE):
        if len(result_group) < _WAVES_PER_TABLE:
            tables += result_group
        else:
            tables.append(materialize(union_all(result_group)))
            release(*result_group)
    return union_all(tables)
