"""Self-join of lines on their pigeonhole blocks, with separate handling of hot buckets.

Each line has about fifty blocks, so they are packed for the shuffle: one row holds all the blocks that a batch sends
to one shard of the buckets. ``lines`` is always a materialized table of ``(node, line, length, simhash)``.
"""

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from medweave.llm.edit_similarity import edit_similar, may_be_similar
from medweave.llm.line_blocks import (
    BLOCK_DTYPE,
    KIND_MASK,
    SUBSTRINGS_PER_LINE,
    BlockingScheme,
)
from medweave.operators.skew import (
    skew_join,
    repartition_by_load,
    estimate_num_partitions,
)
from medweave.sources.scratch import materialize, release

_SHARD_BLOCKS, _TASK_BYTES = 200_000, 2**25
# Join the blocks in about this many passes, so that only one pass's shuffle data is on disk at a time.
_PASSES = 12
# Per line and bucket: the most candidates that are all emitted as pairs, and the count at which the scan stops early.
_FEW_PARTNERS, _ENOUGH_PARTNERS = 3, 32
# A bucket is hot if it is projected to need more splits than this.
_HOT_RUNS = 100
# A line is replicated once per split of its bucket, so past this many, splits grow instead, up to half a hot bucket.
_FEW_RUNS = 4
# A merged bucket that would fill at most this many splits is cheap enough for one task, so its lines aren't replicated.
_WHOLE_RUNS = 10
_PAIRS_BETWEEN_MERGES = 2**16
_MEETINGS_AT_ONCE = 2**22

_MEETINGS = pa.schema(
    {
        "source": pa.int64(),
        "target": pa.int64(),
        "bucket": pa.int64(),
        "context": pa.binary(),
    }
)
_LINKS = pa.schema({"source": pa.int64(), "target": pa.int64()})


def _binary_to_numpy(column: pa.Array, like: np.ndarray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), like.dtype).reshape(like.shape)


def _owners(lines: pa.RecordBatch | pa.Table) -> np.ndarray:
    templates = np.zeros(len(lines), BLOCK_DTYPE)
    templates["node"], templates["length"] = (
        lines["node"].to_numpy(),
        lines["length"].to_numpy(),
    )
    templates["simhash"] = _binary_to_numpy(lines["simhash"], templates["simhash"])
    return templates


def _run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal values."""
    return np.concatenate([[True], values[1:] != values[:-1]])


def _partition_blocks(
    blocks: np.ndarray, num_shards: int, hot_threshold: float
) -> pa.RecordBatch:
    """Pack a batch's blocks by shard, deduplicating a long line's repeated substrings with the same next character.

    If a bucket has more than ``hot_threshold`` blocks in this batch, only one goes to its home shard, to flag it as
    hot. The rest go to a salted shard.
    """
    blocks = blocks.take(np.argsort(blocks["bucket"], kind="stable"))
    is_new = (
        _run_starts(blocks["bucket"])
        | _run_starts(blocks["node"])
        | _run_starts(blocks["context"][:, 0])
    )
    blocks = blocks.compress(is_new | (blocks["length"] < SUBSTRINGS_PER_LINE))
    is_first = _run_starts(blocks["bucket"])
    bucket_sizes = np.diff(np.flatnonzero(is_first), append=len(blocks))
    is_hot = np.repeat(bucket_sizes > hot_threshold, bucket_sizes)
    home_shard = ((blocks["bucket"] >> 32) * num_shards >> 32).view(np.int64)
    salted_shard = (home_shard + zlib.crc32(blocks[:1].tobytes())) % num_shards
    routing_keys = 2 * np.where(is_hot & ~is_first, salted_shard, home_shard) + is_hot
    if is_hot.any():
        order = np.argsort(routing_keys, kind="stable")
        blocks, routing_keys = blocks.take(order), routing_keys[order]
    starts = np.flatnonzero(_run_starts(routing_keys))
    packed = pa.array(
        [chunk.tobytes() for chunk in np.split(blocks, starts[1:])], pa.binary()
    )
    return pa.record_batch(
        {
            "shard": routing_keys[starts] // 2,
            "hot": routing_keys[starts] % 2 == 1,
            "blocks": packed,
        }
    )


def _run_blocking_pass(
    lines: DataFrame,
    scheme: BlockingScheme,
    kinds: list[int],
    part: int,
    num_parts: int,
    num_shards: int,
    hot_fraction: float,
) -> DataFrame:
    def generate_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            templates = _owners(batch)
            texts = batch["line"].to_numpy(zero_copy_only=False)
            for kind in kinds:
                min_length, max_length, _ = scheme.kinds[kind]
                in_range = (templates["length"] >= min_length) & (
                    templates["length"] <= max_length
                )
                blocks = (
                    scheme.blocks(
                        list(texts[in_range]),
                        templates[in_range],
                        kind,
                        part,
                        num_parts,
                    )
                    if in_range.any()
                    else []
                )
                if len(blocks):
                    yield _partition_blocks(
                        blocks, num_shards, max(hot_fraction * in_range.sum(), 1)
                    )

    def find_shard_candidates(shard: pa.Table) -> pa.Table:
        chunks = [
            np.frombuffer(payload.as_buffer(), BLOCK_DTYPE)
            for payload in shard["blocks"]
        ]
        blocks = np.frombuffer(b"".join(chunks), BLOCK_DTYPE)
        buckets = blocks["bucket"].astype(np.int64)
        nodes = blocks["node"]
        left, right, unresolved = scheme.close_pairs(
            blocks, nodes[None], _ENOUGH_PARTNERS
        )
        should_emit = np.bincount(left)[left] <= _FEW_PARTNERS
        should_emit[np.unique(left, return_index=True)[1]] = True
        is_hot = np.repeat(shard["hot"].to_numpy(), list(map(len, chunks)))
        is_hot[
            np.concatenate([left[~should_emit], right[~should_emit], unresolved])
        ] = True
        endpoints = np.sort(
            [nodes[left[should_emit]], nodes[right[should_emit]]], axis=0
        )
        contexts = pa.array(map(bytes, blocks["context"][is_hot]), pa.binary())
        hot_members = pa.table(
            {"source": nodes[is_hot], "bucket": buckets[is_hot], "context": contexts}
        )
        return pa.concat_tables(
            [pa.table(list(endpoints), schema=_LINKS), hot_members],
            promote_options="default",
        )

    length_filter = F.col("length").between(
        min(scheme.kinds[k][0] for k in kinds), max(scheme.kinds[k][1] for k in kinds)
    )
    line_col = F.col("line") if any(kinds) else F.lit("")
    filtered = lines.where(length_filter).select(
        "node", "length", "simhash", line_col.alias("line")
    )
    sharded = repartition_by_load(
        filtered.mapInArrow(
            generate_blocks, "shard bigint, hot boolean, blocks binary"
        ),
        "shard",
    )
    return materialize(
        sharded.groupBy("shard").applyInArrow(
            find_shard_candidates, from_arrow_schema(_MEETINGS)
        )
    )


def find_candidate_pairs(
    lines: DataFrame, scheme: BlockingScheme, run_lines: int, min_pass_blocks: int
) -> list[DataFrame]:
    """Return one materialized table of candidates per blocking pass.

    Rows are ``(source, target)`` for candidate pairs and ``(source, bucket, context)`` for members of hot buckets.

    A line with many candidates emits only the first. Those pairs connect nearly all of a large group at linear cost.
    Both lines of every remaining pair are emitted as hot bucket members and deferred to ``link_hot_buckets``.
    """
    length_filters = [
        F.col("length").between(min_length, max_length)
        for min_length, max_length, _ in scheme.kinds
    ]
    line_counts = lines.agg(*map(F.count_if, length_filters)).first()
    block_counts = [
        count * min(max_length, max_blocks)
        for count, (_, max_length, max_blocks) in zip(line_counts, scheme.kinds)
    ]
    pass_limit = max(min_pass_blocks, sum(block_counts) / _PASSES)
    all_kinds = list(range(len(block_counts)))
    results = []
    for kinds in (
        [all_kinds]
        if sum(block_counts) <= pass_limit
        else [[kind] for kind in all_kinds if block_counts[kind]]
    ):
        total_blocks = max(sum(block_counts[kind] for kind in kinds), 1)
        num_parts, hot_fraction = math.ceil(
            total_blocks / pass_limit
        ), _HOT_RUNS * run_lines / max(line_counts[kinds[0]], 1)
        num_shards = math.ceil(
            total_blocks / num_parts / min(_SHARD_BLOCKS, min_pass_blocks / 10)
        )
        results += [
            _run_blocking_pass(
                lines, scheme, kinds, part, num_parts, num_shards, hot_fraction
            )
            for part in range(num_parts)
        ]
    return results


def _label_passages(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the members of multi-group buckets with a ``passage`` label. Members with equal labels are not compared.

    Lines that quote the same passage collide in dozens of buckets. To avoid redundant comparisons, each line is
    assigned to its most frequent bucket and context, and lines with the same assignment are compared only there.
    """
    with_groups = members.join(groups, "node")
    mixed_buckets = (
        with_groups.groupBy("bucket")
        .agg((F.min("group") < F.max("group")).alias("mixed"))
        .where("mixed")
    )
    key_cols = {
        "own": F.xxhash64("bucket", "context"),
        "kind": F.col("bucket").bitwiseAND(KIND_MASK),
    }
    mixed_members = materialize(
        skew_join(with_groups, mixed_buckets, "bucket", "left_semi").withColumns(
            key_cols
        )
    )
    with_counts = skew_join(mixed_members, mixed_members.groupBy("own").count(), "own")
    top_keys = with_counts.groupBy("node", "kind").agg(
        F.max(F.struct("count", "own"))["own"].alias("widest")
    )
    passage = F.expr("if(own = widest, node, widest)").alias("passage")
    labelled = materialize(
        mixed_members.join(top_keys, ["node", "kind"]).select(
            *with_groups.columns, passage
        )
    )
    release(mixed_members)
    return labelled


def _count_splits(count: Column, run_lines: int) -> Column:
    """Return the number of splits for ``count`` lines of a bucket."""
    capped_splits = F.least(F.ceil(count / run_lines), F.lit(_FEW_RUNS))
    return F.greatest(capped_splits, F.ceil(count / (_HOT_RUNS * run_lines // 2)))


def _tiles(members: DataFrame, run_lines: int, max_unsplit_lines: int = 0) -> DataFrame:
    """Split each bucket and assign a ``tile`` to each pair of splits to compare, with ``side`` telling them apart.

    Lines in the bucket's most common group or passage need no comparison with each other, so they get separate inner
    splits that are paired only with the outer splits holding the other lines. A bucket of up to ``max_unsplit_lines``
    lines is a single split.
    """
    labels = members.select(
        "bucket", F.explode(F.array_distinct(F.array("group", "passage"))).alias("camp")
    )
    label_counts = labels.groupBy("bucket", "camp").count()
    top_labels = label_counts.groupBy("bucket").agg(
        F.max(F.struct("count", "camp")).alias("largest")
    )
    needs_split = F.col("count") > max_unsplit_lines
    split_plan = top_labels.join(members.groupBy("bucket").count(), "bucket").select(
        "bucket",
        F.when(needs_split, F.col("largest.camp")).alias("camp"),
        F.when(
            needs_split,
            _count_splits(F.col("count") - F.col("largest.count"), run_lines),
        )
        .otherwise(1)
        .alias("outer_runs"),
        F.when(needs_split, _count_splits(F.col("largest.count"), run_lines))
        .otherwise(0)
        .alias("inner_runs"),
    )
    num_outer, num_inner, split, other_split = map(
        F.col, ("outer_runs", "inner_runs", "run", "partner")
    )
    is_inner = F.expr("camp IN (group, passage)")
    salt = F.xxhash64("node")
    replicated = skew_join(
        members, split_plan.where(num_outer > 0), "bucket"
    ).withColumns(
        {
            "run": F.when(is_inner, num_outer + F.pmod(salt, num_inner)).otherwise(
                F.pmod(salt, num_outer)
            ),
            "partner": F.explode(
                F.sequence(
                    F.lit(0),
                    F.when(is_inner, num_outer).otherwise(num_outer + num_inner) - 1,
                )
            ),
        }
    )
    tile = F.xxhash64(
        "bucket", F.least(split, other_split), F.greatest(split, other_split)
    )
    side = F.when(split == other_split, F.col("node")).otherwise(split)
    return replicated.select(
        tile.alias("tile"), "node", "context", "group", "passage", side.alias("side")
    )


def _merge_hot_buckets(labelled: DataFrame) -> DataFrame:
    """Merge overlapping hot buckets, returning one row per line and merged ``bucket``, with its blocks in ``context``.

    Lines that share one bucket tend to share dozens. Buckets with the same MinHash over their lines are therefore
    merged, so that a line is sent to a tile once for all of them.
    """
    min_hashes = labelled.groupBy("bucket").agg(
        F.min(F.xxhash64("node")).alias("crowd")
    )
    block_list = F.collect_list(F.struct("bucket", "context", "passage")).alias(
        "context"
    )
    merged = (
        skew_join(labelled, min_hashes, "bucket")
        .groupBy("crowd", "node", "group")
        .agg(block_list)
    )
    return merged.selectExpr(
        "crowd AS bucket", "node", "group", "node AS passage", "context"
    )


def _has_majority_label(buckets: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Mark the blocks with their bucket's most common label, if it is a strict majority. Bucket IDs start at 0."""
    best_counts = np.bincount(buckets) // 2
    is_majority = np.zeros(len(buckets), bool)
    for label in labels:
        keys = buckets << 32 | np.unique(label, return_inverse=True)[1]
        _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
        exceeds_best = counts[inverse] > best_counts[buckets]
        best_counts[buckets[exceeds_best]] = counts[inverse[exceeds_best]]
        is_majority = exceeds_best | is_majority & ~np.isin(
            buckets, buckets[exceeds_best]
        )
    return is_majority


def _iter_candidate_pairs(
    rows: pa.Table, scheme: BlockingScheme
) -> Iterator[np.ndarray]:
    """Yield batches of row index pairs that have matching blocks in a bucket. ``rows`` must be sorted by tile."""
    entries = rows["context"].combine_chunks()
    row_idx = entries.value_parent_indices().to_numpy()
    entries = pa.RecordBatch.from_struct_array(entries.flatten())
    tiles, groups, sides = (rows[name].to_numpy() for name in ("tile", "group", "side"))
    order = np.lexsort((entries["bucket"].to_numpy(), tiles[row_idx]))
    row_idx = row_idx[order]
    entries = entries.take(order)
    is_bucket_start = _run_starts(tiles[row_idx]) | _run_starts(
        entries["bucket"].to_numpy()
    )
    blocks = _owners(rows).take(row_idx)
    buckets = np.cumsum(is_bucket_start) - 1
    blocks["bucket"], blocks["context"] = buckets, _binary_to_numpy(
        entries["context"], blocks["context"]
    )
    labels = np.stack([groups[row_idx], entries["passage"].to_numpy(), sides[row_idx]])
    idle = _has_majority_label(buckets, labels)
    batch_ids = (
        np.cumsum(np.bincount(buckets) * np.bincount(buckets, ~idle))
        // _MEETINGS_AT_ONCE
    )
    boundaries = [*np.flatnonzero(_run_starts(batch_ids[buckets])), len(blocks)]
    for batch in map(slice, boundaries, boundaries[1:]):
        yield row_idx[batch][
            np.stack(
                scheme.close_pairs(blocks[batch], labels[:, batch], idle=idle[batch])[
                    :2
                ]
            )
        ]


def _deduplicate_pairs(
    batches: Iterator[np.ndarray], tiles: np.ndarray
) -> Iterator[np.ndarray]:
    """Deduplicate pairs across the batches from ``_iter_candidate_pairs``, evicting the state of finished tiles."""
    seen = np.empty(0, np.int64)
    for pairs in batches:
        if pairs.size:
            pair_keys = np.sort(pairs.min(axis=0) << 32 | pairs.max(axis=0))
            seen = seen[
                np.searchsorted(
                    seen, np.searchsorted(tiles, tiles[pair_keys[0] >> 32]) << 32
                ) :
            ]
            positions = np.searchsorted(seen, pair_keys)
            is_new = _run_starts(pair_keys) & (
                positions == np.searchsorted(seen, pair_keys, "right")
            )
            seen = np.insert(seen, positions[is_new], pair_keys[is_new])
            yield np.stack(np.divmod(pair_keys[is_new], 2**32))


def link_hot_buckets(
    members: DataFrame,
    lines: DataFrame,
    groups: DataFrame,
    scheme: BlockingScheme,
    run_lines: int,
) -> DataFrame:
    """Return materialized ``(source, target)`` edges between groups that have similar lines in a hot bucket.

    ``members`` has columns ``(node, bucket, context)`` and ``groups`` has ``(node, group)``. Each task uses union-find
    to stop comparing the lines of two groups once it has linked them.
    """

    def link_groups(rows: pa.Table) -> pa.Table:
        def find_root(group: int) -> int:
            while group in parents:
                group = parents[group]
            return group

        rows = rows.sort_by("tile")
        texts = rows["line"].to_numpy()
        group_ids = rows["group"].to_numpy()
        parents = {}
        for candidates in _deduplicate_pairs(
            _iter_candidate_pairs(rows, scheme), rows["tile"].to_numpy()
        ):
            for start in range(0, candidates.shape[1], _PAIRS_BETWEEN_MERGES):
                pairs = candidates[:, start : start + _PAIRS_BETWEEN_MERGES]
                unique_groups, inverse = np.unique(
                    group_ids[pairs], return_inverse=True
                )
                roots = np.array(
                    [find_root(group) for group in unique_groups.tolist()]
                )[inverse].reshape(pairs.shape)
                pairs = pairs[:, roots[0] != roots[1]]
                pairs = pairs[:, may_be_similar(*texts[pairs], scheme.min_similarity)]
                for left_text, right_text, *pair_groups in zip(
                    *texts[pairs], *group_ids[pairs].tolist()
                ):
                    min_root, max_root = sorted(map(find_root, pair_groups))
                    if min_root != max_root and edit_similar(
                        left_text, right_text, scheme.min_similarity
                    ):
                        parents[max_root] = min_root
        return pa.table([list(parents.values()), list(parents)], schema=_LINKS)

    labelled = _label_passages(members, groups)
    merged = materialize(_merge_hot_buckets(labelled))
    tiled = materialize(
        _tiles(merged, run_lines, _WHOLE_RUNS * run_lines).join(
            lines.select("node", "length"), "node"
        )
    )
    row_bytes = F.col("length") + F.array_size("context") * BLOCK_DTYPE.itemsize
    num_partitions = max(
        estimate_num_partitions(tiled),
        estimate_num_partitions(tiled, row_bytes / _TASK_BYTES),
    )
    sharded = tiled.join(lines.select("node", "line", "simhash"), "node").withColumn(
        "shard", F.pmod("tile", 4 * num_partitions)
    )
    by_shard = sharded.repartition(num_partitions, "shard").groupBy("shard")
    edges = materialize(by_shard.applyInArrow(link_groups, from_arrow_schema(_LINKS)))
    release(labelled, merged, tiled)
    return edges
