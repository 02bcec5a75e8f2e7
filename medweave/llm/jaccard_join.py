"""Exact Jaccard similarity self-join of documents on word shingles, and near-duplicate grouping built on it.

1. Deduplicate identical shingle sets, so exact duplicates add no further cost.
2. Prune sets with too many corpus-unique shingles to be similar to any other set. This removes most of a corpus.
3. Sort each remaining set's shingles rarest first. Similar sets must then share a prefix token (prefix filtering).
4. Assign each set a leader: the most central set in its longest posting list. Each leader's members are partitioned
   into tiles of bounded size, each with a copy of the leader, and ``set_skipping`` self-joins every tile.
5. Probe each set against the tiles of any other sets that it could be similar to and is not yet connected to.

No link is missed, and a near-duplicate group of any size is spread over many tasks at a cost roughly linear in its
size. Only sets whose similarity is just below the threshold need an all-pairs comparison.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from medweave.functions.generic import integer_divide
from medweave.llm.corpus import document_key, semi_join_by_key, text_or_empty
from medweave.llm.set_skipping import TokenSet, join_tile
from medweave.llm.words import hash_ngrams, hash_words
from medweave.operators.graph.components import find_connected_components
from medweave.operators.skew import skew_join, repartition_by_load
from medweave.sources.scratch import materialize, release

SHINGLE_WORDS = 5
THRESHOLD = 0.8
TILE_TOKENS = 250_000

# Fixed overhead per set, in tokens. This also bounds the number of sets in a tile.
_SET_OVERHEAD = 1_000
_LINKS_PER_BATCH = 10_000
_LINK_COLUMNS = ("tile", "source", "target", "overlap", "label")


class SimilarSets(NamedTuple):
    """Join result: ``members(doc_id, n_shingles, class_id)`` and ``pairs(class_a, class_b, overlap, similarity)``."""

    members: DataFrame
    pairs: DataFrame


def hash_shingles(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct hashes of the ASCII-lowercased ``width``-word shingles, or of all words if fewer."""
    word_hashes = hash_words(text.lower())
    if not len(word_hashes):
        return word_hashes
    shingles = np.sort(hash_ngrams(word_hashes, min(width, len(word_hashes))))
    return shingles[np.append(True, shingles[1:] != shingles[:-1])]


def _shingle_summary(width: int, sample_fraction: Fraction) -> Column:
    """Return each set's ``size``, ``digest`` and the ``tokens`` in the lowest ``sample_fraction`` of the hash range."""
    max_hash = np.uint64(min(sample_fraction, 1) * (2**64 - 1) // 1)

    def summarize(texts: pa.Array) -> pa.Array:
        sizes, digests, tokens = [], [], []
        for text in texts:
            shingles = hash_shingles(text.as_py(), width)
            sizes.append(len(shingles))
            digests.append(xxh3_128_digest(shingles.tobytes()))
            tokens.append(shingles[shingles <= max_hash].view(np.int64))
        columns = (
            pa.array(sizes, pa.int64()),
            pa.array(digests, pa.binary()),
            pa.array(tokens, pa.list_(pa.int64())),
        )
        return pa.StructArray.from_arrays(columns, ["size", "digest", "tokens"])

    return F.arrow_udf(summarize, "size long, digest binary, tokens array<long>")(
        text_or_empty().cast("binary")
    )


def _build_equivalence_classes(
    docs: DataFrame, width: int, threshold: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Return ``(key, size, digest)`` per row and ``(digest, set_id, size, first, lonely)`` per distinct non-empty set.

    ``lonely`` flags isolated sets, which have more corpus-unique tokens than the threshold lets two sets differ by.
    The check samples a fixed hash range across all documents, sized to hold twice as many tokens as it needs. Sets
    that are not proven isolated go through the full join, so the range affects only performance.
    """
    summaries = docs.select(
        document_key().alias("key"),
        _shingle_summary(width, 2 * (1 - threshold)).alias("set"),
    )
    doc_sets = materialize(
        summaries.select("key", "set.*", F.monotonically_increasing_id().alias("row"))
    )
    set_id = F.min("row").alias("set_id")
    set_tokens = doc_sets.groupBy("digest").agg(
        set_id, F.first("tokens").alias("tokens")
    )
    by_token = set_tokens.select("set_id", F.explode("tokens").alias("token")).groupBy(
        "token"
    )
    unique_tokens = by_token.agg(
        F.min("set_id").alias("set_id"), F.count("*").alias("sets")
    ).filter("sets = 1")
    sets = (
        doc_sets.filter("size > 0")
        .groupBy("digest", "size")
        .agg(set_id, F.min("key").alias("first"))
    )
    is_isolated = (
        F.col("size") - F.zeroifnull("count")
    ) * threshold.denominator < F.col("size") * threshold.numerator
    sets_with_counts = sets.join(
        unique_tokens.groupBy("set_id").count(), "set_id", "left"
    )
    classes = materialize(
        sets_with_counts.select(
            "digest", "set_id", "size", "first", is_isolated.alias("lonely")
        )
    )
    members = materialize(doc_sets.select("key", "size", "digest"))
    release(doc_sets)
    return members, classes


def _build_prefix_sets(
    docs: DataFrame, classes: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return ``(set_id, size, tokens, prefix, leader)`` for the sets that share a prefix token with another set."""
    candidates = classes.filter("NOT lonely").select(
        F.col("first").alias("key"), "set_id"
    )
    texts = (
        docs.select(document_key().alias("key"), "text")
        .join(candidates, "key")
        .dropDuplicates(["set_id"])
    )
    shingled = texts.select("set_id", _shingle_summary(width, Fraction(1)).alias("set"))
    sets = materialize(shingled.select("set_id", "set.size", "set.tokens"))

    postings = sets.select("set_id", "size", F.explode("tokens").alias("token"))
    shared_tokens = (
        postings.groupBy("token")
        .agg(F.count("*").alias("frequency"))
        .filter("frequency > 1")
    )
    rank_from_end = F.row_number().over(
        Window.partitionBy("set_id").orderBy(F.desc("frequency"), F.desc("token"))
    )
    ranked = skew_join(postings, shared_tokens, "token").withColumn(
        "left", rank_from_end
    )
    prefix_tokens = ranked.filter(
        F.col("left") * threshold.denominator >= F.col("size") * threshold.numerator
    )
    prefixes = materialize(
        prefix_tokens.select(
            "set_id", "token", (F.col("size") - F.col("left")).alias("position")
        )
    )

    posting_stats = prefixes.groupBy("token").agg(
        F.count("*").alias("entries"),
        F.min_by("set_id", F.struct("position", "set_id")).alias("head"),
    )
    set_prefixes = (
        skew_join(prefixes, posting_stats.filter("entries > 1"), "token")
        .groupBy("set_id")
        .agg(
            F.collect_list(F.struct("position", "token")).alias("prefix"),
            F.max_by("head", F.struct("entries", "token")).alias("leader"),
        )
    )
    prefix_sets = materialize(sets.join(set_prefixes, "set_id"))
    release(sets, prefixes)
    return prefix_sets


def _iter_tile_sets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, str, TokenSet]]:
    for batch in batches:
        scalars = (
            batch[name].to_pylist() for name in ("tile", "role", "set_id", "label")
        )
        for tile, role, set_id, label, tokens, prefix in zip(
            *scalars, batch["tokens"], batch["prefix"]
        ):
            entries = zip(
                *(column.to_numpy().tolist() for column in prefix.values.flatten())
            )
            yield tile, role, TokenSet(
                set_id,
                label,
                frozenset(tokens.values.to_numpy().tolist()),
                list(entries),
            )


def _join_tiles(
    seats: DataFrame, sets: DataFrame, threshold: Fraction, all_links: bool
) -> DataFrame:
    """Find the links within each tile, given the tile assignments in ``seats(tile, role, set_id, label)``.

    Role ``host`` is the build (indexed) side and ``visitor`` is the probe side. ``leader`` and ``member`` are on both.
    """

    def join_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links = []
        for tile, rows in groupby(_iter_tile_sets(batches), itemgetter(0)):
            tile_rows = list(rows)
            build_sets = [
                token_set for _, role, token_set in tile_rows if role != "visitor"
            ]
            probe_sets = [
                token_set for _, role, token_set in tile_rows if role != "host"
            ]
            if build_sets:
                links += [
                    (tile, *link)
                    for link in join_tile(build_sets, probe_sets, threshold, all_links)
                ]
            if len(links) >= _LINKS_PER_BATCH:
                yield _links_to_batch(links)
                links = []
        yield _links_to_batch(links)

    tile_sets = skew_join(seats, sets.select("set_id", "tokens", "prefix"), "set_id")
    tiles = repartition_by_load(tile_sets, "tile").sortWithinPartitions(
        "tile", "role", "set_id"
    )
    return materialize(
        tiles.mapInArrow(
            join_partition, ", ".join(f"{name} long" for name in _LINK_COLUMNS)
        )
    )


def _links_to_batch(links: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch(
        list(np.array(links, np.int64).reshape(-1, len(_LINK_COLUMNS)).T),
        list(_LINK_COLUMNS),
    )


def _count_splits(
    sets: DataFrame, group: str, name: str, tile_tokens: int
) -> DataFrame:
    """Count the splits each group needs for one split to fit in a tile."""
    return sets.groupBy(group).agg(
        F.ceil(F.sum(F.col("size") + _SET_OVERHEAD) / tile_tokens).alias(name)
    )


def _split_index(num_splits_col: str) -> Column:
    return F.pmod(F.xxhash64("set_id"), F.col(num_splits_col))


def _find_probe_targets(blocked_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``(camp, set_id, size, label)`` for each set and each block (``camp``) that may hold a new link for it.

    Prefixes are joined to one summary row per token and block rather than to each other. ``reach`` is the size of the
    largest set that can be similar to this one if this token is the first they share.
    """
    remaining = F.col("size") - F.col("position")
    max_size = integer_divide(
        remaining * (threshold.numerator + threshold.denominator), threshold.numerator
    ) - F.col("size")
    postings = blocked_sets.select(
        "camp", "set_id", "size", "label", "home", F.inline("prefix")
    ).withColumn("reach", max_size)
    single_value_aggs = {
        c: F.when(F.min(c) == F.max(c), F.min(c)).alias(f"only_{c}")
        for c in ("label", "home")
    }
    block_index = (
        postings.filter("reach >= size")
        .groupBy("token", "camp")
        .agg(
            F.min("size").alias("least_size"),
            F.max("reach").alias("most_reach"),
            *single_value_aggs.values(),
        )
    )
    size_filter = "least_size <= least(size, reach) AND size <= most_reach"
    new_link_filter = "NOT label <=> only_label AND NOT home <=> only_home"
    candidates = skew_join(postings.drop("camp"), block_index, "token").filter(
        f"{size_filter} AND {new_link_filter}"
    )
    return candidates.select("camp", "set_id", "size", "label").distinct()


def _find_similar_links(
    sets: DataFrame, threshold: Fraction, tile_tokens: int, all_links: bool
) -> DataFrame:
    """Return ``(source, target, overlap)`` for similar sets: all links, or enough to give the same components."""
    set_tiles = skew_join(
        sets.select("set_id", "leader"),
        _count_splits(sets, "leader", "parts", tile_tokens),
        "leader",
    )
    set_tiles = set_tiles.select(
        "set_id", "leader", F.xxhash64("leader", _split_index("parts")).alias("tile")
    )
    members = set_tiles.filter("set_id != leader").select(
        "tile", F.lit("member").alias("role"), "set_id"
    )
    assignments = members.union(
        set_tiles.select("tile", F.lit("leader"), "leader").distinct()
    )
    local_links = _join_tiles(
        assignments.withColumn("label", F.col("set_id")), sets, threshold, all_links
    )

    # Split each leader's members into two blocks (``camp``): those found to be connected to the leader, and the rest.
    labels = local_links.select(
        "tile", F.explode(F.array("source", "target")).alias("set_id"), "label"
    ).distinct()
    label = F.col("set_id") if all_links else F.coalesce("label", "set_id")
    labelled = set_tiles.join(labels, ["tile", "set_id"], "left").withColumn(
        "label", label
    )
    block_id = F.xxhash64("leader", F.col("label") == F.col("leader"))
    blocks = labelled.select(
        "set_id", "label", F.col("tile").alias("home"), block_id.alias("camp")
    )
    blocked_sets = materialize(
        blocks.join(sets.select("set_id", "size", "prefix"), "set_id")
    )

    probes = materialize(_find_probe_targets(blocked_sets, threshold))
    grid = _count_splits(blocked_sets, "camp", "rows", tile_tokens).join(
        _count_splits(probes, "camp", "columns", tile_tokens), "camp"
    )

    def assign_tiles(
        df: DataFrame, role: str, row: Column, column: Column
    ) -> DataFrame:
        cells = skew_join(df, grid, "camp").select(
            "camp", "set_id", "label", row.alias("r"), column.alias("c")
        )
        return cells.select(
            F.xxhash64("camp", "r", "c").alias("tile"),
            F.lit(role).alias("role"),
            "set_id",
            "label",
        )

    def explode_splits(num_splits_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(num_splits_col) - 1))

    build_side = assign_tiles(
        blocked_sets, "host", _split_index("rows"), explode_splits("columns")
    )
    probe_side = assign_tiles(
        probes, "visitor", explode_splits("rows"), _split_index("columns")
    )
    cross_tile_links = _join_tiles(
        build_side.unionByName(probe_side), sets, threshold, all_links
    )
    release(blocked_sets, probes)
    return local_links.unionByName(cross_tile_links).select(
        "source", "target", "overlap"
    )


def _similarity_join(
    docs: DataFrame, width: int, threshold: float, tile_tokens: int, all_links: bool
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the members and classes from ``_build_equivalence_classes``, and the links between the classes."""
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "a shingle needs a word, and the threshold must be above 0 and at most 1"
        )
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    members, classes = _build_equivalence_classes(docs, width, exact_threshold)
    sets = _build_prefix_sets(docs, classes, width, exact_threshold)
    links = _find_similar_links(sets, exact_threshold, tile_tokens, all_links)
    release(sets)
    return members, classes, links


def find_similar_sets(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    tile_tokens: int = TILE_TOKENS,
) -> SimilarSets:
    """Return each row's equivalence class of identical shingle sets, and every pair of distinct, similar classes.

    A class is identified by its minimum ``doc_id``, and ``class_a`` is the smaller of a pair. Edge cases are handled
    as in ``group_near_duplicates``, which is much cheaper when there are large groups of near-duplicates.
    """
    members, classes, links = _similarity_join(
        docs, width, threshold, tile_tokens, all_links=True
    )
    pairs = links.distinct()
    for side in ("source", "target"):
        class_info = classes.select(
            F.col("set_id").alias(side),
            F.struct("first", "size").alias(f"{side}_class"),
        )
        pairs = skew_join(pairs, class_info, side)
    class_a, class_b = (
        func("source_class", "target_class") for func in (F.least, F.greatest)
    )
    members_with_class = skew_join(
        members, classes.select("digest", "first"), "digest", "left"
    )
    return SimilarSets(
        members_with_class.select(
            "key.doc_id", "size", F.coalesce("first", "key")["doc_id"]
        ).toDF("doc_id", "n_shingles", "class_id"),
        pairs.select(
            class_a["first"]["doc_id"].alias("class_a"),
            class_b["first"]["doc_id"].alias("class_b"),
            "overlap",
            (
                F.col("overlap")
                / (class_a["size"] + class_b["size"] - F.col("overlap"))
            ).alias("similarity"),
        ),
    )


def group_near_duplicates(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    tile_tokens: int = TILE_TOKENS,
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, is_first, key)`` for each row of ``docs``.

    Two documents are linked if the Jaccard similarity of their ``hash_shingles`` sets is at least ``threshold``,
    compared in integer arithmetic. ``component_id`` is the minimum id in a document's connected component, and
    ``is_first`` flags the document with that id. Each task holds two tiles of about ``tile_tokens`` shingles.

    Null or empty texts have no shingles and are never linked; long texts are not truncated. Null ids sort last. Rows
    with the same id but different texts are distinct documents, and duplicate rows get the same result. Other columns
    are ignored, and empty input gives empty output.
    """
    members, classes, links = _similarity_join(
        docs, width, threshold, tile_tokens, all_links=False
    )
    components = find_connected_components(links.drop("overlap")).select(
        F.col("node").alias("set_id"), "family"
    )
    grouped = classes.join(components, "set_id", "left").withColumn(
        "family", F.coalesce("family", "set_id")
    )
    canonical_keys = grouped.groupBy("family").agg(F.min("first").alias("first"))
    canonical_by_digest = skew_join(
        grouped.select("digest", "family"), canonical_keys, "family"
    ).drop("family")
    canonical_key = F.coalesce("first", "key")
    return skew_join(members, canonical_by_digest, "digest", "left").select(
        "key.doc_id",
        F.col("size").alias("n_shingles"),
        canonical_key["doc_id"].alias("component_id"),
        (canonical_key == F.col("key")).alias("is_first"),
        "key",
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the row with the minimum id in each group from ``group_near_duplicates``, preserving all columns."""
    canonical_docs = group_near_duplicates(docs, width, threshold).filter("is_first")
    return semi_join_by_key(
        docs, document_key(), canonical_docs.select("key").distinct(), once=True
    )
