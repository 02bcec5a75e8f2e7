"""Group spelling variants by linking each rare word to a much more frequent word through a chain of single edits.

Pairs at edit distance 1 are found without pairwise comparison. Each word's edits are probed against broadcast Bloom
filters of the vocabulary. Only the few hits are shuffled, at three longs each, and an exact join with the vocabulary
removes the false positives.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medweave.llm.word_filters import MAX_SHARD_INDEX, ShardLayout, WordBatch
from medweave.operators.graph.groups import join_node_attributes
from medweave.operators.skew import skew_join, repartition_by_load, union_all
from medweave.sources.scratch import materialize, materialize_counted, release

# ASCII letters and the upper block of Latin-1.
LETTERS = r"A-Za-zÀ-ÿ"
MIN_LENGTH, MIN_COUNT, MIN_RATIO = 6, 5, 5
# Gives a false positive rate of about 1 in 3,000.
BITS_PER_WORD = 32
MAX_BROADCAST_BYTES = 64 * 2**20


def word_occurrences(
    docs: DataFrame, min_length: int = MIN_LENGTH, letters: str = LETTERS
) -> DataFrame:
    """Return ``(doc_id, word)`` for each maximal run of at least ``min_length`` letters, lowercasing only A to Z.

    Null and empty texts yield no rows, long texts are not truncated, and duplicate rows are each counted.
    """
    matches = F.regexp_extract_all(
        "text", F.lit(f"(?<![{letters}])[{letters}]{{{min_length},}}+"), 0
    )
    words = docs.select("doc_id", F.explode(matches).alias("word"))
    return words.withColumn(
        "word", F.translate("word", string.ascii_uppercase, string.ascii_lowercase)
    )


def _filter_blocks(hashed: DataFrame, shards: ShardLayout, blocks: range) -> np.ndarray:
    """Build a range of Bloom filter blocks. Bits are aggregated on the executors, so each block is collected once."""

    def compute_bit_masks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks_and_masks = shards.places(
                batch["length"].to_numpy(), batch["node"].to_numpy().view(np.uint64)
            )
            yield pa.record_batch(list(blocks_and_masks), ["block", "bits"])

    shard_words = hashed.filter(
        F.col("length").between(*shards.lengths_in(blocks))
    ).select("length", "node")
    masks = shard_words.mapInArrow(
        compute_bit_masks, "block bigint, bits bigint"
    ).filter(F.col("block").between(blocks[0], blocks[-1]))
    block_ids, bits = masks.groupBy("block").agg(F.bit_or("bits")).toArrow().columns
    bitset = np.zeros(len(blocks), np.int64)
    bitset[block_ids.to_numpy() - blocks.start] = bits.to_numpy()
    return bitset


def _find_candidate_hashes(
    hashed: DataFrame, shards: ShardLayout, blocks: range, alphabet: np.ndarray
) -> DataFrame:
    """Materialize the word hash, edit hash and edit position of each Bloom filter hit in this range of blocks."""
    bloom_filters = hashed.sparkSession.sparkContext.broadcast(
        _filter_blocks(hashed, shards, blocks)
    )

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = WordBatch(batch["word"].to_pylist())
            for word_indices, positions, lengths, hashes in words.edits(alphabet):
                block_ids, bits = shards.places(lengths, hashes)
                all_bits_set = (
                    bloom_filters.value.take(block_ids - blocks.start, mode="clip")
                    & bits
                    == bits
                )
                is_hit = (
                    all_bits_set
                    & (blocks.start <= block_ids)
                    & (block_ids < blocks.stop)
                )
                columns = (
                    words.hashes[word_indices[is_hit]],
                    hashes[is_hit],
                    positions[is_hit] + 1,
                )
                yield pa.record_batch(
                    [column.view(np.int64) for column in columns],
                    ["source", "target", "place"],
                )

    min_length, max_length = shards.lengths_in(blocks)
    probe_words = repartition_by_load(
        hashed.filter(F.col("length").between(min_length, max_length + 1)).select(
            "word"
        ),
        "word",
    )
    candidates = materialize(
        probe_words.mapInArrow(probe, "source bigint, target bigint, place bigint")
    )
    bloom_filters.destroy()
    return candidates


def find_one_edit_pairs(
    vocabulary: DataFrame,
    bits_per_word: int = BITS_PER_WORD,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Materialize ``(word, near)`` in both directions for the distinct ``vocabulary`` words at edit distance 1.

    No broadcast exceeds ``max_broadcast_bytes``. Larger filters are broadcast one block range at a time, each probed
    only by words whose edits have the lengths it covers. Neither this limit nor ``bits_per_word`` affects the result.
    """

    @F.arrow_udf("bigint")
    def word_hash(words: pa.Array) -> pa.Array:
        return pa.array(WordBatch(words.to_pylist()).hashes.view(np.int64))

    length = F.least(F.length("word"), F.lit(MAX_SHARD_INDEX)).alias("length")
    hashed = materialize(
        vocabulary.filter("word != ''").select(
            "word", length, word_hash("word").alias("node")
        )
    )
    # Both collects are bounded: at most one row per shard and one row per Unicode character, respectively.
    shards = ShardLayout.sized_for(
        dict(hashed.groupBy("length").count().collect()), bits_per_word
    )
    letters = hashed.select(F.explode(F.split("word", ""))).distinct().collect()
    alphabet = np.array([ord(letter) for (letter,) in letters], np.uint64)

    blocks = range(shards.bounds[-1])
    step = max(max_broadcast_bytes // 8, 1)
    candidate_dfs = [
        _find_candidate_hashes(hashed, shards, blocks[start : start + step], alphabet)
        for start in blocks[::step]
    ]
    joined = join_node_attributes(
        union_all(candidate_dfs), hashed.select("node", "word")
    )
    source_remainder, target_remainder = (
        F.expr(f"overlay({side}_word, '', int(place), 1)")
        for side in ("source", "target")
    )
    is_substitution = (source_remainder == target_remainder) & F.expr(
        "source_word < target_word AND length(source_word) = length(target_word)"
    )
    verified = joined.filter(
        is_substitution | (source_remainder == F.col("target_word"))
    )
    symmetric_pairs = verified.selectExpr(
        "stack(2, source_word, target_word, target_word, source_word) AS (word, near)"
    )
    pairs = materialize(symmetric_pairs.distinct())
    release(hashed, *candidate_dfs)
    return pairs


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Return ``(word, root)`` for each word that has a form. Pointer jumping doubles the path length per iteration."""
    roots = forms.select("word", F.col("form").alias("root")).dropna()
    num_updated = True
    while num_updated:
        next_hop = skew_join(roots, roots.toDF("root", "further"), "root", "left")
        materialized, num_updated = materialize_counted(
            next_hop, F.isnotnull("further")
        )
        roots = materialized.select("word", F.coalesce("further", "root").alias("root"))
    return roots


def group_spellings(
    occurrences: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = MIN_COUNT,
    min_ratio: float = MIN_RATIO,
) -> DataFrame:
    """Return ``(word, form, root, n, n_near, form_n)`` for words that meet ``min_length`` and ``min_count``.

    ``n`` is the word's frequency in ``occurrences(word)``, and ``n_near`` is its number of neighbours: words that
    differ by one inserted, deleted or substituted code point. ``form`` is the most frequent neighbour, with ties broken
    by ascending code point order, provided its frequency ``form_n`` is at least ``min_ratio`` times ``n``; otherwise
    both are null. ``root`` is the end of the chain of forms, or the word itself if it has no form.

    Null and empty words are ignored, long words are not truncated, and each duplicate row counts as an occurrence.
    Other columns are ignored, and empty input returns an empty result.
    """
    if min_ratio <= 1:
        raise ValueError(
            "min_ratio must be above 1, or two words could be each other's form"
        )
    word_counts = occurrences.groupBy("word").agg(F.count("*").alias("n"))
    vocabulary = materialize(
        word_counts.filter(
            F.when(F.col("n") >= min_count, F.length("word")) >= max(min_length, 1)
        )
    )
    pairs = find_one_edit_pairs(vocabulary)
    best_neighbour = F.min(
        F.struct((-F.col("near_n")).alias("rank"), "near", "near_n")
    ).alias("best")
    neighbours = pairs.join(vocabulary.toDF("near", "near_n"), "near")
    neighbour_stats = neighbours.groupBy("word").agg(
        best_neighbour, F.count("*").alias("n_near")
    )
    meets_min_ratio = F.col("best.near_n") >= min_ratio * F.col("n")
    forms = materialize(
        vocabulary.join(neighbour_stats, "word", "left").select(
            "word",
            F.when(meets_min_ratio, F.col("best.near")).alias("form"),
            "n",
            F.zeroifnull("n_near").alias("n_near"),
            F.when(meets_min_ratio, F.col("best.near_n")).alias("form_n"),
        )
    )
    release(vocabulary, pairs)
    root = F.coalesce("root", "word").alias("root")
    return forms.join(_resolve_roots(forms), "word", "left").select(
        "word", "form", root, "n", "n_near", "form_n"
    )
