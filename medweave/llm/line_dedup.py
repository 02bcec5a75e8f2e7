"""Exact and near-duplicate line removal across a corpus.

Lines are normalised and exact duplicates are collapsed by a 128-bit digest. Each distinct line gets a SimHash
(``line_blocks``), and a self-join on pigeonhole blocks generates candidate pairs (``line_join``). Pairs are verified
by edit similarity, and only the first occurrence in each connected component is kept.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medweave.llm.corpus import document_key, unique_column_name, left_join_by_key
from medweave.llm.edit_similarity import are_similar
from medweave.llm.line_blocks import BlockingScheme, compute_simhashes
from medweave.llm.line_join import link_hot_buckets, find_candidate_pairs
from medweave.operators.graph.components import find_connected_components
from medweave.operators.graph.groups import join_node_attributes, apply_merges
from medweave.operators.graph.model import get_edge_endpoints
from medweave.operators.skew import repartition_by_load, union_all
from medweave.sources.scratch import materialize, release

MIN_SIMILARITY = 0.8
LINES_PER_SPLIT = 200
MIN_PASS_BLOCKS = 2_000_000

# Letters, digits and marks. Listing a-z first avoids the Unicode lookups for most characters.
_WORD_CHARACTER = r"[a-z[\p{L}\p{N}\p{M}]]"


def _lines() -> Column:
    return F.split("text", "\n")


def _select_lines(lines_col: str, indices_col: str) -> Column:
    """Select the lines at the given indices.

    A filter on the result inlines ``lines_col``. Binding it to a lambda variable avoids re-splitting the text for
    every index.
    """
    return F.transform(
        F.array(lines_col), lambda lines: F.transform(indices_col, lambda i: lines[i])
    )[0]


def normalise_line(line: Column) -> Column:
    """Lowercase a line and reduce it to its alphanumeric tokens, separated by single spaces."""
    pattern = f"{_WORD_CHARACTER}++(?: {_WORD_CHARACTER}++)*+"
    return F.array_join(F.regexp_extract_all(F.lower(line), F.lit(pattern), 0), " ")


def extract_distinct_lines(docs: DataFrame) -> DataFrame:
    """Return ``(place, line, length, simhash)`` for the first occurrence of each non-empty normalised line."""

    @F.arrow_udf("binary")
    def simhash(lines: pa.Array) -> pa.Array:
        return pa.array(map(bytes, compute_simhashes(lines.to_pylist())), pa.binary())

    raw_lines = docs.select(
        document_key().alias("key"), F.posexplode(_lines()).alias("line_no", "raw")
    )
    occurrences = raw_lines.select(
        F.struct("key", "line_no").alias("place"),
        normalise_line(F.col("raw")).alias("line"),
    )
    digest = (F.xxhash64(F.lit(seed), "line") for seed in range(2))
    lines = occurrences.groupBy(*digest).agg(
        F.min("place").alias("place"), F.first("line").alias("line")
    )
    non_empty = lines.filter("line != ''")
    return non_empty.select(
        "place",
        "line",
        F.length("line").alias("length"),
        simhash("line").alias("simhash"),
    )


def _verify_pairs(
    pairs: DataFrame, lines: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the ``(source, target)`` pairs whose lines are similar, materialized. Each pair is compared once."""

    @F.arrow_udf("boolean")
    def is_similar(source_lines: pa.Array, target_lines: pa.Array) -> pa.Array:
        return pa.array(
            are_similar(
                source_lines.to_pylist(), target_lines.to_pylist(), min_similarity
            ),
            pa.bool_(),
        )

    joined = repartition_by_load(
        join_node_attributes(pairs.distinct(), lines.select("node", "line"))
    )
    # Mark the UDF nondeterministic so the filter is not pushed below the shuffle that balances its load.
    return materialize(
        joined.filter(
            is_similar.asNondeterministic()("source_line", "target_line")
        ).select(pairs.columns)
    )


def _find_duplicate_lines(
    lines: DataFrame, scheme: BlockingScheme, run_lines: int, min_pass_blocks: int
) -> DataFrame:
    """Return the ``node`` of each distinct line in the same connected component as an earlier line, materialized."""

    def merge_groups(groups: DataFrame, edges: DataFrame) -> DataFrame:
        return materialize(
            apply_merges(groups, [find_connected_components(edges).drop("family_size")])
        )

    candidates = union_all(
        pass_results := find_candidate_pairs(lines, scheme, run_lines, min_pass_blocks)
    )
    pairs = candidates.select("source", "target").dropna()
    hot_members = candidates.select(
        F.col("source").alias("node"), "bucket", "context"
    ).dropna()
    lines = materialize(
        lines.join(get_edge_endpoints(candidates).toDF("node"), "node", "left_semi")
    )
    singletons = lines.select("node", F.col("node").alias("group"))
    initial_groups = merge_groups(
        singletons, _verify_pairs(pairs, lines, scheme.min_similarity)
    )
    groups = merge_groups(
        initial_groups,
        link_hot_buckets(hot_members, lines, initial_groups, scheme, run_lines),
    )
    first_occurrences = (
        groups.join(lines, "node")
        .groupBy("group")
        .agg(F.min_by("node", "place").alias("node"))
    )
    duplicates = materialize(
        groups.join(first_occurrences, "node", "left_anti").select("node")
    )
    release(*pass_results, lines, initial_groups, groups)
    return duplicates


def dedup_lines(
    docs: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    typo_rate: float | None = None,
    run_lines: int = LINES_PER_SPLIT,
    min_pass_blocks: int = MIN_PASS_BLOCKS,
) -> DataFrame:
    """Remove duplicate lines from each row's ``text`` and add the counts ``n_lines`` and ``n_removed``.

    Two lines match if their edit similarity after normalisation is at least ``min_similarity``; digits are treated
    like letters. Each connected component keeps the occurrence with the smallest ``doc_id`` (nulls last), and within
    a document the earliest one.

    There are no false positives. At the default similarity, recall is 100% for identical lines and lines of up to 28
    characters. For other pairs right at the threshold, it is 99% for word-level edits and at least 90% for character
    edits scattered across the line. Finding those requires short blocks, on which unrelated lines collide by chance,
    and the cost of these collisions grows quadratically with corpus size. For more than a few gigabytes, set
    ``typo_rate`` to 0.1 or 0.05, which makes the blocks two or four times as wide at the cost of missing lines with
    denser scattered errors. ``run_lines`` and ``min_pass_blocks`` only tune performance.

    Lines are split on line feeds. Lines without a letter or digit are always kept, so a null or empty text is
    unchanged, and a document that loses every line is returned with an empty text. Lines are never truncated. Rows
    with the same id and text are treated as one document and all get the same result. Other columns are preserved,
    except that existing columns named like the two counts are replaced. Empty input produces empty output.

    ``docs`` is read twice, so pass a stored table or a selection from one.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    scheme = BlockingScheme(
        min_similarity, 1 - min_similarity if typo_rate is None else typo_rate
    )
    # Sort by length so that a pass filtering on a length range can skip all other data pages.
    sorted_lines = extract_distinct_lines(docs).sortWithinPartitions("length")
    distinct_lines = materialize(
        sorted_lines.withColumn("node", F.monotonically_increasing_id())
    )
    duplicates = _find_duplicate_lines(
        distinct_lines, scheme, run_lines, min_pass_blocks
    )
    kept_col = unique_column_name(docs, "_kept")
    lines_col = unique_column_name(docs, "_lines")
    kept_positions = distinct_lines.join(duplicates, "node", "left_anti").select(
        "place.*"
    )
    kept_by_doc = materialize(
        kept_positions.groupBy("key").agg(F.collect_list("line_no").alias(kept_col))
    )
    release(distinct_lines, duplicates)

    joined = left_join_by_key(docs, document_key(), kept_by_doc)
    non_word_indices = F.transform(
        lines_col, lambda line, i: F.when(~line.rlike(_WORD_CHARACTER), i)
    )
    kept_indices = F.sort_array(
        F.concat(F.coalesce(kept_col, F.array()), F.array_compact(non_word_indices))
    )
    output_cols = {
        "text": F.array_join(_select_lines(lines_col, kept_col), "\n"),
        "n_lines": F.zeroifnull(F.array_size(lines_col)).cast("long"),
        "n_removed": F.zeroifnull(
            F.array_size(lines_col) - F.array_size(kept_col)
        ).cast("long"),
    }
    return (
        joined.withColumn(lines_col, _lines())
        .withColumn(kept_col, kept_indices)
        .withColumns(output_cols)
        .drop(kept_col, lines_col)
    )
