"""Extract device ID citations from summary texts, given as ``(file_path, body)`` rows."""

import re
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from medweave.functions.documents import (
    DEVICE_ID_PATTERN,
    device_id_from_path,
    device_ids,
    is_text_file,
)
from medweave.operators.registry import get_registered_devices
from medweave.operators.skew import skew_join
from medweave.sources.scratch import materialize

SNIPPET_MARGIN = 40

# Also matches K numbers altered by text conversion: lowercased, or split by a space, hyphen or line break.
_LOOSE_K_NUMBER = r"[Kk][ \r\n-]{0,2}[0-9]{5,}"

_CONTEXTS_PER_BATCH = 10_000
_CONTEXT_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "position": pa.int32(),
        "before": pa.string(),
        "cited_id": pa.string(),
        "after": pa.string(),
    }
)


def get_device_texts(texts: DataFrame) -> DataFrame:
    """Filter to ``.txt`` files and add the ``device`` ID parsed from each file name."""
    path = F.col("file_path")
    return texts.where(is_text_file(path)).withColumn(
        "device", device_id_from_path(path)
    )


def explode_cited_ids(text: Column, pattern: str = DEVICE_ID_PATTERN) -> Column:
    """Explode the device IDs found in ``text`` into a ``predicate`` column."""
    return F.explode(device_ids(text, pattern)).alias("predicate")


def extract_citations(texts: DataFrame, pattern: str = DEVICE_ID_PATTERN) -> DataFrame:
    """Return one row per matched ID, replacing ``body`` with ``device`` and ``predicate``.

    Duplicates and self-citations are kept.
    """
    return (
        get_device_texts(texts)
        .select("*", explode_cited_ids(F.col("body"), pattern))
        .drop("body")
    )


def build_weighted_edges(citations: DataFrame) -> DataFrame:
    """Aggregate citations into distinct edges, with counts of ``mentions`` and distinct ``files``."""
    return citations.groupBy(
        F.col("predicate").alias("source"), F.col("device").alias("target")
    ).agg(F.count("*").alias("mentions"), F.count_distinct("file_path").alias("files"))


def find_nonstandard_citations(texts: DataFrame, registry: DataFrame) -> DataFrame:
    """Find registered predicates that a device's texts cite only in a nonstandard format."""
    raw_id = F.col("written")
    mentions = get_device_texts(texts).select(
        "device", F.explode(device_ids(F.col("body"), _LOOSE_K_NUMBER)).alias("written")
    )
    missed_citations = (
        mentions.withColumn("predicate", F.regexp_replace(raw_id, "[^0-9]+", "K"))
        .groupBy("device", "predicate")
        .agg(
            F.count("*").alias("mentions"),
            F.bool_or(raw_id == F.col("predicate")).alias("mined"),
        )
        .where("NOT mined AND device != predicate")
        .drop("mined")
    )
    registered_ids = get_registered_devices(registry).select(
        F.col("device").alias("predicate")
    )
    return skew_join(missed_citations, registered_ids, "predicate", "left_semi")


def diff_citations(texts: DataFrame, saved_citations: DataFrame) -> DataFrame:
    """Return pairs found only in the texts (``added``) or only in the saved citations (``gone``).

    Only devices with both a readable text and a saved pair are compared.
    """
    # The outer explode keeps a null-predicate row for texts with no matches, recording that they were read.
    extracted_pairs = get_device_texts(texts.where(F.col("body").isNotNull())).select(
        "device",
        F.explode_outer(device_ids(F.col("body"))).alias("predicate"),
        F.lit(True).alias("fresh"),
    )
    saved_pairs = saved_citations.select(
        "device", "predicate", F.lit(False).alias("fresh")
    ).dropna()
    pairs = materialize(
        extracted_pairs.unionByName(saved_pairs)
        .groupBy("device", "predicate")
        .agg(
            F.bool_or("fresh").alias("fresh"), F.bool_or(~F.col("fresh")).alias("saved")
        )
    )
    in_both_sources = (F.bool_or("fresh") & F.bool_or("saved")).alias("comparable")
    comparable_devices = (
        pairs.groupBy("device").agg(in_both_sources).where("comparable")
    )
    changed_pairs = pairs.where("predicate IS NOT NULL AND fresh != saved")
    return skew_join(changed_pairs, comparable_devices, "device", "left_semi").select(
        "device",
        "predicate",
        F.when(F.col("fresh"), "added").otherwise("gone").alias("change"),
    )


def _iter_match_contexts(
    path: str, body: str, pattern: re.Pattern, margin: int
) -> Iterator[dict]:
    for match in pattern.finditer(body):
        start, end = match.span()
        yield {
            "file_path": path,
            "position": start + 1,
            "before": body[max(0, start - margin) : start],
            "cited_id": match.group(),
            "after": body[end : end + margin],
        }


def extract_citation_contexts(
    texts: DataFrame, margin: int = SNIPPET_MARGIN
) -> DataFrame:
    """Return each matched ID with its 1-based position and ``margin`` characters of context on each side.

    ``embedded`` flags possible false positives: IDs adjacent to a letter or digit, as in ``ZIP90210``.
    Extraction runs in Python because Spark has no function that returns all match offsets, and its
    ``substring`` scans from the start of the text, which is quadratic for long texts with many matches.
    """
    pattern = re.compile(DEVICE_ID_PATTERN)

    def extract_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            files = zip(batch["file_path"].to_pylist(), batch["body"].to_pylist())
            contexts = (
                row
                for path, body in files
                for row in _iter_match_contexts(path, body, pattern, margin)
            )
            for rows in batched(contexts, _CONTEXTS_PER_BATCH):
                yield pa.RecordBatch.from_pylist(list(rows), _CONTEXT_SCHEMA)

    matching_texts = (
        get_device_texts(texts)
        .select("file_path", "body")
        .where(F.col("body").rlike(DEVICE_ID_PATTERN))
    )
    return matching_texts.mapInArrow(
        extract_contexts, from_arrow_schema(_CONTEXT_SCHEMA)
    ).select(
        "file_path",
        "position",
        "cited_id",
        F.regexp_extract("cited_id", "[A-Z]+", 0).alias("id_kind"),
        F.concat(F.right("before", F.lit(1)), F.left("after", F.lit(1)))
        .rlike("[A-Za-z0-9]")
        .alias("embedded"),
        F.concat("before", "cited_id", "after").alias("snippet"),
    )
