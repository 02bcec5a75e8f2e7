"""Helpers for small test corpora. All text, including anything resembling secrets or personal data, is synthetic."""

import hashlib
import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Output and intermediate column names used by the operators.
COLLIDING_COLUMN_NAMES = """key _key _found _row _kept _lines _copies _piece row set size count position target taken copies
    score predicted secrets personal_data redacted_text kept host n_words n_lines n_removed component_id label
    owner repository blocked entry sequence_id offset signals weight word form root n leaf tree index proof partition
    presented verified lang_pred bits_per_byte line node""".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(seed: int, word_count: int) -> str:
    """Generate ``word_count`` random words that are unlikely to repeat."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzéñ", k=rng.randint(4, 8)))
        for _ in range(word_count)
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    """Return ``text`` with random words replaced or deleted."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = random_text(
            rng.getrandbits(40), rng.randint(0, 1)
        ).split()
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    records = [
        (doc_id, text, None, *(source or ["web"]), text and len(text) or None)
        for doc_id, text, *source in rows
    ]
    return spark.createDataFrame(records, DOCUMENTS_SCHEMA).coalesce(3)


def with_colliding_columns(df: DataFrame) -> DataFrame:
    """Add extra columns that could conflict with an operator's own columns or name resolution."""
    return df.withColumns(
        dict.fromkeys(COLLIDING_COLUMN_NAMES, F.lit("extra"))
        | {"a.b": F.expr("map(1, 2)")}
    )


def reference_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, treating edges as undirected."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}


def span_digest(spans: Iterable[tuple[str, int, int]], kinds: list[str]) -> tuple:
    """Return the per-kind counts and digest expected in a report for the given ``(kind, start, end)`` spans."""
    sorted_spans = sorted(spans, key=lambda span: (span[1], kinds.index(span[0])))
    serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in sorted_spans)
    return (
        *(sum(span[0] == kind for span in sorted_spans) for kind in kinds),
        hashlib.sha256(serialized.encode()).hexdigest(),
    )


def write_data_dir(tmp_path, **tables: DataFrame) -> str:
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)
