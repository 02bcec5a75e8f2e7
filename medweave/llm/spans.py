"""Text span utilities built on native column expressions. Offsets are in code points; end offsets are exclusive."""

import operator
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from medweave.functions.generic import let, prefix_scan
from medweave.functions.text import sha256

CONTEXT_CHARS = 40

# The UTF-32 decoder strips one leading byte order mark, so prepend one to preserve any in the text.
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def find_matches(text: Column, pattern: str, prefilter: Column | bool = True) -> Column:
    """Return the leftmost non-overlapping matches as an array of ``(start, end, value, before, after)``.

    ``before`` and ``after`` hold the surrounding context, truncated at adjacent matches. ``prefilter`` is a cheap
    necessary condition for a match; texts that fail it skip the regex search. Spark does not expose match
    offsets, so they are computed as a prefix sum over the lengths of the matches and the gaps between them.
    """

    def with_offsets(values: Column, gaps: Column) -> Column:
        strides = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(
            prefix_scan(strides, operator.add),
            lambda end, i: F.struct(
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                F.right(gaps[i], F.lit(CONTEXT_CHARS)).alias("before"),
                F.left(gaps[i + 1], F.lit(CONTEXT_CHARS)).alias("after"),
            ),
        )

    def build_spans(values: Column) -> Column:
        spans = let(F.split(text, pattern), lambda gaps: with_offsets(values, gaps))
        return F.when(F.size(values) > 0, spans).otherwise(F.array())

    return let(
        F.when(F.lit(prefilter), F.regexp_extract_all(text, F.lit(pattern), 0)),
        build_spans,
    )


def running_max_end(spans: Column) -> Column:
    """For spans sorted by start, return the maximum end offset before each span, followed by the overall maximum."""
    return F.array_prepend(prefix_scan(spans["end"], F.greatest), 0)


def redact(text: Column, spans: Column) -> Column:
    """Replace spans, sorted by start, with ``[KIND]``. Overlapping spans merge into the first span's placeholder."""

    def replace_spans(utf32: Column, max_ends: Column) -> Column:
        # Slicing UTF-8 scans from the start each time; fixed-width UTF-32 allows random access.
        def slice_text(start: Column, end: Column) -> Column:
            slice_bytes = F.substring(utf32, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), slice_bytes), "UTF-32")

        def render_segment(span: Column, i: Column) -> Column:
            segment = F.concat(
                slice_text(max_ends[i], span["start"]),
                F.lit("["),
                F.upper(span["kind"]),
                F.lit("]"),
            )
            return F.when(span["start"] >= max_ends[i], segment)

        return F.concat(
            F.array_join(F.transform(spans, render_segment), ""),
            slice_text(F.array_max(max_ends), F.length(text)),
        )

    utf32_text = F.encode(F.make_valid_utf8(text), "UTF-32")
    redacted = let(
        utf32_text,
        lambda utf32: let(
            running_max_end(spans), lambda max_ends: replace_spans(utf32, max_ends)
        ),
    )
    return F.when(F.size(spans) > 0, redacted).otherwise(text)


def summarise_spans(
    spans: Column, base_kinds: Sequence[str], added_kinds: Sequence[str]
) -> list[Column]:
    """Return ``n_<kind>`` per base kind, ``base_sha256`` of the serialized base spans, and all ``spans`` serialized.

    Spans are serialized as comma-separated ``kind:start:end``, sorted by start and then by the given kind order.
    """
    kinds = F.lit([*base_kinds, *added_kinds])

    def serialize_spans(selected_spans: Column) -> Column:
        def to_sortable_entry(span: Column) -> Column:
            serialized = F.concat_ws(":", span["kind"], span["start"], span["end"])
            rank = F.array_position(kinds, span["kind"])
            return F.struct(
                span["start"].alias("start"),
                rank.alias("rank"),
                serialized.alias("written"),
            )

        return F.array_join(
            F.sort_array(F.transform(selected_spans, to_sortable_entry))["written"], ","
        )

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*selected_kinds))

    return [
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha256(serialize_spans(filter_by_kind(*base_kinds))).alias("base_sha256"),
        serialize_spans(spans).alias("spans"),
    ]
