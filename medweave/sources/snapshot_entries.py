"""Parse node-link JSON files into one row per entry.

Large files are read with Spark's text source, so a file in this library's layout (one entry per line) is split across
tasks regardless of its size. Each task also records the shape of its block, a string of line type symbols. The
concatenated shapes of a file's blocks verify that it is a single valid document. Any other file, such as an indented
or corrupt one, falls back to being parsed whole by a single task.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from medweave.functions.text import is_full_match
from medweave.operators.graph.model import EDGE_KEYS, NODE_KEYS
from medweave.operators.skew import skew_join
from medweave.sources.exact_json import escape_surrogates, parse_object, render
from medweave.sources.file_sources import read_listed_lines
from medweave.sources.files import decode_body_utf8, read_files
from medweave.sources.joined_files import FileLayout
from medweave.sources.scratch import materialize, materialize_counted

LAYOUT = FileLayout(
    ["{", ',\n"graph": {', '},\n"nodes": [\n', '\n],\n"links": [\n'], ",\n", "\n]}\n"
)

# Line type symbols: D = whole document, H = header, G = graph, N = node, E = edge (n and e without a trailing comma),
# X = unrecognized, plus the fixed lines below. Consecutive N or E symbols are collapsed into one.
_FIXED_LINES = {'"nodes": [': "<", "],": ">", '"links": [': "=", "]}": "!", "": "_"}
_VALID_SHAPES = "(?:D|HG<(?:N*n|_)>=(?:E*e|_)!)_*"
_LONGEST_SHAPE = 12
_LISTS = {
    "nodes": ("node", NODE_KEYS),
    "links": ("edge", EDGE_KEYS),
    "edges": ("edge", EDGE_KEYS),
}

_ENTRIES_PER_BATCH = 10_000
_ENTRY = pa.schema(
    {
        "file_path": pa.string(),
        "readable": pa.bool_(),
        "place": pa.int64(),
        "kind": pa.string(),
        "source": pa.string(),
        "target": pa.string(),
        "source_is_text": pa.bool_(),
        "target_is_text": pa.bool_(),
        "attributes": pa.map_(pa.string(), pa.string()),
        "bad_entry": pa.string(),
        "shape": pa.string(),
    }
)


def _as_text(value: object) -> str:
    return escape_surrogates(value) if isinstance(value, str) else render(value)


def _build_entry(value: object, kind: str, id_keys: list[str]) -> dict:
    if not isinstance(value, dict) or any(value.get(key) is None for key in id_keys):
        return {"bad_entry": _as_text(value)}
    attributes = [
        (escape_surrogates(name), render(item))
        for name, item in value.items()
        if name not in id_keys
    ]
    entry = {"kind": kind, "attributes": attributes or None}
    for endpoint, key in zip(EDGE_KEYS, id_keys * 2):
        entry |= {
            endpoint: _as_text(value[key]),
            f"{endpoint}_is_text": type(value[key]) is str,
        }
    return entry


def _parse_document_entries(text: str) -> list[dict] | None:
    """Parse a document into entries, or return None if it is not a single valid JSON object."""
    entries = []
    try:
        for name, value in parse_object(text).items():
            if name == "graph":
                entries.append(_build_entry(value, "graph", []))
            elif name not in _LISTS:
                entries.append(_build_entry({name: value}, "header", []))
            elif isinstance(value, list):
                entries += (_build_entry(item, *_LISTS[name]) for item in value)
    except (ValueError, RecursionError):
        return None
    return entries


def _classify_and_wrap_line(line: str, is_first: bool) -> tuple[str, str]:
    """Return the line's type symbol and its content wrapped as a standalone JSON document."""
    content = line.removesuffix(",")
    has_trailing_comma = line.endswith(",")
    if is_first:
        return (
            ("H", f"{content}}}")
            if has_trailing_comma and ":" in content
            else ("D", line)
        )
    if line.startswith('{"id":'):
        return "nN"[has_trailing_comma], f'{{"nodes":[{content}]}}'
    if line.startswith('{"source":'):
        return "eE"[has_trailing_comma], f'{{"links":[{content}]}}'
    if line.startswith('"graph":') and has_trailing_comma:
        return "G", f"{{{content}}}"
    return _FIXED_LINES.get(line, "X"), "{}"


def _parse_block_entries(rows: Iterable[tuple]) -> Iterator[dict]:
    """Yield each block's entries, then a row with its shape. Skip the rest of a block once it is found invalid."""
    for (path, block), lines in groupby(rows, itemgetter(0, 1)):
        shape, position = "", block
        for *_, line in lines:
            symbol, document = _classify_and_wrap_line(
                line, is_first=not (block or shape)
            )
            entries = _parse_document_entries(document)
            if entries is None or symbol == "X" or len(shape) > _LONGEST_SHAPE:
                shape = "X"
                break
            shape += "" if symbol in "NE" and shape.endswith(symbol) else symbol
            for position, entry in enumerate(entries, position + 1):
                yield entry | {"file_path": path, "readable": True, "place": position}
        yield {"file_path": path, "readable": True, "place": block, "shape": shape}


def _parse_file_entries(rows: Iterable[tuple]) -> Iterator[dict]:
    for path, body, _ in rows:
        entries = _parse_document_entries(body or "")
        yield {"file_path": path, "readable": entries is not None}
        for position, entry in enumerate(entries or ()):
            yield entry | {"file_path": path, "readable": True, "place": position}


def _parse_and_materialize(
    rows: DataFrame, parser: Callable[[Iterable[tuple]], Iterator[dict]]
) -> DataFrame:
    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = parser(
            row for batch in batches for row in zip(*batch.to_pydict().values())
        )
        return (
            pa.RecordBatch.from_pylist(list(chunk), _ENTRY)
            for chunk in batched(entries, _ENTRIES_PER_BATCH)
        )

    return materialize(rows.mapInArrow(parse_batches, from_arrow_schema(_ENTRY)))


def read_snapshot_entries(files: DataFrame, root: str) -> DataFrame:
    """Parse the listed snapshot files and return their materialized entries.

    Each row has ``file_path``, ``readable``, ``place`` (its position in the file), ``kind`` and ``attributes``, a map
    of JSON values. ``node`` and ``edge`` rows have ``source`` and ``target`` (both set to the id for a node); edges
    may be listed under ``links`` or ``edges``. Non-string ids are serialized as JSON, with ``<endpoint>_is_text`` set
    to false. ``graph`` rows hold the graph's attributes, and ``header`` rows the document's other top-level members.

    ``kind`` is null for an entry with missing ids, whose text is then in ``bad_entry``, and for at least one marker
    row per file. A file that is not a single valid JSON object produces only that marker row.
    """
    line_entries = _parse_and_materialize(
        read_listed_lines(files, root), _parse_block_entries
    )
    shapes = F.sort_array(F.collect_list(F.struct("place", "shape")))[
        "shape"
    ]  # One shape per block.
    is_valid = is_full_match(F.array_join(shapes, ""), _VALID_SHAPES).alias("proven")
    validation_results = (
        line_entries.where("shape IS NOT NULL").groupBy("file_path").agg(is_valid)
    )
    needs_fallback = F.expr("proven IS NOT TRUE")
    file_status, fallback_count = materialize_counted(
        files.select("file_path").join(validation_results, "file_path", "left"),
        needs_fallback,
    )
    entries = skew_join(
        line_entries,
        file_status.where("proven").select("file_path"),
        "file_path",
        "left_semi",
    )
    if fallback_count:
        bodies = decode_body_utf8(
            read_files(file_status.where(needs_fallback).select("file_path"), root)
        )
        entries = entries.union(_parse_and_materialize(bodies, _parse_file_entries))
    return entries.drop("shape")
