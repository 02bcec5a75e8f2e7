"""Pure Python reference implementations for logic that DuckDB cannot express."""

import csv
import io
import math
import re
import zipfile
from collections import defaultdict
from collections.abc import Iterable, Iterator
from datetime import date

from medweave.sources.tables import REGISTRY_COLUMNS


def parse_slash_date(text: str | None) -> date | None:
    """Parse an M/D/YYYY date, returning ``None`` if it is invalid."""
    match = re.fullmatch("([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", text or "")
    try:
        return match and date(int(match[3]), int(match[1]), int(match[2]))
    except ValueError:
        return None


def read_release_records(releases: Iterable[dict]) -> Iterator[dict]:
    """Parse the records in ``registry_files`` rows with the standard library's ZIP and CSV readers."""
    for release in releases:
        try:
            archive = zipfile.ZipFile(io.BytesIO(release["body"]))
        except zipfile.BadZipFile:
            continue
        header, *lines = re.split(
            "\r?\n", archive.read(archive.namelist()[0]).decode("latin-1")
        )
        column_names = header.lower().split("|")
        for line_no, line in enumerate(lines, start=2):
            fields = next(csv.reader([line], delimiter="|"))
            if 0 < len(fields) <= len(column_names):
                values = dict(zip(column_names, fields))
                yield release | {"line_no": line_no} | {
                    name: values.get(name) or None for name in REGISTRY_COLUMNS
                }


def registry_values(record: dict) -> tuple:
    """Return the values of a record's nine registry columns."""
    return tuple(record[name] for name in REGISTRY_COLUMNS)


def compute_reachability(edges: Iterable[tuple[str, str]]) -> dict[str, set[str]]:
    """Map each node to the set of nodes reachable from it, including itself."""
    adjacency = defaultdict(set)
    for source, target in edges:
        adjacency[source].add(target)
        adjacency[target].add(target)
    reachable = {}
    for start in adjacency:
        visited, frontier = {start}, {start}
        while (
            frontier := {target for node in frontier for target in adjacency[node]}
            - visited
        ):
            visited |= frontier
        reachable[start] = visited
    return reachable


def timings(attempts: Iterable[dict]) -> Iterator[tuple[dict, float]]:
    """Yield ``(attempt, seconds)`` for each successful attempt with finite timestamps, deduplicated by ID."""
    for attempt in {attempt["attempt_id"]: attempt for attempt in attempts}.values():
        start, end = attempt["start_time"], attempt["end_time"]
        is_timed = all(
            timestamp is not None and math.isfinite(timestamp)
            for timestamp in (start, end)
        )
        if attempt["established"] and attempt["store_status"] == 0 and is_timed:
            yield attempt, end - start
