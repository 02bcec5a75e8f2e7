"""Point-in-time URL filtering against blocklists and allowlists, as of each page's fetch time.

A domain that serves spam today may have been legitimate when it was crawled, and vice versa. Each list is
therefore stored as a history of dated entries. These are converted to validity intervals, and each capture is
joined to the interval containing its fetch time.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medweave.llm.corpus import left_join_by_key
from medweave.operators.ordered import ScalableWindow
from medweave.operators.skew import deduplicate_by_max, skew_join
from medweave.sources.scratch import materialize

# Supported entry actions, in ascending order of precedence for breaking ties.
ACTIONS = ("remove", "allow", "block")

# An optional scheme and user, then the host, an optional port and the path.
_URL_PATTERN = r"\A\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?+(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)(?::[^/?#]*)?([^?#\s]*)"


def _host_labels(url: Column) -> Column:
    return F.array_remove(
        F.split(F.lower(F.regexp_extract(url, _URL_PATTERN, 1)), r"\."), ""
    )


def _path_segments(url: Column) -> Column:
    return F.array_remove(F.split(F.regexp_extract(url, _URL_PATTERN, 2), "/"), "")


def _build_pattern(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)


def _action_precedence() -> Column:
    return F.array_position(F.lit(list(ACTIONS)), F.col("action"))


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Build ``(pattern, action, category, valid_from, valid_to)`` from ``entries(pattern, action, category, dated)``.

    A pattern is a domain, which also matches its subdomains, with an optional path, which also matches its subpaths.
    An entry is valid from its date (inclusive) until the next entry for its pattern (exclusive); ``valid_to`` is null
    for the latest. ``remove`` only closes an interval. Entries with the same pattern and timestamp are deduplicated
    by preferring ``block`` over ``allow`` over ``remove``, then the greatest category. Entries without a host, date
    or known action are ignored.
    """
    labels = _host_labels(F.col("pattern"))
    valid_entries = entries.filter(
        (F.size(labels) > 0)
        & F.col("dated").isNotNull()
        & F.col("action").isin(*ACTIONS)
    )
    pattern = _build_pattern(labels, _path_segments(F.col("pattern")))
    dedup_key = F.struct(pattern.alias("pattern"), F.col("dated").alias("valid_from"))
    deduplicated = deduplicate_by_max(
        valid_entries.select(dedup_key.alias("at"), "action", "category"),
        "at",
        _action_precedence(),
        "category",
    )
    changes = deduplicated.select("at.pattern", "action", "category", "at.valid_from")
    history = ScalableWindow(changes, "pattern", "valid_from").following(
        "valid_to", "valid_from"
    )
    return history.rows.filter("action != 'remove'")


def _generate_candidate_patterns(
    captures: DataFrame, max_labels: int, max_segments: int
) -> DataFrame:
    """Return ``(key, pattern)`` for every pattern that would match a capture, up to the maximum listed depth."""
    labels = F.col("labels")
    segments = F.col("segments")
    url = F.col("key.url")
    parsed = captures.select(
        "key", _host_labels(url).alias("labels"), _path_segments(url).alias("segments")
    )
    depths = F.sequence(F.lit(0), F.least(F.size(segments), F.lit(max_segments)))

    def build_domain_patterns(num_labels: Column) -> Column:
        return F.transform(
            depths,
            lambda depth: _build_pattern(
                F.slice(labels, -num_labels, num_labels), F.slice(segments, 1, depth)
            ),
        )

    patterns = F.flatten(
        F.transform(
            F.sequence(F.lit(1), F.least(F.size(labels), F.lit(max_labels))),
            build_domain_patterns,
        )
    )
    return parsed.select(
        "key", F.explode(F.when(F.size(labels) > 0, patterns)).alias("pattern")
    )


def _join_entries_as_of(lookups: DataFrame, intervals: DataFrame) -> DataFrame:
    """As-of join each row of ``lookups(key, pattern)`` to the interval containing its fetch time.

    Fetches and interval starts are unioned into one timeline per pattern, and the latest start is forward-filled.
    The cost does not depend on how often a pattern has changed, and hot patterns are partitioned by time.
    """
    starts = intervals.select("pattern", F.col("valid_from").alias("at"), "valid_from")
    fetches = lookups.select(
        "pattern",
        "key",
        F.col("key.fetched_at").alias("at"),
        F.xxhash64("key").alias("tie"),
    )
    # Interval starts have a null tiebreaker, so they sort before fetches with the same timestamp.
    timeline = ScalableWindow(
        starts.unionByName(fetches, allowMissingColumns=True), "pattern", "at", "tie"
    )
    forward_filled = timeline.running_max("since", "valid_from").rows.filter(
        "tie IS NOT NULL AND since IS NOT NULL"
    )
    fetches_with_start = forward_filled.select(
        "key", "pattern", F.col("since").alias("valid_from")
    )
    joined = skew_join(fetches_with_start, intervals, ["pattern", "valid_from"])
    return joined.filter("valid_to IS NULL OR key.fetched_at < valid_to")


def filter_urls(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add a ``blocked`` flag and the best-matching list ``entry`` to ``captures(url, fetched_at, ...)``.

    ``entry`` is a row of ``build_validity_intervals(entries)``. Among the entries that match the URL at its fetch
    time, the longest domain takes precedence, then the longest path, so a section of a blocked site can be allowed.
    Matching ignores the scheme, user, port, query, fragment and host case.

    A capture with no active entry, no host, or a null URL or time is not blocked and has a null entry. Every input
    row is returned once, including duplicates, and existing ``blocked`` or ``entry`` columns are overwritten.
    """
    intervals = materialize(build_validity_intervals(entries))
    specificity = F.size(_host_labels(F.col("pattern"))), F.size(
        _path_segments(F.col("pattern"))
    )
    max_labels, max_segments = intervals.agg(*map(F.max, specificity)).first()
    join_key = F.struct("url", "fetched_at")
    distinct_keys = (
        captures.filter("fetched_at IS NOT NULL")
        .select(join_key.alias("key"))
        .distinct()
    )
    candidate_patterns = _generate_candidate_patterns(
        distinct_keys, max_labels or 1, max_segments or 0
    )
    listed_patterns = materialize(
        skew_join(
            candidate_patterns,
            intervals.select("pattern").distinct(),
            "pattern",
            "left_semi",
        )
    )
    most_specific_entry = F.max_by(F.struct(*intervals.columns), F.struct(*specificity))
    best_matches = (
        _join_entries_as_of(listed_patterns, intervals)
        .groupBy("key")
        .agg(most_specific_entry.alias("entry"))
    )
    return left_join_by_key(captures, join_key, best_matches).withColumn(
        "blocked", F.col("entry.action").eqNullSafe("block")
    )
