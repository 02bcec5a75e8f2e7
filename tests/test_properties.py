"""Property-based tests against plain Python references. Each example is a whole table, so a few are enough."""

from itertools import combinations, permutations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from medweave.functions.dates import parse_registry_date
from medweave.functions.timing import plain_decimal
from medweave.operators.graph.cycles import simple_cycles
from medweave.operators.graph.model import build_graph, merge_graph
from medweave.operators.graph.overlap import find_overlapping_pairs
from medweave.sources.registry import filter_valid_records, parse_releases
from medweave.sources.tables import REGISTRY_COLUMNS
from tests.brute_force import registry_values, read_release_records, parse_slash_date
from tests.odd_tables import make_release_zip
from tests.support import assert_rows_equal, make_edges_df, collect_sorted_rows, table

property_test_settings = settings(
    max_examples=4, deadline=None, derandomize=True, database=None
)

NODES = "abcdefg"
pairs = st.sets(
    st.tuples(st.sampled_from(NODES), st.sampled_from(NODES)), min_size=12, max_size=20
)


def create_citations_df(spark, edges):
    return make_edges_df(spark, edges).toDF("predicate", "device")


@property_test_settings
@given(st.lists(st.text('ab|"" é', max_size=10), min_size=80))
def test_registry_line_parsing_matches_csv_module(spark, lines):
    releases = [
        {"body": make_release_zip("\n".join(["KNUMBER|PANEL|APPLICANT", *lines]))}
    ]
    records_df = filter_valid_records(
        parse_releases(table(spark, "registry_files", releases))
    )
    expected = [
        (record["line_no"], *registry_values(record))
        for record in read_release_records(releases)
    ]
    assert_rows_equal(records_df.select("line_no", *REGISTRY_COLUMNS), expected)


@property_test_settings
@given(
    st.lists(
        st.tuples(st.integers(0, 13), st.integers(0, 32), st.integers(0, 9999)),
        min_size=80,
    )
)
def test_registry_date_parsing_matches_python_reference(spark, date_parts):
    date_strings = [f"{month}/{day:02d}/{year:04d}" for month, day, year in date_parts]
    parsed_df = spark.createDataFrame(date_strings, "string").withColumn(
        "day", parse_registry_date(F.col("value"))
    )
    assert_rows_equal(
        parsed_df, [(text, parse_slash_date(text)) for text in date_strings]
    )


@property_test_settings
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=80))
def test_plain_decimal_round_trips_finite_floats(spark, values):
    formatted_rows = (
        spark.createDataFrame(values, "double")
        .select(plain_decimal(F.col("value")))
        .collect()
    )
    assert [float(text) for (text,) in formatted_rows] == values


@property_test_settings
@given(pairs)
def test_simple_cycles_match_brute_force(spark, edges):
    paths = (
        path for size in range(1, len(NODES) + 1) for path in permutations(NODES, size)
    )
    cycles = [
        path
        for path in paths
        if path[0] == min(path) and edges >= set(zip(path, path[1:] + path[:1]))
    ]
    assert_rows_equal(
        simple_cycles(make_edges_df(spark, edges)), [(list(cycle),) for cycle in cycles]
    )


@property_test_settings
@given(pairs)
def test_overlapping_pairs_match_brute_force(spark, edges):
    predicates = {
        node: {predicate for predicate, device in edges if device == node}
        for node in NODES
    }
    expected = [
        (a, b, shared_count, shared_count / len(predicates[a] | predicates[b]))
        for a, b in combinations(NODES, 2)
        if (shared_count := len(predicates[a] & predicates[b])) >= 2
    ]
    assert_rows_equal(
        find_overlapping_pairs(
            create_citations_df(spark, edges), "device", "predicate"
        ),
        expected,
    )


@property_test_settings
@given(pairs, pairs)
def test_merge_graph_is_idempotent_union(spark, existing_edges, new_edges):
    merged_once = merge_graph(
        build_graph(create_citations_df(spark, existing_edges)),
        create_citations_df(spark, new_edges),
    )
    merged_twice = merge_graph(merged_once, create_citations_df(spark, new_edges))
    assert collect_sorted_rows(merged_once.edges) == sorted(
        (*edge, edge not in existing_edges) for edge in existing_edges | new_edges
    )
    assert collect_sorted_rows(merged_twice.edges) == sorted(
        (*edge, False) for edge in existing_edges | new_edges
    )
