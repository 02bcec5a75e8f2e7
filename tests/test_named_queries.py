"""Tests that each named query with reference SQL matches DuckDB's result on the same tables."""

import importlib.util

import pytest

from medweave.cli import get_named_queries
from tests.support import assert_matches_sql, sample_dir

QUERIES = get_named_queries()


def _get_query_sql(name: str) -> str | None:
    module_name = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(importlib.import_module(module_name), name.upper(), None)
        if importlib.util.find_spec(module_name)
        else None
    )


QUERIES_WITH_SQL = [name for name in QUERIES if _get_query_sql(name)]

# These queries iterate, assign row numbers or compute global aggregates, so they are prone to bugs on empty input.
SENSITIVE_TO_EMPTY_INPUT = [
    "archive_storage_totals",
    "archive_version_history",
    "citation_loop_groups",
    "device_ancestors",
    "device_families",
    "export_graph_snapshot",
    "image_assignments",
    "latency_percentiles",
    "lineage_backbone",
    "lineage_origins",
    "predicate_influence",
    "registry_quality_audit",
    "simple_cycles",
    "stream_study_sessions",
    "work_counts",
]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_case_tables(spark, like_a_cluster, odd_dir, name):
    assert_matches_sql(QUERIES[name](spark, odd_dir), _get_query_sql(name), odd_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_tables(spark, name):
    data_dir = sample_dir("sf0.01")
    assert_matches_sql(QUERIES[name](spark, data_dir), _get_query_sql(name), data_dir)


@pytest.mark.parametrize("name", SENSITIVE_TO_EMPTY_INPUT)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, empty_dir),
        _get_query_sql(name),
        empty_dir,
        may_be_empty=True,
    )
