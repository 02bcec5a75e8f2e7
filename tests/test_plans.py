"""Tests for physical plan properties that keep jobs efficient on large tables."""

import re

import pytest

from medweave.cli import get_named_queries
from medweave.operators.synthetic import generate_instances
from medweave.sources.registry import filter_valid_records, parse_releases
from medweave.sources.tables import read_table
from tests.support import physical_plan, settings

QUERIES = get_named_queries()


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


@pytest.mark.parametrize("name", ["plan_downloads", "work_counts", "fetch_retry_list"])
def test_planning_queries_prune_body_column(spark, odd_dir, name):
    read_schemas = re.findall(
        "ReadSchema: .*", physical_plan(QUERIES[name](spark, odd_dir))
    )
    assert read_schemas and not any("body" in schema for schema in read_schemas)


@pytest.mark.parametrize(
    "name",
    [
        "storage_audit",
        "conversion_backlog",
        "uid_collisions",
        "archive_storage_totals",
        "rekeyed_image_copies",
    ],
)
def test_audits_avoid_payload_shuffles_and_python_udfs(spark, odd_dir, name):
    plan = physical_plan(QUERIES[name](spark, odd_dir))
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", plan)
    assert exchange_inputs and not any(
        re.search("(body|pixel_data)#", columns) for columns in exchange_inputs
    )
    assert "Python" not in plan and "Arrow" not in plan


@pytest.mark.parametrize(
    "name",
    ["normalize_pixels", "pixel_statistics", "mined_citations", "citation_contexts"],
)
def test_per_image_and_per_text_queries_do_not_shuffle(spark, odd_dir, name):
    assert "Exchange" not in physical_plan(QUERIES[name](spark, odd_dir))


def test_large_image_pool_is_not_broadcast(spark, odd_dir):
    assert "Broadcast" not in physical_plan(
        generate_instances(spark, 5, read_table(spark, odd_dir, "source_images"))
    )


def test_registry_filters_do_not_duplicate_split_expressions(spark, odd_dir):
    records_df = filter_valid_records(
        parse_releases(read_table(spark, odd_dir, "registry_files"))
    )
    filtered_df = records_df.filter("knumber > panel AND decisiondate > datereceived")
    assert physical_plan(filtered_df).count("split(") == physical_plan(
        records_df
    ).count("split(")
