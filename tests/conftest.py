import pytest

from tests.odd_tables import generate_edge_case_tables, write_tables
from tests.support import local_session, settings


@pytest.fixture(scope="session")
def spark():
    return local_session()


@pytest.fixture
def like_a_cluster(spark):
    """Disable AQE partition coalescing so that small datasets still exercise cross-partition logic."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        yield


@pytest.fixture(scope="session")
def odd_rows():
    """Edge-case rows with nulls, duplicates, ties and malformed values, keyed by table name."""
    return generate_edge_case_tables(seed=1)


@pytest.fixture(scope="session")
def odd_dir(spark, odd_rows, tmp_path_factory):
    """A data directory containing the edge-case tables from ``odd_rows``."""
    return write_tables(odd_rows, tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(spark, odd_rows, tmp_path_factory):
    """A data directory in which every table is empty."""
    return write_tables(dict.fromkeys(odd_rows, []), tmp_path_factory.mktemp("empty"))
