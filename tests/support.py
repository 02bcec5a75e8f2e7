"""Shared test helpers: SparkSession setup, test data builders, and assertions against DuckDB."""

import io
import math
import os
import tempfile
from collections.abc import Iterable
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from medweave.sources.tables import SCHEMAS

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "BLOB": "binary",
}


def local_session() -> SparkSession:
    """Get or create the local SparkSession shared by all tests."""
    spark = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="medweave-tests-"))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        # This time zone has a DST transition in the month of the sample data, which must not affect any result.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def sample_dir(scale: str) -> str:
    """Return the sample data directory for the given scale factor."""
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]):
    """Temporarily override Spark session configs, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key)
            if value is not None:
                spark.conf.set(key, value)


def table(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the schema of the named table. Columns omitted from a row are null."""
    return spark.createDataFrame(rows, StructType.fromDDL(SCHEMAS[table_name]))


def read_sample_rows(scale: str, table_name: str) -> list[dict]:
    """Read the rows of a sample table with PyArrow, without using Spark."""
    return pq.read_table(f"{sample_dir(scale)}/{table_name}.parquet").to_pylist()


def make_edges_df(spark: SparkSession, pairs) -> DataFrame:
    """Create an edge DataFrame from ``(source, target)`` pairs."""
    return spark.createDataFrame(list(pairs), "source string, target string")


def make_files(directory: Path, files: dict[str, str | bytes]) -> str:
    """Write files under a directory and return the directory path."""
    for name, content in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(directory)


def physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, which is the final plan if the DataFrame has been collected."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def _order(row: tuple) -> list:
    floats_last = sorted(enumerate(row), key=lambda cell: isinstance(cell[1], float))
    return [(position, value is None, value) for position, value in floats_last]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as sorted tuples, with nulls last."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=_order
    )


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_rows_equal(df: DataFrame, expected) -> None:
    """Assert that the DataFrame has exactly the expected rows in any order, comparing doubles to nine digits."""
    actual_rows = collect_sorted_rows(df)
    expected_rows = sorted(map(tuple, expected), key=_order)
    mismatches = [
        (a, b)
        for a, b in zip(actual_rows, expected_rows)
        if len(a) != len(b) or not all(map(_values_match, a, b))
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ; got {mismatches[0][0]}, expected {mismatches[0][1]}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(
    df: DataFrame,
    sql: str,
    data_dir: str,
    may_be_empty: bool = False,
    tables: Iterable[str] = SCHEMAS,
) -> None:
    """Assert that the DataFrame's schema and rows match the result of a DuckDB query on the same tables."""
    with duckdb.connect() as connection:
        for table_name in tables:
            path = Path(data_dir, f"{table_name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table_name)
        expected = connection.sql(sql)
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert df.dtypes == list(
            zip(expected.columns, expected_types)
        ), f"{df.dtypes} are not {expected.dtypes}"
        expected_rows = expected.fetchall()
    assert expected_rows or may_be_empty, "the tables give this query nothing to find"
    assert_rows_equal(df, expected_rows)
