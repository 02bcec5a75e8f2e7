"""Tests for running job steps concurrently."""

import threading
from pathlib import Path
from urllib.parse import urlsplit

import pytest

from medweave.sources.scratch import materialize, scratch_scope
from medweave.sources.side_by_side import run_concurrently
from medweave.sources.tables import load_table, save_table


def test_steps_run_concurrently_in_caller_scope_and_preserve_session_config(spark):
    def run_step(num_rows):
        start_barrier.wait(timeout=60)
        return materialize(spark.range(num_rows)), spark.sparkContext.getLocalProperty(
            "owner"
        )

    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    start_barrier = threading.Barrier(2)
    original_value = spark.conf.get(conf_key)
    spark.sparkContext.setLocalProperty("owner", "caller")
    with scratch_scope(spark):
        results = run_concurrently(spark, lambda: run_step(1), lambda: run_step(2))
        assert [(df.count(), owner) for df, owner in results] == [
            (1, "caller"),
            (2, "caller"),
        ]
        scratch_files = [
            Path(urlsplit(uri).path) for df, _ in results for uri in df.inputFiles()
        ]
    spark.sparkContext.setLocalProperty("owner", None)
    assert (
        scratch_files
        and not any(map(Path.exists, scratch_files))
        and spark.conf.get(conf_key) == original_value
    )


def test_exception_propagates_only_after_other_steps_finish(spark, tmp_path):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark,
            lambda: 1 / 0,
            lambda: save_table(spark.range(3), str(tmp_path), "rows"),
        )
    assert load_table(spark, str(tmp_path), "rows").count() == 3
