"""Tests for file I/O, scratch storage and keyed tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PythonException, SparkRuntimeException
from pyspark.sql import functions as F

from medweave.sources import files, listing, scratch
from medweave.sources.file_sources import read_lines, union_skipped_files
from medweave.sources.joined_files import (
    FileLayout,
    write_bounded_files,
    write_joined_files,
)
from medweave.sources.keyed_table import KeyedTable
from medweave.sources.tables import load_table, save_table
from tests.support import (
    assert_rows_equal,
    make_files,
    physical_plan,
    collect_sorted_rows,
    settings,
)

EDGE_CASE_FILES = {
    "empty": b"",
    "_hidden": b"a",
    "a b/é+%20:.bin": b"\xff\x00",
    "1/2/3/4/.deep": b"d",
}


def create_files_df(spark, contents_by_path):
    return spark.createDataFrame(
        list(contents_by_path.items()), "file_path string, body binary"
    )


def scan_all_files(spark, root):
    return listing.scan_files(spark, root, F.lit(True)).drop("fault")


def read_log_lines(spark, root):
    log_files_df = listing.list_files(spark, root).filter(
        F.col("file_path").endswith(".log")
    )
    return union_skipped_files(read_lines(spark, root, "*.log"), log_files_df, root)


def test_files_with_edge_case_names_and_sizes_round_trip(spark, tmp_path):
    root = str(tmp_path / "a folder")
    files.write_files(create_files_df(spark, EDGE_CASE_FILES), root)
    assert_rows_equal(scan_all_files(spark, root), EDGE_CASE_FILES.items())
    sizes_df = listing.list_files(spark, root).select("file_path", "size")
    assert_rows_equal(
        sizes_df, [(name, len(body)) for name, body in EDGE_CASE_FILES.items()]
    )


def test_scan_returns_all_files_across_multiple_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "_BYTES_PER_BATCH", 5)
    contents_by_path = {f"f{n}": bytes([n]) * (n % 4) for n in range(60)}
    assert_rows_equal(
        scan_all_files(spark, make_files(tmp_path, contents_by_path)),
        contents_by_path.items(),
    )


def test_write_files_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(PythonException, match="inside the destination"):
        files.write_files(
            create_files_df(spark, {"../outside": b"x"}), str(tmp_path / "inner")
        )
    assert not (tmp_path / "outside").exists()


def test_partial_write_is_not_listed_and_preserves_existing_file(spark, tmp_path):
    make_files(tmp_path, {"kept": "old"})
    with pytest.raises(OSError), files.FolderClient(tmp_path.as_uri()).writer(
        "kept"
    ) as stream:
        stream.write(b"ne")
        raise OSError("the executor went away")
    assert_rows_equal(scan_all_files(spark, str(tmp_path)), [("kept", b"old")])


def test_lines_are_read_once_regardless_of_file_name(spark, tmp_path):
    names = ["a.log", "x y/é+%41.log", "_b.log", ".c/d.log", "e:f.log", "_g=1/h.log"]
    root = make_files(
        tmp_path / "_a [folder]*", dict.fromkeys([*names, "other.txt"], "1\r\n\n2")
    )
    lines_df = read_log_lines(spark, root)
    assert_rows_equal(
        lines_df, [(name, line) for name in names for line in ("1\r", "", "2")]
    )


@pytest.mark.parametrize("block_bytes", [1, 2, 3, 7])
def test_lines_are_read_once_regardless_of_block_boundaries(
    spark, tmp_path, block_bytes
):
    lines = ["", "é😀", "", "", "a long line that spans several blocks", "x", "last"]
    root = make_files(
        tmp_path,
        {"ended": "\n".join(lines) + "\n", "open": "\n".join(lines), "empty": ""},
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": block_bytes}):
        lines_df = read_lines(spark, root).drop("block")
        assert_rows_equal(
            lines_df, [(name, line) for name in ("ended", "open") for line in lines]
        )


def test_partition_count_scales_with_file_count(spark):
    listing_df = spark.range(500 * files.FILES_PER_TASK - 1).selectExpr(
        "string(id) AS file_path"
    )
    assert ", 500)" in physical_plan(files.repartition_files(listing_df))


@pytest.mark.parametrize(
    "size, tasks",
    [(0, 500), (1_000, 500), (2**14, 2_442), (2**20, 5_000), (None, 5_000)],
)
def test_partition_count_is_reduced_only_for_known_small_files(spark, size, tasks):
    listing_df = spark.range(5_000 * files.FILES_PER_TASK - 1).selectExpr(
        "string(id) AS file_path"
    )
    assert f", {tasks})" in physical_plan(
        files.repartition_files(listing_df, size=F.lit(size).cast("long"))
    )


@pytest.mark.parametrize("write", [write_joined_files, write_bounded_files])
def test_writers_concatenate_rows_in_order_across_partitions(
    spark, like_a_cluster, tmp_path, write
):
    rows = [("big", 1, str(n), n) for n in range(400)]
    rows += [("a/small", 0, "é", 0), ("a/small", 2, "", 0), ("z", 2, "z", 0)]
    df = spark.createDataFrame(
        rows[::-1], "file_path string, section int, text string, rank int"
    )
    write(df, str(tmp_path), FileLayout(["<", "|", ";"], ", ", ">"), "rank")
    contents_by_path = {
        name: (tmp_path / name).read_text() for name in ("big", "a/small", "z")
    }
    assert contents_by_path == {
        "big": f"<|{', '.join(map(str, range(400)))};>",
        "a/small": "<é|;>",
        "z": "<|;z>",
    }


def test_missing_directory_returns_no_lines(spark, tmp_path):
    assert_rows_equal(read_log_lines(spark, str(tmp_path / "missing")), [])


def test_scratch_tables_use_checkpoint_dir_and_cleanup_preserves_other_files(spark):
    checkpoint_dir = Path(spark.conf.get(scratch.CHECKPOINT_DIR_KEY))
    make_files(checkpoint_dir, {"someone-else/data": "kept"})
    assert all(
        str(checkpoint_dir) in path
        for path in scratch.materialize(spark.range(3)).inputFiles()
    )
    scratch.clear_scratch(spark)
    assert [path.name for path in checkpoint_dir.rglob("*") if path.is_file()] == [
        "data"
    ]


def test_only_scratch_tables_are_released(spark, tmp_path):
    def input_files_exist(df):
        return all(
            Path(path.removeprefix("file:")).exists() for path in df.inputFiles()
        )

    retained_df, released_df = (scratch.materialize(spark.range(3)) for _ in range(2))
    saved_df = save_table(retained_df, str(tmp_path), "table")
    with scratch.scratch_scope(spark):
        scoped_df, odd_count = scratch.materialize_counted(
            retained_df, F.col("id") % 2 == 1
        )
    scratch.release(released_df, saved_df, retained_df.select("id"))
    assert odd_count == 1 and [
        input_files_exist(df) for df in (retained_df, saved_df, released_df, scoped_df)
    ] == [True, True, False, False]


def test_scratch_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.new_scratch_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_save_table_replaces_output_atomically_without_deleting_files(spark, tmp_path):
    output_dir = make_files(tmp_path, {"table/notes.txt": "not ours"})
    first_version_df = save_table(spark.range(1), output_dir, "table")
    save_table(spark.range(2), output_dir, "table")
    with pytest.raises(SparkRuntimeException):
        save_table(
            spark.range(3).filter(F.raise_error("stopped").isNull()),
            output_dir,
            "table",
        )
    assert (
        first_version_df.count(),
        load_table(spark, output_dir, "table").count(),
    ) == (1, 2)
    assert (tmp_path / "table/notes.txt").exists()


class TestKeyedTable:
    SCHEMA = "key string, value int"

    @pytest.fixture
    def stored(self, spark, tmp_path):
        keyed_table = KeyedTable(spark, str(tmp_path), ["key"], self.SCHEMA)
        assert keyed_table.is_new() and collect_sorted_rows(keyed_table.current()) == []
        keyed_table.upsert(
            spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], self.SCHEMA)
        )
        keyed_table.upsert(spark.createDataFrame([("a", None), (None, 4)], self.SCHEMA))
        return keyed_table

    def test_upsert_keeps_latest_row_per_key(self, stored):
        assert_rows_equal(stored.current(), [("a", None), ("b", 2), (None, 4)])

    def test_ignores_uncommitted_batches(self, spark, stored, tmp_path):
        with pytest.raises(SparkRuntimeException):
            stored.upsert(
                spark.range(1).select(
                    F.lit("b").alias("key"), F.raise_error("stopped").alias("value")
                )
            )
        stored.upsert(spark.createDataFrame([("b", 8)], self.SCHEMA))
        max(tmp_path.glob("*/_SUCCESS")).unlink()
        stored.upsert(spark.createDataFrame([("c", 9)], self.SCHEMA))
        assert_rows_equal(
            stored.current(), [("a", None), ("b", 2), ("c", 9), (None, 4)]
        )

    def test_compaction_drops_only_superseded_rows(self, stored):
        rows_before = collect_sorted_rows(stored.current())
        stored.compact()
        assert (
            collect_sorted_rows(stored.all_rows())
            == collect_sorted_rows(stored.current())
            == rows_before
        )

    def test_auto_compacts_when_max_batches_is_exceeded(self, spark, stored, tmp_path):
        keyed_table = KeyedTable(
            spark, str(tmp_path), ["key"], self.SCHEMA, max_batches=2
        )
        keyed_table.upsert(spark.createDataFrame([("b", 5)], self.SCHEMA))
        assert_rows_equal(keyed_table.all_rows(), [("a", None), ("b", 5), (None, 4)])
