"""End-to-end CLI tests, from loading a registry release to exporting a graph. All input data is synthetic."""

import json

import pytest

from medweave.cli import main
from medweave.sources.tables import load_table
from tests.odd_tables import make_pdf, make_release_zip
from tests.support import make_files, collect_sorted_rows


@pytest.fixture
def run(spark, capsys, tmp_path):
    """Return a function that runs a CLI command, expanding ``~`` to ``tmp_path``, and returns its stdout lines."""

    def run_command(command: str) -> list[str]:
        main(command.replace("~", str(tmp_path)).split())
        return capsys.readouterr().out.splitlines()

    return run_command


def test_lineage_commands_run_end_to_end(run, tmp_path):
    release = make_release_zip(
        "KNUMBER|DATERECEIVED|DECISIONDATE\nK200001|1/1/2020|1/1/2022\nK200002|1/1/2020|1/1/2020\n"
    )
    make_files(
        tmp_path,
        {"releases/r.zip": release, "raw/K200001.pdf": make_pdf("like K100000")},
    )
    assert run("load-registry --releases ~/releases --output ~") == ["2 records"]
    assert run("download --releases ~/releases --store ~") == [
        "collected\t1",
        "to_fetch\t0",
        "to_convert\t1",
    ]
    assert (
        run("refresh --releases ~/releases --store ~ --since 2019-12-31")[1]
        == "to_fetch\t1"
    )
    assert run("convert --source ~/raw --output ~/text --tools plain --no-dry-run") == [
        "text\tTrue\t1"
    ]
    assert run("convert --source ~/raw --output ~/other --changed") == ["to_convert\t1"]
    assert run("mine --source ~/text --output ~/graph") == ["1 citations"]
    update_output = run("update-graph --source ~/graph --output ~/merged")
    assert update_output == ["edge\tTrue\t1", "node\tTrue\t2"]
    assert run("update-folders --source ~/graph --output ~/report") == [
        "edge\t1",
        "graph\t1",
        "node\t2",
    ]
    assert run("shard --source ~/raw --digits 0 --files-per-shard inf") == ["1 shards"]
    assert run("shard --source ~/raw") + run("index --source ~/raw") == [
        "256 shards",
        "1 files",
    ]
    assert run("inventory --store ~/raw") == ["added\t1"]
    assert run("download --releases ~/releases --store ~")[0] == "collected\t1"
    run("export-graph --source ~/merged --output ~/shards")
    run("export-graph --source ~/shards --single --output ~")
    assert json.loads((tmp_path / "graph.json").read_text())["links"] == [
        {"source": "K100000", "target": "K200001"}
    ]


def test_latency_commands_sort_output_by_size(run, tmp_path):
    make_files(
        tmp_path / "sweep",
        {"1MB.txt": "0 3.4\n", "500KB.txt": "0 7\n", "1MB_time.txt": "78.945\n"},
    )
    assert run("latency-report --source ~/sweep --output ~") == [
        "500KB  : mean=07.0s min=07.0s max=07.0s\t500KB.txt",
        "1MB    : mean=03.4s min=03.4s max=03.4s\t1MB.txt",
    ]
    assert run("run-totals --source ~/sweep") == ["1MB_time.txt\t78.945"]


def test_generate_commands_accept_count_seed_uid_root_and_overrides(
    run, spark, tmp_path
):
    assert run("generate-exams --count 2 --num-images 3 --output ~") == ["6 instances"]
    assert run(
        "generate-instances --count 1 --seed 7 --uid-root 1.2 --set PatientID=a=b --output ~"
    ) == ["1 instances"]
    instances_df = load_table(spark, str(tmp_path), "instances")
    assert collect_sorted_rows(instances_df, "patient_id", "sop_instance_uid") == [
        ("a=b", "1.2.7.1.0")
    ]
    assert run("export-dicom --source ~/instances --output ~/export") == [
        "1.2.840.10008.1.2.1\t1"
    ]
    assert run("load-dicom --source ~/export/files --output ~/loaded") == ["loaded\t1"]


def test_saved_exam_files_round_trip_through_original_file_archive(run, tmp_path):
    options = "--set Unheard=1 --set StationName=here --keyword StationName:00081010:SH"
    assert run(f"save-exams --num-images 2 {options} --output ~/saved") == [
        "Unheard\t2"
    ]
    run("archive-files --source ~/saved/files --output ~/originals")
    assert run("restore-files --source ~/originals --output ~/back") == ["2 files"]
    saved, restored = (
        {path.read_bytes() for path in (tmp_path / name).rglob("*.dcm")}
        for name in ("saved", "back")
    )
    assert saved == restored and all(b"SH\x04\x00here" in content for content in saved)


def test_query_command_writes_output_tables_and_result(run, odd_dir, tmp_path):
    run(f"query build_lineage_graph --data {odd_dir} --output ~")
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "edges",
        "nodes",
        "result",
    ]
