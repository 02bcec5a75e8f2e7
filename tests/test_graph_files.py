"""Tests for edge lists and node-link snapshots. The malformed files are synthetic."""

import json

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from medweave.jobs.documents import mine_citations
from medweave.jobs.graph_folders import update_folders
from medweave.jobs.lineage import import_snapshots, update_graph
from medweave.operators.graph.model import Graph, get_edge_endpoints
from medweave.sources import file_sources, snapshot_entries
from medweave.sources.edge_lists import scan_edge_lines, scan_edge_list, write_edge_list
from medweave.sources.exact_json import parse_object, render
from medweave.sources.snapshots import (
    read_graph,
    scan_snapshots,
    scan_written_entries,
    write_graph,
    write_single_document,
)
from medweave.sources.tables import load_table
from tests.support import (
    assert_rows_equal,
    make_edges_df,
    make_files,
    physical_plan,
    collect_sorted_rows,
    settings,
)

SNAPSHOT = {
    "directed": True,
    "multigraph": False,
    "graph": {},
    "nodes": [
        {"id": "A", "note": "a b", "review": {"n": [1, None], "ok": True}},
        {"id": "B"},
        {"id": 'Z"\n😀'},
    ],
    "links": [
        {"source": "A", "target": "B", "weight": 0.5, "note": None},
        {"source": "B", "target": "B"},
    ],
}


@pytest.fixture
def folder(tmp_path):
    files = {
        "one/current_graph.json": json.dumps(SNAPSHOT, indent=2),
        "one/edges.txt": "B,A\n C,B\r\n\nx,y,z\n",
        "two/current_graph.json": '{"nodes": [{"id": "A", "note": "a"}], "edges": [{"source": "A", "target": "U"}]}',
        "odd/current_graph.json": '{"nodes": ["x", {"id": "B"}], "links": [{"source": "lost"}], "edges": 5}',
        "cut/current_graph.json": json.dumps(SNAPSHOT).replace('"A"', '"lost"')[:-1],
    }
    return make_files(tmp_path / "graphs", files)


@pytest.mark.parametrize("bad_line", ["", "a", "a,b,c"])
def test_strict_read_fails_on_malformed_line(spark, tmp_path, bad_line):
    make_files(tmp_path, {"edges.txt": f"a,b\n{bad_line}\n"})
    with pytest.raises(
        SparkRuntimeException, match="not a device,predicate line in edges.txt"
    ):
        scan_edge_list(spark, str(tmp_path / "edges.txt")).count()


def test_write_edge_list_rejects_id_containing_delimiter(spark, tmp_path):
    with pytest.raises(SparkRuntimeException, match="cannot hold"):
        write_edge_list(
            spark.createDataFrame([("a,b", "c")], "device string, predicate string"),
            str(tmp_path),
        )


def test_missing_folder_reads_as_empty_graph(spark, tmp_path):
    assert [df.count() for df in read_graph(spark, str(tmp_path / "missing"))] == [0, 0]


def test_snapshot_round_trips_through_sharding_and_export_with_all_attributes(
    spark, folder, tmp_path
):
    write_graph(
        read_graph(spark, f"{folder}/one"),
        str(tmp_path / "shards"),
        entries_per_shard=1,
    )
    assert len(list(tmp_path.glob("shards/*/current_graph.json"))) > 1
    (tmp_path / "graph.json").write_text("an earlier export")
    write_single_document(
        read_graph(spark, str(tmp_path / "shards")), str(tmp_path / "graph.json")
    )
    assert json.loads((tmp_path / "graph.json").read_text()) == SNAPSHOT


def test_parallel_export_is_sorted_and_splittable(spark, like_a_cluster, tmp_path):
    pairs = sorted((f"n{n % 50}", f"n{n}") for n in range(300))
    edges = make_edges_df(spark, pairs)
    path = tmp_path / "graph.json"
    write_single_document(Graph(get_edge_endpoints(edges), edges), str(path))
    assert [
        (link["source"], link["target"])
        for link in json.loads(path.read_text())["links"]
    ] == pairs
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        links = scan_written_entries(spark, str(path)).filter("section = 'links'")
        assert_rows_equal(
            links, [("links", position, *pair) for position, pair in enumerate(pairs)]
        )


def test_import_reports_all_files_and_stores_readable_snapshots(
    spark, folder, tmp_path
):
    assert collect_sorted_rows(import_snapshots(spark, folder, str(tmp_path))) == [
        ("cut/current_graph.json", False, None, None, None, None, None),
        ("odd/current_graph.json", True, 1, 0, 0, 1, 0),
        ("one/current_graph.json", True, 3, 2, 1, 1, 0),
        ("two/current_graph.json", True, 2, 1, 0, 0, 1),
    ]
    assert [
        load_table(spark, str(tmp_path), name).count() for name in ("nodes", "edges")
    ] == [4, 3]


def test_update_merges_idempotently_and_quarantines_malformed_input(
    spark, folder, tmp_path
):
    merged = collect_sorted_rows(update_graph(spark, folder, str(tmp_path / "new")))
    assert merged == [
        ("edge", "A", "B", None, False),
        ("edge", "A", "U", None, False),
        ("edge", "B", "B", None, False),
        ("edge", "B", "C", None, True),
        ("node", "A", "", "a", False),
        ("node", "B", "", None, False),
        ("node", "C", "", None, True),
        ("node", "U", "", None, False),
        ("node", 'Z"\n😀', "", None, False),
    ]
    assert collect_sorted_rows(load_table(spark, str(tmp_path), "new/quarantine")) == [
        ("cut/current_graph.json", None, "unreadable_snapshot"),
        ("odd/current_graph.json", "x", "bad_entry"),
        ("odd/current_graph.json", '{"source":"lost"}', "bad_entry"),
        ("one/edges.txt", "", "bad_line"),
        ("one/edges.txt", "x,y,z", "bad_line"),
    ]

    citations = spark.createDataFrame(
        [("C", "B"), ("C", "C")], "device string, predicate string"
    )
    edge_list_path = write_edge_list(citations, str(tmp_path))
    second_update = update_graph(
        spark, str(tmp_path / "new/snapshots"), str(tmp_path / "newer"), edge_list_path
    )
    assert_rows_equal(
        second_update,
        [(*row[:-1], False) for row in merged] + [("edge", "C", "C", None, True)],
    )


def test_update_does_not_overwrite_existing_folder(spark, folder):
    with pytest.raises(FileExistsError):
        update_graph(spark, folder, folder)


def test_update_reads_latest_committed_version_of_mined_edge_list(spark, tmp_path):
    for cited_ids in ("K11111", "K22222 K33333"):
        mine_citations(
            spark,
            make_files(tmp_path / "text", {"K9.txt": cited_ids}),
            str(tmp_path / "graphs/one"),
        )
    make_files(
        tmp_path / "graphs/one/edges.txt", {"v00000003/part-00000": "un,finished\n"}
    )
    merged = update_graph(spark, str(tmp_path / "graphs"), str(tmp_path / "new"))
    assert collect_sorted_rows(merged.filter("kind = 'edge'"), "source", "target") == [
        ("K22222", "K9"),
        ("K33333", "K9"),
    ]


def test_snapshot_must_be_single_valid_json_object(spark, tmp_path):
    invalid_suffixes = [
        "},0] junk",
        "}{}",
        ",}",
        ',"x":NaN}',
        ',"x":01}',
        ',"x":' + "[" * 99_999,
    ]
    bodies = [
        "[]",
        "",
        *('{"nodes":[{"id":"Z"}]' + suffix for suffix in invalid_suffixes),
    ]
    folder = make_files(
        tmp_path,
        {
            f"{n}/current_graph.json": body
            for n, body in enumerate([*bodies, " {}\r\n"])
        },
    )
    report = import_snapshots(spark, folder, str(tmp_path))
    assert [
        readable for _, readable in collect_sorted_rows(report, "file_path", "readable")
    ] == [False] * len(bodies) + [True]
    assert load_table(spark, str(tmp_path), "nodes").isEmpty()


@given(
    st.lists(
        st.recursive(
            st.none()
            | st.booleans()
            | st.floats(allow_nan=False, allow_infinity=False)
            | st.integers()
            | st.text(),
            lambda children: st.lists(children) | st.dictionaries(st.text(), children),
            max_leaves=5,
        )
    ),
)
def test_json_is_serialized_compactly_with_sorted_keys(values):
    compact = json.dumps(
        values, separators=(",", ":"), sort_keys=True, ensure_ascii=False
    )
    assert (
        render(parse_object(json.dumps({"values": values}, indent=1))["values"])
        == compact
    )


def test_regular_edge_lists_are_read_without_python_udfs(spark, folder):
    write_edge_list(
        spark.createDataFrame([("D", "C")], "device string, predicate string"),
        f"{folder}/two",
    )
    lines = scan_edge_lines(spark, folder).filter("good")
    expected = [("one/edges.txt", "B"), ("one/edges.txt", "C"), ("two/edges.txt", "D")]
    assert collect_sorted_rows(
        lines, "file_path", "device"
    ) == expected and "Arrow" not in physical_plan(lines)


def test_parallel_read_of_exported_document_preserves_attributes(
    spark, tmp_path, monkeypatch
):
    attributes = {
        "note": '"a, \\"b\\"\\n"',
        "weight": "2.50",
        "more": '{"n":[1e3,null]}',
    }
    edge_rows = [
        (f"n{n % 50}", f"n{n}", attributes if n % 3 else None) for n in range(300)
    ]
    edges = spark.createDataFrame(
        edge_rows, "source string, target string, attributes map<string,string>"
    )
    write_single_document(
        Graph(get_edge_endpoints(edges), edges), str(tmp_path / "current_graph.json")
    )
    monkeypatch.delattr(snapshot_entries, "read_files")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        entries = scan_snapshots(spark, str(tmp_path))
    assert (
        entries.filter("kind IS NULL").count() > 10
        and entries.filter("kind = 'node'").count() == 300
    )
    sorted_edges = (
        entries.filter("kind = 'edge'").sort("place").select(edges.columns).collect()
    )
    assert list(map(tuple, sorted_edges)) == sorted(edge_rows, key=lambda row: row[:2])


def test_import_of_mutated_export_matches_strict_json_parser(spark, tmp_path):
    edges = make_edges_df(spark, [("a", "b"), ("b", "c")])
    write_single_document(
        Graph(get_edge_endpoints(edges), edges), str(tmp_path / "graph.json")
    )
    lines, bodies = (tmp_path / "graph.json").read_text().splitlines(), []
    for n, line in enumerate(lines):
        mutations = (
            [],
            [line, line],
            [f"{line},"],
            [line[:-1]],
            [line, ""],
            [f" {line}"],
            [f'{line}],"x":['],
        )
        bodies += [
            "\n".join(lines[:n]),
            *(
                "\n".join([*lines[:n], *mutation, *lines[n + 1 :]])
                for mutation in mutations
            ),
        ]
    files = {f"{n}/current_graph.json": body for n, body in enumerate(bodies)}
    expected = []
    for path, body in files.items():
        try:
            expected.append(
                (
                    path,
                    True,
                    len(
                        {
                            tuple(link.values())
                            for link in json.loads(body).get("links", [])
                        }
                    ),
                )
            )
        except ValueError:
            expected.append((path, False, None))
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 110,
            "spark.sql.files.maxPartitionNum": 8,
        },
    ):
        report = import_snapshots(
            spark, make_files(tmp_path / "changed", files), str(tmp_path)
        )
    assert_rows_equal(report.select("file_path", "readable", "edge_count"), expected)


def test_only_snapshots_large_enough_to_split_use_text_source(
    spark, tmp_path, monkeypatch
):
    def spy_read_source(spark, source, root, glob, within, **options):
        requested_paths.extend(within)
        return original_read_source(spark, source, root, glob, within, **options)

    requested_paths = []
    original_read_source = file_sources.read_source
    monkeypatch.setattr(file_sources, "read_source", spy_read_source)
    node_ids = {f"{n}/current_graph.json": str(n) for n in range(40)} | {
        "large/current_graph.json": "x" * 3_000
    }
    files = {
        path: "\ufeff" + json.dumps({"nodes": [{"id": node}]})
        for path, node in node_ids.items()
    }
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        entries = scan_snapshots(spark, make_files(tmp_path, files))
    assert requested_paths == ["large/current_graph.json"]
    assert_rows_equal(
        entries.filter("kind = 'node'").select("file_path", "source"),
        list(node_ids.items()),
    )


def test_update_folders_writes_new_snapshot_per_folder_without_data_loss(
    spark, tmp_path
):
    snapshot = """{"directed": true, "origin": "by hand", "graph": {"version": 1.0, "é": [1e3]},
        "nodes": [{"id": 7, "note": "first", "review": {"z": 0, "a": 1, "a": 2.50}}, {"id": 7, "note": "later"}],
        "edges": [{"source": 7, "target": "7", "weight": 10000000000000000000000}, {"source": "7", "target": "B"}]}"""
    files = {
        "a/current_graph.json": snapshot,
        "a/edges.txt": "B,7\nbad\n",
        "edges.txt": ' x"y,x"y\r\n',
    }
    files |= {
        "bare/edges.txt": "",
        "cut/current_graph.json": "{",
        "cut/edges.txt": "C,D\n",
    }
    root = make_files(tmp_path / "graphs", files)
    assert collect_sorted_rows(update_folders(spark, root, str(tmp_path))) == [
        ("", "edge", '"x\\"y"', '"x\\"y"', "{}"),
        ("", "graph", "", "", "{}"),
        ("", "node", '"x\\"y"', "", "{}"),
        ("a", "edge", '"7"', '"B"', "{}"),
        ("a", "edge", "7", '"7"', '{"weight":10000000000000000000000}'),
        ("a", "graph", "", "", '{"version":1.0,"é":[1e3]}'),
        ("a", "node", '"7"', "", "{}"),
        ("a", "node", '"B"', "", "{}"),
        ("a", "node", "7", "", '{"note":"later","review":{"a":2.50,"z":0}}'),
        ("bare", "graph", "", "", "{}"),
    ]
    assert (
        json.loads((tmp_path / "graphs/a/graph.json").read_text())["origin"]
        == "by hand"
    )
    assert (tmp_path / "graphs/a/current_graph.json").read_text() == snapshot
    assert not (tmp_path / "graphs/cut/graph.json").exists()
    assert collect_sorted_rows(
        load_table(spark, str(tmp_path), "quarantine"), "fault"
    ) == [("bad_line",), ("unreadable_snapshot",)]
