import csv
import shutil

import pytest

from knotwork import cli
from knotwork.queries import updates_sql
from knotwork.queries.catalog import QUERIES
from knotwork.streaming.feed_monitors import InlinkBursts
from tests.support import brute_force
from tests.support.compare import assert_matches_sql, assert_rows_equal
from tests.support.datasets import read_records


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)


@pytest.fixture
def delivery(tmp_path):
    files = {
        "vertices": '{"id": "a"}\n{"id": "b"}\n',
        "edges": '{"src": "a", "dst": "b"}\n{"src": "a", "dst": "z"}\n',
    }
    for folder, text in files.items():
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "part-0.json").write_text(text)
    return tmp_path


def read_column(path, column: str) -> list[str]:
    part_files = [path] if path.is_file() else sorted(path.glob("*.csv"))
    return [
        row[column]
        for part_file in part_files
        for row in csv.DictReader(part_file.read_text().splitlines())
    ]


def run_failing_command(capsys, *argv: str) -> str:
    with pytest.raises(SystemExit) as exc_info:
        cli.main(argv)
    assert exc_info.value.code != 0
    return capsys.readouterr().err


def test_enrich_runs_individual_steps_with_given_parameters(delivery, capsys):
    command = ["enrich", f"{delivery}/vertices", f"{delivery}/edges", f"{delivery}/out"]
    assert "vertices_with_pagerank" in run_failing_command(
        capsys, *command, "--step", "communities"
    )
    assert "PATH_NOT_FOUND" in run_failing_command(
        capsys, "enrich", f"{delivery}/absent", *command[2:]
    )
    assert "reset probability" in run_failing_command(
        capsys, *command, "--step", "score", "--reset-probability", "2"
    )
    assert "dangling: 1" in run_failing_command(capsys, *command, "--strict")
    cli.main(
        [
            *command,
            "--step",
            "score",
            "--iterations",
            "2",
            "--reset-probability",
            "0.5",
            "--top",
            "1",
        ]
    )
    cli.main([*command, "--step", "communities"])
    scores = brute_force.pagerank("ab", [("a", "b")], iterations=2, reset=0.5)
    enriched = [
        record.values()
        for record in read_records(delivery / "out" / "vertices_enriched.jsonl")
    ]
    assert_rows_equal(
        enriched, [(vertex, None, None, score, 0) for vertex, score in scores.items()]
    )
    assert [
        record["id"]
        for record in read_records(delivery / "out" / "pagerank_top100.jsonl")
    ] == ["b"]
    for step in ("summary", "charts", "check-output"):
        cli.main([*command, "--step", step])
    assert read_column(delivery / "out" / "charts" / "scores", "num_vertices") == [
        "1",
        *["0"] * 98,
        "1",
    ]


def test_sweep_runs_partition_and_scalability_sweeps_on_json_lines(delivery):
    paths = (f"{delivery}/{name}" for name in ("vertices", "edges", "out"))
    cli.main(
        [
            "sweep",
            *paths,
            "--fractions",
            "0.5",
            "--partitions",
            "3",
            "--reset-probability",
            "1",
        ]
    )
    assert read_column(delivery / "out" / "partition_results.csv", "max_pagerank") == [
        "1.0"
    ]
    assert read_column(
        delivery / "out" / "scalability_results.csv", "num_vertices"
    ) == ["1"]
    assert read_column(delivery / "out" / "partition_results.csv", "label") == [
        "3 partitions"
    ]


def test_retrieve_runs_standalone_on_published_run(
    finished_job, any_dir, tmp_path, capsys
):
    assert "No finished run" in run_failing_command(
        capsys, "retrieve", str(tmp_path), any_dir, str(tmp_path)
    )
    cli.main(["retrieve", finished_job.output_dir, any_dir, str(tmp_path)])
    origins = {
        record["origin"] for record in read_records(tmp_path / "retrieved_entities")
    }
    assert origins == {"anchor", "candidate", "community"}


def test_delivered_files_are_audited_and_merged(delivery):
    # The third line of this synthetic file is deliberately truncated.
    (delivery / "vertices" / "part-1.json").write_text(
        '{"id": "c", "label": 1}\n\n{"id":\n'
    )
    for command in ("audit", "merge"):
        cli.main([command, str(delivery), f"{delivery}/out"])
    assert sorted(read_column(delivery / "out" / "file_audit", "first_bad_line")) == [
        "",
        "",
        "3",
    ]
    assert "label" in read_column(delivery / "out" / "schema_drift", "field")
    (merged_file,) = (delivery / "out" / "merged" / "folder=vertices").glob("part-*")
    assert (
        merged_file.read_text()
        == '{"id": "a"}\n{"id": "b"}\n{"id": "c", "label": 1}\n{"id":\n'
    )


def test_list_prints_every_query_with_description(capsys):
    cli.main(["list"])
    output = capsys.readouterr().out
    assert (
        len(output.splitlines()) == 2 * len(QUERIES)
        and "prune_low_score_graph [threshold=0.5]" in output
    )


def test_query_accepts_parameters_and_writes_result(
    spark, awkward_dir, tmp_path, capsys
):
    command = ["query", "sample_subgraph", awkward_dir, "--output", str(tmp_path)]
    assert "no parameter size" in run_failing_command(
        capsys, *command, "--set", "size=3"
    )
    assert "JSON value" in run_failing_command(capsys, *command, "--set", "seed")
    cli.main([*command, "--set", "fractions=[0.4]", "--set", "seed=7"])
    assert (
        spark.read.parquet(f"{tmp_path}/result").count()
        == len(read_records(tmp_path / "sample_0.4/vertices"))
        == 3
    )


def test_load_writes_tables_and_refuses_to_overwrite_input(spark, delivery, capsys):
    assert "would replace" in run_failing_command(
        capsys, "load", str(delivery), f"file://{delivery}/"
    )
    cli.main(["load", str(delivery), f"{delivery}/out"])
    assert_rows_equal(
        spark.read.parquet(f"{delivery}/out/edges").select("dst", "dangling"),
        [("b", False), ("z", True)],
    )


def test_stream_processes_available_files_in_landing_directory(
    spark, awkward_dir, tmp_path, capsys
):
    (tmp_path / "landing").mkdir()
    shutil.copy(f"{awkward_dir}/edge_changes.parquet", tmp_path / "landing")
    assert "needs --data" in run_failing_command(
        capsys, "stream", "health", f"{tmp_path}/landing", f"{tmp_path}/out"
    )
    cli.main(["stream", "bursts", f"{tmp_path}/landing", f"{tmp_path}/out"])
    assert_matches_sql(
        InlinkBursts(spark, f"{tmp_path}/out").result(),
        awkward_dir,
        updates_sql.INLINK_BURSTS,
    )
