import json
import random
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col

from knotwork import schemas
from knotwork.functions.json_objects import (
    infer_field_types,
    is_json_object,
    extract_fields,
    extract_object_shape,
)
from knotwork.operators.validation import InvalidDataError
from knotwork.plans import ingestion
from knotwork.queries.ingestion import load_edge_files, load_vertex_files
from knotwork.queries.updates import stream_vertex_upsert
from knotwork.sources import files, staging
from knotwork.sources.graph_files import load_graph
from knotwork.sources.line_files import read_numbered_lines
from knotwork.sources.tables import literal_table, read_table
from tests.support.compare import assert_rows_equal, sql_rows
from tests.support.datasets import read_records, table, write_tables

# Synthetic JSON lines, many of them intentionally malformed.
EDGE_CASE_JSON_LINES = [
    "{}",
    '\t{"id": "a"} \r',
    '{"id": "first", "id": "last"}',
    '{"id": "first", "id": null}',
    '{"i\\u0064": "\\ud83d\\ude00 \\"q\\" \\\\"}',
    '{"id": 12, "Id": "s", "": true, "n": {"id": "x", "id": "y"}, "l": ["s", 1.5]}',
    '{"id": "a"} trailing',
    '{"id": "a"},{"id": "b"}',
    '{"id": "a"}]}',
    '{}],"items":[{},{"id": "forged"}',
    '{"id": "a",}',
    '{"id": NaN}',
    '{"id": 007}',
    '{"id": "a\tb"}',
    '{"id": "x\\q, "b": "y"}',
    '{id: "a"}',
    '{"id": "a"} // note',
    '[{"id": "a"}]',
    '"id"',
    '""',
    "",
]


def parse_strict_json(line: str) -> dict | None:
    try:
        value = json.loads(line, parse_constant=int)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def test_json_parsing_matches_stdlib_on_edge_cases_and_fuzzed_lines(spark):
    rng = random.Random(7)
    lines = list(EDGE_CASE_JSON_LINES)
    for line in rng.choices(EDGE_CASE_JSON_LINES[:6], k=4000):
        offset = rng.randrange(len(line))
        lines.append(
            line[:offset]
            + rng.choice(["", *'{}[]",:\\ 0x'])
            + line[offset + rng.randrange(3) :]
        )
    text = col("line")
    parsed_cols = (
        is_json_object(text),
        extract_fields(text, ["id"])["id"],
        infer_field_types(extract_object_shape(text)),
    )
    lines_df = literal_table(spark, [(line,) for line in set(lines)], "line string")
    for line, is_valid, actual_id, field_types in lines_df.select(
        text, *parsed_cols
    ).collect():
        expected = parse_strict_json(line)
        assert is_valid is (expected is not None), line
        if expected is not None:
            type_names = {str: "string", type(None): "null"}
            assert dict(field_types) == {
                key: type_names.get(type(value), "other")
                for key, value in expected.items()
            }, line
            expected_id = expected.get("id")
            if isinstance(expected_id, str):
                # An unpaired surrogate cannot be encoded as UTF-8 and is stored as a question mark.
                expected_id = expected_id.encode(errors="replace").decode()
            assert (
                actual_id if type(expected_id) in type_names else json.loads(actual_id)
            ) == expected_id, line


@pytest.mark.parametrize(
    "publish", [files.publish_csv, files.publish_json_lines, files.publish_parquet]
)
def test_publish_round_trips_text_and_overwrites_existing_output(
    spark, tmp_path, publish
):
    rng, tokens = random.Random(8), [*' ,"\\\n\r\t#\0é😀\u2028', "\r\n", "null", "\\N"]
    texts = [
        None,
        "",
        '""',
        *tokens,
        *("".join(rng.choices(tokens, k=rng.randrange(1, 6))) for _ in range(500)),
    ]
    rows = [*zip(texts, texts[::-1]), (None, None), ("", "")]
    publish(
        literal_table(spark, [("stale", "row")], "a string, b string"), str(tmp_path)
    )
    assert_rows_equal(
        publish(literal_table(spark, rows, "a string, b string"), str(tmp_path)), rows
    )


def test_load_graph_skips_blank_lines_and_fails_on_malformed_json(spark, tmp_path):
    (tmp_path / "vertices.jsonl").write_text(
        '{"id": "a", "name": "\\u00e9"}\n\n  \n{"id": "b"}\n'
    )
    (tmp_path / "edges.jsonl").write_text(
        '{"src": "a", "dst": "b"}\n{broken on purpose\n'
    )
    graph = load_graph(spark, f"{tmp_path}/vertices.jsonl", f"{tmp_path}/edges.jsonl")
    assert_rows_equal(
        graph.vertices.select(*schemas.VERTEX_COLUMNS),
        [("a", "é", None), ("b", None, None)],
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        graph.edges.collect()


def test_invalid_lines_are_quarantined_or_raise_in_strict_mode(spark, tmp_path):
    (tmp_path / "vertices").mkdir()
    (tmp_path / "vertices" / "a.json").write_text(
        '{"id": "a"}\r\n\n{broken on purpose\n{"name": "keyless"}\n'
    )
    assert_rows_equal(
        ingestion.load_vertices(spark, str(tmp_path), f"{tmp_path}/out"),
        [("a", None, None, 1)],
    )
    assert sorted(
        read_records(tmp_path / "out" / "quarantine" / "vertices"), key=str
    ) == [
        {
            "file_name": "a.json",
            "line_no": 3,
            "line_text": "{broken on purpose",
            "reason": "malformed",
        },
        {
            "file_name": "a.json",
            "line_no": 4,
            "line_text": '{"name": "keyless"}',
            "reason": "keyless",
        },
    ]
    with pytest.raises(InvalidDataError, match="2 lines"):
        ingestion.load_vertices(spark, str(tmp_path), f"{tmp_path}/strict", strict=True)


def test_json_numbers_preserve_original_text(spark, tmp_path):
    numbers = [
        "1.10",
        "1e999",
        "-0.0E+0",
        "12345678.5",
        "0.12345678901234567891",
        "0.12345678901234567892",
    ]
    nested_json = '{"a":[1.50,"2.50 \\" 3.0"]}'
    lines = [
        ("vertices", f'{{"id": {number}, "name": {nested_json}, "type": "7.70"}}')
        for number in numbers
    ]
    lines += [("edges", f'{{"src":{number},"dst":1.10}}') for number in numbers]
    input_dir = write_tables(
        tmp_path,
        graph_lines=[
            (n, kind, "a.json", n, line) for n, (kind, line) in enumerate(lines)
        ],
    )
    for query in (load_vertex_files, stream_vertex_upsert):
        assert_rows_equal(
            query(spark, input_dir),
            [(number, nested_json, "7.70", 1) for number in numbers],
        )
    assert_rows_equal(
        load_edge_files(spark, input_dir).select("src", "dst"),
        [(number, "1.10") for number in numbers],
    )


def test_quarantine_records_source_file_and_line_number(
    spark, data_dir, tmp_path, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    load_vertex_files(spark, data_dir, str(tmp_path))
    quarantined = {
        tuple(record.values())[:3]
        for record in read_records(tmp_path / "quarantine" / "vertices")
    }
    assert quarantined and quarantined <= set(
        sql_rows(data_dir, "SELECT file_name, line_no, line_text FROM graph_lines")
    )


def test_line_numbers_are_correct_across_input_splits(spark, tmp_path, settings):
    for name in "ab":
        (tmp_path / name).write_text(
            "".join(f"{name}{line_no}\n" for line_no in range(1, 1001))
        )
    settings({"spark.sql.files.maxPartitionBytes": "1000"})
    assert (
        read_numbered_lines(spark, str(tmp_path))
        .filter("line_text = file_name || line_no")
        .count()
        == 2000
    )


def test_merged_files_are_written_in_order(spark, tmp_path, settings):
    rows = [
        (folder, f"part-{n // 100}.json", n % 100 + 1, f" {n} ")
        for folder in "xy"
        for n in range(1000)
    ]
    lines_df = table(
        spark,
        "graph_lines",
        [(0, *row) for row in random.Random(9).sample(rows, len(rows))],
    )
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    ingestion.merge_folders(lines_df, str(tmp_path))
    for folder in "xy":
        part_files = sorted((tmp_path / f"folder={folder}").glob("part-*"))
        assert len(part_files) > 1
        assert "".join(path.read_text() for path in part_files) == "".join(
            f"{n}\n" for n in range(1000)
        )


def test_merging_a_folder_without_json_files_fails(spark, awkward_dir, tmp_path):
    with pytest.raises(FileNotFoundError, match="other"):
        ingestion.merge_folders(
            read_table(spark, awkward_dir, "graph_lines"),
            str(tmp_path),
            ["edges", "other"],
        )


def test_temporary_stages_are_deleted_unless_retained(spark):
    with staging.temporary_stages() as retain:
        temp_df = staging.stage(spark.range(1))
        retained_df = retain(staging.stage(spark.range(2)))
    assert not Path(urlparse(temp_df.inputFiles()[0]).path).exists()
    assert (
        retained_df.count() == 2
        and urlparse(staging.get_checkpoint_dir(spark)).path
        in retained_df.inputFiles()[0]
    )


def test_discard_only_deletes_stages_in_current_scope(spark):
    outer_df = staging.stage(spark.range(2))
    with staging.temporary_stages():
        inner_df = staging.stage(spark.range(1))
        staging.discard(inner_df)
        staging.discard(outer_df)
        assert not Path(urlparse(inner_df.inputFiles()[0]).path).exists()
    assert outer_df.count() == 2


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert staging.get_checkpoint_dir(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        staging.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
