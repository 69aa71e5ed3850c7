"""Tests for building a graph from triples. All rows are synthetic, and some are intentionally incomplete."""

import pytest

from knotwork.operators.triples import name_assignments, resolve_triples, vertices_of
from knotwork.operators.validation import InvalidDataError, with_endpoint_flags
from knotwork.plans import ingestion
from knotwork.queries.ingestion import build_graph_from_triples
from knotwork.sources import files
from tests.support.compare import assert_rows_equal
from tests.support.datasets import read_records, sha, table, write_tables


@pytest.fixture(scope="module")
def triples_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("triples"),
        seed_triples=[
            ("Ada", "knows", "Bo", "seed"),
            (" A. ", "knows ", "Bo", "seed"),
            (None, "is", "Cy", "seed"),
        ]
        * 2,
        extracted_triples=[
            (1, "Bo", "is", "Bo", None),
            (1, "Cy", " ", "Bo", "extracted"),
        ],
        entity_lookup=[
            ("1", "Ada", "A."),
            ("2", "Alf", "A."),
            ("3", None, "Bo"),
            ("4", "Di", None),
        ]
        * 2,
    )


def test_build_graph_handles_nulls_duplicates_and_aliases_in_all_outputs(
    spark, triples_dir, tmp_path
):
    def read_output(name):
        return [tuple(record.values()) for record in read_records(tmp_path / name)]

    ada, bo = sha("Ada"), sha("Bo")
    named_edges = build_graph_from_triples(spark, triples_dir, str(tmp_path))
    assert_rows_equal(
        named_edges,
        [
            (ada, bo, "knows", "seed", "Ada", "Bo", 4),
            (bo, bo, "is", None, "Bo", "Bo", 1),
        ],
    )
    assert_rows_equal(
        read_output("edges"), [(ada, bo, "knows", "seed", 4), (bo, bo, "is", None, 1)]
    )
    assert_rows_equal(
        read_output("vertices"), [(ada, "Ada", "entity"), (bo, "Bo", "entity")]
    )
    assert_rows_equal(
        read_output("entity_lookup"),
        [(ada, "Ada", "Ada"), (ada, "Ada", "A."), (bo, "Bo", "Bo")],
    )
    missing_subject = [(None, None, "is", "Cy", "seed", "missing subject")] * 2
    assert_rows_equal(
        read_output("quarantine"),
        [*missing_subject, (1, "Cy", " ", "Bo", "extracted", "missing predicate")],
    )


def test_build_graph_reads_written_edges_once(
    spark, triples_dir, tmp_path, monkeypatch, count_reads
):
    read_counts = {}
    original_read = files.read_json_lines

    def read_and_count(session, path, schema):
        df, read_counts[path] = count_reads(original_read(session, path, schema))
        return df

    monkeypatch.setattr(files, "read_json_lines", read_and_count)
    edges = build_graph_from_triples(spark, triples_dir, str(tmp_path)).collect()
    assert read_counts[f"{tmp_path}/edges"].value == len(edges) == 2


def test_name_resolution_and_assignment_do_not_shuffle_ids(spark, shuffled_bytes):
    num_triples, id_bytes = 20_000, len(sha(""))
    endpoints = spark.range(num_triples).selectExpr(
        "'s' || id AS subject", "'o' || id AS object"
    )
    triples = endpoints.selectExpr("*", "'knows' AS predicate", "'seed' AS source")
    assignments = name_assignments(
        resolve_triples(triples, table(spark, "entity_lookup", [("1", "Ada", "s1")]))
    )
    assert shuffled_bytes(assignments.collect) < 2 * id_bytes * num_triples


def test_build_graph_fails_fast_on_dangling_edges(spark, triples_dir, monkeypatch):
    monkeypatch.setattr(
        ingestion, "vertices_of", lambda df: vertices_of(df).filter("name != 'Ada'")
    )
    with pytest.raises(InvalidDataError, match="^1 edges written"):
        build_graph_from_triples(spark, triples_dir)


def test_joining_endpoint_names_does_not_drop_or_duplicate_edges(spark):
    vertices = table(
        spark,
        "vertices",
        [("a", "Ada", None), ("a", "Alf", None), ("b", None, None), (None, "Cy", None)],
    )
    edges = table(
        spark, "edges", [("a", dst, None, None) for dst in ("b", "unknown", None)]
    )
    flagged = with_endpoint_flags(edges, vertices, ["name"]).select(
        "dst", "src_name", "dst_name", "dangling"
    )
    assert_rows_equal(
        flagged,
        [
            ("b", "Ada", None, False),
            ("unknown", "Ada", None, True),
            (None, "Ada", None, True),
        ],
    )
