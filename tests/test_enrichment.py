import json
import shutil
from collections import Counter
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest

from knotwork.operators.validation import (
    KEY_CHECKS,
    InvalidDataError,
    check_graph_tables,
)
from knotwork.queries import enrichment, enrichment_sql
from knotwork.sources.tables import read_tables
from tests.support import brute_force
from tests.support.compare import assert_matches_sql, assert_rows_equal
from tests.support.datasets import read_records


def by_importance(record: dict) -> tuple:
    return -round(record["pagerank"], 6), record["id"]


@pytest.fixture(scope="module")
def reports(run_queries, any_dir):
    return run_queries(
        any_dir,
        enrichment.community_summary,
        enrichment.quality_check_top10,
        enrichment.community_size_histogram,
        enrichment.validate_deliverables,
        enrichment.publish_run,
    )


def test_every_vertex_has_pagerank_and_community(finished_job, any_dir):
    enriched = finished_job.read_enriched()
    assert_matches_sql(
        enriched.drop("community_id"), any_dir, enrichment_sql.SCORED_VERTICES
    )
    membership = dict(
        enriched.filter("community_id != -1").select("id", "community_id").collect()
    )
    brute_force.assert_valid_communities(
        brute_force.read_edge_pairs(any_dir), membership
    )


def test_top_vertices_are_written_to_single_file_by_descending_pagerank(finished_job):
    assert Path(finished_job.output_dir, "pagerank_top100.jsonl").is_file()
    top_records = sorted(read_records(finished_job.scored_path), key=by_importance)[
        :100
    ]
    assert read_records(finished_job.top_path) == top_records


def test_summary_lists_communities_by_descending_size_with_top_member_names(
    finished_job, reports
):
    names_by_community = {}
    for record in sorted(read_records(finished_job.enriched_path), key=by_importance):
        names_by_community.setdefault(record["community_id"], []).append(record["name"])
    expected = [
        {
            "community_id": label,
            "size": len(names),
            "top_members": [name for name in names if name is not None][:5],
        }
        for label, names in sorted(
            names_by_community.items(), key=lambda item: (-len(item[1]), item[0])
        )
    ]
    assert read_records(finished_job.summary_path) == expected
    assert_rows_equal(
        reports[enrichment.community_summary], [record.values() for record in expected]
    )


def test_quality_check_returns_top_ten_by_pagerank(finished_job, reports):
    top_records = sorted(read_records(finished_job.enriched_path), key=by_importance)[
        :10
    ]
    expected = [
        (
            rank,
            row["id"],
            row["name"],
            row["pagerank"],
            f"{row['pagerank']:.4f}",
            row["community_id"],
        )
        for rank, row in enumerate(top_records, 1)
    ]
    assert_rows_equal(reports[enrichment.quality_check_top10], expected)


def test_community_size_histogram_matches_numpy(finished_job, reports):
    sizes = [record["size"] for record in read_records(finished_job.summary_path)]
    actual = sorted(
        reports[enrichment.community_size_histogram], key=lambda row: row.bin
    )
    assert [row.num_communities for row in actual] == np.histogram(sizes, 50)[
        0
    ].tolist()
    assert [row.num_vertices for row in actual] == np.histogram(
        sizes, 50, weights=sizes
    )[0].tolist()


def test_valid_deliverables_pass_validation(finished_job, any_dir, reports):
    num_vertices = len(brute_force.read_vertex_ids(any_dir))
    sizes = Counter(
        record["community_id"] for record in read_records(finished_job.enriched_path)
    )
    expected = (
        num_vertices,
        num_vertices,
        num_vertices,
        min(num_vertices, 100),
        0,
        0,
        sizes[-1],
        len(sizes),
        len(sizes) > 10,
    )
    assert_rows_equal(reports[enrichment.validate_deliverables], [expected])


def test_publish_run_reports_output_and_duration_per_step(finished_job, reports):
    sizes = Counter(
        record["community_id"] for record in read_records(finished_job.enriched_path)
    )
    num_vertices = sizes.total()
    num_top = min(sizes.total(), 100)
    expected = [
        ("pagerank", "vertices_with_pagerank", num_vertices, num_vertices),
        ("top", "pagerank_top100.jsonl", num_top, num_top),
        ("louvain", None, len(sizes.keys() - {-1}), num_vertices - sizes[-1]),
        ("enrich", "vertices_enriched.jsonl", num_vertices, num_vertices),
        ("summary", "community_summary.jsonl", len(sizes), num_vertices),
    ]
    assert_rows_equal(
        [row[:4] for row in reports[enrichment.publish_run] if row.seconds > 0],
        expected,
    )


def test_validation_detects_corrupt_deliverables(finished_job, tmp_path):
    job = replace(
        finished_job,
        output_dir=shutil.copytree(finished_job.output_dir, f"{tmp_path}/copy"),
    )
    first_record, *other_records = read_records(job.enriched_path)

    def replace_first_record(*records):
        for part_file in Path(job.enriched_path).glob("*.json"):
            part_file.unlink()
        Path(job.enriched_path, "damaged.json").write_text(
            "\n".join(map(json.dumps, [*records, *other_records]))
        )

    replace_first_record({**first_record, "pagerank": -1.0, "community_id": -2})
    assert tuple(
        job.check_deliverables().select("bad_scores", "bad_communities").first()
    ) == (1, 1)
    replace_first_record({**first_record, "community_id": 1.5})
    with pytest.raises(InvalidDataError, match="community_id is double"):
        job.check_deliverables()
    replace_first_record()
    with pytest.raises(InvalidDataError, match="enriched rows"):
        job.check_deliverables()


def test_step_errors_list_missing_or_incomplete_outputs(spark, awkward_dir, tmp_path):
    job = enrichment.create_parquet_job(spark, awkward_dir, str(tmp_path))
    Path(job.scored_path).mkdir()
    Path(job.scored_path, "part-00000.json").write_text('{"id": "a", "pagerank": 1.0}')
    with pytest.raises(FileNotFoundError, match="vertices_with_pagerank"):
        job.detect_communities()
    with pytest.raises(
        FileNotFoundError, match="vertices_enriched.*pagerank_top.*community_summary"
    ):
        job.check_deliverables()


def test_strict_mode_rejects_key_violations(spark, awkward_dir, tmp_path):
    with pytest.raises(
        InvalidDataError, match="null_id: 1, repeated_id: 3, null_end: 2, dangling: 6"
    ):
        replace(
            enrichment.create_parquet_job(spark, awkward_dir, str(tmp_path)),
            strict=True,
        ).run()


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_key_violations_are_counted_during_graph_load(
    spark, scrambled_dir, settings, tmp_path, broadcast_limit
):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    checks = check_graph_tables(
        *read_tables(spark, scrambled_dir, "vertices", "edges")
    ).collect()
    expected = {
        row.check_name: row.violations for row in checks if row.check_name in KEY_CHECKS
    }
    assert all(expected.values())
    assert (
        enrichment.create_json_lines_job(
            spark, scrambled_dir, str(tmp_path)
        ).check_input()
        == expected
    )


def test_restart_after_scoring_matches_uninterrupted_run(spark, awkward_dir):
    expected = (
        enrichment.enrich_graph(spark, awkward_dir)
        .drop("name", "type")
        .selectExpr("*", "community_id >= 0")
    )
    assert sorted(enrichment.community_step(spark, awkward_dir).collect()) == sorted(
        expected.collect()
    )
