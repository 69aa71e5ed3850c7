import shutil

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from knotwork.operators.validation import InvalidDataError
from knotwork.plans.updates import CdcEdgeStore, EdgeStore, VertexStore
from knotwork.queries import updates
from knotwork.sources.merge_table import MergeTable
from knotwork.sources.tables import literal_table, read_tables
from knotwork.streaming.feed_monitors import FeedHealth, InlinkBursts
from knotwork.streaming.graph_state import LiveDegrees, VertexUpsert
from tests.support.compare import assert_rows_equal
from tests.support.datasets import timestamp_at, read_records, table, write_tables

COUNTS = "key string, n bigint"


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("n").alias("n"))


def make_change_event(
    change_id: int, minute: float, op: str = "add", src: str = "a"
) -> tuple:
    return (
        change_id,
        timestamp_at(minute),
        timestamp_at(minute),
        op,
        src,
        "hub",
        "related_to",
        "extracted",
    )


def ingest_changes(job, rows) -> None:
    landing_dir = f"{job.path}/landing"
    table(job.spark, job.source_table, rows).coalesce(1).write.parquet(
        landing_dir, mode="append"
    )
    job.catch_up(landing_dir)


def test_merge_aggregates_across_directories_and_ignores_duplicate_versions(
    spark, tmp_path
):
    counts = MergeTable(spark, str(tmp_path), COUNTS, add_up, max_folders=2)
    assert counts.read().isEmpty()
    for version in (0, 1, 1, 2, 0, 3):
        counts.merge(
            literal_table(spark, [("all", 1), (f"v{version}", 1)], COUNTS), version
        )
    assert_rows_equal(
        counts.read(), [("all", 4), ("v0", 1), ("v1", 1), ("v2", 1), ("v3", 1)]
    )
    assert_rows_equal(
        add_up(counts.unfolded(before=2)), [("all", 2), ("v0", 1), ("v1", 1)]
    )


def test_merge_and_read_returns_only_current_batch_despite_replay_or_compaction(
    spark, tmp_path
):
    counts = MergeTable(spark, str(tmp_path), COUNTS, add_up, max_folders=2)
    for version in (0, 1, 1, 2, 2):
        batch = literal_table(
            spark, [("all", 1), ("all", 1), (f"v{version}", 1)], COUNTS
        )
        assert_rows_equal(
            counts.merge_and_read(batch, version), [("all", 2), (f"v{version}", 1)]
        )


def test_small_merges_do_not_rewrite_base_files(spark, tmp_path):
    counts = MergeTable(spark, str(tmp_path), COUNTS, add_up, max_folders=3)
    counts.merge(spark.range(20_000).selectExpr("string(id) AS key", "1L AS n"))
    base_files = set(counts.read().inputFiles())
    for _ in range(6):
        counts.merge(literal_table(spark, [("0", 1)], COUNTS))
    files = set(counts.read().inputFiles())
    assert base_files < files and len({file.rpartition("/")[0] for file in files}) <= 3
    assert_rows_equal(counts.read().filter("n > 1"), [("0", 7)])


def test_incomplete_merge_leaves_table_readable_and_can_be_retried(spark, tmp_path):
    counts = MergeTable(spark, str(tmp_path), COUNTS, add_up)
    batch = literal_table(spark, [("a", 1)], COUNTS)
    counts.merge(batch)
    counts.merge(batch)
    max(tmp_path.glob("*/_SUCCESS")).unlink()
    assert_rows_equal(counts.read(), [("a", 1)])
    counts.merge(batch)
    assert_rows_equal(counts.read(), [("a", 2)])


def test_read_fails_on_missing_version_directory(spark, tmp_path):
    counts = MergeTable(spark, str(tmp_path), COUNTS, add_up)
    for version in (1, 4):
        counts.merge(literal_table(spark, [("a", 1)], COUNTS), version)
    assert_rows_equal(counts.read(), [("a", 2)])
    shutil.rmtree(min(tmp_path.iterdir()))
    with pytest.raises(FileNotFoundError, match="versions 0 to 1"):
        counts.read()


def test_cleanup_retains_replay_data_and_previous_run_output(spark, tmp_path):
    previous_writer, counts = (
        MergeTable(spark, str(tmp_path), COUNTS, add_up, max_folders=1)
        for _ in range(2)
    )
    for writer in (previous_writer, counts, counts, counts, counts):
        writer.merge(literal_table(spark, [("a", 1)], COUNTS))
    counts.clean_up()
    assert (
        counts.superseded_folders() == [str(min(tmp_path.iterdir()))]
        and len(list(tmp_path.iterdir())) == 3
    )
    assert_rows_equal(counts.read(), [("a", 5)])
    assert_rows_equal(counts.unfolded(before=4), [("a", 4)])


def test_point_lookup_scans_small_fraction_of_table(spark, tmp_path):
    counts = MergeTable(spark, str(tmp_path), COUNTS, add_up, key="key")
    counts.merge(spark.range(1_000_000).selectExpr("string(id) AS key", "id AS n"))
    actual = counts.look_up(literal_table(spark, [("4711",)], "key string"))
    assert ("4711", 4711) in actual.collect()
    scan = actual._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() <= 50_000


def test_vertex_upsert_is_idempotent(spark, tmp_path):
    store = VertexStore(spark, str(tmp_path))
    store.upsert(
        table(spark, "vertices", [("a", "Stored", "place"), ("b", None, None)]), batch=0
    )
    for _ in range(2):
        store.upsert(
            table(spark, "vertices", [(key, "New", "entity") for key in "abc"]), batch=1
        )
        expected = [
            ("a", "Stored", "place", "kept"),
            ("b", "New", None, "updated"),
            ("c", "New", "entity", "inserted"),
        ]
        assert_rows_equal(store.read(batch=1), expected)


def test_edge_upsert_is_idempotent(spark, tmp_path):
    store, (old_edge, shared_edge, new_edge) = EdgeStore(spark, str(tmp_path)), [
        ("a", dst, None, "seed") for dst in "xyz"
    ]
    store.upsert(table(spark, "edges", [old_edge, shared_edge, shared_edge]), batch=0)
    for _ in range(2):
        store.upsert(table(spark, "edges", [shared_edge, new_edge]), batch=1)
        assert_rows_equal(
            store.read(batch=1),
            [(*old_edge, "kept"), (*shared_edge, "confirmed"), (*new_edge, "inserted")],
        )


def test_applying_cdc_feed_is_idempotent(spark, awkward_dir, tmp_path):
    edges, changes = read_tables(spark, awkward_dir, "edges", "edge_changes")
    store = CdcEdgeStore(spark, str(tmp_path))
    store.load(edges)
    store.apply(changes)
    first_result = store.read().collect()
    store.apply(changes)
    assert_rows_equal(store.read(), first_result)
    assert [
        len(read_records(tmp_path / "quarantine" / f"version={version}"))
        for version in (0, 1)
    ] == [2, 1]


def test_live_degrees_reads_initial_edges_and_each_batch_once(
    spark, tmp_path, count_reads
):
    edges, edge_reads = count_reads(
        table(
            spark, "edges", [(src, "hub", "related_to", "extracted") for src in "aab"]
        )
    )
    batch, batch_reads = count_reads(
        table(
            spark,
            "edge_changes",
            [make_change_event(1, 1, "remove"), make_change_event(2, 2, src="c")],
        )
    )
    job = LiveDegrees(spark, str(tmp_path), edges)
    job.process(batch, version=1)
    assert_rows_equal(job.result(), [("b", 0, 1), ("c", 0, 1), ("hub", 2, 0)])
    assert (edge_reads.value, batch_reads.value) == (3, 2)


def test_live_degrees_counts_distinct_edges_with_nulls_and_duplicates(spark, tmp_path):
    self_loop = ("a", "a", None, None)
    null_relation = ("a", "", None, "x")
    null_source = ("a", "", "x", None)
    null_endpoints = [(None, "a", "x", "x"), ("a", None, "x", "x")]
    job = LiveDegrees(
        spark,
        str(tmp_path),
        table(
            spark, "edges", [self_loop, null_relation, null_source, *null_endpoints] * 2
        ),
    )
    assert_rows_equal(job.result(), [("a", 1, 3), ("", 2, 0)])
    changes = [
        ("add", self_loop),
        ("add", null_relation),
        ("unknown", null_relation),
        *(("add", edge) for edge in null_endpoints),
    ]
    ingest_changes(
        job,
        [
            (n, timestamp_at(5), timestamp_at(5), op, *edge)
            for n, (op, edge) in enumerate(changes)
        ]
        * 2,
    )
    ingest_changes(job, [])
    ingest_changes(job, [(9, timestamp_at(1), timestamp_at(9), "add", *null_relation)])
    assert_rows_equal(job.result(), [("a", 1, 2), ("", 1, 0)])


def test_batch_replay_recovers_from_crash_between_table_writes(
    spark, tmp_path, monkeypatch
):
    def create_job():
        return LiveDegrees(
            spark,
            str(tmp_path),
            table(spark, "edges", [("a", "hub", "related_to", "extracted")]),
        )

    def crash(*_):
        raise RuntimeError("made-up crash")

    job = create_job()
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr("knotwork.operators.changes.degree_changes", crash)
        ingest_changes(
            job, [make_change_event(1, 10, "remove"), make_change_event(2, 10, src="b")]
        )
    ingest_changes(
        create_job(), [make_change_event(3, 5), make_change_event(2, 10, src="b")]
    )
    assert_rows_equal(create_job().result(), [("b", 0, 1), ("hub", 1, 0)])


def test_late_event_merges_bursts_and_redelivery_is_deduplicated(spark, tmp_path):
    ingest_changes(
        InlinkBursts(spark, str(tmp_path)),
        [
            make_change_event(1, 0),
            make_change_event(2, 9),
            make_change_event(4, 29),
            make_change_event(5, 30),
        ],
    )
    assert InlinkBursts(spark, str(tmp_path)).result().isEmpty()
    ingest_changes(
        InlinkBursts(spark, str(tmp_path)),
        [
            make_change_event(2, 9),
            make_change_event(3, 19),
            make_change_event(6, 40.01),
        ],
    )
    (burst,) = InlinkBursts(spark, str(tmp_path)).result().toArrow().to_pylist()
    assert burst == {
        "dst": "hub",
        "first_at": timestamp_at(0),
        "last_at": timestamp_at(30),
        "num_changes": 5,
    }
    assert not (tmp_path / "checkpoint" / "state").exists()


def test_feed_health_uses_utc_hours_and_counts_replayed_batch_once(
    spark, tmp_path, settings
):
    settings({"spark.sql.session.timeZone": "Asia/Kolkata"})
    job = FeedHealth(
        spark, str(tmp_path), table(spark, "vertices", [("hub", None, None)] * 2)
    )
    ingest_changes(job, [make_change_event(1, 1), make_change_event(2, 59, src="hub")])
    for commit in (tmp_path / "checkpoint" / "commits").iterdir():
        commit.unlink()
    ingest_changes(job, [make_change_event(1, 1)])
    assert [tuple(row.values()) for row in job.result().toArrow().to_pylist()] == [
        (timestamp_at(0), 2, 2, 1, 1, 0)
    ]


def test_late_arriving_file_does_not_overwrite_newer_record(spark, tmp_path):
    job = VertexUpsert(spark, str(tmp_path))
    ingest_changes(
        job, [(1, "vertices", "part-2.json", 1, '{"id": "a", "type": "newer"}')]
    )
    late_lines = ['{"id": "a", "name": "older", "type": "older"}', "{broken on purpose"]
    ingest_changes(
        job,
        [
            (n, "vertices", "part-1.json", n, line)
            for n, line in enumerate(late_lines, 2)
        ],
    )
    assert_rows_equal(job.result(), [("a", None, "newer", 2)])
    assert [
        record["reason"]
        for record in read_records(tmp_path / "quarantine" / "version=2")
    ] == ["malformed"]


def test_backfill_is_idempotent(spark, awkward_dir, tmp_path):
    first_result = updates.stream_vertex_upsert(
        spark, awkward_dir, str(tmp_path)
    ).collect()
    assert_rows_equal(
        updates.stream_vertex_upsert(spark, awkward_dir, str(tmp_path)), first_result
    )


def test_backfill_ingests_new_rows_and_rejects_changed_rows(spark, tmp_path):
    def backfill(changes, edges=()):
        input_dir = write_tables(tmp_path, edge_changes=changes, edges=edges)
        return updates.stream_live_degrees(spark, input_dir, f"{tmp_path}/out")

    assert_rows_equal(backfill([make_change_event(1, 5)]), [("a", 0, 1), ("hub", 1, 0)])
    all_changes = [make_change_event(1, 5), make_change_event(2, 0, src="b")]
    assert_rows_equal(backfill(all_changes), [("a", 0, 1), ("b", 0, 1), ("hub", 2, 0)])
    with pytest.raises(InvalidDataError, match="changed or removed"):
        backfill(all_changes[1:])
    with pytest.raises(InvalidDataError, match="edges has changed"):
        backfill(all_changes, edges=[("x", "y", None, None)])
