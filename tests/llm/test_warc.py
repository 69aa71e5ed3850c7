import gzip
import random
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import substring

from knotwork.llm import queries, queries_sql, warc_archive
from knotwork.llm.warc_archive import WarcArchive
from knotwork.llm.warc_format import read_warc_files, write_warc_files
from knotwork.sources.tables import literal_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_matches_sql,
    with_conflicting_columns,
    write_table,
)

# Synthetic pages, some with URLs and payloads that deliberately mimic WARC syntax.
PAGES = [
    *((n, f"http://a.test/{n}", "é" * 500) for n in (1, 3, 3, 2, None)),
    *((n, None, "x" * 999) for n in (4, 5)),
    *((None, "", "y" * 1000) for _ in range(2)),
    (
        6,
        "http://a.test/\r\nWARC-Type: revisit\r\n\r\n",
        "\r\n\r\nWARC/1.1\r\nPage-ID: 7\r\n\r\n",
    ),
    (8, "http://a.test/ü", "long " * 1_000_000),
    *((page_id, "http://a.test/", html) for page_id, html in EDGE_CASE_ROWS),
]


def create_pages_df(spark, rows):
    return literal_table(spark, rows, "page_id bigint, url string, html string")


def record(content_type: bytes, block: bytes) -> bytes:
    header = (
        b"WARC/1.0\r\ncontent-type:  %s\r\nX-Odd: \xff\xfe\r\nCONTENT-LENGTH: %d"
        % (content_type, len(block))
    )
    return header + b"\r\n\r\n" + block + b"\r\n\r\n"


def collect_sorted_records(df) -> list[bytes]:
    return sorted(row.record for row in df.collect())


def test_archived_pages_match_sql(spark, data_dir):
    assert_matches_sql(
        queries.archived_pages(spark, data_dir),
        data_dir,
        "pages",
        queries_sql.ARCHIVED_PAGES,
    )


@pytest.mark.parametrize("rows", [PAGES, []], ids=["odd pages", "no pages"])
def test_revisit_records_match_sql_for_edge_case_pages(spark, tmp_path, rows):
    input_dir = write_table(create_pages_df(spark, rows), tmp_path, "pages")
    assert_matches_sql(
        queries.archived_pages(spark, input_dir),
        input_dir,
        "pages",
        queries_sql.ARCHIVED_PAGES,
    )


def test_external_records_round_trip_exactly_with_deduplicated_payloads(
    spark, tmp_path
):
    payload = random.Random(1).randbytes(5000)
    http_content_type = b"application/http; msgtype=response"
    records = [
        record(
            http_content_type, b"HTTP/1.1 200 OK\r\nETag: %d\r\n\r\n%s" % (n, payload)
        )
        for n in (1, 2, 2)
    ]
    records += [
        record(b"image/png", payload),
        record(http_content_type, b"HTTP/1.1 204 cut short"),
        record(b"text/plain", b""),
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.warc").write_bytes(b"".join(records[:2]))
    (tmp_path / "in" / "b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records[2:]))
    )
    archive = WarcArchive(spark, f"{tmp_path}/archive")
    archive.write_records(read_warc_files(spark, f"{tmp_path}/in"))
    assert collect_sorted_records(archive.records()) == sorted(records)
    assert sorted(row.payload for row in archive.payloads().collect()) == [b"", payload]


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_archived_pages_export_as_well_formed_files(spark, tmp_path, compression):
    archive = WarcArchive(spark, f"{tmp_path}/archive")
    pages_df = create_pages_df(spark, PAGES)
    archive.write_pages(
        with_conflicting_columns(pages_df, "payload", "address"),
        captured=datetime(2020, 1, 2, tzinfo=UTC),
    )
    write_warc_files(archive.records(), f"{tmp_path}/files", compression)
    exported = collect_sorted_records(read_warc_files(spark, f"{tmp_path}/files"))
    assert exported == collect_sorted_records(archive.records()) and len(
        set(exported)
    ) == len(PAGES)
    assert all(
        b"\r\nWARC-Date: 2020-01-02T00:00:00Z\r\n" in exported_record
        for exported_record in exported
    )


def test_corrupted_payload_raises(spark, tmp_path):
    archive = WarcArchive(spark, str(tmp_path))
    archive.write_pages(create_pages_df(spark, PAGES[:1]))
    for part_file in (tmp_path / "payloads").glob("part-*"):
        table = pq.read_table(part_file)
        pq.write_table(
            table.set_column(
                1, "payload", pa.array([b"altered"] * len(table), pa.binary())
            ),
            part_file,
        )
        part_file.with_name(f".{part_file.name}.crc").unlink()
    with pytest.raises(Exception, match="no intact payload"):
        archive.records().collect()


def test_digest_collision_raises(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        warc_archive, "_address", lambda payload: substring(payload, 1, 1)
    )
    with pytest.raises(Exception, match="share the digest"):
        WarcArchive(spark, str(tmp_path)).write_pages(
            create_pages_df(spark, [(1, None, "ab"), (2, None, "ac")])
        )


def test_truncated_file_raises(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        record(b"text/plain", b"cut short on purpose")[:-9]
    )
    with pytest.raises(Exception, match="length that it declares"):
        read_warc_files(spark, str(tmp_path)).collect()
