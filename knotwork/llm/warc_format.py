"""Build, parse, read and write WARC records (ISO 28500) as binary columns.

A record consists of a head, a payload and a terminating blank line. The head is the WARC header block plus the HTTP
header block that follows it, if any.
"""

import gzip
import io
import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    call_function,
    concat,
    concat_ws,
    get,
    least,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    substring,
    substring_index,
    when,
)

from knotwork.functions.shipping import register_module_by_value

register_module_by_value(__name__)

LINE_END = "\r\n"
BLOCK_END = LINE_END * 2

_GZIP_MAGIC = b"\x1f\x8b"
_BATCH_BYTES = 16 * 2**20


def build_header_block(first_line: str, fields: dict[str, Column | str]) -> Column:
    """Build a WARC or HTTP header block, including its terminating blank line. Null fields are omitted."""
    lines = (
        concat(lit(f"{name}: "), lit(value).cast("string"))
        for name, value in fields.items()
    )
    return concat(concat_ws(LINE_END, lit(first_line), *lines), lit(BLOCK_END))


def extract_warc_header(record: Column) -> Column:
    """Return the WARC header block of a record or head as a string."""
    return substring_index(record.cast("string"), BLOCK_END, 1)


def extract_header_field(header: Column, name: str) -> Column:
    """Return the value of header field `name` (case-insensitive), or null if it is absent."""
    return get(regexp_extract_all(header, lit(rf"(?i)\r\n{name}:[ \t]*([^\r\n]*)")), 0)


def join_record(head: Column, payload: Column) -> Column:
    """Concatenate the head, payload and terminator into a complete binary record."""
    return concat(head, payload, lit(BLOCK_END.encode()))


def split_record(record: Column) -> tuple[Column, Column]:
    """Split a record into its head and payload. Inverse of `join_record`."""
    is_http = lower(
        extract_header_field(extract_warc_header(record), "Content-Type")
    ).startswith("application/http")
    num_header_blocks = when(is_http, 2).otherwise(1)
    headers = call_function(
        "substring_index", record.cast("string"), lit(BLOCK_END), num_header_blocks
    )
    payload_end = octet_length(record) - len(BLOCK_END)
    head_end = least(octet_length(headers) + len(BLOCK_END), payload_end)
    return substring(record, 1, head_end), substring(
        record, head_end + 1, payload_end - head_end
    )


def write_warc_files(
    records: DataFrame, output_dir: str, compression: str = "none"
) -> None:
    """Write the `record` column to a new directory as one WARC file per partition, uncompressed or with `gzip`."""
    unterminated = substring("record", 1, octet_length("record") - len(BLOCK_END))
    records.select(unterminated.cast("string")).write.text(
        output_dir, compression=compression, lineSep=BLOCK_END
    )


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files under `path` into a `record` column. A malformed record fails the job.

    Each file is read by a single task and is limited to 2 GB, twice the conventional WARC file size.
    """
    return (
        spark.read.format("binaryFile")
        .load(path)
        .select("path", "content")
        .mapInArrow(_parse_warc_batches, "record binary")
    )


def _parse_warc_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records, buffered_bytes = [], 0
    for path, content in (file for batch in batches for file in zip(*batch.columns)):
        stream = io.BufferedReader(pa.BufferReader(content.as_buffer()))
        for record in _iter_records(
            gzip.open(stream) if stream.peek(2).startswith(_GZIP_MAGIC) else stream,
            str(path),
        ):
            records.append(record)
            buffered_bytes += len(record)
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.record_batch({"record": records})
                records, buffered_bytes = [], 0
    if records:
        yield pa.record_batch({"record": records})


def _iter_records(stream: BinaryIO, path: str) -> Iterator[bytes]:
    while header := stream.readline():
        if not header.startswith(b"WARC/"):
            raise ValueError(f"{path}: expected a WARC record, found {header[:40]!r}")
        while not header.endswith(BLOCK_END.encode()) and (line := stream.readline()):
            header += line
        length_match = re.search(rb"(?i)\r\nContent-Length:[ \t]*(\d+)", header)
        length = int(length_match[1]) + len(BLOCK_END) if length_match else 0
        block = stream.read(length)
        if len(block) < length or not block.endswith(BLOCK_END.encode()):
            raise ValueError(
                f"{path}: a WARC record does not have the length that it declares"
            )
        yield header + block
