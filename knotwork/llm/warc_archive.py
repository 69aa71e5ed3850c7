"""A content-addressed archive of WARC records.

The archive consists of two Parquet tables. `payloads` stores deduplicated payloads keyed by SHA-256 digest. `heads`
stores each record's exact header bytes and payload digest. Joining the two restores each record byte for byte.
Digests are checked for collisions on write and verified against their payloads on read.
"""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    first,
    isnotnull,
    isnull,
    lit,
    md5,
    monotonically_increasing_id,
    nullif,
    octet_length,
    raise_error,
    regexp_replace,
    replace,
    sha1,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from knotwork.llm.columns import null_to_empty
from knotwork.llm.scratch import scratch_space
from knotwork.llm.warc_format import (
    build_header_block,
    extract_header_field,
    join_record,
    split_record,
    extract_warc_header,
)
from knotwork.operators.relational import skew_join
from knotwork.sources.staging import stage

RESPONSE, REVISIT = "response", "revisit"
HTML_CONTENT_TYPE = "text/html; charset=utf-8"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


@dataclass(frozen=True)
class WarcArchive:
    """A write-once archive in `folder`. `heads` is written last, so it never references a missing payload."""

    spark: SparkSession
    folder: str

    def write_records(self, records: DataFrame) -> None:
        """Write the non-null values of the binary `record` column, such as the output of `read_warc_files`."""
        head, payload = split_record(col("record"))
        parts = records.filter(isnotnull("record")).select(
            head.alias("head"), payload.alias("payload")
        )
        self._write(
            parts.select("head", _address("payload").alias("address")),
            parts.select("payload"),
        )

    def write_pages(
        self,
        pages: DataFrame,
        min_revisit_bytes: int = 1000,
        captured: datetime | None = None,
    ) -> None:
        """Write one record per (page_id, url, html) row, with the UTF-8 encoded HTML as its payload.

        Among pages sharing a payload of at least `min_revisit_bytes`, the one with the largest id becomes the response
        and the rest become revisit records. Null ids sort lowest, and ties (such as duplicate rows) produce exactly one
        response. Null HTML becomes an empty payload, and a null URL is recorded as `about:blank`.
        """
        pages = pages.select(
            "page_id", "url", null_to_empty("html").cast("binary").alias("payload")
        )
        with scratch_space(self.spark):
            captures = _with_original_ids(
                stage(_extract_page_metadata(pages)), min_revisit_bytes
            )
            head = _build_page_head(captured or datetime.now(UTC)).alias("head")
            self._write(
                captures.select(head, _stored_payload_address().alias("address")),
                _extract_page_payloads(pages),
            )

    def records(self) -> DataFrame:
        """Reconstruct each `record` exactly as written. A missing or corrupt payload fails the job."""
        heads = self.spark.read.schema("head binary, address binary").parquet(
            f"{self.folder}/heads"
        )
        integrity_error = raise_error(
            concat(lit("The archive has no intact payload "), F.hex("address"))
        )
        payload = when(_address("payload") == col("address"), col("payload")).otherwise(
            integrity_error
        )
        joined = skew_join(heads, self.payloads(), "address", "left")
        return joined.select(join_record(col("head"), payload).alias("record"))

    def payloads(self) -> DataFrame:
        """Read the distinct payloads with their content `address`."""
        return self.spark.read.schema("address binary, payload binary").parquet(
            f"{self.folder}/payloads"
        )

    def _write(self, heads: DataFrame, payloads: DataFrame) -> None:
        with scratch_space(self.spark):
            _deduplicate_payloads(payloads).write.parquet(f"{self.folder}/payloads")
            heads.write.parquet(f"{self.folder}/heads")


def list_captures(records: DataFrame) -> DataFrame:
    """Parse each `record` into its `page_id`, `url`, `record_type`, `payload_bytes` and SHA-1 `payload_digest`.

    Size and digest are computed from the payload, not read from the header. A revisit inherits both from the response
    it references, along with that response's page id as `refers_to`. All three are null if the response is not in
    `records`.
    """
    record, header = col("record"), col("header")
    parts = records.select(
        extract_warc_header(record).alias("header"),
        split_record(record)[1].alias("payload"),
    )
    parsed = stage(
        parts.select(
            extract_header_field(header, "WARC-Record-ID").alias("record_id"),
            extract_header_field(header, "WARC-Refers-To").alias("original_id"),
            extract_header_field(header, "Page-ID").try_cast("bigint").alias("page_id"),
            extract_header_field(header, "WARC-Target-URI").alias("url"),
            extract_header_field(header, "WARC-Type").alias("record_type"),
            octet_length("payload").cast("bigint").alias("payload_bytes"),
            sha1("payload").alias("payload_digest"),
        )
    )
    record_cols = ["page_id", "url", "record_type"]
    payload_cols = ["payload_bytes", "payload_digest"]
    is_revisit = col("record_type").eqNullSafe(REVISIT)
    originals = parsed.filter(~is_revisit).selectExpr(
        "record_id AS original_id", *payload_cols, "page_id AS refers_to"
    )
    revisits = parsed.filter(is_revisit).select("original_id", *record_cols)
    resolved = skew_join(
        revisits, originals.dropDuplicates(["original_id"]), "original_id", "left"
    ).drop("original_id")
    return resolved.unionByName(
        parsed.filter(~is_revisit).select(*record_cols, *payload_cols),
        allowMissingColumns=True,
    )


def _address(payload: str | Column) -> Column:
    return unhex(sha2(payload, 256))


def _deduplicate_payloads(payloads: DataFrame) -> DataFrame:
    """Return one (address, payload) row per digest. Partial aggregation shuffles each payload only once per task."""
    hashed = payloads.select(
        _address("payload").alias("address"),
        "payload",
        xxhash64("payload").alias("check"),
    )
    deduplicated = hashed.groupBy("address").agg(
        first("payload").alias("payload"),
        (F.min("check") == F.max("check")).alias("agree"),
    )
    collision_error = raise_error(
        concat(lit("Different payloads share the digest "), F.hex("address"))
    )
    return deduplicated.select(
        "address",
        when(col("agree"), col("payload")).otherwise(collision_error).alias("payload"),
    )


def _extract_page_metadata(pages: DataFrame) -> DataFrame:
    """Return the page metadata needed to build record headers, without the payloads."""
    metadata = pages.select(
        "page_id",
        "url",
        _address("payload").alias("address"),
        sha1("payload").alias("sha1"),
        octet_length("payload").alias("size"),
    )
    row_hash = md5(
        concat_ws(" ", "page_id", "url", "sha1", monotonically_increasing_id())
    )
    record_id = regexp_replace(
        row_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    return metadata.withColumn("record_id", record_id)


def _with_original_ids(captures: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add `original_id`: the id of the record that a revisit refers to, or null for a response."""
    eligible = captures.filter(col("size") >= min_revisit_bytes)
    original_id = F.max(struct("page_id", "url", "record_id"))["record_id"].alias(
        "original_id"
    )
    duplicates = (
        eligible.groupBy("address")
        .agg(original_id, count("*").alias("copies"))
        .filter("copies > 1")
    )
    joined = skew_join(captures, duplicates, "address", "left")
    return joined.withColumn("original_id", nullif("original_id", "record_id"))


def _stored_payload_address() -> Column:
    """Return the payload address to store. Revisit records have no payload, so they reference the empty one."""
    return when(isnull("original_id"), col("address")).otherwise(_address(lit(b"")))


def _extract_page_payloads(pages: DataFrame) -> DataFrame:
    """Return the page payloads plus the empty payload used by revisit records."""
    return pages.select("payload").union(
        pages.sparkSession.range(1, numPartitions=1).select(lit(b""))
    )


def _build_page_head(captured: datetime) -> Column:
    is_revisit = isnotnull("original_id")
    http_header = build_header_block(
        "HTTP/1.1 200 OK",
        {"Content-Type": HTML_CONTENT_TYPE, "Content-Length": col("size")},
    )
    fields = {
        "WARC-Type": when(is_revisit, REVISIT).otherwise(RESPONSE),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": captured.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"),
        "WARC-Target-URI": _escape_white_space(coalesce("url", lit("about:blank"))),
        "WARC-Payload-Digest": concat(lit("sha1:"), "sha1"),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": col("original_id"),
        "Page-ID": col("page_id"),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": octet_length(http_header)
        + when(is_revisit, 0).otherwise(col("size")),
    }
    return concat(build_header_block("WARC/1.1", fields), http_header).cast("binary")


def _escape_white_space(url: Column) -> Column:
    """Percent-encode whitespace in a URL to prevent header injection."""
    for character in "\r\n\t ":
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))
    return url
