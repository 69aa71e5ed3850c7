"""JSON Lines, CSV and Parquet I/O. Readers take an explicit schema and fail on malformed records; writers overwrite."""

import logging
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from knotwork.sources.filesystem import copy_single_part_file
from knotwork.sources.staging import temporary_folder

log = logging.getLogger(__name__)

JSON_OPTIONS = {"ignoreNullFields": False}

# RFC 4180 quoting, preserving whitespace and embedded line breaks.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so cap the number of rows per file.
CSV_ROWS_PER_FILE = 1_000_000


def read_json_lines(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a JSON Lines file or directory. Blank lines are skipped and a malformed line fails the job."""
    return spark.read.schema(schema).json(path, mode="FAILFAST")


def write_json_lines(frame: DataFrame, path: str) -> int:
    """Write UTF-8 JSON Lines, including null fields, and return the row count."""
    observation = Observation()
    frame.observe(observation, count("*").alias("rows")).write.options(
        **JSON_OPTIONS
    ).json(path, mode="overwrite")
    row_count = observation.get["rows"]
    log.info("Wrote %d rows to %s", row_count, path)
    return row_count


def publish_json_lines(frame: DataFrame, path: str) -> DataFrame:
    """Write JSON Lines and read the output back."""
    write_json_lines(frame, path)
    return read_json_lines(frame.sparkSession, path, frame.schema.toDDL())


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet file or directory without inferring its schema."""
    return spark.read.schema(schema).parquet(path)


def publish_parquet(
    frame: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write a Parquet table, optionally partitioned by a column, and read the output back.

    The rebalance hint coalesces small partitions into few files and splits skewed partitions across many tasks.
    """
    writer = (
        frame.hint("rebalance", partition_by).write.partitionBy(partition_by)
        if partition_by
        else frame.write
    )
    writer.option("partitionOverwriteMode", "static").parquet(path, mode="overwrite")
    return read_parquet(frame.sparkSession, path, frame.schema.toDDL())


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV with a header, where an empty field is null and a quoted empty field is the empty string."""
    # Spark only distinguishes the two when `nullValue` is non-empty, so use a random sentinel that no file contains.
    reader = spark.read.schema(schema).options(**CSV_OPTIONS, nullValue=uuid4().hex)
    return reader.csv(path, multiLine=True, mode="FAILFAST")


def publish_csv(frame: DataFrame, path: str) -> DataFrame:
    """Write lossless CSV with a header and read the output back."""
    frame.write.options(**CSV_OPTIONS, maxRecordsPerFile=CSV_ROWS_PER_FILE).csv(
        path, mode="overwrite"
    )
    return read_csv(frame.sparkSession, path, frame.schema.toDDL())


def publish_file(frame: DataFrame, path: str, file_format: str) -> DataFrame:
    """Write a small table to a single `json` or `csv` file at `path`, preserving row order, and read it back."""
    spark = frame.sparkSession
    options, read_fn = {
        "json": (JSON_OPTIONS, read_json_lines),
        "csv": (CSV_OPTIONS, read_csv),
    }[file_format]
    with temporary_folder(spark) as temp_dir:
        frame.coalesce(1).write.options(**options).save(temp_dir, file_format)
        copy_single_part_file(spark, temp_dir, path)
    return read_fn(spark, path, frame.schema.toDDL())
