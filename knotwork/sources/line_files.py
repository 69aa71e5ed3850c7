"""Read and write raw text files as one row per line, for input that may contain malformed records."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    translate,
)

from knotwork.operators.relational import skew_join
from knotwork.sources.staging import stage

_SPLIT_KEY = ("file_name", "part", "first_byte")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of text files as `file_name`, `line_text` and the position columns `with_line_numbers` needs.

    Part files in a `file_name=NAME` partition, as written by `write_lines`, are treated as one file with that name.
    """
    lines = spark.read.schema("line_text string").text(path, lineSep="\n")
    file_name_col = (
        col("file_name").cast("string")
        if "file_name" in lines.columns
        else "_metadata.file_name"
    )
    position_cols = (
        file_name_col,
        "_metadata.file_name",
        "_metadata.file_block_start",
        monotonically_increasing_id(),
    )
    return lines.select(*position_cols, "line_text").toDF(
        *_SPLIT_KEY, "seen", "line_text"
    )


def with_line_numbers(subset: DataFrame, lines: DataFrame) -> DataFrame:
    """Add a 1-based, per-file `line_no` to a `subset` of `lines`, which must be a materialized `read_lines` result.

    Each task reads its file split in order, so only the per-split row counts need to be shuffled.
    """
    split_stats = lines.groupBy(*_SPLIT_KEY).agg(
        count("*").alias("size"), F.max("seen").alias("last_seen")
    )
    last_line_no = F.sum("size").over(
        Window.partitionBy("file_name").orderBy("part", "first_byte")
    )
    with_offsets = skew_join(
        subset,
        split_stats.select(
            *_SPLIT_KEY, (last_line_no - col("last_seen")).alias("shift")
        ),
        _SPLIT_KEY,
    )
    return with_offsets.selectExpr(
        "file_name",
        "seen + shift AS line_no",
        *subset.drop(*_SPLIT_KEY, "seen").columns,
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return (file_name, line_no, line_text), numbered from 1 per file even when a file is split across tasks."""
    lines = stage(read_lines(spark, path))
    return with_line_numbers(lines, lines)


def read_delivery(spark: SparkSession, path: str, folders: Iterable[str]) -> DataFrame:
    """Return (folder, file_name, line_no, line_text) for the files in the given `folders` under `path`."""
    folder_lines = (
        read_numbered_lines(spark, f"{path}/{name}").select(
            lit(name).alias("folder"), "*"
        )
        for name in folders
    )
    return reduce(DataFrame.union, folder_lines)


def write_lines(lines: DataFrame, path: str) -> None:
    """Write `line_text` as text files partitioned by `file_name` and ordered by `line_no`.

    Embedded line feeds are replaced with carriage returns, which JSON treats the same way.
    """
    sorted_lines = lines.orderBy("file_name", "line_no").select(
        "file_name", translate("line_text", "\n", "\r")
    )
    writer = sorted_lines.write.partitionBy("file_name").option(
        "partitionOverwriteMode", "static"
    )
    writer.mode("overwrite").text(path, lineSep="\n")
