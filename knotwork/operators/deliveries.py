"""Parsing and validation of raw JSON Lines graph deliveries, given as (folder, file_name, line_no, line_text) rows."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    isnull,
    max_by,
    monotonically_increasing_id,
    posexplode,
    when,
)

from knotwork.functions.json_objects import (
    infer_field_types,
    is_json_object,
    extract_fields,
    extract_object_shape,
    strip_whitespace,
)
from knotwork.operators.relational import number_rows_per_group, skew_join
from knotwork.schemas import EDGE_COLUMNS, VERTEX_COLUMNS
from knotwork.sources.staging import stage
from knotwork.sources.tables import literal_table

FIELDS = {"vertices": VERTEX_COLUMNS, "edges": EDGE_COLUMNS}
REQUIRED_FIELDS = {"vertices": ("id",), "edges": ("src", "dst")}

BLANK, MALFORMED, KEYLESS, GOOD = KINDS = ("blank", "malformed", "keyless", "good")


def filter_by_folder(lines: DataFrame, folder: str) -> DataFrame:
    """Return the rows from the given delivery folder."""
    return lines.filter(col("folder") == folder)


def parse_lines(lines: DataFrame, folder: str) -> DataFrame:
    """Parse the fields expected for `folder` and add each line's `kind`: blank, malformed, keyless or good."""
    line = col("line_text")
    record = when(is_json_object(line), extract_fields(line, FIELDS[folder]))
    is_missing_key = reduce(
        or_, (isnull(f"record.{name}") for name in REQUIRED_FIELDS[folder])
    )
    kind = (
        when(strip_whitespace(line) == "", BLANK)
        .when(isnull("record"), MALFORMED)
        .when(is_missing_key, KEYLESS)
    )
    # Use explode so each line is parsed once; Spark would otherwise inline the parsing into every downstream filter.
    parsed = lines.withColumn("record", explode(array(record)))
    return parsed.select(*lines.columns, "record.*", kind.otherwise(GOOD).alias("kind"))


def select_valid_lines(parsed: DataFrame) -> DataFrame:
    """Return the parsed lines that contain a record with all required keys."""
    return parsed.filter(col("kind") == GOOD)


def select_invalid_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines to quarantine, with a `reason` column and without the parsed fields."""
    invalid_lines = parsed.filter(col("kind").isin(MALFORMED, KEYLESS))
    return invalid_lines.drop(*VERTEX_COLUMNS, *EDGE_COLUMNS).withColumnRenamed(
        "kind", "reason"
    )


def audit_files(lines: DataFrame) -> DataFrame:
    """Report each file's line counts by kind, its first invalid line and whether a strict load would accept it."""
    classified_lines = reduce(
        DataFrame.union,
        (
            parse_lines(filter_by_folder(lines, folder), folder).select(
                "folder", "file_name", "line_no", "kind"
            )
            for folder in FIELDS
        ),
    )
    counts_by_kind = classified_lines.groupBy("folder", "file_name", "kind").agg(
        count("*").alias("lines"), F.min("line_no").alias("first_line")
    )
    kind, line_count = col("kind"), col("lines")
    first_bad_line = F.min(when(kind.isin(MALFORMED, KEYLESS), col("first_line")))
    return counts_by_kind.groupBy("folder", "file_name").agg(
        F.sum(line_count).alias("total_lines"),
        *(
            F.sum(when(kind == name, line_count).otherwise(0)).alias(f"{name}_lines")
            for name in KINDS
        ),
        first_bad_line.alias("first_bad_line"),
        first_bad_line.isNull().alias("loadable"),
    )


def schema_drift(lines: DataFrame) -> DataFrame:
    """For each expected or observed field, count the objects in which it is a string, null, another type or absent."""
    line = col("line_text")
    objects = lines.filter(col("folder").isin(*FIELDS) & is_json_object(line))
    shapes = objects.groupBy("folder", extract_object_shape(line).alias("shape")).agg(
        count("*").alias("lines")
    )
    shapes = stage(shapes.withColumn("shape_id", monotonically_increasing_id()))
    observed_fields = (
        shapes.select(
            "*", posexplode(infer_field_types(col("shape"))).alias("position", "entry")
        )
        .groupBy("folder", "shape_id", "lines", "entry.field")
        .agg(max_by("entry.kind", "position").alias("kind"))
    )
    expected_fields = [
        (folder, field, "expected", 0)
        for folder, names in FIELDS.items()
        for field in names
    ]
    expected_fields = literal_table(
        lines.sparkSession,
        expected_fields,
        "folder string, field string, kind string, lines bigint",
    )
    count_exprs = (
        expr(f"sum(if(kind = '{kind}', lines, 0)) AS {kind}_lines")
        for kind in ("string", "null", "other")
    )
    counts = (
        expected_fields.union(observed_fields.select(expected_fields.columns))
        .groupBy("folder", "field")
        .agg(expr("any(kind = 'expected') AS expected"), *count_exprs)
    )
    totals = shapes.groupBy("folder").agg(F.sum("lines").alias("objects"))
    absent_count = expr(
        "coalesce(objects, 0) - string_lines - null_lines - other_lines"
    )
    return (
        skew_join(counts, totals, "folder", "left")
        .withColumn("absent_lines", absent_count)
        .drop("objects")
    )


def select_files_to_merge(lines: DataFrame) -> DataFrame:
    """Select each folder's `part-*.json` files, falling back to all its `*.json` files if there are none."""
    file_name = col("file_name")
    files = (
        lines.filter(file_name.endswith(".json")).select("folder", file_name).distinct()
    )
    files = files.withColumn("is_part", file_name.startswith("part-"))
    folders = files.groupBy("folder").agg(F.max("is_part").alias("is_part"))
    return skew_join(files, folders, ["folder", "is_part"]).drop("is_part")


def merge_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Return (folder, merged_no, line_text) for the trimmed, non-blank lines of `files`, numbered from 1 in file order."""
    selected = skew_join(lines, files, ["folder", "file_name"], "left_semi")
    stripped = selected.withColumn(
        "line_text", strip_whitespace(col("line_text"))
    ).filter("line_text != ''")
    numbered = number_rows_per_group(
        stripped, "folder", ["file_name", "line_no", "line_text"], "position"
    )
    return numbered.selectExpr("folder", "position + 1 AS merged_no", "line_text")
