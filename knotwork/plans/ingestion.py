"""Graph ingestion from raw JSON Lines deliveries or triples."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, when

from knotwork.operators import deliveries
from knotwork.operators.triples import (
    triples_to_edges,
    name_assignments,
    resolve_triples,
    validate_triples,
    vertices_of,
)
from knotwork.operators.validation import (
    InvalidDataError,
    count_occurrences,
    with_endpoint_flags,
)
from knotwork.sources.files import publish_json_lines, publish_parquet, write_json_lines
from knotwork.sources.filesystem import is_same_path
from knotwork.sources.line_files import read_lines, with_line_numbers
from knotwork.sources.staging import stage, stage_and_count, stage_and_measure

log = logging.getLogger(__name__)


def _load_records(
    spark: SparkSession, delivery: str, folder: str, output_dir: str, strict: bool
) -> DataFrame:
    """Quarantine a delivery folder's invalid lines and return its distinct valid records with a `copies` count."""
    if is_same_path(spark, delivery, output_dir):
        raise ValueError(
            f"The loaded tables would replace the delivered files in {delivery}; choose another output"
        )
    parsed = deliveries.parse_lines(read_lines(spark, f"{delivery}/{folder}"), folder)
    parsed = stage(
        parsed.withColumn(
            "line_text", when(col("kind") != deliveries.GOOD, col("line_text"))
        )
    )
    quarantine_path = f"{output_dir}/quarantine/{folder}"
    num_rejected = write_json_lines(
        with_line_numbers(deliveries.select_invalid_lines(parsed), parsed),
        quarantine_path,
    )
    if strict and num_rejected:
        raise InvalidDataError(
            f"{num_rejected} lines in {delivery}/{folder} are malformed or lack a key; see {quarantine_path}"
        )
    return count_occurrences(
        deliveries.select_valid_lines(parsed), deliveries.FIELDS[folder]
    )


def load_vertices(
    spark: SparkSession, delivery: str, output_dir: str, strict: bool = False
) -> DataFrame:
    """Load a delivery's `vertices` folder into a table. In strict mode, raise on any invalid line."""
    return publish_parquet(
        _load_records(spark, delivery, "vertices", output_dir, strict),
        f"{output_dir}/vertices",
    )


def load_edges(
    vertices: DataFrame, delivery: str, output_dir: str, strict: bool = False
) -> DataFrame:
    """Load a delivery's `edges` folder into a table, flagging those with an endpoint not in `vertices` as `dangling`."""
    edges = _load_records(vertices.sparkSession, delivery, "edges", output_dir, strict)
    return publish_parquet(
        with_endpoint_flags(edges, vertices).select(*edges.columns, "dangling"),
        f"{output_dir}/edges",
    )


def merge_folders(
    lines: DataFrame, path: str, folders: Sequence[str] = ()
) -> DataFrame:
    """Merge the JSON files in each of `folders` (by default, all folders with JSON files) into `path/folder=NAME`.

    Line order is preserved when the output files are read in file name order.
    """
    if folders:
        lines = lines.filter(col("folder").isin(*folders))
    files, num_files = stage_and_count(deliveries.select_files_to_merge(lines))
    if missing := [
        folder
        for folder in folders
        if deliveries.filter_by_folder(files, folder).isEmpty()
    ]:
        raise FileNotFoundError(
            f"Nothing to merge: no JSON files in {', '.join(missing)}"
        )
    merged, num_rows = stage_and_count(deliveries.merge_lines(lines, files))
    sorted_lines = merged.orderBy("folder", "merged_no").drop("merged_no")
    sorted_lines.write.partitionBy("folder").option(
        "partitionOverwriteMode", "static"
    ).mode("overwrite").text(path)
    log.info("Merged %d files into %d rows under %s", num_files, num_rows, path)
    return merged


def build_graph(
    triples: DataFrame, lookup: DataFrame, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Build and write vertices and edges from `triples`, along with the rejected triples and a name-to-ID lookup.

    Return the written vertices and edges. The edges include `src_name` and `dst_name` from endpoint validation.
    """
    accepted, rejected = validate_triples(triples)
    write_json_lines(rejected, f"{output_dir}/quarantine")
    resolved = stage(resolve_triples(accepted, lookup))
    assignments = publish_json_lines(
        name_assignments(resolved), f"{output_dir}/entity_lookup"
    )
    vertices = publish_json_lines(vertices_of(assignments), f"{output_dir}/vertices")
    edges = publish_json_lines(triples_to_edges(resolved), f"{output_dir}/edges")
    flagged_edges, metrics = stage_and_measure(
        with_endpoint_flags(edges, vertices, ["name"]), dangling=count_if("dangling")
    )
    if num_dangling := metrics["dangling"]:
        raise InvalidDataError(
            f"{num_dangling} edges written to {output_dir} point at no written vertex"
        )
    return vertices, flagged_edges.select(*edges.columns, "src_name", "dst_name")
