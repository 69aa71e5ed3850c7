"""Convert (subject, predicate, object) triples of names into edges between entity ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, trim, when

from knotwork.functions.text import entity_id
from knotwork.operators.relational import skew_join
from knotwork.schemas import EDGE_COLUMNS

TRIPLE_COLUMNS = ("subject", "predicate", "object")
ENDPOINT_COLUMNS = {"subject": "src", "object": "dst"}

# The type of a vertex that is known only from triples.
DEFAULT_TYPE = "entity"


def validate_triples(triples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the valid triples with their fields trimmed, and the rejected ones unchanged with a `reason`."""
    rejection_reasons = (
        when(coalesce(trim(column), lit("")) == "", f"missing {column}")
        for column in TRIPLE_COLUMNS
    )
    checked = triples.withColumn("reason", coalesce(*rejection_reasons))
    valid_triples = (
        checked.filter("reason IS NULL")
        .drop("reason")
        .withColumns({column: trim(column) for column in TRIPLE_COLUMNS})
    )
    return valid_triples, checked.filter("reason IS NOT NULL")


def resolve_triples(valid_triples: DataFrame, lookup: DataFrame) -> DataFrame:
    """Deduplicate triples, adding a `num_triples` count and the resolved name and id of both endpoints.

    A raw name resolves to its smallest canonical name in `lookup`, or to itself if there is no match.
    """
    canonical_names = (
        lookup.dropna(subset=["raw_name", "canonical_name"])
        .groupBy("raw_name")
        .agg(F.min("canonical_name"))
    )
    triples = valid_triples.groupBy(
        "subject", col("predicate").alias("relation"), "object", "source"
    ).agg(count("*").alias("num_triples"))
    for column, endpoint in ENDPOINT_COLUMNS.items():
        triples = skew_join(
            triples, canonical_names.toDF(column, f"{endpoint}_name"), column, "left"
        )
        triples = triples.withColumn(
            f"{endpoint}_name", coalesce(f"{endpoint}_name", column)
        )
    return triples.withColumns(
        {
            endpoint: entity_id(f"{endpoint}_name")
            for endpoint in ENDPOINT_COLUMNS.values()
        }
    )


def name_assignments(resolved_triples: DataFrame) -> DataFrame:
    """Return the mapping from raw names to entity ids, using the entity lookup schema."""
    names = resolved_triples.selectExpr(
        "stack(2, src_name, subject, dst_name, object) AS (canonical_name, raw_name)"
    )
    return names.distinct().select(entity_id("canonical_name").alias("entity_id"), "*")


def vertices_of(assignments: DataFrame) -> DataFrame:
    """Return one (id, name, type) row for each entity in the output of `name_assignments`."""
    entities = assignments.selectExpr(
        "entity_id AS id", "canonical_name AS name"
    ).distinct()
    return entities.withColumn("type", lit(DEFAULT_TYPE))


def triples_to_edges(resolved_triples: DataFrame) -> DataFrame:
    """Aggregate resolved triples into distinct edges, summing `num_triples` for each."""
    return resolved_triples.groupBy(*EDGE_COLUMNS).agg(
        F.sum("num_triples").alias("num_triples")
    )
