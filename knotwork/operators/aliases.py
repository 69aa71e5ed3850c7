"""List, disambiguate, suggest and resolve aliases using the lookup table from raw names to entities."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnotnull,
    levenshtein,
    lower,
    min_by,
    sort_array,
    struct,
    when,
)

from knotwork.functions.scores import round_score, stable_sum
from knotwork.functions.text import normalize_name
from knotwork.graph import deduplicate_vertices
from knotwork.operators.relational import skew_join
from knotwork.sources.staging import stage


def distinct_alias_pairs(lookup: DataFrame) -> DataFrame:
    """Return the distinct non-null (raw_name, id) pairs in the lookup table."""
    return lookup.selectExpr("raw_name", "entity_id AS id").dropna().distinct()


def join_aliases_to_vertices(lookup: DataFrame, vertices: DataFrame) -> DataFrame:
    """Join each `raw_name` to every vertex it maps to. `vertices` must already be deduplicated."""
    return skew_join(distinct_alias_pairs(lookup), vertices, "id")


def extract_question_mentions(questions: DataFrame) -> DataFrame:
    """Return (question_id, raw_name) for each distinct non-null mention."""
    return questions.select(
        "question_id", explode(array_distinct("mentions")).alias("raw_name")
    ).dropna()


def top_vertex_by_pagerank() -> Column:
    """Return an aggregate selecting the (id, pagerank) of the highest-scoring vertex, breaking ties by smallest id."""
    sort_key = when(isnotnull("id"), struct(-round_score("pagerank"), "id"))
    return min_by(struct("id", "pagerank"), sort_key)


def list_aliases(vertices: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return (id, name, aliases, shared_aliases): each vertex's raw names and how many also map to another entity."""
    pairs = distinct_alias_pairs(lookup)
    ambiguous_names = pairs.groupBy("raw_name").count().filter("count > 1")
    aliases = (
        skew_join(pairs, ambiguous_names, "raw_name", "left")
        .groupBy("id")
        .agg(
            sort_array(collect_list("raw_name")).alias("aliases"),
            count("count").alias("shared_aliases"),
        )
    )
    vertices_with_aliases = deduplicate_vertices(vertices).join(aliases, "id", "left")
    return vertices_with_aliases.selectExpr(
        "id",
        "name",
        "coalesce(aliases, array()) AS aliases",
        "coalesce(shared_aliases, 0) AS shared_aliases",
    )


def disambiguate(lookup: DataFrame, scored_vertices: DataFrame) -> DataFrame:
    """Return the top vertex by PageRank for each ambiguous raw name, with its share of the candidates' total score."""
    candidates_by_name = join_aliases_to_vertices(lookup, scored_vertices).groupBy(
        "raw_name"
    )
    top_candidates = candidates_by_name.agg(
        count("*").alias("num_entities"),
        top_vertex_by_pagerank()["id"].alias("entity_id"),
        (top_vertex_by_pagerank()["pagerank"] / stable_sum("pagerank")).alias(
            "score_share"
        ),
    )
    return top_candidates.filter("num_entities > 1")


def resolve_mentions(
    questions: DataFrame, lookup: DataFrame, vertices: DataFrame
) -> DataFrame:
    """Match each question's mentions to vertices by exact name, falling back to the normalized name."""
    aliases = stage(
        join_aliases_to_vertices(
            lookup, deduplicate_vertices(vertices).drop("type")
        ).withColumn("spelling", normalize_name(col("raw_name")))
    )
    match_summary = struct(
        count("*").alias("entities"), F.min(struct("id", "name")).alias("first")
    )
    exact_lookup = aliases.groupBy("raw_name").agg(match_summary.alias("exact"))
    normalized_lookup = (
        aliases.drop("raw_name")
        .distinct()
        .groupBy("spelling")
        .agg(match_summary.alias("loose"))
    )
    mentions = extract_question_mentions(questions).withColumn(
        "spelling", normalize_name(col("raw_name"))
    )
    matched = skew_join(
        skew_join(mentions, exact_lookup, "raw_name", "left"),
        normalized_lookup,
        "spelling",
        "left",
    )
    return matched.withColumn("best", coalesce("exact", "loose")).selectExpr(
        "question_id",
        "raw_name AS mention",
        "CASE WHEN exact IS NOT NULL THEN 'exact' WHEN loose IS NOT NULL THEN 'loose' ELSE 'none' END AS match_kind",
        "coalesce(best.entities, 0) AS num_entities",
        "best.first.id AS entity_id",
        "best.first.name AS name",
    )


def _match_within_one_edit(unknown: DataFrame, known: DataFrame) -> DataFrame:
    """Return (unknown_hash, known_hash) for all pairs of deduplicated `spelling` values within edit distance 1.

    Each spelling is indexed by its single-character deletion variants, along with the deleted position (0 for no
    deletion). Entries with the same variant match only if their positions are equal or either is 0, which avoids
    false candidates no matter how many names share a prefix or suffix.
    """
    variant_expr = "if(position = 0, spelling, overlay(spelling, '', position, 1))"

    def build_deletion_index(names: DataFrame, side: str) -> DataFrame:
        hashed = names.selectExpr("spelling", f"xxhash64(spelling) AS {side}_hash")
        variants = hashed.selectExpr(
            "*", "explode(sequence(0, length(spelling))) AS position"
        ).selectExpr(
            f"xxhash64({variant_expr}) AS key",
            f"position AS {side}_position",
            f"{side}_hash",
        )
        # Force a sort-merge join: Spark's size estimate ignores the explode, so it would broadcast far over its threshold.
        return variants.hint("merge")

    joined = skew_join(
        build_deletion_index(unknown, "unknown"),
        build_deletion_index(known, "known"),
        "key",
    )
    matches = joined.filter(
        "unknown_position = known_position OR unknown_position = 0 OR known_position = 0"
    )
    return matches.select("unknown_hash", "known_hash").distinct()


def suggest_aliases(triples: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return (unknown_name, entity_id, distance) for unmapped names within one edit of a known alias, ignoring case."""
    names = (
        triples.selectExpr("explode(array(subject, object)) AS raw_name")
        .filter("trim(raw_name) != ''")
        .distinct()
    )
    known = stage(
        distinct_alias_pairs(lookup).withColumn("spelling", lower("raw_name"))
    )
    unknown = names.join(known.select("raw_name").distinct(), "raw_name", "left_anti")
    unknown = stage(unknown.withColumn("spelling", lower("raw_name")))
    candidates = _match_within_one_edit(
        unknown.select("spelling").distinct(), known.select("spelling").distinct()
    )
    candidates = skew_join(
        candidates,
        unknown.selectExpr(
            "xxhash64(spelling) AS unknown_hash",
            "raw_name AS unknown_name",
            "spelling AS written",
        ),
        "unknown_hash",
    )
    entities = known.selectExpr(
        "xxhash64(spelling) AS known_hash", "id AS entity_id", "spelling"
    ).distinct()
    # Computing the actual edit distance also filters out false matches caused by hash collisions.
    distances = skew_join(candidates, entities, "known_hash").withColumn(
        "distance", levenshtein("written", "spelling", 1)
    )
    return (
        distances.filter("distance >= 0")
        .groupBy("unknown_name", "entity_id")
        .agg(F.min("distance").alias("distance"))
    )
