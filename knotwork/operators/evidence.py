"""Fact provenance: match graph facts to their supporting articles.

Extracted triples reference entities by name, while facts use ids, and an ambiguous name maps to all its entities.
Expanding both endpoints of a triple would produce the Cartesian product of their ids. To avoid this, triples and facts
are joined on a claim: (subject key, relation, object key), where a key is an id or, for a highly ambiguous name, the
name itself.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, count_distinct, expr, struct

from knotwork.graph import distinct_facts
from knotwork.operators.aliases import distinct_alias_pairs
from knotwork.operators.relational import join_endpoints, skew_join
from knotwork.schemas import EDGE_ENDPOINTS, FACT_COLUMNS
from knotwork.sources.staging import stage

# Names that map to more entities than this are joined by name instead of being expanded to ids.
MAX_EXPANDED_ENTITIES = 8


def find_fact_evidence(
    edges: DataFrame,
    extracted: DataFrame,
    lookup: DataFrame,
    articles: DataFrame,
    max_expanded_entities: int = MAX_EXPANDED_ENTITIES,
) -> DataFrame:
    """Return each fact in `edges` that an article supports, with `num_articles`, `first_doc_id` and `first_title`."""
    alias_pairs = distinct_alias_pairs(lookup)
    name_ambiguity = alias_pairs.groupBy("raw_name").agg(
        (count("*") > max_expanded_entities).alias("is_vague")
    )
    join_key = expr("if(is_vague, 'name:' || raw_name, 'id:' || id)")
    aliases = stage(
        skew_join(alias_pairs, name_ambiguity, "raw_name").withColumn("key", join_key)
    )

    titles = articles.groupBy("doc_id").agg(F.min("title").alias("title"))
    doc_claims = stage(
        skew_join(_triples_to_claims(extracted, aliases), titles, "doc_id")
    )
    claim_stats = doc_claims.groupBy("claim").agg(
        count("*").alias("articles"), expr("min(struct(doc_id, title)) AS first")
    )
    matched = skew_join(
        _facts_to_claims(edges, aliases, doc_claims), claim_stats, "claim"
    )
    facts = stage(
        matched.groupBy(*FACT_COLUMNS).agg(
            F.max(struct("articles", "claim")).alias("main"),
            F.min("first").alias("first"),
            collect_list("claim").alias("claims"),
        )
    )
    return facts.join(
        _count_secondary_claim_articles(facts, doc_claims), list(FACT_COLUMNS), "left"
    ).selectExpr(
        *FACT_COLUMNS,
        "main.articles + coalesce(further_articles, 0) AS num_articles",
        "first.doc_id AS first_doc_id",
        "first.title AS first_title",
    )


def _triples_to_claims(extracted: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return distinct (doc_id, claim) pairs for triples whose subject and object both match an alias."""
    triples = (
        extracted.select("doc_id", "subject", "predicate", "object")
        .toDF("doc_id", *FACT_COLUMNS)
        .dropna()
    )
    keyed = join_endpoints(
        triples.distinct(), aliases.select("raw_name", "key").distinct(), EDGE_ENDPOINTS
    )
    return keyed.selectExpr(
        "doc_id", "struct(src_key, relation, dst_key) AS claim"
    ).distinct()


def _facts_to_claims(
    edges: DataFrame, aliases: DataFrame, doc_claims: DataFrame
) -> DataFrame:
    """Pair each fact with every candidate `claim`, keying each endpoint by its id or a highly ambiguous name.

    Keys are limited to those that occur in a triple at the same endpoint of the same relation.
    """
    facts = distinct_facts(edges)
    for endpoint in EDGE_ENDPOINTS:
        used_keys = doc_claims.selectExpr(
            f"claim.{endpoint}_key AS key", "claim.relation"
        ).distinct()
        keys = skew_join(aliases.select("id", "key").distinct(), used_keys, "key").toDF(
            endpoint, f"{endpoint}_key", "relation"
        )
        facts = skew_join(facts, keys, [endpoint, "relation"])
    return facts.selectExpr(
        *FACT_COLUMNS, "struct(src_key, relation, dst_key) AS claim"
    )


def _count_secondary_claim_articles(
    facts: DataFrame, doc_claims: DataFrame
) -> DataFrame:
    """Count articles that support only a fact's secondary claims, without expanding its main claim's articles."""
    doc_claims = doc_claims.select("claim", "doc_id")
    secondary_claims = facts.selectExpr(
        *FACT_COLUMNS,
        "main.claim AS main",
        "explode(array_remove(claims, main.claim)) AS claim",
    )
    secondary_docs = skew_join(secondary_claims, doc_claims, "claim")
    additional_docs = skew_join(
        secondary_docs,
        doc_claims.toDF("main", "doc_id"),
        ["main", "doc_id"],
        "left_anti",
    )
    return additional_docs.groupBy(*FACT_COLUMNS).agg(
        count_distinct("doc_id").alias("further_articles")
    )
