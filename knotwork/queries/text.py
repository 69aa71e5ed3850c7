"""Article processing, alias resolution and entity linking queries."""

from pyspark.sql import DataFrame, SparkSession

from knotwork.operators import aliases, articles, extraction, passages
from knotwork.operators.evidence import find_fact_evidence
from knotwork.operators.keyword_search import search_articles
from knotwork.operators.pagerank import PageRank
from knotwork.sources.files import publish_json_lines, publish_parquet
from knotwork.sources.staging import resolve_output_dir
from knotwork.sources.tables import read_graph, read_table, read_tables


def clean_articles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish and return the canonical article table, with one normalized text per article."""
    cleaned = articles.clean_articles(read_table(spark, data_dir, "articles"))
    return publish_json_lines(
        cleaned, f"{resolve_output_dir(spark, output_dir)}/articles"
    )


def extract_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-extract triples from the articles using patterns learned from the existing extractions."""
    return extraction.extract_triples(
        *read_tables(spark, data_dir, "articles", "extracted_triples", "entity_lookup")
    )


def edge_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the articles that support each fact in the graph."""
    return find_fact_evidence(
        *read_tables(
            spark, data_dir, "edges", "extracted_triples", "entity_lookup", "articles"
        )
    )


def link_article_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entities mentioned in each article, with their mention count and first position."""
    return articles.link_mentions(
        *read_tables(spark, data_dir, "articles", "entity_lookup")
    )


def article_keyword_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five articles for each question by keyword relevance."""
    return search_articles(*read_tables(spark, data_dir, "articles", "questions"))


def question_passages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a passage index and return the top five passages for each question by entity coverage."""
    raw_articles, lookup, questions = read_tables(
        spark, data_dir, "articles", "entity_lookup", "questions"
    )
    base_dir = resolve_output_dir(spark, output_dir)
    article_passages = publish_parquet(
        passages.split_into_passages(articles.clean_articles(raw_articles)),
        f"{base_dir}/passages",
    )
    index = publish_parquet(
        passages.index_passages(article_passages, lookup),
        f"{base_dir}/passage_entities",
    )
    return passages.rank_passages(questions, lookup, article_passages, index)


def entity_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vertex with the raw names that map to it."""
    return aliases.list_aliases(
        *read_tables(spark, data_dir, "vertices", "entity_lookup")
    )


def disambiguate_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each ambiguous raw name to the candidate vertex with the highest PageRank."""
    scored_vertices = PageRank(read_graph(spark, data_dir)).run()
    return aliases.disambiguate(
        read_table(spark, data_dir, "entity_lookup"), scored_vertices
    )


def suggest_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest entities for extracted names missing from the lookup, so that typos do not become vertices."""
    return aliases.suggest_aliases(
        *read_tables(spark, data_dir, "extracted_triples", "entity_lookup")
    )


def resolve_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each mention in a question to a vertex by exact or normalized name match."""
    return aliases.resolve_mentions(
        *read_tables(spark, data_dir, "questions", "entity_lookup", "vertices")
    )
