"""Split articles into overlapping passages and retrieve them by the entities they mention."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    collect_list,
    count,
    explode,
    log1p,
    sort_array,
    struct,
)

from knotwork.functions.scores import ranking_order
from knotwork.functions.text import words
from knotwork.operators.aliases import distinct_alias_pairs
from knotwork.operators.articles import find_names, tokenize_aliases
from knotwork.operators.relational import number_rows, skew_join, top_per_group
from knotwork.sources.staging import stage

PASSAGE_TOKENS = 100
PASSAGE_STRIDE = 80
TOP_PASSAGES = 5

PASSAGE_KEY = ["doc_id", "passage_no"]


def split_into_passages(
    articles: DataFrame, length: int = PASSAGE_TOKENS, stride: int = PASSAGE_STRIDE
) -> DataFrame:
    """Split cleaned articles into (doc_id, passage_no, passage) rows using a sliding window.

    Each window holds up to `length` space-separated tokens and advances by `stride` until it reaches the text's end.
    """
    last_index = f"int(greatest(ceil((size(tokens) - {length}) / {stride}), 0))"
    windows = f"transform(sequence(0, {last_index}), n -> array_join(slice(tokens, n * {stride} + 1, {length}), ' '))"
    tokenized = articles.selectExpr("doc_id", "split(text, ' ') AS tokens")
    exploded = tokenized.selectExpr(
        "doc_id", f"posexplode({windows}) AS (ahead, passage)"
    )
    return exploded.selectExpr("doc_id", "ahead + 1 AS passage_no", "passage")


def index_passages(passages: DataFrame, lookup: DataFrame) -> DataFrame:
    """Build an inverted index with one (doc_id, passage_no, entity_id) row per entity mentioned in a passage."""
    tokenized = stage(
        passages.select(*PASSAGE_KEY, words(col("passage")).alias("words"))
    )
    return (
        find_names(tokenized, tokenize_aliases(lookup), PASSAGE_KEY)
        .selectExpr(*PASSAGE_KEY, "id AS entity_id")
        .distinct()
    )


def rank_passages(
    questions: DataFrame,
    lookup: DataFrame,
    passages: DataFrame,
    index: DataFrame,
    top_k: int = TOP_PASSAGES,
) -> DataFrame:
    """Return each question's `top_k` passages, ranked by the summed IDF (`rarity`) of the entities they share with it.

    A passage gets its full score from the join on the rarest shared entity, so each match only needs that entity and
    the more frequent ones, its prefix. Questions with the same prefix share the computation, and among passages with
    the same prefix only the first `top_k` can qualify. A frequent entity has few distinct prefixes, so its many
    passages are not expanded per question.
    """
    queries = questions.select(
        "question_id",
        sort_array(array_distinct(array_compact("mentions"))).alias("names"),
    )
    mentions = (
        queries.select("names").distinct().withColumn("raw_name", explode("names"))
    )
    aliases = skew_join(
        lookup, mentions.select("raw_name").distinct(), "raw_name", "left_semi"
    )
    resolved = skew_join(
        mentions, distinct_alias_pairs(aliases), "raw_name"
    ).selectExpr("names", "id AS entity_id")
    resolved = stage(resolved.distinct())
    index = skew_join(
        index, resolved.select("entity_id").distinct(), "entity_id", "left_semi"
    )
    entity_idf = index.groupBy("entity_id").agg(
        log1p(passages.count() / count("*")).alias("rarity")
    )
    entities = number_rows(entity_idf, ["rarity", "entity_id"], "entity")

    query_prefixes = _with_entity_prefixes(
        skew_join(resolved, entities, "entity_id"),
        ["names"],
        struct("entity", "rarity"),
    )
    query_prefixes = stage(
        query_prefixes.selectExpr("names", "last.entity", "so_far AS terms")
    )
    passage_prefixes = _with_entity_prefixes(
        skew_join(index, entities, "entity_id"), PASSAGE_KEY, col("entity")
    )
    passage_prefixes = passage_prefixes.selectExpr(
        *PASSAGE_KEY, "last AS entity", "so_far AS held"
    )
    passage_prefixes = stage(
        top_per_group(
            passage_prefixes, "held", list(map(col, PASSAGE_KEY)), top_k
        ).drop("rank")
    )

    score = "aggregate(terms, 0D, (total, term) -> total + if(array_contains(held, term.entity), term.rarity, 0))"
    order_by = ranking_order("score", *PASSAGE_KEY)
    matches = skew_join(
        passage_prefixes, query_prefixes.drop("names").distinct(), "entity"
    )
    top_matches = top_per_group(
        matches.selectExpr("terms", *PASSAGE_KEY, f"{score} AS score"),
        "terms",
        order_by,
        top_k,
    )
    scored = (
        skew_join(query_prefixes, top_matches, "terms")
        .groupBy("names", *PASSAGE_KEY)
        .agg(F.max("score").alias("score"))
    )

    top_passages = skew_join(
        top_per_group(scored, "names", order_by, top_k), passages, PASSAGE_KEY
    )
    return skew_join(queries, top_passages, "names").select(
        "question_id", "rank", *PASSAGE_KEY, "passage", "score"
    )


def _with_entity_prefixes(
    df: DataFrame, group_by: list[str], entity: Column
) -> DataFrame:
    """Return one row per group and `entity` (`last`), with the sorted prefix of entities ending at it (`so_far`)."""
    entity_lists = df.groupBy(*group_by).agg(
        sort_array(collect_list(entity)).alias("entities")
    )
    exploded = entity_lists.selectExpr("*", "posexplode(entities) AS (ahead, last)")
    return exploded.selectExpr(
        *group_by, "last", "slice(entities, 1, ahead + 1) AS so_far"
    )
