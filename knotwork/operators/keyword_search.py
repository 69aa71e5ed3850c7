"""Exact top-k TF-IDF article search for a batch of questions.

Joining questions to articles on words would shuffle a row for most (question, article) pairs. Instead, articles are
hash-partitioned into shards and queries into blocks. Each (block, shard) pair is cogrouped into a tile of bounded
size, which emits only the top candidates for each query.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_sort,
    col,
    collect_list,
    explode,
    expr,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from knotwork.concurrency import run_concurrently
from knotwork.functions.postings import CANDIDATES_SCHEMA, find_top_k_candidates
from knotwork.functions.scores import ranking_order
from knotwork.functions.text import words
from knotwork.operators.articles import tokenize_articles
from knotwork.operators.relational import skew_join, top_per_group
from knotwork.sources.staging import stage, stage_and_count, stage_and_measure

DEFAULT_TOP_K = 5

# Words that appear in more than 1 / STOP_WORD_RATIO of the articles are treated as stop words.
STOP_WORD_RATIO = 10

# Beyond this depth in a posting list, queries with the same frequent words share a scan.
SHARED_DEPTH = 100

# Approximate upper bounds on the number of postings, i.e. (word, article) pairs, and queries per tile.
SHARD_POSTINGS = 3_000_000
BLOCK_SEARCHES = 50_000


def _hash_bucket(column: str, num_buckets: int) -> Column:
    return pmod(xxhash64(column), lit(num_buckets)).cast("int")


def _search(
    queries: DataFrame,
    num_queries: int,
    postings: DataFrame,
    num_documents: int,
    count: int,
    shared_depth: int,
) -> DataFrame:
    """Return (search, doc_id, score, rank) for the top `count` articles of each (search, words) query."""
    doc_freqs = (
        postings.groupBy("word")
        .count()
        .filter(f"count * {STOP_WORD_RATIO} <= {num_documents}")
    )
    doc_freqs, metrics = stage_and_measure(doc_freqs, postings=F.sum("count"))
    num_shards = math.ceil((metrics["postings"] or 1) / SHARD_POSTINGS)
    parallelism = postings.sparkSession.sparkContext.defaultParallelism
    num_blocks = math.ceil(max(num_queries / BLOCK_SEARCHES, parallelism / num_shards))

    weighted_postings = skew_join(
        postings,
        doc_freqs.selectExpr("word", f"ln({num_documents} / count) AS idf"),
        "word",
    )
    posting_lists = weighted_postings.filter("doc_id IS NOT NULL").groupBy(
        "word", "idf", _hash_bucket("doc_id", num_shards).alias("shard")
    )
    posting_lists = posting_lists.agg(
        sort_array(collect_list(struct("doc_id", "occurrences"))).alias("postings")
    )
    queries = queries.withColumn("block", _hash_bucket("search", num_blocks))
    block_words = stage(
        queries.select("block", explode("words").alias("word")).distinct()
    )

    def partition_by_tile(df: DataFrame, *columns: str) -> DataFrame:
        return df.selectExpr(
            f"block * {num_shards} + shard AS tile", *columns
        ).repartitionById(num_blocks * num_shards, "tile")

    tiled_queries = partition_by_tile(
        queries.withColumn("shard", expr(f"explode(sequence(0, {num_shards - 1}))")),
        "search",
        "words",
    )
    tiled_postings = partition_by_tile(
        skew_join(posting_lists, block_words, "word"), "word", "idf", "postings"
    )
    tiles = tiled_queries.groupBy("tile").cogroup(tiled_postings.groupBy("tile"))
    candidates = tiles.applyInArrow(
        lambda block, shard: find_top_k_candidates(block, shard, count, shared_depth),
        CANDIDATES_SCHEMA,
    )
    return top_per_group(candidates, "search", ranking_order("score", "doc_id"), count)


def search_articles(
    articles: DataFrame,
    questions: DataFrame,
    count: int = DEFAULT_TOP_K,
    shared_depth: int = SHARED_DEPTH,
) -> DataFrame:
    """Return (question_id, rank, doc_id, score), summing `(1 + ln tf) * ln(N / df)` over distinct question words."""
    tokenized = questions.select(
        "question_id", array_sort(array_distinct(words(col("question")))).alias("words")
    )
    tokenized, (documents, num_documents) = run_concurrently(
        articles.sparkSession,
        lambda: stage(tokenized),
        lambda: stage_and_count(tokenize_articles(articles)),
    )
    # Deduplicate questions with the same words so that each query runs only once.
    queries = (
        tokenized.filter("size(words) > 0")
        .groupBy("words")
        .agg(F.min("question_id").alias("search"))
    )
    queries, num_queries = stage_and_count(queries)
    query_words = tokenized.select(explode("words").alias("word")).distinct()
    occurrences = skew_join(
        documents.select("doc_id", explode("words").alias("word")),
        query_words,
        "word",
        "left_semi",
    )
    postings = stage(
        occurrences.groupBy("word", "doc_id").agg(F.count("*").alias("occurrences"))
    )
    top_results = _search(
        queries, num_queries, postings, num_documents, count, shared_depth
    )
    question_to_query = skew_join(tokenized, queries, "words").drop("words")
    return skew_join(question_to_query, top_results, "search").select(
        "question_id", "rank", "doc_id", "score"
    )
