"""Article cleaning, tokenization and entity linking."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    isnull,
    length,
    lit,
    pmod,
    size,
    split,
    struct,
)

from knotwork.functions.text import clean_text, words
from knotwork.operators.aliases import distinct_alias_pairs
from knotwork.operators.relational import skew_join
from knotwork.sources.staging import stage, stage_and_count

# Prefix hash buckets per name. Smaller hashes reduce shuffle size, and a collision only costs one extra comparison.
HASHES_PER_NAME = 1024


def _longest_text(*tie_breakers: str | Column) -> Column:
    return F.min(struct(-length("text"), "text", *tie_breakers))


def clean_articles(articles: DataFrame) -> DataFrame:
    """Normalize whitespace, drop null texts and return the (doc_id, title, text) of each article's longest version."""
    cleaned = articles.select(
        "doc_id",
        clean_text(col("title")).alias("title"),
        clean_text(col("text")).alias("text"),
    )
    longest = _longest_text(isnull("title"), "title").alias("best")
    return (
        cleaned.filter("text IS NOT NULL")
        .groupBy("doc_id")
        .agg(longest)
        .select("doc_id", "best.title", "best.text")
    )


def tokenize_articles(articles: DataFrame) -> DataFrame:
    """Tokenize the longest text of each article, returning (doc_id, words)."""
    texts = (
        articles.filter("text IS NOT NULL")
        .groupBy("doc_id")
        .agg(_longest_text()["text"].alias("text"))
    )
    return texts.select("doc_id", words(col("text")).alias("words"))


def tokenize_aliases(lookup: DataFrame) -> DataFrame:
    """Tokenize the raw names in the lookup table, returning distinct (words, id) pairs."""
    return (
        distinct_alias_pairs(lookup)
        .select(words(col("raw_name")).alias("words"), "id")
        .distinct()
    )


def _find_candidate_spans(
    documents: DataFrame,
    names: DataFrame,
    keys: Sequence[str],
    num_buckets: int,
    width: int,
) -> DataFrame:
    """Return (*keys, first_word, length) wherever `width` consecutive words hash to the same bucket as a name prefix."""
    positions = documents.selectExpr(*keys, "words", "posexplode(words) AS (i, word)")
    prefixes = positions.selectExpr(
        *keys,
        "i + 1 AS first_word",
        f"xxhash64(slice(words, i + 1, {width})) AS opening",
    )
    prefixes, names = (
        df.withColumn("opening", pmod("opening", lit(num_buckets)))
        for df in (prefixes, names)
    )
    return skew_join(
        prefixes, names.select("opening", "length").distinct(), "opening"
    ).drop("opening")


def find_names(
    documents: DataFrame, names: DataFrame, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return (*keys, first_word, last_word, id) for each match of the (words, id) `names` in materialized `documents`.

    The names table grows with the graph, so it is joined rather than broadcast. A prefix hash at each position selects
    the candidate name lengths, and only those spans are extracted and compared in full.
    """
    names, num_names = stage_and_count(
        names.selectExpr(
            "id",
            "array_join(words, ' ') AS phrase",
            "size(words) AS length",
            "xxhash64(slice(words, 1, 2)) AS opening",
        )
    )
    num_buckets = HASHES_PER_NAME * max(num_names, 1)
    # Stage single-word names separately so Spark knows their size and can avoid a shuffle when there are few of them.
    spans = (
        _find_candidate_spans(
            documents, stage(names.filter("length = 1")), keys, num_buckets, width=1
        )
        .union(
            _find_candidate_spans(
                documents, names.filter("length > 1"), keys, num_buckets, width=2
            )
        )
        .groupBy(*keys)
        .agg(collect_set(struct("first_word", "length")).alias("spans"))
    )
    # Shuffle the words as a single string, because an array adds an offset and padding per element.
    texts = documents.selectExpr(*keys, "array_join(words, ' ') AS text")
    texts_with_spans = texts.join(spans, list(keys)).withColumn(
        "words", split("text", " ")
    )
    phrase_expr = "array_join(slice(words, span.first_word, span.length), ' ')"
    span_expr = f"struct(span.first_word, span.length, {phrase_expr} AS phrase)"
    phrases = texts_with_spans.selectExpr(
        *keys, f"inline(transform(spans, span -> {span_expr}))"
    )
    return skew_join(
        phrases, names.filter("length > 0"), ["phrase", "length"]
    ).selectExpr(
        *keys,
        "bigint(first_word) AS first_word",
        "bigint(first_word + length - 1) AS last_word",
        "id",
    )


def link_mentions(articles: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return (doc_id, entity_id, num_mentions, first_word). Matches ending at the same word count as one mention."""
    matches = find_names(stage(tokenize_articles(articles)), tokenize_aliases(lookup))
    # A distinct count would shuffle the matches twice. The set size is bounded by the article's word count.
    num_mentions = size(collect_set("last_word")).cast("bigint")
    return matches.groupBy("doc_id", col("id").alias("entity_id")).agg(
        num_mentions.alias("num_mentions"), F.min("first_word").alias("first_word")
    )
