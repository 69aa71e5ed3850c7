"""Relation extraction by distant supervision (Mintz et al., 2009).

A pattern is the sequence of words between two adjacent entity mentions in a sentence. Each pattern is assigned a
predicate by majority vote over existing extractions, which reduces label noise. The learned patterns are then applied
to the whole corpus.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    greatest,
    lead,
    lit,
    posexplode,
    split,
    struct,
    when,
)

from knotwork.functions.text import words
from knotwork.operators.aliases import distinct_alias_pairs
from knotwork.operators.articles import clean_articles, find_names
from knotwork.operators.relational import skew_join
from knotwork.schemas import SOURCE_EXTRACTED
from knotwork.sources.staging import stage

MIN_CONFIDENCE = 0.6

# A period is not a sentence boundary after an initial or before a lower-case word, as in "Smith Jr. wrote".
SENTENCE_END_PATTERN = r"""(?<!\b\p{Lu})[.!?]["')\]]* (?!\p{Ll})"""


def _normalize_phrase(column: str) -> Column:
    return array_join(words(col(column)), " ")


def split_article_sentences(articles: DataFrame) -> DataFrame:
    """Return (doc_id, sentence_no, words) for each article's title and each sentence of its text."""
    sentences = array_prepend(split("text", SENTENCE_END_PATTERN), col("title"))
    numbered = clean_articles(articles).select(
        "doc_id", posexplode(sentences).alias("sentence_no", "text")
    )
    return numbered.dropna().select(
        "doc_id", "sentence_no", words(col("text")).alias("words")
    )


def find_adjacent_mentions(sentences: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return (doc_id, first, pattern, second) for adjacent mentions in a sentence and the words between them.

    Mentions are returned as normalized phrases, and those nested in a longer mention are ignored. `second` is null for
    the last mention in a sentence.
    """
    sentence_key = ["doc_id", "sentence_no"]
    phrases = (
        aliases.select("phrase")
        .distinct()
        .selectExpr("split(phrase, ' ') AS words", "phrase AS id")
    )
    window = Window.partitionBy(*sentence_key).orderBy("first_word", desc("last_word"))
    max_previous_end = F.max("last_word").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    matches = find_names(sentences, phrases, sentence_key).withColumn(
        "covered_to", max_previous_end
    )
    gap = struct(
        col("id").alias("first"),
        lead("id").over(window).alias("second"),
        (col("last_word") + 1).cast("int").alias("start"),
        greatest(lead("first_word").over(window) - col("last_word") - 1, lit(0))
        .cast("int")
        .alias("length"),
    )
    gaps = matches.filter("last_word > coalesce(covered_to, 0)").select(
        *sentence_key, gap.alias("gap")
    )
    sentence_gaps = gaps.groupBy(*sentence_key).agg(collect_list("gap").alias("gaps"))
    pair_expr = "struct(gap.first, array_join(slice(words, gap.start, gap.length), ' ') AS pattern, gap.second)"
    return (
        sentences.join(sentence_gaps, sentence_key)
        .selectExpr("doc_id", f"inline(transform(gaps, gap -> {pair_expr}))")
        .distinct()
    )


class NameResolver:
    """Resolves entity mentions in articles to entity ids.

    An ambiguous name resolves to the candidate entity that is mentioned unambiguously in the article's title or text.
    If there is not exactly one such entity, the name keeps its spelling from the lookup and gets a synthetic id.
    """

    def __init__(self, aliases: DataFrame, mentions: DataFrame):
        """Build the resolver from (raw_name, id, phrase) `aliases` and (doc_id, phrase) `mentions`."""
        sole_id = when(F.min("id") == F.max("id"), F.min("id")).alias("sole_id")
        self._phrases = stage(
            aliases.groupBy("phrase").agg(sole_id, F.min("raw_name").alias("raw_name"))
        )
        self._ambiguous = self._phrases.filter("sole_id IS NULL")
        unambiguous = (
            skew_join(mentions, self._phrases, "phrase")
            .selectExpr("doc_id", "sole_id AS id")
            .dropna()
            .distinct()
        )
        candidates = skew_join(
            aliases.select("phrase", "id").distinct(),
            self._ambiguous,
            "phrase",
            "left_semi",
        )
        self._in_context = stage(
            skew_join(unambiguous, candidates, "id")
            .groupBy("doc_id", "phrase")
            .agg(sole_id)
        )

    def with_ids(self, df: DataFrame, *columns: str) -> DataFrame:
        """Replace each phrase column with `<column>_id`, dropping rows whose phrase is not in the lookup."""
        for column in columns:
            df = skew_join(
                df, self._phrases.selectExpr(f"phrase AS {column}", "sole_id"), column
            )
            df = skew_join(
                df,
                self._in_context.toDF("doc_id", column, "local_id"),
                ["doc_id", column],
                "left",
            )
            resolved_id = expr(f"coalesce(sole_id, local_id, 'name:' || {column})")
            df = df.withColumn(f"{column}_id", resolved_id).drop(
                column, "sole_id", "local_id"
            )
        return df

    def names(self, lookup: DataFrame) -> DataFrame:
        """Return (id, name) for every id that `with_ids` can produce."""
        canonical = lookup.groupBy("entity_id").agg(
            coalesce(F.min("canonical_name"), F.min("raw_name"))
        )
        return canonical.union(
            self._ambiguous.selectExpr("'name:' || phrase", "raw_name")
        ).toDF("id", "name")


def learn_patterns(
    pairs: DataFrame, labels: DataFrame, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Learn (pattern, predicate, inverted, confidence) rows from the (doc_id, src, relation, dst) `labels`.

    In an inverted pattern, the object precedes the subject. Confidence is `winning votes / (total votes + 1)`. The
    smoothing term penalizes patterns seen only once.
    """
    bidirectional_labels = labels.filter(
        "trim(relation) != '' AND src != dst"
    ).selectExpr(
        "doc_id",
        "trim(relation) AS predicate",
        "stack(2, src, dst, false, dst, src, true) AS (first_id, second_id, inverted)",
    )
    labelled = pairs.join(bidirectional_labels, ["doc_id", "first_id", "second_id"])
    votes = labelled.groupBy("pattern", "predicate", "inverted").count()
    top_predicates = votes.groupBy("pattern").agg(
        F.max(struct("count", "predicate", "inverted")).alias("winner"),
        (F.max("count") / (F.sum("count") + 1)).alias("confidence"),
    )
    confident_patterns = top_predicates.filter(col("confidence") >= min_confidence)
    return confident_patterns.select(
        "pattern", "winner.predicate", "winner.inverted", "confidence"
    )


def extract_triples(
    articles: DataFrame,
    examples: DataFrame,
    lookup: DataFrame,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Extract triples using patterns learned from noisy `examples`.

    Returns (doc_id, subject, predicate, object, source, confidence) with canonical entity names.
    """
    aliases = stage(
        distinct_alias_pairs(lookup).withColumn("phrase", _normalize_phrase("raw_name"))
    )
    mentions = stage(
        find_adjacent_mentions(stage(split_article_sentences(articles)), aliases)
    )
    resolver = NameResolver(aliases, mentions.selectExpr("doc_id", "first AS phrase"))
    pairs = stage(
        resolver.with_ids(
            mentions.filter("pattern != ''"), "first", "second"
        ).distinct()
    )
    normalized = stage(
        examples.withColumns(
            {role: _normalize_phrase(role) for role in ("subject", "object")}
        )
    )
    labels = resolver.with_ids(normalized, "subject", "object").select(
        "doc_id", "subject_id", "predicate", "object_id"
    )
    patterns = learn_patterns(
        pairs,
        labels.toDF("doc_id", "src", "relation", "dst").distinct(),
        min_confidence,
    )
    triples = skew_join(pairs, patterns, "pattern").selectExpr(
        "*",
        "if(inverted, second_id, first_id) AS subject_id",
        "if(inverted, first_id, second_id) AS object_id",
    )
    for role in ("subject", "object"):
        triples = skew_join(
            triples, resolver.names(lookup).toDF(f"{role}_id", role), f"{role}_id"
        )
    return triples.groupBy("doc_id", "subject", "predicate", "object").agg(
        lit(SOURCE_EXTRACTED).alias("source"), F.max("confidence").alias("confidence")
    )
