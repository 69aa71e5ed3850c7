"""Heuristic quality rules (Rae et al., 2021): a table of thresholds, compiled into one pass of column expressions.

There is no shuffle and no Python runs on the executors. The cost per document is linear in its length, except for
sorting its word trigrams.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from knotwork.llm.columns import (
    WORD_PATTERN,
    evaluate_once,
    null_to_empty,
    with_struct_fields,
    words,
)

SYMBOL_PATTERN = r"[#*$%&|<>]"
BULLET_LINE_PATTERN = r"^\s*[-*•‣◦·]\s"
ELLIPSES = ("...", "…")
REPEAT_WINDOW = 3

# The most common function words in English, German, French and Spanish, one language per line.
STOP_WORDS = """
    the of and to a in is that it for was on with as be by are this at from have
    der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als
    de la le et les des en un du une que est pour qui dans par pas au sur avec
    de la que el en y los se del las un por con no una su para es al lo
""".split()

# Metrics available to thresholds, as (numerator, denominator) columns. Plain counts have no denominator.
QUALITY_METRICS = {
    "words": ("n_words", None),
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "duplicate_line_char_share": ("dup_line_chars", "line_chars"),
    "bullet_line_share": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": ("n_ellipsis_lines", "n_lines"),
}


@dataclass(frozen=True)
class Threshold:
    """Inclusive bounds on one of the `QUALITY_METRICS`."""

    measure: str
    minimum: float = float("-inf")
    maximum: float = float("inf")

    def __post_init__(self) -> None:
        if self.measure not in QUALITY_METRICS:
            raise ValueError(
                f"Unknown measure {self.measure!r}; choose from {', '.join(QUALITY_METRICS)}"
            )

    def is_broken(self) -> Column:
        """Check whether the metric derived from `compute_text_counts` is out of bounds. A zero denominator passes."""
        numerator, denominator = QUALITY_METRICS[self.measure]
        value = try_divide(numerator, denominator) if denominator else col(numerator)
        return coalesce(~value.between(self.minimum, self.maximum), lit(False))


# Language-independent rules: reject text that is too short to evaluate or mostly repetitive.
BASE_THRESHOLDS = (
    Threshold("words", minimum=50),
    Threshold("repeated_word_share", maximum=0.5),
)

PROSE_THRESHOLDS = (
    *BASE_THRESHOLDS,
    Threshold("mean_word_length", minimum=3, maximum=10),
    Threshold("symbols_per_word", maximum=0.1),
    Threshold("stop_word_share", minimum=0.04),
    Threshold("duplicate_line_char_share", maximum=0.3),
    Threshold("bullet_line_share", maximum=0.9),
    Threshold("ellipsis_line_share", maximum=0.3),
)


def apply_quality_rules(
    documents: DataFrame,
    thresholds: Sequence[Threshold] = PROSE_THRESHOLDS,
    stop_words: Iterable[str] = STOP_WORDS,
) -> DataFrame:
    """Add the `compute_text_counts` columns for `text`, an array of `failed` metrics, and a `kept` flag.

    Each row is evaluated independently on its full, untruncated text, so duplicate rows get the same result and nulls
    in other columns have no effect. Null or empty text has counts of 0. Bounds are inclusive.
    """
    with_counts = with_struct_fields(
        documents, compute_text_counts(col("text"), stop_words)
    )
    failed_metrics = array(
        *(when(threshold.is_broken(), threshold.measure) for threshold in thresholds)
    )
    evaluated = with_counts.withColumn(
        "failed", array_compact(failed_metrics.cast("array<string>"))
    )
    return evaluated.withColumn("kept", size("failed") == 0)


def compute_text_counts(text: Column, stop_words: Iterable[str] = STOP_WORDS) -> Column:
    """Return a struct of the counts used to compute `QUALITY_METRICS`. Lengths are in code points.

    Only lines containing a word are counted, and a line is a duplicate if it equals an earlier one. Stop words match
    in lowercase or capitalised form.
    """
    text = null_to_empty(text)
    stop_word_variants = sorted(
        {variant for word in stop_words for variant in (word, word.capitalize())}
    )

    def build_counts(tokens: Column, lines: Column) -> Column:
        distinct_lines = array_distinct(lines)
        counts = {
            "n_words": size(tokens),
            "word_chars": _total_length(tokens),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_stop_words": size(
                F.filter(tokens, lambda token: token.isin(stop_word_variants))
            ),
            "n_repeat_words": _count_words_in_repeated_ngrams(tokens),
            "n_lines": size(lines),
            "line_chars": _total_length(lines),
            "n_dup_lines": size(lines) - size(distinct_lines),
            "dup_line_chars": _total_length(lines) - _total_length(distinct_lines),
            "n_bullet_lines": size(
                F.filter(lines, lambda line: line.rlike(BULLET_LINE_PATTERN))
            ),
            "n_ellipsis_lines": size(F.filter(lines, _ends_with_ellipsis)),
        }
        return struct(
            *(value.cast("bigint").alias(name) for name, value in counts.items())
        )

    content_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return evaluate_once(
        words(text),
        lambda tokens: evaluate_once(
            content_lines, lambda lines: build_counts(tokens, lines)
        ),
    )


def _total_length(strings: Column) -> Column:
    return length(array_join(strings, ""))


def _ends_with_ellipsis(line: Column) -> Column:
    ascii_ellipsis, unicode_ellipsis = ELLIPSES
    return line.endswith(ascii_ellipsis) | line.endswith(unicode_ellipsis)


def _count_words_in_repeated_ngrams(tokens: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    Sorting makes equal n-grams adjacent. All n-grams are first sorted as packed integers (hash in the high 32 bits,
    start index in the low 32), and only those that share a hash are sorted again by their text.
    """
    num_ngrams = size(tokens) - (REPEAT_WINDOW - 1)

    def get_ngram(start: Column) -> list[Column]:
        return [tokens[start + offset] for offset in range(REPEAT_WINDOW)]

    def pack_ngram(start: Column) -> Column:
        return shiftleft(xxhash64(*get_ngram(start)), 32).bitwiseOR(start)

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**32 - 1).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("phrase"), start.alias("start")
        )

    def count_covered_words(starts: Column) -> Column:
        gaps = transform(starts, lambda start, index: start - get(starts, index - 1))
        return aggregate(
            gaps, lit(0), lambda acc, gap: acc + least(gap, lit(REPEAT_WINDOW))
        )

    candidates = _find_duplicates_by_key(
        transform(sequence(lit(0), num_ngrams - 1), pack_ngram),
        lambda packed: shiftright(packed, 32),
    )
    repeated = _find_duplicates_by_key(
        transform(candidates, unpack_ngram), lambda candidate: candidate["phrase"]
    )
    return when(
        num_ngrams > 1,
        evaluate_once(sort_array(repeated["start"]), count_covered_words),
    ).otherwise(0)


def _find_duplicates_by_key(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return the values whose key occurs more than once. Their natural ordering must sort by that key first."""

    def select_duplicates(sorted_values: Column) -> Column:
        def has_duplicate_key(value: Column, index: Column) -> Column:
            return key(value).isin(
                key(get(sorted_values, index - 1)), key(get(sorted_values, index + 1))
            )

        return F.filter(sorted_values, has_duplicate_key)

    return evaluate_once(sort_array(values), select_duplicates)
