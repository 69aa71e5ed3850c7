"""Exact substring deduplication (Lee et al., 2022) using a sparse suffix array.

`repeat_candidates` selects candidate suffixes and `prefix_doubling` ranks them. Suffixes that still share a rank at
the length threshold identify the bytes to remove.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    expr,
    get,
    length,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
    substring,
    when,
    zip_with,
)

from knotwork.llm.columns import (
    evaluate_once,
    null_to_empty,
    row_fingerprint,
    unique_column_name,
    with_struct_fields,
    words,
)
from knotwork.llm.prefix_doubling import SEED_BYTES, find_repeated_positions
from knotwork.llm.repeat_candidates import (
    deduplicate_segments,
    find_candidate_occurrences,
    with_candidate_starts,
)
from knotwork.llm.scratch import scratch_space
from knotwork.operators.relational import skew_join
from knotwork.sources.staging import stage

MIN_REPEAT_BYTES = 400
MAX_PHRASE_WORDS = 50

# Prose averages at least three letters plus a space per word.
_MIN_BYTES_PER_WORD = 4

# A UTF-8 character has up to three continuation bytes, all in this range.
_CONTINUATION_BYTES = (b"\x80", b"\xbf")
_MAX_CONTINUATION_BYTES = 3


def mark_repeats(
    documents: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    seed_bytes: int = SEED_BYTES,
    name: str = "repeats",
) -> DataFrame:
    """Add column `name` with the maximal (start, end) byte ranges of `text` covered by repeats of at least `min_bytes`.

    A substring is a repeat if it also occurs at another position in any text, including overlapping positions. Every
    occurrence is marked, so no tie-breaking is needed. Texts are processed as UTF-8 without truncation, and matches
    never cross document boundaries. Null and empty texts have no ranges. Each row is a separate document regardless
    of its other columns, so the entire text of a duplicate row counts as repeated.
    """
    if min(min_bytes, seed_bytes) < 1:
        raise ValueError("Repeats and seeds must have one byte at least")
    texts = documents.select(
        row_fingerprint(documents).alias("key"), _encode_utf8("text").alias("text")
    )
    with scratch_space(documents.sparkSession) as retain:
        occurrences = find_candidate_occurrences(texts, min_bytes)
        segments = deduplicate_segments(texts, occurrences)
        repeated = find_repeated_positions(
            with_candidate_starts(segments, min_bytes), min_bytes, seed_bytes
        )
        # All windows of a segment overlap at its anchor, so the repeated windows form one contiguous range.
        bounds = repeated.groupBy("string_id").agg(
            F.min("position").alias("low"), F.max("position").alias("high")
        )
        bounds = bounds.join(segments.select("string_id", "segment"), "string_id")
        span = expr(
            f"struct(start + low AS start, last_start + high + {min_bytes} AS end)"
        )
        spans = (
            skew_join(occurrences, bounds, "segment")
            .groupBy("key")
            .agg(collect_list(span).alias("spans"))
        )
        ranges = retain(
            stage(
                spans.select(
                    "key",
                    evaluate_once(sort_array("spans"), _merge_spans).alias("ranges"),
                )
            )
        )
    key_col = unique_column_name(documents, "key")
    keyed = documents.withColumn(key_col, row_fingerprint(documents)).drop(name)
    marked = skew_join(keyed, ranges.toDF(key_col, name), key_col, "left").drop(key_col)
    return marked.withColumn(name, coalesce(name, array()))


def remove_repeats(
    documents: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    length_column: str | None = None,
    should_remove: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Remove the ranges found by `mark_repeats` from `text` and drop documents that become empty.

    `should_remove` is an optional predicate on the text of each range. Characters split by a range boundary are also
    removed to keep the text valid UTF-8. `length_column` is set to the remaining character count. Documents with
    nothing to remove, including null and empty ones, are returned unchanged.
    """
    ranges_col = unique_column_name(documents, "repeats")
    cleaned_col = unique_column_name(documents, "rest")
    marked = mark_repeats(documents, min_bytes, name=ranges_col)
    if should_remove:
        marked = marked.withColumn(
            ranges_col, _filter_ranges("text", ranges_col, should_remove)
        )
    cleaned = when(
        size(ranges_col) > 0,
        remove_byte_ranges("text", ranges_col, whole_characters=True).cast("string"),
    )
    marked = with_struct_fields(marked, struct(cleaned.alias(cleaned_col)))
    updates = {"text": coalesce(cleaned_col, "text")}
    if length_column:
        updates[length_column] = coalesce(length(cleaned_col), length_column)
    return (
        marked.filter(~col(cleaned_col).eqNullSafe(""))
        .withColumns(updates)
        .drop(ranges_col, cleaned_col)
    )


def remove_long_passages(
    documents: DataFrame,
    max_words: int = MAX_PHRASE_WORDS,
    min_bytes: int = MIN_REPEAT_BYTES,
    length_column: str | None = None,
) -> DataFrame:
    """Apply `remove_repeats` to repeated passages with more than `max_words` words or at least `min_bytes` bytes.

    A byte threshold alone either misses passages of short words or removes stock phrases of long words, and a word
    threshold alone misses scripts without spaces. The search therefore uses the minimum byte length of `max_words`
    words of prose, and passages that are short by both measures are kept.
    """

    def is_long(passage: Column) -> Column:
        return (octet_length(passage) >= min_bytes) | (size(words(passage)) > max_words)

    return remove_repeats(
        documents,
        min(max_words * _MIN_BYTES_PER_WORD, min_bytes),
        length_column,
        is_long,
    )


def remove_byte_ranges(
    text_col: str, ranges_col: str, whole_characters: bool = False
) -> Column:
    """Return the UTF-8 bytes of `text_col` outside the sorted ranges, optionally dropping partial characters."""

    def concat_remaining_bytes(data: Column) -> Column:
        def slice_bytes(start: Column, end: Column) -> Column:
            if whole_characters:
                start = _find_character_boundary(data, start, 1)
                end = _find_character_boundary(data, end, -1)
            return substring(data, start + 1, end - start).cast("string")

        starts = array_prepend(col(ranges_col)["end"], 0)
        ends = array_append(col(ranges_col)["start"], length(data))
        return array_join(zip_with(starts, ends, slice_bytes), "").cast("binary")

    return evaluate_once(_encode_utf8(text_col), concat_remaining_bytes)


def _encode_utf8(text_col: str) -> Column:
    return null_to_empty(text_col).cast("binary")


def _filter_ranges(
    text_col: str, ranges_col: str, predicate: Callable[[Column], Column]
) -> Column:
    """Return the byte ranges whose substring of `text_col` satisfies `predicate`."""

    def apply_filter(data: Column) -> Column:
        def matches_predicate(span: Column) -> Column:
            return predicate(
                substring(data, span["start"] + 1, span["end"] - span["start"]).cast(
                    "string"
                )
            )

        return F.filter(ranges_col, matches_predicate)

    return evaluate_once(_encode_utf8(text_col), apply_filter)


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans. Both starts and ends must be in ascending order."""
    first_spans = F.filter(
        spans,
        lambda span, i: coalesce(get(spans, i - 1)["end"] < span["start"], lit(True)),
    )
    last_spans = F.filter(
        spans,
        lambda span, i: coalesce(span["end"] < get(spans, i + 1)["start"], lit(True)),
    )
    return zip_with(
        first_spans, last_spans, lambda first, last: first.withField("end", last["end"])
    )


def _find_character_boundary(data: Column, position: Column, direction: int) -> Column:
    """Return the nearest UTF-8 character boundary in the given direction."""
    offsets = (
        position + direction * distance
        for distance in range(_MAX_CONTINUATION_BYTES + 1)
    )
    boundaries = (
        when(~substring(data, offset + 1, 1).between(*_CONTINUATION_BYTES), offset)
        for offset in offsets
    )
    return coalesce(*boundaries, position)
