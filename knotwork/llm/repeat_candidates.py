"""Select the candidate suffixes that must be ranked to find all repeated windows in a corpus.

A window is a fixed-length byte substring. Ranking every position would shuffle on the order of a hundred times the
corpus size. Three pruning steps avoid that without missing any repeated byte:

1. Each window has an anchor, a content-defined substring chosen by winnowing (Schleimer, Wilkerson and Aiken, 2003).
   Consecutive windows with the same anchor form a segment. Identical windows have identical anchors, so a segment
   with a unique anchor contains no repeats.
2. Identical segments have the same ranks at every position, so they are deduplicated and counted in `copies`.
3. Two segments share the windows between their branch points, where their texts diverge before and after the anchor.
   The first and last of those windows cover the rest, so only windows that start or end at a branch point are ranked.

Segments are identified by 128-bit hashes.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    struct,
    substring,
    transform,
    when,
)

from knotwork.functions.shipping import register_module_by_value
from knotwork.llm.batches import slice_batches_by_bytes
from knotwork.llm.columns import evaluate_once
from knotwork.operators.relational import skew_join
from knotwork.sources.staging import stage, temporary_stages

register_module_by_value(__name__)

# Each row is a run of `copies` consecutive identical segments, as in periodic text. `lead` is the anchor's offset.
_OCCURRENCES_SCHEMA = "start int, last_start int, length int, lead int, anchor bigint, segment binary, copies bigint"
_BRANCH_POINTS_SCHEMA = "anchor bigint, is_before boolean, depth int, context binary"

# Longer texts are segmented in chunks of this size to bound task memory.
_BYTES_AT_ONCE = 2**20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MASK = np.uint64(2**32 - 1)


def anchor_bytes(window: int) -> int:
    """Return the anchor length. Longer anchors have fewer chance matches but give shorter segments and more rows."""
    return max(window // 4, 1)


def find_candidate_occurrences(texts: DataFrame, window: int) -> DataFrame:
    """Segment the (key, text) rows and stage the segment occurrences whose anchor appears more than once."""
    schema = f"key {texts.schema['key'].dataType.simpleString()}, {_OCCURRENCES_SCHEMA}"
    with temporary_stages() as keep:
        eligible_texts = texts.filter(octet_length("text") >= window)
        occurrences = stage(
            eligible_texts.mapInArrow(partial(_segment_batches, window), schema)
        )
        repeated_anchors = (
            occurrences.groupBy("anchor")
            .agg(F.sum("copies").alias("total"))
            .filter("total > 1")
        )
        return keep(
            stage(skew_join(occurrences, repeated_anchors, "anchor", "left_semi"))
        )


def deduplicate_segments(texts: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Stage one row per distinct segment, with its `bytes`, number of `copies` and a compact `string_id`."""
    representative = F.min(struct("key", "start", "length", "lead")).alias("example")
    segments = occurrences.groupBy("anchor", "segment").agg(
        F.sum("copies").alias("copies"), representative
    )
    segment_span = struct(
        "anchor", "segment", "copies", "example.lead", "example.start", "example.length"
    )
    spans_by_key = segments.groupBy("example.key").agg(
        collect_list(segment_span).alias("requests")
    )

    def extract_bytes(data: Column) -> Column:
        return transform(
            "requests",
            lambda span: span.withField(
                "bytes", substring(data, span.start + 1, span.length)
            ),
        )

    extracted = (
        texts.dropDuplicates(["key"])
        .join(spans_by_key, "key")
        .select(inline(evaluate_once(col("text"), extract_bytes)))
    )
    return stage(
        extracted.drop("start", "length").withColumn(
            "string_id", monotonically_increasing_id()
        )
    )


def with_candidate_starts(segments: DataFrame, window: int) -> DataFrame:
    """Add the `starts` of the windows that must be ranked to determine which bytes of a segment are repeated."""
    last_start = F.length("bytes") - window
    branch_starts = transform(
        coalesce("leads", array()), lambda lead: col("lead") - lead
    )
    boundary_starts = when(col("copies") > 1, array(lit(0), last_start)).otherwise(
        array()
    )
    starts = evaluate_once(
        last_start,
        lambda limit: F.filter(
            array_union(branch_starts, boundary_starts),
            lambda start: start.between(0, limit),
        ),
    )
    return skew_join(
        segments, _compute_branch_offsets(segments, window), "anchor", "left"
    ).withColumn("starts", starts)


def _segment_batches(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield segments chunk by chunk from zero-copy views of the texts, so long texts need no extra memory."""
    column_names = [
        "key",
        "start",
        "last_start",
        "length",
        "lead",
        "anchor",
        "segment",
        "copies",
    ]
    for batch in slice_batches_by_bytes(batches, "text", _BYTES_AT_ONCE):
        texts = _to_memoryviews(batch["text"])
        for offset in range(0, max(map(len, texts)) - window + 1, _BYTES_AT_ONCE):
            chunk_segments = [
                _extract_segments(
                    row_index,
                    offset,
                    bytes(text[offset : offset + _BYTES_AT_ONCE + window - 1]),
                    window,
                )
                for row_index, text in enumerate(texts)
                if offset + window <= len(text)
            ]
            row_indices, *span_arrays, anchors, digests, copies = map(
                np.concatenate, zip(*chunk_segments)
            )
            columns = [
                batch["key"].take(row_indices),
                *(pa.array(values, pa.int32()) for values in span_arrays),
            ]
            yield pa.record_batch(
                [*columns, anchors, pa.array(digests.tolist(), pa.binary()), copies],
                column_names,
            )


def _to_memoryviews(texts: pa.Array) -> list[memoryview]:
    """Return zero-copy views of a binary array's values, which must be non-null. Indexing the array would copy them."""
    _, offsets, data = texts.buffers()
    offset_dtype = np.int64 if pa.types.is_large_binary(texts.type) else np.int32
    bounds = np.frombuffer(offsets, offset_dtype, texts.offset + len(texts) + 1)[
        texts.offset :
    ]
    return [memoryview(data)[start:end] for start, end in pairwise(bounds)]


def _extract_segments(
    row_index: int, offset: int, data: bytes, window: int
) -> tuple[np.ndarray, ...]:
    """Return a row index column followed by the `_OCCURRENCES_SCHEMA` columns for the text chunk at `offset`."""
    window_anchors = _find_anchor_positions(data, window)
    width = anchor_bytes(window)
    starts, last_windows = _runs(window_anchors)
    # Periodic text can have a segment at every byte, too many to materialize as Python objects.
    bounds = zip(memoryview(starts), memoryview(last_windows + window))
    digests = np.fromiter(
        (xxhash.xxh3_128_digest(data[start:end]) for start, end in bounds),
        "V16",
        len(starts),
    )
    run_starts, run_ends = _runs(digests)
    anchor_positions = window_anchors[starts[run_starts]]
    anchor_hashes = b"".join(
        [
            xxhash.xxh3_64_digest(data[pos : pos + width])
            for pos in anchor_positions.tolist()
        ]
    )
    return (
        np.full(len(run_starts), row_index),
        offset + starts[run_starts],
        offset + starts[run_ends],
        last_windows[run_starts] + window - starts[run_starts],
        anchor_positions - starts[run_starts],
        np.frombuffer(anchor_hashes, "<i8"),
        digests[run_starts],
        run_ends - run_starts + 1,
    )


def _find_anchor_positions(data: bytes, window: int) -> np.ndarray:
    """Return each window's anchor position: the start of the leftmost substring with the minimum prefix hash."""
    width = anchor_bytes(window)
    num_positions = len(data) - width + 1
    candidates_per_window = window - width + 1
    prefixes = np.ndarray(num_positions, "<u8", data + bytes(8), strides=1) & np.uint64(
        256 ** min(width, 8) - 1
    )
    rolling_min = (prefixes * _HASH_MULTIPLIER) & ~_POSITION_MASK | np.arange(
        num_positions, dtype=np.uint64
    )
    span = 1
    while span < candidates_per_window:
        step = min(span, candidates_per_window - span)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        span = span + step
    return (rolling_min & _POSITION_MASK).view(np.int64)


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each run of equal values."""
    boundaries = np.flatnonzero(values[1:] != values[:-1])
    return np.concatenate([[0], boundaries + 1]), np.concatenate(
        [boundaries, [len(values) - 1]]
    )


def _compute_branch_offsets(segments: DataFrame, window: int) -> DataFrame:
    """Return each anchor's `leads`: its offsets within the windows that start or end at a branch point.

    In sorted order, the common prefix length of any two strings equals that of some adjacent pair. Range partitioning
    spreads the contexts of a frequent anchor across tasks, and a second scan over each partition's first and last
    context handles the pairs that cross partition boundaries.
    """
    width = anchor_bytes(window)
    # Reversing the hex digits also swaps the nibbles of each byte, which does not change where two strings diverge.
    left_context = "unhex(reverse(hex(substring(bytes, 1, lead))))"
    right_context = f"substring(bytes, lead + {width + 1})"
    candidates = skew_join(
        segments,
        segments.groupBy("anchor").count().filter("count > 1"),
        "anchor",
        "left_semi",
    )
    stack_expr = f"stack(2, true, {left_context}, false, {right_context}) AS (is_before, context)"
    contexts = candidates.selectExpr("anchor", stack_expr, "string_id")
    sort_keys = ["anchor", "is_before", "context"]
    scanned = stage(
        contexts.orderBy(*sort_keys, "string_id")
        .select(*sort_keys)
        .mapInArrow(_scan_branch_points, _BRANCH_POINTS_SCHEMA)
    )
    boundaries = (
        scanned.filter("context IS NOT NULL")
        .select(*sort_keys)
        .repartition("anchor")
        .sortWithinPartitions(*sort_keys)
    )
    branch_points = scanned.union(
        boundaries.mapInArrow(_scan_branch_points, _BRANCH_POINTS_SCHEMA)
    )
    lead = when(col("is_before"), col("depth")).otherwise(window - width - col("depth"))
    return branch_points.groupBy("anchor").agg(collect_set(lead).alias("leads"))


def _scan_branch_points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the common prefix length (`depth`) of sorted neighbours, and the partition's first and last `context`."""
    schema = pa.schema(
        {
            "anchor": pa.int64(),
            "is_before": pa.bool_(),
            "depth": pa.int32(),
            "context": pa.binary(),
        }
    )
    prev_key = prev_context = None
    for batch in batches:
        output_rows = set()
        for *group_key, context in zip(*batch.to_pydict().values()):
            if prev_key is None:
                output_rows.add((*group_key, None, context))
            elif prev_key == group_key:
                output_rows.add(
                    (*group_key, _common_prefix_length(prev_context, context), None)
                )
            prev_key, prev_context = group_key, context
        if output_rows:
            yield pa.record_batch(list(zip(*output_rows)), schema=schema)
    if prev_key is not None:
        yield pa.record_batch(
            [[value] for value in (*prev_key, None, prev_context)], schema=schema
        )


def _common_prefix_length(left: bytes, right: bytes) -> int:
    length = min(len(left), len(right))
    diff_bits = int.from_bytes(left[:length]) ^ int.from_bytes(right[:length])
    return length - (diff_bits.bit_length() + 7) // 8
