"""Suffix ranking by distributed prefix doubling (Manber and Myers, 1993), up to a maximum prefix length.

A position's rank identifies the fixed-width substring that starts there. Each round pairs it with the rank at an
offset, then sorts and ranks the pairs, which roughly doubles the width. A position with a unique rank cannot start a
repeat and is pruned (Dementiev et al., 2008).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    flatten,
    inline,
    monotonically_increasing_id,
    struct,
    substring,
    transform,
    xxhash64,
)

from knotwork.llm.columns import evaluate_once
from knotwork.operators.relational import skew_join
from knotwork.sources.staging import discard, stage, stage_and_count

# Substrings of up to this many bytes use a 64-bit hash as their initial rank, which avoids a shuffle.
SEED_BYTES = 50


def find_repeated_positions(
    strings: DataFrame, window: int, seed_bytes: int = SEED_BYTES
) -> DataFrame:
    """Return (string_id, position) for the `starts` whose `window`-byte substring also occurs at another start.

    `strings` has the columns `string_id`, `bytes`, `starts` and `copies`; each string must be short enough to fit in
    one window partition. A string with multiple copies counts as repeated. Positions between two starts may also be
    returned, but only if they are repeated.
    """
    width, offsets = _plan_doubling_rounds(window, seed_bytes)
    pairs = stage(_build_seed_pairs(strings, width, offsets))
    for offset in offsets[1:]:
        ranks = _rank_shared_pairs(pairs)
        next_pairs, num_remaining = stage_and_count(
            _pair_ranks(_rerank(pairs, ranks), offset)
        )
        discard(pairs)
        discard(ranks)
        pairs = next_pairs
        if not num_remaining:
            return pairs.select("string_id", "position")
    return _rerank(pairs, _rank_shared_pairs(pairs)).select("string_id", "position")


def _plan_doubling_rounds(window: int, seed_bytes: int) -> tuple[int, list[int]]:
    """Return the seed width and the offset for each round. The halves of an odd width overlap by one byte."""
    width, offsets = window, []
    while width > seed_bytes or not offsets:
        offsets.insert(0, width // 2)
        width -= width // 2
    return width, offsets


def _build_seed_pairs(strings: DataFrame, width: int, offsets: list[int]) -> DataFrame:
    """Build the first round's rank pairs, only at the positions that the final ranks of `starts` depend on."""
    distances = {0}
    for offset in offsets[1:]:
        distances |= {distance + offset for distance in distances}
    positions = transform(
        "starts",
        lambda start: array(*(start + distance for distance in sorted(distances))),
    )

    def build_pairs(data: Column) -> Column:
        def build_pair(position: Column) -> Column:
            left, right = (
                xxhash64(substring(data, position + shift + 1, width))
                for shift in (0, offsets[0])
            )
            return struct(
                position.alias("position"),
                left.alias("left_rank"),
                right.alias("right_rank"),
            )

        return transform(array_distinct(flatten(positions)), build_pair)

    return strings.select(
        "string_id", "copies", inline(evaluate_once(col("bytes"), build_pairs))
    )


def _rank_shared_pairs(pairs: DataFrame) -> DataFrame:
    """Sort and rank the pairs that occur more than once. Aggregating first means a frequent pair is sorted once."""
    repeated = (
        pairs.groupBy("left_rank", "right_rank")
        .agg(F.sum("copies").alias("total"))
        .filter("total > 1")
    )
    sorted_pairs = repeated.drop("total").orderBy("left_rank", "right_rank")
    return stage(sorted_pairs.withColumn("rank", monotonically_increasing_id()))


def _rerank(pairs: DataFrame, ranks: DataFrame) -> DataFrame:
    return skew_join(pairs, ranks, ["left_rank", "right_rank"]).drop(
        "left_rank", "right_rank"
    )


def _pair_ranks(ranked: DataFrame, offset: int) -> DataFrame:
    """Pair each rank with the one `offset` bytes ahead. If that was pruned as unique, the pair is pruned too."""
    offset_window = (
        Window.partitionBy("string_id").orderBy("position").rangeBetween(offset, offset)
    )
    paired = ranked.withColumn(
        "right_rank", F.max("rank").over(offset_window)
    ).withColumnRenamed("rank", "left_rank")
    return paired.filter("right_rank IS NOT NULL")
