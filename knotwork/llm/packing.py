"""Best-fit packing of pieces into training sequences (Ding et al., 2024), in bulk-synchronous rounds.

Each round opens a lower bound on the number of new sequences the pending pieces need, then range-sorts the pieces
together with the gaps (the remaining capacity of each sequence) by descending size. Bracket matching over that order
assigns each piece the smallest gap that fits it and is not taken by a longer piece. Pieces competing for gaps of the
same size are matched by rank. Gaps then shrink by the assigned lengths, and unmatched pieces move to the next round.

Pieces and gaps stay distributed. Only their counts per size are collected to the driver.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    desc,
    expr,
    lag,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
    xxhash64,
)

from knotwork.llm.columns import integer_array, unique_column_name
from knotwork.llm.scratch import scratch_space
from knotwork.operators.relational import number_rows
from knotwork.sources.staging import stage, temporary_stages

# Pieces are grouped into size classes by how many fit in a sequence: one, two, or more. Finer classes would pack
# slightly tighter, at the cost of about one extra round each.
LONG_CLASSES = 2


def pack_best_fit(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a `sequence_id` and `offset` such that no sequence exceeds `capacity`.

    Pieces are laid out contiguously from offset 0, longest first. Each row is a separate piece, and ties in `length`
    are broken by a hash of the row's input position. Rows whose length is null, below 1 or above `capacity` cannot be
    packed and get nulls. Sequence ids are not necessarily consecutive.
    """
    id_col = unique_column_name(pieces, "serial")
    with scratch_space(pieces.sparkSession) as keep:
        indexed = keep(
            stage(
                pieces.drop("sequence_id", "offset").withColumn(
                    id_col, monotonically_increasing_id()
                )
            )
        )
        valid = indexed.filter(col("length").between(1, capacity))
        assigned = _assign_sequences(
            valid.selectExpr(
                "false AS is_gap", "int(length) AS size", f"{id_col} AS id"
            ),
            capacity,
        )
        sequence_window = Window.partitionBy("sequence_id").orderBy(desc("size"), "id")
        offset = F.sum("size").over(sequence_window) - col("size")
        placements = keep(
            stage(
                assigned.select(
                    col("id").alias(id_col), "sequence_id", offset.alias("offset")
                )
            )
        )
    return indexed.join(placements, id_col, "left").drop(id_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its `length`, concatenated token `ids`, and piece `doc_ids` and `offsets`."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    sequences = (
        packed.dropna(subset="sequence_id")
        .groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), parts)
    )
    return sequences.select(
        "sequence_id",
        "length",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )


def _assign_sequences(state: DataFrame, capacity: int) -> DataFrame:
    """Return (id, size, sequence_id) per piece, given an (is_gap, size, id) row per pending piece and open gap."""
    assigned = state.selectExpr("id", "size", "id AS sequence_id").limit(0)
    num_sequences = 0
    while True:
        piece_counts, gap_counts = counts = np.zeros((2, capacity + 1), np.int64)
        for is_gap, size, count in state.groupBy("is_gap", "size").count().collect():
            counts[int(is_gap), size] = count
        if not piece_counts.any():
            return assigned
        num_new = _min_sequences_needed(piece_counts, gap_counts)
        new_gaps = state.sparkSession.range(
            num_sequences, num_sequences + num_new
        ).selectExpr("true", str(capacity), "id")
        gap_counts[capacity] += num_new
        num_sequences += num_new
        matched = _match_pieces_to_gaps(state.union(new_gaps), piece_counts, gap_counts)
        assigned = assigned.union(
            matched.filter("NOT is_gap").select(*assigned.columns).dropna()
        )
        state = _next_state(matched)


def _min_sequences_needed(piece_counts: np.ndarray, gap_counts: np.ndarray) -> int:
    """Return a lower bound on the new sequences needed, from the volume and count of pieces at or above each size.

    Only the longest size class of pending pieces is considered. Shorter pieces should fill the gaps in its sequences
    before new sequences are opened for them.
    """
    capacity, sizes, lengths = (
        len(gap_counts) - 1,
        np.arange(len(gap_counts)),
        np.flatnonzero(piece_counts),
    )
    size_classes = np.minimum(capacity // lengths, LONG_CLASSES + 1)
    lengths, gap_sizes = lengths[size_classes == size_classes[-1]], np.flatnonzero(
        gap_counts
    )
    excess_volume = _reverse_cumsum((piece_counts - gap_counts) * sizes)[lengths].max()
    free_slots = np.array(
        [gap_counts[gap_sizes] @ (gap_sizes // length) for length in lengths]
    )
    excess_pieces = _reverse_cumsum(piece_counts)[lengths] - free_slots
    return int(
        max(
            0,
            -(-excess_volume // capacity),
            (-(-excess_pieces // (capacity // lengths))).max(),
        )
    )


def _reverse_cumsum(values: np.ndarray) -> np.ndarray:
    return np.cumsum(values[::-1])[::-1]


def _match_pieces_to_gaps(
    state: DataFrame, piece_counts: np.ndarray, gap_counts: np.ndarray
) -> DataFrame:
    """Stage the pieces with their assigned `sequence_id` (null if unmatched) and the usable gaps with their own.

    A gap that fits the longest piece several times is exploded into that many slots (`bid`), so short pieces need few
    rounds. The nesting depth of a row is the running count of slots minus the number of preceding pieces. Slots and
    pieces alternate within a depth, and each piece is matched to the preceding slot. A depth has at most two rows of
    each size, which bounds the size of the window partitions.
    """
    min_length, max_length = np.flatnonzero(piece_counts)[[0, -1]].tolist()
    sizes = np.arange(len(gap_counts))
    slot_counts = (
        gap_counts * np.maximum(sizes // max_length, 1) * (sizes >= min_length)
    )
    exploded = state.filter(col("size") >= min_length).selectExpr(
        "*",
        f"explode(sequence(1, if(is_gap, greatest(size DIV {max_length}, 1), 1))) AS bid",
    )

    def lookup_by_size(values: np.ndarray) -> Column:
        return integer_array(values)[col("size")]

    # The sort position counts both slots and pieces; the count of the other row type follows from the size histograms.
    position = col("position")
    depth = when(
        col("is_gap"),
        position + 1 - 2 * lookup_by_size(_reverse_cumsum(piece_counts) - piece_counts),
    )
    depth = depth.otherwise(2 * lookup_by_size(_reverse_cumsum(slot_counts)) - position)
    matched_gap_id = lag("id").over(Window.partitionBy(depth).orderBy(position))
    # A gap's slots sort together, so they get pieces of similar length. The hash spreads out copies of a document.
    sort_keys = [desc("size"), desc("is_gap"), xxhash64("id")]
    with temporary_stages() as keep:
        ranked = number_rows(exploded, sort_keys, "position")
        sequence_id = when(col("is_gap"), col("id")).otherwise(matched_gap_id)
        return keep(
            stage(ranked.select(*state.columns, sequence_id.alias("sequence_id")))
        )


def _next_state(matched: DataFrame) -> DataFrame:
    """Return the unmatched pieces and the remaining capacity of each gap."""
    remaining_size = expr(
        "int(max(if(is_gap, size, 0)) - sum(if(is_gap, 0, size))) AS size"
    )
    gaps = (
        matched.dropna()
        .groupBy("sequence_id")
        .agg(remaining_size)
        .selectExpr("true", "size", "sequence_id")
    )
    return matched.filter("sequence_id IS NULL").drop("sequence_id").union(gaps)
