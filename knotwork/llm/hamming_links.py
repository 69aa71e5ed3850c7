"""Link 64-bit fingerprints within a Hamming distance threshold, using pivot distance tables (Mico et al., 1994).

Each fingerprint gets a vector of distances to fixed reference fingerprints, the pivots. By the triangle inequality,
the largest coordinate difference between two such vectors is a lower bound on the Hamming distance. Pairs whose bound
exceeds the threshold are pruned, and the remaining candidates are verified exactly.

The table is partitioned into cells so that no task needs all of it. The bits are split into blocks, matching
fingerprints differ in at most `max_distance` blocks, and each combination of equal blocks defines a cell. A large
cluster of near-duplicates skews a few cells, which are split recursively on the bits that still vary. No step loses a
matching pair.
"""

from functools import partial
from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    ceil,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from knotwork.functions.shipping import register_module_by_value
from knotwork.operators.relational import skew_join
from knotwork.sources.staging import stage, stage_and_count, stage_and_measure

register_module_by_value(__name__)

FINGERPRINT_BITS = 64
NUM_PIVOTS = 32

# Larger cells are split into tiles of this size, and each pair of tiles is compared in a separate task.
TILE_ROWS = 512


def find_hamming_links(
    fingerprints: DataFrame, max_distance: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return (a, b) edges with the same connected components as all `fingerprint` pairs within `max_distance` bits."""
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(
            f"The distance must be from 0 to {FINGERPRINT_BITS - 1}, not {max_distance}"
        )
    pivots = np.random.default_rng(0).integers(-(2**63), 2**63, NUM_PIVOTS).tolist()
    distances = array(
        *(
            bit_count(col("fingerprint").bitwiseXOR(pivot)).cast("tinyint")
            for pivot in pivots
        )
    )
    distances_df, num_rows = stage_and_count(
        fingerprints.distinct().withColumn("distances", distances)
    )
    masks = _build_cell_masks(num_rows, max_distance, tile_rows)
    cell_ids = array(
        *(xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask)) for mask in masks)
    )
    assigned_df = _split_skewed_cells(
        distances_df.withColumn("cell", explode(cell_ids)), max_distance, tile_rows
    )
    buckets = assigned_df.groupBy(
        pmod("cell", lit(num_rows * len(masks) // tile_rows + 1))
    )
    find_links = partial(_link_within_cells, max_distance)
    return buckets.applyInArrow(lambda rows: find_links(rows), "a bigint, b bigint")


def _build_cell_masks(num_rows: int, max_distance: int, tile_rows: int) -> list[int]:
    """Build the bit masks for cell keys, using the fewest blocks that keep a typical cell well within one tile."""
    num_blocks = max_distance + 1
    while (
        num_blocks < FINGERPRINT_BITS
        and num_rows / 2 ** (FINGERPRINT_BITS * (1 - max_distance / num_blocks))
        > tile_rows / 4
    ):
        num_blocks += 1
    blocks = [
        sum(1 << bit for bit in range(offset, FINGERPRINT_BITS, num_blocks))
        for offset in range(num_blocks)
    ]
    masks = [
        sum(key_blocks)
        for key_blocks in combinations(blocks, num_blocks - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _split_skewed_cells(
    assigned_df: DataFrame, max_distance: int, tile_rows: int
) -> DataFrame:
    """Split each skewed cell into cells of about two tiles, so that every matching pair still shares a cell.

    Pairing tiles replicates a row once per tile, which is quadratic in the cell size. Splitting on the varying bits
    replicates it only once per block, so that is repeated until few tiles remain.
    """
    num_blocks = max_distance + 1
    num_tiles = ceil(F.count("*") / tile_rows).alias("tiles")
    cell_stats_df = assigned_df.groupBy("cell").agg(
        num_tiles, expr("bit_or(fingerprint) ^ bit_and(fingerprint) AS varying")
    )
    needs_split = (col("tiles") > num_blocks**2) & (bit_count("varying") >= num_blocks)
    blocks = when(needs_split, _split_bit_mask(col("varying"), num_blocks)).alias(
        "blocks"
    )
    skewed_df = cell_stats_df.filter("tiles > 1").select("cell", "tiles", blocks)
    skewed_df, metrics = stage_and_measure(skewed_df, to_deal=F.count("blocks"))
    joined_df = skew_join(assigned_df, skewed_df, "cell", "left")
    paired_df = _pair_tiles(joined_df.filter("blocks IS NULL"))
    if not metrics["to_deal"]:
        return paired_df
    subcell_id = expr(
        "explode(transform(blocks, block -> xxhash64(cell, block, fingerprint & block))) AS cell"
    )
    subcells_df = stage(joined_df.select(subcell_id, "fingerprint", "distances"))
    return paired_df.union(_split_skewed_cells(subcells_df, max_distance, tile_rows))


def _split_bit_mask(mask: Column, num_blocks: int) -> Column:
    """Distribute the set bits of `mask` round-robin across `num_blocks` masks."""
    all_bits = expr(
        f"transform(sequence(0, {FINGERPRINT_BITS - 1}), place -> shiftleft(1L, place))"
    )
    set_bits = F.filter(all_bits, lambda bit: mask.bitwiseAND(bit) != 0)

    def build_block_mask(block_idx: Column) -> Column:
        block_bits = F.filter(set_bits, lambda _, i: i % num_blocks == block_idx)
        return aggregate(
            block_bits, lit(0).cast("bigint"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return transform(sequence(lit(0), lit(num_blocks - 1)), build_block_mask)


def _pair_tiles(assigned_df: DataFrame) -> DataFrame:
    """Replace each cell that has a non-null `tiles` count with one cell per pair of tiles."""
    tiled_df = assigned_df.withColumn("own", expr("pmod(xxhash64(fingerprint), tiles)"))
    paired_df = tiled_df.withColumn(
        "other", expr("explode_outer(array_remove(sequence(0L, tiles - 1), own))")
    )
    cell_id = expr("xxhash64(cell, least(own, other), greatest(own, other)) AS cell")
    return paired_df.select(cell_id, "fingerprint", "distances")


def _link_within_cells(max_distance: int, rows: pa.Table) -> pa.Table:
    """Link matches in each cell, sorting by the first pivot distance and comparing rows within `max_distance` on it."""
    distances = (
        rows["distances"].combine_chunks().flatten().to_numpy().reshape(-1, NUM_PIVOTS)
    )
    order = np.lexsort((distances[:, 0], rows["cell"].to_numpy()))
    cell_ids, fingerprints = (
        rows[name].to_numpy()[order] for name in ("cell", "fingerprint")
    )
    distances = distances[order]
    roots = np.arange(len(order))
    left = np.arange(len(order))
    for offset in count(1):
        left = left[left + offset < len(order)]
        in_range = distances[left + offset, 0] - distances[left, 0] <= max_distance
        left = left[in_range & (cell_ids[left] == cell_ids[left + offset])]
        if not len(left):
            break
        candidates = left[
            np.abs(distances[left] - distances[left + offset]).max(axis=1)
            <= max_distance
        ]
        differing_bits = (
            fingerprints[candidates] ^ fingerprints[candidates + offset]
        ).view(np.uint64)
        matches = candidates[np.bitwise_count(differing_bits) <= max_distance]
        roots = _union_roots(roots, matches, matches + offset)
    is_non_root = fingerprints != fingerprints[roots]
    return pa.table(
        {"a": fingerprints[is_non_root], "b": fingerprints[roots][is_non_root]}
    )


def _union_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the union-find roots after merging rows `a` with rows `b`, so a task emits at most one link per row."""
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
