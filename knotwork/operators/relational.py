"""Join, ranking and row numbering helpers that stay parallel under data skew."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lit,
    monotonically_increasing_id,
    named_struct,
    pmod,
    row_number,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from knotwork.sources.staging import stage_and_measure

# `monotonically_increasing_id` stores the row number in this many low bits and the partition ID in the upper bits.
_ROW_BITS = 33

# Largest per-group limit that Spark applies before the shuffle.
_MAP_SIDE_LIMIT = 1000
_NUM_SALTS = 256


def _as_column_list(columns: str | Sequence[str]) -> list[str]:
    return [columns] if isinstance(columns, str) else list(columns)


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution can always split hot keys across tasks.

    Spark splits a skewed partition only if both inputs were shuffled for the join itself and nothing downstream relies
    on that partitioning. An aggregation on the join key, before or after the join, silently disables this.
    Joining on a computed copy of each key prevents the partitioning from being reused. Spark still broadcasts an input
    that is small at runtime. For outer, semi and anti joins, put the skewed input on the left.
    """
    key_aliases = {key: f"_right_{key}" for key in _as_column_list(on)}
    condition = " AND ".join(
        f"greatest({key}, {key}) = greatest({alias}, {alias})"
        for key, alias in key_aliases.items()
    )
    return left.join(right.withColumnsRenamed(key_aliases), expr(condition), how).drop(
        *key_aliases.values()
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run `skew_join` with null-safe equality on the join keys."""
    key = struct(*on)
    return skew_join(
        left.withColumn("_key", key),
        right.withColumn("_key", key).drop(*on),
        "_key",
        how,
    ).drop("_key")


def join_endpoints(
    pairs: DataFrame,
    lookup: DataFrame,
    endpoints: Sequence[str] = ("a", "b"),
    how: str = "inner",
) -> DataFrame:
    """Join each endpoint to the first column of `lookup`, adding its other columns as `<endpoint>_<column>`."""
    for endpoint in endpoints:
        pairs = skew_join(
            pairs,
            lookup.toDF(
                endpoint, *(f"{endpoint}_{name}" for name in lookup.columns[1:])
            ),
            endpoint,
            how,
        )
    return pairs


def top_rows(df: DataFrame, order_by: Sequence[Column], top_k: int) -> DataFrame:
    """Return the first `top_k` rows in one sorted partition, with a leading 1-based `rank` column."""
    rank = (monotonically_increasing_id() + 1).cast("int")
    return df.orderBy(*order_by).limit(top_k).select(rank.alias("rank"), "*")


def top_per_group(
    df: DataFrame, group_by: str | Sequence[str], order_by: Sequence[Column], top_k: int
) -> DataFrame:
    """Return the first `top_k` rows of each group, with a 1-based `rank` column.

    Each task keeps only its local top rows per group before the shuffle, so no task receives an entire skewed group.
    """

    def filter_top_k(input_df: DataFrame, *keys: str | Column) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return input_df.withColumn("rank", rank).filter(col("rank") <= top_k)

    if top_k > _MAP_SIDE_LIMIT:
        df = filter_top_k(
            df, *_as_column_list(group_by), pmod(xxhash64(*df.columns), lit(_NUM_SALTS))
        )
    return filter_top_k(df, *_as_column_list(group_by))


def collect_ranked_list(value: str | Column) -> Column:
    """Aggregate `value` over the output of `top_per_group` into an array ordered by rank."""
    return sort_array(
        collect_list(named_struct(lit("rank"), "rank", lit("value"), value))
    )["value"]


def number_rows(
    df: DataFrame, order_by: Sequence[str | Column], output_col: str
) -> DataFrame:
    """Add consecutive 0-based row numbers in the total order `order_by`, without moving all rows to one partition.

    The rows are range-partitioned, sorted and numbered within each partition; only the partition sizes are collected.
    """
    row_id = col(output_col)
    staged, metrics = stage_and_measure(
        df.orderBy(*order_by).withColumn(output_col, monotonically_increasing_id()),
        last=F.max(row_id),
    )
    last_partition = (metrics["last"] or 0) >> _ROW_BITS
    if last_partition == 0:
        return staged
    partition_id = shiftright(row_id, _ROW_BITS).cast("int")
    partition_sizes = dict(staged.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (partition_sizes.get(index, 0) for index in range(last_partition)), initial=0
    )
    partition_offset = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        partition_id
    ]
    return staged.withColumn(
        output_col, partition_offset + row_id.bitwiseAND((1 << _ROW_BITS) - 1)
    )


def number_rows_per_group(
    df: DataFrame, group_by: str | Sequence[str], order_by: Sequence, output_col: str
) -> DataFrame:
    """Number rows like `number_rows`, restarting from 0 in each group. Groups may be arbitrarily skewed."""
    numbered = number_rows(df, [*_as_column_list(group_by), *order_by], output_col)
    offsets = numbered.groupBy(*_as_column_list(group_by)).agg(
        F.min(output_col).alias("_first")
    )
    return (
        skew_join(numbered, offsets, group_by)
        .withColumn(output_col, col(output_col) - col("_first"))
        .drop("_first")
    )


def symmetrize_pairs(
    pairs: DataFrame, left_col: str = "a", right_col: str = "b"
) -> DataFrame:
    """Expand each pair into a (node, neighbor) row for each direction, in a single pass over `pairs`."""
    return pairs.selectExpr(
        f"stack(2, {left_col}, {right_col}, {right_col}, {left_col}) AS (node, neighbor)"
    )
