"""Mix sources to target weights using systematic sampling (Madow, 1949).

Each document has an expected copy count of `target / source_size`. The cumulative sum of these counts within a source
is shifted by one random offset, and a document is emitted once for every integer its interval of the sum crosses. Its
copy count is therefore the floor or the ceiling of its expected count. Documents are sorted by size, so long and
short ones are sampled at the same rate and a source misses its target by less than its longest document.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    spark_partition_id,
    when,
    xxhash64,
)

from knotwork.llm.columns import row_fingerprint, unique_column_name, words
from knotwork.llm.scratch import scratch_space
from knotwork.operators.relational import null_safe_join, number_rows, skew_join
from knotwork.sources.staging import stage
from knotwork.sources.tables import literal_table

PLAN_COLUMNS = ("size", "source_size", "target", "copies")


@dataclass(frozen=True)
class SourceMix:
    """Allocates `budget` times the corpus word count across sources by weight, capping each at `max_epochs` epochs.

    `weights` maps sources to weights, and unlisted sources are excluded. A sequence of weights is instead assigned
    round-robin to the sources, in code point order with the null source last. Any allocation above a source's cap is
    redistributed to the others by weight, until no target exceeds its cap.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.budget) < 0 or self.max_epochs < 1:
            raise ValueError(
                "A mix needs weights and a budget that are not negative, and at least one epoch"
            )

    def apply(self, documents: DataFrame) -> DataFrame:
        """Return the mixed corpus, replicating each document according to `plan` with a zero-based `copy` index."""
        sampled_df = self.plan(documents).filter("copies > 0")
        return sampled_df.withColumn(
            "copy", explode(expr("sequence(0, copies - 1)"))
        ).drop(*PLAN_COLUMNS)

    def plan(self, documents: DataFrame) -> DataFrame:
        """Add each document's `size` in words, the `source_size` and `target` of its source, and its `copies`.

        Null is treated as its own source. A null or empty `text` has size 0 and is never sampled. Duplicate rows are
        sampled separately, and ids may be duplicated or null. Ties in size are broken by row hash, so the result
        depends on the rows and the seed but not on row order or partitioning.
        """
        key_col = unique_column_name(documents, "key")
        keyed_df = documents.withColumn(
            key_col, row_fingerprint(documents, self.seed)
        ).drop(*PLAN_COLUMNS)
        with scratch_space(documents.sparkSession) as retain:
            sizes_df = keyed_df.select(
                key_col,
                "source",
                size(words("text")).cast("bigint"),
                monotonically_increasing_id(),
            )
            sizes_df = stage(sizes_df.toDF("key", "source", "size", "serial"))
            sources_df = sizes_df.groupBy("source").agg(
                F.sum("size").alias("source_size")
            )
            sources_df = self._with_targets(self._with_weights(sources_df))
            plan_df = retain(
                stage(
                    self._draw(null_safe_join(sizes_df, sources_df, ["source"])).select(
                        "key", *PLAN_COLUMNS
                    )
                )
            )
            has_duplicates = (
                not sizes_df.groupBy("key").count().filter("count > 1").isEmpty()
            )
        # `plan_df` already has one row per duplicate, so deduplicate the other side to avoid join fan-out.
        deduped_df = keyed_df.dropDuplicates([key_col]) if has_duplicates else keyed_df
        return skew_join(
            deduped_df, plan_df.toDF(key_col, *PLAN_COLUMNS), key_col
        ).drop(key_col)

    def _with_weights(self, sources_df: DataFrame) -> DataFrame:
        if isinstance(self.weights, Mapping):
            weights_df = literal_table(
                sources_df.sparkSession,
                list(self.weights.items()),
                "source string, weight double",
            )
            return stage(
                null_safe_join(sources_df, weights_df, ["source"], "left").fillna(
                    {"weight": 0.0}
                )
            )
        weight_array = lit([float(weight) for weight in self.weights])
        numbered_df = number_rows(sources_df, [asc_nulls_last("source")], "turn")
        return numbered_df.withColumn(
            "weight", weight_array[(col("turn") % len(self.weights)).cast("int")]
        )

    def _with_targets(self, sources_df: DataFrame) -> DataFrame:
        """Add `target`, raising the words per unit weight until the budget is used. Each pass collects only totals."""
        cap = col("source_size") * float(self.max_epochs)
        words_per_weight = 0.0
        prev_num_capped = -1
        while True:
            is_capped = cap <= words_per_weight * col("weight")
            totals = sources_df.agg(
                count_if(is_capped).alias("full"),
                (
                    self.budget * F.sum("source_size")
                    - F.sum(when(is_capped, cap).otherwise(0))
                ).alias("spare"),
                F.sum(when(~is_capped, col("weight"))).alias("open_weight"),
            ).first()
            if totals.full <= prev_num_capped or not totals.open_weight:
                return sources_df.withColumn(
                    "target", least(cap, words_per_weight * col("weight"))
                )
            words_per_weight = totals.spare / totals.open_weight
            prev_num_capped = totals.full

    def _draw(self, sizes_df: DataFrame) -> DataFrame:
        """Add `copies`. Decimals keep the sums exact, so rounding cannot move a document across a boundary."""
        expected_copies = expr(
            "CAST(if(size > 0, target / source_size, 0) AS decimal(18, 12))"
        )
        expected_df = sizes_df.select(
            "key",
            "serial",
            "source",
            "size",
            "source_size",
            "target",
            expected_copies.alias("expected"),
        )
        cumulative_df = _with_prefix_sums(expected_df)
        offset = (pmod(xxhash64(lit(self.seed), "source"), lit(10**9)) / 1e9).cast(
            "decimal(9, 9)"
        )
        end = col("prefix_sum") + offset
        return cumulative_df.withColumn(
            "copies", (floor(end) - floor(end - col("expected"))).cast("int")
        )


def _with_prefix_sums(df: DataFrame) -> DataFrame:
    """Add `prefix_sum`, the running total of `expected` within each source, including the current row.

    Range partitioning spreads a large source across partitions. Each is summed independently and offset by the total
    of the preceding partitions, so no task has to hold a whole source.
    """
    sort_cols = ("size", "key", "serial")
    partitioned_df = stage(
        df.repartitionByRange("source", *sort_cols).withColumn(
            "stretch", spark_partition_id()
        )
    )
    totals_df = partitioned_df.groupBy("source", "stretch").agg(
        F.sum("expected").alias("total")
    )
    preceding_window = (
        Window.partitionBy("source")
        .orderBy("stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = coalesce(F.sum("total").over(preceding_window), lit(0)).cast(
        "decimal(28, 12)"
    )
    offsets_df = totals_df.select("source", "stretch", offset.alias("start"))
    running_window = (
        Window.partitionBy("source", "stretch")
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    joined_df = null_safe_join(
        partitioned_df.withColumn("within", F.sum("expected").over(running_window)),
        offsets_df,
        ["source", "stretch"],
    )
    return joined_df.withColumn("prefix_sum", col("start") + col("within"))
