"""Histograms and order statistics computed without collecting a column to the driver or a single partition."""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    expr,
    floor,
    inline,
    least,
    lit,
    percentile_approx,
    posexplode,
    struct,
    when,
)

from knotwork.functions.scores import ranking_order, round_score, stable_sum
from knotwork.operators.relational import number_rows, top_rows

SCORE_BINS = 100
SIZE_BINS = 50
QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99, 0.999)

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def histogram(df: DataFrame, value: Column, num_bins: int) -> DataFrame:
    """Compute an equal-width histogram over the value range, returning (bin, bin_low, bin_high, frequency, total).

    Bins include their lower edge, and the last bin also includes its upper edge. If all values are equal, the range is
    extended by 0.5 on each side. Empty bins are included; an empty input produces no bins.
    """
    values = df.select(value.alias("value")).dropna()
    low, high, count = values.agg(F.min("value"), F.max("value"), F.count("*")).first()
    if low == high:
        low, high = (low or 0) - 0.5, (high or 0) + 0.5
    low, high, value = float(low), float(high), col("value")

    def bin_edge(index: Column) -> Column:
        return when(index == num_bins, high).otherwise(
            low + index * (high - low) / num_bins
        )

    # Floating-point division can be off by one bin for boundary values, so correct it against the reported edges.
    estimate = floor((value - low) * num_bins / (high - low))
    index = estimate + when(value < bin_edge(estimate), -1).when(
        value >= bin_edge(estimate + 1), 1
    ).otherwise(0)
    binned = values.select(least(index + 1, lit(num_bins)).alias("bin"), "value")
    all_bins = df.sparkSession.range(
        1, num_bins + 1 if count else 1, numPartitions=1
    ).toDF("bin")
    bin_stats = (
        binned.unionByName(all_bins, allowMissingColumns=True)
        .groupBy(col("bin").cast("int").alias("bin"))
        .agg(
            F.count(value).alias("frequency"),
            coalesce(F.sum(value), lit(0)).alias("total"),
        )
    )
    bounds = bin_edge(col("bin") - 1).alias("bin_low"), bin_edge(col("bin")).alias(
        "bin_high"
    )
    return bin_stats.select("bin", *bounds, "frequency", "total")


def score_histogram(
    scored_vertices: DataFrame, num_bins: int = SCORE_BINS
) -> DataFrame:
    """Compute a histogram of positive PageRank scores, with raw and log10 vertex counts."""
    return histogram(
        scored_vertices.filter("pagerank > 0"), round_score("pagerank"), num_bins
    ).selectExpr(
        "bin",
        "bin_low",
        "bin_high",
        "frequency AS num_vertices",
        "log10(frequency) AS log10_vertices",
    )


def size_histogram(summary: DataFrame, num_bins: int = SIZE_BINS) -> DataFrame:
    """Compute a histogram of community sizes, with community and vertex counts per bin."""
    return histogram(summary, col("size"), num_bins).selectExpr(
        "bin",
        "bin_low",
        "bin_high",
        "frequency AS num_communities",
        "total AS num_vertices",
        "log10(frequency) AS log10_communities",
    )


def score_statistics(scored_vertices: DataFrame, num_vertices: int) -> DataFrame:
    """Return a single row with the min, max and exact median PageRank, and the top 1% of vertices' share of the total."""
    ordered = number_rows(
        scored_vertices.select("pagerank", "node"), ["pagerank", "node"], "position"
    )
    score = col("pagerank")
    is_median_row = col("position").between((num_vertices - 1) // 2, num_vertices // 2)
    top_percent_start = num_vertices - (num_vertices + 99) // 100
    top_percent_sum = stable_sum(f"if(position < {top_percent_start}, 0, pagerank)")
    return ordered.agg(
        F.min(score).alias("min_pagerank"),
        avg(when(is_median_row, score)).alias("median_pagerank"),
        F.max(score).alias("max_pagerank"),
        (top_percent_sum / stable_sum("pagerank")).alias("top_percent_share"),
    )


def score_quantiles(
    scored_vertices: DataFrame, quantiles: Sequence[float] = QUANTILES
) -> DataFrame:
    """Approximate PageRank quantiles in one pass with a mergeable sketch, returning (quantile, num_vertices, score)."""
    summary = scored_vertices.agg(
        F.count("*").alias("num_vertices"),
        percentile_approx("pagerank", list(quantiles), QUANTILE_ACCURACY).alias(
            "scores"
        ),
    )
    exploded = summary.select(
        "num_vertices", posexplode("scores").alias("position", "score")
    )
    return exploded.select(
        lit(list(quantiles))[col("position")].alias("quantile"), "num_vertices", "score"
    )


def compare_scorings(scorings: Mapping[int, DataFrame], top_n: int) -> DataFrame:
    """Compute absolute score differences and top-N overlap for each pair of scorings of the same vertices."""
    score_dfs = []
    for key, scores in scorings.items():
        top_vertices = top_rows(
            scores, ranking_order("pagerank", "id"), top_n
        ).selectExpr("node", f"true AS top_{key}")
        score_dfs.append(
            scores.selectExpr("node", f"pagerank AS score_{key}").join(
                top_vertices, "node", "left"
            )
        )
    joined_scores = reduce(lambda left, right: left.join(right, "node"), score_dfs)

    def compare_pair(first: int, second: int) -> Column:
        abs_diff = f"abs(score_{first} - score_{second})"
        return struct(
            lit(first).alias("first"),
            lit(second).alias("second"),
            stable_sum(abs_diff).alias("sum_abs_diff"),
            F.max(expr(abs_diff)).alias("max_abs_diff"),
            count_if(col(f"top_{first}") & col(f"top_{second}")).alias("top_overlap"),
        )

    pairs = array(
        *(
            compare_pair(first, second)
            for first, second in combinations(sorted(scorings), 2)
        )
    )
    return joined_scores.agg(pairs.alias("pairs")).select(inline("pairs"))
