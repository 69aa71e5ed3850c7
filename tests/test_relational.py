import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from knotwork.functions.scores import stable_sum
from knotwork.operators.relational import (
    null_safe_join,
    number_rows,
    number_rows_per_group,
    skew_join,
    top_per_group,
    top_rows,
)
from knotwork.sources.tables import literal_table, read_graph
from tests.support.compare import assert_rows_equal

# Thresholds scaled down so that a few thousand rows behave like a large table with a hot key.
LARGE_TABLE_SPARK_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
}


def get_executed_plan(df, capsys) -> str:
    df.collect()
    df.explain()
    return capsys.readouterr().out


@pytest.fixture
def skewed(spark, settings):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    settings(LARGE_TABLE_SPARK_CONF)
    df = spark.range(30_000, numPartitions=6)
    return df.selectExpr("id", "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS noise")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_join_splits_hot_key_between_aggregations_on_join_key(skewed, capsys, how):
    counts_df = skewed.groupBy("key").count()
    baseline_df, skew_join_df = (
        joined_df.groupBy("key").agg(
            *(F.max(name) for name in joined_df.drop("key").columns)
        )
        for joined_df in (
            skewed.join(counts_df, "key", how),
            skew_join(skewed, counts_df, "key", how),
        )
    )
    assert "skew=true" not in get_executed_plan(baseline_df, capsys)
    assert "skew=true" in get_executed_plan(skew_join_df, capsys)
    assert sorted(skew_join_df.collect()) == sorted(baseline_df.collect())


def test_edge_resolution_prunes_columns_and_does_not_shuffle_string_ids(
    spark, data_dir, settings, capsys
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    read_graph(spark, data_dir).links().explain("formatted")
    plan = capsys.readouterr().out
    shuffle_inputs = re.findall(r"Exchange\nInput \[\d+\]: (.*)", plan)
    assert "ReadSchema: struct<src:string,dst:string>" in plan
    assert shuffle_inputs and not re.search(
        r"\b(id|src|dst)#", " ".join(shuffle_inputs)
    )


def test_null_keys_match_only_in_null_safe_join(spark):
    df = literal_table(
        spark, [("a", None), (None, None), ("a", "b")], "x string, y string"
    )
    assert skew_join(df, df, ["x", "y"]).count() == 1
    assert null_safe_join(df, df, ["x", "y"]).count() == 3


def test_top_per_group_applies_partial_limit_before_shuffle(skewed, capsys):
    assert "row_number(), 3, Partial" in get_executed_plan(
        top_per_group(skewed, "key", [col("id")], 3), capsys
    )


@pytest.mark.parametrize("count", [3, 1500])
def test_top_per_group_is_exact_for_hot_key(skewed, count):
    top_df = (
        top_per_group(skewed, "key", [col("id")], count)
        .filter("key = 0")
        .select("rank", "id")
    )
    assert_rows_equal(top_df, [(n + 1, 3 * n) for n in range(count)])


def test_top_rows_ranks_all_rows_when_limit_exceeds_row_count(spark):
    assert top_rows(spark.range(3, numPartitions=3), [desc("id")], 10).collect() == [
        (1, 2),
        (2, 1),
        (3, 0),
    ]


def test_row_numbers_are_contiguous_across_partitions(skewed):
    numbered_df = number_rows(skewed, [desc("id")], "position")
    assert len(numbered_df.inputFiles()) > 1
    assert numbered_df.filter("position = 29999 - id").count() == 30_000


def test_row_numbers_restart_per_group_when_group_spans_partitions(skewed):
    numbered_df = number_rows_per_group(skewed, "key", ["id"], "position")
    assert numbered_df.filter("position = if(key = 0, id / 3, 0)").count() == 30_000


def test_stable_sums_do_not_depend_on_partitioning(spark):
    partitioned_dfs = (
        spark.range(20_000, numPartitions=n).selectExpr("exp(sin(id) * 10) AS x")
        for n in (1, 3, 7, 13)
    )
    totals = [df.agg(stable_sum("x"), F.sum("x")).first() for df in partitioned_dfs]
    assert (
        len({stable_total for stable_total, _ in totals})
        == 1
        < len({builtin_total for _, builtin_total in totals})
    )
    assert totals[0][0] == pytest.approx(totals[0][1], rel=1e-12)
