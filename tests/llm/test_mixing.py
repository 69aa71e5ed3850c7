import math
import random
from collections import Counter
from itertools import cycle

import pytest

from knotwork.llm import queries
from knotwork.llm.mixing import SourceMix
from knotwork.sources.tables import literal_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_native_plan,
    read_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support.brute_force import group_by_key
from tests.support.compare import assert_rows_equal


def make_texts_with_source_df(spark, rows):
    return literal_table(spark, rows, "doc_id bigint, text string, source string")


def expected_targets(sizes: Counter) -> dict:
    """Allocate 150% of the total size by weight, capping each source at twice its size and redistributing the excess."""
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    capped = {}
    while True:
        budget, uncapped = (
            1.5 * sizes.total() - sum(capped.values()),
            weights.keys() - capped.keys(),
        )
        targets = {
            source: budget * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        if not (
            over_cap := {
                source: 2 * sizes[source]
                for source in uncapped
                if targets[source] > 2 * sizes[source]
            }
        ):
            return capped | targets
        capped |= over_cap


def assert_meets_targets(plan_rows, rows) -> None:
    doc_sizes = [
        (doc_id, source, len(split_words(text))) for doc_id, text, source in rows
    ]
    sizes = Counter()
    for _, source, size in doc_sizes:
        sizes[source] += size
    assert_rows_equal(
        [(row.doc_id, row.source, row.size) for row in plan_rows], doc_sizes
    )
    targets = expected_targets(sizes)
    for source, group in group_by_key(
        (row.source, (index, row)) for index, row in enumerate(plan_rows)
    ).items():
        group, rate = [row for _, row in group], targets[source] / max(sizes[source], 1)
        assert all(
            row.source_size == sizes[source]
            and row.target == pytest.approx(targets[source])
            for row in group
        )
        assert all(
            row.copies in ((math.floor(rate), math.ceil(rate)) if row.size else (0,))
            for row in group
        )
        assert (
            abs(
                sum(row.copies for row in group)
                - rate * sum(row.size > 0 for row in group)
            )
            < 1
        )
        assert abs(
            sum(row.size * row.copies for row in group) - targets[source]
        ) <= max(row.size for row in group)


def test_each_source_is_within_one_document_of_target_size(spark, data_dir):
    plan_df = queries.source_mix(spark, data_dir)
    assert_native_plan(plan_df)
    assert_meets_targets(
        plan_df.collect(), read_rows(data_dir, "documents", "doc_id", "text", "source")
    )


def test_mix_with_skew_and_edge_cases_is_independent_of_order_and_partitioning(
    spark, settings
):
    rng = random.Random(1)
    sources = [None, "", "Z", "a", "é", "\uffff", "😀"]
    rows = [
        (n, "w " * rng.randrange(30), rng.choice([*sources, *["hot"] * 5]))
        for n in range(2000)
    ]
    rows += [*((*row, "a") for row in EDGE_CASE_ROWS), *[(1, "same row", "hot")] * 500]
    rows += [(5, None, "wordless"), (6, "w " * 20_000, "one long text")]
    plan_rows = queries.TRAINING_MIX.plan(
        make_texts_with_source_df(spark, rows)
    ).collect()
    assert_meets_targets(plan_rows, rows)
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "13",
        }
    )
    assert_rows_equal(
        queries.TRAINING_MIX.plan(make_texts_with_source_df(spark, rows[::-1])),
        plan_rows,
    )


def test_named_weights_exclude_unlisted_sources_and_copies_preserve_columns(spark):
    rows = [(1, "a b", "kept"), (2, "c", None), (3, "d", "unnamed")]
    documents_df = with_conflicting_columns(
        make_texts_with_source_df(spark, rows), "key", "serial", "expected"
    )
    mixed_df = SourceMix(
        {"kept": 1, None: 0.5, "absent": 9}, budget=100, max_epochs=2
    ).apply(documents_df)
    expected = [(doc_id, copy, "extra") for doc_id in (1, 2) for copy in (0, 1)]
    assert_rows_equal(mixed_df.select("doc_id", "copy", "key"), expected)


def test_empty_input_returns_no_rows_and_negative_weight_raises(spark):
    assert (
        queries.TRAINING_MIX.apply(make_texts_with_source_df(spark, [])).collect() == []
    )
    with pytest.raises(ValueError, match="not negative"):
        SourceMix([1, -1])
