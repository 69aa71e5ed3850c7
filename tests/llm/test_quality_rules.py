import random

import pytest

from knotwork.llm import queries, queries_sql
from knotwork.llm.quality_rules import Threshold, apply_quality_rules
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_matches_sql,
    assert_native_plan,
    physical_plan,
    generate_text,
    read_rows,
    make_texts_df,
    with_conflicting_columns,
    write_table,
)
from tests.support.compare import assert_rows_equal


def test_verdicts_match_sql_and_agree_with_labels(spark, data_dir):
    verdicts_df = queries.quality_verdicts(spark, data_dir)
    assert_matches_sql(verdicts_df, data_dir, "documents", queries_sql.QUALITY_VERDICTS)
    predictions = dict(
        verdicts_df.filter("n_words >= 50").select("doc_id", "kept").collect()
    )
    matches = [
        predictions[doc_id] == label
        for doc_id, label in read_rows(data_dir, "labels", "doc_id", "quality")
        if doc_id in predictions
    ]
    assert sum(matches) >= 0.99 * len(matches)
    assert_native_plan(verdicts_df)
    assert "Exchange" not in physical_plan(verdicts_df)


def test_verdicts_match_sql_for_edge_case_and_repetitive_texts(spark, tmp_path):
    rng, fragments = random.Random(1), [
        "a",
        "b",
        "É#",
        "the",
        "😀",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
        "\u00a0",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(300))) for _ in range(300)]
    texts += ["a a a", "a a a a", "x\n\n\nx\n"]
    input_dir = write_table(
        make_texts_df(spark, [*enumerate(texts), *EDGE_CASE_ROWS]),
        tmp_path,
        "documents",
    )
    assert_matches_sql(
        queries.quality_verdicts(spark, input_dir),
        input_dir,
        "documents",
        queries_sql.QUALITY_VERDICTS,
    )


def test_reports_each_failed_rule_by_name(spark):
    lines = generate_text(1, 120).split("\n")
    texts_by_rule = {
        "words": generate_text(1, 49),
        "repeated_word_share": " ".join(lines * 2),
        "mean_word_length": generate_text(1, 60) + "x" * 400,
        "symbols_per_word": generate_text(1, 120).replace(".", " ##"),
        "stop_word_share": generate_text(1, 120).upper(),
        "duplicate_line_char_share": "\n".join(
            [*lines, *(f"{'y' * 50}\n{n}" for n in range(10))]
        ),
        "bullet_line_share": "\n".join(f"- {line}" for line in lines),
        "ellipsis_line_share": "\n".join(f"{line}.." for line in lines),
    }
    verdicts_df = apply_quality_rules(
        make_texts_df(
            spark, list(enumerate([*texts_by_rule.values(), generate_text(1, 50)]))
        )
    )
    expected = [(n, [rule], False) for n, rule in enumerate(texts_by_rule)] + [
        (len(texts_by_rule), [], True)
    ]
    assert_rows_equal(verdicts_df.select("doc_id", "failed", "kept"), expected)


def test_very_long_text_is_fully_evaluated_with_downstream_filter(spark):
    text = generate_text(1, 150_000)
    verdicts_df = apply_quality_rules(
        make_texts_df(spark, [(1, f"{text} {text}"), (2, text)]).repartition(1)
    )
    assert_rows_equal(
        verdicts_df.filter("NOT kept").select("doc_id", "n_repeat_words"),
        [(1, 300_000)],
    )


def test_applies_custom_thresholds_and_preserves_extra_columns(spark):
    documents_df = with_conflicting_columns(
        make_texts_df(spark, [(1, "a b"), (2, "a b c")]), "kept", "N_WORDS", "words"
    )
    verdicts_df = apply_quality_rules(documents_df, [Threshold("words", maximum=2)])
    assert_rows_equal(
        verdicts_df.select("n_words", "kept", "words"),
        [(2, True, "extra"), (3, False, "extra")],
    )
    assert all(row.kept for row in apply_quality_rules(documents_df, []).collect())
    assert apply_quality_rules(make_texts_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="Unknown measure"):
        Threshold("beauty")
