from collections import Counter

import pytest

import corpus_pipeline
from knotwork.llm.tables import DOCUMENT_COLUMNS, SCHEMAS
from knotwork.sources.staging import stage
from knotwork.sources.tables import literal_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    generate_text,
    with_conflicting_columns,
    write_table,
)
from tests.support.compare import assert_rows_equal
from tests.test_lost_executors import losing_shuffle_output

PASSAGE = generate_text(99, 90)
CLEAN_DOCUMENTS = {n: generate_text(n, 100 + 10 * n) for n in range(30)}

# Synthetic cases for the cleaning stages: spam, an exact duplicate, a near-duplicate, and a passage in two documents.
INJECTED_DOCUMENTS = {
    40: "buy now " * 100,
    41: CLEAN_DOCUMENTS[3],
    42: generate_text(42, 4000),
    43: generate_text(42, 4000) + " end",
    44: f"{generate_text(44, 100)}<{PASSAGE}>{generate_text(144, 100)}",
    45: f"{generate_text(45, 100)}({PASSAGE}){generate_text(145, 100)}",
}


def create_documents_df(spark, rows):
    document_rows = [
        (doc_id, text, "en", f"s{(doc_id or 0) % 3}", text and len(text) or 0)
        for doc_id, text in rows
    ]
    return literal_table(spark, document_rows, SCHEMAS["documents"])


@pytest.fixture(scope="module")
def documents(spark):
    return create_documents_df(
        spark, [*CLEAN_DOCUMENTS.items(), *INJECTED_DOCUMENTS.items(), *EDGE_CASE_ROWS]
    )


@pytest.fixture(scope="module")
def outputs(spark, documents):
    df, stage_outputs = documents, []
    for _, apply_stage in corpus_pipeline.STAGES:
        assert df.dtypes == documents.dtypes
        df = stage(apply_stage(spark, df, "unused"))
        stage_outputs.append(df.collect())
    return stage_outputs


def test_each_stage_handles_injected_cases_and_preserves_clean_documents(outputs):
    filtered, deduplicated, trimmed, mixed, packed = outputs
    assert sorted(row.doc_id for row in filtered) == [
        *CLEAN_DOCUMENTS,
        41,
        42,
        43,
        44,
        45,
    ]
    assert sorted(row.doc_id for row in deduplicated) == [*CLEAN_DOCUMENTS, 42, 44, 45]
    texts = CLEAN_DOCUMENTS | {
        doc_id: INJECTED_DOCUMENTS[doc_id].replace(PASSAGE, "")
        for doc_id in (42, 44, 45)
    }
    expected = [(doc_id, text, len(text)) for doc_id, text in texts.items()]
    assert_rows_equal(
        [(row.doc_id, row.text, row.n_chars) for row in trimmed], expected
    )
    assert set(mixed) <= set(trimmed) and max(Counter(mixed).values()) == 2
    assert Counter(row.doc_id for row in packed if row.piece == 0) == Counter(
        row.doc_id for row in mixed
    )


def test_removes_duplicate_passage_over_fifty_words_and_keeps_shorter_one(spark):
    passage = generate_text(97, 51)
    phrase = generate_text(98, 45)
    assert 200 < len(phrase.encode()) < len(passage.encode()) < 400
    texts = [
        f"{CLEAN_DOCUMENTS[0]}<{passage}>",
        f"({passage}){CLEAN_DOCUMENTS[1]}",
        f"{CLEAN_DOCUMENTS[2]}<{phrase}>",
        f"({phrase}){CLEAN_DOCUMENTS[3]}",
    ]
    trimmed_df = corpus_pipeline.cut_repeated_passages(
        spark, create_documents_df(spark, enumerate(texts)), "unused"
    )
    assert_rows_equal(
        trimmed_df.select("doc_id", "text"),
        [(n, text.replace(passage, "")) for n, text in enumerate(texts)],
    )


def test_full_run_returns_same_chunks_after_shuffle_output_loss(
    spark, documents, outputs, tmp_path
):
    input_dir = write_table(documents, tmp_path, "documents")
    with losing_shuffle_output(spark):
        packed_rows = corpus_pipeline.run(spark, input_dir).collect()
    assert_rows_equal(
        [row[:6] for row in packed_rows], [row[:6] for row in outputs[-1]]
    )


@pytest.mark.parametrize(
    "name, rows_left",
    [
        ("quality_rules", 0),
        ("simhash_near_dedup", 6),
        ("suffix_array_dedup", 11),
        ("best_fit_packing", 11),
    ],
)
def test_stage_handles_edge_case_rows_and_extra_columns(spark, name, rows_left):
    edge_case_df = create_documents_df(spark, EDGE_CASE_ROWS).union(
        literal_table(spark, [[None] * 5], SCHEMAS["documents"])
    )
    documents_df = with_conflicting_columns(
        edge_case_df, "kept", "key", "repeats", "length", "sequence_id"
    )
    assert (
        len(dict(corpus_pipeline.STAGES)[name](spark, documents_df, "unused").collect())
        == rows_left
    )


def test_mixing_handles_edge_case_rows_and_extra_columns(spark):
    edge_case_df = create_documents_df(spark, EDGE_CASE_ROWS).union(
        literal_table(spark, [[None] * 5], SCHEMAS["documents"])
    )
    mixed_df = corpus_pipeline.mix_sources(
        spark,
        with_conflicting_columns(edge_case_df, "size", "copies", "copy"),
        "unused",
    )
    assert tuple(mixed_df.columns) == DOCUMENT_COLUMNS
    assert (
        set()
        < set(mixed_df.collect())
        <= {row for row in edge_case_df.collect() if (row.text or "").strip()}
    )


def test_empty_input_returns_no_chunks(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_table(create_documents_df(spark, []), tmp_path, "documents")
        ).collect()
        == []
    )


def test_cli_writes_all_tokens_as_assembled_sequences(
    spark, documents, outputs, tmp_path, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda _: spark)
    corpus_pipeline.main(
        [write_table(documents, tmp_path, "documents"), f"{tmp_path}/sequences"]
    )
    sequences = spark.read.parquet(f"{tmp_path}/sequences").collect()
    assert all(len(row.ids) == 2 * row.length <= 2 * 2048 for row in sequences)
    assert sum(row.length for row in sequences) == sum(
        row.length for row in outputs[-1]
    )
