import bisect
import os
import random
import zlib
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from knotwork.llm import queries, tokenization
from knotwork.llm.packing import assemble_sequences, pack_best_fit
from knotwork.llm.tokenization import tokenize_into_pieces
from knotwork.sources.tables import literal_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    generate_text,
    read_rows,
    make_texts_df,
    with_conflicting_columns,
)
from tests.support.brute_force import group_by_key
from tests.support.compare import assert_rows_equal


def get_tokenizer_path(filename: str = queries.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def expected_chunks(rows, capacity: int, tokenizer_path: str) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    chunks = []
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            chunks.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    len(chunk),
                    chunk.astype("<u2").tobytes(),
                    zlib.crc32(chunk),
                )
            )
    return chunks


def best_fit_decreasing(lengths, capacity: int) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        bin_index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(bin_index) if bin_index < len(free_space) else capacity)
            - length,
        )
    return len(free_space)


def count_valid_sequences(packed_rows, capacity: int) -> int:
    sequences = group_by_key(
        (row.sequence_id, (row.offset, row.length)) for row in packed_rows
    )
    for chunks in sequences.values():
        offsets, lengths = zip(*sorted(chunks))
        assert (
            list(offsets) == list(accumulate(lengths[:-1], initial=0))
            and sum(lengths) <= capacity
        )
    return len(sequences)


@pytest.mark.parametrize(
    "name, by_word", [(queries.TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_chunks_match_full_text_tokenization(spark, name, by_word):
    edge_cases = [
        "it's 'll é ́e ΟΔΟΣ İ 12.5%",
        "a<|endoftext|>b <|ENDOFTEXT|>",
        "x" * 5000,
        "the " * 63,
        "the " * 64,
    ]
    rng, fragments = random.Random(1), [
        *"asÉßÿ'.,!#$1 <|>\u0301\u00a0",
        "'s",
        "<|endoftext|>",
    ]
    edge_cases += ["".join(rng.choices(fragments, k=60)) for _ in range(500)]
    rows = [*EDGE_CASE_ROWS, *enumerate(edge_cases), (99, generate_text(1, 30_000))]
    chunks_df = tokenize_into_pieces(
        make_texts_df(spark, rows), get_tokenizer_path(name), 64, 0, by_word
    )
    assert_rows_equal(chunks_df, expected_chunks(rows, 64, get_tokenizer_path(name)))


def test_word_cache_eviction_does_not_change_token_ids(spark, monkeypatch):
    monkeypatch.setattr(tokenization, "REMEMBERED_WORDS", 150)
    monkeypatch.setattr(tokenization, "_BYTES_AT_ONCE", 500)
    rows = [(n, generate_text(n % 7, 80)) for n in range(30)]
    chunks_df = tokenize_into_pieces(
        make_texts_df(spark, rows).coalesce(1),
        get_tokenizer_path(),
        2048,
        0,
        by_word=True,
    )
    assert_rows_equal(chunks_df, expected_chunks(rows, 2048, get_tokenizer_path()))


def test_packing_plan_covers_all_chunks_and_is_close_to_sequential_best_fit(
    spark, data_dir
):
    packed_rows = queries.packing_plan(spark, data_dir).collect()
    expected = expected_chunks(
        read_rows(data_dir, "documents", "doc_id", "text"), 2048, get_tokenizer_path()
    )
    assert_rows_equal(
        [row[:5] for row in packed_rows], [(*chunk[:4], chunk[5]) for chunk in expected]
    )
    assert count_valid_sequences(packed_rows, 2048) <= 1.01 * best_fit_decreasing(
        (row.length for row in packed_rows), 2048
    )


@pytest.mark.parametrize(
    "choices", [[1], [51], [1, 2, 3, 60], range(1, 101), range(25, 54)], ids=str
)
def test_packing_duplicate_lengths_is_close_to_sequential_best_fit(
    spark, settings, choices
):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "5",
        }
    )
    lengths = random.Random(1).choices(choices, k=3000)
    packed_rows = pack_best_fit(
        literal_table(spark, [(length,) for length in lengths], "length bigint"), 100
    ).collect()
    assert sorted(row.length for row in packed_rows) == sorted(lengths)
    assert count_valid_sequences(packed_rows, 100) <= 1.01 * best_fit_decreasing(
        lengths, 100
    )


def test_invalid_lengths_get_null_offsets_and_extra_columns_are_preserved(spark):
    lengths_df = literal_table(spark, [(None,), (0,), (11,), (10,)], "length bigint")
    packed_df = pack_best_fit(
        with_conflicting_columns(lengths_df, "serial", "size", "id", "offset"), 10
    )
    expected = [
        (None, "extra", None),
        (0, "extra", None),
        (11, "extra", None),
        (10, "extra", 0),
    ]
    assert_rows_equal(packed_df.select("length", "serial", "offset"), expected)


def test_assembled_sequences_contain_each_chunk_at_its_offset(spark):
    chunks_df = tokenize_into_pieces(
        make_texts_df(spark, EDGE_CASE_ROWS), get_tokenizer_path(), 16, 0, by_word=True
    )
    packed_df = pack_best_fit(chunks_df, 16)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for chunk in packed_df.collect():
        sequence = sequences[chunk.sequence_id]
        assert (
            sequence.ids[2 * chunk.offset :].startswith(chunk.ids)
            and len(sequence.ids) == 2 * sequence.length
        )
        assert sequence.doc_ids[sequence.offsets.index(chunk.offset)] == chunk.doc_id


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_best_fit(queries.training_pieces(make_texts_df(spark, [])), 2048).collect()
        == []
    )
