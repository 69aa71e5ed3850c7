import hashlib
import random
import re
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest

from knotwork.llm import queries, repeat_candidates
from knotwork.llm.prefix_doubling import find_repeated_positions
from knotwork.llm.repeats import mark_repeats, remove_long_passages, remove_repeats
from knotwork.sources.tables import literal_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    generate_text,
    read_rows,
    make_texts_df,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows_equal


def find_repeated_spans(texts: list[str | None], window: int) -> list[list[tuple]]:
    """Return each text's repeated byte spans by counting every sliding window across all texts."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(data[start : start + window])
        for data in encoded
        for start in range(len(data) - window + 1)
    )
    spans_per_text = []
    for data in encoded:
        repeat_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if counts[hash(data[start : start + window])] > 1:
                repeat_mask[start : start + window] = b"x" * window
        spans_per_text.append([run.span() for run in re.finditer(b"x+", repeat_mask)])
    return spans_per_text


def assert_repeated_spans_match(spark, rows, window, **options):
    marked_rows = mark_repeats(make_texts_df(spark, rows), window, **options).collect()
    expected = zip(rows, find_repeated_spans([text for _, text in rows], window))
    actual = [(*row[:2], list(map(tuple, row.repeats))) for row in marked_rows]
    assert_rows_equal(actual, [(*row, spans) for row, spans in expected])


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    for _ in range(num_edits):
        position = rng.randrange(len(text))
        text = (
            text[:position]
            + rng.choice(["", "a", "b", "é", "ab"])
            + text[position + rng.randrange(2) :]
        )
    return text


def measure_segmentation_peak_bytes(text: bytes, window: int = 400) -> int:
    """Return the peak bytes a task allocates to segment `text`, asserting that the segments cover every window."""
    batch = pa.record_batch({"key": [1], "text": [text]})
    window_count = 0
    tracemalloc.start()
    try:
        for segments in repeat_candidates._segment_batches(window, [batch]):
            window_count += segments["copies"].to_numpy() @ (
                segments["length"].to_numpy() - window + 1
            )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert window_count == len(text) - window + 1
    return peak_bytes


def test_marks_shared_passages_duplicates_and_periodic_text_at_default_threshold(spark):
    rng = random.Random(1)
    passage = "".join(random.Random(2).choices("abcdefgh ", k=401))
    texts = [
        f"{n}{passage[:length]}{n}" for n, length in enumerate((399, 400, 401, 401))
    ]
    texts += [
        passage[::-1][:200],
        passage[::-1][200:],
        passage[::-1],
        "a" * 400,
        "b" * 401,
        "spam " * 3000,
    ]
    texts += [
        apply_random_edits(rng, generate_text(3, 600), num_edits)
        for num_edits in (0, 0, 1, 3, 6, 12)
    ]
    texts += [
        generate_text(4, 90)
        + " | "
        + generate_text(5, 50)
        + " / "
        + generate_text(4, 90),
        generate_text(6, 300),
    ]
    assert_repeated_spans_match(
        spark,
        [
            *enumerate(texts),
            *EDGE_CASE_ROWS,
            (7, generate_text(7, 80)),
            (7, generate_text(7, 80)),
        ],
        400,
    )


@pytest.mark.parametrize(
    "window, seed_bytes, alphabet",
    [(1, 50, "ab"), (13, 2, "ab"), (37, 10, "abc"), (64, 50, "abé ")],
)
def test_marks_overlapping_repeats_with_anchors_across_partitions(
    spark, settings, window, seed_bytes, alphabet
):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "13",
        }
    )
    rng = random.Random(window)
    originals = ["".join(rng.choices(alphabet, k=300)) for _ in range(4)] + [
        "aab" * 100
    ]
    texts = [
        apply_random_edits(
            rng, rng.choice(originals)[rng.randrange(99) :], rng.randrange(12)
        )
        for _ in range(60)
    ]
    assert_repeated_spans_match(
        spark, [*enumerate(texts), *EDGE_CASE_ROWS], window, seed_bytes=seed_bytes
    )


def test_marks_repeat_across_chunk_boundary_in_long_text(spark):
    long_text = generate_text(1, 200_000).encode("ascii", "ignore").decode()
    boundary = repeat_candidates._BYTES_AT_ONCE
    rows = [
        (1, long_text),
        (2, f"#{long_text[boundary - 150 : boundary + 450]}#"),
        (3, f"#{long_text[-400:]}"),
    ]
    marked_rows = mark_repeats(make_texts_df(spark, rows)).drop("text").collect()
    actual = {row.doc_id: list(map(tuple, row.repeats)) for row in marked_rows}
    assert actual == {
        1: [(boundary - 150, boundary + 450), (len(long_text) - 400, len(long_text))],
        2: [(1, 601)],
        3: [(1, 401)],
    }


def test_segmentation_peak_memory_does_not_grow_with_text_length():
    rng = random.Random(4)
    chunk_size = repeat_candidates._BYTES_AT_ONCE
    assert measure_segmentation_peak_bytes(
        rng.randbytes(24 * chunk_size)
    ) < 1.1 * measure_segmentation_peak_bytes(rng.randbytes(3 * chunk_size))


def test_segmentation_peak_memory_is_bounded_with_one_segment_per_byte():
    chunk_size = repeat_candidates._BYTES_AT_ONCE
    assert measure_segmentation_peak_bytes(
        b"-" * chunk_size
    ) < 2.5 * measure_segmentation_peak_bytes(random.Random(5).randbytes(chunk_size))


def test_prefix_doubling_from_single_bytes_finds_all_repeated_positions(spark):
    text = b"abracadabra abracadabrx"
    schema = "string_id long, bytes binary, starts array<int>, copies long"
    strings_df = literal_table(
        spark, [(0, text, list(range(len(text) - 6)), 1)], schema
    )
    repeated = find_repeated_positions(strings_df, 7, seed_bytes=1).collect()
    assert sorted(row.position for row in repeated) == [0, 1, 2, 3, 12, 13, 14, 15]


def test_remove_repeats_preserves_valid_utf8_and_extra_columns(spark):
    shared = "0123456789abcdef"
    rows = [
        (1, f"left é{shared}é right"),
        (2, f"LEFT ĩ{shared}è RIGHT"),
        (3, shared),
        (4, None),
        (5, ""),
        (6, "short"),
    ]
    documents_df = make_texts_df(spark, rows).selectExpr("*", "-1L AS n_chars")
    documents_df = with_conflicting_columns(documents_df, "key", "repeats", "rest")
    cleaned_df = remove_repeats(documents_df, 16, length_column="n_chars")
    assert cleaned_df.dtypes == documents_df.dtypes
    expected = [
        (1, "left  right", 11),
        (2, "LEFT  RIGHT", 11),
        (4, None, -1),
        (5, "", -1),
        (6, "short", -1),
    ]
    assert_rows_equal(
        cleaned_df.select("doc_id", "text", "n_chars", "repeats"),
        [(*row, "extra") for row in expected],
    )


def test_removes_passages_that_reach_word_or_byte_threshold(spark):
    rng = random.Random(3)

    def generate_passage(
        num_words: int, word_length: int, alphabet: str = "abcdefgh"
    ) -> str:
        return " ".join(
            "".join(rng.choices(alphabet, k=word_length)) for _ in range(num_words)
        )

    long_passages = [
        generate_passage(51, 3),
        generate_passage(10, 40),
        generate_passage(1, 134, "漢字語文"),
    ]
    short_passages = [
        generate_passage(50, 4),
        generate_passage(10, 39),
        generate_passage(1, 133, "漢字語文"),
    ]
    rows = [*EDGE_CASE_ROWS]
    expected = [*EDGE_CASE_ROWS]
    for doc_id, shared in enumerate(long_passages + short_passages):
        for prefix, suffix in ("<>", "()"):
            rows.append((doc_id, prefix + shared + suffix))
            expected.append(
                (doc_id, prefix + shared * (shared in short_passages) + suffix)
            )
    # These characters differ in only one of their two UTF-8 bytes, so the repeated span starts and ends mid-character.
    shared = generate_passage(51, 3)
    rows += [(10, f"a é{shared}é b"), (11, f"c ĩ{shared}è d")]
    assert_rows_equal(
        remove_long_passages(make_texts_df(spark, rows)),
        [*expected, (10, "a  b"), (11, "c  d")],
    )


def test_empty_input_returns_no_rows(spark):
    assert mark_repeats(make_texts_df(spark, [])).collect() == []


def test_repeated_passages_report_matches_brute_force(spark, data_dir):
    rows = read_rows(data_dir, "documents", "doc_id", "text")
    expected = []
    for (doc_id, text), spans in zip(
        rows, find_repeated_spans([text for _, text in rows], 400)
    ):
        data, bounds = text.encode(), [
            0,
            *(offset for span in spans for offset in span),
            None,
        ]
        cleaned = b"".join(
            data[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )
        expected.append(
            (
                doc_id,
                len(data),
                len(data) - len(cleaned),
                len(spans),
                hashlib.sha256(cleaned).hexdigest(),
            )
        )
    assert_rows_equal(queries.repeated_passages(spark, data_dir), expected)
