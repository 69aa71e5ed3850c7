"""Document quality classifier: boosted trees over document-level text features.

Features are extracted in a single pass over the corpus. The model is trained on a bounded sample of the labelled
documents and shipped in the task closure to score all documents.
"""

import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import asdict
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, xxhash64

from knotwork.functions.shipping import register_module_by_value
from knotwork.llm.boosting import BoostingConfig, Forest
from knotwork.llm.columns import null_to_empty
from knotwork.llm.parameters import read_parameters, write_parameters
from knotwork.llm.quality_rules import STOP_WORDS
from knotwork.operators.relational import skew_join
from knotwork.sources.staging import stage, stage_and_count, temporary_stages

register_module_by_value(__name__)

# Maximum number of labelled documents used for training (16 MB of features).
MAX_TRAINING_ROWS = 200_000

_STOP_WORDS = frozenset(word.encode() for word in STOP_WORDS)
_BYTE_CLASSES = {
    "upper_case_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "pause_share": b".,;:",
    "exclamation_share": b"!?",
    "symbol_share": b"#*$%&|<>=_~^@\\/{}[]",
    "space_share": string.whitespace.encode(),
    "non_ascii_share": bytes(range(128, 256)),
}
_BYTE_CLASS_MATRIX = np.array(
    [[byte in members for byte in range(256)] for members in _BYTE_CLASSES.values()],
    float,
)


class TextFeatures(NamedTuple):
    """Model input features for one text. Lengths and the ratios from `upper_case_share` onward are byte-based."""

    words: float
    mean_word_length: float
    distinct_word_share: float
    commonest_word_share: float
    distinct_pair_share: float
    stop_word_share: float
    words_per_line: float
    distinct_line_share: float
    finished_line_share: float
    byte_entropy: float
    upper_case_share: float
    digit_share: float
    pause_share: float
    exclamation_share: float
    symbol_share: float
    space_share: float
    non_ascii_share: float


def extract_document_features(documents: DataFrame) -> DataFrame:
    """Stage (doc_id, statistics) for each row. Features depend only on `text` and are 0 if it is null or empty."""
    texts = documents.select("doc_id", null_to_empty("text").alias("text"))
    return stage(
        texts.mapInArrow(
            _extract_batch_features,
            f"doc_id {texts.dtypes[0][1]}, statistics array<float>",
        )
    )


def fit_quality_model(
    features: DataFrame,
    labels: DataFrame,
    boosting: BoostingConfig = BoostingConfig(),
    max_rows: int = MAX_TRAINING_ROWS,
) -> Forest:
    """Train on the `quality` (0 or 1) in `labels`, using at most `max_rows` documents sampled by a hash of their ids.

    Null ids and other `quality` values are ignored, and multiple labels for one id are averaged. With no labels, the
    model scores every document 0.5.
    """
    mean_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
    )
    sample_key = xxhash64("doc_id") / 2.0**64 + 0.5
    with temporary_stages():
        examples, count = stage_and_count(
            skew_join(features.select("doc_id", "statistics"), mean_labels, "doc_id")
        )
        sample = (
            examples.filter(sample_key * count <= max_rows)
            .orderBy(sample_key, "statistics")
            .limit(max_rows)
            .toArrow()
        )
    return boosting.fit(
        _to_feature_matrix(sample["statistics"].combine_chunks()),
        sample["label"].to_numpy(),
    )


def save_quality_model(spark: SparkSession, model: Forest, path: str) -> None:
    """Save the model to a new directory, so later batches can be scored consistently without the labels."""
    write_parameters(spark, asdict(model) | {"statistics": TextFeatures._fields}, path)


def load_quality_model(spark: SparkSession, path: str) -> Forest:
    """Load the model from `path`. Raise `ValueError` if its features do not match the current `TextFeatures`."""
    parameters = read_parameters(spark, path)
    if tuple(parameters["statistics"]) != TextFeatures._fields:
        raise ValueError(
            f"The model in {path} was fitted on other statistics: {', '.join(parameters['statistics'])}"
        )
    return Forest(
        parameters["bias"],
        *(np.array(parameters[name]) for name in ("features", "thresholds", "leaves")),
    )


def score_quality(features: DataFrame, model: Forest) -> DataFrame:
    """Return (doc_id, score) per row, where the score is the probability of quality 1. Equal texts score the same."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "score": model.predict(_to_feature_matrix(batch["statistics"])),
                }
            )

    inputs = features.select("doc_id", "statistics")
    return inputs.mapInArrow(
        score_batches, f"doc_id {inputs.dtypes[0][1]}, score double"
    )


def _to_feature_matrix(features: pa.ListArray) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, len(TextFeatures._fields))


def _extract_batch_features(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        features = [
            _extract_text_features(text.as_buffer().to_pybytes())
            for text in batch["text"]
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "statistics": pa.array(features, pa.list_(pa.float32())),
            }
        )


def _extract_text_features(text: bytes) -> TextFeatures:
    words = text.split()
    lines = list(filter(None, map(bytes.strip, text.split(b"\n"))))
    word_counts = Counter(words)
    num_words = max(len(words), 1)
    num_lines = max(len(lines), 1)
    byte_freqs = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / max(
        len(text), 1
    )
    class_freqs = dict(zip(_BYTE_CLASSES, _BYTE_CLASS_MATRIX @ byte_freqs))
    nonzero_freqs = byte_freqs[byte_freqs > 0]
    return TextFeatures(
        words=len(words),
        mean_word_length=len(text) * (1 - class_freqs["space_share"]) / num_words,
        distinct_word_share=len(word_counts) / num_words,
        commonest_word_share=max(word_counts.values(), default=0) / num_words,
        distinct_pair_share=len(set(zip(words, words[1:]))) / num_words,
        stop_word_share=sum(word_counts.get(word, 0) for word in _STOP_WORDS)
        / num_words,
        words_per_line=len(words) / num_lines,
        distinct_line_share=len(set(lines)) / num_lines,
        finished_line_share=sum(
            line.endswith((b".", b"!", b"?", b'"')) for line in lines
        )
        / num_lines,
        byte_entropy=-nonzero_freqs @ np.log2(nonzero_freqs),
        **class_freqs,
    )
