"""Predefined corpus jobs. Each is a function of `(spark, data_dir)` that applies one operator to a whole table."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    crc32,
    expr,
    lit,
    lower,
    lpad,
    sha2,
)

from knotwork.llm.licenses import scan_licenses
from knotwork.llm.mixing import SourceMix
from knotwork.llm.nearest_neighbors import build_index
from knotwork.llm.packing import pack_best_fit
from knotwork.llm.quality_classifier import (
    extract_document_features,
    fit_quality_model,
    score_quality,
)
from knotwork.llm.quality_rules import BASE_THRESHOLDS, apply_quality_rules
from knotwork.llm.repeats import remove_byte_ranges, mark_repeats
from knotwork.llm.simhash import SimHash
from knotwork.llm.tables import read_corpus_table
from knotwork.llm.tokenization import tokenize_into_pieces
from knotwork.llm.warc_archive import WarcArchive, list_captures
from knotwork.sources.staging import resolve_output_dir

TRAINING_MIX = SourceMix(weights=(5, 2, 1), budget=1.5, max_epochs=2)

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 0

QUERY_ID_MODULUS = 20
NUM_FOLDS = 5
QUALITY_CUTOFF = 0.3


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 other embeddings by inner product for each id divisible by `QUERY_ID_MODULUS`."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return build_index(embeddings).search(
        embeddings.filter(col("vec_id") % QUERY_ID_MODULUS == 0)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts, whether it fails any base rule, and whether it passes all rules."""
    evaluated = apply_quality_rules(read_corpus_table(spark, data_dir, "documents"))
    base_failed = arrays_overlap(
        "failed", lit([threshold.measure for threshold in BASE_THRESHOLDS])
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return evaluated.select(
        "doc_id", *count_cols, base_failed.alias("base_failed"), "kept"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its connected component of near duplicates."""
    groups = SimHash().groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, with its source's size and target."""
    mix_plan = TRAINING_MIX.plan(read_corpus_table(spark, data_dir, "documents"))
    return mix_plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def training_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces that each fit in one sequence. `tokenizer_dir` defaults to `$TOKENIZER_DIR`."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return tokenize_into_pieces(
        documents, tokenizer_file, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID, by_word=True
    )


def packing_plan(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the training sequence and offset of each document piece, with a checksum instead of its token ids."""
    pieces = training_pieces(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )
    return pack_best_fit(pieces.drop("ids"), SEQUENCE_TOKENS)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's effective license, all licenses it mentions, and the ids of the matching sentences."""
    scanned = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    return scanned.select("doc_id", "license", "category", "licenses", "sentence_ids")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality classifier and score each document. One fold of labels is held out for evaluation."""
    held_out = (crc32(col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(0)
    features = extract_document_features(
        read_corpus_table(spark, data_dir, "documents")
    )
    model = fit_quality_model(
        features, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= QUALITY_CUTOFF).cast("int").alias("predicted")
    return score_quality(features, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the byte and span counts of each document's repeated passages, and a digest of the remaining bytes."""
    return mark_repeats(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        expr("bigint(coalesce(octet_length(text), 0)) AS n_bytes"),
        expr(
            "aggregate(repeats, 0L, (total, span) -> total + span.end - span.start) AS n_removed"
        ),
        expr("bigint(size(repeats)) AS n_spans"),
        sha2(remove_byte_ranges("text", "repeats"), 256).alias("kept_sha256"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to a new WARC archive, then read it back and return each page's capture metadata."""
    archive = WarcArchive(spark, resolve_output_dir(spark, output_dir))
    archive.write_pages(read_corpus_table(spark, data_dir, "pages"))
    captures = list_captures(archive.records())
    return captures.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
