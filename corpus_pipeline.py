"""Pipeline that turns raw documents into packed training sequences in five `knotwork.llm` stages.

Each stage is a function of `(spark, docs, sf_dir)` that processes the full output of the previous stage. All stages but
the last return the `documents` schema; extra input columns are dropped. Ids may be duplicated or null, and empty input
produces empty output.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from knotwork.llm.packing import assemble_sequences, pack_best_fit
from knotwork.llm.quality_rules import apply_quality_rules
from knotwork.llm.queries import SEQUENCE_TOKENS, TRAINING_MIX, training_pieces
from knotwork.llm.repeats import remove_long_passages
from knotwork.llm.scratch import scratch_space
from knotwork.llm.simhash import SimHash
from knotwork.llm.tables import DOCUMENT_COLUMNS, read_corpus_table
from knotwork.session import build_session
from knotwork.sources.staging import discard, stage, temporary_stages


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty texts. Duplicate rows get the same result."""
    return apply_quality_rules(docs).filter("kept").select(*DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash group, choosing the smallest id. Null and empty texts form one group."""
    return SimHash().deduplicate(docs.select(*DOCUMENT_COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages longer than 50 words or 400 bytes.

    Documents that become empty are dropped. Texts that were already null or empty are kept.
    """
    return remove_long_passages(docs.select(*DOCUMENT_COLUMNS), length_column="n_chars")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source meets its target. Texts without words are dropped."""
    return TRAINING_MIX.apply(docs.select(*DOCUMENT_COLUMNS)).select(*DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and sequence position. Null text is treated as empty."""
    return pack_best_fit(training_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table. Each result is written as Parquet and replaces the previous one."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    with scratch_space(spark) as retain_final:
        for _, apply_stage in STAGES:
            with temporary_stages() as retain:
                result = retain(stage(apply_stage(spark, docs, sf_dir)))
            discard(docs)
            docs = result
        return retain_final(docs)


def main(argv: list[str] | None = None) -> None:
    """Filter, deduplicate, mix and pack a table of documents, and write one row per training sequence."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the sequences")
    parser.add_argument(
        "--cores", help="run on this many local cores; leave out under spark-submit"
    )
    args = parser.parse_args(argv)
    assemble_sequences(run(build_session(args.cores), args.data)).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
