"""Queries for the enrichment job, its individual steps, and reports derived from its output."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from knotwork.operators.distributions import score_histogram, size_histogram
from knotwork.operators.louvain import Louvain
from knotwork.operators.pagerank import ITERATIONS, RESET_PROBABILITY
from knotwork.operators.sampling import FRACTIONS, SEED
from knotwork.operators.score_reports import top_vertices
from knotwork.plans.enrichment import EnrichmentJob
from knotwork.plans.sweeps import LAYOUT_PARTITIONS, PARTITION_COUNTS, SweepRunner
from knotwork.schemas import UNASSIGNED
from knotwork.sources.graph_files import write_graph_tables
from knotwork.sources.staging import resolve_output_dir
from knotwork.sources.tables import read_graph, read_tables, table_path


def create_parquet_job(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> EnrichmentJob:
    """Create an enrichment job that reads the Parquet tables directly."""
    input_paths = table_path(data_dir, "vertices"), table_path(data_dir, "edges")
    return EnrichmentJob(
        spark,
        *input_paths,
        resolve_output_dir(spark, output_dir),
        input_format="parquet",
    )


def create_json_lines_job(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> EnrichmentJob:
    """Export the tables to JSON Lines, the graph delivery format, and create an enrichment job that reads them."""
    output_root = resolve_output_dir(spark, output_dir)
    input_paths = write_graph_tables(
        *read_tables(spark, data_dir, "vertices", "edges"), f"{output_root}/input"
    )
    return EnrichmentJob(spark, *input_paths, output_root)


def run_enrichment_job(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> EnrichmentJob:
    """Run the enrichment job until the enriched vertices are published, and return the job."""
    job = create_parquet_job(spark, data_dir, output_dir)
    job.enrich()
    return job


def enrich_graph(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full enrichment job and return every vertex with its PageRank and Louvain community."""
    return create_json_lines_job(spark, data_dir, output_dir).run()


def publish_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    reset_probability: float = RESET_PROBABILITY,
    iterations: int = ITERATIONS,
    seed: int = SEED,
) -> DataFrame:
    """Publish a full enrichment run to the output directory and report each step's output, size and elapsed time."""
    job = create_parquet_job(spark, data_dir, output_dir)
    return replace(
        job,
        reset_probability=reset_probability,
        iterations=iterations,
        louvain=Louvain(seed),
    ).run_timed()


def pagerank_step(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run only the scoring step and return every vertex with its PageRank."""
    return create_json_lines_job(spark, data_dir, output_dir).score()


def pagerank_top100(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish and return the top 100 entities by PageRank."""
    return top_vertices(create_parquet_job(spark, data_dir, output_dir).score_top())


def pagerank_rerun_overwrite(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the published scores after a rerun with different parameters overwrites the first run."""
    job = create_parquet_job(spark, data_dir, output_dir)
    job.score()
    replace(job, reset_probability=0.1, iterations=20).score()
    top_flags = job.read_top().select("id", lit(True).alias("in_top100"))
    return (
        job.read_scored()
        .select("id", "pagerank")
        .join(top_flags, "id", "left")
        .fillna({"in_top100": False})
    )


def community_step(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect communities and join them to the scores written by an earlier, partial run."""
    output_root = resolve_output_dir(spark, output_dir)
    create_parquet_job(spark, data_dir, output_root).score()
    enriched = create_parquet_job(spark, data_dir, output_root).detect_communities()
    return enriched.select(
        "id",
        "pagerank",
        "community_id",
        (col("community_id") != UNASSIGNED).alias("assigned"),
    )


def community_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each community's size and the names of its top five members by PageRank."""
    return run_enrichment_job(spark, data_dir, output_dir).summarize()


def quality_check_top10(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the top 10 entities by PageRank with their communities, as a sanity check on a run."""
    return run_enrichment_job(spark, data_dir, output_dir).show_top()


def validate_deliverables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full job and report counts and data quality issues in its published files before delivery."""
    job = create_parquet_job(spark, data_dir, output_dir)
    job.run()
    return job.check_deliverables()


def pagerank_histogram(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return a histogram of the published scores with 100 equal-width bins."""
    return score_histogram(create_parquet_job(spark, data_dir, output_dir).score())


def community_size_histogram(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return a histogram of the published community sizes with 50 equal-width bins."""
    return size_histogram(community_summary(spark, data_dir, output_dir))


def scale_sweep(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fractions: Sequence[float] = FRACTIONS,
    seed: int = SEED,
    reset_probability: float = RESET_PROBABILITY,
    iterations: int = ITERATIONS,
) -> DataFrame:
    """Report graph sizes, results and run times for PageRank and Louvain on increasingly large vertex samples."""
    runner = SweepRunner(
        resolve_output_dir(spark, output_dir),
        reset_probability,
        iterations,
        Louvain(seed),
    )
    return runner.by_scale(read_graph(spark, data_dir), fractions, seed)


def partition_sweep(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    counts: Sequence[int] = PARTITION_COUNTS,
    reset_probability: float = RESET_PROBABILITY,
    iterations: int = ITERATIONS,
) -> DataFrame:
    """Benchmark PageRank at several partition counts, with checksums to verify that the scores do not change."""
    runner = SweepRunner(
        resolve_output_dir(spark, output_dir), reset_probability, iterations
    )
    return runner.by_partitions(
        *read_tables(spark, data_dir, "vertices", "edges"), counts
    )


def layout_sweep(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    partitions: int = LAYOUT_PARTITIONS,
    reset_probability: float = RESET_PROBABILITY,
    iterations: int = ITERATIONS,
) -> DataFrame:
    """Report partition skew and PageRank run time with the vertices partitioned by hash, by type and by degree."""
    runner = SweepRunner(
        resolve_output_dir(spark, output_dir), reset_probability, iterations
    )
    return runner.by_layout(read_graph(spark, data_dir, "type"), partitions)
