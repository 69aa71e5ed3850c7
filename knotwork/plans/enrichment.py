"""End-to-end job that reads vertex and edge files and enriches each vertex with a PageRank score and community ID."""

import logging
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    desc,
    expr,
    format_string,
    isnull,
    lit,
    min_by,
    struct,
)

from knotwork import schemas
from knotwork.concurrency import run_concurrently
from knotwork.functions.vectors import is_finite
from knotwork.graph import Graph, join_by_id
from knotwork.operators.communities import (
    filter_assigned_vertices,
    summarize_communities,
)
from knotwork.operators.distributions import score_histogram, size_histogram
from knotwork.operators.louvain import Louvain
from knotwork.operators.pagerank import ITERATIONS, RESET_PROBABILITY, PageRank
from knotwork.operators.score_reports import TOP_COUNT, top_vertices
from knotwork.operators.validation import (
    CheckedGraph,
    InvalidDataError,
    build_checked_graph,
    build_checked_topology,
    require_valid_keys,
)
from knotwork.sources.files import (
    publish_csv,
    publish_file,
    publish_json_lines,
    read_json_lines,
    write_json_lines,
)
from knotwork.sources.filesystem import is_committed
from knotwork.sources.graph_files import read_graph_tables
from knotwork.sources.staging import stage, stage_and_measure
from knotwork.sources.tables import literal_table
from knotwork.timing import timed

log = logging.getLogger(__name__)

ENRICHED_FILE_NAME = "vertices_enriched.jsonl"
STEP_REPORT_SCHEMA = "step string, output_name string, num_rows bigint, num_vertices bigint, seconds double"

PREVIEW_VERTEX_COUNT = 10

# A real knowledge graph has more communities than this; fewer suggests a degenerate clustering.
MIN_COMMUNITIES = 10


def read_published_run(spark: SparkSession, run_dir: str) -> DataFrame:
    """Read and validate the enriched vertices of a previous run in `run_dir`, staging them for reuse."""
    path = f"{run_dir}/{ENRICHED_FILE_NAME}"
    if not is_committed(spark, path):
        raise FileNotFoundError(f"No finished run has published {path}")
    null_count_exprs = {
        name: count_if(isnull(name)) for name in ("id", "pagerank", "community_id")
    }
    enriched, null_counts = stage_and_measure(
        read_json_lines(spark, path, schemas.ENRICHED_VERTICES), **null_count_exprs
    )
    if errors := [
        f"{count} without {name}" for name, count in null_counts.items() if count
    ]:
        raise InvalidDataError(f"{path} has incomplete rows: {', '.join(errors)}")
    return enriched


@dataclass(frozen=True)
class EnrichmentJob:
    """Runs PageRank and community detection on a graph and writes the results as JSON Lines under `output_dir`.

    `run` executes the full pipeline. Each step can also run independently, even in another process: it reads the
    output of upstream steps and overwrites its own.
    """

    spark: SparkSession
    vertices_path: str
    edges_path: str
    output_dir: str
    input_format: str = "json"
    reset_probability: float = RESET_PROBABILITY
    iterations: int = ITERATIONS
    top_count: int = TOP_COUNT
    resolution: float = 1.0
    louvain: Louvain = Louvain()
    strict: bool = False

    @property
    def scored_path(self) -> str:
        return f"{self.output_dir}/vertices_with_pagerank"

    @property
    def top_path(self) -> str:
        return f"{self.output_dir}/pagerank_top100.jsonl"

    @property
    def enriched_path(self) -> str:
        return f"{self.output_dir}/{ENRICHED_FILE_NAME}"

    @property
    def summary_path(self) -> str:
        return f"{self.output_dir}/community_summary.jsonl"

    @property
    def graph(self) -> Graph:
        """The input graph, loaded on first use."""
        return self._loaded.graph

    @property
    def topology(self) -> Graph:
        """The graph with its edges resolved and staged for reuse across steps."""
        return self._resolved.graph

    def run(self) -> DataFrame:
        """Run the full pipeline and return the enriched vertices."""
        timed("Checking the input", self.check_input)
        enriched = self.enrich()
        run_concurrently(
            self.spark, partial(timed, "The summary", self.summarize), self.show_top
        )
        return enriched

    def run_timed(self) -> DataFrame:
        """Write the same outputs as `run` sequentially and return each step's row count, vertex count and duration."""
        self.check_input()
        graph = self.topology
        scored, score_time = timed(
            "PageRank",
            lambda: publish_json_lines(self._scores(graph), self.scored_path),
        )
        top, top_time = timed("The top list", self._publish_top, scored)
        communities, louvain_time = timed(
            "Louvain", lambda: stage(self.louvain.run(graph, self.resolution))
        )
        enriched, enrich_time = timed(
            "Enriching", self._publish_enriched, scored, communities
        )
        summary, summary_time = timed("The summary", self.summarize)

        def build_row(
            step: str,
            path: str,
            df: DataFrame,
            seconds: float,
            rows_expr="count(*)",
            vertices_expr="count(*)",
        ):
            return (
                step,
                path.rpartition("/")[2] or None,
                *df.selectExpr(rows_expr, vertices_expr).first(),
                seconds,
            )

        report_rows = [
            build_row("pagerank", self.scored_path, scored, score_time),
            build_row("top", self.top_path, top, top_time),
            build_row(
                "louvain",
                "",
                filter_assigned_vertices(communities),
                louvain_time,
                rows_expr="count(DISTINCT community_id)",
            ),
            build_row("enrich", self.enriched_path, enriched, enrich_time),
            build_row(
                "summary",
                self.summary_path,
                summary,
                summary_time,
                vertices_expr="coalesce(sum(size), 0)",
            ),
        ]
        return literal_table(self.spark, report_rows, STEP_REPORT_SCHEMA)

    def check_input(self) -> dict[str, int]:
        """Log and return counts of input rows that are deduplicated or dropped. In strict mode, raise if any exist."""
        defects = self._loaded.defects | self._resolved.defects
        log.log(
            logging.WARNING if any(defects.values()) else logging.INFO,
            "Input key defects: %s",
            defects,
        )
        if self.strict:
            require_valid_keys(defects)
        return defects

    def enrich(self) -> DataFrame:
        """Run PageRank and Louvain concurrently and write the results, resolving edge endpoints only once."""
        graph = self.topology
        (scored, _), (communities, _) = run_concurrently(
            self.spark,
            partial(timed, "PageRank", self.score, graph),
            partial(timed, "Louvain", self.louvain.run, graph, self.resolution),
        )
        return timed("Enriching", self._publish_enriched, scored, communities)[0]

    def score(self, graph: Graph | None = None) -> DataFrame:
        """Run PageRank on `graph` (the input graph by default) and write the scored vertices and the top-N list."""
        scored = publish_json_lines(self._scores(graph or self.graph), self.scored_path)
        self._publish_top(scored)
        return scored

    def score_top(self) -> DataFrame:
        """Run PageRank and write only the top-N list."""
        return self._publish_top(self._scores(self.graph))

    def detect_communities(self) -> DataFrame:
        """Detect communities, join them to the saved scores and write the enriched vertices."""
        return self._publish_enriched(
            self.read_scored(), self.louvain.run(self.graph, self.resolution)
        )

    def summarize(self) -> DataFrame:
        """Write each community's size and top members, ordered by size descending."""
        sort_order = [desc("size"), "community_id"]
        summary = summarize_communities(self.read_enriched()).orderBy(*sort_order)
        summary = publish_json_lines(summary, self.summary_path)
        largest = min_by(struct(*summary.columns), struct(-col("size"), "community_id"))
        log.info(
            "%d communities; the largest is %s",
            *filter_assigned_vertices(summary).agg(F.count("*"), largest).first(),
        )
        return summary

    def show_top(self, count: int = PREVIEW_VERTEX_COUNT) -> DataFrame:
        """Log and return the highest-ranked vertices with their communities for manual inspection."""
        top = top_vertices(self.read_enriched(), count).select(
            "rank",
            "id",
            "name",
            "pagerank",
            format_string("%.4f", "pagerank").alias("score_text"),
            "community_id",
        )
        for row in top.collect():
            log.info(
                "Community %d, %s, score %s", row.community_id, row.name, row.score_text
            )
        return top

    def publish_charts(self) -> None:
        """Write the score and community size histograms as CSV for plotting."""
        histograms = {
            "scores": score_histogram(self.read_scored()),
            "community_sizes": size_histogram(self.read_summary()),
        }
        for name, bins in histograms.items():
            publish_csv(
                bins.coalesce(1).sortWithinPartitions("bin"),
                f"{self.output_dir}/charts/{name}",
            )

    def check_deliverables(self) -> DataFrame:
        """Return one row of quality metrics for the full output. Raise on missing outputs, wrong types or lost rows."""
        self._require_finished(self.enriched_path, self.top_path, self.summary_path)
        inferred_types = dict(self.spark.read.json(self.enriched_path).dtypes)
        for column, expected in (("pagerank", "double"), ("community_id", "bigint")):
            if inferred_types and inferred_types.get(column) != expected:
                raise InvalidDataError(
                    f"{column} is {inferred_types.get(column)}, not {expected}: {self.enriched_path}"
                )

        score = col("pagerank")
        community = col("community_id")
        report = self.read_enriched().agg(
            F.count("*").alias("enriched_rows"),
            count_distinct("id").alias("distinct_ids"),
            lit(self.read_summary().agg(F.sum("size")).first()[0] or 0)
            .cast("bigint")
            .alias("summary_size_total"),
            lit(self.read_top().count()).cast("bigint").alias("top_rows"),
            count_if(score.isNull() | (score < 0) | ~is_finite(score)).alias(
                "bad_scores"
            ),
            count_if(community.isNull() | (community < schemas.UNASSIGNED)).alias(
                "bad_communities"
            ),
            count_if(community == schemas.UNASSIGNED).alias("unassigned"),
            count_distinct(community).alias("community_ids"),
            (count_distinct(community) > MIN_COMMUNITIES).alias("enough_communities"),
        )
        report, metrics = stage_and_measure(report, rows=F.max("enriched_rows"))
        self._require_every_vertex(metrics["rows"])
        return report

    def read_scored(self) -> DataFrame:
        """Read the scored vertices. Like the other readers, this raises if the output is not committed."""
        return self._read(self.scored_path, schemas.SCORED_VERTICES)

    def read_top(self) -> DataFrame:
        """Read the top-N list."""
        return self._read(self.top_path, schemas.SCORED_VERTICES)

    def read_enriched(self) -> DataFrame:
        """Read the vertices enriched with scores and community IDs."""
        return self._read(self.enriched_path, schemas.ENRICHED_VERTICES)

    def read_summary(self) -> DataFrame:
        """Read the community summary."""
        return self._read(self.summary_path, schemas.COMMUNITY_SUMMARY)

    @cached_property
    def _loaded(self) -> CheckedGraph:
        return build_checked_graph(*self._tables())

    @cached_property
    def _resolved(self) -> CheckedGraph:
        _, edges = self._tables()
        return build_checked_topology(self.graph, edges)

    def _tables(self) -> tuple[DataFrame, DataFrame]:
        return read_graph_tables(
            self.spark, self.vertices_path, self.edges_path, self.input_format
        )

    def _scores(self, graph: Graph) -> DataFrame:
        return (
            PageRank(graph, self.reset_probability)
            .run(self.iterations)
            .select(*schemas.VERTEX_COLUMNS, "pagerank")
        )

    def _publish_top(self, scored: DataFrame) -> DataFrame:
        """Overwrite the top-N list as a single file, ordered by score descending."""
        top = publish_file(
            top_vertices(scored, self.top_count).drop("rank"), self.top_path, "json"
        )
        for rank, row in enumerate(top.take(PREVIEW_VERTEX_COUNT), 1):
            log.info(
                "%s %s: %.4f",
                "Best vertex" if rank == 1 else f"No. {rank}",
                row.name,
                row.pagerank,
            )
        return top

    def _publish_enriched(self, scored: DataFrame, communities: DataFrame) -> DataFrame:
        enriched = join_by_id(
            scored, communities.select("id", "community_id"), how="left"
        )
        observation = Observation()
        enriched = enriched.observe(
            observation, expr("coalesce(max(community_id) + 1, 0) AS communities")
        )
        num_rows = write_json_lines(
            enriched.fillna({"community_id": schemas.UNASSIGNED}), self.enriched_path
        )
        log.info(
            "Found %d communities among %d vertices",
            observation.get["communities"],
            num_rows,
        )
        self._require_every_vertex(num_rows)
        return self.read_enriched()

    def _read(self, path: str, schema: str) -> DataFrame:
        self._require_finished(path)
        return read_json_lines(self.spark, path, schema)

    def _require_finished(self, *paths: str) -> None:
        if missing := [path for path in paths if not is_committed(self.spark, path)]:
            raise FileNotFoundError(
                f"Missing or unfinished output of an earlier step: {', '.join(missing)}"
            )

    def _require_every_vertex(self, num_rows: int) -> None:
        if num_rows != self.graph.num_vertices:
            raise InvalidDataError(
                f"{num_rows} enriched rows were written for {self.graph.num_vertices} vertices"
            )
