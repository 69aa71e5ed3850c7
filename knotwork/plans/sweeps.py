"""Scalability benchmarks: runtime by graph size, partition count and layout, each written to a single CSV file.

Every sweep starts with a discarded warm-up run, so that the first result excludes compilation overhead.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from knotwork.functions.scores import stable_sum
from knotwork.graph import Graph
from knotwork.operators.aliases import top_vertex_by_pagerank
from knotwork.operators.louvain import Louvain
from knotwork.operators.pagerank import ITERATIONS, RESET_PROBABILITY, PageRank
from knotwork.operators.relational import join_endpoints, number_rows
from knotwork.operators.sampling import FRACTIONS, SEED, VertexSampler
from knotwork.operators.structure import degree_balanced_buckets
from knotwork.sources.files import publish_file
from knotwork.sources.staging import temporary_stages
from knotwork.sources.tables import literal_table
from knotwork.timing import timed

PARTITION_COUNTS = (50, 100, 200)
LAYOUT_PARTITIONS = 50

SCALE_RESULTS_SCHEMA = (
    "fraction double, label string, num_vertices bigint, num_edges bigint, pagerank_sum double, max_pagerank double, "
    "num_communities bigint, pagerank_sec double, louvain_sec double"
)
RUN_METRICS_SCHEMA = "num_vertices bigint, max_pagerank double, sum_squares double, top_id string, pagerank_sec double"
PARTITION_RESULTS_SCHEMA = f"partitions int, label string, {RUN_METRICS_SCHEMA}"
LAYOUT_RESULTS_SCHEMA = (
    f"layout string, largest_share double, crossing_share double, {RUN_METRICS_SCHEMA}"
)


@dataclass(frozen=True)
class SweepRunner:
    """Runs benchmarks with the given PageRank and Louvain settings and writes the results to `output_dir`."""

    output_dir: str
    reset_probability: float = RESET_PROBABILITY
    iterations: int = ITERATIONS
    louvain: Louvain = Louvain()

    def by_scale(
        self, graph: Graph, fractions: Sequence[float] = FRACTIONS, seed: int = SEED
    ) -> DataFrame:
        """Run PageRank and Louvain to completion on each sample, recording its size, results and runtimes."""
        sampler = VertexSampler(graph, seed)

        def run_benchmark(fraction: float) -> tuple:
            sample = sampler.sample(fraction).topology()
            sizes = sample.num_vertices, sample.edges.count()
            score_stats, pagerank_seconds = timed(
                "PageRank", self._score_totals, sample
            )
            community_stats, louvain_seconds = timed(
                "Louvain", self._community_count, sample
            )
            return (
                fraction,
                f"{fraction:.0%}",
                *sizes,
                *score_stats,
                *community_stats,
                pagerank_seconds,
                louvain_seconds,
            )

        return self._publish(
            literal_table(
                graph.spark, _run_sweep(run_benchmark, fractions), SCALE_RESULTS_SCHEMA
            ),
            "scalability",
        )

    def by_partitions(
        self,
        vertices: DataFrame,
        edges: DataFrame,
        partition_counts: Sequence[int] = PARTITION_COUNTS,
    ) -> DataFrame:
        """Run PageRank from the raw tables once per partition count, recording score checksums and runtime."""

        def run_pagerank(num_partitions: int) -> Row:
            graph = Graph.from_tables(vertices.select("id"), edges, num_partitions)
            return self._score_checksums(graph, num_partitions)

        def run_benchmark(num_partitions: int) -> tuple:
            checksums, seconds = timed("PageRank", run_pagerank, num_partitions)
            return num_partitions, f"{num_partitions} partitions", *checksums, seconds

        return self._publish(
            literal_table(
                edges.sparkSession,
                _run_sweep(run_benchmark, partition_counts),
                PARTITION_RESULTS_SCHEMA,
            ),
            "partition",
        )

    def by_layout(
        self, graph: Graph, num_partitions: int = LAYOUT_PARTITIONS
    ) -> DataFrame:
        """Run PageRank with each layout from `build_partition_layouts`, recording partition balance and runtime.

        `largest_share` is the fraction of edges in the largest partition, and `crossing_share` is the fraction of
        edges that cross partitions.
        """
        graph = graph.topology()
        layouts = build_partition_layouts(graph, num_partitions)

        def run_benchmark(name: str) -> tuple:
            checksums, seconds = timed(
                "PageRank", self._score_checksums, graph, num_partitions, layouts[name]
            )
            return (
                name,
                *_measure_partition_balance(graph, layouts[name]),
                *checksums,
                seconds,
            )

        return self._publish(
            literal_table(
                graph.spark,
                _run_sweep(run_benchmark, list(layouts)),
                LAYOUT_RESULTS_SCHEMA,
            ),
            "layout",
        )

    def _scores(
        self,
        graph: Graph,
        num_partitions: int | None = None,
        layout: DataFrame | None = None,
    ) -> DataFrame:
        return PageRank(
            graph, self.reset_probability, num_partitions=num_partitions, layout=layout
        ).run(self.iterations)

    def _score_totals(self, graph: Graph) -> Row:
        return (
            self._scores(graph)
            .agg(coalesce(stable_sum("pagerank"), lit(0.0)), F.max("pagerank"))
            .first()
        )

    def _score_checksums(
        self, graph: Graph, num_partitions: int, layout: DataFrame | None = None
    ) -> Row:
        checksums = (
            count("*"),
            F.max("pagerank"),
            stable_sum("pagerank * pagerank"),
            top_vertex_by_pagerank()["id"],
        )
        return self._scores(graph, num_partitions, layout).agg(*checksums).first()

    def _community_count(self, graph: Graph) -> Row:
        return (
            self.louvain.run(graph)
            .agg(coalesce(F.max("community_id") + 1, lit(0)))
            .first()
        )

    def _publish(self, results: DataFrame, name: str) -> DataFrame:
        return publish_file(results, f"{self.output_dir}/{name}_results.csv", "csv")


def build_partition_layouts(graph: Graph, num_partitions: int) -> dict[str, DataFrame]:
    """Return `node` to `partition` mappings for three partitioning strategies: by hash, by type and by degree.

    The type strategy sorts vertices by `type` and splits them into equal-sized ranges, so a frequent type spans
    several partitions. The degree strategy gives every partition roughly the same total degree.
    """
    by_type = number_rows(
        graph.vertices.select("node", "type"), ["type", "node"], "position"
    )
    strategies = {
        "by hash": (graph.vertices, f"pmod(xxhash64(node), {num_partitions})"),
        "by type": (by_type, f"position * {num_partitions} DIV {graph.num_vertices}"),
        "by degree": (degree_balanced_buckets(graph, num_partitions), "bucket"),
    }
    return {
        name: df.selectExpr("node", f"int({expr}) AS partition")
        for name, (df, expr) in strategies.items()
    }


def _measure_partition_balance(graph: Graph, layout: DataFrame) -> Row:
    edge_partitions = join_endpoints(graph.edges.toDF("a", "b"), layout)
    cross_partition_count = F.expr("count_if(a_partition != b_partition) AS crossing")
    partition_stats = edge_partitions.groupBy("a_partition").agg(
        count("*").alias("edges"), cross_partition_count
    )
    return partition_stats.selectExpr(
        "max(edges) / sum(edges)", "sum(crossing) / sum(edges)"
    ).first()


def _run_sweep(run_benchmark: Callable[..., tuple], settings: Sequence) -> list[tuple]:
    """Return one result row per setting, after a warm-up run with the first setting."""
    rows = []
    for setting in [*settings[:1], *settings]:
        with temporary_stages():
            rows.append(run_benchmark(setting))
    return rows[1:]
