"""PageRank implemented as an iterative join and aggregation.

Every vertex starts at 1. An iteration sets `rank(v) = p + (1 - p) * inflow(v)`, where `p` is the reset probability
and the inflow is the sum of contributions from the in-neighbors of `v`, each dividing its rank over its outgoing
edge rows. Dangling vertices (no outgoing edges) contribute nothing, and the final ranks are rescaled to a mean of 1.
"""

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_xor, col, count, expr, lit, xxhash64

from knotwork.functions.scores import stable_sum
from knotwork.graph import Graph
from knotwork.operators.relational import join_endpoints, skew_join
from knotwork.sources.staging import discard, stage_and_measure, temporary_stages

log = logging.getLogger(__name__)

RESET_PROBABILITY = 0.15
ITERATIONS = 10
TOLERANCE = 0.005

# Number of iterations run as one Spark query before the result is staged to truncate the lineage.
ITERATIONS_PER_STAGE = 10

# A vertex with more out-neighbors than this is treated as a hub, too large for a single task.
HUB_FANOUT = 100_000

# Maximum ranks per partition (about 64 MB) for hinting a shuffle hash join, whose hash table cannot spill.
HASHED_RANKS = 1_000_000


def transition_probabilities(
    edges: DataFrame, weights: Mapping[str, Column]
) -> DataFrame:
    """Return one row per (node, target) with the node's `fanout` and a transition probability per weighting."""
    weighted = edges.withColumns(dict(weights)).selectExpr(
        "src_node AS node", "dst_node AS target", *weights
    )
    pairs = weighted.groupBy("node", "target").agg(
        *(stable_sum(f"double({name})").alias(name) for name in weights)
    )
    totals = pairs.groupBy("node").agg(
        count("*").alias("fanout"),
        *(stable_sum(name).alias(f"total_{name}") for name in weights),
    )
    probability_exprs = (
        f"coalesce(try_divide({name}, total_{name}), 0) AS {name}" for name in weights
    )
    return skew_join(pairs, totals, "node").selectExpr(
        "node", "target", "fanout", *probability_exprs
    )


@dataclass(frozen=True)
class PageRankState:
    """Intermediate state of a run: the staged inflow of each vertex that has any, and its total per score column.

    Before the first iteration there is no inflow, and every vertex has `initial_rank`.
    """

    iterations: int = 0
    inflow: DataFrame | None = None
    total_inflow: Mapping[str, float] = field(default_factory=dict)
    initial_rank: float = 1.0


class PageRank:
    """Computes PageRank for one or more edge weightings, sharing the joins between them.

    `weights` maps the name of each score column to a weight expression over the edges; by default there is one
    column, `pagerank`, with equal weights. `num_partitions` sets the partition count of the iterative join, which is
    otherwise left to adaptive query execution. When it is set, an optional `layout` of (node, partition) rows
    assigns each vertex and its outgoing edges to a partition, replacing hash partitioning.
    """

    def __init__(
        self,
        graph: Graph,
        reset_probability: float = RESET_PROBABILITY,
        weights: Mapping[str, Column] | None = None,
        num_partitions: int | None = None,
        layout: DataFrame | None = None,
        hub_fanout: int = HUB_FANOUT,
    ):
        if not 0 < reset_probability <= 1:
            raise ValueError(
                f"The reset probability must be above 0 and at most 1, not {reset_probability}"
            )
        if layout and not num_partitions:
            raise ValueError("A layout needs the number of its partitions")
        weights = weights or {"pagerank": lit(1.0)}
        self.graph = graph
        self.reset_probability = reset_probability
        self.columns = list(weights)
        self._num_partitions = num_partitions
        self._is_laid_out = layout is not None
        transitions = transition_probabilities(graph.edges, weights)
        transitions, metrics = stage_and_measure(
            (
                join_endpoints(transitions, layout, ("node", "target"))
                if layout
                else transitions
            ),
            fanout=F.max("fanout"),
            fingerprint=bit_xor(xxhash64("node", "target", *weights)),
        )
        self.fingerprint = metrics["fingerprint"] or 0
        self._has_hub = (metrics["fanout"] or 0) > hub_fanout
        # Spark infers this filter for all but the last iteration. Making it explicit lets that one reuse the shuffle.
        has_target = " AND ".join(
            f"{name} IS NOT NULL" for name in self._address("target")
        )
        self._shares = self._partitioned(transitions.drop("fanout").filter(has_target))

    def run(self, iterations: int = ITERATIONS) -> DataFrame:
        """Return the vertices with their scores after a fixed number of iterations."""
        return self.scores(self.advance(PageRankState(), iterations))

    def snapshots(self, iteration_counts: Iterable[int]) -> dict[int, DataFrame]:
        """Return the scored vertices at each of `iteration_counts`, computed in a single run."""
        state, scores_by_iteration = PageRankState(), {}
        for iterations in sorted(iteration_counts):
            state = self.advance(state, iterations)
            scores_by_iteration[iterations] = self.scores(state)
        return scores_by_iteration

    def run_until_settled(self, tolerance: float = TOLERANCE) -> DataFrame:
        """Return the scored vertices once every score has converged to within the relative `tolerance`.

        Ranks initialized to the reset probability increase monotonically. Later blocks of iterations propagate the
        latest increase the same way they propagate the ranks of the first block, so the maximum ratio between the
        two bounds the remaining relative error of any vertex.
        """
        if tolerance <= 0:
            raise ValueError(f"The tolerance must be positive, not {tolerance}")
        first = latest = self.advance(
            PageRankState(initial_rank=self.reset_probability), ITERATIONS_PER_STAGE - 1
        )
        change = float("inf")
        with temporary_stages() as keep:
            while change > tolerance / (1 + tolerance):
                previous, latest = latest, self.advance(
                    latest, latest.iterations + ITERATIONS_PER_STAGE
                )
                change = self._largest_rise(first, previous, latest)
                discard(previous.inflow)
            keep(latest.inflow)
        log.info(
            "PageRank settled after %d iterations; the last relative change was %.2e",
            latest.iterations,
            change,
        )
        return self.scores(latest)

    def advance(self, state: PageRankState, total_iterations: int) -> PageRankState:
        """Resume from `state` until the run has completed `total_iterations` iterations."""
        if total_iterations < state.iterations:
            raise ValueError(
                f"Cannot go from iteration {state.iterations} to iteration {total_iterations}"
            )
        with temporary_stages() as keep:
            while state.iterations < total_iterations:
                previous, state = state, self._run_block(
                    state, total_iterations - state.iterations
                )
                discard(previous.inflow)
            keep(state.inflow)
        return state

    def scores(self, state: PageRankState) -> DataFrame:
        """Return the vertices with their ranks at `state`, rescaled to a mean of 1."""
        vertices = self.graph.vertices
        num_vertices = self.graph.num_vertices
        reset = self.reset_probability
        if state.inflow is None or num_vertices == 0:
            return vertices.withColumns(dict.fromkeys(self.columns, lit(1.0)))
        means = {
            name: reset + (1 - reset) * total / num_vertices
            for name, total in state.total_inflow.items()
        }
        scaled_ranks = {
            name: expr(self._rank(name)) / means[name] for name in self.columns
        }
        inflow_cols = [f"inflow_{name}" for name in self.columns]
        with_inflow = vertices.join(
            state.inflow.select("node", *inflow_cols), "node", "left"
        )
        return with_inflow.withColumns(scaled_ranks).drop(*inflow_cols)

    def _run_block(self, state: PageRankState, remaining: int) -> PageRankState:
        """Run up to `ITERATIONS_PER_STAGE` of the `remaining` iterations as one Spark query."""
        steps = min(ITERATIONS_PER_STAGE, remaining)
        inflow = state.inflow
        inflow_aggs = self._inflow_sums(
            {name: self._rank(name) for name in self.columns}
        )
        target_keys = [
            col(name).alias(alias)
            for name, alias in zip(self._address("target"), self._address("node"))
        ]
        for _ in range(steps):
            if inflow is None:
                initial_ranks = dict.fromkeys(self.columns, f"{state.initial_rank}D")
                inflow = self._shares.groupBy(target_keys).agg(
                    *self._inflow_sums(initial_ranks)
                )
            else:
                inflow = (
                    self._shares_with(inflow).groupBy(target_keys).agg(*inflow_aggs)
                )
        inflow, totals = stage_and_measure(
            inflow, **{name: stable_sum(f"inflow_{name}") for name in self.columns}
        )
        return PageRankState(
            state.iterations + steps,
            inflow,
            {name: totals[name] or 0.0 for name in totals},
        )

    def _rank(self, name: str) -> str:
        return f"({self.reset_probability}D + {1 - self.reset_probability}D * coalesce(inflow_{name}, 0D))"

    @staticmethod
    def _inflow_sums(rank_exprs: Mapping[str, str]) -> list[Column]:
        return [
            stable_sum(f"{rank} * {name}").alias(f"inflow_{name}")
            for name, rank in rank_exprs.items()
        ]

    def _address(self, endpoint: str) -> list[str]:
        """Return the key columns for the `node` or `target` endpoint, including its partition if there is a layout."""
        return [endpoint, f"{endpoint}_partition"] if self._is_laid_out else [endpoint]

    def _partitioned(self, df: DataFrame) -> DataFrame:
        if self._is_laid_out:
            return df.repartitionById(self._num_partitions, "node_partition")
        return (
            df.repartition(self._num_partitions, "node") if self._num_partitions else df
        )

    def _shares_with(self, inflow: DataFrame) -> DataFrame:
        """Join each source vertex's inflow to its transition probabilities.

        The inflow is already partitioned by node and the shuffle of the transitions is reused, so an iteration costs
        one shuffle of partial sums. Partial aggregation also handles in-degree skew. Only a graph with a very high
        fan-out needs the second shuffle that lets Spark split the hub's rows across tasks.
        """
        inflow = self._partitioned(inflow)
        num_partitions = self._num_partitions or int(
            self.graph.spark.conf.get("spark.sql.shuffle.partitions")
        )
        if (
            self.graph.num_vertices * len(self.columns) <= num_partitions * HASHED_RANKS
            and not self._is_laid_out
        ):
            inflow = inflow.hint("shuffle_hash")
        if self._has_hub and not self._is_laid_out:
            return skew_join(self._shares, inflow, "node", "left")
        return self._shares.join(inflow, self._address("node"), "left")

    def _largest_rise(
        self, first: PageRankState, previous: PageRankState, latest: PageRankState
    ) -> float:
        ranks = array(*(expr(self._rank(name)) for name in self.columns))
        joined = first.inflow.select("node", ranks.alias("base"))
        for name, state in (("earlier", previous), ("later", latest)):
            joined = joined.join(state.inflow.select("node", ranks.alias(name)), "node")
        relative_increase = expr(
            "array_max(transform(base, (rank, i) -> (later[i] - earlier[i]) / rank))"
        )
        return joined.agg(F.max(relative_increase)).first()[0] or 0.0
