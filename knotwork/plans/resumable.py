"""PageRank with checkpointing, so that a long run can resume after an interruption."""

import logging
from uuid import uuid4

from pyspark.sql import DataFrame

from knotwork.operators.pagerank import ITERATIONS_PER_STAGE, PageRank, PageRankState
from knotwork.sources.files import publish_parquet, read_json_lines, write_json_lines
from knotwork.sources.filesystem import list_committed_folders, is_committed
from knotwork.sources.tables import literal_table

log = logging.getLogger(__name__)

MANIFEST_SCHEMA = "iterations int, reset_probability double, fingerprint bigint, total_inflow map<string,double>"


class ResumablePageRank:
    """Checkpoints PageRank under `path`. Each checkpoint is an inflow table plus a manifest, which is written last.

    A checkpoint is used only if both are committed and the manifest matches the current reset probability, score
    columns and fingerprint of the weighted edges.
    """

    def __init__(
        self, pagerank: PageRank, path: str, save_every: int = ITERATIONS_PER_STAGE
    ):
        if save_every < 1:
            raise ValueError(f"save_every must be at least 1, not {save_every}")
        self._pagerank = pagerank
        self._spark = pagerank.graph.spark
        self._path = path
        self._save_every = save_every

    def run(self, iterations: int) -> DataFrame:
        """Return the scored vertices after `iterations` total iterations, resuming from a checkpoint if possible."""
        state = self.latest_save(iterations)
        log.info(
            "Running PageRank from iteration %d to %d", state.iterations, iterations
        )
        while state.iterations < iterations:
            state = self._pagerank.advance(
                state, min(state.iterations + self._save_every, iterations)
            )
            self._save(state)
        return self._pagerank.scores(state)

    def latest_save(self, at_most: int) -> PageRankState:
        """Return the latest valid checkpoint at or before iteration `at_most`, or the initial state if none exists."""
        pagerank = self._pagerank
        for name in reversed(
            list_committed_folders(self._spark, f"{self._path}/manifests")
        ):
            manifest = read_json_lines(
                self._spark, f"{self._path}/manifests/{name}", MANIFEST_SCHEMA
            ).first()
            inflow_path = f"{self._path}/inflows/{name}"
            if (
                manifest.iterations <= at_most
                and manifest.reset_probability == pagerank.reset_probability
                and manifest.fingerprint == pagerank.fingerprint
                and set(manifest.total_inflow) == set(pagerank.columns)
                and is_committed(self._spark, inflow_path)
            ):
                return PageRankState(
                    manifest.iterations,
                    self._spark.read.parquet(inflow_path),
                    manifest.total_inflow,
                )
        return PageRankState()

    def _save(self, state: PageRankState) -> None:
        name = f"{state.iterations:08d}-{uuid4().hex}"
        pagerank = self._pagerank
        manifest = (
            state.iterations,
            pagerank.reset_probability,
            pagerank.fingerprint,
            dict(state.total_inflow),
        )
        publish_parquet(state.inflow, f"{self._path}/inflows/{name}")
        write_json_lines(
            literal_table(self._spark, [manifest], MANIFEST_SCHEMA),
            f"{self._path}/manifests/{name}",
        )
