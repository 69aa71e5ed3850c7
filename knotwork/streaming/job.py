"""Base class for streaming jobs that read a file source and write idempotent merges."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from knotwork import schemas
from knotwork.sources.merge_table import MergeTable
from knotwork.sources.staging import stage, temporary_stages

MAX_FILES_PER_BATCH = 1000


class StreamingJob(ABC):
    """Streams Parquet files from a landing directory and incrementally updates the tables under `path`.

    Micro-batch n is merged as version n + 1 of each table; version 0 is the initial load. Spark replays an
    unfinished batch with the same id and a table skips versions it already has, so a job can be stopped at any
    point without losing or duplicating rows. All state is stored in these tables, and a batch reads only the
    buckets that contain its keys.
    """

    # The streaming source table, and the static tables passed to the constructor after `path`.
    source_table: str
    fixed_tables: tuple[str, ...] = ()

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._tables: list[MergeTable] = []

    def table(
        self,
        name: str,
        schema: str,
        fold: Callable = lambda df: df,
        key: str | None = None,
    ) -> MergeTable:
        """Register and return a state table that is cleaned up after each batch. Merges are append-only by default."""
        self._tables.append(
            MergeTable(self.spark, f"{self.path}/{name}", schema, fold, key=key)
        )
        return self._tables[-1]

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Transform the input stream before it is passed to `foreachBatch`."""
        return stream

    @abstractmethod
    def process(self, batch: DataFrame, version: int) -> None:
        """Merge one micro-batch into the state tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output for all data processed so far."""

    def start(
        self, landing: str, max_files: int = MAX_FILES_PER_BATCH, **trigger
    ) -> StreamingQuery:
        """Start or resume streaming from `landing`. `trigger` is passed to Spark, e.g. `processingTime="1 minute"`."""
        reader = self.spark.readStream.schema(schemas.TABLES[self.source_table])
        stream = self.prepare(
            reader.option("maxFilesPerTrigger", max_files).parquet(
                landing, recursiveFileLookup=True
            )
        )
        writer = stream.writeStream.foreachBatch(self._run_batch)
        return (writer.trigger(**trigger) if trigger else writer).start(
            checkpointLocation=f"{self.path}/checkpoint"
        )

    def catch_up(self, landing: str, max_files: int = MAX_FILES_PER_BATCH) -> None:
        """Process the files that have arrived since the last run, then stop."""
        self.start(landing, max_files, availableNow=True).awaitTermination()

    def _run_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Staging reads the batch only once and moves it to the job's session, where adaptive execution is available.
        with temporary_stages():
            self.process(stage(batch, self.spark), batch_id + 1)
        for table in self._tables:
            table.clean_up()
