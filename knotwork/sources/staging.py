"""Materialize intermediate results in the cluster's shared checkpoint directory.

Staging truncates lineage in iterative jobs, survives executor loss, and gives the optimizer accurate size
statistics, so Spark broadcasts a table only when it really is small.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from knotwork.sources.filesystem import get_fs_and_path

# Staged columns are mostly hashes and scores, which do not benefit from dictionary encoding.
_WRITE_OPTIONS = {
    "parquet.enable.dictionary": False,
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
}

_temporary_stage_paths: ContextVar[dict[DataFrame, str] | None] = ContextVar(
    "temporary_stages", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="knotwork-"))
    return sc.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, chosen: str | None) -> str:
    """Return `chosen` if set, otherwise a unique output path under the checkpoint directory."""
    return chosen or f"{get_checkpoint_dir(spark)}/knotwork-output-{uuid4().hex}"


@cache
def _get_staging_dir(shared: str, application_id: str) -> str:
    staging_dir = f"{shared}/knotwork-staging-{application_id}-{uuid4().hex}"
    fs, hadoop_path = get_fs_and_path(SparkSession.active(), staging_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return staging_dir


def _new_staging_path(spark: SparkSession) -> str:
    return f"{_get_staging_dir(get_checkpoint_dir(spark), spark.sparkContext.applicationId)}/{uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a unique path under the checkpoint directory and delete it on exit."""
    path = _new_staging_path(spark)
    try:
        yield path
    finally:
        _delete_staged_path(spark, path)


def _track(frame: DataFrame, path: str) -> None:
    if (tracked_paths := _temporary_stage_paths.get()) is not None:
        tracked_paths[frame] = path


def stage(frame: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Materialize `frame` as Parquet and read it back. The files are retained until the application exits.

    The result is read with `spark`, which defaults to the DataFrame's own session.
    """
    spark = spark or frame.sparkSession
    path = _new_staging_path(spark)
    frame.write.options(**_WRITE_OPTIONS).parquet(path)
    staged_df = spark.read.schema(frame.schema).parquet(path)
    _track(staged_df, path)
    return staged_df


def stage_and_measure(frame: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
    """Stage `frame` and evaluate the aggregates in `metrics` in the same pass."""
    observation = Observation()
    staged_df = stage(
        frame.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return staged_df, observation.get


def stage_and_count(frame: DataFrame) -> tuple[DataFrame, int]:
    """Stage `frame` and count its rows in the same pass."""
    staged_df, metrics = stage_and_measure(frame, rows=count("*"))
    return staged_df, metrics["rows"]


@contextmanager
def temporary_stages() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the tables staged in this context on exit, except those passed to the yielded function."""
    tracked_paths, retained_paths = {}, {}

    def retain(staged_df: DataFrame) -> DataFrame:
        if staged_df in tracked_paths:
            retained_paths[staged_df] = tracked_paths.pop(staged_df)
        return staged_df

    token = _temporary_stage_paths.set(tracked_paths)
    try:
        yield retain
    finally:
        _temporary_stage_paths.reset(token)
        for staged_df, path in retained_paths.items():
            _track(staged_df, path)
        for staged_df, path in tracked_paths.items():
            _delete_staged_path(staged_df.sparkSession, path)


def discard(frame: DataFrame) -> None:
    """Delete a table staged in the current `temporary_stages` context, so a loop keeps only its latest iteration.

    This is a no-op for any other DataFrame.
    """
    if path := (_temporary_stage_paths.get() or {}).pop(frame, None):
        _delete_staged_path(frame.sparkSession, path)


def _delete_staged_path(spark: SparkSession, staged_path: str) -> None:
    fs, hadoop_path = get_fs_and_path(spark, staged_path)
    fs.delete(hadoop_path, True)
