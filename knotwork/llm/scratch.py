"""Scratch space cleanup that keeps a multi-step job's disk usage close to that of its largest step."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from knotwork.sources.staging import temporary_stages

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a `temporary_stages` context that also deletes each step's shuffle files once its output is written.

    Shuffle files otherwise remain until the application runs garbage collection. Deleting them is safe because later
    steps read only the staged tables. The session's previous setting is restored on exit.
    """
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        with temporary_stages() as retain:
            yield retain
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
