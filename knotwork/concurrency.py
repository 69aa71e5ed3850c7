"""Concurrent execution of independent job steps in one Spark session."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *steps: Callable) -> list:
    """Run `steps` concurrently and return their results in order.

    One step's tasks keep the executors busy while another plans or commits. Steps inherit the caller's job group and
    scheduler pool. If one fails, the others finish before its exception is raised.
    """
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(copy_context().run), step)
            for step in steps
        ]
    return [future.result() for future in futures]
