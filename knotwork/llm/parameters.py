"""Persist model parameters as one line of JSON. I/O goes through Spark, so any file system it supports will work."""

import json

import numpy as np
from pyspark.sql import SparkSession

from knotwork.sources.tables import literal_table


def write_parameters(spark: SparkSession, parameters: dict, path: str) -> None:
    """Write `parameters` to a directory that must not exist yet. Floats round-trip exactly and may be infinite."""
    payload = json.dumps(parameters, default=np.ndarray.tolist)
    literal_table(spark, [(payload,)], "value string").write.text(path)


def read_parameters(spark: SparkSession, path: str) -> dict:
    """Read parameters saved by `write_parameters`. Arrays are returned as nested lists."""
    (row,) = spark.read.text(path).collect()
    return json.loads(row.value)
