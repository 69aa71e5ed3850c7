"""By-value serialization, so executors can run this package's Python functions without installing it."""

import sys

from pyspark import cloudpickle


def register_module_by_value(module_name: str) -> None:
    """Serialize the functions of a module with the tasks that call them, instead of by import path."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
