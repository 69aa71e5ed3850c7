"""Registry of built-in queries by name, used by the CLI."""

import inspect

from pyspark.sql import DataFrame

from knotwork.queries import (
    communities,
    enrichment,
    ingestion,
    learning,
    retrieval,
    scoring,
    structure,
    text,
    updates,
)

QUERIES = {
    name: function
    for module in (
        enrichment,
        scoring,
        communities,
        structure,
        ingestion,
        text,
        retrieval,
        updates,
        learning,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and inspect.signature(function).return_annotation is DataFrame
}
