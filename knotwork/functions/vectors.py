"""Column expressions for embeddings stored as numeric arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    expr,
    lit,
    size,
    sqrt,
    transform,
    try_divide,
)

DIMENSIONS = 32


def _add_square(total: Column, number: Column) -> Column:
    return total + number.cast("double") * number


def is_finite(number: Column) -> Column:
    """Check whether a number is finite. Also false for NaN, which Spark orders above infinity."""
    return F.abs(number) < float("inf")


def is_valid_vector(vector: str | Column) -> Column:
    """Check whether a vector has the expected dimensions, only finite values and a nonzero norm."""
    has_valid_norm = aggregate(
        vector, lit(0.0), _add_square, lambda total: (total > 0) & is_finite(total)
    )
    return (size(vector) == DIMENSIONS) & has_valid_norm


def l2_normalize(vector: str | Column) -> Column:
    """Scale the vector to unit length, in double precision."""
    return aggregate(
        vector,
        lit(0.0),
        _add_square,
        lambda total: transform(vector, lambda x: try_divide(x, sqrt(total))),
    )


def mean_vector(column: str) -> Column:
    """Aggregate vectors to their element-wise mean. One `avg` per element allows map-side partial aggregation."""
    return expr(f"array({', '.join(f'avg({column}[{i}])' for i in range(DIMENSIONS))})")
