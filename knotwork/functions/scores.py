"""Deterministic summation and ordering of floating-point scores, independent of partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col

# Scores that agree to this many decimals count as tied.
SCORE_DECIMALS = 6

_COARSE_SCALE = f"{2**12}D"
_FINE_SCALE = f"{2**48}D"


def round_score(score: str | Column) -> Column:
    """Round the score to remove floating-point noise."""
    return F.round(score, SCORE_DECIMALS)


def ranking_order(score: str | Column, *tie_breakers: str) -> list[Column]:
    """Return the sort order for a ranking: rounded score descending, then `tie_breakers` ascending."""
    return [round_score(score).desc(), *map(col, tie_breakers)]


def stable_sum(expr: str) -> Column:
    """Return an aggregate that sums the SQL expression `expr` deterministically, regardless of row order.

    Each value is split into a multiple of 2^-12 and a remainder rounded to a multiple of 2^-48. Both sums are exact
    while they fit in a double's 53-bit significand; beyond that, the result is only as accurate as a plain sum.
    """
    coarse = f"rint(({expr}) * {_COARSE_SCALE})"
    fine = f"rint((({expr}) - {coarse} / {_COARSE_SCALE}) * {_FINE_SCALE})"
    return F.expr(f"sum({coarse}) / {_COARSE_SCALE} + sum({fine}) / {_FINE_SCALE}")
