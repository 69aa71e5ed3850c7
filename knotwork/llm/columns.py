"""Column expressions shared by the corpus operators."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    inline,
    lit,
    lpad,
    regexp_extract_all,
    split,
    to_json,
    transform,
    unhex,
    xxhash64,
)
from pyspark.sql.types import StringType

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: str | Column) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def words(text: str | Column) -> Column:
    """Split text into words on ASCII whitespace. Return an empty array for null."""
    return regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)


def integer_array(values: Iterable[int]) -> Column:
    """Build a constant integer array from one string, which is much faster to plan than one literal per element."""
    return split(lit(",".join(map(str, values))), ",").cast("array<bigint>")


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once per row.

    The optimizer may inline a named column's expression into the body of an array function, where it would be
    recomputed for every element. Lambda arguments are not inlined.
    """
    return transform(array(value), lambda x: func(x))[0]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Append the fields of a struct as columns, replacing existing columns with the same name.

    Expanding the struct with a generator prevents predicate pushdown from recomputing it in downstream filters.
    """
    expanded = inline(array(struct_col))
    return df.drop(*df.select(expanded).columns).select("*", expanded)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix `name` with underscores as needed to avoid a collision with the columns of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def row_fingerprint(df: DataFrame, seed: int = 0) -> Column:
    """Return a 16-byte hash of all columns. The collision probability is negligible."""
    hash_inputs = []
    for field in df.schema:
        column = col(f"`{field.name.replace('`', '``')}`")
        serialized = (
            column if isinstance(field.dataType, StringType) else to_json(array(column))
        )
        hash_inputs += [column.isNull(), serialized]
    hash_halves = (
        F.hex(xxhash64(lit(f"{seed}{half}"), *hash_inputs)) for half in ("high", "low")
    )
    # The default is never used. It makes the result non-nullable, so joins don't recompute the hash to filter nulls.
    return coalesce(
        unhex(concat(*(lpad(half, 16, "0") for half in hash_halves))), lit(b"")
    )
