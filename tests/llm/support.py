"""Small test corpora and shared helpers. All texts are synthetic."""

import random
import re

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import create_map, lit

from knotwork.sources.tables import literal_table, table_path
from tests.support.compare import assert_rows_equal

# Null, empty and whitespace-only texts, duplicate rows, a duplicate id with different text, and null ids.
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c"),
    (903, "one"),
    (904, "Twice The Same ROW"),
    (904, "Twice The Same ROW"),
    (904, "same id, other text"),
    (None, "no id at all"),
    (None, None),
    (-5, "no break em space É é 漢字 😀 \x00 \x1c\x85"),
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def generate_text(seed: int, length: int) -> str:
    """Generate `length` words, twelve per line. Every fourth is a stop word; the rest are random and rarely repeat."""
    rng = random.Random(seed)
    random_words = (
        "".join(rng.choices("abcdefghiklmnoprstuéñ", k=rng.randint(3, 9)))
        for _ in range(length)
    )
    words = [
        word if index % 4 else rng.choice(["the", "of", "and"])
        for index, word in enumerate(random_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]) + "." for start in range(0, length, 12)
    )


def make_texts_df(spark, rows) -> DataFrame:
    return literal_table(spark, rows, "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add a string column for each name, a column whose name needs quoting, and a non-comparable map column."""
    extra_columns = [lit("extra").alias(name) for name in (*names, "odd.name")]
    return df.select("*", *extra_columns, create_map(lit("k"), lit(1)).alias("tags"))


def read_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(table_path(data_dir, table), columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def write_table(df: DataFrame, data_dir, table: str) -> str:
    pq.write_table(df.toArrow(), table_path(str(data_dir), table))
    return str(data_dir)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_native_plan(df: DataFrame) -> None:
    assert not re.search("Python|Pandas|Arrow|RDD", physical_plan(df))


def assert_matches_sql(df: DataFrame, data_dir: str, table: str, sql: str) -> None:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{table_path(data_dir, table)}'"
        )
        expected = connection.sql(sql)
        assert df.columns == expected.columns
        assert_rows_equal(df, expected.fetchall())
