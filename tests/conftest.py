import os
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import suppress
from pathlib import Path

import pytest
from pyspark.sql.functions import udf

from knotwork.queries.enrichment import create_json_lines_job
from knotwork.session import build_session
from knotwork.sources import staging
from tests.support.datasets import (
    write_edge_case_tables,
    write_random_tables,
    write_tables,
)

MAX_CONCURRENT_QUERIES = 6


@pytest.fixture(scope="session")
def spark():
    session = build_session("*")
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def generated_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def data_dir():
    """Generated tables with about 2,500 vertices."""
    return generated_data_dir("sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    """Generated tables with about 250 vertices."""
    return generated_data_dir("sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """A few handwritten edge cases per table, with nulls, duplicates and unusual text."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def scrambled_dir(tmp_path_factory):
    """Random low-cardinality tables with frequent duplicates, ties and ambiguous names."""
    return write_random_tables(tmp_path_factory.mktemp("scrambled"), seed=1)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """A dataset in which every table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["data_dir", "scrambled_dir"])
def any_dir(request):
    """Parametrize a test over the generated and random datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def finished_job(spark, any_dir, tmp_path_factory):
    """The enrichment job after a full run."""
    job = create_json_lines_job(
        spark, any_dir, str(tmp_path_factory.mktemp("enriched"))
    )
    job.run()
    return job


@pytest.fixture(scope="module")
def query_results(spark, request):
    """Result futures keyed by the (query, tables) parameters of the module's selected tests.

    A small query leaves most cores idle, so several run concurrently.
    """
    module_items = (item for item in request.session.items if item.path == request.path)
    cases = [
        item.callspec.params
        for item in module_items
        if "query_results" in item.fixturenames
    ]

    def submit_query(query, tables):
        input_dir = request.getfixturevalue(tables)
        return pool.submit(lambda: query(spark, input_dir).toArrow())

    pool = ThreadPoolExecutor(MAX_CONCURRENT_QUERIES)
    yield {(case["query"], case["tables"]): submit_query(**case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def run_queries(spark):
    """Return a function that runs queries concurrently on a dataset with default parameters and collects their rows."""

    def run(input_dir: str, *queries) -> dict:
        with ThreadPoolExecutor(MAX_CONCURRENT_QUERIES) as pool:
            return dict(
                zip(
                    queries,
                    pool.map(lambda query: query(spark, input_dir).collect(), queries),
                )
            )

    return run


@pytest.fixture
def staged_rows(monkeypatch):
    """Return a list that records the row count of every table staged during the test."""
    counts, original_track = [], staging._track
    monkeypatch.setattr(
        staging,
        "_track",
        lambda df, path: (counts.append(df.count()), original_track(df, path)),
    )
    return counts


@pytest.fixture
def count_reads(spark):
    """Return a function that instruments a DataFrame and returns it with an accumulator counting the rows read."""

    def instrument(df):
        read_count = spark.sparkContext.accumulator(0)

        @udf("boolean")
        def record_read(_):
            read_count.add(1)
            return True

        return df.filter(record_read(df.columns[0])), read_count

    return instrument


@pytest.fixture
def shuffled_bytes(spark, settings):
    """Return a function that runs an action with auto-broadcast disabled and measures the shuffle bytes written."""
    local_dirs = list(
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )

    def get_shuffle_sizes() -> dict[Path, int]:
        sizes = {}
        for path in (
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size
        return sizes

    def measure(action) -> int:
        settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
        baseline, observed = get_shuffle_sizes(), {}
        with ThreadPoolExecutor(1) as pool:
            future = pool.submit(action)
            # Spark deletes a shuffle's files once it is no longer referenced, so poll while the action runs.
            while wait([future], timeout=0.2).not_done:
                observed |= get_shuffle_sizes()
        future.result()
        return sum(
            size
            for path, size in (observed | get_shuffle_sizes()).items()
            if path not in baseline
        )

    return measure


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session settings for the duration of one test."""
    original_conf = {}

    def override_conf(overrides: dict) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
