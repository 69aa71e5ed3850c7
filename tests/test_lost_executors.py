from contextlib import contextmanager
from threading import Event, Thread

import pytest

from knotwork.queries.enrichment import create_parquet_job

EXECUTOR_LOSS_INTERVAL_SECONDS = 1.5
NUM_EXECUTOR_LOSSES = 10


@contextmanager
def losing_shuffle_output(spark):
    """Simulate executor loss by repeatedly unregistering all shuffle output, as Spark does when a host is lost."""
    spark_env = spark._jsc.sc().env()
    stop_event = Event()
    host = spark_env.blockManager().blockManagerId().host()

    def remove_shuffle_outputs() -> None:
        for _ in range(NUM_EXECUTOR_LOSSES):
            if not stop_event.wait(EXECUTOR_LOSS_INTERVAL_SECONDS):
                spark_env.mapOutputTracker().removeOutputsOnHost(host)

    thread = Thread(target=remove_shuffle_outputs)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


@pytest.mark.parametrize("any_dir", ["data_dir"], indirect=True)
def test_enrichment_job_output_is_unchanged_after_shuffle_loss(
    spark, any_dir, finished_job, tmp_path
):
    job = create_parquet_job(spark, any_dir, str(tmp_path))
    with losing_shuffle_output(spark):
        job.run()
    assert job.check_input() == finished_job.check_input()
    assert sorted(job.read_enriched().collect()) == sorted(
        finished_job.read_enriched().collect()
    )
    assert sorted(job.read_summary().collect()) == sorted(
        finished_job.read_summary().collect()
    )
