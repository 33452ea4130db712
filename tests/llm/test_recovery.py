"""Tests that operator results are unchanged when shuffle output is lost, as on executor failure."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest
from pyspark.sql import SparkSession

from barloom.llm import queries
from tests.compare import assert_same_rows


@contextmanager
def losing_shuffle_output(spark: SparkSession) -> Iterator[None]:
    """Once per job, notify the scheduler that the worker hosting all shuffle output was lost."""
    sc = spark.sparkContext
    stop_event = Event()
    disrupted_job_ids = set()
    scheduler = sc._jsc.sc().dagScheduler()
    host = sc._jsc.sc().env().blockManager().blockManagerId().host()

    def inject_worker_loss() -> None:
        while not stop_event.wait(0.01):
            if (
                new_job_ids := set(sc.statusTracker().getActiveJobsIds())
                - disrupted_job_ids
            ):
                disrupted_job_ids.update(new_job_ids)
                scheduler.workerRemoved("worker", host, "lost on purpose")

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_worker_loss)
        try:
            yield
        finally:
            stop_event.set()
    future.result()
    assert disrupted_job_ids


@pytest.mark.parametrize(
    "query",
    [
        queries.toxicity_scores,
        queries.earlier_matches_removed,
        queries.near_duplicate_groups,
        queries.archived_pages,
        queries.benchmark_leaks,
        queries.repeated_passages_removed,
        queries.shuffled_shards,
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, small_data, query):
    with losing_shuffle_output(spark):
        recovered = query(spark, small_data).toArrow()
    assert_same_rows(recovered, query(spark, small_data))
