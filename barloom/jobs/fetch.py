"""Job that serves download requests from the stored history."""

import logging

from pyspark.sql import DataFrame

from barloom.operators.requests import request_outcomes, serve_requests
from barloom.plans.concurrency import run_together
from barloom.sources.tables import write_table

log = logging.getLogger(__name__)


def fetch(requests: DataFrame, history: DataFrame, destination: str) -> DataFrame:
    """Write the requested bars to `bars/` and requests with no data to `failed/`, both as CSV."""

    def write_bars() -> DataFrame:
        fetched_df = serve_requests(requests, history).repartition("request_id")
        bars = fetched_df.sortWithinPartitions("request_id", "ts")
        return write_table(bars, f"{destination}/bars", "csv")

    def write_failures() -> None:
        save_failed_requests(requests, history, f"{destination}/failed")

    return run_together(requests.sparkSession, write_bars, write_failures)[0]


def save_failed_requests(requests: DataFrame, history: DataFrame, path: str) -> None:
    """Write the requests that return no data, with the reason. Other requests are unaffected."""
    failed_df = write_table(
        request_outcomes(requests, history).filter("status != 'ok'"), path, "csv"
    )
    if count := failed_df.count():
        log.warning("%d requests gave no data; see %s", count, path)
