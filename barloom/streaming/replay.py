"""Backfill a streaming job from a stored table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, percentile_approx, when

from barloom.plans.scratch import scratch_path
from barloom.sources.parquet import save_parquet
from barloom.streaming.job import StreamJob


def replay(
    job: StreamJob, df: DataFrame, order_col: str, num_batches: int = 3
) -> DataFrame:
    """Replay `df` through a new job in batches ordered by `order_col`, and return its result.

    The job stops after each batch and resumes from its checkpoint, like a scheduled job.
    """
    input_dir = scratch_path(job.spark, "inbox")
    batch_number = _assign_batch_number(df, order_col, num_batches)
    for i in range(num_batches):
        save_parquet(df.filter(batch_number == i), input_dir, "append")
        job.catch_up(input_dir)
    return job.result()


def _assign_batch_number(df: DataFrame, order_col: str, num_batches: int) -> Column:
    fractions = [i / num_batches for i in range(num_batches)]
    # Collect as strings so that naive timestamps round-trip through Python without a time zone.
    quantiles = percentile_approx(order_col, fractions).cast("array<string>")
    lower_bounds = df.agg(quantiles).first()[0] or []
    batch_number = lit(0)
    for bound in lower_bounds[1:]:
        meets_bound = col(order_col) >= lit(bound).cast(df.schema[order_col].dataType)
        batch_number += when(meets_bound, 1).otherwise(0)
    return batch_number
