"""Detect skewed series that are too long for one task and compute their slice boundaries.

A single instrument can account for a third of a table. Such a series is split into slices:
contiguous ranges with roughly equal row counts. The boundaries only distribute the work; their
placement does not affect results beyond floating-point rounding.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_set,
    count,
    explode,
    get,
    isnotnull,
    lit,
    row_number,
    sequence,
    size,
    sort_array,
    when,
)

from barloom.plans.scratch import materialize
from barloom.schema import Keys

LONG = "_is_long"
SLICE = "_slice"
SLICE_COUNT = "_slice_count"

SLICE_ROWS_SETTING = "spark.barloom.sliceRows"
# Every slice but the last spans this many sampled rows, so it has at least this many rows.
MIN_SLICE_ROWS = 32
# Unless configured, the slice size scales with the data, from the smallest size that justifies the
# extra passes to the largest that fits comfortably in one task.
_AUTOMATIC_SLICE_ROWS = (32_768, 1_000_000)
_SLICES_PER_TASK = 8

BROADCAST_BYTES = 64 << 20
_BYTES_PER_SERIES = 128
_BYTES_PER_BOUNDARY = 32
# Maximum number of first-level boundaries to broadcast when the full set is too large.
_COARSE_CUTS = 200_000


def slice_row_bounds(spark: SparkSession) -> tuple[int, int]:
    """Return the minimum and maximum slice size. Groups within the minimum are never split."""
    setting = spark.conf.get(SLICE_ROWS_SETTING, None)
    return (
        _AUTOMATIC_SLICE_ROWS
        if setting is None
        else (max(int(setting), MIN_SLICE_ROWS),) * 2
    )


@dataclass(frozen=True)
class SliceLayout(Sequence[str]):
    """The key columns of a table's series, and the slice size if any series needs splitting.

    A layout is also valid for any derived table with no more rows per series than the measured
    one. Pass it to an operator as `keys` to avoid counting rows again. `SliceLayout(keys)`
    declares that each series' length is bounded by the calendar, e.g. one row per day.

    Attributes:
        keys: The columns that identify a series.
        slice_rows: The target number of rows per slice, or None if every series is short.
        long_keys: The keys of the long series, if they are few enough to broadcast.
    """

    keys: tuple[str, ...]
    slice_rows: int | None = None
    long_keys: DataFrame | None = None

    def __getitem__(self, position):
        return self.keys[position]

    def __len__(self) -> int:
        return len(self.keys)

    @classmethod
    def measure(cls, rows: DataFrame, keys: Keys) -> SliceLayout:
        """Build a layout from per-series row counts, using a pre-aggregated scan of the keys."""
        if isinstance(keys, SliceLayout):
            return keys
        spark = rows.sparkSession
        row_count = col("_rows")
        min_rows, max_rows = slice_row_bounds(spark)
        counts = rows.groupBy(*keys).agg(count("*").alias("_rows"))
        total_rows, max_count = (
            value or 0
            for value in counts.agg(F.sum(row_count), F.max(row_count)).first()
        )
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        num_tasks = max(num_partitions, spark.sparkContext.defaultParallelism)
        slice_rows = min(
            max(total_rows // (num_tasks * _SLICES_PER_TASK), min_rows), max_rows
        )
        if max_count <= slice_rows:
            return cls(tuple(keys))
        long_keys = materialize(
            counts.filter(row_count > slice_rows).drop("_rows"), "keys"
        )
        max_keys = BROADCAST_BYTES // _BYTES_PER_SERIES
        fits_broadcast = (
            total_rows // slice_rows <= max_keys or long_keys.count() <= max_keys
        )
        return cls(tuple(keys), slice_rows, long_keys if fits_broadcast else None)

    def colocate(self, rows: DataFrame) -> DataFrame:
        """Repartition by series if all are short, so that finer groupings reuse the shuffle."""
        return rows if self.slice_rows else rows.repartition(*self.keys)

    def in_time_order(self, rows: DataFrame) -> DataFrame:
        """Partition and sort so each series is chronological across output files in name order."""
        sort_columns = [*self.keys, "ts"]
        partitioned = (
            rows.repartitionByRange(*sort_columns)
            if self.slice_rows
            else self.colocate(rows)
        )
        return partitioned.sortWithinPartitions(*sort_columns)

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the rows of series known to be short, and the remaining rows.

        Spark pushes both filters down below any per-series computation, so no work is duplicated.
        """
        if self.long_keys is None:
            return rows.limit(0), rows
        long_keys = broadcast(self.long_keys)
        join_keys = self.long_keys.columns
        return rows.join(long_keys, join_keys, "anti"), rows.join(
            long_keys, join_keys, "semi"
        )

    def find_cuts(self, rows: DataFrame, order: str) -> SliceBoundaries | None:
        """Choose slice boundaries by sampling the order column, as in range partitioning."""
        position = row_number().over(Window.partitionBy(*self.keys).orderBy(order)) - 1
        boundaries = (
            rows.select(*self.keys, order)
            .sample(MIN_SLICE_ROWS / self.slice_rows, seed=0)
            .dropna()
            .withColumn("_boundary", (position > 0) & (position % MIN_SLICE_ROWS == 0))
            .filter("_boundary")
            .unionByName(rows.select(*self.keys).distinct(), allowMissingColumns=True)
            .groupBy(*self.keys)
            .agg(sort_array(collect_set(order)).alias("_cuts"))
        )
        num_boundaries = size("_cuts")
        table = materialize(
            boundaries.withColumn(SLICE_COUNT, num_boundaries + 1), "cuts"
        )
        max_count, total_count, num_series = table.agg(
            F.max(num_boundaries), F.sum(num_boundaries), count("*")
        ).first()
        if not max_count:
            return None
        fits_broadcast = (
            total_count * _BYTES_PER_BOUNDARY + num_series * _BYTES_PER_SERIES
            <= BROADCAST_BYTES
        )
        return SliceBoundaries(table, self.keys, max_count, total_count, fits_broadcast)


@dataclass(frozen=True)
class SliceBoundaries:
    """The sorted values of the order column at which each long series starts a new slice."""

    table: DataFrame
    keys: tuple[str, ...]
    longest: int
    total: int
    fits_broadcast: bool

    def assign(self, short: DataFrame, long: DataFrame, order: str) -> DataFrame:
        """Assign a zero-based slice index to each row and union the short and long series.

        `LONG` is a literal in each branch, so filtering on it prunes the other from the plan.
        """
        if self.fits_broadcast:
            joined = long.join(broadcast(self.table), list(self.keys), "left")
            sliced = _search_boundaries(joined, order, self.longest, SLICE)
        else:
            sliced = self._assign_in_two_levels(long, order)
        sliced = sliced.fillna({SLICE_COUNT: 1}).withColumn(LONG, lit(True))
        unsliced = short.withColumns(
            {LONG: lit(False), SLICE_COUNT: lit(1), SLICE: lit(0)}
        )
        return unsliced.unionByName(sliced)

    def replicate(self, series_df: DataFrame) -> DataFrame:
        """Expand a table with one row per series to one row per slice."""
        with_counts = series_df.join(
            self.hint(self.table.drop("_cuts")), list(self.keys), "left"
        )
        with_counts = with_counts.withColumn(LONG, isnotnull(SLICE_COUNT)).fillna(
            {SLICE_COUNT: 1}
        )
        return with_counts.withColumn(
            SLICE, explode(sequence(lit(0), col(SLICE_COUNT) - 1))
        )

    def hint(self, df: DataFrame) -> DataFrame:
        """Add a broadcast hint if the boundary table fits. `df` must be no larger than it."""
        return broadcast(df) if self.fits_broadcast else df

    def _assign_in_two_levels(self, rows: DataFrame, order: str) -> DataFrame:
        """Broadcast evenly spaced boundaries to bucket the rows, then join the rest by bucket."""
        keys = list(self.keys)
        stride = math.ceil(self.total / _COARSE_CUTS)
        bucket_col = "_stretch"
        coarse_boundaries = F.filter("_cuts", lambda _, i: (i + 1) % stride == 0).alias(
            "_cuts"
        )
        coarse_df = self.table.filter(col(SLICE_COUNT) > stride).select(
            *keys, coarse_boundaries
        )
        rows = rows.join(broadcast(coarse_df), keys, "left")
        rows = _search_boundaries(rows, order, self.longest // stride, bucket_col)

        offset = col(bucket_col) * stride
        last_bucket = (size("_cuts") / stride).cast("int")
        fine_df = self.table.withColumn(
            bucket_col, explode(sequence(lit(0), last_bucket))
        )
        fine_df = fine_df.withColumn("_cuts", F.slice("_cuts", offset + 1, stride - 1))
        rows = _search_boundaries(
            rows.join(fine_df, [*keys, bucket_col], "left"), order, stride - 1, SLICE
        )
        return rows.withColumn(SLICE, offset + col(SLICE)).drop(bucket_col)


def _search_boundaries(
    rows: DataFrame, order: str, max_boundaries: int, output_col: str
) -> DataFrame:
    """Replace `_cuts` with the count of boundaries <= the row's order value, by binary search."""
    rows = rows.withColumn(output_col, lit(0))
    for bit in reversed(range(max_boundaries.bit_length())):
        boundary_reached = get("_cuts", col(output_col) + (2**bit - 1)) <= col(order)
        rows = rows.withColumn(
            output_col, col(output_col) + when(boundary_reached, 2**bit).otherwise(0)
        )
    # The explode is an optimizer barrier: inlining would double the expression size at each step.
    return rows.drop("_cuts").withColumn(output_col, explode(array(output_col)))
