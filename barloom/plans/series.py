"""Skew-aware window operations on ordered series of any length.

If every series is short, each method uses a plain window partitioned by the series key.
Long series are split out and materialized once, so that the extra passes read only their rows.
Their windows run per slice, and each slice receives only what it needs from the preceding slices:
their trailing rows, or one row of partial aggregates each.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    row_number,
    sequence,
    when,
)

from barloom.plans.measures import Measure, count
from barloom.plans.scratch import materialize
from barloom.plans.slicing import (
    LONG,
    MIN_SLICE_ROWS,
    SLICE,
    SLICE_COUNT,
    SliceBoundaries,
    SliceLayout,
)
from barloom.schema import SYMBOL, Keys

Measures = Mapping[str, Measure]

_START = Window.unboundedPreceding
_END = Window.unboundedFollowing


@dataclass(frozen=True)
class Series:
    """A DataFrame of one ordered series per key, with long series range-partitioned into slices."""

    rows: DataFrame
    layout: SliceLayout
    order: str
    cuts: SliceBoundaries | None = None

    @classmethod
    def of(cls, df: DataFrame, keys: Keys = SYMBOL, order: str = "ts") -> Series:
        """Measure the series lengths in `df` and slice the long series."""
        return cls.laid_out(df, SliceLayout.measure(df, keys), order)

    @classmethod
    def laid_out(cls, df: DataFrame, layout: SliceLayout, order: str = "ts") -> Series:
        """Slice `df` using a precomputed layout."""
        if not layout.slice_rows:
            return cls(df, layout, order)
        return cls._sliced(*layout.split(df), layout, order)

    @classmethod
    def _sliced(
        cls, short_df: DataFrame, long_df: DataFrame, layout: SliceLayout, order: str
    ) -> Series:
        materialized = materialize(long_df, "series")
        bounds = layout.find_cuts(materialized, order)
        df = (
            bounds.assign(short_df, materialized, order)
            if bounds
            else short_df.unionByName(materialized)
        )
        return cls(df, layout, order, bounds)

    @property
    def keys(self) -> list[str]:
        """The columns that identify a series."""
        return list(self.layout.keys)

    @property
    def parts(self) -> list[str]:
        """The partition columns that identify a slice; a short series is a single slice."""
        return [*self.keys, LONG, SLICE_COUNT, SLICE] if self.cuts else self.keys

    @property
    def window(self) -> WindowSpec:
        """A window partitioned by slice and sorted by the order column."""
        return Window.partitionBy(*self.parts).orderBy(self.order)

    @property
    def is_long(self) -> Column:
        """Whether a row is in a long series. Filtering on it prunes the other branch's files."""
        return col(LONG) if self.cuts else lit(False)

    @property
    def slice_count(self) -> Column:
        """The number of slices in a row's series."""
        return col(SLICE_COUNT) if self.cuts else lit(1)

    @property
    def slice_number(self) -> Column:
        """The zero-based index of a row's slice within its series."""
        return col(SLICE) if self.cuts else lit(0)

    def frame(self) -> DataFrame:
        """Return the DataFrame without the slice columns."""
        return self.rows.drop(LONG, SLICE_COUNT, SLICE)

    def with_rows(self, df: DataFrame) -> Series:
        """Return a copy with the same slices over `df`, which may change columns or drop rows."""
        return replace(self, rows=df)

    def reordered(self, order: str) -> Series:
        """Return the same series re-sliced on a different order column."""
        if not self.cuts:
            return Series.laid_out(self.rows, self.layout, order)
        short_series, long_series = self.split()
        return Series._sliced(
            short_series.frame(), long_series.frame(), self.layout, order
        )

    def split(self) -> tuple[Series, Series]:
        """Split into the short series and the long series."""
        short_df = self.rows.filter(~self.is_long)
        long_df = self.rows.filter(self.is_long)
        return self.with_rows(short_df), self.with_rows(long_df)

    def per_slice(self, per_series: DataFrame) -> DataFrame:
        """Replicate a table with one row per series to one row per slice."""
        return self.cuts.replicate(per_series) if self.cuts else per_series

    def join(self, per_series: DataFrame, how: str = "inner") -> Series:
        """Join a table with one row per series. The slices act as salt for the hot keys."""
        return self.with_rows(
            self.rows.join(self.per_slice(per_series), self.parts, how)
        )

    def look_back(
        self, max_lag: int, build: Callable[[WindowSpec], Mapping[str, Column]]
    ) -> Series:
        """Add window columns that read at most `max_lag` preceding rows.

        The order column must be unique within a series, and no rows may have been removed since
        slicing.
        """
        columns = dict(build(self.window))
        if not self.cuts or max_lag == 0:
            return self.with_rows(self.rows.withColumns(columns))
        original = self.rows.withColumn("_borrowed", lit(False))
        padded = original.unionByName(
            self._overlap(max_lag).withColumn("_borrowed", lit(True))
        )
        return self.with_rows(
            padded.withColumns(columns).filter("not _borrowed").drop("_borrowed")
        )

    def accumulate(
        self,
        *,
        so_far: Measures | None = None,
        before: Measures | None = None,
        overall: Measures | None = None,
    ) -> Series:
        """Add cumulative and whole-series aggregate columns.

        Args:
            so_far: Aggregates over all rows up to and including the current row.
            before: Aggregates over all preceding rows.
            overall: Aggregates over the whole series.
        """
        agg_specs = [
            (name, measure, end)
            for measures, end in ((so_far, 0), (before, -1), (overall, _END))
            for name, measure in (measures or {}).items()
        ]
        local_aggs = {
            name: measure.over_frame(measure.value).over(
                self.window.rowsBetween(_START, end)
            )
            for name, measure, end in agg_specs
        }
        if not self.cuts:
            return self.with_rows(self.rows.withColumns(local_aggs))

        series_window = Window.partitionBy(*self.keys).orderBy(SLICE)
        partial_aggs, carry_aggs, merged_aggs = [], {}, {}
        for name, measure, end in agg_specs:
            carry_col = f"_carry_{name}"
            partial_aggs.append(
                measure.over_group(measure.value, col(self.order)).alias(carry_col)
            )
            carry_window = series_window.rowsBetween(
                _START, _END if end == _END else -1
            )
            carry_aggs[carry_col] = measure.over_frame(carry_col).over(carry_window)
            merged_aggs[name] = (coalesce if end == _END else measure.merge)(
                col(carry_col), local_aggs[name]
            )
        partials = (
            self.rows.filter(self.is_long).groupBy(*self.parts).agg(*partial_aggs)
        )
        joined = self.rows.join(partials.withColumns(carry_aggs), self.parts, "left")
        return self.with_rows(joined.withColumns(merged_aggs).drop(*carry_aggs))

    def numbered(self, row_number_col: str, length_col: str) -> Series:
        """Add the one-based row number and the series length under the given column names."""
        return self.accumulate(
            so_far={row_number_col: count()}, overall={length_col: count()}
        )

    def _overlap(self, max_lag: int) -> DataFrame:
        """Replicate each slice's last `max_lag` rows to the later slices that may read them."""
        desc_window = Window.partitionBy(*self.parts).orderBy(desc(self.order))
        last_slice = col(SLICE_COUNT) - 1
        last_target = least(
            col(SLICE) + math.ceil(max_lag / MIN_SLICE_ROWS), last_slice
        )
        target_slices = when(
            col(SLICE) < last_slice, sequence(col(SLICE) + 1, last_target)
        )
        return (
            self.rows.filter(self.is_long)
            .withColumn("_from_end", row_number().over(desc_window))
            .filter(col("_from_end") <= max_lag)
            .drop("_from_end")
            .withColumn(SLICE, explode(target_slices))
        )
