"""Find maximal runs of consecutive rows with the same label (gaps and islands)."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    when,
)

from barloom.plans.measures import count
from barloom.plans.series import Measures, Series
from barloom.plans.slicing import SLICE


def label_runs(
    series: Series, label: str, measures: Measures, min_rows: int = 1
) -> DataFrame:
    """Return one row per run with its keys, label (which may be null), measures and `is_current`.

    Runs are detected within each slice. Only a slice's first and last run can cross a boundary, so
    only those two are partitioned by series for merging. Runs shorter than `min_rows` are dropped,
    most of them before the aggregation to reduce its memory use.
    """
    window = series.window
    label_changed = ~col(label).eqNullSafe(lag(label).over(window))
    is_first_row = row_number().over(window) == 1
    order = col(series.order)
    df = _number_runs(series.rows, is_first_row | label_changed, window)
    if min_rows > 1:
        df = _drop_short_runs(df, min_rows, window)
    all_measures = {**measures, "_rows": count()}
    partial_runs = df.groupBy(*series.parts, "_run", label).agg(
        *(
            measure.over_group(measure.value, order).alias(n)
            for n, measure in all_measures.items()
        ),
        F.min(order).alias("_start"),
        bool_or("_is_last").alias("is_current"),
    )
    runs = (
        _merge_partial_runs(partial_runs, series.keys, label, all_measures)
        if series.cuts
        else partial_runs
    )
    filtered_runs = runs.filter(col("_rows") >= min_rows)
    return filtered_runs.select(*series.keys, label, *measures, "is_current")


def _drop_short_runs(df: DataFrame, min_rows: int, window: WindowSpec) -> DataFrame:
    """Drop short runs, except those at a slice boundary, which may continue in another slice."""
    run_id = col("_run")
    is_long_or_last = (
        coalesce(lead(run_id, min_rows - 1).over(window), run_id) == run_id
    )
    flagged = df.withColumn(
        "_kept", when(col("_starts_run") & (is_long_or_last | (run_id == 1)), run_id)
    )
    last_retained_id = F.max("_kept").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return flagged.withColumn("_kept", last_retained_id).filter(col("_kept") == run_id)


def _merge_partial_runs(
    partial_runs: DataFrame, keys: list[str], label: str, measures: Measures
) -> DataFrame:
    is_first_run = col("_run") == 1
    partial_runs = partial_runs.withColumn(
        "_inside", when(~is_first_run & ~col("is_current"), col(SLICE))
    )
    window = Window.partitionBy(*keys, "_inside").orderBy("_start")
    is_continuation = is_first_run & col(label).eqNullSafe(lag(label).over(window))
    return (
        _number_runs(partial_runs, ~is_continuation, window)
        .groupBy(*keys, "_inside", "_run", label)
        .agg(
            *(
                measure.over_group(n, col("_start")).alias(n)
                for n, measure in measures.items()
            ),
            bool_or(col("_is_last") & isnull("_inside")).alias("is_current"),
        )
    )


def _number_runs(df: DataFrame, starts_run: Column, window: WindowSpec) -> DataFrame:
    is_last = lead(lit(False), default=True).over(window)
    flagged = df.withColumns({"_starts_run": starts_run, "_is_last": is_last})
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)
    return flagged.withColumn("_run", count_if("_starts_run").over(cumulative_window))
