"""Align and correlate daily returns with macro series that have different calendars."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    count,
    covar_pop,
    date_sub,
    explode,
    expr,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    map_from_entries,
    map_keys,
    max_by,
    row_number,
    sequence,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    var_pop,
    when,
)

from barloom.functions.numeric import optimal_subframe_size, relative_change, varies
from barloom.operators.returns import daily_closes, days_in_order, with_daily_return

# Rate series use the arithmetic difference; all other series use the relative change.
RATE_SERIES = ("real_yield",)


def returns_with_levels(bars: DataFrame, macro: DataFrame) -> DataFrame:
    """Join daily returns to macro `levels` on their date and `earlier_levels` on their start date.

    A level is the latest reading as of a date. Forward-filling the readings once, to one row per
    calendar day, turns the as-of join into an equi-join.
    """
    valid_readings = macro.dropna(subset=["reading"])
    max_obs_date = lit(valid_readings.agg(F.max("obs_date")).first()[0]).cast("date")
    next_obs_date = lead("obs_date").over(
        Window.partitionBy("series").orderBy("obs_date")
    )
    daily_levels = (
        valid_readings.groupBy("series", "obs_date")
        .agg(max_by("reading", "published_at").alias("level"))
        .withColumn("until", coalesce(date_sub(next_obs_date, 1), max_obs_date))
        .withColumn("day", explode(sequence("obs_date", "until")))
        .groupBy("day")
        .agg(map_from_entries(collect_list(struct("series", "level"))))
    )
    return (
        with_daily_return(daily_closes(bars))
        .withColumn("day", least("trade_date", max_obs_date))
        .withColumn("earlier_day", lag("day").over(days_in_order()))
        .filter(isnotnull("ret"))
        .join(daily_levels.toDF("day", "levels"), "day")
        .join(daily_levels.toDF("earlier_day", "earlier_levels"), "earlier_day")
        .select("symbol", "trade_date", "ret", "levels", "earlier_levels")
    )


def macro_change(series: Column) -> Column:
    """Return the change in a macro series over the period of a `returns_with_levels` row."""
    current, previous = (
        try_element_at(name, series) for name in ("levels", "earlier_levels")
    )
    return when(series.isin(*RATE_SERIES), current - previous).otherwise(
        relative_change(current, previous)
    )


def macro_correlation(
    bars: DataFrame, macro: DataFrame, min_days: int = 20
) -> DataFrame:
    """Correlate each symbol's daily returns with the changes in each macro series."""
    correlation = _pearson(covar_pop("ret", "move"), var_pop("ret"), var_pop("move"))
    return (
        _pairs(bars, macro)
        .groupBy("symbol", "series")
        .agg(
            count("*").alias("n"),
            when(varies("ret") & varies("move"), correlation).alias("correlation"),
        )
        .filter(F.col("n") >= min_days)
    )


def rolling_macro_correlation(
    bars: DataFrame, macro: DataFrame, days: int = 60
) -> DataFrame:
    """Compute the rolling correlation and `beta` of each symbol's returns against macro changes.

    Each window covers the last `days` rows that have both values. Its covariance is the mean
    covariance within its subframes plus the covariance between the subframe means.
    """
    date_window = Window.partitionBy("symbol", "series").orderBy("trade_date")
    subframe_size = optimal_subframe_size(days)
    subframe = date_window.rowsBetween(1 - subframe_size, 0)
    moments = {
        "ret": F.sum("ret").over(subframe) / subframe_size,
        "move": F.sum("move").over(subframe) / subframe_size,
        "ret_ret": var_pop("ret").over(subframe),
        "ret_move": covar_pop("ret", "move").over(subframe),
        "move_move": var_pop("move").over(subframe),
    }
    subframe_cols = {
        f"piece_{n}": lag("piece", n).over(date_window)
        for n in range(0, days, subframe_size)
    }

    def compute_covariance(x: str, y: str) -> Column:
        subframe_covs = [F.col(f"{col}.{x}_{y}") for col in subframe_cols]
        # Center on one of the subframe means so that equal means give deviations of exactly 0.
        dx, dy = (
            [expr(f"{col}.{name} - piece.{name}") for col in subframe_cols]
            for name in (x, y)
        )
        return (
            _mean(subframe_covs)
            + _mean([a * b for a, b in zip(dx, dy)])
            - _mean(dx) * _mean(dy)
        )

    covariance = compute_covariance("ret", "move")
    macro_variance = compute_covariance("move", "move")
    return (
        _pairs(bars, macro)
        .withColumn(
            "piece", struct(*(moment.alias(name) for name, moment in moments.items()))
        )
        .withColumns(subframe_cols | {"position": row_number().over(date_window)})
        .filter(F.col("position") >= days)
        .select(
            "symbol",
            "series",
            "trade_date",
            _pearson(
                covariance, compute_covariance("ret", "ret"), macro_variance
            ).alias("correlation"),
            try_divide(covariance, macro_variance).alias("beta"),
        )
    )


def _mean(values: list[Column]) -> Column:
    return sum(values) / len(values)


def _pairs(bars: DataFrame, macro: DataFrame) -> DataFrame:
    return (
        returns_with_levels(bars, macro)
        .withColumn("series", explode(map_keys("levels")))
        .select(
            "symbol",
            "series",
            "trade_date",
            "ret",
            macro_change(F.col("series")).alias("move"),
        )
        .filter(isnotnull("move"))
    )


def _pearson(covariance: Column, variance_x: Column, variance_y: Column) -> Column:
    # Spark's `corr` raises a division error on constant input when ANSI mode is on.
    return try_divide(covariance, sqrt(variance_x * variance_y))
