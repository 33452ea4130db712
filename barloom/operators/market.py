"""Cross-sectional market statistics by day or asset class."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    isnull,
    lit,
    lower,
    month,
    nullif,
    row_number,
    sqrt,
    struct,
    trim,
    when,
    year,
)

from barloom.functions.numeric import (
    NOISE_TOLERANCE,
    annualize_volatility,
    rolling_mean,
    sample_variance,
)
from barloom.operators.returns import (
    daily_closes,
    daily_returns,
    days_in_order,
    with_daily_return,
)
from barloom.plans import measures
from barloom.plans.quantiles import aggregate_with_quantiles
from barloom.plans.scratch import materialize
from barloom.plans.series import Series
from barloom.plans.slicing import SliceLayout, slice_row_bounds
from barloom.schema import Keys

UNKNOWN_CLASS = "unknown"


def with_asset_class(df: DataFrame, instruments: DataFrame) -> DataFrame:
    """Add each symbol's lowercase `asset_class`, or `unknown` if the catalog has none."""
    normalized_class = nullif(lower(trim("asset_class")), lit(""))
    asset_classes = instruments.select("symbol", normalized_class.alias("asset_class"))
    return df.join(asset_classes, "symbol", "left").fillna(
        {"asset_class": UNKNOWN_CLASS}
    )


def market_breadth(
    bars: DataFrame, instruments: DataFrame, average_days: int = 50
) -> DataFrame:
    """Count symbols that advanced, declined or closed above their SMA, per day and asset class."""
    close = col("close")
    ret = col("ret")
    moving_avg = col("average")
    daily_df = with_daily_return(daily_closes(bars)).withColumn(
        "average", rolling_mean(close, average_days, days_in_order())
    )
    direction_counts = {
        "symbols": F.count("*"),
        "advancing": count_if(ret > 0),
        "declining": count_if(ret < 0),
    }
    sma_counts = {
        "with_average": F.count(moving_avg),
        "above_average": count_if(close - moving_avg > NOISE_TOLERANCE),
    }
    keys = ("trade_date", "asset_class")
    series = _cross_sectional_series(
        with_asset_class(daily_df, instruments), keys, "ret", bars
    )
    breadth = aggregate_with_quantiles(
        series, "ret", {"median_return": 0.5}, direction_counts | sma_counts
    )
    return breadth.select(*keys, *direction_counts, "median_return", *sma_counts)


def top_movers(bars: DataFrame, instruments: DataFrame, count: int = 10) -> DataFrame:
    """Return each day's top gainers and losers. Spark applies the rank limit before the shuffle."""
    ret = col("ret")
    rank_window = Window.partitionBy("trade_date", "side").orderBy(
        F.abs(ret).desc(), "symbol"
    )
    return (
        daily_returns(bars)
        .filter(ret != 0)
        .withColumn("side", when(ret > 0, "gain").otherwise("loss"))
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= count)
        .join(instruments.select("symbol", "title"), "symbol", "left")
        .select("trade_date", "side", "rank", "symbol", "title", "ret")
    )


def seasonality_rollup(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Aggregate daily returns by asset class and month, with totals under class `all` and month 0.

    Pre-aggregating to one row per symbol and month replaces distinct counts with plain counts.
    """
    months = explode(array(month("trade_date"), lit(0)))
    symbol_month_stats = (
        daily_returns(bars)
        .withColumn("month", months)
        .groupBy("symbol", "month")
        .agg(
            F.count("*").alias("days"),
            F.sum("ret").alias("total"),
            count_if(col("ret") > 0).alias("up_days"),
        )
    )
    return (
        with_asset_class(symbol_month_stats, instruments)
        .groupingSets([["asset_class", "month"], ["month"]], "asset_class", "month")
        .agg(
            F.count("*").alias("symbols"),
            F.sum("days").alias("n"),
            (F.sum("total") / F.sum("days")).alias("mean_return"),
            (F.sum("up_days") / F.sum("days")).alias("up_share"),
        )
        .select(
            when(isnull("asset_class"), "market").otherwise("class").alias("scope"), "*"
        )
        .fillna({"asset_class": "all"})
    )


def volatility_ranking(
    bars: DataFrame, instruments: DataFrame, min_days: int = 20
) -> DataFrame:
    """Rank symbols by annualized volatility within each year and asset class; ties share a rank."""
    volatility = annualize_volatility(sqrt(sample_variance("ret"))) * 100
    yearly_df = (
        daily_returns(bars)
        .groupBy("symbol", year("trade_date").alias("year"))
        .agg(F.count("*").alias("n"), volatility.alias("annual_vol_pct"))
        .filter(col("n") >= min_days)
        # Use the symbol as a tiebreaker so that long runs of equal values can still be sliced.
        .withColumn("place", struct(-col("annual_vol_pct"), "symbol"))
    )
    classified_df = with_asset_class(yearly_df, instruments)
    series = _cross_sectional_series(
        classified_df, ("year", "asset_class"), "place", bars
    )
    numbered = series.numbered("position", "ranked")
    # Values are sorted descending, so the running minimum is this row's value at its first position.
    first_occurrence = measures.minimum(struct("annual_vol_pct", "position"))
    return numbered.accumulate(so_far={"first": first_occurrence}).rows.select(
        "symbol",
        "year",
        "asset_class",
        "n",
        "annual_vol_pct",
        col("first.position").alias("rank"),
        "ranked",
    )


def _cross_sectional_series(
    df: DataFrame, keys: Keys, order_col: str, bars: DataFrame
) -> Series:
    """Build a `Series` from groups that have at most one row per symbol in `bars`.

    The symbol count bounds the group size, so slicing is skipped when there are few symbols.
    """
    min_slice_rows, _ = slice_row_bounds(bars.sparkSession)
    if bars.select("symbol").distinct().count() <= min_slice_rows:
        return Series(df, SliceLayout(tuple(keys)), order_col)
    return Series.of(materialize(df, "market"), keys, order_col)
