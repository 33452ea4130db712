"""Build the standard feature table, its feature groups and derived views."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    lag,
    max_by,
    sequence,
    when,
)

from barloom.functions.calendar import to_timestamp_ntz_literal, to_week_start
from barloom.functions.text import column_named
from barloom.operators import indicators as ta
from barloom.operators.history import latest_bars, select_history
from barloom.operators.indicators import Indicator
from barloom.plans.series import Series
from barloom.plans.slicing import SliceLayout
from barloom.schema import PRICES, SYMBOL, Keys, require_columns
from barloom.settings import DEFAULT_FEATURES, FeatureSettings


def price_features() -> list[Indicator]:
    """Return the simple return, log return, range and candle body indicators."""
    return [
        ta.simple_return(),
        ta.log_return(),
        ta.bar_shape().only("bar_range", "body_size"),
    ]


def average_features(settings: FeatureSettings = DEFAULT_FEATURES) -> list[Indicator]:
    """Return the simple and exponential moving average indicators."""
    return [*map(ta.sma, settings.sma_windows), *map(ta.ema, settings.ema_spans)]


def momentum_features(settings: FeatureSettings = DEFAULT_FEATURES) -> list[Indicator]:
    """Return the RSI, MACD and rate of change indicators."""
    return [
        ta.rsi(settings.rsi_period).only(f"rsi_{settings.rsi_period}"),
        ta.macd(settings.macd_fast, settings.macd_slow, settings.macd_signal),
        ta.rate_of_change(settings.roc_period),
    ]


def volatility_features(
    settings: FeatureSettings = DEFAULT_FEATURES,
) -> list[Indicator]:
    """Return the average true range, Bollinger band and historical volatility indicators."""
    return [
        ta.atr(settings.atr_period).only(f"atr_{settings.atr_period}"),
        ta.bollinger_bands(settings.bollinger_window, settings.bollinger_width),
        ta.historical_volatility(settings.volatility_window, settings.periods_per_year),
    ]


def rolling_features(
    settings: FeatureSettings = DEFAULT_FEATURES, return_column: str | None = None
) -> list[Indicator]:
    """Return rolling moments of the close and the volatility of its returns or `return_column`."""
    return [
        ta.rolling_moments(settings.rolling_window),
        ta.rolling_volatility(settings.rolling_window, return_column),
    ]


def trend_features(settings: FeatureSettings = DEFAULT_FEATURES) -> list[Indicator]:
    """Return the ADX and SuperTrend label indicators."""
    return [
        ta.adx(settings.adx_period).only(f"adx_{settings.adx_period}"),
        ta.supertrend(settings.supertrend_period, settings.supertrend_multiplier).only(
            "supertrend"
        ),
    ]


def feature_set(
    names: Sequence[str] | None = None, settings: FeatureSettings = DEFAULT_FEATURES
) -> Indicator:
    """Combine only the indicators needed for the named feature columns (all by default)."""
    indicators = _all_features(settings)
    if names is None:
        return ta.combine_indicators(indicators)
    return ta.combine_indicators(
        indicator for indicator in indicators if set(indicator.columns) & set(names)
    ).only(*names)


def add_features(
    bars: DataFrame,
    settings: FeatureSettings = DEFAULT_FEATURES,
    keys: Keys = SYMBOL,
    in_time_order: bool = False,
) -> DataFrame:
    """Add all features (24 by default) to clean bars. Undefined and warm-up values are null."""
    require_columns(bars, (*keys, "ts", *PRICES))
    features = feature_set(settings=settings)
    return ta.add_indicators(bars, features, keys=keys, in_time_order=in_time_order)


def add_rolling_features(
    bars: DataFrame, settings: FeatureSettings = DEFAULT_FEATURES, keys: Keys = SYMBOL
) -> DataFrame:
    """Add the `rolling_features`, using the existing `ret` column if present."""
    return_column = "ret" if "ret" in bars.columns else None
    return ta.add_indicators(
        bars, *rolling_features(settings, return_column), keys=keys
    )


def select_range_with_warmup(
    bars: DataFrame,
    indicator: Indicator,
    start: date | str,
    end: date | str,
    symbols: Sequence[str] | None = None,
) -> DataFrame:
    """Return bars where `start <= ts < end`, with indicators warmed up on all earlier history.

    A bar's indicator values therefore do not depend on the requested range.
    """
    history = select_history(bars, end=end, symbols=symbols)
    return ta.add_indicators(history, indicator).filter(
        col("ts") >= to_timestamp_ntz_literal(start)
    )


def preview(
    bars: DataFrame,
    indicator: Indicator,
    head: int = 5,
    tail: int = 10,
    keys: Keys = SYMBOL,
) -> DataFrame:
    """Return each series' first and last bars, labelled by `edge` and numbered by `bar_no`."""
    numbered = ta.add_windows(Series.of(bars, keys), indicator).numbered(
        "_position", "_bars"
    )
    position = col("_position")
    in_head = position <= head
    in_tail = position > col("_bars") - tail
    edge_labels = array_compact(array(when(in_head, "head"), when(in_tail, "tail")))
    return (
        ta.add_recurrences(numbered, indicator)
        .frame()
        .filter(in_head | in_tail)
        .withColumns({"edge": explode(edge_labels), "bar_no": position - 1})
        .drop("_position", "_bars")
    )


def latest_features(
    bars: DataFrame,
    count: int,
    settings: FeatureSettings = DEFAULT_FEATURES,
    keys: Keys = SYMBOL,
) -> DataFrame:
    """Return each series' last `count` bars with all features, computing them if any is missing.

    Computed values match a full-history run. Only recurrences need every bar; windowed indicators
    use just the last `count` bars plus their lookback.
    """
    indicators = _all_features(settings)
    feature_names = list(ta.combine_indicators(indicators).columns)
    if set(feature_names) <= set(bars.columns):
        return latest_bars(bars, count, keys)
    recurrent = ta.combine_indicators(
        indicator for indicator in indicators if indicator.steps
    )
    windowed = ta.combine_indicators(
        indicator for indicator in indicators if not indicator.steps
    )
    tail_size = count + windowed.lookback
    with_recurrences = ta.add_recurrences(
        ta.add_windows(Series.of(bars, keys), recurrent), recurrent, tail_size
    )
    tail_series = Series(
        latest_bars(with_recurrences.frame(), tail_size, keys),
        SliceLayout(tuple(keys)),
        "ts",
    )
    rows = ta.compute(tail_series, windowed).numbered("_position", "_bars").rows
    latest_df = rows.filter(col("_position") > col("_bars") - count)
    return latest_df.select(
        *map(column_named, dict.fromkeys([*bars.columns, *feature_names]))
    )


def add_weekly_context(
    bars: DataFrame, indicator: Indicator, keys: Keys = SYMBOL
) -> DataFrame:
    """Join the last completed week's close and indicators to each bar, prefixed with `week_`.

    The indicator may read only the close. No value depends on the bar's own week or a later one.
    """
    series = Series.of(bars.withColumn("_week", to_week_start("ts")), keys)
    # Replicate each weekly row to every slice it spans, so a large week does not skew the join.
    weekly_df = series.rows.groupBy(*keys, "_week").agg(
        max_by("close", "ts").alias("close"),
        F.min(series.slice_number).alias("_first_slice"),
        F.max(series.slice_number).alias("_last_slice"),
    )
    weekly_df = ta.compute(
        Series(weekly_df, SliceLayout(tuple(keys)), "_week"), indicator
    ).frame()
    week_window = Window.partitionBy(*keys).orderBy("_week")
    previous_week_df = weekly_df.select(
        *keys,
        "_week",
        sequence("_first_slice", "_last_slice").alias("_part"),
        lag("_week").over(week_window).alias("week_start"),
        *(
            lag(n).over(week_window).alias(f"week_{n}")
            for n in ("close", *indicator.columns)
        ),
    ).withColumn("_part", explode("_part"))
    rows = series.rows.withColumn("_part", series.slice_number)
    joined_df = rows.join(previous_week_df, [*keys, "_week", "_part"]).drop(
        "_week", "_part"
    )
    return series.with_rows(joined_df).frame()


def _all_features(settings: FeatureSettings) -> list[Indicator]:
    return [
        *price_features(),
        *average_features(settings),
        *momentum_features(settings),
        *volatility_features(settings),
        *rolling_features(settings),
        *trend_features(settings),
    ]
