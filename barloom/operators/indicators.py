"""Technical indicator definitions and an operator that computes any set of them in one pass.

Each function defines one indicator: its window expressions, the recurrences over them, and its
output columns. `add_indicators` deduplicates shared intermediates, evaluates all windows and
then all recurrences after a single shuffle, and skips Python if no recurrence is needed.
Periods are measured in bars, regardless of the time between them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import (
    array,
    col,
    inline,
    isnotnull,
    lit,
    struct,
    try_divide,
    when,
)

from barloom.functions import prices
from barloom.functions.numeric import (
    annualize_volatility,
    nan_to_null,
    rolling_deviation,
    rolling_mean,
)
from barloom.functions.text import column_named
from barloom.operators.recurrences import Smoother, TrailingBand
from barloom.plans import measures
from barloom.plans.scan import Formula, Step, scan
from barloom.plans.series import Series
from barloom.schema import SYMBOL, Keys
from barloom.settings import PERIODS_PER_YEAR

WindowExpression = Callable[[WindowSpec], Column]


@dataclass(frozen=True)
class Indicator:
    """An indicator's output columns and the helper columns they depend on.

    Helpers are deduplicated by name, so the same name must mean the same computation.

    Attributes:
        columns: Output expressions over the bar columns and the helper columns.
        windows: Helper columns computed by window expressions.
        lookback: Number of preceding bars the window expressions read.
        steps: Helper columns computed by recurrences.
    """

    columns: Mapping[str, Column]
    windows: Mapping[str, WindowExpression] = field(default_factory=dict)
    lookback: int = 0
    steps: Sequence[Step] = ()

    def only(self, *names: str) -> Indicator:
        """Return a copy with only the named output columns, in the given order."""
        return replace(self, columns={name: self.columns[name] for name in names})

    @property
    def helpers(self) -> list[str]:
        """The names of the helper columns."""
        return [*self.windows, *(name for step in self.steps for name in step.outputs)]


def combine_indicators(indicators: Iterable[Indicator]) -> Indicator:
    """Merge indicators into one, deduplicating shared helper columns."""
    columns, windows, steps, lookback = {}, {}, {}, 0
    for indicator in indicators:
        columns.update(indicator.columns)
        windows.update(indicator.windows)
        steps.update({step.outputs: step for step in indicator.steps})
        lookback = max(lookback, indicator.lookback)
    return Indicator(columns, windows, lookback, list(steps.values()))


def add_indicators(
    bars: DataFrame,
    *indicators: Indicator,
    keys: Keys = SYMBOL,
    in_time_order: bool = False,
) -> DataFrame:
    """Add indicator columns to cleaned bars, which must have one row per key and `ts`.

    With `in_time_order`, each series is sorted by time when output files are read in name order.
    """
    series = compute(Series.of(bars, keys), *indicators)
    if not in_time_order:
        return series.frame()
    if not any(indicator.steps for indicator in indicators):
        return series.layout.in_time_order(series.frame())
    # The recurrence scan already leaves each short series contiguous and sorted.
    if not series.cuts:
        return series.frame()
    short_series, long_series = series.split()
    return short_series.frame().unionByName(
        series.layout.in_time_order(long_series.frame())
    )


def compute(series: Series, *indicators: Indicator) -> Series:
    """Compute indicators like `add_indicators`, returning the sliced series for further use."""
    indicator = combine_indicators(indicators)
    return add_recurrences(add_windows(series, indicator), indicator)


def add_windows(series: Series, indicator: Indicator) -> Series:
    """Add an indicator's window helper columns."""
    return series.look_back(
        indicator.lookback,
        lambda window: {
            name: build(window) for name, build in indicator.windows.items()
        },
    )


def add_recurrences(
    windowed: Series, indicator: Indicator, tail: int | None = None
) -> Series:
    """Run an indicator's recurrences over its window helpers and add its output columns.

    If `tail` is set, rows before the last `tail` rows of each slice may be dropped.
    """
    series = scan(windowed, indicator.steps, tail=tail) if indicator.steps else windowed
    return series.with_rows(finalize_indicator(series.rows, indicator))


def finalize_indicator(df: DataFrame, indicator: Indicator) -> DataFrame:
    """Add an indicator's output columns and drop its helper columns."""
    return df.withColumns(dict(indicator.columns)).drop(*indicator.helpers)


def simple_return() -> Indicator:
    """Define `ret`, the fractional change in the close since the previous bar."""
    return Indicator({"ret": col("_ret")}, {"_ret": prices.simple_return}, lookback=1)


def log_return() -> Indicator:
    """Define `log_ret`, the log of the ratio of the close to the previous close."""
    return Indicator(
        {"log_ret": col("_log_ret")}, {"_log_ret": prices.log_return}, lookback=1
    )


def bar_shape() -> Indicator:
    """Define `bar_range`, `body_size` and `midpoint` for each bar."""
    return Indicator(
        {
            "bar_range": prices.bar_range(),
            "body_size": prices.body_size(),
            "midpoint": prices.midpoint(),
        }
    )


def rate_of_change(period: int = 10) -> Indicator:
    """Define `roc_<period>`, the percentage change in the close over `period` bars."""
    change_col = f"_change_{period}"
    windows = {change_col: lambda window: prices.simple_return(window, period)}
    return Indicator({f"roc_{period}": col(change_col) * 100}, windows, lookback=period)


def sma(period: int) -> Indicator:
    """Define `sma_<period>`, the simple moving average of the close; null until the window fills."""
    mean, windows = _rolling_close(rolling_mean, period)
    return Indicator({f"sma_{period}": mean}, windows, lookback=period - 1)


def ema(span: int) -> Indicator:
    """Define `ema_<span>`, the close's exponential moving average, seeded with the first close."""
    smoother = _ema_smoother("close", span)
    return Indicator({f"ema_{span}": col(smoother.output)}, steps=[smoother])


def bollinger_bands(period: int = 20, width: float = 2.0) -> Indicator:
    """Define the Bollinger Bands `bb_mid`, `bb_upper` and `bb_lower`.

    The outer bands are `width` standard deviations from the rolling mean of the close.
    """
    mean, mean_window = _rolling_close(rolling_mean, period)
    stddev, stddev_window = _rolling_close(rolling_deviation, period)
    offset = stddev * width
    columns = {"bb_mid": mean, "bb_upper": mean + offset, "bb_lower": mean - offset}
    return Indicator(columns, mean_window | stddev_window, lookback=period - 1)


def rolling_moments(period: int = 20) -> Indicator:
    """Define `roll_mean_<period>` and `roll_std_<period>`, the close's mean and sample stddev."""
    mean, mean_window = _rolling_close(rolling_mean, period)
    stddev, stddev_window = _rolling_close(rolling_deviation, period)
    columns = {f"roll_mean_{period}": mean, f"roll_std_{period}": stddev}
    return Indicator(columns, mean_window | stddev_window, lookback=period - 1)


def rolling_volatility(period: int = 20, returns: str | None = None) -> Indicator:
    """Define `roll_vol_<period>`, the rolling sample standard deviation of returns.

    Uses the `returns` column if given, otherwise simple returns of the close.
    """
    stddev_col = f"_return_deviation_{period}"

    def build_stddev(window: WindowSpec) -> Column:
        values = nan_to_null(returns) if returns else prices.simple_return(window)
        return rolling_deviation(values, period, window)

    return Indicator(
        {f"roll_vol_{period}": col(stddev_col)},
        {stddev_col: build_stddev},
        lookback=period,
    )


def historical_volatility(
    period: int = 20, periods_per_year: int = PERIODS_PER_YEAR
) -> Indicator:
    """Define `hist_vol_<period>`, the annualized sample stddev of log returns, as a fraction."""
    stddev_col = f"_log_deviation_{period}"

    def build_stddev(window: WindowSpec) -> Column:
        return rolling_deviation(prices.log_return(window), period, window)

    columns = {
        f"hist_vol_{period}": annualize_volatility(col(stddev_col), periods_per_year)
    }
    return Indicator(columns, {stddev_col: build_stddev}, lookback=period)


def rsi(period: int = 14) -> Indicator:
    """Define `rsi_<period>`, the Relative Strength Index, and its gain and loss components.

    RSI is the smoothed gain as a percentage of the smoothed gain plus the smoothed loss.
    """
    steps = [_wilder_smoother("_gain", period), _wilder_smoother("_loss", period)]
    avg_gain, avg_loss = (col(step.output) for step in steps)
    columns = {
        "gain": col("_gain"),
        "loss": col("_loss"),
        "avg_gain": avg_gain,
        "avg_loss": avg_loss,
        f"rsi_{period}": 100 * try_divide(avg_gain, avg_gain + avg_loss),
    }
    return Indicator(columns, {"_gain": prices.gain, "_loss": prices.loss}, 1, steps)


def macd(fast: int = 12, slow: int = 26, signal: int = 9) -> Indicator:
    """Define `macd` (fast EMA minus slow EMA), its signal line `macd_signal`, and `macd_hist`."""
    fast_ema = _ema_smoother("close", fast)
    slow_ema = _ema_smoother("close", slow)
    macd_line = Formula(
        f"_macd_{fast}_{slow}", (fast_ema.output, slow_ema.output), np.subtract
    )
    signal_line = _ema_smoother(macd_line.output, signal)
    columns = {
        "macd": col(macd_line.output),
        "macd_signal": col(signal_line.output),
        "macd_hist": col(macd_line.output) - col(signal_line.output),
    }
    return Indicator(columns, steps=[fast_ema, slow_ema, macd_line, signal_line])


def atr(period: int = 14) -> Indicator:
    """Define `true_range` and its Wilder-smoothed average, `atr_<period>`."""
    smoother = _wilder_smoother("_true_range", period)
    columns = {"true_range": col("_true_range"), f"atr_{period}": col(smoother.output)}
    return Indicator(columns, {"_true_range": prices.true_range}, 1, [smoother])


def adx(period: int = 14) -> Indicator:
    """Define `adx_<period>`, the Average Directional Index, and its directional components."""
    windows = {
        "_plus_dm": prices.plus_movement,
        "_minus_dm": prices.minus_movement,
        "_true_range": prices.true_range,
    }
    smoothers = [_wilder_smoother(name, period) for name in windows]
    smoothed_cols = tuple(step.output for step in smoothers)
    dx_step = Formula(f"_dx_{period}", smoothed_cols, _directional_index)
    adx_step = _wilder_smoother(dx_step.output, period)
    avg_plus_dm, avg_minus_dm, avg_true_range = map(col, smoothed_cols)
    columns = {
        "plus_dm": col("_plus_dm"),
        "minus_dm": col("_minus_dm"),
        "plus_di": 100 * try_divide(avg_plus_dm, avg_true_range),
        "minus_di": 100 * try_divide(avg_minus_dm, avg_true_range),
        "dx": col(dx_step.output),
        f"adx_{period}": col(adx_step.output),
    }
    return Indicator(columns, windows, 1, [*smoothers, dx_step, adx_step])


def supertrend(period: int = 10, multiplier: float = 3.0) -> Indicator:
    """Define `supertrend`, Bullish or Bearish according to the latest trailing band breakout.

    `upper_band` and `lower_band` are initialized `multiplier` ATRs from the midpoint once the ATR
    is available. A series with no breakout defaults to Bullish.
    """
    atr_step = _wilder_smoother("_true_range", period)

    def build_band_steps(name: str, side: int) -> tuple[Formula, TrailingBand]:
        name = f"_{name}_{period}_{multiplier}".replace(".", "_")
        candidate = Formula(
            f"{name}_proposed",
            ("_midpoint", atr_step.output),
            lambda midpoint, avg_true_range: midpoint
            + side * multiplier * avg_true_range,
        )
        inputs = (candidate.output, "_previous_close", "close")
        return candidate, TrailingBand((name, f"{name}_age"), inputs, side)

    upper_steps = build_band_steps("upper", 1)
    lower_steps = build_band_steps("lower", -1)
    upper, upper_breakout_age = map(col, upper_steps[1].outputs)
    lower, lower_breakout_age = map(col, lower_steps[1].outputs)
    trend = when(lower_breakout_age < upper_breakout_age, "Bearish").otherwise(
        "Bullish"
    )
    windows = {
        "_true_range": prices.true_range,
        "_previous_close": prices.previous_close,
        "_midpoint": lambda _: prices.midpoint(),
    }
    columns = {"upper_band": upper, "lower_band": lower, "supertrend": trend}
    return Indicator(columns, windows, 1, [atr_step, *upper_steps, *lower_steps])


def wilder_smooth(
    df: DataFrame, column: str, period: int = 14, keys: Keys = SYMBOL
) -> DataFrame:
    """Add `smoothed`, the Wilder-smoothed `column`, and `seen`, its running count of valid inputs.

    Null and NaN inputs carry the last value forward; the next valid input gets a higher weight.
    """
    input_df = df.withColumn("_input", nan_to_null(column_named(column).cast("double")))
    smoother = _wilder_smoother("_input", period)
    valid_count = measures.count(isnotnull("_input"))
    smoothed = scan(
        Series.of(input_df, keys).accumulate(so_far={"seen": valid_count}), [smoother]
    )
    return (
        smoothed.frame().withColumnRenamed(smoother.output, "smoothed").drop("_input")
    )


def period_sweep(
    bars: DataFrame, periods: Sequence[int], keys: Keys = SYMBOL
) -> DataFrame:
    """Compute `sma`, `ema`, `rsi`, `atr` and `roc` in one pass, with one row per bar and period."""
    builders = {"sma": sma, "ema": ema, "rsi": rsi, "atr": atr, "roc": rate_of_change}
    periods = sorted(set(periods))
    indicators = [
        build(n).only(f"{name}_{n}")
        for n in periods
        for name, build in builders.items()
    ]
    wide_df = add_indicators(
        bars.select(*keys, "ts", "high", "low", "close"), *indicators, keys=keys
    )
    period_structs = [
        struct(
            lit(n).alias("period"),
            *(col(f"{name}_{n}").alias(name) for name in builders),
        )
        for n in periods
    ]
    return wide_df.select(*keys, "ts", inline(array(*period_structs)))


def _rolling_close(
    statistic: Callable, period: int
) -> tuple[Column, dict[str, WindowExpression]]:
    name = f"_close_{statistic.__name__}_{period}"
    return col(name), {name: lambda window: statistic("close", period, window)}


def _ema_smoother(source: str, span: int) -> Smoother:
    return Smoother(f"_ema_{span}_{source.lstrip('_')}", source, alpha=2 / (span + 1))


def _wilder_smoother(source: str, period: int) -> Smoother:
    return Smoother(
        f"_wilder_{period}{source}", source, alpha=1 / period, warm_up=period
    )


def _directional_index(
    plus_dm: np.ndarray, minus_dm: np.ndarray, true_range: np.ndarray
) -> np.ndarray:
    plus_di = plus_dm / true_range
    minus_di = minus_dm / true_range
    return 100 * (np.abs(plus_di - minus_di) / (plus_di + minus_di))
