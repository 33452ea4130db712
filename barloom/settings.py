"""Default periods and thresholds for indicators, charts and reports."""

from dataclasses import dataclass, fields

PERIODS_PER_YEAR = 252
TREND_THRESHOLD_PCT = 5.0
DEFAULT_INTERVAL = "1d"
DEFAULT_LOOKBACK_DAYS = 3650
RSI_OVERSOLD = 30.0
RSI_OVERBOUGHT = 70.0


@dataclass(frozen=True)
class FeatureSettings:
    """Periods (in bars) and multipliers for the feature table. Periods set the column suffixes."""

    sma_windows: tuple[int, ...] = (20, 50)
    ema_spans: tuple[int, ...] = (20, 50, 200)
    rsi_period: int = 14
    macd_fast: int = 12
    macd_slow: int = 26
    macd_signal: int = 9
    roc_period: int = 10
    atr_period: int = 14
    bollinger_window: int = 20
    bollinger_width: float = 2.0
    volatility_window: int = 20
    periods_per_year: int = PERIODS_PER_YEAR
    rolling_window: int = 20
    adx_period: int = 14
    supertrend_period: int = 10
    supertrend_multiplier: float = 3.0

    def __post_init__(self) -> None:
        for field in fields(self):
            value = getattr(self, field.name)
            numbers = value if isinstance(value, (tuple, list)) else [value]
            if any(number <= 0 for number in numbers):
                raise ValueError(f"{field.name} must be positive, not {value}")


DEFAULT_FEATURES = FeatureSettings()
