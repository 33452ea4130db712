"""Column names, table schemas and validation helpers that fail fast on invalid input."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType

Keys = Sequence[str]

SYMBOL = ("symbol",)
REQUEST_KEY = ("request_id", "symbol")
BAR_KEY = ("symbol", "ts")
PRICES = ("open", "high", "low", "close")
OHLCV = (*PRICES, "volume")
BAR_VALUES = (*PRICES, "adj_close", "volume")
# Mostly null feature table column holding the state needed to resume indicator computation.
RESUME_POINT = "_resume"

# Maps downloaded CSV headers to column names.
DOWNLOAD_COLUMNS = {
    "Date": "date_text",
    "Open": "open",
    "High": "high",
    "Low": "low",
    "Close": "close",
    "Adj Close": "adj_close",
    "Volume": "volume",
}
# A downloaded file is rejected if any of these headers is missing.
REQUIRED_HEADERS = ("Date", "Open", "High", "Low", "Close", "Volume")

_PRICE_FIELDS = "open double, high double, low double, close double, adj_close double"
TABLE_SCHEMAS = {
    "price_bars": f"symbol string, ts timestamp_ntz, {_PRICE_FIELDS}, volume bigint",
    "raw_bars": f"seq bigint, symbol string, date_text string, {_PRICE_FIELDS}, volume double",
    "raw_files": "file_id bigint, symbol string, body string",
    "bar_updates": (
        f"update_id bigint, symbol string, ts timestamp_ntz, {_PRICE_FIELDS}, volume bigint, "
        "fetched_at timestamp_ntz"
    ),
    "ticks": (
        "trade_id bigint, symbol string, ts timestamp_ntz, price double, quantity bigint, "
        "received_at timestamp_ntz"
    ),
    "fetch_requests": (
        "request_id bigint, symbol string, start_date date, end_date date, bar_interval string, "
        "requested_at timestamp_ntz"
    ),
    "instruments": (
        "symbol string, title string, asset_class string, venue string, peer_group string, "
        "renamed_to string"
    ),
    "macro_series": "series string, obs_date date, reading double, published_at timestamp_ntz",
    "trading_days": "venue string, trade_date date",
}


def get_series_keys(df: DataFrame) -> Keys:
    """Return the key columns that identify a series. Fetched bars form one series per request."""
    return REQUEST_KEY if "request_id" in df.columns else SYMBOL


def require_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return `df`, or raise a ValueError listing the missing and available columns."""
    found = df.columns
    missing = [name for name in columns if name not in found]
    if missing:
        raise ValueError(
            f"missing columns: {', '.join(missing)}; found: {', '.join(found)}"
        )
    return df


def require_type(
    df: DataFrame, columns: Sequence[str], expected_type: type[DataType]
) -> DataFrame:
    """Return `df`, or raise a ValueError if any of `columns` is missing or has the wrong type."""
    schema = require_columns(df, columns).schema
    mismatched = [
        schema[name]
        for name in columns
        if not isinstance(schema[name].dataType, expected_type)
    ]
    if mismatched:
        found = ", ".join(field.simpleString() for field in mismatched)
        raise ValueError(
            f"columns of the wrong type: {found}; expected {expected_type.__name__}"
        )
    return df
