"""Clean raw rows into one bar per series and timestamp, with no missing prices and high >= low.

Raw rows have the key columns, `date_text`, the prices, `volume`, and `seq`: any sortable column
that gives the arrival order. Other columns pass through.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, isnotnull, row_number, struct, when

from barloom.functions.numeric import nan_to_null
from barloom.functions.text import column_named, parse_time
from barloom.operators.history import number_bars
from barloom.plans import measures
from barloom.plans.series import Series
from barloom.plans.slicing import SliceLayout
from barloom.schema import BAR_VALUES, OHLCV, PRICES, SYMBOL, Keys, require_columns

FILL_ORDERS = {"arrival": "seq", "time": "ts"}
# Struct column holding a row's original prices and volume, before missing values are filled.
RECEIVED = "_received"
# Columns added to file rows during ingestion and cleaning.
ADDED_COLUMNS = ("seq", "ts", "bar_no")


def clean_bars(
    raw: DataFrame, keys: Keys = SYMBOL, fill_order: str = "arrival"
) -> DataFrame:
    """Run every cleaning step, and number the valid bars in time order as `bar_no`.

    With `fill_order="arrival"`, a late-arriving row can be filled with a price from a later date.
    `"time"` avoids this look-ahead.
    """
    return number_valid_bars(fill_gaps(raw, keys, fill_order))


def fill_gaps(
    raw: DataFrame, keys: Keys = SYMBOL, fill_order: str = "arrival"
) -> Series:
    """Parse timestamps, deduplicate by first arrival and fill missing values.

    Prices are validated afterwards, so a fill value can come from a row that is later rejected.
    """
    if fill_order not in FILL_ORDERS:
        raise ValueError(
            f"fill_order must be one of {', '.join(FILL_ORDERS)}, not {fill_order!r}"
        )
    layout = SliceLayout.measure(require_raw_columns(raw, keys), keys)
    deduplicated_df = deduplicate_by_arrival(
        layout.colocate(parse_timestamps(normalize_numbers(raw))), keys
    )
    rows = deduplicated_df.withColumn(RECEIVED, struct(*OHLCV))
    filled = forward_fill_prices(Series.laid_out(rows, layout, FILL_ORDERS[fill_order]))
    return filled.with_rows(zero_fill_volume(filled.rows))


def filter_valid_bars(filled: Series) -> Series:
    """Keep the filled rows with no missing prices and high >= low."""
    return filled.with_rows(drop_inverted(drop_incomplete(filled.rows)))


def number_valid_bars(filled: Series) -> DataFrame:
    """Return the valid bars with `bar_no` added and the ingestion columns dropped."""
    valid_series = filled.with_rows(
        filter_valid_bars(filled).rows.drop("seq", "date_text", RECEIVED)
    )
    bars = number_bars(
        valid_series if valid_series.order == "ts" else valid_series.reordered("ts")
    ).frame()
    leading_columns = [*filled.keys, "ts", "bar_no"]
    return bars.select(
        *leading_columns,
        *(column_named(n) for n in bars.columns if n not in leading_columns),
    )


def to_raw_rows(fetched: DataFrame) -> DataFrame:
    """Convert fetched bars to raw rows, with arrival order defined by request, then timestamp."""
    raw_columns = {
        "seq": struct("request_id", "ts"),
        "date_text": col("ts").cast("string"),
    }
    return fetched.withColumns(raw_columns).drop("ts")


def require_raw_columns(raw: DataFrame, keys: Keys = SYMBOL) -> DataFrame:
    """Raise an error if a column required for cleaning is missing."""
    return require_columns(raw, ("seq", *keys, "date_text", *OHLCV))


def normalize_numbers(raw: DataFrame) -> DataFrame:
    """Cast prices and volume to double, replacing NaN with null."""
    value_columns = [name for name in BAR_VALUES if name in raw.columns]
    return raw.withColumns(
        {name: nan_to_null(col(name).try_cast("double")) for name in value_columns}
    )


def parse_timestamps(raw: DataFrame) -> DataFrame:
    """Parse `date_text` into `ts`, and drop rows that fail to parse."""
    return raw.withColumn("ts", parse_time("date_text")).filter(isnotnull("ts"))


def deduplicate_by_arrival(rows: DataFrame, keys: Keys = SYMBOL) -> DataFrame:
    """Keep the first row to arrive per series and timestamp, even if a later one has fewer nulls.

    Spark drops duplicates before the shuffle, so heavy duplication does not create a hot key.
    """
    arrival_rank = row_number().over(Window.partitionBy(*keys, "ts").orderBy("seq"))
    return (
        rows.withColumn("_arrival", arrival_rank)
        .filter("_arrival = 1")
        .drop("_arrival")
    )


def forward_fill_prices(series: Series) -> Series:
    """Fill each missing price with the column's last non-null value, with no lookback limit."""
    return series.accumulate(
        so_far={name: measures.last_non_null(name) for name in PRICES}
    )


def zero_fill_volume(rows: DataFrame) -> DataFrame:
    """Fill missing volume with 0, assuming nothing traded."""
    return rows.fillna(0, ["volume"])


def drop_incomplete(rows: DataFrame) -> DataFrame:
    """Drop rows with a missing price. After filling, these only occur at the start of a series."""
    return rows.dropna(subset=list(PRICES))


def drop_inverted(rows: DataFrame) -> DataFrame:
    """Drop rows whose high is below their low."""
    return rows.filter(col("high") >= col("low"))


def drop_reason() -> Column:
    """Return a filled row's rejection reason: `incomplete`, `inverted`, or null if it is valid."""
    is_incomplete = missing_count(*map(col, PRICES)) > 0
    return when(is_incomplete, "incomplete").when(col("high") < col("low"), "inverted")


def missing_count(*columns: Column) -> Column:
    """Count the nulls per row across the given columns."""
    return sum(column.isNull().cast("int") for column in columns)


def missing_count_before_fill(*names: str) -> Column:
    """Count how many of the named columns in each row were null before filling."""
    return missing_count(*(col(RECEIVED)[name] for name in names))
