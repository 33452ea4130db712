"""Column profiling and data quality checks for raw downloads."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    least,
    lit,
    percentile_approx,
    sqrt,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType, StringType

from barloom.functions.numeric import nan_to_null, sample_variance
from barloom.functions.text import column_named
from barloom.operators.cleaning import (
    missing_count,
    normalize_numbers,
    require_raw_columns,
)
from barloom.plans.quantiles import aggregate_with_quantiles
from barloom.plans.series import Series
from barloom.plans.slicing import SliceLayout
from barloom.schema import OHLCV, PRICES, SYMBOL, Keys, require_type

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
# At this accuracy, the quantile sketch's rank error is at most 1/2000 of the count.
SKETCH_ACCURACY = 2000
# 2**16 HyperLogLog buckets estimate a distinct count within about 0.4 percent.
_DISTINCT_BUCKET_BITS = 16


def profile_columns(
    df: DataFrame, columns: Sequence[str], keys: Keys = SYMBOL
) -> DataFrame:
    """Return the data type, row count and non-null, non-NaN count per series and column."""
    dtypes = dict(df.dtypes)

    def build_profile(name: str) -> Column:
        value = (
            _numeric_column(name)
            if dtypes[name] in ("float", "double")
            else column_named(name)
        )
        return struct(
            lit(name).alias("column_name"),
            lit(dtypes[name]).alias("data_type"),
            count("*").alias("row_count"),
            count(value).alias("non_null"),
        )

    profiles = df.groupBy(*keys).agg(
        array(*map(build_profile, columns)).alias("profiles")
    )
    return profiles.select(*keys, inline("profiles"))


def profile_numeric(
    df: DataFrame, columns: Sequence[str], keys: Keys = SYMBOL
) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles per series and column."""
    layout = replace(SliceLayout.measure(df, keys), keys=(*keys, "column_name"))
    numeric_cols = [_numeric_column(name).alias(name) for name in columns]
    unpivoted_df = df.unpivot(list(keys), numeric_cols, "column_name", "value")
    series = Series.laid_out(unpivoted_df, layout, "value")
    aggregates = {
        "n": count("value"),
        "mean": avg("value"),
        "std_dev": sqrt(sample_variance("value")),
        "min_value": F.min("value"),
        "max_value": F.max("value"),
    }
    return aggregate_with_quantiles(series, "value", QUARTILES, aggregates).select(
        *layout.keys, "n", "mean", "std_dev", "min_value", *QUARTILES, "max_value"
    )


def approx_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile numeric columns over the whole table, approximating distinct counts and quartiles."""

    def build_profile(name: str) -> Column:
        value = _numeric_column(name)
        hashed = when(value.isNotNull(), xxhash64(value))
        distinct_count = hll_sketch_estimate(
            hll_sketch_agg(hashed, _DISTINCT_BUCKET_BITS)
        )
        quartiles = percentile_approx(value, list(QUARTILES.values()), SKETCH_ACCURACY)
        return struct(
            lit(name).alias("column_name"),
            count(value).alias("n"),
            distinct_count.alias("distinct_values"),
            F.min(value).alias("min_value"),
            *(
                quartiles[index].alias(quartile)
                for index, quartile in enumerate(QUARTILES)
            ),
            F.max(value).alias("max_value"),
        )

    return df.agg(array(*map(build_profile, columns)).alias("profiles")).select(
        inline("profiles")
    )


def value_violations(raw_df: DataFrame) -> DataFrame:
    """Return one row per raw row and violated `rule`, including rules cleaning does not enforce.

    Raises ValueError if a required column is missing or has the wrong type.
    """
    require_type(require_raw_columns(raw_df), OHLCV, NumericType)
    require_type(raw_df, ("symbol", "date_text"), StringType)
    high, low = col("high"), col("low")

    def is_outside_range(name: str) -> Column:
        return (high >= low) & ~col(name).between(low, high)

    rules = {
        "missing_value": missing_count(*map(col, OHLCV)) > 0,
        "non_positive_price": least(*PRICES) <= 0,
        "negative_volume": col("volume") < 0,
        "high_below_low": high < low,
        "open_outside_range": is_outside_range("open"),
        "close_outside_range": is_outside_range("close"),
    }
    checks = [is_violated.alias(rule) for rule, is_violated in rules.items()]
    check_results = normalize_numbers(raw_df).unpivot(
        ["seq", "symbol"], checks, "rule", "broken"
    )
    return check_results.filter("broken").drop("broken")


def _numeric_column(name: str) -> Column:
    return nan_to_null(column_named(name).cast("double"))
