"""Serve download requests (symbol, date range, interval) from the stored history."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    date_sub,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
    year,
)

from barloom.functions.calendar import (
    INTERVALS,
    date_of,
    period_start,
    to_timestamp_ntz_literal,
    to_week_start,
)
from barloom.operators.bars import bar_rollup_aggregates
from barloom.plans.joins import LookupTable
from barloom.settings import DEFAULT_INTERVAL, DEFAULT_LOOKBACK_DAYS

# Target requests per salt bucket (`lane`). Salting the join key avoids skew on popular symbols.
_REQUESTS_PER_LANE = 128


def single_request(
    spark: SparkSession,
    symbol: str,
    start: date | None = None,
    end: date | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Build a one-row request table with the current time. Omitted arguments use the defaults."""
    return spark.range(1, 2, numPartitions=1).select(
        col("id").alias("request_id"),
        lit(symbol).alias("symbol"),
        lit(start).cast("date").alias("start_date"),
        lit(end).cast("date").alias("end_date"),
        lit(interval).cast("string").alias("bar_interval"),
        to_timestamp_ntz_literal(datetime.now()).alias("requested_at"),
    )


def resolve_requests(requests: DataFrame) -> DataFrame:
    """Fill in defaults and deduplicate requests, counting their occurrences as `attempts`.

    The default range is the ten years before the request; each bound defaults independently.
    """
    request_date = date_of("requested_at")
    return requests.groupBy(
        "request_id",
        "symbol",
        coalesce("start_date", date_sub(request_date, DEFAULT_LOOKBACK_DAYS)).alias(
            "start_date"
        ),
        coalesce("end_date", request_date).alias("end_date"),
        coalesce("bar_interval", lit(DEFAULT_INTERVAL)).alias("bar_interval"),
    ).agg(count("*").alias("attempts"))


def serve_requests(requests: DataFrame, bars: DataFrame) -> DataFrame:
    """Return each request's bars with `start_date <= ts < end_date`, resampled to its interval.

    Ranges are whole days, so bars are pre-aggregated to hourly or daily grain once per symbol,
    regardless of the request count. Each request then joins only to the years it covers. A week
    is keyed by the year of its Monday, so the weekly rollup can reuse the join's partitioning.
    """
    interval = col("bar_interval")
    rollup_aggs = bar_rollup_aggregates(adjusted="adj_close" in bars.columns)
    valid_requests = (
        resolve_requests(requests)
        .filter(interval.isin(*INTERVALS) & (col("start_date") < col("end_date")))
        .withColumn("hourly", interval == "1h")
    )
    per_symbol = valid_requests.groupBy("symbol").agg(
        F.min("start_date").alias("earliest_start"),
        F.max("end_date").alias("latest_end"),
        collect_set("hourly").alias("grains"),
        ceil(count("*") / _REQUESTS_PER_LANE).alias("lanes"),
    )
    symbol_lookup = LookupTable(per_symbol)
    grain = when(col("hourly"), period_start("ts", "1h")).otherwise(
        period_start("ts", "1d")
    )
    salted_bars = (
        symbol_lookup.join(bars)
        .filter(_between_dates("earliest_start", "latest_end"))
        .withColumn("hourly", explode("grains"))
        .groupBy("symbol", "hourly", "lanes", grain.alias("period"))
        .agg(*rollup_aggs)
        .withColumnRenamed("period", "ts")
        .withColumn("year", year(to_week_start("ts")))
        .withColumn("lane", explode(sequence(lit(1), "lanes")))
    )
    salted_requests = symbol_lookup.join(
        valid_requests, order="request_id"
    ).withColumns(
        {
            "year": explode(
                sequence(year(to_week_start("start_date")), year("end_date"))
            ),
            "lane": pmod(xxhash64("request_id"), "lanes") + 1,
        }
    )
    period = when(interval == "1wk", period_start("ts", "1wk")).otherwise(col("ts"))
    extra_join_keys = ("hourly", "year", "lane")
    return (
        salted_bars.join(salted_requests, ["symbol", *extra_join_keys])
        .filter(_between_dates("start_date", "end_date"))
        .groupBy("request_id", "symbol", *extra_join_keys, period.alias("period"))
        .agg(*rollup_aggs)
        .drop(*extra_join_keys)
        .withColumnRenamed("period", "ts")
    )


def request_outcomes(requests: DataFrame, bars: DataFrame) -> DataFrame:
    """Return each request's resolved arguments, count of stored bars in range, and `status`.

    The status is `bad_interval`, `unknown_symbol`, `no_data` or `ok`. The bar count is the
    difference between the running totals at the range bounds, which avoids a range join to bars.
    """
    resolved = resolve_requests(requests)
    bounds = resolved.unpivot(
        resolved.columns, ["start_date", "end_date"], "end", "day"
    )
    daily_counts = (
        LookupTable(requests.select("symbol").distinct())
        .join(bars, "semi")
        .select("symbol", date_of("ts").alias("day"), lit(1).alias("bars"))
        .unionByName(bounds.select("symbol", "day", lit(0).alias("bars")))
        .groupBy("symbol", "day")
        .agg(F.sum("bars").alias("bars"))
    )
    symbol_window = Window.partitionBy("symbol")
    running_totals = daily_counts.select(
        "symbol",
        "day",
        (F.sum("bars").over(symbol_window.orderBy("day")) - col("bars")).alias(
            "earlier"
        ),
        F.sum("bars").over(symbol_window).alias("stored"),
    )
    signed_total = when(col("end") == "end_date", col("earlier")).otherwise(
        -col("earlier")
    )
    bar_count = greatest(F.sum(signed_total), lit(0))
    status = (
        when(~col("bar_interval").isin(*INTERVALS), "bad_interval")
        .when(count_if(col("stored") > 0) == 0, "unknown_symbol")
        .when(bar_count == 0, "no_data")
        .otherwise("ok")
    )
    return (
        bounds.join(running_totals, ["symbol", "day"], "left")
        .groupBy("request_id", "attempts", "start_date", "end_date", "bar_interval")
        .agg(status.alias("status"), bar_count.alias("source_bars"))
    )


def _between_dates(start_col: str, end_col: str) -> Column:
    day = date_of("ts")
    return (day >= col(start_col)) & (day < col(end_col))
