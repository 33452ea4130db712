"""Streaming jobs that ingest downloaded files and clean their rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from barloom.functions.text import parse_time
from barloom.operators import cleaning
from barloom.plans.concurrency import run_together
from barloom.plans.series import Series
from barloom.schema import BAR_KEY, OHLCV, PRICES, SYMBOL
from barloom.sources.downloads import Downloads
from barloom.streaming.job import StreamJob, filter_to_batch_symbols

_COUNTERS = ("files", "refused_files", "raw_rows", "bad_dates")
_FILL_STATE_SCHEMA = (
    "symbol string, seq bigint, open double, high double, low double, close double"
)


class FileIngest(StreamJob):
    """Appends rows of accepted files to `raw`, logs rejects in `refused`, and updates `counts`."""

    source_table = "raw_files"

    def save_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        downloads = Downloads.from_table(batch_df)
        raw_df, rejected_df = run_together(
            self.spark,
            lambda: self._append("raw", downloads.rows, batch_id),
            lambda: self._append("refused", downloads.refused, batch_id),
        )
        table = self._keyed_table("counts", SYMBOL)
        deltas_df = _compute_count_deltas(batch_df, rejected_df, raw_df)
        previous_df = filter_to_batch_symbols(
            batch_df, table.read(deltas_df.schema, before=batch_id)
        )
        sums = [coalesce(F.sum(name), lit(0)).alias(name) for name in _COUNTERS]
        ts_bounds = [
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        ]
        table.upsert(
            deltas_df.unionByName(previous_df).groupBy("symbol").agg(*sums, *ts_bounds),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self._keyed_table("counts", SYMBOL).read()


class CleanBars(StreamJob):
    """Cleans raw rows and appends them to `bars`. Rows must arrive in `seq` order across batches.

    Rows are deduplicated in Spark's state store, keeping the first per symbol and timestamp. The
    `carry` table stores each symbol's last prices to forward-fill the start of its next batch.
    """

    source_table = "raw_bars"
    output_mode = "update"

    def transform(self, stream_df: DataFrame) -> DataFrame:
        parsed_df = cleaning.parse_timestamps(cleaning.normalize_numbers(stream_df))
        first_values = (min_by(name, "seq").alias(name) for name in OHLCV)
        return parsed_df.groupBy(*BAR_KEY).agg(F.min("seq").alias("seq"), *first_values)

    def save_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        state_table = self._keyed_table("carry", SYMBOL)
        state_df = state_table.read(_FILL_STATE_SCHEMA, before=batch_id)
        series = Series.of(self._detached(batch_df), SYMBOL, "seq").join(
            state_df.select("symbol", struct("seq", *PRICES).alias("carry")), "left"
        )
        # A late duplicate makes Spark re-emit the original row, whose `seq` was already processed.
        new_df = series.rows.filter(isnull("carry") | (col("seq") > col("carry.seq")))
        run_together(
            self.spark,
            lambda: self._append(
                "bars", _clean_batch(series.with_rows(new_df)), batch_id
            ),
            lambda: state_table.upsert(_compute_fill_state(new_df), batch_id),
        )

    def result(self) -> DataFrame:
        return self._appended("bars")


def _compute_count_deltas(
    files_df: DataFrame, rejected_df: DataFrame, raw_df: DataFrame
) -> DataFrame:
    """Return the per-symbol counter increments for each file, rejected file and raw row."""
    ts = parse_time("date_text")
    increment = lit(1).cast("bigint")
    row_deltas_df = raw_df.select(
        "symbol",
        increment.alias("raw_rows"),
        ts.isNull().cast("bigint").alias("bad_dates"),
        ts.alias("first_ts"),
        ts.alias("last_ts"),
    )
    return (
        files_df.select("symbol", increment.alias("files"))
        .unionByName(
            rejected_df.select("symbol", increment.alias("refused_files")),
            allowMissingColumns=True,
        )
        .unionByName(row_deltas_df, allowMissingColumns=True)
    )


def _clean_batch(deduplicated_series: Series) -> DataFrame:
    filled_prices = {name: coalesce(name, f"carry.{name}") for name in PRICES}
    return (
        cleaning.forward_fill_prices(deduplicated_series)
        .rows.withColumns(filled_prices)
        .transform(cleaning.zero_fill_volume)
        .transform(cleaning.drop_incomplete)
        .transform(cleaning.drop_inverted)
        .select(*BAR_KEY, "seq", *OHLCV)
    )


def _compute_fill_state(deduplicated_df: DataFrame) -> DataFrame:
    def get_last_price(name: str) -> Column:
        last_in_batch = max_by(name, when(isnotnull(name), col("seq")))
        return coalesce(last_in_batch, F.max(f"carry.{name}")).alias(name)

    return deduplicated_df.groupBy("symbol").agg(
        F.max("seq").alias("seq"), *map(get_last_price, PRICES)
    )
