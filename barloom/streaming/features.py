"""Streaming job that incrementally extends the feature table as new bars arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, inline, max_by, struct

from barloom.operators.features import feature_set
from barloom.operators.history import latest_bars
from barloom.operators.incremental import extend_indicators
from barloom.operators.indicators import Indicator
from barloom.plans.scan import STATES
from barloom.schema import PRICES, RESUME_POINT, SYMBOL
from barloom.streaming.job import StreamJob, filter_to_batch_symbols

_STATE_SCHEMA = (
    "symbol string, "
    "recent array<struct<ts timestamp_ntz, open double, high double, low double, close double>>, "
    f"{STATES} array<array<double>>"
)


class Indicators(StreamJob):
    """Appends bars with their indicators to `features`. Bars must be in `ts` order across batches.

    The `memory` table stores each symbol's lookback bars and recursive indicator state, so the cost
    of a batch depends only on its own size. The job uses the same sliced operator as the batch job,
    so it also handles batches skewed toward a single symbol.
    """

    source_table = "price_bars"

    def __init__(
        self, spark: SparkSession, folder: str, indicator: Indicator | None = None
    ):
        super().__init__(spark, folder)
        self.indicator = indicator or feature_set()

    def save_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        state_table = self._keyed_table("memory", SYMBOL)
        state_df = filter_to_batch_symbols(
            batch_df, state_table.read(_STATE_SCHEMA, before=batch_id)
        )
        lookback_df = state_df.select("symbol", inline("recent"))
        indicator_state_df = state_df.drop("recent")
        features_df = extend_indicators(
            batch_df, self.indicator, lookback_df, indicator_state_df, distances=(0,)
        )
        saved_df = self._append("features", features_df, batch_id)
        state_table.upsert(self._remember(saved_df, lookback_df), batch_id)

    def result(self) -> DataFrame:
        return self._appended("features").drop(RESUME_POINT)

    def _remember(self, features_df: DataFrame, lookback_df: DataFrame) -> DataFrame:
        new_df = features_df.select(*lookback_df.columns, f"{RESUME_POINT}.{STATES}")
        combined_df = new_df.unionByName(lookback_df, allowMissingColumns=True)
        return (
            latest_bars(combined_df, max(self.indicator.lookback, 1))
            .groupBy("symbol")
            .agg(
                collect_list(struct("ts", *PRICES)).alias("recent"),
                max_by(STATES, "ts").alias(STATES),
            )
        )
