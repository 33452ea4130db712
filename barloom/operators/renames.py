"""Merge price histories that were split by symbol renames."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, isnotnull, lit, row_number

from barloom.functions import prices
from barloom.plans.graphs import resolve_roots
from barloom.plans.joins import LookupTable
from barloom.plans.series import Series
from barloom.plans.slicing import SliceLayout


def current_symbols(instruments: DataFrame) -> DataFrame:
    """Resolve each renamed `symbol` to its `current_symbol` and `hops` count, excluding cycles."""
    renames = instruments.filter(isnotnull("renamed_to")).select("symbol", "renamed_to")
    return resolve_roots(renames.toDF("node", "target")).toDF(
        "symbol", "current_symbol", "hops"
    )


def stitch_history(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Build one series of closes and returns per instrument, keyed by its current symbol.

    Where old and new symbols overlap, the bar from the newest symbol is kept.
    """
    rename_lookup = LookupTable(current_symbols(instruments))
    mapped_bars = rename_lookup.join(
        bars.select("symbol", "ts", "close"), "left"
    ).select(
        coalesce("current_symbol", "symbol").alias("current_symbol"),
        "ts",
        col("symbol").alias("source_symbol"),
        coalesce("hops", lit(0)).cast("int").alias("hops"),
        "close",
    )
    layout = SliceLayout.measure(mapped_bars, ["current_symbol"])
    dedup_window = Window.partitionBy("current_symbol", "ts").orderBy(
        "hops", "source_symbol"
    )
    ranked_bars = layout.colocate(mapped_bars).withColumn(
        "_choice", row_number().over(dedup_window)
    )
    deduplicated_bars = ranked_bars.filter("_choice = 1").drop("_choice")
    return (
        Series.laid_out(deduplicated_bars, layout)
        .look_back(1, lambda window: {"ret": prices.simple_return(window)})
        .frame()
    )
