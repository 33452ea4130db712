"""Test slicing and other query plan primitives against pandas results and size bounds."""

import os
import re
import tempfile
from dataclasses import replace
from itertools import groupby
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lag

from barloom.plans import joins, measures, slicing
from barloom.plans.graphs import resolve_roots, merge_overlapping_sets
from barloom.plans.runs import label_runs
from barloom.plans.scratch import CHECKPOINT_SETTING, scratch_path
from barloom.plans.series import Series
from barloom.plans.vectors import sum_over_batches
from tests.builders import collect_rows, table
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def values() -> pd.DataFrame:
    """Return two short series and a hot key whose null gap and constant run span several slices."""
    rng = np.random.default_rng(1)
    hot = [
        *rng.integers(0, 3, 200),
        *[None] * 150,
        *[7] * 200,
        *rng.integers(0, 50, 150),
    ]
    series = {"hot": hot, "one": [4], "short": [None, 2, 2, 9]}
    rows = [
        (key, 10**9 + i**3, x) for key, xs in series.items() for i, x in enumerate(xs)
    ]
    return pd.DataFrame(rows, columns=["symbol", "ts", "x"])


@pytest.fixture
def series(spark, values, either_layout) -> Series:
    return Series.of(
        spark.createDataFrame(values).replace(float("nan"), None).repartition(3)
    )


def to_sorted_pandas(series: Series) -> pd.DataFrame:
    return series.frame().orderBy("symbol", "ts").toPandas()


def test_slices_are_balanced_and_ordered_with_skewed_timestamps(spark):
    df = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, -1, id % 500) symbol", "pow(id, 5) ts"
    )
    spark.conf.set(slicing.SLICE_ROWS_SETTING, "1000")
    try:
        series = Series.of(df)
    finally:
        spark.conf.unset(slicing.SLICE_ROWS_SETTING)
    slice_stats = series.rows.groupBy(*series.parts).agg(
        count("*"), F.min("ts"), F.max("ts")
    )
    hot_slices = [row[-3:] for row in collect_rows(slice_stats) if row[0] == -1]
    assert sum(size for size, _, _ in hot_slices) == 20_000
    assert max(size for size, _, _ in hot_slices) < 2000
    assert min(size for size, _, _ in hot_slices[:-1]) >= slicing.MIN_SLICE_ROWS
    assert all(
        earlier[2] < later[1] for earlier, later in zip(hot_slices, hot_slices[1:])
    )


def test_slice_boundary_search_is_not_inlined_into_filters(spark, sliced, capsys):
    series = Series.of(spark.range(100_000).selectExpr("'hot' symbol", "id ts"))
    series.rows.where(series.slice_number == 7).explain()
    assert (
        capsys.readouterr().out.count("CASE WHEN") == series.cuts.longest.bit_length()
    )


def test_look_back_spans_multiple_slices(series, values):
    actual = to_sorted_pandas(
        series.look_back(130, lambda window: {"far": lag("x", 130).over(window)})
    )
    np.testing.assert_array_equal(
        actual["far"], values.groupby("symbol")["x"].shift(130)
    )


def test_accumulate_aggregates_from_series_start(series, values):
    actual = to_sorted_pandas(
        series.accumulate(
            so_far={"filled": measures.last_non_null("x"), "number": measures.count()},
            before={"peak": measures.maximum("x")},
            overall={"first": measures.first_non_null("x"), "sum": measures.total("x")},
        )
    )
    x = values.groupby("symbol")["x"]
    expected = {
        "filled": x.ffill(),
        "number": x.cumcount() + 1,
        "peak": x.transform(lambda group: group.cummax().ffill().shift()),
        "first": x.transform("first"),
        "sum": x.transform("sum"),
    }
    for name, expected_values in expected.items():
        np.testing.assert_array_equal(actual[name], expected_values, name)


def test_runs_continue_across_slices(series, values):
    runs = label_runs(
        series, "x", {"start": measures.minimum("ts"), "rows": measures.count()}
    )
    expected = []
    for symbol, group in values.fillna(-1).groupby("symbol"):
        for x, run in groupby(group.itertuples(), lambda row: row.x):
            timestamps = [row.ts for row in run]
            is_current = timestamps[-1] == group["ts"].max()
            expected.append(
                (
                    symbol,
                    timestamps[0],
                    None if x < 0 else x,
                    len(timestamps),
                    is_current,
                )
            )
    assert collect_rows(runs, "symbol", "start", "x", "rows", "is_current") == expected


def test_joins_fall_back_to_slices_above_broadcast_threshold(
    spark, values, sliced, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(slicing, "BROADCAST_BYTES", 0)
    lookup_df = table(
        spark, "symbol string, name string", [("hot", "H"), ("absent", "A")]
    )
    joined = joins.LookupTable(lookup_df).join(spark.createDataFrame(values), "left")
    assert joined.columns == ["symbol", "ts", "x", "name"]
    assert collect_rows(joined.groupBy("name").count()) == [(None, 5), ("H", 700)]


@pytest.mark.parametrize("coarse_cuts", [3, 1000])
def test_shuffle_slice_assignment_matches_broadcast_and_avoids_hot_keys(
    spark, values, sliced, monkeypatch, capsys, coarse_cuts
):
    df = spark.createDataFrame(values)
    boundaries = Series.of(df).cuts
    expected = boundaries.assign(df.limit(0), df, "ts")
    monkeypatch.setattr(slicing, "_COARSE_CUTS", coarse_cuts)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        actual = replace(boundaries, fits_broadcast=False).assign(df.limit(0), df, "ts")
        actual.explain()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    shuffles = re.findall(r"Exchange hashpartitioning\(.*", capsys.readouterr().out)
    assert shuffles and all("_stretch" in shuffle for shuffle in shuffles)
    assert_same_rows(actual, expected)


def test_resolve_roots_follows_chains_and_excludes_cycles(spark):
    chain = [(n, n + 1) for n in range(70)]
    cycles = [(100, 101), (101, 102), (102, 100), (103, 100), (200, 200)]
    actual = resolve_roots(
        table(spark, "node int, target int", [*chain, (300, 35), *cycles])
    )
    assert collect_rows(actual) == [
        *((n, 70, 70 - n) for n in range(70)),
        (300, 70, 36),
    ]


def test_overlapping_sets_merge_transitively(spark):
    path = np.random.default_rng(0).permutation(24).tolist()
    members = [(node, min(pair)) for pair in zip(path, path[1:]) for node in pair]
    merged = merge_overlapping_sets(
        table(spark, "node int, label int", [*members, (99, 99)])
    )
    assert collect_rows(merged) == [*((node, 0) for node in range(24)), (99, 99)]


def test_sum_over_batches_includes_all_partitions(spark):
    numbers = spark.range(1000, numPartitions=70)

    def count_and_sum(batch):
        return np.array([len(batch), batch["id"].to_numpy().sum()])

    assert sum_over_batches(numbers, count_and_sum).tolist() == [1000, 499_500]


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_spark = Mock(
        **{"conf.get.return_value": None, "sparkContext.master": "yarn"}
    )
    cluster_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        scratch_path(cluster_spark, "table")


def test_local_mode_uses_temp_dir_without_setting_checkpoint_dir():
    local_spark = Mock(
        **{"conf.get.return_value": None, "sparkContext.master": "local[2]"}
    )
    local_spark.sparkContext.getCheckpointDir.return_value = None
    assert scratch_path(local_spark, "table").startswith(tempfile.gettempdir())
    local_spark.sparkContext.setCheckpointDir.assert_not_called()
